"""Secret scan: keyword automaton, anchored patterns at its hits, checksum validation."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import product

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: long, end: long>>"

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN_KEYS = ("password", "passwd", "secret", "token", "apikey", "api_key")
GITHUB_KEYS = ("ghp_", "gho_", "ghu_", "ghs_", "ghr_")
HEX_DIGITS = "0123456789abcdef"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
    ),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
    "github": re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
    "npm": re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])"),
}


def base62_checksum(body: str) -> str:
    """The six characters that end a token: its CRC-32 in base 62."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = BASE62[digit] + out
    return out


def _holds(kind: str, found: re.Match) -> bool:
    if kind == "assign":
        return len(found[2]) >= 12
    if kind == "access":
        return len(found[0]) >= 18
    if kind == "hex":
        return len(found[0]) >= 16
    return base62_checksum(found[1]) == found[2]


@cache
def _keywords() -> ahocorasick.Automaton:
    """Keywords of all kinds, in lower case. A long hex number has no keyword
    of its own, so every run of four hex digits is one."""
    out = ahocorasick.Automaton()
    for kind, keys in (
        ("assign", ASSIGN_KEYS),
        ("access", ("akia",)),
        ("github", GITHUB_KEYS),
        ("npm", ("npm_",)),
        ("hex", map("".join, product(HEX_DIGITS, repeat=4))),
    ):
        for key in keys:
            out.add_word(key, (kind, len(key)))
    out.make_automaton()
    return out


def _lower(text: str) -> str:
    """Lower case with every character kept in its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in ``text``, in code points.

    Matches of a kind don't overlap. As in a scan from left to right, one
    that fails its length or checksum still uses up its characters.
    """
    after, out = dict.fromkeys(KINDS, 0), []
    for last, (kind, length) in _keywords().iter(_lower(text)):
        start = last - length + 1
        if start >= after[kind] and (found := PATTERNS[kind].match(text, start)):
            after[kind] = found.end()
            if _holds(kind, found):
                out.append((kind, start, found.end()))
    return sorted(out, key=lambda span: (span[1], KINDS.index(span[0])))


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, end) for each text; null text has none."""

    @F.pandas_udf(SPANS)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.fillna("").map(lambda t: [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)])

    return scan(text)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the secrets of each text in column ``into``.

    Three general kinds (assigned passwords and keys, access key ids, long
    hex numbers) are accepted by length, access tokens of code hosts and
    package registries only if the checksum that ends them holds. Repeated
    rows are scanned each on their own; an existing column ``into`` is
    replaced; an empty table gives an empty one.
    """
    return docs.withColumn(into, secret_spans(F.col(text)))
