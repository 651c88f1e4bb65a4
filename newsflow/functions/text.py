"""Text cleaning for comments and symbol normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters trimmed from configured symbols: space, tab,
# newline, vertical tab, form feed, carriage return.
SYMBOL_WHITESPACE = " \t\n\x0b\f\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(text: Column | str) -> Column:
    """Lower-case the text."""
    return F.lower(_col(text))


def strip_urls(text: Column | str) -> Column:
    """Delete ``http`` and the non-whitespace run after it, even mid-word."""
    return F.regexp_replace(_col(text), r"http\S+", "")


def letters_only(text: Column | str) -> Column:
    """Delete everything but ASCII letters and whitespace; no trimming."""
    return F.regexp_replace(_col(text), r"[^a-zA-Z\s]", "")


def clean_comment(text: Column | str) -> Column:
    """The comment cleaning chain: lower-case, drop links, keep letters."""
    return letters_only(strip_urls(fold_case(text)))


def normalise_symbol(text: Column | str) -> Column:
    """Trim all surrounding whitespace (tabs included) and upper-case."""
    return F.upper(F.btrim(_col(text), F.lit(SYMBOL_WHITESPACE)))
