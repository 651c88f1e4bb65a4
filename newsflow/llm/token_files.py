"""Token ids in binary record files with a separate offset index.

A record is one document's ids::

    uint64  length of the payload in bytes
    uint32  masked CRC-32 of those eight bytes
    bytes   payload: the ids, unsigned, 2 or 4 bytes each by vocabulary size
    uint32  masked CRC-32 of the payload

All numbers are little-endian. The index is a Parquet table with one row per
record, so a reader can take records in any order, or split a file.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsflow.llm.store import open_store
from newsflow.llm.words import slices

HEADER, FOOTER = struct.Struct("<QI"), struct.Struct("<I")

# Words that a worker process remembers; longer ones, such as unspaced paragraphs, are encoded each time.
CACHED_WORDS, CACHED_CHARS = 700_000, 64
READ_BYTES = 16 << 20

INDEX_SCHEMA = "doc_id long, file string, offset long, n_bytes long, width int, tokens_before long"
READ_SCHEMA = "doc_id long, file string, tokens_before long, n_tokens long, ids_crc32 long"

# A space that has white space on both sides, or before it at the end of the
# text: there the tokenizer may join spaces that a split at each space parts.
# A space before a newline would be taken for the newline's own mark.
_JOINED_SPACES = re.compile(r"\s (?=\s|\Z)| \n")
_ADJACENT = re.compile(r"\s\s|\s\Z")
_PLAIN_WORD = re.compile(r"\n?\S+")


def mask(crc: int) -> int:
    """A checksum in a form that is safe to store beside the bytes it covers."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """``payload`` as one record."""
    size = struct.pack("<Q", len(payload))
    return size + FOOTER.pack(mask(zlib.crc32(size))) + payload + FOOTER.pack(mask(zlib.crc32(payload)))


def unframe(record: memoryview) -> memoryview:
    """The payload of one record; raises ValueError if a length or checksum is wrong."""
    size, check = HEADER.unpack_from(record)
    if mask(zlib.crc32(record[:8])) != check or HEADER.size + size + FOOTER.size != len(record):
        raise ValueError("damaged record header")
    payload = record[HEADER.size : HEADER.size + size]
    if FOOTER.unpack_from(record, HEADER.size + size)[0] != mask(zlib.crc32(payload)):
        raise ValueError("damaged record payload")
    return payload


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, types = zip(*(c.split() for c in schema.split(", ")), strict=True)
    arrow = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    columns = [pa.array(c, arrow[t]) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=names)


class WordEncoder:
    """Ids of whole texts from a byte-level BPE tokenizer that never merges
    across a space followed by a word; each distinct word is encoded once."""

    def __init__(self, tokenizer_file: str) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.after_space = np.array(
            [(self.tokenizer.id_to_token(i) or "").startswith(("Ġ", "Ċ")) for i in range(self.tokenizer.get_vocab_size())]
        )
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _learn(self, words: set[str]) -> None:
        """Encode words as they follow a space, or a newline that they begin with.

        Words without further white space are encoded as one text and parted
        where a token starts with either.
        """
        plain = list(filter(_PLAIN_WORD.fullmatch, words))
        if plain:
            body = self._encode(["".join([w if w[0] == "\n" else " " + w for w in plain])])[0]
            starts = np.flatnonzero(self.after_space[np.frombuffer(body, self.dtype)]) * self.dtype.itemsize
            cuts = [*starts.tolist(), len(body)]
            self.words.update(zip(plain, [body[i:j] for i, j in pairwise(cuts)], strict=True))
        rest = list(words.difference(self.words))
        self.words.update(zip(rest, self._encode([w if w[:1] == "\n" else " " + w for w in rest]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        out, parts = [b""] * len(texts), {}
        for i, text in enumerate(texts):
            adjacent = _ADJACENT.search(text)
            if adjacent and _JOINED_SPACES.search(text) or any(t in text for t in self.special):
                out[i] = self._encode([text])[0]
            else:
                parts[i] = (text if adjacent else text.replace("\n", " \n")).split(" ")
        first = self._encode([words[0] for words in parts.values()])
        found = set().union(*(words[1:] for words in parts.values()))
        if new := found.difference(self.words):
            if len(self.words) > CACHED_WORDS:
                # Frequent words are met early, so those learned last are forgotten.
                self.words = dict(islice(self.words.items(), CACHED_WORDS // 2))
                new = found.difference(self.words)
            self._learn(new)
        for (i, words), ids in zip(parts.items(), first, strict=True):
            out[i] = ids + b"".join(map(self.words.__getitem__, words[1:]))
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.words[word]
        return out


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder that all tasks of a worker process share."""
    return WordEncoder(tokenizer_file)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every text and write the ids to record files under ``folder``/records.

    Files follow each other in ascending order of ``id_col``, as do the
    records in each. Each text ends with ``end_id``; null and empty texts
    give that id alone. Repeated ids keep a record each. Returns the index,
    which is also written to ``folder``/index: it names only files of tasks
    that succeeded, so a task that was lost or run twice does no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out = None, None
        store, path = open_store(f"{folder}/records")
        for batch in slices(batches):
            if out is None:
                store.create_dir(path)
                name, offset, before = f"{uuid.uuid4().hex}.records", 0, 0
                encoder, out = _encoder(tokenizer_file), store.open_output_stream(f"{path}/{name}")
                end = np.array([end_id], encoder.dtype).tobytes()
            rows = []
            encoded = encoder.encode([text or "" for text in batch["text"].to_pylist()])
            for key, ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
                payload = ids + end
                record = frame(payload)
                out.write(record)
                rows.append((key, name, offset, len(record), encoder.dtype.itemsize, before))
                offset, before = offset + len(record), before + len(payload) // encoder.dtype.itemsize
            yield _batch(rows, INDEX_SCHEMA)
        if out is not None:
            out.close()

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` lists, check them, and return for each
    its id, place, number of ids and the CRC-32 of the ids as 4-byte integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(f"{folder}/records")
        for batch in batches:
            rows, out, i = batch.to_pylist(), [], 0
            while i < len(rows):
                first, j = rows[i], i + 1
                end = first["offset"] + first["n_bytes"]
                while j < len(rows) and (rows[j]["file"], rows[j]["offset"]) == (first["file"], end):
                    if end - first["offset"] > READ_BYTES:
                        break
                    end, j = end + rows[j]["n_bytes"], j + 1
                with store.open_input_file(f"{path}/{first['file']}") as file:
                    span = memoryview(file.read_at(end - first["offset"], first["offset"]))
                for row in rows[i:j]:
                    at = row["offset"] - first["offset"]
                    ids = np.frombuffer(unframe(span[at : at + row["n_bytes"]]), f"<u{row['width']}")
                    out.append((row["doc_id"], row["file"], row["tokens_before"], len(ids), zlib.crc32(ids.astype("<u4"))))
                i = j
            if out:
                yield _batch(out, READ_SCHEMA)

    return index.mapInArrow(read, READ_SCHEMA)


def with_starts(records: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids in all records before each one.

    Only one row per file is put in order for it.
    """
    files = records.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens").alias("n"))
    starts = files.select(
        "file",
        F.expr("sum(n) OVER (ORDER BY first, last, file ROWS UNBOUNDED PRECEDING) - n").alias("file_start"),
    )
    return records.join(starts, "file").withColumn("start", F.col("file_start") + F.col("tokens_before"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
