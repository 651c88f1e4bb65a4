"""Tables in parts that can be replaced while others read.

Data files are written once and never changed. A manifest, one small file per
change, lists the folders that make up the table; readers take the newest one.
So a change shows as a whole or not at all, a job that fails leaves the table
as it was, and parts that a change doesn't touch keep their files. Folders that
no manifest lists any more stay until an operator removes them.

One job at a time may change a table.
"""

from __future__ import annotations

import json
import math
import uuid
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.session import child_dirs, read_text, write_text

FILE_BYTES = 128 << 20

FILE_FIELDS = (T.StructField("file", T.StringType()), T.StructField("bytes", T.LongType()), T.StructField("rows", T.LongType()))

# Folders of files that are as large as they should be.
SETTLED = "settled"


class MergeCounts(NamedTuple):
    """What a merge did: rows added and replaced, rows afterwards, parts afterwards and parts written."""

    inserted: int
    replaced: int
    rows_after: int
    parts_total: int
    parts_rewritten: int


class PartTable:
    """A table at ``path``, divided by ``column``, the last one of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, column: str) -> None:
        self.spark, self.path, self.schema, self.column = spark, path, schema, column

    def _manifest(self) -> tuple[int, dict[str, int]]:
        """The newest manifest's number, and its folders with their rows."""
        number = max((int(name) for name in child_dirs(self.spark, f"{self.path}/manifests") if name.isdigit()), default=0)
        return number, json.loads(read_text(self.spark, f"{self.path}/manifests/{number}/folders.json")) if number else {}

    def _publish(self, number: int, folders: dict[str, int]) -> None:
        write_text(self.spark, f"{self.path}/manifests/{number}", "folders.json", json.dumps(folders))

    def folders(self) -> dict[str, int]:
        """The folders that make up the table, and how many rows each holds."""
        return self._manifest()[1]

    def part_of(self, folder: str) -> str:
        """The part that a folder belongs to, as folders name it."""
        return folder.rpartition("/")[2]

    def read(self, folders: list[str] | None = None) -> DataFrame:
        """The rows of the given folders, or of the whole table."""
        paths = [f"{self.path}/files/{f}" for f in (self.folders() if folders is None else folders)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/files").parquet(*paths)
        return rows.select(*self.schema.fieldNames())

    def _write(self, rows: DataFrame, kind: str = "added", write: str | None = None) -> dict[str, int]:
        """Write rows into new folders, one a part, that aren't in the table yet; an earlier ``write`` may be added to."""
        write = write or f"write={kind}-{uuid.uuid4().hex}"
        rows.select(*self.schema.fieldNames()).write.mode("append").partitionBy(self.column).parquet(f"{self.path}/files/{write}")
        folders = [f"{write}/{name}" for name in child_dirs(self.spark, f"{self.path}/files/{write}") if "=" in name]
        if not folders:
            return {}
        source = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
        paths = [f"{self.path}/files/{f}" for f in folders]
        counts = self.spark.read.schema(self.schema).parquet(*paths).groupBy(source.alias("part")).agg(F.count("*").alias("n"))
        found = {r["part"]: r["n"] for r in counts.collect()}
        return {f: found[self.part_of(f)] for f in folders}

    def append(self, rows: DataFrame) -> None:
        """Add rows; files that are there stay as they are."""
        number, folders = self._manifest()
        by_part = rows.select(*self.schema.fieldNames()).hint("rebalance", F.col(self.column))
        self._publish(number + 1, folders | self._write(by_part))

    def files(self, folders: list[str] | None = None) -> DataFrame:
        """The table's data files: part, file, its size in bytes and its rows."""
        paths = [f"{self.path}/files/{f}" for f in (self.folders() if folders is None else folders)]
        if not paths:
            return self.spark.createDataFrame([], T.StructType([self.schema[self.column], *FILE_FIELDS]))
        read = self.spark.read.schema(self.schema).option("basePath", f"{self.path}/files").parquet(*paths)
        by_file = read.groupBy(self.column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes"))
        return by_file.agg(F.count("*").alias("rows"))

    def _digest(self, folders: list[str]) -> dict:
        """Rows of each part, and a sum over their contents."""
        names = self.schema.fieldNames()
        content = [F.sum(F.xxhash64(F.lit(seed), *names).cast("decimal(38,0)")) for seed in (1, 2)]
        return {r[0]: tuple(r)[1:] for r in self.read(folders).groupBy(self.column).agg(F.count("*"), *content).collect()}

    def merge(self, rows: DataFrame, key: tuple[str, ...]) -> MergeCounts:
        """Put in rows with distinct keys, in place of held ones with the same key (null equals null).

        A row's part must follow from its key. Only the parts of the given rows
        are read and written anew: the given rows first, then those that stay.
        """
        number, folders = self._manifest()
        new = self._write(rows.select(*self.schema.fieldNames()).hint("rebalance", F.col(self.column)))
        given, parts = sum(new.values()), {self.part_of(f) for f in new}
        old = [f for f in folders if self.part_of(f) in parts]
        if old:
            same = reduce(and_, (F.col(f"held.{k}").eqNullSafe(F.col(f"new.{k}")) for k in key))
            kept = self.read(old).alias("held").join(self.read(list(new)).select(*key).alias("new"), same, "left_anti")
            new = self._write(kept.hint("rebalance", F.col(self.column)), write=next(iter(new)).partition("/")[0])
        after = {f: n for f, n in folders.items() if f not in old} | new
        self._publish(number + 1, after)
        inserted = sum(after.values()) - sum(folders.values())
        return MergeCounts(inserted, given - inserted, sum(after.values()), len(set(map(self.part_of, after))), len(new))

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite parts that lie in more files than their size asks for.

        The new files are compared with the old ones, row by row in effect,
        before the table switches to them. A part is rewritten once: it counts
        as settled until rows are added to it.
        """
        number, folders = self._manifest()
        by_part: dict[str, list[str]] = {}
        for folder in folders:
            by_part.setdefault(self.part_of(folder), []).append(folder)
        loose = [f for held in by_part.values() if len(held) > 1 or SETTLED not in held[0] for f in held]
        if not loose:
            return
        sizes = self.files(loose).groupBy(self.column).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
        wanted = {r[0]: math.ceil(r["bytes"] / file_bytes) for r in sizes.collect() if r["files"] > math.ceil(r["bytes"] / file_bytes)}
        if not wanted:
            return
        rows = self.read(loose)
        plan = self.spark.createDataFrame(list(wanted.items()), T.StructType([self.schema[self.column], T.StructField("_files", T.LongType())]))
        chosen = rows.join(F.broadcast(plan.withColumnRenamed(self.column, "_part")), F.col(self.column).eqNullSafe(F.col("_part")))
        share = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.col("_files"))
        new = self._write(chosen.repartition(sum(wanted.values()), self.column, share), SETTLED)
        parts = {self.part_of(f) for f in new}
        old = [f for f in loose if self.part_of(f) in parts]
        if self._digest(old) != self._digest(list(new)):
            raise RuntimeError(f"compaction of {self.path} would have changed rows; the table is as it was")
        self._publish(number + 1, {f: n for f, n in folders.items() if f not in old} | new)
