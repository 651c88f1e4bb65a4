"""Tables that every micro-batch brings up to date.

A running table is small beside its stream: counters, or a list of keys. Each
micro-batch writes it anew, from the version before and the batch's rows alone,
in a folder of its own. A batch that is replayed after a failure starts from
the same earlier version again, so nothing counts twice, and readers take the
last version that was written to its end.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from newsflow.session import child_dirs, path_exists, remove_dir

# Versions that a writer leaves of those it made; a reader may still be busy with the one before the last.
KEPT_VERSIONS = 3


def _folder(batch_id: int) -> str:
    """The beginning of the names of a micro-batch's folders, which sort by batch."""
    return f"batch={batch_id:019d}"


def read_running(spark: SparkSession, path: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The latest complete version, or the latest from before a micro-batch (empty if there is none)."""
    for name in reversed(child_dirs(spark, path)):
        earlier = name.startswith("batch=") and (before is None or name < _folder(before))
        if earlier and path_exists(spark, f"{path}/{name}/_SUCCESS"):
            return spark.read.schema(schema).parquet(f"{path}/{name}")
    return spark.createDataFrame([], schema)


def running_writer(
    path: str, schema: T.StructType, update: Callable[[DataFrame, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes ``update(held, batch)`` as the new version.

    It removes versions that it wrote itself once newer ones replace them, and
    leaves those of earlier runs.
    """
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{path}/{_folder(batch_id)}-{uuid.uuid4().hex}"
        held = read_running(spark, path, schema, before=batch_id)
        update(held, batch).select(*schema.fieldNames()).write.mode("errorifexists").parquet(target)
        made.append(target)
        while len(made) > KEPT_VERSIONS:
            remove_dir(spark, made.pop(0))

    return write
