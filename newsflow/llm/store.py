"""Intermediate tables and binary files in the session's shared folder."""

from __future__ import annotations

import gc
import re
import time

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from newsflow.session import run_dir


def keep(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage, so that later steps neither recompute ``df`` nor
    lose it with an executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of jobs whose results are kept.

    Spark deletes them once its driver has collected the jobs as garbage, which
    it may not do for a long time by itself. Python's references to them end
    first, and reach the JVM a moment later.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a shared folder, for use inside tasks."""
    uri = re.sub(r"^s3[an]:", "s3:", re.sub(r"^file:/+", "file:///", uri))
    return fs.FileSystem.from_uri(uri)
