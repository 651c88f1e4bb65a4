"""Session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def builder(app_name: str = "newsflow", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings every job relies on.

    Times are stored and bucketed in UTC, adaptive execution re-plans
    shuffles at run time (coalescing small partitions, splitting skewed
    ones), and the web UI stays off for batch runs.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Zoneless times in the news table mean UTC, and hours and days are
    UTC clock buckets, so every job runs in a UTC session.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, models and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage
    every executor can reach. Only a local-mode session without that
    setting gets a fresh folder of its own, which is then registered as the
    session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running newsflow jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="newsflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder under the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/newsflow/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def create_empty(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path``, such as a completion marker."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, False).close()


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory())


def remove_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds; callers pass only folders that they made in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    return "\n".join(row[0] for row in spark.read.text(path, wholetext=True).collect())


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a small file in a new folder, which appears once the file is complete.

    Raises FileExistsError if the folder is there already.
    """
    jvm = spark.sparkContext._jvm
    target, draft = (jvm.org.apache.hadoop.fs.Path(p) for p in (folder, f"{folder}.{uuid.uuid4().hex}.draft"))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jvm.org.apache.hadoop.fs.Path(draft, name), False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise FileExistsError(folder)
