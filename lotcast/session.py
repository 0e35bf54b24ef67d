"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every instant in the tables is UTC; date and hour extraction must not depend on the
# machine's zone.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Up to 200 partitions, a task writes each row of a shuffle to its partition's file at once. With
    # more it first holds all rows of its input, which can be a whole row group of payloads.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    # Payloads hold the same few lot names in every row, so they take up to 30 times as much
    # memory as they do in files and shuffles. Small pieces keep that bounded for each task.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Cached rows come in merged partitions too, not in the many that their shuffle began with.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Rows that go to a few folders need no sort before they are written.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # HotSpot does not compile larger methods, and wide feature rows give such methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and keep adaptive execution on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh temporary folder (tests, notebooks); a cluster session must name a
    shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="lotcast-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique output folder for one run of a job under the work root."""
    return os.path.join(work_root(spark), "lotcast", name, uuid.uuid4().hex)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, on any file system Spark can reach (local, HDFS, object
    stores), through Hadoop's FileSystem API."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and is a folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def has_files(spark: SparkSession, path: str, suffix: str = "") -> bool:
    """True when ``path`` is a folder holding at least one file ending in ``suffix``
    (searched recursively)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            return True
    return False
