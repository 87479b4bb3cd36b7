"""Where jobs keep what they write: tables, models and stream checkpoints.

Jobs write under the shared folder named by the session's checkpoint
directory (`spark.checkpoint.dir`, or SparkContext.setCheckpointDir), so
that every executor of a cluster sees the same files.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (spark.checkpoint.dir). A local-mode session
    without one, where driver and executors share a machine, gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        import tempfile
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="revlens-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach")
    return d.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for outputs of jobs over one data folder."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return posixpath.join(shared_dir(spark), "revlens", tag, *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write df as parquet and return the table read back from storage.

    Reading back cuts the lineage: later steps start from the written files.
    """
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """df, computed once and read back from the shared folder.

    For intermediate steps that several later ones read. The files go when
    the session's JVM ends.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_dir(spark), "revlens", "steps", uuid.uuid4().hex)
    df.write.parquet(path)
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(place)
    return spark.read.schema(df.schema).parquet(path)
