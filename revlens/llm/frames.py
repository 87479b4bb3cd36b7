"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.sources.storage import shared_dir
from revlens.sources.tables import read_table

#: Whether Spark deletes a query's shuffle files as soon as the query is done.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id and text of every document of a data folder."""
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def written(df: DataFrame) -> DataFrame:
    """df, computed once, written to the shared checkpoint folder and read back.

    Later steps start from the written files, also after executors are lost, so
    what was shuffled to compute them is dropped at once.
    The files go when the session's JVM ends.
    """
    spark = df.sparkSession
    path = posixpath.join(shared_dir(spark), f"corpus-step-{uuid.uuid4().hex}")
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    kept = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, kept)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(place)
    return spark.read.schema(df.schema).parquet(path)


def side_of_join(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """df, marked for broadcast if it has few rows; a larger one joins by shuffling both sides.

    For narrow rows only. df should be cheap to count, such as written rows.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, 0 to folds - 1, from the CRC-32 of its id; null ids are in fold 0."""
    crc = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(crc % folds, F.lit(0)).cast("int")


def ranked(df: DataFrame, order: list[str], out: str = "rank") -> DataFrame:
    """Number all rows 0, 1, ... in the given order, which should decide ties.

    Rows are sorted in ranges, so every task holds one range; what reaches the
    driver is one count per range.
    """
    at = "_at"
    rows = written(df.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn(at, F.monotonically_increasing_id()))
    part = F.shiftright(at, 33)
    counts = rows.groupBy(part.alias("_part")).count().orderBy("_part").collect()
    starts, total = [], 0
    for row in counts:
        starts.append((row["_part"], total))
        total += row["count"]
    offsets = df.sparkSession.createDataFrame(starts, "_part long, _start long")
    inside = F.col(at) - F.shiftleft(F.col("_part"), 33)
    return (rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
                .withColumn(out, F.col("_start") + inside)
                .drop("_part", "_start", at))


def schema_with(df: DataFrame, added: str) -> str:
    """The schema of df's columns but the last one, and the added columns."""
    return ", ".join([*(f"`{name}` {kind}" for name, kind in df.dtypes[:-1]), added])


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    values = batch.column(batch.schema.get_field_index(column))
    return values.cast(pa.large_binary()).to_pylist()
