"""Reading the input tables.

Every table is a parquet file or folder named `<name>.parquet` under a data
folder. Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

REVIEW_COLUMNS = (
    "asin", "helpful", "overall", "reviewText", "reviewTime",
    "reviewerID", "reviewerName", "summary", "unixReviewTime",
)

REVIEW_SCHEMA = (
    "review_id BIGINT, asin STRING, helpful STRING, overall INT, "
    "reviewText STRING, reviewTime STRING, reviewerID STRING, "
    "reviewerName STRING, summary STRING, unixReviewTime BIGINT"
)

INCOMING_SCHEMA = (
    "text_id BIGINT, sent_at TIMESTAMP, received_at TIMESTAMP, "
    "channel STRING, asin STRING, text STRING"
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table `name` under a data folder."""
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder as a lazy DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review export table."""
    return read_table(spark, data_dir, "reviews")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored held-out rows of the two models."""
    return read_table(spark, data_dir, "model_scores")


def review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of landed CSV files."""
    return read_table(spark, data_dir, "review_lines")


def incoming_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming messages, read as a batch table."""
    return read_table(spark, data_dir, "incoming_texts")


def probe_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe sentences with an intended tone."""
    return read_table(spark, data_dir, "probe_texts")


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True,
             schema: str | None = None) -> DataFrame:
    """Read review CSV files with a header.

    Quotes are escaped by doubling them, so a field such as
    "say ""hi, there"", ok" is one value. Columns are read as text and cast
    by name when a schema is given, because a CSV schema binds by position.
    """
    df = (spark.read.option("header", True).option("escape", '"')
          .option("multiLine", multi_line).option("inferSchema", False).csv(path))
    if schema is None:
        return df
    st = StructType.fromDDL(schema)
    return df.select([F.col(f.name).try_cast(f.dataType).alias(f.name) for f in st.fields])
