"""Versions of records that several exports show at different times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("reviewerID", "asin")
CONTENT = ("overall", "reviewText", "summary")


def review_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per version of each review: its number, content, valid_from and valid_to.

    Rows of one reviewer and product are states of one review. Of states with the
    same time, a landed record counts before a stored row, then the last by file
    and line, or by review_id. A state with the content of the one before is no new
    version; empty text equals null. Rows without reviewer, product or time are left out.
    """
    text = lambda c: F.when(F.col(c) != "", F.col(c)).alias(c)
    shared = [*KEY, F.col("unixReviewTime").cast("long").alias("valid_from"), F.struct(
        F.col("overall").cast("int").alias("overall"), text("reviewText"), text("summary")).alias("state")]
    no = lambda kind: F.lit(None).cast(kind)
    order = lambda landed, name, line, row: F.struct(
        F.lit(landed).alias("landed"), name.alias("file_name"), line.cast("long").alias("line_no"),
        row.cast("long").alias("review_id")).alias("order")
    states = stored.select(*shared, order(False, no("string"), no("long"), F.col("review_id"))).union(
        landed.select(*shared, order(True, F.col("file_name"), F.col("line_no"), no("long"))))
    states = (states.dropna(subset=[*KEY, "valid_from"]).groupBy(*KEY, "valid_from")
                    .agg(F.max_by("state", "order").alias("state")))
    by_time = Window.partitionBy(*KEY).orderBy("valid_from")
    changed = states.withColumn("before", F.lag("state").over(by_time)).where("not (state <=> before)")
    return changed.select(
        *KEY, F.row_number().over(by_time).alias("version"), *[F.col(f"state.{c}").alias(c) for c in CONTENT],
        "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))
