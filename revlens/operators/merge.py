"""Upserting landed review records into the review table by natural key
(reviewerID, asin)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.tables import REVIEW_COLUMNS

KEY = ("reviewerID", "asin")
ID_SLOTS = 4096
_LOWEST = -(2 ** 63)


def _has_key() -> F.Column:
    return F.col("reviewerID").isNotNull() & F.col("asin").isNotNull()


def _latest_per_key(df: DataFrame, tiebreak: list[str], cols: list[str]) -> DataFrame:
    """For each key, the row with the greatest unixReviewTime (null lowest),
    then the greatest tiebreak columns. A max over a struct is a partial
    aggregate, so a hot key is combined map-side."""
    order = F.coalesce(F.col("unixReviewTime"), F.lit(_LOWEST))
    best = F.max(F.struct(order.alias("_t"), *[F.col(c) for c in tiebreak],
                          *[F.col(c).alias(f"v_{c}") for c in cols]))
    return df.groupBy(*KEY).agg(best.alias("b")).select(
        *KEY, *[F.col(f"b.{c}").alias(c) for c in tiebreak],
        *[F.col(f"b.v_{c}").alias(c) for c in cols if c not in KEY])


def _with_new_ids(records: DataFrame, next_id: int) -> DataFrame:
    """Add new_id: unique, at least next_id, and the same on every run.

    Files are spread over ID_SLOTS slots. Within its slot a record is numbered by
    the lines before it, and ids of different slots interleave, so no task has
    to order all files.
    """
    slot = F.pmod(F.xxhash64("file_name"), F.lit(ID_SLOTS))
    before = Window.partitionBy("slot").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = (records.groupBy("file_name").agg(F.max("line_no").alias("lines")).withColumn("slot", slot)
                    .select("file_name", "slot", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("before")))
    new_id = F.lit(next_id) + (F.col("before") + F.col("line_no")) * ID_SLOTS + F.col("slot")
    return records.join(files, "file_name").withColumn("new_id", new_id).drop("slot", "before")


def upsert_reviews(stored: DataFrame, records: DataFrame, next_id: int) -> DataFrame:
    """Merge records (file_name, line_no and review columns) into stored
    reviews (review_id and review columns; one row per review_id).

    Per key, each side keeps its latest row. A record replaces the stored row
    when its unixReviewTime is not null and not older, keeping the stored
    review_id; a record with a new key is inserted with a new id of next_id or
    more. Rows with a null key match nothing and pass through, records among
    them with new ids.
    """
    value_cols = list(REVIEW_COLUMNS)
    records = _with_new_ids(records, next_id)
    s = _latest_per_key(stored.where(_has_key()), ["review_id"], value_cols)
    r = _latest_per_key(records.where(_has_key()), ["file_name", "line_no"], [*value_cols, "new_id"])
    s_cols = {c: F.col(f"s.{c}") for c in value_cols}
    r_cols = {c: F.col(f"r.{c}") for c in value_cols}
    j = s.alias("s").join(r.alias("r"), list(KEY), "full_outer")
    take_record = F.col("r.file_name").isNotNull() & (
        F.col("s.review_id").isNull()
        | (F.col("r.unixReviewTime").isNotNull()
           & (F.col("s.unixReviewTime").isNull()
              | (F.col("r.unixReviewTime") >= F.col("s.unixReviewTime")))))
    merged = j.select(
        F.coalesce("s.review_id", "r.new_id").alias("review_id"),
        *[F.when(take_record, r_cols[c]).otherwise(s_cols[c]).alias(c)
          if c not in KEY else F.col(c) for c in value_cols])
    unmatched = records.where(~_has_key()).select(F.col("new_id").alias("review_id"), *value_cols)
    passthrough = stored.where(~_has_key()).select("review_id", *value_cols)
    return merged.unionByName(unmatched).unionByName(passthrough)
