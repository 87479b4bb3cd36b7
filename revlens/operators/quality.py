"""Data-quality checks and the cleaning funnel, each in one pass over the
raw reviews: one aggregate by review_id that counts copies, then one global
aggregate of conditional counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import epoch_to_date, parse_review_time
from revlens.functions.text import clean_text
from revlens.operators.prepare import is_complete, is_polar
from revlens.operators.split import is_train

QUALITY_CHECKS = (
    "repeated_rows", "null_rating", "rating_out_of_range", "missing_text",
    "missing_summary", "null_asin", "null_reviewer", "null_epoch", "date_mismatch",
)


def _per_record(reviews: DataFrame, flags: dict) -> DataFrame:
    """One row per review_id with boolean flags and its number of stored
    copies. Flags are computed row by row before de-duplication (copies
    share them), so the aggregate groups by the id and a few booleans
    instead of by long text."""
    cols = [v.alias(k) for k, v in flags.items()]
    return (reviews.select("review_id", *cols)
                   .groupBy("review_id", *flags).agg(F.count(F.lit(1)).alias("_copies")))


def _missing(c: str):
    return F.col(c).isNull() | (F.col(c) == "")


def review_quality_checks(reviews: DataFrame) -> DataFrame:
    """(check, n_rows) for all nine checks, 0 when none fail."""
    r = F.col("overall")
    text_date = parse_review_time("reviewTime")
    mismatch = (F.col("reviewTime").isNotNull() & F.col("unixReviewTime").isNotNull()
                & (text_date.isNull() | (text_date != epoch_to_date("unixReviewTime"))))
    flags = {
        "null_rating": r.isNull(),
        "rating_out_of_range": r.isNotNull() & ((r < 1) | (r > 5)),
        "missing_text": _missing("reviewText"),
        "missing_summary": _missing("summary"),
        "null_asin": F.col("asin").isNull(),
        "null_reviewer": F.col("reviewerID").isNull(),
        "null_epoch": F.col("unixReviewTime").isNull(),
        "date_mismatch": mismatch,
    }
    d = _per_record(reviews, flags)
    agg = d.agg((F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"),
                *[F.count_if(F.col(k)).alias(k) for k in flags])
    rows = F.array(*[F.struct(F.lit(c).alias("check"),
                              F.coalesce(F.col(c), F.lit(0)).cast("long").alias("n_rows"))
                     for c in QUALITY_CHECKS])
    return agg.select(F.inline(rows))


def cleaning_funnel(reviews: DataFrame) -> DataFrame:
    """Row counts from the raw table down to training and test rows. Text is
    cleaned only for rows that pass the earlier stages."""
    complete = is_complete()
    usable = complete & is_polar()
    doc = usable & (clean_text(F.concat_ws(" ", "summary", "reviewText")) != "")
    d = _per_record(reviews, {"c": complete, "u": usable, "d": doc, "t": is_train()})
    return d.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_reviews"),
        F.count_if("c").alias("after_incomplete"),
        F.count_if("u").alias("after_neutral"),
        F.count_if("d").alias("after_empty_text"),
        F.count_if(F.col("d") & F.col("t")).alias("train_rows"),
        F.count_if(F.col("d") & ~F.col("t")).alias("test_rows"),
    )
