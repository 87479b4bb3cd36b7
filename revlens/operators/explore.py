"""Exploration aggregates over labelled reviews (sentiment_label, overall,
unixReviewTime, asin). All are partial/final hash aggregates; the inputs of
windows here are already-aggregated rows whose count is fixed by the number
of classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import epoch_to_date, month_start
from revlens.functions.numeric import round_half_even


def sentiment_by_rating(labelled: DataFrame) -> DataFrame:
    """Rows per sentiment and rating, by rating."""
    return (labelled.groupBy("sentiment_text", "overall")
                    .agg(F.count(F.lit(1)).alias("n")).orderBy("overall", "sentiment_text"))


def sentiment_counts(labelled: DataFrame) -> DataFrame:
    """Both classes, always, with n 0 when absent."""
    y = F.col("sentiment_label")
    agg = labelled.agg(F.count_if(y == 0).alias("n0"), F.count_if(y == 1).alias("n1"))
    rows = F.array(
        F.struct(F.lit(0).alias("sentiment_label"), F.lit("Negative").alias("sentiment_text"), F.col("n0").alias("n")),
        F.struct(F.lit(1).alias("sentiment_label"), F.lit("Positive").alias("sentiment_text"), F.col("n1").alias("n")),
    )
    return agg.select(F.inline(rows))


def rating_histogram(labelled: DataFrame) -> DataFrame:
    """Rows per rating, by rating."""
    return labelled.groupBy("overall").agg(F.count(F.lit(1)).alias("n")).orderBy("overall")


def sentiment_share(labelled: DataFrame) -> DataFrame:
    """n and pct (1 decimal, half to even) per class, ranked by n."""
    counts = labelled.groupBy("sentiment_text").agg(F.count(F.lit(1)).alias("n"))
    # `counts` holds one row per sentiment class, so these windows see at most
    # a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("sentiment_text")))
    return counts.select("sentiment_text", "n",
                         round_half_even(F.col("n") * 100.0 / total, 1).alias("pct"),
                         rank.cast("int").alias("rank")).orderBy("rank")


def rating_sentiment_crosstab(labelled: DataFrame) -> DataFrame:
    """Per rating: Negative and Positive row counts."""
    y = F.col("sentiment_label")
    return labelled.groupBy("overall").agg(F.count_if(y == 0).alias("Negative"),
                                           F.count_if(y == 1).alias("Positive")).orderBy("overall")


def _with_month(labelled: DataFrame) -> DataFrame:
    return (labelled.where(F.col("unixReviewTime").isNotNull())
                    .withColumn("month", month_start(epoch_to_date("unixReviewTime"))))


def monthly_volume(labelled: DataFrame) -> DataFrame:
    """Rows per UTC month of unixReviewTime (undated rows dropped)."""
    return _with_month(labelled).groupBy("month").agg(F.count(F.lit(1)).alias("n")).orderBy("month")


def monthly_sentiment_trend(labelled: DataFrame) -> DataFrame:
    """Per month: negative, positive and the positive share."""
    y = F.col("sentiment_label")
    agg = _with_month(labelled).groupBy("month").agg(
        F.count_if(y == 0).alias("negative"), F.count_if(y == 1).alias("positive"))
    return agg.withColumn(
        "pct_positive", F.col("positive") * 100.0 / (F.col("negative") + F.col("positive"))).orderBy("month")


def product_review_stats(labelled: DataFrame) -> DataFrame:
    """Per product: count, mean rating and mean label (3 places, half to even).
    A hot product is combined map-side before the shuffle."""
    return (labelled.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        round_half_even(F.avg("overall"), 3).alias("avg_rating"),
        round_half_even(F.avg("sentiment_label"), 3).alias("avg_label")))
