"""What sets a product's negative reviews apart, and when its reception turned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import epoch_to_date, month_start
from revlens.functions.numeric import round_half_even
from revlens.sources.storage import stored

PHRASES = 5
LEAST_REVIEWS = 2
# Phrases of products that are sent to every task; more are joined by shuffling.
MOST_BROADCAST = 1_000_000


def _phrases(reviews: DataFrame) -> DataFrame:
    """(asin, phrase): the distinct two-word phrases of each review, from its words w."""
    n = F.greatest(F.size("w") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("w", F.lit(1), n), F.slice("w", F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))
    return reviews.select("asin", F.explode(F.array_distinct(pairs)).alias("phrase"))


def complaint_phrases(docs: DataFrame, words: str = "words", most: int = PHRASES) -> DataFrame:
    """Per product, the two-word phrases that are most typical of its negative reviews.

    docs has asin, sentiment_label and a list of words; empty words are skipped. A phrase
    scores its negative reviews times the log of how much more often it occurs in
    them than in all reviews. Phrases of fewer than two negative reviews don't count.
    Negative reviews are few, so their phrases are found first; of the other
    reviews, only those phrases are counted.
    """
    known = stored(docs.where(F.col("asin").isNotNull()).select(
        "asin", (F.col("sentiment_label") == 0).alias("negative"), F.filter(words, lambda w: w != "").alias("w")))
    complaints = stored(_phrases(known.where("negative")).groupBy("asin", "phrase")
                        .agg(F.count(F.lit(1)).alias("negative_reviews"))
                        .where(F.col("negative_reviews") >= LEAST_REVIEWS))
    small = complaints.count() <= MOST_BROADCAST
    sought = complaints.select("asin", "phrase")
    others = (_phrases(known.where("not negative")).join(F.broadcast(sought) if small else sought, ["asin", "phrase"])
              .groupBy("asin", "phrase").agg(F.count(F.lit(1)).alias("other_reviews")))
    counts = complaints.join(others, ["asin", "phrase"], "left").withColumn(
        "all_reviews", F.col("negative_reviews") + F.coalesce("other_reviews", F.lit(0)))
    totals = known.groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.count_if("negative").alias("r"))
    a, c = F.col("negative_reviews").cast("double"), F.col("all_reviews")
    scored = counts.join(totals, "asin").withColumn(
        "score", round_half_even(a * F.log(a * F.col("n") / (F.col("r").cast("double") * c)), 6)).where("score > 0")
    best = Window.partitionBy("asin").orderBy(F.desc("score"), F.desc("negative_reviews"), "phrase")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most).select(
        "asin", "rank", "phrase", "score", "negative_reviews", "all_reviews")


def turning_points(labelled: DataFrame) -> DataFrame:
    """Per product, the month that best parts its earlier reviews from its later ones.

    surplus is the number of positive reviews before that month beyond what the
    product's overall share would give; its absolute value is the greatest of all
    months, the earliest one if several tie. Only products with reviews in
    two or more months and of both labels have a row.
    """
    y = F.col("sentiment_label")
    months = (labelled.where(F.col("asin").isNotNull() & F.col("unixReviewTime").isNotNull())
              .groupBy("asin", month_start(epoch_to_date("unixReviewTime")).alias("month"))
              .agg(F.count_if(y == 1).alias("p"), F.count_if(y == 0).alias("n")))
    product = Window.partitionBy("asin")
    earlier = product.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    split = months.select("asin", "month", F.sum("p").over(earlier).alias("p1"), F.sum("n").over(earlier).alias("n1"),
                          F.sum("p").over(product).alias("p"), F.sum("n").over(product).alias("n"))
    split = split.where("p1 is not null and p > 0 and n > 0").select(
        "asin", "month", "p1", "n1", (F.col("p") - F.col("p1")).alias("p2"), (F.col("n") - F.col("n1")).alias("n2"))
    whole = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(18,0)")
    split = split.withColumn("gap", whole("p1", "n2") - whole("p2", "n1"))
    turn = split.groupBy("asin").agg(F.max_by(
        F.struct("month", "p1", "n1", "p2", "n2", "gap"), F.struct(F.abs("gap"), -F.unix_date("month"))).alias("t"))
    before, after = F.col("t.p1") + F.col("t.n1"), F.col("t.p2") + F.col("t.n2")
    return turn.select(
        "asin", F.col("t.month").alias("turning_month"), before.alias("n_before"), after.alias("n_after"),
        (100.0 * F.col("t.p1") / before).alias("pct_positive_before"),
        (100.0 * F.col("t.p2") / after).alias("pct_positive_after"),
        (F.col("t.gap").cast("double") / (before + after)).alias("surplus"))
