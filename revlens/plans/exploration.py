"""Jobs that describe the labelled reviews: class balance, ratings, trend
and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import explore, features, prepare, products
from revlens.plans import sql_fragments as _q
from revlens.sources import tables


def _labelled(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return prepare.labelled_reviews(tables.reviews(spark, data_dir), columns)


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews per sentiment and star rating."""
    return explore.sentiment_by_rating(_labelled(spark, data_dir))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews per sentiment class, both classes always present."""
    return explore.sentiment_counts(_labelled(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews per star rating."""
    return explore.rating_histogram(_labelled(spark, data_dir))


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, percentage and rank of usable reviews per sentiment (the pie chart)."""
    return explore.sentiment_share(_labelled(spark, data_dir))


def rating_sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rating by sentiment, zero-filled."""
    return explore.rating_sentiment_crosstab(_labelled(spark, data_dir))


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews per UTC calendar month (the review trend), no gap filling."""
    return explore.monthly_volume(_labelled(spark, data_dir, "unixReviewTime"))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly negative and positive counts with the positive share."""
    return explore.monthly_sentiment_trend(_labelled(spark, data_dir, "unixReviewTime"))


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: review count, mean rating and mean label (3 places)."""
    return explore.product_review_stats(_labelled(spark, data_dir, "asin"))


def sentiment_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the month in which its reception turned most."""
    return products.turning_points(_labelled(spark, data_dir, "asin", "unixReviewTime"))


def product_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the two-word phrases that set its negative reviews apart."""
    docs = prepare.documents(tables.reviews(spark, data_dir), keep=("asin",))
    return products.complaint_phrases(features.with_tokens(docs))


# Expected-result SQL (DuckDB) for tests: what each job returns, over the raw tables.


_BASE = "WITH " + ", ".join([_q.DISTINCT_REVIEWS, _q.USABLE, _q.LABELLED]) + " "
_MONTH = "CAST(date_trunc('month', " + _q.epoch_date_sql("unixReviewTime") + ") AS DATE)"

SENTIMENT_BY_RATING_SQL = _BASE + "SELECT sentiment_text, overall, count(*) AS n FROM l GROUP BY ALL"

SENTIMENT_COUNTS_SQL = (
    _BASE + "SELECT k.sentiment_label, k.sentiment_text, count(l.review_id) AS n FROM "
    "(VALUES (0, 'Negative'), (1, 'Positive')) AS k(sentiment_label, sentiment_text) "
    "LEFT JOIN l ON l.sentiment_label = k.sentiment_label GROUP BY ALL")

RATING_HISTOGRAM_SQL = _BASE + "SELECT overall, count(*) AS n FROM l GROUP BY overall"

SENTIMENT_SHARE_SQL = (
    _BASE + "SELECT sentiment_text, n, round_even(n * 100.0 / sum(n) OVER (), 1) AS pct, "
    "CAST(row_number() OVER (ORDER BY n DESC, sentiment_text) AS INTEGER) AS rank "
    "FROM (SELECT sentiment_text, count(*) AS n FROM l GROUP BY sentiment_text)")

RATING_SENTIMENT_CROSSTAB_SQL = (
    _BASE + "SELECT overall, count(*) FILTER (WHERE sentiment_label = 0) AS \"Negative\", "
    "count(*) FILTER (WHERE sentiment_label = 1) AS \"Positive\" FROM l GROUP BY overall")

MONTHLY_VOLUME_SQL = (
    _BASE + "SELECT " + _MONTH + " AS month, count(*) AS n FROM l WHERE unixReviewTime IS NOT NULL GROUP BY 1")

MONTHLY_SENTIMENT_TREND_SQL = (
    _BASE + "SELECT month, negative, positive, positive * 100.0 / (negative + positive) AS pct_positive FROM "
    "(SELECT " + _MONTH + " AS month, count(*) FILTER (WHERE sentiment_label = 0) AS negative, "
    "count(*) FILTER (WHERE sentiment_label = 1) AS positive FROM l WHERE unixReviewTime IS NOT NULL GROUP BY 1)")

PRODUCT_REVIEW_STATS_SQL = (
    _BASE + "SELECT asin, count(*) AS review_count, round_even(avg(overall) * 1000, 0) / 1000 AS avg_rating, "
    "round_even(avg(sentiment_label) * 1000, 0) / 1000 AS avg_label FROM l WHERE asin IS NOT NULL GROUP BY asin")
