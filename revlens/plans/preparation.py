"""Jobs that load, check, de-duplicate, filter, label and clean reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import clean_text
from revlens.operators import cores, prepare, quality
from revlens.plans import sql_fragments as _q
from revlens.sources import storage, tables


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the raw review table: position, name, Spark SQL
    type, and the table's row and column counts."""
    df = tables.reviews(spark, data_dir)
    cols = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"),
                 F.lit(dtype).alias("data_type"))
        for i, (name, dtype) in enumerate(df.dtypes)])
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(cols), "row_count",
                          F.lit(len(df.columns)).alias("column_count"))


def preview_reviews(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n distinct records with the smallest review_id, untruncated.

    The n ids are found first (a distributed top-n over distinct ids), and
    only their rows are de-duplicated, instead of the whole table."""
    reviews = tables.reviews(spark, data_dir)
    ids = reviews.select("review_id").distinct().orderBy("review_id").limit(n)
    return (reviews.join(F.broadcast(ids), "review_id", "left_semi").distinct()
                   .orderBy("review_id"))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review table with one row per review_id; read it back."""
    out = storage.job_dir(spark, data_dir, "tables", "reviews_distinct")
    return storage.write_table(prepare.distinct_records(tables.reviews(spark, data_dir)), out)


def five_core_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the largest part of the reviews in which every reviewer and every
    product keeps at least five reviews, with both counts."""
    reviews = prepare.distinct_records(tables.reviews(spark, data_dir), ["asin", "reviewerID"])
    core = cores.with_counts(cores.k_core(reviews, 5), {"reviewerID": "reviewer_reviews", "asin": "product_reviews"})
    out = storage.job_dir(spark, data_dir, "tables", "reviews_five_core")
    return storage.write_table(core.select("review_id", "asin", "reviewerID", "reviewer_reviews", "product_reviews"), out)


def date_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values of each date column of reviews and messages can be read, and what time they cover."""
    reviews, texts = tables.reviews(spark, data_dir), tables.incoming_texts(spark, data_dir)
    columns = [(f"reviews.{name}", prepare.distinct_records(reviews, [name]), name)
               for name in ("reviewTime", "unixReviewTime")]
    columns += [(f"incoming_texts.{name}", texts, name) for name in ("sent_at", "received_at")]
    return prepare.date_profile(columns)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews with a rating and a non-empty body and headline."""
    df = prepare.drop_incomplete(tables.reviews(spark, data_dir))
    return prepare.distinct_records(df, ["overall", "reviewText", "summary"])


def drop_neutral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete distinct reviews rated 1-2 or 4-5 (ratings are not range-checked)."""
    return prepare.usable_reviews(tables.reviews(spark, data_dir), ["overall"])


def full_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline, one space and body of each usable review."""
    df = prepare.usable_reviews(tables.reviews(spark, data_dir), ["summary", "reviewText"])
    return df.select("review_id", prepare.full_review().alias("fullReview"))


def label_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews with their 0/1 label and its name."""
    df = prepare.labelled_reviews(tables.reviews(spark, data_dir))
    return df.select("review_id", "overall", "sentiment_label", "sentiment_text")


def prepare_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared review table (text combined, labelled, dated)."""
    out = storage.job_dir(spark, data_dir, "tables", "reviews_prepared")
    return storage.write_table(prepare.prepared_reviews(tables.reviews(spark, data_dir)), out)


def review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC date and month of each review's epoch seconds, and its parsed text date."""
    return prepare.review_dates(tables.reviews(spark, data_dir))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned combined text of each usable review (never null)."""
    df = prepare.usable_reviews(tables.reviews(spark, data_dir), ["summary", "reviewText"])
    return df.select("review_id", clean_text(prepare.full_review()).alias("cleanedText"))


def cleanable_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents: usable reviews whose cleaned text is not empty, with labels."""
    return prepare.documents(tables.reviews(spark, data_dir))


def review_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine check counts of the raw review table; read them back."""
    out = storage.job_dir(spark, data_dir, "tables", "review_quality_checks")
    checks = quality.review_quality_checks(tables.reviews(spark, data_dir))
    return storage.write_table(checks.coalesce(1), out)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts from the raw table down to the training and test rows."""
    reviews = tables.reviews(spark, data_dir).select(
        "review_id", "overall", "reviewText", "summary")
    return quality.cleaning_funnel(reviews)


# Expected-result SQL (DuckDB) for tests: what each job returns, over the raw tables.


_BASE = "WITH " + ", ".join([_q.DISTINCT_REVIEWS, _q.USABLE, _q.LABELLED]) + " "

DATASET_OVERVIEW_SQL = (
    "SELECT CAST(position AS INTEGER) AS position, column_name, data_type, "
    "(SELECT count(*) FROM reviews) AS row_count, CAST(10 AS INTEGER) AS column_count FROM (VALUES "
    "(1, 'review_id', 'bigint'), (2, 'asin', 'string'), (3, 'helpful', 'string'), (4, 'overall', 'int'), "
    "(5, 'reviewText', 'string'), (6, 'reviewTime', 'string'), (7, 'reviewerID', 'string'), "
    "(8, 'reviewerName', 'string'), (9, 'summary', 'string'), (10, 'unixReviewTime', 'bigint')) "
    "AS c(position, column_name, data_type)")

PREVIEW_REVIEWS_SQL = "WITH " + _q.DISTINCT_REVIEWS + " SELECT * FROM r ORDER BY review_id LIMIT 10"

DEDUPE_REVIEWS_SQL = "WITH " + _q.DISTINCT_REVIEWS + " SELECT * FROM r"

DROP_INCOMPLETE_SQL = (
    "WITH " + _q.DISTINCT_REVIEWS + " SELECT review_id, overall, reviewText, summary FROM r "
    "WHERE overall IS NOT NULL AND reviewText IS NOT NULL AND reviewText <> '' "
    "AND summary IS NOT NULL AND summary <> ''")

DROP_NEUTRAL_SQL = _BASE + "SELECT review_id, overall FROM u"

FULL_REVIEW_SQL = _BASE + "SELECT review_id, summary || ' ' || reviewText AS fullReview FROM u"

LABEL_REVIEWS_SQL = _BASE + "SELECT review_id, overall, sentiment_label, sentiment_text FROM l"

PREPARE_LABELLED_REVIEWS_SQL = (
    _BASE + "SELECT review_id, asin, overall, reviewerID, summary || ' ' || reviewText AS fullReview, "
    "sentiment_label, sentiment_text, " + _q.epoch_date_sql("unixReviewTime") + " AS review_date FROM l")

REVIEW_DATES_SQL = (
    "WITH " + _q.DISTINCT_REVIEWS + " SELECT review_id, " + _q.epoch_date_sql("unixReviewTime")
    + " AS review_date, CAST(date_trunc('month', " + _q.epoch_date_sql("unixReviewTime")
    + ") AS DATE) AS review_month, CASE WHEN regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}') "
    "THEN CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) END AS text_date FROM r")

CLEAN_REVIEW_TEXT_SQL = (
    _BASE + "SELECT review_id, " + _q.clean_sql("summary || ' ' || reviewText") + " AS cleanedText FROM u")

CLEANABLE_REVIEWS_SQL = _q.DOC_TEXT + "SELECT review_id, sentiment_label, cleanedText FROM d"

REVIEW_QUALITY_CHECKS_SQL = (
    "WITH " + _q.DISTINCT_REVIEWS + ", x AS (SELECT "
    "(SELECT count(*) FROM reviews) - (SELECT count(*) FROM r) AS repeated_rows, "
    "count(*) FILTER (WHERE overall IS NULL) AS null_rating, "
    "count(*) FILTER (WHERE overall < 1 OR overall > 5) AS rating_out_of_range, "
    "count(*) FILTER (WHERE reviewText IS NULL OR reviewText = '') AS missing_text, "
    "count(*) FILTER (WHERE summary IS NULL OR summary = '') AS missing_summary, "
    "count(*) FILTER (WHERE asin IS NULL) AS null_asin, "
    "count(*) FILTER (WHERE reviewerID IS NULL) AS null_reviewer, "
    "count(*) FILTER (WHERE unixReviewTime IS NULL) AS null_epoch, "
    "count(*) FILTER (WHERE reviewTime IS NOT NULL AND unixReviewTime IS NOT NULL AND "
    "(NOT regexp_full_match(reviewTime, '[0-9]{1,2} [0-9]{1,2}, [0-9]{4}') "
    "OR try_strptime(reviewTime, '%m %d, %Y') IS NULL "
    "OR CAST(try_strptime(reviewTime, '%m %d, %Y') AS DATE) <> " + _q.epoch_date_sql("unixReviewTime") + ")) AS date_mismatch "
    "FROM r) "
    "SELECT name AS \"check\", CAST(n AS BIGINT) AS n_rows FROM x UNPIVOT (n FOR name IN "
    "(repeated_rows, null_rating, rating_out_of_range, missing_text, missing_summary, null_asin, "
    "null_reviewer, null_epoch, date_mismatch))")

CLEANING_FUNNEL_SQL = (
    "WITH " + ", ".join([_q.DISTINCT_REVIEWS, _q.USABLE, _q.LABELLED, _q.DOCS]) + " SELECT "
    "(SELECT count(*) FROM reviews) AS raw_rows, (SELECT count(*) FROM r) AS distinct_reviews, "
    "(SELECT count(*) FROM r WHERE overall IS NOT NULL AND reviewText IS NOT NULL AND reviewText <> '' "
    "AND summary IS NOT NULL AND summary <> '') AS after_incomplete, "
    "(SELECT count(*) FROM u) AS after_neutral, (SELECT count(*) FROM d) AS after_empty_text, "
    "(SELECT count(*) FROM d WHERE " + _q.TRAIN + ") AS train_rows, "
    "(SELECT count(*) FROM d WHERE NOT " + _q.TRAIN + ") AS test_rows")
