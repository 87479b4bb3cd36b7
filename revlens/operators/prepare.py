"""Loading, filtering and labelling reviews.

Column names and thresholds are parameters; the defaults are the review
export's names and the 1-2 negative / 4-5 positive star split.

Repeated rows of the review table are exact copies of one record, so
de-duplication is a hash `distinct()` over the columns a job needs, taken
after row filters (which copies pass or fail together). That avoids the
sort-based aggregate that `dropDuplicates` plans for string columns, and
shuffles only the selected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.dates import epoch_to_date, month_start, parse_review_time
from revlens.functions.text import clean_text, label_name

NEGATIVE_MAX = 2
POSITIVE_MIN = 4


def distinct_records(df: DataFrame, columns=None, key: str = "review_id") -> DataFrame:
    """One row per record: the key plus `columns` (all when None), with
    copies collapsed."""
    if columns is not None:
        df = df.select(key, *[c for c in columns if c != key])
    return df.distinct()


def is_complete(rating: str = "overall", body: str = "reviewText",
                headline: str = "summary"):
    """Rating present, body and headline neither null nor empty (white-space
    only text passes)."""
    b, h = F.col(body), F.col(headline)
    return (F.col(rating).isNotNull() & b.isNotNull() & (b != "")
            & h.isNotNull() & (h != ""))


def is_polar(rating: str = "overall", negative_max: int = NEGATIVE_MAX,
             positive_min: int = POSITIVE_MIN):
    """Rating clearly negative or positive (3 is neutral)."""
    r = F.col(rating)
    return (r <= negative_max) | (r >= positive_min)


def drop_incomplete(df: DataFrame, rating="overall", body="reviewText",
                    headline="summary") -> DataFrame:
    """Keeps rows with a rating and a non-empty body and headline."""
    return df.where(is_complete(rating, body, headline))


def drop_neutral(df: DataFrame, rating="overall", negative_max=NEGATIVE_MAX,
                 positive_min=POSITIVE_MIN) -> DataFrame:
    """Keeps rows rated at most negative_max or at least positive_min."""
    return df.where(is_polar(rating, negative_max, positive_min))


def usable_reviews(reviews: DataFrame, columns=("overall",)) -> DataFrame:
    """Distinct reviews that are complete and not neutral, with `columns`."""
    return distinct_records(drop_neutral(drop_incomplete(reviews)), columns)


def full_review(headline="summary", body="reviewText"):
    """Headline, one space, body; nothing else changes."""
    return F.concat_ws(" ", F.col(headline), F.col(body))


def sentiment_label(rating: str = "overall", negative_max: int = NEGATIVE_MAX):
    """0 when the rating is at most negative_max, else 1."""
    return F.when(F.col(rating) <= negative_max, F.lit(0)).otherwise(F.lit(1)).cast("int")


def with_labels(df: DataFrame, rating="overall", negative_max=NEGATIVE_MAX) -> DataFrame:
    """Adds sentiment_label and sentiment_text."""
    return (df.withColumn("sentiment_label", sentiment_label(rating, negative_max))
              .withColumn("sentiment_text", label_name("sentiment_label")))


def labelled_reviews(reviews: DataFrame, columns=("overall",)) -> DataFrame:
    """Usable reviews with their binary label and its name."""
    cols = list(dict.fromkeys(["overall", *columns]))
    return with_labels(usable_reviews(reviews, cols))


def prepared_reviews(reviews: DataFrame) -> DataFrame:
    """Usable reviews with combined text, label, label name and UTC date."""
    df = usable_reviews(reviews, ["asin", "overall", "reviewerID", "summary",
                                  "reviewText", "unixReviewTime"])
    df = with_labels(df)
    return df.select("review_id", "asin", "overall", "reviewerID",
                     full_review().alias("fullReview"), "sentiment_label",
                     "sentiment_text", epoch_to_date("unixReviewTime").alias("review_date"))


def non_empty(c) -> F.Column:
    """A generator of zero or one value: c when it is not the empty string.

    Exploding it filters rows on an expensive expression while evaluating
    the expression once; a Filter on the projected column would be pushed
    below the projection and evaluate it twice.
    """
    return F.explode(F.filter(F.array(c), lambda x: x != ""))


def documents(reviews: DataFrame, keep=()) -> DataFrame:
    """Usable reviews whose cleaned text is not empty, with their label:
    the rows that features and models use (review_id, sentiment_label,
    cleanedText and any `keep` columns).

    Copies are dropped before the text is cleaned, so each text is cleaned once
    and the shuffle spreads the work."""
    columns = dict.fromkeys(["overall", "summary", "reviewText", *keep])
    return usable_reviews(reviews, list(columns)).select(
        "review_id", sentiment_label().alias("sentiment_label"), *keep,
        non_empty(clean_text(full_review())).alias("cleanedText"))


def day_of(df: DataFrame, column: str) -> F.Column:
    """A column's UTC date, by its type: text is parsed as a review date, numbers are
    epoch seconds, and dates and timestamps give theirs, whatever the session time zone."""
    kind = dict(df.dtypes)[column]
    if kind == "string":
        return parse_review_time(column)
    if kind == "timestamp":
        return epoch_to_date(F.unix_seconds(column))
    return F.to_date(column) if kind in ("date", "timestamp_ntz") else epoch_to_date(column)


def date_profile(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """How well date columns of several tables can be read, one row for each (name, table, column).

    n_rows, n_missing (nulls), n_unreadable (values that are no date of the
    years 1 to 9999), n_dates (distinct dates), first_date and last_date.
    """
    first, last = F.lit("0001-01-01").cast("date"), F.lit("9999-12-31").cast("date")
    read = None
    for name, df, column in columns:
        day = day_of(df, column)
        values = df.select(F.lit(name).alias("column_name"), F.col(column).isNull().alias("missing"),
                           F.when(day.between(first, last), day).alias("day"))
        read = values if read is None else read.union(values)
    days = read.groupBy("column_name", "missing", "day").agg(F.count(F.lit(1)).alias("n"))
    missing, day = F.col("missing"), F.col("day")
    count = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0))
    found = days.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), count(missing).alias("n_missing"),
        count(~missing & day.isNull()).alias("n_unreadable"), F.count("day").alias("n_dates"),
        F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    names = df.sparkSession.createDataFrame([(name,) for name, _, _ in columns], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["n_rows", "n_missing", "n_unreadable", "n_dates"])


def review_dates(reviews: DataFrame) -> DataFrame:
    """Per distinct review: UTC date, its month, and the parsed text date."""
    d = day_of(reviews, "unixReviewTime")
    return distinct_records(reviews, ["unixReviewTime", "reviewTime"]).select(
        "review_id", d.alias("review_date"), month_start(d).alias("review_month"),
        day_of(reviews, "reviewTime").alias("text_date"))
