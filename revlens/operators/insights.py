"""Reports on the best model's scored rows, optionally joined to reviews.

`rows` is a scored table restricted to one model (see
evaluate.best_model_rows); `reviews` is a distinct review table. Joins are on
review_id, which is unique on both sides after de-duplication, so they do not
skew even when one product holds a large share of the reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.numeric import round_half_even
from revlens.functions.text import clean_text, label_name, snippet
from revlens.operators.combine import attach_row


def _label():
    return F.col("sentiment_label").cast("double")


def _pred():
    return F.col("prediction").cast("double")


def actual_vs_predicted(rows: DataFrame) -> DataFrame:
    """Two rows, one per class: rows labelled and rows predicted as it."""
    y, p = _label(), _pred()
    agg = rows.agg(F.count_if(y == 0).alias("a0"), F.count_if(p == 0).alias("p0"),
                   F.count_if(y == 1).alias("a1"), F.count_if(p == 1).alias("p1"))
    cells = F.array(
        F.struct(F.lit(0).alias("class"), F.lit("Negative").alias("class_name"),
                 F.col("a0").alias("actual_count"), F.col("p0").alias("predicted_count")),
        F.struct(F.lit(1).alias("class"), F.lit("Positive").alias("class_name"),
                 F.col("a1").alias("actual_count"), F.col("p1").alias("predicted_count")),
    )
    return agg.select(F.inline(cells))


def misclassified_count(rows: DataFrame, best: DataFrame) -> DataFrame:
    """One row: the model and its number of wrong predictions."""
    n = rows.agg(F.count_if(_label() != _pred()).alias("n_misclassified"))
    return with_model_name(best, n, "model", ["n_misclassified"])


def with_model_name(best: DataFrame, agg: DataFrame, name: str, cols: list[str]) -> DataFrame:
    """Attach the best model's name to a one-row aggregate."""
    return attach_row(best.select(F.col("best_model").alias(name)), agg).select(name, *cols)


def predicted_share(rows: DataFrame) -> DataFrame:
    """pct_positive and pct_negative; both null when there are no rows."""
    p = _pred()
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(p == 1).alias("n1"),
                   F.count_if(p == 0).alias("n0"))
    n = F.col("n").cast("double")
    return agg.select(
        F.when(F.col("n") > 0, F.col("n1") * 100.0 / n).alias("pct_positive"),
        F.when(F.col("n") > 0, F.col("n0") * 100.0 / n).alias("pct_negative"))


def with_review_fields(rows: DataFrame, reviews: DataFrame, cols: list[str],
                       how: str = "inner") -> DataFrame:
    """Adds review columns to scored rows by review_id."""
    return rows.join(reviews.select("review_id", *cols), "review_id", how)


def product_sentiment(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product: Review_Count, mean 0/1 prediction and mean rating."""
    j = with_review_fields(rows, reviews, ["asin", "overall"]).where(F.col("asin").isNotNull())
    return j.groupBy("asin").agg(
        F.count(F.lit(1)).alias("Review_Count"),
        round_half_even(F.avg(_pred()), 3).alias("Avg_Predicted_Sentiment"),
        round_half_even(F.avg("overall"), 3).alias("Avg_Rating"))


def first_products(product_table: DataFrame, n: int = 10) -> DataFrame:
    """The n smallest product ids, a listing by id with positions 1..n."""
    top = product_table.orderBy("asin").limit(n)
    return top.select(F.row_number().over(Window.orderBy("asin")).cast("int").alias("position"),
                      "*").orderBy("position")


def _corr(x, y):
    """Population Pearson correlation; null when either side is constant or
    there are fewer than two rows."""
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    return F.when((F.count(x) >= 2) & (sx > 0) & (sy > 0), F.covar_pop(x, y) / (sx * sy))


def rating_prediction_corr(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """n_rows and the rating/prediction correlation over rated rows."""
    j = with_review_fields(rows, reviews, ["overall"]).where(F.col("overall").isNotNull())
    x = F.col("overall").cast("double")
    return j.agg(F.count(F.lit(1)).alias("n_rows"), _corr(x, _pred()).alias("correlation"))


def rating_prediction_crosstab(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per star rating: rows predicted negative and positive."""
    j = with_review_fields(rows, reviews, ["overall"]).where(F.col("overall").isNotNull())
    p = _pred()
    return j.groupBy("overall").agg(F.count_if(p == 0).alias("predicted_negative"),
                                    F.count_if(p == 1).alias("predicted_positive")).orderBy("overall")


def misclassified_examples(rows: DataFrame, reviews: DataFrame, n: int = 3,
                           width: int = 100) -> DataFrame:
    """The n errors with the smallest review_id, with names, rating and a
    snippet of the cleaned text.

    `reviews` may hold copies: the n rows are chosen first, and only their
    reviews are read and de-duplicated (a broadcast semi-join of n ids)."""
    errs = rows.where(_label() != _pred()).orderBy("review_id").limit(n)
    cols = ["overall", "summary", "reviewText"]
    mine = (reviews.join(F.broadcast(errs.select("review_id")), "review_id", "left_semi")
                   .select("review_id", *cols).distinct())
    j = with_review_fields(errs, mine, cols, "left")
    text = clean_text(F.concat_ws(" ", "summary", "reviewText"))
    return j.select("review_id", label_name(_label()).alias("actual"),
                    label_name(_pred()).alias("predicted"), "overall",
                    snippet(text, width).alias("snippet")).orderBy("review_id")


def insight_summary(rows: DataFrame, reviews: DataFrame, best: DataFrame) -> DataFrame:
    """best_model, n_rows, misclassified, correlation, pct_positive, pct_negative."""
    j = with_review_fields(rows, reviews, ["overall"], "left")
    x = F.col("overall").cast("double")
    p_rated = F.when(x.isNotNull(), _pred())
    p = _pred()
    agg = j.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(_label() != p).alias("misclassified"),
        _corr(x, p_rated).alias("correlation"),
        F.count_if(p == 1).alias("_n1"), F.count_if(p == 0).alias("_n0"))
    n = F.col("n_rows").cast("double")
    agg = agg.select("n_rows", "misclassified", "correlation",
                     F.when(F.col("n_rows") > 0, F.col("_n1") * 100.0 / n).alias("pct_positive"),
                     F.when(F.col("n_rows") > 0, F.col("_n0") * 100.0 / n).alias("pct_negative"))
    return with_model_name(best, agg, "best_model",
                    ["n_rows", "misclassified", "correlation", "pct_positive", "pct_negative"])


def scored_export(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Columns handed to downstream consumers of the best model's scores."""
    j = with_review_fields(rows, reviews, ["asin", "overall"], "left")
    return j.select("review_id", "asin", "overall", "sentiment_label", "prediction",
                    F.element_at("probability", 2).alias("prob_positive"))
