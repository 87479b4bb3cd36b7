"""Jobs that evaluate and compare scored models (the model_scores table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.text import label_name
from revlens.operators import calibrate, evaluate, insights, prepare
from revlens.plans import sql_fragments as _q
from revlens.sources import storage, tables


_LABELS = ("sentiment_label", "prediction")


def scores(spark: SparkSession, data_dir: str, columns=_LABELS) -> DataFrame:
    """Distinct scored rows with (model, review_id) and `columns`; "score"
    stands for the class-1 raw score."""
    return evaluate.distinct_scores(tables.model_scores(spark, data_dir), columns)


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of correct predictions per model, with its row count."""
    c = evaluate.confusion_counts(scores(spark, data_dir))
    return c.select("model", F.col("n").alias("n_rows"),
                    ((F.col("tp0") + F.col("tp1")) / F.col("n")).alias("accuracy"))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 over both classes, per model."""
    return evaluate.metrics(scores(spark, data_dir)).select("model", "weighted_f1")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted precision over both classes, per model."""
    return evaluate.metrics(scores(spark, data_dir)).select("model", "weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted recall over both classes (equals accuracy), per model."""
    return evaluate.metrics(scores(spark, data_dir)).select("model", "weighted_recall")


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve of the class-1 raw score, per model."""
    return evaluate.auc_roc(scores(spark, data_dir, ("sentiment_label", "score")))


def choose_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, the probability from which predicting positive best separates both classes."""
    rows = tables.model_scores(spark, data_dir).select(
        "model", "review_id", "sentiment_label", F.try_element_at("probability", F.lit(2)).alias("score")).distinct()
    return evaluate.best_threshold(rows)


def calibrate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and probability, how often reviews scored like that really are positive."""
    rows = tables.model_scores(spark, data_dir).select(
        "model", "review_id", "sentiment_label", F.try_element_at("probability", F.lit(2)).alias("score")).distinct()
    return calibrate.calibrate(rows).withColumnRenamed("score", "prob_positive")


def approx_auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under an ROC curve reduced to about a thousand points, per model."""
    return evaluate.approx_auc_roc(scores(spark, data_dir, ("sentiment_label", "score")))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted class counts per model, all four cells present."""
    return evaluate.confusion_matrix(scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per model."""
    return evaluate.classification_report(scores(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison table: four count-based metrics and exact AUC per model."""
    return evaluate.model_comparison(scores(spark, data_dir, ("sentiment_label", "prediction", "score")))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the higher exact AUC; logistic regression on a tie or a null AUC."""
    return evaluate.select_best_model(auc_roc(spark, data_dir))


def misclassified_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored rows whose prediction differs from the true label, with class names."""
    m = evaluate.misclassified(scores(spark, data_dir))
    return m.select("model", "review_id", "sentiment_label", "prediction",
                    label_name(F.col("sentiment_label")).alias("actual"),
                    label_name(F.col("prediction")).alias("predicted"))


def prediction_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored row: predicted class name and its probability."""
    return evaluate.prediction_confidence(scores(spark, data_dir, ("prediction", "probability")))


# Reports on the best model's rows.

def _best(spark: SparkSession, data_dir: str, columns=_LABELS):
    """(rows of the best model with `columns`, one-row best-model table)."""
    best = evaluate.select_best_model(auc_roc(spark, data_dir))
    return evaluate.best_model_rows(scores(spark, data_dir, columns), best), best


def _reviews(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return prepare.distinct_records(tables.reviews(spark, data_dir), columns)


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and predicted row counts per class on the best model's rows."""
    rows, _ = _best(spark, data_dir)
    return insights.actual_vs_predicted(rows)


def misclassified_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of wrong predictions of the best model."""
    rows, best = _best(spark, data_dir)
    return insights.misclassified_count(rows, best)


def predicted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentages of the best model's rows predicted positive and negative."""
    rows, best = _best(spark, data_dir)
    share = insights.predicted_share(rows)
    return insights.with_model_name(best, share, "model", ["pct_positive", "pct_negative"])


def product_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product on the best model's rows: count, mean 0/1 prediction, mean rating."""
    rows, _ = _best(spark, data_dir)
    return insights.product_sentiment(rows, _reviews(spark, data_dir, "asin", "overall"))


def first_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten smallest product ids of the product sentiment table, with positions."""
    return insights.first_products(product_sentiment(spark, data_dir))


def rating_prediction_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of star rating and the best model's 0/1 prediction."""
    rows, _ = _best(spark, data_dir)
    return insights.rating_prediction_corr(rows, _reviews(spark, data_dir, "overall"))


def rating_prediction_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rating by the best model's predicted class, zero-filled."""
    rows, _ = _best(spark, data_dir)
    return insights.rating_prediction_crosstab(rows, _reviews(spark, data_dir, "overall"))


def misclassified_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three errors of the best model with class names, rating and a text snippet."""
    rows, _ = _best(spark, data_dir)
    return insights.misclassified_examples(rows, tables.reviews(spark, data_dir))


def best_model_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: best model, its rows, errors, rating correlation and predicted shares."""
    rows, best = _best(spark, data_dir)
    return insights.insight_summary(rows, _reviews(spark, data_dir, "overall"), best)


def export_scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best model's scored rows with review fields; read them back."""
    rows, _ = _best(spark, data_dir, ("sentiment_label", "prediction", "probability"))
    out = storage.job_dir(spark, data_dir, "tables", "scored_export")
    return storage.write_table(insights.scored_export(rows, _reviews(spark, data_dir, "asin", "overall")), out)


# Expected-result SQL (DuckDB) for tests: what each job returns, over the raw tables.

ACCURACY_BY_MODEL_SQL = _q.SCORE_METRICS + "SELECT model, n AS n_rows, (tp0 + tp1) / n AS accuracy FROM c"

WEIGHTED_F1_SQL = _q.SCORE_METRICS + "SELECT model, w0 * f0 + w1 * f1 AS weighted_f1 FROM mf"

WEIGHTED_PRECISION_SQL = _q.SCORE_METRICS + "SELECT model, w0 * p0 + w1 * p1 AS weighted_precision FROM mf"

WEIGHTED_RECALL_SQL = _q.SCORE_METRICS + "SELECT model, w0 * r0 + w1 * r1 AS weighted_recall FROM mf"

AUC_ROC_SQL = "WITH " + _q.SCORES + ", " + _q.AUC + " SELECT model, n_positive, n_negative, auc FROM a"

CONFUSION_MATRIX_SQL = (
    "WITH " + _q.SCORES + ", mm AS (SELECT DISTINCT model FROM s) "
    "SELECT mm.model, CAST(k.a AS INTEGER) AS actual, CAST(k.p AS INTEGER) AS predicted, "
    "count(s.review_id) AS n FROM mm CROSS JOIN (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS k(a, p) "
    "LEFT JOIN s ON s.model = mm.model AND s.sentiment_label = k.a AND s.prediction = k.p GROUP BY ALL")

CLASSIFICATION_REPORT_SQL = (
    _q.SCORE_METRICS + "SELECT model, 'Negative' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, support0 AS support FROM mf "
    "UNION ALL SELECT model, 'Positive', p1, r1, f1, support1 FROM mf "
    "UNION ALL SELECT model, 'accuracy', (tp0 + tp1) / n, (tp0 + tp1) / n, (tp0 + tp1) / n, n FROM mf "
    "UNION ALL SELECT model, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM mf "
    "UNION ALL SELECT model, 'weighted avg', w0 * p0 + w1 * p1, w0 * r0 + w1 * r1, w0 * f0 + w1 * f1, n FROM mf")

MODEL_COMPARISON_SQL = (
    "WITH " + ", ".join([_q.SCORES, _q.COUNTS, _q.PER_CLASS, _q.AUC]) + " "
    "SELECT mf.model, (tp0 + tp1) / n AS accuracy, w0 * f0 + w1 * f1 AS weighted_f1, "
    "w0 * p0 + w1 * p1 AS weighted_precision, w0 * r0 + w1 * r1 AS weighted_recall, a.auc "
    "FROM mf LEFT JOIN a ON a.model = mf.model")

SELECT_BEST_MODEL_SQL = (
    "WITH " + ", ".join([_q.SCORES, _q.AUC, _q.BEST]) + " "
    "SELECT best_model, (SELECT auc FROM a WHERE a.model = b.best_model) AS best_auc FROM b")

MISCLASSIFIED_ROWS_SQL = (
    "WITH " + _q.SCORES + " SELECT model, review_id, sentiment_label, prediction, "
    "CASE WHEN sentiment_label = 1 THEN 'Positive' ELSE 'Negative' END AS actual, "
    "CASE WHEN prediction = 1 THEN 'Positive' ELSE 'Negative' END AS predicted "
    "FROM s WHERE CAST(sentiment_label AS DOUBLE) <> prediction")

PREDICTION_CONFIDENCE_SQL = (
    "WITH " + _q.SCORES + " SELECT model, review_id, "
    "CASE WHEN prediction = 1 THEN 'Positive' ELSE 'Negative' END AS sentiment, "
    "probability[CAST(prediction AS INTEGER) + 1] AS confidence FROM s")

ACTUAL_VS_PREDICTED_SQL = (
    _q.SCORE_BEST + "SELECT CAST(k.c AS INTEGER) AS class, k.name AS class_name, "
    "(SELECT count(*) FROM br WHERE sentiment_label = k.c) AS actual_count, "
    "(SELECT count(*) FROM br WHERE prediction = k.c) AS predicted_count "
    "FROM (VALUES (0, 'Negative'), (1, 'Positive')) AS k(c, name)")

MISCLASSIFIED_COUNT_SQL = (
    _q.SCORE_BEST + "SELECT best_model AS model, (SELECT count(*) FROM br WHERE sentiment_label <> prediction) "
    "AS n_misclassified FROM b")

PREDICTED_SHARE_SQL = (
    _q.SCORE_BEST + "SELECT best_model AS model, "
    "(SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = 1) * 100.0 / count(*) END FROM br) AS pct_positive, "
    "(SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = 0) * 100.0 / count(*) END FROM br) AS pct_negative "
    "FROM b")

PRODUCT_SENTIMENT_SQL = (
    _q.SCORE_BEST + "SELECT rv.asin, count(*) AS \"Review_Count\", "
    "round_even(avg(br.prediction) * 1000, 0) / 1000 AS \"Avg_Predicted_Sentiment\", "
    "round_even(avg(rv.overall) * 1000, 0) / 1000 AS \"Avg_Rating\" "
    "FROM br JOIN rv ON rv.review_id = br.review_id WHERE rv.asin IS NOT NULL GROUP BY rv.asin")

FIRST_PRODUCTS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY asin) AS INTEGER) AS position, * FROM ("
    + PRODUCT_SENTIMENT_SQL + ") ORDER BY asin LIMIT 10")

_RATED = "FROM br JOIN rv ON rv.review_id = br.review_id WHERE rv.overall IS NOT NULL"

RATING_PREDICTION_CORR_SQL = (
    _q.SCORE_BEST + "SELECT count(*) AS n_rows, CASE WHEN count(*) >= 2 AND stddev_pop(rv.overall) > 0 "
    "AND stddev_pop(br.prediction) > 0 THEN covar_pop(rv.overall, br.prediction) / "
    "(stddev_pop(rv.overall) * stddev_pop(br.prediction)) END AS correlation " + _RATED)

RATING_PREDICTION_CROSSTAB_SQL = (
    _q.SCORE_BEST + "SELECT rv.overall, count(*) FILTER (WHERE br.prediction = 0) AS predicted_negative, "
    "count(*) FILTER (WHERE br.prediction = 1) AS predicted_positive " + _RATED + " GROUP BY rv.overall")

MISCLASSIFIED_EXAMPLES_SQL = (
    _q.SCORE_BEST + "SELECT br.review_id, CASE WHEN br.sentiment_label = 1 THEN 'Positive' ELSE 'Negative' END AS actual, "
    "CASE WHEN br.prediction = 1 THEN 'Positive' ELSE 'Negative' END AS predicted, rv.overall, "
    "substr(" + _q.clean_sql("concat_ws(' ', rv.summary, rv.reviewText)") + ", 1, 100) || '...' AS snippet "
    "FROM br LEFT JOIN rv ON rv.review_id = br.review_id WHERE br.sentiment_label <> br.prediction "
    "ORDER BY br.review_id LIMIT 3")

BEST_MODEL_INSIGHTS_SQL = (
    _q.SCORE_BEST + ", j AS (SELECT br.*, rv.overall FROM br LEFT JOIN rv ON rv.review_id = br.review_id) "
    "SELECT (SELECT best_model FROM b) AS best_model, count(*) AS n_rows, "
    "count(*) FILTER (WHERE sentiment_label <> prediction) AS misclassified, "
    "CASE WHEN count(overall) >= 2 AND stddev_pop(overall) > 0 "
    "AND stddev_pop(CASE WHEN overall IS NOT NULL THEN prediction END) > 0 "
    "THEN covar_pop(overall, prediction) / (stddev_pop(overall) * "
    "stddev_pop(CASE WHEN overall IS NOT NULL THEN prediction END)) END AS correlation, "
    "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = 1) * 100.0 / count(*) END AS pct_positive, "
    "CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = 0) * 100.0 / count(*) END AS pct_negative FROM j")

EXPORT_SCORED_ROWS_SQL = (
    _q.SCORE_BEST + "SELECT br.review_id, rv.asin, rv.overall, br.sentiment_label, br.prediction, "
    "br.probability[2] AS prob_positive FROM br LEFT JOIN rv ON rv.review_id = br.review_id")
