"""Jobs that score new text with the saved models, and the run report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import evaluate, features, insights, models, prepare, split
from revlens.operators.combine import attach_row
from revlens.plans import sql_fragments as _q
from revlens.plans import ingest, training
from revlens.sources import storage, tables


def predict_text_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label name and confidence for each probe text, from the saved feature
    model and best model."""
    fmodel, best = training.load_models(spark, data_dir)
    scored = models.score_text(tables.probe_texts(spark, data_dir), fmodel, best)
    return scored.select("probe_id", "sentiment", "confidence")


def probe_tone_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intended tone: probes, predicted positives and agreement (null for
    tones other than positive and negative)."""
    fmodel, best = training.load_models(spark, data_dir)
    scored = models.score_text(tables.probe_texts(spark, data_dir), fmodel, best)
    tone = F.lower(F.col("intended_tone"))
    match = F.when(tone == "positive", F.col("sentiment") == "Positive") \
             .when(tone == "negative", F.col("sentiment") == "Negative")
    return (scored.withColumn("intended_tone", tone).groupBy("intended_tone").agg(
        F.count(F.lit(1)).alias("n_probes"),
        F.count_if(F.col("sentiment") == "Positive").alias("n_positive"),
        F.avg(match.cast("double")).alias("agreement")))


def evaluate_on_new_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the saved model does on newly landed reviews, per landed file.

    Records of a reviewer and product that the review table already has are
    left out, as are records that training would drop. Writes the result."""
    fmodel, best = training.load_models(spark, data_dir)
    landed = prepare.drop_neutral(prepare.drop_incomplete(ingest.review_csv_ingest(spark, data_dir)))
    known = tables.reviews(spark, data_dir).select(F.col("reviewerID").alias("reviewer"), F.col("asin").alias("product"))
    new = landed.join(known.distinct(), F.col("reviewerID").eqNullSafe(F.col("reviewer"))
                      & F.col("asin").eqNullSafe(F.col("product")), "left_anti")
    texts = new.select("file_name", prepare.sentiment_label().alias("label"), prepare.full_review().alias("text"))
    scored = models.score_text(texts, fmodel, best).where("cleanedText != ''")
    negative, right = F.col("label") == 0, F.col("prediction") == F.col("label")
    found = scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(negative).alias("n_negative"),
        F.avg(right.cast("int")).alias("accuracy"),
        F.avg(F.when(negative, right.cast("int"))).alias("recall_negative"),
        F.avg(F.when(~negative, right.cast("int"))).alias("recall_positive"))
    return storage.write_table(found, storage.job_dir(spark, data_dir, "tables", "new_export_evaluation"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row report: documents, vocabulary size and split sizes from the
    reviews; best model, its metrics and predicted shares from model_scores.
    One lazy plan of one-row aggregates."""
    docs = split.with_split(prepare.documents(tables.reviews(spark, data_dir)))
    counts = docs.agg(F.count(F.lit(1)).alias("total_records"),
                      F.count_if(F.col("split") == "train").alias("training_samples"),
                      F.count_if(F.col("split") == "test").alias("test_samples"))
    vocab = features.vocabulary(features.term_counts(features.filtered_words(docs)))
    n_features = vocab.agg(F.count(F.lit(1)).alias("features_extracted"))
    s_all = tables.model_scores(spark, data_dir)
    best = evaluate.select_best_model(evaluate.auc_roc(
        evaluate.distinct_scores(s_all, ("sentiment_label", "score"))))
    rows = evaluate.best_model_rows(
        evaluate.distinct_scores(s_all, ("sentiment_label", "prediction")), best)
    m = evaluate.metrics(rows).drop("model")
    share = insights.predicted_share(rows)
    out = attach_row(attach_row(attach_row(attach_row(counts, n_features), best), m), share)
    return out.select("total_records", "features_extracted", "training_samples", "test_samples",
                      "best_model", "accuracy", "weighted_f1", "weighted_precision",
                      "weighted_recall", "pct_positive", "pct_negative")


# Expected-result SQL (DuckDB) for tests: what the report returns, over the raw tables.

RUN_SUMMARY_SQL = (
    "WITH " + ", ".join([_q.DISTINCT_REVIEWS, _q.USABLE, _q.LABELLED, _q.DOCS, _q.TOKENS, _q.FILTERED,
                         _q.PER_DOC, _q.VOCAB, _q.SCORES, _q.COUNTS, _q.PER_CLASS, _q.AUC, _q.BEST]) + " "
    "SELECT (SELECT count(*) FROM d) AS total_records, (SELECT count(*) FROM v) AS features_extracted, "
    "(SELECT count(*) FROM d WHERE " + _q.TRAIN + ") AS training_samples, "
    "(SELECT count(*) FROM d WHERE NOT " + _q.TRAIN + ") AS test_samples, b.best_model, "
    "(tp0 + tp1) / n AS accuracy, w0 * f0 + w1 * f1 AS weighted_f1, w0 * p0 + w1 * p1 AS weighted_precision, "
    "w0 * r0 + w1 * r1 AS weighted_recall, CASE WHEN n > 0 THEN pred1 * 100.0 / n END AS pct_positive, "
    "CASE WHEN n > 0 THEN pred0 * 100.0 / n END AS pct_negative FROM b LEFT JOIN mf ON mf.model = b.best_model")
