"""The batch training job and the jobs that read its results.

The job prepares documents, fits TF-IDF features, splits by hashed id,
trains logistic regression and a 50-tree random forest on the training rows,
evaluates both on the test rows, picks the better one by exact AUC and
writes: test predictions of both models, the comparison table, the
vocabulary, the fitted feature model, both classifiers and the best one.

A fit is done once per shared folder and data folder: later jobs load the
saved results.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import evaluate, features, insights, models, prepare, split, tuning
from revlens.plans import sql_fragments as _q
from revlens.sources import storage, tables

SUMMARY_COLUMNS = (
    "total_records", "features_extracted", "training_samples", "test_samples",
    "best_model", "accuracy", "weighted_f1", "weighted_precision",
    "weighted_recall", "pct_positive", "pct_negative",
)


def training_dir(spark: SparkSession, data_dir: str, fit_on: str = "all") -> str:
    """Folder of the training job's outputs for one data folder and fit mode."""
    return storage.job_dir(spark, data_dir, f"training_fit_{fit_on}")


def _paths(base: str) -> dict[str, str]:
    names = ("documents", "predictions", "comparison", "vocabulary", "feature_model", "best_model",
             "summary", "features", "tuned_model")
    out = {n: posixpath.join(base, n) for n in names}
    out["classifiers"] = posixpath.join(base, "classifiers")
    return out


def prepare_features(spark: SparkSession, data_dir: str, p: dict[str, str], fit_on: str = "all"):
    """Fit and save the text features; returns the documents' features and the vocabulary.

    Cleaned documents are written once, since the fit and the features both read them.
    """
    docs = storage.write_table(split.with_split(prepare.documents(tables.reviews(spark, data_dir))), p["documents"])
    fit_rows = docs if fit_on == "all" else docs.where(F.col("split") == "train")
    fmodel, vocab, _ = features.fit_feature_model(fit_rows.select("review_id", "cleanedText"))
    fmodel.write().overwrite().save(p["feature_model"])
    vocab = storage.write_table(vocab.coalesce(1), p["vocabulary"])
    feats = features.add_features(fmodel, docs.select("review_id", "sentiment_label", "split", "cleanedText"))
    return storage.write_table(feats, p["features"]), vocab


def fit_classifiers(feats: DataFrame, estimators: dict, p: dict[str, str]) -> dict:
    """Train on the training rows, save the classifiers by name and write their scores of the test rows."""
    train_rows = feats.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = dict(zip(estimators, models.fit_together(list(estimators.values()), train_rows)))
    finally:
        train_rows.unpersist()
    test_rows = feats.where(F.col("split") == "test")
    scored = None
    for name, model in fitted.items():
        model.write().overwrite().save(posixpath.join(p["classifiers"], name))
        part = models.scored_rows(model, test_rows, name)
        scored = part if scored is None else scored.unionByName(part)
    storage.write_table(scored, p["predictions"])
    return fitted


def train(spark: SparkSession, data_dir: str, fit_on: str = "all") -> dict[str, str]:
    """Train on the reviews as they are now; return the paths of what was written.

    Each run writes to a folder of its own, so results of earlier runs stay
    readable; the last one to finish is what `newest` finds.

    fit_on="all" fits vocabulary and IDF on all documents before the split
    (test text then shapes the features); fit_on="train" fits them on the
    training rows only.
    """
    base = training_dir(spark, data_dir, fit_on)
    run = uuid.uuid4().hex
    p = _paths(posixpath.join(base, run))
    feats, vocab = prepare_features(spark, data_dir, p, fit_on)
    fitted = fit_classifiers(feats, {models.LOGISTIC: models.logistic_regression(),
                                     models.FOREST: models.random_forest()}, p)
    scored = spark.read.parquet(p["predictions"])
    comparison = storage.write_table(evaluate.model_comparison(scored).coalesce(1), p["comparison"])

    best = evaluate.select_best_model(comparison.select("model", "auc")).first()
    PipelineModel(stages=[fitted[best.best_model]]).write().overwrite().save(p["best_model"])

    counts = feats.agg(F.count(F.lit(1)).alias("total_records"),
                       F.count_if(F.col("split") == "train").alias("training_samples"),
                       F.count_if(F.col("split") == "test").alias("test_samples")).first()
    share = insights.predicted_share(scored.where(F.col("model") == best.best_model)).first()
    m = comparison.where(F.col("model") == best.best_model).first()
    row = (counts.total_records, vocab.count(), counts.training_samples, counts.test_samples,
           best.best_model, m.accuracy, m.weighted_f1, m.weighted_precision,
           m.weighted_recall, share.pct_positive, share.pct_negative)
    summary = spark.createDataFrame(
        [row], "total_records BIGINT, features_extracted BIGINT, training_samples BIGINT, "
               "test_samples BIGINT, best_model STRING, accuracy DOUBLE, weighted_f1 DOUBLE, "
               "weighted_precision DOUBLE, weighted_recall DOUBLE, pct_positive DOUBLE, "
               "pct_negative DOUBLE")
    storage.write_table(summary.coalesce(1), p["summary"])
    spark.createDataFrame([(run,)], "run STRING").write.mode("overwrite").parquet(posixpath.join(base, "newest"))
    return p


def newest(spark: SparkSession, data_dir: str, fit_on: str = "all") -> dict[str, str]:
    """Paths of the newest finished training run; trains if there is none."""
    base = training_dir(spark, data_dir, fit_on)
    pointer = posixpath.join(base, "newest")
    if not storage.path_exists(spark, posixpath.join(pointer, "_SUCCESS")):
        return train(spark, data_dir, fit_on)
    return _paths(posixpath.join(base, spark.read.parquet(pointer).first()["run"]))


def load_models(spark: SparkSession, data_dir: str, fit_on: str = "all"):
    """(feature model, best model) saved by the training job."""
    p = newest(spark, data_dir, fit_on)
    return PipelineModel.load(p["feature_model"]), PipelineModel.load(p["best_model"])


def load_vocabulary(spark: SparkSession, data_dir: str, fit_on: str = "all") -> DataFrame:
    """The vocabulary (term_index, term, doc_freq, idf) saved by the training job."""
    return spark.read.parquet(newest(spark, data_dir, fit_on)["vocabulary"])


def sentiment_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job; returns its one-row report."""
    p = train(spark, data_dir)
    return spark.read.parquet(p["summary"]).select(*SUMMARY_COLUMNS)


def training_with_train_only_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job's report with vocabulary and IDF fitted on training rows only.

    The difference to `sentiment_training_run` is what knowing the test text adds.
    The models that score new text stay as they are."""
    return spark.read.parquet(train(spark, data_dir, fit_on="train")["summary"]).select(*SUMMARY_COLUMNS)


def _run_paths(spark: SparkSession, data_dir: str, job: str) -> dict[str, str]:
    """Paths of a new run of a job that trains models of its own."""
    return _paths(storage.job_dir(spark, data_dir, job, uuid.uuid4().hex))


def _train_one(spark: SparkSession, data_dir: str, name: str, estimator):
    """Train one classifier: the model, its scores of the test rows, and the vocabulary."""
    p = _run_paths(spark, data_dir, name)
    feats, vocab = prepare_features(spark, data_dir, p)
    model = fit_classifiers(feats, {name: estimator}, p)[name]
    return model, spark.read.parquet(p["predictions"]), vocab


def train_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression's scores of the test rows."""
    _, s, _ = _train_one(spark, data_dir, models.LOGISTIC, models.logistic_regression())
    margin = F.element_at("rawPrediction", 2)
    return s.select("review_id", margin.alias("margin"),
                    F.element_at("probability", 2).alias("prob_positive"), "prediction")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest's scores of the test rows (raw scores are tree votes)."""
    _, s, _ = _train_one(spark, data_dir, models.FOREST, models.random_forest())
    return s.select("review_id", F.element_at("rawPrediction", 1).alias("raw_negative"),
                    F.element_at("rawPrediction", 2).alias("raw_positive"),
                    F.element_at("probability", 2).alias("prob_positive"), "prediction")


def logistic_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each vocabulary term pushes a review towards positive (above 0) or negative."""
    model, _, vocab = _train_one(spark, data_dir, models.LOGISTIC, models.logistic_regression())
    return models.term_weights(model, vocab)


def tune_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four regularisation strengths by cross-validation on the training
    rows, then train the best on all of them, save it and test it once."""
    p = _run_paths(spark, data_dir, "tuned_logistic")
    feats, _ = prepare_features(spark, data_dir, p)
    train_rows = feats.where(F.col("split") == "train").select("review_id", "sentiment_label", "features")
    settings = tuning.choose_regularisation(train_rows)
    chosen = next(s for s in settings if s.selected)
    model = models.logistic_regression(reg_param=chosen.reg_param).fit(train_rows)
    model.write().overwrite().save(p["tuned_model"])
    scored = models.scored_rows(model, feats.where(F.col("split") == "test"), "tuned")
    test = evaluate.auc_roc(evaluate.class_score(scored)).first()
    n = train_rows.count()
    return spark.createDataFrame(
        [(s.setting, s.reg_param, n, s.mean_auc, s.selected, test.auc if test and s.selected else None) for s in settings],
        "setting INT, reg_param DOUBLE, n_rows BIGINT, mean_auc DOUBLE, selected BOOLEAN, test_auc DOUBLE")


def feature_rows_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: split, nnz and total of its TF-IDF vector, with
    vocabulary and weights fitted on the same documents.

    The fitted feature model is saved under the job's folder, in `feature_model`.
    Terms are counted once per document, for the fit and for the sums."""
    docs = split.with_split(prepare.documents(tables.reviews(spark, data_dir)))
    words = storage.stored(features.filtered_words(docs).select("review_id", "split", "filteredWords"))
    per_doc = features.term_counts(words)
    model, vocab = features.fit_on_counts(per_doc, words.count())
    model.write().overwrite().save(storage.job_dir(spark, data_dir, "feature_rows", "feature_model"))
    values = features.tfidf_long(features.term_counts_long(per_doc, vocab),
                                 vocab.select("term_index", "idf"))
    return features.feature_row_summary(words.select("review_id", "split"), values).select(
        "review_id", "split", "nnz", "total")


# Expected-result SQL (DuckDB) for tests: the feature summary over the raw tables.

FEATURE_ROWS_SUMMARY_SQL = (
    _q.DOC_TERMS + ", ds AS (SELECT review_id, CASE WHEN " + _q.TRAIN + " THEN 'train' ELSE 'test' END AS split FROM d) "
    "SELECT ds.review_id, ds.split, CAST(count(w.term) AS INTEGER) AS nnz, coalesce(sum(pd.c * w.idf), 0.0) AS total "
    "FROM ds LEFT JOIN pd ON pd.review_id = ds.review_id LEFT JOIN w ON w.term = pd.term "
    "GROUP BY ds.review_id, ds.split")
