"""Training and scoring the two sentiment classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import clean_text
from revlens.operators.forest import SparseForest

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
# Fits that run at the same time.
MOST_FITS = 4


def logistic_regression(max_iter: int = 100, label: str = "sentiment_label",
                        features: str = "features", reg_param: float = 0.0) -> LogisticRegression:
    """Binary logistic regression: intercept, standardised features, L2
    regularisation of strength reg_param (none by default), no class weights,
    tolerance 1e-6, threshold 0.5."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                              regParam=reg_param, elasticNetParam=0.0, tol=1e-6,
                              fitIntercept=True, standardization=True, threshold=0.5)


def random_forest(num_trees: int = 50, seed: int = 42, label: str = "sentiment_label",
                  features: str = "features") -> SparseForest:
    """Random forest: depth 5, 32 bins, Gini, bootstrap, sqrt features per split."""
    return SparseForest(num_trees=num_trees, seed=seed, depth=5, bins=32, label=label, features=features)


def fit_together(estimators, rows) -> list:
    """Fit independent estimators concurrently, on the same rows or each on its own (a list).

    Each fit submits its own Spark jobs from its own thread (as MLlib's
    CrossValidator does with `parallelism`), so the many small jobs of the
    logistic-regression iterations overlap with the forest's work.
    """
    from concurrent.futures import ThreadPoolExecutor
    each = rows if isinstance(rows, list) else [rows] * len(estimators)
    with ThreadPoolExecutor(max_workers=min(len(estimators), MOST_FITS)) as pool:
        futures = [pool.submit(e.fit, own) for e, own in zip(estimators, each)]
        return [f.result() for f in futures]


def scored_rows(model, rows: DataFrame, name: str, keep=("review_id", "sentiment_label")) -> DataFrame:
    """Score rows with a fitted classifier, in the scored-table layout:
    model, review_id, sentiment_label, rawPrediction, probability, prediction
    (the two score columns as two-element arrays)."""
    out = model.transform(rows)
    return out.select(F.lit(name).alias("model"), *keep,
                      vector_to_array("rawPrediction").alias("rawPrediction"),
                      vector_to_array("probability").alias("probability"),
                      F.col("prediction").cast("double").alias("prediction"))


def score_text(texts: DataFrame, feature_model: PipelineModel, classifier: PipelineModel,
               text_col: str = "text", clean: bool = True) -> DataFrame:
    """Label name and confidence for free text.

    The text is cleaned like review text (clean=False scores it as given,
    null as empty). A text that cleans to nothing is scored as the all-zero
    vector. Adds sentiment, confidence and prediction; rows are independent.
    """
    txt = clean_text(text_col) if clean else F.coalesce(F.col(text_col), F.lit(""))
    df = texts.withColumn("cleanedText", txt)
    *text_stages, counts, weights = feature_model.stages
    for stage in text_stages:
        df = stage.transform(df)
    words = counts.getInputCol()
    none = F.array().cast("array<string>")
    df = df.withColumn(words, F.when(F.col("cleanedText") == "", none).otherwise(F.col(words)))
    scored = classifier.transform(weights.transform(counts.transform(df)))
    p = F.col("prediction")
    conf = F.element_at(vector_to_array("probability"), p.cast("int") + 1)
    keep = [c for c in texts.columns]
    return scored.select(*keep, "cleanedText",
                         F.when(p == 1, "Positive").otherwise("Negative").alias("sentiment"),
                         conf.alias("confidence"), p.alias("prediction"))


def term_weights(model, vocabulary: DataFrame) -> DataFrame:
    """(term_index, term, weight): what a logistic regression's class-1 raw score
    gains when a term's feature value rises by 1. The vocabulary's size bounds the table."""
    spark = vocabulary.sparkSession
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(model.coefficients.toArray())],
                                    "term_index INT, weight DOUBLE")
    return vocabulary.select("term_index", "term").join(F.broadcast(weights), "term_index")
