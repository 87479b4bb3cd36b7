import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revlens.operators import evaluate

SCHEMA = ("model string, review_id long, sentiment_label int, rawPrediction array<double>, "
          "probability array<double>, prediction double")


def _scored(spark, model, cells):
    """cells: (label, prediction) pairs; scores made up for the test."""
    rows = []
    for i, (y, p) in enumerate(cells):
        pr = 0.8 if p == 1 else 0.3
        rows.append((model, i, y, [-pr, pr], [1 - pr, pr], float(p)))
    return spark.createDataFrame(rows, SCHEMA)


def _cells(tn, fp, fn, tp):
    return [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp


@pytest.mark.parametrize("counts,want", [
    ((2, 1, 2, 5), (0.7, 0.709890, 0.733333, 0.7)),
    ((0, 1, 0, 3), (0.75, 0.642857, 0.5625, 0.75)),
])
def test_metrics_match_known_values_and_mllib(spark, counts, want):
    df = _scored(spark, "m", _cells(*counts))
    m = evaluate.metrics(df).first()
    got = (m.accuracy, m.weighted_f1, m.weighted_precision, m.weighted_recall)
    assert all(abs(a - b) < 1e-6 for a, b in zip(got, want))
    ml = df.select(F.col("sentiment_label").cast("double").alias("label"), "prediction")
    for name, value in zip(["accuracy", "f1", "weightedPrecision", "weightedRecall"], got):
        ref = MulticlassClassificationEvaluator(metricName=name).evaluate(ml)
        assert abs(ref - value) < 1e-9


def test_confusion_matrix_has_four_cells_summing_to_n(spark):
    df = _scored(spark, "m", _cells(0, 1, 0, 3))
    cells = {(r.actual, r.predicted): r.n for r in evaluate.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 3}


def test_classification_report_rows(spark):
    df = _scored(spark, "m", _cells(2, 1, 2, 5))
    rep = {r.row_name: r for r in evaluate.classification_report(df).collect()}
    assert set(rep) == {"Negative", "Positive", "accuracy", "macro avg", "weighted avg"}
    assert abs(rep["Negative"].precision - 0.5) < 1e-12 and rep["Negative"].support == 3
    assert abs(rep["accuracy"].f1 - 0.7) < 1e-12 and rep["accuracy"].support == 10


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_exact_auc_matches_brute_force_with_ties(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 30))) for _ in range(500)]
    rows += [(1, 99.0)] * 40 + [(0, 99.0)] * 10
    df = spark.createDataFrame([("m", i, y, s) for i, (y, s) in enumerate(rows)],
                               "model string, review_id long, sentiment_label int, score double")
    for bins in (1, 3, 200, 700):
        got = evaluate.auc_roc(df, n_bins=bins).first()
        assert abs(got.auc - _brute_auc(rows)) < 1e-12
        assert got.n_positive == sum(y for y, _ in rows)
    approx = evaluate.approx_auc_roc(df).first().auc
    assert abs(approx - _brute_auc(rows)) / _brute_auc(rows) < 0.01


def test_exact_auc_matches_mllib_without_binning(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 1), rnd.random()) for _ in range(300)]
    df = spark.createDataFrame([("m", i, y, s) for i, (y, s) in enumerate(rows)],
                               "model string, review_id long, sentiment_label int, score double")
    ours = evaluate.auc_roc(df).first().auc
    schema = StructType([StructField("label", DoubleType()), StructField("rawPrediction", VectorUDT())])
    ml = spark.createDataFrame([(float(y), Vectors.dense([-s, s])) for y, s in rows], schema)
    ref = BinaryClassificationEvaluator(numBins=0).evaluate(ml)
    assert abs(ours - ref) < 1e-9


def test_auc_is_null_with_one_class(spark):
    df = spark.createDataFrame([("m", i, 1, float(i)) for i in range(5)],
                               "model string, review_id long, sentiment_label int, score double")
    assert evaluate.auc_roc(df).first().auc is None


def test_best_model_rule(spark):
    def best(rows):
        df = spark.createDataFrame(rows, "model string, auc double")
        return evaluate.select_best_model(df).first().best_model
    assert best([("logistic_regression", 0.8), ("random_forest", 0.9)]) == "random_forest"
    assert best([("logistic_regression", 0.9), ("random_forest", 0.9)]) == "logistic_regression"
    assert best([("logistic_regression", None), ("random_forest", 0.9)]) == "logistic_regression"
    assert best([("logistic_regression", 0.7), ("random_forest", None)]) == "logistic_regression"


def test_copies_of_scored_rows_count_once(spark):
    df = _scored(spark, "m", _cells(1, 1, 1, 1))
    doubled = df.unionByName(df.limit(2))
    c = evaluate.confusion_counts(evaluate.distinct_scores(doubled)).first()
    assert c.n == 4


def test_two_step_edge_lookup_counts_edges_below(spark):
    from revlens.operators.evaluate import EDGE_BLOCK, _edges_below, block_ends
    edges = sorted({float(x) for x in random.Random(2).sample(range(10000), 900)})
    probes = [-1.0, 0.0, 5000.5, 9999.0, 20000.0] + [edges[i] for i in (0, EDGE_BLOCK - 1, EDGE_BLOCK, 899 - 12)]
    df = spark.createDataFrame([(p, edges) for p in probes], "score double, edges array<double>")
    df = df.withColumn("ends", block_ends("edges"))
    got = [r.k for r in df.select(_edges_below("edges", "ends", F.col("score")).alias("k")).collect()]
    assert got == [sum(e < p for e in edges) for p in probes]
