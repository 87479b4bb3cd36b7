import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector

from revlens.operators import forest, models


def _rows(spark, n=600, size=400):
    """Made-up sparse rows: feature 3 raises the label's chance, feature 5 lowers it, all others are noise."""
    rng = np.random.default_rng(1)
    rows = []
    for i in range(n):
        held = sorted(set(rng.choice(size, 12).tolist()) | set(np.flatnonzero(rng.random(8) < 0.5).tolist()))
        label = int(rng.random() < 0.5 + 0.45 * (3 in held) - 0.45 * (5 in held))
        rows.append((i, label, SparseVector(size, held, [float(rng.integers(1, 4)) for _ in held])))
    return spark.createDataFrame(rows, ["review_id", "sentiment_label", "features"])


def _scores(model, rows):
    found = model.transform(rows).select("review_id", vector_to_array("rawPrediction").alias("raw"), "prediction").collect()
    return {r.review_id: (tuple(r.raw), r.prediction) for r in found}


def test_forest_is_the_same_however_rows_are_partitioned(spark):
    rows = _rows(spark)
    one, many = (models.random_forest(num_trees=8).fit(rows.repartition(n)) for n in (1, 7))
    assert _scores(one, rows) == _scores(many, rows)


def test_saved_forest_scores_alike(spark, scratch):
    rows = _rows(spark, 200)
    model = models.random_forest(num_trees=5).fit(rows)
    path = os.path.join(scratch, "model")
    PipelineModel(stages=[model]).write().overwrite().save(path)
    assert _scores(PipelineModel.load(path), rows) == _scores(model, rows)


def test_split_of_greatest_gain_wins(spark):
    # Feature -1 holds the node's labels. Only feature 2 parts them well, at its second bin.
    counts = [(0, -1, -1, 4, 4), (0, 2, 1, 2, 1), (0, 2, 2, 0, 3), (0, 5, 1, 2, 2), (1, -1, -1, 3, 1), (1, 4, 1, 3, 1)]
    found = {r.node: r for r in forest._best_splits(spark.createDataFrame(
        counts, "node long, feature long, bin long, n0 long, n1 long")).collect()}
    best = found[0].split
    assert (-best.feature, -best.bin, best.r0, best.r1) == (2, 2, 0, 3)
    assert abs(best.gain - (0.5 - 5 / 8 * (1 - 0.8 ** 2 - 0.2 ** 2))) < 1e-12
    assert found[1].split is None and (found[1].n0, found[1].n1) == (3, 1)


def test_a_tree_reads_only_entries_of_drawn_features():
    pick = np.random.default_rng(3)
    rows, features, binned = pick.integers(0, 50, 400), pick.integers(0, 30, 400), pick.integers(1, 4, 400)
    ordered = forest._by_feature(rows, features, binned, 32)
    drawn = np.array([0, 7, 8, 29, 31])
    at = forest._entries_of(drawn, ordered[3])
    found = sorted(zip(*(column[at].tolist() for column in ordered[:3])))
    assert found == sorted(e for e in zip(rows.tolist(), features.tolist(), binned.tolist()) if e[1] in drawn)
