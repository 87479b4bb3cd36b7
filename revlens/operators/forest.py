"""A random forest for sparse features, such as the terms of a text.

MLlib's forest keeps a number for every feature of every row, so with a
vocabulary of 10,000 terms each short text takes 40 KB. Here tasks count only
the terms that a row holds; how often a term is absent follows from the
totals. Trees grow level by level, all at the same time, with one pass over the
rows for each level.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ship this code with each task, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Of Poisson numbers with mean 1, the share that is at most 0, 1, 2, ...
AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
# Gains below this are rounding errors.
LEAST_GAIN = 1e-12
# Rows scored at once.
SCORED_ROWS = 2000


def _sparse(df: DataFrame, features: str) -> list:
    """The indices and values of a vector column."""
    vector = F.unwrap_udt(F.col(features))
    values = vector["values"]
    every = F.transform(values, lambda _, i: i)
    return [F.coalesce(vector["indices"], every).alias("indices"), values.alias("values")]


def _entries(indices: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of each entry of a batch of vectors."""
    rows = np.repeat(np.arange(len(indices)), np.diff(np.asarray(indices.offsets)))
    return rows, np.asarray(indices.flatten()), np.asarray(values.flatten())


def times_drawn(keys: np.ndarray, trees: int) -> np.ndarray:
    """How often each tree draws each row: Poisson numbers of mean 1 that depend on the row's key alone."""
    x = keys.astype(np.int64).view(np.uint64)[:, None] + np.arange(1, trees + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(AT_MOST, ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53, "right")


def _bin_edges(rows: DataFrame, size: int, bins: int) -> np.ndarray:
    """Per feature, the ascending edges between its bins, filled up with infinity.

    Zero has a bin of its own. Each other value has one too if there are enough
    bins; otherwise bins hold about the same number of rows.
    """
    values = (rows.select(F.inline(F.arrays_zip("indices", "values"))).where("values > 0")
                  .groupBy(F.col("indices").alias("feature"), F.col("values").alias("value")).agg(F.count(F.lit(1)).alias("n")))
    feature = Window.partitionBy("feature")
    upwards = feature.orderBy("value")
    placed = values.select("feature", "value", F.row_number().over(upwards).alias("place"),
                           (F.sum("n").over(upwards) - F.col("n")).alias("below"),
                           F.count(F.lit(1)).over(feature).alias("different"), F.sum("n").over(feature).alias("all"))
    even = F.floor(F.col("below") * (bins - 1) / F.col("all")) + 1
    number = F.when(F.col("different") < bins, F.col("place")).otherwise(even)
    ends = placed.groupBy("feature", number.alias("bin")).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    edges, filled, last = np.full((size, bins - 1), np.inf), np.zeros(size, int), np.zeros(size)
    for r in sorted(ends.collect()):
        edges[r.feature, filled[r.feature]] = (last[r.feature] + r.low) / 2
        filled[r.feature] += 1
        last[r.feature] = r.high
    return edges[:, :max(1, filled.max(initial=0))]


def _bins(features: np.ndarray, values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each value's bin: the number of its feature's edges below it."""
    found, above = np.zeros(len(features), np.uint8), np.arange(len(features))
    for edge in edges.T:
        above = above[values[above] > edge[features[above]]]
        if not len(above):
            break
        found[above] += 1
    return found


def _leaves(dense: np.ndarray, place: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int) -> np.ndarray:
    """The node that each row reaches in one tree. Node n has the children 2n and 2n + 1."""
    # Rows stay in a closed node: its left child is itself, and no value is above its cut.
    closed, numbers = feature < 0, np.arange(len(feature))
    left, column = np.where(closed, numbers, 2 * numbers), np.where(closed, 0, place[feature])
    cut = np.where(closed, np.inf, cut)
    values, start, node = dense.ravel(), np.arange(len(dense)) * dense.shape[1], np.ones(len(dense), int)
    for _ in range(depth):
        node = left.take(node) + (values.take(start + column.take(node)) > cut.take(node))
    return node


def _dense(n_rows: int, size: int, feature: np.ndarray, entries: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The rows' values of those features that trees ask for, and each feature's column."""
    asked = np.unique(feature[feature >= 0])
    place = np.full(size, -1)
    place[asked] = np.arange(len(asked))
    rows, features, values = entries
    known = place[features] >= 0
    dense = np.zeros((n_rows, max(1, len(asked))), values.dtype)
    dense[rows[known], place[features[known]]] = values[known]
    return dense, place


def _by_feature(rows: np.ndarray, features: np.ndarray, binned: np.ndarray, size: int) -> tuple:
    """The entries ordered by feature, and where each feature's entries start."""
    order = np.argsort(features.astype(np.uint16) if size <= 1 << 16 else features, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(features, minlength=size))])
    return rows[order], features[order], binned[order], starts


def _entries_of(features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of the entries of some features, among entries ordered by feature."""
    first, n = starts[features], starts[features + 1] - starts[features]
    return np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)


def _level_counts(edges: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int,
                  nodes: list[tuple[int, int]], drawn: np.ndarray):
    """A function for tasks that counts labels per open node, drawn feature and bin.

    Rows of feature -1 hold the totals of a node. Absent features aren't counted.
    A tree looks only at the entries of features that its open nodes drew.
    """
    size, bins, width = len(edges), edges.shape[1] + 1, drawn.shape[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = {}
        for number, (tree, node) in enumerate(nodes):
            trees.setdefault(tree, []).append((number, node))
        found = {}
        for tree, own in trees.items():
            # The last row is for rows in closed nodes.
            at, column = np.full(feature.shape[1], len(own)), np.full((len(own) + 1, size), -1, np.int32)
            for i, (number, node) in enumerate(own):
                at[node] = i
                column[i, drawn[number]] = np.arange(width)
            asked = np.unique(drawn[[number for number, _ in own]])
            found[tree] = at, column, asked, np.zeros(len(own) * width * bins * 2), np.zeros((len(own) + 1) * 2)
        for batch in batches:
            label = np.asarray(batch.column("label"))
            times = times_drawn(np.asarray(batch.column("key")), len(feature)).T.astype(float)
            rows, features, values = _entries(batch.column("indices"), batch.column("values"))
            binned = _bins(features, values, edges)
            some = binned > 0
            rows, features, binned, starts = _by_feature(rows[some], features[some], binned[some], size)
            dense, place = _dense(len(label), size, feature, (rows, features, binned))
            cell = binned * 2 + label[rows]
            for tree, (at, column, asked, counts, totals) in found.items():
                node = at[_leaves(dense, place, feature[tree], cut[tree], level)]
                totals += np.bincount(node * 2 + label, times[tree], len(totals))
                some = _entries_of(asked, starts)
                own = node[rows[some]]
                place_drawn = column[own, features[some]]
                hit = place_drawn >= 0
                some, own, place_drawn = some[hit], own[hit], place_drawn[hit]
                counts += np.bincount((own * width + place_drawn) * bins * 2 + cell[some], times[tree][rows[some]], len(counts))
        for tree, own in trees.items():
            *_, counts, totals = found[tree]
            numbers = np.array([number for number, _ in own])
            counts = counts.reshape(len(own), width, bins, 2)
            node, column, at = np.nonzero(counts.sum(axis=3))
            labels = np.concatenate([counts[node, column, at], totals.reshape(-1, 2)[:-1]]).astype(np.int64)
            none = np.full(len(own), -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.astype(np.int64)) for a in (
                    np.concatenate([numbers[node], numbers]), np.concatenate([drawn[numbers[node], column], none]),
                    np.concatenate([at, none]), labels[:, 0], labels[:, 1])],
                names=["node", "feature", "bin", "n0", "n1"])
    return count


def _best_splits(counts: DataFrame) -> DataFrame:
    """Per node, its labels and the split with the greatest gain in Gini impurity, null if none gains."""
    counts = counts.groupBy("node", "feature", "bin").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
    node = Window.partitionBy("node")
    upper = Window.partitionBy("node", "feature").orderBy(F.desc("bin"))
    total = lambda n: F.sum(F.when(F.col("feature") < 0, F.col(n))).over(node)
    sides = counts.select("node", "feature", "bin", total("n0").alias("all0"), total("n1").alias("all1"),
                          F.sum("n0").over(upper).alias("r0"), F.sum("n1").over(upper).alias("r1"))
    # A side's rows times its impurity.
    impure = lambda a, b: 2.0 * a * b / (a + b)
    a, b, r0, r1 = (F.col(c).cast("double") for c in ("all0", "all1", "r0", "r1"))
    parts = (F.col("feature") >= 0) & (r0 + r1 > 0) & (r0 + r1 < a + b)
    gain = F.when(parts, (impure(a, b) - impure(r0, r1) - impure(a - r0, b - r1)) / (a + b))
    split = F.struct(gain.alias("gain"), (-F.col("feature")).alias("feature"), (-F.col("bin")).alias("bin"), "r0", "r1")
    return sides.groupBy("node").agg(F.max("all0").alias("n0"), F.max("all1").alias("n1"),
                                     F.max(F.when(gain > LEAST_GAIN, split)).alias("split"))


class SparseForest(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Random forest for labels 0 and 1 and features that are never negative.

    Each tree draws rows with replacement and, at each node, the square root of the
    number of features. What it draws follows from the seed and a row's values, so
    the same rows give the same forest, however they are partitioned.
    """

    settings = Param(Params._dummy(), "settings", "number of trees, seed, depth, bins, label and features columns")

    def __init__(self, num_trees: int = 50, seed: int = 42, depth: int = 5, bins: int = 32,
                 label: str = "sentiment_label", features: str = "features"):
        super().__init__()
        self._set(settings={"num_trees": num_trees, "seed": seed, "depth": depth, "bins": bins,
                            "label": label, "features": features})

    def _fit(self, dataset: DataFrame) -> "SparseForestModel":
        s = self.getOrDefault(self.settings)
        trees, depth = s["num_trees"], s["depth"]
        size = dataset.select(F.unwrap_udt(F.col(s["features"])).alias("v")).select(
            F.coalesce("v.size", F.size("v.values"))).first()[0]
        plain = [c for c, kind in dataset.dtypes if kind in ("int", "bigint", "string")]
        rows = dataset.select(F.col(s["label"]).cast("long").alias("label"), *_sparse(dataset, s["features"]), *[
            F.col(c).alias(f"plain_{i}") for i, c in enumerate(plain)])
        key = F.xxhash64(F.lit(s["seed"]), "indices", "values", *[f"plain_{i}" for i in range(len(plain))])
        rows = rows.select("label", key.alias("key"), "indices", "values")
        edges = _bin_edges(rows, size, s["bins"])
        feature, cut = np.full((trees, 2 << depth), -1), np.zeros((trees, 2 << depth), int)
        positive = np.full((trees, 2 << depth), 0.5)
        nodes = [(tree, 1) for tree in range(trees)]
        for level in range(depth):
            if not nodes:
                break
            drawn = np.stack([np.random.default_rng([s["seed"], *node]).choice(size, math.ceil(math.sqrt(size)), replace=False)
                              for node in nodes])
            counts = rows.mapInArrow(_level_counts(edges, feature.copy(), cut.copy(), level, nodes, drawn),
                                     "node long, feature long, bin long, n0 long, n1 long")
            grown = []
            for r in sorted(_best_splits(counts).collect(), key=lambda r: r.node):
                tree, node = nodes[r.node]
                if r.n0 + r.n1:
                    positive[tree, node] = r.n1 / (r.n0 + r.n1)
                if r.split is None:
                    continue
                # Bins from this one on go right.
                feature[tree, node], cut[tree, node] = -r.split.feature, -r.split.bin - 1
                right = r.split.r0, r.split.r1
                for child, (n0, n1) in ((2 * node, (r.n0 - right[0], r.n1 - right[1])), (2 * node + 1, right)):
                    positive[tree, child] = n1 / (n0 + n1)
                    if n0 and n1:
                        grown.append((tree, child))
            nodes = grown
        value = np.where(feature < 0, 0.0, edges[feature, np.minimum(cut, edges.shape[1] - 1)])
        return SparseForestModel({"size": int(size), "depth": depth, "features": s["features"], "feature": feature.tolist(),
                                  "cut": value.tolist(), "positive": positive.tolist()})


class SparseForestModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest. Adds rawPrediction (the trees' summed class shares), probability and prediction."""

    trees = Param(Params._dummy(), "trees", "per tree and node: feature, cut and share of label 1")

    def __init__(self, trees: dict | None = None):
        super().__init__()
        if trees:
            self._set(trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        t = self.getOrDefault(self.trees)
        size, depth = t["size"], t["depth"]
        feature, cut, positive = (np.array(t[name]) for name in ("feature", "cut", "positive"))

        def votes(indices: pa.Array, values: pa.Array) -> pa.Array:
            found = [np.zeros(0)]
            for start in range(0, len(indices), SCORED_ROWS):
                part = indices[start:start + SCORED_ROWS]
                dense, place = _dense(len(part), size, feature, _entries(part, values[start:start + SCORED_ROWS]))
                found.append(sum(positive[i][_leaves(dense, place, feature[i], cut[i], depth)] for i in range(len(feature))))
            return pa.array(np.concatenate(found))

        votes.__annotations__ = {"indices": pa.Array, "values": pa.Array, "return": pa.Array}
        n = float(len(feature))
        scored = dataset.withColumn("_votes", F.arrow_udf(votes, "double")(*_sparse(dataset, t["features"])))
        of = F.col("_votes")
        return (scored.withColumn("rawPrediction", array_to_vector(F.array(n - of, of)))
                      .withColumn("probability", array_to_vector(F.array(1 - of / n, of / n)))
                      .withColumn("prediction", (of / n > 0.5).cast("double")).drop("_votes"))
