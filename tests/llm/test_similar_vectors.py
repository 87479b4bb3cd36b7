"""Links between vectors against all cosines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import small_world
from revlens.llm.similar_vectors import _spread_join, link_vectors

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows, limit=0.9):
    """(vec_id, n_links, component_id) from the cosines of all pairs."""
    usable = [i for i, (_, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    linked = [[] for _ in rows]
    for i in usable:
        for j in usable:
            a, b = (np.array(rows[k][1], np.float32).astype(float) for k in (i, j))
            if i != j and len(a) == len(b) and a @ b >= limit * np.sqrt(a @ a) * np.sqrt(b @ b):
                linked[i].append(j)
    group = list(range(len(rows)))
    for _ in rows:
        new = [min([group[i], *[group[j] for j in near]]) for i, near in enumerate(linked)]
        if new == group:
            break
        group = new
    ids = lambda g: [rows[i][0] for i, h in enumerate(group) if h == g and rows[i][0] is not None]
    return [(rows[i][0], len(linked[i]), min(ids(group[i]), default=None)) for i in range(len(rows))]


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: groups of near copies, a chain, many equal ones, and odd values."""
    random = np.random.default_rng(2)
    out = [random.normal(size=16) for _ in range(150)]
    out += [out[0] + random.normal(size=16) * 0.1 for _ in range(120)]
    out += [out[i] * 3 + random.normal(size=16) * 0.9 for i in range(1, 40)]
    out += [out[50]] * 80
    out += [np.r_[np.cos(i * 0.4), np.sin(i * 0.4), np.zeros(14)] for i in range(6)]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(random.permutation(len(out)) + 10, out)]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0], [2.0, 4.0]]
    return [*rows, *[(1000 + i, v) for i, v in enumerate(odd)], rows[3], (None, rows[4][1])]


def test_vectors_are_linked(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("node", F.lit("clash"))
    found = link_vectors(table, "vec_id", "embedding").collect()
    assert sorted(str(tuple(r)[:3]) for r in found) == sorted(map(str, plain(rows)))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA), "vec_id", "embedding").count() == 0


def test_graph_finds_the_nearest():
    random = np.random.default_rng(1)
    vectors = random.normal(size=(3000, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = small_world.build(vectors)
    queries = vectors[:300] + random.normal(size=(300, 24)).astype(np.float32) * 0.05
    ids, _ = small_world.nearest(graph, queries, 64)
    true = np.argsort(-(queries @ vectors.T), 1)[:, :10]
    found = np.mean([len(set(a[:10]) & set(b)) / 10 for a, b in zip(ids, true)])
    assert found > 0.9


def test_spread_values_are_not_broadcast(spark):
    """Copies of the values for each part would pass through Spark's driver."""
    rows = spark.range(100).selectExpr("id", "id % 7 as k")
    joined = _spread_join(rows, spark.range(7).selectExpr("id as k", "id * 2 as v"), "k", "id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.v) for r in joined.collect()} == {(i, i % 7 * 2) for i in range(100)}
