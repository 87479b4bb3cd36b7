import hashlib
import random

from pyspark.sql import functions as F

from revlens.operators import ordering, split


def test_split_matches_md5_rule_and_ignores_partitioning(spark):
    ids = list(range(1, 600)) + [10 ** 12 + 7, -5]
    df = spark.createDataFrame([(i,) for i in ids], "review_id long")
    want = {i: ("train" if hashlib.md5(f"42:{i}".encode()).hexdigest()[:8] < "cccccccd" else "test")
            for i in ids}
    for parts in (1, 5):
        got = {r.review_id: r.split for r in split.with_split(df.repartition(parts)).collect()}
        assert got == want
    n_train = sum(v == "train" for v in want.values())
    assert 0.7 < n_train / len(ids) < 0.9


def test_top_k_per_group_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "hot"]) if i % 3 else "hot", f"t{rnd.randint(0, 60)}", rnd.randint(0, 9))
            for i in range(900)]
    df = spark.createDataFrame(rows, "g string, term string, n int").groupBy("g", "term").agg(F.sum("n").alias("n"))
    got = ordering.top_k_per_group(df, ["g"], [F.desc("n"), F.asc("term")], 5, fanout=4, spread_col="term")
    got = sorted((r.g, r["rank"], r.term) for r in got.collect())
    want = []
    for g in sorted({r[0] for r in rows}):
        items = sorted(((r.n, r.term) for r in df.where(F.col("g") == g).collect()), key=lambda x: (-x[0], x[1]))
        want += [(g, i + 1, t) for i, (_, t) in enumerate(items[:5])]
    assert got == sorted(want)
