"""k-core, decision thresholds and exact AUC against brute-force versions."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from revlens.operators.cores import k_core, with_counts
from revlens.operators.evaluate import auc_roc, best_threshold
from revlens.plans import preparation


def plain_core(rows, k):
    """Rows (id, product, reviewer) left after dropping one sparse row at a time."""
    rows = [r for r in rows if r[1] is not None and r[2] is not None]
    while True:
        sides = [Counter(r[i] for r in rows) for i in (1, 2)]
        weak = next((r for r in rows if sides[0][r[1]] < k or sides[1][r[2]] < k), None)
        if weak is None:
            return rows
        rows.remove(weak)


def test_core_of_a_long_chain(spark):
    # Each product is kept alive only by the reviewer before it, so rows fall one round after another.
    chain = [(i, f"p{i // 2}", f"r{(i + 1) // 2}") for i in range(14)]
    ring = [(100 + i, f"q{i % 3}", f"s{(i + i // 3) % 3}") for i in range(9)]
    rows = [*chain, *ring, (200, None, "s0"), (201, "q0", None), (202, "Q0", "s0"), (203, "q0", "p0")]
    found = k_core(spark.createDataFrame(rows, "review_id long, asin string, reviewerID string"), 2)
    assert sorted(map(tuple, found.select("review_id", "asin", "reviewerID").collect())) == sorted(plain_core(rows, 2))
    assert found.count() == 9


@pytest.mark.parametrize("seed", [1, 2])
def test_core_of_random_reviews(spark, seed):
    pick = random.Random(seed)
    rows = [(i, f"p{int(pick.expovariate(0.15))}", f"r{int(pick.expovariate(0.1))}") for i in range(400)]
    core = k_core(spark.createDataFrame(rows, "review_id long, asin string, reviewerID string"), 5)
    want = plain_core(rows, 5)
    by = [Counter(r[i] for r in want) for i in (1, 2)]
    found = with_counts(core, {"reviewerID": "n_reviewer", "asin": "n_product"})
    got = found.select("review_id", "n_reviewer", "n_product").collect()
    assert sorted(map(tuple, got)) == sorted((i, by[1][r], by[0][p]) for i, p, r in want)


def test_no_core(spark):
    few = spark.createDataFrame([(1, "p", "r")], "review_id long, asin string, reviewerID string")
    assert k_core(few, 2).count() == 0 and k_core(few.limit(0), 2).count() == 0


def plain_threshold(rows):
    """(threshold, balanced accuracy, recalls, accuracy at 0.5) by trying every score."""
    rows = [(y, p) for y, p in rows if p is not None and p == p]
    n = Counter(y for y, _ in rows)
    if not n[0] or not n[1]:
        return (None,) * 5

    def recalls(positive):
        return (Fraction(sum(y == 0 and not positive(p) for y, p in rows), n[0]),
                Fraction(sum(y == 1 and positive(p) for y, p in rows), n[1]))

    best = max({p for _, p in rows}, key=lambda t: (sum(recalls(lambda p: p >= t)), t))
    low, high = recalls(lambda p: p >= best)
    return best, float(low + high) / 2, float(low), float(high), float(sum(recalls(lambda p: p > 0.5))) / 2


def test_best_threshold_equals_trying_all(spark):
    pick = random.Random(7)
    rows = {f"m{i}": [(int(pick.random() < 0.7), round(pick.random(), i % 3 + 1)) for _ in range(60)] for i in range(8)}
    rows |= {"one class": [(1, 0.2), (1, 0.7)], "ties": [(0, 0.4)] * 5 + [(1, 0.4)] * 9,
             "odd": [(0, None), (1, float("nan")), (0, 0.1), (1, 0.4), (0, 0.6), (1, 0.9)]}
    table = [(name, y, p) for name, own in rows.items() for y, p in own]
    found = best_threshold(spark.createDataFrame(table, "model string, sentiment_label int, score double"))
    for r in found.collect():
        assert tuple(r)[1:] == pytest.approx(plain_threshold(rows[r.model]), nan_ok=True)
        assert r.threshold is None or r.balanced_accuracy >= r.default_balanced_accuracy - 1e-12
    assert found.count() == len(rows)


def test_auc_with_more_ranges_than_scores(spark):
    pick = random.Random(4)
    rows = [("m", int(pick.random() < 0.4), pick.randint(0, 30) / 10) for _ in range(300)]
    wins = [1.0 if a > b else 0.5 if a == b else 0.0 for _, y, a in rows if y for _, z, b in rows if not z]
    for ranges in (1, 5, 200):
        found = auc_roc(spark.createDataFrame(rows, "model string, sentiment_label int, score double"), n_bins=ranges)
        assert found.first().auc == pytest.approx(sum(wins) / len(wins))


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_date_profile_counts_odd_values(spark, scratch, zone):
    reviews = [(1, "02 7, 2013", 0), (1, "02 7, 2013", 0), (2, "2 7, 2013", -1), (3, "02 30, 2013", 10 ** 15),
               (4, None, None), (5, "2013-02-07", 253402300800), (6, "1 1, 0000", 253402300799), (7, "2 7, 2013\n", 86399)]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        spark.createDataFrame(reviews, "review_id long, reviewTime string, unixReviewTime long").write.parquet(
            f"{scratch}/reviews.parquet")
        spark.range(2).selectExpr("timestamp_seconds(86399 + id) as sent_at", "timestamp_seconds(-1) as received_at"
                                  ).write.parquet(f"{scratch}/incoming_texts.parquet")
        found = {r.column_name: [str(v) for v in tuple(r)[1:]] for r in
                 preparation.date_column_profile(spark, scratch).selectExpr(
                     "column_name", "n_rows", "n_missing", "n_unreadable", "n_dates",
                     "string(first_date) first_date", "string(last_date) last_date").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert found == {
        "reviews.reviewTime": ["7", "1", "4", "1", "2013-02-07", "2013-02-07"],
        "reviews.unixReviewTime": ["7", "1", "2", "3", "1969-12-31", "9999-12-31"],
        "incoming_texts.sent_at": ["2", "0", "0", "2", "1970-01-01", "1970-01-02"],
        "incoming_texts.received_at": ["2", "0", "0", "1", "1969-12-31", "1969-12-31"]}
