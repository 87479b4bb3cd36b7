"""Calibration, review versions and product reports against brute-force versions on made-up rows."""

import datetime
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from revlens.operators import products
from revlens.operators.calibrate import calibrate
from revlens.operators.history import review_versions
from revlens.operators.products import complaint_phrases, turning_points
from revlens.plans import evaluation, exploration, ingest


def pooled(rows):
    """score -> calibrated value, by pooling neighbours that are out of order."""
    groups = []
    for score in sorted({s for _, s in rows}):
        labels = [y for y, s in rows if s == score]
        groups.append(([score], sum(labels), len(labels)))
        while len(groups) > 1 and Fraction(*groups[-2][1:]) >= Fraction(*groups[-1][1:]):
            s, y, n = groups.pop()
            groups[-1] = (groups[-1][0] + s, groups[-1][1] + y, groups[-1][2] + n)
    return {s: y / n for scores, y, n in groups for s in scores}


@pytest.mark.parametrize("block_rows", [7, 100_000])
def test_calibration(spark, block_rows):
    pick = random.Random(3)
    rows = {"a": [(int(pick.random() < s), s) for s in (round(pick.random(), 2) for _ in range(300))] + [(1, 0.4)] * 40,
            "b": [(1, 0.9), (0, 0.95)], "c": [(0, 0.5)]}
    table = [(m, y, s) for m, some in rows.items() for y, s in some]
    odd = [("a", 1, None), ("a", 1, float("nan")), ("d", 0, None)]
    scores = spark.createDataFrame(table + odd, "model string, sentiment_label int, score double")
    found = calibrate(scores, block_rows=block_rows).collect()
    want = {(m, s): v for m, some in rows.items() for s, v in pooled(some).items()}
    assert {(r.model, r.score): r.calibrated for r in found} == pytest.approx(want) and len(found) == len(want)
    assert sum(r.n_rows for r in found) == len(table)
    assert calibrate(scores.limit(0)).count() == 0


def test_review_versions(spark):
    stored = [(1, "r", "p", 5, "good", "s", 10), (1, "r", "p", 5, "good", "s", 10), (2, "r", "p", 5, "good", "s", 20),
              (3, "r", "p", 4, "", None, 30), (4, "r", "p", 4, None, "", 40), (5, "r", "p", 1, "old", "s", 50),
              (6, "R", "p", 2, "x", "y", 5), (7, None, "p", 2, "x", "y", 5), (8, "r", "p", 2, "x", "y", None)]
    landed = [("f", 3, "r", "p", 2, "new", "s", 50), ("f", 2, "r", "p", 3, "older", "s", 50), ("g", 1, "r", "p", 5, "good", "s", 60)]
    content = "reviewerID string, asin string, overall int, reviewText string, summary string, unixReviewTime long"
    found = review_versions(spark.createDataFrame(stored, "review_id long, " + content),
                            spark.createDataFrame(landed, "file_name string, line_no long, " + content))
    assert sorted(map(tuple, found.select("reviewerID", "version", "overall", "reviewText", "summary", "valid_from", "valid_to")
                      .collect())) == [
        ("R", 1, 2, "x", "y", 5, None), ("r", 1, 5, "good", "s", 10, 30), ("r", 2, 4, None, None, 30, 50),
        ("r", 3, 2, "new", "s", 50, 60), ("r", 4, 5, "good", "s", 60, None)]


def test_complaint_phrases(spark):
    pick = random.Random(8)
    docs = [(pick.choice(["p", "q", None]), pick.randrange(2), pick.choices(["not", "good", "bad", "", "so"], k=pick.randrange(7)))
            for _ in range(150)] + [("one", 0, ["not", "good"])]
    want = []
    for asin in ("p", "q", "one"):
        own = [(y, [w for w in words if w]) for a, y, words in docs if a == asin]
        held, bad, r = Counter(), Counter(), sum(y == 0 for y, _ in own)
        for y, words in own:
            for phrase in {" ".join(pair) for pair in zip(words, words[1:])}:
                held[phrase] += 1
                bad[phrase] += y == 0
        scores = [(-round(a * math.log(a * len(own) / (r * held[t])), 6), -a, t) for t, a in bad.items() if a > 1]
        best = sorted(s for s in scores if s[0] < 0)[:5]
        want += [(asin, i, t, -s, -a, held[t]) for i, (s, a, t) in enumerate(best, 1)]
    found = complaint_phrases(spark.createDataFrame(docs, "asin string, sentiment_label int, words array<string>"))
    assert sorted(map(tuple, found.collect())) == sorted(want) and want


def test_turning_points(spark):
    pick = random.Random(2)
    month = lambda m: datetime.date(2013 + m // 12, m % 12 + 1, 1)
    rows = [(f"p{pick.randrange(12)}", pick.randrange(2), pick.randrange(9)) for _ in range(120)]
    rows += [("same", 1, 1), ("same", 1, 2), ("once", 0, 3), ("once", 1, 3), (None, 1, 1), ("tie", 1, 0), ("tie", 0, 1), ("tie", 1, 2)]
    products = defaultdict(list)
    for asin, y, m in rows:
        products[asin].append((m, y))
    want = {}
    for asin, own in products.items():
        rate = Fraction(sum(y for _, y in own), len(own))
        gaps = []
        for m in sorted({m for m, _ in own})[1:]:
            before = [y for n, y in own if n < m]
            gaps.append((-abs(sum(before) - rate * len(before)), m, sum(before) - rate * len(before), len(before)))
        if asin and gaps and 0 < rate < 1:
            _, m, gap, n = min(gaps)
            want[asin] = (month(m), n, len(own) - n, pytest.approx(float(gap)))
    seconds = lambda m: int(datetime.datetime.combine(month(m), datetime.time(12), datetime.timezone.utc).timestamp())
    table = [(a, y, seconds(m)) for a, y, m in rows] + [("tie", 0, None)]
    found = turning_points(spark.createDataFrame(table, "asin string, sentiment_label int, unixReviewTime long")).collect()
    assert {r.asin: (r.turning_month, r.n_before, r.n_after, r.surplus) for r in found} == want
    assert all((r.surplus > 0) == (r.pct_positive_before > r.pct_positive_after) for r in found)


@pytest.mark.parametrize("job, columns", [
    (evaluation.calibrate_confidence, "model prob_positive n_rows n_positive calibrated"),
    (ingest.review_history, "reviewerID asin version overall reviewText summary valid_from valid_to"),
    (exploration.product_complaint_phrases, "asin rank phrase score negative_reviews all_reviews"),
    (exploration.sentiment_turning_points,
     "asin turning_month n_before n_after pct_positive_before pct_positive_after surplus")])
def test_jobs_run(spark, small_dir, job, columns):
    found = job(spark, small_dir)
    assert found.columns == columns.split() and found.count() > 0


def test_complaint_phrases_are_the_same_by_either_join(spark, monkeypatch):
    # Made-up words of reviews.
    rows = [("p", 0, "poor paper again"), ("p", 0, "very poor paper"), ("p", 1, "no poor paper here"),
            ("p", 1, "a good book"), ("q", 1, "poor paper"), ("q", 0, "poor")]
    docs = spark.createDataFrame([(a, y, t.split()) for a, y, t in rows], "asin string, sentiment_label int, words array<string>")
    found = []
    for most in (products.MOST_BROADCAST, 0):
        monkeypatch.setattr(products, "MOST_BROADCAST", most)
        found.append([tuple(r)[:3] + tuple(r)[4:] for r in products.complaint_phrases(docs).collect()])
    assert found[0] == found[1] == [("p", 1, "poor paper", 2, 3)]
