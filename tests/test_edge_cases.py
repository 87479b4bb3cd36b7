"""Edge cases of loading, reporting and scoring. Rows are made up for the test."""

from pyspark.sql import functions as F

from revlens.operators import evaluate, explore, insights, prepare
from revlens.sources import tables
from revlens.sources.tables import REVIEW_SCHEMA


def test_csv_scan_keeps_quoted_commas_and_casts_by_name(spark, scratch):
    path = scratch + "/r.csv"
    with open(path, "w") as f:
        f.write("asin,overall,reviewText\n")
        f.write('B1,5,"say ""hi, there"", ok"\n')
        f.write('B2,5.0,"two\nlines"\n')
        f.write("007,x,\n")
    df = tables.csv_scan(spark, path, schema="asin STRING, overall INT, reviewText STRING")
    rows = df.collect()
    assert rows[0].reviewText == 'say "hi, there", ok' and rows[0].overall == 5
    assert rows[1].reviewText == "two\nlines" and rows[1].overall is None
    assert rows[2].asin == "007" and rows[2].overall is None


def _labelled(spark, ratings):
    rows = [(i, "B1", None, r, "t", None, "A", "n", "s", 1399248000) for i, r in enumerate(ratings)]
    return prepare.labelled_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA), ["unixReviewTime"])


def test_single_class_reports_are_zero_filled(spark):
    lab = _labelled(spark, [5, 4, 5])
    cross = [tuple(r) for r in explore.rating_sentiment_crosstab(lab).collect()]
    assert cross == [(4, 0, 1), (5, 0, 2)]
    counts = [tuple(r) for r in explore.sentiment_counts(lab).collect()]
    assert counts == [(0, "Negative", 0), (1, "Positive", 3)]
    share = [tuple(r) for r in explore.sentiment_share(lab).collect()]
    assert share == [("Positive", 3, 100.0, 1)]


def test_empty_input_reports(spark):
    lab = _labelled(spark, [3, 3])
    assert [r.n for r in explore.sentiment_counts(lab).collect()] == [0, 0]
    assert explore.monthly_volume(lab).count() == 0


def test_constant_prediction_gives_null_correlation(spark):
    schema = ("model string, review_id long, sentiment_label int, rawPrediction array<double>, "
              "probability array<double>, prediction double")
    scored = spark.createDataFrame(
        [("m", i, 1, [0.0, 1.0], [0.1, 0.9], 1.0) for i in range(4)], schema)
    reviews = spark.createDataFrame([(i, 4 + i % 2) for i in range(4)], "review_id long, overall int")
    r = insights.rating_prediction_corr(scored, reviews).first()
    assert r.n_rows == 4 and r.correlation is None
    best = spark.createDataFrame([("m",)], "best_model string")
    s = insights.insight_summary(scored, reviews, best).first()
    assert s.correlation is None and s.pct_positive == 100.0 and s.pct_negative == 0.0


def test_rounding_of_product_means(spark):
    schema = ("model string, review_id long, sentiment_label int, rawPrediction array<double>, "
              "probability array<double>, prediction double")
    scored = spark.createDataFrame(
        [("m", i, 1, [0.0, 1.0], [0.1, 0.9], 1.0 if i == 0 else 0.0) for i in range(16)], schema)
    reviews = spark.createDataFrame([(i, "B1", 4) for i in range(16)], "review_id long, asin string, overall int")
    r = insights.product_sentiment(scored, reviews).first()
    assert r.Avg_Predicted_Sentiment == 0.062 and r.Review_Count == 16


def test_prediction_confidence_is_probability_of_predicted_class(spark):
    schema = ("model string, review_id long, sentiment_label int, rawPrediction array<double>, "
              "probability array<double>, prediction double")
    scored = spark.createDataFrame([("m", 1, 0, [1.0, -1.0], [0.7, 0.3], 0.0),
                                    ("m", 2, 1, [-2.0, 2.0], [0.2, 0.8], 1.0)], schema)
    got = {r.review_id: (r.sentiment, r.confidence) for r in evaluate.prediction_confidence(scored).collect()}
    assert got == {1: ("Negative", 0.7), 2: ("Positive", 0.8)}
