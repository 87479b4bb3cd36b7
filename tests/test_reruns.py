"""Jobs run again after their input changed, or after an earlier run broke off."""

import os

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from revlens.operators import evaluate, features, models
from revlens.plans import ingest, training
from revlens.streaming.incoming import ExactlyOnceWriter, MESSAGE_COLUMNS, dedupe_transform
from revlens.functions.dates import epoch_to_date

HEADER = "asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime"
GOOD = 'B1,"[0, 1]",5,fine book,"02 7, 2013",A1,N,S,1360195200'


def test_training_follows_changed_reviews(spark, small_dir, scratch):
    reviews = spark.read.parquet(os.path.join(small_dir, "reviews.parquet"))
    target = os.path.join(scratch, "reviews.parquet")
    totals = []
    for part in (reviews.where("review_id % 2 = 0"), reviews):
        part.write.mode("overwrite").parquet(target)
        totals.append(training.sentiment_training_run(spark, scratch).first().total_records)
    assert totals[0] < totals[1]


def test_file_landed_again_replaces_its_records(spark, scratch):
    def land(*lines):
        rows = [("f1.csv", i, line) for i, line in enumerate((HEADER, *lines), 1)]
        spark.createDataFrame(rows, "file_name string, line_no long, line string").write.mode(
            "overwrite").parquet(os.path.join(scratch, "review_lines.parquet"))
        return ingest.review_csv_ingest(spark, scratch).count()

    assert land(GOOD) == 1
    assert land(GOOD.replace(",5,", ",five,")) == 0
    assert land(GOOD, GOOD.replace("A1", "A2")) == 2
    assert land() == 0


def test_stream_resumes_after_unfinished_batches(spark, scratch):
    out = os.path.join(scratch, "out")
    schema = "text_id long, sent_at timestamp, received_at timestamp, channel string, asin string, text string"
    now = F.timestamp_seconds(F.lit(1_400_000_000))
    batch = lambda *ids: spark.createDataFrame([(i,) for i in ids], "text_id long").select(
        "text_id", now.alias("sent_at"), now.alias("received_at"),
        *[F.lit("x").alias(c) for c in ("channel", "asin", "text")]).select(*MESSAGE_COLUMNS)
    write = ExactlyOnceWriter(out, dedupe_transform)
    for number, ids in ((0, (1, 2)), (1, (2, 3))):
        os.makedirs(os.path.join(out, f"batch={number}", "_temporary"))
        write(batch(*ids), number)
    assert sorted(r.text_id for r in spark.read.schema(schema).parquet(out).collect()) == [1, 2, 3]


def test_approximate_auc_with_busy_neighbouring_scores(spark):
    rows = [("m", float(i % 2), i / 5000) for i in range(5000)]
    rows += [("m", float(k % 2), 0.5 + k * 1e-6) for k in range(4) for _ in range(5000)]
    scores = spark.createDataFrame(rows, "model string, sentiment_label double, score double")
    exact = evaluate.auc_roc(scores).first().auc
    assert abs(evaluate.approx_auc_roc(scores).first()[-1] - exact) <= 0.01 * exact


def test_text_that_cleans_to_nothing_is_the_zero_vector(spark):
    train = spark.createDataFrame(
        [(0.0, Vectors.sparse(2, [0], [1.0])), (1.0, Vectors.sparse(2, [1], [1.0])), (1.0, Vectors.sparse(2, [], []))],
        ["sentiment_label", "features"])
    classifier = models.logistic_regression().fit(train)
    texts = spark.createDataFrame([("123",), (None,)], "text string")
    scored = models.score_text(texts, features.feature_model(["", "good"], [1.0, 1.0]), classifier).collect()
    want = max(classifier.predictProbability(Vectors.sparse(2, [], [])))
    assert all(abs(r.confidence - want) < 1e-9 for r in scored)


def test_date_beyond_range_is_null(spark):
    assert spark.range(1).select(epoch_to_date(F.lit(2 ** 62))).first()[0] is None
