"""Tuning, term weights, features without test text, and checks on landed reviews."""

import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import split, tuning
from revlens.plans import scoring, text_features, training
from revlens.streaming.incoming import SeenIds

HEADER = "asin,helpful,overall,reviewText,reviewTime,reviewerID,reviewerName,summary,unixReviewTime"


@pytest.fixture(scope="module")
def changed(spark, small_dir, tmp_path_factory):
    """The reviews with the ratings and words of test rows replaced."""
    folder = str(tmp_path_factory.mktemp("changed"))
    reviews = spark.read.parquet(os.path.join(small_dir, "reviews.parquet"))
    test = ~split.is_train()
    reviews = reviews.withColumn("overall", F.when(test & (F.col("overall") != 3), 6 - F.col("overall"))
                                 .otherwise(F.col("overall")))
    reviews.withColumn("reviewText", F.when(test, "zzz zzz unknown words").otherwise(F.col("reviewText"))).write.parquet(
        os.path.join(folder, "reviews.parquet"))
    return folder


def test_weights_explain_the_margins(spark, small_dir):
    weights = training.logistic_term_weights(spark, small_dir)
    vocabulary = text_features.vocabulary(spark, small_dir)
    assert weights.count() == vocabulary.count()
    assert weights.join(vocabulary, ["term_index", "term"]).count() == vocabulary.count()
    margins = training.train_logistic_model(spark, small_dir)
    sums = (text_features.tfidf_long(spark, small_dir).join(weights, "term_index")
            .groupBy("review_id").agg(F.sum(F.col("weight") * F.col("value")).alias("total")))
    rest = margins.join(sums, "review_id", "left").select(F.col("margin") - F.coalesce("total", F.lit(0.0))).collect()
    assert max(r[0] for r in rest) - min(r[0] for r in rest) < 1e-6


def test_tuning_ignores_test_labels(spark, small_dir, scratch):
    reviews = spark.read.parquet(os.path.join(small_dir, "reviews.parquet"))
    flipped = F.when(~split.is_train() & (F.col("overall") != 3), 6 - F.col("overall")).otherwise(F.col("overall"))
    reviews.withColumn("overall", flipped).write.parquet(os.path.join(scratch, "reviews.parquet"))
    one, other = (training.tune_logistic_model(spark, d).orderBy("setting").collect() for d in (small_dir, scratch))
    assert [r.reg_param for r in one] == list(tuning.REG_PARAMS) and sum(r.selected for r in one) == 1
    for a, b in zip(one, other):
        assert (a.n_rows, a.selected) == (b.n_rows, b.selected) and a.mean_auc == pytest.approx(b.mean_auc)
        assert (a.test_auc is None) == (not a.selected)
    best = max(one, key=lambda r: r.mean_auc)
    assert best.selected and best.test_auc == pytest.approx(1 - next(r for r in other if r.selected).test_auc, abs=1e-6)


def test_test_text_does_not_shape_the_features(spark, small_dir, changed):
    before = training.training_with_train_only_features(spark, small_dir).first()
    terms = lambda d: {tuple(r) for r in training.load_vocabulary(spark, d, "train").collect()}
    known = terms(small_dir)
    after = training.training_with_train_only_features(spark, changed).first()
    assert terms(changed) == known and len(known) == before.features_extracted == after.features_extracted
    assert before.weighted_recall == pytest.approx(before.accuracy)


def test_only_unseen_landed_reviews_are_checked(spark, small_dir, scratch):
    reviews = spark.read.parquet(os.path.join(small_dir, "reviews.parquet"))
    # Made-up reviewers and products, one of them null in both tables.
    odd = reviews.limit(1).withColumn("asin", F.lit("B1")).withColumn("reviewerID", F.lit(None).cast("string"))
    reviews.union(odd).write.parquet(os.path.join(scratch, "reviews.parquet"))
    known = reviews.where("asin is not null and reviewerID is not null").first()
    line = lambda asin, rating, who, text="Loved this great book": f"{asin},x,{rating},{text},t,{who},N,Great,1"
    files = {"a": [line("B1", 5, "A1"), line("B1", 5, "A1"), line("B1", 1, "A1"), line("B1", 3, "A2"), line("B1", 5, ""),
                   line("B2", 5, ""), line(known.asin, 5, known.reviewerID), line("B1", 5, "A9", ""), line("B1", "five", "A3")],
             "b": [line("B1", 3, "A2")], "c": [line("B3", 4, "A4")]}
    rows = [(name, i, text) for name, lines in files.items() for i, text in enumerate([HEADER, *lines], 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(
        os.path.join(scratch, "review_lines.parquet"))
    found = {r.file_name: r for r in scoring.evaluate_on_new_exports(spark, scratch).collect()}
    assert {name: (r.n_reviews, r.n_negative) for name, r in found.items()} == {"a": (4, 1), "c": (1, 0)}
    a = found["a"]
    assert a.accuracy * 4 == pytest.approx(a.recall_negative + 3 * a.recall_positive)
    assert found["c"].recall_negative is None


def test_feature_summary_saves_its_model(spark, small_dir):
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    from revlens.operators import prepare
    from revlens.sources import storage, tables
    totals = {r.review_id: r.total for r in training.feature_rows_summary(spark, small_dir).collect()}
    model = PipelineModel.load(storage.job_dir(spark, small_dir, "feature_rows", "feature_model"))
    docs = model.transform(prepare.documents(tables.reviews(spark, small_dir)))
    for r in docs.select("review_id", vector_to_array("features").alias("f")).collect():
        assert totals[r.review_id] == pytest.approx(sum(r.f))


def test_an_old_message_opens_one_bucket(spark, scratch):
    seen = SeenIds(os.path.join(scratch, "seen"), buckets=8, merge_every=4)
    ids = lambda *parts: spark.createDataFrame([(i,) for part in parts for i in part], "text_id long")
    for batch in range(6):
        assert (seen.among(ids(range(batch * 100, batch * 100 + 100)), batch) is None) == (batch == 0)
        seen.add(ids(range(batch * 100, batch * 100 + 100)), batch)
    found = {r.text_id for r in seen.among(ids([7], range(600, 700)), 6).collect()}
    bucket = "pmod(xxhash64(text_id), 8)"
    same = {r.text_id for r in ids(range(600)).where(f"{bucket} = (select {bucket} from values (7L) t(text_id))").collect()}
    assert 7 in found and found <= same
    assert os.path.exists(os.path.join(scratch, "seen", "until=4", "_SUCCESS"))
