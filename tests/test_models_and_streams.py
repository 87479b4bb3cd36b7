import math
import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from revlens.operators import features, models
from revlens.plans import scoring, training
from revlens.streaming import incoming


def test_models_learn_a_separable_corpus(spark):
    # Made-up review snippets for the test.
    pos = ["great fun read", "loved the great plot", "fun and lovely", "great lovely book"]
    neg = ["awful dull read", "hated the dull plot", "awful and boring", "boring awful book"]
    rows = [(i, 1, t) for i, t in enumerate(pos * 5)] + [(100 + i, 0, t) for i, t in enumerate(neg * 5)]
    docs = spark.createDataFrame(rows, "review_id long, sentiment_label int, cleanedText string")
    fmodel, _, _ = features.fit_feature_model(docs.select("review_id", "cleanedText"), min_doc_freq=1)
    feats = fmodel.transform(docs)
    lr = models.logistic_regression().fit(feats)
    rf = models.random_forest(num_trees=10).fit(feats)
    for m in (lr, rf):
        out = m.transform(feats).select("sentiment_label", "prediction",
                                        vector_to_array("probability").alias("p"),
                                        vector_to_array("rawPrediction").alias("r")).collect()
        assert all(r.prediction == r.sentiment_label for r in out)
        assert all(abs(sum(r.p) - 1) < 1e-9 for r in out)
    for r in lr.transform(feats).select(vector_to_array("rawPrediction").alias("r"),
                                        vector_to_array("probability").alias("p")).collect():
        assert abs(r.p[1] - 1 / (1 + math.exp(-r.r[1]))) < 1e-9


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return training.train(spark, small_dir)


def test_training_job_report(spark, small_dir, trained):
    row = training.sentiment_training_run(spark, small_dir).first()
    assert row.training_samples + row.test_samples == row.total_records
    assert 0 < row.features_extracted <= 10000
    assert row.best_model in ("logistic_regression", "random_forest")
    assert abs(row.weighted_recall - row.accuracy) < 1e-9
    assert abs(row.pct_positive + row.pct_negative - 100) < 1e-9
    lr = training.train_logistic_model(spark, small_dir)
    rf = training.train_random_forest(spark, small_dir)
    assert lr.count() == rf.count() == row.test_samples
    for r in lr.collect():
        assert abs(r.prob_positive - 1 / (1 + math.exp(-r.margin))) < 1e-9
        assert r.prediction == (1.0 if r.prob_positive > 0.5 else 0.0)
    for r in rf.collect():
        assert abs(r.raw_negative + r.raw_positive - 50) < 1e-6


def test_feature_summary_agrees_with_saved_model(spark, small_dir, trained):
    from pyspark.ml import PipelineModel
    summary = {r.review_id: r for r in training.feature_rows_summary(spark, small_dir).collect()}
    feats = spark.read.parquet(trained["features"])
    for r in feats.select("review_id", "split", vector_to_array("features").alias("a")).collect():
        s = summary[r.review_id]
        assert s.split == r.split
        assert abs(s.total - sum(r.a)) < 1e-6
        assert s.nnz >= sum(1 for x in r.a if x != 0)
    assert PipelineModel.load(trained["feature_model"]) is not None


def test_probe_scoring(spark, small_dir, trained):
    a = {r.probe_id: (r.sentiment, r.confidence) for r in scoring.predict_text_batch(spark, small_dir).collect()}
    b = {r.probe_id: (r.sentiment, r.confidence) for r in scoring.predict_text_batch(spark, small_dir).collect()}
    n = spark.read.parquet(os.path.join(small_dir, "probe_texts.parquet")).count()
    assert a == b and len(a) == n
    assert all(0.5 <= c <= 1.0 and s in ("Positive", "Negative") for s, c in a.values())
    tones = {r.intended_tone: r for r in scoring.probe_tone_agreement(spark, small_dir).collect()}
    assert sum(r.n_probes for r in tones.values()) == n
    assert all((r.agreement is None) == (t not in ("positive", "negative")) for t, r in tones.items())


def _split_incoming(spark, small_dir, target, parts=4):
    """Write the incoming messages as several files in arrival order."""
    df = spark.read.parquet(os.path.join(small_dir, "incoming_texts.parquet"))
    df = df.withColumn("_u", F.unix_micros("received_at"))
    qs = df.approxQuantile("_u", [i / parts for i in range(1, parts)], 0.0)
    edges = [-(2 ** 62)] + qs + [2 ** 62]
    paths = []
    for i in range(parts):
        part = df.where((F.col("_u") > edges[i]) & (F.col("_u") <= edges[i + 1])).drop("_u")
        p = os.path.join(target, f"part{i}")
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return df.drop("_u"), paths


def _move_into(spark, src_dir, dst_dir, index):
    import shutil
    for name in os.listdir(src_dir):
        if name.endswith(".parquet"):
            shutil.copy(os.path.join(src_dir, name), os.path.join(dst_dir, f"f{index}-{name}"))


def test_streams_equal_batch_across_batches_and_restart(spark, small_dir, trained, scratch):
    whole, parts = _split_incoming(spark, small_dir, os.path.join(scratch, "parts"))
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    for i in range(2):
        _move_into(spark, parts[i], src, i)
    incoming.stream_dedupe_texts(spark, small_dir, source=src, max_files_per_trigger=1).count()
    incoming.stream_hourly_text_volume(spark, small_dir, source=src, max_files_per_trigger=1).count()
    for i in range(2, len(parts)):
        _move_into(spark, parts[i], src, i)
    deduped = incoming.stream_dedupe_texts(spark, small_dir, source=src, max_files_per_trigger=1)
    got = sorted(map(tuple, deduped.collect()))
    from pyspark.sql import Window
    first = whole.withColumn("_r", F.row_number().over(Window.partitionBy("text_id").orderBy("received_at")))
    want = sorted(map(tuple, first.where("_r = 1").drop("_r").collect()))
    assert got == want

    hourly = incoming.stream_hourly_text_volume(spark, small_dir, source=src, max_files_per_trigger=1)
    got_h = {(r.hour_start, r.channel): (r.n_messages, r.n_late) for r in hourly.collect()}
    assert sum(v[0] for v in got_h.values()) == len(want)

    scored = incoming.predict_text_stream(spark, small_dir, source=src, max_files_per_trigger=2)
    fmodel, best = training.load_models(spark, small_dir)
    batch = models.score_text(first.where("_r = 1").drop("_r"), fmodel, best)
    want_s = {r.text_id: (r.sentiment, round(r.confidence, 9)) for r in batch.collect()}
    got_s = {r.text_id: (r.sentiment, round(r.confidence, 9)) for r in scored.collect()}
    assert got_s == want_s


def test_scoring_cleans_text_unless_told_not_to(spark, small_dir, trained):
    fmodel, best = training.load_models(spark, small_dir)
    # Made-up messages for the test.
    texts = spark.createDataFrame([(1, "AMAZING!!! <b>Loved</b> it"), (2, "10/10 !!!"), (3, None)],
                                  "text_id long, text string")
    cleaned = {r.text_id: r for r in models.score_text(texts, fmodel, best).collect()}
    raw = {r.text_id: r for r in models.score_text(texts, fmodel, best, clean=False).collect()}
    assert cleaned[1].cleanedText == "amazing loved it" and raw[1].cleanedText == "AMAZING!!! <b>Loved</b> it"
    assert cleaned[2].cleanedText == "" and cleaned[3].cleanedText == ""
    assert cleaned[2].confidence == cleaned[3].confidence
    assert all(0.5 <= r.confidence <= 1 for r in list(cleaned.values()) + list(raw.values()))


def test_features_can_be_fitted_on_training_rows_only(spark, small_dir, trained):
    p = training.train(spark, small_dir, fit_on="train")
    vocab = {r.term for r in spark.read.parquet(p["vocabulary"]).collect()}
    feats = spark.read.parquet(p["features"])
    from revlens.operators import prepare, split
    from revlens.sources import tables
    docs = split.with_split(prepare.documents(tables.reviews(spark, small_dir)))
    train_terms = {r.t for r in features.filtered_words(docs.where("split = 'train'"))
                   .select(F.explode("filteredWords").alias("t")).collect()}
    assert vocab <= train_terms
    assert feats.count() == docs.count()


def test_featurize_counts_known_terms_and_keeps_stop_word_only_text(spark):
    vocab = spark.createDataFrame([("good",), ("",), ("plot",)], "term string")
    # Made-up messages for the test.
    msgs = spark.createDataFrame([(1, "Good, good PLOT!"), (2, "the"), (3, None), (4, "odd words")],
                                 "text_id long, text string")
    got = {r.text_id: (r.cleanedText, r.n_tokens, r.n_known)
           for r in incoming.featurize_transform(vocab)(msgs).collect()}
    assert got == {1: ("good good plot", 3, 3), 2: ("the", 0, 0), 3: ("", 1, 1), 4: ("odd words", 2, 0)}


def test_first_delivery_wins_within_a_micro_batch(spark):
    import datetime as dt
    t0 = dt.datetime(2014, 7, 24, 10, 0, 0)
    # Made-up deliveries for the test: message 1 arrives three times.
    rows = [(1, t0, t0 + dt.timedelta(seconds=9), "web", None, "late copy"),
            (1, t0, t0 + dt.timedelta(seconds=2), "web", None, "late copy"),
            (1, t0, t0 + dt.timedelta(seconds=5), "web", None, "late copy"),
            (2, None, t0, " App", "B1", None)]
    df = spark.createDataFrame(rows, "text_id long, sent_at timestamp, received_at timestamp, "
                                     "channel string, asin string, text string")
    got = {r.text_id: r for r in incoming.first_deliveries(df).collect()}
    assert got[1].received_at == t0 + dt.timedelta(seconds=2)
    assert got[2].channel == " App" and got[2].text is None and len(got) == 2
