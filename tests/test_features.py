import math
import random

from pyspark.ml.feature import CountVectorizer, IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from revlens.operators import features
from revlens.plans import text_features


def _docs(spark, lists):
    return spark.createDataFrame([(i, w) for i, w in enumerate(lists)],
                                 "review_id long, filteredWords array<string>")


def test_vocabulary_order_min_doc_freq_and_idf(spark):
    docs = _docs(spark, [["a", "a", "a", "a", "b", "z"], ["b", "c", "c", "c", "z"],
                         ["c", "z", ""], ["z", ""]])
    per_doc = features.term_counts(docs)
    vocab = features.vocabulary(per_doc, vocab_size=10, min_doc_freq=2)
    rows = vocab.orderBy("term_index").collect()
    assert [r.term for r in rows] == ["c", "z", "", "b"]
    idf = {r.term: r.idf for r in features.idf_weights(vocab, 4).collect()}
    assert idf["z"] == 0.0
    for t in ("c", "", "b"):
        assert abs(idf[t] - math.log(5 / 3)) < 1e-12


def test_term_counts_match_python(spark):
    rnd = random.Random(7)
    lists = [[rnd.choice("abcde") for _ in range(rnd.randint(0, 12))] for _ in range(40)]
    got = {(r.review_id, r.term): r["count"] for r in features.term_counts(_docs(spark, lists)).collect()}
    want = {}
    for i, ws in enumerate(lists):
        for w in ws:
            want[(i, w)] = want.get((i, w), 0) + 1
    assert got == want


def test_vocabulary_matches_count_vectorizer_without_ties(spark):
    lists = [["x"] * (i % 5 + 1) + ["y"] * 7 + [f"w{i}", "x"] for i in range(12)]
    lists[0] += ["rare"]
    lists[1] += ["rare", "rare"]
    docs = _docs(spark, lists)
    vocab = features.vocabulary(features.term_counts(docs), vocab_size=2, min_doc_freq=2)
    ours = [r.term for r in vocab.orderBy("term_index").collect()]
    cv = CountVectorizer(inputCol="filteredWords", outputCol="v", vocabSize=2, minDF=2.0).fit(docs)
    assert ours == list(cv.vocabulary)


def test_feature_model_vectors_agree_with_long_form_and_mllib_idf(spark):
    texts = ["good book good", "bad book", "the book was fine", "good", "not bad at all book"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id long, cleanedText string")
    model, vocab_df, n = features.fit_feature_model(docs, vocab_size=100, min_doc_freq=1)
    assert n == len(texts)
    vec = model.transform(docs)
    arr = vec.select("review_id", vector_to_array("features").alias("a")).collect()
    per_doc = features.term_counts(features.filtered_words(docs))
    long = features.tfidf_long(features.term_counts_long(per_doc, vocab_df), vocab_df.select("term_index", "idf"))
    summary = {r.review_id: (r.nnz, r.total) for r in
               features.feature_row_summary(docs.select("review_id"), long).collect()}
    for r in arr:
        nnz = sum(1 for x in r.a if x != 0)
        assert summary[r.review_id][1] == sum(r.a) or abs(summary[r.review_id][1] - sum(r.a)) < 1e-9
        assert summary[r.review_id][0] >= nnz
    mllib = IDF(inputCol="rawFeatures", outputCol="x").fit(vec)
    ours = [r.idf for r in vocab_df.orderBy("term_index").collect()]
    assert all(abs(a - b) < 1e-9 for a, b in zip(ours, mllib.idf.toArray()))


def test_batch_counts_and_vectors_equal_those_of_each_text(spark):
    texts = ["the good  good\tbook", "bad\x0bbook book", "good\u00a0plot", "unknown", "a\nbad\r\fgood plot ", "", "of"] * 3
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id long, cleanedText string").repartition(4)
    counted = lambda stats: sorted(tuple(r) for r in stats.select("term", "term_count", "doc_freq").collect())
    assert counted(features.term_totals(docs)) == counted(features.term_stats(features.term_counts(features.filtered_words(docs))))
    model = features.feature_model(["good", "book", "bad", "plot"], [0.5, 0.0, 1.5, 3.0])
    vectors = lambda rows: [r.features for r in rows.orderBy("review_id").collect()]
    assert vectors(features.add_features(model, docs)) == vectors(model.transform(docs))
    assert features.add_features(model, docs.limit(0)).count() == 0


def test_empty_vocabulary_is_an_error(spark):
    docs = spark.createDataFrame([(1, "alpha"), (2, "beta")], "review_id long, cleanedText string")
    try:
        features.fit_feature_model(docs, min_doc_freq=2)
    except features.EmptyVocabularyError:
        return
    raise AssertionError("expected an empty-vocabulary error")


def test_feature_model_round_trip(spark, scratch):
    from pyspark.ml import PipelineModel
    docs = spark.createDataFrame([(1, "good good read"), (2, "good plot")], "review_id long, cleanedText string")
    model, _, _ = features.fit_feature_model(docs, min_doc_freq=1)
    model.write().overwrite().save(scratch + "/fm")
    back = PipelineModel.load(scratch + "/fm")
    a = [r.features for r in model.transform(docs).orderBy("review_id").collect()]
    b = [r.features for r in back.transform(docs).orderBy("review_id").collect()]
    assert a == b


def test_tfidf_reads_words_that_are_cleaned_once(spark, small_dir):
    """The vocabulary, the counts and the number of documents would each clean all texts again."""
    plan = text_features.tfidf_long(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan
