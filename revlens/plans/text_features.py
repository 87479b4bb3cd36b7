"""Jobs that turn review documents into tokens, a vocabulary and TF-IDF
features, and split them for training.

Documents are usable reviews whose cleaned text is not empty. Vocabulary and
IDF are fitted on all documents, train and test alike (the feature fit of
the training job does the same by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import features, ordering, prepare, split
from revlens.plans import sql_fragments as _q
from revlens.sources import storage, tables


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.documents(tables.reviews(spark, data_dir))


def _per_doc(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_counts(features.filtered_words(_docs(spark, data_dir)))


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case tokens of each document, split at each single separator."""
    return features.with_tokens(_docs(spark, data_dir)).select("review_id", "words")


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens without English stop words, order kept."""
    return features.filtered_words(_docs(spark, data_dir)).select("review_id", "filteredWords")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 10,000 most frequent terms found in at least two documents."""
    return features.vocabulary(_per_doc(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of terms in the vocabulary."""
    return vocabulary(spark, data_dir).agg(F.count(F.lit(1)).alias("n_features"))


def term_counts_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and vocabulary term: its number of occurrences."""
    per_doc = _per_doc(spark, data_dir)
    return features.term_counts_long(per_doc, features.vocabulary(per_doc))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln((N + 1) / (df + 1)) for each vocabulary term."""
    docs = _docs(spark, data_dir)
    vocab = features.vocabulary(features.term_counts(features.filtered_words(docs)))
    return features.idf_weights(vocab, features.document_count(docs))


def tfidf_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document and vocabulary term: count times IDF, unnormalised.

    Words are written once, since the vocabulary, the counts and the number of
    documents all read them."""
    words = storage.stored(features.filtered_words(_docs(spark, data_dir)).select("review_id", "filteredWords"))
    per_doc = features.term_counts(words)
    vocab = features.vocabulary(per_doc)
    return features.tfidf_long(features.term_counts_long(per_doc, vocab),
                               features.idf_weights(vocab, features.document_count(words)))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent non-empty terms of each sentiment, ties by term."""
    docs = features.filtered_words(_docs(spark, data_dir))
    per_doc = features.term_counts(docs, keep=["sentiment_label"]).where(F.col("term") != "")
    stats = per_doc.groupBy("sentiment_label", "term").agg(
        F.sum("count").alias("term_count"), F.count(F.lit(1)).alias("doc_freq"))
    top = ordering.top_k_per_group(stats, ["sentiment_label"],
                                   [F.desc("term_count"), F.asc("term")], k, spread_col="term")
    return top.select(F.when(F.col("sentiment_label") == 0, "Negative").otherwise("Positive")
                      .alias("sentiment_text"),
                      F.col("rank").cast("int"), "term", "term_count", "doc_freq")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's side of the 80/20 split, by hashed review_id."""
    return split.with_split(_docs(spark, data_dir)).select("review_id", "split")


# Expected-result SQL (DuckDB) for tests: what each job returns, over the raw tables.

TOKENIZE_REVIEWS_SQL = _q.DOC_TERMS + "SELECT review_id, words FROM t"

REMOVE_STOPWORDS_SQL = _q.DOC_TERMS + "SELECT review_id, fw AS filteredWords FROM f"

VOCABULARY_SQL = _q.DOC_TERMS + "SELECT term_index, term, term_count, doc_freq FROM v"

VOCABULARY_SIZE_SQL = _q.DOC_TERMS + "SELECT count(*) AS n_features FROM v"

TERM_COUNTS_LONG_SQL = (
    _q.DOC_TERMS + "SELECT pd.review_id, v.term_index, CAST(pd.c AS BIGINT) AS count "
    "FROM pd JOIN v ON v.term = pd.term")

IDF_WEIGHTS_SQL = _q.DOC_TERMS + "SELECT term_index, term, idf FROM w"

TFIDF_LONG_SQL = (
    _q.DOC_TERMS + "SELECT pd.review_id, w.term_index, pd.c * w.idf AS value "
    "FROM pd JOIN w ON w.term = pd.term")

TOP_TERMS_BY_SENTIMENT_SQL = (
    _q.DOC_TERMS + ", g AS (SELECT sentiment_label, term, CAST(sum(c) AS BIGINT) AS term_count, "
    "CAST(count(*) AS BIGINT) AS doc_freq FROM (SELECT sentiment_label, review_id, term, count(*) AS c FROM "
    "(SELECT sentiment_label, review_id, unnest(fw) AS term FROM f) WHERE term <> '' "
    "GROUP BY ALL) GROUP BY sentiment_label, term) "
    "SELECT CASE WHEN sentiment_label = 0 THEN 'Negative' ELSE 'Positive' END AS sentiment_text, "
    "CAST(rank AS INTEGER) AS rank, term, term_count, doc_freq FROM (SELECT *, row_number() OVER "
    "(PARTITION BY sentiment_label ORDER BY term_count DESC, term) AS rank FROM g) WHERE rank <= 20")

TRAIN_TEST_SPLIT_SQL = (
    _q.DOC_TEXT + "SELECT review_id, CASE WHEN " + _q.TRAIN + " THEN 'train' ELSE 'test' END AS split FROM d")
