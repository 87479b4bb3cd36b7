"""Text features: tokens, vocabulary, IDF, TF-IDF in vector and long form.

The vocabulary is chosen deterministically: among terms in at least
`min_doc_freq` documents, the `vocab_size` terms with the highest total count,
ties broken by term. Its size is bounded by `vocab_size`, which is what makes
broadcasting it safe.
"""

from __future__ import annotations

import math

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct,
                                StopWordsRemover, Tokenizer)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import ENGLISH_STOP_WORDS, remove_stop_words, tokenize
from revlens.operators.combine import attach_row
from revlens.operators.terms import term_totals, with_vectors

VOCAB_SIZE = 10000
MIN_DOC_FREQ = 2


class EmptyVocabularyError(ValueError):
    """No term reaches the minimum document frequency."""


def with_tokens(docs: DataFrame, text: str = "cleanedText", out: str = "words") -> DataFrame:
    """Adds the token list of the cleaned text."""
    return docs.withColumn(out, tokenize(text))


def with_filtered_words(docs: DataFrame, words: str = "words",
                        out: str = "filteredWords", stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Adds the token list without stop words."""
    return docs.withColumn(out, remove_stop_words(words, stop_words))


def filtered_words(docs: DataFrame, text: str = "cleanedText") -> DataFrame:
    """Documents with their stop-word-free token lists."""
    return docs.withColumn("filteredWords", remove_stop_words(tokenize(text)))


def term_counts(docs: DataFrame, id_col: str = "review_id",
                words: str = "filteredWords", keep=()) -> DataFrame:
    """(id, term, count): occurrences of each term in each document, one row
    per document and distinct term, computed inside each row.

    The token list is sorted so equal tokens are adjacent; a run starts where
    a token differs from its predecessor, and its length is the distance to
    the next run start. Counting per document this way needs no shuffle of
    the token stream. Each intermediate array is its own column, so the
    lambdas read it instead of recomputing it per element.
    """
    base = [id_col, *keep]
    df = docs.select(*base, F.array_sort(words).alias("_s"))
    n = F.size("_s")
    positions = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    s = F.col("_s")
    df = df.select(*base, "_s", F.filter(positions, lambda i: F.when(i == 1, F.lit(True)).otherwise(
        F.element_at(s, i) != F.element_at(s, i - 1))).alias("_starts"))
    starts = F.col("_starts")
    runs = F.transform(starts, lambda st, j: F.struct(
        F.element_at(s, st).alias("term"),
        (F.coalesce(F.try_element_at(starts, j + 2), n + 1) - st).cast("long").alias("count")))
    return df.select(*base, F.inline(runs))


def term_stats(per_doc: DataFrame) -> DataFrame:
    """(term, term_count, doc_freq) over all documents, from term_counts."""
    return per_doc.groupBy("term").agg(F.sum("count").alias("term_count"),
                                       F.count(F.lit(1)).alias("doc_freq"))


def vocabulary(per_doc: DataFrame, vocab_size: int = VOCAB_SIZE,
               min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """(term_index, term, term_count, doc_freq), term_index 0-based, from term_counts."""
    return most_frequent(term_stats(per_doc), vocab_size, min_doc_freq)


def most_frequent(stats: DataFrame, vocab_size: int = VOCAB_SIZE,
                  min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """The vocabulary, from each term's term_count and doc_freq.

    The top-k is a distributed partial sort (TakeOrderedAndProject); only
    vocab_size rows per partition meet in the final merge.
    """
    top = (stats.where(F.col("doc_freq") >= min_doc_freq)
           .orderBy(F.desc("term_count"), F.asc("term")).limit(vocab_size))
    w = Window.orderBy(F.desc("term_count"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"),
                      "term", "term_count", "doc_freq")


def idf_value(n_docs, doc_freq):
    """ln((N + 1) / (df + 1)); a term in every document weighs 0."""
    n = F.lit(float(n_docs)) if isinstance(n_docs, int) else n_docs.cast("double")
    return F.log((n + F.lit(1.0)) / (doc_freq + F.lit(1.0)))


def idf_weights(vocab: DataFrame, n_docs) -> DataFrame:
    """(term_index, term, idf). n_docs is a number or a one-row table with
    column n_docs (kept lazy)."""
    if isinstance(n_docs, int):
        return vocab.select("term_index", "term", idf_value(n_docs, F.col("doc_freq")).alias("idf"))
    v = attach_row(vocab, n_docs.select("n_docs"))
    return v.select("term_index", "term", idf_value(F.col("n_docs"), F.col("doc_freq")).alias("idf"))


def document_count(docs: DataFrame) -> DataFrame:
    """One-row table (n_docs) of the number of documents."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def term_counts_long(per_doc: DataFrame, vocab: DataFrame,
                     id_col: str = "review_id") -> DataFrame:
    """(id, term_index, count) for vocabulary terms; others are ignored."""
    v = F.broadcast(vocab.select("term", "term_index"))
    return per_doc.join(v, "term").select(id_col, "term_index", F.col("count").cast("long"))


def tfidf_long(counts_long: DataFrame, idf: DataFrame,
               id_col: str = "review_id") -> DataFrame:
    """(id, term_index, value = count * idf), unnormalised; zero values kept."""
    w = F.broadcast(idf.select("term_index", "idf"))
    return counts_long.join(w, "term_index").select(
        id_col, "term_index", (F.col("count") * F.col("idf")).alias("value"))


def feature_row_summary(docs: DataFrame, values_long: DataFrame,
                        id_col: str = "review_id") -> DataFrame:
    """Per document: nnz (vocabulary terms held) and total (sum of values)."""
    per = values_long.groupBy(id_col).agg(F.count(F.lit(1)).cast("int").alias("nnz"),
                                         F.sum("value").alias("total"))
    return (docs.join(per, id_col, "left")
                .withColumn("nnz", F.coalesce("nnz", F.lit(0)).cast("int"))
                .withColumn("total", F.coalesce("total", F.lit(0.0))))


def feature_model(terms: list[str], idf: list[float], text: str = "cleanedText",
                  out: str = "features") -> PipelineModel:
    """A fitted pipeline from cleaned text to TF-IDF vectors.

    Tokenizer and StopWordsRemover match `tokenize` and `remove_stop_words`;
    the count vectoriser holds the vocabulary and an element-wise product
    applies the IDF weights without normalisation, keeping vectors sparse.
    """
    if not terms:
        raise EmptyVocabularyError("the vocabulary is empty: no term reaches the minimum document frequency")
    return PipelineModel(stages=[
        Tokenizer(inputCol=text, outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filteredWords",
                         stopWords=list(ENGLISH_STOP_WORDS), caseSensitive=False),
        CountVectorizerModel.from_vocabulary(terms, inputCol="filteredWords",
                                             outputCol="rawFeatures"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="rawFeatures",
                           outputCol=out),
    ])


def fit_on_counts(per_doc: DataFrame, n_docs: int, vocab_size: int = VOCAB_SIZE,
                  min_doc_freq: int = MIN_DOC_FREQ) -> tuple[PipelineModel, DataFrame]:
    """Fit vocabulary and IDF on the term counts of n_docs documents."""
    return fit_on_stats(term_stats(per_doc), n_docs, vocab_size, min_doc_freq)


def fit_on_stats(stats: DataFrame, n_docs: int, vocab_size: int = VOCAB_SIZE,
                 min_doc_freq: int = MIN_DOC_FREQ) -> tuple[PipelineModel, DataFrame]:
    """Fit vocabulary and IDF on each term's term_count and doc_freq in n_docs documents.

    Returns the feature model and the vocabulary with its weights. The
    vocabulary (at most vocab_size rows) is the only thing collected.
    """
    rows = most_frequent(stats, vocab_size, min_doc_freq).select("term_index", "term", "doc_freq").collect()
    rows.sort(key=lambda r: r.term_index)
    idf = [math.log((n_docs + 1.0) / (r.doc_freq + 1.0)) for r in rows]
    vocab = stats.sparkSession.createDataFrame(
        [(r.term_index, r.term, int(r.doc_freq), w) for r, w in zip(rows, idf)],
        "term_index INT, term STRING, doc_freq BIGINT, idf DOUBLE")
    return feature_model([r.term for r in rows], idf), vocab


def fit_feature_model(docs: DataFrame, vocab_size: int = VOCAB_SIZE,
                      min_doc_freq: int = MIN_DOC_FREQ):
    """Fit vocabulary and IDF on the column cleanedText of `docs`.

    Returns (PipelineModel, vocabulary DataFrame with idf, number of docs).
    """
    n_docs = docs.count()
    model, vocab = fit_on_stats(term_totals(docs), n_docs, vocab_size, min_doc_freq)
    return model, vocab, n_docs


def add_features(model: PipelineModel, docs: DataFrame) -> DataFrame:
    """Replaces cleanedText by the vector that a fitted feature model gives it.

    Equal to the model's own transform, which takes about three times as long
    since each of its stages turns every token into an object.
    """
    return with_vectors(docs, vocabulary_of(model), model.stages[-1].getScalingVec().toArray())


def vocabulary_of(model: PipelineModel) -> list[str]:
    """The vocabulary terms held by a fitted feature model, in index order."""
    for st in model.stages:
        if isinstance(st, CountVectorizerModel):
            return list(st.vocabulary)
    raise ValueError("no count vectoriser in the feature model")
