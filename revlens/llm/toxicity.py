"""Score documents for toxicity with words learned from confirmed toxic examples.

Features say which words and word beginnings of a learned list a text has. The
list holds those that set confirmed toxic documents apart from unlabelled ones;
their weights come from non-negative positive-unlabelled learning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import pu_learning, pu_samples
from revlens.llm.frames import documents, fold, schema_with, texts_of
from revlens.llm.words import WORD_BYTES, hash_stems, slices
from revlens.sources.tables import read_table

MOST_EXAMPLES = 10_000
CANDIDATE_WORDS = 16_384
#: Whole words, and their first 4, 5 and 6 bytes, which inflected forms share.
STEMS = [None, 4, 5, 6]
WORDS = 256
THRESHOLD = 0.7


def _distinct_words(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Hashes of each text's distinct words and beginnings."""
    for _, part in slices(texts):
        forms = hash_stems(part, WORD_BYTES, STEMS)
        for a, b in zip(forms[0].first, forms[0].first[1:]):
            yield np.unique(np.concatenate([f.hashes[a:b] for f in forms]))


def word_lists(rows: DataFrame) -> DataFrame:
    """Distinct word hashes of each text, with `positive`."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [w.view(np.int64) for w in _distinct_words(texts_of(batch))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words, pa.list_(pa.int64()))], ["positive", "words"])

    return rows.select("positive", "text").mapInArrow(listed, "positive int, words array<long>")


def train(docs: DataFrame, labels: DataFrame, label: str, learn, most: int = MOST_EXAMPLES,
          words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the learned words, and the model's weights.

    Candidates are the words that most of the confirmed examples share; of
    those, the ones kept have the highest likelihood ratio against the
    unlabelled documents. `most` bounds both samples, so the training data on
    the driver is bounded too.
    """
    sample = pu_samples.draw(docs, labels, label, learn, most)
    lists = word_lists(sample.rows)
    common = (lists.where("positive = 1").select(F.explode("words").alias("word"))
              .groupBy("word").count().orderBy(F.desc("count"), "word").limit(CANDIDATE_WORDS))
    candidates = np.sort(np.array([r["word"] for r in common.collect()], np.int64))

    @F.pandas_udf("array<int>")
    def known(column):
        found = column.map(lambda w: np.flatnonzero(np.isin(candidates, w)).astype(np.int32))
        return found

    rows = lists.select("positive", known("words").alias("known")).toPandas()
    kind = rows["positive"].to_numpy(int)
    row = np.repeat(np.arange(len(rows)), rows["known"].map(len).to_numpy(int))
    word = np.concatenate([np.zeros(0), *rows.pop("known")]).astype(np.int32)
    n_p, n_u = max(1, (kind == 1).sum()), max(1, (kind == 0).sum())
    in_p, in_u = [(np.bincount(word[kind[row] == k], minlength=len(candidates)) + 0.5) / (n + 1)
                  for k, n in ((1, n_p), (0, n_u))]
    score = in_p * np.log(in_p / in_u) + (1 - in_p) * np.log((1 - in_p) / (1 - in_u))
    best = np.sort(np.argsort(-np.where(in_p > in_u, score, 0), kind="stable")[:words])
    column = np.full(len(candidates), -1)
    column[best] = np.arange(len(best))
    hit = column[word] >= 0
    x = np.zeros((len(rows), len(best)), np.float32)
    x[row[hit], column[word[hit]]] = 1
    return candidates[best], pu_learning.fit(x[kind == 1], x[kind == 0], sample.prior, THRESHOLD)


def score_texts(docs: DataFrame, words: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Replace the last column, `text`, by `score`, from 0 to 1. A null text counts as empty."""
    kept = docs.columns[:-1]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(words.view(np.uint64))
        known, weight = words.view(np.uint64)[order], weights[order]
        for batch in batches:
            total = []
            for _, part in slices(texts_of(batch)):
                pairs = []
                for found in hash_stems(part, WORD_BYTES, STEMS) if len(known) else []:
                    at = np.minimum(np.searchsorted(known, found.hashes), len(known) - 1)
                    hit = np.flatnonzero(known[at] == found.hashes)
                    text = np.searchsorted(found.first, hit, "right") - 1
                    pairs.append(text * len(known) + at[hit])
                pairs = np.divmod(np.unique(np.concatenate([np.zeros(0, np.int64), *pairs])),
                                  max(1, len(known)))
                total.append(np.bincount(pairs[0], weight[pairs[1]], len(part)))
            total = pu_learning.sigmoid(np.concatenate([np.zeros(0), *total]) + weights[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(total)], [*kept, "score"])

    return docs.mapInArrow(scored, schema_with(docs, "score double"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted.

    Documents of the second of three folds are held out of training.
    """
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = train(docs, labels, "toxic", ~held_out)
    scores = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), *model)
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
