"""Identify the languages of documents as mixtures.

Character trigram models of each language give every stretch of a few words a
likelihood. Expectation-maximisation then estimates what share of a document
each language has, and languages are dropped from the mixture as long as the
penalised likelihood improves. The largest share names the document's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.frames import fold, schema_with, texts_of
from revlens.llm.words import joined, slices, spans
from revlens.sources.tables import read_table

BUCKET_BITS = 14
STRETCH_WORDS = 8
ROUNDS = 10
UNKNOWN = "und"
_codes = np.arange(256)
LETTERS = ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)


class Model(NamedTuple):
    languages: list[str]
    log_p: np.ndarray  # languages x trigram buckets


def _trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of the trigram that ends at each byte, and whether it touches a word."""
    letter = LETTERS[data]
    code = np.where(letter, data, 32).astype(np.uint32)
    before = np.concatenate(([32], code[:-1])).astype(np.uint32)
    first = np.concatenate(([32], before[:-1])).astype(np.uint32)
    gram = (first << np.uint32(16)) | (before << np.uint32(8)) | code
    bucket = (gram * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    return bucket, (code != 32) | (before != 32)


def train(docs: DataFrame) -> Model:
    """Trigram models from all rows of docs that have a lang and a text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(0).to_pylist()
            for start, texts in slices(texts_of(batch)):
                data, begins = joined(texts)
                bucket, used = _trigrams(data)
                for i in range(len(texts)):
                    own = slice(begins[i], begins[i + 1])
                    total = counts.setdefault(languages[start + i], np.zeros(1 << BUCKET_BITS, np.int64))
                    total += np.bincount(bucket[own][used[own]], minlength=1 << BUCKET_BITS)
        for language, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    rows = (docs.where("lang is not null and text is not null").select("lang", "text")
                .mapInArrow(counted, "lang string, bucket long, n long")
                .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]), rows["bucket"]] += rows["n"]
    return Model(languages, np.log(counts / counts.sum(1, keepdims=True)))


def _mixtures(likely: np.ndarray, first: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Language shares and log-likelihood of each text, with the active languages only.

    likely has each stretch's likelihood in each language, relative to its best
    one; first is the index of each text's first stretch.
    """
    sizes = np.diff(np.append(first, len(likely)))
    share = active / active.sum(1, keepdims=True)
    for _ in range(ROUNDS):
        part = np.repeat(share, sizes, axis=0) * likely
        total = part.sum(1, keepdims=True)
        part /= np.maximum(total, 1e-300)
        share = np.add.reduceat(part, first) / sizes[:, None]
    return share, np.add.reduceat(np.log(np.maximum(total[:, 0], 1e-300)), first)


def infer(texts: list[bytes], model: Model) -> np.ndarray:
    """Share of each language in each text; all zero for a text without words."""
    shares = np.zeros((len(texts), len(model.languages)))
    data, starts = joined(texts)
    begin, _ = spans(data, LETTERS)
    words = np.diff(np.searchsorted(begin, starts))
    some = np.flatnonzero(words)
    if not len(some) or not model.languages:
        return shares
    word = np.arange(len(begin)) - np.repeat(np.cumsum(words) - words, words)
    cut = begin[word % STRETCH_WORDS == 0]
    bucket, used = _trigrams(data)
    score = np.empty((len(cut), len(model.languages)))
    for i, table in enumerate(model.log_p):
        score[:, i] = np.add.reduceat(np.where(used, table[bucket], 0), cut)
    likely = np.exp(score - score.max(1, keepdims=True))
    stretches = -(-words[some] // STRETCH_WORDS)
    first = np.cumsum(stretches) - stretches
    active = np.ones((len(some), len(model.languages)))
    share, fit = _mixtures(likely, first, active)
    penalty = 0.5 * np.log(stretches + 1)
    for _ in range(len(model.languages) - 1):
        less = active.copy()
        less[np.arange(len(some)), np.where(active > 0, share, np.inf).argmin(1)] = 0
        fewer, fit_fewer = _mixtures(likely, first, np.where(less.any(1, keepdims=True), less, active))
        better = (fit_fewer + penalty >= fit) & less.any(1)
        if not better.any():
            break
        active[better], share[better], fit[better] = less[better], fewer[better], fit_fewer[better]
    shares[some] = share
    return shares


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Replace the last column, `text`, by lang_pred, score and languages.

    languages are all that the text's mixture has, largest share first; score is
    the share of the first, lang_pred. Both are `und` and 0 for a null text and
    one without a letter.
    """
    kept = docs.columns[:-1]

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named, scores, sets = [], [], []
            for _, texts in slices(texts_of(batch)):
                for share in infer(texts, model):
                    order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0]
                    named.append(model.languages[order[0]] if order else UNKNOWN)
                    scores.append(min(1.0, float(share[order[0]])) if order else 0.0)
                    sets.append([model.languages[i] for i in order])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(named, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(sets, pa.list_(pa.string()))], [*kept, "lang_pred", "score", "languages"])

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
    return docs.select(*kept, letters).mapInArrow(
        identified, schema_with(docs, "lang_pred string, score double, languages array<string>"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the first of five folds is held out of training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = fold("doc_id", 5) == 0
    model = train(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
