"""Score the quality of documents by their style.

Trusted good documents and unlabelled web text train a logistic model by
non-negative positive-unlabelled learning. Features describe how a text is
written, not what it says: its mix of characters, repeated words and lines, and
word and line lengths. Each is cut at its quantiles, so that both extremes of a
measure can count against a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import pu_learning, pu_samples
from revlens.llm.frames import documents, fold, schema_with, texts_of
from revlens.llm.words import NOT_SPACE, hash_words, slices
from revlens.sources.tables import read_table

MOST_EXAMPLES = 20_000
BINS = 16
THRESHOLD = 0.7
_codes = np.arange(256)
_upper = (_codes >= 65) & (_codes <= 90)
_digit = (_codes >= 48) & (_codes <= 57)
_letter = _upper | ((_codes >= 97) & (_codes <= 122)) | (_codes >= 128)
_stop = np.isin(_codes, list(b".,;:'\"()-"))
#: Kinds of bytes whose shares are measured.
KINDS = np.stack([_upper, _digit, _letter, _stop, NOT_SPACE & ~_letter & ~_digit & ~_stop,
                  _codes == 10], 1).astype(np.float64)
MEASURES = KINDS.shape[1] + 5


class Model(NamedTuple):
    """Bin edges of each measure, and weights of all bins with the intercept last."""

    edges: list[np.ndarray]
    weights: np.ndarray


def measure(texts: list[bytes]) -> np.ndarray:
    """Style measures, one row per text."""
    out = np.zeros((len(texts), MEASURES))
    words = hash_words(texts, NOT_SPACE)
    for i, text in enumerate(texts):
        size = max(1, len(text))
        counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        own = words.hashes[words.first[i]:words.first[i + 1]]
        n = max(1, len(own))
        lines = text.split(b"\n")
        out[i] = [*(counts @ KINDS / size), np.log1p(len(own)), size / n,
                  len(np.unique(own)) / n ** 0.9, (own[1:] == own[:-1]).sum() / n,
                  len(set(lines)) / len(lines)]
    return out


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """One column per bin of each measure: 1 where a row is in it."""
    columns = [np.searchsorted(e, values[:, i], "right")[:, None] == np.arange(len(e) + 1)
               for i, e in enumerate(edges)]
    return np.concatenate(columns, 1).astype(np.float32)


def _mapped(docs: DataFrame, out: str, kind: pa.DataType, make) -> DataFrame:
    """Replace the last column, `text`, by make(measures of the texts)."""
    kept = docs.columns[:-1]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.concatenate([np.zeros((0, MEASURES)),
                                     *[measure(part) for _, part in slices(texts_of(batch))]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(make(values), kind)], [*kept, out.split()[0]])

    return docs.mapInArrow(mapped, schema_with(docs, out))


def train(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
          most: int = MOST_EXAMPLES, bins: int = BINS) -> Model:
    """Fit the model on at most `most` good and as many unlabelled documents."""
    sample = pu_samples.draw(docs, labels, label, learn, most)
    rows = _mapped(sample.rows.select("positive", "text"), "measures array<double>",
                   pa.list_(pa.float64()), list).toPandas()
    values = np.array([*rows["measures"]], float).reshape(-1, MEASURES)
    good = rows["positive"].to_numpy(int) == 1
    steps = np.arange(1, bins) / bins
    edges = [np.unique(np.quantile(v, steps)) if len(v) else np.zeros(0) for v in values[~good].T]
    x = _binned(values, edges)
    return Model(edges, pu_learning.fit(x[good], x[~good], sample.prior, THRESHOLD))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Replace the last column, `text`, by `score`, from 0 to 1. A null text counts as empty."""
    return _mapped(docs, "score double", pa.float64(), lambda values: pu_learning.sigmoid(
        _binned(values, model.edges) @ model.weights[:-1] + model.weights[-1]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score and predicted.

    Documents of the third of four folds are held out of training.
    """
    docs, labels = documents(spark, data_dir), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 4) == 2
    model = train(docs, labels, "quality", ~held_out)
    scores = score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scores.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
