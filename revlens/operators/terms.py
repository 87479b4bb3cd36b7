"""Counting the terms of cleaned texts, a batch of texts at once."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.functions.text import ENGLISH_STOP_WORDS

# Ship this code with each task, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Row and number of each token of lower-cased texts, and the distinct tokens by number."""
    for space in "\t\n\x0b\f\r":
        texts = pc.replace_substring(texts, space, " ")
    words = pc.split_pattern(texts, " ")
    rows = np.repeat(np.arange(len(words)), np.diff(np.asarray(words.offsets)))
    coded = words.flatten().dictionary_encode()
    return rows, np.asarray(coded.indices).astype(np.int64), coded.dictionary


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, codes, terms = _tokens(batch.column(0))
        n = len(terms)
        if n:
            held = np.unique(rows * n + codes) % n
            yield pa.RecordBatch.from_arrays([terms.cast(pa.string()), pa.array(np.bincount(codes, minlength=n)),
                                              pa.array(np.bincount(held, minlength=n))], names=["term", "n", "docs"])


def term_totals(docs: DataFrame, text: str = "cleanedText", stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """(term, term_count, doc_freq) of all terms but stop words, with one row per term and batch to shuffle."""
    counts = docs.select(F.lower(text).alias("text")).mapInArrow(_count, "term string, n long, docs long")
    return (counts.groupBy("term").agg(F.sum("n").alias("term_count"), F.sum("docs").alias("doc_freq"))
                  .where(~F.lower("term").isin([w.lower() for w in stop_words])))


def with_vectors(docs: DataFrame, terms: list[str], weights: np.ndarray, text: str = "cleanedText",
                 out: str = "features") -> DataFrame:
    """Replaces the cleaned text by its sparse vector of term counts times weights."""
    keep = [c for c in docs.columns if c != text]
    size = len(terms)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms, pa.string())
        for batch in batches:
            rows, codes, found = _tokens(batch.column(len(keep)))
            index = np.asarray(pc.fill_null(pc.index_in(found.cast(pa.string()), known), -1)).astype(np.int64)[codes]
            cells, counts = np.unique((rows * size + index)[index >= 0], return_counts=True)
            starts = pa.array(np.searchsorted(cells, np.arange(batch.num_rows + 1) * size), pa.int32())
            index = cells % size
            fields = [pa.array(np.zeros(batch.num_rows), pa.int8()), pa.array(np.full(batch.num_rows, size), pa.int32()),
                      pa.ListArray.from_arrays(starts, pa.array(index, pa.int32())),
                      pa.ListArray.from_arrays(starts, pa.array(counts * weights[index]))]
            vector = pa.StructArray.from_arrays(fields, names=["type", "size", "indices", "values"])
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], vector], names=[*keep, out])

    schema = StructType(docs.select(*keep).schema.fields).add(out, VectorUDT())
    return docs.select(*keep, F.lower(text).alias(text)).mapInArrow(vectors, schema)
