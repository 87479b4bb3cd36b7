"""Find the best documents for each query by the words they share.

Documents are indexed in shards. A shard has, for each query term, the list of
documents with it and their impact (what the term adds to their score), and a
range-maximum table over that list. So the sum of each term's greatest impact
between two documents bounds all scores there. The search keeps intervals of
documents, splits the most promising ones at the document with the greatest
impact, and stops where no bound reaches the results found so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.frames import documents, ranked, texts_of, written
from revlens.llm.words import WORD_BYTES, hash_words, slices
from revlens.operators.ordering import top_k_per_group
from revlens.sources.tables import read_table

TOP = 50
#: Documents of one shard; bounds the memory of a task.
SHARD_ROWS = 8192
#: Queries answered in one pass over the documents.
QUERIES = 1000
#: Intervals of up to this many documents are scored without splitting them further.
LEAF = 32
#: Intervals split at once.
BATCH = 64
NO_ID = (1 << 63) - 1


class Index(NamedTuple):
    """Posting lists of a shard: list t is at places start[t] to start[t + 1], with ascending documents."""

    start: np.ndarray
    docs: np.ndarray
    impact: np.ndarray
    keys: np.ndarray  # t * number of documents + document: ascending over all lists
    best: np.ndarray  # best[j, i]: place of the greatest impact among places i to i + 2**j - 1


def _query_terms(queries: DataFrame) -> DataFrame:
    """Each query's number and the hashes of its distinct terms."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = []
            for _, texts in slices(texts_of(batch)):
                words = hash_words(texts, WORD_BYTES)
                terms += [np.unique(words.hashes[a:b]).view(np.int64) for a, b in zip(words.first, words.first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(pa.int64()))], ["query", "terms"])

    return queries.select("query", "text").mapInArrow(hashed, "query long, terms array<long>")


def _counted(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Per document with a term at all: its number of terms n, and which of the sorted `terms` it has how often."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(texts_of(batch)):
                words = hash_words(texts, WORD_BYTES)
                n = np.diff(words.first)
                at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                known = terms[at] == words.hashes
                doc = np.repeat(np.arange(len(texts)), n)[known]
                pairs, counts = np.unique(doc * len(terms) + at[known], return_counts=True)
                ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * len(terms)).astype(np.int32)
                lists = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(n, pa.int64()),
                     lists(pairs % len(terms)), lists(counts)], ["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(
        counted, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def _index(lengths: np.ndarray, terms: np.ndarray, impact: np.ndarray, n_terms: int) -> Index:
    """The posting lists of documents that have so many of the terms, one after another."""
    docs = np.repeat(np.arange(len(lengths)), lengths)
    order = np.argsort(terms, kind="stable")
    impact, docs, terms = impact[order], docs[order], terms[order]
    start = np.searchsorted(terms, np.arange(n_terms + 1))
    levels = int(np.diff(start).max(initial=1)).bit_length()
    best = np.zeros((levels, len(order)), np.int32)
    best[0] = np.arange(len(order))
    for j in range(1, levels):
        half = 1 << (j - 1)
        left, right = best[j - 1, :-half], best[j - 1, half:]
        best[j, :-half] = np.where(impact[left] >= impact[right], left, right)
    return Index(start, docs, impact, terms * len(lengths) + docs, best)


def _greatest(index: Index, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The greatest impact of each range of places, 0 if it is empty, and where it is."""
    some = np.flatnonzero(low < high)
    low, high, shape = low.ravel()[some], high.ravel()[some], low.shape
    level = np.frexp(high - low)[1] - 1
    left, right = index.best[level, low], index.best[level, high - (1 << level)]
    value, other = index.impact[left], index.impact[right]
    greatest, where = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
    greatest.flat[some], where.flat[some] = np.maximum(value, other), np.where(value >= other, left, right)
    return greatest, where


class Found:
    """The best documents of a query so far: highest score first, then smallest id."""

    def __init__(self, most: int):
        self.most, self.scores, self.ids = most, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        kept = np.lexsort((ids, -scores))[:min(self.most, np.count_nonzero(scores))]
        self.scores, self.ids = scores[kept], ids[kept]

    def may_enter(self, bounds: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Whether a document with such a score and an id from `ids` up could be among the best."""
        if len(self.scores) < self.most:
            return bounds > 0
        return (bounds > self.scores[-1]) | ((bounds == self.scores[-1]) & (ids <= self.ids[-1]))


def search_shard(index: Index, ids: np.ndarray, terms: np.ndarray, found: Found) -> int:
    """Add a shard's best documents for a query to `found`. Ids ascend. Returns how many documents were scored."""
    scores = np.zeros(len(ids), np.int64)
    first, low, high = np.array([0]), index.start[terms][None], index.start[terms + 1][None]
    last = np.array([len(ids)])
    bounds = np.full(1, np.iinfo(np.int64).max)
    scored = 0
    while True:
        open_ = found.may_enter(bounds, ids[np.minimum(first, len(ids) - 1)])
        first, last, low, high, bounds = first[open_], last[open_], low[open_], high[open_], bounds[open_]
        if not len(first):
            return scored
        order = np.argsort(-bounds, kind="stable")
        now, later = order[:BATCH], order[BATCH:]
        small = last[now] - first[now] <= LEAF
        leaves, wide = now[small], now[~small]
        if len(leaves):
            a, b = low[leaves].ravel(), high[leaves].ravel()
            sizes = b - a
            places = np.repeat(a - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            np.add.at(scores, index.docs[places], index.impact[places])
            hit = np.unique(index.docs[places])
            found.add(scores[hit], ids[hit])
            scored += len(hit)
        greatest, where = _greatest(index, low[wide], high[wide])
        rows = np.arange(len(wide))
        middle = index.docs[where[rows, greatest.argmax(1)]]
        keys = terms * len(ids) + middle[:, None]
        at = np.searchsorted(index.keys, keys)
        place = np.minimum(at, len(index.keys) - 1)
        has = index.keys[place] == keys
        own = np.where(has, index.impact[place], 0).sum(1)
        found.add(own, ids[middle])
        scored += len(middle)
        sides = [(first[wide], middle, low[wide], at), (middle + 1, last[wide], at + has, high[wide])]
        new_first, new_last, new_low, new_high = (np.concatenate(side) for side in zip(*sides))
        new_bounds = _greatest(index, new_low, new_high)[0].sum(1)
        first, last = np.concatenate([first[later], new_first]), np.concatenate([last[later], new_last])
        low, high = np.concatenate([low[later], new_low]), np.concatenate([high[later], new_high])
        bounds = np.concatenate([bounds[later], new_bounds])


def _search(counted: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int,
            n_words: int, most: int) -> DataFrame:
    """Each partition's best documents for each query (its number and term places)."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_ROWS):
                part = batch.slice(start, SHARD_ROWS)
                if rows + part.num_rows > SHARD_ROWS:
                    yield pa.Table.from_batches(held)
                    held, rows = [], 0
                held.append(part)
                rows += part.num_rows
        if held:
            yield pa.Table.from_batches(held)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Found(most) for _ in queries]
        for shard in shards(batches):
            shard = shard.set_column(0, "doc_id", shard["doc_id"].fill_null(NO_ID)).sort_by("doc_id").combine_chunks()
            ids, n = (shard[name].to_numpy() for name in ("doc_id", "n"))
            lists = [shard[name].combine_chunks() for name in ("terms", "counts")]
            lengths = np.diff(lists[0].offsets.to_numpy())
            terms, counts = (part.flatten().to_numpy().astype(np.int64) for part in lists)
            m = np.repeat(50 + 50 * n * n_docs // n_words, lengths)
            impact = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * m))
            index = _index(lengths, terms, impact, len(weights))
            for (_, places), found in zip(queries, best):
                search_shard(index, ids, places, found)
        sizes = [len(found.ids) for found in best]
        scores = np.concatenate([found.scores for found in best])
        doc_ids = np.concatenate([found.ids for found in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([number for number, _ in queries], sizes), pa.int64()),
             pa.array(doc_ids, pa.int64(), mask=doc_ids == NO_ID), pa.array(scores, pa.int64())],
            ["query", "doc_id", "score"])

    return counted.select("doc_id", "n", "terms", "counts").mapInArrow(searched, "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, query_id: str, most: int = TOP) -> DataFrame:
    """The `most` best documents for each query: query_id, rank (from 1), doc_id and score.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z in lower case. A term counts by how few documents have it, how
    often the document has it, and how short the document is. Documents without
    a common term are not found; equal scores are ranked by doc_id, null last.
    Null and empty texts have no terms. Rows of `queries` that are equal are one
    query. Queries are answered in blocks, each in one pass over all documents.
    """
    spark = docs.sparkSession
    asked = ranked(queries.select(F.col(query_id).alias("id"), "text").distinct(), ["id", "text"], "query")
    terms = written(_query_terms(asked))
    names = written(asked.select("query", "id"))
    found = None
    for start in range(0, names.count(), QUERIES):
        block = [(r.query, np.array(r.terms, np.int64).view(np.uint64))
                 for r in terms.where(F.col("query").between(start, start + QUERIES - 1)).collect() if r.terms]
        if not block:
            continue
        known = np.unique(np.concatenate([t for _, t in block]))
        counted = written(_counted(docs, known))
        total = counted.agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("words")).first()
        if not total.docs:
            continue
        weights = np.full(len(known), math.log(2 * total.docs + 2))
        for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[r.term] = math.log((2 * total.docs + 2) / (2 * r["count"] + 1))
        part = _search(counted, [(q, np.searchsorted(known, t)) for q, t in block],
                       np.floor(1000 * weights).astype(np.int64), total.docs, total.words, most)
        found = part if found is None else found.union(part)
    if found is None:
        found = spark.createDataFrame([], "query long, doc_id long, score long")
    best = top_k_per_group(written(found), ["query"], [F.desc("score"), F.asc_nulls_last("doc_id")], most)
    return best.join(names, "query").select(F.col("id").alias(query_id), "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), "item_id")
