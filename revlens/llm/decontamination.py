"""Find benchmark passages in documents, also edited ones, by the q-gram lemma.

Benchmark texts are cut into overlapping passages. An edit destroys at most q of
a passage's q-grams, so a copy with few edits still shares many of them, on
nearly one diagonal (place in the document minus place in the passage). Shared
q-grams are counted in overlapping bands of diagonals; only regions whose count
allows a copy within the edit budget are aligned with the passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.frames import documents, texts_of
from revlens.llm.words import slices
from revlens.sources.tables import read_table

Q = 8
PASSAGE_BYTES = 100
LEAST_BYTES = 40
EDIT_SHARE = 0.08
BLOCK_BYTES = 4_000_000
BAND = int(PASSAGE_BYTES * EDIT_SHARE)
#: Longest unit whose repeats are shortened, and the length left of them: more than any region that is aligned.
UNIT_BYTES = 8
REPEAT_BYTES = 3 * PASSAGE_BYTES
LEAK = "struct<item_id: bigint, edits: int, passage: string>"
_LOOKUP_BITS = 22


def normal(text: bytes | None) -> bytes:
    """Lower case, and one space for each run of white space."""
    return " ".join((text or b"").decode("utf-8", "replace").lower().split()).encode()


def shorten_repeats(text: bytes) -> bytes:
    """Cut long repeats of a few bytes, such as lines of dashes, to about REPEAT_BYTES.

    Every part of the text that is as long as a passage also occurs in the result,
    and the other way round, so the same passages are found.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) <= REPEAT_BYTES:
        return text
    grams = q_grams(data)
    at = np.arange(0, len(grams) - UNIT_BYTES, PASSAGE_BYTES)  # a long repeat holds at least one of these places
    for unit in range(1, UNIT_BYTES + 1):
        if (grams[at] == grams[at + unit]).any():
            times = REPEAT_BYTES // unit
            text = re.sub(rb"(?s)(.{%d})\1{%d,}" % (unit, times), lambda m: m[1] * times, text)
    return text


def q_grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one integer."""
    grams = data.astype(np.uint64)
    for step in (1, 2, 4):
        grams = grams[:-step] | (grams[step:] << np.uint64(8 * step))
    return grams


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _LOOKUP_BITS)


class Index(NamedTuple):
    """Passages with their items, and each q-gram's places in them."""

    items: np.ndarray
    passages: list[bytes]
    needed: np.ndarray   # shared q-grams that a copy within the budget has at least
    grams: np.ndarray    # sorted and distinct
    first: np.ndarray    # of each gram in passage and place; one more at the end
    passage: np.ndarray
    place: np.ndarray


def build_index(items: list[tuple[int, bytes]]) -> Index | None:
    """Index the passages of benchmark items; None if all are too short to tell."""
    owners, passages = [], []
    for item, text in items:
        text = normal(text)
        last = max(0, len(text) - PASSAGE_BYTES)
        if len(text) >= LEAST_BYTES:
            starts = sorted({*range(0, last, PASSAGE_BYTES // 2), last})
            owners += [item] * len(starts)
            passages += [text[s:s + PASSAGE_BYTES] for s in starts]
    if not passages:
        return None
    lists = [q_grams(np.frombuffer(p, np.uint8)) for p in passages]
    grams = np.concatenate(lists)
    passage = np.repeat(np.arange(len(lists)), [len(g) for g in lists])
    place = np.concatenate([np.arange(len(g)) for g in lists])
    order = np.argsort(grams, kind="stable")
    distinct, first = np.unique(grams[order], return_index=True)
    needed = np.array([len(g) - Q * int(len(p) * EDIT_SHARE) for g, p in zip(lists, passages)])
    return Index(np.array(owners), passages, needed, distinct, np.append(first, len(grams)),
                 passage[order], place[order])


def align(passage: bytes, region: bytes) -> tuple[int, int]:
    """Fewest edits that turn the passage into a part of the region, and where that part ends."""
    text, step = np.frombuffer(region, np.uint8), np.arange(len(region) + 1)
    cost = np.zeros(len(region) + 1, np.int64)
    for i, byte in enumerate(passage, 1):
        new = cost + 1
        new[1:] = np.minimum(new[1:], cost[:-1] + (text != byte))
        new[0] = i
        cost = np.minimum.accumulate(new - step) + step
    return int(cost.min()), int(cost.argmin())


def _missing(passage: bytes, region: bytes) -> int:
    """How many bytes of the passage the region lacks: never more than the edits between them."""
    count = lambda data: np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return int(np.maximum(count(passage) - count(region), 0).sum())


def search(texts: list[bytes], index: Index, lookup: np.ndarray) -> Iterator[tuple[int, int, int, bytes]]:
    """Copies of passages: number of the text, item, edits, and the passage as found."""
    texts = [shorten_repeats(normal(t)) for t in texts]
    joined = b"\n".join([*texts, b"\n" * Q])
    starts = np.cumsum([0, *[len(t) + 1 for t in texts]])
    grams = q_grams(np.frombuffer(joined, np.uint8))
    at = np.flatnonzero(lookup[_slots(grams)])
    gram = np.minimum(np.searchsorted(index.grams, grams[at]), len(index.grams) - 1)
    real = index.grams[gram] == grams[at]
    at, gram = at[real], gram[real]
    n = index.first[gram + 1] - index.first[gram]
    place = np.repeat(index.first[gram] - np.cumsum(n) + n, n) + np.arange(n.sum())
    band = (np.repeat(at, n) - index.place[place] + PASSAGE_BYTES) // BAND
    passage = index.passage[place]
    keys = np.concatenate([band, band - 1]) * len(index.passages) + np.tile(passage, 2)
    keys, counts = np.unique(keys, return_counts=True)
    band, passage = np.divmod(keys, len(index.passages))
    for b, p in zip(*(x[counts >= index.needed[passage]] for x in (band, passage))):
        begin, wanted = int(b) * BAND - PASSAGE_BYTES, index.passages[p]
        text = int(np.searchsorted(starts, begin + 2 * BAND + len(wanted) // 2, "right")) - 1
        text = min(text, len(texts) - 1)
        low = max(begin - BAND, int(starts[text]))
        region = joined[low:min(begin + len(wanted) + 3 * BAND, int(starts[text + 1]) - 1)]
        if _missing(wanted, region) > len(wanted) * EDIT_SHARE:
            continue
        edits, end = (0, region.find(wanted) + len(wanted)) if wanted in region else align(wanted, region)
        if edits <= len(wanted) * EDIT_SHARE:
            yield text, int(index.items[p]), edits, region[max(0, end - len(wanted)):end]


def add_leaks(docs: DataFrame, benchmark: DataFrame, out: str = "leaks") -> DataFrame:
    """Add an array of the benchmark items that each text copies a passage of.

    Each entry has item_id, the fewest edits of any of its passages, and that
    passage as found. The benchmark is the query set: it is read in blocks of
    BLOCK_BYTES, and each block is searched for in all documents. Null and empty
    texts have no leaks. Benchmark texts of under LEAST_BYTES say too little to
    be recognised and are left out, as are rows without an item_id.
    """
    blocks, size = [[]], 0
    rows = benchmark.where("item_id is not null and text is not null")
    for row in rows.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        size += len(row[1])
        if size > BLOCK_BYTES and blocks[-1]:
            blocks.append([])
            size = len(row[1])
        blocks[-1].append((row[0], bytes(row[1])))
    found = docs.withColumn(out, F.array().cast(f"array<{LEAK}>"))
    for block in blocks:
        if index := build_index(block):
            found = _add_block(found, index, out)
    return found


def _add_block(docs: DataFrame, index: Index, out: str) -> DataFrame:
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("passage", pa.string())]))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = np.zeros(1 << _LOOKUP_BITS, bool)
        lookup[_slots(index.grams)] = True
        for batch in batches:
            leaks = batch.column(batch.num_columns - 1).to_pylist()
            for start, texts in slices(texts_of(batch)):
                best: dict[tuple[int, int], tuple[int, bytes]] = {}
                for text, item, edits, passage in search(texts, index, lookup):
                    best[text, item] = min(best.get((text, item), (edits, passage)), (edits, passage))
                for (text, item), (edits, passage) in sorted(best.items()):
                    leaks[start + text].append({"item_id": item, "edits": edits,
                                                "passage": passage.decode("utf-8", "replace")})
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(leaks, kind)], batch.schema.names)

    return docs.mapInArrow(searched, docs.schema)


def leaked_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items whose passages stand in documents: doc_id, item_id, edits, passage."""
    found = add_leaks(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
