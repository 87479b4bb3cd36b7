"""Link documents whose sets of word shingles are similar, by a token-group matrix.

1. Each document's distinct shingles get MinHash keys; documents that share a
   key are likely to be similar. Each is compared with the one that leads its
   bucket, and what links forms the first groups.
2. The rest of each bucket is compared with the hubs of its largest group, the
   members with the most links. This joins most of what belongs together.
3. The token-group matrix has, for each group, the union of its members'
   shingles, folded into a fixed number of bits. A document can only be similar
   to a member if the group's union has enough of its shingles, so groups below
   that bound stay closed.
4. In the groups that open, a bound on the difference of two sets leaves few
   pairs, whose shingles are then compared.

Equal sets are one node throughout, and documents that are already connected
are not compared again, so large groups of copies don't make pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connect
from revlens.llm.frames import documents, texts_of, written
from revlens.llm.words import NOT_SPACE, hash_runs, hash_words, mix, slices

SHINGLE_WORDS = 5
PERCENT = 75
#: A pair at 75 percent shares none of 24 keys of 3 MinHashes with a chance of 2 in a million.
KEYS = 24
ROWS = 3
FOLDED = 16  # longs of 64 bits
#: Members that stand for a large group before all of them are compared.
HUBS = 16


def shingle_sets(texts: list[bytes], k: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of k words; a shorter text is one run."""
    words = hash_words(texts, NOT_SPACE)
    runs = hash_runs(words.hashes, k)
    sets = []
    for a, b in zip(words.first, words.first[1:]):
        short = hash_runs(words.hashes[a:b], b - a) if 0 < b - a < k else words.hashes[:0]
        sets.append(np.unique(runs[a:b - k + 1]) if b - a >= k else short)
    return sets


def _set_key(shingles: np.ndarray) -> int:
    """One hash for the whole set."""
    total = shingles.sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _fold(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bits the shingles fall on, and on which of them an odd number does."""
    counts = np.bincount((shingles >> np.uint64(40)).astype(np.int64) % (64 * FOLDED), minlength=64 * FOLDED)
    pack = lambda bits: np.packbits(bits, bitorder="little").view(np.int64)
    return pack(counts > 0), pack(counts % 2 == 1)


def _sketches(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row_key, n_shingles, set_key and MinHash keys."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random = mix(np.arange(1, 2 * KEYS * ROWS + 1, dtype=np.uint64))
        masks, factors = random[::2], random[1::2] | np.uint64(1)
        for batch in batches:
            sizes, names, keys = [], [], []
            for _, texts in slices(texts_of(batch)):
                sets = shingle_sets(texts)
                some = [s for s in sets if len(s)]
                sizes += [len(s) for s in sets]
                names += [_set_key(s) if len(s) else None for s in sets]
                found = iter(())
                if some:
                    flat = np.concatenate(some)
                    first = np.cumsum([0, *map(len, some[:-1])])
                    key = np.zeros((KEYS, len(some)), np.uint64)
                    for i, (m, f) in enumerate(zip(masks, factors)):
                        least = np.minimum.reduceat((flat ^ m) * f, first)
                        key[i // ROWS] = mix(key[i // ROWS] + least + np.uint64(i // ROWS))
                    found = iter(np.ascontiguousarray(key.T).view(np.int64))
                keys += [next(found) if len(s) else np.zeros(0, np.int64) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "row_key", "n_shingles", "set_key", "keys"])

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text").mapInArrow(
        sketched, "doc_id long, row_key long, n_shingles long, set_key long, keys array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    """Per text: set_key, n, its shingles, and their folded bits and parities."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        longs = pa.list_(pa.int64())
        for batch in batches:
            for _, texts in slices(texts_of(batch)):
                sets = [s for s in shingle_sets(texts) if len(s)]
                folded = [_fold(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(s) for s in sets], pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], longs), pa.array([f[0] for f in folded], longs),
                     pa.array([f[1] for f in folded], longs)], ["node", "n", "shingles", "bits", "odd"])

    return docs.select("text").mapInArrow(
        listed, "node long, n long, shingles array<long>, bits array<long>, odd array<long>")


def _bits(parts: list[Column]) -> Column:
    """How many bits all parts have."""
    total = F.lit(0)
    for part in parts:
        total = total + F.bit_count(part)
    return total


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those with a similarity of PERCENT or more."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                                    F.col("shingles").alias(f"s_{name}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("both", both)
                 .where(100 * F.col("both") >= PERCENT * (F.col("n_a") + F.col("n_b") - F.col("both")))
                 .select("a", "b"))


def _hub_pairs(buckets: DataFrame, links: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of the hubs of each bucket's largest group with the bucket's other documents.

    Hubs are the members with the most links, one from each of HUBS parts of the group.
    """
    member = (buckets.select("key", "node").join(groups, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")))
    largest = (member.groupBy("key", "component").agg(F.count(F.lit(1)).alias("size"))
                     .groupBy("key").agg(F.max(F.struct("size", "component")).alias("most"))
                     .select("key", F.col("most.component").alias("largest")))
    degrees = links.select(F.col("a").alias("node")).union(links.select("b")).groupBy("node").count()
    hubs = (degrees.join(groups, "node").groupBy("component", F.pmod(F.xxhash64("node"), F.lit(HUBS)).alias("part"))
                   .agg(F.max(F.struct("count", "node")).alias("hub"))
                   .select(F.col("component").alias("largest"), F.col("hub.node").alias("a")))
    others = member.join(largest, "key").where("component != largest").select("largest", "node").distinct()
    return others.join(hubs, "largest").select("a", F.col("node").alias("b"))


def link_similar(docs: DataFrame) -> DataFrame:
    """For each document, its number of shingles and the class it belongs to.

    Words end at ASCII white space, and A-Z counts as lower case. A document's
    set has its distinct runs of five words; a shorter one is a single run. Two
    documents link if their sets' intersection has at least 75 percent of their
    union. Returns doc_id, n_shingles, component_id (the smallest doc_id that can
    be reached by links), row_key (a hash of doc_id and text) and kept (true for
    one text of each class); one row per input row. Null, empty and blank texts
    have no shingles and link with nothing. Null ids come after all others.
    """
    rows = written(_sketches(docs))
    nodes = rows.where("n_shingles > 0").groupBy("set_key").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key", "keys")).alias("own"))
    keys = nodes.select(F.explode("own.keys").alias("key"), F.col("set_key").alias("node"))
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader != last")
    buckets = written(keys.join(leaders.select("key", "leader"), "key"))
    wanted = (buckets.select("node").distinct().join(nodes, F.col("node") == F.col("set_key"))
                     .select("own.row_key"))
    found = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "text").join(wanted, "row_key", "left_semi")
    sets = written(_sets(found).dropDuplicates(["node"]))

    led = buckets.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_similar(led, sets))
    links = written(links.union(_similar(_hub_pairs(buckets, links, connect(links)), sets)))
    groups = connect(links)

    member = (buckets.select("key", "node").join(sets.select("node", "n", "bits", "odd"), "node")
              .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    union = F.array(*[F.bit_or(F.col("bits")[i]) for i in range(FOLDED)])
    matrix = (member.groupBy("key", "component").agg(union.alias("union"), F.count(F.lit(1)).alias("size"),
                                                     F.min("n").alias("least_n"), F.max("n").alias("most_n")))
    query = member.join(matrix.select("key", "component", "size"), ["key", "component"]).alias("q")
    group = matrix.alias("g")
    outside = _bits([F.col("q.bits")[i].bitwiseAND(F.bitwise_not(F.col("g.union")[i])) for i in range(FOLDED)])
    # A similar member shares at least PERCENT / (100 + PERCENT) of both sizes together.
    least_percent = F.greatest(100 * F.col("g.least_n"), PERCENT * F.col("q.n"))
    opened = query.join(group, (F.col("q.key") == F.col("g.key"))
                        & (F.struct("q.size", "q.component") < F.struct("g.size", "g.component"))
                        & (100 * F.col("g.most_n") >= PERCENT * F.col("q.n"))
                        & (100 * F.col("q.n") >= PERCENT * F.col("g.least_n"))
                        & (100 * (100 + PERCENT) * outside <= 10_000 * F.col("q.n") - PERCENT * least_percent))
    opened = opened.select("q.node", "q.n", "q.odd", F.col("g.component").alias("component")).distinct().alias("o")
    inside = member.select("component", "node", "n", "odd").distinct().alias("m")
    differ = _bits([F.col("o.odd")[i].bitwiseXOR(F.col("m.odd")[i]) for i in range(FOLDED)])
    close = opened.join(inside, (F.col("o.component") == F.col("m.component"))
                        & ((100 + PERCENT) * differ <= (100 - PERCENT) * (F.col("o.n") + F.col("m.n"))))
    pairs = close.select(F.col("o.node").alias("a"), F.col("m.node").alias("b"))
    more = _similar(pairs, sets)

    classes = connect(links.union(more))
    first = F.struct("own.no_id", "own.doc_id", "own.row_key").alias("first")
    named = (nodes.select("set_key", first).join(classes, F.col("set_key") == F.col("node"), "left")
                  .withColumn("component", F.coalesce("component", "set_key")))
    least = named.groupBy("component").agg(F.min("first").alias("least"))
    ids = named.join(least, "component").select("set_key", "least")
    alone = F.col("n_shingles") == 0
    return (rows.select("doc_id", "row_key", "n_shingles", "set_key").join(ids, "set_key", "left")
                .select("doc_id", "n_shingles", F.coalesce("least.doc_id", "doc_id").alias("component_id"),
                        "row_key", (alone | (F.col("row_key") == F.col("least.row_key"))).alias("kept")))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """The rows of docs without near copies: of each class, the one with the smallest doc_id stays.

    Rows that repeat both doc_id and text count as copies. Texts without words
    are in no class, so those with different ids all stay.
    """
    kept = link_similar(docs).where("kept").select("row_key").distinct()
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("doc.*")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return link_similar(documents(spark, data_dir))
