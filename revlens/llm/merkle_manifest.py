"""A hash tree over a dataset that tells, for any row, whether it still is what it was.

Each row becomes a leaf. Within a group, such as a source, every 16 consecutive
leaves are hashed into one node, and so on up to the group's own hash; these
form the dataset's hash in the same way. A digest is 64 characters, which is
one block of SHA-256, so the hash state before each child is 8 numbers. Nodes
keep these states. To check a row, hashing goes on from the state before it:
with the row's present digest and the siblings to its right, level by level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.frames import ranked, written
from revlens.llm.sha256_lanes import START, add_block, finish
from revlens.sources.tables import read_table

FAN_OUT = 16
#: Nodes handled together when rows are checked.
SLICE = 1024
PATH = "array<struct<slot: int, state: binary, children: string>>"


def row_digest(values: list[Column]) -> Column:
    """SHA-256 of the values: each is its number of UTF-8 bytes, a colon and the value, or - if null."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _positions(leaves: DataFrame) -> DataFrame:
    """Adds at, a leaf's place in its group, and size, the group's number of leaves.

    Leaves are sorted in ranges, and each range counts its leaves by group, so
    a large group is spread over many ranges.
    """
    order = ["group", "key", "leaf"]
    rows = written(written(leaves).repartitionByRange("group", "key").sortWithinPartitions(*order)
                   .withColumn("row", F.monotonically_increasing_id())).withColumn("range", F.shiftright("row", 33))
    parts = rows.groupBy("group", "range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(F.col("group").alias("g"), F.col("range").alias("r"), F.sum("n").over(group).alias("size"),
                         (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return (rows.join(parts, F.col("group").eqNullSafe(F.col("g")) & (F.col("range") == F.col("r")))
                .withColumn("at", F.col("row") + F.col("shift")).drop("g", "r", "range", "row", "shift"))


def _with_states(nodes: DataFrame) -> DataFrame:
    """Adds digest, the hash of a node's joined children, and states, the hash states before each child."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("children")).to_pylist()
            sizes = np.array([len(t) // 64 for t in texts], np.int64)
            first = np.cumsum(sizes) - sizes
            blocks = np.frombuffer("".join(texts).encode(), np.uint8).reshape(-1, 64)
            now = np.tile(START, (len(texts), 1))
            kept = np.zeros((len(texts), FAN_OUT, 8), np.uint32)
            for slot in range(FAN_OUT):
                some = np.flatnonzero(sizes > slot)
                kept[some, slot] = now[some]
                now[some] = add_block(now[some], blocks[first[some] + slot])
            states = [kept[i, :n].tobytes() for i, n in enumerate(sizes)]
            digests = [d.tobytes().decode() for d in finish(now, sizes)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string()),
                                              pa.array(states, pa.binary())],
                                             [*batch.schema.names, "digest", "states"])

    columns = ", ".join(f"`{name}` {kind}" for name, kind in nodes.dtypes)
    return nodes.mapInArrow(hashed, f"{columns}, digest string, states binary")


def _parents(nodes: DataFrame, digest: str, also: tuple[str, ...] = ()) -> DataFrame:
    """The next level: one node for each 16 consecutive ones of a group.

    at and size are the node's place and the level's number of nodes in the
    group; children holds the joined digests; `also` columns become lists.
    """
    child = F.array_sort(F.collect_list(F.struct(F.col("at").alias("place"), digest, *also)))
    grouped = nodes.groupBy("group", F.ceil(F.col("size") / FAN_OUT).alias("size"),
                            F.floor(F.col("at") / FAN_OUT).alias("at")).agg(child.alias("c"))
    return _with_states(grouped.select("group", "size", "at", F.array_join(f"c.{digest}", "").alias("children"),
                                       *[F.col(f"c.{name}").alias(name) for name in also]))


def _paths(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each node (group, at), the path of nodes over it, and what `above` adds to its group.

    `above` takes group and digest of each group's last remaining node and
    returns group, path, subroot and root.
    """
    levels = [nodes.select("group", "size", "at", "digest")]
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(written(_parents(levels[-1].where("size > 1"), "digest")))
        most = -(-most // FAN_OUT)
    last = levels[0].where("size = 1").select("group", "digest")
    for level in levels[1:]:
        last = last.union(level.where("size = 1").select("group", "digest"))
    tops = above(last).withColumnRenamed("group", "g")
    same_group = F.col("group").eqNullSafe(F.col("g"))
    found, parents = None, None
    for level in reversed(levels):
        nodes = level.select("group", "size", "at")
        paths = nodes.where("size = 1").join(tops, same_group).select("group", "at", "path", "subroot", "root")
        if found is not None:
            over = found.join(parents.select(F.col("group").alias("g"), F.col("at").alias("a"), "children", "states"),
                              same_group & (F.col("at") == F.col("a"))).drop("group", "at")
            slot = (F.col("at") % FAN_OUT).cast("int")
            own = F.struct(slot.alias("slot"), F.substring("states", slot * 32 + 1, F.lit(32)).alias("state"), "children")
            paths = paths.union(
                nodes.where("size > 1").join(over, same_group & (F.floor(F.col("at") / FAN_OUT) == F.col("a")))
                     .select("group", "at", F.concat(F.array(own), "path").alias("path"), "subroot", "root"))
        found, parents = paths, level
    return found


def _dataset_paths(subroots: DataFrame) -> DataFrame:
    """Hash the groups' own digests, in the order of their groups, into the dataset's."""
    groups = ranked(subroots.select(F.col("group").alias("name"), F.col("digest").alias("subroot")), ["name"], "at")
    nodes = groups.select(F.lit(0).alias("group"), F.lit(groups.count()).alias("size"), "at",
                          F.col("subroot").alias("digest"))
    root = lambda last: last.select("group", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"),
                                    F.col("digest").alias("root"))
    paths = _paths(nodes, root).select("at", "path", "root")
    return groups.join(paths, "at").select(F.col("name").alias("group"), "path", "subroot", "root")


def build_manifest(docs: DataFrame, digest: Column, key: str, group: str, present: Column | None = None) -> DataFrame:
    """The hash tree of a table, one row for each run of 16 leaves of a group.

    `digest` makes a row's leaf, such as `row_digest`. Leaves of a group ascend
    by key (nulls first, equal keys by digest), and groups by name (null is a
    group and comes first). `present` is a digest of what the row holds now; it
    is kept beside the leaf for `check_rows`, and is the leaf if not given.
    Returns group, size (runs in the group), at (the run's place), children
    (joined leaves), keys, present, alone (the group has one leaf only), digest, states,
    path (the nodes above), subroot (the group's hash) and root (the
    dataset's). An empty table gives no rows.
    """
    leaves = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), digest.alias("leaf"),
                         (digest if present is None else present).alias("present"))
    placed = _positions(leaves).withColumn("alone", F.col("size") == 1)
    runs = _parents(placed, "leaf", ("key", "present", "alone"))
    alone = F.element_at("alone", 1)
    runs = written(runs.withColumn("alone", alone)
                       .withColumn("digest", F.when(F.col("alone"), F.col("children")).otherwise(F.col("digest"))))
    paths = _paths(runs, _dataset_paths).withColumnsRenamed({"group": "g", "at": "a"})
    return (runs.join(paths, F.col("group").eqNullSafe(F.col("g")) & (F.col("at") == F.col("a"))).drop("g", "a")
                .withColumnRenamed("key", "keys"))


def _fold(values: np.ndarray, states: np.ndarray, slots: np.ndarray, nodes: np.ndarray, children: np.ndarray,
          sizes: np.ndarray) -> np.ndarray:
    """Digests of nodes in which the child at `slots` is replaced, going on from the states before it."""
    for slot in range(FAN_OUT):
        some = np.flatnonzero((slots <= slot) & (slot < sizes[nodes]))
        if len(some):
            own = slots[some] == slot
            blocks = np.where(own[:, None], values[some], children[nodes[some], slot])
            states[some] = add_block(states[some], blocks)
    return finish(states, sizes[nodes])


def _node_arrays(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The children's digests (n, 16, 64 bytes) of joined texts, and how many each has."""
    children = np.zeros((len(texts), FAN_OUT * 64), np.uint8)
    for i, text in enumerate(texts):
        children[i, :len(text)] = np.frombuffer(text.encode(), np.uint8)
    return children.reshape(-1, FAN_OUT, 64), np.array([len(t) // 64 for t in texts], np.int64)


def _check_slice(runs: list[dict]) -> list[tuple[str, str]]:
    """For each leaf of some runs: the hash of its siblings, and the root with its present digest."""
    leaves, sizes = _node_arrays([r["children"] for r in runs])
    nodes = np.repeat(np.arange(len(runs)), sizes)
    slots = np.concatenate([np.arange(n) for n in sizes])
    values = np.frombuffer("".join(p for r in runs for p in r["present"]).encode(), np.uint8).reshape(-1, 64).copy()
    kept = [np.frombuffer(r["states"], np.uint32).reshape(-1, 8) for r in runs]
    hashed = np.flatnonzero(~np.array([r["alone"] for r in runs])[nodes])
    if len(hashed):
        values[hashed] = _fold(values[hashed], np.concatenate(kept)[hashed], slots[hashed], nodes[hashed], leaves, sizes)
    for level in range(max(len(r["path"]) for r in runs)):
        some = [i for i, r in enumerate(runs) if len(r["path"]) > level]
        steps = [runs[i]["path"][level] for i in some]
        children, widths = _node_arrays([s["children"] for s in steps])
        place = np.full(len(runs), -1)
        place[some] = np.arange(len(some))
        lanes = np.flatnonzero(place[nodes] >= 0)
        at = place[nodes[lanes]]
        states = np.array([np.frombuffer(s["state"], np.uint32) for s in steps])
        values[lanes] = _fold(values[lanes], states[at], np.array([s["slot"] for s in steps])[at], at, children, widths)
    above = ["".join(s["children"][:64 * s["slot"]] + s["children"][64 * s["slot"] + 64:] for s in r["path"]).encode()
             for r in runs]
    out = []
    for node, slot, value in zip(nodes, slots, values):
        run = runs[node]["children"].encode()
        siblings = run[:64 * slot] + run[64 * slot + 64:] + above[node]
        out.append((hashlib.sha256(siblings).hexdigest(), value.tobytes().decode()))
    return out


def check_rows(manifest: DataFrame) -> DataFrame:
    """Check every row of a manifest's table by its present digest.

    Returns key, leaf, subroot, root, proof_sha256 (the hash of all siblings on
    the way to the root, left to right, level by level), folded_root (the root
    that the present digest leads to) and verified (it is the root); one row
    per row of the table.
    """
    key = dict(manifest.dtypes)["keys"].removeprefix("array<").removesuffix(">")

    def checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                runs = part.to_pylist()
                proofs, folded = zip(*_check_slice(runs))
                keys = part.column(part.schema.get_field_index("keys")).flatten()
                each = [(r["children"][i:i + 64], r["subroot"], r["root"]) for r in runs
                        for i in range(0, len(r["children"]), 64)]
                leaf, subroot, root = (pa.array(c, pa.string()) for c in zip(*each))
                yield pa.RecordBatch.from_arrays(
                    [keys, leaf, subroot, root, pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
                    ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    rows = manifest.select("keys", "children", "present", "alone", "states", "path", "subroot", "root").mapInArrow(
        checked, f"key {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all documents against their manifest, after a fifth of them had their letters lower-cased."""
    docs = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaf = row_digest([*others, F.col("text")])
    lower = row_digest([*others, F.translate("text", capitals, capitals.lower())])
    manifest = build_manifest(docs, leaf, "doc_id", "source", F.when(altered, lower).otherwise(leaf))
    return check_rows(manifest).withColumnRenamed("key", "doc_id")
