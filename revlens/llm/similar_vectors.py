"""Link vectors with a high cosine through small-world graphs, one for each shard.

Equal vectors are one node. The nodes are dealt to shards, each of which builds
a graph and audits it: made-up near copies of some of its vectors must lead to
all vectors within the limit, else searches of this shard keep a wider beam.
Then every node is searched in every shard, with a beam that grows until it
reaches beyond the limit. What it finds is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connect
from revlens.llm.frames import written
from revlens.llm.small_world import Graph, build, nearest
from revlens.sources.tables import read_table

COSINE = 0.9
#: Searches use single precision, so they keep what is this close to the limit.
SLACK = 1e-4
#: Vectors in a shard at most (in the mean), and shards at least.
SHARD_ROWS = 50_000
SHARDS = 4
#: Tasks that search a shard, each with its own part of all nodes.
PARTS = 4
QUERIES = 512
BEAM = 32
#: Vectors of a shard audited, and the part of their links that must be found.
AUDITED = 256
RECALL = 0.995
#: Parts into which the rows of one vector are dealt where they are joined.
SPREAD = 32


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _rows_of(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _within(graph: Graph, queries: np.ndarray, beam: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Query and node of each pair found with a cosine of about `limit` or more."""
    pairs, waiting = [], np.arange(len(queries))
    while len(waiting):
        ids, close = nearest(graph, queries[waiting], beam)
        full = (close[:, -1] >= limit - SLACK) & (beam < len(graph.vectors))
        row, at = np.nonzero((close >= limit - SLACK) & ~full[:, None])
        pairs.append((waiting[row], ids[row, at]))
        waiting, beam = waiting[full], 4 * beam
    return tuple(np.concatenate(side) for side in zip(*pairs))


def audited_beam(graph: Graph, limit: float) -> int:
    """The beam that finds enough of all vectors within the limit of made-up near copies."""
    random = np.random.default_rng(0)
    sample = graph.vectors[:AUDITED]
    away = random.normal(size=sample.shape)
    away -= (away * sample).sum(1, keepdims=True) * sample
    away /= np.maximum(np.sqrt((away ** 2).sum(1, keepdims=True)), 1e-12)
    near = limit + SLACK
    copies = (near * sample + np.sqrt(1 - near ** 2) * away).astype(np.float32)
    wanted = np.count_nonzero(copies @ graph.vectors.T >= limit)
    beam = BEAM
    while beam < len(graph.vectors):
        query, node = _within(graph, copies, beam, limit)
        if np.count_nonzero((copies[query] * graph.vectors[node]).sum(1) >= limit) >= RECALL * wanted:
            break
        beam *= 2
    return beam


def _graphs(nodes: DataFrame, limit: float) -> DataFrame:
    """The nodes of each shard with their places in its graph, their neighbours and the shard's beam."""

    def built(table: pa.Table) -> pa.Table:
        table = table.sort_by("node").combine_chunks()
        graph = build(_unit(_rows_of(table["vector"].combine_chunks())).astype(np.float32))
        n = len(table)
        links = [[level[i].tolist() for level in graph.levels if i < len(level)] for i in range(n)]
        return pa.table({"shard": table["shard"], "node": table["node"], "copies": table["copies"],
                         "vector": table["vector"], "place": pa.array(range(n), pa.int32()),
                         "beam": pa.array([audited_beam(graph, limit)] * n, pa.int32()),
                         "links": pa.array(links, pa.list_(pa.list_(pa.int32())))})

    kind = dict(nodes.dtypes)["vector"]
    return nodes.groupBy("shard").applyInArrow(
        built, f"shard long, node long, copies long, vector {kind}, place int, beam int, links array<array<int>>")


class _Shard:
    """A shard's graph, read back from its rows, and which of its nodes are known to be connected."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("place").combine_chunks()
        self.exact = _unit(_rows_of(rows["vector"].combine_chunks()))
        self.nodes, self.copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
        self.beam = rows["beam"][0].as_py()
        links = rows["links"].to_pylist()
        levels = [np.array([own[level] for own in links if len(own) > level], np.int32) for level in range(len(links[0]))]
        self.graph = Graph(self.exact.astype(np.float32), levels)
        self.group = np.arange(len(rows))

    def _root(self, node: int) -> int:
        while self.group[node] != node:
            self.group[node] = self.group[self.group[node]]
            node = self.group[node]
        return node

    def links_of(self, nodes: np.ndarray, vectors: np.ndarray, limit: float) -> list[tuple[int, int, int]]:
        """(node, rows linked with it, a linked node) of each node with links.

        Further rows with 0 links connect the shard's nodes that are linked
        with the same node, unless earlier rows already do.
        """
        exact = _unit(vectors)
        query, found = _within(self.graph, exact.astype(np.float32), self.beam, limit)
        good = (nodes[query] != self.nodes[found]) & ((exact[query] * self.exact[found]).sum(1) >= limit)
        query, found = query[good], found[good]
        order = np.argsort(query, kind="stable")
        query, found = query[order], found[order]
        own, first = np.unique(query, return_index=True)
        if not len(own):
            return []
        linked = np.add.reduceat(self.copies[found], first)
        out = list(zip(nodes[own].tolist(), linked.tolist(), self.nodes[found[first]].tolist()))
        anchor = np.repeat(found[first], np.diff([*first, len(found)]))
        for a, b in zip(anchor[self.group[anchor] != self.group[found]], found[self.group[anchor] != self.group[found]]):
            a, b = self._root(a), self._root(b)
            if a != b:
                self.group[b] = a
                out.append((int(self.nodes[b]), 0, int(self.nodes[a])))
        return out


def _searched(graphs: DataFrame, nodes: DataFrame, shards: DataFrame, limit: float) -> DataFrame:
    """Links of all nodes in all shards of vectors of their length: node, n_links and one linked node."""
    part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    kept = graphs.withColumn("part", part)
    blank = {"copies": "long", "place": "int", "beam": "int", "links": "array<array<int>>"}
    asked = (nodes.join(F.broadcast(shards), F.size("vector") == F.col("length"))
                  .select(F.explode("shards").alias("shard"), "node", "vector",
                          F.pmod(F.xxhash64("node", F.lit(1)), F.lit(PARTS)).cast("int").alias("part"),
                          *[F.lit(None).cast(kind).alias(name) for name, kind in blank.items()]))
    rows = kept.unionByName(asked).withColumn("query", F.col("place").isNull())

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, shard = [], None, None
        for batch in batches:
            keys = np.stack([batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)
                             for name in ("shard", "part", "query")], 1).astype(np.int64)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                rows = batch.slice(start, end - start)
                if key != tuple(keys[start, :2]):
                    held, key, shard = [], tuple(keys[start, :2]), None
                if not keys[start, 2]:
                    held.append(rows)
                    continue
                if shard is None and not held:  # no vector was dealt to this shard
                    continue
                if shard is None:
                    shard, held = _Shard(pa.Table.from_batches(held)), []
                vectors = _rows_of(rows.column(rows.schema.get_field_index("vector")))
                ids = rows.column(rows.schema.get_field_index("node")).to_numpy()
                for i in range(0, len(ids), QUERIES):
                    links = shard.links_of(ids[i:i + QUERIES], vectors[i:i + QUERIES], limit)
                    if links:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)],
                                                         ["node", "n_links", "other"])

    dealt = rows.repartition("shard", "part").sortWithinPartitions("shard", "part", "query")
    return dealt.mapInArrow(searched, "node long, n_links long, other long")


def _spread_join(rows: DataFrame, values: DataFrame, key: str, by: str) -> DataFrame:
    """Left join of rows with one row of values per key; the rows of a key are spread by the column `by`."""
    copies = values.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    # Spark takes the copies for as small as the values, and would broadcast them through its driver.
    copies = copies.hint("merge")
    return (rows.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int"))
                .join(copies, [key, "_part"], "left").drop("_part"))


def link_vectors(vectors: DataFrame, vec_id: str, embedding: str, limit: float = COSINE) -> DataFrame:
    """Each vector's links and the class of vectors that links connect it with.

    Vectors link if their cosine is `limit` or more. Returns vec_id, n_links
    (rows linked directly, other copies of the same vector included),
    component_id (the smallest vec_id of the class) and kept (it is the row's
    own); one row per input row. Vectors that are null, empty or zero, or hold
    null or non-finite components, link with nothing; nor do vectors of
    different length. Repeated rows count as copies.
    """
    x = F.col("vector")
    usable = (F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
              & F.exists(x, lambda v: v != 0))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"))
    node = F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("vector"))
    rows = written(rows.withColumn("node", node))
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"), F.any_value("vector").alias("vector"))
    nodes = written(nodes)
    shards = nodes.groupBy(F.size("vector").alias("length")).agg(
        F.greatest(F.lit(SHARDS), F.ceil(F.count(F.lit(1)) / SHARD_ROWS)).alias("n"))
    first = F.col("length") * (1 << 32)
    shards = shards.select("length", "n", F.sequence(first, first + F.col("n") - 1).alias("shards"))
    dealt = (nodes.join(F.broadcast(shards), F.size("vector") == F.col("length"))
                  .withColumn("shard", F.element_at("shards", (F.pmod("node", "n") + 1).cast("int"))))
    graphs = written(_graphs(dealt.select("shard", "node", "copies", "vector"), limit))
    links = written(_searched(graphs, nodes.select("node", "vector"), shards.select("length", "shards"), limit))

    classes = connect(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (nodes.select("node", "copies", "least")
                  .join(links.groupBy("node").agg(F.sum("n_links").alias("linked")), "node", "left")
                  .join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
                  .withColumn("n_links", F.coalesce("linked", F.lit(0)) + F.col("copies") - 1))
    named = written(named.select("node", "least", "component", "n_links"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = _spread_join(named, least, "component", "node").select("node", "n_links", "component_id")
    joined = _spread_join(rows.select("vec_id", "node"), named, "node", "vec_id")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                         component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and classes of near copies among all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
