"""Find documents with equal text by giving text blocks integer names.

Each text is cut into blocks of a fixed size. Sorting all blocks puts equal
ones side by side, and each run of equal blocks gets an integer name. Pairs of
neighbouring names are then named in the same way, level by level, until each
document has a single name. Two documents have the same name on the same level
exactly when their texts are equal, because every run compares the blocks
themselves, never just their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.frames import documents, written

BLOCK_BYTES = 4096


def _name_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace sorted blocks by the number of their run.

    The first and last row of the partition also keep their block in `edge`,
    since a run may go on in the next partition.
    """
    name = TaskContext.get().partitionId() << 40
    last, held = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        block = batch.column(batch.schema.get_field_index("block"))
        changed = np.ones(batch.num_rows, np.int64)
        changed[1:] = pc.not_equal(block[1:], block[:-1]).to_numpy(zero_copy_only=False)
        changed[0] = last is not None and block[0].as_py() != last
        names = name + np.cumsum(changed)
        edge = [None] * batch.num_rows
        if last is None:
            edge[0] = block[0].as_py()
        name, was, last = int(names[-1]), last, block[-1].as_py()
        kept = [n for n in batch.schema.names if n not in ("block", "h")]
        out = pa.RecordBatch.from_arrays(
            [batch.column(batch.schema.get_field_index(n)) for n in kept]
            + [pa.array(names), pa.array(edge, pa.binary())], [*kept, "name", "edge"])
        if held is not None:
            yield held
        if out.num_rows > 1:
            yield out.slice(0, out.num_rows - 1)
        held = out.slice(out.num_rows - 1)
    if held is not None:
        yield held.set_column(held.num_columns - 1, "edge", pa.array([last], pa.binary()))


def name_blocks(rows: DataFrame) -> DataFrame:
    """Replace the binary column `block` by a long `name`, equal for equal blocks only.

    Rows also need a unique pair of `row` and `pos`. Ranges are cut by hash and
    row, so that a block which a large share of all rows has is spread over
    many tasks; the runs that a cut divides are joined again afterwards.
    """
    rows = rows.withColumn("h", F.xxhash64("block"))
    ordered = (rows.repartitionByRange("h", "row", "pos")
                   .sortWithinPartitions("h", "block", "row", "pos"))
    kept = ", ".join(f"{n} {t}" for n, t in rows.dtypes if n not in ("block", "h"))
    named = written(ordered.mapInArrow(_name_runs, f"{kept}, name long, edge binary"))
    same, last = {}, (None, None)
    for name, edge in named.where("edge is not null").select("name", "edge").orderBy("name").collect():
        if name >> 40 != (last[0] or 0) >> 40 and edge == last[1]:
            same[name] = same.get(last[0], last[0])
        last = (name, edge)
    named = named.drop("edge")
    if not same:
        return named
    renamed = rows.sparkSession.createDataFrame(list(same.items()), "name long, _as long")
    return (named.join(F.broadcast(renamed), "name", "left")
                 .withColumn("name", F.coalesce("_as", "name")).drop("_as"))


def find_copies(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """For each document the one that stays of those with the same text.

    Texts are equal when they are identical after each run of ASCII white
    space is replaced by one space; a null text counts as empty. Returns
    doc_id, keep_id (the smallest id of the group), group_size, kept, and
    text_sha256 of the normalised text; one row per input row. Of rows that
    share text and smallest id, one is kept. A null id comes after all others.
    Other input columns are ignored.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    data = (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        text.cast("binary").alias("data"))
                .select("doc_id", "row", "data", F.sha2("data", 256).alias("sha"),
                        F.greatest(F.lit(1), F.ceil(F.octet_length("data") / block_bytes))
                         .cast("int").alias("n")))
    starts = F.sequence(F.lit(0), F.col("n") - 1)
    cut = F.transform(starts, lambda i: F.substring("data", i * block_bytes + 1, F.lit(block_bytes)))
    blocks = (data.select("doc_id", "row", "n", "sha", F.posexplode(cut).alias("pos", "block"))
                  .withColumn("sha", F.when(F.col("pos") == 0, F.col("sha"))))
    level = name_blocks(blocks)
    ids = level.where("pos = 0").select("row", "doc_id", "sha")
    longest = level.agg(F.max("n")).first()[0] or 1
    level = level.select("row", "n", "pos", "name")
    whole, depth = [], 0
    while True:
        whole.append(level.where("n = 1").select("row", F.lit(depth).alias("level"), "name"))
        if longest == 1:
            break
        half = F.floor(F.col("pos") / 2).cast("int")
        side = lambda odd: F.max(F.when(F.col("pos") % 2 == odd, F.col("name")))
        pairs = (level.where("n > 1").groupBy("row", half.alias("half"))
                      .agg(F.ceil(F.first("n") / 2).cast("int").alias("n"),
                           F.concat_ws(",", side(0), side(1)).cast("binary").alias("block"))
                      .withColumnRenamed("half", "pos"))
        level = name_blocks(pairs)
        longest, depth = (longest + 1) // 2, depth + 1
    names = whole[0]
    for more in whole[1:]:
        names = names.union(more)
    named = ids.join(names, "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    groups = named.groupBy("level", "name").agg(first.alias("keep"), F.count(F.lit(1)).alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the whole text of another one."""
    return find_copies(documents(spark, data_dir))
