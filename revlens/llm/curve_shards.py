"""Shard documents along a Hilbert curve through their metadata.

Several columns are quantised, and documents are sorted by their place on a
Hilbert curve through that grid. Neighbours on the curve are close in every
column, so each shard, a run of the curve, covers a narrow range of all of
them, and filters on any column can skip most files.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.frames import ranked
from revlens.sources.tables import read_table

SHARDS = 24
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of grid cells (rows x dimensions).

    Walks from the coarsest bit to the finest: at each step a cell's bits say
    which part of the current cube it is in, and the axes are then mirrored and
    swapped into the orientation that the curve has within that part.
    """
    x = [cells[:, d].astype(np.int64) for d in range(cells.shape[1])]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for d in range(len(x)):
            inside = (x[d] >> b) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[d]) & low)
            x[0] = np.where(inside, x[0] ^ low, x[0] ^ swap)
            x[d] = x[d] ^ swap
    for d in range(1, len(x)):
        x[d] = x[d] ^ x[d - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    index = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | (((axis ^ flip) >> b) & 1)
    return index


def _number(df: DataFrame, name: str) -> Column:
    """A column as a number in the same order: strings by their first six bytes."""
    kind = dict(df.dtypes)[name]
    if kind != "string":
        return F.coalesce(F.col(name).cast("double"), F.lit(-1.0))
    start = F.rpad(F.hex(F.substring(F.col(name).cast("binary"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(start, 16, 10).cast("double"), F.lit(-1.0))


def shard_by_curve(df: DataFrame, dimensions: list[str], ties: list[str],
                   shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """Add `shard` and `slot`: equal runs of the curve, and each row's place in its run.

    Row counts of shards differ by one at most; slots have no gaps. Each
    dimension is cut at its quantiles into 2**bits cells at most. Nulls share
    the first cell. Rows in one cell follow the order of `ties`.
    """
    numbers = df.select(*[_number(df, d).alias(f"_d{i}") for i, d in enumerate(dimensions)])
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = [sorted(set(c)) for c in numbers.approxQuantile(numbers.columns, steps, 0.001)]

    @F.pandas_udf("long")
    def place(values: pd.DataFrame) -> pd.Series:
        cells = [np.searchsorted(np.array(c, float), values.iloc[:, i].to_numpy(), "left")
                 for i, c in enumerate(cuts)]
        return pd.Series(hilbert_index(np.stack(cells, 1), bits))

    curve = place(F.struct(*[_number(df, d).alias(f"_d{i}") for i, d in enumerate(dimensions)]))
    rows = ranked(df.withColumn("_curve", curve), ["_curve", *ties], "_rank")
    total = rows.count()
    size, more = divmod(total, shards)
    rank, long_part = F.col("_rank"), more * (size + 1)
    late = F.floor((rank - long_part) / max(size, 1))
    shard = F.when(rank < long_part, F.floor(rank / (size + 1))).otherwise(late + more)
    start = F.col("shard") * size + F.least(F.col("shard"), F.lit(more))
    return (rows.withColumn("shard", shard.cast("int"))
                .withColumn("slot", (rank - start).cast("long")).drop("_rank", "_curve"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, by language, source and length.

    size is the text's UTF-8 length plus 8; a null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = shard_by_curve(docs, ["lang", "source", "size"], ["doc_id", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
