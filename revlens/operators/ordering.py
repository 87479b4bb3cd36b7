"""Ranking within groups that stays distributed when one group is hot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list, k: int,
                    rank_col: str = "rank", fanout: int = 64,
                    spread_col: str | None = None) -> DataFrame:
    """The first k rows of each group in `order`, ranked 1..k.

    First ranks inside (group, hash(spread_col) % fanout) sub-groups and keeps
    k per sub-group, so a hot group is spread over `fanout` tasks; then ranks
    the at most k * fanout survivors of each group. The result is exact.
    """
    spread = F.col(spread_col) if spread_col else F.struct(*df.columns)
    sub = F.pmod(F.xxhash64(spread), F.lit(fanout))
    w1 = Window.partitionBy(*group_cols, "_sub").orderBy(*order)
    pre = (df.withColumn("_sub", sub)
             .withColumn("_r", F.row_number().over(w1))
             .where(F.col("_r") <= k).drop("_r", "_sub"))
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
