"""Repeatable train/test split by hashing the row id.

A row's side depends only on its id and the seed, never on partitioning or
row order, unlike DataFrame.randomSplit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def train_fraction_threshold(fraction: float) -> str:
    """The 8-hex-digit prefix below which a hash falls into training."""
    return format(int(round(fraction * 2 ** 32)), "08x")


def is_train(id_col: str = "review_id", seed: int = DEFAULT_SEED,
             train_fraction: float = 0.8) -> Column:
    """True when the row's hashed id falls in the training share."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    return F.substring(digest, 1, 8) < F.lit(train_fraction_threshold(train_fraction))


def with_split(df: DataFrame, id_col: str = "review_id", seed: int = DEFAULT_SEED,
               train_fraction: float = 0.8, out: str = "split") -> DataFrame:
    """Adds split = 'train' or 'test' by hashed id."""
    return df.withColumn(out, F.when(is_train(id_col, seed, train_fraction), "train").otherwise("test"))


def random_split(df: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED):
    """DataFrame.randomSplit, whose result depends on partitioning."""
    return df.randomSplit([train_fraction, 1.0 - train_fraction], seed=seed)
