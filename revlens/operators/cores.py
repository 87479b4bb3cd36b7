"""The k-core of reviews: the part in which every reviewer and product keeps enough reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.sources.storage import stored


def k_core(reviews: DataFrame, k: int = 5, sides: tuple[str, ...] = ("asin", "reviewerID")) -> DataFrame:
    """The largest set of rows in which each value of each side occurs at least k times.

    Rows with a null on a side are left out. Dropping a row can bring others
    below k, so rounds go on until nothing is dropped. Each round is written to
    the shared folder, so a lost executor costs one round, not all. Rows are
    matched with the ids below k, which are ever fewer and have few rows each.
    """
    rows = stored(reviews.dropna(subset=list(sides)))
    before, left = None, rows.count()
    while left != before:
        rest = rows
        for side in sides:
            weak = rows.groupBy(side).count().where(F.col("count") < k).select(side)
            rest = rest.join(weak, side, "left_anti")
        rows = stored(rest)
        before, left = left, rows.count()
    return rows


def with_counts(reviews: DataFrame, names: dict[str, str]) -> DataFrame:
    """Adds, for each column in `names`, how many rows have the row's value."""
    for side, name in names.items():
        reviews = reviews.join(reviews.groupBy(side).agg(F.count(F.lit(1)).alias(name)), side)
    return reviews
