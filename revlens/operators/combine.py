"""Attaching one-row results (counts, the chosen model) to other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table to every row of df.

    Each column is an uncorrelated scalar subquery: Spark runs the one-row
    plan once (merging sibling subqueries) and uses the values as constants,
    so no join is planned. A table with no rows gives nulls.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])
