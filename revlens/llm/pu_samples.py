"""Bounded training samples for positive-unlabelled learning."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Sample(NamedTuple):
    """doc_id, text and positive (1 trusted, 0 unlabelled), and the class prior."""

    rows: DataFrame
    prior: float


def draw(docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int) -> Sample:
    """At most `most` trusted positives and as many unlabelled documents.

    learn marks the rows, by doc_id, that training may use. Both samples are
    those with the smallest hashes of their ids, so they are random but the
    same on each run. The class prior is the share of positives among all
    labelled rows that may be used; without any it is one half.
    """
    usable = labels.where(learn & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    prior = usable.agg(F.avg(F.col(label).cast("double"))).first()[0]
    order = [F.xxhash64("doc_id", F.lit(label)), "doc_id"]
    pick = lambda ids: ids.select("doc_id").distinct().orderBy(*order).limit(most)
    chosen = (pick(usable.where(F.col(label) == 1)).withColumn("positive", F.lit(1))
              .union(pick(docs.where(learn & F.col("doc_id").isNotNull())).withColumn("positive", F.lit(0))))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return Sample(rows, 0.5 if prior is None else prior)
