"""Probabilities that match how often a class really occurs."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.evaluate import running_counts
from revlens.sources.storage import stored

# Ship this code with each task, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scored rows in one block of neighbouring scores.
BLOCK_ROWS = 100_000


def corners(points: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Of points (rows, positives) in ascending order, the corners of the greatest convex curve below them."""
    kept: list[tuple[int, int]] = []
    for x, y in points:
        while len(kept) > 1:
            (x0, y0), (x1, y1) = kept[-2:]
            if (y1 - y0) * (x - x1) < (y - y1) * (x1 - x0):
                break
            kept.pop()
        kept.append((x, y))
    return kept


def _corner_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    points = sorted({(int(x), int(y)) for x, y in zip(pdf["x"], pdf["y"])})
    return pd.DataFrame(corners(points), columns=["x", "y"]).assign(model=pdf["model"].iloc[0])[["model", "x", "y"]]


def _rates(scores: pd.DataFrame, pieces: pd.DataFrame) -> pd.DataFrame:
    pieces = pieces.sort_values("x")
    at = pieces["x"].searchsorted(scores["below"], "right") - 1
    return scores[["model", "score", "n_rows", "n_positive"]].assign(calibrated=pieces["rate"].to_numpy()[at])


def calibrate(scores: DataFrame, score_col: str = "score", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per model and distinct score: its rows, its positives and the calibrated probability.

    That is the non-decreasing function of the score with the least squared
    error against the labels. Plotted as positives against rows, both summed over
    ascending scores, its values are the slopes of the greatest convex curve
    below the points. Corners of that curve are corners within their block of
    scores too, so blocks are reduced first and few points meet for each model.
    Null and NaN scores are left out.
    """
    known = scores.where(F.col(score_col).isNotNull() & ~F.isnan(score_col))
    below, n = F.col("pos_below") + F.col("neg_below"), F.col("pos") + F.col("neg")
    block = lambda place: F.floor(place / F.lit(block_rows)).cast("long")
    counts = stored(running_counts(known, score_col).select(
        "model", "score", n.alias("n_rows"), F.col("pos").alias("n_positive"), below.alias("below"), "pos_below",
        block(below).alias("block")))
    ends = F.inline(F.array(
        F.struct(F.col("below").alias("x"), F.col("pos_below").alias("y")),
        F.struct((F.col("below") + F.col("n_rows")).alias("x"), (F.col("pos_below") + F.col("n_positive")).alias("y"))))
    kind = "model string, x long, y long"
    partial = counts.select("model", "block", ends).groupBy("model", "block").applyInPandas(_corner_rows, kind)
    curve = partial.groupBy("model").applyInPandas(_corner_rows, kind)
    # Each piece of the curve goes to all blocks that it runs through.
    after = F.expr("lead(struct(x, y)) over (partition by model order by x)")
    pieces = curve.withColumn("next", after).where("next is not null").select(
        "model", "x", ((F.col("next.y") - F.col("y")) / (F.col("next.x") - F.col("x"))).alias("rate"),
        F.explode(F.sequence(block(F.col("x")), block(F.col("next.x") - 1))).alias("block"))
    return counts.groupBy("model", "block").cogroup(pieces.groupBy("model", "block")).applyInPandas(
        _rates, "model string, score double, n_rows long, n_positive long, calibrated double")
