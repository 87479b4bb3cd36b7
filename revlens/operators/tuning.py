"""Choosing the regularisation of the logistic regression by cross-validation."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.operators import evaluate, models
from revlens.sources.storage import stored

FOLDS = 3
REG_PARAMS = (0.0, 0.001, 0.01, 0.1)


class Setting(NamedTuple):
    """A setting's number (from 1), its regularisation, the mean AUC over the folds and whether it was chosen."""

    setting: int
    reg_param: float
    mean_auc: float | None
    selected: bool


def fold_of(id_col: str = "review_id", folds: int = FOLDS) -> Column:
    """A row's fold, from the first 32 bits of a hash of its id."""
    digest = F.md5(F.concat(F.lit("fold:"), F.col(id_col).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % folds).cast("int")


def choose_regularisation(rows: DataFrame, reg_params=REG_PARAMS, folds: int = FOLDS) -> list[Setting]:
    """Score each fold with models trained on the others; the greatest mean AUC wins.

    `rows` holds review_id, sentiment_label and features of the training rows.
    Folds without both classes are left out of the mean. Ties go to the first
    setting, and settings without any AUC come last.
    """
    rows = rows.withColumn("fold", fold_of(folds=folds))
    used = [r.fold for r in rows.groupBy("fold").count().collect()]
    plan = [(i, fold) for i in range(len(reg_params)) for fold in used if len(used) > 1]
    fitted = models.fit_together([models.logistic_regression(reg_param=reg_params[i]) for i, _ in plan],
                                 [rows.where(F.col("fold") != fold) for _, fold in plan]) if plan else []
    scored = None
    for (i, fold), model in zip(plan, fitted):
        part = models.scored_rows(model, rows.where(F.col("fold") == fold), f"{i}/{fold}").select(
            "model", "sentiment_label", F.element_at("rawPrediction", 2).alias("score"))
        scored = part if scored is None else scored.union(part)
    means = [None] * len(reg_params)
    if scored is not None:
        found = evaluate.auc_roc(stored(scored)).withColumn("setting", F.split("model", "/")[0].cast("int"))
        for r in found.groupBy("setting").agg(F.avg("auc").alias("auc")).collect():
            means[r.setting] = r.auc
    best = max(range(len(means)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
    return [Setting(i + 1, reg, mean, i == best) for i, (reg, mean) in enumerate(zip(reg_params, means))]
