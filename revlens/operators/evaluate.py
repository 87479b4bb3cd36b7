"""Model evaluation over scored rows.

A scored table has one row per model and review: model, review_id,
sentiment_label (0/1), rawPrediction and probability (two-element arrays for
class 0 and class 1) and prediction (0.0/1.0). Every count-based metric comes
from one grouped aggregate per model. AUC and thresholds come from running
counts over distinct scores, sorted in ranges so that no task has to see every
score of a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.sources.storage import stored

PREFERRED_MODEL = "logistic_regression"
# Edges are looked up in two steps, a block of this many at a time.
EDGE_BLOCK = 128
# Points of the reduced ROC curve of the approximate AUC.
AUC_BINS = 1000


def distinct_scores(scores: DataFrame, columns=None) -> DataFrame:
    """Rows equal in (model, review_id) are copies: keep one, with `columns`
    (all when None). `score`, if asked for, is the class-1 raw score."""
    if columns is not None:
        cols = [F.element_at("rawPrediction", 2).alias("score") if c == "score" else F.col(c)
                for c in columns if c not in ("model", "review_id")]
        scores = scores.select("model", "review_id", *cols)
    return scores.distinct()


def class_score(scores: DataFrame, array_col: str = "rawPrediction",
                out: str = "score") -> DataFrame:
    """The class-1 element of a two-element score array."""
    if out in scores.columns:
        return scores
    return scores.withColumn(out, F.element_at(F.col(array_col), 2))


def _label() -> Column:
    return F.col("sentiment_label").cast("double")


def _pred() -> Column:
    return F.col("prediction").cast("double")


def confusion_counts(scores: DataFrame) -> DataFrame:
    """Per model: n, support_c, pred_c and tp_c for c in {0, 1}."""
    y, p = _label(), _pred()
    return scores.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y == 0).alias("support0"), F.count_if(y == 1).alias("support1"),
        F.count_if(p == 0).alias("pred0"), F.count_if(p == 1).alias("pred1"),
        F.count_if((y == 0) & (p == 0)).alias("tp0"),
        F.count_if((y == 1) & (p == 1)).alias("tp1"),
    )


def _div0(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (an undefined ratio counts 0)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _class_metrics(c: int):
    tp, pred, sup = F.col(f"tp{c}"), F.col(f"pred{c}"), F.col(f"support{c}")
    prec = _div0(tp, pred)
    rec = _div0(tp, sup)
    f1 = F.when(prec + rec == 0, F.lit(0.0)).otherwise(2 * prec * rec / (prec + rec))
    return prec, rec, f1


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """accuracy and support-weighted precision, recall and F1 per model."""
    n = F.col("n").cast("double")
    p0, r0, f0 = _class_metrics(0)
    p1, r1, f1 = _class_metrics(1)
    w0, w1 = F.col("support0") / n, F.col("support1") / n
    return counts.select(
        "model",
        ((F.col("tp0") + F.col("tp1")) / n).alias("accuracy"),
        (w0 * f0 + w1 * f1).alias("weighted_f1"),
        (w0 * p0 + w1 * p1).alias("weighted_precision"),
        (w0 * r0 + w1 * r1).alias("weighted_recall"),
    )


def metrics(scores: DataFrame) -> DataFrame:
    """accuracy and support-weighted precision, recall and F1 per model."""
    return metrics_from_counts(confusion_counts(scores))


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """(model, actual, predicted, n): always four cells per model."""
    c = confusion_counts(scores)
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tp0").alias("n")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), (F.col("support0") - F.col("tp0")).alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), (F.col("support1") - F.col("tp1")).alias("n")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp1").alias("n")),
    )
    return c.select("model", F.inline(cells)).select(
        "model", F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("n").cast("long"))


def classification_report(scores: DataFrame) -> DataFrame:
    """Per model: Negative, Positive, accuracy, macro avg and weighted avg rows."""
    c = confusion_counts(scores)
    n = F.col("n").cast("double")
    p0, r0, f0 = _class_metrics(0)
    p1, r1, f1 = _class_metrics(1)
    w0, w1 = F.col("support0") / n, F.col("support1") / n
    acc = (F.col("tp0") + F.col("tp1")) / n

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"),
                        r.alias("recall"), f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("Negative", p0, r0, f0, F.col("support0")),
        row("Positive", p1, r1, f1, F.col("support1")),
        row("accuracy", acc, acc, acc, F.col("n")),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, F.col("n")),
        row("weighted avg", w0 * p0 + w1 * p1, w0 * r0 + w1 * r1, w0 * f0 + w1 * f1, F.col("n")),
    )
    return c.select("model", F.inline(rows))


def block_ends(edges: str) -> "F.Column":
    """The last edge of each block of EDGE_BLOCK ascending edges."""
    return F.filter(F.col(edges), lambda x, i: (i + 1) % EDGE_BLOCK == 0)


def _edges_below(edges: str, ends: str, score) -> "F.Column":
    """How many of the ascending `edges` are below `score`, given their
    `block_ends`: first the whole blocks whose last edge is below it, then
    the edges below it inside the next block, so a lookup reads about
    edges / EDGE_BLOCK + EDGE_BLOCK values instead of all of them."""
    full = F.size(F.filter(F.col(ends), lambda x: x < score))
    block = F.slice(F.col(edges), full * EDGE_BLOCK + 1, EDGE_BLOCK)
    return full * EDGE_BLOCK + F.size(F.filter(block, lambda x: x < score))


def _score_bins(scores: DataFrame, score_col: str, n_bins: int) -> DataFrame:
    """Distinct (model, score) with class counts and a score-range bin.

    Scores are first collapsed to distinct values, so a score shared by a
    third of all rows is one row. Bin edges are approximate quantiles of all
    scored rows of each model (at most n_bins - 1 per model, broadcast), so
    that a frequent score is an edge and shares its bin with few other rows.
    """
    y = _label()
    s = (scores.groupBy("model", F.col(score_col).alias("score"))
               .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    probs = [i / n_bins for i in range(1, n_bins)]
    if probs:
        edge_list = F.array_distinct(F.percentile_approx("score", probs, 10 * n_bins))
    else:
        edge_list = F.array().cast("array<double>")
    edges = (scores.select("model", F.col(score_col).alias("score")).groupBy("model")
              .agg(F.coalesce(edge_list, F.array().cast("array<double>")).alias("edges"))
              .withColumn("ends", block_ends("edges")))
    return (s.join(F.broadcast(edges), "model")
             .withColumn("bin", _edges_below("edges", "ends", F.col("score")))
             .drop("edges", "ends"))


def running_counts(scores: DataFrame, score_col: str = "score", n_ranges: int | None = None) -> DataFrame:
    """Per model and distinct score: its rows by label (pos, neg), and how many
    rows of each label score lower (pos_below, neg_below).

    Scores are collapsed to distinct values, so a score shared by a third of
    all rows is one row, then sorted in ranges. Counts run inside each range,
    and the totals of the ranges before it are added.
    """
    y = _label()
    distinct = (scores.groupBy("model", F.col(score_col).alias("score"))
                      .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    order = ["model", "score"]
    ranges = distinct.repartitionByRange(n_ranges, *order) if n_ranges else distinct.repartitionByRange(*order)
    rows = stored(ranges.withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("model").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("model", "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda c, w: F.coalesce(F.sum(c).over(w), F.lit(0))
    offsets = (rows.groupBy("model", "range").agg(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
                   .select("model", "range", before("p", earlier).alias("p"), before("n", earlier).alias("n")))
    inside = rows.select("*", before("pos", lower).alias("pos_below"), before("neg", lower).alias("neg_below"))
    return inside.join(offsets, ["model", "range"]).select(
        "model", "score", "pos", "neg", (F.col("pos_below") + F.col("p")).alias("pos_below"),
        (F.col("neg_below") + F.col("n")).alias("neg_below"))


def auc_roc(scores: DataFrame, score_col: str = "score", n_bins: int | None = None) -> DataFrame:
    """Exact AUC per model: the chance that a random positive row outscores a
    random negative one, ties counting one half; null when a class is absent.

    Scores are sorted in n_bins ranges (the session's number of shuffle
    partitions if not given). Columns: model, n_positive, n_negative, auc.
    """
    wins = F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)
    agg = running_counts(scores, score_col, n_bins).groupBy("model").agg(
        F.sum("pos").alias("n_positive"), F.sum("neg").alias("n_negative"), F.sum(wins).alias("wins"))
    return agg.select(
        "model", F.col("n_positive").cast("long"), F.col("n_negative").cast("long"),
        F.when((F.col("n_positive") == 0) | (F.col("n_negative") == 0), F.lit(None).cast("double"))
         .otherwise(F.col("wins") / (F.col("n_positive").cast("double") * F.col("n_negative")))
         .alias("auc"))


def best_threshold(scores: DataFrame, score_col: str = "score", default: float = 0.5) -> DataFrame:
    """Per model, the threshold that best separates both classes.

    A row is predicted 1 when its score is at least the threshold. Balanced
    accuracy is the mean of both classes' recall. All distinct scores are
    candidates; balanced accuracies are compared as whole numbers (recalls
    over a common denominator), so ties are exact and go to the greatest
    threshold. default_balanced_accuracy is for rows above `default`. Scores
    that are null or NaN are left out. If a class is absent, all but model are null.
    """
    score = F.col(score_col)
    c = running_counts(scores.where(score.isNotNull() & ~F.isnan(score)), score_col)
    totals = c.groupBy("model").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                    F.sum(F.when(F.col("score") > default, F.col("pos")).otherwise(0)).alias("d_pos"),
                                    F.sum(F.when(F.col("score") <= default, F.col("neg")).otherwise(0)).alias("d_neg"))
    whole = lambda column: F.col(column).cast("decimal(19,0)")
    right_pos = F.col("n_pos") - F.col("pos_below")
    merit = F.col("neg_below").cast("decimal(19,0)") * whole("n_pos") + right_pos.cast("decimal(19,0)") * whole("n_neg")
    best = c.join(totals, "model").groupBy("model", "n_pos", "n_neg", "d_pos", "d_neg").agg(
        F.max(F.struct(merit.alias("merit"), "score", F.col("neg_below").alias("right_neg"),
                       right_pos.alias("right_pos"))).alias("b"))
    both = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    share = lambda right, n: F.when(both, F.col(right) / F.col(n))
    negative, positive = share("b.right_neg", "n_neg"), share("b.right_pos", "n_pos")
    return best.select("model", F.when(both, F.col("b.score")).alias("threshold"),
                       ((negative + positive) / 2).alias("balanced_accuracy"),
                       negative.alias("recall_negative"), positive.alias("recall_positive"),
                       ((share("d_neg", "n_neg") + share("d_pos", "n_pos")) / 2).alias("default_balanced_accuracy"))


def approx_auc_roc(scores: DataFrame, score_col: str = "score", n_bins: int = AUC_BINS) -> DataFrame:
    """AUC from an ROC curve reduced to at most n_bins points: distinct scores
    are merged into score ranges and pairs inside one range count one half.
    Only per-range counts are ordered."""
    b = _score_bins(scores, score_col, n_bins)
    per_bin = b.groupBy("model", "bin").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy("model").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    c = per_bin.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = c.groupBy("model").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("wins"))
    return agg.select("model", F.when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double"))
                      .otherwise(F.col("wins") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def select_best_model(auc: DataFrame, preferred: str = PREFERRED_MODEL) -> DataFrame:
    """One row (best_model, best_auc): the highest AUC; the preferred model
    wins ties and wins whenever any AUC is null.

    The per-model rows (one per model) are gathered into one array and the
    winner is its largest (auc, is_preferred, model) entry."""
    entry = F.struct(F.col("auc").alias("auc"),
                     (F.col("model") == preferred).cast("int").alias("pref"),
                     F.col("model").alias("model"))
    gathered = auc.agg(F.collect_list(entry).alias("rs"))
    rs = F.col("rs")
    top = F.array_max(rs)
    any_null = F.exists(rs, lambda r: r["auc"].isNull())
    best = F.when(any_null | top.isNull(), F.lit(preferred)).otherwise(top["model"])
    pref_auc = F.filter(rs, lambda r: r["model"] == preferred)
    best_auc = F.when(best == preferred, F.try_element_at(pref_auc, F.lit(1))["auc"]).otherwise(top["auc"])
    return gathered.select(best.alias("best_model"), best_auc.alias("best_auc"))


def best_model_rows(scores: DataFrame, best: DataFrame) -> DataFrame:
    """Rows of the chosen model (best is a one-row table)."""
    return scores.join(F.broadcast(best.select(F.col("best_model").alias("model"))),
                       "model", "left_semi")


def model_comparison(scores: DataFrame, n_bins: int | None = None) -> DataFrame:
    """accuracy, weighted F1, precision, recall and exact AUC per model."""
    m = metrics(scores)
    a = auc_roc(class_score(scores), n_bins=n_bins).select("model", "auc")
    return m.join(a, "model", "left")


def prediction_confidence(scores: DataFrame) -> DataFrame:
    """The probability of the predicted class, and its name."""
    p = _pred()
    conf = F.element_at(F.col("probability"), p.cast("int") + 1)
    return scores.select("model", "review_id",
                         F.when(p == 1, "Positive").otherwise("Negative").alias("sentiment"),
                         conf.alias("confidence"))


def misclassified(scores: DataFrame) -> DataFrame:
    """Rows whose prediction differs from the label (compared as numbers)."""
    return scores.where(_label() != _pred())
