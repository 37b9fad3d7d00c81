"""Exact ROC and precision-recall curves and their areas.

Everything starts from one table: label counts per distinct score of each
group (``pos``, ``neg``), with running totals ``tp`` and ``fp`` taken from
the highest score down.  Tied scores therefore always form one step.  The
running totals come from :mod:`windsight.operators.ordered`, so no group is
ever sorted inside a single task.

* ROC AUC with half credit for ties: ``sum(neg * (2 tp - pos)) / (2 P N)``,
  summed in exact integers.
* Average precision (exported as ``pr_auc``): ``sum(pos * tp / (tp + fp)) / P``,
  the step-wise area rather than a trapezoid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.session import written
from windsight.operators.ordered import DEFAULT_ROWS_PER_RANGE, null_safe_join, running_totals


def score_counts(scored: DataFrame, keys=("model",)) -> DataFrame:
    """(keys, score, pos, neg): label counts per distinct score."""
    return scored.groupBy(*keys, "score").agg(
        F.sum(F.col("label")).cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col("label")).cast("long").alias("neg"))


def curve_base(scored: DataFrame, keys=("model",),
               rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """(keys, score, pos, neg, tp, fp) with tp/fp counting rows scored >= score."""
    counts = written(score_counts(scored, keys), "score-counts")
    cum = running_totals(counts, list(keys), ["score"], ["pos", "neg"], descending=True,
                         rows_per_range=rows_per_range)
    return cum.withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def class_totals(base: DataFrame, keys=("model",)) -> DataFrame:
    return base.groupBy(*keys).agg(F.sum("pos").alias("positives"),
                                   F.sum("neg").alias("negatives"))


def ranking_areas(scored: DataFrame, keys=("model",),
                  rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """(keys, positives, negatives, roc_auc, pr_auc) per group.

    ROC AUC is null without both classes; average precision is 0 without
    positives.
    """
    base = curve_base(scored, keys, rows_per_range)
    big = "decimal(38,0)"
    pair_credit = F.col("neg").cast(big) * (F.lit(2) * F.col("tp") - F.col("pos")).cast(big)
    agg = base.groupBy(*keys).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(pair_credit).alias("_u2"),
        F.sum(F.col("pos") * (F.col("tp") / (F.col("tp") + F.col("fp")))).alias("_ap"))
    p = F.col("positives").cast("double")
    n = F.col("negatives").cast("double")
    return agg.select(
        *keys, "positives", "negatives",
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u2").cast("double") / (F.lit(2.0) * p * n)).alias("roc_auc"),
        F.when(F.col("positives") > 0, F.col("_ap") / p).otherwise(F.lit(0.0)).alias("pr_auc"))


def roc_points(scored: DataFrame, keys=("model",),
               rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """(keys, threshold, fpr, tpr) at every distinct score plus the origin.

    Collinear points are kept.  The origin has threshold +Infinity.
    """
    base = curve_base(scored, keys, rows_per_range)
    totals = class_totals(base, keys)
    withtot = null_safe_join(base, totals, list(keys))
    n = F.col("negatives").cast("double")
    p = F.col("positives").cast("double")
    points = withtot.select(
        *keys, F.col("score").alias("threshold"),
        F.when(F.col("negatives") > 0, F.col("fp") / n).alias("fpr"),
        F.when(F.col("positives") > 0, F.col("tp") / p).alias("tpr"))
    origin = totals.select(
        *keys, F.lit(float("inf")).alias("threshold"),
        F.when(F.col("negatives") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("positives") > 0, F.lit(0.0)).alias("tpr"))
    return points.unionByName(origin)


def pr_points(scored: DataFrame, keys=("model",),
              rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """(keys, threshold, is_end, precision, recall) at every distinct score,
    plus an end point of precision 1 and recall 0 at the highest score."""
    base = curve_base(scored, keys, rows_per_range)
    totals = base.groupBy(*keys).agg(F.sum("pos").alias("positives"),
                                     F.max("score").alias("top"))
    withtot = null_safe_join(base, totals, list(keys))
    p = F.col("positives").cast("double")
    points = withtot.select(
        *keys, F.col("score").alias("threshold"), F.lit(False).alias("is_end"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(F.col("positives") > 0, F.col("tp") / p).alias("recall"))
    end = totals.select(*keys, F.col("top").alias("threshold"), F.lit(True).alias("is_end"),
                        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(end)
