"""Approximate variants for tables too large for an exact global order.

* ROC AUC from equal-depth score bins: every row is placed in one of
  ``bins`` bins bounded by approximate quantiles, pairs in different bins
  are ranked exactly, pairs sharing a bin get half credit.  The error is at
  most the share of pairs that share a bin, about ``n / (bins * N)`` of the
  area, and the work is one sketch pass plus one partially aggregated
  count: no sort at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsight.operators.ordered import count_at_or_below

DEFAULT_BINS = 4096


def binned_roc_auc(scored: DataFrame, bins: int = DEFAULT_BINS, accuracy: int = 100000,
                   keys=("model",)) -> DataFrame:
    """(keys, positives, negatives, roc_auc) with exact class counts."""
    keys = list(keys)
    probs = [i / bins for i in range(1, bins)]
    bounds = scored.groupBy(*keys).agg(
        F.array_sort(F.array_distinct(F.percentile_approx("score", probs, accuracy)))
        .alias("_bounds"))
    placed = scored.select(*keys, "score", "label").join(F.broadcast(bounds), keys)
    placed = count_at_or_below(placed, F.col("_bounds"), bins - 1, F.col("score"), "_bin")
    counts = placed.groupBy(*keys, "_bin").agg(
        F.sum("label").cast("long").alias("pos"),
        F.sum(F.lit(1) - F.col("label")).cast("long").alias("neg"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_bin").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    above = counts.withColumn("_tp_above", F.coalesce(F.sum("pos").over(higher), F.lit(0)))
    big = "decimal(38,0)"
    credit = F.col("neg").cast(big) * (F.lit(2) * F.col("_tp_above") + F.col("pos")).cast(big)
    agg = above.groupBy(*keys).agg(F.sum("pos").alias("positives"),
                                   F.sum("neg").alias("negatives"),
                                   F.sum(credit).alias("_u2"))
    p = F.col("positives").cast("double")
    n = F.col("negatives").cast("double")
    return agg.select(*keys, "positives", "negatives",
                      F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                             F.col("_u2").cast("double") / (F.lit(2.0) * p * n))
                      .alias("roc_auc"))
