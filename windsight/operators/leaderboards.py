"""Leaderboards comparing models, and their rounded report form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.functions.grids import probability_grid, round_half_even, threshold_label
from windsight.operators.sweeps import metrics_at_thresholds
from windsight.operators.thresholds import best_f1

DEFAULT_CUTOFF = 0.5
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc")


def classifier_leaderboard(scored: DataFrame, sweep: DataFrame, areas: DataFrame,
                           cutoff: float = DEFAULT_CUTOFF) -> DataFrame:
    """Two rows per classifier: at ``cutoff`` and at its best-F1 threshold.

    Rows are named ``<model>@<threshold, two decimals>`` and sorted by F1
    descending (ties by name, then threshold).  Both rows are kept when the
    names coincide.  Both thresholds are evaluated in one pass.
    """
    best = best_f1(sweep).select("model", F.col("threshold"))
    fixed = sweep.select("model").distinct().select("model", F.lit(float(cutoff)).alias("threshold"))
    wanted = fixed.unionByName(best)
    at = metrics_at_thresholds(scored, wanted, per_group=2)
    rows = wanted.dropDuplicates().join(at, ["model", "threshold"])
    # a cutoff equal to the best threshold gives two rows, as two evaluations
    dup = wanted.groupBy("model", "threshold").count()
    rows = rows.join(dup, ["model", "threshold"]).withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("count")))).drop("count", "_copy")
    known = probability_grid() + [float(cutoff)]
    named = rows.join(areas.select("model", "roc_auc", "pr_auc"), "model", "left")
    named = named.withColumn(
        "name", F.concat(F.col("model"), F.lit("@"), threshold_label(F.col("threshold"), known)))
    return (named.select(F.col("name").alias("model"), "threshold", "accuracy", "precision",
                         "recall", "f1", "roc_auc", "pr_auc")
            .orderBy(F.col("f1").desc(), F.col("model"), F.col("threshold")))


def detector_leaderboard(sweep: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per detector at its best-F1 cutoff of the percentile sweep,
    sorted by F1 descending, ties by model."""
    best = F.max_by(F.struct("threshold", "accuracy", "precision", "recall", "f1"),
                    F.struct(F.col("f1"), -F.col("threshold")))
    picked = sweep.groupBy("model").agg(best.alias("_b")).select("model", "_b.*")
    out = picked.join(areas.select("model", "roc_auc", "pr_auc"), "model", "left")
    return (out.select("model", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc",
                       F.col("threshold").alias("best_thr"))
            .orderBy(F.col("f1").desc(), F.col("model")))


def rounded_report(classifiers: DataFrame, detectors: DataFrame, digits: int = 4) -> DataFrame:
    """Both leaderboards as one table, every double rounded half to even,
    each board keeping its own order (classifiers first)."""
    sup = classifiers.select(F.lit("supervised").alias("board"), F.lit(0).alias("_b"),
                             "model", "threshold", *METRICS)
    det = detectors.select(F.lit("anomaly").alias("board"), F.lit(1).alias("_b"), "model",
                           F.col("best_thr").alias("threshold"), *METRICS)
    both = sup.unionByName(det)
    ordered = both.orderBy("_b", F.col("f1").desc(), "model", "threshold")
    return ordered.select("board", "model",
                          *[round_half_even(F.col(c), digits).alias(c)
                            for c in ("threshold",) + METRICS])


def rounded_picks(summary: DataFrame, classifiers: tuple, digits: int = 4) -> DataFrame:
    """The threshold summary with its report section first and every double rounded half to even."""
    section = F.when(F.col("model").isin(*classifiers), "supervised").otherwise("anomaly")
    numbers = [round_half_even(F.col(c), digits).alias(c) for c in summary.columns if c != "model"]
    return summary.select(section.alias("section"), "model", *numbers)
