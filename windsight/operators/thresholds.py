"""Operating points picked from a sweep, and the alert policy.

* best F1: the sweep row with the highest F1; ties go to the lowest
  threshold (the first maximum in grid order);
* floor pick: among rows with precision >= floor, the highest recall, ties
  to the lowest threshold; none when no row qualifies;
* policy: ``best_f1`` uses the best-F1 threshold; ``min_precision`` uses the
  floor pick and falls back to best F1 when nothing qualifies.

Sweeps hold a few dozen rows per model, so these are single small
aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_FLOORS = (0.3, 0.5)
POLICIES = ("best_f1", "min_precision")


def best_f1(sweep: DataFrame, keys=("model",)) -> DataFrame:
    """(keys, threshold, f1, precision, recall) of each group's best-F1 row."""
    pick = F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                    F.struct(F.col("f1"), -F.col("threshold")))
    return sweep.groupBy(*keys).agg(pick.alias("_b")).select(*keys, "_b.*")


def floor_pick(sweep: DataFrame, floor: float, keys=("model",)) -> DataFrame:
    """(keys, min_precision, threshold, recall, f1); null pick when none qualifies."""
    eligible = F.col("precision") >= F.lit(float(floor))
    pick = F.max_by(F.when(eligible, F.struct("threshold", "recall", "f1")),
                    F.when(eligible, F.struct(F.col("recall"), -F.col("threshold"))))
    agg = sweep.groupBy(*keys).agg(pick.alias("_p"))
    return agg.select(*keys, F.lit(float(floor)).alias("min_precision"),
                      F.col("_p.threshold").alias("threshold"),
                      F.col("_p.recall").alias("recall"), F.col("_p.f1").alias("f1"))


def floor_column(floor: float) -> str:
    """Frame-safe column prefix for a floor: 0.3 -> prec_ge_0_3."""
    return "prec_ge_" + repr(float(floor)).replace(".", "_").replace("-", "m")


def export_column(name: str) -> str:
    """The export spelling of a summary column: prec_ge_0_3_f1 -> prec>=0.3_f1."""
    if not name.startswith("prec_ge_"):
        return name
    rest = name[len("prec_ge_"):]
    number, _, field = rest.rpartition("_")
    return f"prec>={number.replace('_', '.')}_{field}"


def threshold_summary(sweep: DataFrame, floors=DEFAULT_FLOORS, keys=("model",)) -> DataFrame:
    """One row per group: best-F1 threshold, F1, precision, recall, then
    threshold, recall and F1 of the floor pick for every floor."""
    keys = list(keys)
    best = F.max_by(F.struct("threshold", "f1", "precision", "recall"),
                    F.struct(F.col("f1"), -F.col("threshold")))
    aggs = [best.alias("_best")]
    for i, floor in enumerate(floors):
        ok = F.col("precision") >= F.lit(float(floor))
        aggs.append(F.max_by(F.when(ok, F.struct("threshold", "recall", "f1")),
                             F.when(ok, F.struct(F.col("recall"), -F.col("threshold"))))
                    .alias(f"_f{i}"))
    agg = sweep.groupBy(*keys).agg(*aggs)
    cols = [F.col("_best.threshold").alias("best_f1_threshold"),
            F.col("_best.f1").alias("best_f1"),
            F.col("_best.precision").alias("best_f1_precision"),
            F.col("_best.recall").alias("best_f1_recall")]
    for i, floor in enumerate(floors):
        prefix = floor_column(floor)
        cols += [F.col(f"_f{i}.threshold").alias(f"{prefix}_threshold"),
                 F.col(f"_f{i}.recall").alias(f"{prefix}_recall"),
                 F.col(f"_f{i}.f1").alias(f"{prefix}_f1")]
    return agg.select(*keys, *cols)


def policy_tag(policy: str, min_precision: float) -> str:
    return "best_f1" if policy == "best_f1" else f"min_precision>={float(min_precision)!r}"


def alert_thresholds(sweep: DataFrame, policy: str = "best_f1", min_precision: float = 0.5,
                     keys=("model",)) -> DataFrame:
    """(keys, threshold, policy) under the chosen policy, with fallback."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, not {policy!r}")
    summary = threshold_summary(sweep, (min_precision,), keys)
    prefix = floor_column(min_precision)
    if policy == "best_f1":
        return summary.select(*keys, F.col("best_f1_threshold").alias("threshold"),
                              F.lit("best_f1").alias("policy"))
    floor_thr = F.col(f"{prefix}_threshold")
    return summary.select(
        *keys,
        F.coalesce(floor_thr, F.col("best_f1_threshold")).alias("threshold"),
        F.when(floor_thr.isNotNull(), F.lit(policy_tag(policy, min_precision)))
        .otherwise(F.lit("fallback_best_f1")).alias("policy"))
