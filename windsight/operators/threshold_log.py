"""A changelog of alert thresholds that are retuned after every scoring run.

Scores are counted by run and grid point first.  What a run knows is then the
sum of its own and earlier counts, so no score is read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsight.functions.grids import probability_grid
from windsight.operators.ordered import count_at_or_below
from windsight.operators.scores import is_finite
from windsight.operators.sweeps import metrics_from_counts
from windsight.operators.thresholds import alert_thresholds
from windsight.session import written


def run_scores(history: DataFrame, runs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(run_key, score, label) of every distinct finite score of a known run and reading."""
    scores = history.select("reading_id", "run_key", "score", "scored_at").where(is_finite(F.col("score"))).distinct()
    return scores.join(runs.select("run_key").distinct(), "run_key", "left_semi").join(labelled.select("reading_id", "label"), "reading_id").select(
        "run_key", "score", "label")


def threshold_changes(scores: DataFrame, runs: DataFrame, policy: str = "best_f1", min_precision: float = 0.5) -> DataFrame:
    """One row per run after which a model's threshold, policy or release differs from before.

    Thresholds are tuned on the scores of a run and all earlier ones of the
    same model and release.  A model's first run always gives a row.
    """
    points = probability_grid()
    grid = F.array(*map(F.lit, points))
    counts = written(count_at_or_below(scores, grid, len(points), F.col("score"), "_reached").groupBy("run_key", "_reached").agg(
        F.sum("label").cast("long").alias("_pos"), F.count(F.lit(1)).alias("_rows")), "run-counts")

    known = runs.select("run_key", "model", "model_version", "started_at").distinct().join(counts.select("run_key").distinct(), "run_key", "left_semi")
    later = known.select("model", "model_version", F.col("run_key").alias("later_key"), F.col("started_at").alias("later_start"))
    past = known.join(later, ["model", "model_version"]).where(F.struct("started_at", "run_key") <= F.struct("later_start", "later_key"))
    summed = counts.join(past.select("run_key", "later_key"), "run_key").groupBy(F.col("later_key").alias("run_key"), "_reached").agg(
        F.sum("_pos").alias("_pos"), F.sum("_rows").alias("_rows"))
    summed = written(summed, "counts-so-far")
    sweep = written(metrics_from_counts(summed, known.select("run_key", grid.alias("grid")), ["run_key"]), "run-sweeps")
    sizes = summed.groupBy("run_key").agg(F.sum("_rows").alias("scores"))
    tuned = alert_thresholds(sweep, policy, min_precision, ["run_key"]).join(sweep.drop("grid_index", "accuracy"), ["run_key", "threshold"])

    before = Window.partitionBy("model").orderBy("started_at", "run_key")
    state = F.struct("threshold", "policy", "model_version")
    return (known.join(tuned, "run_key").join(sizes, "run_key").withColumn("before", F.lag(state).over(before)).where(~F.col("before").eqNullSafe(state))
            .select("model", "run_key", "started_at", "model_version", "policy", "threshold", F.col("before.threshold").alias("previous_threshold"),
                    "scores", "precision", "recall", "f1"))
