"""Evaluation jobs over the scoring log: curated scores, curves, areas,
sweeps, picks and leaderboards.

Each job reads the tables in ``data_dir`` and returns a DataFrame.  Scores
are the current score of each (model, reading) with the reading's 0/1 label
(see :func:`windsight.operators.scores.latest_scores`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsight.session import new_run_folder, written
from windsight.operators import curves, leaderboards, sweeps, thresholds
from windsight.operators.alerts import apply_thresholds
from windsight.operators.approximate import binned_roc_auc
from windsight.operators.scores import (CLASSIFIERS, latest_scores, minmax_rescale,
                                        reading_labels, wide_scores)
from windsight.sources.csv_io import write_result
from windsight.sources.tables import read_model_scores, read_readings


def scored(spark: SparkSession, data_dir: str, models=None, exclude_models=None,
           extra=(), reused: bool = False) -> DataFrame:
    """Current scores with labels; ``reused`` writes them to a run table for jobs that
    read them several times (sweep, areas and metrics), so the scoring log
    is shuffled and joined once per job."""
    out = latest_scores(read_model_scores(spark, data_dir), read_readings(spark, data_dir),
                        models=models, exclude_models=exclude_models, extra=extra)
    return written(out, "current-scores") if reused else out


def classifier_scores(spark, data_dir, extra=(), reused: bool = False) -> DataFrame:
    """Current scores of the two classifiers."""
    return scored(spark, data_dir, models=CLASSIFIERS, extra=extra, reused=reused)


def detector_scores(spark, data_dir, extra=(), reused: bool = False) -> DataFrame:
    """Current scores of every model other than the two classifiers (the anomaly detectors)."""
    return scored(spark, data_dir, exclude_models=CLASSIFIERS, extra=extra, reused=reused)


def model_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's sweep: the probability grid for classifiers, the
    percentile grid for every other model."""
    s = scored(spark, data_dir, reused=True)
    classifier = F.col("model").isin(list(CLASSIFIERS))
    prob = sweeps.probability_sweep(s.filter(classifier))
    det = sweeps.score_sweep(s.filter(~classifier))
    return prob.unionByName(det)




def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(model, reading_id, score, label): one current score per pair."""
    return scored(spark, data_dir)


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve per model, ties counted half, with class totals."""
    return curves.ranking_areas(scored(spark, data_dir)).select(
        "model", "positives", "negatives", "roc_auc")


def average_precision_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision per model (the step-wise precision-recall area, exported as pr_auc)."""
    return curves.ranking_areas(scored(spark, data_dir)).select("model", "positives", "pr_auc")


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct score of every model, plus the origin."""
    return curves.roc_points(scored(spark, data_dir))


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score of every model, plus the end point."""
    return curves.pr_points(scored(spark, data_dir))


def probability_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each classifier at the 19 probability thresholds."""
    return sweeps.probability_sweep(classifier_scores(spark, data_dir))


def percentile_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector's 31 thresholds, evenly spaced between its exact 5th and 95th percentiles."""
    grids = sweeps.percentile_grids(detector_scores(spark, data_dir))
    return sweeps.percentile_grid_points(grids)


def approx_percentile_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector grid from approximate percentiles, for score sets too large to sort."""
    grids = sweeps.percentile_grids(detector_scores(spark, data_dir), approximate=True)
    return sweeps.percentile_grid_points(grids)


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of each detector at its 31 grid thresholds."""
    return sweeps.score_sweep(detector_scores(spark, data_dir))


def classification_metrics_at_threshold(spark: SparkSession, data_dir: str,
                                        threshold: float = 0.5) -> DataFrame:
    """Confusion counts, the four threshold metrics and both areas of every model at one threshold."""
    s = scored(spark, data_dir, reused=True)
    conf = sweeps.confusion_at_threshold(s, threshold)
    areas = curves.ranking_areas(s).select("model", "roc_auc", "pr_auc")
    return conf.join(areas, "model", "left")


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each model's scores in 40 equal-width bins, empty bins included."""
    return sweeps.histogram(scored(spark, data_dir))


def minmax_rescaled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's scores rescaled into [0, 1) by its own range (the fallback probability)."""
    return minmax_rescale(scored(spark, data_dir))


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's sweep threshold with the highest F1 (ties to the lowest threshold)."""
    return thresholds.best_f1(model_sweeps(spark, data_dir))


def best_recall_at_min_precision(spark: SparkSession, data_dir: str,
                                 floor: float = 0.5) -> DataFrame:
    """Each model's highest-recall sweep threshold among those meeting a precision floor."""
    return thresholds.floor_pick(model_sweeps(spark, data_dir), floor)


def top_threshold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of operating points per model: best F1 and the picks at precision 0.3 and 0.5."""
    return thresholds.threshold_summary(model_sweeps(spark, data_dir))


def alert_threshold_policy(spark: SparkSession, data_dir: str, policy: str = "best_f1",
                           min_precision: float = 0.5) -> DataFrame:
    """Each classifier's alert threshold and policy tag under best-F1 or minimum precision."""
    sweep = sweeps.probability_sweep(classifier_scores(spark, data_dir))
    return thresholds.alert_thresholds(sweep, policy, min_precision)


def classifier_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifier at the 0.5 cutoff and at its best-F1 cutoff on six metrics, sorted by F1."""
    s = classifier_scores(spark, data_dir, reused=True)
    # the sweep (19 rows per model) and the areas are read several times
    sweep = written(sweeps.probability_sweep(s), "sweep")
    areas = written(curves.ranking_areas(s), "areas")
    return leaderboards.classifier_leaderboard(s, sweep, areas)


def detector_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detector at its best-F1 cutoff of the percentile sweep, with both areas, sorted by F1."""
    s = detector_scores(spark, data_dir, reused=True)
    return leaderboards.detector_leaderboard(sweeps.score_sweep(s), curves.ranking_areas(s))


def report_leaderboards_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both leaderboards for the report, doubles rounded to four places, halves to even."""
    return leaderboards.rounded_report(classifier_leaderboard(spark, data_dir),
                                       detector_leaderboard(spark, data_dir))


def report_tables_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The report's tables: rounded threshold picks (returned), rounded leaderboards and the
    20 highest-scoring readings of each detector, all exported as CSV."""
    out_dir = out_dir or new_run_folder(spark, "report-tables")
    picks = written(leaderboards.rounded_picks(top_threshold_summary(spark, data_dir), CLASSIFIERS), "picks")
    for section in ("supervised", "anomaly"):
        write_result(picks.where(F.col("section") == section).orderBy("model"), f"{out_dir}/top_thresholds_{section}", True)
    write_result(report_leaderboards_rounded(spark, data_dir), f"{out_dir}/leaderboards", True)
    write_result(top50_anomalies(spark, data_dir, k=20).orderBy("model", "rank"), f"{out_dir}/top_anomalies", True)
    return picks


def top50_anomalies(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The k highest-scoring readings per detector (ties to smaller id).

    The per-model limit is planned as a group limit, so each partition
    ships at most k rows per model to the final ranking.
    """
    s = detector_scores(spark, data_dir, extra=("Turbine_ID",))
    w = Window.partitionBy("model").orderBy(F.col("score").desc(), F.col("reading_id"))
    top = s.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return top.select("model", F.col("rank").cast("int"), F.col("reading_id").alias("row_index"),
                      "score", F.col("label").alias("true_label"), "Turbine_ID")


def anomaly_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading scored by a detector, both detector scores side by side, by isolation score."""
    s = scored(spark, data_dir, models=("IsolationForest", "OneClassSVM"), extra=("Turbine_ID",))
    wide = wide_scores(s, ("IsolationForest", "OneClassSVM"), extra=("Turbine_ID",))
    return wide.select(F.col("reading_id").alias("row_index"), F.col("label").alias("true_label"),
                       "iso_score", "ocsvm_score", "Turbine_ID") \
        .orderBy(F.col("iso_score").desc_nulls_last(), F.col("row_index"))


def align_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scored reading with one score column per model, for side-by-side comparison."""
    models = ("RandomForest", "GBDT", "IsolationForest", "OneClassSVM")
    s = scored(spark, data_dir, models=models)
    return wide_scores(s, models).select("reading_id", "label", "prob_rf", "prob_gbdt",
                                         "iso_score", "ocsvm_score")


def apply_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored reading marked predicted or not at its model's best-F1 threshold."""
    s = scored(spark, data_dir, reused=True)
    best = thresholds.best_f1(model_sweeps(spark, data_dir)).select("model", "threshold")
    return apply_thresholds(s, best).select("model", "reading_id", "score", "label",
                                            "threshold", "predicted")


def approx_roc_auc_binned(spark: SparkSession, data_dir: str, bins: int = 4096) -> DataFrame:
    """ROC AUC per model from equal-depth score bins: no sort, within 1% of the exact area."""
    return binned_roc_auc(scored(spark, data_dir), bins)
