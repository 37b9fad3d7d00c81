"""Monitoring jobs: recent sensor history, warnings ahead of maintenance, drift
of the models' scores, and the farms' daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from windsight.operators import drift, episodes, rolling, site_days, threshold_log
from windsight.operators.prepare import feature_columns
from windsight.operators.scores import CLASSIFIERS, reading_labels, wide_scores
from windsight.plans import alerting
from windsight.sources.tables import read_readings, read_score_history, read_scoring_runs, read_sites, read_turbines


def rolling_sensor_features(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Mean and maximum of every sensor over each turbine's last ``hours``, as features that show a trend."""
    readings = read_readings(spark, data_dir)
    sensors = [c for c in feature_columns(readings) if isinstance(readings.schema[c].dataType, DoubleType)]
    return rolling.rolling_statistics(readings, sensors, hours)


def early_warning_lead_times(spark: SparkSession, data_dir: str, gap_hours: float = 24, horizon_days: float = 7) -> DataFrame:
    """How long before each maintenance episode the first alert came, to see whether alerts leave time to act."""
    found = episodes.maintenance_episodes(reading_labels(read_readings(spark, data_dir), extra=("Turbine_ID", "ts")), gap_hours)
    scored = alerting.classifier_scored(spark, data_dir, extra=("Turbine_ID", "ts"))
    alerts = alerting.build_combined(scored, alerting.policy_picks(scored), carry=("ts",))
    return episodes.lead_times(found, alerts, horizon_days)


def model_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly score percentiles of each model and their shift against its first week, with the releases used."""
    return drift.score_drift(drift.weekly_scores(read_score_history(spark, data_dir), read_scoring_runs(spark, data_dir)))


def threshold_policy_changelog(spark: SparkSession, data_dir: str, policy: str = "best_f1", min_precision: float = 0.5) -> DataFrame:
    """Every change of a classifier's alert threshold, policy or release, retuned after each scoring run."""
    runs = read_scoring_runs(spark, data_dir).where(F.col("model").isin(list(CLASSIFIERS)))
    scores = threshold_log.run_scores(read_score_history(spark, data_dir), runs, reading_labels(read_readings(spark, data_dir)))
    return threshold_log.threshold_changes(scores, runs, policy, min_precision)


def site_daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily coverage, output, alerts and maintenance of every wind farm in its own local time."""
    scored = alerting.classifier_scored(spark, data_dir)
    picks = alerting.policy_picks(scored)
    fires = [F.col(column) >= float(picks[model][0]) for model, column in (("RandomForest", "prob_rf"), ("GBDT", "prob_gbdt"))]
    both = wide_scores(scored, CLASSIFIERS).where("prob_rf IS NOT NULL AND prob_gbdt IS NOT NULL").select(
        "reading_id", F.lit(True).alias("scored"), (fires[0] | fires[1]).alias("alert"))
    readings = reading_labels(read_readings(spark, data_dir), extra=("Turbine_ID", "ts", "power_kw", "vibration_rms_mm_s"))
    flagged = readings.join(both, "reading_id", "left").fillna(False, ["scored", "alert"])
    return site_days.site_days(flagged, read_turbines(spark, data_dir), read_sites(spark, data_dir))
