"""Jobs that help crews to decide what to inspect, and what to look for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from windsight.functions.text import turbine_key
from windsight.functions.times import wall_micros
from windsight.operators import episodes, maintenance_patterns, sensor_limits, sweeps
from windsight.operators.prepare import feature_columns
from windsight.operators.rolling import HOUR
from windsight.operators.scores import CLASSIFIERS, reading_labels
from windsight.functions.labels import label_flag
from windsight.plans import evaluation
from windsight.session import new_run_folder, written
from windsight.sources.csv_io import write_result
from windsight.sources.tables import read_readings


def sensor_columns(readings: DataFrame) -> list[str]:
    """Measured features, in file order; counters and codes are no sensors."""
    return [c for c in feature_columns(readings) if isinstance(readings.schema[c].dataType, DoubleType)]


def domain_threshold_run(spark: SparkSession, data_dir: str, min_precision: float = 0.5, out_dir: str | None = None) -> DataFrame:
    """Detector alerts that are kept only if a sensor is also beyond its own limit, to cut false alarms.

    Writes each sensor's limit, and each detector's precision, recall and F1
    with and without the limits.
    """
    out_dir = out_dir or new_run_folder(spark, "domain-thresholds")
    readings = read_readings(spark, data_dir)
    sensors = sensor_columns(readings)
    labelled = written(reading_labels(readings, extra=sensors), "labelled-readings")
    limits = written(sensor_limits.sensor_limits(labelled, sensors, min_precision), "sensor-limits")
    write_result(limits, f"{out_dir}/sensor_limits", single_file=True)
    beyond = sensor_limits.exceeded_sensors({r.feature: r.limit for r in limits.collect()}, sensors)
    marked = evaluation.apply_alert_thresholds(spark, data_dir).where(~F.col("model").isin(list(CLASSIFIERS)))
    marked = written(marked.join(labelled.select("reading_id", beyond.alias("exceeded")), "reading_id")
                     .withColumn("kept", ((F.col("predicted") == 1) & (F.col("exceeded") != "")).cast("int")), "limited-alerts")
    counts = [sweeps.confusion_at_threshold(marked.withColumn("score", F.col(c)), 1).withColumn("limits", F.lit(used))
              for c, used in (("predicted", False), ("kept", True))]
    write_result(counts[0].unionByName(counts[1]).select("model", "limits", "precision", "recall", "f1"), f"{out_dir}/detector_metrics", single_file=True)
    return marked.where("predicted = 1").select("model", "reading_id", "score", "label", "exceeded", "kept")


def sensor_patterns_before_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's mean change against its turbine's usual level on the seven days before maintenance."""
    readings = read_readings(spark, data_dir)
    sensors = sensor_columns(readings)
    labelled = written(reading_labels(readings, extra=("Turbine_ID", "ts", *sensors)), "labelled-readings")
    placed = maintenance_patterns.days_before_maintenance(labelled, episodes.maintenance_episodes(labelled))
    return maintenance_patterns.sensor_changes(placed, sensors)


def inspection_case_files(spark: SparkSession, data_dir: str, days: float = 7) -> DataFrame:
    """The readings and operator notes around each top anomaly of its turbine, to verify it before an inspection.

    The anomalies are 50 for each detector, so they are sent to every task and
    only the readings around them are shuffled.
    """
    readings = read_readings(spark, data_dir).withColumn("turbine", turbine_key(F.col("Turbine_ID"))).withColumn("at", wall_micros(F.col("ts")))
    top = written(evaluation.top50_anomalies(spark, data_dir), "top-anomalies")
    own = readings.select(F.col("reading_id").alias("row_index"), F.col("turbine").alias("case_turbine"), F.col("at").alias("case_at"))
    cases = written(own.join(F.broadcast(top.select("model", "rank", "row_index")), "row_index").distinct(), "inspection-cases")
    near = F.abs(F.col("at") - F.col("case_at")) <= int(days * 24 * HOUR)
    around = readings.join(F.broadcast(cases), (F.col("turbine") == F.col("case_turbine")) & near)
    lone = readings.join(F.broadcast(cases.where("case_turbine IS NULL")), F.col("reading_id") == F.col("row_index"))
    sensors = sensor_columns(readings)
    return around.unionByName(lone).dropDuplicates(["model", "rank", "reading_id"]).select(
        "model", "rank", "reading_id", "turbine", ((F.col("at") - F.col("case_at")) / HOUR).alias("hours_from_anomaly"), *sensors,
        "status_code", "curtailed", "operator_note", label_flag(F.col("Maintenance_Label")).alias("label"))
