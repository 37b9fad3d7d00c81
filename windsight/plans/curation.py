"""Curation jobs over the readings table, and fleet views built on them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsight.operators import fleet, prepare, registry
from windsight.operators.scores import latest_scores, one_per_reading, reading_labels
from windsight.session import new_run_folder
from windsight.sources.tables import (read_model_scores, read_readings, read_sites,
                                      read_turbines, require_columns)

MERGE_COLUMNS = ("reading_id", "Turbine_ID", "ts", "label", "quarantined")
DEFAULT_CUTOFF = _dt.datetime(2026, 4, 1)


def reading_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reading_id, Maintenance_Label, label) per distinct reading."""
    return reading_labels(read_readings(spark, data_dir)).select(
        "reading_id", "Maintenance_Label", "label")


def write_curated(curated: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write curated readings as one table split by ``quarantined``: the
    ``quarantined=false`` part is the modelling table and the
    ``quarantined=true`` part the quarantine table - one pass, two tables."""
    curated.write.mode(mode).partitionBy("quarantined").parquet(path)


def ingest_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Curate readings, write the usable and quarantined tables, and return
    the whole curated table read back from storage."""
    readings = read_readings(spark, data_dir)
    require_columns(readings, ("reading_id", "Maintenance_Label"), "readings")
    out_dir = out_dir or new_run_folder(spark, "curated-readings")
    curated = prepare.curate(readings)
    write_curated(curated, out_dir)
    return read_curated(spark, out_dir).select(*curated.columns)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a curated table back; the partition folder gives ``quarantined``."""
    back = spark.read.parquet(path)
    return back.withColumn("quarantined", F.col("quarantined").cast("boolean"))


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that modelling must reject, with the offending features named in file order."""
    return prepare.quarantine_list(read_readings(spark, data_dir))


def sensor_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and infinite counts and the finite range of every feature, checked before training."""
    return prepare.sensor_profile(read_readings(spark, data_dir))


def numeric_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model features the readings schema yields, in file order, with their source types."""
    return prepare.feature_table(read_readings(spark, data_dir))


def row_index_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable, dense 0-based number for every distinct reading in (ts, reading_id) order."""
    return prepare.row_index(read_readings(spark, data_dir))


def attach_turbine_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry and farm attributes for every distinct reading, matched on the normalised asset key."""
    readings = one_per_reading(read_readings(spark, data_dir).select("reading_id", "Turbine_ID"))
    out = registry.attach_registry(readings, read_turbines(spark, data_dir),
                                   read_sites(spark, data_dir))
    return out.select("reading_id", "Turbine_ID", *registry.REGISTRY_COLUMNS)


def turbine_label_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintenance label rate per turbine over distinct readings, to spot assets needing attention."""
    labelled = reading_labels(read_readings(spark, data_dir), extra=("Turbine_ID",))
    return fleet.turbine_label_rates(labelled)


def monthly_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and average precision of each model per calendar month, to watch for drift."""
    s = latest_scores(read_model_scores(spark, data_dir), read_readings(spark, data_dir),
                      extra=("ts",))
    return fleet.monthly_quality(s)


def site_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC and average precision of each model per wind farm; unmatched readings form the null farm."""
    s = latest_scores(read_model_scores(spark, data_dir), read_readings(spark, data_dir),
                      extra=("Turbine_ID",))
    withsite = registry.attach_registry(s, read_turbines(spark, data_dir),
                                        read_sites(spark, data_dir), ("site_id",))
    return fleet.site_quality(withsite)


def merge_new_readings(spark: SparkSession, table_path: str, batch: DataFrame) -> int:
    """Insert the readings of ``batch`` that ``table_path`` lacks.

    An insert-only merge on ``reading_id``: a reading already present is
    left as it is (its copies are equal), a new one is appended once.  The
    batch is curated first, so copies inside it collapse too.  Repeating a
    merge appends nothing.  Returns the number of rows appended.
    """
    existing = spark.read.parquet(table_path).select("reading_id")
    fresh = prepare.curate(batch).join(existing, "reading_id", "left_anti")
    staged = new_run_folder(spark, "merge-staging")
    fresh.write.mode("overwrite").parquet(staged)
    staged_df = spark.read.parquet(staged)
    appended = staged_df.count()
    if appended:
        write_curated(staged_df, table_path, mode="append")
    return appended


def merge_late_readings(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF,
                        table_path: str | None = None) -> DataFrame:
    """First load readings that arrived before ``cutoff``, then merge the
    later arrivals into that table; the result equals a curation of the
    whole input whatever the cutoff."""
    readings = read_readings(spark, data_dir)
    table_path = table_path or new_run_folder(spark, "readings-table")
    if isinstance(cutoff, _dt.datetime):
        cutoff = cutoff.isoformat(sep=" ")
    before = F.col("ingested_at") < F.lit(cutoff).cast("timestamp_ntz")
    early = readings.filter(before)
    late = readings.filter(~before)
    write_curated(prepare.curate(early), table_path)
    merge_new_readings(spark, table_path, late)
    return read_curated(spark, table_path).select(*MERGE_COLUMNS)

