"""Streaming ingest of readings, and hourly per-turbine counts.

Readings arrive in ``ingested_at`` order, except resent copies, which land up
to two days after their first row and are equal to it in every column.  The
ingest stream therefore deduplicates with a watermark on arrival time: a
reading id is remembered for three days of arrival time, which covers every
resend while keeping the state bounded.

Hourly counts group by (turbine, hour of measurement).  Readings can arrive
up to 20 days after they were measured, so reading ids and per-hour totals
are kept in state until the measurement-time watermark is 21 days past the
hour; copies are dropped before they reach the totals.  The aggregate runs
in update mode: every changed (turbine, hour) is appended to a log, and the
current table is the latest update per group.

Both streams rely on the feed's arrival bounds (resends within two days of
arrival, measurements at most 20 days late).  Rows beyond them are late by
the watermark and are dropped, as in any bounded-state stream; a backlog
processed in one run is not affected, since the watermark only moves
between micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from windsight.functions.features import numeric_features
from windsight.functions.labels import label_flag
from windsight.functions.text import turbine_key
from windsight.functions.times import wall_clock, wall_hours
from windsight.operators.prepare import PASS_THROUGH, label_and_flag
from windsight.operators.scores import is_finite
from windsight.session import new_run_folder
from windsight.streaming.common import (event_time, latest_per_key, persisted, read_batches,
                                        run_available, table_stream, write_batch)

RESEND_WINDOW = "3 days"
LATENESS_DAYS = 21
OUTPUT_COLUMNS = ("reading_id", "Turbine_ID", "ts", "label", "quarantined")


def ingest_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Run the ingest stream over everything available in ``data_dir``.

    Usable readings go to ``<out_dir>/curated`` and rejected ones to
    ``<out_dir>/quarantine``; a restart resumes from ``checkpoint``.
    """
    stream = table_stream(spark, data_dir, "readings", max_files_per_trigger=max_files_per_trigger)
    features = numeric_features(stream.schema)
    deduped = (stream.withColumn("_arrival", event_time(F.col("ingested_at")))
               .withWatermark("_arrival", RESEND_WINDOW)
               .dropDuplicatesWithinWatermark(["reading_id"]))
    curated = label_and_flag(deduped, features, PASS_THROUGH)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = persisted(batch)
        write_batch(rows.filter(~F.col("quarantined")), f"{out_dir}/curated", batch_id)
        write_batch(rows.filter(F.col("quarantined")), f"{out_dir}/quarantine", batch_id)
        rows.unpersist()

    run_available(curated, handle, checkpoint)


def ingested_table(spark: SparkSession, out_dir: str, schema) -> DataFrame:
    """The curated and quarantined readings written so far, as one table."""
    parts = [read_batches(spark, f"{out_dir}/{name}", schema) for name in ("curated", "quarantine")]
    return parts[0].unionByName(parts[1]).drop("batch_id")


def stream_ingest_readings(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Stream the readings table into curated and quarantine tables; return the result."""
    out_dir = out_dir or new_run_folder(spark, "stream-ingest")
    ingest_stream(spark, data_dir, out_dir, f"{out_dir}/_checkpoint")
    schema = label_and_flag(spark.read.parquet(f"{data_dir}/readings.parquet"),
                            numeric_features(spark.read.parquet(f"{data_dir}/readings.parquet").schema),
                            PASS_THROUGH).schema
    return ingested_table(spark, out_dir, schema).select(*OUTPUT_COLUMNS)


HOURLY_SCHEMA = ("turbine string, hour timestamp_ntz, readings long, positives long, "
                 "max_vibration double")


def hourly_stream(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> None:
    """Run the hourly-count stream over everything available in ``data_dir``.

    The watermark is on the measurement hour itself, so the aggregate's
    state for an hour is dropped once the stream is 21 days past it, and
    the deduplication state for a reading id likewise.  Copies share their
    hour, so they are always seen by the same state.
    """
    stream = table_stream(spark, data_dir, "readings", max_files_per_trigger=max_files_per_trigger)
    vib = F.col("vibration_rms_mm_s").cast("double")
    keyed = stream.select(
        turbine_key(F.col("Turbine_ID")).alias("turbine"),
        # whole hours since the epoch, so that no session time zone shifts them
        F.timestamp_seconds(wall_hours(F.col("ts")) * 3600).alias("_hour"),
        "reading_id",
        label_flag(F.col("Maintenance_Label")).alias("label"),
        F.when(is_finite(vib), vib).alias("vibration"))
    deduped = keyed.withWatermark("_hour", f"{LATENESS_DAYS} days") \
        .dropDuplicatesWithinWatermark(["reading_id"])
    counts = deduped.groupBy("turbine", "_hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("label").cast("long").alias("positives"),
        F.max("vibration").alias("max_vibration"))
    counts = counts.select("turbine", wall_clock(F.unix_seconds("_hour")).alias("hour"),
                           "readings", "positives", "max_vibration")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/updates", batch_id)

    run_available(counts, handle, checkpoint, output_mode="update")


def hourly_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current hourly counts: the latest logged update of each (turbine, hour)."""
    updates = read_batches(spark, f"{out_dir}/updates", _parse_datatype_string(HOURLY_SCHEMA))
    return latest_per_key(updates, ["turbine", "hour"], ["batch_id"]).drop("batch_id")


def stream_hourly_turbine_counts(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Stream readings into hourly per-turbine counts and return the current table."""
    out_dir = out_dir or new_run_folder(spark, "stream-hourly")
    hourly_stream(spark, data_dir, out_dir, f"{out_dir}/_checkpoint")
    return hourly_table(spark, out_dir)
