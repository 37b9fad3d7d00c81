"""Streaming alerts from the scoring log, and streaming classifier scoring.

* Threshold alerts and alert messages read the scoring log as a stream.
  Each micro-batch keeps the latest row per (model, reading) and appends
  it to a log; the current alert table is the latest logged score per pair
  (an upsert by key, merged on read), so a later re-score below the
  threshold removes a pair and exact copies change nothing.  No streaming
  state is needed, and a replayed batch rewrites its own folder.
* Scoring reads the readings stream, drops resent copies with a watermark on
  arrival time, scores usable readings with the fitted classifiers and
  appends combined alert rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from windsight.functions.features import numeric_features
from windsight.functions.text import DEFAULT_SITE_NAME, alert_message, format_generated_at
from windsight.operators import alerts as alert_ops
from windsight.operators import classifiers, sweeps
from windsight.operators import thresholds as picks
from windsight.operators.prepare import label_and_flag
from windsight.operators.scores import CLASSIFIERS, is_finite, reading_labels
from windsight.plans import training
from windsight.session import new_run_folder, written
from windsight.sources.tables import read_readings
from windsight.streaming.common import (event_time, latest_per_key, read_batches, run_available,
                                        table_stream, write_batch)

LOG_SCHEMA = "model string, reading_id long, score double, scored_at timestamp_ntz"
DEFAULT_THRESHOLDS = {"RandomForest": 0.5, "GBDT": 0.5}


def score_log_stream(spark: SparkSession, data_dir: str, models, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> None:
    """Append each batch's latest score per (model, reading) to ``<out_dir>/log``."""
    stream = table_stream(spark, data_dir, "model_scores",
                          max_files_per_trigger=max_files_per_trigger)
    stream = stream.filter(F.col("model").isin(list(models))) \
        .select("model", "reading_id", "score", "scored_at")

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("model", "reading_id").agg(
            F.max_by("score", "scored_at").alias("score"), F.max("scored_at").alias("scored_at"))
        write_batch(latest, f"{out_dir}/log", batch_id)

    run_available(stream, handle, checkpoint)


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """(model, reading_id, score): the latest logged score of every pair
    whose score is usable."""
    log = read_batches(spark, f"{out_dir}/log", _parse_datatype_string(LOG_SCHEMA))
    latest = latest_per_key(log, ["model", "reading_id"], ["scored_at", "batch_id"])
    return latest.filter(is_finite(F.col("score"))).select("model", "reading_id", "score")


def threshold_alert_table(spark: SparkSession, data_dir: str, out_dir: str,
                          thresholds: dict) -> DataFrame:
    """The current alerts of the score log: latest usable score per pair at or above its threshold."""
    scores = current_scores(spark, out_dir)
    limits = spark.createDataFrame([(m, float(t)) for m, t in thresholds.items()],
                                   "model string, threshold double")
    fired = scores.join(F.broadcast(limits), "model").filter(F.col("score") >= F.col("threshold"))
    labels = reading_labels(read_readings(spark, data_dir), extra=("Turbine_ID",))
    return fired.join(labels, "reading_id").select("model", "reading_id", "score", "threshold",
                                                   "label", "Turbine_ID")


def stream_threshold_alerts(spark: SparkSession, data_dir: str, thresholds: dict | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Stream the scoring log and return the current per-(model, reading) alert table."""
    thresholds = thresholds or DEFAULT_THRESHOLDS
    out_dir = out_dir or new_run_folder(spark, "stream-threshold-alerts")
    score_log_stream(spark, data_dir, list(thresholds), out_dir, f"{out_dir}/_checkpoint")
    return threshold_alert_table(spark, data_dir, out_dir, thresholds)


def message_table(spark: SparkSession, data_dir: str, out_dir: str, rf_threshold: float,
                  gbdt_threshold: float, site_name: str, generated_at: str) -> DataFrame:
    """Messages for readings whose current classifier scores reach either fixed threshold."""
    scores = current_scores(spark, out_dir)
    wide = scores.groupBy("reading_id").agg(
        F.max(F.when(F.col("model") == "RandomForest", F.col("score"))).alias("prob_rf"),
        F.max(F.when(F.col("model") == "GBDT", F.col("score"))).alias("prob_gbdt"))
    labels = reading_labels(read_readings(spark, data_dir), extra=("Turbine_ID",))
    wide = wide.join(labels, "reading_id")
    alerts = alert_ops.combined_alerts(wide, (rf_threshold, "fixed"), (gbdt_threshold, "fixed"))
    return _messages_with_ids(alerts, generated_at, site_name)


def _messages_with_ids(alerts: DataFrame, generated_at: str, site_name: str) -> DataFrame:
    return alerts.select("row_index", "Turbine_ID",
                         alert_message(F.col("Turbine_ID"), F.lit(site_name),
                                       F.col("triggered_by"), generated_at).alias("Message"))


def stream_alert_messages(spark: SparkSession, data_dir: str, rf_threshold: float = 0.5,
                          gbdt_threshold: float = 0.5, site_name: str = DEFAULT_SITE_NAME,
                          generated_at=None, out_dir: str | None = None) -> DataFrame:
    """Stream the scoring log and return one ready-to-send message per alerting reading."""
    out_dir = out_dir or new_run_folder(spark, "stream-alert-messages")
    score_log_stream(spark, data_dir, CLASSIFIERS, out_dir, f"{out_dir}/_checkpoint")
    return message_table(spark, data_dir, out_dir, rf_threshold, gbdt_threshold, site_name,
                         format_generated_at(generated_at))


def scoring_stream(spark: SparkSession, data_dir: str, forest, boosting, rf_threshold: float,
                   gbdt_threshold: float, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Score arriving readings and append combined alert rows to
    ``<out_dir>/alerts``."""
    stream = table_stream(spark, data_dir, "readings", max_files_per_trigger=max_files_per_trigger)
    features = numeric_features(stream.schema)
    deduped = (stream.withColumn("_arrival", event_time(F.col("ingested_at")))
               .withWatermark("_arrival", "3 days")
               .dropDuplicatesWithinWatermark(["reading_id"]))
    usable = label_and_flag(deduped, features, ("Turbine_ID",)).filter(~F.col("quarantined"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A large forest is walked in several passes, with the votes written in between, which only a batch allows.
        scored = classifiers.positive_probability(forest, written(batch, "arrived-readings"), "prob_rf")
        scored = classifiers.positive_probability(boosting, scored, "prob_gbdt")
        alerts = alert_ops.combined_alerts(scored, (rf_threshold, "fixed"), (gbdt_threshold, "fixed"))
        write_batch(alerts, f"{out_dir}/alerts", batch_id)

    run_available(usable, handle, checkpoint)


ALERT_SCHEMA = ("row_index bigint, true_label int, prob_rf double, prob_gbdt double, "
                "rf_trigger int, gbdt_trigger int, Turbine_ID string, triggered_by string, "
                "rf_threshold_used double, gbdt_threshold_used double, rf_policy string, "
                "gbdt_policy string")


def alert_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alert rows appended by the scoring stream so far."""
    rows = read_batches(spark, f"{out_dir}/alerts", _parse_datatype_string(ALERT_SCHEMA))
    return rows.drop("batch_id")


def stream_score_readings(spark: SparkSession, data_dir: str, rf_threshold: float | None = None,
                          gbdt_threshold: float | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Score the readings stream with the classifiers fitted on this input;
    thresholds default to each model's best-F1 threshold on its held-out
    probabilities."""
    p = training.prepared(spark, data_dir)
    forest, boosting = training.fitted_forest(spark, p), training.fitted_boosting(spark, p)
    if rf_threshold is None or gbdt_threshold is None:
        test = p.split.filter(F.col("split") == "test")
        scored = classifiers.positive_probability(boosting, classifiers.positive_probability(
            forest, test, "prob_rf"), "prob_gbdt")
        long = scored.select(F.lit("RandomForest").alias("model"), F.col("prob_rf").alias("score"),
                             "label").unionByName(
            scored.select(F.lit("GBDT").alias("model"), F.col("prob_gbdt").alias("score"), "label"))
        best = {r["model"]: r["threshold"]
                for r in picks.best_f1(sweeps.probability_sweep(long)).collect()}
        rf_threshold = best["RandomForest"] if rf_threshold is None else rf_threshold
        gbdt_threshold = best["GBDT"] if gbdt_threshold is None else gbdt_threshold
    out_dir = out_dir or new_run_folder(spark, "stream-scoring")
    scoring_stream(spark, data_dir, forest, boosting, rf_threshold, gbdt_threshold, out_dir,
                   f"{out_dir}/_checkpoint")
    return alert_table(spark, out_dir)
