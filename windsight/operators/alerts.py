"""Alerts: thresholds applied to scores, per-model and combined alert
tables, counts, messages and per-turbine summaries.

The alert thresholds are one value per classifier, so they are brought to
the driver (two numbers) and applied as literals; everything else stays a
stateless projection or filter over the scored rows, which also works on a
streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.functions.text import DEFAULT_SITE_NAME, alert_message, triggered_by, turbine_key
from windsight.operators.ordered import null_safe_join

RF, GBDT = "RandomForest", "GBDT"

COMBINED_COLUMNS = ("row_index", "true_label", "prob_rf", "prob_gbdt", "rf_trigger",
                    "gbdt_trigger", "Turbine_ID", "triggered_by", "rf_threshold_used",
                    "gbdt_threshold_used", "rf_policy", "gbdt_policy")


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each scored row with its model's threshold and ``predicted`` =
    score >= threshold.  ``thresholds`` has one row per model."""
    out = scored.join(F.broadcast(thresholds.select("model", "threshold")), "model")
    return out.withColumn("predicted", (F.col("score") >= F.col("threshold")).cast("int"))


def picks_by_model(picks: DataFrame) -> dict:
    """{model: (threshold, policy)} from a one-row-per-model pick table."""
    return {r["model"]: (r["threshold"], r["policy"])
            for r in picks.select("model", "threshold", "policy").collect()}


def model_alerts(scored: DataFrame, picks: DataFrame) -> DataFrame:
    """(model, reading_id, predicted_prob, predicted_label, true_label,
    Turbine_ID if known) for rows whose score reaches the model's threshold."""
    fired = apply_thresholds(scored, picks).filter(F.col("predicted") == 1)
    return fired.select("model", "reading_id", F.col("score").alias("predicted_prob"),
                        F.lit(1).alias("predicted_label"), F.col("label").alias("true_label"),
                        *[c for c in ("Turbine_ID",) if c in fired.columns])


def combined_alerts(wide: DataFrame, rf_pick: tuple, gbdt_pick: tuple, carry=()) -> DataFrame:
    """One row per reading where either classifier fires (an OR filter).

    ``wide`` has reading_id, label, prob_rf, prob_gbdt, Turbine_ID; readings
    lacking either probability are left out.  ``*_pick`` is
    (threshold, policy tag).  Without Turbine_ID the result lacks it too.  ``carry`` names extra columns of ``wide`` to
    keep after the standard ones.
    """
    rf_thr, rf_policy = rf_pick
    gb_thr, gb_policy = gbdt_pick
    asset = [c for c in ("Turbine_ID",) if c in wide.columns]
    both = wide.filter(F.col("prob_rf").isNotNull() & F.col("prob_gbdt").isNotNull())
    rf_trigger = (F.col("prob_rf") >= F.lit(float(rf_thr))).cast("int")
    gb_trigger = (F.col("prob_gbdt") >= F.lit(float(gb_thr))).cast("int")
    out = both.select(
        F.col("reading_id").alias("row_index"), F.col("label").alias("true_label"),
        "prob_rf", "prob_gbdt", rf_trigger.alias("rf_trigger"), gb_trigger.alias("gbdt_trigger"),
        *asset, *carry)
    out = out.filter((F.col("rf_trigger") == 1) | (F.col("gbdt_trigger") == 1))
    return out.select(
        "row_index", "true_label", "prob_rf", "prob_gbdt", "rf_trigger", "gbdt_trigger",
        *asset, triggered_by(F.col("rf_trigger"), F.col("gbdt_trigger")).alias("triggered_by"),
        F.lit(float(rf_thr)).alias("rf_threshold_used"),
        F.lit(float(gb_thr)).alias("gbdt_threshold_used"),
        F.lit(rf_policy).alias("rf_policy"), F.lit(gb_policy).alias("gbdt_policy"), *carry)




def alert_counts(per_model: DataFrame, combined: DataFrame) -> DataFrame:
    """One row: alerts per classifier, combined alerts and messages, from a
    single aggregate over each table."""
    counts = per_model.agg(F.count_if(F.col("model") == RF).alias("rf_alerts"),
                           F.count_if(F.col("model") == GBDT).alias("gbdt_alerts"))
    total = combined.agg(F.count(F.lit(1)).alias("combined_alerts"))
    rf_n, gb_n = counts.first()
    comb_n = total.first()[0]
    spark = per_model.sparkSession
    return spark.createDataFrame([(rf_n, gb_n, comb_n, comb_n)],
                                 "rf_alerts bigint, gbdt_alerts bigint, "
                                 "combined_alerts bigint, messages bigint")


def alert_messages(alerts: DataFrame, generated_at: str, site_name=DEFAULT_SITE_NAME,
                   site_col: str | None = None) -> DataFrame:
    """(Turbine_ID, Message): one message per alert row, no deduplication.

    ``site_col`` names a per-row site-name column (null falls back to
    ``site_name``); otherwise ``site_name`` is used for every row.
    """
    site = F.lit(site_name)
    if site_col is not None:
        site = F.coalesce(F.col(site_col), F.lit(site_name))
    models = F.col("triggered_by") if "triggered_by" in alerts.columns else F.lit(None)
    return alerts.select("Turbine_ID",
                         alert_message(F.col("Turbine_ID"), site, models, generated_at)
                         .alias("Message"))


def alerts_per_turbine(alerts_with_ts: DataFrame) -> DataFrame:
    """Per normalised turbine key: alert counts by firing model, confirmed
    maintenance and the time span of alerted readings.  Partial aggregation
    before the shuffle keeps a hot turbine cheap."""
    key = turbine_key(F.col("Turbine_ID")).alias("turbine")
    trig = F.col("triggered_by")
    return alerts_with_ts.groupBy(key).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(trig == "RF").alias("rf_only"),
        F.count_if(trig == "GBDT").alias("gbdt_only"),
        F.count_if(trig == "RF,GBDT").alias("both"),
        F.count_if(F.col("true_label") == 1).alias("confirmed"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def turbine_alert_precision(alerts: DataFrame, scored_readings: DataFrame) -> DataFrame:
    """Per normalised turbine key: readings scored by both classifiers,
    alerts raised, alerts confirmed by a maintenance label, and the share
    confirmed (null without alerts).  Both inputs are pre-aggregated per
    turbine before they are joined, so a hot turbine costs one row."""
    key = turbine_key(F.col("Turbine_ID")).alias("turbine")
    scored = scored_readings.groupBy(key).agg(F.count(F.lit(1)).alias("scored"))
    raised = alerts.groupBy(key).agg(F.count(F.lit(1)).alias("alerts"),
                                     F.count_if(F.col("true_label") == 1).alias("confirmed"))
    out = null_safe_join(scored, raised, ["turbine"], "left")
    alerts_n = F.coalesce(F.col("alerts"), F.lit(0)).cast("long")
    confirmed = F.coalesce(F.col("confirmed"), F.lit(0)).cast("long")
    return out.select("turbine", F.col("scored").cast("long").alias("scored"),
                      alerts_n.alias("alerts"), confirmed.alias("confirmed"),
                      F.when(alerts_n > 0, confirmed / alerts_n).alias("precision"))
