"""Fleet views: label rates per turbine and model quality per month or farm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.functions.text import turbine_key
from windsight.operators.curves import ranking_areas


def turbine_label_rates(labelled: DataFrame) -> DataFrame:
    """(turbine, readings, positives, positive_rate) per normalised turbine
    key, the null key included.  ``labelled`` has one row per reading."""
    agg = labelled.groupBy(turbine_key(F.col("Turbine_ID")).alias("turbine")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("label").cast("long").alias("positives"))
    return agg.withColumn("positive_rate",
                          F.col("positives").cast("double") / F.col("readings").cast("double"))


def grouped_quality(scored: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, rows, positives, roc_auc, pr_auc) per group of ``keys``."""
    areas = ranking_areas(scored, keys)
    return areas.select(*keys, (F.col("positives") + F.col("negatives")).alias("rows"),
                        "positives", "roc_auc", "pr_auc")


def monthly_quality(scored_with_ts: DataFrame) -> DataFrame:
    """Model quality per calendar month of measurement time."""
    monthly = scored_with_ts.withColumn("month", F.trunc(F.col("ts").cast("date"), "month"))
    return grouped_quality(monthly, ["model", "month"]).select(
        "model", "month", "rows", "positives", "roc_auc", "pr_auc")


def site_quality(scored_with_site: DataFrame) -> DataFrame:
    """Model quality per wind farm; unmatched readings form the null site."""
    return grouped_quality(scored_with_site, ["site_id", "model"]).select(
        "site_id", "model", "rows", "positives", "roc_auc", "pr_auc")
