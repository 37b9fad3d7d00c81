"""One row per wind farm and day of its own local time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.functions.text import turbine_key
from windsight.operators.scores import is_finite


def site_days(readings: DataFrame, turbines: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily coverage, output, alerts and maintenance labels of every farm.

    ``readings`` has one row a reading: ``Turbine_ID``, ``ts`` in UTC, ``label``,
    ``scored`` and ``alert`` as booleans, ``power_kw`` and ``vibration_rms_mm_s``.
    Readings of unknown turbines are left out.  Days follow each farm's time
    zone and don't depend on the session's.  Readings are summed by turbine and
    day first, which also counts the turbines.
    """
    farms = sites.select("site_id", "site_name", "timezone")
    registry = turbines.select(F.col("Turbine_ID").alias("registry_id"), "site_id").join(F.broadcast(farms), "site_id")  # one row a farm
    matched = readings.withColumn("registry_id", turbine_key(F.col("Turbine_ID"))).join(registry, "registry_id")
    day = F.to_date(F.convert_timezone(F.lit("UTC"), F.col("timezone"), F.col("ts")))
    power, vibration, alert = F.col("power_kw"), F.col("vibration_rms_mm_s"), F.col("alert")
    power = F.when(is_finite(power), power)
    per_turbine = matched.groupBy("site_id", "site_name", day.alias("day"), "registry_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("label") == 1).alias("maintenance"), F.count_if("scored").alias("scored"),
        F.count_if(alert).alias("alerts"), F.count_if(alert & (F.col("label") == 1)).alias("confirmed"),
        F.sum(power).alias("power"), F.count(power).alias("powers"), F.max(F.when(is_finite(vibration), vibration)).alias("max_vibration"))
    sums = [F.sum(c).alias(c) for c in ("readings", "maintenance", "scored", "alerts", "confirmed")]
    return per_turbine.groupBy("site_id", "day", "site_name").agg(
        F.count(F.lit(1)).alias("turbines"), *sums, F.try_divide(F.sum("power"), F.sum("powers")).alias("mean_power_kw"),
        F.max("max_vibration").alias("max_vibration"))
