"""Limits of single sensors beyond which maintenance is likely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsight.operators.curves import curve_base
from windsight.operators.scores import is_finite
from windsight.operators.sweeps import exact_percentiles
from windsight.session import written

#: A limit is not above this percentile, so that it says something about more than a few readings.
HIGHEST_SHARE = 0.95


def sensor_limits(labelled: DataFrame, sensors: list[str], min_precision: float = 0.5) -> DataFrame:
    """(feature, limit): the lowest value from which on at least ``min_precision`` of the readings have label 1.

    ``labelled`` has ``label`` and ``sensors``, one row a reading.  Only finite
    values count.  A sensor without such a value has no row.
    """
    pairs = F.array(*[F.struct(F.lit(s).alias("feature"), F.col(s).alias("score")) for s in sensors])
    values = written(labelled.select("label", F.inline(pairs)).where(is_finite(F.col("score"))), "sensor-values")
    highest = exact_percentiles(values, [HIGHEST_SHARE], ["feature"]).withColumnRenamed("p0", "highest")
    above = curve_base(values, ["feature"]).join(F.broadcast(highest), "feature")  # one row a sensor
    precise = F.col("tp") >= F.lit(float(min_precision)) * (F.col("tp") + F.col("fp"))
    return above.where(precise & (F.col("score") <= F.col("highest"))).groupBy("feature").agg(F.min("score").alias("limit"))


def exceeded_sensors(limits: dict[str, float], sensors: list[str]) -> Column:
    """Names of the sensors at or beyond their limit, joined by commas; empty without any."""
    return F.concat_ws(",", *[F.when(is_finite(F.col(s)) & (F.col(s) >= F.lit(limits[s])), F.lit(s)) for s in sensors if s in limits])
