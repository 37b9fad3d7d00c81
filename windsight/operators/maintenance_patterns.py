"""How sensors depart from their turbine's usual level before maintenance.

Readings are summed by turbine and day before the episode first: counts, means
and variances of a turbine are all that the comparison needs, so a busy turbine
travels as a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.functions.text import turbine_key
from windsight.functions.times import wall_micros
from windsight.operators.episodes import episode_lists
from windsight.operators.rolling import HOUR
from windsight.operators.scores import is_finite

DAYS = 7


def days_before_maintenance(labelled: DataFrame, episodes: DataFrame, days: int = DAYS) -> DataFrame:
    """Label-0 readings outside their turbine's episodes, with ``turbine`` and ``days_before``.

    The latter is 1 on the last day before the next episode, and null when
    none starts within ``days``.
    """
    readings = labelled.where("label = 0").withColumn("turbine", turbine_key(F.col("Turbine_ID"))).where("turbine IS NOT NULL")
    following = F.try_element_at(F.filter("episodes", lambda e: e["episode_end"] >= F.col("ts")), F.lit(1))
    ahead = wall_micros(F.col("next.episode_start")) - wall_micros(F.col("ts"))
    placed = readings.join(episode_lists(episodes), "turbine", "left").withColumn("next", following).withColumn("ahead", ahead)
    day = F.ceil(F.col("ahead") / (24 * HOUR)).cast("int")
    return placed.where("ahead IS NULL OR ahead > 0").withColumn("days_before", F.when(day <= days, day)).drop("episodes", "next", "ahead")


def sensor_changes(placed: DataFrame, sensors: list[str], days: int = DAYS) -> DataFrame:
    """(feature, days_before, readings, mean_change, usual_spread) for every sensor and day.

    A change is a value minus its turbine's usual mean.  Turbines without usual
    values of a sensor are left out of it, as are null, NaN and infinite values.
    """
    finite = [F.when(is_finite(F.col(s)), F.col(s)) for s in sensors]
    sums = [F.struct(F.lit(s).alias("feature"), F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("variance")) for s, v in zip(sensors, finite)]
    long = placed.groupBy("turbine", "days_before").agg(F.array(*sums).alias("sums")).select("turbine", "days_before", F.inline("sums")).where("n > 0")
    usual = long.where("days_before IS NULL").select("turbine", "feature", F.col("n").alias("usual_n"), F.col("mean").alias("level"), "variance")
    spread = usual.groupBy("feature").agg(F.sqrt(F.sum(F.col("variance") * F.col("usual_n")) / F.sum("usual_n")).alias("usual_spread"))
    changes = long.where("days_before IS NOT NULL").drop("variance").join(usual, ["turbine", "feature"]).groupBy("feature", "days_before").agg(
        F.sum("n").alias("readings"), (F.sum((F.col("mean") - F.col("level")) * F.col("n")) / F.sum("n")).alias("mean_change"))
    every = placed.sparkSession.createDataFrame([(s, d) for s in sensors for d in range(1, days + 1)], "feature string, days_before int")
    return every.join(changes, ["feature", "days_before"], "left").join(spread, "feature", "left").select(
        "feature", "days_before", F.coalesce("readings", F.lit(0)).alias("readings"), "mean_change", "usual_spread")
