"""Maintenance episodes of each turbine, and the alerts that came before them.

Labelled readings are first summed up in slots as long as the allowed gap.  Two
readings of one slot always belong to the same episode, so only slots are put
in order, and a turbine's history is one row for each slot however many
readings it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windsight.functions.text import turbine_key
from windsight.functions.times import wall_micros
from windsight.operators.rolling import HOUR, slice_number


def maintenance_episodes(labelled: DataFrame, gap_hours: float = 24) -> DataFrame:
    """(turbine, episode_start, episode_end, positives) from distinct readings with
    ``Turbine_ID``, ``ts`` and ``label``.

    A turbine's label-1 readings with at most ``gap_hours`` from one to the next
    form one episode.  Readings without a turbine are left out.
    """
    gap = int(gap_hours * HOUR)
    if gap <= 0:
        raise ValueError("gap_hours must be above 0")
    positive = labelled.where("label = 1").select(turbine_key(F.col("Turbine_ID")).alias("turbine"), "ts").where("turbine IS NOT NULL")
    slots = positive.groupBy("turbine", slice_number(wall_micros(F.col("ts")), gap).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("n"))
    history = Window.partitionBy("turbine").orderBy("slot")
    apart = wall_micros(F.col("first")) - wall_micros(F.lag("last").over(history)) > gap
    numbered = slots.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("episode", F.sum("new").over(history))
    return numbered.groupBy("turbine", "episode").agg(
        F.min("first").alias("episode_start"), F.max("last").alias("episode_end"), F.sum("n").alias("positives")).drop("episode")


def episode_lists(episodes: DataFrame) -> DataFrame:
    """One row a turbine with its ``episodes`` in order of time.  They never overlap."""
    return episodes.groupBy("turbine").agg(F.array_sort(F.collect_list(F.struct("episode_end", "episode_start"))).alias("episodes"))


def lead_times(episodes: DataFrame, alerts: DataFrame, horizon_days: float = 7) -> DataFrame:
    """``episodes`` with the first alert before each, the hours it came ahead, and the alerts during it.

    ``alerts`` has ``Turbine_ID`` and ``ts``.  An alert warns of the turbine's
    next episode only, and at most ``horizon_days`` ahead.  Each turbine's
    episodes travel as one list, so an alert is placed without a range join.
    """
    horizon = int(horizon_days * 24 * HOUR)
    following = F.try_element_at(F.filter("episodes", lambda e: e["episode_end"] >= F.col("ts")), F.lit(1))
    placed = alerts.select(turbine_key(F.col("Turbine_ID")).alias("turbine"), "ts").join(episode_lists(episodes), "turbine").select(
        "turbine", "ts", following["episode_start"].alias("episode_start")).where("episode_start IS NOT NULL")
    ahead = wall_micros(F.col("episode_start")) - wall_micros(F.col("ts"))
    found = placed.groupBy("turbine", "episode_start").agg(
        F.min(F.when((ahead > 0) & (ahead <= horizon), F.col("ts"))).alias("first_alert"), F.count_if(ahead <= 0).alias("alerts_during"))
    lead = (wall_micros(F.col("episode_start")) - wall_micros(F.col("first_alert"))) / HOUR
    return episodes.join(found, ["turbine", "episode_start"], "left").select(
        "turbine", "episode_start", "episode_end", "positives", "first_alert", lead.alias("lead_hours"),
        F.coalesce("alerts_during", F.lit(0)).alias("alerts_during"))
