"""Statistics of each turbine's last hours, one row per reading.

A window slides over time, and a busy turbine may hold a tenth of all readings.
So each turbine's history is cut into slices as long as the window.  A window
then covers the slice of its reading up to that reading, and the end of the
slice before.  Each reading is therefore dealt twice: to its own slice, and to
the next one, where it leaves the windows one length later.  Both parts are
running totals, so the work grows with the readings, not with those of a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsight.functions.text import turbine_key
from windsight.functions.times import wall_micros
from windsight.operators.scores import is_finite, one_per_reading

HOUR = 3_600_000_000


def slice_number(micros: Column, length: int) -> Column:
    """Which slice of ``length`` microseconds a time lies in."""
    return ((micros - F.pmod(micros, F.lit(length))) / length).cast("long")


def rolling_statistics(readings: DataFrame, sensors: list[str], hours: int = 24) -> DataFrame:
    """Per distinct reading: readings of its turbine in the ``hours`` up to it,
    hours since the turbine's previous one, and each sensor's mean and maximum.

    A window holds the readings later than its end minus ``hours``, those at
    the same time as its own reading included.  Null, NaN and infinite values
    are ignored; a sensor without others gives null.  A reading without a
    turbine has null everywhere but in ``reading_id``.
    """
    length, suffix = hours * HOUR, f"{hours}h"
    distinct = one_per_reading(readings.select("reading_id", "Turbine_ID", "ts", *sensors))
    known = distinct.select("reading_id", turbine_key(F.col("Turbine_ID")).alias("_turbine"), wall_micros(F.col("ts")).alias("_at"),
                            *[F.when(is_finite(F.col(s)), F.col(s)).alias(s) for s in sensors]).where("_turbine IS NOT NULL")
    number = slice_number(F.col("_at"), length)
    last = known.groupBy("_turbine", number.alias("_slice")).agg(F.max("_at").alias("_last"))
    earlier = last.select("_turbine", "_slice", F.lag("_last").over(Window.partitionBy("_turbine").orderBy("_slice")).alias("_earlier"))

    places = F.array(F.struct(F.lit(True).alias("_own"), number.alias("_slice"), F.col("_at").alias("_time")),
                     F.struct(F.lit(False).alias("_own"), (number + 1).alias("_slice"), (F.col("_at") + length).alias("_time")))
    # A reading that leaves at the very time of another is no longer in its window, so it sorts just before.
    dealt = known.select("*", F.inline(places)).withColumn("_order", F.col("_time") * 2 + F.col("_own").cast("int"))
    group = Window.partitionBy("_turbine", "_slice")
    arrived, staying = group.orderBy("_order"), group.orderBy(F.desc("_order"))
    before = arrived.rangeBetween(Window.unboundedPreceding, -1)
    own, old = F.col("_own"), ~F.col("_own")

    columns = [(F.count_if(own).over(arrived) + F.count_if(old).over(staying)).alias(f"readings_{suffix}"),
               F.max(F.when(own, F.col("_at"))).over(before).alias("_previous")]
    for s in sensors:
        new, kept = F.when(own, F.col(s)), F.when(old, F.col(s))
        total = F.coalesce(F.sum(new).over(arrived), F.lit(0.0)) + F.coalesce(F.sum(kept).over(staying), F.lit(0.0))
        count = F.count(new).over(arrived) + F.count(kept).over(staying)
        columns += [F.when(count > 0, total / count).alias(f"{s}_mean_{suffix}"),
                    F.greatest(F.max(new).over(arrived), F.max(kept).over(staying)).alias(f"{s}_max_{suffix}")]
    rolled = dealt.select("reading_id", "_turbine", "_slice", "_at", "_own", *columns).where("_own").join(earlier, ["_turbine", "_slice"])
    since = (F.col("_at") - F.coalesce("_previous", "_earlier")) / HOUR
    names = [f"{s}_{kind}_{suffix}" for s in sensors for kind in ("mean", "max")]
    out = rolled.select("reading_id", f"readings_{suffix}", since.alias("hours_since_previous"), *names)
    return out.unionByName(distinct.where("Turbine_ID IS NULL").select("reading_id"), allowMissingColumns=True)
