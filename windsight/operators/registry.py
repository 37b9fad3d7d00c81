"""The asset registry: matching readings to registered turbines and sites.

A reading's Turbine_ID matches the registry after surrounding white space is
removed and letters are upper-cased.  The sites table is a fixed list of
farms, so it is broadcast; the turbine registry grows with the fleet and is
joined as Spark sees fit (AQE broadcasts it while it is small and splits
skewed keys otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.functions.text import turbine_key

REGISTRY_COLUMNS = ("registry_id", "site_id", "site_name", "model_code", "rated_kw")


def registry_with_sites(turbines: DataFrame, sites: DataFrame) -> DataFrame:
    """(registry_id, site_id, site_name, model_code, rated_kw) per turbine."""
    reg = turbines.select(F.col("Turbine_ID").alias("registry_id"), "site_id", "model_code",
                          "rated_kw")
    return reg.join(F.broadcast(sites.select("site_id", "site_name")), "site_id", "left") \
        .select("registry_id", "site_id", "site_name", "model_code", "rated_kw")


def attach_registry(rows: DataFrame, turbines: DataFrame, sites: DataFrame,
                    columns=REGISTRY_COLUMNS) -> DataFrame:
    """``rows`` with registry columns added; null when there is no match."""
    reg = registry_with_sites(turbines, sites).select(*dict.fromkeys(("registry_id",) + tuple(columns)))
    keyed = rows.withColumn("_key", turbine_key(F.col("Turbine_ID")))
    out = keyed.join(reg, keyed["_key"] == reg["registry_id"], "left").drop("_key")
    return out


def site_turbine_counts(turbines: DataFrame, sites: DataFrame) -> DataFrame:
    """(site_id, site_name, registered) for every site, 0 when empty."""
    reg = turbines.groupBy("site_id").agg(F.count(F.lit(1)).alias("registered"))
    out = sites.select("site_id", "site_name").join(reg, "site_id", "left")
    return out.select("site_id", "site_name",
                      F.coalesce(F.col("registered"), F.lit(0)).cast("long").alias("registered"))


def alerted_turbines_by_site(alerts: DataFrame, turbines: DataFrame, sites: DataFrame,
                             approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """(site_id, site_name, registered, alerted) for every site.

    ``alerted`` counts distinct matched registry turbines with an alert;
    unmatched alerts count nowhere.  ``approximate`` uses a HyperLogLog
    sketch (``approx_count_distinct``) instead of an exact distinct.
    """
    matched = attach_registry(alerts.select("Turbine_ID"), turbines, sites,
                              ("registry_id", "site_id"))
    matched = matched.filter(F.col("registry_id").isNotNull())
    if approximate:
        per_site = matched.groupBy("site_id").agg(
            F.approx_count_distinct("registry_id", rsd).cast("double").alias("alerted"))
        zero = F.lit(0.0)
    else:
        per_site = matched.select("site_id", "registry_id").distinct() \
            .groupBy("site_id").agg(F.count(F.lit(1)).alias("alerted"))
        zero = F.lit(0).cast("long")
    base = site_turbine_counts(turbines, sites)
    out = base.join(per_site, "site_id", "left")
    return out.select("site_id", "site_name", "registered",
                      F.coalesce(F.col("alerted"), zero).alias("alerted"))
