"""Reading curation: distinct readings, labels, features and quarantine.

Readings arrive with resent copies, nulls, NaN and infinities.  Curation
keeps one row per reading, parses the label, and flags a reading as
quarantined when any model feature is null, NaN or infinite, because the
models neither impute nor scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.functions.features import (any_bad_feature, bad_feature_names, feature_types,
                                          is_bad_value, numeric_features)
from windsight.functions.labels import label_flag
from windsight.operators.ordered import dense_index
from windsight.operators.scores import one_per_reading
from windsight.sources.tables import require_columns

PASS_THROUGH = ("Turbine_ID", "ts", "ingested_at")


def feature_columns(readings: DataFrame) -> list[str]:
    return numeric_features(readings.schema)


def feature_table(readings: DataFrame) -> DataFrame:
    """(position, feature, source_type) for every model feature, in file order."""
    rows = [(i + 1, name, t) for i, (name, t) in enumerate(feature_types(readings.schema))]
    return readings.sparkSession.createDataFrame(
        rows, "position int, feature string, source_type string")


def label_and_flag(rows: DataFrame, features: list[str], keep=PASS_THROUGH) -> DataFrame:
    """reading_id, ``keep`` columns, features, label and quarantined for
    rows that are already one per reading (a batch or a deduplicated
    stream)."""
    keep = [c for c in keep if c in rows.columns]
    return rows.select(
        "reading_id", *keep, *features,
        label_flag(F.col("Maintenance_Label")).alias("label"),
        any_bad_feature(rows, features).alias("quarantined"))


def curate(readings: DataFrame, keep=PASS_THROUGH) -> DataFrame:
    """One row per reading: reading_id, ``keep`` columns, features, label and
    quarantined.  Fails when reading_id or Maintenance_Label is missing."""
    require_columns(readings, ("reading_id", "Maintenance_Label"), "readings")
    features = feature_columns(readings)
    keep = [c for c in keep if c in readings.columns]
    wanted = ["reading_id", *keep, *features, "Maintenance_Label"]
    distinct = one_per_reading(readings.select(*wanted))
    return label_and_flag(distinct, features, keep)


def usable(readings: DataFrame, keep=("Turbine_ID",)) -> DataFrame:
    """Curated readings that modelling can use (quarantined false)."""
    return curate(readings, keep).filter(~F.col("quarantined")).drop("quarantined")


def quarantine_list(readings: DataFrame) -> DataFrame:
    """(reading_id, Turbine_ID if known, bad_columns) for every rejected reading."""
    features = feature_columns(readings)
    keys = [c for c in ("reading_id", "Turbine_ID") if c in readings.columns]
    distinct = one_per_reading(readings.select(*keys, *features))
    bad = any_bad_feature(distinct, features)
    return distinct.filter(bad).select(*keys, bad_feature_names(distinct, features).alias("bad_columns"))


def sensor_profile(readings: DataFrame) -> DataFrame:
    """Per feature: rows, nulls, NaNs, infinities and the finite min, max and
    mean - one aggregate over distinct readings, then unpivoted."""
    features = feature_columns(readings)
    types = {f.name: f.dataType for f in readings.schema.fields}
    distinct = one_per_reading(readings.select("reading_id", *features))
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(features):
        col = F.col(c)
        dtype = types[c]
        floating = dtype.typeName() in ("double", "float")
        nan = F.isnan(col) if floating else F.lit(False)
        inf = (F.abs(col) == F.lit(float("inf"))) if floating else F.lit(False)
        finite = F.when(~is_bad_value(col, dtype), col.cast("double"))
        aggs += [F.count_if(col.isNull()).alias(f"_n{i}"),
                 F.count_if(F.coalesce(nan, F.lit(False))).alias(f"_nan{i}"),
                 F.count_if(F.coalesce(inf, F.lit(False))).alias(f"_inf{i}"),
                 F.min(finite).alias(f"_min{i}"), F.max(finite).alias(f"_max{i}"),
                 F.avg(finite).alias(f"_avg{i}")]
    wide = distinct.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"),
                              F.col("_rows").alias("rows"),
                              F.col(f"_n{i}").alias("nulls"),
                              F.col(f"_nan{i}").alias("nans"),
                              F.col(f"_inf{i}").alias("infinities"),
                              F.col(f"_min{i}").alias("finite_min"),
                              F.col(f"_max{i}").alias("finite_max"),
                              F.col(f"_avg{i}").alias("finite_mean"))
                     for i, c in enumerate(features)])
    return wide.select(F.inline(rows))


def row_index(readings: DataFrame) -> DataFrame:
    """(reading_id, row_index): dense 0-based numbers in (ts, reading_id) order."""
    distinct = one_per_reading(readings.select("reading_id", "ts"))
    return dense_index(distinct, ["ts", "reading_id"]).select("reading_id", "row_index")
