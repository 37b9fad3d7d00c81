"""Readings and scoring-log curation: distinct readings, 0/1 labels, the
current score per (model, reading) and wide per-reading score rows.

The scoring log is shuffled once, by ``reading_id``: that layout serves the
latest-score aggregate (grouped by model and reading) and the label join
(on reading) alike, so neither needs a second exchange.  Readings are
deduplicated by an aggregate on ``reading_id`` that produces the same
layout, and only the columns a query asks for travel through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsight.functions.labels import label_flag

CLASSIFIERS = ("RandomForest", "GBDT")
DETECTORS = ("IsolationForest", "OneClassSVM")
SCORE_COLUMNS = {
    "RandomForest": "prob_rf",
    "GBDT": "prob_gbdt",
    "IsolationForest": "iso_score",
    "OneClassSVM": "ocsvm_score",
}


def is_finite(col: Column) -> Column:
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def one_per_reading(rows: DataFrame) -> DataFrame:
    """Drop resent copies: rows with the same ``reading_id`` are equal in
    every column, so a distinct after hashing on ``reading_id`` leaves one
    row per reading.  That is one exchange, a hash aggregate on the row
    itself (no sort, whatever the column types), and output laid out by
    ``reading_id`` for the joins that follow."""
    return rows.repartition("reading_id").distinct()


def distinct_readings(readings: DataFrame, columns=()) -> DataFrame:
    """One row per ``reading_id`` with the requested columns."""
    cols = [c for c in dict.fromkeys(columns) if c != "reading_id"]
    return one_per_reading(readings.select("reading_id", *cols))


def reading_labels(readings: DataFrame, extra=()) -> DataFrame:
    """(reading_id, Maintenance_Label, label, *extra) per distinct reading."""
    base = distinct_readings(readings, ["Maintenance_Label", *extra])
    return base.withColumn("label", label_flag(F.col("Maintenance_Label")))


def latest_scores(model_scores: DataFrame, readings: DataFrame, models=None,
                  extra=(), exclude_models=None) -> DataFrame:
    """The current score of each (model, reading) with the reading's label.

    The row with the latest ``scored_at`` wins (copies agree); a pair whose
    current score is null, NaN or infinite, or whose reading never arrived,
    is left out.  ``models``/``exclude_models`` restrict the model names
    before anything is shuffled.  ``extra`` carries reading columns along.
    """
    log = model_scores.select("model", "reading_id", "score", "scored_at")
    if models is not None:
        log = log.filter(F.col("model").isin(list(models)))
    if exclude_models is not None:
        log = log.filter(~F.col("model").isin(list(exclude_models)))
    current = (log.repartition("reading_id")
               .groupBy("model", "reading_id")
               .agg(F.max_by("score", "scored_at").alias("score"))
               .filter(is_finite(F.col("score"))))
    labels = reading_labels(readings, extra)
    return current.join(labels, "reading_id", "inner").select(
        "model", "reading_id", "score", "label", *[c for c in extra])


def wide_scores(scored: DataFrame, models=tuple(SCORE_COLUMNS), extra=()) -> DataFrame:
    """One row per reading with one score column per model (null if absent).

    ``scored`` is the output of ``latest_scores``.  A conditional aggregate
    on ``reading_id`` reuses the scoring log's layout, so no new shuffle.
    """
    keep = scored.filter(F.col("model").isin(list(models)))
    aggs = [F.max(F.when(F.col("model") == m, F.col("score"))).alias(SCORE_COLUMNS.get(m, m))
            for m in models]
    carried = [F.first(c).alias(c) for c in ["label", *extra]]
    return keep.groupBy("reading_id").agg(*carried, *aggs)


def minmax_rescale(scored: DataFrame) -> DataFrame:
    """(score - min) / (max - min + 1e-9) within each model; constant gives 0."""
    bounds = scored.groupBy("model").agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    out = scored.join(F.broadcast(bounds), "model")  # one row a model
    scaled = (F.col("score") - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1e-9))
    return out.select("model", "reading_id", "score", scaled.alias("scaled"))
