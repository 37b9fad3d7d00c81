"""How each model's scores shift from week to week.

Every week is compared with the model's first one on the scores of both, counted
together.  Running totals over these counts give the week's percentiles and the
largest gap between the two distributions, without sorting a model in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.operators.ordered import DEFAULT_ROWS_PER_RANGE, running_totals
from windsight.operators.scores import is_finite
from windsight.session import written

PERCENTILES = (5, 25, 50, 75, 95)


def weekly_scores(history: DataFrame, runs: DataFrame) -> DataFrame:
    """(model, week, model_version, score) of every distinct finite score whose run is known; weeks start on Mondays."""
    scores = history.select("reading_id", "run_key", "score", "scored_at").where(is_finite(F.col("score"))).distinct()
    known = runs.select("run_key", "model", "model_version").distinct()
    return scores.join(known, "run_key").select("model", F.trunc(F.to_date("scored_at"), "week").alias("week"), "model_version", "score")


def score_drift(scores: DataFrame, rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Per model and week: releases, rows, percentiles, and the shift against the model's first week.

    ``max_gap`` is the largest difference between the shares of scores up to
    any value in both weeks; it is 0 in the first week, as is ``median_shift``.
    """
    counts = scores.groupBy("model", "week", "score").agg(F.count(F.lit(1)).alias("n"))
    weeks = scores.groupBy("model", "week").agg(
        F.array_join(F.array_sort(F.collect_set("model_version")), ",").alias("releases"), F.count(F.lit(1)).alias("rows"))
    first = F.min_by(F.struct("week", F.col("rows").alias("first_rows")), "week")
    starts = weeks.groupBy("model").agg(first.alias("start")).select("model", "start.week", "start.first_rows")

    # The first week's counts are laid beside those of every week.
    opening = counts.join(starts.select("model", "week"), ["model", "week"]).select("model", "score", F.col("n").alias("first_n"))
    beside = weeks.select("model", "week").join(opening, "model").select("model", "week", "score", F.lit(0).cast("long").alias("n"), "first_n")
    both = written(counts.withColumn("first_n", F.lit(0).cast("long")).unionByName(beside).groupBy("model", "week", "score").agg(
        F.sum("n").alias("n"), F.sum("first_n").alias("first_n")), "score-counts")
    totals = running_totals(both, ["model", "week"], ["score"], ["n", "first_n"], rows_per_range=rows_per_range)

    sized = totals.join(weeks, ["model", "week"]).join(starts.select("model", "first_rows"), "model")
    gap = F.abs(F.col("cum_n") / F.col("rows") - F.col("cum_first_n") / F.col("first_rows"))
    picks = []
    for p in PERCENTILES:
        place = p / 100 * (F.col("rows") - 1)
        for name, at in (("low", F.floor(place)), ("high", F.ceil(place))):
            picks.append(F.min(F.when(F.col("cum_n") > at, F.col("score"))).alias(f"{name}{p}"))
    found = sized.groupBy("model", "week", "releases", "rows").agg(F.max(gap).alias("max_gap"), *picks)

    def percentile(p: int):
        place = p / 100 * (F.col("rows") - 1)
        return (F.col(f"low{p}") + (F.col(f"high{p}") - F.col(f"low{p}")) * (place - F.floor(place))).alias(f"p{p:02d}")

    found = found.select("model", "week", "releases", "rows", *map(percentile, PERCENTILES), "max_gap")
    medians = found.groupBy("model").agg(F.min_by("p50", "week").alias("first_median"))
    return found.join(medians, "model").select(
        "model", "week", "releases", "rows", *[f"p{p:02d}" for p in PERCENTILES], (F.col("p50") - F.col("first_median")).alias("median_shift"), "max_gap")
