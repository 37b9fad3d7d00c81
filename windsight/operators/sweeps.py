"""Threshold sweeps, percentile grids, fixed-threshold metrics and histograms.

A sweep evaluates accuracy, precision, recall and F1 at every point of a
grid.  Instead of one pass per threshold, every row is placed once by how
many grid points it reaches (a binary search over the group's grid), the
rows are counted per (group, position) - partial aggregation keeps the
shuffle to a few rows per group - and suffix sums over the tiny count table
give the confusion counts at every threshold.  A row fires at ``t`` when
``score >= t``, so a score exactly on a grid point fires there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsight.session import written
from windsight.functions.grids import (PERCENTILE_GRID_HI, PERCENTILE_GRID_LO,
                                       PERCENTILE_GRID_POINTS, even_grid_column,
                                       probability_grid)
from windsight.operators.ordered import (DEFAULT_ROWS_PER_RANGE, count_at_or_below,
                                         null_safe_join, running_totals)

HISTOGRAM_BINS = 40


def ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when the denominator is 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def confusion_metrics(tp: Column, fp: Column, fn: Column, tn: Column) -> list[Column]:
    rows = tp + fp + fn + tn
    return [
        ratio(tp + tn, rows).alias("accuracy"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, tp + fn).alias("recall"),
        ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn).alias("f1"),
    ]


def sweep(scored: DataFrame, grids: DataFrame, keys=("model",),
          length: int | None = None) -> DataFrame:
    """Metrics at every grid point.

    ``grids`` has one row per group: (keys, grid array<double>, ascending).
    Grids are sent to every task: there is one for each model (and site or
    month), however many rows were scored.
    Output: (keys, grid_index, threshold, accuracy, precision, recall, f1),
    every grid point present for every group that has rows.
    """
    keys = list(keys)
    if length is None:
        length = int(grids.select(F.max(F.size("grid"))).first()[0] or 0)
    placed = null_safe_join(scored.select(*keys, "score", "label"), F.broadcast(grids), keys)
    placed = count_at_or_below(placed, F.col("grid"), length, F.col("score"), "_reached")
    counts = placed.groupBy(*keys, "_reached").agg(
        F.sum("label").cast("long").alias("_pos"), F.count(F.lit(1)).alias("_rows"))
    return metrics_from_counts(counts, grids, keys)


def metrics_from_counts(counts: DataFrame, grids: DataFrame, keys=("model",)) -> DataFrame:
    """The result of :func:`sweep` from its count table: (keys, _reached, _pos, _rows) with
    the label-1 rows and all rows that reach just that many grid points."""
    keys = list(keys)
    totals = counts.groupBy(*keys).agg(F.sum("_pos").alias("_P"), F.sum("_rows").alias("_n"))
    points = grids.select(*keys, F.posexplode("grid").alias("grid_index", "threshold"))
    points = null_safe_join(points, totals, keys)
    at = counts.withColumn("grid_index", F.col("_reached") - F.lit(1)).drop("_reached")
    joined = null_safe_join(points, at, keys + ["grid_index"], "left")
    suffix = Window.partitionBy(*keys).orderBy(F.col("grid_index").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    fired = joined.select(
        *keys, "grid_index", "threshold", "_P", "_n",
        F.coalesce(F.sum("_pos").over(suffix), F.lit(0)).alias("tp"),
        F.coalesce(F.sum("_rows").over(suffix), F.lit(0)).alias("_fired"))
    tp = F.col("tp")
    fp = F.col("_fired") - tp
    fn = F.col("_P") - tp
    tn = F.col("_n") - F.col("_P") - fp
    return fired.select(*keys, F.col("grid_index").cast("int").alias("grid_index"),
                        "threshold", *confusion_metrics(tp, fp, fn, tn))


def probability_grids(scored: DataFrame, keys=("model",)) -> DataFrame:
    """The 19-point probability grid for every group present in ``scored``."""
    grid = F.array(*[F.lit(t) for t in probability_grid()])
    return scored.select(*keys).distinct().select(*keys, grid.alias("grid"))


def probability_sweep(scored: DataFrame, keys=("model",)) -> DataFrame:
    return sweep(scored, probability_grids(scored, keys), keys, len(probability_grid()))


def exact_percentiles(scored: DataFrame, probs, keys=("model",),
                      rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """(keys, p0, p1, ...): linearly interpolated percentiles of ``score``.

    The value at 0-based position ``p (n - 1)`` of the ascending scores.
    Instead of buffering a whole group in one task, distinct scores are
    counted and ranked with exact running counts; each wanted position is
    then a filter on the rank interval ``[cum - cnt, cum)``.
    """
    keys = list(keys)
    counts = written(scored.groupBy(*keys, "score").agg(F.count(F.lit(1)).alias("cnt")), "score-counts")
    cum = running_totals(counts, keys, ["score"], ["cnt"], rows_per_range=rows_per_range)
    sizes = counts.groupBy(*keys).agg(F.sum("cnt").alias("_n"))
    cum = null_safe_join(cum, sizes, keys)
    first = F.col("cum_cnt") - F.col("cnt")
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - F.lit(1)).cast("double")
        lo_pos, hi_pos = F.floor(pos), F.ceil(pos)
        aggs.append(F.max(F.when((first <= lo_pos) & (lo_pos < F.col("cum_cnt")),
                                 F.col("score"))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((first <= hi_pos) & (hi_pos < F.col("cum_cnt")),
                                 F.col("score"))).alias(f"_hi{i}"))
        aggs.append(F.first(pos - lo_pos).alias(f"_frac{i}"))
    picked = cum.groupBy(*keys).agg(*aggs)
    out = [F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_frac{i}")
           for i in range(len(probs))]
    return picked.select(*keys, *[c.alias(f"p{i}") for i, c in enumerate(out)])


def percentile_grids(scored: DataFrame, keys=("model",), approximate: bool = False,
                     accuracy: int = 10000,
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """(keys, lo, hi, grid): 31 points evenly spaced in value between the
    5th and 95th percentiles (not 31 quantiles).

    ``approximate`` uses ``percentile_approx`` - one pass with a bounded
    sketch per group, each bound an actual score within 1/accuracy of rank.
    """
    keys = list(keys)
    if approximate:
        bounds = scored.groupBy(*keys).agg(
            F.percentile_approx("score", [PERCENTILE_GRID_LO, PERCENTILE_GRID_HI],
                                accuracy).alias("_q"))
        bounds = bounds.select(*keys, F.col("_q")[0].alias("lo"), F.col("_q")[1].alias("hi"))
    else:
        bounds = exact_percentiles(scored, [PERCENTILE_GRID_LO, PERCENTILE_GRID_HI], keys,
                                   rows_per_range)
        bounds = bounds.select(*keys, F.col("p0").alias("lo"), F.col("p1").alias("hi"))
    grid = even_grid_column(F.col("lo"), F.col("hi"), PERCENTILE_GRID_POINTS)
    return bounds.select(*keys, "lo", "hi", grid.alias("grid"))


def percentile_grid_points(grids: DataFrame, keys=("model",)) -> DataFrame:
    return grids.select(*keys, F.posexplode("grid").alias("grid_index", "threshold")) \
        .withColumn("grid_index", F.col("grid_index").cast("int"))


def score_sweep(scored: DataFrame, keys=("model",), approximate: bool = False) -> DataFrame:
    grids = percentile_grids(scored, keys, approximate).select(*keys, "grid")
    return sweep(scored, grids, keys, PERCENTILE_GRID_POINTS)


def metrics_at_thresholds(scored: DataFrame, thresholds: DataFrame, keys=("model",),
                          per_group: int | None = None) -> DataFrame:
    """Confusion counts and metrics at the given (keys, threshold) pairs.

    ``thresholds`` may hold several thresholds per group; they are packed
    into one array per group so the scored rows are read once and never
    multiplied by the number of thresholds.
    """
    keys = list(keys)
    packed = thresholds.groupBy(*keys).agg(
        F.sort_array(F.collect_set("threshold")).alias("grid"))
    swept = sweep(scored, packed, keys, per_group)
    return swept.drop("grid_index")


def confusion_at_threshold(scored: DataFrame, threshold: float, keys=("model",)) -> DataFrame:
    """(keys, threshold, tp, fp, fn, tn, accuracy, precision, recall, f1)
    with one fixed threshold for every group, in a single aggregate."""
    fires = F.col("score") >= F.lit(float(threshold))
    pos = F.col("label") == 1
    agg = scored.groupBy(*keys).agg(
        F.count_if(fires & pos).alias("tp"), F.count_if(fires & ~pos).alias("fp"),
        F.count_if(~fires & pos).alias("fn"), F.count_if(~fires & ~pos).alias("tn"))
    return agg.select(*keys, F.lit(float(threshold)).alias("threshold"), "tp", "fp", "fn", "tn",
                      *confusion_metrics(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")))


def histogram(scored: DataFrame, bins: int = HISTOGRAM_BINS, keys=("model",)) -> DataFrame:
    """(keys, bin, bin_lo, bin_hi, count): equal-width bins from each group's
    minimum to maximum, empty bins included.

    Edges are ``j * ((hi - lo) / bins) + lo`` with the last pinned to ``hi``;
    a constant group is widened by 0.5 each way.  A row's bin is found by
    comparing with those same edges, so it never disagrees with them, and
    the maximum lands in the last bin.
    """
    keys = list(keys)
    rng = scored.groupBy(*keys).agg(F.min("score").alias("_mn"), F.max("score").alias("_mx"))
    same = F.col("_mn") == F.col("_mx")
    lo = F.when(same, F.col("_mn") - F.lit(0.5)).otherwise(F.col("_mn"))
    hi = F.when(same, F.col("_mx") + F.lit(0.5)).otherwise(F.col("_mx"))
    edges = rng.select(*keys, even_grid_column(lo, hi, bins + 1).alias("edges"))
    inner = F.slice("edges", 2, bins - 1)
    placed = null_safe_join(scored.select(*keys, "score"), F.broadcast(edges), keys)
    placed = count_at_or_below(placed.withColumn("_inner", inner), F.col("_inner"), bins - 1,
                               F.col("score"), "bin")
    counts = placed.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = edges.select(*keys, F.posexplode(F.slice("edges", 1, bins)).alias("bin", "bin_lo"),
                            "edges")
    all_bins = all_bins.select(*keys, "bin", "bin_lo",
                               F.element_at("edges", F.col("bin") + F.lit(2)).alias("bin_hi"))
    out = null_safe_join(all_bins, counts, keys + ["bin"], "left")
    return out.select(*keys, F.col("bin").cast("int").alias("bin"), "bin_lo", "bin_hi",
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
