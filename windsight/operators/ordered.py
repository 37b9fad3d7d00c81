"""Exact running totals and dense row numbers over a global order.

A window ``partitionBy(model).orderBy(score)`` runs each model in a single
task, which does not survive a model holding a third of a very large table.
These helpers keep the result exact while spreading the work:

1. deal the rows into ranges of about equal size along the order, and write
   them with their range's number, so that retries can't see other ranges;
2. total each (group, range) - a small table - and prefix-sum those totals;
3. run the window inside each (group, range) only, and add the range offset.

The number of ranges grows with the rows, so a task always gets about the same
number of them.  Rows must be unique on (group, order) columns; callers
aggregate ties first (the curve code counts labels per distinct score).
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsight.session import written

BUCKET_COL = "_range"
DEFAULT_ROWS_PER_RANGE = 2_000_000
MIN_ROWS_PER_RANGE = 1000
#: ``monotonically_increasing_id`` holds a row's place in its partition in the lower bits.
PLACE_BITS = 33


def count_at_or_below(df: DataFrame, bounds: Column, length: int, value: Column,
                      out: str) -> DataFrame:
    """Add ``out`` = how many of the ascending ``bounds`` are <= ``value``.

    A binary search of ceil(log2(length + 1)) steps, one projection each,
    so every row costs a handful of comparisons whatever the bound count.
    """
    df = df.withColumn(out, F.lit(0))
    if length <= 0:
        return df
    step = 1 << (length.bit_length() - 1)
    while step >= 1:
        cand = F.col(out) + F.lit(step)
        df = df.withColumn(out, F.when(F.try_element_at(bounds, cand) <= value, cand)
                           .otherwise(F.col(out)))
        step >>= 1
    return df


def range_count(df: DataFrame, keys: list[str], rows: int, rows_per_range: int) -> int:
    """Ranges of about ``rows_per_range`` rows; without groups, enough to use every core."""
    ranges = max(1, math.ceil(rows / max(1, rows_per_range)))
    if not keys:
        cores = df.sparkSession.sparkContext.defaultParallelism
        ranges = max(ranges, min(cores, rows // MIN_ROWS_PER_RANGE))
    return ranges


def add_range_numbers(df: DataFrame, keys: list[str], order: list[str],
                      descending: bool = False,
                      rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                      total_rows: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_range``: a number that never decreases along (keys, order).

    Returns the frame and the number of ranges.  A small input gets a single
    range and is not dealt out at all; others are written.
    """
    ranges = range_count(df, keys, df.count() if total_rows is None else total_rows, rows_per_range)
    if ranges == 1:
        return df.withColumn(BUCKET_COL, F.lit(0)), 1
    along = [F.col(c).asc() for c in keys] + [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    dealt = df.repartitionByRange(ranges, *along).withColumn(BUCKET_COL, F.spark_partition_id())
    return written(dealt, "ordered-ranges"), ranges


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null keys match each other (a group with
    a null key is still a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c)
                             for c in right.columns])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{c}" for c in cols])


def running_totals(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                   descending: bool = False, prefix: str = "cum_",
                   rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                   total_rows: int | None = None) -> DataFrame:
    """Add ``<prefix><value>``: the sum of ``value`` over rows of the same
    ``keys`` that come at or before this row in ``order`` (inclusive).

    ``descending`` reverses the order.
    """
    keys, order = list(keys), list(order)
    ranged, ranges = add_range_numbers(df, keys, order, descending, rows_per_range, total_rows)
    sort_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    inside = Window.partitionBy(*keys, BUCKET_COL).orderBy(*sort_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    if ranges == 1:
        out = ranged
        for v in values:
            out = out.withColumn(f"{prefix}{v}", F.sum(v).over(inside))
        return out.drop(BUCKET_COL)
    totals = ranged.groupBy(*keys, BUCKET_COL).agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(BUCKET_COL).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, BUCKET_COL, *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    joined = null_safe_join(ranged, offsets, keys + [BUCKET_COL])
    out = joined
    for v in values:
        out = out.withColumn(f"{prefix}{v}", F.col(f"_off_{v}") + F.sum(v).over(inside))
    return out.drop(BUCKET_COL, *[f"_off_{v}" for v in values])


def dense_index(df: DataFrame, order: list[str], out: str = "row_index",
                rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Number rows 0..n-1 by ascending ``order`` (which must be unique), without
    gaps, whatever the partitioning or stored order.

    The rows are sorted inside their range and written with their place there,
    so each number is that place plus the rows of earlier ranges.
    """
    rows = written(df, "unnumbered-rows")
    ranges = range_count(df, [], rows.count(), rows_per_range)
    placed = rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = written(placed, "numbered-rows").withColumn(BUCKET_COL, F.shiftright("_place", PLACE_BITS))
    counts = sorted(placed.groupBy(BUCKET_COL).count().collect())
    upto = accumulate((n for _, n in counts), initial=0)
    starts = df.sparkSession.createDataFrame([(number, start) for (number, _), start in zip(counts, upto)], f"{BUCKET_COL} long, _start long")
    number = F.col("_start") + F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    # one row for each range, so 8 MB for a trillion rows
    return placed.join(F.broadcast(starts), BUCKET_COL).withColumn(out, number).drop(BUCKET_COL, "_place", "_start")
