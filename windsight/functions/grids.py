"""Threshold grids, report rounding and threshold labels.

Evenly spaced grids are computed as ``i * ((hi - lo) / (n - 1)) + lo`` in
double arithmetic with the last point pinned to ``hi``.  This reproduces the
usual linspace values bit for bit, including the points that fall just
below a round number (0.49999999999999994 rather than 0.5), which the
exported sweeps carry as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classifier sweep: 19 probabilities from 0.05 to 0.95.
PROBABILITY_GRID_LO = 0.05
PROBABILITY_GRID_HI = 0.95
PROBABILITY_GRID_POINTS = 19

# The detector sweep: 31 points between the 5th and 95th score percentiles.
PERCENTILE_GRID_LO = 0.05
PERCENTILE_GRID_HI = 0.95
PERCENTILE_GRID_POINTS = 31


def even_grid(lo: float, hi: float, n: int) -> list[float]:
    """``n`` evenly spaced doubles from ``lo`` to ``hi``, the last pinned."""
    if n == 1:
        return [float(lo)]
    step = (hi - lo) / (n - 1)
    values = [i * step + lo for i in range(n)]
    values[-1] = float(hi)
    return values


def probability_grid() -> list[float]:
    return even_grid(PROBABILITY_GRID_LO, PROBABILITY_GRID_HI, PROBABILITY_GRID_POINTS)


def even_grid_column(lo: Column, hi: Column, n: int) -> Column:
    """The same grid as an array column, for per-group bounds."""
    step = (hi - lo) / F.lit(float(n - 1))
    points = [F.lit(float(i)) * step + lo for i in range(n - 1)] + [hi]
    return F.array(*points)


def round_half_even(col: Column, digits: int = 4) -> Column:
    """Scale, round to the nearest integer with halves to even, scale back.

    Matches how the report rounds; Spark's ``round`` rounds halves up and
    ``bround`` works on the decimal form, which can differ in the last place.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def two_decimals(value: float) -> str:
    """A threshold written with two correctly rounded decimals."""
    return f"{value:.2f}"


def threshold_label(threshold: Column, known: list[float]) -> Column:
    """Two-decimal text of ``threshold``.

    Java's formatter rounds the shortest decimal form half up, which can
    differ from correct rounding of the binary value at exact ties, so the
    thresholds a leaderboard can carry (the grid and the 0.5 default) are
    formatted in Python and looked up; anything else falls back to Java.
    """
    labels = F.create_map(*[x for v in sorted(set(known))
                            for x in (F.lit(float(v)), F.lit(two_decimals(v)))])
    return F.coalesce(F.try_element_at(labels, threshold),
                      F.format_string("%.2f", threshold))
