"""Reduce the maintenance system's label text to a 0/1 target.

A label is 1 when its text, without surrounding white space, reads as a
number above zero.  Junk, null, NaN, zero and negatives are 0.  A plain
cast would be too lenient (Spark reads ``'1d'`` as 1.0) and, in ANSI mode,
would fail on junk, so the text is first checked against a number pattern
and only then converted with ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional point and
# fraction (or a fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity in any letter case, with an optional sign.
INFINITY_PATTERN = r"^[+-]?(inf|infinity)$"


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space of every kind, not just spaces."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def label_flag(raw: Column) -> Column:
    """1 when ``raw`` reads as a number greater than 0, else 0; never null."""
    text = strip_white_space(raw.cast("string"))
    lowered = F.lower(text)
    positive_infinity = lowered.rlike(INFINITY_PATTERN) & ~lowered.startswith("-")
    number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    positive = F.coalesce(positive_infinity | (number > F.lit(0.0)), F.lit(False))
    return positive.cast("int")

