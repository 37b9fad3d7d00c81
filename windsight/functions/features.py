"""Model features: which columns they are and which values they may hold.

Features are the integer and floating columns of the readings schema other
than the row identity and the label, in file order.  Boolean, text and
timestamp columns never qualify.  Features are not imputed or scaled, so a
reading with a null, NaN or infinite feature cannot be used for modelling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_COL = "reading_id"
LABEL_COL = "Maintenance_Label"
DEFAULT_EXCLUDE = (ID_COL, LABEL_COL, "label", "row_index")

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOATING = (T.FloatType, T.DoubleType)


def is_feature_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, INTEGRAL + FLOATING + (T.DecimalType,))


def numeric_features(schema: T.StructType, exclude=DEFAULT_EXCLUDE) -> list[str]:
    """Names of the feature columns of ``schema``, in file order."""
    return [f.name for f in schema.fields
            if f.name not in exclude and is_feature_type(f.dataType)]


def feature_types(schema: T.StructType, exclude=DEFAULT_EXCLUDE) -> list[tuple[str, str]]:
    """(name, type name) of every feature column, in file order."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields
            if f.name not in exclude and is_feature_type(f.dataType)]


def is_bad_value(col: Column, dtype: T.DataType) -> Column:
    """True when the value is null, NaN or infinite (never null itself)."""
    if isinstance(dtype, FLOATING):
        return col.isNull() | F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
    return col.isNull()


def bad_feature_flags(df: DataFrame, features: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [is_bad_value(F.col(c), types[c]) for c in features]


def any_bad_feature(df: DataFrame, features: list[str]) -> Column:
    flags = bad_feature_flags(df, features)
    out = F.lit(False)
    for flag in flags:
        out = out | flag
    return out


def bad_feature_names(df: DataFrame, features: list[str]) -> Column:
    """Comma-joined names of the offending features, in file order."""
    flags = bad_feature_flags(df, features)
    return F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in zip(features, flags)])

