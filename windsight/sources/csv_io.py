"""Headered CSV exports and re-reads.

Exports keep text byte for byte: quotes are doubled rather than
backslash-escaped, surrounding spaces are kept, and null is written as an
empty field while empty text is written as ``""``, so a round trip gives
back the same values.  Small summary tables are written as one file; large
tables keep their partitioning so the write stays parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from windsight.session import path_exists

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_result(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as headered CSV at ``path``, replacing an earlier export.

    ``single_file`` is for bounded tables (sweeps, leaderboards, picks);
    unbounded tables such as alert lists are written in parallel.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_result(spark: SparkSession, paths, schema: StructType,
                required: bool = True, required_columns=()) -> DataFrame:
    """Read the first export in ``paths`` that exists, with a fixed schema.

    A missing optional export gives an empty frame of that schema; a
    missing required one raises.  ``required_columns`` must appear in the
    export's header.
    """
    if isinstance(paths, str):
        paths = [paths]
    for path in paths:
        if path_exists(spark, path):
            header = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
                      .csv(path).columns)
            missing = [c for c in required_columns if c not in header]
            if missing:
                raise ValueError(f"{path} lacks column(s): {', '.join(missing)}")
            present = StructType([f for f in schema.fields if f.name in header])
            df = (spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
                  .schema(present).csv(path))
            return df
    if required:
        raise FileNotFoundError(f"none of these exports exist: {', '.join(paths)}")
    return spark.createDataFrame([], schema)
