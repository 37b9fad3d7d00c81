"""Readers for the wind-farm tables stored as one Parquet dataset each.

Every reader takes the folder that holds the tables; nothing here names a
particular folder.  Parquet keeps the declared column types, so no schema
is inferred, and Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READINGS = "readings"
MODEL_SCORES = "model_scores"
TURBINES = "turbines"
SITES = "sites"
SCORE_HISTORY = "score_history"
SCORING_RUNS = "scoring_runs"

ID_COL = "reading_id"
LABEL_COL = "Maintenance_Label"
ASSET_COL = "Turbine_ID"

# Required columns per table; a table missing one of them is rejected.
REQUIRED = {
    READINGS: (ID_COL, LABEL_COL),
    MODEL_SCORES: ("reading_id", "model", "score", "scored_at"),
    TURBINES: ("Turbine_ID", "site_id"),
    SITES: ("site_id", "site_name"),
    SCORE_HISTORY: ("reading_id", "run_key", "score", "scored_at"),
    SCORING_RUNS: ("run_key", "model", "model_version"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, columns, what: str) -> DataFrame:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required column(s): {', '.join(missing)}")
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return require_columns(df, REQUIRED.get(name, ()), name)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, READINGS)


def read_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_SCORES)


def read_turbines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TURBINES)


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SITES)


def read_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORE_HISTORY)


def read_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SCORING_RUNS)
