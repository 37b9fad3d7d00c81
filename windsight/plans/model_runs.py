"""Jobs that put fitted classifiers to use: explaining alerts, completing the
scoring log with saved models, testing the models month by month, and
forecasting maintenance."""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsight.functions.times import wall_micros
from windsight.operators import classifiers, curves, forecast, prepare, rolling, sampling, sweeps
from windsight.operators import thresholds as picks_ops
from windsight.operators.contributions import feature_contributions
from windsight.operators.rolling import HOUR
from windsight.operators.scores import CLASSIFIERS, SCORE_COLUMNS, latest_scores, reading_labels
from windsight.plans import monitoring, training
from windsight.session import new_run_folder, path_exists, written
from windsight.sources.tables import read_model_scores, read_readings

TRAIN_KEYS = ["is_synthetic", "reading_id", "_synthetic_id"]


def alert_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's contribution to every alert of the supervised run, so that crews know what to inspect."""
    alerts = training.supervised_maintenance_run(spark, data_dir)
    p = training.prepared(spark, data_dir)
    test, out = training.test_rows(p).select("reading_id", *p.features), None
    for name, model, trigger in (("RandomForest", training.fitted_forest(spark, p), "rf_trigger"),
                                 ("GBDT", training.fitted_boosting(spark, p), "gbdt_trigger")):
        fired = alerts.where(F.col(trigger) == 1).select(F.col("row_index").alias("reading_id"))
        found = feature_contributions(model, test.join(fired, "reading_id", "left_semi"), p.features, name)
        out = found if out is None else out.unionByName(found)
    return out.withColumnRenamed("reading_id", "row_index").select(
        "model", "row_index", "feature", "value", "contribution", "rank", "baseline", "output")


# Completing the scoring log --------------------------------------------------

COMPLETED_COLUMNS = ("reading_id", "model", "score", "label", "source")


def saved_classifiers(spark: SparkSession, data_dir: str, models_dir: str) -> dict[str, PipelineModel]:
    """The classifiers saved under ``models_dir``, by name; those that are missing are fitted and saved first."""
    fitted = {"RandomForest": training.fitted_forest, "GBDT": training.fitted_boosting}
    for name, fit in fitted.items():
        if not path_exists(spark, f"{models_dir}/{name}/metadata/_SUCCESS"):
            fit(spark, training.prepared(spark, data_dir)).write().save(f"{models_dir}/{name}")
    return {name: PipelineModel.load(f"{models_dir}/{name}") for name in fitted}


def filled_scores(models: dict[str, PipelineModel], usable: DataFrame, known: DataFrame) -> DataFrame:
    """A score from each model for the usable readings that ``known`` (``reading_id``, ``model``) lacks."""
    out = None
    for name, model in models.items():
        column = SCORE_COLUMNS[name]
        missing = usable.join(known.where(F.col("model") == name).select("reading_id"), "reading_id", "left_anti")
        part = classifiers.positive_probability(model, missing, column).select(
            "reading_id", F.lit(name).alias("model"), F.col(column).alias("score"), "label", F.lit("filled").alias("source"))
        out = part if out is None else out.unionByName(part)
    return out


def read_completed(spark: SparkSession, path: str) -> DataFrame:
    """The completed log: a logged score goes before a filled one, a later row before an earlier one."""
    rank = F.struct(F.col("source") == "log", "written")
    rows = spark.read.parquet(path).groupBy("reading_id", "model").agg(F.max_by(F.struct("score", "label", "source"), rank).alias("row"))
    return rows.select("reading_id", "model", "row.*")


def complete_log(spark: SparkSession, current: DataFrame, usable: DataFrame, models: dict[str, PipelineModel], path: str) -> int:
    """Bring the table under ``path`` up to date and return how many rows were added.

    ``current`` has the logged scores (``reading_id``, ``model``, ``score``,
    ``label``).  Only rows that the table doesn't show yet are appended, so a
    repeated or restarted run adds nothing twice.
    """
    rows = current.withColumn("source", F.lit("log")).select(*COMPLETED_COLUMNS)
    if path_exists(spark, path):
        shown = written(read_completed(spark, path), "completed-scores")
        rows = rows.join(shown.withColumnRenamed("score", "shown"), ["reading_id", "model", "label", "source"], "left").where(
            "NOT score <=> shown").select(*COMPLETED_COLUMNS)
        known = shown.select("reading_id", "model").unionByName(current.select("reading_id", "model"))
    else:
        known = current.select("reading_id", "model")
    added = written(rows.unionByName(filled_scores(models, usable, known)), "added-scores")
    count = added.count()
    if count:
        stamp = F.lit(_dt.datetime.now(_dt.timezone.utc).isoformat()).alias("written")
        added.select("*", stamp).write.mode("append").parquet(path)
    return count


def scoring_backfill_run(spark: SparkSession, data_dir: str, table_path: str | None = None, models_dir: str | None = None) -> DataFrame:
    """Current classifier scores, completed for every usable reading with saved and reloaded models.

    Quarantined readings are never filled.  Give ``table_path`` and
    ``models_dir`` to keep the table and the models from run to run.
    """
    table_path = table_path or new_run_folder(spark, "scoring-backfill")
    models = saved_classifiers(spark, data_dir, models_dir or new_run_folder(spark, "saved-classifiers"))
    readings = read_readings(spark, data_dir)
    current = written(latest_scores(read_model_scores(spark, data_dir), readings, models=CLASSIFIERS), "current-scores")
    complete_log(spark, current, prepare.usable(readings, keep=()), models, table_path)
    return read_completed(spark, table_path).select(*COMPLETED_COLUMNS)


# Testing the models month by month --------------------------------------------

def backtest_folds(counts: dict, min_rows: int = training.K_NEIGHBORS) -> list[tuple]:
    """(test month, tuning month) of every fold whose earlier months have over ``min_rows`` rows of both classes.

    ``counts`` has the rows of each (month, label).
    """
    months, folds = sorted({month for month, _ in counts}), []
    for tuning, test in zip(months[1:], months[2:]):
        before = defaultdict(int)
        for (month, label), n in counts.items():
            before[label] += n if month < tuning else 0
        if min(before[0], before[1]) > min_rows:
            folds.append((test, tuning))
    return folds


def _scored_fold(spark: SparkSession, rows: DataFrame, features: list[str], test, tuning, trees: int, preset: str) -> DataFrame:
    """Scores of the tuning and test month by models that know earlier rows only."""
    train = written(sampling.smote(rows.where(F.col("month") < tuning), features, training.K_NEIGHBORS, training.SEED), "fold-training-rows")
    later = rows.where(F.col("month").isin(tuning, test))
    parts = []
    for name, pipeline in (("RandomForest", classifiers.random_forest(features, trees=trees)), ("GBDT", classifiers.boosted_trees(features, preset))):
        scored = classifiers.positive_probability(classifiers.fit(pipeline, train, TRAIN_KEYS), later, "score")
        parts.append(scored.select(F.lit(test).alias("month"), F.lit(name).alias("model"), (F.col("month") == test).alias("tested"), "score", "label"))
    return written(parts[0].unionByName(parts[1]), "fold-scores")


def rolling_backtest_run(spark: SparkSession, data_dir: str, trees: int = classifiers.FOREST_TREES, preset: str = "shallow",
                         parallel_folds: int = 4) -> DataFrame:
    """How good next month's alerts are when models and thresholds come from the past only.

    Each month from the third on is a test month.  The month before it tunes the
    thresholds, and all earlier readings train.  ``parallel_folds`` are fitted
    at once, since small fits leave most of a cluster idle.
    """
    readings = read_readings(spark, data_dir)
    features = prepare.feature_columns(readings)
    rows = written(prepare.usable(readings, keep=("ts",)).withColumn("month", F.trunc(F.to_date("ts"), "month")).drop("ts"), "monthly-readings")
    counts = {(month, label): n for month, label, n in rows.groupBy("month", "label").count().collect()}
    folds = backtest_folds(counts)
    schema = ("month date, model string, train_rows long, tune_rows long, test_rows long, positives long, threshold double, precision double, "
              "recall double, f1 double, roc_auc double")
    if not folds:
        return spark.createDataFrame([], schema)
    fit = inheritable_thread_target(spark)(lambda fold: _scored_fold(spark, rows, features, *fold, trees, preset))
    with ThreadPool(min(parallel_folds, len(folds))) as pool:
        scored = pool.map(fit, folds)
    every = scored[0]
    for part in scored[1:]:
        every = every.unionByName(part)
    keys = ["month", "model"]
    tuned, tested = every.where("NOT tested"), every.where("tested")
    picks = picks_ops.best_f1(sweeps.probability_sweep(tuned, keys), keys).select(*keys, "threshold")
    metrics = sweeps.metrics_at_thresholds(tested, picks, keys, 1).select(*keys, "threshold", "precision", "recall", "f1")
    areas = curves.ranking_areas(tested, keys).select(*keys, "positives", "roc_auc")

    def total(chosen) -> int:
        return sum(n for (month, _), n in counts.items() if chosen(month))

    sizes = spark.createDataFrame([(test, total(lambda m: m < tuning), total(lambda m: m == tuning), total(lambda m: m == test)) for test, tuning in folds],
                                  "month date, train_rows long, tune_rows long, test_rows long")
    return metrics.join(areas, keys).join(sizes, "month").select(*[part.split()[0] for part in schema.split(", ")])


# Forecasting maintenance ---------------------------------------------------------

FORECAST_HOURS = 24
#: Values that a split may cut a feature at.  The history triples the features, and each node's statistics grow with both.
FORECAST_BINS = 32
#: Split statistics that each task of the forest holds at once; boosting is fitted beside it.
FORECAST_NODE_MEMORY_MB = 256
#: Stands for the hours since the previous reading where a turbine has none.
NO_HISTORY = -1.0


def forecast_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Usable readings of known turbines with their recent history and ``will_need``, and the names of the features."""
    readings = read_readings(spark, data_dir)
    need = forecast.will_need_maintenance(reading_labels(readings, extra=("Turbine_ID", "ts")), FORECAST_HOURS)
    history = monitoring.rolling_sensor_features(spark, data_dir, FORECAST_HOURS)
    rows = prepare.usable(readings, keep=("ts",)).drop("label").join(need, "reading_id").join(history, "reading_id")
    features = prepare.feature_columns(readings) + [c for c in history.columns if c != "reading_id"]
    return rows.fillna(NO_HISTORY, ["hours_since_previous"]), features


def maintenance_forecast_run(spark: SparkSession, data_dir: str, cutoff: _dt.datetime | None = None, trees: int = classifiers.FOREST_TREES,
                             preset: str = "shallow") -> DataFrame:
    """How likely each turbine needs maintenance within the next day, so that crews can plan ahead.

    The classifiers learn from readings at least a day older than ``cutoff``,
    whose outcome was known by then, and score every later reading.  By
    default four fifths of the readings lie before the cutoff.
    """
    rows, features = forecast_rows(spark, data_dir)
    rows = written(rows, "forecast-rows")
    if cutoff is None:
        until = forecast.time_at_share(rows, F.col("at"), 80)
    else:
        until = spark.range(1).select(wall_micros(F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz"))).first()[0]
    schema = "model string, reading_id long, turbine string, ts timestamp_ntz, will_need int, prob double"
    train = rows.where(F.col("at") <= (until or 0) - FORECAST_HOURS * HOUR).withColumn("label", F.col("will_need"))
    if train.select("label").distinct().count() < 2:
        return spark.createDataFrame([], schema)
    later = rows.where(F.col("at") > until)

    def scored(name: str) -> DataFrame:
        if name == "RandomForest":
            pipeline = classifiers.random_forest(features, trees=trees, bins=FORECAST_BINS, node_memory_mb=FORECAST_NODE_MEMORY_MB)
        else:
            pipeline = classifiers.boosted_trees(features, preset)
        found = classifiers.positive_probability(classifiers.fit(pipeline, train, ["reading_id"]), later, "prob")
        return found.select(F.lit(name).alias("model"), "reading_id", "turbine", "ts", "will_need", "prob")

    with ThreadPool(len(CLASSIFIERS)) as pool:
        forest, boosting = pool.map(inheritable_thread_target(spark)(scored), ("RandomForest", "GBDT"))
    return forest.unionByName(boosting)
