"""Training jobs: the stratified hold-out, neighbours and SMOTE, the two
classifiers, the two anomaly detectors, and the whole supervised and
detector runs with their exports.

Fitted models and the split are kept per Spark application and input files, so
several jobs in one session reuse one fit (a fit is by far the most
expensive step).  Nothing else is kept between calls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsight.functions.text import format_generated_at
from windsight.operators import alerts as alert_ops
from windsight.operators import classifiers, curves, leaderboards, neighbors, prepare, sampling, sweeps
from windsight.operators import thresholds as picks_ops
from windsight.operators.isolation_forest import fit_isolation_forest, score_isolation_forest
from windsight.operators.one_class_svm import (fit_one_class_svm, kernel_parameters,
                                               score_one_class_svm)
from windsight.session import input_state, new_run_folder, shared_root, written
from windsight.sources.csv_io import write_result
from windsight.sources.csv_readings import read_numbered_readings
from windsight.sources.tables import READINGS, read_readings, table_path

TEST_SIZE = 0.2
SEED = 42
K_NEIGHBORS = 5
CONTAMINATION = 0.05


@dataclass
class Prepared:
    """Usable readings with their split, and fitted models, for one input."""
    features: list
    split: DataFrame
    state: tuple  # the input's files when it was split
    models: dict = field(default_factory=dict)


_PREPARED: dict = {}


def _key(spark: SparkSession, data_dir: str, *params) -> tuple:
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), *params)


def usable_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list]:
    """Curated readings with no bad feature, and the feature names."""
    readings = read_readings(spark, data_dir)
    features = prepare.feature_columns(readings)
    return prepare.usable(readings, keep=("Turbine_ID",)), features


def prepared(spark: SparkSession, data_dir: str, test_size: float = TEST_SIZE,
             seed: int = SEED) -> Prepared:
    """The usable readings split into train and test, anew when the input's files change."""
    key = _key(spark, data_dir, test_size, seed)
    state = input_state(spark, table_path(data_dir, READINGS))
    if key not in _PREPARED or _PREPARED[key].state != state:
        shared_root(spark)
        usable, features = usable_readings(spark, data_dir)
        split = sampling.stratified_split(usable, test_size, seed)
        _PREPARED[key] = Prepared(features=features, split=split, state=state)
    return _PREPARED[key]


def prepared_readings(readings: DataFrame) -> Prepared:
    """A split of readings that come from elsewhere than the tables; kept by the caller alone."""
    shared_root(readings.sparkSession)
    split = sampling.stratified_split(prepare.usable(readings), TEST_SIZE, SEED)
    return Prepared(features=prepare.feature_columns(readings), split=split, state=())


def train_rows(p: Prepared) -> DataFrame:
    """Rows of the training split."""
    return p.split.filter(F.col("split") == "train")


def test_rows(p: Prepared) -> DataFrame:
    """Rows of the held-out split."""
    return p.split.filter(F.col("split") == "test")


def resampled(spark: SparkSession, p: Prepared, k: int = K_NEIGHBORS, seed: int = SEED) -> DataFrame:
    """Training rows plus SMOTE rows, written once for the prepared input."""
    name = ("smote", k, seed)
    if name not in p.models:
        out = sampling.smote(train_rows(p), p.features, k, seed)
        p.models[name] = written(out, "training-rows")
    return p.models[name]


def fitted_forest(spark: SparkSession, p: Prepared, trees: int = classifiers.FOREST_TREES):
    """The random forest fitted on training plus SMOTE rows (fitted once per input)."""
    name = ("forest", trees)
    if name not in p.models:
        train = resampled(spark, p)
        p.models[name] = classifiers.fit(classifiers.random_forest(p.features, trees=trees),
                                         train, ["is_synthetic", "reading_id", "_synthetic_id"])
    return p.models[name]


def fitted_boosting(spark: SparkSession, p: Prepared, preset: str = "shallow"):
    """Boosted trees fitted on training plus SMOTE rows with a preset (fitted once per input)."""
    name = ("boosting", preset)
    if name not in p.models:
        train = resampled(spark, p)
        p.models[name] = classifiers.fit(classifiers.boosted_trees(p.features, preset),
                                         train, ["is_synthetic", "reading_id", "_synthetic_id"])
    return p.models[name]


def healthy_train(p: Prepared) -> DataFrame:
    """Label-0 rows of the original training split (never SMOTE rows)."""
    return train_rows(p).filter(F.col("label") == 0)


def fitted_isolation_forest(spark: SparkSession, p: Prepared, trees: int = 300):
    """The isolation forest fitted on healthy training rows (fitted once per input)."""
    name = ("isolation_forest", trees)
    if name not in p.models:
        p.models[name] = fit_isolation_forest(healthy_train(p), p.features, trees=trees, seed=SEED)
    return p.models[name]


def fitted_one_class_svm(spark: SparkSession, p: Prepared,
                         contamination: float = CONTAMINATION):
    """The one-class SVM fitted on healthy training rows (fitted once per input)."""
    name = ("one_class_svm", contamination)
    if name not in p.models:
        p.models[name] = fit_one_class_svm(healthy_train(p), p.features, contamination,
                                           seed=SEED)
    return p.models[name]


# Jobs of (spark, data_dir) -------------------------------------------------

def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable reading assigned to train or test, exact test counts per class."""
    return prepared(spark, data_dir).split.select("reading_id", "label", "split")


def label_counts_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per class in the full, train, test and resampled sets."""
    usable, _ = usable_readings(spark, data_dir)
    return sampling.split_label_counts(sampling.stratified_split(usable.select("reading_id", "label"), TEST_SIZE, SEED))


def minority_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five exact nearest minority readings of every minority reading."""
    usable, features = usable_readings(spark, data_dir)
    minority = usable.filter(F.col("label") == 1)
    return neighbors.nearest_neighbors(minority, features, K_NEIGHBORS)


def approx_minority_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest minority neighbours (cells under several rotations), for large sets."""
    usable, features = usable_readings(spark, data_dir)
    minority = usable.filter(F.col("label") == 1)
    return neighbors.approximate_neighbors(minority, features, K_NEIGHBORS)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows until both classes have the majority's count."""
    p = prepared(spark, data_dir)
    return resampled(spark, p).select("reading_id", "is_synthetic", "label", *p.features)


def random_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings with the forest's maintenance probability."""
    p = prepared(spark, data_dir)
    model = fitted_forest(spark, p)
    scored = classifiers.positive_probability(model, test_rows(p), "prob_rf")
    return scored.select("reading_id", "label", "prob_rf")


def boosted_trees_scores(spark: SparkSession, data_dir: str, preset: str = "shallow") -> DataFrame:
    """Held-out readings with the boosted trees' maintenance probability."""
    p = prepared(spark, data_dir)
    model = fitted_boosting(spark, p, preset)
    scored = classifiers.positive_probability(model, test_rows(p), "prob_gbdt")
    return scored.select("reading_id", "label", "prob_gbdt")


def margin_classifier_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of a classifier that yields margins: held-out readings with margin, the margin
    rescaled to a probability, the best-F1 threshold over those, and whether it is reached."""
    p = prepared(spark, data_dir)
    train = resampled(spark, p)
    model = classifiers.fit(classifiers.linear_margin(p.features), train, ["is_synthetic", "reading_id", "_synthetic_id"])
    scored = written(classifiers.with_margin(model, test_rows(p), "margin").select("reading_id", "label", "margin"), "margins")
    scored = classifiers.rescale(scored, "margin", "prob")
    sweep = sweeps.probability_sweep(_long_scores(scored, {"LinearSVM": "prob"}))
    threshold = picks_ops.best_f1(sweep).first()["threshold"]
    return scored.withColumn("threshold", F.lit(threshold)).withColumn("alert", (F.col("prob") >= threshold).cast("int"))


def feature_importance_top15(spark: SparkSession, data_dir: str, top_k: int = 15) -> DataFrame:
    """The top sensors of each fitted classifier by impurity importance."""
    p = prepared(spark, data_dir)
    rf = classifiers.importances(fitted_forest(spark, p), p.features, "RandomForest", spark, top_k)
    gb = classifiers.importances(fitted_boosting(spark, p), p.features, "GBDT", spark, top_k)
    return rf.unionByName(gb)


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings with their isolation-forest anomaly score."""
    p = prepared(spark, data_dir)
    model = fitted_isolation_forest(spark, p)
    rows = test_rows(p).select("reading_id", "label", *p.features)
    return score_isolation_forest(model, rows).select("reading_id", "label", "iso_score")


def one_class_svm_parameters(spark: SparkSession, data_dir: str,
                             contamination: float = CONTAMINATION) -> DataFrame:
    """Kernel width and outlier share of the one-class boundary for the healthy readings."""
    usable, features = usable_readings(spark, data_dir)
    return kernel_parameters(usable.filter(F.col("label") == 0), features, contamination)


def one_class_svm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out readings with their one-class SVM score (positive outside the boundary)."""
    p = prepared(spark, data_dir)
    model = fitted_one_class_svm(spark, p)
    rows = test_rows(p).select("reading_id", "label", *p.features)
    return score_one_class_svm(model, rows).select("reading_id", "label", "ocsvm_score")


# Whole runs -----------------------------------------------------------------

def _asset(rows: DataFrame) -> list[str]:
    return [c for c in ("Turbine_ID",) if c in rows.columns]


def _long_scores(wide: DataFrame, columns: dict) -> DataFrame:
    """(model, reading_id, score, label, Turbine_ID if known) from one score column per model."""
    parts = [wide.select(F.lit(m).alias("model"), "reading_id", F.col(c).alias("score"), "label", *_asset(wide))
             for m, c in columns.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _export_summary(summary: DataFrame, path: str) -> None:
    renamed = summary.select(*[F.col(c).alias(picks_ops.export_column(c))
                               for c in summary.columns])
    write_result(renamed, path, single_file=True)


def supervised_maintenance_run(spark: SparkSession, data_dir: str, policy: str = "best_f1",
                               min_precision: float = 0.5, preset: str = "shallow",
                               out_dir: str | None = None) -> DataFrame:
    """Quarantine, split, SMOTE, both classifiers, sweeps, picks, leaderboard, alerts
    and importances; returns the combined alert table over test rows."""
    out_dir = out_dir or new_run_folder(spark, "supervised-run")
    write_result(prepare.quarantine_list(read_readings(spark, data_dir)), f"{out_dir}/quarantined_readings")
    return _maintenance_alerts(spark, prepared(spark, data_dir), policy, min_precision, preset, out_dir)


def csv_maintenance_run(spark: SparkSession, csv_path: str, policy: str = "best_f1", min_precision: float = 0.5,
                        preset: str = "shallow", out_dir: str | None = None, generated_at=None) -> DataFrame:
    """The supervised run over a plain CSV export of readings, which need not hold a
    reading identity or Turbine_ID: rows are known by their position in the file.

    Also writes one message per alert when the file names the turbines.
    """
    out_dir = out_dir or new_run_folder(spark, "csv-run")
    readings = read_numbered_readings(spark, csv_path)
    write_result(prepare.quarantine_list(readings), f"{out_dir}/quarantined_readings")
    alerts = _maintenance_alerts(spark, prepared_readings(readings), policy, min_precision, preset, out_dir)
    if "Turbine_ID" in alerts.columns:
        messages = alert_ops.alert_messages(alerts, format_generated_at(generated_at))
        write_result(messages, f"{out_dir}/sms_alert_recipients")
    return alerts


def _maintenance_alerts(spark: SparkSession, p: Prepared, policy: str, min_precision: float, preset: str,
                        out_dir: str) -> DataFrame:
    """Fit both classifiers, score the held-out readings and write every export."""
    write_result(sampling.split_label_counts(p.split), f"{out_dir}/label_counts", True)
    forest, boosting = fitted_forest(spark, p), fitted_boosting(spark, p, preset)
    asset = _asset(p.split)
    test = test_rows(p).select("reading_id", "label", *asset, *p.features)
    scored = classifiers.positive_probability(forest, test, "prob_rf")
    scored = classifiers.positive_probability(boosting, scored, "prob_gbdt")
    # score once into a table of the run; every export reads it back
    wide = spark.read.parquet(_persist_table(
        scored.select("reading_id", "label", *asset, "prob_rf", "prob_gbdt"),
        f"{out_dir}/scored_test_rows"))
    long = _long_scores(wide, {"RandomForest": "prob_rf", "GBDT": "prob_gbdt"})
    sweep = written(sweeps.probability_sweep(long), "sweep")
    for model, name in (("RandomForest", "rf"), ("GBDT", "gbdt")):
        write_result(sweep.filter(F.col("model") == model).orderBy("grid_index")
                     .select("threshold", "accuracy", "precision", "recall", "f1"),
                     f"{out_dir}/threshold_sweep_{name}", True)
    _export_summary(picks_ops.threshold_summary(sweep), f"{out_dir}/top_thresholds_supervised")
    areas = curves.ranking_areas(long)
    write_result(leaderboards.classifier_leaderboard(long, sweep, areas),
                 f"{out_dir}/results_balanced_thresholds", True)
    chosen = alert_ops.picks_by_model(picks_ops.alert_thresholds(sweep, policy, min_precision))
    table = spark.createDataFrame([(m, float(t), pol) for m, (t, pol) in chosen.items()],
                                  "model string, threshold double, policy string")
    per_model = alert_ops.model_alerts(long, table)
    for model, name in (("RandomForest", "RF"), ("GBDT", "GBDT")):
        write_result(per_model.filter(F.col("model") == model)
                     .select("predicted_prob", "predicted_label", "true_label", *asset),
                     f"{out_dir}/supervised_alerts_{name}")
    combined = alert_ops.combined_alerts(wide, chosen["RandomForest"], chosen["GBDT"])
    write_result(combined, f"{out_dir}/supervised_alerts_union")
    imps = classifiers.importances(forest, p.features, "RandomForest", spark).unionByName(
        classifiers.importances(boosting, p.features, "GBDT", spark))
    write_result(imps, f"{out_dir}/feature_importance_top15", True)
    return spark.read.parquet(_persist_table(combined, f"{out_dir}/combined_alerts_table"))


def _persist_table(df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def anomaly_detection_run(spark: SparkSession, data_dir: str,
                          contamination: float = CONTAMINATION,
                          out_dir: str | None = None) -> DataFrame:
    """Both detectors fitted on healthy training rows, test rows scored,
    sweeps, picks, leaderboard, top anomalies and the score table exported;
    returns the score table."""
    out_dir = out_dir or new_run_folder(spark, "anomaly-run")
    p = prepared(spark, data_dir)
    iso = fitted_isolation_forest(spark, p)
    svm = fitted_one_class_svm(spark, p, contamination)
    test = test_rows(p).select("reading_id", "label", "Turbine_ID", *p.features)
    scored = score_one_class_svm(svm, score_isolation_forest(iso, test))
    table_path = _persist_table(
        scored.select("reading_id", "label", "Turbine_ID", "iso_score", "ocsvm_score"),
        f"{out_dir}/scored_test_rows")
    wide = spark.read.parquet(table_path)
    long = _long_scores(wide, {"IsolationForest": "iso_score", "OneClassSVM": "ocsvm_score"})
    sweep = written(sweeps.score_sweep(long), "sweep")
    for model in ("IsolationForest", "OneClassSVM"):
        write_result(sweep.filter(F.col("model") == model).orderBy("grid_index")
                     .select("threshold", "accuracy", "precision", "recall", "f1"),
                     f"{out_dir}/anomaly_threshold_sweep_{model}", True)
    _export_summary(picks_ops.threshold_summary(sweep), f"{out_dir}/top_thresholds_anomaly")
    write_result(leaderboards.detector_leaderboard(sweep, curves.ranking_areas(long)),
                 f"{out_dir}/anomaly_results", True)
    rank = Window.partitionBy("model").orderBy(F.col("score").desc(), "reading_id")
    top = long.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= 50)
    for model in ("IsolationForest", "OneClassSVM"):
        write_result(top.filter(F.col("model") == model).orderBy("rank")
                     .select(F.col("reading_id").alias("row_index"), "score",
                             F.col("label").alias("true_label"), "Turbine_ID"),
                     f"{out_dir}/top_anomalies_{model}", True)
    result = wide.select(F.col("reading_id").alias("row_index"),
                         F.col("label").alias("true_label"), "iso_score", "ocsvm_score",
                         "Turbine_ID").orderBy(F.col("iso_score").desc(), "row_index")
    write_result(result, f"{out_dir}/anomaly_scores_test")
    return result

