"""Whole supervised and detector runs on the smallest tables: their laws."""

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from windsight.functions.grids import probability_grid
from windsight.operators.curves import ranking_areas
from windsight.plans import training


@pytest.fixture(scope="module")
def runs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="windsight-runs-")
    sup = training.supervised_maintenance_run(spark, sf0001, out_dir=f"{out}/sup").toPandas()
    det = training.anomaly_detection_run(spark, sf0001, out_dir=f"{out}/det").toPandas()
    split = training.stratified_holdout_split(spark, sf0001).toPandas()
    return sup, det, split, out


def test_supervised_run_laws(runs):
    sup, _, split, out = runs
    test_ids = set(split.loc[split.split == "test", "reading_id"])
    assert set(sup["row_index"]) <= test_ids and sup["row_index"].is_unique
    assert ((sup["rf_trigger"] == 1) | (sup["gbdt_trigger"] == 1)).all()
    assert ((sup["prob_rf"] >= sup["rf_threshold_used"]).astype(int) == sup["rf_trigger"]).all()
    assert ((sup["prob_gbdt"] >= sup["gbdt_threshold_used"]).astype(int) == sup["gbdt_trigger"]).all()
    grid = set(probability_grid())
    assert set(sup["rf_threshold_used"]) <= grid and set(sup["gbdt_threshold_used"]) <= grid
    for name in ("label_counts", "threshold_sweep_rf", "threshold_sweep_gbdt",
                 "top_thresholds_supervised", "results_balanced_thresholds",
                 "supervised_alerts_RF", "supervised_alerts_GBDT", "supervised_alerts_union",
                 "feature_importance_top15"):
        assert glob.glob(f"{out}/sup/{name}/*.csv"), name


def test_detector_run_laws(spark, runs):
    _, det, split, out = runs
    test_ids = set(split.loc[split.split == "test", "reading_id"])
    assert set(det["row_index"]) == test_ids and det["row_index"].is_unique
    assert ((det["iso_score"] > 0) & (det["iso_score"] <= 1)).all()
    ordered = det.sort_values(["iso_score", "row_index"], ascending=[False, True])
    assert list(ordered["row_index"]) == list(det["row_index"])
    scored = spark.createDataFrame(det.rename(columns={"true_label": "label"}))
    iso = ranking_areas(scored.select(F.lit("iso").alias("model"),
                                      F.col("iso_score").alias("score"), "label")).first()
    assert iso["roc_auc"] > 0.6
    for name in ("anomaly_threshold_sweep_IsolationForest", "top_thresholds_anomaly",
                 "anomaly_results", "top_anomalies_OneClassSVM", "anomaly_scores_test"):
        assert glob.glob(f"{out}/det/{name}/*.csv"), name
