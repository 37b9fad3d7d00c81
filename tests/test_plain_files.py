"""From a plain CSV export to alerts and messages, and classifiers without probabilities."""

import functools

import duckdb
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from windsight.operators import classifiers
from windsight.operators.curves import ranking_areas
from windsight.plans import evaluation, training


@pytest.fixture
def small_models(monkeypatch):
    monkeypatch.setattr(training, "fitted_forest", functools.partial(training.fitted_forest, trees=10))
    monkeypatch.setitem(classifiers.BOOSTING_PRESETS, "shallow", {**classifiers.BOOSTING_PRESETS["shallow"], "maxIter": 5})


def _export(data_dir, path, without):
    duckdb.sql(f"""COPY (SELECT DISTINCT ON (reading_id) * EXCLUDE ({without})
                         FROM read_parquet('{data_dir}/readings.parquet') ORDER BY reading_id)
                   TO '{path}' (HEADER, NULLSTR 'NA')""")
    return str(path)


def test_csv_run_with_and_without_turbines(spark, sf0001, tmp_path, small_models):
    named = training.csv_maintenance_run(spark, _export(sf0001, tmp_path / "a.csv", "reading_id"), out_dir=f"{tmp_path}/a")
    plain = training.csv_maintenance_run(spark, _export(sf0001, tmp_path / "b.csv", "reading_id, Turbine_ID"), out_dir=f"{tmp_path}/b")
    assert "Turbine_ID" not in plain.columns
    found = named.toPandas().sort_values("row_index", ignore_index=True)
    assert len(found) and found.drop(columns="Turbine_ID").equals(plain.toPandas().sort_values("row_index", ignore_index=True))
    rows = duckdb.sql(f"""SELECT DISTINCT ON (reading_id) reading_id, Turbine_ID
                          FROM read_parquet('{sf0001}/readings.parquet') ORDER BY reading_id""").df()
    assert found["Turbine_ID"].fillna("").tolist() == rows["Turbine_ID"].fillna("").iloc[found["row_index"]].tolist()
    messages = spark.read.option("header", True).option("multiLine", True).csv(f"{tmp_path}/a/sms_alert_recipients")
    assert messages.count() == len(found)
    assert not (tmp_path / "b" / "sms_alert_recipients").exists()


def test_margins_become_probabilities(spark, sf0001):
    rows = training.margin_classifier_run(spark, sf0001)
    pdf = rows.toPandas().sort_values("margin")
    assert set(pdf["reading_id"]) == {r[0] for r in training.stratified_holdout_split(spark, sf0001).where("split = 'test'").select("reading_id").collect()}
    assert pdf["prob"].is_monotonic_increasing and pdf["prob"].between(0, 1).all()
    assert ((pdf["prob"] >= pdf["threshold"]) == (pdf["alert"] == 1)).all()
    areas = ranking_areas(rows.select(F.lit("m").alias("model"), "reading_id", F.col("prob").alias("score"), "label"))
    assert areas.first()["roc_auc"] >= 0.85


def test_probability_of_models_with_margins_or_predictions_only(spark):
    rows = spark.createDataFrame([(i, float(i), int(i > 5)) for i in range(12)], "reading_id long, a double, label int")
    model = Pipeline(stages=[classifiers.assembler(["a"]), LinearSVC(featuresCol=classifiers.FEATURES_COL)]).fit(rows)
    by_margin = [r["p"] for r in classifiers.positive_probability(model, rows, "p").orderBy("a").collect()]
    assert by_margin == sorted(by_margin) and by_margin[0] == 0 and by_margin[-1] == pytest.approx(1)
    model.stages[-1].setRawPredictionCol("")
    assert {r["p"] for r in classifiers.positive_probability(model, rows, "p").collect()} == {0.0, 1.0}


def test_report_tables(spark, sf0001, tmp_path):
    picks = evaluation.report_tables_run(spark, sf0001, out_dir=str(tmp_path)).toPandas().set_index("model")
    exact = evaluation.top_threshold_summary(spark, sf0001).toPandas().set_index("model")
    assert picks.loc[["RandomForest", "GBDT"], "section"].eq("supervised").all()
    assert picks.drop(index=["RandomForest", "GBDT"])["section"].eq("anomaly").all()
    assert (picks[exact.columns] - exact).abs().max().max() <= 0.5001e-4
    top = spark.read.option("header", True).csv(f"{tmp_path}/top_anomalies").groupBy("model").count().collect()
    assert {r["count"] for r in top} == {20}
