"""Explanations, the completed scoring log and the monthly backtest."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from windsight.operators import classifiers
from windsight.operators.curves import ranking_areas
from windsight.plans import model_runs, training

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up readings whose label follows two of three features."""
    draw = np.random.RandomState(2)
    values = draw.rand(600, 3)
    labels = (values[:, 0] + 0.5 * values[:, 1] > 0.8).astype(int)
    return spark.createDataFrame([(i, *map(float, v), int(y)) for i, (v, y) in enumerate(zip(values, labels))],
                                 "reading_id long, a double, b double, c double, label int")


@pytest.fixture(scope="module")
def models(rows):
    return {"RandomForest": classifiers.fit(classifiers.random_forest(FEATURES, trees=7, depth=6), rows, ["reading_id"]),
            "GBDT": classifiers.fit(classifiers.boosted_trees(FEATURES, maxIter=6), rows, ["reading_id"])}


def test_the_log_is_completed_once_and_kept_up_to_date(spark, rows, models, tmp_path):
    path = f"{tmp_path}/log"
    for name, model in models.items():
        model.write().save(f"{tmp_path}/models/{name}")
    reloaded = model_runs.saved_classifiers(spark, "unused", f"{tmp_path}/models")
    logged = rows.where("reading_id < 100").select("reading_id", F.lit("GBDT").alias("model"), F.lit(0.25).alias("score"), "label")
    quarantined = spark.createDataFrame([(9999, "RandomForest", 0.5, 0)], logged.schema)
    assert model_runs.complete_log(spark, logged.unionByName(quarantined), rows, reloaded, path) == 1201
    first = model_runs.read_completed(spark, path)
    assert first.count() == first.select("reading_id", "model").distinct().count() == 1201
    expected = classifiers.positive_probability(models["RandomForest"], rows, "p").select("reading_id", "p")
    filled = first.where("source = 'filled' AND model = 'RandomForest'").join(expected, "reading_id")
    assert filled.count() == 600 and filled.where("score != p").isEmpty()

    # Nothing is new for a second run, nor for one that reads the result as its log.
    before = sorted(map(tuple, first.collect()))
    assert model_runs.complete_log(spark, logged.unionByName(quarantined), rows, reloaded, path) == 0
    assert sorted(map(tuple, model_runs.read_completed(spark, path).collect())) == before
    own = model_runs.read_completed(spark, path).drop("source")
    assert model_runs.filled_scores(reloaded, rows, own).isEmpty()

    # A score that is logged later takes the place of the filled one.
    late = spark.createDataFrame([(300, "GBDT", 0.75, 1)], logged.schema)
    assert model_runs.complete_log(spark, logged.unionByName(quarantined).unionByName(late), rows, reloaded, path) == 1
    after = model_runs.read_completed(spark, path)
    assert after.count() == 1201 and tuple(after.where("reading_id = 300 AND model = 'GBDT'").first())[2:] == (0.75, 1, "log")


def test_jobs_on_the_tables_keep_their_laws(spark, sf0001):
    """Both jobs with the models of the supervised run, which the session fits once."""
    explained = model_runs.alert_explanations(spark, sf0001).toPandas()
    features = training.prepared(spark, sf0001).features
    sums = explained.groupby(["model", "row_index"]).agg(n=("feature", "size"), given=("contribution", "sum"), base=("baseline", "first"), out=("output", "first"))
    assert len(sums) and (sums.n == len(features)).all() and np.allclose(sums.given + sums.base, sums.out, atol=1e-6)

    completed = model_runs.scoring_backfill_run(spark, sf0001)
    assert completed.count() == completed.select("reading_id", "model").distinct().count()
    filled = completed.where("source = 'filled'")
    assert filled.where("score NOT BETWEEN 0 AND 1").isEmpty()
    areas = {r.model: r.roc_auc for r in ranking_areas(filled.select("model", "score", "label")).collect()}
    assert min(areas.values()) >= 0.85 and len(areas) == 2


def test_folds_train_on_rows_before_the_tuning_month_only():
    months = [dt.date(2026, m, 1) for m in (1, 2, 4, 5, 6)]
    counts = {(m, label): n for m, few in zip(months, (3, 3, 9, 9, 9)) for label, n in ((0, 100), (1, few))}
    assert model_runs.backtest_folds(counts) == [(months[3], months[2]), (months[4], months[3])]
    assert model_runs.backtest_folds({(months[0], 0): 5}) == model_runs.backtest_folds({}) == []


def test_backtest_tunes_and_tests_on_later_months(spark, sf0001, monkeypatch):
    seen, smote = [], model_runs.sampling.smote

    def watched(train, *rest):
        seen.append(train.agg(F.max("month")).first()[0])
        return smote(train, *rest)

    monkeypatch.setattr(model_runs.sampling, "smote", watched)
    monkeypatch.setitem(classifiers.BOOSTING_PRESETS, "short", dict(classifiers.BOOSTING_PRESETS["shallow"], maxIter=5))
    found = model_runs.rolling_backtest_run(spark, sf0001, trees=10, preset="short").toPandas()
    assert sorted(found.model.unique()) == ["GBDT", "RandomForest"] and len(found) == 2 * len(seen) > 0
    tuning = [(m.replace(day=1) - dt.timedelta(days=1)).replace(day=1) for m in found.month.unique()]
    assert sorted(seen) == sorted((t - dt.timedelta(days=1)).replace(day=1) for t in tuning)
    assert (found.roc_auc.dropna() > 0.6).all() and found.threshold.between(0.05, 0.95).all() and (found.positives <= found.test_rows).all()
