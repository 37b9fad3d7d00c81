"""The maintenance forecast: its label, its cutoff and what the models may know."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from windsight.operators import classifiers
from windsight.operators.curves import ranking_areas
from windsight.plans import model_runs

START = dt.datetime(2026, 1, 1)
DAY = dt.timedelta(days=1)


def test_forecast_learns_from_the_past_only(spark, sf001, monkeypatch):
    seen, fit = [], classifiers.fit

    def watched(pipeline, train, keys):
        seen.append(train.agg(F.max("ts")).first()[0])
        return fit(pipeline, train, keys)

    monkeypatch.setattr(classifiers, "fit", watched)
    monkeypatch.setitem(classifiers.BOOSTING_PRESETS, "short", dict(classifiers.BOOSTING_PRESETS["shallow"], maxIter=10))
    cutoff = dt.datetime(2026, 5, 20)
    found = model_runs.maintenance_forecast_run(spark, sf001, cutoff, trees=20, preset="short").cache()
    assert len(seen) == 2 and max(seen) <= cutoff - DAY
    assert found.agg(F.min("ts")).first()[0] > cutoff
    assert found.count() == found.select("model", "reading_id").distinct().count() > 0
    areas = ranking_areas(found.where("will_need IS NOT NULL").select("model", F.col("prob").alias("score"), F.col("will_need").alias("label")), ["model"])
    areas = {r.model: (r.positives, r.roc_auc) for r in areas.collect()}
    assert set(areas) == {"RandomForest", "GBDT"} and all(area >= 0.8 for positives, area in areas.values() if positives >= 1000)
    found.unpersist()
