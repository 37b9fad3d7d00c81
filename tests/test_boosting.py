"""Boosted trees grown from sums over blocks of rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from windsight.operators import boosting, classifiers
from windsight.operators.curves import ranking_areas


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up readings: the label follows two features, with some noise."""
    made = spark.range(3000).select(F.col("id").alias("reading_id"), *[(F.xxhash64("id", F.lit(f)) % 90_000 / 500.0).alias(f) for f in "abc"])
    noise = F.xxhash64("reading_id", F.lit(1)) % 50
    return made.withColumn("label", (F.col("a") + F.abs("b") + noise > 60).cast("int"))


def test_trees_are_those_of_least_squares_boosting_on_the_gradient(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "KEPT_AFTER", 4)
    monkeypatch.setattr(classifiers, "PARTITION_ROWS", 700)
    pipeline = classifiers.boosted_trees(["a", "b", "c"], maxIter=10)
    ours, mllib = classifiers.fit(pipeline, rows, ["reading_id"]), pipeline.fit(rows)
    both = classifiers.positive_probability(ours, classifiers.positive_probability(mllib, rows, "expected"), "found")
    assert both.where("abs(expected - found) > 1e-6").count() == 0
    assert np.allclose(ours.stages[-1].featureImportances.toArray(), mllib.stages[-1].featureImportances.toArray(), atol=1e-6)
    assert ours.stages[-1].getNumTrees == 10 and ours.stages[-1].getMaxIter() == 10


def test_sampled_rows_and_features_give_the_same_model_again(rows):
    known, later = rows.where("reading_id % 4 > 0"), rows.where("reading_id % 4 = 0")
    pipeline = classifiers.boosted_trees(["a", "b", "c"], "deep", maxIter=15)
    model, again = (classifiers.fit(pipeline, part, ["reading_id"]) for part in (known, known.repartition(5)))
    scored = classifiers.positive_probability(model, later, "score").select(F.lit("m").alias("model"), "score", "label")
    assert ranking_areas(scored).first().roc_auc > 0.95
    first, second = (m.stages[-1].toDebugString.split("\n")[1:] for m in (model, again))
    assert first == second


def test_a_tree_takes_one_pass_for_each_level(spark, rows):
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext
    context.setJobGroup("boosting", "")
    classifiers.fit(classifiers.boosted_trees(["a", "b", "c"], maxIter=20), rows, ["reading_id"])
    few = len(tracker.getJobIdsForGroup("boosting"))
    context.setJobGroup("more boosting", "")
    classifiers.fit(classifiers.boosted_trees(["a", "b", "c"], maxIter=40), rows, ["reading_id"])
    assert len(tracker.getJobIdsForGroup("more boosting")) - few <= 20 * 3 + 2
    context.setLocalProperty("spark.jobGroup.id", None)
