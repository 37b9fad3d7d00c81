"""Isolation forest and one-class SVM: planted outliers rank first, the
SVM's outside share follows nu, kernel parameters follow their formulas."""

import numpy as np
import pandas as pd
import pytest

from windsight.operators.isolation_forest import fit_isolation_forest, score_isolation_forest
from windsight.operators.one_class_svm import (_newton, fit_one_class_svm, hinge_sums, kernel_parameters,
                                               score_one_class_svm)

FEATURES = ["a", "b", "c", "d"]


@pytest.fixture(scope="module")
def cluster(spark):
    rng = np.random.default_rng(0)
    train = pd.DataFrame(rng.normal(0, 1, size=(2000, 4)), columns=FEATURES)
    train.insert(0, "reading_id", np.arange(2000, dtype="int64"))
    test = pd.DataFrame(np.vstack([rng.normal(0, 1, size=(200, 4)),
                                   rng.normal(0, 1, size=(5, 4)) + 12.0]), columns=FEATURES)
    test.insert(0, "reading_id", np.arange(10_000, 10_205, dtype="int64"))
    return spark.createDataFrame(train), spark.createDataFrame(test)


def test_isolation_forest_ranks_planted_outliers_first(cluster):
    train, test = cluster
    model = fit_isolation_forest(train, FEATURES, trees=100, seed=42)
    scored = score_isolation_forest(model, test).toPandas().sort_values("iso_score", ascending=False)
    assert set(scored["reading_id"].head(5)) == set(range(10_200, 10_205))
    assert ((scored["iso_score"] > 0) & (scored["iso_score"] <= 1)).all()


def test_one_class_svm_outliers_and_outside_share(cluster):
    train, test = cluster
    model = fit_one_class_svm(train, FEATURES, contamination=0.1, landmarks=128, seed=42)
    scored = score_one_class_svm(model, test).toPandas().sort_values("ocsvm_score", ascending=False)
    assert set(scored["reading_id"].head(5)) == set(range(10_200, 10_205))
    assert (scored["ocsvm_score"].head(5) > 0).all()
    share = (score_one_class_svm(model, train).toPandas()["ocsvm_score"] > 0).mean()
    assert abs(share - 0.1) <= 0.02


def test_kernel_parameters(spark, cluster):
    train, _ = cluster
    row = kernel_parameters(train, FEATURES, 0.001).first()
    values = train.toPandas()[FEATURES].to_numpy()
    assert row["pooled_variance"] == pytest.approx(values.var(), rel=1e-9)
    assert row["gamma"] == pytest.approx(1.0 / (4 * values.var()), rel=1e-9)
    assert row["nu"] == 0.01 and row["rows"] == 2000 and row["features"] == 4
    assert kernel_parameters(train, FEATURES, 0.5).first()["nu"] == 0.49


def test_one_class_svm_takes_few_passes_over_the_rows(spark, cluster):
    train, _ = cluster
    spark.sparkContext.setJobGroup("one-class fit", "")
    fit_one_class_svm(train, FEATURES, contamination=0.1, landmarks=64, seed=42)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("one-class fit")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 50


def test_newton_steps_reach_the_minimum():
    z = np.random.default_rng(1).normal(0.5, 0.2, size=(500, 3))
    scale = 1 / (0.1 * len(z))
    theta = _newton(lambda x: hinge_sums(z, x, 0.05), np.array([0.5, 0.5, 0.5, 0.0]), scale, 60)
    gradient = np.append(theta[:-1], -1.0) + scale * hinge_sums(z, theta, 0.05)[:-1, -1]
    assert np.abs(gradient).max() < 1e-3
