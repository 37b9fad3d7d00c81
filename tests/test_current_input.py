"""Jobs answer from the input as it is now, in any session time zone."""

import pytest
from pyspark.sql import functions as F

from windsight.operators import classifiers, sampling
from windsight.operators.one_class_svm import fit_one_class_svm, score_one_class_svm
from windsight.plans import evaluation, training
from windsight.streaming import ingest

FEATURES = ["a", "b", "c"]


@pytest.fixture
def changing(spark, sf0001, tmp_path):
    """A copy of the tables that can be written again with fewer readings."""
    def write(part):
        for name in ("readings", "model_scores"):
            rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
            rows.where(F.pmod("reading_id", F.lit(4)) < part).write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


@pytest.mark.parametrize("job", [evaluation.roc_auc_by_model, evaluation.score_threshold_sweep,
                                 training.stratified_holdout_split])
def test_answers_follow_the_input(spark, changing, job):
    before = job(spark, changing(4)).collect()
    after = job(spark, changing(2)).collect()
    spark.catalog.clearCache()
    training._PREPARED.clear()
    fresh = job(spark, changing(2)).collect()
    assert sorted(map(str, after)) == sorted(map(str, fresh)) != sorted(map(str, before))
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_hours_do_not_follow_the_session_time_zone(spark, changing):
    data = changing(4)
    row = spark.read.parquet(f"{data}/readings.parquet").limit(1)
    # made up for the test: an hour that New York's clocks skip
    row = row.withColumn("ts", F.expr("TIMESTAMP_NTZ '2026-03-08 02:30:00'"))
    row.write.mode("overwrite").parquet(f"{data}/night/readings.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = ingest.stream_hourly_turbine_counts(spark, f"{data}/night").select(F.col("hour").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [h[0] for h in hours] == ["2026-03-08 02:00:00"]


def test_balanced_classes_can_be_fitted(spark):
    rows = spark.createDataFrame([(i, float(i), 0.0, 1.0, i % 2) for i in range(40)], "reading_id long, a double, b double, c double, label int")
    train = sampling.smote(rows, FEATURES)
    model = classifiers.fit(classifiers.random_forest(FEATURES, trees=3), train, ["is_synthetic", "reading_id", "_synthetic_id"])
    assert classifiers.positive_probability(model, rows, "p").count() == 40


def test_a_missing_class_is_an_error():
    with pytest.raises(ValueError, match="only class 0"):
        sampling.holdout_quotas({0: 10}, 0.2)


def test_outside_share_of_the_one_class_boundary(spark):
    rows = spark.range(3000).select(F.col("id").alias("reading_id"), *[F.randn(i).alias(c) for i, c in enumerate(FEATURES)])
    model = fit_one_class_svm(rows, FEATURES, 0.05, landmarks=64)
    outside = score_one_class_svm(model, rows).where("ocsvm_score > 0").count() / 3000
    assert abs(outside - 0.05) < 0.02
