"""Streams stopped part-way and restarted from their checkpoint end with the
same tables as the batch jobs over the whole input."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from windsight.functions.labels import label_flag
from windsight.functions.text import turbine_key
from windsight.operators import alerts, classifiers, prepare, trees
from windsight.operators.scores import is_finite, latest_scores
from windsight.plans import training
from windsight.streaming import alerts as stream_alerts
from windsight.streaming import ingest


def _chunks(src: str, table: str, parts: int, dest: str):
    """Split a stored table into files in stored (arrival) order."""
    data = pq.read_table(f"{src}/{table}.parquet")
    size = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{dest}/chunks/{table}-{i:03d}.parquet"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def _stage(paths, live: str, upto: int):
    os.makedirs(live, exist_ok=True)
    for p in paths[:upto]:
        target = f"{live}/{os.path.basename(p)}"
        if not os.path.exists(target):
            os.link(p, target)


@pytest.fixture(scope="module")
def arrivals(sf001):
    """The sf0.01 tables are stored in arrival order (resends within two
    days, measurements at most 20 days late), as a live feed would be."""
    work = tempfile.mkdtemp(prefix="windsight-stream-")
    return {"readings": _chunks(sf001, "readings", 4, work),
            "model_scores": _chunks(sf001, "model_scores", 3, work), "work": work}


def test_ingest_restart_equals_batch(spark, sf001, arrivals):
    odd = sf001
    live = f"{arrivals['work']}/ingest-src"
    out, ck = f"{arrivals['work']}/ingest-out", f"{arrivals['work']}/ingest-ck"
    _stage(arrivals["readings"], live, 2)
    ingest.ingest_stream(spark, live, out, ck, max_files_per_trigger=1)
    _stage(arrivals["readings"], live, 4)
    ingest.ingest_stream(spark, live, out, ck, max_files_per_trigger=1)
    schema = prepare.curate(spark.read.parquet(f"{odd}/readings.parquet")).schema
    got = ingest.ingested_table(spark, out, schema).select(*ingest.OUTPUT_COLUMNS).toPandas()
    want = prepare.curate(spark.read.parquet(f"{odd}/readings.parquet")) \
        .select(*ingest.OUTPUT_COLUMNS).toPandas()
    assert got["reading_id"].is_unique and len(got) == len(want)
    merged = got.merge(want, on="reading_id", suffixes=("", "_b"))
    for c in ("label", "quarantined"):
        assert (merged[c] == merged[f"{c}_b"]).all()


def test_hourly_counts_restart_equals_batch(spark, sf001, arrivals):
    odd = sf001
    live = f"{arrivals['work']}/hourly-src"
    out, ck = f"{arrivals['work']}/hourly-out", f"{arrivals['work']}/hourly-ck"
    _stage(arrivals["readings"], live, 1)
    ingest.hourly_stream(spark, live, out, ck, max_files_per_trigger=1)
    _stage(arrivals["readings"], live, 4)
    ingest.hourly_stream(spark, live, out, ck, max_files_per_trigger=2)
    got = ingest.hourly_table(spark, out).toPandas()
    r = spark.read.parquet(f"{odd}/readings.parquet").dropDuplicates(["reading_id"])
    vib = F.col("vibration_rms_mm_s")
    want = r.groupBy(turbine_key(F.col("Turbine_ID")).alias("turbine"),
                     F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(label_flag(F.col("Maintenance_Label"))).cast("long").alias("positives"),
        F.max(F.when(is_finite(vib), vib)).alias("max_vibration")).toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=["turbine", "hour"], suffixes=("", "_b"), how="outer")
    assert merged["readings_b"].notna().all() and merged["readings"].notna().all()
    assert (merged["readings"] == merged["readings_b"]).all()
    assert (merged["positives"] == merged["positives_b"]).all()
    same = (merged["max_vibration"] == merged["max_vibration_b"]) | \
        (merged["max_vibration"].isna() & merged["max_vibration_b"].isna())
    assert same.all()


def test_threshold_alerts_restart_equal_batch(spark, sf001, arrivals):
    odd = sf001
    live = f"{arrivals['work']}/scores-src"
    out, ck = f"{arrivals['work']}/scores-out", f"{arrivals['work']}/scores-ck"
    models = ["RandomForest", "GBDT"]
    _stage(arrivals["model_scores"], live, 1)
    stream_alerts.score_log_stream(spark, live, models, out, ck, max_files_per_trigger=1)
    _stage(arrivals["model_scores"], live, 3)
    stream_alerts.score_log_stream(spark, live, models, out, ck, max_files_per_trigger=1)
    got = stream_alerts.threshold_alert_table(spark, odd, out, {m: 0.5 for m in models}).toPandas()
    want = latest_scores(spark.read.parquet(f"{odd}/model_scores.parquet"),
                         spark.read.parquet(f"{odd}/readings.parquet"), models=models,
                         extra=("Turbine_ID",)).filter(F.col("score") >= 0.5).toPandas()
    assert len(got) == len(want)
    merged = got.merge(want, on=["model", "reading_id"], suffixes=("", "_b"))
    assert len(merged) == len(want) and (merged["score"] == merged["score_b"]).all()


def test_odd_table_in_one_run_equals_batch(spark, odd):
    """The odd copy is not in arrival order; read in one run it still gives
    the batch result, nulls, copies and repeated keys included."""
    work = tempfile.mkdtemp(prefix="windsight-stream-odd-")
    got = ingest.stream_ingest_readings(spark, odd, out_dir=f"{work}/ingest").toPandas()
    want = prepare.curate(spark.read.parquet(f"{odd}/readings.parquet")) \
        .select(*ingest.OUTPUT_COLUMNS).toPandas()
    assert got["reading_id"].is_unique and len(got) == len(want)
    hourly = ingest.stream_hourly_turbine_counts(spark, odd, out_dir=f"{work}/hourly")
    assert hourly.agg(F.sum("readings")).first()[0] == len(want)


def test_readings_are_scored_by_a_forest_that_takes_several_passes(spark, sf0001, monkeypatch, tmp_path):
    monkeypatch.setattr(trees, "NODES_AT_ONCE", 50)
    usable, features = training.usable_readings(spark, sf0001)
    forest, boosting = (classifiers.fit(pipeline, usable, ["reading_id"]) for pipeline in (
        classifiers.random_forest(features, trees=3, depth=5), classifiers.boosted_trees(features, maxIter=2)))
    stream_alerts.scoring_stream(spark, sf0001, forest, boosting, 0.1, 0.5, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    scored = classifiers.positive_probability(boosting, classifiers.positive_probability(forest, usable, "prob_rf"), "prob_gbdt")
    wanted = alerts.combined_alerts(scored, (0.1, "fixed"), (0.5, "fixed"))
    found = stream_alerts.alert_table(spark, f"{tmp_path}/out").select(wanted.columns)
    assert found.count() == wanted.count() > 0 and found.exceptAll(wanted).isEmpty()
