"""Monitoring jobs against their reference SQL, and small cases with known answers."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from windsight.operators import drift, episodes, rolling
from windsight.plans import monitoring
from windsight.plans import monitoring_sql as M

from .frames import assert_same, run_reference

CASES = [
    (monitoring.rolling_sensor_features, M.ROLLING_FEATURES, ["reading_id"]),
    (monitoring.early_warning_lead_times, M.EPISODE_LEAD_TIMES, ["turbine", "episode_start"]),
    (monitoring.model_score_drift, M.WEEKLY_DRIFT, ["model", "week"]),
    (monitoring.site_daily_dashboard, M.SITE_DAYS, ["site_id", "day"]),
    (monitoring.threshold_policy_changelog, M.THRESHOLD_CHANGES, ["run_key"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference(request, spark, job, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir).toPandas(), run_reference(sql, data_dir), keys, atol=1e-9)


def _readings(spark, rows):
    """Readings made up for the tests, from (id, turbine, minute, power)."""
    start = dt.datetime(2026, 3, 1)
    frame = spark.createDataFrame([(i, t, start + dt.timedelta(minutes=m), p) for i, t, m, p in rows],
                                  "reading_id long, Turbine_ID string, ts timestamp_ntz, power_kw double")
    return frame


def test_windows_of_any_length_equal_a_plain_loop(spark):
    draw = np.random.RandomState(5)
    minutes = draw.randint(0, 60 * 40, 400).tolist() + [0, 180, 360, 360, 360 * 4]
    rows = [(i, "a" if i % 5 else "B ", m, float(p)) for i, (m, p) in enumerate(zip(minutes, draw.randint(0, 99, len(minutes))))]
    found = {r.reading_id: r for r in rolling.rolling_statistics(_readings(spark, rows), ["power_kw"], hours=3).collect()}
    for i, turbine, minute, _ in rows:
        peers = [(m, p) for _, t, m, p in rows if t == turbine]
        window = [p for m, p in peers if minute - 180 < m <= minute]
        earlier = [m for m, _ in peers if m < minute]
        r = found[i]
        assert (r.readings_3h, r.power_kw_max_3h) == (len(window), max(window))
        assert r.power_kw_mean_3h == pytest.approx(np.mean(window))
        assert r.hours_since_previous == (pytest.approx((minute - max(earlier)) / 60) if earlier else None)


def test_a_busy_turbine_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.col("id").alias("reading_id"), F.lit("T").alias("Turbine_ID"), F.col("id").cast("double").alias("power_kw"),
                                      F.expr("timestamp_ntz '2026-01-01 00:00:00' + make_dt_interval(0, 0, id * 10)").alias("ts"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        per_task = rolling.rolling_statistics(rows, ["power_kw"]).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert per_task.max() < 8_000 and per_task.sum() == 20_000


def test_lead_times_equal_a_plain_loop(spark):
    draw = np.random.RandomState(9)
    positive, alerts = sorted(draw.randint(0, 60 * 24 * 40, 30).tolist() + [1440, 2880]), sorted(draw.randint(0, 60 * 24 * 40, 60).tolist())
    runs = [[positive[0]]]
    for minute in positive[1:]:
        if minute - runs[-1][-1] > 24 * 60:
            runs.append([])
        runs[-1].append(minute)
    frame = _readings(spark, [(i, "T", m, 0.0) for i, m in enumerate(positive)]).withColumn("label", F.lit(1))
    warned = _readings(spark, [(i, " t", m, 0.0) for i, m in enumerate(alerts)])
    found = episodes.lead_times(episodes.maintenance_episodes(frame), warned, horizon_days=2).orderBy("episode_start").collect()
    assert sum(r.positives for r in found) == len(positive) and len(found) == len(runs)
    end = -1
    for r, run in zip(found, runs):
        before = [a for a in alerts if max(end + 1, run[0] - 2 * 1440) <= a < run[0]]
        assert r.lead_hours == (pytest.approx((run[0] - before[0]) / 60) if before else None)
        assert r.alerts_during == sum(run[0] <= a <= run[-1] for a in alerts)
        end = run[-1]


def test_drift_is_exact_however_the_scores_are_cut_into_ranges(spark, sf0001):
    history, runs = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("score_history", "scoring_runs"))
    scores = drift.weekly_scores(history, runs)
    assert_same(drift.score_drift(scores, rows_per_range=50).toPandas(), run_reference(M.WEEKLY_DRIFT, sf0001), ["model", "week"])


def test_days_follow_the_farm_and_not_the_session(spark, sf0001):
    plain = monitoring.site_daily_dashboard(spark, sf0001).toPandas()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_same(monitoring.site_daily_dashboard(spark, sf0001).toPandas(), plain, ["site_id", "day"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_day_of_a_clock_change_has_its_own_length(spark):
    from windsight.operators.site_days import site_days
    hours = [dt.datetime(2026, 3, 28) + dt.timedelta(hours=h) for h in range(72)]
    readings = spark.createDataFrame([("t1", h, 1, True, False, 5.0, float("nan")) for h in hours], "Turbine_ID string, ts timestamp_ntz, label int, "
                                     "scored boolean, alert boolean, power_kw double, vibration_rms_mm_s double")
    turbines = spark.createDataFrame([("T1", 1)], "Turbine_ID string, site_id int")
    sites = spark.createDataFrame([(1, "Farm", "Europe/Berlin")], "site_id int, site_name string, timezone string")
    found = {str(r.day): (r.readings, r.turbines, r.mean_power_kw, r.max_vibration) for r in site_days(readings, turbines, sites).collect()}
    assert found == {"2026-03-28": (23, 1, 5.0, None), "2026-03-29": (23, 1, 5.0, None), "2026-03-30": (24, 1, 5.0, None), "2026-03-31": (2, 1, 5.0, None)}


def test_each_change_of_a_threshold_follows_the_one_before(spark, sf001):
    found = monitoring.threshold_policy_changelog(spark, sf001, policy="min_precision", min_precision=0.6).toPandas().sort_values(["model", "started_at", "run_key"])
    for _, rows in found.groupby("model"):
        assert np.isnan(rows.previous_threshold.iloc[0]) and rows.threshold.tolist()[:-1] == rows.previous_threshold.tolist()[1:]
    assert (found.precision[found.policy.str.startswith("min_precision")] >= 0.6).all()
