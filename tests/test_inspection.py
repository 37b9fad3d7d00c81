"""Inspection jobs against their reference SQL, and their laws."""

import glob

import numpy as np
import pytest
from pyspark.sql import functions as F

from windsight.operators import episodes, maintenance_patterns
from windsight.operators.scores import reading_labels
from windsight.plans import inspection
from windsight.plans import inspection_sql as I
from windsight.sources.tables import read_readings

from .frames import assert_same, run_reference

CASES = [
    (inspection.domain_threshold_run, I.LIMITED_ALERTS, ["model", "reading_id"]),
    (inspection.sensor_patterns_before_maintenance, I.PATTERNS_BEFORE_MAINTENANCE, ["feature", "days_before"]),
    (inspection.inspection_case_files, I.CASE_FILES, ["model", "rank", "reading_id"]),
]


@pytest.mark.parametrize("job, sql, keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference(request, spark, job, sql, keys, which):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir).toPandas(), run_reference(sql, data_dir), keys, rtol=1e-7, atol=1e-9)


def test_limits_never_lower_the_precision_asked_for(spark, sf0001, tmp_path):
    inspection.domain_threshold_run(spark, sf0001, min_precision=0.4, out_dir=f"{tmp_path}/run")
    assert glob.glob(f"{tmp_path}/run/sensor_limits/*.csv") and glob.glob(f"{tmp_path}/run/detector_metrics/*.csv")
    limits = spark.read.csv(f"{tmp_path}/run/sensor_limits", header=True, inferSchema=True).collect()
    labelled = reading_labels(read_readings(spark, sf0001), extra=[r.feature for r in limits]).toPandas()
    for feature, limit in limits:
        values = labelled[feature].astype(float)
        assert labelled.label[np.isfinite(values) & (values >= limit)].mean() >= 0.4


def test_a_constant_shift_of_a_turbines_sensor_changes_nothing(spark, sf0001):
    labelled = reading_labels(read_readings(spark, sf0001), extra=("Turbine_ID", "ts", "gearbox_oil_temp_c"))
    shifted = labelled.withColumn("gearbox_oil_temp_c", F.col("gearbox_oil_temp_c") + F.when(F.upper(F.trim("Turbine_ID")) == "WTG000-00007", 50).otherwise(0))
    found = [maintenance_patterns.sensor_changes(maintenance_patterns.days_before_maintenance(rows, episodes.maintenance_episodes(rows)),
                                                 ["gearbox_oil_temp_c"]).toPandas() for rows in (labelled, shifted)]
    assert_same(*found, ["days_before"], rtol=1e-6)
    assert found[0].readings.sum() > 0
