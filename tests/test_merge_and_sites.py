"""The late-arrival merge and the per-farm alert counts."""

import tempfile

from pyspark.sql import functions as F

from windsight.operators import prepare
from windsight.plans import curation


def test_merge_equals_full_curation_for_any_cutoff_and_repeats_are_no_ops(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    want = prepare.curate(readings).select(*curation.MERGE_COLUMNS).toPandas() \
        .sort_values("reading_id").reset_index(drop=True)
    for cutoff in ("2026-02-01 00:00:00", "2026-06-15 00:00:00"):
        table = tempfile.mkdtemp(prefix="windsight-merge-") + "/table"
        got = curation.merge_late_readings(spark, sf001, cutoff=cutoff, table_path=table)
        got = got.toPandas().sort_values("reading_id").reset_index(drop=True)
        assert got["reading_id"].is_unique and len(got) == len(want)
        assert (got["label"] == want["label"]).all()
        assert (got["quarantined"] == want["quarantined"]).all()
        late = readings.filter(F.col("ingested_at") >= F.lit(cutoff).cast("timestamp_ntz"))
        assert curation.merge_new_readings(spark, table, late) == 0
        assert curation.merge_new_readings(spark, table, readings) == 0


def test_recall_never_rises_with_the_threshold(spark, sf001):
    from windsight.plans import evaluation
    sweep = evaluation.model_sweeps(spark, sf001).toPandas()
    for _, grp in sweep.groupby("model"):
        recall = grp.sort_values("grid_index")["recall"].tolist()
        assert all(a >= b for a, b in zip(recall, recall[1:]))
