"""Alert tables, messages and CSV round trips on hand-made rows."""

import tempfile

from pyspark.sql import functions as F

from windsight.operators import alerts
from windsight.sources.csv_io import read_result, write_result


def _wide(spark):
    # made-up readings; the asset names include spaces and lower case on purpose
    rows = [(1, 1, 0.9, 0.2, "WTG-1"), (2, 0, 0.1, 0.8, " wtg-1 "), (3, 0, 0.1, 0.1, "WTG-2"),
            (4, 1, 0.7, 0.9, None), (5, 1, None, 0.99, "WTG-3")]
    return spark.createDataFrame(rows, "reading_id long, label int, prob_rf double, "
                                       "prob_gbdt double, Turbine_ID string")


def test_combined_alerts_are_the_or_of_both_models(spark):
    out = alerts.combined_alerts(_wide(spark), (0.5, "best_f1"), (0.75, "best_f1")) \
        .orderBy("row_index").collect()
    assert [r["row_index"] for r in out] == [1, 2, 4]
    assert [r["triggered_by"] for r in out] == ["RF", "GBDT", "RF,GBDT"]
    assert all(r["rf_threshold_used"] == 0.5 and r["gbdt_policy"] == "best_f1" for r in out)


def test_no_alerts_give_an_empty_table_with_the_schema(spark):
    out = alerts.combined_alerts(_wide(spark), (2.0, "x"), (2.0, "x"))
    assert out.count() == 0
    assert out.columns == list(alerts.COMBINED_COLUMNS)


def test_messages_survive_a_csv_round_trip(spark):
    # a made-up site name carrying a comma, quotes, percent and non-ASCII letters
    site = 'Sierra "Alto", 100% Süd'
    table = alerts.combined_alerts(_wide(spark), (0.5, "best_f1"), (0.75, "best_f1"))
    folder = tempfile.mkdtemp(prefix="windsight-csv-")
    write_result(table, f"{folder}/alerts")
    back = read_result(spark, f"{folder}/alerts", table.schema, required_columns=("Turbine_ID",))
    assert sorted(back.select("Turbine_ID").collect(), key=str) == \
        sorted(table.select("Turbine_ID").collect(), key=str)
    msgs = alerts.alert_messages(back, "2026-07-01 00:00:00", site)
    write_result(msgs, f"{folder}/messages")
    again = read_result(spark, f"{folder}/messages", msgs.schema)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, msgs.collect()), key=str)
    texts = [r["Message"] for r in again.collect()]
    assert any("Turbine  wtg-1  at " + site in t for t in texts)
    assert any("Turbine nan at" in t for t in texts)


def test_missing_optional_export_is_empty_and_required_raises(spark):
    import pytest
    schema = _wide(spark).schema
    assert read_result(spark, ["/nonexistent/a", "/nonexistent/b"], schema, required=False).count() == 0
    with pytest.raises(FileNotFoundError):
        read_result(spark, "/nonexistent/a", schema)


def test_per_turbine_summary_normalises_keys(spark):
    rows = alerts.combined_alerts(_wide(spark), (0.5, "p"), (0.75, "p")) \
        .withColumn("ts", F.lit("2026-01-01 00:00:00").cast("timestamp_ntz"))
    out = {r["turbine"]: r for r in alerts.alerts_per_turbine(rows).collect()}
    assert out["WTG-1"]["alerts"] == 2 and out["WTG-1"]["rf_only"] == 1
    assert out["WTG-1"]["gbdt_only"] == 1 and out[None]["both"] == 1
