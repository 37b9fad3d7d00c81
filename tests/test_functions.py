"""Column expressions and small helpers on hand-made rows."""

import pytest
from pyspark.sql import functions as F

from windsight.functions.grids import even_grid, probability_grid, round_half_even, threshold_label
from windsight.functions.labels import label_flag
from windsight.functions.text import alert_message, triggered_by, turbine_key
from windsight.operators.sampling import holdout_quotas
from windsight.operators.thresholds import export_column, floor_column, policy_tag

POSITIVE = ["1", "2", "0.5", " 1 ", " 2 ", "1.0", "inf", "+Infinity", "\t3\n", "1e3", ".5"]
NEGATIVE = ["0", "0.0", "-1", "", "NaN", "yes", "n/a", "1d", "-inf", "0e5", None, "1 2"]


def test_label_text_to_flag(spark):
    rows = [(t, 1) for t in POSITIVE] + [(t, 0) for t in NEGATIVE]
    df = spark.createDataFrame(rows, "raw string, expected int")
    got = df.select("raw", "expected", label_flag(F.col("raw")).alias("label")).collect()
    wrong = [(r["raw"], r["label"]) for r in got if r["label"] != r["expected"]]
    assert not wrong


def test_probability_grid_matches_even_spacing_in_doubles():
    grid = probability_grid()
    assert len(grid) == 19
    assert grid[0] == 0.05 and grid[-1] == 0.95
    assert grid[9] == 0.49999999999999994
    assert grid[8] == 0.44999999999999996
    assert even_grid(3.0, 3.0, 31) == [3.0] * 31


def test_round_half_even_scaled_like_numpy(spark):
    import numpy as np
    values = [0.12345, 0.00005, 0.00015, 0.99995, 0.5000500000000001, 2.675, -0.00025]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got[:-1] == [float(np.round(v, 4)) for v in values]
    assert got[-1] is None


def test_threshold_label_uses_correct_rounding(spark):
    df = spark.createDataFrame([(0.44999999999999996,), (0.5,), (0.145,)], "t double")
    got = [r[0] for r in df.select(threshold_label(F.col("t"), probability_grid() + [0.5, 0.145]))
           .collect()]
    assert got == ["0.45", "0.50", "0.14"]


def test_turbine_key_and_triggers(spark):
    df = spark.createDataFrame([(" wtg000-00007 ", 1, 0), ("WTG1", 1, 1), (None, 0, 1)],
                               "t string, rf int, gb int")
    got = df.select(turbine_key(F.col("t")), triggered_by(F.col("rf"), F.col("gb"))).collect()
    assert [tuple(r) for r in got] == [("WTG000-00007", "RF"), ("WTG1", "RF,GBDT"), (None, "GBDT")]


def test_message_keeps_text_and_fills_missing(spark):
    # a made-up site name with characters that break naive formatting
    site = 'Ribeira 100% "Eolica", Nord & Süd'
    df = spark.createDataFrame([("T1", "RF,GBDT"), (None, None)], "t string, m string")
    got = [r[0] for r in df.select(alert_message(F.col("t"), F.lit(site), F.col("m"),
                                                 "2026-07-01 12:00:00")).collect()]
    assert got[0] == ("⚠️ Maintenance Alert: Turbine T1 at " + site + " requires inspection. "
                      "Triggered by RF & GBDT model(s). Generated on 2026-07-01 12:00:00.")
    assert got[1].startswith("⚠️ Maintenance Alert: Turbine nan at ")
    assert "Triggered by model model(s)." in got[1]


def test_holdout_quotas_share_by_largest_remainder():
    assert holdout_quotas({0: 9199, 1: 801}, 0.2) == {0: 1840, 1: 160}
    q = holdout_quotas({0: 7, 1: 5}, 0.5)
    assert sum(q.values()) == 6 and q == {0: 3, 1: 3} or q == {0: 4, 1: 2}
    with pytest.raises(ValueError):
        holdout_quotas({0: 10, 1: 1}, 0.2)


def test_summary_names_and_policy_tags():
    assert floor_column(0.3) == "prec_ge_0_3"
    assert export_column("prec_ge_0_3_threshold") == "prec>=0.3_threshold"
    assert export_column("best_f1") == "best_f1"
    assert policy_tag("min_precision", 0.5) == "min_precision>=0.5"
