"""Curves, areas, sweeps and picks on ten hand-scored rows and edge cases."""

import pytest
from pyspark.sql import functions as F

from windsight.operators import curves, leaderboards, sweeps, thresholds
from windsight.operators.approximate import binned_roc_auc

TEN = [(0, 0.9, 1), (1, 0.8, 0), (2, 0.8, 1), (3, 0.6, 1), (4, 0.5, 0),
       (5, 0.4, 0), (6, 0.4, 1), (7, 0.2, 0), (8, 0.1, 0), (9, 0.1, 0)]


@pytest.fixture(scope="module")
def ten(spark):
    return spark.createDataFrame([("M", r, s, lab) for r, s, lab in TEN],
                                 "model string, reading_id long, score double, label int")


def test_areas_of_the_ten_rows(ten):
    row = curves.ranking_areas(ten).first()
    assert row["positives"] == 4 and row["negatives"] == 6
    assert row["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert row["pr_auc"] == pytest.approx(0.747024, abs=1e-6)


def test_areas_agree_across_range_splits(ten):
    a = curves.ranking_areas(ten, rows_per_range=2).first()
    assert a["roc_auc"] == pytest.approx(0.833333, abs=1e-6)
    assert a["pr_auc"] == pytest.approx(0.747024, abs=1e-6)


def test_auc_equals_pairwise_count(spark):
    import random
    rnd = random.Random(3)
    rows = [("A", i, float(rnd.randint(0, 20)), rnd.randint(0, 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "model string, reading_id long, score double, label int")
    pos = [s for _, _, s, lab in rows if lab == 1]
    neg = [s for _, _, s, lab in rows if lab == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert curves.ranking_areas(df, rows_per_range=17).first()["roc_auc"] == \
        pytest.approx(pairs / (len(pos) * len(neg)), abs=1e-12)
    approx = binned_roc_auc(df, bins=64).first()["roc_auc"]
    assert approx == pytest.approx(pairs / (len(pos) * len(neg)), rel=0.01)


def test_curve_points(ten):
    roc = {r["threshold"]: (r["fpr"], r["tpr"]) for r in curves.roc_points(ten).collect()}
    assert roc[float("inf")] == (0.0, 0.0)
    assert roc[0.8] == (pytest.approx(1 / 6), 0.5)
    assert len(roc) == 8
    pr = curves.pr_points(ten).collect()
    end = [r for r in pr if r["is_end"]]
    assert len(end) == 1 and end[0]["threshold"] == 0.9 and end[0]["precision"] == 1.0
    assert end[0]["recall"] == 0.0


def test_sweep_and_picks_of_the_ten_rows(ten):
    sw = sweeps.probability_sweep(ten)
    rows = {r["grid_index"]: r for r in sw.collect()}
    assert len(rows) == 19
    assert rows[18]["precision"] == 0.0 and rows[18]["f1"] == 0.0
    best = thresholds.best_f1(sw).first()
    assert best["f1"] == 0.75 and best["threshold"] == 0.5499999999999999
    summary = thresholds.threshold_summary(sw).first()
    assert summary["prec_ge_0_3_threshold"] == 0.05
    assert summary["prec_ge_0_3_f1"] == pytest.approx(0.571429, abs=1e-6)
    assert summary["prec_ge_0_5_threshold"] == pytest.approx(0.15)
    assert summary["prec_ge_0_5_f1"] == pytest.approx(0.666667, abs=1e-6)


def test_fallback_policy_with_flipped_labels(ten):
    flipped = ten.withColumn("label", F.lit(1) - F.col("label"))
    pick = thresholds.alert_thresholds(sweeps.probability_sweep(flipped), "min_precision", 0.9).first()
    assert pick["policy"] == "fallback_best_f1" and pick["threshold"] == 0.05


def test_constant_scores_and_single_class(spark):
    const = spark.createDataFrame([("C", i, 0.3, i % 2) for i in range(10)],
                                  "model string, reading_id long, score double, label int")
    assert curves.ranking_areas(const).first()["roc_auc"] == 0.5
    sw = sweeps.score_sweep(const).collect()
    assert len(sw) == 31 and len({(r["threshold"], r["f1"]) for r in sw}) == 1
    hist = sweeps.histogram(const).collect()
    assert len(hist) == 40 and sum(r["count"] for r in hist) == 10
    assert len([r for r in hist if r["count"]]) == 1
    one = const.withColumn("label", F.lit(0))
    row = curves.ranking_areas(one).first()
    assert row["roc_auc"] is None and row["pr_auc"] == 0.0


def test_grid_points_fire_at_their_value(spark):
    df = spark.createDataFrame([("M", 0, 0.15, 1), ("M", 1, 0.3, 0), ("M", 2, 0.01, 0)],
                               "model string, reading_id long, score double, label int")
    rows = {r["grid_index"]: r for r in sweeps.probability_sweep(df).collect()}
    assert rows[2]["recall"] == 1.0     # 0.15 is grid point 2 and fires there
    assert rows[5]["precision"] == 0.0  # 0.3 fires at grid point 5 (0.3) as a false positive


def test_leaderboard_keeps_two_rows_per_model(ten):
    sw = sweeps.probability_sweep(ten)
    board = leaderboards.classifier_leaderboard(ten, sw, curves.ranking_areas(ten)).collect()
    assert [r["model"] for r in board] == ["M@0.55", "M@0.50"]
    assert board[0]["f1"] == 0.75
