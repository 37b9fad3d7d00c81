"""Split, neighbours and SMOTE: exact counts, brute-force checks, determinism."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from windsight.operators import neighbors, sampling
from windsight.plans import training

FEATURES = ["a", "b", "c"]


def _points(spark, n=400, seed=1, dup=True):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, size=(n, 3)).astype(float)   # small integers: many ties
    if dup:
        x[5] = x[6]                                       # an exact duplicate vector
    pdf = pd.DataFrame(x, columns=FEATURES)
    pdf.insert(0, "reading_id", np.arange(n, dtype="int64") * 3 + 11)
    pdf["label"] = (rng.random(n) < 0.15).astype("int32")
    return spark.createDataFrame(pdf)


def test_split_counts_exact_and_independent_of_layout(spark):
    df = _points(spark, 1000)
    counts = sampling.class_counts(df)
    quotas = sampling.holdout_quotas(counts, 0.2)
    a = sampling.stratified_split(df.repartition(1), 0.2, 42).select("reading_id", "label", "split")
    b = sampling.stratified_split(df.repartition(7), 0.2, 42).select("reading_id", "label", "split")
    pa, pb = a.toPandas(), b.toPandas()
    assert len(pa) == 1000 and pa["reading_id"].is_unique
    got = pa[pa.split == "test"].groupby("label").size().to_dict()
    assert got == quotas
    merged = pa.merge(pb, on="reading_id")
    assert (merged["split_x"] == merged["split_y"]).all()
    other = sampling.stratified_split(df, 0.2, 7).toPandas()
    assert other[other.split == "test"].groupby("label").size().to_dict() == quotas


def _brute_knn(pdf, k):
    ids = pdf["reading_id"].to_numpy()
    x = pdf[FEATURES].to_numpy()
    out = {}
    for i in range(len(ids)):
        d2 = np.zeros(len(ids))
        for j in range(x.shape[1]):
            d2 += (x[i, j] - x[:, j]) ** 2
        order = sorted((d2[m], ids[m]) for m in range(len(ids)) if ids[m] != ids[i])[:k]
        out[ids[i]] = [(nid, float(np.sqrt(dd))) for dd, nid in order]
    return out


def test_exact_neighbours_match_brute_force_across_cells(spark):
    df = _points(spark, 300)
    got = neighbors.nearest_neighbors(df, FEATURES, k=5, cell_points=40).toPandas()
    want = _brute_knn(df.toPandas(), 5)
    assert len(got) == 5 * 300
    for rid, grp in got.groupby("reading_id"):
        grp = grp.sort_values("neighbor_rank")
        assert list(grp["neighbor_rank"]) == [1, 2, 3, 4, 5]
        assert [(int(a), pytest.approx(b)) for a, b in zip(grp["neighbor_id"], grp["distance"])] \
            == want[rid]


def test_approximate_neighbours_are_true_distances_and_mostly_exact(spark):
    df = _points(spark, 300, seed=4, dup=False).withColumn("a", F.col("a") * 3.0)
    exact = neighbors.nearest_neighbors(df, FEATURES, k=5).toPandas()
    approx = neighbors.approximate_neighbors(df, FEATURES, k=5, cell_points=100).toPandas()
    assert (approx["reading_id"] != approx["neighbor_id"]).all()
    assert not approx.duplicated(["reading_id", "neighbor_id"]).any()
    kth = exact.groupby("reading_id")["distance"].max()
    found = approx.merge(kth.rename("kth"), left_on="reading_id", right_index=True)
    hits = (found["distance"] <= found["kth"] + 1e-12).groupby(found["reading_id"]).sum()
    assert hits.sum() >= 0.9 * len(exact)


def test_approximate_neighbours_of_real_minority_readings(spark, sf001):
    usable, features = training.usable_readings(spark, sf001)
    minority = usable.where("label = 1")
    keys = ["reading_id", "neighbor_id"]
    exact = neighbors.nearest_neighbors(minority, features, cell_points=300).select(keys)
    approx = neighbors.approximate_neighbors(minority, features, cell_points=300).select(keys)
    assert exact.join(approx, keys).count() >= 0.9 * exact.count()


def test_many_copies_of_one_point(spark):
    # made up for the test: a third of all points are equal
    df = _points(spark, 300).withColumns({c: F.when(F.col("reading_id") % 9 < 3, 1.0).otherwise(F.col(c)) for c in FEATURES})
    got = neighbors.nearest_neighbors(df, FEATURES, k=5, cell_points=20).toPandas().sort_values(["reading_id", "neighbor_rank"])
    want = _brute_knn(df.toPandas(), 5)
    assert {r: list(g["neighbor_id"]) for r, g in got.groupby("reading_id")} == {r: [n for n, _ in near] for r, near in want.items()}


@pytest.mark.parametrize("max_cells", [1, 4])
def test_cells_keep_their_size_when_outer_cells_run_out(spark, monkeypatch, max_cells):
    df, sizes = _points(spark, 1500, seed=7), []
    place = neighbors._into_inner_cells

    def watched(*args):
        placed = place(*args)
        sizes.append([r["count"] for r in placed.groupBy("cell").count().collect()])
        return placed

    monkeypatch.setattr(neighbors, "_into_inner_cells", watched)
    got = neighbors.nearest_neighbors(df, FEATURES, k=5, cell_points=20, max_cells=max_cells).toPandas()
    got = got.sort_values(["reading_id", "neighbor_rank"])
    want = _brute_knn(df.toPandas(), 5)
    assert {r: list(g["neighbor_id"]) for r, g in got.groupby("reading_id")} == {r: [n for n, _ in near] for r, near in want.items()}
    near = neighbors.approximate_neighbors(df, FEATURES, k=5, cell_points=60, max_cells=max_cells).toPandas()
    assert len(near.merge(got, on=["reading_id", "neighbor_id"])) >= 0.75 * len(got)
    assert len(sizes) == 2 and max(sizes[0]) <= 2 * 20 and max(sizes[1]) <= 3 * 60


def test_smote_balances_on_neighbour_segments(spark):
    df = _points(spark, 400)
    out = sampling.smote(df, FEATURES, k=5, seed=42).toPandas()
    counts = out.groupby("label").size()
    assert counts[0] == counts[1]
    real = out[~out["is_synthetic"]]
    assert len(real) == 400 and real["reading_id"].is_unique
    synth = out[out["is_synthetic"]]
    assert synth["reading_id"].isna().all() and (synth["label"] == 1).all()
    minority = df.toPandas().query("label == 1")
    knn = _brute_knn(minority, 5)
    pts = {r: v for r, v in zip(minority["reading_id"], minority[FEATURES].to_numpy())}
    for row in synth[FEATURES].to_numpy()[:60]:
        ok = False
        for a, nbs in knn.items():
            for b, _ in nbs:
                seg = pts[b] - pts[a]
                u = np.dot(row - pts[a], seg) / max(np.dot(seg, seg), 1e-12)
                if -1e-9 <= u <= 1 + 1e-9 and np.allclose(pts[a] + u * seg, row, atol=1e-9):
                    ok = True
                    break
            if ok:
                break
        assert ok
    again = sampling.smote(df.repartition(5), FEATURES, k=5, seed=42).toPandas()
    cols = ["label", *FEATURES]
    assert synth[cols].sort_values(cols).to_numpy().tolist() == \
        again[again["is_synthetic"]][cols].sort_values(cols).to_numpy().tolist()


def test_smote_edge_cases(spark):
    balanced = spark.createDataFrame([(i, float(i), 0.0, 1.0, i % 2) for i in range(20)],
                                     "reading_id long, a double, b double, c double, label int")
    assert sampling.smote(balanced, FEATURES).filter("is_synthetic").count() == 0
    few = spark.createDataFrame([(i, float(i), 0.0, 1.0, 1 if i < 5 else 0) for i in range(20)],
                                "reading_id long, a double, b double, c double, label int")
    with pytest.raises(ValueError):
        sampling.smote(few, FEATURES, k=5)


def test_split_reads_its_input_once(spark, monkeypatch):
    seen, count = [], sampling.class_counts
    monkeypatch.setattr(sampling, "class_counts", lambda rows, label: seen.append(rows.inputFiles()) or count(rows, label))
    rows = spark.range(100).select(F.col("id").alias("reading_id"), (F.col("id") % 2).cast("int").alias("label"))
    assert sampling.stratified_split(rows).where("split = 'test'").count() == 20
    assert seen and all(seen)  # the classes are counted in the written rows


def test_label_counts_write_no_sensor_values(spark, sf0001, monkeypatch):
    kept, write = [], sampling.written
    monkeypatch.setattr(sampling, "written", lambda rows, purpose: kept.append(set(rows.columns)) or write(rows, purpose))
    monkeypatch.setattr(training, "_PREPARED", {})
    assert training.label_counts_by_split(spark, sf0001).count() == 8
    assert kept == [{"reading_id", "label", "_draw", "_bucket"}]


def test_split_reads_the_rows_written_for_it_once_and_moves_none(spark):
    plan = sampling.stratified_split(_points(spark, 1000), 0.2, 42)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
