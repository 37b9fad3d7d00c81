"""Forests grown from counts and from dealt rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from windsight.operators import classifiers, forest, trees
from windsight.operators.curves import ranking_areas


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up readings: the label follows two features, with some noise."""
    draw = F.xxhash64("id", F.lit(1)) % 1000 / 1000.0
    made = spark.range(4000).select(F.col("id").alias("reading_id"), *[(F.xxhash64("id", F.lit(f)) % 500 / 500.0).alias(f) for f in "abc"], draw.alias("noise"))
    return made.withColumn("label", (F.col("a") + F.col("b") + 0.2 * F.col("noise") > 0.3).cast("int"))


def fitted(rows, **options):
    return classifiers.fit(classifiers.random_forest(["a", "b", "c"], **options), rows, ["reading_id"])


def nodes_of(model, path):
    model.stages[-1].write().save(path)
    return model.stages[-1]._java_obj.toDebugString()


@pytest.mark.parametrize("node_rows", [300, 400_000])
def test_deep_forest_ranks_well_and_is_the_same_again(spark, rows, monkeypatch, tmp_path, node_rows):
    monkeypatch.setattr(forest, "NODE_ROWS", node_rows)
    monkeypatch.setattr(classifiers, "PARTITION_ROWS", 1000)
    known, later = rows.where("reading_id % 4 > 0"), rows.where("reading_id % 4 = 0")
    model = fitted(known, trees=12, depth=10)
    scored = classifiers.positive_probability(model, later, "score").select(F.lit("m").alias("model"), "score", "label")
    assert ranking_areas(scored).first().roc_auc > 0.97
    again = fitted(known.repartition(7), trees=12, depth=10)
    assert nodes_of(model, f"{tmp_path}/a").split("\n")[1:] == nodes_of(again, f"{tmp_path}/b").split("\n")[1:]
    assert np.isclose(sum(model.stages[-1].featureImportances.toArray()), 1)
    assert max(tree.depth for tree in model.stages[-1].trees) <= 10


def test_large_and_small_nodes_get_the_purest_cut():
    codes, labels = np.array([0, 0, 1, 2, 2, 3], np.uint8), np.array([0, 0, 0, 1, 1, 1], np.uint8)
    found = forest.grow_below(codes[:, None], labels * 16 + 1, 1, 5, 1, np.random.default_rng(1))
    assert found["node"].tolist() == [1, 2, 3] and found["cut"][0] == 1 and found["feature"].tolist() == [0, -1, -1]
    assert found["total"].tolist() == [6, 3, 3] and found["positive"].tolist() == [3, 0, 3] and np.isclose(found["gain"][0], 0.5)


def test_nodes_counted_alone_get_the_cuts_of_nodes_counted_together(monkeypatch):
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 90, (5000, 6), np.uint8)
    marks = ((codes[:, 1] + codes[:, 4] + draw.integers(0, 40, 5000) > 110) * 16 + draw.integers(1, 4, 5000)).astype(np.uint8)
    found = []
    for rows in (1, 300, 10_000):
        monkeypatch.setattr(forest, "ALONE_ROWS", rows)
        found.append(forest.grow_below(codes, marks, 1, 12, 3, np.random.default_rng(1)))
    assert len(found[0]["node"]) > 300 and found[0]["total"].sum() > 5 * (marks & 15).sum()
    for other in found[1:]:
        assert all(np.array_equal(values, other[name]) for name, values in found[0].items())


def test_no_task_gets_rows_for_a_table_of_bins_at_every_node(spark, rows, monkeypatch):
    """Deep nodes are grown from their own rows, so the steps over all rows don't grow with the number of nodes."""
    counted = []
    best = forest._cut_large_nodes
    monkeypatch.setattr(forest, "_cut_large_nodes", lambda *args: counted.append(best(*args)) or counted[-1])
    model = fitted(rows, trees=5, depth=12)
    assert model.stages[-1].totalNumNodes > 500 and counted[0][1] is None


@pytest.mark.parametrize("nodes", [500, 4_000_000])
def test_forest_scores_are_those_of_the_model(rows, monkeypatch, nodes):
    monkeypatch.setattr(trees, "NODES_AT_ONCE", nodes)
    model, given = fitted(rows, trees=9, depth=8), rows.withColumn("ts", F.lit(dt.datetime(2026, 1, 2)).cast("timestamp_ntz")).withColumn("note", F.lit(None).cast("string"))
    monkeypatch.setattr(type(model.stages[-1]), "transform", None)
    found = classifiers.positive_probability(model, given, "p")
    assert found.columns == [*given.columns, "p"] and found.drop("p").exceptAll(given).isEmpty()
    monkeypatch.undo()
    expected = model.transform(given).select("reading_id", vector_to_array("probability")[1].alias("wanted"))
    assert found.join(expected, "reading_id").where("p = wanted").count() == rows.count()


def test_trees_grown_in_turns_are_those_grown_at_once_and_leave_no_shuffle(spark, rows, monkeypatch, tmp_path):
    once = nodes_of(fitted(rows, trees=5, depth=8), f"{tmp_path}/a")
    sessions, new = [], type(spark).newSession
    monkeypatch.setattr(type(spark), "newSession", lambda self: sessions.append(new(self)) or sessions[-1])
    monkeypatch.setattr(forest, "DEALT_BYTES", 2 * 4000 * 4)
    assert nodes_of(fitted(rows, trees=5, depth=8), f"{tmp_path}/b").split("\n")[1:] == once.split("\n")[1:]
    assert [s.conf.get(forest.CLEAN_SHUFFLES) for s in sessions] == ["true"] and spark.conf.get(forest.CLEAN_SHUFFLES) == "false"
