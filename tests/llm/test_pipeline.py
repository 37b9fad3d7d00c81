"""Pipeline stages on rows whose ids are missing, repeated or unique."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

WORDS = [f"w{i}" for i in range(3000)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def _text(draw, size=60):
    return " ".join(draw.choice(WORDS, size))


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def _kept(frame):
    return Counter((r.doc_id, r.text) for r in frame.collect())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw, folder = np.random.RandomState(1), str(tmp_path_factory.mktemp("corpus"))
    leaked = _text(draw, 30)
    spark.createDataFrame([("a", leaked), (None, None), ("b", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, leaked


def test_leaks_go_and_their_neighbours_stay(spark, tables):
    draw, (folder, leaked) = np.random.RandomState(2), tables
    clean = [_text(draw) for _ in range(4)]
    stay = [(1, clean[0]), (None, clean[1]), (None, clean[2]), (2, clean[3]), (3, ""), (None, None)]
    go = [(2, f"{clean[3]} {leaked}"), (None, f"x {leaked} y"), (4, leaked.upper())]
    assert _kept(corpus_pipeline.drop_benchmark_leaks(spark, _docs(spark, stay + go), folder)) == Counter(stay)


def test_one_of_each_group_stays(spark, tables):
    draw = np.random.RandomState(3)
    one, two, three = (_text(draw, 200) for _ in range(3))
    stay = [(3, one), (4, two), (4, three), (8, ""), (9, ""), (None, None), (None, two.upper() + " " + _text(draw, 200))]
    go = [(5, one + " more"), (None, one), (7, "more " + three), (None, "less " + two)]
    assert _kept(corpus_pipeline.keep_one_of_near_copies(spark, _docs(spark, stay + go), tables[0])) == Counter(stay)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_and_empty_tables(spark, tables, name, stage):
    docs = _docs(spark, [(1, _text(np.random.RandomState(4))), (1, "short"), (None, None), (2, ""), (2, ""), (3, "word " * 3000)])
    for rows in (docs, docs.limit(0)):
        found = stage(spark, rows, tables[0])
        assert name == "packing" or found.columns == docs.columns
        assert found.count() <= rows.count()
