"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from windsight.llm import stratified_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _ranked(docs, items, top):
    """Every item's best documents, by plain counting."""
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = {}
    for item, text in items:
        scores = []
        for doc, bag in bags:
            m = 25 + 75 * bag.total() * n_docs // total if bag else 0
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t, n in Counter(_terms(text)).items() if bag[t])
            scores += [(-score, doc)] if score else []
        out[item] = [(r, d, -s) for r, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return {k: v for k, v in out.items() if v}


@pytest.fixture(params=["few large", "many small"])
def segments(request, monkeypatch):
    if request.param == "many small":
        monkeypatch.setattr(stratified_search, "SEGMENT_TERMS", 50)
        monkeypatch.setattr(stratified_search, "QUERY_TERMS", 20)
        monkeypatch.setattr(stratified_search, "FIRST_STRATA", 1)


def test_ranks_equal_those_of_scoring_every_document(spark, segments):
    draw = np.random.RandomState(6)
    words = np.array([f"W{i}" for i in range(60)] + ["É", "中文", "x_y", "a-b", "ß1"])
    weights = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(draw.choice(words, draw.randint(1, 60), p=weights / weights.sum())) for _ in range(300)]
    docs = list(enumerate([None, "", "?!", "w1 " * 5000, *texts, *texts[:20]]))
    items = [("a", texts[3]), ("b", "w1"), ("c", "W1, w1; É x"), ("none", None), ("odd", "zzz"), ("d", "w2 w2 w3 " * 20), (None, "w5 w6")]
    rows = [(i, t, 1, "x") for i, t in docs]
    frame = spark.createDataFrame(rows, "doc_id long, text string, segment int, term string").repartition(4)
    found = {}
    for r in stratified_search.search_documents(frame, spark.createDataFrame(items * 2, "item_id string, text string")).collect():
        found.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    assert {k: sorted(v) for k, v in found.items()} == _ranked(docs, items, 10)


def test_rows_without_an_id_rank_last_and_repeated_rows_are_documents(spark):
    docs = spark.createDataFrame([(None, "red"), (4, "red"), (4, "red"), (2, "red"), (1, "blue"), (0, "green"), (6, "blue"), (7, "grey")],
                                 "doc_id long, text string")
    found = stratified_search.search_documents(docs, spark.createDataFrame([("i", "red")], "item_id string, text string")).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [2, 4, 4, None] and len({r.score for r in found}) == 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "red")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "red")], "item_id string, text string")
    for some_docs, some_items in ((docs.limit(0), items), (docs, items.limit(0)), (docs.limit(0), items.limit(0))):
        assert stratified_search.search_documents(some_docs, some_items).isEmpty()


def test_a_search_visits_no_stratum_that_cannot_matter(monkeypatch):
    monkeypatch.setattr(stratified_search, "FIRST_STRATA", 1)
    numbers = stratified_search._Numbers()
    docs = [np.array([numbers[b"rare"]] + [numbers[b"rest"]] * n) for n in range(200)]
    segment = stratified_search.Segment(stratified_search.pa.Table.from_batches(
        [stratified_search.build_segment(0, list(range(200)), docs, numbers, 200, sum(map(len, docs)))]))
    segment.starts[segment.m > 100] = 10**9  # a visit to long documents would now fail
    assert [d for d, _ in segment.search({"rare": 7}, 3)] == [0, 1, 2]
