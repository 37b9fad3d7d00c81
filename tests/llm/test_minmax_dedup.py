"""Near-copy groups by min-max hashing against comparing every pair."""

from collections import Counter

import numpy as np
import pytest

from windsight.llm import minmax_dedup

WORDS = [f"w{i}" for i in range(3000)]


def _texts():
    """Copies with growing changes, short and odd texts, made up for the test."""
    draw = np.random.RandomState(8)
    texts = [None, "", " \n", "one", "one", "A b", "a B", "one two three four", "x " * 4000]
    for size in (7, 9, 30, 120, 700):
        base = list(draw.choice(WORDS, size))
        texts.append(" ".join(base))
        for changes in (0, 1, 1, 2, 3, 4, 6, 12):
            changed = list(base)
            for at in draw.randint(0, size, changes):
                changed[at] = f"new{draw.randint(9999)}"
            texts += [" ".join(changed), " ".join(changed[1:])]
    return texts


def _shingles(text, size):
    words = (text or "").encode().lower().split()
    n = min(size, len(words))
    return {tuple(words[a:a + n]) for a in range(len(words) - n + 1)} if n else set()


def _groups(texts, size, percent):
    sets = [_shingles(t, size) for t in texts]
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= percent * len(one | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("blocks", ["one block", "many blocks"])
@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80), (3, 60), (3, 100)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, blocks, size, percent):
    if blocks == "many blocks":
        monkeypatch.setattr(minmax_dedup, "BLOCK_SETS", 3)
        monkeypatch.setattr(minmax_dedup, "SHARED_SETS", 1)
    texts = _texts()
    sets, group = _groups(texts, size, percent)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, member int, label string")
    found = {r.doc_id: tuple(r) for r in minmax_dedup.near_copy_groups(docs.repartition(5), size, percent).collect()}
    assert found == {i: (i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}


def test_only_texts_that_may_have_near_copies_are_shuffled(spark):
    docs = spark.range(-3000, 3000).selectExpr("id member", "string(id) text")
    members = docs.where("member % 50 = 0").select("member")
    found = minmax_dedup._likely(docs, members)
    assert members.join(found, "member", "left_anti").isEmpty() and found.count() < 150
    assert "hashpartitioning(member" not in found._jdf.queryExecution().executedPlan().toString()


def test_repeated_rows_and_rows_without_an_id(spark):
    one, two = "a b c d e f", "g h i j k l"
    rows = [(5, one), (5, one), (None, one), (None, two), (None, two), (None, None), (7, "m n o"), (7, "p q r"), (8, "p q r")]
    found = minmax_dedup.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert Counter(map(tuple, found)) == Counter([(5, 4, 5, True)] * 2 + [(None, 4, 5, False)] + [(None, 4, None, True)] * 2 + [(None, 0, None, True)]
                                                 + [(7, 1, 7, True)] * 2 + [(8, 1, 7, False)])
    assert minmax_dedup.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_copies_take_a_single_walk_and_others_all_they_need():
    draw = np.random.default_rng(2)
    base = draw.integers(0, 1 << 60, 100).astype(np.uint64)
    copies = [np.unique(np.append(base[:-1], np.uint64(i))) for i in range(50)]
    others = [np.unique(draw.integers(0, 1 << 60, 20).astype(np.uint64)) for _ in range(3)]
    groups = minmax_dedup.link_sets(copies + others, 85)
    assert len(set(groups[:50].tolist())) == 1 and len(set(groups.tolist())) == 4


def test_bands_agree_as_often_as_the_similarity_says():
    draw = np.random.default_rng(3)
    orders, agree = minmax_dedup.hash_orders(85), []
    for _ in range(200):
        values = draw.integers(0, 1 << 63, 110).astype(np.uint64)
        one, other = (minmax_dedup.band_keys(v, orders) for v in (values[:100], values[10:]))
        agree.append(np.mean(np.equal(one, other)))
    assert abs(np.mean(agree) - (90 / 110) ** minmax_dedup.BAND_VALUES) < 0.03
