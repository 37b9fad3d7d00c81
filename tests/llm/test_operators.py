"""Corpus operators against brute-force versions on small rows."""

import hashlib
import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from windsight.llm import (dac_tokens, decontaminate, jaccard_join, main_text, packing, page_tree, quality_rules, suffix_dedup,
                           token_counts, url_rules)

WORDS = [f"w{i}" for i in range(4000)]
#: Null, empty, blank, very long, tied and odd texts, made up for the tests.
ODD = [None, "", " \n\t", "one", "a  b", "ab " * 3000, "É ß\x1c中文 \x85x", "a.b, c!\nA.B, C!", "<s> </s> <|endoftext|>", "same text", "same text"]


def _texts():
    draw = np.random.RandomState(3)
    base = [list(draw.choice(WORDS, draw.randint(5, 300))) for _ in range(40)]
    passage = list(draw.choice(WORDS, 70))
    texts = [" ".join(b) for b in base]
    texts += [" ".join(b[:20] + passage + b[20:]) for b in base[:10]]
    for b in base[10:25]:
        changed = list(b)
        changed[draw.randint(len(b))] = "changed"
        texts += [" ".join(changed), " ".join(b)]
    return texts + ODD


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, i, "other") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words long, label string").repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def _rows(df):
    return {r[0]: r for r in df.collect()}


@pytest.mark.parametrize("length, gram", [(20, 6), (50, 12)])
def test_repeated_passages(docs, texts, empty, length, gram):
    found, seen = _rows(suffix_dedup.removal_report(docs, length, gram)), set()
    assert len(found) == len(texts)
    for i, text in texts.items():
        words = (text or "").encode().split()
        removed = set()
        for at in range(len(words) - length + 1):
            window = tuple(words[at:at + length])
            removed |= set(range(at, at + length)) if window in seen else set()
            seen.add(window)
        kept = b" ".join(w for j, w in enumerate(words) if j not in removed)
        assert tuple(found[i]) == (i, len(words), len(removed), hashlib.sha256(kept).hexdigest())
    assert suffix_dedup.removal_report(empty, length, gram).isEmpty()


@pytest.mark.parametrize("parts", [1, 7])
def test_rows_alike_keep_their_first_and_rows_without_an_id_stay(spark, parts):
    draw = np.random.RandomState(4)
    one, two, three, short = (" ".join(draw.choice(WORDS, n)) for n in (80, 90, 70, 10))
    rows = [(1, one, "a"), (1, one, "a"), (1, two, "b"), (2, short, "c"), (2, short, "c"), (None, three, "d"), (None, three, "d"), (None, one, "e"),
            (None, short, "f"), (3, f"{short} {two}", "g"), (None, None, "h")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, source string, n_chars int").repartition(parts)
    kept = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert kept.columns == docs.columns
    wanted = [(1, one, "a"), (1, two, "b"), (2, short, "c"), (2, short, "c"), (None, three, "d"), (None, short, "f"), (3, f"{short} ", "g"), (None, "", "h")]
    assert Counter(map(tuple, kept.collect())) == Counter((*r, len(r[1])) for r in wanted)
    report = suffix_dedup.removal_report(docs)
    assert Counter((r.doc_id, r.n_words, r.n_removed) for r in report.collect()) == Counter(
        [(1, 80, 0), (1, 80, 80), (1, 90, 0), (2, 10, 0), (2, 10, 0), (None, 70, 0), (None, 70, 70), (None, 80, 80), (None, 10, 0), (3, 100, 90), (None, 0, 0)])


def test_common_grams_do_not_change_the_repeats(docs, monkeypatch):
    plain = _rows(suffix_dedup.removal_report(docs, 20, 6))
    monkeypatch.setattr(suffix_dedup, "SOUGHT_SHARE", 1.0)
    monkeypatch.setattr(suffix_dedup, "COMMON_SUFFIXES", 2)
    assert len(suffix_dedup.common_grams(docs, 20, 6)) > 10
    assert _rows(suffix_dedup.removal_report(docs, 20, 6)) == plain


def test_windows_around_a_common_gram_are_dealt_apart_and_whole():
    draw = np.random.RandomState(5)
    passage = list(draw.choice(WORDS, 12))
    texts = [" ".join([*draw.choice(WORDS, 60), *passage, *draw.choice(WORDS, 60)]) for _ in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(300)), "digest": list(range(300)), "text": texts})
    runs = [suffix_dedup.minimiser_runs(suffix_dedup.hash_words(t.encode().split()), 20, 6) for t in texts]
    grams, counts = np.unique(np.concatenate([heads for _, heads, _ in runs]), return_counts=True)
    assert counts.max() > 100
    found = suffix_dedup._suffixes(batch, 20, 6, grams[counts > 10])
    assert max(Counter(found.column("gram").to_pylist()).values()) < 10
    carried = suffix_dedup.unpacked_windows(np.frombuffer(b"".join(found.column("windows").to_pylist()), np.uint8))
    assert set(carried.tolist()) == {w % (1 << 56) for w in np.concatenate([windows for *_, windows in runs]).tolist()}


def test_kept_text_keeps_its_white_space():
    assert suffix_dedup.kept_text("a  b\nc d", bytes([0, 1, 0, 0])) == "a  c d"


def test_token_counts_at_every_prefix(docs, texts):
    model = token_counts.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = _rows(token_counts.token_counts(docs, model, 100))
    for i, text in texts.items():
        row, text = found[i], text or ""
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), len(library.encode(text)), len(library.encode(text)) > 100)
        if 0 < len(text) < 60:
            assert token_counts.counts_at_prefixes(row.prefix_steps) == [len(library.encode(text[:n])) for n in range(len(text) + 1)]


def test_token_files_round_trip(spark, docs, texts, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    dac_tokens.write_tokens(docs, tokenizer.to_str(), 2, f"{tmp_path}/ids")
    found, start = _rows(dac_tokens.read_documents(spark, f"{tmp_path}/ids")), 0
    for i, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i]) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("top", [200, 60_000, 1 << 31])
def test_coded_ids_are_read_one_by_one(top):
    ids = np.random.RandomState(1).randint(0, top, 1500).astype(np.uint32)
    coded = dac_tokens.CodedIds(dac_tokens.encode_ids(ids))
    assert [coded[i] for i in range(len(ids))] == ids.tolist() == coded.all().tolist()


def test_benchmark_passages(spark, docs, texts, empty):
    items = {"x": " ".join(texts[0].split()[:15]), "short": "ONE", "b": "A b c", "none": None, "blank": "?!", "x2": texts[3]}
    benchmark = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = _rows(decontaminate.contamination_report(decontaminate.contaminated_words(docs, benchmark)))
    for i, text in texts.items():
        words, hit, names = decontaminate.letter_words((text or "").encode()), set(), set()
        for name, item in items.items():
            wanted = decontaminate.letter_words((item or "").encode())
            size = min(10, len(wanted))
            windows = {tuple(wanted[a:a + size]) for a in range(len(wanted) - size + 1)} if size else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names.add(name)
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert tuple(found[i]) == (i, len(words), len(hit), len(names), digest, bool(hit))
    assert decontaminate.contaminated_words(empty, benchmark).isEmpty()


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_copies(docs, texts, empty, size, percent):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets[i] = {tuple(words[a:a + n]) for a in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = _rows(jaccard_join.jaccard_groups(docs, size, percent))
    assert {i: tuple(r) for i, r in found.items()} == {i: (i, len(sets[i]), group[i]) for i in sets}
    assert jaccard_join.jaccard_groups(empty, size, percent).isEmpty()


def test_quality_counts(docs, texts):
    found = _rows(quality_rules.judge_documents(docs, docs.where("doc_id < 20")).select("document.doc_id", "*"))
    for i, text in texts.items():
        words = (text or "").encode().split()
        windows = Counter(tuple(words[a:a + 5]) for a in range(len(words) - 4))
        repeated = {j for a in range(len(words) - 4) if windows[tuple(words[a:a + 5])] > 1 for j in range(a, a + 5)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(len(w.decode()) for w in words), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (row.base_failed and row.kept)


def test_every_trusted_document_counts(spark):
    docs = spark.range(300_000).select(F.col("id").alias("doc_id"), F.when(F.xxhash64("id") < 0, "soon").otherwise("late").alias("text"))
    weights = quality_rules.bucket_weights(docs, docs)
    assert spark.range(1).select(F.array_distinct(weights)).first()[0] == [0.0]


def test_a_bad_pair_of_ordinary_words_lowers_the_score(spark):
    texts = ["red apple blue stone " * 5, "red stone blue apple " * 5]
    docs = spark.createDataFrame([(i, texts[i % 2]) for i in range(2000)], "doc_id long, text string")
    judged = quality_rules.judge_documents(docs, docs.where("doc_id % 2 = 0")).groupBy("document.text").agg(F.min("score"))
    scores = _rows(judged)
    assert scores[texts[1]][1] < -0.02 < 0 < scores[texts[0]][1]


def test_held_out_verdicts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{n}.parquet") for n in ("documents", "labels"))
    judged = quality_rules.judge_documents(docs, labels.where("quality = 1 and toxic = 0 and doc_id % 2 = 0"))
    rows = judged.select("document.doc_id", "kept", "base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").toPandas()
    clean, toxic = rows.query("quality == 1 and toxic == 0"), rows.query("toxic == 1")
    assert clean.kept.mean() > 0.97 and toxic.kept.mean() < 0.4


def test_best_boundaries_pad_least():
    lengths, counts = [1, 2, 5, 9, 10], [5, 1, 4, 2, 3]

    def padded(ends):
        return sum(n * min(e for e in ends if e >= size) for size, n in zip(lengths, counts))

    best = min(padded([a, b, 10]) for a in lengths for b in lengths)
    assert padded(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_hold_every_document_within_budget(spark):
    sizes = spark.createDataFrame([(i, n) for i, n in enumerate([None, 0, 1, 7, 7, 100, 900, 5000] * 50)], "doc_id long, n_tokens long")
    rows = packing.pack_documents(sizes, buckets=3, batch_tokens=2000).toPandas()
    assert len(rows) == 400 and rows[rows.n_tokens == 0].batch_id.isna().all()
    filled = rows[rows.n_tokens > 0]
    assert (filled.padded_tokens >= filled.n_tokens).all()
    batches = filled.groupby("batch_id").padded_tokens.agg(["sum", "count"])
    assert ((batches["sum"] <= 2000) | (batches["count"] == 1)).all()


def test_mined_url_rules_like_all_combinations(spark):
    """Made-up URLs whose badness hangs on words deep in the path, the query and a host label."""
    draw = np.random.RandomState(3)
    words, labelled = ["a", "b", "c", "win", "casino"], []
    for _ in range(400):
        host, deep, key = ("-".join(draw.choice(words, 2)), draw.choice(words), draw.choice(words))
        url = f"http://{host}.net/x/y/{deep}/p?s=1&{key}=2"
        labelled.append((url, bool(deep == "win" and key == "casino" or "casino-win" in host)))
    support, confidence = 0.01, 0.9
    mined = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"), support, confidence)

    frame = spark.createDataFrame(labelled, "url string, bad boolean")
    rows = [(set(r.tokens), r.bad) for r in frame.select(url_rules.url_tokens(F.col("url")).alias("tokens"), "bad").collect()]
    every = sorted(set().union(*(tokens for tokens, _ in rows)))

    def is_rule(combination):
        bad = [b for tokens, b in rows if tokens >= combination]
        return sum(bad) >= support * len(rows) and sum(bad) >= confidence * len(bad)

    assert mined and all(is_rule(rule) for rule in mined)
    assert frozenset(["path=win", "query=casino"]) in mined
    for size in (1, 2, 3):
        for combination in map(frozenset, itertools.combinations(every, size)):
            if is_rule(combination):  # blocks nothing that the mined rules let pass
                assert all(any(rule <= tokens for rule in mined) for tokens, _ in rows if tokens >= combination)


def test_url_rules_of_odd_rows(spark):
    """Tokens that always come together don't multiply, and rows without a URL, label or word don't count."""
    long = "http://h.org/" + "/".join(f"w{i}" for i in range(60))
    rows = [(long, i % 2 == 0) for i in range(40)] + [(None, True), ("", None), ("://", None), ("http://b.net", True)] * 5
    mined = url_rules.mine_rules(spark.createDataFrame(rows, "url string, bad boolean"), 0.05, 0.8)
    assert mined == [frozenset(["domain=b.net"])]
    assert url_rules.mine_rules(spark.createDataFrame([], "url string, bad boolean"), 0.05, 0.8) == []


def test_url_verdicts(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block")]
    urls = [None, "no scheme", "http://A.Example.ORG/es/1?x", "https://x.org", "https://x.org/a#b", "http://bad.net/x", "http://notexample.org/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([("http://bad.net/y", True)] * 9 + [("http://fine.net/y", False)] * 9, "url string, bad boolean")
    found = _rows(url_rules.judge_urls(pages, rules, url_rules.mine_rules(labelled, 0.1, 0.8)))
    assert [tuple(found[i])[1:] for i in range(len(urls))] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "/es/1", "example.org/es/", "block"), ("x.org", "", None, "allow"),
        ("x.org", "/a", "org/", "allow"), ("bad.net", "/x", None, "block"), ("notexample.org", "/es/", "org/", "allow")]


@pytest.fixture(scope="module")
def pages(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")


@pytest.fixture(scope="module")
def trees(pages):
    return main_text.fit_trees(pages)


def _page_rows(spark, htmls):
    return spark.createDataFrame(list(enumerate(["u"] * len(htmls))), "page_id long, url string").join(
        spark.createDataFrame(list(enumerate(htmls)), "page_id long, html string"), "page_id")


def test_main_text(spark, trees):
    # Pages made up for the test, with markup that the sample lacks.
    page = ("<html><head><title>t</title></head><body><header><p>Name</p></header><div id='cookie-notice'>We use cookies</div><{0}><h1>Title &amp; more</h1>"
            "<p>First \n part<br>goes <b>on</b></p><aside><p>Related</p></aside><p>Second part of the text</{1}><div class='comments'><p>I agree</p></div>"
            "<form>Mail <input></form><footer>Imprint</footer></body></html>")
    htmls = [page.format(w, w.split()[0]) for w in ("article", "main", "div class='content'")] + [None, ""]
    found = _rows(main_text.main_texts(_page_rows(spark, htmls), trees))
    wanted = "Title & more\nFirst part goes on\nSecond part of the text"
    assert [found[i].text for i in range(5)] == [wanted] * 3 + ["", ""] and found[0].n_chars == len(wanted)


#: Ways to write an article and its surroundings that name neither, and one with reader comments.
TEMPLATES = {
    "unknown name": [("<article>", "<div class='x2'>"), ("</article>", "</div>")],
    "no wrapper": [("<article>", ""), ("</article>", "")],
    "nested": [("<article>", "<div><div id='k7'><div class='x2'>"), ("</article>", "</div></div></div>")],
    "table": [("<article>", "<table><tr><td>"), ("</article>", "</td></tr></table>")],
    "no names": [("<article>", "<div>"), ("</article>", "</div>"), ("<nav>", "<div>"), ("</nav>", "</div>"), ("<footer>", "<div>"),
                 ("</footer>", "</div>"), (' class="ad"', "")],
    "comments": [("</article>", "<section class='comments'><p>Thank you for this.</p><p>I do not agree at all.</p></section></article>")],
}


@pytest.mark.parametrize("template", TEMPLATES)
def test_main_text_in_other_templates(spark, pages, trees, template):
    """An article keeps its text when the page is written in a template that was never fitted."""
    def rewritten(html):
        for old, new in TEMPLATES[template]:
            html = html.replace(old, new)
        return html

    htmls = [r.html for r in pages.orderBy("page_id").collect()]
    usual = _rows(main_text.main_texts(_page_rows(spark, htmls), trees))
    found = _rows(main_text.main_texts(_page_rows(spark, list(map(rewritten, htmls))), trees))
    assert all(r.text for r in usual.values())
    assert sum(found[i].text == usual[i].text for i in usual) >= 0.97 * len(usual)


def test_main_text_without_landmarks_or_model(spark):
    prose = "<div><a href='/'>Home</a> <a href='/b'>More</a></div><div><h2>Title</h2><p>Some words of the text.</p><p>And some more of them.</p></div>"
    pages = _page_rows(spark, [f"<body>{prose}</body>"] * 3 + ["Just <b>one</b> line", "<p></p>"])
    found = _rows(main_text.main_texts(pages, main_text.fit_trees(pages)))
    wanted = "Title\nSome words of the text.\nAnd some more of them."
    assert [found[i].text for i in range(5)] == [wanted] * 3 + ["Just one line", ""]
    found = _rows(main_text.main_texts(pages, None))
    assert [found[i].text for i in range(5)] == [wanted] * 3 + ["Just one line", ""]
    assert main_text.fit_trees(pages.limit(0)) is None and main_text.main_texts(pages.limit(0), None).count() == 0


def test_consistent_choice_is_the_likeliest():
    """Equal to trying every labelling in which no dropped element holds a kept one."""
    draw = np.random.RandomState(5)
    order = page_tree.page_order(page_tree.parse_page("<div><p>a</p><div><p>b</p><p>c</p></div></div><div><p>d</p></div><p>e</p>"))
    own = [e for e in order if main_text.decides(e)]
    for _ in range(30):
        margins = draw.normal(0, 1, len(order))
        odds = dict(zip(order, 2 * margins))
        choices = (set(c) for n in range(len(own) + 1) for c in itertools.combinations(own, n))
        allowed = [c for c in choices if all(e.parent in c or e.parent not in own for e in c)]
        best = max(allowed, key=lambda c: sum(odds[e] for e in c))
        assert main_text.consistent_choice(order, margins) & set(own) == best


def test_page_features_are_linear_in_siblings():
    order = page_tree.page_order(page_tree.parse_page("<ul>" + "<li>word" * 50_000 + "</ul>"))
    rows = page_tree.page_features(order)
    assert len(rows) == len(order) == 50_002 and rows[-1][-4:-1] == (49_999, 50_000, 50_000)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_set_tree_links_like_comparing_every_pair(percent):
    draw = np.random.default_rng(percent)
    sets = {}
    for base in draw.integers(0, 1 << 60, (8, 20)):
        for _ in range(12):
            changed = np.where(draw.random(20) < 0.1, draw.integers(0, 50, 20), base)[:draw.integers(1, 21)]
            values = np.unique(changed.astype(np.uint64))
            sets[values.tobytes()] = values
    sets = list(sets.values())
    groups = list(range(len(sets)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            both = len(np.intersect1d(one, other))
            if 100 * both >= percent * (len(one) + len(other) - both):
                groups = [groups[b] if g == groups[a] else g for g in groups]
    found = jaccard_join.SetTree(sets, percent).link_all()
    assert len(set(zip(found, groups))) == len(set(found)) == len(set(groups))
