"""The corpus jobs' own settings: limits, end ids, fixed rules and trusted documents."""

import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from windsight.llm import jobs

#: Made up for the tests: one text beyond the context, one far below it, one missing.
TEXTS = {7: "turbine blades " * 3000 + "end", 3: "Short text, é.", 5: None}
URLS = {1: ("http://news.example.org/es/1", "example.org/es/", "block"), 2: ("https://example.org/en/12", "example.org/en/1", "block"),
        3: ("https://example.org/en/2", "org/", "allow"), 4: ("http://a.com/fr/", "com/fr/", "allow"), 5: ("http://A.COM/de/x?y", "com/de/", "block"),
        6: ("http://a.net/de/x", None, "allow"), 7: (None, None, "allow")}
LABELS = [(3, 1, 0), (5, 1, 1), (7, 0, 0), (8, None, 0), (9, 1, None)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, url) for i, (url, *_) in URLS.items()], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_document_token_counts(spark, tables):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for row in jobs.document_token_counts(spark, tables).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text)) and row.over_limit == (row.n_tokens > 4096) == (row.doc_id == 7)
        fits = [n for n in range(max(0, row.fitting_chars - 20), min(len(text), row.fitting_chars + 20) + 1) if len(library.encode(text[:n])) <= 4096]
        assert row.fitting_chars == max(fits)
        assert len(row.prefix_steps) == len(text) + bool(text)


def test_written_token_ids(spark, tables):
    library, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    found = sorted(jobs.written_token_ids(spark, tables).collect())
    assert [row.doc_id for row in found] == sorted(TEXTS)
    for row in found:
        ids = [*library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_url_verdicts(spark, tables):
    assert {r.page_id: (r.rule, r.verdict) for r in jobs.url_verdicts(spark, tables).collect()} == {i: tuple(rest) for i, (_, *rest) in URLS.items()}


def test_trusted_documents(spark, tables):
    assert [r.doc_id for r in jobs.trusted_documents(spark, tables).collect()] == [3]
