"""Aligned tokens against overlapping every pair of byte ranges."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from windsight.llm import token_alignment

#: Null, empty, odd and long texts, made up for the test.
TEXTS = [None, "", " ", "word", "a  b", "É ß\x1c中文 \x85x", "<s> </s> <|endoftext|>", "has ▁ inside", "\x00 null", "Tokenization of unbelievable words, isn't it?",
         "same text here", "same text here", "naïve café — déjà vu 🙂 end", "line\none\n\nline two\t tab", "x" * 500, "the cat sat on the mat " * 300]


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def _ranges(pieces):
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends], ends))


def _expected(models):
    one, two = Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    one.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    rows, counts = [], Counter()
    for text in TEXTS:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)) if text else ([], [])
        spelled_a = [bytes(byte[c] for c in one.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [two.id_to_piece(i)]]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            rows.append(([], [], [], ""))
            continue
        ranges_a, ranges_b = _ranges(spelled_a), _ranges(spelled_b)
        links = [(a[i], b[j]) for i, (s, e) in enumerate(ranges_a) for j, (u, v) in enumerate(ranges_b) if max(s, u) < min(e, v)]
        cuts = sorted({e for _, e in ranges_a} & {e for _, e in ranges_b})
        groups = ["|".join(",".join(str(t) for t, (_, e) in zip(ids, ranges) if start < e <= end) for ids, ranges in ((a, ranges_a), (b, ranges_b)))
                  for start, end in zip([0, *cuts], cuts)]
        rows.append((a, b, links, ";".join(groups)))
        counts.update(links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, len(a), len(b), len(groups.split(";")) if groups else 0, len(links), sum(counts[x] == best[x[1]] for x in links),
             sum(counts[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, (a, b, links, groups) in enumerate(rows)]


def test_words_are_encoded_like_whole_texts(models):
    draw = np.random.RandomState(1)
    parts = [" ", "  ", " ", "\n", "\t", "\xa0", "\x1c", "\x85", "'s", "don't", "word", "Éa", "12", "3a", "...", "中文", "🙂", "<s>", "<|endoftext|>", "A", "-"]
    texts = ["".join(draw.choice(parts, draw.randint(1, 12))) for _ in range(20_000)]
    one, two = Tokenizer.from_str(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    one.encode_special_tokens = True
    words = token_alignment.split_words(texts)
    assert token_alignment.byte_level(models[0]).text_ids(*words).to_pylist() == [
        e.ids for e in one.encode_batch([" " + t for t in texts], add_special_tokens=False)]
    assert token_alignment.sentence_pieces(models[1]).text_ids(*words).to_pylist() == two.encode(texts)


@pytest.mark.parametrize("block_bytes", [50, 4_000_000])
def test_report_equals_overlapping_all_ranges(spark, models, monkeypatch, block_bytes):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", block_bytes)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, block string")
    found = token_alignment.alignment_report(docs.repartition(3), *models).orderBy("doc_id").collect()
    assert list(map(tuple, found)) == _expected(models)


def test_rows_without_an_id_and_empty_tables(spark, models):
    docs = spark.createDataFrame([(None, "a word"), (1, "a word"), (1, "a word"), (None, None)], "doc_id long, text string")
    found = token_alignment.alignment_report(docs, *models).collect()
    assert sorted((r.doc_id is None, r.n_a > 0) for r in found) == [(False, True), (False, True), (True, False), (True, True)]
    assert token_alignment.alignment_report(docs.limit(0), *models).isEmpty()
    assert [tuple(r) for r in token_alignment.alignment_report(docs.where("text is null"), *models).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]
