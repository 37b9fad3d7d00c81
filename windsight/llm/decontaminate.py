"""Benchmark decontamination by winnowing.

The smallest k-gram hash of every sliding window is a fingerprint.  Two texts
that share a whole window share its smallest hash, so every shared passage of
``WINDOW`` words has a common fingerprint; each such hit is extended over the
benchmark window around it and kept if all words agree.

The benchmark side is dealt into blocks of bounded size.  Each block travels
to the tasks as a fingerprint index, and the documents stream past the blocks
in one pass without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from windsight.llm.text_blocks import cover, gram_hashes, hash_words, map_batches, text_bytes

#: Words of a benchmark window; an item with fewer words is one window.
WINDOW = 10
#: Words of a fingerprinted gram.
GRAM = 4
#: Bytes of benchmark text in one block, which bounds what is sent to the tasks.
BLOCK_BYTES = 8 << 20

#: Upper case to lower case; other ASCII characters than letters and digits to a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def letter_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of non-ASCII characters, A-Z lower-cased."""
    return text.translate(_LETTERS).split()


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in every run of ``window`` grams, the last on ties."""
    if len(grams) < window:
        return np.empty(0, np.int64)
    views = np.lib.stride_tricks.sliding_window_view(grams[::-1], window)
    lowest = len(grams) - 1 - (np.arange(len(views)) + views.argmin(axis=1))
    return lowest[np.concatenate([[True], lowest[1:] != lowest[:-1]])]


class BenchmarkIndex:
    """Fingerprints of benchmark windows, for one block of items."""

    def __init__(self, items: list[tuple[str, bytes]]):
        self.windows: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        prints: dict[int, dict[int, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = letter_words(text)
            size = min(WINDOW, len(words))
            if not size:
                continue
            hashes, gram = hash_words(words), min(GRAM, size)
            grams = gram_hashes(hashes, gram)
            for start in range(len(words) - size + 1):
                window = grams[start:start + size - gram + 1]
                at = size - gram - int(window[::-1].argmin())
                content = b" ".join(words[start:start + size])
                self.windows[size][content].add(item)
                prints[size][int(window[at])].add((at, content))
        self.prints = {size: (np.array(sorted(p), np.uint64), dict(p)) for size, p in prints.items()}
        self.windows = {size: dict(w) for size, w in self.windows.items()}

    def hits(self, words: list[bytes], hashes: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Mask of the words inside an occurring window, and the items it belongs to."""
        mask, items = np.zeros(len(words), bool), set()
        for size, (known, contents) in self.prints.items():
            gram = min(GRAM, size)
            grams = gram_hashes(hashes, gram)
            places = winnow(grams, size - gram + 1)
            if not len(places):
                continue
            slots = np.minimum(np.searchsorted(known, grams[places]), len(known) - 1)
            starts = set()
            for place in places[known[slots] == grams[places]].tolist():
                for at, content in contents[int(grams[place])]:
                    start = place - at
                    if start >= 0 and b" ".join(words[start:start + size]) == content:
                        starts.add(start)
                        items |= self.windows[size][content]
            if starts:
                mask |= cover(np.array(sorted(starts)), size, len(words))
        return mask, items


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, bytes]]]:
    block, size = [], 0
    for row in benchmark.selectExpr("cast(item_id as string) item_id", "text").distinct().toLocalIterator():
        if row.item_id is None or row.text is None:
            continue
        block.append((row.item_id, row.text.encode()))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def contaminated_words(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in every whole document.

    Returns ``doc_id``, ``text``, ``n_words``, ``hit`` (one byte a word, 1
    inside an occurring benchmark window) and ``items`` (sorted ids of the items
    with occurring windows).  Null and empty texts have no words; null or
    wordless items match nothing; repeated items count once.
    """
    found = docs.selectExpr("cast(doc_id as long) doc_id", "text", "cast(null as binary) hit", "cast(array() as array<string>) items")
    schema = "doc_id long, text string, hit binary, items array<string>, n_words long"
    for block in _blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex(block))

        def rows(batch: pa.RecordBatch, index=index) -> dict:
            hits, items, sizes = [], [], []
            for text, hit, named in zip(text_bytes(batch), batch.column("hit").to_pylist(), batch.column("items").to_pylist()):
                words = letter_words(text)
                mask, more = index.value.hits(words, hash_words(words))
                hits.append((mask | np.frombuffer(hit, bool) if hit else mask).tobytes())
                items.append(sorted(more.union(named)))
                sizes.append(len(words))
            return {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "hit": pa.array(hits, pa.binary()),
                    "items": pa.array(items, pa.list_(pa.string())), "n_words": pa.array(sizes, pa.int64())}

        found = map_batches(found.select("doc_id", "text", "hit", "items"), rows, schema)
    return found


def contamination_report(found: DataFrame) -> DataFrame:
    """Counts per document of :func:`contaminated_words`, with a digest of the item ids."""

    def rows(batch: pa.RecordBatch) -> dict:
        items = batch.column("items").to_pylist()
        hit = [sum(h) for h in batch.column("hit").to_pylist()]
        return {"doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"), "n_hit": pa.array(hit, pa.int64()),
                "n_items": pa.array(list(map(len, items)), pa.int64()),
                "items_sha256": [hashlib.sha256(",".join(i).encode()).hexdigest() for i in items],
                "contaminated": [h > 0 for h in hit]}

    return map_batches(found.select("doc_id", "n_words", "hit", "items"), rows,
                       "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")
