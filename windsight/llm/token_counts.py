"""Exact token counts at every prefix of a text.

A byte-pair encoding of a prefix ends in one determined last piece, and what
stands before that piece is the encoding of a shorter prefix.  So the count at
a prefix is one more than the count at the place where its last piece starts:
dynamic programming from left to right gives every prefix's count without
encoding any prefix.  Pieces never span the start of a new word, so the table
is built word by word and shared by all texts that a worker sees.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from windsight.llm.text_blocks import map_batches

SPACE = "▁"
#: Entries that a worker remembers per table before it starts over.
REMEMBERED = 400_000


class PrefixCounter:
    """Prefix token counts for a sentencepiece BPE model given as bytes."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        self.pieces = {self.model.id_to_piece(i) for i in ids
                       if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.longest = max(map(len, self.pieces))
        #: Neighbouring characters that some piece holds; a text can be cut between any others.
        self.joined = {p[i:i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.fits: dict[str, dict[str, bool]] = {}
        self.parts: dict[str, tuple[int, bytes]] = {}
        self.units: dict[str, tuple[int, bytes]] = {}

    def _fits(self, left: str, piece: str) -> bool:
        """Whether ``piece`` is one token and stays apart from the token before it."""
        if piece not in self.pieces:
            return False
        # A line feed is never merged, so it shields the pair from the leading space.
        found = self.model.encode("\n" + left + piece, out_type=str)[2:]
        return found == ([left, piece] if left else [piece])

    def _part(self, text: str) -> tuple[int, bytes]:
        """Token count of a part that is encoded on its own, and how the count
        changes with each code point, one signed byte each."""
        fits, longest = self.fits, self.longest
        counts, lasts, after = [0], [""], [fits.setdefault("", {})]
        for end in range(1, len(text) + 1):
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                piece, known = text[start:end], after[start]
                ok = known.get(piece)
                if ok is None:
                    ok = known[piece] = self._fits(lasts[start], piece)
                if ok:
                    counts.append(counts[start] + 1)
                    lasts.append(piece)
                    after.append(fits.setdefault(piece, {}))
                    break
            else:
                counts.append(counts[-1] + len(text[end - 1].encode()))  # spelled out in bytes
                lasts.append("")
                after.append(fits[""])
        return counts[-1], bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])

    def _unit(self, word: str) -> tuple[int, bytes]:
        """The same for a word with its leading space, from its parts."""
        text, joined = SPACE + word, self.joined
        cuts = [i for i in range(1, len(text)) if text[i - 1:i + 1] not in joined]
        total, steps = 0, b""
        for start, end in zip([0, *cuts], [*cuts, len(text)]):
            part = text[start:end]
            found = self.parts.get(part)
            if found is None:
                if len(self.parts) >= REMEMBERED:
                    self.parts.clear()
                found = self.parts[part] = self._part(part)
            total, steps = total + found[0], steps + found[1]
        return total, steps

    def words(self, text: str) -> list[str]:
        """The text's words without the one space before each."""
        if "  " not in text and SPACE not in text and text[:1] != " " and text[-1:] != " ":
            return text.split(" ") if text else []
        return [u[1:] for u in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]

    def entries(self, text: str) -> list[tuple[int, bytes]]:
        words = self.words(text)
        try:
            return list(map(self.units.__getitem__, words))
        except KeyError:
            if len(self.units) >= REMEMBERED:
                self.units.clear()
            for word in words:
                if word not in self.units:
                    self.units[word] = self._unit(word)
            return list(map(self.units.__getitem__, words))

    def steps(self, text: str) -> bytes:
        """One signed byte per code point of the text after its added leading space."""
        return b"".join([e[1] for e in self.entries(text)])


def counts_at_prefixes(steps: bytes) -> list[int]:
    """Token counts of the prefixes of 0, 1, ... code points.

    The empty prefix has none; the leading space that the model adds counts
    from the first code point on.
    """
    totals = list(accumulate(s - 256 if s > 127 else s for s in steps))
    return [0, *totals[1:]]


def longest_prefix(steps: bytes, budget: int) -> int:
    """Code points of the longest prefix that takes at most ``budget`` tokens."""
    counts = np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64)
    counts[:1] = 0
    return int(np.flatnonzero(counts <= budget)[-1]) if steps else 0


_COUNTERS: dict[int, PrefixCounter] = {}


def read_model(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def token_counts(docs: DataFrame, model: bytes, limit: int, keep_steps: bool = True) -> DataFrame:
    """Token counts of every whole text.

    Returns ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``,
    ``fitting_chars`` (code points of the longest prefix within ``limit``
    tokens) and, with ``keep_steps``, ``prefix_steps``, which tells
    :func:`counts_at_prefixes` and :func:`longest_prefix` the same for any
    other limit.  A null or empty text has no tokens; repeated
    rows are each counted, other columns are ignored.  The model's bytes (a
    few hundred kilobytes) travel with the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict:
        counter = _COUNTERS.get(hash(shared.value))
        if counter is None:
            counter = _COUNTERS[hash(shared.value)] = PrefixCounter(shared.value)
        texts = [t or "" for t in batch.column("text").to_pylist()]
        steps = [counter.steps(t) for t in texts]
        counts = [int(np.frombuffer(s, np.int8).sum(dtype=np.int64)) for s in steps]
        out = {"doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(t.encode()) for t in texts], pa.int64()),
               "n_tokens": pa.array(counts, pa.int64()), "over_limit": pa.array([n > limit for n in counts])}
        fitting = [longest_prefix(s, limit) if n > limit else len(t) for t, n, s in zip(texts, counts, steps)]
        out["fitting_chars"] = pa.array(fitting, pa.int64())
        if keep_steps:
            out["prefix_steps"] = pa.array(steps, pa.binary())
        return out

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_chars long" + ", prefix_steps binary" * keep_steps
    return map_batches(docs.selectExpr("cast(doc_id as long) doc_id", "text"), rows, schema)
