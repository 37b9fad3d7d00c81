"""Which tokens of two tokenizers cover the same bytes.

Both tokenizers cut the same bytes, so a token is known by the place where it
ends.  An outer join on these places finds where both cut, and every row of it
is one pair of overlapping tokens.  The work on a block of documents is done on
Arrow columns.  How often two tokens overlap in the whole corpus is counted in
each block first and summed by Spark.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from windsight.llm.groups import written
from windsight.session import ship_package

#: Bytes of text after which a block is closed; a longer text has a block of its own.
BLOCK_BYTES = 2_000_000
#: Distinct words that a tokenizer gets at once.
ENCODED_WORDS = 20_000
#: Rows of documents have no ``pairs``; each block has one more row, with ``pairs`` only.
ALIGNED_SCHEMA = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary, "
                  "pairs array<struct<a:int,b:int,n:long>>")


#: A space between two characters that are none.  No token of either kind of tokenizer reaches over it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_UNEVEN = re.compile(r"\s\s|^\s|\s$")


def split_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, without the space before each, and how many each text has."""
    words = [(_CUT.split(t) if _UNEVEN.search(t) else t.split(" ")) if t else [] for t in texts]
    return pa.array(chain.from_iterable(words), pa.string()).dictionary_encode(), np.fromiter(map(len, words), np.int64, len(words))


class Vocabulary:
    """A tokenizer, given as a function that encodes a text with a space before it, and the bytes of every id."""

    def __init__(self, encode: Callable[[str], list[int]], pieces: list[bytes]):
        self._encode = encode
        self.pieces = pa.array(pieces, pa.binary())
        self.names = pa.array(map(str, range(len(pieces))), pa.string())

    def word_ids(self, words: list[str]) -> pa.ListArray:
        """Ids of every word.  Plain words are encoded in one text, and told apart by their bytes."""
        plain = np.array([w.strip() == w != "" and "▁" not in w for w in words], bool)
        ids, counts = [np.empty(0, np.int32)], np.zeros(len(words), np.int64)
        order = np.append(np.flatnonzero(plain), np.flatnonzero(~plain))
        for at in range(0, plain.sum(), ENCODED_WORDS):
            chosen = order[at:min(at + ENCODED_WORDS, plain.sum())]
            some = [words[i] for i in chosen]
            ids.append(np.array(self._encode(" ".join(some)), np.int32))
            ends = np.cumsum(pc.binary_length(self.pieces.take(pa.array(ids[-1]))).to_numpy())
            cuts = np.searchsorted(ends, np.cumsum([len(w.encode()) + 1 for w in some]), "right")
            counts[chosen] = np.diff(cuts, prepend=0)
        for i in np.flatnonzero(~plain):
            ids.append(np.array(self._encode(words[i]), np.int32))
            counts[i] = len(ids[-1])
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts[order])), pa.int32()), pa.array(np.concatenate(ids)))
        return lists.take(pa.array(np.argsort(order)))

    def text_ids(self, words: pa.DictionaryArray, sizes: np.ndarray) -> pa.ListArray:
        """Ids of every text, given by :func:`split_words`; each distinct word is encoded once."""
        ids = self.word_ids(words.dictionary.to_pylist()).take(words.indices)
        ends = np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(ends[np.append(0, np.cumsum(sizes))], pa.int32()), ids.flatten())


def byte_level(model: str) -> Vocabulary:
    """A byte-level BPE tokenizer, given as JSON text, whose words begin at the last space before them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for every core
    tokenizer = Tokenizer.from_str(model)
    tokenizer.encode_special_tokens = True
    # Printable bytes are written as they are, the others as the code points from 256 on.
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    pieces = [bytes(byte.get(c, 63) for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
    return Vocabulary(lambda text: tokenizer.encode(" " + text, add_special_tokens=False).ids, pieces)


def sentence_pieces(model: bytes) -> Vocabulary:
    """A SentencePiece model whose pieces have spaces at their start only; it adds the first space itself."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = library.id_to_piece(list(range(library.get_piece_size())))
    pieces = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return Vocabulary(library.encode, pieces)


def _tokens(ids: pa.ListArray, vocabulary: Vocabulary, side: str) -> pa.Table:
    """Every token with its document's number and the place where it ends, counted from the block's start."""
    flat = ids.flatten()
    ends = pc.cumulative_sum(pc.binary_length(vocabulary.pieces.take(flat)))
    return pa.table({"end": ends, side: flat, f"doc_{side}": pc.list_parent_indices(ids)})


def _joined(values: pa.Array, ends: np.ndarray, separator: str) -> pa.Array:
    """Texts joined up to each of ``ends``."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values), separator)


def align(texts: list[str], a: Vocabulary, b: Vocabulary) -> tuple[dict, pa.Array]:
    """Token and link counts of each text, and the block's linked pairs with their counts.

    ``links`` has the place of every link's pair, in as few bytes as the block needs.
    """
    whole = pa.array([(" " + t).encode() if t else None for t in texts], pa.binary())
    ids, same, words = [], pc.is_valid(whole), split_words(texts)
    for vocabulary in (a, b):
        lists = vocabulary.text_ids(*words)
        spelled = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, vocabulary.pieces.take(lists.flatten())), b"")
        same = pc.and_(same, pc.fill_null(pc.equal(spelled, whole), False))
        ids.append(lists)
    ids = [pc.if_else(same, lists, pa.scalar([], lists.type)) for lists in ids]
    left, right = _tokens(ids[0], a, "a"), _tokens(ids[1], b, "b")
    links = left.join(right, "end", join_type="full outer").sort_by("end").combine_chunks()
    ends_a, ends_b = (pc.is_valid(links[side]).to_numpy() for side in ("a", "b"))
    both, size = ends_a & ends_b, len(texts)

    def per_text(docs: np.ndarray) -> np.ndarray:
        return np.bincount(docs, minlength=size)

    # A text's last place is an end for both, so the next end always belongs to the same text.
    link_a, link_b, docs = (pc.fill_null_backward(links[c]).to_numpy().astype(np.int64) for c in ("a", "b", "doc_a"))
    pairs = pa.array(link_a << 32 | link_b).dictionary_encode()
    counts = pa.table({"pair": pairs.indices}).group_by("pair").aggregate([([], "count_all")]).sort_by("pair")["count_all"]
    n_groups, n_links = per_text(docs[both]), per_text(docs)
    groups = pc.binary_join_element_wise(
        _joined(a.names.take(left["a"].combine_chunks()), np.flatnonzero(both[ends_a]) + 1, ","),
        _joined(b.names.take(right["b"].combine_chunks()), np.flatnonzero(both[ends_b]) + 1, ","), "|")
    lines = _joined(groups, np.cumsum(n_groups), ";").to_pylist()
    numbers = pairs.indices.to_numpy().astype(np.min_scalar_type(max(len(pairs.dictionary), 1)))
    report = {"n_a": per_text(left["doc_a"].to_numpy()), "n_b": per_text(right["doc_b"].to_numpy()), "n_groups": n_groups, "n_links": n_links,
              "groups_sha256": [hashlib.sha256(line.encode()).hexdigest() if line else "" for line in lines],
              "links": [part.tobytes() for part in np.split(numbers, np.cumsum(n_links)[:-1])]}
    keys = pairs.dictionary.to_numpy()
    return report, pa.StructArray.from_arrays([pa.array(keys >> 32, pa.int32()), pa.array(keys & 0xFFFFFFFF, pa.int32()), counts.combine_chunks()],
                                              ["a", "b", "n"])


_VOCABULARIES: dict[int, tuple[Vocabulary, Vocabulary]] = {}


def _aligned_blocks(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((byte_model, piece_model))
    ship_package(docs.sparkSession)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _VOCABULARIES:
            _VOCABULARIES[key] = byte_level(shared.value[0]), sentence_pieces(shared.value[1])
        block, ids, texts, held = TaskContext.get().partitionId() << 32, [], [], 0

        def rows() -> pa.RecordBatch:
            report, pairs = align(texts, *_VOCABULARIES[key])
            columns = {"block": [block] * len(ids), "doc_id": ids, **report, "pairs": [None] * len(ids)}
            schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *[(n, pa.int64()) for n in ("n_a", "n_b", "n_groups", "n_links")],
                                ("groups_sha256", pa.string()), ("links", pa.binary()), ("pairs", pa.list_(pairs.type))])
            one = pa.RecordBatch.from_arrays(
                [pa.array([block]), *[pa.nulls(1, t) for t in schema.types[1:-1]], pa.ListArray.from_arrays([0, len(pairs)], pairs)], schema=schema)
            return pa.concat_batches([pa.RecordBatch.from_pydict(columns, schema), one])

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids.append(doc)
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= BLOCK_BYTES:
                    yield rows()
                    block, ids, texts, held = block + 1, [], [], 0
        if ids:
            yield rows()

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(blocks, ALIGNED_SCHEMA)


REPORT_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _with_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Look up the corpus-wide counts of one block's links."""
    sizes = docs["n_links"].to_numpy()
    totals, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    places = pairs["place"].to_numpy()
    totals[places], best[places] = pairs["total"].to_numpy(), pairs["best"].to_numpy()
    parts = [np.frombuffer(links, f"u{len(links) // n}") for links, n in zip(docs["links"].to_pylist(), sizes.tolist()) if n]
    links, ends = np.concatenate([np.empty(0, np.uint8), *parts]).astype(np.int64), np.cumsum(sizes)
    for name, values in (("n_best", best), ("count_sum", totals)):
        sums = np.append(0, np.cumsum(values[links]))
        docs = docs.append_column(name, pa.array(sums[ends] - sums[ends - sizes]))
    return docs.select(REPORT_COLUMNS)


def alignment_report(docs: DataFrame, byte_model: str, piece_model: bytes) -> DataFrame:
    """How the tokens of two tokenizers (A byte-level, B SentencePiece) line up in every whole text.

    Returns per row of ``docs`` (``doc_id``, ``text``): ``n_a`` and ``n_b``
    tokens, ``n_groups`` between common cuts, ``n_links`` overlapping token
    pairs, ``n_best`` links whose pair is the most frequent of its B token in
    the corpus, ``count_sum`` of the links' corpus-wide counts, and
    ``groups_sha256`` of the groups' ids.  A null or empty text, and one that
    the tokens don't spell out again, has zeros and an empty digest.  Repeated
    rows are counted each, and other columns are ignored.
    """
    aligned = written(_aligned_blocks(docs, byte_model, piece_model), "token-links")
    pairs = aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("place", "pair")).select("block", "place", "pair.*")
    totals = written(pairs.groupBy("a", "b").agg(F.sum("n").alias("total")), "pair-counts")
    highest = totals.groupBy("b").agg(F.max("total").alias("highest"))  # at most one row for each B id
    ranked = totals.join(F.broadcast(highest), "b").select("a", "b", "total", (F.col("total") == F.col("highest")).cast("long").alias("best"))
    counted = pairs.join(ranked.hint("merge"), ["a", "b"]).select(F.col("block").alias("counted_block"), "place", "total", "best")
    rows = aligned.where("pairs is null").drop("pairs")
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("block").cogroup(counted.groupBy("counted_block")).applyInArrow(_with_counts, schema)
