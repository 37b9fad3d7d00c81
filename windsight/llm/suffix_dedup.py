"""Removal of repeated passages with sparse suffix arrays.

A text's suffixes are kept only where a minimiser starts: the word gram with
the smallest hash in a sliding window.  Equal passages have their minimisers at
the same places, whatever surrounds them.  Spark deals the kept suffixes by
their first gram and sorts them, so suffixes that begin alike are neighbours;
the earliest comes first.  Neighbours are extended to the left and the right
over the windows around the minimiser, and every window that an earlier
neighbour also has is a repeat.

A suffix carries a hash of each window that belongs to its minimiser in place of
its words.  The first gram only decides where suffixes meet.  Suffixes with a
very common first gram are cut into their windows, which are dealt by their own
hashes: equal windows still meet, but no task gets all the rest.  The lower 56
bits of a window's 64-bit hash travel; the first 8 bits by which it was dealt
take the place of the others, and are the same for windows dealt by their own hash.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from windsight.llm.text_blocks import cover, gram_hashes, hash_words, map_batches, mix, text_bytes
from windsight.session import ship_package

#: Share of the documents in which common grams are sought, and how many suffixes must begin with one there.
SOUGHT_SHARE, COMMON_SUFFIXES = 0.001, 20

#: From here on ids stand for rows without one.
LAST_IDS = 1 << 62
#: ``span`` is the place of the suffix's first window in its upper half and its number of windows in the lower one.
_SUFFIX = [("gram", pa.int32()), ("doc_id", pa.int64()), ("digest", pa.int32()), ("span", pa.int64()), ("windows", pa.binary())]


#: Bytes of a window's hash that travel, the lowest ones.
WINDOW_BYTES = 7


def packed_windows(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :WINDOW_BYTES].tobytes()


def unpacked_windows(data: np.ndarray) -> np.ndarray:
    """The lower bits of the hashes that :func:`packed_windows` packed, given as bytes."""
    whole = np.zeros((len(data) // WINDOW_BYTES, 8), np.uint8)
    whole[:, :WINDOW_BYTES] = data.reshape(-1, WINDOW_BYTES)
    return whole.view("<u8").ravel()


def minimiser_runs(words: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows of ``length`` words that share a minimiser.

    Returns the first window of each run with one more end, the minimiser hash
    of each run, and a hash for every window.
    """
    windows = gram_hashes(words, length)
    if not len(windows):
        return np.zeros(1, np.int64), windows, windows
    grams = gram_hashes(words, gram)
    places = np.arange(len(windows)) + np.lib.stride_tricks.sliding_window_view(grams, length - gram + 1).argmin(axis=1)
    starts = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
    return np.append(starts, len(windows)), grams[places[starts]], windows


def common_grams(docs: DataFrame, length: int, gram: int) -> np.ndarray:
    """Hashes of grams that begin very many suffixes.

    They are sought in a sample, which only decides how suffixes are dealt:
    any choice gives the same repeats.
    """

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [minimiser_runs(hash_words(text.split()), length, gram)[1] for text in text_bytes(batch)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], ["gram"])

    counts = docs.select("text").sample(SOUGHT_SHARE, 1).mapInArrow(heads, "gram long").groupBy("gram").count()
    return np.array([row.gram for row in counts.where(F.col("count") >= COMMON_SUFFIXES).collect()], np.int64).view(np.uint64)


def _first_places(values: np.ndarray) -> np.ndarray:
    """Mask of the values that do not occur before."""
    first = np.zeros(len(values), bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def _suffixes(batch: pa.RecordBatch, length: int, gram: int, common: np.ndarray) -> pa.RecordBatch:
    """The kept suffixes of a batch of documents, those with ``common`` grams cut into windows.

    Runs that an earlier document of the batch has word for word are repeats
    for sure: they travel as places only, without windows to compare.
    """
    ids, marks = batch.column("doc_id").to_numpy(), batch.column("digest").to_numpy()
    order = np.lexsort((marks, ids))
    again = (np.diff(ids[order], prepend=0) == 0) & (np.diff(marks[order], prepend=0) == 0)
    again[0] = False
    docs, digests, grams, starts, sizes, windows = [], [], [], [], [], []
    texts = text_bytes(batch)
    for i in order[~again].tolist():
        edges, heads, hashes = minimiser_runs(hash_words(texts[i].split()), length, gram)
        if len(heads):
            docs.append(np.full(len(heads), ids[i]))
            digests.append(np.full(len(heads), marks[i]))
            grams.append(heads)
            starts.append(edges[:-1])
            sizes.append(np.diff(edges))
            windows.append(hashes)
    if not docs:
        return pa.RecordBatch.from_pylist([], pa.schema(_SUFFIX))
    docs, digests, grams, starts, sizes, windows = map(np.concatenate, (docs, digests, grams, starts, sizes, windows))
    ends = np.cumsum(sizes)
    with np.errstate(over="ignore"):
        totals = np.concatenate([[np.uint64(0)], np.cumsum(mix(windows + (np.arange(len(windows)) - np.repeat(ends - sizes, sizes)).astype(np.uint64)))])
        first = _first_places(mix(totals[ends] - totals[ends - sizes] + grams))
    windows = windows[np.repeat(first, sizes)]
    held = np.where(first, sizes, 0)  # windows that travel with each run

    cut = first & np.isin(grams, common)
    if cut.any():
        parts = np.where(cut, sizes, 1)
        run = np.repeat(np.arange(len(parts)), parts)
        starts = starts[run] + np.arange(len(run)) - np.repeat(np.cumsum(parts) - parts, parts)
        docs, digests, grams, cut = docs[run], digests[run], grams[run], cut[run]
        sizes, held = np.where(cut, 1, sizes[run]), np.where(cut, 1, held[run])
        single = windows[(np.cumsum(held) - held)[cut]]
        grams[cut] = single
        new = np.ones(len(run), bool)
        new[cut] = _first_places(single)
        windows, held = windows[np.repeat(new, held)], np.where(new, held, 0)

    # Places alone may go to any task, so they are spread by document and place.
    with np.errstate(over="ignore"):
        key = np.where(held > 0, grams, mix(mix((docs ^ digests).astype(np.uint64)) + starts.astype(np.uint64)))
    offsets = np.concatenate([[0], np.cumsum(held)]).astype(np.int32) * WINDOW_BYTES
    binary = pa.Array.from_buffers(pa.binary(), len(held), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(packed_windows(windows))])
    return pa.RecordBatch.from_arrays([pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32)), pa.array(docs), pa.array(digests),
                                       pa.array(starts.astype(np.int64) << 32 | sizes), binary], [name for name, _ in _SUFFIX])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of repeated windows among sorted suffixes.

    Rows with the same id and text send the same suffixes; only the first of these counts.
    """
    last, seen = None, np.empty(0, np.uint64)  # first gram of the last suffix, and its windows so far
    before = None  # document and place of the last suffix with windows
    for batch in batches:
        if not batch.num_rows:
            continue
        grams, docs, digests, spans = (batch.column(i).to_numpy() for i in range(4))
        starts, sizes = spans >> 32, spans & 0xFFFFFFFF
        binary = batch.column("windows")
        offsets = np.frombuffer(binary.buffers()[1], np.int32, len(binary) + 1, 4 * binary.offset)
        windows = unpacked_windows(np.frombuffer(binary.buffers()[2] or b"", np.uint8, offsets[-1] - offsets[0], offsets[0]))
        counts = np.diff(offsets) // WINDOW_BYTES
        owner = np.repeat(np.arange(len(grams)), counts)
        windows |= (grams.view(np.uint32)[owner] >> 24).astype(np.uint64) << np.uint64(56)
        full = np.flatnonzero(counts)
        names = np.stack([docs, digests, starts])[:, full]
        again = np.zeros(len(grams), bool)
        if len(full):
            again[full[1:]] = (names[:, 1:] == names[:, :-1]).all(axis=0)
            again[full[0]] = before == tuple(names[:, 0])
            before = tuple(names[:, -1])
        repeated = ~_first_places(windows)
        if grams[0] == last:
            head = int(np.searchsorted(owner, np.searchsorted(grams, last, "right")))
            repeated[:head] |= np.isin(windows[:head], seen)
        else:
            seen = np.empty(0, np.uint64)
        tail = int(np.searchsorted(owner, np.searchsorted(grams, grams[-1])))
        seen = np.union1d(seen, windows[tail:]) if grams[-1] == last else np.unique(windows[tail:])
        last = grams[-1]

        repeated &= ~again[owner]
        place = starts[owner] + np.arange(len(windows)) - np.repeat(np.cumsum(counts) - counts, counts)
        place, owner = place[repeated], owner[repeated]
        new = np.concatenate([[True], (np.diff(place) != 1) | (np.diff(owner) != 0)]) if len(place) else np.empty(0, bool)
        firsts = np.flatnonzero(new)
        known = counts == 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([docs[known], docs[owner[firsts]]])), pa.array(np.concatenate([digests[known], digests[owner[firsts]]])),
             pa.array(np.concatenate([starts[known], place[firsts]]).astype(np.int32)),
             pa.array(np.concatenate([sizes[known], np.diff(np.append(firsts, len(place)))]).astype(np.int32))], ["doc_id", "digest", "start", "size"])


def repeated_windows(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``doc_id``, ``digest``, ``start`` and ``size``: runs of windows of ``length`` words
    that also start earlier, in a smaller ``doc_id`` and ``digest`` or before in the document.

    ``docs`` has ``doc_id``, ``digest`` and ``text``; rows alike in all three count as one.
    """
    ship_package(docs.sparkSession)
    common = common_grams(docs, length, gram)
    kinds = "gram int, doc_id long, digest int, span long, windows binary"

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _suffixes(batch, length, gram, common)

    kept = docs.where("text is not null").mapInArrow(suffixes, kinds)
    return (kept.repartition("gram").sortWithinPartitions("gram", "doc_id", "digest", "span")
            .mapInArrow(_compare, "doc_id long, digest int, start int, size int"))


def _with_repeats(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """``text``, the other columns as ``document``, the places of the text's
    repeated windows, and whether the row has the id and text of another before it.

    An id need not be unique or set: a row is known by its id and a digest of
    its text.  Rows without an id come last, and have a hash of their text for it.
    """
    rows = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("document"), "text",
                       F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text").bitwiseAND(LAST_IDS - 1) + LAST_IDS).alias("doc_id"),
                       F.hash("text").alias("digest"))
    repeats = repeated_windows(rows.select("doc_id", "digest", "text"), length, gram).groupBy("doc_id", "digest").agg(
        F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    alike = Window.partitionBy("doc_id", "digest").orderBy(F.xxhash64("document"))
    return (rows.withColumn("again", F.row_number().over(alike) > 1).join(repeats.hint("merge"), ["doc_id", "digest"], "left")
            .select("document", "text", "again", "starts", "sizes"))


def _removed_words(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """For each text of :func:`_with_repeats`, a mask of the words that lie in a repeated window."""
    masks = []
    for text, again, starts, sizes in zip(text_bytes(batch), *(batch.column(c).to_pylist() for c in ("again", "starts", "sizes"))):
        edges = np.zeros(len(text.split()) + 1, np.int64)
        if again and len(edges) > length:
            edges[0] = 1
        elif starts:
            np.add.at(edges, starts, 1)
            np.add.at(edges, np.array(starts) + np.array(sizes) + length - 1, -1)
        masks.append(np.cumsum(edges[:-1]) > 0)
    return masks


def kept_text(text: str, removed: bytes) -> str:
    """The text without its removed words and the white space after each."""
    if not any(removed):
        return text
    data = text.encode()
    starts = [m.start() for m in re.finditer(rb"[^\x20\x09-\x0D]+", data)]
    pieces = [data[:starts[0]], *(data[a:b] for a, b, gone in zip(starts, [*starts[1:], len(data)], removed) if not gone)]
    return b"".join(pieces).decode()


def without_repeats(docs: DataFrame, length: int = 50, gram: int = 12) -> DataFrame:
    """Every document, with all its columns, without the repeated passages of its ``text``.

    A word is repeated when a window of ``length`` words around it also starts
    earlier, in a smaller ``doc_id`` or before in the document; windows are
    judged on the input.  Rows with the same id and text follow one another, so
    the first stays; rows without an id come last.  Documents that lost every
    word are left out; a text without words stays, null as empty.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        masks = _removed_words(batch, length)
        return {"document": batch.column("document"),
                "text": [kept_text(t or "", m.tobytes()) for t, m in zip(batch.column("text").to_pylist(), masks)],
                "gone": [bool(len(m) and m.all()) for m in masks]}

    found = _with_repeats(docs, length, gram)
    schema = StructType([found.schema["document"], StructField("text", StringType()), StructField("gone", BooleanType())])
    return map_batches(found, rows, schema).where("not gone").select(
        *(F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns))


def removal_report(docs: DataFrame, length: int = 50, gram: int = 12) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and a digest of the kept words joined
    by single spaces, with words removed as in :func:`without_repeats`.  A null
    or empty text has no words."""

    def rows(batch: pa.RecordBatch) -> dict:
        masks = _removed_words(batch, length)
        kept = [b" ".join(np.array(t.split(), object)[~m]) if m.any() else b" ".join(t.split()) for t, m in zip(text_bytes(batch), masks)]
        return {"doc_id": batch.column("doc_id"), "n_words": pa.array(list(map(len, masks)), pa.int64()),
                "n_removed": pa.array([int(m.sum()) for m in masks], pa.int64()),
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}

    found = _with_repeats(docs.select("doc_id", "text"), length, gram).withColumn("doc_id", F.col("document.doc_id").cast("long")).drop("document")
    return map_batches(found, rows, "doc_id long, n_words long, n_removed long, kept_sha256 string")
