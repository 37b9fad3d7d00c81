"""Ranked search over an index whose postings are grouped by document length.

The corpus is indexed in segments, each built by the task that reads its
documents, so postings are never shuffled to build the index.  Documents with
the same length normaliser form a stratum.  A term's postings are stored as
runs of documents with equal normaliser and frequency, and a run's impact is
computed once.  A query knows the highest score that any document of a stratum
can have; it visits strata from the highest bound down and stops when no
further one can change its results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsight.llm.text_blocks import map_batches, text_bytes
from windsight.session import new_run_folder, ship_package

#: Terms, with repeats, after which a segment is closed.
SEGMENT_TERMS = 3_000_000
#: Query terms, with repeats, that are sent to the segments at once.
QUERY_TERMS = 200_000
#: Share of the length in the normaliser, in percent.
LENGTH_PERCENT = 75
#: Strata that a query visits first; each further visit takes twice as many.
FIRST_STRATA = 16
#: Stands for a missing id, and so ranks last among equal scores.
NO_ID = (1 << 63) - 1
#: ``runs`` counts the documents of each run.  The row with an empty term lists the segment's ids instead.
INDEX_SCHEMA = "segment long, term string, m array<long>, tf array<long>, runs array<int>, docs array<int>, ids array<long>"

_UPPER = bytes(range(0x41, 0x5B))
_BREAKS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_PLAIN = bytes.maketrans(_UPPER + _BREAKS, _UPPER.lower() + b" " * len(_BREAKS))


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and other characters beyond ASCII, A-Z lower-cased."""
    return text.translate(_PLAIN).split()


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with a term, and all their terms."""
    def rows(batch: pa.RecordBatch) -> dict:
        sizes = [len(terms(t)) for t in text_bytes(batch)]
        return {"docs": [sum(map(bool, sizes))], "terms": [sum(sizes)]}

    found = map_batches(docs.select("text"), rows, "docs long, terms long").agg(F.sum("docs"), F.sum("terms")).first()
    return found[0] or 0, found[1] or 0


class _Numbers(dict):
    """Numbers terms in the order in which they are first seen."""

    def __missing__(self, term: bytes) -> int:
        number = self[term] = len(self)
        return number


def _lists(values: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values, kind))


def build_segment(segment: int, ids: list[int], docs: list[np.ndarray], numbers: dict, n_docs: int, n_terms: int) -> pa.RecordBatch:
    """The index rows of some documents, given by id and term numbers."""
    order = np.argsort(np.array(ids, np.int64), kind="stable")  # so that document numbers rank like ids
    docs = [docs[i] for i in order]
    sizes = np.fromiter(map(len, docs), np.int64, len(docs))
    keys, tf = np.unique(np.concatenate(docs) << 32 | np.repeat(np.arange(len(docs)), sizes), return_counts=True)
    term, doc = keys >> 32, keys & 0xFFFFFFFF
    m = (100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * n_docs // n_terms)[doc]
    by_run = np.lexsort((doc, tf, m, term))
    term, doc, m, tf = (x[by_run] for x in (term, doc, m, tf))
    new_term = np.append(True, term[1:] != term[:-1])
    run = np.flatnonzero(new_term | np.append(True, (m[1:] != m[:-1]) | (tf[1:] != tf[:-1])))
    first = np.flatnonzero(new_term)
    first_run = np.searchsorted(run, first)
    names = pa.array([*numbers], pa.binary()).cast(pa.string()).take(pa.array(term[first]))
    columns = [names, _lists(m[run], first_run, pa.int64()), _lists(tf[run], first_run, pa.int64()),
               _lists(np.diff(np.append(run, len(doc))), first_run, pa.int32()), _lists(doc, first, pa.int32())]
    listed = pa.array([np.array(ids, np.int64)[order]], pa.list_(pa.int64()))
    columns = [pa.concat_arrays([c, pa.array([""] if c is names else [None], c.type)]) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(np.full(len(first) + 1, segment)), *columns, pa.concat_arrays([pa.nulls(len(first), listed.type), listed])],
                                      ["segment", "term", "m", "tf", "runs", "docs", "ids"])


def write_index(docs: DataFrame, path: str) -> tuple[int, int]:
    """Index every whole text of ``docs`` (``doc_id``, ``text``) under ``path``; returns :func:`corpus_size`.

    A null text has no terms.  Repeated rows are documents of their own, and
    other columns are ignored.
    """
    n_docs, n_terms = corpus_size(docs)
    ship_package(docs.sparkSession)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, ids, found, held, numbers = TaskContext.get().partitionId() << 32, [], [], 0, _Numbers()
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch)):
                words = terms(text)
                if words:
                    ids.append(NO_ID if doc is None else doc)
                    found.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
                    held += len(words)
                if held >= SEGMENT_TERMS:
                    yield build_segment(segment, ids, found, numbers, n_docs, n_terms)
                    segment, ids, found, held, numbers = segment + 1, [], [], 0, _Numbers()
        if ids:
            yield build_segment(segment, ids, found, numbers, n_docs, n_terms)

    docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(index, INDEX_SCHEMA).write.parquet(path)
    return n_docs, n_terms


class Segment:
    """One segment's postings of the terms that some queries hold."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        names = table.column("term").to_pylist()
        self.ids = table.column("ids")[names.index("")].values.to_numpy()
        table = table.filter(pa.array([bool(n) for n in names]))
        self.rows = {name: i for i, name in enumerate(n for n in names if n)}

        def flat(column: str) -> tuple[np.ndarray, np.ndarray]:
            values = table.column(column).combine_chunks()
            return values.flatten().to_numpy(zero_copy_only=False), np.append(0, np.cumsum(values.value_lengths().to_numpy(zero_copy_only=False)))

        (self.m, self.at), (tf, _), (self.lengths, _), (self.docs, _) = map(flat, ("m", "tf", "runs", "docs"))
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.impacts = 1_000_000_000 * tf // (1000 * tf + 8 * self.m)

    def search(self, query: dict[str, int], top: int) -> list[tuple[int, int]]:
        """Id and score of the ``top`` documents for a query of terms with weights."""
        known = [(self.rows[t], w) for t, w in query.items() if t in self.rows]
        if not known:
            return []
        runs = np.concatenate([np.arange(self.at[r], self.at[r + 1]) for r, _ in known])
        gains = self.impacts[runs] * np.concatenate([np.full(self.at[r + 1] - self.at[r], w) for r, w in known])
        strata, stratum = np.unique(self.m[runs], return_inverse=True)
        # A term's last run in a stratum has its highest frequency there.
        last = np.append((stratum[1:] != stratum[:-1]) | (np.diff(runs) != 1), True)
        bounds = np.zeros(len(strata), np.int64)
        np.add.at(bounds, stratum[last], gains[last])
        visits = np.argsort(-bounds, kind="stable")
        turn = np.empty(len(strata), np.int64)
        turn[visits] = np.arange(len(strata))
        turn = turn[stratum]
        docs, scores, done, step = np.empty(0, np.int64), np.empty(0, np.int64), 0, FIRST_STRATA
        while done < len(strata) and (len(docs) < top or bounds[visits[done]] >= scores[-1]):
            chosen = (turn >= done) & (turn < done + step)
            lengths, starts = self.lengths[runs[chosen]], self.starts[runs[chosen]]
            places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            found, which = np.unique(self.docs[places], return_inverse=True)
            sums = np.zeros(len(found), np.int64)
            np.add.at(sums, which, np.repeat(gains[chosen], lengths))
            docs, scores = np.append(docs, found[sums > 0]), np.append(scores, sums[sums > 0])
            best = np.lexsort((docs, -scores))[:top]
            docs, scores, done, step = docs[best], scores[best], done + step, step * 2
        return list(zip(self.ids[docs].tolist(), scores.tolist()))


def _query_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Item ids and term counts, in blocks that are small enough for every task."""
    block, held = [], 0
    for item, text in items.select("item_id", "text").distinct().toLocalIterator():
        words = Counter(t.decode() for t in terms((text or "").encode()))
        block.append((item, words))
        held += words.total()
        if held >= QUERY_TERMS:
            yield block
            block, held = [], 0
    if block:
        yield block


def _search_block(index: DataFrame, items: list[tuple], n_docs: int, top: int) -> DataFrame:
    spark = index.sparkSession
    wanted = spark.createDataFrame([(t,) for t in sorted({t for _, words in items for t in words} | {""})], "term string")
    postings = index.join(F.broadcast(wanted), "term")
    counts = postings.where("term != ''").groupBy("term").agg(F.sum(F.size("docs"))).collect()
    weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for t, df in counts}
    queries = [{t: n * weights[t] for t, n in words.items() if t in weights} for _, words in items]

    def search(rows: pa.Table) -> pa.Table:
        segment = Segment(rows)
        found = [(i, doc, score) for i, query in enumerate(queries) for doc, score in segment.search(query, top)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], ["item", "doc_id", "score"])

    best = postings.groupBy("segment").applyInArrow(search, "item long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")).alias("rank")
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "item long, item_id string")
    return best.select("*", rank).where(F.col("rank") <= top).join(F.broadcast(names), "item").select(
        "item_id", "rank", F.expr(f"nullif(doc_id, {NO_ID})").alias("doc_id"), "score")


def search(spark: SparkSession, path: str, size: tuple[int, int], items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents of an index for each text of ``items`` (``item_id``, ``text``).

    ``size`` is what :func:`write_index` returned.  Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``, which is above 0; of equal scores
    the smaller id ranks first, and documents without an id last.  Items without
    a known term have no rows, repeated rows of ``items`` count once, and
    different texts under one id are ranked each by itself.
    """
    ship_package(spark)
    index, out = spark.read.schema(INDEX_SCHEMA).parquet(path), None
    for block in _query_blocks(items):
        found = _search_block(index, block, size[0], top)
        out = found if out is None else out.unionByName(found)
    return spark.createDataFrame([], "item_id string, rank int, doc_id long, score long") if out is None else out


def search_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """Index ``docs`` in a new run folder and search them for ``items``."""
    path = new_run_folder(docs.sparkSession, "search-index")
    return search(docs.sparkSession, path, write_index(docs, path), items, top)
