"""Groups of documents whose word n-gram sets are nearly equal.

Equal sets are folded into one.  The others are dealt into neighbourhoods: a
set's lowest shingles under several hash orders are its keys, and sets that
share a key belong together.  Within a neighbourhood the sets are stored in a
prefix tree, each ordered by how common its shingles are there, and every set
walks the tree once.  Sets with equal beginnings share the counting of their
overlap, and a subtree is left as soon as the remaining lengths can't reach the
similarity any more or all its sets are already in the walker's group.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.llm.groups import connected_groups, written
from windsight.llm.text_blocks import gram_hashes, hash_words, map_batches, mix, text_bytes
from windsight.session import ship_package

#: Shingles of one key.
KEY_SHINGLES = 4
#: Chance that two sets with just the asked similarity share no key.
MISSED = 1e-7
#: Sets and shingles of a block.  Larger neighbourhoods are dealt into blocks, and
#: each pair of blocks is compared in a tree of its own.
BLOCK_SETS, BLOCK_SHINGLES = 3000, 500_000


def hash_orders(percent: int) -> np.ndarray:
    """An odd multiplier for each hash order that ``percent`` similarity calls for."""
    orders = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** KEY_SHINGLES)) if percent < 100 else 1
    return mix(np.arange(1, orders + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words, A-Z lower-cased;
    a shorter text is one shingle."""
    words = hash_words(text.lower().split())
    return np.unique(gram_hashes(words, min(size, len(words)))) if len(words) else words


def neighbour_keys(shingles: np.ndarray, orders: np.ndarray) -> list[int]:
    """One signed 64-bit key for each hash order."""
    with np.errstate(over="ignore"):
        ranks = mix(shingles[None, :] * orders[:, None])
        if len(shingles) > KEY_SHINGLES:
            ranks = np.partition(ranks, KEY_SHINGLES - 1, axis=1)[:, :KEY_SHINGLES]
        ranks.sort(axis=1)
        return mix(gram_columns(ranks) + orders).view(np.int64).tolist()


def gram_columns(ranks: np.ndarray) -> np.ndarray:
    total = np.zeros(len(ranks), np.uint64)
    for column in ranks.T:
        total = mix(total * np.uint64(31) + column)
    return total


class SetTree:
    """A prefix tree of ordered sets, with the groups of linked sets.

    A node is ``[children, sets that end here, longest path below, smallest set
    below, one set below or -1 when they are of several groups]``.  A child
    with one set below is that set's number, not a node, so a tree has few more
    nodes than sets and shared beginnings.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sizes, self.percent = list(map(len, sets)), percent
        self.group = list(range(len(sets)))
        values, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Common shingles come first, so that near copies share their path.  Those of one set only match nothing.
        rank = np.empty(len(values), np.int32)
        rank[np.lexsort((values, -counts))] = np.arange(len(values))
        ends = np.cumsum(self.sizes)
        self.paths = [np.sort(rank[i[counts[i] > 1]]) for i in np.split(inverse, ends[:-1])]
        self.root = [{}, [], 0, 1 << 60, None]

    def find(self, a: int) -> int:
        while self.group[a] != a:
            self.group[a] = a = self.group[self.group[a]]
        return a

    def needed(self, a: int, b: int) -> int:
        """Smallest overlap with which sets of these sizes are linked."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def link_all(self) -> list[int]:
        """Each set's group, named by a member."""
        for x in sorted(range(len(self.sizes)), key=self.sizes.__getitem__):
            # Its overlap with a set of at least needed size can't exceed its shared shingles.
            if 100 * len(self.paths[x]) >= self.percent * self.sizes[x]:
                self._walk(x)
                self._insert(x)
        return [self.find(i) for i in range(len(self.sizes))]

    def _add_below(self, node: list, x: int, depth: int) -> int | list | None:
        """Count ``x`` in a node; return the child that it goes on to, if one is there."""
        path = self.paths[x]
        node[2], node[3] = max(node[2], len(path)), min(node[3], self.sizes[x])
        node[4] = x if node[4] is None or node[4] >= 0 and self.find(node[4]) == self.find(x) else -1
        if depth == len(path):
            node[1].append(x)
            return None
        child = node[0].setdefault(int(path[depth]), x)
        return None if child is x else child

    def _insert(self, x: int) -> None:
        node, depth = self.root, 0
        while (child := self._add_below(node, x, depth)) is not None:
            if isinstance(child, int):  # two sets go this way now
                other, child = child, [{}, [], 0, 1 << 60, None]
                self._add_below(child, other, depth + 1)
                node[0][int(self.paths[x][depth])] = child
            node, depth = child, depth + 1

    def _walk(self, x: int) -> None:
        size, path = self.sizes[x], self.paths[x].tolist()
        place = {token: i for i, token in enumerate(path)}
        tokens, length = set(path), len(path)
        stack = [(self.root, 0, 0, 0)]  # node, its depth, overlap so far, place in x's path
        while stack:
            node, depth, overlap, at = stack.pop()
            if isinstance(node, int):
                rest, needed = self.paths[node][depth:], self.needed(size, self.sizes[node])
                if (overlap + min(length - at, len(rest)) >= needed and self.find(node) != self.find(x)
                        and overlap + len(tokens.intersection(rest.tolist())) >= needed):
                    self.group[self.find(node)] = self.find(x)
                continue
            children, ending, longest, shortest, sole = node
            if sole is None or sole >= 0 and self.find(sole) == self.find(x):
                continue
            # Neither what is left of x nor what is left of the longest path below may be too short.
            if overlap + min(length - at, longest - depth) < self.needed(size, shortest):
                continue
            for y in ending:
                if overlap >= self.needed(size, self.sizes[y]):
                    self.group[self.find(y)] = self.find(x)
            for token, child in children.items():
                found = place.get(token)
                if found is not None:
                    stack.append((child, depth + 1, overlap + 1, found + 1))
                else:
                    # Shingles of x that rank before this one are passed for good.
                    stack.append((child, depth + 1, overlap, bisect_left(path, token, at)))


def _set_table(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    orders = hash_orders(percent)

    def rows(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(t, shingle) for t in text_bytes(batch)]
        return {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
                "content": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "keys": pa.array([neighbour_keys(s, orders) if len(s) else [] for s in sets], pa.list_(pa.int64()))}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, n_shingles long, content binary, keys array<long>")


def _linked_in_blocks(members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``key`` and ``member`` of every group found in a block of a neighbourhood."""
    ship_package(members.sparkSession)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked() -> pa.RecordBatch:
            groups = SetTree(sets, percent).link_all() if len(sets) > 1 else [0]
            first: dict[int, int] = {}
            for doc, group in zip(ids, groups):
                first[group] = min(doc, first.get(group, doc))
            return pa.RecordBatch.from_arrays([pa.array([first[g] for g in groups], pa.int64()), pa.array(ids, pa.int64())],
                                              ["key", "member"])

        block, ids, sets = None, [], []
        for batch in batches:
            for key, doc, text in zip(batch.column("block").to_pylist(), batch.column("doc_id").to_pylist(), text_bytes(batch)):
                if key != block and ids:
                    yield linked()
                    ids, sets = [], []
                block = key
                ids.append(doc)
                sets.append(shingle_set(text, shingle))
        if ids:
            yield linked()

    return members.select("block", "doc_id", "text").mapInArrow(join, "key long, member long")


def jaccard_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent``.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns per document ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id that it reaches through links.  Documents without words have an
    empty set and stay alone; equal texts are always linked.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    sets = written(_set_table(docs, shingle, percent), "shingle-sets")
    filled = sets.where("n_shingles > 0")
    classes = written(filled.groupBy("content").agg(F.min("doc_id").alias("head")), "set-classes")
    keyed = filled.join(classes.select(F.col("head").alias("doc_id")), "doc_id", "left_semi").select(F.explode("keys").alias("key"), "doc_id")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    near = connected_groups(keyed.join(shared, "key").select("key", F.col("doc_id").alias("member")))

    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sizes = (near.join(filled.select(F.col("doc_id").alias("member"), "n_shingles"), "member")
             .groupBy("label").agg(blocks.alias("blocks")))
    own = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    dealt = (near.join(sizes, "label").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.col("member").alias("doc_id"), F.xxhash64("label", F.least("own", "other"), F.greatest("own", "other")).alias("block")))
    # Both sides grow with the corpus, so neither is ever sent whole to every task.
    members = docs.join(dealt.hint("merge"), "doc_id").repartition("block").sortWithinPartitions("block")
    linked = connected_groups(_linked_in_blocks(members, shingle, percent))

    labels = classes.join(linked.withColumnRenamed("member", "head"), "head", "left").select(
        "content", F.coalesce("label", "head").alias("component_id"))
    return sets.join(labels, "content", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
