"""Groups of near copies by min-max hashing.

Under every random order of the shingles a set keeps both its first and its
last one, so an order gives two signature values for one pass over the set.
Values are banded: sets that agree in a whole band are candidates, and sets
that reach each other through bands form a neighbourhood.  Links are then
confirmed on the full sets of a neighbourhood.  A large neighbourhood is dealt
into blocks that share a few of its sets, which joins the copies of one text
across all blocks; only sets that are still apart meet the other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsight.llm.groups import connected_groups, written
from windsight.llm.jaccard_join import shingle_set
from windsight.llm.text_blocks import map_batches, mix, text_bytes
from windsight.session import ship_package

#: Signature values of a band, half of them first and half last shingles.
BAND_VALUES = 6
#: Chance that two sets with just the asked similarity share no band.
MISSED = 1e-7
#: Sets and shingles that a block holds, on average.
BLOCK_SETS, BLOCK_SHINGLES = 3000, 500_000
#: Sets that all blocks of a neighbourhood share, on average.
SHARED_SETS = 16
#: Bits of the table that tells which texts have near copies, 2 MB in all.
MEMBER_BITS = 1 << 24
#: Shingles that are ranked at once, which bounds the memory that a long text takes.
RANKED_SHINGLES = 1 << 16


def band_count(percent: int) -> int:
    """Bands with which a pair of ``percent`` similarity is missed with a chance of ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** BAND_VALUES)) if percent < 100 else 1


def hash_orders(percent: int) -> np.ndarray:
    """An odd multiplier for every random order that the bands need."""
    return mix(np.arange(1, band_count(percent) * BAND_VALUES // 2 + 1, dtype=np.uint64)) | np.uint64(1)


def band_keys(shingles: np.ndarray, orders: np.ndarray) -> list[int]:
    """One signed 64-bit key a band.

    A band takes its last shingles from other orders than its first ones, since
    the two ends of one order depend on each other.
    """
    first, last = np.full(len(orders), ~np.uint64(0)), np.zeros(len(orders), np.uint64)
    with np.errstate(over="ignore"):
        for at in range(0, len(shingles), RANKED_SHINGLES):
            ranks = mix(shingles[at:at + RANKED_SHINGLES] * orders[:, None])
            first, last = np.minimum(first, ranks.min(axis=1)), np.maximum(last, ranks.max(axis=1))
        half = BAND_VALUES // 2
        values = np.hstack([first.reshape(-1, half), np.roll(last, half).reshape(-1, half)])
        keys = np.arange(len(values), dtype=np.uint64)
        for column in values.T:
            keys = mix(keys * np.uint64(31) + column)
    return keys.view(np.int64).tolist()


def link_sets(sets: list[np.ndarray], percent: int, walkers: np.ndarray | None = None) -> np.ndarray:
    """Each set's group, as the number of one of its sets.

    A walk compares one set with all others in one pass over the block.
    ``walkers`` marks the sets that walk.  By default sets walk until those
    left are all in one group, so a block of copies takes a single walk.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    places = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(places.max() + 1, np.int32)
    groups = np.arange(len(sets))
    left = np.ones(len(sets), bool) if walkers is None else walkers.copy()
    while True:
        apart = left if walkers is not None else left & (groups != np.bincount(groups).argmax())
        one = int(apart.argmax())
        if not apart[one]:
            return groups
        own = places[starts[one]:starts[one] + sizes[one]]
        marked[own] = 1
        both = np.add.reduceat(marked[places], starts)
        marked[own] = 0
        near = (100 + percent) * both >= percent * (sizes + sizes[one])
        groups[np.isin(groups, groups[near])] = groups[one]
        left[one] = False


def _signatures(docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    orders = hash_orders(percent)

    def rows(batch: pa.RecordBatch) -> dict:
        sets = [shingle_set(t, shingle) for t in text_bytes(batch)]
        return {"doc_id": batch.column("doc_id"), "member": batch.column("member"), "n_shingles": pa.array(map(len, sets), pa.int64()),
                "content": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "bands": pa.array([band_keys(s, orders) if len(s) else [] for s in sets], pa.list_(pa.int64()))}

    return map_batches(docs, rows, "doc_id long, member long, n_shingles long, content binary, bands array<long>")


def _likely(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``member`` is in ``members``, and a few others.

    Each member sets one bit in a table of fixed size, which every task gets, so
    that texts without near copies need no shuffle.
    """
    bit = F.pmod(F.xxhash64("member", F.lit(2)), F.lit(MEMBER_BITS))
    word, place = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    places = members.select(word.alias("id"), place.alias("place")).groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits"))
    every = docs.sparkSession.range(MEMBER_BITS // 64).join(places, "id", "left").select("id", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))
    table = every.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"].alias("_bits"))
    return docs.join(F.broadcast(table), F.getbit(F.col("_bits")[word.cast("int")], place) == 1, "left_semi")


def _confirmed(docs: DataFrame, dealt: DataFrame, shingle: int, percent: int) -> DataFrame:
    """``key`` and ``member`` of every group found in a block.

    ``dealt`` has ``member``, ``block`` and ``walks``, which is null where any set of the block may walk.
    """
    ship_package(docs.sparkSession)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, members, walks, sets = None, [], [], []

        def linked() -> pa.RecordBatch:
            ids = np.array(members, np.int64)
            groups = link_sets(sets, percent, None if walks[0] is None else np.array(walks, bool))
            return pa.RecordBatch.from_arrays([pa.array(ids[groups]), pa.array(ids)], ["key", "member"])

        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("block", "member", "walks"))
            for key, member, walk, text in zip(*columns, text_bytes(batch)):
                if key != block and sets:
                    yield linked()
                    members, walks, sets = [], [], []
                block = key
                members.append(member)
                walks.append(walk)
                sets.append(shingle_set(text, shingle))
        if sets:
            yield linked()

    # Both sides grow with the corpus, so neither is ever sent whole to every task.
    rows = _likely(docs.select("member", "text"), dealt).join(dealt.hint("merge"), "member").select("block", "member", "walks", "text")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(confirm, "key long, member long")


def _part(member: str, count: str) -> Column:
    """The part of ``count`` that a member is dealt to."""
    return F.pmod(F.xxhash64(member), F.col(count)).cast("int")


def _every(count: str) -> Column:
    """All parts of ``count``."""
    return F.sequence(F.lit(0), F.col(count) - 1)


def _first_blocks(near: DataFrame) -> DataFrame:
    """``member``, ``block`` and ``walks`` for the first look at all neighbourhoods."""
    shared = F.pmod(F.xxhash64("member", F.lit(1)), F.col("n")) < SHARED_SETS
    places = F.when((F.col("blocks") > 1) & shared, _every("blocks")).otherwise(F.array(_part("member", "blocks")))
    return near.withColumn("part", F.explode(places)).select("member", F.xxhash64("label", "part").alias("block"), F.lit(None).cast("boolean").alias("walks"))


def _later_blocks(near: DataFrame, groups: DataFrame) -> DataFrame:
    """The same for sets outside the largest group of a neighbourhood of several blocks.

    These sets, the guests, walk past every block of the neighbourhood.
    """
    grouped = near.where("blocks > 1").join(groups.withColumnRenamed("label", "found"), "member")
    counts = grouped.groupBy("label", "found").agg(F.count(F.lit(1)).alias("n"))
    largest = counts.groupBy("label").agg(F.max_by("found", F.struct("n", "found")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
    largest = largest.where("all > most").select("label", "main", F.ceil((F.col("all") - F.col("most")) / BLOCK_SETS).cast("int").alias("rooms"))
    open_sets = grouped.join(largest, "label")
    walking = open_sets.where("found != main").select(
        "label", "member", _part("member", "rooms").alias("room"), F.explode(_every("blocks")).alias("part"), F.lit(True).alias("walks"))
    waiting = open_sets.select(
        "label", "member", F.explode(_every("rooms")).alias("room"), _part("member", "blocks").alias("part"), F.lit(False).alias("walks"))
    return walking.unionByName(waiting).select("member", F.xxhash64("label", "room", "part").alias("block"), "walks")


def near_copy_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id reached through links) and ``kept``, true for the document
    that stays of its group.

    A text without words has an empty set and stays alone.  Texts that share an
    id belong to one group.  Rows without an id are grouped by their text; they
    stay only if no document of their group has an id.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "coalesce(cast(doc_id as long), xxhash64(text)) member", "text")
    sets = written(_signatures(docs, shingle, percent), "signatures")
    filled = sets.where("n_shingles > 0")
    classes = written(filled.groupBy("content").agg(F.min("member").alias("member"), F.min("doc_id").alias("lowest")), "set-classes")
    heads = filled.join(classes.select("member", "content"), ["member", "content"], "left_semi").dropDuplicates(["member", "content"])
    bands = written(heads.select(F.explode("bands").alias("key"), "member"), "bands")
    shared = bands.groupBy("key").agg(F.min("member").alias("low"), F.max("member").alias("high")).where("low < high").select("key")
    labels = connected_groups(bands.join(shared, "key"))

    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    sized = labels.join(heads.select("member", "n_shingles"), "member")
    near = written(labels.join(sized.groupBy("label").agg(F.count(F.lit(1)).alias("n"), blocks), "label"), "neighbourhoods")
    links = written(_confirmed(docs, _first_blocks(near), shingle, percent), "links")
    groups = connected_groups(links)
    later = written(_later_blocks(near, groups), "later-blocks")
    if not later.isEmpty():
        groups = connected_groups(links.unionByName(_confirmed(docs, later, shingle, percent)))

    found = classes.join(groups, "member", "left").select("content", "lowest", F.coalesce("label", "member").alias("label"))
    lowest = found.groupBy("label").agg(F.min("lowest").alias("component_id"))
    named = found.join(lowest, "label").select("content", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(named, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))
