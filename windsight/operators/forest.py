"""Random forests grown with Spark, for many deep trees on many rows.

Feature values are cut into bins once and kept in blocks of rows.  While a
node holds many rows, every block counts them by bin, and the sums choose the
cut.  The rows of smaller nodes are dealt out by tree and node, and each task
grows what is below its nodes.  So no task needs a whole tree's rows, and deep
nodes with few rows need no table of bins.

The result is an MLlib model, made from the form in which MLlib saves one.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windsight.session import new_run_folder, ship_package, written

#: Drawn rows of a node from which on it is cut by counts from all blocks.
NODE_ROWS = 1_000_000
#: Drawn rows that one task gets to grow nodes from, on average.
TASK_ROWS = 1_000_000
#: Bytes of drawn rows that are dealt out at once; a forest with more is grown some trees at a time.
DEALT_BYTES = 1 << 30
#: Deletes the files of a shuffle as soon as its query has ended.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Rows of a node from which on a task counts it by itself.
ALONE_ROWS = 1000
#: Stands for a row of label 1 in sums that count all rows too; they are exact for up to 2 ** 26 drawn rows.
POSITIVE = 2.0 ** 26
#: Rows that the bins are chosen from.
BIN_SAMPLE = 16_384
#: How often a bootstrap sample takes a row, for each 16-bit draw: Poisson with mean 1.
TIMES_DRAWN = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(i) for i in range(9)]) * 65536, np.arange(65536), side="right").astype(np.uint8)
NODES = "tree int, node int, feature int, cut int, total long, positive long, gain double"


def bin_edges(rows: pd.DataFrame, features: list[str], bins: int) -> list[np.ndarray]:
    """For each feature the values to cut at, at most ``bins`` - 1: between neighbouring values, as evenly filled as they allow."""
    edges = []
    for feature in features:
        values, counts = np.unique(rows[feature].to_numpy(dtype="float64"), return_counts=True)
        between = (values[1:] + values[:-1]) / 2
        if len(between) >= bins:
            wanted = np.arange(1, bins) * (counts.sum() / bins)
            between = between[np.unique(np.minimum(np.searchsorted(np.cumsum(counts), wanted), len(between) - 1))]
        edges.append(between)
    return edges


def best_cuts(node: np.ndarray, total: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The purest cut of every node: its score, and the last cell on its left.

    Cells hold the rows of one bin and come in order of node and bin.  A score is
    the sum over both sides of squared class counts by rows, highest for the lowest Gini impurity.
    """
    first = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    cells = np.diff(np.r_[first, len(node)])
    n, p = np.cumsum(total, dtype="float64"), np.cumsum(positive, dtype="float64")
    last = first + cells - 1
    whole_n, whole_p = n[last] - n[first] + total[first], p[last] - p[first] + positive[first]
    left_n, left_p = n - np.repeat(n[first] - total[first], cells), p - np.repeat(p[first] - positive[first], cells)
    right_n, right_p = np.repeat(whole_n, cells) - left_n, np.repeat(whole_p, cells) - left_p
    score = purity(left_n, left_p) + purity(np.maximum(right_n, 1), right_p)
    score[last] = -1.0  # nothing is left for the right side
    best = np.maximum.reduceat(score, first)
    hits = np.flatnonzero(score == np.repeat(best, cells))
    return best, hits[np.searchsorted(hits, first)]


def purity(total, positive):
    """Squared class counts by rows; rows less this are rows times Gini impurity."""
    return (positive * positive + (total - positive) ** 2) / total


def label_counts(both: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drawn rows, and those of label 1, from sums of ``row_weights``."""
    positive = np.floor(both / POSITIVE)
    return both - positive * POSITIVE, positive


def row_weights(marks: np.ndarray) -> np.ndarray:
    """How often each row was drawn, once more in units of ``POSITIVE`` if it has label 1, so that one sum counts both."""
    return (marks & 15) * (1 + POSITIVE * (marks >> 4))


def filled_cells(cell: np.ndarray, weights: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells that have rows, in order, with the sums of their rows' weights."""
    if cells < 4 * len(cell):
        sums = np.bincount(cell, weights, cells)
        filled = np.flatnonzero(sums)
        return filled, sums[filled]
    order = np.argsort(cell)
    cell = cell[order]
    first = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    return cell[first], np.add.reduceat(weights[order], first)


def feature_subsets(rng: np.random.Generator, nodes: int, features: int, taken: int) -> np.ndarray:
    """``taken`` different features for each node."""
    return np.argsort(rng.random((nodes, features)), axis=1)[:, :taken]


def grow_below(codes: np.ndarray, marks: np.ndarray, root: int, depth: int, taken: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    """The nodes from ``root`` down to ``depth``; node i has the children 2 i and 2 i + 1.

    ``codes`` has the bins of each row, ``marks`` 16 times its label plus how often it was drawn.
    Nodes of many rows are counted one by one, which keeps each table of bins small; all others of a level together.
    """
    width, flat, columns, weights = codes.shape[1], np.ascontiguousarray(codes).ravel(), np.ascontiguousarray(codes.T), row_weights(marks)
    large, rows, at = {0: np.arange(len(codes))}, np.zeros(0, np.int64), np.zeros(0, np.int64)  # rows of large nodes; other rows and their nodes
    ids, found = np.array([root]), []
    while len(ids):
        sums = np.bincount(at, weights.take(rows), len(ids))
        for node, own in large.items():
            sums[node] = weights.take(own).sum()
        total, positive = label_counts(sums)
        before = purity(total, positive)
        score, feature, cut = before * (1 + 1e-12), np.full(len(ids), -1), np.zeros(len(ids), np.int64)
        mixed = (positive > 0) & (positive < total) & (int(ids[0]).bit_length() <= depth)
        if mixed.any():
            subsets, kept = feature_subsets(rng, len(ids), width, taken), np.flatnonzero(mixed.take(at))
            large, rows, at = {node: own for node, own in large.items() if mixed[node]}, rows.take(kept), at.take(kept)
            tables = np.zeros((taken, len(large), 256))
            for i, (node, own) in enumerate(large.items()):
                drawn = weights.take(own)
                for k, tried in enumerate(subsets[node]):
                    tables[k, i] = np.bincount(columns[tried].take(own), drawn, 256)
            small, drawn, start = np.flatnonzero(np.bincount(at, minlength=len(ids))), weights.take(rows), rows * width
            first_cell = np.searchsorted(small, at) << 8
            for k in range(taken):
                cells = [(np.array(list(large)), *filled_cells(np.arange(tables[k].size), tables[k].ravel(), tables[k].size))] if large else []
                if len(rows):
                    cells.append((small, *filled_cells(first_cell + flat.take(start + subsets[:, k].take(at)), drawn, len(small) << 8)))
                for nodes, cell, both in cells:
                    best, last = best_cuts(cell >> 8, *label_counts(both))
                    better = best > score[nodes]
                    chosen = nodes[better]
                    score[chosen], feature[chosen], cut[chosen] = best[better], subsets[chosen, k], cell[last[better]] & 255
        parted = feature >= 0
        found.append((ids, feature, cut, total, positive, np.where(parted, (score - before) / total, -1.0)))
        left, kept = (np.cumsum(parted) - 1) * 2, np.flatnonzero(parted.take(at))
        rows, at = rows.take(kept), at.take(kept)
        sides, below = [(rows, left.take(at) + (flat.take(rows * width + feature.take(at)) > cut.take(at)))], {}
        for node, own in large.items():
            if parted[node]:
                right = columns[feature[node]].take(own) > cut[node]
                for child, part in ((left[node], own[~right]), (left[node] + 1, own[right])):
                    if len(part) < ALONE_ROWS:
                        sides.append((part, np.full(len(part), child)))
                    else:
                        below[child] = part
        large, (rows, at) = below, map(np.concatenate, zip(*sides))
        ids = (2 * ids[parted][:, None] + [0, 1]).ravel()
    return dict(zip(("node", "feature", "cut", "total", "positive", "gain"), map(np.concatenate, zip(*found))))


@dataclass
class Tops:
    """The cuts made so far, by tree and node, and the open nodes' places and features to try."""
    feature: np.ndarray
    cut: np.ndarray
    place: np.ndarray
    subsets: list[np.ndarray]

    def nodes_of(self, tree: int, codes: np.ndarray, drawn: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """The lowest nodes so far and those of the ``drawn`` rows that reach them; ``codes`` has a line for each feature."""
        waiting = [(1, drawn)]
        while waiting:
            node, rows = waiting.pop()
            feature = self.feature[tree, node]
            if feature < 0:
                yield node, rows
            else:
                right = codes[feature].take(rows) > self.cut[tree, node]
                waiting += [(2 * node, rows[~right]), (2 * node + 1, rows[right])]


def binned_blocks(rows: DataFrame, features: list[str], edges: list[np.ndarray]) -> DataFrame:
    """(block, codes, labels): the rows of each partition as one block of bins."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, labels = [], []
        for batch in batches:
            columns = [np.searchsorted(e, batch.column(i).to_numpy(zero_copy_only=False)).astype(np.uint8) for i, e in enumerate(edges)]
            codes.append(np.stack(columns, axis=1))
            labels.append(batch.column(len(edges)).to_numpy(zero_copy_only=False).astype(np.uint8))
        if labels:
            packed = [[TaskContext.get().partitionId()], [np.concatenate(codes).tobytes()], [np.concatenate(labels).tobytes()]]
            yield pa.RecordBatch.from_arrays([pa.array(packed[0], pa.int32()), *(pa.array(x, pa.binary()) for x in packed[1:])], ["block", "codes", "labels"])

    numbers = rows.select(*[F.col(f).cast("double") for f in features], F.col("label").cast("int"))
    return written(numbers.mapInArrow(pack, "block int, codes binary, labels binary"), "binned-rows")


def _drawn(batches: Iterator[pa.RecordBatch], width: int, trees: range, seed: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(tree, codes by feature, marks, drawn rows) of each block for each tree's bootstrap sample."""
    for batch in batches:
        for block, codes, labels in zip(*(c.to_pylist() for c in batch.columns)):
            codes, labels = np.ascontiguousarray(np.frombuffer(codes, np.uint8).reshape(-1, width).T), np.frombuffer(labels, np.uint8)
            for tree in trees:
                times = TIMES_DRAWN[np.random.default_rng([seed, tree, block]).integers(0, 65536, len(labels), np.uint16)]
                drawn = np.flatnonzero(times)
                if len(drawn):
                    yield tree, codes, labels * 16 + times, drawn


def _cut_large_nodes(blocks: DataFrame, trees: int, width: int, bins: int, taken: int, depth: int, seed: int) -> tuple[Tops, pd.DataFrame]:
    """Cut all nodes of more than ``NODE_ROWS`` drawn rows, level by level."""
    spark, rng, done = blocks.sparkSession, np.random.default_rng(seed), []
    tops = Tops(*(np.full((trees, 2), -1, np.int32) for _ in range(3)), [])
    rows = blocks.agg(F.sum(F.length("labels"))).first()[0]
    large = pd.DataFrame({"tree": np.arange(trees), "node": 1}) if rows > NODE_ROWS else pd.DataFrame({"tree": [], "node": []}, dtype="int64")
    for level in range(depth):
        if large.empty:
            break
        tops.place = np.full((trees, 2 << level), -1, np.int32)
        tops.place[large.tree, large.node] = large.groupby("tree").cumcount()
        subsets = feature_subsets(rng, len(large), width, taken)
        tops.subsets = [subsets[large.tree.to_numpy() == tree] for tree in range(trees)]
        shared = spark.sparkContext.broadcast(tops)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tree, codes, marks, drawn in _drawn(batches, width, range(trees), seed):
                nodes = shared.value.subsets[tree]
                if len(nodes):
                    cells, tries = np.zeros((len(nodes), taken, bins, 2), np.int32), shared.value.place[tree]
                    for node, rows in shared.value.nodes_of(tree, codes, drawn):
                        if node < len(tries) and tries[node] >= 0:
                            weights = row_weights(marks.take(rows))
                            for k, feature in enumerate(nodes[tries[node]]):
                                total, positive = label_counts(np.bincount(codes[feature].take(rows), weights, bins))
                                cells[tries[node], k] = np.stack([total - positive, positive], axis=1)
                    counts = pa.array([cells.tobytes()], pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), counts], ["tree", "counts"])

        def choose(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            tree = key[0].as_py()
            subsets = shared.value.subsets[tree]
            counts = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in table["counts"].to_pylist()).reshape(len(subsets), taken, bins, 2)
            nodes = np.flatnonzero(shared.value.place[tree] >= 0)
            total, positive = counts[:, 0].sum(axis=(1, 2)), counts[:, 0, :, 1].sum(axis=1)
            before = purity(total.astype("float64"), positive.astype("float64"))
            out = {"node": nodes, "feature": np.full(len(nodes), -1), "cut": np.zeros(len(nodes), np.int64), "total": total, "positive": positive,
                   "gain": np.full(len(nodes), -1.0), "left_total": np.zeros(len(nodes), np.int64)}
            score = before * (1 + 1e-12)
            for k in range(taken):
                node, code = np.nonzero(counts[:, k].sum(axis=2))
                cells = counts[node, k, code]
                best, last = best_cuts(node, cells.sum(axis=1), cells[:, 1])
                for i in np.flatnonzero(best > score):
                    score[i], cut = best[i], code[last[i]]
                    out["feature"][i], out["cut"][i], out["gain"][i] = subsets[i, k], cut, (best[i] - before[i]) / total[i]
                    out["left_total"][i] = counts[i, k, : cut + 1].sum()
            return pa.table({"tree": np.full(len(nodes), tree), **out}).cast(pa.schema([(n, pa.float64() if n == "gain" else pa.int64()) for n in ("tree", *out)]))

        fields = "tree long, node long, feature long, cut long, total long, positive long, gain double, left_total long"
        cuts = blocks.mapInArrow(count, "tree int, counts binary").groupBy("tree").applyInArrow(choose, fields).toPandas().sort_values(["tree", "node"])
        done.append(cuts.drop(columns="left_total"))
        for name in ("feature", "cut"):
            table = np.pad(getattr(tops, name), ((0, 0), (0, 2 << level)), constant_values=-1)
            table[cuts.tree, cuts.node] = cuts[name]
            setattr(tops, name, table)
        parted = cuts[cuts.feature >= 0]
        sides = pd.concat([pd.DataFrame({"tree": parted.tree, "node": 2 * parted.node, "rows": parted.left_total}),
                           pd.DataFrame({"tree": parted.tree, "node": 2 * parted.node + 1, "rows": parted.total - parted.left_total})])
        large = sides[sides.rows > NODE_ROWS].sort_values(["tree", "node"])
    tops.place, tops.subsets = None, []
    return tops, pd.concat(done) if done else None


def _grown_nodes(blocks: DataFrame, trees: int, width: int, bins: int, taken: int, depth: int, seed: int) -> DataFrame:
    """All nodes of all trees, as ``NODES``."""
    tops, above = _cut_large_nodes(blocks, trees, width, bins, taken, depth, seed)
    # A session of its own, as other queries may still need their shuffles.
    caller, spark, path = blocks.sparkSession, blocks.sparkSession.newSession(), new_run_folder(blocks.sparkSession, "grown-nodes")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    shared, rows = spark.sparkContext.broadcast(tops), blocks.agg(F.sum(F.length("labels"))).first()[0]
    blocks = spark.read.schema(blocks.schema).parquet(*blocks.inputFiles())

    def deal(batches: Iterator[pa.RecordBatch], some: range) -> Iterator[pa.RecordBatch]:
        for tree, codes, marks, drawn in _drawn(batches, width, some, seed):
            nodes, parts = zip(*((node, rows) for node, rows in shared.value.nodes_of(tree, codes, drawn) if len(rows)))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(nodes), tree), pa.int32()), pa.array(nodes, pa.int32()),
                                              pa.array([codes.take(part, axis=1).T.tobytes() for part in parts], pa.binary()),
                                              pa.array([marks.take(part).tobytes() for part in parts], pa.binary())],
                                             ["tree", "node", "codes", "marks"])

    def grow(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        tree, node = (x.as_py() for x in key)
        codes, marks = (np.frombuffer(b"".join(table[c].to_pylist()), np.uint8) for c in ("codes", "marks"))
        found = grow_below(codes.reshape(-1, width), marks, node, depth, taken, np.random.default_rng([seed, tree, node]))
        kinds = {"total": pa.int64(), "positive": pa.int64(), "gain": pa.float64()}
        return pa.table({"tree": pa.array(np.full(len(found["node"]), tree), pa.int32()),
                         **{c: pa.array(x).cast(kinds.get(c, pa.int32())) for c, x in found.items()}})

    if above is not None:
        top = spark.createDataFrame(above).selectExpr(*[f"CAST({c.split()[0]} AS {c.split()[1]})" for c in NODES.split(", ")])
        top.write.parquet(path)
    at_once = max(1, DEALT_BYTES // (rows * (width + 1)))
    for first in range(0, trees, at_once):
        some = range(first, min(first + at_once, trees))
        dealt = blocks.mapInArrow(partial(deal, some=some), "tree int, node int, codes binary, marks binary")
        if above is not None:  # nodes that were tried and could not be cut are leaves already
            dealt = dealt.join(F.broadcast(top.where("feature < 0").select("tree", "node")), ["tree", "node"], "left_anti")
        parts = max(spark.sparkContext.defaultParallelism, math.ceil(len(some) * rows / TASK_ROWS))
        dealt.repartition(parts, "tree", "node").groupBy("tree", "node").applyInArrow(grow, NODES).write.mode("append").parquet(path)
    return caller.read.schema(NODES).parquet(path)


def _numbered(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Number a tree's nodes from the root on, and name each node's children by number."""
    table = table.sort_by("node")
    node, inner = table["node"].to_numpy(), table["feature"].to_numpy() >= 0
    left = np.where(inner, np.searchsorted(node, 2 * node), -1)
    for name, values in (("id", np.arange(len(node))), ("left", left), ("right", np.where(inner, left + 1, -1))):
        table = table.append_column(name, pa.array(values, pa.int32()))
    return table


def saved_model(spark: SparkSession, estimator: RandomForestClassifier | GBTClassifier, nodes: DataFrame, edges: list[np.ndarray], prediction: Column,
                impurity: Column, stats: Column, weights: list[float]) -> RandomForestClassificationModel | GBTClassificationModel:
    """The MLlib model with these nodes, named and set up like one that the estimator fits.

    ``nodes`` has ``tree``, ``node``, ``feature`` (-1 for a leaf), ``cut``, ``total`` and
    ``gain``, and what the expressions need; ``weights`` has the weight of each tree.
    """
    path, trees = new_run_folder(spark, "grown-trees"), len(weights)
    count = estimator.numTrees if isinstance(estimator, RandomForestClassifier) else estimator.maxIter
    pattern = spark.range(2).select(F.col("id").cast("double").alias(estimator.getLabelCol()), F.array(*[F.col("id").cast("double")] * len(edges)).alias("_values"))
    pattern = pattern.withColumn(estimator.getFeaturesCol(), array_to_vector("_values"))
    one = estimator.copy({count: 1}).fit(pattern)
    one.write().save(f"{path}/pattern")
    about = json.loads(spark.read.text(f"{path}/pattern/metadata").first()[0])
    about["numTrees"] = about["paramMap"][count.name] = trees
    spark.createDataFrame([(json.dumps(about),)], "value string").coalesce(1).write.text(f"{path}/model/metadata")
    first = spark.read.parquet(f"{path}/pattern/treesMetadata")
    each = F.array(*map(F.lit, weights))[F.col("id").cast("int")]
    first.crossJoin(spark.range(trees)).select(F.col("id").cast("int").alias("_1"), "_2", each.alias("_3")).write.parquet(f"{path}/model/treesMetadata")

    numbered = nodes.groupBy("tree").applyInArrow(_numbered, T.StructType([*nodes.schema, *(T.StructField(c, T.IntegerType()) for c in ("id", "left", "right"))]))
    cuts = F.array(*[F.array(*[F.lit(float(x)) for x in e]).cast("array<double>") for e in edges])
    node = F.struct("id", prediction.alias("prediction"), impurity.alias("impurity"), stats.alias("impurityStats"), F.col("total").alias("rawCount"), "gain",
                    F.col("left").alias("leftChild"), F.col("right").alias("rightChild"),
                    F.struct(F.col("feature").alias("featureIndex"), F.when(F.col("feature") >= 0, F.array(cuts[F.col("feature")][F.col("cut")])).otherwise(
                        F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories")).alias("split"))
    numbered.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/model/data")
    model = type(one).load(f"{path}/model")
    model.saved_at = f"{path}/model"  # spares readers of the nodes from saving them again
    return model


def bin_sample(rows: DataFrame, features: list[str], key_cols: list[str]) -> pd.DataFrame:
    """The rows that bins are chosen from, the same for any layout of ``rows``."""
    return rows.select(*[F.col(f).cast("double") for f in features], F.xxhash64(*key_cols).alias("_order")).orderBy("_order", *features).limit(BIN_SAMPLE).toPandas()


def grow_forest(estimator: RandomForestClassifier, rows: DataFrame, features: list[str], key_cols: list[str]) -> RandomForestClassificationModel:
    """The forest that ``estimator`` describes, on rows with ``features`` and a 0/1 ``label``.

    Each tree has a bootstrap sample, and each node tries a random subset of
    features as large as the root of their number.  The layout of ``rows`` must be the same on every run.
    """
    spark, bins = rows.sparkSession, estimator.getMaxBins()
    if bins > 256:
        raise ValueError(f"{bins} bins; a forest has 256 at most")
    ship_package(spark)
    edges = bin_edges(bin_sample(rows, features, key_cols), features, bins)
    nodes = _grown_nodes(binned_blocks(rows, features, edges), estimator.getNumTrees(), len(features), bins, math.ceil(math.sqrt(len(features))),
                         estimator.getMaxDepth(), estimator.getSeed())
    negative, share = F.col("total") - F.col("positive"), F.col("positive") / F.col("total")
    return saved_model(spark, estimator, nodes, edges, (F.col("positive") > negative).cast("double"), 2 * share * (1 - share),
                       F.array(negative.cast("double"), F.col("positive").cast("double")), [1.0] * estimator.getNumTrees())
