"""Gradient-boosted trees grown with Spark, for hundreds of small trees on many rows.

Feature values are cut into bins once and kept in blocks of rows.  For each level
of a tree, every block counts its rows and adds up their targets by node,
feature and bin; the sums choose the cuts.  The sums also give the values of the
leaves, so a tree takes one pass for each level and none besides.

The trees are those of MLlib's gradient boosting: the first is fitted to the
labels as -1 and 1, the others to the negative gradient of the log loss, all by
least squares.  The result is an MLlib model.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.operators.forest import binned_blocks, bin_sample, feature_subsets, saved_model
from windsight.session import ship_package

#: Trees after which the rows' margins are kept anew, so that a pass adds up few trees.
KEPT_AFTER = 10
#: Targets lie in [-4, 4].  As whole multiples of 1 / TARGET_STEPS their sums are exact for
#: up to 2 ** 23 rows, so a model does not depend on how rows are dealt to tasks.
TARGET_STEPS = 2.0 ** 28


@dataclass
class Tree:
    """A tree over bins; node i has the children 2 i and 2 i + 1, and a leaf has feature -1."""
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def ends(self, codes: np.ndarray, node: int = 1) -> np.ndarray:
        """The leaf of each row; ``codes`` has a line for each feature."""
        if self.feature[node] < 0:
            return np.full(codes.shape[1], node, np.uint16)
        right = codes[self.feature[node]] > self.cut[node]
        return np.where(right, self.ends(codes, 2 * node + 1), self.ends(codes, 2 * node))


@dataclass
class Block:
    """Rows with their bins (a line for each feature), labels as -1 and 1, and margins so far."""
    number: int
    codes: np.ndarray
    sign: np.ndarray
    margin: np.ndarray

    def after(self, trees: list[Tree]) -> Block:
        margin = self.margin
        for tree in trees:
            margin = margin + tree.value[tree.ends(self.codes)]
        return Block(self.number, self.codes, self.sign, margin)

    def targets(self, first: bool) -> np.ndarray:
        """What the next tree is fitted to."""
        aim = self.sign.astype("float64") if first else 4 * self.sign / (1 + np.exp(2 * self.sign * self.margin))
        return np.rint(aim * TARGET_STEPS) / TARGET_STEPS


def split_values(values: np.ndarray, bins: int) -> np.ndarray:
    """The values to cut at, at most ``bins`` - 1, where the rows below come closest to equal shares."""
    found, counts = np.unique(values, return_counts=True)
    between = (found[1:] + found[:-1]) / 2
    if len(between) < bins:
        return between
    share, upto, chosen = len(values) / bins, np.cumsum(counts).tolist(), []
    for i, (below, after) in enumerate(zip(upto, upto[1:])):
        wanted = share * (len(chosen) + 1)
        if abs(below - wanted) < abs(after - wanted):
            chosen.append(i)
    return between[chosen]


def node_sums(blocks: Iterator[Block], recent: list[Tree], tree: Tree, open_nodes: list[int], bins: int, first: bool, rate: float,
              seeds: list[int]) -> Iterator[np.ndarray]:
    """Rows, targets and squared targets by open node, feature and bin, summed over ``blocks``."""
    total, place = 0, np.full(len(tree.feature), -1)
    place[open_nodes] = np.arange(len(open_nodes))
    for block in blocks:
        at, targets = place[tree.ends(block.codes)], block.after(recent).targets(first)
        taken = at >= 0
        if rate < 1:
            taken &= np.random.default_rng([*seeds, block.number]).random(len(at)) < rate
        codes = block.codes
        if not taken.all():
            at, targets, codes = at[taken], targets[taken], codes[:, taken]
        size, at, squares = len(open_nodes) * bins, at * bins, targets * targets
        cells = [at + line for line in codes]
        sums = [[np.bincount(cell, weights, size) for weights in (None, targets, squares)] for cell in cells]
        total = total + np.array(sums).reshape(len(codes), 3, len(open_nodes), bins).transpose(2, 0, 1, 3)
    if not isinstance(total, int):
        yield total


def best_cut(sums: np.ndarray, features: np.ndarray) -> tuple[float, int, int]:
    """The gain, feature and last bin on the left of a node's best cut; feature -1 if none helps.

    ``sums`` has rows, targets and squared targets by feature and bin.
    """
    left = np.cumsum(sums[features, :2], axis=2)
    rows, targets = left[0, :, -1]
    right = np.array([rows, targets])[:, None] - left
    filled = (left[:, 0] > 0) & (right[:, 0] > 0)
    score = np.where(filled, left[:, 1] ** 2 / np.maximum(left[:, 0], 1) + right[:, 1] ** 2 / np.maximum(right[:, 0], 1), -1.0)
    k, cut = np.unravel_index(np.argmax(score), score.shape)
    before = targets ** 2 / rows
    # A pure node has nothing to gain but rounding errors.
    if score[k, cut] - before <= 1e-12 * sums[0, 2].sum():
        return -1.0, -1, 0
    return (score[k, cut] - before) / rows, int(features[k]), int(cut)


def features_tried(strategy: str, features: int) -> int:
    """How many features each node tries."""
    named = {"auto": features, "all": features, "sqrt": math.ceil(math.sqrt(features)), "log2": max(1, math.ceil(math.log2(features))),
             "onethird": math.ceil(features / 3)}
    if strategy in named:
        return named[strategy]
    return min(int(strategy), features) if re.fullmatch(r"\d+", strategy) else math.ceil(float(strategy) * features)


def grow_boosted_trees(estimator: GBTClassifier, rows: DataFrame, features: list[str], key_cols: list[str]) -> GBTClassificationModel:
    """The boosted trees that ``estimator`` describes, on rows with ``features`` and a 0/1 ``label``."""
    spark, bins, depth, width = rows.sparkSession, estimator.getMaxBins(), estimator.getMaxDepth(), len(features)
    if bins > 256 or depth > 14:
        raise ValueError(f"{bins} bins and depth {depth}; boosted trees have 256 and 14 at most")
    ship_package(spark)
    sample = bin_sample(rows, features, key_cols)
    edges = [split_values(sample[f].to_numpy(dtype="float64"), bins) for f in features]
    taken, rate = features_tried(estimator.getFeatureSubsetStrategy(), width), estimator.getSubsamplingRate()

    def unpacked(row) -> Block:
        labels = np.frombuffer(row["labels"], np.uint8)
        codes = np.ascontiguousarray(np.frombuffer(row["codes"], np.uint8).reshape(-1, width).T)
        return Block(row["block"], codes, labels.astype(np.int8) * 2 - 1, np.zeros(len(labels)))

    blocks = binned_blocks(rows, features, edges).rdd.map(unpacked).persist(StorageLevel.MEMORY_AND_DISK)
    recent, nodes, weights = [], [], []
    for number in range(estimator.getMaxIter()):
        seeds, weight = [estimator.getSeed(), number], estimator.getStepSize() if number else 1.0
        rng, tree = np.random.default_rng(seeds), Tree(np.full(2 << depth, -1), np.zeros(2 << depth, np.int64), np.zeros(2 << depth))
        open_nodes, grown = [1], {}
        for level in range(depth):
            def count(part, recent=recent, tree=tree, open_nodes=open_nodes, first=number == 0, seeds=seeds):
                return node_sums(part, recent, tree, open_nodes, bins, first, rate, seeds)

            sums, below = sum(blocks.mapPartitions(count).collect()), []
            subsets = np.sort(feature_subsets(rng, len(open_nodes), width, taken), axis=1)
            for node, cells, subset in zip(open_nodes, sums, subsets):
                if node == 1:
                    grown[1] = [*cells[0].sum(axis=1), -1.0]
                grown[node][3], feature, cut = best_cut(cells, subset)
                if feature >= 0:
                    tree.feature[node], tree.cut[node] = feature, cut
                    grown[2 * node] = [*cells[feature, :, : cut + 1].sum(axis=1), -1.0]
                    grown[2 * node + 1] = [*cells[feature, :, cut + 1:].sum(axis=1), -1.0]
                    below += [child for child in (2 * node, 2 * node + 1) if grown[child][0] > 1]
            open_nodes = below
            if not open_nodes:
                break
        for node, (total, targets, squares, gain) in grown.items():
            tree.value[node] = weight * (targets / total)
            nodes.append((number, node, tree.feature[node], tree.cut[node], total, targets, squares, gain))
        recent, weights = [*recent, tree], [*weights, weight]
        if len(recent) == KEPT_AFTER:
            later = blocks.map(lambda block, recent=recent: block.after(recent)).persist(StorageLevel.MEMORY_AND_DISK)
            later.count()
            blocks.unpersist()
            blocks, recent = later, []
    blocks.unpersist()
    table = spark.createDataFrame(pd.DataFrame(nodes, columns=["tree", "node", "feature", "cut", "total", "targets", "squares", "gain"])).selectExpr(
        "CAST(tree AS int)", "CAST(node AS int)", "CAST(feature AS int)", "CAST(cut AS int)", "CAST(total AS long)", "targets", "squares", "gain")
    mean = F.col("targets") / F.col("total")
    return saved_model(spark, estimator, table, edges, mean, F.greatest(F.col("squares") / F.col("total") - mean * mean, F.lit(0.0)),
                       F.array(F.col("total").cast("double"), "targets", "squares"), weights)
