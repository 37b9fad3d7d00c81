"""Isolation forest (Liu, Ting and Zhou, 2008) fitted and applied with Spark.

Fitting: the healthy rows are numbered densely; for every tree the driver
draws ``psi = min(256, n)`` distinct positions (trees x psi numbers, a
bounded table), which are joined to the numbered rows - no tree ever sees
the whole table.  Each tree's sample is grouped into one small task that
grows the tree: a uniformly chosen feature that varies in the node, a
uniform cut between its minimum and maximum, down to depth
``ceil(log2 psi)``.  The forest is a node table of at most
trees x (2 psi - 1) rows.

Scoring: the node arrays are broadcast and every batch of rows descends all
trees at once with NumPy indexing inside ``mapInPandas``.
``score = 2 ** (-mean(h) / c(psi))`` with ``h`` = leaf depth + c(leaf size).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windsight.session import ship_package
from windsight.operators.ordered import dense_index

EULER_GAMMA = 0.5772156649
DEFAULT_TREES = 300
DEFAULT_SAMPLE = 256
NODE_SCHEMA = ("tree long, node int, feature int, cut double, left int, right int, "
               "size int, depth int")


def average_path(n) -> np.ndarray:
    """c(n): the mean path length of an unsuccessful search in a binary
    search tree of n points; c(1) = 0, c(2) = 1."""
    n = np.asarray(n, dtype="float64")
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    nb = n[big]
    out[big] = 2.0 * (np.log(nb - 1.0) + EULER_GAMMA) - 2.0 * (nb - 1.0) / nb
    return out


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes (node, feature, cut, left, right, size, depth) of one tree;
    leaves have feature -1."""
    nodes: list[list] = []
    stack = [(np.arange(x.shape[0]), 0, 0)]
    nodes.append(None)
    while stack:
        idx, node, depth = stack.pop()
        sub = x[idx]
        if depth >= max_depth or len(idx) <= 1:
            nodes[node] = [node, -1, 0.0, -1, -1, len(idx), depth]
            continue
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        varying = np.flatnonzero(hi > lo)
        if varying.size == 0:
            nodes[node] = [node, -1, 0.0, -1, -1, len(idx), depth]
            continue
        f = int(varying[rng.integers(varying.size)])
        cut = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < cut
        left, right = len(nodes), len(nodes) + 1
        nodes.extend([None, None])
        nodes[node] = [node, f, cut, left, right, len(idx), depth]
        stack.append((idx[~go_left], right, depth + 1))
        stack.append((idx[go_left], left, depth + 1))
    return [tuple(n) for n in nodes]


@dataclass
class IsolationForestModel:
    """Node arrays of every tree, padded to the largest tree."""
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    depth: np.ndarray
    sample_size: int
    features: list

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """Mean over trees of leaf depth + c(leaf size), per row of ``x``."""
        trees = self.feature.shape[0]
        rows = np.arange(x.shape[0])
        total = np.zeros(x.shape[0])
        steps = int(self.depth.max()) + 1 if self.depth.size else 1
        for t in range(trees):
            node = np.zeros(x.shape[0], dtype=np.int64)
            feat, cut = self.feature[t], self.cut[t]
            left, right = self.left[t], self.right[t]
            for _ in range(steps):
                f = feat[node]
                inner = f >= 0
                if not inner.any():
                    break
                value = x[rows, np.where(inner, f, 0)]
                nxt = np.where(value < cut[node], left[node], right[node])
                node = np.where(inner, nxt, node)
            total += self.depth[t][node] + average_path(self.size[t][node])
        return total / trees

    def score(self, x: np.ndarray) -> np.ndarray:
        denom = average_path(np.array([self.sample_size]))[0]
        if denom <= 0:
            return np.ones(x.shape[0])
        return np.power(2.0, -self.path_lengths(x) / denom)


def fit_isolation_forest(rows: DataFrame, features: list[str], trees: int = DEFAULT_TREES,
                         sample_size: int = DEFAULT_SAMPLE, seed: int = 42) -> IsolationForestModel:
    """Fit on ``rows`` (reading_id plus ``features``, all finite)."""
    spark = rows.sparkSession
    ship_package(spark)
    base = rows.select("reading_id", *[F.col(c).cast("double").alias(c) for c in features])
    indexed = dense_index(base, ["reading_id"], out="_pos")
    n = indexed.count()
    if n == 0:
        raise ValueError("no rows to fit the isolation forest on")
    psi = min(sample_size, n)
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    rng = np.random.default_rng(seed)
    picks = [(t, int(p)) for t in range(trees) for p in rng.choice(n, size=psi, replace=False)]
    positions = spark.createDataFrame(picks, "tree long, _pos long")
    samples = positions.join(indexed, "_pos").drop("_pos", "reading_id")

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf[features].to_numpy(dtype="float64")
        # the order rows arrive in must not matter: sort them first
        x = x[np.lexsort(x.T[::-1])]
        nodes = grow_tree(x, np.random.default_rng([seed, tree]), max_depth)
        out = pd.DataFrame(nodes, columns=["node", "feature", "cut", "left", "right", "size",
                                           "depth"])
        out.insert(0, "tree", tree)
        return out

    table = samples.groupBy("tree").applyInPandas(build, NODE_SCHEMA).toPandas()
    width = int(table.groupby("tree")["node"].max().max()) + 1
    shape = (trees, width)
    arrays = {name: np.full(shape, fill, dtype=dtype) for name, fill, dtype in
              [("feature", -1, np.int64), ("cut", 0.0, np.float64), ("left", -1, np.int64),
               ("right", -1, np.int64), ("size", 0, np.int64), ("depth", 0, np.int64)]}
    t_idx = table["tree"].to_numpy()
    n_idx = table["node"].to_numpy()
    for name in arrays:
        arrays[name][t_idx, n_idx] = table[name].to_numpy()
    return IsolationForestModel(sample_size=psi, features=list(features), **arrays)


def score_isolation_forest(model: IsolationForestModel, rows: DataFrame, out: str = "iso_score") -> DataFrame:
    """``rows`` with ``out``: higher is more anomalous, in (0, 1]."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)
    features = model.features
    schema = T.StructType(list(rows.schema.fields) + [T.StructField(out, T.DoubleType())])

    def run(batches):
        forest = shared.value
        for pdf in batches:
            x = pdf[features].to_numpy(dtype="float64")
            pdf[out] = forest.score(x) if len(pdf) else np.zeros(0)
            yield pdf

    return rows.mapInPandas(run, schema)
