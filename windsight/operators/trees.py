"""The nodes of a fitted tree model as arrays, and what its trees answer.

MLlib walks a forest row by row, tree by tree.  Here a batch of rows takes each
step down a tree together, which is many times faster for deep trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windsight.session import new_run_folder, ship_package, written

#: Nodes that every task holds at once, about 30 bytes each.  A larger forest is walked in several passes.
NODES_AT_ONCE = 4_000_000


@dataclass
class Trees:
    """The nodes of several trees, one after another.  A leaf is its own child; ``rest`` is a forest's share of label 0."""
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    rest: np.ndarray

    def steps(self, root: int, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each row's node, the feature it is parted by, and the node after it, from ``root`` down to the leaves."""
        flat, start, at = rows.ravel(), np.arange(len(rows)) * rows.shape[1], np.full(len(rows), root)
        sides = self.children.ravel()
        while True:
            feature = self.feature.take(at)
            after = sides.take(2 * at + (flat.take(start + feature) > self.threshold.take(at)))
            if (after == at).all():
                return
            yield at, feature, after
            at = after

    def credits(self, rows: np.ndarray) -> np.ndarray:
        """The change of value credited to each feature, for every row of feature values."""
        out, every = np.zeros(rows.shape), np.arange(len(rows))
        for root in self.roots:
            for at, feature, after in self.steps(root, rows):
                out[every, feature] += self.value[after] - self.value[at]
        return out

    def add_votes(self, rows: np.ndarray, votes: np.ndarray, against: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``votes`` and ``against`` plus the shares of both labels in the leaves that each row reaches, tree by tree."""
        for root in self.roots:
            after = np.full(len(rows), root)
            for _, _, after in self.steps(root, rows):
                pass
            votes, against = votes + self.value.take(after), against + self.rest.take(after)
        return votes, against


def _node_table(model: RandomForestClassificationModel | GBTClassificationModel, spark: SparkSession) -> DataFrame:
    """(tree, id, left, right, feature, threshold, value, rest) of every node, from the model's saved form.

    The value is the node's share of label 1 for a forest, and its part of the
    log-odds for boosted trees.
    """
    path = getattr(model, "saved_at", None)
    if path is None:
        path = new_run_folder(spark, "saved-trees")
        model.write().save(path)
        model.saved_at = path
    node = F.col("nodeData")
    if isinstance(model, GBTClassificationModel):
        weights = F.array(*[F.lit(2 * float(w)) for w in model.treeWeights])
        value = F.element_at(weights, F.col("treeID") + 1) * node["prediction"]
        rest = F.lit(0.0)
    else:
        stats = node["impurityStats"]
        value, rest = (stats[label] / (stats[0] + stats[1]) for label in (1, 0))
    split = node["split"]
    return spark.read.parquet(f"{path}/data").select(
        F.col("treeID").alias("tree"), node["id"].alias("id"), node["leftChild"].alias("left"), node["rightChild"].alias("right"),
        split["featureIndex"].alias("feature"), F.coalesce(F.try_element_at(split["leftCategoriesOrThreshold"], F.lit(1)), F.lit(0.0)).alias("threshold"),
        value.alias("value"), rest.alias("rest"))


def read_trees(model: RandomForestClassificationModel | GBTClassificationModel, spark: SparkSession, nodes_at_once: int) -> Iterator[Trees]:
    """The model's trees in groups of at most ``nodes_at_once`` nodes, or of one tree."""
    nodes = written(_node_table(model, spark), "tree-nodes")
    groups, held = [[]], 0
    for tree, size in sorted(nodes.groupBy("tree").count().collect()):
        if groups[-1] and held + size > nodes_at_once:
            groups.append([])
            held = 0
        groups[-1].append(tree)
        held += size
    for group in groups:
        rows = nodes.where(F.col("tree").between(group[0], group[-1])).toPandas().sort_values(["tree", "id"])
        roots = np.flatnonzero(rows["id"].to_numpy() == 0)
        start = np.repeat(roots, np.diff(np.append(roots, len(rows))))
        leaf, own = (rows["left"] < 0).to_numpy(), np.arange(len(rows))
        children = np.stack([np.where(leaf, own, start + rows[side].to_numpy()) for side in ("left", "right")], axis=1).astype(np.int32)
        yield Trees(roots, np.maximum(rows["feature"].to_numpy(), 0).astype(np.int32), rows["threshold"].to_numpy(), children, rows["value"].to_numpy(),
                    rows["rest"].to_numpy())


def forest_probability(model: RandomForestClassificationModel, rows: DataFrame, out: str) -> DataFrame:
    """``rows``, without their feature vectors, and with ``out`` = the forest's probability of class 1.

    That is the mean share of label 1 in the leaves that a row reaches.
    """
    spark, vectors = rows.sparkSession, model.getFeaturesCol()
    ship_package(spark)
    found = rows.withColumn("_points", vector_to_array(vectors)).drop(vectors, out).withColumns({out: F.lit(0.0), "_against": F.lit(0.0)})
    for number, trees in enumerate(read_trees(model, spark, NODES_AT_ONCE)):
        if number:  # so that a task never holds two groups of trees
            found = written(found, "forest-votes")
        shared = spark.sparkContext.broadcast(trees)

        def vote(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    values = batch.column("_points").flatten().to_numpy().reshape(batch.num_rows, -1)
                    votes = shared.value.add_votes(values, batch.column(out).to_numpy(), batch.column("_against").to_numpy())
                    yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *map(pa.array, votes)], batch.schema.names)

        found = found.mapInArrow(vote, T.StructType([T.StructField(f.name, f.dataType) for f in found.schema]))
    return found.withColumn(out, F.col(out) / (F.col("_against") + F.col(out))).drop("_points", "_against")
