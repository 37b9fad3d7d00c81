"""Random forest and gradient-boosted trees on the rebalanced training set.

Both are described by MLlib estimators and give MLlib models; the trees are grown by
:mod:`windsight.operators.forest` and :mod:`windsight.operators.boosting`.  Seeded sampling
depends on how rows are laid out, so training rows are first hash
partitioned and sorted by a stable row key: the same input and seed then
give the same model however the rows arrived.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.operators.boosting import grow_boosted_trees
from windsight.operators.forest import grow_forest
from windsight.operators.trees import forest_probability

FEATURES_COL = "_features"
SCALED_COL = "_scaled_features"
FOREST_TREES = 400
FOREST_DEPTH = 16
#: Labelled rows that a classifier is fitted on at most, those with the lowest
#: key hash.  It bounds the trees, which are grown on the driver.
FIT_ROWS = 2_000_000
#: Rows of one partition; the layout follows the data, not the cluster.
PARTITION_ROWS = 50_000
FOREST_BINS = 128
# Memory per executor for split statistics: more nodes are split per pass
# over the data (1 GB took a 400-tree forest from ~90 s to ~55 s at sf0.01).
NODE_MEMORY_MB = 1024
SEED = 42

# Boosting presets: rounds, depth, learning rate, row and column sampling.
BOOSTING_PRESETS = {
    "shallow": {"maxIter": 300, "maxDepth": 3, "stepSize": 0.08,
                "subsamplingRate": 1.0, "featureSubsetStrategy": "all"},
    "deep": {"maxIter": 600, "maxDepth": 6, "stepSize": 0.05,
             "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"},
    "leafwise": {"maxIter": 700, "maxDepth": 5, "stepSize": 0.05,
                 "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"},
}


def stable_layout(rows: DataFrame, key_cols: list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition and sort rows by ``key_cols`` so seeded sampling sees
    the same rows in the same places on every run."""
    n = partitions or max(1, -(-rows.count() // PARTITION_ROWS))
    return rows.repartition(n, *key_cols).sortWithinPartitions(*key_cols)


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL, handleInvalid="error")


def random_forest(features: list[str], trees: int = FOREST_TREES, depth: int = FOREST_DEPTH,
                  bins: int = FOREST_BINS, seed: int = SEED, node_memory_mb: int = NODE_MEMORY_MB) -> Pipeline:
    """Bootstrap samples, Gini splits and a random sqrt-sized feature subset
    per split, as in Breiman's forest."""
    rf = RandomForestClassifier(featuresCol=FEATURES_COL, labelCol="label", numTrees=trees,
                                maxDepth=depth, maxBins=bins, impurity="gini",
                                featureSubsetStrategy="sqrt", bootstrap=True,
                                subsamplingRate=1.0, seed=seed, cacheNodeIds=True,
                                maxMemoryInMB=node_memory_mb)
    return Pipeline(stages=[assembler(features), rf])


def boosted_trees(features: list[str], preset: str = "shallow", seed: int = SEED,
                  **overrides) -> Pipeline:
    """Binary log-loss boosting with a named preset (see ``BOOSTING_PRESETS``)."""
    if preset not in BOOSTING_PRESETS:
        raise ValueError(f"unknown preset {preset!r}; choose from {sorted(BOOSTING_PRESETS)}")
    params = dict(BOOSTING_PRESETS[preset], **overrides)
    gbt = GBTClassifier(featuresCol=FEATURES_COL, labelCol="label", lossType="logistic",
                        maxBins=FOREST_BINS, seed=seed, checkpointInterval=10,
                        cacheNodeIds=False, maxMemoryInMB=NODE_MEMORY_MB, **params)
    return Pipeline(stages=[assembler(features), gbt])


def linear_margin(features: list[str], regularisation: float = 0.001, rounds: int = 100) -> Pipeline:
    """A linear support vector machine on standardised features: margins, no probabilities."""
    scaler = StandardScaler(inputCol=FEATURES_COL, outputCol=SCALED_COL, withMean=True)
    svm = LinearSVC(featuresCol=SCALED_COL, labelCol="label", regParam=regularisation, maxIter=rounds)
    return Pipeline(stages=[assembler(features), scaler, svm])


def fit(pipeline: Pipeline, train: DataFrame, key_cols: list[str]) -> PipelineModel:
    """Fit on a stable, persisted layout of the training rows."""
    n = train.count()
    if n > FIT_ROWS:
        train = train.filter(F.pmod(F.xxhash64(*key_cols), F.lit(n)) < FIT_ROWS)
    laid = stable_layout(train, key_cols, -(-min(n, FIT_ROWS) // PARTITION_ROWS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        *before, last = pipeline.getStages()
        grow = {RandomForestClassifier: grow_forest, GBTClassifier: grow_boosted_trees}.get(type(last))
        if grow:
            return PipelineModel([*before, grow(last, laid, before[0].getInputCols(), key_cols)])
        return pipeline.fit(laid)
    finally:
        laid.unpersist()


def with_margin(model: PipelineModel, rows: DataFrame, out: str) -> DataFrame:
    """``rows`` with ``out`` = the model's signed margin, higher for class 1."""
    return _without_model_columns(model.transform(rows).withColumn(out, vector_to_array("rawPrediction")[1]))


def positive_probability(model: PipelineModel, rows: DataFrame, out: str) -> DataFrame:
    """``rows`` with ``out`` = the model's probability of class 1.

    A model without probabilities gives its margins, rescaled by their range
    over ``rows``; one without margins too gives its 0/1 predictions.
    """
    *before, last = model.stages
    if isinstance(last, RandomForestClassificationModel):
        return _without_model_columns(forest_probability(last, PipelineModel(before).transform(rows), out))
    scored = model.transform(rows)
    if "probability" in scored.columns:
        scored = scored.withColumn(out, vector_to_array("probability")[1])
    elif "rawPrediction" in scored.columns:
        scored = rescale(scored.withColumn(out, vector_to_array("rawPrediction")[1]), out, out)
    else:
        scored = scored.withColumn(out, F.col("prediction").cast("double"))
    return _without_model_columns(scored)


def rescale(rows: DataFrame, column: str, out: str) -> DataFrame:
    """``rows`` with ``out`` = ``column`` moved into [0, 1) by its own range; 0 if constant."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    if low is None:
        return rows.withColumn(out, F.lit(None).cast("double"))
    return rows.withColumn(out, (F.col(column) - F.lit(low)) / F.lit(high - low + 1e-9))


def _without_model_columns(scored: DataFrame) -> DataFrame:
    return scored.drop(FEATURES_COL, SCALED_COL, "rawPrediction", "probability", "prediction")


def importances(model: PipelineModel, features: list[str], name: str, spark,
                top_k: int = 15) -> DataFrame:
    """(model, rank, feature, importance): the top ``top_k`` features by
    impurity importance, ties in feature order.  A model without
    importances gives no rows."""
    last = model.stages[-1]
    values = getattr(last, "featureImportances", None)
    schema = "model string, rank int, feature string, importance double"
    if values is None:
        return spark.createDataFrame([], schema)
    arr = values.toArray()
    order = sorted(range(len(features)), key=lambda i: (-arr[i], i))[:top_k]
    rows = [(name, r + 1, features[i], float(arr[i])) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, schema)


__all__ = ["random_forest", "boosted_trees", "linear_margin", "fit", "with_margin", "positive_probability", "rescale", "importances",
           "stable_layout", "BOOSTING_PRESETS"]
