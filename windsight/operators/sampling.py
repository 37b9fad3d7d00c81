"""Exact stratified hold-out and SMOTE oversampling, both as Spark jobs.

Deterministic draws come from ``xxhash64`` of the row identity and a seed,
never from ``rand``: the same input and seed give the same rows whatever
the partitioning, stored order or retries after a lost executor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windsight.operators.neighbors import nearest_neighbors
from windsight.operators.ordered import dense_index
from windsight.session import written

DRAW_BITS = 16          # hash prefix buckets used to find each class's quota


def draw_key(id_col: Column, seed: int, purpose: str) -> Column:
    """A 64-bit pseudo-random key for a row, fixed by id, seed and purpose."""
    return F.xxhash64(id_col, F.lit(int(seed)), F.lit(purpose))


def unit_draw(key: Column) -> Column:
    """A double in [0, 1) from a 64-bit key (its top 53 bits)."""
    return F.shiftrightunsigned(key, 11).cast("double") / F.lit(float(2 ** 53))


def holdout_quotas(class_counts: dict, test_size: float) -> dict:
    """Rows per class in the test set: ceil(test_size * n) rows shared by
    class size, floors first, leftovers to the largest remainders."""
    n = sum(class_counts.values())
    if n == 0:
        raise ValueError("no rows to split")
    if len(class_counts) < 2:
        raise ValueError(f"only class {next(iter(class_counts))} has rows; cannot stratify")
    small = [c for c, k in class_counts.items() if k < 2]
    if small:
        raise ValueError(f"class(es) {small} have fewer than 2 rows; cannot stratify")
    total = math.ceil(test_size * n - 1e-12)
    quotas, remainders = {}, []
    for c, k in sorted(class_counts.items()):
        quotas[c] = (total * k) // n
        remainders.append(((total * k) % n, -c, c))
    leftover = total - sum(quotas.values())
    for _, _, c in sorted(remainders, reverse=True)[:leftover]:
        quotas[c] += 1
    return quotas


def class_counts(df: DataFrame, label: str = "label") -> dict:
    """{label: rows}; a handful of numbers brought to the driver."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_split(df: DataFrame, test_size: float = 0.2, seed: int = 42,
                     label: str = "label", id_col: str = "reading_id") -> DataFrame:
    """``df`` with ``split`` = 'test' or 'train', exact per-class test counts.

    Each class's test rows are its ``quota`` rows with the smallest draw
    keys.  Rather than ranking a whole class, rows are counted per key
    prefix (65,536 buckets per class, a small table), the bucket holding
    each quota's boundary is located by prefix sums, and only that bucket's
    rows are ranked.  The result reads the rows from the table written for
    this, so it need not be written again.
    """
    keyed = written(df.withColumn("_draw", draw_key(F.col(id_col), seed, "split"))
             .withColumn("_bucket", F.shiftright("_draw", 64 - DRAW_BITS) + F.lit(1 << (DRAW_BITS - 1))), "split-draws")
    quotas = holdout_quotas(class_counts(keyed, label), test_size)
    per_bucket = keyed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    upto = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    quota_col = F.lit(None).cast("long")
    for c, q in quotas.items():
        quota_col = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota_col)
    cum = per_bucket.withColumn("_cum", F.sum("_n").over(upto)).withColumn("_quota", quota_col)
    boundary = (cum.filter((F.col("_cum") - F.col("_n") < F.col("_quota")) & (F.col("_quota") <= F.col("_cum")))
                .select(F.col(label).alias("_class"), F.col("_bucket").alias("_edge"),
                        (F.col("_quota") - (F.col("_cum") - F.col("_n"))).alias("_take")))
    # one boundary bucket per class at most: a bounded table, and few rows to rank
    rank = Window.partitionBy(label).orderBy("_draw", id_col)
    edge_rows = keyed.join(F.broadcast(boundary), (keyed[label] == boundary["_class"]) & (F.col("_bucket") == F.col("_edge")))
    last = edge_rows.withColumn("_rank", F.row_number().over(rank)).where("_rank = _take").select(label, "_draw", id_col).collect()
    tested = F.lit(False)
    for c, draw, row_id in last:
        upto_last = (F.col("_draw") < draw) | ((F.col("_draw") == draw) & (F.col(id_col) <= F.lit(row_id)))
        tested = tested | ((F.col(label) == F.lit(c)) & upto_last)
    return keyed.withColumn("split", F.when(tested, "test").otherwise("train")).drop("_draw", "_bucket")


def split_label_counts(split: DataFrame, label: str = "label") -> DataFrame:
    """(split, label, rows) for all, train, test and resampled sets.

    The resampled set is SMOTE's output, in which every class has the
    majority's training count; a training minority of 5 rows or fewer is
    rejected as SMOTE would be.
    """
    counts = split.groupBy("split", label).agg(F.count(F.lit(1)).alias("rows")).collect()
    table = {(r["split"], r[label]): r["rows"] for r in counts}
    labels = sorted({k[1] for k in table})
    train = {c: table.get(("train", c), 0) for c in labels}
    test = {c: table.get(("test", c), 0) for c in labels}
    if min(train.values()) <= 5:
        raise ValueError("the training minority has 5 rows or fewer; SMOTE needs more")
    top = max(train.values())
    rows = []
    for c in labels:
        rows += [("all", c, train[c] + test[c]), ("train", c, train[c]), ("test", c, test[c]),
                 ("resampled", c, top)]
    return split.sparkSession.createDataFrame(rows, "split string, label int, rows bigint")


def smote(train: DataFrame, features: list[str], k: int = 5, seed: int = 42,
          label: str = "label", neighbors: DataFrame | None = None) -> DataFrame:
    """Training rows plus synthetic minority rows until the classes balance.

    Output: (reading_id, is_synthetic, label, features as double).  Each
    synthetic row s draws, from hashes of (s, seed), a minority base row a,
    one of its k nearest minority neighbours b, and u in [0, 1), and equals
    a + u (b - a).  Base rows are looked up by dense position, with the ids of
    their neighbours, and those by id: equi-joins only.  Balanced classes add no row;
    a minority of k rows or fewer is an error.
    """
    counts = class_counts(train, label)
    if len(counts) < 2:
        raise ValueError("SMOTE needs two classes")
    minority = min(counts, key=lambda c: (counts[c], c))
    majority = max(counts, key=lambda c: (counts[c], -c))
    deficit = counts[majority] - counts[minority]
    m = counts[minority]
    if m <= k:
        raise ValueError(f"the minority class has {m} rows; SMOTE needs more than k = {k}")
    real = train.select(F.col("reading_id").cast("long"), F.lit(False).alias("is_synthetic"),
                        F.col(label).cast("int").alias("label"),
                        *[F.col(c).cast("double").alias(c) for c in features])
    if deficit == 0:
        return real.withColumn("_synthetic_id", F.lit(None).cast("long"))
    minor = real.filter(F.col("label") == minority).select("reading_id", *features)
    if neighbors is None:
        neighbors = nearest_neighbors(minor, features, k)
    near = neighbors.groupBy("reading_id").agg(F.map_from_entries(F.collect_list(F.struct("neighbor_rank", "neighbor_id"))).alias("_near"))
    base = (dense_index(minor.select("reading_id"), ["reading_id"], out="_pos").join(near, "reading_id").join(minor, "reading_id")
            .select("_pos", "_near", *[F.col(c).alias(f"_a_{c}") for c in features]))
    spark = train.sparkSession
    draws = spark.range(deficit).select(
        F.col("id").alias("_s"),
        F.pmod(draw_key(F.col("id"), seed, "base"), F.lit(m)).alias("_pos"))
    # The other draws follow from the row's number, so they need not be shuffled.
    rank = (F.pmod(draw_key(F.col("_s"), seed, "neighbor"), F.lit(k)) + F.lit(1)).cast("int")
    with_base = draws.join(base, "_pos").select("_s", F.try_element_at("_near", rank).alias("_b"), *[f"_a_{c}" for c in features])
    b_feat = minor.select(F.col("reading_id").alias("_b"),
                          *[F.col(c).alias(f"_b_{c}") for c in features])
    joined = with_base.join(b_feat, "_b").withColumn("_u", unit_draw(draw_key(F.col("_s"), seed, "gap")))
    synth = joined.select(
        F.lit(None).cast("long").alias("reading_id"), F.lit(True).alias("is_synthetic"),
        F.lit(int(minority)).alias("label"),
        *[(F.col(f"_a_{c}") + F.col("_u") * (F.col(f"_b_{c}") - F.col(f"_a_{c}"))).alias(c)
          for c in features],
        F.col("_s").alias("_synthetic_id"))
    real = real.withColumn("_synthetic_id", F.lit(None).cast("long"))
    return real.unionByName(synth)


__all__ = ["stratified_split", "split_label_counts", "holdout_quotas", "smote", "draw_key", "unit_draw"]
