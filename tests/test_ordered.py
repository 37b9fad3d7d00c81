"""Exact running totals and dense numbering across many ranges."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from windsight.operators.ordered import add_range_numbers, dense_index, running_totals


def _rows(spark, n=500):
    data = [(f"m{i % 3}" if i % 7 else None, float((i * 37) % 101), i % 2, 1) for i in range(n)]
    df = spark.createDataFrame(data, "model string, score double, pos long, one long")
    return df.groupBy("model", "score").agg(F.sum("pos").alias("pos"), F.sum("one").alias("n"))


def test_running_totals_equal_a_plain_window_with_many_ranges(spark):
    base = _rows(spark)
    got = running_totals(base, ["model"], ["score"], ["pos", "n"], descending=True,
                         rows_per_range=7).toPandas()
    w = Window.partitionBy("model").orderBy(F.col("score").desc())
    ref = base.select("model", "score", F.sum("pos").over(w).alias("cum_pos"),
                      F.sum("n").over(w).alias("cum_n")).toPandas()
    merged = got.merge(ref, on=["model", "score"], suffixes=("", "_ref"), how="outer")
    assert len(merged) == len(ref) == len(got)
    assert (merged["cum_pos"] == merged["cum_pos_ref"]).all()
    assert (merged["cum_n"] == merged["cum_n_ref"]).all()


def test_dense_index_is_gapless_and_ordered_whatever_the_layout(spark):
    data = [(i, (i * 7919) % 1000, f"2026-01-01 00:{i % 60:02d}:00") for i in range(600)]
    df = spark.createDataFrame(data, "rid long, v long, t string") \
        .withColumn("ts", F.col("t").cast("timestamp_ntz"))
    a = dense_index(df.repartition(1), ["ts", "rid"], rows_per_range=13).select("rid", "row_index")
    b = dense_index(df.repartition(7), ["ts", "rid"], rows_per_range=50).select("rid", "row_index")
    pa = a.toPandas().sort_values("rid").reset_index(drop=True)
    pb = b.toPandas().sort_values("rid").reset_index(drop=True)
    assert (pa["row_index"] == pb["row_index"]).all()
    assert sorted(pa["row_index"]) == list(range(600))
    order = df.toPandas().sort_values(["ts", "rid"])["rid"].tolist()
    assert pa.set_index("rid").loc[order, "row_index"].tolist() == list(range(600))


def test_tasks_keep_their_size_as_the_rows_grow(spark):
    for n in (20_000, 200_000):
        rows = spark.range(n).select(F.col("id").alias("score"), F.lit(1).alias("one"), F.lit("m").alias("model"))
        ranged, ranges = add_range_numbers(rows, ["model"], ["score"], rows_per_range=1000)
        sizes = ranged.groupBy("_range").count().toPandas()["count"]
        assert ranges == n // 1000 and len(sizes) > 0.9 * ranges and sizes.max() < 3000
