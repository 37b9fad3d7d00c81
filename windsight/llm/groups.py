"""Connected groups of members that share keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windsight.session import new_run_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder under the shared checkpoint folder and
    read it back, so that later steps and retries don't repeat its work."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(pairs: DataFrame) -> DataFrame:
    """The smallest member that each member reaches through shared keys.

    ``pairs`` has ``key`` and ``member``.  In every round a key takes the
    smallest label of its members and a member the smallest of its keys; both
    are partial aggregates, so a key or member with many rows is summed where
    the rows lie.  Labels also jump to their own label's label, which shortens
    long chains.  Rounds end when no label changes.  Returns ``member`` and
    ``label``, one row a member.
    """
    pairs = written(pairs.distinct(), "group-pairs")
    labels = written(pairs.groupBy("member").agg(F.min("member").alias("label")), "group-labels")
    while True:
        keys = pairs.join(labels, "member").groupBy("key").agg(F.min("label").alias("label"))
        lowest = pairs.join(keys, "key").groupBy("member").agg(F.min("label").alias("near"))
        jump = labels.select(F.col("member").alias("near"), F.col("label").alias("far"))
        after = written(lowest.join(jump, "near").join(labels, "member").select(
            "member", F.least("near", "far").alias("label"), (F.least("near", "far") < F.col("label")).alias("moved")),
            "group-labels")
        labels = after.select("member", "label")
        if after.where("moved").isEmpty():
            return labels
