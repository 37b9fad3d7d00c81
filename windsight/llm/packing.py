"""Length buckets with the least padding, and token-budget batches inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Significant bits of a length in the histogram: lengths are rounded up by at most 1/64.
PRECISION_BITS = 6
#: Documents dealt together into batches; larger buckets are split evenly.
GROUP_DOCS = 8192


def rounded_length(length):
    """A length rounded up to ``PRECISION_BITS`` significant bits, so that the
    histogram has at most 32 bins for each doubling of the length."""
    unit = F.pow(F.lit(2), F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - (PRECISION_BITS - 1), F.lit(0)))
    return (F.ceil(length / unit) * unit).cast("long")


def best_boundaries(lengths: list[int], counts: list[int], buckets: int) -> list[int]:
    """Upper ends of at most ``buckets`` buckets with the least total padding.

    ``lengths`` ascend.  Dynamic programming over the histogram: the best cover
    of the first j lengths by b buckets ends in a bucket that starts after some
    i, on top of the best cover of the first i by b - 1.
    """
    size = np.array(lengths, float)
    docs = np.concatenate([[0], np.cumsum(np.array(counts, float))])
    n, steps = len(lengths), []
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    for _ in range(min(buckets, n)):
        # total[i, j]: padded tokens when the last bucket holds lengths i to j
        total = cost[:-1, None] + (docs[None, 1:] - docs[:-1, None]) * size[None, :]
        total[np.tril_indices(n, -1)] = np.inf
        steps.append(total.argmin(axis=0))
        cost = np.concatenate([[np.inf], total.min(axis=0)])
    ends, at = [], n - 1
    for first in reversed(steps):
        ends.append(lengths[at])
        at = int(first[at]) - 1
        if at < 0:
            break
    return ends[::-1]


def pack_documents(lengths: DataFrame, buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Deal documents into batches of about equal length.

    ``lengths`` has ``doc_id`` and ``n_tokens``.  Every document is padded to
    the end of its bucket (``padded_tokens``), and a batch takes as many as fit
    into ``batch_tokens``; a document longer than that is a batch of its own.
    Returns one row per input row with ``bucket`` and ``batch_id``.  Empty
    documents (no tokens or null) have no bucket and no batch; ties are dealt
    by id, repeated ids stay together as separate rows.
    """
    docs = lengths.select("doc_id", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"))
    docs = docs.withColumn("length", rounded_length(F.col("n_tokens")))
    histogram = sorted(tuple(r) for r in docs.where("length > 0").groupBy("length").count().collect())
    if not histogram:
        return docs.selectExpr("doc_id", "n_tokens", "int(null) bucket", "cast(null as bigint) padded_tokens", "string(null) batch_id")
    ends = best_boundaries([r[0] for r in histogram], [r[1] for r in histogram], buckets)
    members = [sum(n for length, n in histogram if low < length <= high) for low, high in zip([0, *ends], ends)]

    ends_array, groups = F.array(*map(F.lit, ends)), F.array(*(F.lit(-(-n // GROUP_DOCS)) for n in members))
    bucket = F.when(F.col("length") > 0, F.size(F.filter(ends_array, lambda end: end < F.col("length"))))
    dealt = (docs.withColumn("bucket", bucket).withColumn("padded_tokens", F.get(ends_array, F.col("bucket")))
             .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.get(groups, F.col("bucket")))))
    filled, empty = dealt.where("bucket is not null"), dealt.where("bucket is null")
    place = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("n_tokens", "doc_id")) - 1
    capacity = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_tokens")), F.lit(1))
    filled = filled.withColumn("batch_id", F.concat_ws("-", "bucket", "part", F.floor(place / capacity)))
    columns = ["doc_id", "n_tokens", "bucket", "padded_tokens", "batch_id"]
    return filled.select(columns).unionByName(empty.withColumn("batch_id", F.lit(None).cast("string")).select(columns))
