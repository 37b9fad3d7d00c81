"""Quality rules: plain counts, and a hashed n-gram likelihood ratio.

The ratio compares two multinomials over hashed words and word pairs: trusted
documents and the raw corpus.  A document's score is the mean log ratio of its
words plus that of its pairs, so a long document is judged like a short one.  A bucket counts only as far as its
ratio exceeds chance: rare words would add noise otherwise.

Everything here is built-in column functions; no Python runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windsight.llm.groups import written

#: Buckets that words are hashed into, and as many for pairs; fixed, so the weights fit in one literal.
BUCKETS = 1 << 16
#: Standard errors by which a bucket's log ratio is shrunk towards zero.
SHRINK = 4.0
#: Documents with a lower mean log ratio are rejected.
LOWEST_SCORE = -0.02

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def scored_words(text: Column) -> Column:
    """Lower-cased words without full stops and commas."""
    return split_words(F.replace(F.replace(F.lower(text), F.lit("."), F.lit("")), F.lit(","), F.lit("")))


def word_buckets(words: str) -> Column:
    return F.expr(f"transform({words}, w -> int(pmod(xxhash64(w), {BUCKETS})))")


def pair_buckets(words: str) -> Column:
    """Buckets of neighbouring words, which follow those of single words."""
    return F.expr(f"transform(slice({words}, 2, greatest(size({words}) - 1, 0)), "
                  f"(w, i) -> int({BUCKETS} + pmod(xxhash64(get({words}, i), w), {BUCKETS})))")


def bucket_weights(docs: DataFrame, trusted: DataFrame) -> Column:
    """Log ratio per bucket as an array literal, from the words and pairs of all documents.

    A pair counts once a document, or one that a single document repeats would weigh against it.
    ``trusted`` holds the ``doc_id`` of documents known to be good.  Without
    any, every weight is 0.
    """
    known = trusted.select("doc_id").where("doc_id is not null").distinct().withColumn("good", F.lit(True))
    # Both sides grow with the corpus, so they are joined alike at every size.
    words = (docs.select("doc_id", "text").join(known.hint("merge"), "doc_id", "left")
             .select("good", scored_words(F.col("text")).alias("scored")))
    counts = (words.select("good", F.explode(F.concat(word_buckets("scored"), F.array_distinct(pair_buckets("scored")))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count("good").alias("good")))
    counts = written(counts, "word-counts")
    paired = F.col("bucket") >= BUCKETS
    shares = {row.paired: row.share or 0.0 for row in counts.groupBy(paired.alias("paired")).agg((F.sum("good") / F.sum("raw")).alias("share")).collect()}
    share = shares.get(False, 0.0)
    expected = F.col("raw") * F.when(paired, shares.get(True, 0.0)).otherwise(share) + 0.5
    ratio = F.log((F.col("good") + 0.5) / expected)
    shrunk = F.signum(ratio) * F.greatest(F.abs(ratio) - SHRINK / F.sqrt(expected), F.lit(0.0))
    weights = ["0"] * (2 * BUCKETS)
    if share:
        for row in counts.select("bucket", F.round(shrunk, 5).alias("weight")).where("weight != 0").collect():
            weights[row.bucket] = f"{row.weight:.5f}"
    return F.split(F.lit(",".join(weights)), ",").cast("array<double>")


def repeated_window_words(windows: str) -> Column:
    """Words inside windows that occur at least twice in the document.

    The windows are sorted with their places; equal neighbours are repeats, and
    each repeat covers the words up to the next one.
    """
    return F.expr(f"""
        CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0L ELSE
          aggregate(
            transform(array(sort_array(transform({windows}, (h, i) -> struct(h, i)))), s ->
              transform(array(array_sort(transform(
                  filter(s, (x, i) -> x.h = get(s, i + 1).h OR x.h = get(s, i - 1).h), x -> x.i))), p ->
                aggregate(transform(p, (x, i) -> least({WINDOW}, coalesce(get(p, i + 1) - x, {WINDOW}))),
                          0L, (total, x) -> total + x))[0]),
            0L, (total, x) -> total + x)
        END""")


def judge_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Base counts, score and verdict of every whole document.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``document``, a struct of all
    its columns, with ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``score``, ``base_failed`` and ``kept``.
    Null and empty texts have no words, fail the base rules and score 0.
    Repeated rows are judged alike.
    """
    weights = bucket_weights(docs, trusted)

    def mean_weight(buckets: Column, count: Column) -> Column:
        return F.aggregate(buckets, F.lit(0.0), lambda total, b: total + F.get(weights, b), lambda total: total / F.greatest(count, F.lit(1)))

    texts = docs.select(F.struct("*").alias("document")).withColumn("text", F.coalesce("document.text", F.lit("")))
    words = texts.select("document", "text", split_words(F.col("text")).alias("words"), scored_words(F.col("text")).alias("scored"))
    counted = words.select(
        "document", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        (mean_weight(word_buckets("scored"), F.size("scored")) + mean_weight(pair_buckets("scored"), F.size("scored") - 1)).alias("score"))
    later = ", ".join(f"get(hashes, i + {k})" for k in range(1, WINDOW))
    counted = counted.withColumn("windows", F.expr(
        f"transform(slice(hashes, 1, greatest(size(hashes) - {WINDOW - 1}, 0)), (h, i) -> xxhash64(h, {later}))"))
    counted = counted.select(
        "document", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words("windows").alias("n_repeat_words"), "score")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    # A row number that is never negative keeps a filter on the verdict above
    # the counts; pushed below them, it would compute them anew for each use.
    judged = (F.col("score") >= LOWEST_SCORE) & (F.monotonically_increasing_id() >= 0)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & judged)
