"""From raw documents to training batches, in five stages.

Each stage reads what the one before it wrote.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windsight.llm import dac_tokens, decontaminate, jaccard_join, jobs, packing, quality_rules, suffix_dedup
from windsight.llm.groups import written
from windsight.llm.text_blocks import read_text_table
from windsight.session import new_run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.judge_documents(docs, jobs.trusted_documents(spark, data_dir)).where("kept").select("document.*")


def row_key() -> Column:
    """What tells rows apart whose ids are missing or used twice: a hash of id and text."""
    return F.xxhash64("doc_id", "text")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``docs`` without the rows whose :func:`row_key` is among ``keys`` (``key``)."""
    return docs.withColumn("key", row_key()).join(keys.hint("merge"), "key", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    One without an id stays only if no other has one.  Rows alike in id and
    text all stay or go together, and documents without words stay.
    """
    keyed = docs.select(row_key().alias("key"), "doc_id", "text")
    groups = written(jaccard_join.jaccard_groups(keyed.select(F.col("key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("key"), "component_id"), "near-copies")
    shared = groups.where("component_id != key").select("component_id").distinct()
    members = groups.join(shared, "component_id").join(keyed.select("key", "doc_id"), "key")
    first = members.groupBy("component_id").agg(F.min_by("key", F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    return without(docs, members.join(first, "component_id").where("key != first").select("key"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document or place has."""
    cut = suffix_dedup.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage, whether or not they have an id."""
    benchmark = read_text_table(spark, data_dir, "benchmark", "item_id", "text")
    found = decontaminate.contaminated_words(docs.select(row_key().alias("doc_id"), "text"), benchmark)
    return without(docs, found.where("size(items) > 0").select(F.col("doc_id").alias("key")))


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents into training batches of about equal length."""
    return packing.pack_documents(written(dac_tokens.token_lengths(docs, jobs.word_tokenizer()), "token-lengths"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each but the last is written and read again."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        path = new_run_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, data_dir)
