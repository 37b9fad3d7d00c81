"""Corpus jobs over a folder of Parquet tables, one function for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windsight.llm import (dac_tokens, decontaminate, jaccard_join, main_text, minmax_dedup, packing, quality_rules, stratified_search,
                           suffix_dedup, token_alignment, token_counts, url_rules)
from windsight.llm.groups import written
from windsight.llm.text_blocks import read_text_table
from windsight.session import new_run_folder

#: Tokens that a model reads at once.
CONTEXT_TOKENS = 4096
PIECE_MODEL, WORD_MODEL, BYTE_MODEL = "piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"
WORD_END_ID = 2

#: Host, path and verdict of the fixed URL rules.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
RULE_SUPPORT, RULE_CONFIDENCE = 0.002, 0.8


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def word_tokenizer(name: str = WORD_MODEL) -> str:
    """A tokenizer's JSON text."""
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_text_table(spark, data_dir, "documents", "doc_id", "text")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids labelled as good and not toxic."""
    return read_text_table(spark, data_dir, "labels", "doc_id", "quality", "toxic").where("quality = 1 and toxic = 0").select("doc_id")


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier runs of 20 words."""
    return suffix_dedup.removal_report(documents(spark, data_dir), length=20, gram=6)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document and of all its prefixes, and how much of it fits the model's context."""
    model = token_counts.read_model(tokenizer_file(PIECE_MODEL))
    return token_counts.token_counts(documents(spark, data_dir), model, CONTEXT_TOKENS)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_text_table(spark, data_dir, "pages", "page_id", "url", "html")
    return main_text.main_texts(pages, main_text.fit_trees(pages))


def written_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as directly addressable token ids, and check what the files hold."""
    path = new_run_folder(spark, "token-ids")
    dac_tokens.write_tokens(documents(spark, data_dir), word_tokenizer(), WORD_END_ID, path)
    return dac_tokens.read_documents(spark, path)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages of 50 or more words."""
    return suffix_dedup.removal_report(documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = read_text_table(spark, data_dir, "pages", "page_id", "url")
    labels = read_text_table(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    labelled = pages.join(labels.withColumnRenamed("doc_id", "page_id"), "page_id").select(
        "url", F.expr("coalesce(quality = 0 or toxic = 1, false)").alias("bad"))
    return url_rules.judge_urls(pages, URL_RULES, url_rules.mine_rules(labelled, RULE_SUPPORT, RULE_CONFIDENCE))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    benchmark = read_text_table(spark, data_dir, "benchmark", "item_id", "text")
    return decontaminate.contamination_report(decontaminate.contaminated_words(documents(spark, data_dir), benchmark))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket and training batch of every document."""
    return packing.pack_documents(written(dac_tokens.token_lengths(documents(spark, data_dir), word_tokenizer()), "token-lengths"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = quality_rules.judge_documents(documents(spark, data_dir), trusted_documents(spark, data_dir))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "score")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.jaccard_groups(documents(spark, data_dir), shingle=3, percent=90)


def near_copies_to_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one of each stays."""
    return minmax_dedup.near_copy_groups(documents(spark, data_dir), shingle=3, percent=85)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item by a ranked word search."""
    items = read_text_table(spark, data_dir, "benchmark", "item_id", "text")
    return stratified_search.search_documents(documents(spark, data_dir), items)


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    model = token_counts.read_model(tokenizer_file(PIECE_MODEL))
    return token_alignment.alignment_report(documents(spark, data_dir), word_tokenizer(BYTE_MODEL), model)
