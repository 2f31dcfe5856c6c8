"""One job per operator over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickrank.llm import (byte_repeats, decontamination, line_duplicates, mixing, near_duplicates, passages, sharding, token_alignment,
                          token_counts, toxicity, vector_search, warc)
from pickrank.llm.frames import read_table


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which documents are read so that sources get flattened weights; none is left out."""
    return mixing.mixture_schedule(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal size."""
    return sharding.document_shards(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document quotes from the benchmark word for word."""
    return decontamination.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score from a classifier fitted to the labelled ones."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector the five others with the largest inner product."""
    return vector_search.top_inner_products(read_table(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    return passages.remove_passages(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages written to WARC archives and read back, equal contents stored once."""
    return warc.archived_pages(read_table(spark, folder, "pages"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur elsewhere."""
    return byte_repeats.remove_strings(read_table(spark, folder, "documents"))


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without blocks of lines that an earlier one has."""
    return line_duplicates.remove_shared_lines(read_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How each document's tokens in two vocabularies correspond, and how usual their links are."""
    return token_alignment.align_tokens(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of tokens, and whether it exceeds a context of 4096."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))
