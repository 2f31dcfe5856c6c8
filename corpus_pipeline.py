"""Turn raw documents into a training corpus: clean, deduplicate, decontaminate, mix and shard them.

Each stage takes the documents that the one before it left, and is written as Parquet before
the next one reads it, so a failed run can go on from the last finished stage and no stage
computes an earlier one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pickrank.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from pickrank.llm.frames import column, read_table
from pickrank.session import fresh_dir

N_SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the classifier rejects."""
    return toxicity.remove_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its shingles or more."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quote the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to flattened weights: documents of small ones come several times, none is left out."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and its slot in there."""
    layout = sharding.document_layout(column(docs, "text"), column(docs, "lang"), column(docs, "doc_id"))
    return sharding.shard(docs, **layout, shards=N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder and return the sharded corpus."""
    folder, docs = fresh_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
