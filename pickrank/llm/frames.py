"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank.session import fresh_dir, ship_package
from pickrank.sources.tables import table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column(df: DataFrame, name: str) -> Column:
    """The column of that very name, also if it holds dots or backticks."""
    return df["`" + name.replace("`", "``") + "`"]


def map_arrow(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: T.StructType | str) -> DataFrame:
    """``mapInArrow`` with this package importable by the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(work, schema)


def buckets_for(df: DataFrame, size: Column, bytes_per_bucket: int, least: int = 256) -> int:
    """How many buckets keep each near ``bytes_per_bucket``, from the summed ``size`` of all rows."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(least, -(-int(total) // bytes_per_bucket))


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Like a checkpoint it cuts lineage and outlives executors; as a Parquet table it is also
    compressed, and its size is known, so the planner can broadcast it if it is small.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
