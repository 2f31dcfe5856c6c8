"""Readers for the input tables, bound by column name to declared types.

Each table is one Parquet dataset named ``<name>.parquet`` under a folder.
Only the declared columns are selected, so Parquet column pruning applies
and a file with extra or reordered columns still reads correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _bind(df: DataFrame, field: T.StructField, session_zone: str):
    source = df.schema[field.name].dataType
    col = F.col(field.name)
    if isinstance(source, T.TimestampType) and isinstance(field.dataType, T.TimestampNTZType):
        # An instant becomes its UTC wall-clock time, whatever the session zone.
        col = F.to_utc_timestamp(col, session_zone)
    return col.cast(field.dataType).alias(field.name)


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet dataset and bind its columns by name to ``schema``."""
    df = spark.read.parquet(path)
    zone = spark.conf.get("spark.sql.session.timeZone")
    return df.select([_bind(df, f, zone) for f in schema.fields])


def read_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored pick history: ``period, source, item``, repeats and NULLs kept."""
    return read_declared(spark, table_path(base_dir, "broker_picks"), schemas.PICKS)


def read_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The caller's tie-break lookup, as given (not yet cleaned)."""
    return read_declared(spark, table_path(base_dir, "item_weights"), schemas.WEIGHTS)


def read_ballot_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "ballot_pages"), schemas.BALLOT_PAGES)


def read_article_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "article_pages"), schemas.ARTICLE_PAGES)


def read_article_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "article_tags"), schemas.ARTICLE_TAGS)


def read_volume_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "volume_feed"), schemas.VOLUME_FEED)


def read_period_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "period_requests"), schemas.PERIOD_REQUESTS)
