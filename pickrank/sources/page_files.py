"""Saved pages as files: a folder of raw fetched HTML read into the pages schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.functions.periods import url_archive_period


def read_page_files(spark: SparkSession, path: str, url_prefix: str, glob: str = "*.html") -> DataFrame:
    """Read raw page files into ``page_id, url, period, fetched_at, status, body``.

    Each file is one successful fetch: its bytes are the body, its
    modification time the fetch instant, and its path below ``path``,
    appended to ``url_prefix``, the url. Archive urls get their requested
    period from the url. Page ids are a stable 64-bit hash of the file path.
    Spark's ``binaryFile`` source lists and reads the files in parallel.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    root = path.rstrip("/").split("://")[-1].removeprefix("file:")
    rel = F.regexp_extract(F.col("path"), "\\Q" + root + "\\E(/.*)\\z", 1)
    rel = F.regexp_replace(rel, "\\.[^./]*\\z", "")
    url = F.concat(F.lit(url_prefix.rstrip("/")), rel)
    return files.select(
        F.xxhash64("path").alias("page_id"), url.alias("url"), url_archive_period(url).alias("period"),
        F.to_utc_timestamp(F.col("modificationTime"), spark.conf.get("spark.sql.session.timeZone"))
        .cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).cast("int").alias("status"), F.col("content").alias("body"))
