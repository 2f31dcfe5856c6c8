"""Streaming jobs: ballot pages into pick rows, and an always-current top ten.

Both read a folder of Parquet files as an append-only stream and keep
their progress in a checkpoint folder, so a stopped query restarts where
it left off. ``availableNow`` processes everything present and stops,
which suits scheduled runs; any other trigger keeps the query running.
"""

from __future__ import annotations

import logging
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank import schemas
from pickrank.functions import html
from pickrank.functions.periods import is_well_formed, period_of
from pickrank.operators.pages import page_by_page, spread_pages
from pickrank.operators.ranking import TOP_K, attach_weights, rank_order
from pickrank.session import materialize, ship_package
from pickrank.sources.store import read_or_none

log = logging.getLogger("pickrank.streaming")


def _kept_blocks(page_id: int, body: bytes) -> list[tuple]:
    """Kept blocks of a page; one that cannot be parsed is logged and skipped."""
    try:
        blocks = html.ballot_blocks(html.page_text(body))
    except Exception:
        log.warning("page %s could not be parsed; skipped", page_id)
        return []
    return [(number, source, items) for number, _named, source, items in blocks if items]


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a table's files: ``path`` is a folder of Parquet files, however they are named,
    or a pattern (see ``stream_path``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def stream_path(path: str) -> str:
    """A pattern that matches the table at ``path`` alone, be it one file or a folder of files.
    Spark streams folders and patterns, but no single file."""
    return f"{path[:-1]}[{path[-1]}]"


def ballot_pick_rows(pages: DataFrame) -> DataFrame:
    """Pick rows of successful fetches, one per page, kept block and item.

    The month is the requested period, or the UTC fetch month for snapshots.
    Works on streaming and static page relations alike.
    """
    ship_package(pages.sparkSession)
    ok = pages.where((F.col("status") == 200) & F.col("body").isNotNull()).select(
        "page_id", F.coalesce(F.col("period"), period_of(F.col("fetched_at"))).alias("period"), "body")
    kept = page_by_page(_kept_blocks, "array<struct<block: long, source: string, items: array<string>>>")("page_id", "body")
    blocks = spread_pages(ok).select("page_id", "period", kept.alias("blocks")).select("page_id", "period", F.inline("blocks"))
    return blocks.select("page_id", "period", "block", "source",
                         F.posexplode("items").alias("_pos", "item")).select(
        "page_id", "period", "block", "source", (F.col("_pos") + 1).cast("long").alias("position"), "item")


def stream_ballot_ingest(spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str,
                         available_now: bool = True,
                         max_files_per_trigger: int | None = None):
    """Append pick rows of newly saved ballot pages to a Parquet table.

    The file sink commits each micro-batch in its metadata log together
    with the source offsets in the checkpoint, so a restart neither loses
    nor repeats rows. Returns the started query.
    """
    pages = read_table_stream(spark, source_dir, schemas.BALLOT_PAGES, max_files_per_trigger)
    writer = (ballot_pick_rows(pages).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def _year_key(period: F.Column) -> F.Column:
    """Partition key of a period: its year, or 'other' for text that is not a month.

    A year of vote rows (one per ticker and month) is small to rewrite, and
    year partitions keep the number of files low.
    """
    return F.when(is_well_formed(period), F.substring(period, 1, 4)).otherwise(F.lit("other"))


_VOTES_SCHEMA = T.StructType([T.StructField("period", T.StringType()), T.StructField("item", T.StringType()), T.StructField("votes", T.LongType()),
                              T.StructField("batch", T.LongType()), T.StructField("year", T.StringType()), T.StructField("slot", T.IntegerType())])

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession):
    """Queries started inside keep their state on the executors' disks, not in their memory.

    A query takes the setting along when it starts, and its checkpoint remembers it.
    """
    before = spark.conf.get(_STATE_STORE, None)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STATE_STORE)
        else:
            spark.conf.set(_STATE_STORE, before)


def _new_totals(spark: SparkSession, path: str, added: DataFrame, years: list[str], batch_id: int) -> DataFrame:
    """All votes of ``years`` after a batch: those stored before it and those it adds.

    A year has two slots. Its totals go to the one that does not hold the latest totals of an
    earlier batch, so these are still there if the batch is stopped and replayed.
    """
    stored = read_or_none(spark, path, _VOTES_SCHEMA)
    stored = spark.createDataFrame([], _VOTES_SCHEMA) if stored is None else stored
    earlier = stored.where(F.col("year").isin(years) & (F.col("batch") < batch_id))
    latest = earlier.groupBy("year").agg(F.max_by("slot", "batch").alias("slot"))
    totals = (earlier.join(latest, ["year", "slot"], "left_semi").select("period", "item", "votes", "year").unionByName(added)
              .groupBy("period", "item", "year").agg(F.sum("votes").alias("votes")))
    return totals.join(latest, "year", "left").select(
        "period", "item", "votes", F.lit(batch_id).cast("long").alias("batch"), "year", (1 - F.coalesce("slot", F.lit(1))).alias("slot"))


def stream_top_items(spark: SparkSession, source_dir: str, weights: DataFrame, output_dir: str,
                     checkpoint_dir: str, k: int = TOP_K,
                     available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep every period's top k current while pick rows arrive, in any order.

    State is the set of (period, item, broker) triples seen, one small row each, kept in the
    state store and restored from the checkpoint. Rows arriving late for an old period count
    like any others, so there is no watermark: a revision may come at any time.

    Each micro-batch thus carries new triples only. The votes they add go into the stored totals
    of the years they touch, and these years are ranked anew; what a batch reads and what is
    stored do not grow with the number of batches. A batch that is replayed after a stop, at
    whatever point, starts from the same totals. Read the result with ``read_stream_top_items``.
    """
    picks = read_table_stream(spark, source_dir, schemas.PICKS, max_files_per_trigger)
    triples = picks.dropDuplicates(["period", "item", "source"])
    votes_dir, top_dir = f"{output_dir}/votes", f"{output_dir}/top"

    def publish(new: DataFrame, batch_id: int) -> None:
        # A ticker that only rows without a broker name stays in the table with 0 votes.
        added = materialize(new.groupBy("period", "item").agg(F.count("source").alias("votes"))
                            .withColumn("year", _year_key(F.col("period"))))
        years = [r[0] for r in added.select("year").distinct().collect()]
        if not years:
            return
        totals = materialize(_new_totals(spark, votes_dir, added, years, batch_id))
        (totals.hint("rebalance", F.col("year")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "slot").parquet(votes_dir))
        ranked = attach_weights(totals.select("period", "item", "votes"), weights).withColumn("_rn", F.row_number().over(_period_window()))
        top = ranked.where(F.col("_rn") <= k).select(
            "period", F.col("_rn").cast("long").alias("rank"), "item", "votes", "weight",
            _year_key(F.col("period")).alias("year"))
        (top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year").parquet(top_dir))

    writer = (triples.writeStream.outputMode("append").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with _state_on_disk(spark):
        return writer.start()


def read_stream_top_items(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current top-k table maintained by ``stream_top_items``."""
    schema = T.StructType([T.StructField("period", T.StringType()), T.StructField("rank", T.LongType()),
                           T.StructField("item", T.StringType()), T.StructField("votes", T.LongType()),
                           T.StructField("weight", T.LongType()), T.StructField("year", T.StringType())])
    df = read_or_none(spark, f"{output_dir}/top", schema)
    if df is None:
        return spark.createDataFrame([], schema).drop("year")
    return df.select("period", "rank", "item", "votes", "weight")


def _period_window():
    return Window.partitionBy("period").orderBy(*rank_order())
