"""Keep the tie-break lookup current from a stream of volume observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank import schemas
from pickrank.operators.ranking import clean_weights
from pickrank.sources.store import read_or_none
from pickrank.streaming.ingest import read_table_stream

CURRENT = T.StructType([T.StructField("item", T.StringType()), T.StructField("weight", T.LongType()), T.StructField("observed_at", T.TimestampNTZType())])


def _latest(rows: DataFrame) -> DataFrame:
    """One row per item: its latest observation, the largest if several share the instant; a weight without one comes last."""
    return rows.groupBy("item").agg(F.max(F.struct("observed_at", "weight")).alias("_v")).select("item", "_v.weight", "_v.observed_at")


def stream_current_weights(spark: SparkSession, source_dir: str, weights: DataFrame, output_dir: str, checkpoint_dir: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None):
    """Keep one row per item, ``item, weight, observed_at``, with its latest valid observation by event time.

    The table itself is the stream's state. Taking the latest of the table and a batch gives the same in any
    order and when repeated, so late, redelivered and replayed observations need no watermark and no
    state store. Two copies take turns: each batch reads the one that the batch before finished and writes the other, so a
    stop at any moment leaves a whole table. Items start with their weight in ``weights``. Returns the
    started query; read the table with ``read_current_weights``.
    """
    def path(batch: int) -> str:
        return f"{output_dir}/copy={batch % 2}"

    start = clean_weights(weights).select("item", "weight", F.lit(None).cast("timestamp_ntz").alias("observed_at"))
    if read_or_none(spark, output_dir, CURRENT) is None:
        start.write.parquet(path(-1))

    def merge(batch: DataFrame, number: int) -> None:
        before = spark.read.schema(CURRENT).parquet(path(number - 1)) if number else start
        _latest(before.unionByName(_latest(batch))).write.mode("overwrite").parquet(path(number))

    feed = read_table_stream(spark, source_dir, schemas.VOLUME_FEED, max_files_per_trigger)
    valid = feed.where(F.col("item").isNotNull() & (F.col("weight") >= 0)).select("item", "weight", "observed_at")
    writer = valid.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_current_weights(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lookup as of the last batch; what a stopped batch has left half written does no harm."""
    found = read_or_none(spark, output_dir, CURRENT)
    return spark.createDataFrame([], CURRENT) if found is None else _latest(found.select("item", "weight", "observed_at"))


CURRENT_WEIGHTS_SQL = """
WITH o AS (SELECT item, max((observed_at, weight)) AS v FROM volume_feed WHERE item IS NOT NULL AND weight >= 0 GROUP BY item),
w AS (SELECT item, max(weight) AS weight FROM item_weights WHERE item IS NOT NULL GROUP BY item)
SELECT coalesce(o.item, w.item) AS item, CASE WHEN o.item IS NULL THEN w.weight ELSE v[2] END AS weight, v[1] AS observed_at
FROM o FULL JOIN w ON o.item = w.item
"""
