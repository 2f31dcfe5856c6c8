"""Rebuild a pick store from stored rows: variants merged, unusable rows set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.functions.periods import is_well_formed
from pickrank.functions.text import nfc, normal_item
from pickrank.session import materialize
from pickrank.sources.store import PickStore


class RowsLost(RuntimeError):
    """The repaired store and the rows set aside do not add up to the input."""


@dataclass
class Repaired:
    store: PickStore
    merged: DataFrame
    set_aside: DataFrame


def unusable_reason(period: F.Column, source: F.Column, item: F.Column) -> F.Column:
    """Why a stored row cannot be used: 'bad_period', 'no_source' or 'no_item', the first that applies; else NULL."""
    return (F.when(~is_well_formed(period), "bad_period").when(source.isNull(), "no_source")
            .when(F.coalesce(normal_item(item), F.lit("")) == "", "no_item"))


def repair_store(spark: SparkSession, picks: DataFrame, path: str) -> Repaired:
    """Write a clean store and the rows that have no place in it, under a new ``path``.

    Usable rows are merged by month, broker name in Unicode NFC, and ticker in upper case without outer
    white space; ``merged`` has ``period, source, item, copies``. Every other row goes to ``set_aside`` as it is stored, with
    its ``reason``. Copies and rows set aside must add up to the input, or ``RowsLost`` is raised before the
    store is written. Repairing a repaired store changes nothing.
    """
    marked = picks.select("period", "source", "item", unusable_reason(F.col("period"), F.col("source"), F.col("item")).alias("reason"))
    marked.where("reason IS NOT NULL").write.mode("errorifexists").parquet(f"{path}/set_aside")
    aside = spark.read.schema(marked.schema).parquet(f"{path}/set_aside")
    usable = marked.where("reason IS NULL").select("period", "source", normal_item(F.col("item")).alias("item"))
    # Names are normalised once each, not once for every row.
    names = usable.select("source").distinct().withColumn("name", nfc(F.col("source")))
    spelt = usable.groupBy("period", "source", "item").agg(F.count("*").alias("copies"))
    merged = materialize(spelt.join(names, "source").groupBy("period", F.col("name").alias("source"), "item").agg(F.sum("copies").alias("copies")))
    kept, left, given = merged.agg(F.sum("copies")).first()[0] or 0, aside.count(), picks.count()
    if kept + left != given:
        raise RowsLost(f"{given} rows were given, {kept} merged and {left} set aside")
    return Repaired(PickStore.create(spark, f"{path}/picks", merged), merged, aside)


REPAIR_STORE_SQL = r"""
SELECT period, nfc_normalize(source) AS source, upper(regexp_replace(item, '^\s+|\s+$', '', 'g')) AS item, count(*) AS copies
FROM broker_picks
WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])') AND source IS NOT NULL AND regexp_replace(item, '^\s+|\s+$', '', 'g') <> ''
GROUP BY ALL
"""
