"""Apply revised months to the pick store and to its stored changes, touching only what differs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank.functions.periods import DEFAULT_FLOOR_YEAR, month_partition
from pickrank.operators import pages as page_ops
from pickrank.operators.common import join_null_safe
from pickrank.operators.history import appearance_links, changes
from pickrank.session import materialize
from pickrank.sources.store import PickStore, read_or_none

CHANGES = T.StructType([T.StructField(c, T.StringType()) for c in ("period", "source", "item", "status", "month")])
ROW = ["period", "source", "item", "status"]


class ChangeTable:
    """The stored portfolio changes, partitioned by month; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def create(self, rows: DataFrame) -> None:
        self._write(rows, "errorifexists")

    def read(self) -> DataFrame:
        return self._stored().select(ROW)

    def apply(self, difference: DataFrame) -> None:
        """Remove and add the rows of ``difference``; only months it names are written again."""
        months = difference.select(month_partition(F.col("period")).alias("month")).distinct()
        stored = self._stored().join(months, "month", "left_semi").select(ROW)
        kept = join_null_safe(stored, difference.where("op = 'remove'").select(ROW), ROW, "left_anti")
        new = materialize(kept.unionByName(difference.where("op = 'add'").select(ROW)))
        # The write below replaces only months it has rows for, so a month that loses all of them gets a blank one.
        emptied = months.join(new.select(month_partition(F.col("period")).alias("month")), "month", "left_anti")
        blank = emptied.select(*(F.lit(None).cast("string").alias(c) for c in ROW), "month")
        self._write(new, "overwrite", blank)

    def _stored(self) -> DataFrame:
        found = read_or_none(self.spark, self.path, CHANGES)
        return self.spark.createDataFrame([], CHANGES) if found is None else found.where("status IS NOT NULL")

    def _write(self, rows: DataFrame, mode: str, blank: DataFrame | None = None) -> None:
        placed = rows.select(*ROW, month_partition(F.col("period")).alias("month"))
        placed = placed if blank is None else placed.unionByName(blank)
        (placed.hint("rebalance", F.col("month")).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(self.path))


@dataclass
class Revision:
    difference: DataFrame
    revised: DataFrame


def changes_difference(before: DataFrame, after: DataFrame, revised: DataFrame) -> DataFrame:
    """How the changes of ``after`` differ from those of ``before``, when only rows of ``revised(period)`` differ.

    A broker's month depends on its own list and the one before it. So only appearances in a revised month, and those that
    follow one, before or after the revision, are computed again; all others are the same. Rows:
    ``period, source, item, status, op`` with ``op`` 'remove' or 'add'.
    """
    months = [r[0] for r in revised.select("period").distinct().collect()]
    touched = None
    for picks in (before, after):
        links = appearance_links(picks).where(F.col("period").isin(months) | F.col("prev_period").isin(months)).select("period", "source")
        touched = links if touched is None else touched.unionByName(links)
    touched = materialize(touched.distinct())
    sides = [changes(picks, touched).withColumn("new", F.lit(new)) for picks, new in ((before, False), (after, True))]
    return (sides[0].unionByName(sides[1]).groupBy(ROW).agg(F.min("new").alias("least"), F.max("new").alias("most")).where("least = most")
            .select(*ROW, F.when(F.col("most"), "add").otherwise("remove").alias("op")))


def update_changes(spark: SparkSession, pages: DataFrame, store: PickStore, table: ChangeTable, since, as_of="2026-12-31 23:59:59") -> Revision:
    """Load the months that pages fetched from ``since`` on revise, and bring the stored changes up to date.

    A revised month's stored rows are replaced by all its ballots in the archive pages. Running it again changes nothing.
    """
    ballots = materialize(page_ops.history_ballot_scan(pages, f"{DEFAULT_FLOOR_YEAR}-01", as_of))
    fetched = pages.where(F.col("fetched_at") >= F.lit(since).cast("timestamp_ntz")).select("page_id")
    revised = materialize(ballots.join(fetched, "page_id", "left_semi").select("period").distinct())
    batch = materialize(page_ops.flatten_ballots(ballots.join(revised, "period", "left_semi")))
    before = store.read()
    after = join_null_safe(before, revised, ["period"], "left_anti").unionByName(batch)
    difference = materialize(changes_difference(before, after, revised))
    store.write(batch, "replace_periods", checkpoint=False)
    table.apply(difference)
    return Revision(difference, revised)
