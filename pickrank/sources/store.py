"""The pick store: month-partitioned Parquet with three write modes.

Layout: Hive-style partitions ``month=YYYY-MM``; rows whose period is not a
well-formed month (NULL, '' or anything else) share ``month=other``, and
``period`` itself is always stored as a data column, so '' and NULL stay
distinct and every period reads back exactly as written.

Write modes:

* ``append``: add the batch, no deduplication.
* ``replace_all``: the store becomes exactly the batch.
* ``replace_periods``: replace only the periods present in the batch, so a
  rerun of a load is safe. Only the touched month partitions are rewritten
  (dynamic partition overwrite); NULL and '' periods are never replaced.

Every mode refuses an empty batch with a warning, so an empty extraction
never erases anything. Batches are checkpointed before the write: the
guard, the write and any later count then read one materialised copy.
Parquet overwrite is not transactional; assume one writer per store.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank import schemas
from pickrank.functions.periods import OTHER_PARTITION, month_partition
from pickrank.session import materialize

log = logging.getLogger("pickrank.store")

PARTITION_COLUMN = "month"
WRITE_MODES = ("append", "replace_all", "replace_periods")

STORE_SCHEMA = T.StructType(schemas.PICKS.fields + [T.StructField(PARTITION_COLUMN, T.StringType())])


def _with_partition(rows: DataFrame) -> DataFrame:
    return rows.select("period", "source", "item", month_partition(F.col("period")).alias(PARTITION_COLUMN))


def _by_month(rows: DataFrame) -> DataFrame:
    """Bring each month's rows together before a write, so a month gets few files, however
    many tasks hold its rows. Adaptive execution splits months that are too large for one."""
    return rows.hint("rebalance", F.col(PARTITION_COLUMN))


def _well_formed_text(period) -> bool:
    return (isinstance(period, str) and len(period) == 7 and period[:4].isascii() and period[:4].isdigit()
            and period[4] == "-" and period[5:] in {f"{m:02d}" for m in range(1, 13)})


def _missing(exc: AnalysisException) -> bool:
    cond = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc)


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if _missing(exc):
            return None
        raise


class PickStore:
    """A pick store at one path (any Hadoop file system URI)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        # The listed relation, kept until this store's next write so that
        # reads between writes share one file listing (one writer per store).
        self._listed: DataFrame | None = None

    @classmethod
    def create(cls, spark: SparkSession, path: str, picks: DataFrame) -> "PickStore":
        """Start a store at a new path from an existing picks relation."""
        _by_month(_with_partition(picks)).write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(path)
        return cls(spark, path)

    def read(self) -> DataFrame:
        """The stored rows, bound by name; a missing store is an empty relation."""
        current = self._current()
        if current is None:
            return self.spark.createDataFrame([], schemas.PICKS)
        return current.select("period", "source", "item")

    def read_periods(self, periods: list[str]) -> DataFrame:
        """Stored rows of the given periods only, reading only their partitions.

        The partition of a period is known from its text, so the filter on
        the partition column prunes every other month's files before any is
        opened; the filter on ``period`` itself keeps the answer exact.
        """
        keys = sorted({p if _well_formed_text(p) else OTHER_PARTITION for p in periods})
        df = self._current()
        if df is None:
            return self.spark.createDataFrame([], schemas.PICKS)
        return (df.where(F.col(PARTITION_COLUMN).isin(keys) & F.col("period").isin(list(periods)))
                .select("period", "source", "item"))

    def write(self, batch: DataFrame, mode: str = "replace_periods", checkpoint: bool = True) -> bool:
        """Write a batch of ``period, source, item`` rows; False when refused as empty.

        The batch is checkpointed first unless the caller says it already
        derives cheaply from a checkpointed relation (``checkpoint=False``).
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"unknown write mode {mode!r}; expected one of {WRITE_MODES}")
        rows = batch.select("period", "source", "item")
        if checkpoint:
            rows = materialize(rows)
        if rows.isEmpty():
            log.warning("empty batch: nothing written to %s (mode %s)", self.path, mode)
            return False
        try:
            if mode == "append":
                _by_month(_with_partition(rows)).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(self.path)
            elif mode == "replace_all":
                (_by_month(_with_partition(rows)).write.mode("overwrite").option("partitionOverwriteMode", "static")
                 .partitionBy(PARTITION_COLUMN).parquet(self.path))
            else:
                self._replace_periods(rows)
        finally:
            self._listed = None
        return True

    def _replace_periods(self, rows: DataFrame) -> None:
        out = _with_partition(rows)
        # A month's own partition holds that month only, and goes as a whole. Only the shared
        # partition of malformed periods can hold rows that the batch does not replace.
        others = out.where(F.col(PARTITION_COLUMN) == OTHER_PARTITION)
        current = self._current()
        if current is not None and not others.isEmpty():
            replaced = others.where(F.col("period") != "").select("period").distinct()
            out = out.unionByName(materialize(
                current.where(F.col(PARTITION_COLUMN) == OTHER_PARTITION).join(replaced, "period", "left_anti")
                .select("period", "source", "item", PARTITION_COLUMN)))
        (_by_month(out).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(PARTITION_COLUMN).parquet(self.path))

    def _current(self) -> DataFrame | None:
        if self._listed is None:
            self._listed = read_or_none(self.spark, self.path, STORE_SCHEMA)
        return self._listed


def write_lookup(spark: SparkSession, path: str, weights: DataFrame) -> DataFrame:
    """Write a one-row-per-item weight lookup and return it as read back."""
    weights.select("item", "weight").write.mode("errorifexists").parquet(path)
    return spark.read.schema(schemas.WEIGHTS).parquet(path)
