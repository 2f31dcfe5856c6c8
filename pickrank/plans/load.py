"""Loading the store from saved pages: the current month, and history backfills.

A load extracts ballots, writes them, and reports the loaded month. It
fails before any write when nothing was extracted. History loads only
fetch the months still missing, always including the current one, and
write every loaded month in one ``replace_periods`` write; months whose
pages are missing or empty stay unrecorded, so the next run retries them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.functions.periods import (DEFAULT_FLOOR_YEAR, archive_url, month_index,
                                        parse_period, period_from_index)
from pickrank.operators import pages as page_ops
from pickrank.operators.quality import stored_periods
from pickrank.operators.ranking import report_rows, top_items
from pickrank.session import materialize
from pickrank.sources.store import PickStore


class NothingExtracted(RuntimeError):
    """A load found no ballot to store; the store was left unchanged."""


@dataclass
class LoadResult:
    store: DataFrame
    report: DataFrame
    loaded_periods: list[str]


def as_of_column(as_of) -> F.Column:
    return F.lit(as_of).cast("timestamp_ntz")


@dataclass
class PlanBounds:
    """Start and current month of a history load, with their month indexes."""
    start: str
    current: str
    start_index: int
    current_index: int


def plan_bounds(spark: SparkSession, spec: str, as_of, floor_year: int = DEFAULT_FLOOR_YEAR) -> PlanBounds:
    """Validate the spec and compute the load's month range in one small query.

    Raises ValueError with the rejection reason for an invalid spec.
    """
    parsed = parse_period(F.lit(spec).cast("string"), as_of_column(as_of), floor_year)
    current = F.date_format(as_of_column(as_of), "yyyy-MM")
    row = spark.range(1).select(
        parsed.alias("p"), current.alias("current"),
        month_index(parsed["period"]).alias("lo"), month_index(current).alias("hi")).first()
    if row["p"]["error"] is not None or row["p"]["period"] is None:
        raise ValueError(f"invalid history spec {spec!r}: {row['p']['error']}")
    return PlanBounds(row["p"]["period"], row["current"], row["lo"], row["hi"])


def month_of(spark: SparkSession, as_of) -> str:
    return spark.range(1).select(F.date_format(as_of_column(as_of), "yyyy-MM")).first()[0]


def start_period(spark: SparkSession, spec: str, as_of, floor_year: int = DEFAULT_FLOOR_YEAR) -> str:
    """The start month of a history spec, or ValueError with the rejection reason."""
    return plan_bounds(spark, spec, as_of, floor_year).start


def _missing(spark: SparkSession, picks: DataFrame, bounds: PlanBounds) -> DataFrame:
    wanted = spark.range(bounds.start_index, bounds.current_index + 1).select(
        period_from_index(F.col("id")).alias("period"))
    stored = stored_periods(picks).where(F.col("period") != F.lit(bounds.current))
    return wanted.join(stored, "period", "left_anti")


def missing_periods(spark: SparkSession, picks: DataFrame, spec: str = "all", as_of="2026-12-31 23:59:59",
                    floor_year: int = DEFAULT_FLOOR_YEAR) -> DataFrame:
    """Wanted months (spec start through the current month) not yet stored, plus
    the current month always. The month range is bounded by the calendar."""
    return _missing(spark, picks, plan_bounds(spark, spec, as_of, floor_year))


def backfill_plan(spark: SparkSession, picks: DataFrame, pages: DataFrame, spec: str = "all",
                  as_of="2026-12-31 23:59:59", floor_year: int = DEFAULT_FLOOR_YEAR) -> DataFrame:
    """Each missing month at each site base, its archive url, and whether a
    usable fetch of exactly that url is saved."""
    bounds = plan_bounds(spark, spec, as_of, floor_year)
    per_base = page_ops.archive_bases(pages).select(
        "base", F.explode(F.sequence(F.lit(bounds.start_index), F.lit(bounds.current_index))).alias("_idx"))
    plan = per_base.select("base", period_from_index(F.col("_idx")).alias("period"))
    stored = stored_periods(picks).where(F.col("period") != F.lit(bounds.current))
    missing = plan.join(stored, "period", "left_anti").withColumn(
        "url", archive_url(F.col("base"), F.col("period")))
    saved = (pages.where(page_ops.is_success()).select("url").distinct()
             .withColumn("saved", F.lit(True)))
    return (missing.join(saved, "url", "left")
            .select("period", "base", "url", F.coalesce(F.col("saved"), F.lit(False)).alias("saved")))


def _report(store: PickStore, weights: DataFrame, ballots: DataFrame, month: str) -> DataFrame:
    """Report of one month, unanimity judged against the ballots of this run."""
    panel = (ballots.where(F.col("period") == F.lit(month)).groupBy("period")
             .agg(F.count("*").alias("n_sources")))
    month_rows = store.read_periods([month])
    return report_rows(top_items(month_rows, weights), panel).orderBy("position").drop("period")


def write_report(result: LoadResult, path: str) -> DataFrame:
    """Write the month's report that ends a load, and return it as read back."""
    result.report.write.mode("errorifexists").parquet(path)
    return result.report.sparkSession.read.parquet(path)


def load_current_month(spark: SparkSession, pages: DataFrame, store: PickStore, weights: DataFrame,
                       as_of="2026-12-31 23:59:59", mode: str = "replace_periods") -> LoadResult:
    """Extract the current month's snapshot pages, store them, report the month."""
    month = month_of(spark, as_of)
    ballots = materialize(page_ops.snapshot_ballot_scan(pages, as_of))
    batch = page_ops.flatten_ballots(ballots)
    if batch.isEmpty():
        raise NothingExtracted(f"no ballot extracted for {month}; store unchanged")
    store.write(batch, mode, checkpoint=False)
    return LoadResult(store.read(), _report(store, weights, ballots, month), [month])


def backfill_history(spark: SparkSession, pages: DataFrame, store: PickStore, weights: DataFrame,
                     spec: str = "all", as_of="2026-12-31 23:59:59",
                     floor_year: int = DEFAULT_FLOOR_YEAR) -> LoadResult:
    """Load every missing month since the spec's start from archive pages.

    The spec is validated before any page is read. The month plan and the
    extracted ballots are materialised before the single write, so the
    store is never read while it is being rewritten.
    """
    bounds = plan_bounds(spark, spec, as_of, floor_year)
    month = bounds.current
    months = _missing(spark, store.read(), bounds)
    ballots = materialize(page_ops.history_ballot_scan(pages, bounds.start, as_of, months))
    batch = page_ops.flatten_ballots(ballots)
    if batch.isEmpty():
        raise NothingExtracted("no archive month yielded a ballot; store unchanged")
    store.write(batch, "replace_periods", checkpoint=False)
    loaded = [r[0] for r in ballots.select("period").distinct().orderBy("period").collect()]
    return LoadResult(store.read(), _report(store, weights, ballots, month), loaded)


# Plans for spec 'all' (floor year 2022) as of 2026-12-31, stated in SQL.

MISSING_PERIODS_SQL = """
WITH w AS (SELECT printf('%04d-%02d', i // 12, i % 12 + 1) AS period FROM range(2022 * 12, 2026 * 12 + 12) r(i))
SELECT period FROM w
WHERE period = '2026-12'
   OR period NOT IN (SELECT period FROM broker_picks WHERE period IS NOT NULL AND period <> '')
"""

BACKFILL_PLAN_SQL = f"""
WITH m AS ({MISSING_PERIODS_SQL}),
b AS (SELECT DISTINCT rtrim(CASE WHEN position('/historico/' IN url) > 0
                                 THEN substr(url, 1, position('/historico/' IN url) - 1)
                                 ELSE url END, '/') AS base FROM ballot_pages),
u AS (SELECT m.period, b.base,
             b.base || '/historico/' || CAST(CAST(substr(m.period, 6, 2) AS INT) AS VARCHAR) || '/'
               || substr(m.period, 1, 4) AS url
      FROM m, b)
SELECT period, base, url,
       EXISTS (SELECT 1 FROM ballot_pages p WHERE p.url = u.url AND p.status = 200 AND p.body IS NOT NULL) AS saved
FROM u
"""
