"""Saved ballot pages: decoding, block extraction, fetch selection and scans.

Extraction is a function of one body. Bodies are first spread over tasks by
size, since parsing costs far more than moving them.
Choosing the fetch to read (the latest success per url) is an aggregation
over page metadata only, ``max(struct(fetched_at, page_id))``, which combines
map-side; a url fetched millions of times costs one partial row per task,
and bodies are never shuffled to pick one. The chosen page ids then select
bodies with a semi-join before parsing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.functions import html
from pickrank.functions.periods import (archive_period, month_index, month_index_of, period_of,
                                        period_from_index, strip_trailing_slashes, url_archive_period,
                                        url_base)
from pickrank.functions.text import url_host
from pickrank.session import materialize, ship_package

ARCHIVE_MARK = "/historico/"

_BLOCK_LIST = "array<struct<block: long, named: boolean, source: string, items: array<string>>>"


def page_by_page(work: Callable, returns: str) -> Callable[..., F.Column]:
    """A column function that runs ``work`` on one page after another.

    A worker gets a hundred pages at a time, however many its task has. Arrow batches have up to ten
    thousand rows, and the pages of a whole batch would be held several times over. Spark
    must not repeat the work for a filter on its result, so it counts as nondeterministic.
    """
    return F.udf(work, returns, useArrow=False).asNondeterministic()


def _blocks_of(body: bytes | None) -> list[tuple]:
    return [] if body is None else html.ballot_blocks(html.page_text(body))


def _charset_of(body: bytes) -> tuple[str, bool]:
    charset = html.declared_charset(body)
    return charset, html.decode_body(body, charset)[1]


def is_success() -> F.Column:
    return (F.col("status") == 200) & F.col("body").isNotNull()


def spread_pages(pages: DataFrame) -> DataFrame:
    """Spread page bodies over tasks by their size, whatever files they lie in.

    Parsing is the CPU-heavy step. Adaptive execution sizes the partitions from the bytes that
    were shuffled, and splits those that are too large. A stream is parsed where its files lie.
    """
    return pages if pages.isStreaming else pages.hint("rebalance")


def page_blocks(pages: DataFrame) -> DataFrame:
    """Every broker block of every page with a body, kept or not, with its items.

    Saved fetches repeat: the same url is often fetched byte-identical many
    times. Bodies are hashed in the scan (SHA-256, JVM side); each distinct
    body is parsed once, by its smallest page id, and its blocks are then
    given to every page with that digest. Only digests and ids are grouped;
    bodies move once, to the task that parses them.
    """
    ship_package(pages.sparkSession)
    # The digest map is small (an id and 32 bytes per fetch) and is used
    # twice, so it is written once rather than rehashing every body.
    digests = materialize(pages.where(F.col("body").isNotNull())
                          .select("page_id", F.sha2(F.col("body"), 256).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("page_id"))
    bodies = pages.join(firsts.select("page_id"), "page_id", "left_semi").select("page_id", "body")
    parsed = parse_page_blocks(spread_pages(bodies))
    copies = digests.join(firsts.withColumnRenamed("page_id", "parsed_id"), "digest")
    return (parsed.withColumnRenamed("page_id", "parsed_id").join(copies, "parsed_id")
            .select("page_id", "block", "named", "source", "items"))


def parse_page_blocks(bodies: DataFrame) -> DataFrame:
    """Blocks of each given ``(page_id, body)`` row, parsed where the rows lie."""
    ship_package(bodies.sparkSession)
    blocks = page_by_page(_blocks_of, _BLOCK_LIST)("body")
    return bodies.select("page_id", blocks.alias("blocks")).select("page_id", F.inline("blocks"))


def extract_ballots(pages: DataFrame) -> DataFrame:
    """Blocks yielding at least one item: ``page_id, block, source, items``."""
    return (page_blocks(pages).where(F.size("items") > 0)
            .select("page_id", "block", "source", "items"))


def quarantine_of_blocks(blocks: DataFrame) -> DataFrame:
    """Quarantine rows of already parsed blocks (see ``ballot_quarantine``)."""
    blocks = blocks.withColumn("kept", F.size("items") > 0)
    # A kept block repeats a name when an earlier kept block of the page has it.
    first_kept = (blocks.where("kept").groupBy("page_id", "source")
                  .agg(F.min("block").alias("_first_block")))
    marked = blocks.join(first_kept, ["page_id", "source"], "left")
    reason = (F.when(~F.col("kept"), F.lit("no_items"))
              .when(~F.col("named"), F.lit("no_name"))
              .when(F.col("source") == "", F.lit("empty_name"))
              .when(F.col("block") > F.col("_first_block"), F.lit("repeated_name")))
    return (marked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("page_id", "block", "source", "reason"))


def ballot_quarantine(pages: DataFrame) -> DataFrame:
    """Blocks that extraction drops or names badly, with the first reason that applies:
    'no_items' (dropped), 'no_name' (no name attribute), 'empty_name', or
    'repeated_name' (an earlier kept block of the page has the same name)."""
    return quarantine_of_blocks(page_blocks(pages))


def write_extraction(pages: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every page once and write ``ballots`` and ``quarantine`` side by side.

    The parsed blocks are checkpointed, so both tables come from one parse.
    Returns both tables as read back from ``path``.
    """
    spark = pages.sparkSession
    blocks = materialize(page_blocks(pages))
    kept = blocks.where(F.size("items") > 0).select("page_id", "block", "source", "items")
    kept.write.mode("errorifexists").parquet(f"{path}/ballots")
    quarantine_of_blocks(blocks).write.mode("errorifexists").parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/ballots"), spark.read.parquet(f"{path}/quarantine")


def page_charsets(pages: DataFrame) -> DataFrame:
    """How each body is decoded, and whether some bytes are undecodable."""
    ship_package(pages.sparkSession)
    bodies = spread_pages(pages.where(F.col("body").isNotNull()).select("page_id", "body"))
    read = page_by_page(_charset_of, "charset string, invalid boolean")("body")
    return bodies.select("page_id", read.alias("read")).select("page_id", "read.charset", "read.invalid")


def page_periods(pages: DataFrame) -> DataFrame:
    """Fetch month of each page and its lateness against the requested month."""
    requested = (F.substring("period", 1, 4).try_cast("long") * 12
                 + F.substring("period", 6, 2).try_cast("long") - 1)
    return pages.select(
        "page_id", period_of(F.col("fetched_at")).alias("fetch_period"),
        F.when(F.col("period").isNotNull(), month_index_of(F.col("fetched_at")) - requested)
        .cast("long").alias("lag_months"))


def fetch_health(pages: DataFrame) -> DataFrame:
    """Successful, failed and unanswered fetches per host and fetch month."""
    ok = is_success()
    return pages.groupBy(url_host(F.col("url")).alias("host"),
                         period_of(F.col("fetched_at")).alias("fetch_period")).agg(
        F.count("*").alias("fetches"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("status").isNotNull() & ~ok).alias("failed"),
        F.count_if(F.col("status").isNull()).alias("no_response"))


def latest_page_fetch(pages: DataFrame) -> DataFrame:
    """Per normalised url: its latest successful fetch and its attempt counts."""
    ok = is_success()
    g = pages.groupBy(strip_trailing_slashes(F.col("url")).alias("url")).agg(
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("_latest"),
        F.count("*").alias("attempts"), F.count_if(ok).alias("successes"))
    return g.where(F.col("successes") > 0).select(
        "url", F.col("_latest.page_id").alias("page_id"), F.col("_latest.fetched_at").alias("fetched_at"),
        "attempts", "successes")


def page_revisions(pages: DataFrame) -> DataFrame:
    """Normalised urls whose successful fetches returned different bytes over time.

    Bodies are compared by SHA-256 digest, computed in the scan, so only
    32-byte digests reach the shuffle.
    """
    ok = pages.where(is_success()).select(
        strip_trailing_slashes(F.col("url")).alias("url"), "fetched_at",
        F.sha2(F.col("body"), 256).alias("_digest"))
    g = ok.groupBy("url").agg(
        F.count("*").alias("fetches"), F.countDistinct("_digest").alias("distinct_bodies"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    return g.where(F.col("fetches") >= 2).select(
        "url", "fetches", "distinct_bodies", (F.col("distinct_bodies") > 1).alias("revised"),
        "first_fetch", "last_fetch")


def _latest_success(pages: DataFrame, key: F.Column, name: str) -> DataFrame:
    """``name, page_id`` of the latest successful fetch per key (fetched_at, then page_id)."""
    g = (pages.where(is_success()).groupBy(key.alias(name))
         .agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest")))
    return g.select(name, F.col("_latest.page_id").alias("page_id"))


def extract_chosen(pages: DataFrame, chosen: DataFrame) -> DataFrame:
    """Kept ballots of the chosen page ids only, with the chooser's columns.

    The choice (one row per url) is written once, since it both selects the
    bodies to parse and labels the parsed blocks.
    """
    chosen = materialize(chosen)
    bodies = pages.join(chosen.select("page_id"), "page_id", "left_semi").select("page_id", "body")
    blocks = parse_page_blocks(spread_pages(bodies))
    kept = blocks.where(F.size("items") > 0).select("page_id", "block", "source", "items")
    return kept.join(chosen, "page_id")


def retry_months(pages: DataFrame) -> DataFrame:
    """Archive urls that yield no ballots yet, so a load tries them again."""
    archive = pages.where(F.col("url").contains(ARCHIVE_MARK))
    ok = is_success()
    per_url = archive.groupBy("url").agg(
        F.count("*").alias("attempts"),
        F.max(F.struct("fetched_at", "page_id", "status")).alias("_last"),
        F.max(F.when(ok, F.struct("fetched_at", "page_id"))).alias("_latest_ok"))
    chosen = per_url.where(F.col("_latest_ok").isNotNull()).select(
        F.col("_latest_ok.page_id").alias("page_id"))
    yielding = extract_chosen(archive, chosen).select("page_id").distinct().withColumn("_yields", F.lit(True))
    joined = per_url.join(yielding, F.col("_latest_ok.page_id") == yielding.page_id, "left")
    return joined.where(F.col("_yields").isNull()).select(
        "url", url_archive_period(F.col("url")).alias("period"), "attempts",
        F.col("_last.status").alias("last_status"))


def snapshot_ballot_scan(pages: DataFrame, as_of) -> DataFrame:
    """Ballots of the current month's snapshot pages, stamped with that month.

    Per normalised snapshot url, only its latest successful fetch within
    the UTC month of ``as_of`` is read.
    """
    now = F.lit(as_of).cast("timestamp_ntz")
    month = F.date_format(now, "yyyy-MM")
    # A range on the bare column reaches the scan, which then skips row groups of other months.
    first = F.date_trunc("MONTH", now).cast("timestamp_ntz")
    snaps = pages.where(~F.col("url").contains(ARCHIVE_MARK) & (F.col("fetched_at") >= first)
                        & (F.col("fetched_at") < first + F.expr("INTERVAL 1 MONTH")))
    chosen = _latest_success(snaps, strip_trailing_slashes(F.col("url")), "url")
    return extract_chosen(snaps, chosen).select(
        month.alias("period"), "url", "page_id", "block", "source", "items")


def history_ballot_scan(pages: DataFrame, start: str, as_of, months: DataFrame | None = None) -> DataFrame:
    """Ballots of saved archive pages, keyed by the month each url asks for.

    A page answers the archive request of month m at its base exactly when
    ``archive_period(url) = m``, so the wanted archive urls never need to be
    generated and joined: the pages are filtered to months start..M and the
    latest successful fetch of each url is read. ``months``, when given,
    restricts the scan to those periods before any page is parsed.
    """
    end = F.date_format(F.lit(as_of).cast("timestamp_ntz"), "yyyy-MM")
    asked = archive_period(F.col("url"))
    archive = pages.where(asked.isNotNull() & (asked >= F.lit(start)) & (asked <= end))
    if months is not None:
        archive = (archive.withColumn("_asked", asked).join(
            months.select(F.col("period").alias("_asked")), "_asked", "left_semi").drop("_asked"))
    chosen = _latest_success(archive, F.col("url"), "url")
    return extract_chosen(archive, chosen).select(
        archive_period(F.col("url")).alias("period"), "url", "page_id", "block", "source", "items")


def flatten_ballots(ballots: DataFrame) -> DataFrame:
    """One stored row per listed item, in list order, repeats kept."""
    return ballots.select("period", "source", F.explode("items").alias("item"))


def flatten_with_position(ballots: DataFrame) -> DataFrame:
    """Like ``flatten_ballots``, keeping the block and 1-based item position."""
    return ballots.select("page_id", "period", "block", "source",
                          F.posexplode("items").alias("_pos", "item")).select(
        "page_id", "period", "block", "source", (F.col("_pos") + 1).cast("long").alias("position"), "item")


def archive_bases(pages: DataFrame) -> DataFrame:
    return pages.select(url_base(F.col("url")).alias("base")).distinct()


def archive_urls(pages: DataFrame, first: str = "2022-01", last: str = "2026-12") -> DataFrame:
    """The archive address of every month from ``first`` to ``last`` for every site base."""
    lo, hi = month_index(F.lit(first)), month_index(F.lit(last))
    months = archive_bases(pages).select("base", F.explode(F.sequence(lo, hi)).alias("_idx"))
    period = period_from_index(F.col("_idx"))
    return months.select(
        "base", period.alias("period"),
        F.concat(F.col("base"), F.lit(ARCHIVE_MARK), ((F.col("_idx") % 12) + 1).cast("string"),
                 F.lit("/"), F.floor(F.col("_idx") / 12).cast("string")).alias("url"))


def stored_vs_page_diff(picks: DataFrame, ballots: DataFrame) -> DataFrame:
    """Stored monthly broker sets against the sets saved archive pages now give.

    Both sides become tagged (period, source, item) rows and are grouped,
    first by item and then by (period, source); no array is built. The
    ballots are used twice and so are written once.
    """
    ballots = materialize(ballots)
    page_rows = flatten_ballots(ballots).select("period", "source", "item",
                                                F.lit(True).alias("pg"), F.lit(False).alias("st"))
    covered = ballots.select("period").distinct()
    stored = (picks.where(F.col("source").isNotNull()).join(covered, "period", "left_semi")
              .select("period", "source", "item", F.lit(False).alias("pg"), F.lit(True).alias("st")))
    per_item = page_rows.unionByName(stored).groupBy("period", "source", "item").agg(
        F.max("pg").alias("pg"), F.max("st").alias("st"))
    real = F.col("item").isNotNull()
    per_pair = per_item.groupBy("period", "source").agg(
        F.max("pg").alias("has_page"), F.max("st").alias("has_store"),
        F.count_if(real & F.col("pg")).alias("n_page"), F.count_if(real & F.col("st")).alias("n_store"),
        F.count_if(real & F.col("pg") & F.col("st")).alias("n_both"))
    status = (F.when(F.col("has_page") & F.col("has_store"),
                     F.when((F.col("n_page") == F.col("n_both")) & (F.col("n_store") == F.col("n_both")),
                            F.lit("same")).otherwise(F.lit("changed")))
              .when(F.col("has_page"), F.lit("page_only")).otherwise(F.lit("store_only")))
    return per_pair.select("period", "source", status.alias("status"),
                           F.col("n_page").cast("long"), F.col("n_store").cast("long"))


FETCH_HEALTH_SQL = """
SELECT regexp_extract(url, '://([^/]*)', 1) AS host, strftime(fetched_at, '%Y-%m') AS fetch_period,
       count(*) AS fetches,
       count(*) FILTER (WHERE status = 200 AND body IS NOT NULL) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND NOT (status = 200 AND body IS NOT NULL)) AS failed,
       count(*) FILTER (WHERE status IS NULL) AS no_response
FROM ballot_pages GROUP BY 1, 2
"""

PAGE_PERIODS_SQL = """
SELECT page_id, strftime(fetched_at, '%Y-%m') AS fetch_period,
       CASE WHEN period IS NULL THEN NULL ELSE
         (year(fetched_at) * 12 + month(fetched_at))
         - (CAST(substr(period, 1, 4) AS BIGINT) * 12 + CAST(substr(period, 6, 2) AS BIGINT)) END AS lag_months
FROM ballot_pages
"""

LATEST_PAGE_FETCH_SQL = """
WITH p AS (SELECT rtrim(url, '/') AS u, page_id, fetched_at,
                  status = 200 AND body IS NOT NULL AS ok FROM ballot_pages),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY ok DESC, fetched_at DESC, page_id DESC) AS k FROM p)
SELECT u AS url, page_id, fetched_at,
       (SELECT count(*) FROM p q WHERE q.u = r.u) AS attempts,
       (SELECT count(*) FROM p q WHERE q.u = r.u AND q.ok) AS successes
FROM r WHERE k = 1 AND ok
"""

PAGE_REVISIONS_SQL = """
SELECT rtrim(url, '/') AS url, count(*) AS fetches, count(DISTINCT body) AS distinct_bodies,
       count(DISTINCT body) > 1 AS revised, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM ballot_pages WHERE status = 200 AND body IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""

ARCHIVE_URLS_SQL = """
WITH b AS (SELECT DISTINCT rtrim(CASE WHEN position('/historico/' IN url) > 0
                                      THEN substr(url, 1, position('/historico/' IN url) - 1)
                                      ELSE url END, '/') AS base FROM ballot_pages),
m AS (SELECT unnest(range(2022 * 12, 2026 * 12 + 12)) AS idx)
SELECT base, printf('%04d-%02d', idx // 12, idx % 12 + 1) AS period,
       base || '/historico/' || CAST(idx % 12 + 1 AS VARCHAR) || '/' || CAST(idx // 12 AS VARCHAR) AS url
FROM b, m
"""
