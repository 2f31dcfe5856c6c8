"""Runnable jobs: each reads the tables under one folder and returns a DataFrame.

Every job has the signature ``job(spark, base_dir) -> DataFrame`` and runs
over the whole input tables; parameters that a caller would choose (a month,
a broker, ``as_of``) take the documented defaults here and are arguments of
the operator functions the job calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.functions.periods import month_index, month_index_of, period_from_index
from pickrank.functions.periods import parse_period as parse_spec_column
from pickrank.operators import (articles, firmness, flows, history, names, news, pairs, point_in_time, quality, ranking,
                                timeline)
from pickrank.operators import pages as page_ops
from pickrank.operators.weights import add_weights as insert_weights
from pickrank.operators.weights import weight_history
from pickrank.plans import load as load_plans
from pickrank.plans import repair, revise
from pickrank.session import fresh_dir
from pickrank.sources.store import PickStore, write_lookup
from pickrank.sources.tables import (read_article_pages, read_article_tags, read_ballot_pages, read_period_requests, read_picks,
                                     read_volume_feed, read_weights, table_path)
from pickrank.sources.views import register_views as register_named_views
from pickrank.streaming import ingest as streams
from pickrank.streaming import weights as weight_streams

DEFAULT_PERIOD = "2024-06"


def _pw(spark: SparkSession, base_dir: str):
    return read_picks(spark, base_dir), read_weights(spark, base_dir)


# Ranking

def vote_tally(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct brokers naming each ticker in each month (NULL and '' are months too)."""
    return ranking.tally_votes(read_picks(spark, base_dir))


def clean_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The volume lookup reduced to one weight per ticker, the largest non-NULL one."""
    return ranking.clean_weights(read_weights(spark, base_dir))


def weighted_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month and ticker's votes with its tie-break volume (0 when unknown)."""
    return ranking.weighted_votes(*_pw(spark, base_dir))


def rank_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticker of every month with a unique rank: votes, then volume, then ticker text."""
    return ranking.rank_items(*_pw(spark, base_dir))


def weighted_votes_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticker of every month, ranked by votes and then by its volume in that very month."""
    return ranking.rank_items_by_month_volume(read_picks(spark, base_dir), read_volume_feed(spark, base_dir))


def top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's consensus portfolio: the ten best-ranked tickers, with a hard cut."""
    return ranking.top_items(*_pw(spark, base_dir))


def consensus_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """One month's top ten (item, votes, weight) in rank order, handed over as an Arrow table."""
    return spark.createDataFrame(ranking.consensus_table(*_pw(spark, base_dir), period=DEFAULT_PERIOD))


def consensus_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month's own top ten together, ordered by rank then month descending."""
    return ranking.consensus(*_pw(spark, base_dir), period=None)


def unanimous_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-ten tickers named by every broker who published in that month."""
    return ranking.unanimous_items(*_pw(spark, base_dir))


def format_volume_brl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lookup row with its volume as Brazilian currency text."""
    return ranking.format_volume_brl(read_weights(spark, base_dir))


def consensus_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One month's report: position, ticker, votes, unanimity and volume text."""
    return ranking.consensus_report(*_pw(spark, base_dir), period=DEFAULT_PERIOD)


def report_all_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The consensus report of every stored month at once."""
    return ranking.report_all_periods(*_pw(spark, base_dir))


def top_tie_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, how much of the top ten rests on full ties, zero volume or the cut at ten."""
    return ranking.top_tie_audit(*_pw(spark, base_dir))


def unweighted_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Picked tickers with no usable volume ('absent' or 'null'), so ranked as weight 0."""
    return ranking.unweighted_items(*_pw(spark, base_dir))


# History

def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row as it is, repeats included, newest month first."""
    return history.ledger(read_picks(spark, base_dir))


def ledger_for_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stored rows of the broker with the most rows."""
    picks = read_picks(spark, base_dir)
    return history.ledger_for_source(picks, history.busiest_source(picks))


def participation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which brokers published a list in each month."""
    return history.participation(read_picks(spark, base_dir))


def roster(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's broker count and sorted broker list."""
    return history.roster(read_picks(spark, base_dir))


def baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each broker's monthly tickers as one sorted list, repeats kept."""
    return history.baskets(read_picks(spark, base_dir))


def previous_baskets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each broker's monthly ticker set beside its set at its previous appearance."""
    return history.previous_baskets(read_picks(spark, base_dir))


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each broker added, kept and dropped in each month's list."""
    return history.changes(read_picks(spark, base_dir))


def changes_for_status_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Portfolio changes of one status in one month, filtered after the history is known."""
    return history.changes_for_status_month(read_picks(spark, base_dir), history.DROPPED, DEFAULT_PERIOD)


def source_change_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per broker and month, the numbers of added, kept and dropped tickers."""
    return history.source_change_counts(read_picks(spark, base_dir))


def turnover_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, brokers, returning brokers, change totals and turnover."""
    return history.turnover_by_period(read_picks(spark, base_dir))


# Timeline

def source_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each broker's first and last month, active months and missed months."""
    return timeline.source_tenure(read_picks(spark, base_dir))


def source_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months inside a broker's tenure in which it published nothing."""
    return timeline.source_gaps(read_picks(spark, base_dir))


def roster_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brokers that joined or left the panel between consecutive stored months."""
    return timeline.roster_changes(read_picks(spark, base_dir))


def item_vote_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticker's votes in every calendar month of the history, zeros filled in."""
    return timeline.item_vote_series(read_picks(spark, base_dir))


def vote_momentum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's votes beside its votes in the calendar month before."""
    return timeline.vote_momentum(read_picks(spark, base_dir))


def top10_entries_exits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers entering or leaving the top ten between consecutive stored months."""
    return timeline.top10_entries_exits(*_pw(spark, base_dir))


def top_item_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's runs of consecutive months inside the top ten."""
    return timeline.top_item_streaks(*_pw(spark, base_dir))


def source_consensus_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each broker's monthly tickers that are in that month's top ten."""
    return timeline.source_consensus_alignment(*_pw(spark, base_dir))


def item_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """The month each ticker was first picked and the brokers who picked it first."""
    return timeline.item_first_seen(read_picks(spark, base_dir))


def basket_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, the number of broker lists and their smallest, largest and mean size."""
    return timeline.basket_size_stats(read_picks(spark, base_dir))


def item_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, distinct brokers and months that ever picked it, first and last month."""
    return timeline.item_breadth(read_picks(spark, base_dir))


def approx_item_breadth(spark: SparkSession, base_dir: str) -> DataFrame:
    """A cheap HyperLogLog estimate of the distinct brokers per ticker (within 5%)."""
    return timeline.approx_item_breadth(read_picks(spark, base_dir))


# Quality

def stored_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months already present in the pick store; a missing store gives none."""
    # Read as a store: a missing table gives no period rather than an error.
    return quality.stored_periods(PickStore(spark, table_path(base_dir, "broker_picks")).read())


def stored_period_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar months inside the stored range that hold no picks at all."""
    return quality.stored_period_gaps(spark, read_picks(spark, base_dir))


def duplicate_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rows that occur more than once, with their number of copies."""
    return quality.duplicate_picks(read_picks(spark, base_dir))


def item_case_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers stored under spellings that differ only in case or surrounding whitespace."""
    return quality.item_case_variants(read_picks(spark, base_dir))


def source_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker names stored in more than one Unicode encoding of the same text."""
    return quality.source_name_variants(read_picks(spark, base_dir))


# Pages

DEFAULT_AS_OF = "2026-12-31 23:59:59"
DEFAULT_START = "2022-01"


def extract_ballots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each broker's ordered ticker list from every saved ballot page with a body."""
    return page_ops.extract_ballots(read_ballot_pages(spark, base_dir))


def ballot_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broker blocks that extraction drops or names badly, written beside the ballots."""
    _ballots, quarantine = page_ops.write_extraction(read_ballot_pages(spark, base_dir),
                                                     fresh_dir(spark, "extraction"))
    return quarantine


def page_charsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each saved page's bytes are decoded, and whether some bytes are undecodable."""
    return page_ops.page_charsets(read_ballot_pages(spark, base_dir))


def page_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each saved page's fetch month and its lateness against the requested month."""
    return page_ops.page_periods(read_ballot_pages(spark, base_dir))


def fetch_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful, failed and unanswered fetches per host and fetch month."""
    return page_ops.fetch_health(read_ballot_pages(spark, base_dir))


def latest_page_fetch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised url, its latest successful fetch and its attempt counts."""
    return page_ops.latest_page_fetch(read_ballot_pages(spark, base_dir))


def page_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Urls whose successful fetches returned different bytes over time."""
    return page_ops.page_revisions(read_ballot_pages(spark, base_dir))


def retry_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive urls that yield no ballots yet, so the next load tries them again."""
    return page_ops.retry_months(read_ballot_pages(spark, base_dir))


def snapshot_ballot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ballots of the current month's snapshot pages, stamped with that month."""
    return page_ops.snapshot_ballot_scan(read_ballot_pages(spark, base_dir), DEFAULT_AS_OF)


def history_ballot_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ballots of saved archive pages keyed by month, skipping failed or empty months."""
    return page_ops.history_ballot_scan(read_ballot_pages(spark, base_dir), DEFAULT_START, DEFAULT_AS_OF)


def flatten_ballots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive ballots as stored rows: one per listed ticker, in list order."""
    return page_ops.flatten_ballots(history_ballot_scan(spark, base_dir))


def archive_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The archive address of every month from 2022-01 to 2026-12 for every site base."""
    return page_ops.archive_urls(read_ballot_pages(spark, base_dir))


def stored_vs_page_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored monthly broker lists against what the saved archive pages now say."""
    return page_ops.stored_vs_page_diff(read_picks(spark, base_dir), history_ballot_scan(spark, base_dir))


# Periods and plans


EMPTY_BATCH_AS_OF = "2018-06-15 00:00:00"


def parse_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed history specs validated into a start month or a rejection reason."""
    req = read_period_requests(spark, base_dir)
    parsed = req.select("req_id", "spec", parse_spec_column(F.col("spec"), F.col("requested_at")).alias("p"))
    return parsed.select("req_id", "spec", F.col("p.period").alias("period"), F.col("p.error").alias("error"))


def month_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month each valid history request asks for, through its own current month."""
    req = read_period_requests(spark, base_dir)
    parsed = req.select("req_id", "requested_at",
                        parse_spec_column(F.col("spec"), F.col("requested_at")).alias("p"))
    valid = parsed.where(F.col("p.period").isNotNull())
    months = valid.select("req_id", F.explode(F.sequence(month_index(F.col("p.period")),
                                                          month_index_of(F.col("requested_at")))).alias("idx"))
    return months.select("req_id", period_from_index(F.col("idx")).alias("period"))


def missing_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months a full history load still has to fetch, plus the current month."""
    return load_plans.missing_periods(spark, read_picks(spark, base_dir), "all", DEFAULT_AS_OF)


def backfill_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each missing month at each site base, its archive url and whether a usable page is saved."""
    return load_plans.backfill_plan(spark, read_picks(spark, base_dir), read_ballot_pages(spark, base_dir),
                                    "all", DEFAULT_AS_OF)


def add_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lookup after inserting new tickers' volumes from the feed; existing values stay."""
    merged = insert_weights(read_weights(spark, base_dir), read_volume_feed(spark, base_dir))
    return write_lookup(spark, fresh_dir(spark, "weights"), merged)


def register_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registers the store, the lookup and four derived views for SQL; one row per name."""
    return register_named_views(spark, PickStore(spark, table_path(base_dir, "broker_picks")).read(),
                                read_weights(spark, base_dir))


# Writes and loads, each on a fresh store started from the stored picks.

def _fresh_store(spark: SparkSession, base_dir: str) -> PickStore:
    return PickStore.create(spark, fresh_dir(spark, "picks"), read_picks(spark, base_dir))


def _snapshot_batch(spark: SparkSession, base_dir: str, as_of: str) -> DataFrame:
    return page_ops.flatten_ballots(page_ops.snapshot_ballot_scan(read_ballot_pages(spark, base_dir), as_of))


def _write_job(spark: SparkSession, base_dir: str, mode: str) -> DataFrame:
    store = _fresh_store(spark, base_dir)
    store.write(_snapshot_batch(spark, base_dir, DEFAULT_AS_OF), mode)
    return store.read()


def write_picks_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after appending the current snapshot batch, without deduplication."""
    return _write_job(spark, base_dir, "append")


def write_picks_replace_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after replacing everything with the current snapshot batch."""
    return _write_job(spark, base_dir, "replace_all")


def write_picks_replace_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after replacing only the batch's months with the snapshot batch."""
    return _write_job(spark, base_dir, "replace_periods")


def empty_batch_guard(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after an empty batch is refused in every write mode: unchanged."""
    store = _fresh_store(spark, base_dir)
    batch = _snapshot_batch(spark, base_dir, EMPTY_BATCH_AS_OF)
    for mode in ("append", "replace_all", "replace_periods"):
        store.write(batch, mode)
    return store.read()


def load_current_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after loading the current month's snapshot pages, that month replaced."""
    store = _fresh_store(spark, base_dir)
    result = load_plans.load_current_month(spark, read_ballot_pages(spark, base_dir), store,
                                           read_weights(spark, base_dir), DEFAULT_AS_OF)
    load_plans.write_report(result, f"{store.path}-report")
    return result.store


def monthly_run(spark: SparkSession, base_dir: str, spec: str | None = None) -> DataFrame:
    """The current month's consensus report after a load: of its snapshot pages, or with a history
    ``spec`` of every missing month. A month whose ballots were not loaded is reported as stored, with nothing unanimous."""
    store = _fresh_store(spark, base_dir)
    pages, weights = read_ballot_pages(spark, base_dir), read_weights(spark, base_dir)
    if spec is None:
        result = load_plans.load_current_month(spark, pages, store, weights, DEFAULT_AS_OF)
    else:
        result = load_plans.backfill_history(spark, pages, store, weights, spec, DEFAULT_AS_OF)
    month = load_plans.month_of(spark, DEFAULT_AS_OF)
    return result.report.select(F.lit(month).alias("period"), "*").orderBy("position")


def backfill_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store after loading every missing month since 2022-01 from archive pages."""
    store = _fresh_store(spark, base_dir)
    result = load_plans.backfill_history(spark, read_ballot_pages(spark, base_dir), store,
                                         read_weights(spark, base_dir), "all", DEFAULT_AS_OF)
    load_plans.write_report(result, f"{store.path}-report")
    return result.store


# Articles and streams

def extract_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every saved news article; NULL when only boilerplate is left."""
    return articles.extract_main_text(read_article_pages(spark, base_dir))


def ingest_article_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text table, written and read back."""
    return articles.ingest_article_text(spark, read_article_pages(spark, base_dir),
                                        fresh_dir(spark, "article_text"))


def stream_ballot_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pick rows of every successful ballot page, produced by an exactly-once stream."""
    out, ckpt = fresh_dir(spark, "ballot_rows"), fresh_dir(spark, "ballot_rows_checkpoint")
    query = streams.stream_ballot_ingest(spark, streams.stream_path(table_path(base_dir, "ballot_pages")), out, ckpt)
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_top_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every month's top ten, maintained by a stream over the pick rows."""
    out, ckpt = fresh_dir(spark, "top_items"), fresh_dir(spark, "top_items_checkpoint")
    query = streams.stream_top_items(spark, streams.stream_path(table_path(base_dir, "broker_picks")),
                                     read_weights(spark, base_dir), out, ckpt)
    query.awaitTermination()
    return streams.read_stream_top_items(spark, out)


# Consensus movement

def consensus_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each top-ten ticker with how many brokers added, kept and dropped it that month."""
    return flows.consensus_flows(*_pw(spark, base_dir))


def item_weight_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ticker's volume per month from the volume feed: latest valid observation, redeliveries once."""
    return weight_history(read_volume_feed(spark, base_dir))


def source_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each broker's monthly tickers that make the next month's top ten."""
    return flows.source_hit_rate(*_pw(spark, base_dir))


# Backtests, versions and revisions

REVISED_SINCE = "2026-07-01 00:00:00"


def point_in_time_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's top ten from only the pages and volumes known by the end of that month."""
    return point_in_time.point_in_time_consensus(read_ballot_pages(spark, base_dir), read_volume_feed(spark, base_dir))


def ballot_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each broker's monthly list that the saved pages showed, and when it was seen."""
    return point_in_time.ballot_versions(read_ballot_pages(spark, base_dir))


def stream_current_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The volume lookup with each ticker's latest observation, kept current by a stream over the feed."""
    out, ckpt = fresh_dir(spark, "current_weights"), fresh_dir(spark, "current_weights_checkpoint")
    query = weight_streams.stream_current_weights(spark, streams.stream_path(table_path(base_dir, "volume_feed")), read_weights(spark, base_dir), out, ckpt)
    query.awaitTermination()
    return weight_streams.read_current_weights(spark, out)


def item_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers that brokers recommend together, and how much more often than chance."""
    return pairs.item_pairs(read_picks(spark, base_dir))


def repair_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """The repaired store's rows with the number of stored rows merged into each; unusable rows are set aside."""
    return repair.repair_store(spark, read_picks(spark, base_dir), fresh_dir(spark, "repaired")).merged


def update_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows by which newly fetched archive pages change the stored portfolio changes."""
    store, table = _fresh_store(spark, base_dir), revise.ChangeTable(spark, fresh_dir(spark, "changes"))
    table.create(history.changes(store.read()))
    return revise.update_changes(spark, read_ballot_pages(spark, base_dir), store, table, REVISED_SINCE, DEFAULT_AS_OF).difference


# News

def resolve_broker_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The broker that each name typed by a news editor means, if only one can be meant."""
    return names.resolve_names(read_article_tags(spark, base_dir), read_picks(spark, base_dir))


def strip_site_template(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each news page's text without the menus and notices that its site repeats."""
    return articles.strip_site_template(read_article_pages(spark, base_dir))


def link_news_to_picks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each news article's tickers with the brokers that list them that month and the next."""
    return news.link_news(read_article_pages(spark, base_dir), read_article_tags(spark, base_dir), read_picks(spark, base_dir))


# Firmness of the consensus

def decisive_brokers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tickers whose place in or outside a month's top ten hangs on a single broker."""
    return firmness.decisive_brokers(*_pw(spark, base_dir))


def forecast_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chances of tickers to be in a month's top ten, from earlier months, beside what happened."""
    return firmness.forecast_consensus(*_pw(spark, base_dir))
