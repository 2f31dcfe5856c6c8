"""Every job with a SQL statement of what it returns, compared on the real tables."""

import collections
import os

import duckdb
import pytest

from pickrank import jobs
from pickrank.operators import firmness, flows, history, pages, pairs, quality, ranking, weights
from pickrank.plans import load, repair
from pickrank.streaming import weights as current_weights

ORACLES = {
    "vote_tally": ranking.VOTE_TALLY_SQL,
    "weighted_votes": ranking.WEIGHTED_VOTES_SQL,
    "rank_items": ranking.RANK_ITEMS_SQL,
    "weighted_votes_by_month": ranking.RANK_BY_MONTH_VOLUME_SQL,
    "top_items": ranking.TOP_ITEMS_SQL,
    "consensus_month": ranking.CONSENSUS_MONTH_SQL,
    "consensus_all": ranking.CONSENSUS_ALL_SQL,
    "clean_weights": ranking.CLEAN_WEIGHTS_SQL,
    "unanimous_items": ranking.UNANIMOUS_ITEMS_SQL,
    "format_volume_brl": ranking.FORMAT_VOLUME_BRL_SQL,
    "consensus_report": ranking.CONSENSUS_REPORT_SQL,
    "report_all_periods": ranking.REPORT_ALL_PERIODS_SQL,
    "top_tie_audit": ranking.TOP_TIE_AUDIT_SQL,
    "unweighted_items": ranking.UNWEIGHTED_ITEMS_SQL,
    "ledger": history.LEDGER_SQL,
    "participation": history.PARTICIPATION_SQL,
    "roster": history.ROSTER_SQL,
    "baskets": history.BASKETS_SQL,
    "previous_baskets": history.PREVIOUS_BASKETS_SQL,
    "changes": history.CHANGES_SQL,
    "changes_for_status_month": history.CHANGES_FOR_STATUS_MONTH_SQL,
    "source_change_counts": history.SOURCE_CHANGE_COUNTS_SQL,
    "turnover_by_period": history.TURNOVER_BY_PERIOD_SQL,
    "stored_periods": quality.STORED_PERIODS_SQL,
    "stored_period_gaps": quality.STORED_PERIOD_GAPS_SQL,
    "duplicate_picks": quality.DUPLICATE_PICKS_SQL,
    "item_case_variants": quality.ITEM_CASE_VARIANTS_SQL,
    "source_name_variants": quality.SOURCE_NAME_VARIANTS_SQL,
    "fetch_health": pages.FETCH_HEALTH_SQL,
    "page_periods": pages.PAGE_PERIODS_SQL,
    "latest_page_fetch": pages.LATEST_PAGE_FETCH_SQL,
    "page_revisions": pages.PAGE_REVISIONS_SQL,
    "archive_urls": pages.ARCHIVE_URLS_SQL,
    "add_weights": weights.ADD_WEIGHTS_SQL,
    "stream_top_items": ranking.TOP_ITEMS_SQL,
    "consensus_flows": flows.CONSENSUS_FLOWS_SQL,
    "missing_periods": load.MISSING_PERIODS_SQL,
    "backfill_plan": load.BACKFILL_PLAN_SQL,
    "source_hit_rate": flows.SOURCE_HIT_RATE_SQL,
    "item_weight_history": weights.WEIGHT_HISTORY_SQL,
    "decisive_brokers": firmness.DECISIVE_BROKERS_SQL,
    "item_pairs": pairs.ITEM_PAIRS_SQL,
    "repair_store": repair.REPAIR_STORE_SQL,
    "stream_current_weights": current_weights.CURRENT_WEIGHTS_SQL,
}

TABLES = ["broker_picks", "item_weights", "ballot_pages", "article_pages", "volume_feed", "period_requests"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck(data_dir):
    cons = {}
    for folder in _folders(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, duck, name):
    for folder, con in duck.items():
        got = collections.Counter(tuple(_norm(x) for x in r) for r in getattr(jobs, name)(spark, folder).collect())
        want = collections.Counter(tuple(_norm(x) for x in r) for r in con.sql(ORACLES[name]).fetchall())
        assert got == want, f"{name} differs on {folder}"


def test_ordered_results(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    month = [r["votes"] for r in jobs.consensus_month(spark, folder).collect()]
    assert month == sorted(month, reverse=True)
    ledger = jobs.ledger(spark, folder).limit(50).collect()
    periods = [r["period"] for r in ledger if r["period"] is not None]
    assert periods == sorted(periods, reverse=True)


def test_approx_breadth_within_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    exact = {r["item"]: r["n_sources"] for r in jobs.item_breadth(spark, folder).collect()}
    approx = {r["item"]: r["approx_sources"] for r in jobs.approx_item_breadth(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for item, n in exact.items():
        assert abs(approx[item] - n) <= 0.05 * n, item


def test_ledger_for_busiest_source(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = jobs.ledger_for_source(spark, folder).collect()
    con = duckdb.connect()
    top = con.sql(f"""SELECT source, count(*) n FROM read_parquet('{folder}/broker_picks.parquet')
                      WHERE source IS NOT NULL GROUP BY 1 ORDER BY n DESC, source LIMIT 1""").fetchall()[0]
    assert {r["source"] for r in rows} == {top[0]} and len(rows) == top[1]


def test_register_views(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    first = {r["name"]: (r["kind"], r["n_rows"]) for r in jobs.register_views(spark, folder).collect()}
    again = {r["name"]: (r["kind"], r["n_rows"]) for r in jobs.register_views(spark, folder).collect()}
    assert first == again
    assert first["ledger"][1] == first["picks"][1]
    assert spark.sql("SELECT count(*) FROM top_items").first()[0] == first["top_items"][1]
    assert {k for k, (kind, _) in first.items() if kind == "table"} == {"picks", "weights"}


def test_stream_ingest_equals_batch_extraction(spark, data_dir):
    from collections import Counter

    from pyspark.sql import functions as F

    from pickrank.functions.periods import period_of
    from pickrank.operators import pages as page_ops
    from pickrank.sources.tables import read_ballot_pages

    for folder in _folders(data_dir):
        streamed = Counter(tuple(r) for r in jobs.stream_ballot_ingest(spark, folder).select(
            "page_id", "period", "block", "source", "position", "item").collect())
        pages_df = read_ballot_pages(spark, folder)
        ok = pages_df.where((F.col("status") == 200) & F.col("body").isNotNull()).select(
            "page_id", F.coalesce("period", period_of(F.col("fetched_at"))).alias("period"))
        batch = page_ops.extract_ballots(pages_df).join(ok, "page_id").select(
            "page_id", "period", "block", "source", F.posexplode("items").alias("pos", "item"))
        want = Counter((r["page_id"], r["period"], r["block"], r["source"], r["pos"] + 1, r["item"])
                       for r in batch.collect())
        assert streamed == want


def test_main_text_keeps_headline_and_drops_boilerplate(spark, data_dir):
    import re

    import pyarrow.parquet as pq

    folder = os.path.join(data_dir, "sf0.01")
    pages_by_id = {r["page_id"]: r["html"] for r in pq.read_table(f"{folder}/article_pages.parquet").to_pylist()}
    texts = {r["page_id"]: r["text"] for r in jobs.extract_main_text(spark, folder).collect()}
    assert texts.keys() == pages_by_id.keys()
    checked = 0
    for page_id, page in pages_by_id.items():
        text = texts[page_id]
        if page is None:
            assert text is None
            continue
        footer = re.search(r"<footer>(.*?)</footer>", page, re.S)
        if footer and text:
            assert footer.group(1).strip() not in text
        headline = re.search(r"<(article|main)>\s*<h1>(.*?)</h1>", page, re.S)
        if headline:
            assert text is not None and text.splitlines()[0] == headline.group(2).strip()
            checked += 1
    assert checked > 0


def test_parameterised_sql_on_views(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    jobs.register_views(spark, folder)
    rows = spark.sql("SELECT item FROM top_items WHERE period = :p ORDER BY rank", args={"p": "2024-06"}).collect()
    assert [r["item"] for r in rows] == [r["item"] for r in jobs.consensus_month(spark, folder).collect()]
    dropped = spark.sql("SELECT count(*) FROM changes WHERE status = :s AND period = :p",
                        args={"s": "Saída", "p": "2024-06"}).first()[0]
    assert dropped == jobs.changes_for_status_month(spark, folder).count()


PICK_ONLY = ["vote_tally", "weighted_votes", "rank_items", "top_items", "unanimous_items", "report_all_periods",
             "top_tie_audit", "roster", "baskets", "previous_baskets", "changes", "source_change_counts",
             "turnover_by_period", "source_tenure", "source_gaps", "roster_changes", "item_vote_series",
             "vote_momentum", "duplicate_picks", "item_breadth", "basket_size_stats", "consensus_flows",
             "source_hit_rate", "top10_entries_exits", "top_item_streaks", "source_consensus_alignment"]


@pytest.fixture(scope="module")
def skewed_dir(data_dir):
    """A pick table where one repeated row is a third of all rows, and one
    ticker and one broker are hot; weights are the real lookup."""
    import random
    import shutil
    import tempfile

    import pyarrow as pa
    import pyarrow.parquet as pq

    rng = random.Random(7)
    rows = []
    for _ in range(6000):
        period = f"2024-{rng.randint(1, 6):02d}" if rng.random() > 0.02 else rng.choice([None, "", "2024-1"])
        source = f"B{rng.randint(0, 40)}" if rng.random() > 0.3 else "HOT"
        item = "ZQVA3" if rng.random() < 0.3 else f"T{rng.randint(0, 60)}"
        rows.append((period, source if rng.random() > 0.01 else None, item if rng.random() > 0.01 else None))
    rows += [("2024-03", "HOT", "ZQVA3")] * 3000
    rng.shuffle(rows)
    folder = tempfile.mkdtemp(prefix="run-skew-")
    pq.write_table(pa.table({"period": [r[0] for r in rows], "source": [r[1] for r in rows],
                             "item": [r[2] for r in rows]}), os.path.join(folder, "broker_picks.parquet"))
    shutil.copy(os.path.join(data_dir, "sf0.01", "item_weights.parquet"), folder)
    return folder
