"""The jobs that write a store, against rows worked out from the tables in plain Python."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from pickrank import jobs
from pickrank.functions import html
from pickrank.plans import load
from tests.conftest import picks_df

MONTH = "2026-12"


@pytest.fixture(scope="module")
def tables(data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    read = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return folder, [(r["period"], r["source"], r["item"]) for r in read("broker_picks")], read("ballot_pages")


def _rows_of(pages, key, month):
    """Rows of the latest successful page of each key."""
    latest = {}
    for p in pages:
        if p["status"] == 200 and p["body"] is not None and key(p) is not None:
            latest[key(p)] = max(latest.get(key(p), p), p, key=lambda x: (x["fetched_at"], x["page_id"]))
    return [(month(p), source, item) for p in latest.values() for _, _, source, items in html.ballot_blocks(html.page_text(p["body"])) for item in items]


def _snapshot(pages):
    now = [p for p in pages if "/historico/" not in p["url"] and p["fetched_at"].strftime("%Y-%m") == MONTH]
    return _rows_of(now, lambda p: p["url"].rstrip("/"), lambda p: MONTH)


def test_write_modes(spark, tables):
    folder, picks, pages = tables
    new = _snapshot(pages)
    others = [r for r in picks if r[0] != MONTH]
    want = {"append": picks + new, "replace_all": new, "replace_periods": others + new} if new else dict.fromkeys(
        ("append", "replace_all", "replace_periods"), picks)
    for mode, rows in want.items():
        assert Counter(map(tuple, getattr(jobs, f"write_picks_{mode}")(spark, folder).collect())) == Counter(rows)
    assert Counter(map(tuple, jobs.empty_batch_guard(spark, folder).collect())) == Counter(picks)


def test_loads_and_their_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    read = lambda name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    picks, pages = [(r["period"], r["source"], r["item"]) for r in read("broker_picks")], read("ballot_pages")
    new = _snapshot(pages)
    store = [r for r in picks if r[0] != MONTH] + new
    assert new and Counter(map(tuple, jobs.load_current_month(spark, folder).collect())) == Counter(store)
    report = jobs.monthly_run(spark, folder).collect()
    votes = Counter(item for _, item in {(s, i) for m, s, i in store if m == MONTH})
    assert [r.position for r in report] == list(range(1, len(report) + 1))
    assert [r.votes for r in report] == sorted(votes.values(), reverse=True)[:10] and all(votes[r.item] == r.votes for r in report)

    stored = {r[0] for r in picks}

    def month(p):
        base, mark, rest = p["url"].partition("/historico/")
        m, _, year = rest.partition("/")
        asked = f"{year}-{int(m):02d}" if mark and m.isdigit() else None
        return asked if asked and "2022-01" <= asked <= MONTH and (asked not in stored or asked == MONTH) else None

    fetched = _rows_of(pages, lambda p: p["url"] if month(p) else None, month)
    months = {r[0] for r in fetched}
    want = [r for r in picks if r[0] not in months] + fetched
    assert fetched and Counter(map(tuple, jobs.backfill_history(spark, folder).collect())) == Counter(want)


def test_a_report_is_written_and_read_back(spark, scratch):
    rows = spark.createDataFrame([(1, "QZLA4")], "position long, item string")
    result = load.LoadResult(picks_df(spark, []), rows, [MONTH])
    assert load.write_report(result, f"{scratch}/report").collect() == rows.collect()


def test_a_month_gets_few_files_from_many_tasks(spark, scratch):
    from pickrank.sources.store import PickStore
    rows = spark.range(0, 20_000, 1, 16).selectExpr("concat('2024-', lpad(CAST(id % 12 + 1 AS STRING), 2, '0')) AS period", "'S' AS source", "CAST(id AS STRING) AS item")
    store = PickStore.create(spark, f"{scratch}/store", rows)
    store.write(rows, "replace_periods")
    assert len(store.read().inputFiles()) <= 24 and store.read().count() == 20_000
