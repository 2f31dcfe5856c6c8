import os

import pytest

from pickrank.plans import load
from pickrank.sources.store import PickStore
from tests.conftest import picks_df, weights_df
from tests.pages_fixture import SITE, ballot_html, page, pages_df

BASE = [("2024-01", "A", "x"), ("2024-01", "A", "x"), ("2024-02", "B", "y"), ("", "C", "z"), (None, "D", "w"),
        (" 2024-02", "E", "v")]


def _bag(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_round_trip_keeps_empty_and_null_periods(spark, scratch):
    store = PickStore.create(spark, os.path.join(scratch, "s"), picks_df(spark, BASE))
    assert _bag(store.read()) == _bag(picks_df(spark, BASE))


def test_write_modes(spark, scratch):
    batch = picks_df(spark, [("2024-02", "B", "q"), ("2024-03", "A", "x")])
    a = PickStore.create(spark, os.path.join(scratch, "a"), picks_df(spark, BASE))
    assert a.write(batch, "append") and a.write(batch, "append")
    assert _bag(a.read()) == _bag(picks_df(spark, BASE)) + _bag(batch) + _bag(batch)
    r = PickStore.create(spark, os.path.join(scratch, "r"), picks_df(spark, BASE))
    r.write(batch, "replace_all")
    assert _bag(r.read()) == _bag(batch)
    p = PickStore.create(spark, os.path.join(scratch, "p"), picks_df(spark, BASE))
    p.write(batch, "replace_periods")
    p.write(batch, "replace_periods")
    kept = [row for row in BASE if row[0] != "2024-02"]
    assert _bag(p.read()) == _bag(picks_df(spark, kept)) + _bag(batch)


def test_replace_periods_never_replaces_empty_or_null(spark, scratch):
    store = PickStore.create(spark, os.path.join(scratch, "s"), picks_df(spark, BASE))
    store.write(picks_df(spark, [("", "N", "n"), (None, "M", "m")]), "replace_periods")
    assert _bag(store.read()) == _bag(picks_df(spark, BASE + [("", "N", "n"), (None, "M", "m")]))


def test_empty_batch_is_refused_in_every_mode(spark, scratch, caplog):
    store = PickStore.create(spark, os.path.join(scratch, "s"), picks_df(spark, BASE))
    for mode in ("append", "replace_all", "replace_periods"):
        assert store.write(picks_df(spark, []), mode) is False
    assert _bag(store.read()) == _bag(picks_df(spark, BASE))
    assert sum("empty batch" in m for m in caplog.messages) == 3


def test_missing_store_reads_empty(spark, scratch):
    store = PickStore(spark, os.path.join(scratch, "nothing-here"))
    df = store.read()
    assert df.count() == 0 and df.columns == ["period", "source", "item"]
    store.write(picks_df(spark, [("2024-01", "A", "x")]), "replace_periods")
    assert store.read().count() == 1


def test_load_current_month(spark, scratch):
    pages = pages_df(spark, [page(1, SITE, "2024-05-10T00:00:00", ballot_html([("XP", ["VALE3", "PETR4"]),
                                                                              ("BTG", ["VALE3"])]))])
    store = PickStore.create(spark, os.path.join(scratch, "s"),
                             picks_df(spark, [("2024-05", "OLD", "Z"), ("2024-04", "XP", "Y")]))
    weights = weights_df(spark, [("PETR4", 2000)])
    first = load.load_current_month(spark, pages, store, weights, "2024-05-31 00:00:00")
    once = _bag(first.store)
    report = [tuple(r) for r in first.report.collect()]
    assert report == [(1, "VALE3", 2, True, ""), (2, "PETR4", 1, False, "R$ 2.000,00")]
    again = load.load_current_month(spark, pages, store, weights, "2024-05-31 00:00:00")
    assert _bag(again.store) == once
    assert once == _bag(picks_df(spark, [("2024-04", "XP", "Y"), ("2024-05", "XP", "VALE3"),
                                         ("2024-05", "XP", "PETR4"), ("2024-05", "BTG", "VALE3")]))
    with pytest.raises(load.NothingExtracted):
        load.load_current_month(spark, pages, store, weights, "2024-07-01 00:00:00")
    assert _bag(store.read()) == once


def test_backfill_retries_failed_months(spark, scratch):
    arch = SITE + "/historico"
    rows = [
        page(1, f"{arch}/11/2023", "2024-01-02T00:00:00", ballot_html([("XP", ["N1"])]), period="2023-11"),
        page(2, f"{arch}/12/2023", "2024-01-02T00:00:00", None, status=500, period="2023-12"),
        page(3, f"{arch}/1/2024", "2024-01-20T00:00:00", ballot_html([("XP", ["J1"]), ("BTG", ["J1"])]),
             period="2024-01"),
    ]
    store = PickStore.create(spark, os.path.join(scratch, "s"), picks_df(spark, [("2023-10", "XP", "O1")]))
    weights = weights_df(spark, [])
    with pytest.raises(ValueError):
        load.backfill_history(spark, pages_df(spark, rows), store, weights, "2023-13", "2024-01-31 00:00:00")
    result = load.backfill_history(spark, pages_df(spark, rows), store, weights, "2023-10", "2024-01-31 00:00:00")
    assert result.loaded_periods == ["2023-11", "2024-01"]
    assert [tuple(r) for r in result.report.collect()] == [(1, "J1", 2, True, "")]
    plan = load.missing_periods(spark, store.read(), "2023-10", "2024-01-31 00:00:00")
    assert sorted(r[0] for r in plan.collect()) == ["2023-12", "2024-01"]
    # The failed month is fetched again later and fills in; nothing else changes.
    rows.append(page(4, f"{arch}/12/2023", "2024-02-01T00:00:00", ballot_html([("XP", ["D1"])]), period="2023-12"))
    before = _bag(store.read())
    load.backfill_history(spark, pages_df(spark, rows), store, weights, "2023-10", "2024-01-31 00:00:00")
    after = _bag(store.read())
    assert after - before == _bag(picks_df(spark, [("2023-12", "XP", "D1")]))
    load.backfill_history(spark, pages_df(spark, rows), store, weights, "2023-10", "2024-01-31 00:00:00")
    assert _bag(store.read()) == after


def test_revised_ballot_under_each_mode(spark, scratch):
    from pickrank.operators import ranking
    stored = [("2024-05", "XP", "A"), ("2024-05", "XP", "B"), ("2024-04", "XP", "A")]
    revised = picks_df(spark, [("2024-05", "XP", "A"), ("2024-05", "XP", "C")])
    votes = {}
    for mode in ("append", "replace_all", "replace_periods"):
        store = PickStore.create(spark, os.path.join(scratch, mode), picks_df(spark, stored))
        store.write(revised, mode)
        tally = ranking.tally_votes(store.read().where("period = '2024-05'")).collect()
        votes[mode] = sorted((r["item"], r["votes"]) for r in tally)
    # Appending merges the old and new lists: the withdrawn ticker keeps its vote.
    assert votes["append"] == [("A", 1), ("B", 1), ("C", 1)]
    assert votes["replace_periods"] == [("A", 1), ("C", 1)]
    assert votes["replace_all"] == [("A", 1), ("C", 1)]


def test_guard_counts_rows_not_ballots(spark, scratch):
    from pickrank.operators.pages import flatten_ballots
    ballots = spark.createDataFrame([("2024-05", "XP", []), ("2024-05", "BTG", [])],
                                    "period string, source string, items array<string>")
    store = PickStore.create(spark, os.path.join(scratch, "s"), picks_df(spark, BASE))
    assert ballots.count() == 2
    assert store.write(flatten_ballots(ballots), "replace_all") is False
    assert _bag(store.read()) == _bag(picks_df(spark, BASE))


def test_same_name_blocks_count_as_two_ballots(spark, scratch):
    pages = pages_df(spark, [page(1, SITE, "2024-05-10T00:00:00",
                                  ballot_html([("XP", ["VALE3"]), ("XP", ["VALE3", "PETR4"])]))])
    store = PickStore(spark, os.path.join(scratch, "s"))
    result = load.load_current_month(spark, pages, store, weights_df(spark, []), "2024-05-31 00:00:00")
    # One voter, two ballots: the panel is two, so nothing is unanimous.
    assert [tuple(r) for r in result.report.collect()] == [(1, "PETR4", 1, False, ""), (2, "VALE3", 1, False, "")]
    assert store.read().count() == 3


def test_period_read_prunes_partitions(spark, scratch):
    store = PickStore.create(spark, os.path.join(scratch, "s"), picks_df(spark, BASE))
    df = store.read_periods(["2024-02"])
    assert _bag(df) == _bag(picks_df(spark, [r for r in BASE if r[0] == "2024-02"]))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-02" in plan
    assert _bag(store.read_periods(["", " 2024-02"])) == _bag(picks_df(spark, [r for r in BASE if r[0] in ("", " 2024-02")]))


def test_current_month_is_always_fetched_again(spark):
    stored = picks_df(spark, [("2024-04", "XP", "A"), ("2024-05", "XP", "B")])
    got = sorted(r[0] for r in load.missing_periods(spark, stored, "2024-04", "2024-05-20 00:00:00").collect())
    assert got == ["2024-05"]


def test_plan_for_a_single_month(spark):
    pages = pages_df(spark, [page(1, SITE, "2023-01-05T00:00:00", ballot_html([("XP", ["A"])])),
                             page(2, SITE + "/historico/1/2023", "2023-01-06T00:00:00", ballot_html([("XP", ["A"])]),
                                  period="2023-01")])
    plan = load.backfill_plan(spark, picks_df(spark, []), pages, "2023-01", "2023-01-31 00:00:00").collect()
    assert [tuple(r) for r in plan] == [("2023-01", SITE, SITE + "/historico/1/2023", True)]
