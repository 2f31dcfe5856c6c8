from pickrank.operators import history
from tests.conftest import EDGE_PICKS, picks_df


def test_ledger_and_roster(spark):
    picks = picks_df(spark, EDGE_PICKS)
    assert history.ledger(picks).count() == 12
    rosters = {r["period"]: (r["n_sources"], r["sources"]) for r in history.roster(picks).collect()}
    assert rosters == {"2024-01": (3, ["A", "B", "C"]), "2024-02": (1, ["A"]), "2024-03": (2, ["A", "B"])}


def test_ledger_order(spark):
    picks = picks_df(spark, [("2024-01", "B", "x"), (None, "A", "x"), ("2024-02", None, "y"), ("2024-02", "A", None)])
    got = [tuple(r) for r in history.ledger(picks).collect()]
    assert got == [("2024-02", "A", None), ("2024-02", None, "y"), ("2024-01", "B", "x"), (None, "A", "x")]


def test_edge_fixture_changes(spark):
    got = {}
    for r in history.changes(picks_df(spark, EDGE_PICKS)).collect():
        got.setdefault((r["period"], r["source"], r["status"]), []).append(r["item"])
    got = {k: sorted(v) for k, v in got.items()}
    a, k, d = history.ADDED, history.KEPT, history.DROPPED
    assert got == {
        ("2024-01", "A", a): ["x", "y"], ("2024-01", "B", a): ["y", "z"], ("2024-01", "C", a): ["w", "y"],
        ("2024-02", "A", a): ["z"], ("2024-02", "A", k): ["y"], ("2024-02", "A", d): ["x"],
        ("2024-03", "A", k): ["z"], ("2024-03", "A", d): ["y"],
        ("2024-03", "B", a): ["x"], ("2024-03", "B", k): ["z"], ("2024-03", "B", d): ["y"],
    }
    assert sum(len(v) for v in got.values()) == 14


def test_status_text_is_composed(spark):
    import unicodedata
    for s in (history.KEPT, history.DROPPED):
        assert unicodedata.normalize("NFC", s) == s


def test_change_counts_are_consistent(spark):
    picks = picks_df(spark, EDGE_PICKS + [("2024-02", None, "q"), ("2024-03", None, "r"), (None, "A", "z")])
    counts = {(r["period"], r["source"]): r for r in history.source_change_counts(picks).collect()}
    for r in history.previous_baskets(picks).collect():
        c = counts[(r["period"], r["source"])]
        assert c["added"] + c["kept"] == len(r["items"])
        assert c["kept"] + c["dropped"] == len(r["prev_items"])
    # The NULL source is one broker of its own; a NULL period sorts last.
    prev = {(r["period"], r["source"]): r["prev_period"] for r in history.previous_baskets(picks).collect()}
    assert prev[("2024-03", None)] == "2024-02"
    assert prev[(None, "A")] == "2024-03"


def test_filter_after_history(spark):
    picks = picks_df(spark, EDGE_PICKS)
    rows = history.changes_for_status_month(picks, history.DROPPED, "2024-03").collect()
    assert sorted((r["source"], r["item"]) for r in rows) == [("A", "y"), ("B", "y")]


def test_turnover(spark):
    rows = {r["period"]: r for r in history.turnover_by_period(picks_df(spark, EDGE_PICKS)).collect()}
    assert rows["2024-01"]["turnover"] is None
    assert rows["2024-02"]["turnover"] == 0.5
    assert (rows["2024-03"]["n_sources"], rows["2024-03"]["n_returning"]) == (2, 2)
    assert rows["2024-03"]["turnover"] == 0.5
