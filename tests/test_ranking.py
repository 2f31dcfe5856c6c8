import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pickrank.operators import ranking
from tests.conftest import EDGE_PICKS, EDGE_WEIGHTS, picks_df, weights_df


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_edge_fixture_ranking(spark):
    top = ranking.top_items(picks_df(spark, EDGE_PICKS), weights_df(spark, EDGE_WEIGHTS))
    got = sorted(_rows(top, "period", "rank", "item", "votes", "weight"))
    assert got == [
        ("2024-01", 1, "y", 3, 100), ("2024-01", 2, "z", 1, 900), ("2024-01", 3, "w", 1, 0),
        ("2024-01", 4, "x", 1, 0),
        ("2024-02", 1, "z", 1, 900), ("2024-02", 2, "y", 1, 100),
        ("2024-03", 1, "z", 2, 900), ("2024-03", 2, "x", 1, 0),
    ]


def test_edge_fixture_unanimity(spark):
    picks = picks_df(spark, EDGE_PICKS)
    got = sorted(_rows(ranking.unanimous_items(picks, weights_df(spark, EDGE_WEIGHTS)), "period", "item"))
    assert got == [("2024-01", "y"), ("2024-02", "y"), ("2024-02", "z"), ("2024-03", "z")]


def test_lookup_of_one_month_or_all(spark):
    rows = [("2021-03", "Norte", "QZLA4"), ("2021-03", "Serra Azul", "QMNB3"), ("2021-03", "Norte", "QMNB3"), ("2021-05", "Norte", "QZLA4")]
    picks, none = picks_df(spark, rows), weights_df(spark, [])
    assert _rows(ranking.consensus(picks, none, "2021-03"), "item", "votes") == [("QMNB3", 2), ("QZLA4", 1)]
    assert ranking.consensus_table(picks, none, "2021-03").to_pydict() == {"item": ["QMNB3", "QZLA4"], "votes": [2, 1], "weight": [0, 0]}
    assert _rows(ranking.consensus(picks, none), "item", "votes") == [("QZLA4", 1), ("QMNB3", 2), ("QZLA4", 1)]
    assert ranking.consensus(picks_df(spark, []), none).count() == 0


def test_rank_follows_the_volume_of_the_month(spark):
    picks = picks_df(spark, [(m, "Norte", i) for m in ("2024-01", "2024-02") for i in ("a", "b")] + [(None, "Norte", "a"), ("2024-01", "Norte", None)])
    feed = spark.createDataFrame([("a", 9, "2024-01-05"), ("a", 1, "2024-02-01"), ("b", 5, "2024-01-31"), ("b", 5, "2024-02-02"),
                                  ("b", -1, "2024-02-03"), ("b", None, "2024-02-04"), (None, 99, "2024-01-01")], "item string, weight long, at string"
                                 ).selectExpr("item", "weight", "CAST(at AS timestamp_ntz) AS observed_at")
    got = sorted(_rows(ranking.rank_items_by_month_volume(picks, feed), "period", "rank", "item", "weight"), key=repr)
    assert got == sorted([("2024-01", 1, "a", 9), ("2024-01", 2, "b", 5), ("2024-01", 3, None, 0), ("2024-02", 1, "b", 5),
                          ("2024-02", 2, "a", 1), (None, 1, "a", 0)], key=repr)


def test_tie_audit_ranks_no_month_beyond_its_top(spark):
    plan = ranking.top_tie_audit(picks_df(spark, EDGE_PICKS), weights_df(spark, []))._jdf.queryExecution().toString()
    assert plan.split("== Physical Plan ==")[1].count("WindowGroupLimit") >= plan.split("== Physical Plan ==")[1].count("Window [") > 0


def test_hard_cut_at_rank_ten(spark):
    # Twelve items all tied on one vote and no weight: item text decides.
    rows = [("2024-01", "A", f"I{i:02d}") for i in range(12)]
    top = ranking.top_items(picks_df(spark, rows), weights_df(spark, []))
    assert sorted(r["item"] for r in top.collect()) == [f"I{i:02d}" for i in range(10)]
    audit = ranking.top_tie_audit(picks_df(spark, rows), weights_df(spark, [])).collect()[0]
    assert (audit["n_top"], audit["tied_rows"], audit["zero_weight_rows"], audit["cut_ties"]) == (10, 10, 10, 2)


def test_nulls_and_repeated_weights(spark):
    rows = [("2024-01", None, "a"), ("2024-01", "S", None), ("2024-01", "S", "a"), (None, "S", "b")]
    weights = weights_df(spark, [("a", 5), ("a", 7), ("a", None), (None, 9), ("b", None)])
    got = sorted(_rows(ranking.weighted_votes(picks_df(spark, rows), weights), "period", "item", "votes", "weight"),
                 key=repr)
    assert got == sorted([("2024-01", "a", 1, 7), ("2024-01", None, 1, 0), (None, "b", 1, 0)], key=repr)
    clean = sorted(_rows(ranking.clean_weights(weights), "item", "weight"), key=repr)
    assert clean == [("a", 7), ("b", None)]


def test_only_null_sources_vote_zero(spark):
    rows = [("2024-01", None, "a"), ("2024-01", None, "a")]
    got = _rows(ranking.tally_votes(picks_df(spark, rows)), "period", "item", "votes")
    assert got == [("2024-01", "a", 0)]
    panel = ranking.panel_sizes(picks_df(spark, rows))
    flagged = ranking.flag_unanimous(ranking.top_items(picks_df(spark, rows), weights_df(spark, [])), panel)
    assert [r["unanimous"] for r in flagged.collect()] == [False]


def test_report_columns(spark):
    picks = picks_df(spark, [("2024-06", "A", "VALE3")])
    report = ranking.consensus_report(picks, weights_df(spark, [("VALE3", 1500000000)]), "2024-06").collect()
    assert [tuple(r) for r in report] == [(1, "VALE3", 1, True, "R$ 1.500.000.000,00")]


def test_brl_text(spark):
    w = weights_df(spark, [("a", 1500000000), ("b", 999), ("c", 5), ("d", 1000), ("e", 0), ("f", -1), ("g", None)])
    got = dict(_rows(ranking.format_volume_brl(w), "item", "weight_text"))
    assert got == {"a": "R$ 1.500.000.000,00", "b": "R$ 999,00", "c": "R$ 5,00", "d": "R$ 1.000,00",
                   "e": "", "f": "", "g": ""}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["2024-01", "2024-02", None]), st.sampled_from(["A", "B", "C", None]),
                          st.sampled_from(["x", "y", "z", None])), min_size=1, max_size=25),
       st.integers(min_value=0, max_value=1000))
def test_repeating_or_shuffling_picks_changes_no_votes(spark, rows, seed):
    shuffled = rows + rows[: len(rows) // 2]
    random.Random(seed).shuffle(shuffled)
    a = sorted(_rows(ranking.tally_votes(picks_df(spark, rows)), "period", "item", "votes"), key=repr)
    b = sorted(_rows(ranking.tally_votes(picks_df(spark, shuffled)), "period", "item", "votes"), key=repr)
    assert a == b
    ranks = ranking.rank_items(picks_df(spark, rows), weights_df(spark, []))
    per = {}
    for r in ranks.collect():
        per.setdefault(r["period"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in per.values())


def test_month_filter_reaches_scan(spark, data_dir):
    from pickrank.sources.tables import read_picks, read_weights
    base = f"{data_dir}/sf0.001"
    df = ranking.consensus(read_picks(spark, base), read_weights(spark, base), "2024-06")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(period), EqualTo(period,2024-06)]" in plan


def test_top_k_plans_window_group_limit(spark, data_dir):
    from pickrank.sources.tables import read_picks, read_weights
    base = f"{data_dir}/sf0.001"
    df = ranking.top_items(read_picks(spark, base), read_weights(spark, base))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None


def test_consensus_arrow_hand_off(spark):
    picks = picks_df(spark, EDGE_PICKS)
    table = ranking.consensus_table(picks, weights_df(spark, EDGE_WEIGHTS), "2024-01")
    assert table.column_names == ["item", "votes", "weight"]
    assert table.column("item").to_pylist() == ["y", "z", "w", "x"]
