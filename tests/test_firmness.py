"""Forecasts without look-ahead, decisive brokers with ties, and news beside picks."""

import datetime as dt
import os
import random

from pickrank import jobs, schemas
from pickrank.operators import firmness, news
from tests.conftest import picks_df, weights_df


def test_forecasts_do_not_see_the_months_they_are_about(spark):
    rng = random.Random(3)
    months = [f"{2020 + m // 12}-{m % 12 + 1:02d}" for m in range(16)]
    rows = [(m, f"S{s}", f"I{int(rng.triangular(0, 40, 5)):02d}") for m in months for s in range(12) for _ in range(6)]
    forecast = lambda r: {(x.period, x["item"]): (x.score, x.in_top) for x in firmness.forecast_consensus(picks_df(spark, r), weights_df(spark, [])).collect()}
    whole = forecast(rows)
    assert {p for p, _ in whole} == {"2021-01", "2021-02", "2021-03", "2021-04", "2021-05"}
    assert all((known is None) == (p == "2021-05") and 0 <= score <= 1 for (p, _), (score, known) in whole.items())
    changed = forecast([r for r in rows if r[0] < "2021-03"] + [(m, "S1", "new") for m in ("2021-03", "2021-04")])
    assert {k: v[0] for k, v in changed.items() if k[0] <= "2021-03"} == {k: v[0] for k, v in whole.items() if k[0] <= "2021-03"}


def test_forecasts_beat_the_last_top_ten(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    rows = [r for r in jobs.forecast_consensus(spark, folder).collect() if r.in_top is not None]
    tops = {(r.period, r["item"]) for r in jobs.top_items(spark, folder).collect()}
    months = sorted({p for p, _ in tops if p})
    before = dict(zip(months[1:], months, strict=False))
    error = lambda score: sum((score(r) - r.in_top) ** 2 for r in rows) / len(rows)
    assert len(rows) > 1000 and error(lambda r: r.score) < error(lambda r: (before[r.period], r["item"]) in tops)


def test_a_decisive_broker_of_a_small_month(spark):
    rows = [("m", "A", "x"), ("m", "A", "y"), ("m", "B", "y"), ("m", "B", "z"), ("m", None, "x"), ("m", "C", None), (None, "A", "x")]
    got = {tuple(r) for r in firmness.decisive_brokers(picks_df(spark, rows), weights_df(spark, [("z", 5)]), k=2).collect()}
    # With all lists y and z lead. Without B, y and x do; without A or C nothing changes. The unnamed month loses x without A.
    assert got == {("m", "B", "z", "keeps_in", 1), ("m", "B", "x", "keeps_out", 1), (None, "A", "x", "keeps_in", 1)}


def test_news_beside_picks(spark):
    at = dt.datetime(2023, 12, 5)
    pages = spark.createDataFrame([(1, "u", at, 200, "h"), (2, "u", at, 200, "h"), (3, "u", at, 500, "h")], schemas.ARTICLE_PAGES)
    tags = spark.createDataFrame([(1, "acme corretora", [" aa1", "AA1", "BB1", "", None]), (2, None, ["AA1"]), (3, None, ["AA1"]), (9, None, None)], schemas.ARTICLE_TAGS)
    picks = picks_df(spark, [("2023-12", "Acme Corretora", "AA1"), ("2023-12", "Other", "aa1 "), ("2023-12", None, "BB1")])
    got = {tuple(r) for r in news.link_news(pages, tags, picks).collect()}
    assert got == {(1, "AA1", "2023-12", 2, None, "Acme Corretora", True), (1, "BB1", "2023-12", 0, None, "Acme Corretora", False), (2, "AA1", "2023-12", 2, None, None, None)}
