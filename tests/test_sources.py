import os

from pickrank import jobs
from pickrank.functions.sql import register_sql_functions
from pickrank.operators import pages as P
from pickrank.sources.page_files import read_page_files
from tests.pages_fixture import SITE, ballot_html, page, pages_df


def test_ballot_blocks_table_function(spark):
    register_sql_functions(spark)
    df = pages_df(spark, [page(1, SITE, "2024-01-01T00:00:00", ballot_html([("XP", ["A", "B"]), ("Y", [])])),
                          page(2, SITE, "2024-01-02T00:00:00", None, status=500)])
    df.createOrReplaceTempView("test_pages")
    rows = spark.sql("SELECT p.page_id, b.block, b.source, b.items FROM test_pages p, "
                     "LATERAL ballot_blocks(p.body) b").collect()
    assert [tuple(r) for r in rows] == [(1, 1, "XP", ["A", "B"])]
    assert [tuple(r) for r in P.extract_ballots(df).collect()] == [(1, 1, "XP", ["A", "B"])]


def test_page_files(spark, scratch):
    site = os.path.join(scratch, "site")
    os.makedirs(os.path.join(site, "carteira-recomendada", "historico", "3"))
    with open(os.path.join(site, "carteira-recomendada", "historico", "3", "2024.html"), "wb") as f:
        f.write(ballot_html([("XP", ["AB3"])]))
    with open(os.path.join(site, "carteira-recomendada.html"), "wb") as f:
        f.write(b"<p>no blocks</p>")
    df = read_page_files(spark, site, "https://www.site.example")
    got = sorted((r["url"], r["period"], r["status"]) for r in df.collect())
    assert got == [("https://www.site.example/carteira-recomendada", None, 200),
                   ("https://www.site.example/carteira-recomendada/historico/3/2024", "2024-03", 200)]
    scan = P.history_ballot_scan(df, "2022-01", "2026-12-31 00:00:00").collect()
    assert [(r["period"], r["source"], r["items"]) for r in scan] == [("2024-03", "XP", ["AB3"])]


def test_stored_periods_of_missing_table(spark, scratch):
    assert jobs.stored_periods(spark, scratch).collect() == []


def test_main_text_sql_function(spark):
    register_sql_functions(spark)
    # A made-up article page.
    spark.createDataFrame([(1, "<html><body><nav>menu</nav><article><p>Body text.</p></article></body></html>"),
                           (2, None)], "page_id long, html string").createOrReplaceTempView("test_articles")
    rows = spark.sql("SELECT page_id, main_text(html) AS t FROM test_articles ORDER BY page_id").collect()
    assert [(r["page_id"], r["t"]) for r in rows] == [(1, "Body text."), (2, None)]


def test_zoned_timestamps_read_as_utc_wall_clock(spark, scratch):
    import datetime as dt

    from pickrank.sources.tables import read_period_requests
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        instant = dt.datetime(2024, 2, 1, 1, 30, tzinfo=dt.timezone.utc)
        zoned = spark.createDataFrame([(1, "2024", instant)], "req_id long, spec string, requested_at timestamp")
        zoned.write.parquet(os.path.join(scratch, "period_requests.parquet"))
        got = read_period_requests(spark, scratch).first()["requested_at"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dt.datetime(2024, 2, 1, 1, 30)


def test_views_over_a_missing_store_are_empty_with_columns(spark, scratch):
    from pickrank.sources.store import PickStore
    from pickrank.sources.views import register_views
    from tests.conftest import weights_df
    counts = {r["name"]: r["n_rows"] for r in
              register_views(spark, PickStore(spark, os.path.join(scratch, "none")).read(),
                             weights_df(spark, [("A", 1)])).collect()}
    assert counts == {"picks": 0, "weights": 1, "ledger": 0, "roster": 0, "top_items": 0, "changes": 0}
    assert spark.table("top_items").columns == ["period", "rank", "item", "votes", "weight"]
    assert spark.table("changes").columns == ["period", "source", "item", "status"]
    assert spark.table("roster").columns == ["period", "n_sources", "sources"]


def test_weight_history_resolves_late_and_repeated_deliveries(spark):
    import datetime as dt

    from pickrank import schemas
    from pickrank.operators.weights import weight_history
    t = dt.datetime
    feed = spark.createDataFrame([
        (1, "A", 100, t(2024, 1, 10)), (2, "A", 300, t(2024, 1, 20)),
        (3, "A", 200, t(2024, 1, 15)),        # delivered late, older instant: not the latest
        (4, "A", 300, t(2024, 1, 20)),        # redelivery of feed 2
        (5, "A", -1, t(2024, 1, 31)), (6, "A", None, t(2024, 1, 31)), (7, None, 50, t(2024, 1, 5)),
        (8, "B", 70, t(2024, 2, 1)), (9, "B", 80, t(2024, 2, 1)),
    ], schemas.VOLUME_FEED)
    got = sorted(tuple(r) for r in weight_history(feed).collect())
    assert got == [("A", "2024-01", 300, 3), ("B", "2024-02", 80, 2)]
