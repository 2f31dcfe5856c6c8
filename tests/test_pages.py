from pickrank.operators import pages as P
from tests.pages_fixture import OTHER, SITE, ballot_html, page, pages_df


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_quarantine_reasons(spark):
    body = ('<html><body>'
            '<div class="bx-corretoras" data-name="A"><tbody></tbody></div>'
            '<div class="bx-corretoras"><tbody><tr><td>1</td><td>X1</td></tr></tbody></div>'
            '<div class="bx-corretoras" data-name=" "><tbody><tr><td>1</td><td>X2</td></tr></tbody></div>'
            '<div class="bx-corretoras" data-name="B"><tbody><tr><td>1</td><td>X3</td></tr></tbody></div>'
            '<div class="bx-corretoras" data-name="B"><tbody><tr><td>1</td><td>X4</td></tr></tbody></div>'
            '</body></html>').encode()
    df = pages_df(spark, [page(1, SITE, "2024-01-02T00:00:00", body)])
    assert _rows(P.ballot_quarantine(df), "block", "source", "reason") == [
        (1, "A", "no_items"), (2, "Desconhecida", "no_name"), (3, "", "empty_name"), (5, "B", "repeated_name")]
    assert _rows(P.extract_ballots(df), "block", "source") == [(2, "Desconhecida"), (3, ""), (4, "B"), (5, "B")]


def test_identical_bodies_parse_once_but_count_per_page(spark):
    body = ballot_html([("XP", ["PETR4"])])
    df = pages_df(spark, [page(i, SITE, f"2024-01-0{i}T00:00:00", body) for i in range(1, 4)]
                  + [page(9, SITE, "2024-01-09T00:00:00", None, status=None)])
    assert _rows(P.extract_ballots(df), "page_id", "source") == [(1, "XP"), (2, "XP"), (3, "XP")]


def test_charsets(spark):
    latin = "<html><head><meta charset='ISO-8859-1'></head><body>\xe7</body></html>".encode("latin-1")
    df = pages_df(spark, [page(1, SITE, "2024-01-01T00:00:00", latin),
                          page(2, SITE, "2024-01-01T00:00:00", b"<p>\xff</p>"),
                          page(3, SITE, "2024-01-01T00:00:00", b""),
                          page(4, SITE, "2024-01-01T00:00:00", None, status=500)])
    assert _rows(P.page_charsets(df), "page_id", "charset", "invalid") == [
        (1, "iso-8859-1", False), (2, "utf-8", True), (3, "utf-8", False)]


def test_snapshot_scan_takes_latest_success_in_month(spark):
    old = ballot_html([("XP", ["OLD3"])])
    new = ballot_html([("XP", ["NEW3"]), ("BTG", ["NEW4"])])
    df = pages_df(spark, [
        page(1, SITE, "2024-05-02T00:00:00", old),
        page(2, SITE + "/", "2024-05-20T00:00:00", new),
        page(3, SITE, "2024-05-25T00:00:00", None, status=503),
        page(4, SITE, "2024-06-01T00:00:00", old),
        page(5, OTHER, "2024-05-03T00:00:00", ballot_html([])),
        page(6, SITE + "/historico/5/2024", "2024-05-04T00:00:00", old, period="2024-05"),
    ])
    got = _rows(P.snapshot_ballot_scan(df, "2024-05-31 23:00:00"), "period", "url", "page_id", "source", "items")
    assert got == [("2024-05", SITE, 2, "BTG", ["NEW4"]), ("2024-05", SITE, 2, "XP", ["NEW3"])]


def test_history_scan_uses_exact_archive_urls(spark):
    b1, b2 = ballot_html([("XP", ["A1"])]), ballot_html([("XP", ["A2"])])
    df = pages_df(spark, [
        page(1, SITE + "/historico/1/2023", "2023-02-01T00:00:00", b1, period="2023-01"),
        page(2, SITE + "/historico/1/2023", "2023-03-01T00:00:00", b2, period="2023-01"),
        page(3, SITE + "/historico/01/2023", "2023-03-01T00:00:00", b1, period="2023-01"),
        page(4, SITE + "/historico/2/2023", "2023-03-01T00:00:00", None, status=404, period="2023-02"),
        page(5, SITE + "/historico/3/2023", "2023-04-01T00:00:00", ballot_html([]), period="2023-03"),
        page(6, OTHER + "/historico/12/2022", "2023-01-05T00:00:00", b1, period="2022-12"),
        page(7, SITE + "/historico/1/2021", "2023-03-01T00:00:00", b1, period="2021-01"),
    ])
    got = _rows(P.history_ballot_scan(df, "2022-01", "2023-12-31 00:00:00"), "period", "page_id", "items")
    assert got == [("2022-12", 6, ["A1"]), ("2023-01", 2, ["A2"])]
    retry = _rows(P.retry_months(df), "url", "period", "attempts", "last_status")
    assert retry == [(SITE + "/historico/2/2023", "2023-02", 1, 404), (SITE + "/historico/3/2023", "2023-03", 1, 200)]


def test_url_normalisation_queries(spark):
    body = ballot_html([("XP", ["A1"])])
    df = pages_df(spark, [
        page(1, SITE, "2024-01-01T00:00:00", body),
        page(2, SITE + "/", "2024-02-01T00:00:00", body + b" "),
        page(3, SITE + "//", "2024-03-01T00:00:00", None, status=429),
        page(4, OTHER, "2024-03-01T00:00:00", None, status=None),
    ])
    latest = _rows(P.latest_page_fetch(df), "url", "page_id", "attempts", "successes")
    assert latest == [(SITE, 2, 3, 2)]
    rev = _rows(P.page_revisions(df), "url", "fetches", "distinct_bodies", "revised")
    assert rev == [(SITE, 2, 2, True)]
    health = _rows(P.fetch_health(df), "host", "fetch_period", "fetches", "ok", "failed", "no_response")
    assert health == [("www.site-a.example", "2024-01", 1, 1, 0, 0), ("www.site-a.example", "2024-02", 1, 1, 0, 0),
                      ("www.site-a.example", "2024-03", 1, 0, 1, 0), ("www.site-b.example", "2024-03", 1, 0, 0, 1)]


def test_stored_vs_page_diff(spark):
    from tests.conftest import picks_df
    ballots = spark.createDataFrame(
        [("2023-01", "u", 1, 1, "A", ["x", "y"]), ("2023-01", "u", 1, 2, "B", ["x"]),
         ("2023-01", "u2", 2, 1, "A", ["y"]), ("2023-01", "u", 1, 3, "D", ["q"])],
        "period string, url string, page_id long, block long, source string, items array<string>")
    stored = picks_df(spark, [("2023-01", "A", "x"), ("2023-01", "A", "y"), ("2023-01", "B", "z"),
                              ("2023-01", "C", "x"), ("2023-02", "A", "x"), ("2023-01", None, "x")])
    got = _rows(P.stored_vs_page_diff(stored, ballots), "source", "status", "n_page", "n_store")
    assert got == [("A", "same", 2, 2), ("B", "changed", 1, 1), ("C", "store_only", 0, 1), ("D", "page_only", 1, 0)]


def test_extraction_writes_ballots_beside_quarantine(spark, scratch):
    import os
    body = ('<div class="bx-corretoras" data-name="A"><tbody><tr><td>1</td><td>X</td></tr></tbody></div>'
            '<div class="bx-corretoras" data-name="A"><tbody><tr><td>1</td><td>Y</td></tr></tbody></div>').encode()
    df = pages_df(spark, [page(1, SITE, "2024-01-02T00:00:00", body)])
    ballots, quarantine = P.write_extraction(df, os.path.join(scratch, "x"))
    assert _rows(ballots, "block", "items") == [(1, ["X"]), (2, ["Y"])]
    assert _rows(quarantine, "block", "reason") == [(2, "repeated_name")]


def test_rendered_store_round_trips_through_extraction(spark, data_dir):
    import html as std_html
    import os

    import pyarrow.parquet as pq

    rows = pq.read_table(os.path.join(data_dir, "sf0.01", "broker_picks.parquet")).to_pylist()
    lists = {}
    for r in rows:
        if r["period"] and r["source"] is not None and r["item"] is not None:
            lists.setdefault(r["period"], {}).setdefault(r["source"], []).append(r["item"])
    page_rows, expected = [], set()
    for n, (period, by_source) in enumerate(sorted(lists.items()), start=1):
        blocks = []
        for b, (source, items) in enumerate(by_source.items(), start=1):
            cells = "".join(f"<tr><td>{i}</td><td>{std_html.escape(t)}</td></tr>" for i, t in enumerate(items))
            blocks.append(f'<div class="bx-corretoras" data-name="{std_html.escape(source)}">'
                          f"<table><tbody>{cells}</tbody></table></div>")
            kept = [t.strip() for t in items if t.strip()]
            if kept:
                expected.add((n, b, source.strip(), tuple(kept)))
        body = ('<html><head><meta charset="utf-8"></head><body>' + "".join(blocks) + "</body></html>").encode()
        page_rows.append(page(n, f"{SITE}/historico/1/2000", "2024-01-01T00:00:00", body))
    got = {(r["page_id"], r["block"], r["source"], tuple(r["items"])) for r in P.extract_ballots(pages_df(spark, page_rows)).collect()}
    assert got == expected and len(expected) > 500


def test_pages_spread_by_size(spark):
    def tasks(n):
        body = "CAST(array_join(transform(sequence(1, 500), x -> sha2(CAST(1000 * id + x AS STRING), 256)), '') AS BINARY) AS body"
        return P.spread_pages(spark.range(0, n, 1, 1).selectExpr("id AS page_id", body)).rdd.getNumPartitions()
    assert tasks(10) < tasks(500)


def test_an_odd_page_does_not_stop_the_others(spark):
    good = ballot_html([("Norte", ["QZLA4"])])
    rows = [page(1, SITE, "2024-05-10T00:00:00", good), page(2, SITE, "2024-05-10T00:00:00", b'<meta charset="hex">' + good),
            page(3, SITE, "2024-05-10T00:00:00", b"<![foo]>" + good)]
    assert sorted((r.page_id, r.source, r["items"]) for r in P.extract_ballots(pages_df(spark, rows)).collect()) == [
        (i, "Norte", ["QZLA4"]) for i in (1, 2, 3)]
    assert P.page_charsets(pages_df(spark, rows)).count() == 3


def test_pages_are_handed_over_in_small_groups_and_parsed_once(spark, capsys):
    P.page_charsets(pages_df(spark, [page(1, SITE, "2024-05-10T00:00:00", b"<p>")])).where("invalid").explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "MapInArrow" not in plan
