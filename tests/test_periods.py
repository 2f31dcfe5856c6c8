import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pickrank import jobs
from pickrank.functions import periods

FLOOR = 2022


def python_int_parse(spec, as_of, floor=FLOOR):
    """Brute-force statement of the spec rules with Python's own ``int``."""
    if spec is None:
        return None, None
    if spec == "all":
        return f"{floor}-01", None

    def number(text):
        if "_" in text:
            raise ValueError(text)
        return int(text)

    try:
        if "-" in spec:
            parts = spec.split("-")
            if len(parts) != 2:
                return None, "bad_format"
            year, month = number(parts[0]), number(parts[1])
        else:
            year, month = number(spec), 1
    except ValueError:
        return None, "bad_format"
    if not 1 <= month <= 12:
        return None, "bad_month"
    if year < floor:
        return None, "too_early"
    if (year, month) > (as_of.year, as_of.month):
        return None, "future"
    return f"{year}-{month:02d}", None


def _parse_all(spark, specs, as_of):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(specs)], "i long, spec string")
    out = df.select("i", periods.parse_period(F.col("spec"), F.lit(as_of).cast("timestamp_ntz")).alias("p"))
    got = {r["i"]: (r["p"]["period"], r["p"]["error"]) for r in out.collect()}
    return [got[i] for i in range(len(specs))]


CASES = ["all", "2023", "2023-05", "abc", "abc-def", "2023-01-01", "2023-13", "2021-05", "2024-06",
         "ALL", " all", "", "-5", "2023--5", "05-2023", "2023-5", "2023-05\n", "２０２３", "٢٠٢٣-٠٥",
         "2_023", "2023​", "2023–05", "+2023", "2023-+5", "2023- 5", " 2024 ", "2023-0", "2028",
         "99999999999999999999999", "2023-99999999999999999999", None, "2024-05", "2024\t", "todos"]


def test_listed_cases(spark):
    as_of = dt.datetime(2024, 5, 15, 12, 0, 0)
    got = _parse_all(spark, CASES, as_of.strftime("%Y-%m-%d %H:%M:%S"))
    assert got == [python_int_parse(s, as_of) for s in CASES]
    named = dict(zip(CASES, got))
    assert named["all"] == ("2022-01", None) and named["2023"] == ("2023-01", None)
    assert named["2024-06"][1] == "future" and named["2021-05"][1] == "too_early"
    assert named["05-2023"][1] == "bad_month" and named["2023-13"][1] == "bad_month"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=list("0123456789-+_ a\n\t") + ["２", "٣", "​", "–", "　"],
                        max_size=9), min_size=1, max_size=30))
def test_random_specs_match_python_int(spark, specs):
    as_of = dt.datetime(2026, 3, 1)
    assert _parse_all(spark, specs, "2026-03-01 00:00:00") == [python_int_parse(s, as_of) for s in specs]


def test_request_table_matches_python_int(spark, data_dir):
    import pyarrow.parquet as pq
    for sf in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, sf)
        if not os.path.isdir(folder):
            continue
        rows = pq.read_table(f"{folder}/period_requests.parquet").to_pylist()
        want = {r["req_id"]: python_int_parse(r["spec"], r["requested_at"]) for r in rows}
        got = {r["req_id"]: (r["period"], r["error"]) for r in jobs.parse_period(spark, folder).collect()}
        assert got == want


def test_month_spine_crosses_year_end(spark, data_dir):
    import pyarrow.parquet as pq
    folder = os.path.join(data_dir, "sf0.01")
    rows = pq.read_table(f"{folder}/period_requests.parquet").to_pylist()
    want = set()
    for r in rows:
        start, _err = python_int_parse(r["spec"], r["requested_at"])
        if start is None:
            continue
        y, m = int(start[:4]), int(start[5:])
        while (y, m) <= (r["requested_at"].year, r["requested_at"].month):
            want.add((r["req_id"], f"{y:04d}-{m:02d}"))
            y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    got = {(r["req_id"], r["period"]) for r in jobs.month_spine(spark, folder).collect()}
    assert got == want
    assert any(p.endswith("-12") for _, p in got) and any(p.endswith("-01") for _, p in got)


def test_well_formed_and_archive_urls(spark):
    df = spark.createDataFrame([("2024-06",), ("2024-6",), ("2024-06\n",), ("2024-13",), ("",), (None,)], "p string")
    assert [r[0] for r in df.select(periods.is_well_formed(F.col("p"))).collect()] == [True, False, False, False,
                                                                                     False, False]
    urls = spark.createDataFrame([
        ("https://h/c/historico/3/2024",), ("https://h/c/historico/03/2024",), ("https://h/c//historico/3/2024",),
        ("https://h/c/historico/12/2023/",), ("https://h/c/",), ("https://h/c/historico/3/2024?x",)], "url string")
    got = [tuple(r) for r in urls.select(periods.url_base(F.col("url")), periods.archive_period(F.col("url"))).collect()]
    assert got == [("https://h/c", "2024-03"), ("https://h/c", None), ("https://h/c", None), ("https://h/c", None),
                   ("https://h/c", None), ("https://h/c", None)]
    built = spark.range(1).select(periods.archive_url(F.lit("https://h/c"), F.lit("2024-03"))).first()[0]
    assert built == "https://h/c/historico/3/2024"
