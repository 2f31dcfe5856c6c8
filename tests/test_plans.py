"""Plan checks: no job multiplies relations, and Python runs only where it must."""

import os

import pytest

from pickrank import jobs

# Jobs that need Python inside tasks: HTML parsing, and folding names and their Unicode forms.
PYTHON_JOBS = {"extract_ballots", "ballot_quarantine", "page_charsets", "retry_months", "snapshot_ballot_scan",
               "history_ballot_scan", "flatten_ballots", "stored_vs_page_diff", "extract_main_text",
               "ingest_article_text", "source_name_variants", "write_picks_append", "write_picks_replace_all",
               "write_picks_replace_periods", "empty_batch_guard", "load_current_month", "backfill_history",
               "stream_ballot_ingest", "point_in_time_consensus", "ballot_versions", "strip_site_template",
               "resolve_broker_names", "link_news_to_picks"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == "pickrank.jobs")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert not any(node in plan for node in PAIR_NODES), plan
    if name not in PYTHON_JOBS:
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.roster(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<period:string,source:string>" in plan
    plan = _plan(jobs.fetch_health(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<url:string,fetched_at:timestamp_ntz,status:int,body:binary>" in plan
