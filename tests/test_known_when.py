"""Consensus without look-ahead and list versions, against plain Python over made-up pages."""

import collections
import datetime as dt
import random

import pytest

from pickrank import schemas
from pickrank.operators import point_in_time
from tests.pages_fixture import OTHER, SITE, ballot_html, page, pages_df


def _made_up(seed, n=60):
    """Fetches of two sites over three months, with their blocks: lists come, change, vanish and return."""
    rng, rows, shown = random.Random(seed), [], {}
    for i in range(n):
        site, at = rng.choice([SITE, OTHER]), dt.datetime(2024, rng.randint(1, 3), rng.randint(1, 28), rng.randint(0, 3))
        asked = rng.choice([None, None, (at.year, at.month), (2024, 1), (2023, 12)])
        url = site + rng.choice(["", "/"]) if asked is None else f"{site}/historico/{asked[1]}/{asked[0]}"
        blocks = [(f"B{b}", rng.sample(["AA1", "BB1", "CC1"], rng.randint(1, 2))) for b in range(3) if rng.random() < 0.7]
        status = 200 if rng.random() < 0.9 else 503
        rows.append(page(i, url, at.isoformat(), ballot_html(blocks), status, asked and f"{asked[0]}-{asked[1]:02d}"))
        shown[i] = (site, url.rstrip("/"), asked, at, blocks if status == 200 else None)
    return rows, shown


def _expected_consensus(shown, feed):
    latest = {}
    for i, (site, _, asked, at, blocks) in shown.items():
        if blocks is not None and asked in (None, (at.year, at.month)):
            key = (f"{at:%Y-%m}", site)
            latest[key] = max(latest.get(key, (dt.datetime.min, 0, [])), (at, i, blocks), key=lambda x: x[:2])
    votes = collections.defaultdict(set)
    for (month, _), (_, _, blocks) in latest.items():
        for source, items in blocks:
            for item in items:
                votes[month, item].add(source)
    out = collections.defaultdict(list)
    for (month, item), sources in votes.items():
        seen = [(at, w) for _, x, w, at in feed if x == item and w is not None and w >= 0 and f"{at:%Y-%m}" <= month]
        out[month].append((-len(sources), -max(seen)[1] if seen else 0, item))
    return {(m, k, item, -v, -w) for m, rows in out.items() for k, (v, w, item) in enumerate(sorted(rows), 1)}


def _feed(seed):
    rng = random.Random(seed)
    return [(i, rng.choice(["AA1", "BB1", "CC1", None]), rng.choice([None, -1, 5, 7, 9]), dt.datetime(2024, rng.randint(1, 4), rng.randint(1, 28))) for i in range(40)]


def test_later_fetches_and_volumes_change_no_earlier_month(spark):
    rows, shown = _made_up(3)
    feed = _feed(3)
    run = lambda r, f: {tuple(x) for x in point_in_time.point_in_time_consensus(pages_df(spark, r), spark.createDataFrame(f, schemas.VOLUME_FEED)).collect()}
    whole = run(rows, feed)
    assert whole == _expected_consensus(shown, feed) and {r[0] for r in whole} == {"2024-01", "2024-02", "2024-03"}
    march = dt.datetime(2024, 3, 1)
    known = run([r for r in rows if r[3] < march], [f for f in feed if f[3] < march])
    assert known == {r for r in whole if r[0] < "2024-03"}


def test_a_list_that_returns_is_a_new_version(spark):
    shows = [[("A", ["X1"])], [("B", ["Y1"])], [], [("A", ["X1"])]]
    rows = [page(i, SITE, f"2024-01-0{i + 1}T00:00:00", ballot_html(blocks)) for i, blocks in enumerate(shows)]
    got = {(r.source, r.version, r.n_pages, r.latest) for r in point_in_time.ballot_versions(pages_df(spark, rows)).collect()}
    assert got == {("A", 1, 1, False), ("A", 2, 1, True), ("B", 1, 1, False)}
