"""Repairing the store, revising months, the streamed lookup, pairs, names and site templates."""

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from pickrank import schemas
from pickrank.operators import articles, history, names, pairs
from pickrank.plans import repair, revise
from pickrank.sources.store import PickStore
from pickrank.streaming import weights as streams
from tests.conftest import picks_df, weights_df


def _random_picks(rng, n=250, months=6):
    period = lambda: rng.choice([f"2024-{m:02d}" for m in range(1, months + 1)] * 5 + ["", None])
    return [(period(), rng.choice(["A", "B", "C", "D", None]), rng.choice(["x", "y", "z", "w", None])) for _ in range(n)]


def test_repair_adds_up_and_a_second_repair_changes_nothing(spark, scratch):
    rows = _random_picks(random.Random(1)) + [("2024-01", "Zé", " ab1\t"), ("2024-01", "Zé", "AB1"), ("2024-01", "A", "  "), ("2024-13", None, None)] * 2
    first = repair.repair_store(spark, picks_df(spark, rows), os.path.join(scratch, "a"))
    merged = {tuple(r) for r in first.merged.collect()}
    assert ("2024-01", "Zé", "AB1", 4) in merged and sum(r[3] for r in merged) + first.set_aside.count() == len(rows)
    assert {r.reason for r in first.set_aside.where("period = '2024-13'").collect()} == {"bad_period"}
    assert first.set_aside.where("reason = 'no_item' AND item = '  '").count() == 2
    again = repair.repair_store(spark, first.store.read(), os.path.join(scratch, "b"))
    assert {tuple(r) for r in again.merged.collect()} == {(*r[:3], 1) for r in merged} and again.set_aside.isEmpty()


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_changes_after_a_revision_equal_a_full_computation(spark, scratch, seed):
    rng = random.Random(seed)
    before, revised = _random_picks(rng), rng.sample([f"2024-{m:02d}" for m in range(1, 9)], 2)
    after = [r for r in before if r[0] not in revised] + [(m, s, i) for m in revised for s in "ABE" for i in "xyv" if rng.random() < 0.4 and m != "2024-01"]
    table = revise.ChangeTable(spark, os.path.join(scratch, "changes"))
    table.create(history.changes(picks_df(spark, before)))
    months = spark.createDataFrame([(m,) for m in revised], "period string")
    difference = revise.changes_difference(picks_df(spark, before), picks_df(spark, after), months)
    table.apply(difference)
    want = sorted(map(repr, history.changes(picks_df(spark, after)).collect()))
    assert sorted(map(repr, table.read().collect())) == want and not difference.isEmpty()
    assert revise.changes_difference(picks_df(spark, after), picks_df(spark, after), months).isEmpty()


def test_current_weights_whatever_the_order_and_after_stops(spark, scratch, monkeypatch):
    rng = random.Random(5)
    feed = [(i, rng.choice(["A", "B", "C", "N", None]), rng.choice([None, -1, 3, 4, 5]), dt.datetime(2024, 1, rng.randint(1, 9))) for i in range(80)]
    feed += [(100 + i, *r[1:]) for i, r in enumerate(feed[:20])]
    lookup = weights_df(spark, [("A", 99), ("Z", 7), ("Z", 8), ("Q", None), (None, 1)])
    best = {}
    for _, item, weight, at in feed:
        if item and weight is not None and weight >= 0:
            best[item] = max(best.get(item, (at, weight)), (at, weight))
    want = {(i, w, at) for i, (at, w) in best.items()} | {("Z", 8, None), ("Q", None, None)}
    for turn in range(2):
        rng.shuffle(feed)
        src, out, ck = (os.path.join(scratch, f"{d}{turn}") for d in ("src", "out", "ck"))
        run = lambda: streams.stream_current_weights(spark, src, lookup, out, ck, max_files_per_trigger=1).awaitTermination()
        spark.createDataFrame(feed[:50], schemas.VOLUME_FEED).repartition(3).write.parquet(src)
        run()
        spark.createDataFrame(feed[50:], schemas.VOLUME_FEED).repartition(2).write.mode("append").parquet(src)
        with monkeypatch.context() as m:
            m.setattr(streams, "_latest", lambda rows: 1 / 0)
            with pytest.raises(StreamingQueryException):
                run()
        run()
        assert {tuple(r) for r in streams.read_current_weights(spark, out).collect()} == want


def test_pairs_do_not_depend_on_how_lists_are_dealt(spark):
    rows = [("2024-01", "A", f"I{i:02d}") for i in range(40)] * 2 + [(None, "A", "I01"), (None, "A", "I02"), ("", "B", "I01"), ("", None, "I02"), ("", "B", None)]
    whole, dealt = ({tuple(r) for r in pairs.item_pairs(picks_df(spark, rows), n).collect()} for n in (512, 3))
    assert whole == dealt and len(whole) == 780 and ("I01", "I02", 2, 3, 2, 1.0) in whole


def test_misspelt_names_find_their_broker(spark):
    # Made-up brokers, and misspellings of them by one or two random edits.
    rng = random.Random(4)
    brokers = ["".join(rng.choices("abcdefghijklmnop", k=18)) + f" Gestão {i:03d}" for i in range(60)]
    typed = {}
    for name in brokers:
        text = list(name)
        for _ in range(2):
            at = rng.randrange(len(text) - 5)
            text[at:at + rng.randint(0, 1)] = rng.choice(["", "q", "R"])
        typed["".join(text).upper()] = name
    others = ["".join(rng.choices("qrstuvwxyz", k=20)) for _ in range(40)]
    table = spark.createDataFrame([(n,) for n in [*typed, *others, "Abcd", "abce", " ", None]], "source string")
    stored = picks_df(spark, [("2024-01", b, "X") for b in [*brokers, "ABCD", None]])
    got = {r.name: (r.source, r.distance, r.n_candidates) for r in names.resolve_names(table, stored).collect()}
    assert all(got[t][0] == b for t, b in typed.items()) and all(got[o] == (None, None, 0) for o in others)
    assert got["Abcd"] == ("ABCD", 0, 1) and got["abce"] == (None, None, 0) and len(got) == len(typed) + 43


def test_a_site_template_goes_and_a_story_stays(spark):
    page = lambda i, url, body, status=200: (i, f"https://{url}", dt.datetime(2024, 1, 1), status, body)
    menu = "<head><title>t</title></head><div>Home&nbsp; <b>News</b></div><!-- c --><script>s</script>"
    rows = [page(1, "a.example/1", menu + "<div>One</div>"), page(2, "a.example/1", menu + "<div>One</div>"), page(3, "a.example/2", menu + "<p>Two<p>Two"),
            page(4, "b.example/1", menu), page(5, "a.example/3", menu), page(6, "a.example/4", None), page(7, "a.example/5", menu, 404)]
    got = {r.page_id: (r.text, r.n_removed) for r in articles.strip_site_template(spark.createDataFrame(rows, schemas.ARTICLE_PAGES)).collect()}
    assert got == {1: ("One", 2), 2: ("One", 2), 3: ("Two\nTwo", 2), 4: ("Home\nNews", 0), 5: (None, 2)}


def test_articles_are_handed_over_in_small_groups_and_parsed_once(spark, capsys):
    articles.extract_main_text(spark.createDataFrame([], schemas.ARTICLE_PAGES)).where("text IS NOT NULL").explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "MapInArrow" not in plan
