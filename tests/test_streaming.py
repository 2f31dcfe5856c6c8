import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pickrank import schemas
from pickrank.operators import ranking
from pickrank.streaming import ingest
from tests.conftest import picks_df, weights_df
from tests.pages_fixture import SITE, ballot_html, page


def _write_pages(folder, name, rows):
    table = pa.table({
        "page_id": pa.array([r[0] for r in rows], pa.int64()), "url": [r[1] for r in rows],
        "period": pa.array([r[2] for r in rows], pa.string()),
        "fetched_at": pa.array([r[3] for r in rows], pa.timestamp("us")),
        "status": pa.array([r[4] for r in rows], pa.int32()), "body": pa.array([r[5] for r in rows], pa.binary())})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def test_ballot_ingest_restarts_without_loss_or_repeats(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    first = [page(1, SITE, "2024-05-10T00:00:00", ballot_html([("XP", ["A", "B"])])),
             page(2, SITE + "/historico/4/2024", "2024-05-11T00:00:00", ballot_html([("BTG", ["C"])]), period="2024-04"),
             page(3, SITE, "2024-05-12T00:00:00", None, status=500)]
    second = [page(4, SITE, "2024-05-10T00:00:00", ballot_html([("XP", ["A", "B"])])),
              page(5, SITE, "2024-06-01T00:00:00", b"\xff\xfe not html at all <div")]
    _write_pages(src, "part-1", first)
    ingest.stream_ballot_ingest(spark, src, out, ck).awaitTermination()
    _write_pages(src, "part-2", second)
    ingest.stream_ballot_ingest(spark, src, out, ck).awaitTermination()
    ingest.stream_ballot_ingest(spark, src, out, ck).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(out).select(
        "page_id", "period", "block", "source", "position", "item").collect())
    assert got == [(1, "2024-05", 1, "XP", 1, "A"), (1, "2024-05", 1, "XP", 2, "B"), (2, "2024-04", 1, "BTG", 1, "C"),
                   (4, "2024-05", 1, "XP", 1, "A"), (4, "2024-05", 1, "XP", 2, "B")]


def test_stream_top_items_equals_batch(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    rows = [("2024-0%d" % (i % 3 + 1), f"S{i % 7}", f"I{i % 13}") for i in range(200)] + [
        (None, "S1", "I1"), ("2024-01", None, "I99"), ("2024-01", "S1", None)]
    weights = weights_df(spark, [("I1", 10), ("I2", 20), ("I2", None)])

    def write(name, part):
        pq.write_table(pa.Table.from_pylist([dict(zip(["period", "source", "item"], r)) for r in part],
                                            schema=pa.schema([(f.name, pa.string()) for f in schemas.PICKS.fields])),
                       os.path.join(src, f"{name}.parquet"))

    write("a", rows[:120])
    ingest.stream_top_items(spark, src, weights, out, ck).awaitTermination()
    # Late rows for old periods arrive after a restart from the checkpoint.
    write("b", rows[120:] + rows[:10])
    ingest.stream_top_items(spark, src, weights, out, ck).awaitTermination()
    got = sorted((tuple(r) for r in ingest.read_stream_top_items(spark, out).collect()), key=repr)
    want = sorted((tuple(r) for r in ranking.top_items(picks_df(spark, rows), weights).collect()), key=repr)
    assert got == want


def test_stream_top_items_one_file_per_batch(spark, scratch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    os.makedirs(src)
    rows = [("2024-%02d" % (i % 4 + 1), f"S{i % 5}", f"I{i % 17}") for i in range(300)] + [
        ("", "S9", "I1"), (None, None, "I2"), ("2024-01", "S1", None)]
    schema = pa.schema([(f.name, pa.string()) for f in schemas.PICKS.fields])
    for n in range(6):
        part = rows[n::6]
        pq.write_table(pa.Table.from_pylist([dict(zip(["period", "source", "item"], r)) for r in part], schema=schema),
                       os.path.join(src, f"part-{n}.parquet"))
    weights = weights_df(spark, [("I3", 5)])
    query = ingest.stream_top_items(spark, src, weights, out, ck, max_files_per_trigger=1)
    query.awaitTermination()
    assert len(query.recentProgress) >= 6
    assert "rocksdb" in str(query.lastProgress).lower()
    # Six batches changed the same year; only its last two totals are kept.
    assert sorted(os.listdir(os.path.join(out, "votes", "year=2024"))) == ["slot=0", "slot=1"]
    got = sorted((tuple(r) for r in ingest.read_stream_top_items(spark, out).collect()), key=repr)
    want = sorted((tuple(r) for r in ranking.top_items(picks_df(spark, rows), weights).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_read_single_files_and_folders(spark, scratch, as_folder):
    rows = [("2024-01", f"S{i % 5}", f"I{i % 12}") for i in range(60)] + [("2024-01", None, "I99")]
    picks = picks_df(spark, rows)
    path = os.path.join(scratch, "broker_picks.parquet")
    if as_folder:
        picks.repartition(4).write.parquet(path)
    else:
        pq.write_table(picks.toArrow(), path)
    out = os.path.join(scratch, "out")
    ingest.stream_top_items(spark, ingest.stream_path(path), weights_df(spark, []), out, os.path.join(scratch, "ck")).awaitTermination()
    want = sorted(tuple(r) for r in ranking.top_items(picks, weights_df(spark, [])).collect())
    assert sorted(tuple(r) for r in ingest.read_stream_top_items(spark, out).collect()) == want and len(want) == 10


def test_stream_top_items_after_a_stop_between_its_writes(spark, scratch, monkeypatch):
    src, out, ck = (os.path.join(scratch, d) for d in ("src", "out", "ck"))
    parts = [[("2024-01", f"S{i % 5}", f"I{i % 7}") for i in range(a, a + 20)] for a in (0, 20, 40)]
    weights = weights_df(spark, [])
    run = lambda: ingest.stream_top_items(spark, src, weights, out, ck).awaitTermination()
    picks_df(spark, parts[0]).write.parquet(src)
    run()
    picks_df(spark, parts[1]).write.mode("append").parquet(src)

    def stop(*_):
        raise RuntimeError("stopped after the votes were written")

    with monkeypatch.context() as m:
        m.setattr(ingest, "attach_weights", stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    picks_df(spark, parts[2]).write.mode("append").parquet(src)
    run()
    want = sorted(tuple(r) for r in ranking.top_items(picks_df(spark, sum(parts, [])), weights).collect())
    assert sorted(tuple(r) for r in ingest.read_stream_top_items(spark, out).collect()) == want
