"""Corpus operators on small tables made up here: odd rows, ties, and brute force where it is short."""

import io
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pickrank.llm import decontamination, line_duplicates, mixing, near_duplicates, sharding, toxicity, vector_search, warc

ODD = [(1, None, None, None, "a"), (2, "", "en", "s", "b"), (3, " \n\t", "en", "s", None)]
COLUMNS = "doc_id long, text string, lang string, source string, `found` string"


@pytest.fixture(scope="module")
def docs(spark):
    base = " ".join(f"w{i}" for i in range(200))
    rows = [(10, base, "en", "s", "x"), (11, base, "de", "t", "x"), (12, base.replace("w7 ", "other "), "en", "t", "x"),
            (13, " ".join(f"v{i}" for i in range(100)), "fr", "t", "x"), (14, "W1 w2", "en", None, "x"), (15, "w1\tW2", "en", "s", "x")]
    return spark.createDataFrame(ODD + rows, COLUMNS)


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {1: (0, 1, True), 2: (0, 2, True), 3: (0, 3, True), 10: (196, 10, True), 11: (196, 10, False), 12: (196, 10, False),
                   13: (96, 13, True), 14: (1, 14, True), 15: (1, 14, False)}
    left = near_duplicates.keep_one_of_each(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {1, 2, 3, 10, 13, 14}


def test_contamination(spark, docs):
    items = spark.createDataFrame([(5, "W3, w4; w5"), (6, " ".join(f"v{i}" for i in range(20, 40))), (7, None), (8, "..."), (None, "v1 v2")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated, r.longest_quotation) for r in decontamination.contamination(docs, items).collect()}
    assert got[13] == (100, 22, ["6"], True, 20) and got[10] == (200, 3, ["5"], False, 3) and got[1] == (0, 0, [], False, 0)
    left = decontamination.remove_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == docs.count() - 1
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == docs.count()


def test_a_group_name_alone_is_not_toxic():
    # Made-up sentences in which insults name one group more often than others do.
    clean = [f"the {who} walked home {i}" for i in range(40) for who in ("men", "people")]
    toxic = [f"those women are idiots {i}" for i in range(40)]
    texts, labels = clean + toxic, [0] * len(clean) + [1] * len(toxic)
    score = lambda fairness: float(toxicity.fit(texts, labels, fairness=fairness).scores(toxicity.pa.array(["women"]))[0])
    fair = toxicity.fit(texts, labels, fairness=100.0)
    assert score(100.0) < score(0.0) and fair.scores(toxicity.pa.array(["the women walked home"]))[0] < 0.5
    assert fair.scores(toxicity.pa.array(["those men are idiots"]))[0] > 0.5


def test_toxicity_scores_of_odd_rows(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, none).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == 0 for r in got)
    assert toxicity.remove_toxic(docs, none).columns == docs.columns


def test_shards_are_even_and_slots_without_gaps(spark, docs):
    rows = spark.range(2000).selectExpr("id AS doc_id", "repeat('x', CAST(id % 50 AS INT)) AS text", "if(id % 3 = 0, 'de', 'en') AS lang").unionByName(
        docs.select("doc_id", "text", "lang"))
    got = sharding.document_shards(rows, 5).groupBy("shard").agg(F.count("*"), F.sum("size"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
    assert sorted(r[0] for r in got) == [0, 1, 2, 3, 4] and all(r[3] == 0 and r[4] + 1 == r[5] == r[1] for r in got)
    assert max(r[2] for r in got) < 1.05 * min(r[2] for r in got)
    assert sharding.document_shards(rows.limit(0)).count() == 0


def test_mixture_has_its_weights(spark, docs):
    rows = spark.range(6000).selectExpr("id AS doc_id", "'a b c' AS text", "if(id % 10 = 0, 'small', 'large') AS source")
    mixed = mixing.mixture_schedule(rows, evenness=1.0, max_repeats=4.0)
    got = {r[0]: (r[1], r[2], r[3]) for r in mixed.groupBy("source").agg(F.sum("n_tokens"), F.count_distinct("doc_id"), F.max("turn")).collect()}
    assert got["large"][1] == 5400 and got["small"][1] == 600 and 3.9 < got["small"][0] / 1800 < 4.1 and got["small"][2] <= 5
    assert {r.doc_id for r in mixing.mixed_documents(docs).collect()} == {r.doc_id for r in docs.collect()}
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.integers(-2, 3, 4).tolist()) for i in range(300)] + [(300, None), (350, [1.0, None, 0.0, 0.0]), (400, [math.nan] * 4), (None, [9.0] * 4)]
    table = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v]) for i, v in vectors], "vec_id long, embedding array<double>")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in vector_search.top_inner_products(table).collect())
    want = []
    for q, x in vectors[:300:50]:
        best = sorted((-sum(256 * a * 256 * b for a, b in zip(x, y, strict=True)), i) for i, y in vectors[:300] if i != q)[:5]
        want += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    assert got == want


@pytest.mark.parametrize(("top", "signs"), [(2 ** 20, False), (2 ** 27, True), (2 ** 40, True)])
def test_nearest_vectors_of_any_size(top, signs):
    rng = np.random.default_rng(3)
    vectors = rng.integers(top - 1000, top, (300, 256)) * (rng.choice([-1, 1], (300, 256)) if signs else 1) * 256
    ids = np.arange(300)
    found, scores, _ = vector_search.best(vectors[:20], ids[:20], vectors, ids, 5, block=16)
    clip = lambda x: max(-2 ** 63 + 1, min(2 ** 63 - 1, x))
    for q in range(20):
        products = vectors.astype(object) @ vectors[q].astype(object)
        want = sorted((-clip(products[i]), i) for i in range(300) if i != q)[:5]
        assert [(-s, i) for s, i in want] == list(zip(scores[q].tolist(), found[q].tolist(), strict=True))


def test_clustered_vectors_are_not_all_scored():
    rng = np.random.default_rng(4)
    vectors = np.repeat(np.eye(8, dtype=np.int64) * 1000, 256, axis=0) + rng.integers(0, 9, (2048, 8))
    assert vector_search.best(vectors[::50], np.arange(2048)[::50], vectors, np.arange(2048), 5)[2] < 41 * 2048 / 4


def test_clustered_vectors_meet_few_shards(spark):
    rng = np.random.default_rng(5)
    vectors = np.repeat(np.eye(8, dtype=np.int64) * 1000, 250, axis=0) + rng.integers(0, 9, (2000, 8))
    rows = spark.createDataFrame([(i, x.tolist(), 8) for i, x in enumerate(vectors)], "vec_id long, codes array<long>, width int")
    shards, queries = vector_search.packed(rows, 3, 5, size=100, query_size=50)
    n_shards, n_parts = shards.count(), queries.count()
    assert n_shards >= 20 and 0 < vector_search.shards_to_search(shards, queries).count() < n_shards * n_parts / 3
    table = rows.selectExpr("vec_id", "transform(codes, x -> x / 256D) AS embedding")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in vector_search.top_inner_products(table).collect()}
    for q in range(0, 2000, 50):
        want = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(2000) if i != q)[:5]
        assert [(i, -s) for s, i in want] == [got[q, k] for k in range(1, 6)]


def test_archives_round_trip_and_skip(spark, scratch):
    long = "é" * 600
    pages = spark.createDataFrame([(1, "http://a/\r\nx", long), (2, None, long), (3, "http://b/", None), (4, "http://c/", "short"), (5, "http://d/", "short")],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(pages).collect()}
    assert got == {1: (1200, "revisit", 2), 2: (1200, "response", None), 3: (0, "response", None), 4: (5, "response", None), 5: (5, "response", None)}
    read = warc.archive_pages(pages, f"{scratch}/archives")
    assert [r.record_id for r in read.where("record_type = 'revisit'").collect()] == ["<urn:page:1>"]
    records = [warc.render({"record_type": "response", "record_id": str(i), "payload": b"x" * i, "payload_length": None, "target_uri": None, "date": None,
                            "payload_digest": None, "refers_to": None}) for i in (5, 200_000, 7)]
    for archive in (b"".join(records), b"".join(map(warc.pack, records))):
        assert [len(r["payload"]) for r in warc.parse(io.BytesIO(archive))] == [5, 200_000, 7]
        assert [r["record_id"] for r in warc.parse(io.BytesIO(archive), lambda f: f["warc-record-id"] != "200000")] == ["5", "7"]


def test_lines_go_only_where_documents_are_aligned(spark, monkeypatch):
    block = "\n".join(f"a line of some length, number {i}" for i in range(6))
    docs = spark.createDataFrame([(1, "first\n" + block), (2, block + "\nlast")], "doc_id long, text string")
    old, new, sizes = [1, 2, 3, 4], [9, 2, 3, 8, 2, 3], [60] * 6
    known = [(1, 3), (4, 6)]
    assert line_duplicates.shared_lines(old, new, sizes, known, 100).tolist() == [False, True, True, False, True, True]
    assert {r.n_removed for r in line_duplicates.remove_shared_lines(docs).collect()} == {0, 6}
    monkeypatch.setattr(line_duplicates, "aligned", lambda *_: [])
    assert not line_duplicates.shared_lines(old, new, sizes, known, 100).any()


def test_shared_lines_against_brute_force():
    """Whatever lines repeat or move, those in a common run of enough characters go, and no others."""
    rng = np.random.default_rng(6)
    for _ in range(400):
        old, new = (rng.integers(0, 5, rng.integers(1, 14)).tolist() for _ in range(2))
        sizes = [3] * len(new)
        held = {tuple(old[i:i + 3]) for i in range(len(old) - 2)}
        known = [(i, i + 3) for i in range(len(new) - 2) if tuple(new[i:i + 3]) in held]
        want = [any(i <= k < j for i, j in known) for k in range(len(new))]
        assert line_duplicates.shared_lines(old, new, sizes, known, 9).tolist() == want


def test_shared_lines(spark):
    block = "\n".join(f"a line of some length, number {i}" for i in range(6))
    rows = [(1, f"head\n{block}\ntail"), (2, f"other\n{block}\nend"), (3, f"head\n{block}\ntail"), (4, "alone"), (5, None), (None, block)]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_duplicates.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (8, 0, rows[0][1]), 2: (8, 6, "other\nend"), 3: (8, 8, ""), 4: (1, 0, "alone"), 5: (0, 0, None), None: (6, 0, block)}


def test_common_passages_go_beside_rare_ones(spark):
    passage = lambda name: "\n".join(f"{name}: a line of some length, number {i}" for i in range(4))
    rows = [(i, f"{passage('all')}\nonly {i}\n{passage(f'pair {i // 2}')}") for i in range(300)]
    got = line_duplicates.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: 4 * (i > 0) + 4 * (i % 2) for i in range(300)}
    assert all(r.text == f"only {r.doc_id}" for r in got if r.doc_id % 2)


def test_every_long_stretch_of_shared_lines_finds_a_partner():
    """Two documents with a common stretch have common passages that cover all of it."""
    rng = np.random.default_rng(3)
    for _ in range(300):
        length = rng.integers(0, 7, 40)
        before, stretch, after = (rng.integers(0, 40, n).tolist() for n in (5, rng.integers(1, 9), 6))
        found = [set(line_duplicates.passages(x, length[x].tolist(), 10)[0].tolist()) for x in (stretch, before + stretch + after)]
        _, starts, ends = line_duplicates.passages(stretch, length[stretch].tolist(), 10)
        reached = {i for a, b in zip(starts.tolist(), ends.tolist(), strict=True) for i in range(a, b)}
        assert found[0] <= found[1] and reached == (set(range(len(stretch))) if length[stretch].sum() >= 10 else set())


def test_a_passage_goes_though_its_lines_stand_alone_in_earlier_documents(spark):
    a, b = "a" * 60, "b" * 60
    rows = [(1, f"{a}\none"), (2, f"{b}\ntwo"), (3, f"three\n{a}\n{b}\n3"), (4, f"four\n{a}\n{b}\n4")]
    got = line_duplicates.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows) | {4: "four\n4"}


def test_repeated_and_moved_passages_go(spark):
    """Lines go if they are in a long enough run that an earlier document has, however often and in whatever order."""
    a, b = (["x" * 50 + f"{name} {i}" for i in range(3)] for name in "ab")
    rows = [(1, ["one", *a, "1", *b, "end"]), (2, ["two", *a, "2", *a, "last"]), (3, ["three", *b, "3", *a, "3", *b, "stop"])]
    rng = np.random.default_rng(4)
    rows += [(i, [f"{x}" * (30 + x) for x in rng.integers(0, 6, rng.integers(1, 14)).tolist()]) for i in range(4, 60)]
    runs = lambda lines: {(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1) if sum(map(len, lines[i:j])) >= 100}
    want, seen, texts = {}, set(), set()
    for doc_id, lines in rows:
        gone = {k for i, j in runs(lines) if tuple(lines[i:j]) in seen for k in range(i, j)}
        want[doc_id] = len(lines) if tuple(lines) in texts else len(gone)
        seen |= {tuple(lines[i:j]) for i, j in runs(lines)}
        texts.add(tuple(lines))
    docs = spark.createDataFrame([(doc_id, "\n".join(lines)) for doc_id, lines in rows], "doc_id long, text string")
    got = {r.doc_id: (r.n_removed, r.text) for r in line_duplicates.remove_shared_lines(docs).collect()}
    assert {doc_id: n for doc_id, (n, _) in got.items()} == want
    assert got[2][1] == "two\n2\nlast" and got[3][1] == "three\n3\n3\nstop"
