"""Removal of repeated passages and strings, against brute force over small texts made up here."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pickrank.llm import byte_repeats, passages, repeats
from pickrank.llm.tokens import ALPHANUMERIC_LOWER, SPACED, text_slices, words


def _texts(seed, n=60):
    """Texts that share passages, with NULL, empty and repeated ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randrange(1, 8)))
    shared = [" ".join(word() for _ in range(60)) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [rng.choice(shared)[rng.randrange(80):] if rng.random() < 0.5 else " ".join(word() for _ in range(rng.randrange(40))) for _ in range(4)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    # Patterns that go round, alone and between other text.
    texts += ["x" + " " * 900 + "y", "zz" + " " * 700, " " * 200, "-" * 199, "-" * 150 + "+" + "-" * 260, "ab" * 400 + "c", "d" + "ba" * 130,
              "one two " * 90 + "three", "four " + "two one " * 8, "four " + "a line of forty characters, then again; " * 30]
    return [None, "", " \n", "x", *texts, texts[0], texts[0], "na " * 300, texts[1].replace("a", "\0"), texts[1].replace("a", "\0") + " b\0 \0"]


def test_words_do_not_cross_texts():
    texts = ["ab c", "d", None, "", "É-x 9"]
    parts = list(text_slices(pa.array(texts), limit=5))
    assert sum(len(p.bounds) - 1 for p in parts) == len(texts)
    for table, want in ((SPACED, [2, 1, 0, 0, 2]), (ALPHANUMERIC_LOWER, [2, 1, 0, 0, 3])):
        whole = next(text_slices(pa.array(texts)))
        assert np.diff(words(whole, table).bounds).tolist() == want
    a, b = (words(next(text_slices(pa.array([t]))), ALPHANUMERIC_LOWER).hashes for t in ("The cat", "a THE  cat"))
    assert a.tolist() == b[1:].tolist()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(_texts(1))] + [(None, "some text", None)]
    # Rows that share an id, or have none, with passages of other rows at other places.
    rows += [(7, f"{before} {text}", "x") for before, text in zip(("p q r", "s", "t u"), _texts(1)[5:8], strict=True)]
    rows += [(None, f"{before} {text}", "x") for before, text in zip(("p q r", "s", "t u"), _texts(1)[8:11], strict=True)]
    return spark.createDataFrame(rows, "doc_id long, text string, ref string").repartition(5)


def test_passages_against_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    order = lambda d: 10 ** 9 if d is None else d
    first = {}
    for d, w in rows:
        for i in range(len(w) - 12):
            first[tuple(w[i:i + 13])] = min(order(d), first.get(tuple(w[i:i + 13]), 10 ** 9))
    want = Counter()
    for d, w in rows:
        gone = {i + k for i in range(len(w) - 12) if first[tuple(w[i:i + 13])] < order(d) for k in range(13)}
        left = b" ".join(x for i, x in enumerate(w) if i not in gone)
        want[d, len(w), len(gone), hashlib.sha256(left).hexdigest()] += 1
    assert Counter(map(tuple, passages.remove_passages(docs).drop("n_spans").collect())) == want
    assert sum(k[2] for k in want) > 500


def test_strings_against_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(b[i:i + 200] for _, b in rows for i in range(len(b) - 199))
    want = Counter()
    for d, b in rows:
        gone = {i + k for i in range(len(b) - 199) if seen[b[i:i + 200]] > 1 for k in range(200)}
        left = bytes(x for i, x in enumerate(b) if i not in gone)
        want[d, len(b), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(left).hexdigest()] += 1
    assert Counter(map(tuple, byte_repeats.remove_strings(docs).collect())) == want
    assert sum(k[2] for k in want) > 1000


def test_a_megabyte_of_one_character(spark):
    texts = ["a" + " " * 1_000_000 + "b", "c" + " " * 1_000_000 + "d"]
    for read, width, gram, text in ((byte_repeats._read, 200, 33, texts[0]), (passages._read, 13, 6, "na " * 300_000 + "b")):
        for part in text_slices(pa.array([text])):
            s = repeats.stretches(read(part), width, gram)
            assert (s.last - s.first + width).sum() < 20 * width
    got = byte_repeats.remove_strings(spark.createDataFrame(enumerate(texts), "doc_id long, text string")).collect()
    assert sorted(r[:4] for r in got) == [(i, 1_000_002, 1_000_000, 1) for i in range(2)]
    assert {r.kept_sha256 for r in got} == {hashlib.sha256(x).hexdigest() for x in (b"ab", b"cd")}


def test_shards_cut_into_parts_find_the_same(docs, monkeypatch):
    whole = [Counter(map(tuple, f(docs).collect())) for f in (passages.remove_passages, byte_repeats.remove_strings)]
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 100)
    assert [Counter(map(tuple, f(docs).collect())) for f in (passages.remove_passages, byte_repeats.remove_strings)] == whole


def test_empty_table(docs):
    assert passages.remove_passages(docs.limit(0)).count() == byte_repeats.remove_strings(docs.limit(0)).count() == 0


def test_index_finds_the_smallest_ref():
    rng = random.Random(2)
    for _ in range(50):
        texts = [np.array(rng.choices(range(3), k=rng.randrange(3, 9)), np.uint64) for _ in range(rng.randrange(1, 6))]
        refs, first = np.array([rng.randrange(99) for _ in texts]), {}
        for t, r in zip(texts, refs.tolist(), strict=True):
            for i in range(len(t) - 2):
                first[tuple(t[i:i + 3])] = min(r, first.get(tuple(t[i:i + 3]), 99))
        assert [x.tolist() for x in passages.smallest_refs(texts, refs, 3)] == [[first[tuple(t[i:i + 3])] for i in range(len(t) - 2)] for t in texts]


def test_merge_keeps_order_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(6))) for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(1, 6))]
        out = list(byte_repeats.merged([byte_repeats.front_coded(r) for r in runs]))
        strings = [runs[r][i] for r, i, _ in out]
        assert strings == sorted(sum(runs, []))
        assert [n for _, _, n in out[1:]] == [byte_repeats.common(a, b) for a, b in zip(strings, strings[1:], strict=False)]
