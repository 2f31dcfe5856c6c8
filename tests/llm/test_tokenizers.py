"""Token counts and alignments against the tokenizer libraries, over texts made up here."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from pickrank.llm import token_alignment, token_counts

PARTS = ["a", "b", "é", "▁", " ", "  ", "\n", "<s>", "</s>", "<|endoftext|>", "<0x0A>", "\0", "😀", "中", " the", "aaaa", "==", "\t", "ing", "10", "\x1c", " ", "\x85",
         "don't", "\r\n", "　"]


def _texts(seed, n):
    rng = random.Random(seed)
    return [None, "", " ", "\n"] + ["".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=token_counts.default_model())


def test_counts_equal_the_library(spark, pieces):
    rng = random.Random(2)
    texts = _texts(1, 3000) + ["".join(rng.choices(letters, k=4000)) for letters in ("abcdefgh", "01=-", ["in", "er", "t", "ion"]) for _ in range(20)] + ["a" * 999, " " * 999]
    docs = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    want = Counter((i % 50, len((t or "").encode()), n := len(pieces.encode(t or "")), n > 500) for i, t in enumerate(texts))
    assert Counter(map(tuple, token_counts.count_tokens(docs, limit=500).collect())) == want
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_equal_pairs_wait_for_the_merges_they_cause():
    # Merging "ab" makes "abc" possible, which comes first; "ca" then no longer finds its "c".
    table = token_counts.MergeTable(["a", "b", "c", "abc", "ab", "ca"], [0, 0, 0, -1, -2, -3])
    codes = np.array([ord(c) for c in "abcab" + "cab"], np.uint32)
    assert table.counts(codes, np.array([0, 5])).tolist() == [2, 2]


def test_shared_ends_are_all_found():
    rng = np.random.default_rng(5)
    for _ in range(300):
        ends = [np.unique(np.append(rng.integers(1, 60, rng.integers(1, 40)), 60)) for _ in range(2)]
        a, b = (np.concatenate([e, 60 + e]) for e in ends)
        shared = token_alignment.shared_ends(a, b, np.array([len(ends[0]) - 1, len(a) - 1]))
        assert shared.tolist() == np.isin(a, b).tolist()


def test_alignment_against_two_pointers(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", 500)
    files = token_alignment.default_tokenizers()
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        both = token_alignment.Tokenizers(a.read(), b.read())
    texts, rows, held = _texts(3, 400) * 2, [], Counter()
    for i, text in enumerate(texts):
        a, b = both.a.encode(f" {text}", add_special_tokens=False).ids if text else [], both.b.encode(text or "")
        if not b"".join(both.a_bytes[x] for x in a) == b"".join(both.b_bytes[x] for x in b) == f" {text}".encode():
            a = b = []
        links, groups, own, x, y, at = [], [], ([], []), 0, 0, [0, 0]
        while x < len(a):
            links.append((a[x], b[y]))
            ends = at[0] + len(both.a_bytes[a[x]]), at[1] + len(both.b_bytes[b[y]])
            if ends[0] <= ends[1]:
                own[0].append(a[x])
                x, at[0] = x + 1, ends[0]
            if ends[1] <= ends[0]:
                own[1].append(b[y])
                y, at[1] = y + 1, ends[1]
            if ends[0] == ends[1]:
                groups.append("|".join(",".join(map(str, t)) for t in own))
                own = ([], [])
        held.update(set(links))
        rows.append((i, len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    want = {(i, a, b, n, len(x), sum(held[p] == best[p[0]] for p in x), sum(held[p] for p in x), d) for i, a, b, n, x, d in rows}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in token_alignment.align_tokens(docs).collect()} == want
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def test_no_row_holds_the_links_of_several_documents(spark, monkeypatch):
    kept, save = [], token_alignment.saved
    monkeypatch.setattr(token_alignment, "saved", lambda df, label: kept.append(save(df, label)) or kept[-1])
    docs = spark.range(500).selectExpr("id AS doc_id", "concat('a short text, number ', id) AS text")
    assert token_alignment.align_tokens(docs).agg(F.max("n_links")).first()[0] < 30
    assert kept[0].agg(F.max(F.size("codes"))).first()[0] < 30
