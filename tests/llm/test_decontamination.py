"""Quotations of benchmark items, against brute force over small texts made up here."""

import hashlib
import random
import re

import numpy as np
import pytest

from pickrank.llm.decontamination import beginnings, contamination, item_suffixes


def _words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))


def _expected(doc, items, window=13):
    own, hit, quoted = _words(doc), set(), set()
    for item, text in items:
        of = _words(text)
        width = min(window, len(of))
        windows = {tuple(of[i:i + width]) for i in range(len(of) - width + 1)} if of else set()
        for i in range(len(own) - width + 1):
            if tuple(own[i:i + width]) in windows:
                hit.update(range(i, i + width))
                quoted.add(str(item))
    digest = hashlib.sha256(",".join(sorted(quoted)).encode()).hexdigest()
    return len(own), len(hit), len(quoted), digest, bool(hit) and 20 * len(hit) >= len(own)


@pytest.mark.parametrize("block_bytes", [1 << 24, 1500])
def test_against_brute_force(spark, block_bytes):
    """In one block, and in several that each search on with what the others found."""
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice(["Alpha", "beta", "g\u00e9", "d-4", "x", "y7"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 5, 12, 13, 14, 40]) if i > 3 else 30)) for i in range(40)] + [(90, None), (91, "..."), (92, "")]
    items = [(i, t) for i, t in items if t is None or len(_words(t)) not in (1, 2)]
    docs = [None, "", " - ", "alpha", text(400)]
    docs += [f"{text(rng.randrange(60))}; {rng.choice(items)[1] or ''}, {text(rng.randrange(300))}".upper() for _ in range(60)]
    got = contamination(spark.createDataFrame(enumerate(docs), "doc_id long, text string").repartition(3),
                        spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == {i: _expected(d, items) for i, d in enumerate(docs)}
    assert 10 < sum(r.contaminated for r in got) < len(docs)


def test_tables_stay_sparse_as_the_benchmark_grows():
    rng = np.random.default_rng(1)
    texts = [" ".join(map(str, rng.integers(0, 1 << 40, 1000))) for _ in range(400)]
    assert all(seen.mean() < 0.13 for seen in beginnings(item_suffixes([None] * 400, texts, 13)).values())
