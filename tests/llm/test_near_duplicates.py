"""Near duplicates inside crowds of documents that quote the same passages."""

import random

import numpy as np
import pyarrow as pa

from corpus_pipeline import drop_near_duplicates
from pickrank.llm.near_duplicates import BANDS, ROWS, near_duplicates, samples, shingle_sets


def test_copies_within_a_crowd(spark):
    """Thousands of documents are alike by a third; each of the few near copies among them is still found."""
    drawn = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(50))
    own = [" ".join(f"x{drawn.randrange(10**9)}" for _ in range(54)) for _ in range(4_000)]
    rows = [(i, f"{passage} {text}") for i, text in enumerate(own)]
    copies = {20_000 + i: i for i in range(1_000, 3_000, 100)}
    rows += [(copy, f"{rows[i][1]} and more") for copy, i in copies.items()]
    order = list(range(30_000))
    drawn.shuffle(order)
    docs = spark.createDataFrame([(order[i], text) for i, text in rows], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).where("NOT kept").collect()}
    assert got == {max(order[a], order[b]): min(order[a], order[b]) for a, b in copies.items()}


def test_copies_whose_buckets_begin_and_end_with_other_documents(spark):
    """Short quotations of just the words that a band samples stand before and behind two near copies."""
    pool = [f"p{i}" for i in range(100)]
    text = lambda some: " ".join(["a b c d", *(f"{word} a b c d" for word in some)])
    sampled = np.array([samples(s) for s in shingle_sets(pa.array([text([word]) for word in pool]))]).argmin(axis=0)
    rows = [(1000, text(pool)), (1001, text(pool) + " and more")]
    for band in range(BANDS):
        quoted = [pool[i] for i in sorted(set(sampled[band * ROWS:(band + 1) * ROWS].tolist()))]
        one, other = [word for word in pool if word not in quoted][:2]
        rows += [(band, text([*quoted, one])), (2000 + band, text([*quoted, other]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.doc_id, r.component_id) for r in near_duplicates(docs).where("NOT kept").collect()] == [(1001, 1000)]


def test_the_corpus_keeps_one_of_documents_alike_by_four_fifths(spark):
    """The second document shares 82 of 100 shingles with the first, the third 78."""
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:86])), (3, " ".join(words[22:]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()} == {1, 3}
