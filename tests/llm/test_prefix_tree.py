"""The tree of conversation beginnings against plain Python, over conversations made up here."""

import hashlib
import random
from collections import defaultdict

import pytest

from pickrank.llm import prefix_tree


def _expected(conversations):
    members, children, totals = defaultdict(list), defaultdict(set), {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        below = [totals[x] for x in children[node]]
        totals[node] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *totals[n],
             digest(c for c in m if len(conversations[c]) == len(n))) for n, m in members.items()}


@pytest.mark.parametrize("stretch", [1 << 16, 3])
def test_tree_against_plain_python(spark, monkeypatch, stretch):
    monkeypatch.setattr(prefix_tree, "STRETCH", stretch)
    rng, made = random.Random(7), {}
    for c in range(-20, 60):
        made[c] = [(rng.choice(["user", ""]), rng.choice(["a b", "c", ""])) for _ in range(rng.randrange(5))]
    # A chain that only tree contraction shortens, a conversation with most of all turns, and many copies.
    made[100] = made[101] = [("user", f"w {i}") for i in range(20)]
    made[102] = [("user", f"x {i}") for i in range(150)]
    made |= {c: [("user", "hi"), ("bot", "there you are")] for c in range(200, 260)}
    rows = [(c, i or None, role or None, text or None) for c, turns in made.items() for i, (role, text) in enumerate(turns)] + [(None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    every = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = [tuple(r) for r in prefix_tree.prefix_tree(turns, every).collect()]
    assert set(got) == _expected(made) and len(got) == len(set(got))


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_tree.prefix_tree(none).count() == 0
