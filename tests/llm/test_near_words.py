"""Words as near duplicates see them, and how many planted copies are found."""

import random

from pickrank.llm.near_duplicates import near_duplicates


def _set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_against_brute_force(spark):
    """Made-up texts with copies of which some words are replaced, so similarities lie around the limit."""
    rng = random.Random(8)
    texts = [None, "", "a\0b c", "a b c", "A\0B c"]
    for _ in range(60):
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(30, 300))]
        texts.append(" ".join(base))
        for _ in range(4):
            changed = [w if rng.random() > 0.03 * rng.random() else "new" for w in base]
            texts.append(" ".join(changed[rng.randrange(3):]))
    sets, parent = [_set(t) for t in texts], list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    links = 0
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                links += 1
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), top(i), top(i) == i) for i, s in enumerate(sets)} and links > 100
