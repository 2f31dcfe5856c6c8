"""Remove long strings that occur anywhere else in the corpus.

Stretches of text that may hold such strings are sharded by ``repeats``. Each is a suffix that
starts at its anchor, with the text before the anchor beside it. Tasks sort their suffixes and
pass them on as front-coded runs: of each suffix only what it does not share with the one before.
A shard merges its runs with a loser tree that knows how much of each suffix agrees with the
last one put out, and so never compares a known common prefix again. The merged order has the
common prefix of all neighbours, which tells how far any two suffixes agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.frames import column, map_arrow
from pickrank.llm.repeats import RUNS, Kind, Units, remove_repeats, window_runs
from pickrank.llm.tokens import BYTE_VALUES, Texts, mix, prefix_hashes, range_hashes


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in ``known`` bytes at least."""
    end, step = min(len(a), len(b)), 16
    while known < end:
        if a[known:known + step] == b[known:known + step]:
            known += step
            step *= 2
        elif step == 1:
            return known
        else:
            step = max(1, step // 4)
    return end


def front_coded(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """A sorted run as the length shared with the string before, and the rest."""
    shared = [0, *(common(a, b) for a, b in zip(strings, strings[1:], strict=False))][:len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared, strict=True)]


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded sorted runs: run, place in the run, and length shared with the string put out before.

    Each contender carries the length it shares with the last winner. The one that shares
    more is smaller; only if two share as much are bytes compared, and only from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    at, text, shared = [0] * len(runs), [b""] * len(runs), [0] * len(runs)

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared length becomes that with the winner."""
        if a < 0 or b < 0:
            return (a, b) if b < 0 else (b, a)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common(text[a], text[b], shared[a])
        if text[a][n:n + 1] > text[b][n:n + 1]:
            a, b = b, a
        shared[b] = n
        return a, b

    for r, (_, rests) in enumerate(runs):
        text[r] = rests[0]
    losers, winners = [-1] * size, [-1] * size + [r if r < len(runs) else -1 for r in range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while winner >= 0:
        yield winner, at[winner], shared[winner]
        lengths, rests = runs[winner]
        at[winner] = i = at[winner] + 1
        node, contender = (winner + size) // 2, winner
        if i < len(rests):
            text[winner], shared[winner] = text[winner][:lengths[i]] + rests[i], lengths[i]
        else:
            contender = -1
        while node:
            contender, losers[node] = play(contender, losers[node])
            node //= 2
        winner = contender


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each shard in a batch and code them as a run."""
    kind = pa.schema([("shard", pa.int32()), ("p", pa.int32()), ("q", pa.int32()), ("shared", pa.list_(pa.int32())), ("rests", pa.list_(pa.binary())),
                      ("before", pa.list_(pa.binary())), *((c, pa.list_(pa.int64())) for c in ("anchor", "content", "places"))])
    for batch in batches:
        shards: dict = {}
        names = ("shard", "p", "q", "anchor", "content", "places", "turn", "units")
        for s, p, q, anchor, content, places, turn, text in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
            shards.setdefault((s, p, q), []).append((text[turn:], text[:turn], anchor, content, places))
        out = []
        for (s, p, q), rows in shards.items():
            rows.sort()
            suffixes, before, anchor, content, places = zip(*rows, strict=True)
            shared, rests = front_coded(suffixes)
            out.append({"shard": s, "p": p, "q": q, "shared": shared, "rests": rests, "before": before, "anchor": anchor, "content": content, "places": places})
        yield pa.RecordBatch.from_pylist(out, kind)


def repeated_windows(lengths: np.ndarray, shared: np.ndarray, before: list[bytes], places: np.ndarray, width: int) -> list[np.ndarray]:
    """For sorted suffixes with the text before them, the windows over their anchor that occur in another or in many places.

    A window that begins ``d`` bytes before the anchor is repeated if two suffixes agree in the
    ``width - d`` bytes after it, which the shared lengths tell, and in the ``d`` bytes before it.
    """
    turns = np.array([len(b) for b in before])
    ends = np.cumsum(turns)
    prefix = prefix_hashes(BYTE_VALUES[np.frombuffer(b"".join(before), np.uint8)])
    found, at = [], []
    for d in range(int(turns.max()) + 1):
        own = np.flatnonzero((turns >= d) & (lengths >= width - d))
        group = np.cumsum(shared < width - d)[own].astype(np.uint64)
        key = mix(range_hashes(prefix, ends[own] - d, ends[own]) ^ mix(group))
        _, which, counts = np.unique(key, return_inverse=True, return_counts=True)
        own = own[(counts[which] > 1) | (places[own] > 1)]
        found.append(own)
        at.append(turns[own] - d)
    found, at = np.concatenate(found), np.concatenate(at)
    order = np.lexsort((at, found))
    return np.split(at[order], np.cumsum(np.bincount(found, minlength=len(turns)))[:-1])


def _match(stretches: DataFrame, kind: Kind) -> DataFrame:
    def work(table: pa.Table) -> pa.Table:
        runs = list(zip(table["shared"].to_pylist(), table["rests"].to_pylist(), strict=True))
        starts = np.concatenate(([0], np.cumsum([len(r[1]) for r in runs])))
        order = np.array([(starts[r] + i, n) for r, i, n in merged(runs)])
        flat = {c: table[c].combine_chunks().flatten() for c in ("before", "anchor", "content", "places", "shared", "rests")}
        lengths = flat["shared"].to_numpy() + np.array([len(r) for r in flat["rests"].to_pylist()])
        rows = pa.array(order[:, 0])
        found = repeated_windows(lengths[order[:, 0]], order[:, 1], flat["before"].take(rows).to_pylist(), flat["places"].take(rows).to_numpy(), kind.width)
        return window_runs(pa.table({c: flat[c].take(rows) for c in ("anchor", "content")}), found, [np.zeros(len(x), np.int64) for x in found])

    runs = map_arrow(stretches, _runs, "shard int, p int, q int, shared array<int>, rests array<binary>, before array<binary>, "
                     "anchor array<long>, content array<long>, places array<long>")
    return runs.groupBy("shard", "p", "q").applyInArrow(work, RUNS)


def _read(part: Texts) -> Units:
    places = np.arange(len(part.data) + 1)
    return Units(BYTE_VALUES[part.data], part.bounds, places[:-1], places[1:])


def remove_strings(docs: DataFrame, width: int = 200) -> DataFrame:
    """What is left of each document without strings of ``width`` bytes that also start anywhere else.

    Texts are UTF-8 bytes; a string lies within one document, and may occur twice in the same
    one, overlapping or not. What is removed elsewhere makes no difference. One row per document:
    ``doc_id, n_bytes, n_removed, n_spans`` (removed runs), ``kept_sha256`` (of the bytes left).
    NULL is an empty text. Repeated rows are documents of their own.
    """
    own = docs.select(column(docs, "doc_id").cast("long").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    own = own.withColumn("ref", F.xxhash64("doc_id", "text"))
    kind = Kind(_read, lambda part, units, i, keep: part.data[part.bounds[i]:part.bounds[i + 1]][keep].tobytes(),
                width, max(1, width // 6), ordered=False)
    return remove_repeats(own, kind, _match).select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
