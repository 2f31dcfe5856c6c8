"""Remove passages of many words that an earlier document has too.

Stretches of text that may hold such passages are sharded by ``repeats``. Each shard gets a
compressed full-text index (FM-index): the words before all sorted suffixes, kept as a
wavelet matrix of packed bits. Backward search over it finds every place of a window of
words, whatever the size of the shard, in a number of steps that depends only on the window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.frames import column
from pickrank.llm.repeats import RUNS, Kind, Units, remove_repeats, window_runs
from pickrank.llm.tokens import SPACED, Texts, text_slices, words


class BitVector:
    """Packed bits with running counts for every 64 of them."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, np.uint8)
        padded[:len(bits)] = bits
        self.blocks = np.packbits(padded, bitorder="little").view(np.uint64)
        self.counts = np.concatenate(([0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)[:-1]))
        self.zeros = len(bits) - int(bits.sum())

    def ones_before(self, i: np.ndarray) -> np.ndarray:
        within = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.counts[i >> 6] + np.bitwise_count(self.blocks[i >> 6] & within)


class FMIndex:
    """Full-text index over lists of words; words are numbers from 1."""

    def __init__(self, texts: list[np.ndarray]):
        sizes = np.array([len(t) + 1 for t in texts])
        ends = np.cumsum(sizes) - 1
        joined = np.zeros(ends[-1] + 1, np.int64)
        within = np.ones(len(joined), bool)
        within[ends] = False
        joined[within] = np.concatenate(texts)
        self.owner = np.repeat(np.arange(len(texts)), sizes)
        # Every text ends with an end mark of its own, so no two suffixes are alike.
        rank = np.where(within, joined + len(texts), 0)
        rank[ends] = np.arange(len(texts))
        step = 1
        while True:
            later = np.zeros(len(rank), np.int64)
            later[:-step] = rank[step:] + 1
            key = rank * (int(rank.max()) + 2) + later
            self.suffixes = np.argsort(key, kind="stable")
            ordered = key[self.suffixes]
            rank = np.empty(len(key), np.int64)
            rank[self.suffixes] = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
            if rank[self.suffixes[-1]] == len(key) - 1 or step > sizes.max():
                break
            step *= 2
        before = joined[self.suffixes - 1]
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(joined))))
        self.levels = []
        for bit in range(int(joined.max()).bit_length() - 1, -1, -1):
            bits = before >> bit & 1
            self.levels.append((bit, BitVector(bits)))
            before = np.concatenate((before[bits == 0], before[bits == 1]))

    def _rank(self, word: np.ndarray, *places: np.ndarray) -> list[np.ndarray]:
        """How often each word comes before each place of the transformed text."""
        start, at = np.zeros(len(word), np.int64), list(places)
        for bit, level in self.levels:
            one = (word >> bit & 1).astype(bool)
            down = lambda i: np.where(one, level.zeros + (n := level.ones_before(i)), i - n)
            start, at = down(start), [down(i) for i in at]
        return [i - start for i in at]

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each window (a row of words), by backward search."""
        last = windows[:, -1]
        low, high = self.starts[last], self.starts[last + 1]
        for k in range(windows.shape[1] - 2, -1, -1):
            word = windows[:, k]
            a, b = self._rank(word, low, high)
            low, high = self.starts[word] + a, self.starts[word] + b
        return low, high


def smallest_refs(texts: list[np.ndarray], refs: np.ndarray, width: int) -> list[np.ndarray]:
    """For every window of each text the smallest ref among the texts that hold it."""
    _, codes = np.unique(np.concatenate(texts), return_inverse=True)
    texts = np.split(codes + 1, np.cumsum([len(t) for t in texts])[:-1])
    index = FMIndex(texts)
    windows = np.concatenate([np.lib.stride_tricks.sliding_window_view(t, width) for t in texts])
    low, high = (np.concatenate(x) for x in zip(*(index.find(windows[i:i + 200_000]) for i in range(0, len(windows), 200_000)), strict=True))
    ranges, which = np.unique(low, return_index=True)
    edges = np.column_stack((ranges, high[which])).ravel()
    by_suffix = np.append(refs[index.owner[index.suffixes]], np.iinfo(np.int64).max)
    least = np.minimum.reduceat(by_suffix, edges)[::2]
    return np.split(least[np.searchsorted(ranges, low)], np.cumsum([len(t) - width + 1 for t in texts])[:-1])


def _read(part: Texts) -> Units:
    found = words(part, SPACED)
    return Units(found.hashes, found.bounds, found.starts, found.ends)


def _match(stretches: DataFrame, kind: Kind) -> DataFrame:
    def work(table: pa.Table) -> pa.Table:
        refs, places = table["least"].to_numpy(), table["places"].to_numpy()
        texts = [units.values[a:b] for part in text_slices(table["units"].cast(pa.string())) for units in [_read(part)]
                 for a, b in zip(units.bounds[:-1], units.bounds[1:], strict=True)]
        found = smallest_refs(texts, refs, kind.width)
        windows = [np.arange(len(x)) if n > 1 else np.flatnonzero(x < ref) for x, ref, n in zip(found, refs, places, strict=True)]
        return window_runs(table, windows, [x[w] for x, w in zip(found, windows, strict=True)])

    return stretches.groupBy("shard", "p", "q").applyInArrow(work, RUNS)


def _kept(part: Texts, units: Units, i: int, keep: np.ndarray) -> bytes:
    own = part.data[part.bounds[i]:part.bounds[i + 1]].tobytes().split()
    return b" ".join(own) if keep.all() else b" ".join([w for w, k in zip(own, keep.tolist(), strict=True) if k])


def remove_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """What is left of each document without passages that a document with a smaller id has too.

    Words are runs without ASCII white space. A word goes if it lies in ``width`` consecutive
    words that also occur in a document with a smaller id; what other documents lose makes no
    difference. One row per document: ``doc_id, n_words, n_removed, kept_sha256`` (of the words
    left, joined by spaces), ``n_spans`` (removed runs). NULL and empty texts have no words. A NULL id comes
    after all others. Rows that share an id, or have none, are documents of their own, and none is earlier than another.
    """
    last = (1 << 63) - 1
    own = docs.select(column(docs, "doc_id").cast("long").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    own = own.withColumn("ref", F.coalesce("doc_id", F.lit(last)))
    kind = Kind(_read, _kept, width, max(1, width // 2), ordered=True)
    return remove_repeats(own, kind, _match).select("doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256", "n_spans")
