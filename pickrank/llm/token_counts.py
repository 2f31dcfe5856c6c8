"""Count the tokens of whole texts for a SentencePiece BPE vocabulary, without encoding them.

No piece of such a vocabulary has a space after another character, so a text falls into
pre-tokens (spaces and the word after them) that are merged independently. The pre-tokens that a
batch has and earlier batches did not are laid out as one ragged array of symbols. In each step
every pre-token merges its pair of lowest rank, all of them at once, until no pair is left;
the symbols that survive are the tokens. Counts of pre-tokens are remembered within a task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.frames import column, map_arrow
from pickrank.llm.tokens import BYTE_VALUES, SLICE_BYTES, prefix_hashes, range_hashes, text_slices

SPACE = "▁"
REMEMBERED = 500_000
_NEVER = np.iinfo(np.int32).max


def default_model() -> str:
    """The 32,000-piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class MergeTable:
    """Which pairs of symbols merge, in which order, and into what; symbols are numbers."""

    def __init__(self, pieces: list[str], scores: list[float]):
        singles = sorted({c for p in pieces for c in p} - set(pieces))
        names = [*pieces, *singles]
        ids = {name: i for i, name in enumerate(names)}
        order = np.unique(-np.array(scores), return_inverse=True)[1].astype(np.int32)
        left, right, into = (np.array(x, np.int64) for x in zip(*(
            (ids[p[:k]], ids[p[k:]], i) for i, p in enumerate(pieces) for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids), strict=True))
        self.size = len(names)
        keys = left * self.size + right
        by_key = np.argsort(keys)
        self.keys, self.into, self.rank = keys[by_key], into[by_key].astype(np.int32), order[into[by_key]]
        #: Symbols that can take part in a merge of a lower rank than their own.
        ranks = np.append(order, np.full(len(singles), -1, np.int32))
        self.early = np.zeros(self.size, bool)
        for part in (left, right):
            self.early[part[order[into] <= ranks[part]]] = True
        self.reach = 2 * max(map(len, pieces)) + 2
        self.alphabet = np.array(sorted(ord(c) for c in ids if len(c) == 1), np.uint32)
        self.letters = np.array([ids[chr(c)] for c in self.alphabet.tolist()], np.int32)
        self.n_pieces = len(pieces)
        self.splits = not any(SPACE in p.lstrip(SPACE) for p in pieces)

    @classmethod
    def load(cls, model: bytes) -> MergeTable:
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [i for i in range(vocabulary.get_piece_size())
                 if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))]
        return cls([vocabulary.id_to_piece(i) for i in plain], [vocabulary.get_score(i) for i in plain])

    def _start(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each character (-1: none), and its tokens if it stays alone: one, or one for each UTF-8 byte."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[at] == codes, self.letters[at], -1)
        size = 1 + (codes >= 0x80).astype(np.int8) + (codes >= 0x800) + (codes >= 0x10000)
        return symbols, np.where((symbols >= 0) & (symbols < self.n_pieces), 1, size)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair; pairs that never merge have the last rank."""
        key = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.rank[at], _NEVER), self.into[at]

    def _in_order(self, at: np.ndarray, owner: np.ndarray, symbols: np.ndarray, new: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Of the pairs about to merge, those that no merge further left can still change.

        A merged pair may at once take part in a pair of lower rank, which comes before the other
        equal pairs. What follows from it stays within a piece's length, so only near pairs must wait.
        """
        left, right = np.maximum(at - 1, 0), np.minimum(at + 2, len(symbols) - 1)
        before = symbols[left]
        before[1:] = np.where(at[1:] - 2 == at[:-1], new[:-1], before[1:])
        own = owner[at]
        cause = (((self._pairs(before, new)[0] <= least[own]) & (owner[left] == own) & (left < at))
                 | ((self._pairs(new, symbols[right])[0] <= least[own]) & (owner[right] == own) & (right == at + 2)))
        group = np.zeros(len(at), np.int64)
        group[1:] = np.cumsum((own[1:] != own[:-1]) | (at[1:] - at[:-1] > self.reach))
        causes = np.cumsum(cause) - cause
        first = np.searchsorted(group, np.arange(group[-1] + 1))
        return at[causes == causes[first][group]]

    def counts(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How many tokens each pre-token has: ``codes`` are characters, ``starts`` where each one begins."""
        total = np.zeros(len(starts), np.int64)
        which, (symbols, cost) = np.arange(len(starts)), self._start(np.where(codes == ord(" "), ord(SPACE), codes))
        rank, into = np.full(len(codes), _NEVER, np.int32), np.zeros(len(codes), np.int32)
        rank[:-1], into[:-1] = self._pairs(symbols[:-1], symbols[1:])
        rank[starts[1:] - 1] = _NEVER
        while len(starts):
            sizes = np.diff(np.append(starts, len(symbols)))
            least = np.minimum.reduceat(rank, starts)
            going = least < _NEVER
            if not going.all():
                total[which[~going]] = np.add.reduceat(cost, starts, dtype=np.int64)[~going]
                stay = np.repeat(going, sizes)
                which, least, sizes = which[going], least[going], sizes[going]
                symbols, cost, rank, into = symbols[stay], cost[stay], rank[stay], into[stay]
                starts = np.cumsum(sizes) - sizes
                if not len(starts):
                    break
            owner = np.repeat(np.arange(len(starts)), sizes)
            at = np.flatnonzero(rank == least[owner])
            # Of overlapping pairs, as in "aaa", every second one merges, from the left.
            new = np.ones(len(at), bool)
            new[1:] = at[1:] != at[:-1] + 1
            run = np.flatnonzero(new)
            at = at[(at - np.repeat(at[run], np.diff(np.append(run, len(at))))) % 2 == 0]
            if self.early[into[at]].any():
                at = self._in_order(at, owner, symbols, into[at], least)
            symbols[at], cost[at] = into[at], 1
            last = at + 1 == starts[owner[at]] + sizes[owner[at]] - 1
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            sizes = sizes - np.bincount(owner[at], minlength=len(starts))
            symbols, cost, rank, into = symbols[keep], cost[keep], rank[keep], into[keep]
            starts = np.cumsum(sizes) - sizes
            rank[moved[last]] = _NEVER
            redo = moved[~last]
            rank[redo], into[redo] = self._pairs(symbols[redo], symbols[redo + 1])
            before = moved[~np.isin(moved, starts)] - 1
            rank[before], into[before] = self._pairs(symbols[before], symbols[before + 1])
        return total


class TokenCounter:
    """Counts tokens of texts; remembers pre-tokens it has seen."""

    def __init__(self, table: MergeTable):
        self.table, self.seen = table, {}

    def _segments(self, data: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
        """Tokens of neighbouring pre-tokens of ``data``, the last of which ends at ``end``."""
        first = starts[0]
        data, starts = data[first:end], starts - first
        ends = np.append(starts[1:], len(data))
        hashes, where, which = np.unique(range_hashes(prefix_hashes(BYTE_VALUES[data]), starts, ends), return_index=True, return_inverse=True)
        counts = np.array([self.seen.get(h, 0) for h in hashes.tolist()], np.int64)
        new = np.flatnonzero(counts == 0)
        if len(new):
            sizes = (ends - starts)[where[new]]
            offsets = np.cumsum(sizes) - sizes
            text = data[np.repeat(starts[where[new]] - offsets, sizes) + np.arange(sizes.sum())]
            characters = np.cumsum((text & 0xC0) != 0x80)
            codes = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32)
            counts[new] = self.table.counts(codes, characters[offsets] - 1)
            if len(self.seen) > REMEMBERED:
                self.seen.clear()
            self.seen.update(zip(hashes[new].tolist(), counts[new].tolist(), strict=True))
        return counts[which]

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text; a NULL or empty one has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(*(pa.scalar(x, pa.large_string()) if isinstance(x, str) else x for x in ("", pc.replace_substring(texts, SPACE, " "), " ")))
        out = np.zeros(len(texts), np.int64)
        for part in text_slices(spaced):
            blank = part.data == 0x20
            begins = blank.copy()
            begins[1:] &= ~blank[:-1]
            if not self.table.splits:
                begins[:] = False
            begins[part.bounds[:-1]] = True
            starts = np.flatnonzero(begins)
            cuts = np.unique(np.searchsorted(starts, np.arange(0, len(part.data), SLICE_BYTES)))
            counts = np.concatenate([self._segments(part.data, starts[a:b], starts[b] if b < len(starts) else len(part.data))
                                     for a, b in zip(cuts, np.append(cuts[1:], len(starts)), strict=True) if a < b])
            out[part.first:part.first + len(part.bounds) - 1] = np.add.reduceat(counts, np.searchsorted(starts, part.bounds[:-1]))
        out[pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)] = 0
        return out


def count_tokens(docs: DataFrame, model: str | None = None, limit: int = 4096) -> DataFrame:
    """How many tokens each document has for a SentencePiece BPE model, and whether they exceed ``limit``.

    ``model`` is a vocabulary file (default: see ``default_model``). It is read once here and sent to the tasks,
    so executors need no copy. One row per document, whatever ids repeat: ``doc_id, n_bytes`` (UTF-8)``, n_tokens,
    over_limit``. There are no begin, end or added special tokens; their strings in a text are plain text. A NULL
    text counts as empty, with 0 tokens.
    """
    with open(model or default_model(), "rb") as file:
        table = MergeTable.load(file.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(table)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            counts = counter.count(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    own = docs.select(column(docs, "doc_id").cast("long").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    counted = map_arrow(own, work, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > F.lit(limit))
