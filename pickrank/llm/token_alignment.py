"""Align the tokens of two tokenizers over the same texts, and find each token's usual counterpart.

Both tokenizers cut the same bytes. Where both end a token, the text falls into groups. Shared cuts are
found by divide and conquer: an interval looks for a shared end near its middle, splits there and goes on with
both halves; one without a shared end inside is a group. All intervals of many texts take each step together.

How many documents link a pair of tokens is counted over the whole corpus. Documents belong to
blocks, so a pair is shuffled once for each block that has it, not for each place. No row holds a whole block.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.llm.frames import column, map_arrow, saved

SLICE_CHARS = 1 << 18
BLOCK_PAIRS = 1_500_000
REMEMBERED = 500_000
REMEMBERED_CHARS = 10_000_000


def default_tokenizers() -> tuple[str, str]:
    """A byte-level BPE and a SentencePiece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is printable, else one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Encoded(NamedTuple):
    """The tokens of several texts, one after another, and how many each text has."""

    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


class Ragged:
    """Lists of numbers that are added in batches and taken by number."""

    def __init__(self):
        self.values, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def add(self, lists: list[list[int]]) -> None:
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(x) for x in lists]))
        self.values = np.append(self.values, np.fromiter((i for x in lists for i in x), np.int32, self.ends[-1] - len(self.values)))

    def take(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.ends[at + 1] - self.ends[at]
        return self.values[np.arange(sizes.sum()) + np.repeat(self.ends[at] - (np.cumsum(sizes) - sizes), sizes)].astype(np.int64), sizes


class Tokenizers:
    """Both tokenizers, with the bytes of each of their tokens.

    Both start a token where a space follows other text. So texts are encoded by words, and words
    that a task has seen are looked up. Tokenizers without this property get whole texts.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tokenizers

        self.a = tokenizers.Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters, rules = _byte_characters(), json.loads(byte_level)
        added = {t["content"] for t in rules["added_tokens"]}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = token.encode() if token in added else bytes(letters[c] for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in x]) for x in (self.a_bytes, self.b_bytes))
        self.labels = pa.array([f"{i}{m}" for n, marks in ((len(self.a_bytes), ",|"), (len(names), ",;")) for i in range(n) for m in marks])
        steps = rules["pre_tokenizer"] or {}
        by_word = rules["normalizer"] is None and steps.get("type") == "ByteLevel" and steps.get("use_regex", True) and not any("▁" in p.lstrip("▁") for p in names)
        self.split = re.compile(r"(?<=\S)(?= )").split if by_word else lambda text: [text]
        self._forget()

    def _forget(self) -> None:
        self.known, self.n_chars, self.a_lists, self.b_lists, self.same = {}, 0, Ragged(), Ragged(), np.zeros(0, bool)

    def encode(self, texts: list[str]) -> Encoded:
        """The ids of both for each text; none if a text is empty or one of them does not keep its bytes."""
        if len(self.known) > REMEMBERED or self.n_chars > REMEMBERED_CHARS:
            self._forget()
        words = [self.split(" " + t) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(itertools.chain.from_iterable(words)) if w not in self.known]
        if new:
            a = [x.ids for x in self.a.encode_batch_fast(new, add_special_tokens=False)]
            b = self.b.encode([w[1:] for w in new], num_threads=1)
            # The second tokenizer adds the space itself, but none to an empty text.
            b = [[self.b.piece_to_id("▁")] if w == " " else x for w, x in zip(new, b, strict=True)]
            same = [b"".join(map(self.a_bytes.__getitem__, x)) == w.encode() == b"".join(map(self.b_bytes.__getitem__, y)) for w, x, y in zip(new, a, b, strict=True)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.n_chars += sum(map(len, new))
            self.a_lists.add(a)
            self.b_lists.add(b)
            self.same = np.append(self.same, same)
        sizes = np.array([len(x) for x in words], np.int64)
        at = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(words)), np.int64, sizes.sum())
        owner = np.repeat(np.arange(len(texts)), sizes)
        kept = np.bincount(owner, ~self.same[at], minlength=len(texts)) == 0
        at, owner = at[kept[owner]], owner[kept[owner]]
        (a, n_a), (b, n_b) = self.a_lists.take(at), self.b_lists.take(at)
        return Encoded(a, b, *(np.bincount(owner, n, minlength=len(texts)).astype(np.int64) for n in (n_a, n_b)))


@functools.lru_cache(maxsize=1)
def _loaded(byte_level: str, pieces: bytes) -> Tokenizers:
    """Tokenizers load slowly, so a Python worker keeps them from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizers(byte_level, pieces)


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Mark the tokens of A that end where a token of B ends.

    ``last`` has the last token of each text; texts end together. An interval of A tokens looks for a shared
    end within a distance of its middle, which grows until one is found or the interval is exhausted.
    """
    shared = np.zeros(len(a_ends), bool)
    shared[last] = True
    low, high = np.append(0, last[:-1] + 1), last
    width = np.ones(len(low), np.int64)
    while True:
        open_ = low < high
        low, high, width = low[open_], high[open_], width[open_]
        if not len(low):
            return shared
        middle = (low + high) // 2
        first, stop = np.maximum(low, middle - width + 1), np.minimum(high, middle + width)
        sizes = stop - first
        begin = np.cumsum(sizes) - sizes
        tried = np.arange(sizes.sum()) + np.repeat(first - begin, sizes)
        hit = b_ends[np.searchsorted(b_ends, a_ends[tried])] == a_ends[tried]
        away = np.where(hit, 2 * np.abs(tried - np.repeat(middle, sizes)) + (tried < np.repeat(middle, sizes)), np.iinfo(np.int64).max)
        nearest = np.minimum.reduceat(away, begin)
        found = nearest < np.iinfo(np.int64).max
        cut = middle[found] + np.where(nearest[found] % 2 == 1, -(nearest[found] // 2), nearest[found] // 2)
        shared[cut] = True
        again = ~found & ((first > low) | (stop < high))
        low, high, width = (np.concatenate(x) for x in ((low[found], cut + 1, low[again]), (cut, high[found], high[again]),
                                                        (np.ones(2 * len(cut), np.int64), width[again] * 4)))


class Aligned(NamedTuple):
    """For each text: numbers of tokens and groups, the groups as text, and its distinct links with how often each occurs."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    digests: list[str]
    owner: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def align(encoded: Encoded, a_sizes: np.ndarray, b_sizes: np.ndarray, labels: pa.Array) -> Aligned:
    """Group and link the tokens of many texts; ``labels`` has ``id,`` and ``id|`` for A, then ``id,`` and ``id;`` for B."""
    a, b, n_a, n_b = encoded
    n_groups, digests = np.zeros(len(n_a), np.int64), [""] * len(n_a)
    if not len(a):
        none = np.zeros(0, np.int64)
        return Aligned(n_a, n_b, n_groups, digests, none, none, none)
    texts = np.flatnonzero(n_a)
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    a_last = shared_ends(a_ends, b_ends, np.cumsum(n_a[texts]) - 1)
    cuts = np.flatnonzero(a_last)
    b_cuts = np.searchsorted(b_ends, a_ends[cuts])
    b_last = np.zeros(len(b), bool)
    b_last[b_cuts] = True
    # Groups as text: each one's A tokens, then its B tokens.
    a_group = np.cumsum(a_last) - a_last
    b_group = np.cumsum(b_last) - b_last
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.append(0, b_cuts + 1)[a_group]] = 2 * a + a_last
    codes[np.arange(len(b)) + (cuts + 1)[b_group]] = 2 * (len(a_sizes) + b) + b_last
    written = labels.take(pa.array(codes))
    _, offsets, data = written.buffers()
    offsets, data = np.frombuffer(offsets, np.int32), memoryview(data)
    stops = np.cumsum((n_a + n_b)[texts])
    for i, x, y in zip(texts.tolist(), offsets[np.append(0, stops[:-1])].tolist(), offsets[stops].tolist(), strict=True):
        digests[i] = hashlib.sha256(data[x:y - 1]).hexdigest()
    owner = np.repeat(np.arange(len(n_a)), n_a)
    n_groups += np.bincount(owner[cuts], minlength=len(n_a))
    first = np.searchsorted(b_ends, a_ends - a_sizes[a], "right")
    number = np.searchsorted(b_ends, a_ends) - first + 1
    begin = np.cumsum(number) - number
    other = b[np.arange(number.sum()) + np.repeat(first - begin, number)]
    pairs, code = np.unique(np.repeat(a, number) << 32 | other, return_inverse=True)
    links, times = np.unique(np.repeat(owner, number) * len(pairs) + code, return_counts=True)
    return Aligned(n_a, n_b, n_groups, digests, links // len(pairs), pairs[links % len(pairs)], times)


#: Rows of two kinds: a document with its links as codes of its block, or a code's pair and how many of the block's documents hold it.
_LINKED = ("block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, codes array<int>, times array<int>, "
           "code int, pair long, holders int")
_LINKED_ARROW = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
                           ("groups_sha256", pa.string()), ("codes", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())), ("code", pa.int32()),
                           ("pair", pa.int64()), ("holders", pa.int32())])
_RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def _rows(block: int, n: int, values: dict) -> pa.RecordBatch:
    values["block"] = np.full(n, block)
    return pa.RecordBatch.from_arrays([pa.array(values[f.name], f.type) if f.name in values else pa.nulls(n, f.type) for f in _LINKED_ARROW], schema=_LINKED_ARROW)


def _blocks(byte_level: str, pieces: bytes):
    """Align the texts of a task. Some thousand documents make a block, which numbers its distinct pairs."""
    def pack(block: int, ids: list, parts: list[Aligned]) -> Iterator[pa.RecordBatch]:
        pairs, codes, holders = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True, return_counts=True)
        ends = np.append(0, np.cumsum(np.concatenate([np.bincount(p.owner, minlength=len(p.n_a)) for p in parts])))
        lists = {c: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for c, x in (("codes", codes), ("times", np.concatenate([p.times for p in parts])))}
        yield _rows(block, len(ids), lists | {"doc_id": ids, "groups_sha256": [d for p in parts for d in p.digests]}
                    | {c: np.concatenate([getattr(p, c) for p in parts]) for c in ("n_a", "n_b", "n_groups")})
        yield _rows(block, len(pairs), {"code": np.arange(len(pairs)), "pair": pairs, "holders": holders})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _loaded(byte_level, pieces)
        block, ids, parts, held = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            texts, numbers, start = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist(), 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and (size == 0 or size + len(texts[stop] or "") <= SLICE_CHARS):
                    size += len(texts[stop] or "")
                    stop += 1
                parts.append(align(both.encode([t or "" for t in texts[start:stop]]), both.a_sizes, both.b_sizes, both.labels))
                ids += numbers[start:stop]
                held += len(parts[-1].pairs)
                start = stop
                if held >= BLOCK_PAIRS:
                    yield from pack(block, ids, parts)
                    block, ids, parts, held = block + 1, [], [], 0
        if ids:
            yield from pack(block, ids, parts)

    return work


def _judged(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The links of a block's documents held against the counts of the whole corpus."""
    n, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
    at = counts["code"].to_numpy()
    n[at], best[at] = counts["n"].to_numpy(), counts["best"].to_numpy()
    codes, times = (pc.list_flatten(docs[c]).to_numpy() for c in ("codes", "times"))
    sizes = pc.list_value_length(docs["codes"]).to_numpy()
    ends = np.cumsum(sizes, dtype=np.int64)
    result = {c: docs[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "groups_sha256")}
    for name, values in (("n_links", times), ("n_best", times * best[codes]), ("count_sum", times * n[codes])):
        running = np.append(0, np.cumsum(values, dtype=np.int64))
        result[name] = running[ends] - running[ends - sizes]
    return pa.table({c.split()[0]: result[c.split()[0]] for c in _RESULT.split(", ")})


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """Each document's tokens in a byte-level BPE (A) and a SentencePiece vocabulary (B), cut into groups and linked.

    Both encode a space and the text, without special tokens. Groups lie between places where both end a token. A link
    is an occurrence of an A and a B token that overlap. Its count is the number of documents, corpus-wide, that link the
    same two tokens. One row per document, whatever ids repeat: ``doc_id, n_a, n_b`` (tokens), ``n_groups, n_links, n_best`` (links to the
    B token that goes most often with their A token, ties included), ``count_sum, groups_sha256`` (of ``a1,a2|b1;a3|b2`` with ids). NULL
    and empty texts, and those whose bytes a tokenizer changes, have no tokens: zeros and ''.
    """
    default = default_tokenizers() if byte_level is None or pieces is None else ("", "")
    with open(byte_level or default[0], encoding="utf-8") as a, open(pieces or default[1], "rb") as b:
        work = _blocks(a.read(), b.read())
    own = docs.select(column(docs, "doc_id").cast("long").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    linked = saved(map_arrow(own, work, _LINKED), "aligned")
    held = linked.where("code IS NOT NULL").select("block", "code", "pair", "holders")
    counts = held.groupBy("pair").agg(F.sum("holders").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    known = held.join(counts.withColumn("best", F.col("n") == most), "pair").select(F.col("block").alias("of_block"), "code", "n", "best")
    texts = linked.where("code IS NULL").drop("code", "pair", "holders")
    # Blocks are sorted on disk if need be and judged one at a time, so a task's memory does not grow with their number.
    return texts.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_judged, _RESULT)
