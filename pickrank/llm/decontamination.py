"""Find and remove documents that quote benchmark items word for word.

Each batch of documents is a shard with a suffix array of its own. Every suffix
of every benchmark item is looked up in it by binary search, which gives all
places where the item's words stand in the shard, and how long the longest
quotation is. The array holds only suffixes that begin like some item, so its
size follows the quotations and not the corpus, and documents are never shuffled.

The benchmark travels to the tasks in blocks of bounded size, as one hash for each word; a
large benchmark takes several blocks, each in a scan step of its own within the same job.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank.llm.frames import column, free_name, map_arrow
from pickrank.llm.tokens import ALPHANUMERIC_LOWER, covered, text_slices, window_hashes, words

BLOCK_BYTES = 16 << 20
#: Item suffixes that are searched for at a time.
SEARCH_ROWS = 1 << 17
_LEAD = 4

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.IntegerType())),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.IntegerType()),
    T.StructField("longest_at", T.IntegerType()),
])


class Suffixes(NamedTuple):
    """The suffixes of a block of items that are long enough to count, cut to the window width.

    Each is a place in ``hashes``, the words of all items with zeros between them.
    """

    hashes: np.ndarray
    places: np.ndarray
    widths: np.ndarray
    items: np.ndarray
    ids: list[str | None]

    def rows(self, own: slice | np.ndarray, width: int) -> np.ndarray:
        """The first ``width`` words of some suffixes."""
        return self.hashes[self.places[own][:, None] + np.arange(width)]


def item_suffixes(ids: list[str | None], texts: list[str | None], window: int) -> Suffixes:
    """Cut the items into suffixes; an item shorter than the window gives one, its whole text."""
    none = np.zeros(0, np.int32)
    hashes, places, widths, items, at = [none.astype(np.uint64)], [none], [none], [none], 0
    for part in text_slices(pa.array(texts, pa.large_string())):
        found = words(part, ALPHANUMERIC_LOWER)
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True)):
            if a == b:
                continue
            width = min(window, b - a)
            n = b - a - width + 1
            hashes += [found.hashes[a:b], np.zeros(window - width + 1, np.uint64)]
            places.append(np.arange(at, at + n, dtype=np.int32))
            widths.append(np.full(n, width, np.int32))
            items.append(np.full(n, part.first + i, np.int32))
            at += n + window
    return Suffixes(*map(np.concatenate, (hashes, places, widths, items)), ids)


def beginnings(block: Suffixes) -> dict[int, np.ndarray]:
    """For each number of leading words that is looked at, a table of the hashes with which suffixes begin.

    A table has at least eight places for each suffix, so few other words pass it, however large the block.
    """
    leads, tables = np.minimum(block.widths, _LEAD), {}
    for lead in np.unique(leads).tolist():
        own = np.flatnonzero(leads == lead)
        seen = np.zeros(1 << max(20, (8 * len(own)).bit_length()), bool)
        seen[_place(window_hashes(block.hashes, lead)[block.places[own]], seen)] = True
        tables[lead] = seen
    return tables


def _place(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(65 - len(table).bit_length())


def search(sorted_rows: np.ndarray, wanted: np.ndarray, widths: np.ndarray, after: bool) -> np.ndarray:
    """Binary search of all wanted prefixes at once: the first row not before (or after) each."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(sorted_rows))
    ignored = np.arange(wanted.shape[1]) >= widths[:, None]
    every = np.arange(len(wanted))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, len(sorted_rows) - 1)
        row = sorted_rows[middle]
        differs = (row != wanted) & ~ignored
        first = differs.argmax(axis=1)
        same = ~differs[every, first]
        before = np.where(same, after, row[every, first] < wanted[every, first])
        low = np.where(open_ & before, middle + 1, low)
        high = np.where(open_ & ~before, middle, high)
    return low


def quotations(texts: pa.Array, block: Suffixes, tables: dict[int, np.ndarray], window: int):
    """All places in the texts where an item's window stands; ``tables`` are the block's ``beginnings``.

    Returns each text's number of words and, per place: text, word index in the
    text, and the suffix of ``block``.
    """
    counts = np.zeros(len(texts), np.int64)
    rows, owner, place = [], [], []
    for part in text_slices(texts):
        found = words(part, ALPHANUMERIC_LOWER)
        n_texts = len(part.bounds) - 1
        counts[part.first:part.first + n_texts] = np.diff(found.bounds)
        starts = [np.zeros(0, np.int64)]
        for lead, seen in tables.items():
            starts.append(np.flatnonzero(seen[_place(window_hashes(found.hashes, lead), seen)]))
        starts = np.unique(np.concatenate(starts))
        text = np.searchsorted(found.bounds, starts, "right") - 1
        padded = np.concatenate((found.hashes, np.zeros(window, np.uint64)))
        at = starts[:, None] + np.arange(window)
        rows.append(np.where(at < found.bounds[text + 1][:, None], padded[at], np.uint64(0)))
        owner.append(part.first + text)
        place.append(starts - found.bounds[text])
    none = np.zeros(0, np.int64)
    if not rows:
        return counts, none, none, none
    rows, owner, place = np.concatenate(rows), np.concatenate(owner), np.concatenate(place)
    if not len(rows):
        return counts, none, none, none
    array = np.lexsort(rows.T[::-1])
    ordered = rows[array]
    matches = [(none, none)]
    for first in range(0, len(block.places), SEARCH_ROWS):
        own = slice(first, first + SEARCH_ROWS)
        wanted, widths = block.rows(own, window), block.widths[own]
        low, high = (search(ordered, wanted, widths, after) for after in (False, True))
        n = high - low
        matches.append((array[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], first + np.repeat(np.arange(len(n)), n)))
    at, which = map(np.concatenate, zip(*matches, strict=True))
    return counts, owner[at], place[at], which


def longest_runs(text: np.ndarray, place: np.ndarray, which: np.ndarray, block: Suffixes):
    """Join windows that continue one another into quotations: text, first word, number of words."""
    item_place = block.places[which]
    order = np.lexsort((place, item_place - place, text))
    text, place, item_place, width = text[order], place[order], item_place[order], block.widths[which][order]
    begins = np.ones(len(text), bool)
    begins[1:] = (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1) | (item_place[1:] != item_place[:-1] + 1)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(text)) - 1
    return text[first], place[first], last - first + width[first]


def _searcher(block: Suffixes, window: int, text_name: str, found_name: str, known: bool):
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int32())), ("items", pa.list_(pa.string())),
                      ("longest", pa.int32()), ("longest_at", pa.int32())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = beginnings(block)
        for batch in batches:
            n_words, text, place, which = quotations(batch.column(text_name), block, tables, window)
            out = [{"n_words": n, "hits": [], "items": [], "longest": 0, "longest_at": None} for n in n_words.tolist()]
            order = np.argsort(text, kind="stable")
            quoting, starts = np.unique(text[order], return_index=True)
            for t, own in zip(quoting.tolist(), np.split(order, starts)[1:], strict=True):
                hits = np.flatnonzero(covered(place[own], block.widths[which[own]], n_words[t]))
                ids = {block.ids[i] for i in np.unique(block.items[which[own]]).tolist()} - {None}
                out[t] |= {"hits": hits.tolist(), "items": sorted(ids)}
            for t, at, n in zip(*(x.tolist() for x in longest_runs(text, place, which, block)), strict=True):
                if n > out[t]["longest"]:
                    out[t] |= {"longest": n, "longest_at": at}
            columns = {name: batch.column(name) for name in batch.schema.names}
            if known:
                for new, old in zip(out, columns[found_name].to_pylist(), strict=True):
                    new["hits"] = sorted({*new["hits"], *old["hits"]})
                    new["items"] = sorted({*new["items"], *old["items"]})
                    if old["longest"] >= new["longest"]:
                        new |= {"longest": old["longest"], "longest_at": old["longest_at"]}
            columns[found_name] = pa.array(out, kind)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return work


def find_quotations(docs: DataFrame, benchmark: DataFrame, found: str, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text", window: int = 13, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document what it quotes from the benchmark, as a struct column named ``found``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z in
    lower case. A quotation is any run of ``window`` words of an item; an item with
    fewer words counts as a whole, one without words or with NULL text never. The struct
    has the document's ``n_words``, the sorted word indexes within quotations (``hits``),
    the ids of quoted items as sorted strings (``items``; an item without id marks words but
    is not listed), and length and first word of the longest quotation.

    NULL and empty texts have no words. All rows and columns of ``docs`` are kept as they are.
    """
    items = benchmark.select(column(benchmark, item_id).cast("string").alias("id"),
                             column(benchmark, item_text).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    schema = T.StructType([*docs.schema.fields, T.StructField(found, FOUND)])
    out = docs
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).distinct().collect()
        block = item_suffixes([r.id for r in part], [r.text for r in part], window)
        out = map_arrow(out, _searcher(block, window, text, found, known=k > 0), schema)
    return out


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  **settings) -> DataFrame:
    """What each document quotes from the benchmark, and whether that makes it contaminated.

    One row per document: ``doc_id, n_words, n_hit`` (words within quotations), ``n_items``,
    ``items_sha256`` (of the quoted items' ids, sorted as strings and joined by commas),
    ``contaminated`` (quotations make up a twentieth of its words or more), ``items``,
    ``longest_quotation`` and ``longest_at``. See ``find_quotations`` for words and windows.
    """
    own = docs.select(column(docs, doc_id).alias("doc_id"), column(docs, text).cast("string").alias("text"))
    f = find_quotations(own, benchmark, "found", **settings)
    n_hit = F.size("found.hits").cast("long")
    return f.select(
        "doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), _contaminated(F.col("found")).alias("contaminated"),
        "found.items", F.col("found.longest").alias("longest_quotation"), "found.longest_at")


def _contaminated(found):
    n_hit = F.size(found["hits"])
    return (n_hit > 0) & (20 * n_hit >= found["n_words"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents that are not contaminated, with their columns as they were."""
    found = free_name(docs, "found")
    return (find_quotations(docs, benchmark, found, **settings)
            .where(~_contaminated(F.col(found))).drop(found))
