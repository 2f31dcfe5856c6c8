"""Delete passages that a document shares, line for line, with an earlier one.

Documents with the same lines throughout are copies; only the one with the smallest id goes
on. The others meet through passages, runs of lines just long enough to be deleted: each leads
to the first document that holds the whole run. So every passage counts, however common it or
its single lines are. The two are aligned by a patience diff, which anchors on lines that occur once in both documents and
grows blocks around them. Blocks long enough are deleted from the later document. A diff leaves out
what is repeated or stands in another order, so stretches that led to the partner and are still
there are aligned with it again, each alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.frames import column, map_arrow, saved
from pickrank.llm.tokens import prefix_hashes, range_hashes

MIN_CHARS = 100


def passages(lines: list[int], sizes: list[int], min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shortest runs of ``min_chars`` characters from each line on and up to each line: hash, start and end.

    Together they cover every line of any longer run, and nothing beyond it is needed to find them.
    """
    at, line = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), np.arange(len(lines))
    ends = np.maximum(np.searchsorted(at, at[:-1] + min_chars), line + 1)
    starts = np.minimum(np.searchsorted(at, at[1:] - min_chars, "right") - 1, line)
    on, up = ends <= len(lines), starts >= 0
    starts, ends = np.concatenate([line[on], starts[up]]), np.concatenate([ends[on], line[up] + 1])
    return range_hashes(prefix_hashes(np.array(lines, np.int64).view(np.uint64)), starts, ends).view(np.int64), starts, ends


def shared_lines(old: list[int], new: list[int], sizes: list[int], known: list[tuple[int, int]], min_chars: int) -> np.ndarray:
    """Mark the lines of ``new`` in blocks of ``min_chars`` characters or more that it shares with ``old``.

    ``known`` has the passages of ``new`` that ``old`` holds too. Those not found by aligning the whole documents are aligned in
    the stretches they form, and at last one by one.
    """
    gone = np.zeros(len(new), bool)

    def delete(first: int, last: int, part: bool = True) -> None:
        for _, j, n in aligned(old, new[first:last], part):
            if sum(sizes[first + j:first + j + n]) >= min_chars:
                gone[first + j:first + j + n] = True

    delete(0, len(new), part=False)
    left = [(i, j) for i, j in sorted(known) if not gone[i:j].all()]
    stretches: list[list[int]] = []
    for i, j in left:
        if stretches and i < stretches[-1][1]:
            stretches[-1][1] = max(j, stretches[-1][1])
        else:
            stretches.append([i, j])
    for i, j in (*stretches, *left):
        if not gone[i:j].all():
            delete(i, j)
    return gone


def aligned(old: list[int], new: list[int], part: bool = False) -> list[tuple[int, int, int]]:
    """Common blocks of two lists of lines by patience diff: start in each, and length.

    With ``part``, ``new`` is a part of a document that may stand anywhere in ``old``: then equal first or last lines mean
    nothing, and where no line is unique in both the longest common run is the anchor.
    """
    # Ranges still to be aligned, and whether equal lines at their start and end belong together.
    pairs, open_ = [], [(0, len(old), 0, len(new), not part, not part)]
    while open_:
        a, a_end, b, b_end, head, tail = open_.pop()
        while head and a < a_end and b < b_end and old[a] == new[b]:
            pairs.append((a, b))
            a, b = a + 1, b + 1
        while tail and a < a_end and b < b_end and old[a_end - 1] == new[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            pairs.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        counts, others = Counter(old[a:a_end]), Counter(new[b:b_end])
        place = {x: a + i for i, x in enumerate(old[a:a_end]) if counts[x] == 1 and others[x] == 1}
        tops: list[int] = []
        piles: list[tuple[int, int, tuple | None]] = []
        for j in range(b, b_end):
            if (i := place.get(new[j])) is not None:
                k = bisect_left(tops, i)
                card = (i, j, piles[k - 1] if k else None)
                tops[k:k + 1], piles[k:k + 1] = [i], [card]
        card = piles[-1] if piles else None
        while card:
            i, j, card = card
            open_.append((i, a_end, j, b_end, True, tail))
            a_end, b_end, tail = i, j, True
        if piles:
            open_.append((a, a_end, b, b_end, head, True))
        elif part and not others.keys().isdisjoint(counts):
            i, j, n = SequenceMatcher(None, old, new, autojunk=False).find_longest_match(a, a_end, b, b_end)
            open_ += [(a, i, b, j, head, True), (i, a_end, j, b_end, True, tail)]
    blocks: list[tuple[int, int, int]] = []
    for i, j in sorted(pairs):
        if blocks and blocks[-1][0] + blocks[-1][2] == i and blocks[-1][1] + blocks[-1][2] == j:
            blocks[-1] = (*blocks[-1][:2], blocks[-1][2] + 1)
        else:
            blocks.append((i, j, 1))
    return blocks


def _passages(min_chars: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.unique(passages(lines, sizes, min_chars)[0])
                   for lines, sizes in zip(*(batch.column(c).to_pylist() for c in ("lines", "sizes")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), pa.array(out, pa.list_(pa.int64()))],
                                             ["doc_id", "content", "passages"])

    return work


def _shared_lines(min_chars: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            names = ("old_lines", "lines", "sizes", "common")
            for old, new, sizes, common in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
                hashes, starts, ends = passages(new, sizes, min_chars)
                own = np.isin(hashes, common)
                out.append(np.flatnonzero(shared_lines(old, new, sizes, list(zip(starts[own].tolist(), ends[own].tolist(), strict=True)), min_chars)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("content"), pa.array(out, pa.list_(pa.int32()))],
                                             ["doc_id", "content", "shared"])

    return work


def remove_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents without lines that an earlier document holds.

    One row per document: ``doc_id, n_lines, n_removed, n_partners`` (documents that lines
    were shared with), ``text`` (what is left). Documents come in the order of their ids. A block
    of lines is removed from ``min_chars`` characters on; a copy of an earlier document
    loses all lines. NULL stays NULL and has no lines, an empty text has one empty line. Documents without id
    are left alone; rows that share an id are aligned each for itself.
    """
    lines = F.transform(F.split("text", "\n"), lambda x: F.xxhash64(x))
    text = docs.select(column(docs, "doc_id").alias("doc_id"), column(docs, "text").cast("string").alias("text"))
    text = text.withColumn("content", F.xxhash64("text", F.octet_length("text")))
    rows = saved(text.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        "doc_id", "content", lines.alias("lines"), F.transform(F.split("text", "\n"), F.length).alias("sizes")), "lines")
    first = rows.groupBy("content").agg(F.min("doc_id").alias("first"))
    own = saved(rows.join(first, "content").where("doc_id = first").drop("first").dropDuplicates(["doc_id", "content"]), "distinct-lines")

    held = map_arrow(own.select("doc_id", "content", "lines", "sizes"), _passages(min_chars), "doc_id long, content long, passages array<long>").select(
        "doc_id", "content", F.explode("passages").alias("passage"))
    common = held.groupBy("passage").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "content")).alias("old")).where("n > 1")
    met = held.join(common, "passage").where("old.doc_id < doc_id").select(
        "doc_id", "content", F.col("old.doc_id").alias("old"), F.col("old.content").alias("old_content"), "passage").groupBy(
        "doc_id", "content", "old", "old_content").agg(F.collect_list("passage").alias("common"))
    old = own.select(F.col("doc_id").alias("old"), F.col("content").alias("old_content"), F.col("lines").alias("old_lines"))
    pairs = met.join(own, ["doc_id", "content"]).join(old, ["old", "old_content"])
    found = map_arrow(pairs.select("doc_id", "content", "lines", "sizes", "old_lines", "common"), _shared_lines(min_chars),
                      "doc_id long, content long, shared array<int>").where(F.size("shared") > 0)
    gone = saved(found.groupBy("doc_id", "content").agg(F.array_distinct(F.flatten(F.collect_list("shared"))).alias("gone"),
                                                        F.count("*").alias("partners")), "shared-lines")
    copies = rows.join(first, "content").where("first < doc_id").select("doc_id", "content", F.lit(True).alias("copy")).distinct()
    out = text.join(gone.unionByName(copies, allowMissingColumns=True), ["doc_id", "content"], "left")
    parts = F.split("text", "\n")
    left = F.filter(parts, lambda _, i: ~F.array_contains(F.col("gone"), i))
    n_lines = F.coalesce(F.size(parts), F.lit(0))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(n_lines)
    return out.select(
        "doc_id", n_lines.alias("n_lines"),
        F.when(F.col("copy"), n_lines).otherwise(F.coalesce(F.when(F.col("gone").isNotNull(), F.size("gone")), F.lit(0))).alias("n_removed"),
        F.when(F.col("copy"), 1).otherwise(F.coalesce("partners", F.lit(0))).cast("int").alias("n_partners"),
        F.when(F.col("copy"), "").when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"))
