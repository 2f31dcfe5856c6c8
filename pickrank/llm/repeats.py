"""Find every window of a fixed width that occurs more than once in a corpus of any size.

Looking every window up everywhere would shuffle many times the corpus. Instead each window
is known by an anchor: of the short grams within it, the one with the smallest hash. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a text becomes
a short list of stretches, each with its anchor. Where a text goes round in circles, such as a
line of dashes, one stretch follows another with the same content; it is kept once, with its number.

1. The hashes of anchors and stretches are shuffled, not the texts. A stretch whose anchor
   occurs once holds no repeated window. If an anchor always stands in equal stretches,
   they repeat as a whole.
2. What is left are stretches around the ends of repeated passages and around edits. They are
   sent to shards by anchor, equal ones as one, and a matcher finds the equal windows in each
   shard. A shard that many stretches fall into is cut into parts, and every two parts meet.
3. Each text is cut by what was found for it.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.frames import map_arrow, saved
from pickrank.llm.tokens import Texts, covered, mix, powers, prefix_hashes, range_hashes, text_slices
from pickrank.session import ship_package

BUCKET_BYTES = 8 << 20
_SIGN = np.uint64(1 << 63)
_EIGHT = np.uint64(0x0101010101010101)


class Units(NamedTuple):
    """What a text is made of: hash values of its units, each text's bounds among them, and the units' bytes."""

    values: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def content(self, part: Texts, first: int, last: int) -> bytes:
        """The text from one unit up to before another."""
        return part.data[self.starts[first]:self.ends[last - 1]].tobytes()


class Kind(NamedTuple):
    """How texts are read, how wide a window and an anchor are, and whether only later rows lose windows."""

    read: Callable[[Texts], Units]
    keep: Callable[[Texts, Units, int, np.ndarray], bytes]
    width: int
    gram: int
    ordered: bool


class Stretches(NamedTuple):
    """Runs of windows with the same anchor: hashes of the anchor and of the run, its first and last window, and the
    place of the anchor. ``times`` such runs with the same content follow each other."""

    anchors: np.ndarray
    contents: np.ndarray
    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    times: np.ndarray

    def ends(self, width: int) -> np.ndarray:
        """The unit after the last window of the last repetition."""
        return self.first + self.times * (self.last - self.first + 1) - 1 + width


def periodic(values: np.ndarray, gram: int) -> np.ndarray:
    """Which grams repeat one short pattern at least twice."""
    found = np.zeros(len(values) - gram + 1, bool)
    short = values.astype(np.uint8)
    for period in range(1, gram // 2 + 1):
        # Most texts have no such pattern. A run of 15 equal places or more fills eight aligned ones, which one comparison tells.
        same = short[period:] == short[:-period]
        if gram - period >= 15 and not (same[:len(same) & ~7].view(np.uint64) == _EIGHT).any():
            continue
        breaks = np.flatnonzero(values[period:] != values[:-period])
        begins, ends = np.append(0, breaks + 1), np.append(breaks, len(values) - period)
        long = ends - begins >= gram - period
        for a, b in zip(begins[long].tolist(), ends[long].tolist(), strict=True):
            found[a:b - gram + period + 1] = True
    return found


def stretches(units: Units, width: int, gram: int) -> Stretches:
    """All windows of a slice of texts, as stretches in order."""
    n = len(units.values)
    if n < width:
        none = np.zeros(0, np.int64)
        return Stretches(none.astype(np.uint64), none.astype(np.uint64), none, none, none, none)
    prefix = prefix_hashes(units.values)
    grams = mix((prefix[gram:] - prefix[:-gram]) * powers(n - gram + 1)[1])
    places = np.uint64((1 << max(20, n.bit_length())) - 1)
    # Within a pattern that repeats, each place would be the first of its window. Any other gram goes before it.
    least = (grams >> np.uint64(1) & ~places) | np.arange(len(grams), dtype=np.uint64)
    least[periodic(units.values, gram)] |= _SIGN
    reach, step = width - gram + 1, 1
    while 2 * step <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if reach > step:
        least = np.minimum(least[:step - reach], least[reach - step:])
    whole = np.ones(len(least), bool)
    for end in units.bounds[1:-1].tolist():
        whole[max(0, end - width + 1):end] = False
    starts = np.flatnonzero(whole)
    at = (least[starts] & places).astype(np.int64)
    begins = np.ones(len(starts), bool)
    begins[1:] = (at[1:] != at[:-1]) | (starts[1:] != starts[:-1] + 1)
    begin = np.flatnonzero(begins)
    first, last = starts[begin], starts[np.append(begin[1:], len(starts)) - 1] if len(starts) else starts
    anchors, contents = grams[at[begin]], range_hashes(prefix, first, last + width)
    new = np.ones(len(first), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1]) | (first[1:] != last[:-1] + 1)
    head = np.flatnonzero(new)
    return Stretches(anchors[head], contents[head], first[head], last[head], at[begin][head], np.diff(np.append(head, len(new))))


def _anchors(kind: Kind, buckets: int):
    """Pack the anchors of a batch into one row per bucket."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            refs, found = batch.column("ref").to_numpy(), []
            for part in text_slices(batch.column("text")):
                units = kind.read(part)
                s = stretches(units, kind.width, kind.gram)
                owners = refs[part.first + np.searchsorted(units.bounds, s.first, "right") - 1]
                # Twice tells as much as many times.
                found.append(tuple(np.repeat(x, np.minimum(s.times, 2)) for x in (s.anchors, s.contents, owners)))
            if not found:
                continue
            anchors, contents, refs = (np.concatenate(x) for x in zip(*found, strict=True))
            bucket = (anchors % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            used, starts = np.unique(bucket[order], return_index=True)
            cut = [order[a:b] for a, b in zip(starts, np.append(starts[1:], len(order)), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(used), *(pa.array([x[rows].tobytes() for rows in cut], pa.binary()) for x in (anchors, contents, refs))],
                ["bucket", "anchors", "contents", "refs"])

    return work


def repeated_anchors(anchors: np.ndarray, contents: np.ndarray, refs: np.ndarray, ordered: bool):
    """Of each place of an anchor: whether it can hold repeated windows, and whether its stretch is to be matched."""
    order = np.lexsort((refs, contents, anchors))
    anchors, contents, refs = anchors[order], contents[order], refs[order]
    new = np.ones(len(anchors), bool)
    new[1:] = anchors[1:] != anchors[:-1]
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, len(anchors)))
    other = np.zeros(len(anchors), np.int64)
    other[1:] = (contents[1:] != contents[:-1]) & ~new[1:]
    differs = np.repeat(np.add.reduceat(other, starts) > 0, sizes)
    if ordered:
        least, most = (np.repeat(f.reduceat(refs, starts), sizes) for f in (np.minimum, np.maximum))
        repeated = (least < most) & (differs | (refs > least))
    else:
        repeated = np.repeat(sizes > 1, sizes)
    return anchors[repeated], refs[repeated], differs[repeated]


def _known(ordered: bool):
    """For each text the anchors that matter to it, from the packed anchors of a bucket."""
    def work(table: pa.Table) -> pa.Table:
        columns = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("anchors", np.uint64), ("contents", np.uint64), ("refs", np.int64)))
        anchors, refs, differs = repeated_anchors(*columns, ordered)
        # The lowest bit of an anchor tells whether its stretch is still to be matched.
        marked = (anchors & ~np.uint64(1)) | differs
        pairs = np.unique(np.rec.fromarrays((refs, marked), names="ref,mark"))
        used, starts = np.unique(pairs["ref"], return_index=True)
        offsets = pa.array(np.append(starts, len(pairs)), pa.int32())
        return pa.table({"ref": used, "marks": pa.ListArray.from_arrays(offsets, pa.array(pairs["mark"].view(np.int64)))})

    return work


RESULT = "doc_id long, n_units long, n_removed long, n_spans long, kept_sha256 string"


def _result(kind: Kind, part: Texts, units: Units, i: int, gone: np.ndarray) -> dict:
    """Counts and digest of text ``i`` without the units marked in ``gone``."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.astype(np.int8)))) == 1)
    return {"n_units": len(gone), "n_removed": int(gone.sum()), "n_spans": len(edges),
            "kept_sha256": hashlib.sha256(kind.keep(part, units, i, ~gone)).hexdigest()}


def _first_cut(kind: Kind):
    """Finish the texts of which all is known; for others give the stretches to be matched."""
    stretch = pa.struct([("anchor", pa.int64()), ("content", pa.int64()), ("first", pa.int32()), ("turn", pa.int32()),
                         ("times", pa.int32()), ("step", pa.int32()), ("units", pa.binary())])
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("ref", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("text", pa.string()), ("known", pa.list_(pa.int32())), ("open", pa.list_(stretch))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = itertools.count(TaskContext.get().partitionId() << 40)
        for batch in batches:
            ids, refs, texts, marks = (batch.column(c) for c in ("doc_id", "ref", "text", "marks"))
            out = []
            for part in text_slices(texts):
                units = kind.read(part)
                s = stretches(units, kind.width, kind.gram)
                bounds, stops = np.searchsorted(s.first, units.bounds), s.ends(kind.width)
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                    row, start, n = part.first + i, units.bounds[i], units.bounds[i + 1] - units.bounds[i]
                    marked = marks[row].values
                    marked = np.zeros(0, np.uint64) if marked is None else marked.to_numpy().view(np.uint64)
                    plain = s.anchors[a:b] & ~np.uint64(1)
                    repeated, differs = np.isin(plain, marked), np.isin(plain | np.uint64(1), marked)
                    own = np.flatnonzero(repeated) + a
                    edges = np.bincount(s.first[own] - start, minlength=n + 1) - np.bincount(stops[own] - start, minlength=n + 1)
                    gone = np.cumsum(edges)[:n] > 0
                    r = {"row": next(numbers), "doc_id": ids[row].as_py(), "ref": refs[row].as_py()}
                    if differs.any():
                        r |= {"text": texts[row].as_py(), "known": np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))).tolist(), "open": [
                            {"anchor": int(s.anchors[k].view(np.int64)), "content": int(s.contents[k].view(np.int64)), "first": int(s.first[k] - start),
                             "turn": int(s.at[k] - s.first[k]), "times": int(s.times[k]), "step": int(s.last[k] - s.first[k] + 1), "units": units.content(part, s.first[k], s.last[k] + kind.width)}
                            for k in np.flatnonzero(differs) + a]}
                    else:
                        r |= _result(kind, part, units, i, gone)
                    out.append(r)
                if len(out) > 500:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
            yield pa.RecordBatch.from_pylist(out, schema)

    return work


def _last_cut(kind: Kind):
    schema = pa.schema([("doc_id", pa.int64()), ("n_units", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for part in text_slices(batch.column("text")):
                units = kind.read(part)
                for i in range(len(part.bounds) - 1):
                    row, n = part.first + i, units.bounds[i + 1] - units.bounds[i]
                    gone = np.zeros(n, bool)
                    known = batch.column("known")[row].as_py()
                    for a, b in zip(known[::2], known[1::2], strict=True):
                        gone[a:b] = True
                    runs = batch.column("runs")[row].values
                    if runs is not None and len(runs):
                        start, length, times, step = (runs.field(c).to_numpy() for c in ("start", "n", "times", "step"))
                        again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                        gone |= covered(np.repeat(start, times) + again * np.repeat(step, times), np.repeat(length, times) - 1 + kind.width, n)
                    out.append({"doc_id": batch.column("doc_id")[row].as_py()} | _result(kind, part, units, i, gone))
            yield pa.RecordBatch.from_pylist(out, schema)

    return work


#: Runs of neighbouring windows, by the place of the first one, with the smallest ref that holds them.
RUNS = "anchor long, content long, windows array<struct<at: int, n: int, least: long>>"


def window_runs(table: pa.Table, windows: list[np.ndarray], least: list[np.ndarray]) -> pa.Table:
    """What a matcher returns: for each stretch in ``table`` its repeated windows, in order, as runs."""
    owner = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
    none = np.zeros(0, np.int64)
    at, refs = np.concatenate((*windows, none)), np.concatenate((*least, none))
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1) | (refs[1:] != refs[:-1])
    first = np.flatnonzero(new)
    runs = pa.StructArray.from_arrays([pa.array(at[first], pa.int32()), pa.array(np.diff(np.append(first, len(owner))), pa.int32()), pa.array(refs[first])],
                                      ["at", "n", "least"])
    offsets = pa.array(np.searchsorted(owner[first], np.arange(len(windows) + 1)), pa.int32())
    return pa.table({"anchor": table["anchor"], "content": table["content"], "windows": pa.ListArray.from_arrays(offsets, runs)})


def remove_repeats(docs: DataFrame, kind: Kind, match: Callable[[DataFrame, Kind], DataFrame]) -> DataFrame:
    """Cut repeated windows out of ``docs(doc_id, ref, text)``; ``ref`` orders the rows, and several may share one.

    ``match`` gets the distinct open stretches (``anchor, content, units, least`` = smallest ref,
    ``places`` = how often, ``turn`` = place of the anchor) with their ``shard, p, q``, and returns for each of them the windows that occur in
    other places (see ``window_runs``).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, size // BUCKET_BYTES)
    packed = map_arrow(docs.select("ref", "text"), _anchors(kind, buckets), "bucket int, anchors binary, contents binary, refs binary")
    marks = packed.groupBy("bucket").applyInArrow(_known(kind.ordered), "ref long, marks array<long>")
    marks = marks.groupBy("ref").agg(F.flatten(F.collect_list("marks")).alias("marks"))
    joined = docs.join(marks, "ref", "left").select("doc_id", "ref", "text", F.coalesce("marks", F.array().cast("array<long>")).alias("marks"))
    cut = saved(map_arrow(joined, _first_cut(kind), "row long, doc_id long, ref long, n_units long, n_removed long, n_spans long, kept_sha256 string, text string, "
                          "known array<int>, open array<struct<anchor: long, content: long, first: int, turn: int, times: int, step: int, units: binary>>"), "first-cut")

    places = cut.where("open IS NOT NULL").select("row", "ref", F.inline("open"))
    distinct = saved(places.groupBy("anchor", "content").agg(F.min("ref").alias("least"), F.sum("times").alias("places"), F.first("turn").alias("turn"), F.first("units").alias("units"))
                     .withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(buckets)).cast("int")), "stretches")
    parts = distinct.groupBy("shard").agg(F.ceil(F.sum(F.octet_length("units")) / (2 * BUCKET_BYTES)).cast("int").alias("parts"))
    dealt = (distinct.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("content"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.expr("filter(sequence(0, parts - 1), x -> x <> part)"))))
             .select("shard", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"), "anchor", "content", "least", "places", "turn", "units"))
    ship_package(docs.sparkSession)
    found = match(dealt, kind)
    earlier = F.col("w.least") < F.col("ref") if kind.ordered else F.lit(True)
    runs = (places.select("row", "ref", "anchor", "content", "first", "times", "step").join(found, ["anchor", "content"])
              .select("row", "ref", "first", "times", "step", F.explode("windows").alias("w")).where(earlier)
              .groupBy("row").agg(F.collect_list(F.struct((F.col("first") + F.col("w.at")).alias("start"), "w.n", "times", "step")).alias("runs")))
    rest = cut.where("open IS NOT NULL").join(runs, "row", "left").select("doc_id", "text", "known", "runs")
    names = ["doc_id", "n_units", "n_removed", "n_spans", "kept_sha256"]
    return cut.where("open IS NULL").select(names).unionByName(map_arrow(rest, _last_cut(kind), RESULT))
