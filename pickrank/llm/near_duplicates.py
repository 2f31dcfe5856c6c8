"""Group documents whose sets of five-word shingles are nearly the same.

1. Each text becomes its set of distinct shingles. Documents with equal sets form a class
   and go on as one, so a text copied a million times costs no more than one.
2. Each class gets MinHash samples. They are cut into bands, and classes that agree in a
   band are candidates. The samples are also folded into an odd sketch: a bitmap in which
   each sample flips one bit. The number of bits in which two sketches differ tells how
   many samples differ, and so how similar the sets are, from 128 bytes a document.
3. Within a band's bucket, the sketches of all classes are held against each other. Those
   that are not clearly apart form a neighbourhood. The sketch threshold is far below the
   wanted similarity, so an unlucky estimate does not part two similar documents.
4. Within a neighbourhood, links are confirmed on the full shingle sets.

A large bucket or neighbourhood is cut into parts, and every pair of parts is worked on by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.components import components
from pickrank.llm.frames import buckets_for, column, free_name, map_arrow, saved
from pickrank.llm.tokens import PLACE_VALUES, SPACED_LOWER, mix, text_slices, window_hashes, words
from pickrank.session import ship_package

SHINGLE = 5
#: At a similarity of 0.85, two sets agree in none of the bands once in ten billion times.
BANDS, ROWS = 32, 4
SKETCH_BITS = 1024
#: Pairs estimated to be this far below the wanted similarity are not neighbours. For a pair that
#: has the wanted 0.8 or more, so low an estimate comes up less than once in a hundred billion times.
MARGIN = 0.3
PART_CLASSES = 4096
PART_BYTES = 16 << 20

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS = mix(np.arange(5001, BANDS * ROWS + 5001, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is one shingle."""
    for part in text_slices(texts):
        found = words(part, SPACED_LOWER)
        hashes = window_hashes(found.hashes, SHINGLE)
        for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist(), strict=True):
            if b - a >= SHINGLE:
                yield np.unique(hashes[a:b - SHINGLE + 1])
            else:
                yield window_hashes(found.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def samples(shingles: np.ndarray) -> np.ndarray:
    """MinHash samples of a set: under each of many hash functions, the smallest value."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 512):
        own = (low[i:i + 512] ^ _SEEDS[:, None]) * _FACTORS[:, None]
        np.minimum(out, own.min(axis=1), out=out)
    return out


def odd_sketches(sampled: np.ndarray) -> np.ndarray:
    """Fold rows of samples into bitmaps: each sample flips the bit that its number and value choose."""
    n, k = sampled.shape
    bit = mix(sampled.astype(np.uint64) + (np.arange(k, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    flips = np.bincount((np.arange(n)[:, None] * SKETCH_BITS + bit.astype(np.int64)).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [(len(s), int(s.sum()) & (1 << 63) - 1, int(mix(s).sum()) & (1 << 63) - 1, samples(s))
                for s in shingle_sets(batch.column("text"))]
        if not sets:
            continue
        sampled = np.array([s[3] for s in sets]).reshape(len(sets), BANDS, ROWS)
        bands = mix((sampled * PLACE_VALUES[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        sketches = odd_sketches(sampled.reshape(len(sets), -1))
        as_list = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1]).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array([s[i] for s in sets], pa.int64()) for i in range(3)), as_list(bands), as_list(sketches)],
            ["doc_id", "n_shingles", "key1", "key2", "bands", "sketch"])


def alike(sketches: np.ndarray, similarity: float) -> np.ndarray:
    """For each sketch the number of the first one it is connected with, over estimates of ``similarity`` or more.

    Like ``linked``, it leaves a group of near copies behind after its first few members.
    """
    flips = 2 * (1 - similarity) * BANDS * ROWS
    most = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)
    first, rest, others, queue = np.full(len(sketches), -1), np.arange(len(sketches)), sketches, []
    while len(rest):
        if queue:
            at = queue.pop()
        else:
            at = rest[0]
            first[at], rest, others = at, rest[1:], others[1:]
        near = np.bitwise_count(others ^ sketches[at]).sum(axis=1) <= most
        if near.any():
            first[rest[near]] = first[at]
            queue += rest[near].tolist()
            rest, others = rest[~near], others[~near]
    return first


def _neighbourhoods(classes: DataFrame, percent: int) -> DataFrame:
    """``node, component``: classes that may hold links among them."""
    def work(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("bucket", "ascending"), ("doc_id", "ascending")])
        ids, buckets = rows["doc_id"].to_numpy(), rows["bucket"].to_numpy()
        sketches = rows["sketch"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        cuts = [0, *(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1).tolist(), len(ids)]
        first = np.concatenate([a + alike(sketches[a:b], percent / 100 - MARGIN) for a, b in zip(cuts, cuts[1:], strict=False)])
        far = first != np.arange(len(ids))
        links = np.unique(np.stack([ids[first[far]], ids[far]], axis=1), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    members = classes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = saved(members.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
                   .select("band", "value", "n", F.ceil(F.col("n") / PART_CLASSES).cast("int").alias("parts")), "buckets")
    tasks = buckets_for(shared, F.col("n") * F.col("parts") * SKETCH_BITS / 8, PART_BYTES)
    dealt = _pairs_of_parts(members.join(shared, ["band", "value"])).select(
        "doc_id", F.xxhash64("band", "value", "p", "q").alias("bucket")).join(classes.select("doc_id", "sketch"), "doc_id")
    ship_package(classes.sparkSession)
    return components(dealt.groupBy(F.pmod("bucket", F.lit(tasks))).applyInArrow(work, "a long, b long"))


def _pairs_of_parts(rows: DataFrame) -> DataFrame:
    """Deal each group's rows out to its ``parts``, and each row to all pairs ``p, q`` that its part is in."""
    return (rows.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
            .withColumn("other", F.explode(F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(
                F.expr("filter(sequence(0, parts - 1), x -> x <> part)"))))
            .withColumns({"p": F.least("part", "other"), "q": F.greatest("part", "other")}))


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first one it is connected with, over links of ``percent`` similarity.

    Every set is held against those not yet reached, so a group of near copies is left
    behind after its first few members.
    """
    sizes = np.array([len(s) for s in sets])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = lambda i: ids[ends[i] - sizes[i]:ends[i]]
    first, marked = np.full(len(sets), -1), np.zeros(len(ids) + 1, np.int32)
    rest, rest_ids, queue = np.arange(len(sets)), ids, []
    while len(rest):
        if queue:
            at = queue.pop()
        else:
            at = rest[0]
            first[at], rest, rest_ids = at, rest[1:], rest_ids[sizes[at]:]
            if not len(rest):
                break
        marked[own(at)] = 1
        starts = np.cumsum(sizes[rest]) - sizes[rest]
        shared = np.add.reduceat(marked[rest_ids], starts)
        marked[own(at)] = 0
        near = 100 * shared >= percent * (sizes[at] + sizes[rest] - shared)
        if near.any():
            first[rest[near]] = first[at]
            queue += rest[near].tolist()
            rest_ids = rest_ids[np.repeat(~near, sizes[rest])]
            rest = rest[~near]
    return first


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("component"),
             pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())], ["doc_id", "component", "shingles"])


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar classes of each neighbourhood: ``a, b``."""
    def work(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        first = linked([np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()], percent)
        ids = rows["doc_id"].to_numpy()
        far = first != np.arange(len(ids))
        return pa.table({"a": ids[first[far]], "b": ids[far]})

    ship_package(sets.sparkSession)
    parts = sets.groupBy("component").agg(F.ceil(F.sum(F.octet_length("shingles")) / PART_BYTES).cast("int").alias("parts"))
    dealt = _pairs_of_parts(sets.join(parts, "component")).select("component", "p", "q", "doc_id", "shingles")
    return dealt.groupBy("component", "p", "q").applyInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Words are runs without ASCII white space, with A to Z in lower case; a text of one to four
    words is a single shingle. Documents are linked when their shared shingles are ``percent``
    or more of all their shingles; ``component_id`` is the smallest id a document reaches over
    links, and ``kept`` marks the document that has it. NULL, empty and blank texts are linked
    with nothing. Rows that share an id count as one document. Rows without id are linked with
    nothing and kept, with a NULL ``component_id``.
    """
    own = docs.select(column(docs, doc_id).cast("long").alias("doc_id"), column(docs, text).cast("string").alias("text"))
    sums = saved(map_arrow(own, _summaries, "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>, sketch array<long>"), "shingles")
    classes = saved(
        sums.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("key1", "key2")
        .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "shingles")
    near = _neighbourhoods(classes, percent).withColumnRenamed("node", "doc_id")
    sets = map_arrow(own.join(near, "doc_id"), _full_sets, "doc_id long, component long, shingles binary")
    found = components(_links(saved(sets, "shingles"), percent)).withColumnRenamed("node", "class")
    groups = (classes.select(F.col("doc_id").alias("class"), "key1", "key2").join(found, "class", "left")
              .select("key1", "key2", F.coalesce("component", "class").alias("group")))
    out = sums.select("doc_id", "n_shingles", "key1", "key2").join(groups, ["key1", "key2"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def keep_one_of_each(docs: DataFrame, **settings) -> DataFrame:
    """The documents without their near duplicates, with their columns as they were: of each group the smallest id stays."""
    extra = free_name(docs, "extra")
    out = near_duplicates(docs, **settings).where(~F.col("kept")).select(F.col("doc_id").alias(extra)).distinct()
    return docs.join(out, column(docs, "doc_id") == F.col(extra), "left_anti")
