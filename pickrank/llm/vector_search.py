"""Exact search for the vectors with the largest inner products.

Vectors are kept in shards of bounded size, each with vectors that are largest in the same or
neighbouring components. Within a shard they stand in short blocks, and each block knows the
largest and smallest value of every component. From these, a query bounds the score of a whole
block. It takes the blocks in the order of their bounds and scores them vector by vector, until
no bound left can reach its k-th best score.

1. Each query is answered within its own shard. Its k-th score there is its floor.
2. The blocks' extremes, a small part of the vectors' size, are held against all queries. Only
   where some bound reaches a query's floor do the shard and the queries meet.
3. The shards that are left are searched, and each query's best scores put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.llm.frames import column, map_arrow, saved
from pickrank.session import ship_package

SHARD_ROWS = 4096
BLOCK_ROWS = 128
QUERY_ROWS = 1024
_NONE = np.iinfo(np.int64).min


def _number_kind(queries: np.ndarray, vectors: np.ndarray) -> type:
    """The fastest kind of number that holds every score and bound without error.

    Small integers multiply without error in floating point, which is much faster; sums that a
    long cannot hold need Python's own integers.
    """
    largest = lambda x: max(float(x.max(initial=0)), -float(x.min(initial=0)))
    most = largest(queries) * largest(vectors) * queries.shape[1]
    return np.float64 if most < 2 ** 52 else np.int64 if most < 2 ** 62 else object


def _as_long(scores: np.ndarray) -> np.ndarray:
    """Scores or bounds as longs; what a long cannot hold becomes the nearest one."""
    return (np.clip(scores, _NONE + 1, np.iinfo(np.int64).max) if scores.dtype == object else scores).astype(np.int64)


def _blocks(vectors: np.ndarray, ids: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order in which vectors stand in blocks, where blocks start, and their extremes."""
    order = np.lexsort((ids, np.abs(vectors).argmax(axis=1)))
    starts = np.arange(0, len(ids), block)
    return order, starts, np.maximum.reduceat(vectors[order], starts), np.minimum.reduceat(vectors[order], starts)


def block_bounds(queries: np.ndarray, highest: np.ndarray, lowest: np.ndarray) -> np.ndarray:
    """For each query and block a score that no vector of the block exceeds."""
    kind = _number_kind(queries, np.stack((highest, lowest)))
    queries = queries.astype(kind)
    return _as_long(np.maximum(queries, 0) @ highest.T.astype(kind) + np.minimum(queries, 0) @ lowest.T.astype(kind))


def best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int,
         block: int = BLOCK_ROWS, floors: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``k`` best ids and scores of each query, by score and then smaller id; and how many pairs were scored.

    Places that no vector fills have the smallest possible score. With ``floors``, scores below a
    query's floor may be missing.
    """
    kind = _number_kind(queries, vectors)
    order, starts, highest, lowest = _blocks(vectors, ids, block)
    bounds = block_bounds(queries, highest, lowest)
    if floors is not None:
        bounds = np.where(bounds < floors[:, None], _NONE, bounds)
    vectors, ids, queries = vectors[order].astype(kind), ids[order], queries.astype(kind)
    first_ids = np.minimum.reduceat(ids, starts)
    turns = np.argsort(~bounds, axis=1, kind="stable")
    scores = np.full((len(queries), k), _NONE, np.int64)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    every, scored = np.arange(len(queries)), 0
    for turn in range(len(starts)):
        at = turns[:, turn]
        bound = bounds[every, at]
        if not ((bound >= scores[:, -1]) & (bound > _NONE)).any():
            break
        open_ = every[(bound > scores[:, -1]) | (bound == scores[:, -1]) & (bound > _NONE) & (first_ids[at] < found[:, -1])]
        for b in np.unique(at[open_]):
            own = open_[at[open_] == b]
            rows = slice(starts[b], starts[b] + block)
            new = _as_long(queries[own] @ vectors[rows].T)
            scored += new.size
            new_ids = np.broadcast_to(ids[rows], new.shape)
            all_scores = np.hstack((scores[own], np.where(new_ids == query_ids[own][:, None], _NONE, new)))
            all_ids = np.hstack((found[own], new_ids))
            top = np.lexsort((all_ids, -(all_scores + 1)))[:, :k]
            scores[own], found[own] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    return found, scores, scored


def _longs(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.int64)


def _bytes(values: np.ndarray) -> pa.Array:
    return pa.array([values.tobytes()], pa.binary())


def _shard(k: int, every: int):
    """A shard as one row: its vectors, its blocks' extremes, and its own queries with their floors."""
    def work(table: pa.Table) -> pa.Table:
        ids, width = table["vec_id"].to_numpy(), table["width"][0].as_py()
        codes = _longs(table["codes"]).reshape(-1, width)
        asked = ids % every == 0
        _, scores, _ = best(codes[asked], ids[asked], codes, ids, k)
        _, _, highest, lowest = _blocks(codes, ids, BLOCK_ROWS)
        return pa.table({"width": table["width"][:1], "shard": table["shard"][:1], "ids": _bytes(ids), "codes": _bytes(codes), "highest": _bytes(highest),
                         "lowest": _bytes(lowest), "query_ids": pa.array([ids[asked]], pa.list_(pa.int64())), "floors": pa.array([scores[:, -1]], pa.list_(pa.int64()))})

    return work


def _part(table: pa.Table) -> pa.Table:
    """Some queries as one row."""
    return pa.table({"width": table["width"][:1], "part": table["part"][:1], "query_ids": _bytes(table["vec_id"].to_numpy()),
                     "query_codes": _bytes(_longs(table["codes"])), "floors": _bytes(table["floor"].to_numpy())})


def _rows(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple[pa.RecordBatch, int, dict[str, np.ndarray]]]:
    """Each row of packed columns, with its batch and number; columns of vectors have a row for each vector."""
    for batch in batches:
        for i in range(batch.num_rows):
            width = batch.column("width")[i].as_py()
            r = {name: np.frombuffer(batch.column(name)[i].as_buffer(), np.int64) for name in names}
            yield batch, i, {name: x if name in ("ids", "query_ids", "floors") else x.reshape(-1, width) for name, x in r.items()}


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shards and query parts in which some bound reaches a floor."""
    for batch, i, r in _rows(batches, ["highest", "lowest", "query_codes", "floors"]):
        if (block_bounds(r["query_codes"], r["highest"], r["lowest"]) >= r["floors"][:, None]).any():
            yield batch.select(["width", "shard", "part"]).slice(i, 1)


def _search(k: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, r in _rows(batches, ["ids", "codes", "query_ids", "query_codes", "floors"]):
            found, scores, _ = best(r["query_codes"], r["query_ids"], r["codes"], r["ids"], k, floors=r["floors"])
            full = (scores != _NONE) & (scores >= r["floors"][:, None])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(r["query_ids"], full.sum(axis=1))), pa.array(found[full]), pa.array(scores[full])], ["query_id", "vec_id", "score"])

    return work


def _in_shards(rows: DataFrame, size: int) -> DataFrame:
    """Number shards of about ``size`` vectors, in the order of the component in which vectors are largest.

    The counts behind it have one row per component, so they are small enough to broadcast.
    """
    # A number or its complement: like the absolute value, but it always fits.
    largest = F.transform("codes", lambda v: F.greatest(v, F.bitwise_not(v)))
    placed = rows.withColumn("lead", F.array_position(largest, F.array_max(largest)))
    counts = placed.groupBy("width", "lead").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("width").orderBy("lead")) - F.col("n")
    place = F.col("before") + F.pmod(F.xxhash64("vec_id"), F.col("n"))
    return (placed.join(F.broadcast(counts.withColumn("before", before)), ["width", "lead"])
            .withColumn("shard", F.floor(place / size).cast("int")).drop("lead", "n", "before"))


def packed(rows: DataFrame, every: int, k: int, size: int = SHARD_ROWS, query_size: int = QUERY_ROWS) -> tuple[DataFrame, DataFrame]:
    """The vectors ``rows(vec_id, codes, width)`` in shards, and their queries in parts, each as one row."""
    ship_package(rows.sparkSession)
    shards = saved(_in_shards(rows, size).groupBy("width", "shard").applyInArrow(
        _shard(k, every), "width int, shard int, ids binary, codes binary, highest binary, lowest binary, query_ids array<long>, floors array<long>"), "shards")
    floors = shards.select(F.explode(F.arrays_zip("query_ids", "floors")).alias("q")).select(F.col("q.query_ids").alias("vec_id"), F.col("q.floors").alias("floor"))
    asked = _in_shards(rows.where(F.col("vec_id") % every == 0), query_size).withColumnRenamed("shard", "part").join(floors, "vec_id")
    queries = saved(asked.groupBy("width", "part").applyInArrow(
        _part, "width int, part int, query_ids binary, query_codes binary, floors binary"), "queries")
    return shards, queries


def shards_to_search(shards: DataFrame, queries: DataFrame) -> DataFrame:
    """``width, shard, part``: the packed shards that can hold one of the best vectors for the queries of a part."""
    parts = queries.groupBy("width").agg(F.max("part").alias("last"))
    bounds = (shards.select("width", "shard", "highest", "lowest").join(parts, "width")
              .withColumn("part", F.explode(F.sequence(F.lit(0), "last"))).join(queries.drop("query_ids"), ["width", "part"]))
    return map_arrow(bounds, _meet, "width int, shard int, part int")


def top_inner_products(vectors: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """For each vector whose id is divisible by ``every``, the ``k`` others with the largest inner product.

    Components are multiplied by ``scale`` and rounded down, so scores are exact integers.
    Returns ``query_id, rank`` (from 1), ``vec_id, score``; ties go to the smaller id, and a
    query gets fewer rows if there are fewer vectors. Vectors that are NULL, empty, or hold a NULL or
    non-finite component take no part, nor do rows without id; of rows that share an id one
    counts. Only vectors of the same length meet. A score that a long cannot hold counts as the nearest long.
    """
    x = F.col("x").cast("array<double>")
    usable = x.isNotNull() & (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = (vectors.select(column(vectors, "vec_id").cast("long").alias("vec_id"), column(vectors, "embedding").alias("x"))
            .where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
            .select("vec_id", F.transform(x, lambda v: F.floor(v * scale)).alias("codes"))
            .groupBy("vec_id").agg(F.min("codes").alias("codes")).withColumn("width", F.size("codes")))
    shards, queries = packed(saved(rows, "vectors"), every, k)
    pairs = shards_to_search(shards, queries)
    found = map_arrow(pairs.join(queries, ["width", "part"]).join(shards.select("width", "shard", "ids", "codes"), ["width", "shard"]).select(
        "width", "ids", "codes", "query_ids", "query_codes", "floors"), _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
