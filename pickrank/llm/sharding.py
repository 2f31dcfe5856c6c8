"""Deal rows out to shards of nearly equal size that hold alike rows, by splitting a k-d tree.

The rows start in one cell. Each cell is cut along the metadata dimension in which it is
widest, at the weighted median of its bytes, until every cell is one shard. The medians of
all cells of a level are found together: sizes are summed over a thousand steps of the
dimension, then over a thousand steps within the step that holds the median, and so on. Only
such sums leave the executors. Rows that are equal in the dimension follow one another by a
tie key, so a value that holds a third of all rows is cut like any other.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.llm.frames import column, free_name, saved

STEPS = 1024
#: A cut may miss the median by this share of its cell.
SLACK = 0.0005
SLOTS_PER_BLOCK = 100_000


def _table(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A small table from rows known on the driver, as a literal in the plan."""
    spark = df.sparkSession
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def _first_steps(cells: DataFrame, extents: dict, n_dims: int, leaves: dict[int, int]) -> dict[int, dict]:
    """For every cell to be cut its widest dimension, and the whole of it as the range to search."""
    bounds = cells.groupBy("cell").agg(F.sum("size").alias("size"), *(f(f"d{i}").alias(f"{n}{i}") for i in range(n_dims)
                                                                     for n, f in (("low", F.min), ("high", F.max))))
    search = {}
    for r in bounds.collect():
        if leaves[r.cell] > 1:
            dim = max(range(n_dims), key=lambda i: ((r[f"high{i}"] - r[f"low{i}"]) / extents[i], -i))
            low, high = r[f"low{dim}"], r[f"high{dim}"]
            search[r.cell] = {"cell": r.cell, "dim": dim, "tie": False, "value": None, "low": low, "step": (high - low) // STEPS + 1,
                              "wanted": r.size * (leaves[r.cell] // 2) / leaves[r.cell], "slack": r.size * SLACK}
    return search


_SEARCH = "cell: long, dim: int, tie: boolean, value: long, low: long, step: long, wanted: double, slack: double"


def _medians(cells: DataFrame, search: dict[int, dict], n_dims: int) -> list[dict]:
    """Narrow every cell's range down to a cut: the value and tie key of the first row beyond it."""
    cuts = []
    value = F.get(F.array(*(F.col(f"d{i}") for i in range(n_dims))), F.col("dim"))
    while search:
        within = cells.join(_table(cells, list(search.values()), _SEARCH), "cell")
        key = F.when(F.col("tie"), F.col("tie_key")).otherwise(value)
        within = (within.where(~F.col("tie") | (value == F.col("value"))).withColumn("key", key).where("key >= low")
                  .withColumn("at", F.expr("(key - low) div step")).where(F.col("at") < STEPS))
        order = Window.partitionBy("cell").orderBy("at")
        sums = within.groupBy("cell", "wanted", "at").agg(F.sum("size").alias("size"))
        reached = sums.withColumn("upto", F.sum("size").over(order))
        found = (reached.where(F.col("upto") >= F.col("wanted")).groupBy("cell")
                 .agg(F.min(F.struct("at", "size", "upto")).alias("found")).select("cell", "found.*").collect())
        for r in found:
            s = search[r.cell]
            below, above = s["wanted"] - (r.upto - r.size), r.upto - s["wanted"]
            edge = s["low"] + r.at * s["step"]
            if min(below, above) <= s["slack"] or s["tie"] and s["step"] == 1:
                edge += s["step"] * (above <= below)
                cuts.append({"cell": r.cell, "dim": s["dim"], "value": s["value"] if s["tie"] else edge,
                             "tie_key": edge if s["tie"] else 0})
                del search[r.cell]
            elif s["step"] == 1:
                search[r.cell] = s | {"tie": True, "value": edge, "low": 0, "step": (1 << 62) // STEPS, "wanted": below}
            else:
                search[r.cell] = s | {"low": edge, "step": (s["step"] - 1) // STEPS + 1, "wanted": below}
    return cuts


def _descend(rows: DataFrame, cuts: list[dict], n_dims: int) -> DataFrame:
    """Move the rows beyond their cell's cut to the cell's second half."""
    value = F.get(F.array(*(F.col(f"d{i}") for i in range(n_dims))), F.col("cut.dim"))
    beyond = (value > F.col("cut.value")) | (value == F.col("cut.value")) & (F.col("tie_key") >= F.col("cut.tie_key"))
    table = _table(rows, cuts, "cell: long, dim: int, value: long, tie_key: long, halfway: long")
    table = table.select(F.col("cell").alias("of"), F.struct("dim", "value", "tie_key", "halfway").alias("cut"))
    return (rows.join(table, rows.cell == table.of, "left")
            .withColumn("cell", F.when(beyond, F.col("cell") + F.col("cut.halfway")).otherwise(F.col("cell"))).drop("of", "cut"))


def shard(docs: DataFrame, size: Column, dimensions: list[Column], tie: Column, shards: int | None = None,
          shard_bytes: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 in each shard, without gaps) to every row.

    ``shards`` or ``shard_bytes`` gives the number of shards; their summed ``size`` is nearly
    equal. ``dimensions`` and ``tie`` are numbers; NULL counts as -1. Rows with equal dimensions
    and equal high bits of ``tie`` stay together unless a cut has to go through them. All rows
    and columns are kept, repeated rows too; a column that has the name already gets a namesake
    with an underscore. An empty table stays empty.
    """
    n = len(dimensions)
    whole = F.struct(*(column(docs, c) for c in docs.columns)).alias("row")
    rows = docs.select(whole, F.coalesce(size.cast("long"), F.lit(0)).alias("size"), F.lit(0).cast("long").alias("cell"),
                       *(F.coalesce(d.cast("long"), F.lit(-1)).alias(f"d{i}") for i, d in enumerate(dimensions)),
                       F.coalesce(tie, F.lit(0)).bitwiseAND(F.lit((1 << 62) - 1)).alias("tie_key"))
    cells = saved(rows.drop("row"), "cells")
    total = cells.agg(F.count("*").alias("n"), F.sum("size").alias("size"),
                      *((F.max(f"d{i}") - F.min(f"d{i}")).alias(f"e{i}") for i in range(n))).first()
    shards = shards or max(1, math.ceil((total.size or 0) / shard_bytes))
    extents, leaves, levels = [max(1, total[f"e{i}"] or 0) for i in range(n)], {0: shards}, []
    while max(leaves.values()) > 1:
        cuts = [c | {"halfway": leaves[c["cell"]] // 2} for c in _medians(cells, _first_steps(cells, extents, n, leaves), n)]
        if not cuts:
            break
        levels.append(cuts)
        cells = saved(_descend(cells, cuts, n), "cells")
        leaves = {k: v for cell, m in leaves.items() for k, v in ([(cell, m // 2), (cell + m // 2, m - m // 2)] if m > 1 else [(cell, m)])}
    for cuts in levels:
        rows = _descend(rows, cuts, n)
    return _slots(docs, rows, cells, max(64, math.ceil(total.n / shards / SLOTS_PER_BLOCK)))


def _slots(docs: DataFrame, rows: DataFrame, cells: DataFrame, blocks: int) -> DataFrame:
    """Number each shard's rows: blocks of rows are counted, then numbered each from its own start."""
    block = F.pmod(F.xxhash64("tie_key"), F.lit(blocks)).alias("block")
    counts = cells.groupBy("cell", block).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("cell").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col("cell").alias("of"), F.col("block").alias("part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    own = Window.partitionBy("cell", "block").orderBy("tie_key")
    numbered = rows.select("row", "cell", "tie_key", block).withColumn("place", F.row_number().over(own) - 1)
    shard_name, slot_name = free_name(docs, "shard"), free_name(docs, "slot")
    return numbered.join(starts, (F.col("cell") == F.col("of")) & (F.col("block") == F.col("part"))).select(
        "row.*", F.col("cell").cast("int").alias(shard_name), (F.col("start") + F.col("place")).alias(slot_name))


def text_number(text: Column) -> Column:
    """A number that orders short strings such as language codes as their first bytes do; NULL gives -1."""
    first = F.rpad(F.hex(F.encode(F.substring(text, 1, 5), "UTF-8")), 10, "0")
    return F.coalesce(F.conv(first, 16, 10).cast("long"), F.lit(-1))


def document_layout(text: Column, lang: Column, doc_id: Column) -> dict:
    """Size, dimensions and tie key of documents: they lie by length and language, with equal texts side by side."""
    content = F.coalesce(text.cast("string"), F.lit(""))
    size = F.octet_length(content).cast("long") + 1
    tie = F.shiftleft(F.crc32(content), 30) + F.xxhash64(doc_id).bitwiseAND(F.lit((1 << 30) - 1))
    return {"size": size, "dimensions": [(F.log2(size) * 65536).cast("long"), text_number(lang.cast("string"))], "tie": tie}


def document_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each document goes, without its text.

    One row per document: ``doc_id, size`` (UTF-8 bytes of the text plus 1), ``text_crc32,
    law`` (always ``bytes``: shards have nearly equal sizes), ``shard, slot, grown_shard``
    (always NULL: sizes decide, so another shard would move rows between old ones), ``lang``.
    NULL texts have no bytes. See ``shard``.
    """
    layout = document_layout(column(docs, "text"), column(docs, "lang"), column(docs, "doc_id"))
    content = F.coalesce(column(docs, "text").cast("string"), F.lit(""))
    plain = saved(docs.select(
        column(docs, "doc_id").alias("doc_id"), layout["size"].alias("size"), F.crc32(content).alias("text_crc32"), column(docs, "lang").alias("lang"),
        layout["dimensions"][0].alias("length"), layout["dimensions"][1].alias("language"), layout["tie"].alias("tie")), "cells")
    placed = shard(plain, F.col("size"), [F.col("length"), F.col("language")], F.col("tie"), shards=shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "lang")
