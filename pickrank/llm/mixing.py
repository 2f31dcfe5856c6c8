"""Mix sources of documents by temperature: flatten their shares, then read them by those weights.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources
alike) and 1 (as they are). The exponent is bisected: as flat as the wanted entropy asks for,
but no flatter than the limit on repetitions allows. Each source is then read in blocks, in
another permutation of the blocks in every round, until its part of the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.llm.frames import column, saved

BLOCKS = 1024
HALVINGS = 20


def n_tokens(text: Column) -> Column:
    """Words between white space; NULL has none."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def bisect_exponent(sources: DataFrame, evenness: float, max_repeats: float, budget: float | None = None) -> tuple[float, float, float]:
    """The exponent, the sum of the flattened shares, and the budget in tokens.

    ``sources`` has a positive ``share`` and ``tokens`` per source. The entropy is to be
    ``evenness`` times the largest possible, or as it is if that is more. Without a ``budget``
    the smallest one is taken under which every document is read at least once.
    """
    share = F.col("share")
    totals = sources.agg(F.count("*").alias("n"), F.sum("tokens").alias("tokens")).first()

    def at(exponent: float):
        power = F.pow(share, F.lit(exponent))
        r = sources.agg(F.sum(power).alias("sum"), F.sum(power * exponent * F.log(share)).alias("logs"),
                        F.max(power / share).alias("most"), F.min(power / share).alias("least")).first()
        tokens = budget or totals.tokens * r.sum / r.least
        return math.log(r.sum) - r.logs / r.sum, r.most / r.sum * tokens / totals.tokens, r.sum, tokens

    low, high = 0.0, 1.0
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        entropy, repeats, _, _ = at(middle)
        low, high = (low, middle) if entropy <= evenness * math.log(totals.n) + 1e-9 and repeats <= max_repeats else (middle, high)
    return high, *at(high)[2:]


def _place(block: Column, turn: Column | int) -> Column:
    """Where a block comes in a round: another permutation of the blocks for each round."""
    turn = turn if isinstance(turn, Column) else F.lit(turn)
    return F.pmod(block * (2 * F.pmod(F.xxhash64(turn), F.lit(BLOCKS // 2)) + 1) + F.pmod(F.xxhash64(turn, F.lit("start")), F.lit(BLOCKS)), F.lit(BLOCKS))


def mix(docs: DataFrame, source: str = "source", text: str = "text", evenness: float = 0.9, max_repeats: float = 4.0,
        budget: float | None = None) -> DataFrame:
    """The mixture: ``row`` (a document's own columns), ``n_tokens, turn, place, weight``.

    A document comes once per round (``turn``, from 1) in which its block is read. ``place``
    runs from 0 to 1 over the whole mixture: read in this order, every stretch holds the
    sources in their weights. ``weight`` is the source's share of the mixture. The last round
    of a source ends with the block that brings it nearest to its part of the budget.

    NULL is a source of its own. Documents without tokens go with their block. An empty table
    gives no rows.
    """
    block = F.pmod(F.xxhash64(*(column(docs, c) for c in ("doc_id", text) if c in docs.columns)), F.lit(BLOCKS))
    rows = docs.select(F.struct(*(column(docs, c) for c in docs.columns)).alias("row"), column(docs, source).alias("source"),
                       n_tokens(column(docs, text)).alias("n_tokens"), block.alias("block"))
    blocks = saved(rows.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens")), "mixture")
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    sources = saved(sizes.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(max(total, 1))), "mixture")
    exponent, norm, budget = bisect_exponent(sources, evenness, max_repeats, budget) if total else (1.0, 1.0, 0.0)
    plan = sizes.join(sources.select(F.col("source").alias("of"), "share"), F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "tokens", F.coalesce(F.pow("share", F.lit(exponent)) / norm, F.lit(0.0)).alias("weight"))
    plan = plan.withColumn("repeats", F.when(F.col("tokens") > 0, F.col("weight") * budget / F.col("tokens")).otherwise(1.0))
    plan = plan.withColumn("rounds", F.floor(F.col("repeats") + 1e-9)).withColumn(
        "rest", (F.col("repeats") - F.col("rounds")) * F.col("tokens"))
    last = F.col("rounds") + 1
    order = Window.partitionBy("source").orderBy("at")
    cuts = (blocks.select(F.col("source").alias("of"), "block", F.col("tokens").alias("own"))
            .join(plan, F.col("of").eqNullSafe(F.col("source")))
            .withColumn("at", _place(F.col("block"), last)).withColumn("upto", F.sum("own").over(order))
            .groupBy("source", "weight", "repeats", "rounds")
            .agg(F.coalesce(F.max(F.when(F.col("upto") - F.col("own") / 2 <= F.col("rest"), F.col("at"))), F.lit(-1)).alias("cut")))
    cuts = saved(cuts.withColumnRenamed("source", "of"), "mixture")
    turns = F.filter(F.sequence(F.lit(1).cast("long"), last), lambda t: (t < last) | (_place(F.col("block"), t) <= F.col("cut")))
    mixed = rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).withColumn("turn", F.explode(turns))
    place = (F.col("turn") - 1 + (_place(F.col("block"), F.col("turn")) + 0.5) / BLOCKS) / F.greatest("repeats", F.lit(1e-9))
    return mixed.select("row", "n_tokens", "turn", F.least(place, F.lit(1.0)).alias("place"), "weight")


def mixture_schedule(docs: DataFrame, **settings) -> DataFrame:
    """``doc_id, source, n_tokens, turn, place, weight`` of every reading of a document; see ``mix``."""
    own = docs.select(*(column(docs, c).alias(c) for c in ("doc_id", "source", "text")))
    return mix(own, **settings).select("row.doc_id", "row.source", "n_tokens", "turn", "place", "weight")


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents as the mixture reads them, repeated ones repeated, with their columns as they were."""
    return mix(docs, **settings).select("row.*")
