"""Which tickers brokers recommend together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ITEMS = 512


def item_pairs(picks: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """Every pair of tickers that share a broker's monthly list: ``item_a, item_b, n_both, n_a, n_b, lift``.

    ``lift`` compares the lists that hold both with what independent choices would give; above 1 means
    together more often than chance. Lists are ``(period, source)`` pairs with a named broker; repeats count once.

    A list of n tickers has n * n / 2 pairs. Long lists are dealt to parts of about ``part_items`` tickers, and
    every two parts meet in a group of their own, so neither a huge list nor a ticker that is on
    every list gathers its pairs in one task; pairs are counted before they are shuffled.
    """
    rows = picks.where(F.col("source").isNotNull() & F.col("item").isNotNull()).select(
        F.coalesce(F.concat(F.lit("="), "period"), F.lit("")).alias("month"), "source", "item").distinct()
    sizes = rows.groupBy("month", "source").agg(F.ceil(F.count("*") / F.lit(part_items)).cast("int").alias("parts"))
    dealt = rows.join(sizes, ["month", "source"]).withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    left = dealt.select("month", "source", F.col("item").alias("item_a"), F.col("part").alias("p"), every.alias("q"))
    right = dealt.select("month", "source", F.col("item").alias("item_b"), every.alias("p"), F.col("part").alias("q"))
    both = (left.join(right, ["month", "source", "p", "q"]).where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count("*").alias("n_both")))
    counts = rows.groupBy("item").agg(F.count("*").alias("n"))
    n_lists = sizes.agg(F.count("*")).scalar()
    named = (both.join(counts.select(F.col("item").alias("item_a"), F.col("n").alias("n_a")), "item_a")
             .join(counts.select(F.col("item").alias("item_b"), F.col("n").alias("n_b")), "item_b"))
    lift = F.col("n_both").cast("double") * n_lists / (F.col("n_a").cast("double") * F.col("n_b"))
    return named.select("item_a", "item_b", "n_both", "n_a", "n_b", lift.alias("lift"))


ITEM_PAIRS_SQL = """
WITH r AS (SELECT DISTINCT period, source, item FROM broker_picks WHERE source IS NOT NULL AND item IS NOT NULL),
c AS (SELECT item, count(*) AS n FROM r GROUP BY item),
p AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_both
      FROM r a JOIN r b ON a.source = b.source AND a.period IS NOT DISTINCT FROM b.period AND a.item < b.item GROUP BY 1, 2)
SELECT item_a, item_b, n_both, x.n AS n_a, y.n AS n_b,
       CAST(n_both AS DOUBLE) * (SELECT count(*) FROM (SELECT DISTINCT period, source FROM r)) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN c x ON x.item = item_a JOIN c y ON y.item = item_b
"""
