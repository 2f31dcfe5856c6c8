"""How firm a month's consensus is: brokers whose list alone decides it, and a forecast from earlier months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.periods import is_well_formed, month_index, period_from_index
from pickrank.operators.ranking import TOP_K, rank_items, rank_order

MIN_MONTHS = 12


def _key(column: str) -> F.Column:
    """A join key in which NULL is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), column), F.lit(""))


def decisive_brokers(picks: DataFrame, weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Items that are among a month's top ``k`` only with one broker's list, or only without it.

    Rows: ``period, source, item, effect`` ('keeps_in' or 'keeps_out'), ``votes`` (with all lists). NULL and '' are months, a NULL
    item is an item. Nobody's ranking is computed anew as a whole: without a broker, items on its list lose
    one vote and all others keep theirs, so at most the first ``2 * k`` items and as many more as the broker lists can matter.
    """
    rows = picks.select("period", "source", "item").distinct()
    unnamed = rows.where("source IS NULL").select(_key("period").alias("m"), _key("item").alias("i"), F.lit(True).alias("unnamed"))
    ranked = rank_items(picks, weights).select(_key("period").alias("m"), _key("item").alias("i"), "period", "item", "rank", "votes", "weight").join(unnamed, ["m", "i"], "left")
    listed = rows.where("source IS NOT NULL").select(_key("period").alias("m"), "source", _key("item").alias("i"), F.lit(True).alias("listed"))
    reach = listed.groupBy("m", "source").agg(F.count("*").alias("n")).select("m", "source", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n") + 2 * k)).alias("rank"))
    near = reach.join(ranked, ["m", "rank"]).join(listed, ["m", "source", "i"], "left").withColumns(
        {"all_votes": F.col("votes"), "votes": F.col("votes") - F.coalesce(F.col("listed").cast("long"), F.lit(0))})
    # An item that nobody else lists is gone without the broker.
    gone = F.col("listed").isNotNull() & (F.col("votes") == 0) & F.col("unnamed").isNull()
    order = Window.partitionBy("m", "source").orderBy(F.asc("gone"), *rank_order())
    both = near.withColumn("gone", gone).withColumn("without", F.row_number().over(order)).select(
        "period", "source", "item", "all_votes", (F.col("rank") <= k).alias("is_in"), ((F.col("without") <= k) & ~F.col("gone")).alias("stays"))
    return both.where("is_in <> stays").select("period", "source", "item", F.when(F.col("is_in"), "keeps_in").otherwise("keeps_out").alias("effect"), F.col("all_votes").alias("votes"))


DECISIVE_BROKERS_SQL = """
WITH w AS (SELECT item, max(weight) AS weight FROM item_weights WHERE item IS NOT NULL GROUP BY item),
s AS (SELECT DISTINCT period, source FROM broker_picks WHERE source IS NOT NULL),
v AS (SELECT period, item, count(DISTINCT source) AS votes FROM broker_picks GROUP BY ALL),
o AS (SELECT s.period, s.source, p.item, count(DISTINCT p.source) AS votes
      FROM s JOIN broker_picks p ON p.period IS NOT DISTINCT FROM s.period AND p.source IS DISTINCT FROM s.source GROUP BY ALL),
a AS (SELECT period, item, votes FROM v LEFT JOIN w USING (item)
      QUALIFY row_number() OVER (PARTITION BY period ORDER BY votes DESC, coalesce(weight, 0) DESC, item ASC NULLS LAST) <= 10),
b AS (SELECT period, source, item FROM o LEFT JOIN w USING (item)
      QUALIFY row_number() OVER (PARTITION BY period, source ORDER BY votes DESC, coalesce(weight, 0) DESC, item ASC NULLS LAST) <= 10)
SELECT a.period, s.source, a.item, 'keeps_in' AS effect, a.votes FROM a JOIN s ON a.period IS NOT DISTINCT FROM s.period
WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.period IS NOT DISTINCT FROM a.period AND b.source = s.source AND b.item IS NOT DISTINCT FROM a.item)
UNION ALL
SELECT b.period, b.source, b.item, 'keeps_out', v.votes FROM b JOIN v ON v.period IS NOT DISTINCT FROM b.period AND v.item IS NOT DISTINCT FROM b.item
WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.period IS NOT DISTINCT FROM b.period AND a.item IS NOT DISTINCT FROM b.item)
"""


def forecast_consensus(picks: DataFrame, weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """The estimated chance that each ticker of a month is in the next month's top ``k``: ``period, item, score, in_top``.

    The chance is how often tickers of the same standing made the next stored month's top ``k`` so far. A standing is the rank
    (exact among the first ``3 * k``, then in doubling steps) and whether the ticker was in the top ``k`` a month
    earlier. Only months before the forecast one count, so scores suit backtests. Months with fewer than twelve stored ones before
    them get no forecast; the calendar month after the last gets one, with ``in_top`` NULL.
    """
    ranked = rank_items(picks.where(is_well_formed(F.col("period"))), weights)
    months = ranked.select("period").distinct()
    # One row per stored month; its number, and the month that follows it.
    number = Window.orderBy("period")
    following = F.coalesce(F.lead("period").over(number), period_from_index(month_index(F.col("period")) + 1))
    months = months.select("period", F.row_number().over(number).alias("number"), following.alias("next"), F.lead("period").over(number).isNull().alias("open"))
    placed = ranked.join(months, "period").where("item IS NOT NULL")
    top = placed.where(F.col("rank") <= k).select("item", "number")
    after = top.select("item", (F.col("number") - 1).alias("number"), F.lit(1).alias("made"))
    before = top.select("item", (F.col("number") + 1).alias("number"), F.lit(1).alias("had"))
    standing = F.concat_ws("/", F.when(F.col("rank") <= 3 * k, F.col("rank")).otherwise(3 * k + F.floor(F.log2(F.col("rank") / (3 * k)))).cast("string"), F.coalesce("had", F.lit(0)).cast("string"))
    known = placed.join(after, ["item", "number"], "left").join(before, ["item", "number"], "left").select(
        "next", "item", "number", "open", standing.alias("standing"), F.coalesce("made", F.lit(0)).alias("made"), (F.col("rank") <= k).cast("int").alias("is_in"))
    so_far = Window.partitionBy("standing").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    rates = known.groupBy("standing", "number").agg(F.sum("made").alias("made"), F.count("*").alias("n"), F.max("is_in").alias("is_in")).select(
        "standing", "number", ((F.coalesce(F.sum("made").over(so_far), F.lit(0)) + F.col("is_in")) / (F.coalesce(F.sum("n").over(so_far), F.lit(0)) + 1)).alias("score"))
    return known.where(F.col("number") >= MIN_MONTHS).join(rates, ["standing", "number"]).select(
        F.col("next").alias("period"), "item", "score", F.when(~F.col("open"), F.col("made") == 1).alias("in_top"))
