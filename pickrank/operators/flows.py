"""Consensus movement: how each month's top ten came about, and which brokers lead it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.functions.periods import is_well_formed, month_index
from pickrank.operators.common import join_null_safe
from pickrank.operators.history import ADDED, DROPPED, KEPT, changes
from pickrank.operators.ranking import top_items


def consensus_flows(picks: DataFrame, weights: DataFrame) -> DataFrame:
    """Each top-ten row with how many named brokers added, kept and dropped the
    ticker that month. Added plus kept equals the ticker's votes. Rows without a
    ticker have no such history and are left out."""
    per_item = (changes(picks).where(F.col("source").isNotNull()).groupBy("period", "item").agg(
        F.count_if(F.col("status") == ADDED).alias("added"),
        F.count_if(F.col("status") == KEPT).alias("kept"),
        F.count_if(F.col("status") == DROPPED).alias("dropped")))
    joined = join_null_safe(top_items(picks, weights).where(F.col("item").isNotNull()), per_item, ["period", "item"], "left")
    return joined.select("period", "rank", "item", "votes",
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("added", "kept", "dropped")])


def source_hit_rate(picks: DataFrame, weights: DataFrame) -> DataFrame:
    """Share of a broker's monthly list that is in the consensus top ten of the
    following calendar month; only months whose following month has a top ten."""
    listed = (picks.where(F.col("source").isNotNull() & F.col("item").isNotNull()
                          & is_well_formed(F.col("period")))
              .select("period", "source", "item").distinct()
              .withColumn("idx", month_index(F.col("period"))))
    top = (top_items(picks, weights).where(F.col("item").isNotNull() & is_well_formed(F.col("period")))
           .select((month_index(F.col("period")) - 1).alias("idx"), "item", F.lit(True).alias("_hit")))
    followed = listed.join(top.select("idx").distinct(), "idx", "left_semi")
    g = followed.join(top, ["idx", "item"], "left").groupBy("period", "source").agg(
        F.count("*").alias("n_items"), F.count("_hit").alias("n_next_top"))
    return g.select("period", "source", "n_items", "n_next_top",
                    (F.col("n_next_top") / F.col("n_items")).cast("double").alias("hit_rate"))


def _sql():
    from pickrank.operators.history import CHANGES_SQL
    from pickrank.operators.ranking import TOP_ITEMS_SQL
    flows = f"""
WITH t AS ({TOP_ITEMS_SQL}), c AS ({CHANGES_SQL})
SELECT t.period, t.rank, t.item, t.votes,
       (SELECT count(*) FROM c WHERE c.period IS NOT DISTINCT FROM t.period AND c.item IS NOT DISTINCT FROM t.item
          AND c.source IS NOT NULL AND c.status = 'Entrada') AS added,
       (SELECT count(*) FROM c WHERE c.period IS NOT DISTINCT FROM t.period AND c.item IS NOT DISTINCT FROM t.item
          AND c.source IS NOT NULL AND c.status = 'Manutenção') AS kept,
       (SELECT count(*) FROM c WHERE c.period IS NOT DISTINCT FROM t.period AND c.item IS NOT DISTINCT FROM t.item
          AND c.source IS NOT NULL AND c.status = 'Saída') AS dropped
FROM t WHERE t.item IS NOT NULL
"""
    idx = "(CAST(substr({p}, 1, 4) AS BIGINT) * 12 + CAST(substr({p}, 6, 2) AS BIGINT) - 1)"
    well = "regexp_full_match({p}, '[0-9]{{4}}-(0[1-9]|1[0-2])')"
    hits = f"""
WITH l AS (SELECT DISTINCT period, source, item, {idx.format(p="period")} AS idx FROM broker_picks
           WHERE source IS NOT NULL AND item IS NOT NULL AND {well.format(p="period")}),
t AS (SELECT {idx.format(p="period")} AS idx, item FROM ({TOP_ITEMS_SQL})
      WHERE item IS NOT NULL AND {well.format(p="period")})
SELECT l.period, l.source, count(*) AS n_items,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.idx = l.idx + 1 AND t.item = l.item)) AS n_next_top,
       (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.idx = l.idx + 1 AND t.item = l.item)))::DOUBLE
         / count(*) AS hit_rate
FROM l WHERE EXISTS (SELECT 1 FROM t WHERE t.idx = l.idx + 1)
GROUP BY l.period, l.source
"""
    return flows, hits


CONSENSUS_FLOWS_SQL, SOURCE_HIT_RATE_SQL = _sql()
