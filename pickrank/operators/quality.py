"""Checks on the stored picks: repeated rows, spelling variants, empty months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.functions.periods import is_well_formed, month_index, period_from_index
from pickrank.functions.text import nfc, normal_item


def stored_periods(picks: DataFrame) -> DataFrame:
    """Distinct stored periods, neither NULL nor empty, kept exactly as stored."""
    return (picks.select("period").where(F.col("period").isNotNull() & (F.col("period") != ""))
            .distinct())


def stored_period_gaps(spark: SparkSession, picks: DataFrame) -> DataFrame:
    """Calendar months strictly inside the stored range that hold no picks at all."""
    months = (stored_periods(picks).where(is_well_formed(F.col("period")))
              .select(month_index(F.col("period")).alias("idx")))
    bounds = months.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return months.select(period_from_index(F.col("idx")).alias("period")).limit(0)
    inside = spark.range(bounds["lo"] + 1, bounds["hi"]).select(F.col("id").alias("idx"))
    return (inside.join(months, "idx", "left_anti")
            .select(period_from_index(F.col("idx")).alias("period")))


def duplicate_picks(picks: DataFrame) -> DataFrame:
    """Whole rows stored more than once, with their number of copies."""
    return (picks.groupBy("period", "source", "item").agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1))


def item_case_variants(picks: DataFrame) -> DataFrame:
    """Tickers spelt several ways that differ only in case or surrounding whitespace."""
    counts = picks.where(F.col("item").isNotNull()).groupBy("item").agg(F.count("*").alias("n"))
    g = counts.groupBy(normal_item(F.col("item")).alias("item_norm")).agg(
        F.array_sort(F.collect_list("item")).alias("variants"), F.sum("n").alias("n_rows"))
    return g.where(F.size("variants") >= 2).select("item_norm", "variants", F.col("n_rows").cast("long"))


def source_name_variants(picks: DataFrame) -> DataFrame:
    """Broker names stored in more than one Unicode encoding of the same text.

    Rows are first reduced to one per raw name (partial aggregation), so the
    Python NFC step sees each distinct name once, not each row.
    """
    counts = picks.where(F.col("source").isNotNull()).groupBy("source").agg(F.count("*").alias("n"))
    g = counts.groupBy(nfc(F.col("source")).alias("source_nfc")).agg(
        F.array_sort(F.collect_list("source")).alias("variants"), F.sum("n").alias("n_rows"))
    return g.where(F.size("variants") >= 2).select("source_nfc", "variants", F.col("n_rows").cast("long"))


STORED_PERIODS_SQL = "SELECT DISTINCT period FROM broker_picks WHERE period IS NOT NULL AND period <> ''"

STORED_PERIOD_GAPS_SQL = """
WITH s AS (SELECT DISTINCT CAST(substr(period, 1, 4) AS BIGINT) * 12 + CAST(substr(period, 6, 2) AS BIGINT) - 1 AS idx
           FROM broker_picks WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])')),
g AS (SELECT unnest(range(min(idx) + 1, max(idx))) AS idx FROM s)
SELECT printf('%04d-%02d', idx // 12, idx % 12 + 1) AS period FROM g WHERE idx NOT IN (SELECT idx FROM s)
"""

DUPLICATE_PICKS_SQL = """
SELECT period, source, item, count(*) AS copies FROM broker_picks
GROUP BY period, source, item HAVING count(*) > 1
"""

ITEM_CASE_VARIANTS_SQL = """
SELECT upper(regexp_replace(item, '^\\s+|\\s+$', '', 'g')) AS item_norm,
       list_sort(list(DISTINCT item)) AS variants, count(*) AS n_rows
FROM broker_picks WHERE item IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT item) >= 2
"""

SOURCE_NAME_VARIANTS_SQL = """
SELECT nfc_normalize(source) AS source_nfc, list_sort(list(DISTINCT source)) AS variants, count(*) AS n_rows
FROM broker_picks WHERE source IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT source) >= 2
"""
