"""Who took part each month and what each broker added, kept or dropped.

"Previous" always means the broker's previous appearance, not the previous
calendar month, so a gap is skipped and a broker that stops publishing gets
no drops. Changes are computed row-wise rather than on arrays: current rows
and the previous appearance's rows are tagged, unioned and grouped by
(period, source, item). That is a plain aggregation with partial combine,
so a broker with a huge list, or a period holding most rows, never becomes
one array in one task; and grouping keys treat NULL as a value of its own
without any special join condition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.operators.common import empty_string_array, join_null_safe

ADDED, KEPT, DROPPED = "Entrada", "Manutenção", "Saída"


def ledger(picks: DataFrame) -> DataFrame:
    """Every stored row as it is, newest period first.

    The global sort range-partitions by its keys. Identical copies share a
    key, so a row reloaded many times would land in one range; a row id,
    fixed by the scan's split and position, is the last key, letting the
    range partitioner split such a group without changing the order promised.
    """
    return picks.select("period", "source", "item").orderBy(
        F.desc_nulls_last("period"), F.asc_nulls_last("source"), F.asc_nulls_last("item"),
        F.monotonically_increasing_id())


def ledger_for_source(picks: DataFrame, source: str) -> DataFrame:
    """All stored rows of one broker, matched as exact text."""
    return picks.where(F.col("source") == F.lit(source)).select("period", "source", "item")


def busiest_source(picks: DataFrame) -> str | None:
    """The non-NULL source with most rows, ties to the smallest text."""
    row = (picks.where(F.col("source").isNotNull()).groupBy("source").count()
           .orderBy(F.desc("count"), F.asc("source")).select("source").first())
    return None if row is None else row[0]


def participation(picks: DataFrame) -> DataFrame:
    """One row per distinct (period, source), NULL kept as a value."""
    return picks.select("period", "source").distinct()


def roster(picks: DataFrame) -> DataFrame:
    """Per period: the number of distinct non-NULL brokers and their sorted list."""
    return (picks.groupBy("period").agg(F.array_sort(F.collect_set("source")).alias("sources"))
            .select("period", F.size("sources").cast("long").alias("n_sources"), "sources"))


def baskets(picks: DataFrame) -> DataFrame:
    """Per (period, source): the non-NULL items sorted, repeats kept."""
    return picks.groupBy("period", "source").agg(
        F.array_sort(F.collect_list("item")).alias("items"))


def appearance_links(picks: DataFrame) -> DataFrame:
    """Each (period, source) with the broker's previous appearance.

    Periods order as text with '' first and NULL last. The window holds one
    row per appearance of a broker, so its size is bounded by the number of
    distinct periods, not by the number of picks.
    """
    appearances = picks.select("period", "source").distinct()
    w = Window.partitionBy("source").orderBy(F.asc_nulls_last("period"))
    return appearances.withColumn("prev_period", F.lag("period").over(w))


def previous_baskets(picks: DataFrame) -> DataFrame:
    """Each broker's monthly item set beside its set at its previous appearance."""
    sets = picks.groupBy("period", "source").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    w = Window.partitionBy("source").orderBy(F.asc_nulls_last("period"))
    return sets.select(
        "period", "source", "items",
        F.lag("period").over(w).alias("prev_period"),
        F.coalesce(F.lag("items").over(w), empty_string_array()).alias("prev_items"))


def _tagged_rows(picks: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Current and previous-appearance rows, tagged; of the ``wanted`` (period, source) appearances only, if given.

    Repeated picks are not removed here: the grouping in ``changes`` removes
    them, with a map-side partial aggregate, in the same single shuffle.
    """
    current = picks.where(F.col("item").isNotNull()).select("period", "source", "item")
    rows, links = current, appearance_links(picks)
    if wanted is not None:
        current, links = (join_null_safe(x, wanted, ["period", "source"], "left_semi") for x in (current, links))
    links = (links.where(F.col("prev_period").isNotNull())
             .select(F.col("period").alias("next_period"), "source",
                     F.col("prev_period").alias("period")))
    # Each appearance has exactly one successor, so this join never multiplies rows.
    # The links relation has one row per (period, source) appearance.
    previous = (join_null_safe(rows, links, ["period", "source"])
                .select(F.col("next_period").alias("period"), "source", "item",
                        F.lit(False).alias("is_cur"), F.lit(True).alias("is_prev")))
    cur = current.select("period", "source", "item",
                         F.lit(True).alias("is_cur"), F.lit(False).alias("is_prev"))
    return cur.unionByName(previous)


def changes(picks: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """One row per added, kept or dropped item of each broker's month, or of the ``wanted`` (period, source) ones."""
    tagged = _tagged_rows(picks, wanted)
    flags = tagged.groupBy("period", "source", "item").agg(
        F.max("is_cur").alias("c"), F.max("is_prev").alias("p"))
    status = (F.when(F.col("c") & F.col("p"), F.lit(KEPT))
              .when(F.col("c"), F.lit(ADDED)).otherwise(F.lit(DROPPED)))
    return flags.select("period", "source", "item", status.alias("status"))


def changes_for_status_month(picks: DataFrame, status: str, period: str) -> DataFrame:
    """Changes over the whole history, then filtered to one status and month.

    The period filter is applied after the previous appearance is known;
    filtering the picks first would turn every row into an addition.
    """
    return changes(picks).where((F.col("status") == F.lit(status)) & (F.col("period") == F.lit(period)))


def source_change_counts(picks: DataFrame) -> DataFrame:
    """Per (period, source) appearance: counts of added, kept and dropped items."""
    ch = changes(picks).select(
        "period", "source",
        (F.col("status") == ADDED).cast("long").alias("added"),
        (F.col("status") == KEPT).cast("long").alias("kept"),
        (F.col("status") == DROPPED).cast("long").alias("dropped"))
    zeros = participation(picks).select("period", "source", F.lit(0).cast("long").alias("added"),
                                        F.lit(0).cast("long").alias("kept"),
                                        F.lit(0).cast("long").alias("dropped"))
    return (zeros.unionByName(ch).groupBy("period", "source")
            .agg(*[F.sum(c).cast("long").alias(c) for c in ("added", "kept", "dropped")]))


def turnover_by_period(picks: DataFrame) -> DataFrame:
    """Per period: brokers, returning brokers, change totals and turnover.

    turnover = dropped / (kept + dropped), NULL when nothing was held before.
    """
    zero = F.lit(0).cast("long")
    counts = source_change_counts(picks).select(
        "period", "added", "kept", "dropped", zero.alias("pair"), zero.alias("returning"))
    links = appearance_links(picks).select(
        "period", zero.alias("added"), zero.alias("kept"), zero.alias("dropped"),
        F.lit(1).cast("long").alias("pair"),
        F.col("prev_period").isNotNull().cast("long").alias("returning"))
    per = counts.unionByName(links).groupBy("period").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("pair", "returning", "added", "kept", "dropped")])
    held = F.col("kept") + F.col("dropped")
    return per.select(
        "period", F.col("pair").alias("n_sources"), F.col("returning").alias("n_returning"),
        "added", "kept", "dropped",
        F.when(held > 0, F.col("dropped") / held).cast("double").alias("turnover"))


PARTICIPATION_SQL = "SELECT DISTINCT period, source FROM broker_picks"

LEDGER_SQL = "SELECT period, source, item FROM broker_picks"

ROSTER_SQL = """
SELECT period, count(DISTINCT source) AS n_sources,
       coalesce(list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL)), []::VARCHAR[]) AS sources
FROM broker_picks GROUP BY period
"""

BASKETS_SQL = """
SELECT period, source,
       coalesce(list_sort(list(item) FILTER (WHERE item IS NOT NULL)), []::VARCHAR[]) AS items
FROM broker_picks GROUP BY period, source
"""

# Number each broker's appearances, then pair neighbours by number.
PREVIOUS_BASKETS_SQL = """
WITH a AS (
  SELECT period, source,
         coalesce(list_sort(list(DISTINCT item) FILTER (WHERE item IS NOT NULL)), []::VARCHAR[]) AS items
  FROM broker_picks GROUP BY period, source),
n AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY period ASC NULLS LAST) AS k FROM a)
SELECT c.period, c.source, c.items, p.period AS prev_period, coalesce(p.items, []::VARCHAR[]) AS prev_items
FROM n c LEFT JOIN n p ON c.source IS NOT DISTINCT FROM p.source AND p.k = c.k - 1
"""

# Number each broker's appearances, then lay each list over the one before it.
CHANGES_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY period ASC NULLS LAST) AS k
           FROM (SELECT DISTINCT period, source FROM broker_picks)),
r AS (SELECT DISTINCT n.k, n.source, b.item FROM broker_picks b
      JOIN n ON n.period IS NOT DISTINCT FROM b.period AND n.source IS NOT DISTINCT FROM b.source
      WHERE b.item IS NOT NULL),
m AS (SELECT coalesce(now.k, old.k + 1) AS k, coalesce(now.source, old.source) AS source, coalesce(now.item, old.item) AS item,
             CASE WHEN old.k IS NULL THEN 'Entrada' WHEN now.k IS NULL THEN 'Saída' ELSE 'Manutenção' END AS status
      FROM r now FULL JOIN r old
        ON now.source IS NOT DISTINCT FROM old.source AND now.k = old.k + 1 AND now.item = old.item)
SELECT n.period, n.source, m.item, m.status FROM m JOIN n ON n.k = m.k AND n.source IS NOT DISTINCT FROM m.source
"""

CHANGES_FOR_STATUS_MONTH_SQL = f"""
SELECT * FROM ({CHANGES_SQL}) WHERE status = 'Saída' AND period = '2024-06'
"""

SOURCE_CHANGE_COUNTS_SQL = f"""
WITH b AS ({PREVIOUS_BASKETS_SQL})
SELECT period, source,
       len(list_filter(items, lambda x: NOT list_contains(prev_items, x))) AS added,
       len(list_filter(items, lambda x: list_contains(prev_items, x))) AS kept,
       len(list_filter(prev_items, lambda x: NOT list_contains(items, x))) AS dropped
FROM b
"""

TURNOVER_BY_PERIOD_SQL = f"""
WITH b AS ({PREVIOUS_BASKETS_SQL}), c AS ({SOURCE_CHANGE_COUNTS_SQL})
SELECT b.period, count(*) AS n_sources, count(b.prev_period) AS n_returning,
       sum(c.added) AS added, sum(c.kept) AS kept, sum(c.dropped) AS dropped,
       CASE WHEN sum(c.kept) + sum(c.dropped) = 0 THEN NULL
            ELSE sum(c.dropped)::DOUBLE / (sum(c.kept) + sum(c.dropped)) END AS turnover
FROM b JOIN c ON b.period IS NOT DISTINCT FROM c.period AND b.source IS NOT DISTINCT FROM c.source
GROUP BY b.period
"""
