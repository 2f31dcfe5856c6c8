"""Consensus ranking: votes per month and ticker, the weighted tie-break,
unique ranks, the top ten, unanimity and the report columns.

Plan shape at scale: the tally is a distinct count, which Spark runs as two
partial/final hash aggregates, so a hot ticker is spread over its brokers
before any shuffle by (period, item). The cleaned lookup is one row per
ticker and is joined after aggregation; Spark broadcasts it when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and plans a
shuffle join otherwise. The ranking window only sees one row per (period,
item), and the top-k filter becomes a ``WindowGroupLimit`` that cuts each
partition to k rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.periods import period_of
from pickrank.functions.text import format_brl
from pickrank.operators.common import join_null_safe

TOP_K = 10

# Ranking order: votes, then volume, both descending; item text breaks full ties.
def rank_order():
    return [F.desc("votes"), F.desc("weight"), F.asc_nulls_last("item")]


def clean_weights(weights: DataFrame) -> DataFrame:
    """One weight per non-NULL ticker: the largest non-NULL one (NULL if none)."""
    return (weights.where(F.col("item").isNotNull())
            .groupBy("item").agg(F.max("weight").alias("weight")))


def tally_votes(picks: DataFrame) -> DataFrame:
    """Distinct non-NULL brokers per (period, item); repeated rows count once."""
    return picks.groupBy("period", "item").agg(F.countDistinct("source").alias("votes"))


def attach_weights(votes: DataFrame, weights: DataFrame) -> DataFrame:
    """Add the cleaned tie-break weight to each vote row; unknown or NULL is 0."""
    lookup = clean_weights(weights)
    return (votes.join(lookup, "item", "left")
            .select("period", "item", "votes",
                    F.coalesce(F.col("weight"), F.lit(0)).cast("long").alias("weight")))


def weighted_votes(picks: DataFrame, weights: DataFrame) -> DataFrame:
    return attach_weights(tally_votes(picks), weights)


def rank_weighted(weighted: DataFrame, k: int | None = None) -> DataFrame:
    """Unique ranks within each period of ``period, item, votes, weight`` rows; only the first ``k`` if given."""
    w = Window.partitionBy("period").orderBy(*rank_order())
    ranked = weighted.withColumn("_rn", F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col("_rn") <= k)
    return ranked.select("period", F.col("_rn").cast("long").alias("rank"), "item", "votes", "weight")


def rank_items(picks: DataFrame, weights: DataFrame) -> DataFrame:
    """Every ticker of every period with a unique rank 1, 2, 3, ..."""
    return rank_weighted(weighted_votes(picks, weights), None)


def rank_items_by_month_volume(picks: DataFrame, feed: DataFrame) -> DataFrame:
    """Like ``rank_items``, with each ticker's volume of the ranked month as the tie-break.

    The volume is the latest valid observation within that UTC month (the largest, if several
    share the instant), and 0 if there is none.
    """
    valid = feed.where(F.col("item").isNotNull() & (F.col("weight") >= 0))
    volumes = valid.groupBy("item", period_of(F.col("observed_at")).alias("period")).agg(
        F.max(F.struct("observed_at", "weight")).alias("_latest"))
    weighted = tally_votes(picks).join(volumes, ["period", "item"], "left").select(
        "period", "item", "votes", F.coalesce(F.col("_latest.weight"), F.lit(0)).cast("long").alias("weight"))
    return rank_weighted(weighted, None)


RANK_BY_MONTH_VOLUME_SQL = """
WITH v AS (SELECT strftime(observed_at, '%Y-%m') AS period, item, arg_max(weight, (observed_at, weight)) AS weight
           FROM volume_feed WHERE item IS NOT NULL AND weight >= 0 GROUP BY 1, 2),
t AS (SELECT period, item, count(DISTINCT source) AS votes FROM broker_picks GROUP BY period, item),
w AS (SELECT t.period, t.item, t.votes, coalesce(v.weight, 0) AS weight
      FROM t LEFT JOIN v ON t.period = v.period AND t.item = v.item)
SELECT period, row_number() OVER (PARTITION BY period ORDER BY votes DESC, weight DESC, item ASC NULLS LAST) AS rank,
       item, votes, weight FROM w
"""


def top_items(picks: DataFrame, weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each period's k best tickers; the cut at k is hard."""
    return rank_weighted(weighted_votes(picks, weights), k)


def consensus(picks: DataFrame, weights: DataFrame, period: str | None = None,
              k: int = TOP_K) -> DataFrame:
    """The lookup callers use: one period's top k, or every period's own top k.

    With a period, rows are that period's top k in rank order; the period is
    bound as a literal, and the filter on the window's partition key is
    pushed below the window to the Parquet scan. Without one (None or ''),
    each period's top k comes back, interleaved by rank and then by period
    descending: this is not a pooled vote.
    """
    top = top_items(picks, weights, k)
    if period:
        return (top.where(F.col("period") == F.lit(period))
                .orderBy("rank").select("item", "votes", "weight"))
    return top.orderBy(F.asc("rank"), F.desc_nulls_last("period")).select("item", "votes", "weight")


def consensus_table(picks: DataFrame, weights: DataFrame, period: str | None = None, k: int = TOP_K):
    """The lookup as an in-memory Arrow table, in rank order, for callers.

    Only the top-k rows reach the driver, through Spark's Arrow path.
    """
    return consensus(picks, weights, period, k).toArrow()


def panel_sizes(picks: DataFrame) -> DataFrame:
    """Per period, the number of distinct non-NULL brokers with any row."""
    return picks.groupBy("period").agg(F.countDistinct("source").alias("n_sources"))


def flag_unanimous(top: DataFrame, panel: DataFrame) -> DataFrame:
    """Add ``n_sources`` and ``unanimous`` (votes equal the panel size, panel not empty).

    ``panel`` is any ``(period, n_sources)`` relation: the stored brokers of
    the month, or the number of ballots extracted in a load.
    """
    joined = join_null_safe(top, panel, ["period"], "left")
    n = F.coalesce(F.col("n_sources"), F.lit(0)).cast("long")
    return (joined.withColumn("n_sources", n)
            .withColumn("unanimous", (F.col("votes") == n) & (n > 0)))


def unanimous_items(picks: DataFrame, weights: DataFrame) -> DataFrame:
    """Top-ten tickers every broker of the month recommended."""
    flagged = flag_unanimous(top_items(picks, weights), panel_sizes(picks))
    return flagged.where("unanimous").select("period", "item", "votes", "n_sources")


def report_rows(top: DataFrame, panel: DataFrame) -> DataFrame:
    """Report columns for top-k rows: position, votes, unanimity, currency text."""
    flagged = flag_unanimous(top, panel)
    return flagged.select("period", F.col("rank").alias("position"), "item", "votes",
                          "unanimous", format_brl(F.col("weight")).alias("weight_text"))


def report_all_periods(picks: DataFrame, weights: DataFrame) -> DataFrame:
    """The consensus report of every stored period at once."""
    return report_rows(top_items(picks, weights), panel_sizes(picks))


def consensus_report(picks: DataFrame, weights: DataFrame, period: str) -> DataFrame:
    """One period's report, ordered by position."""
    one = picks.where(F.col("period") == F.lit(period))
    return (report_rows(top_items(one, weights), panel_sizes(one))
            .orderBy("position").drop("period"))


def format_volume_brl(weights: DataFrame) -> DataFrame:
    """Every lookup row with its volume as Brazilian currency text."""
    return weights.select("item", "weight", format_brl(F.col("weight")).alias("weight_text"))


def top_tie_audit(picks: DataFrame, weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per period: top-k rows, rows fully tied inside the top k, zero-weight
    rows, and rows beyond rank k tied with the rank-k row (a hard cut)."""
    votes = weighted_votes(picks, weights)
    top = rank_weighted(votes, k)
    per_period = (top.groupBy("period", "votes", "weight").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
                  .groupBy("period").agg(
                      F.sum("n").alias("n_top"), F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("tied_rows"),
                      F.sum(F.when(F.col("weight") == 0, F.col("n")).otherwise(0)).alias("zero_weight_rows"),
                      F.max(F.when(F.col("last") == k, F.struct("votes", "weight", "n"))).alias("_cut")))
    # Rows tied with the last place, found by an equi-join: no month is ranked beyond its top.
    last = per_period.where(F.col("_cut").isNotNull()).select("period", "_cut.votes", "_cut.weight", "_cut.n")
    tied = (join_null_safe(votes, last, ["period", "votes", "weight"]).groupBy("period")
            .agg((F.count("*") - F.max("n")).alias("cut_ties")))
    return join_null_safe(per_period, tied, ["period"], "left").select(
        "period", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                    for c in ("n_top", "tied_rows", "zero_weight_rows", "cut_ties")])


def unweighted_items(picks: DataFrame, weights: DataFrame) -> DataFrame:
    """Picked tickers with no usable tie-break volume: 'absent' or 'null'."""
    counts = picks.where(F.col("item").isNotNull()).groupBy("item").agg(F.count("*").alias("n_rows"))
    lookup = clean_weights(weights).withColumn("_known", F.lit(True))
    joined = counts.join(lookup, "item", "left")
    reason = (F.when(F.col("_known").isNull(), F.lit("absent"))
              .when(F.col("weight").isNull(), F.lit("null")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("item", "reason", "n_rows"))


# DuckDB statements over views named after the tables, stating what each
# relation holds in a form independent of the DataFrame code above.

CLEAN_WEIGHTS_SQL = """
SELECT item, max(weight) AS weight
FROM item_weights WHERE item IS NOT NULL GROUP BY item
"""

VOTE_TALLY_SQL = """
SELECT period, item, count(source) AS votes
FROM (SELECT DISTINCT period, item, source FROM broker_picks)
GROUP BY period, item
"""

WEIGHTED_VOTES_SQL = f"""
SELECT t.period, t.item, t.votes, coalesce(w.weight, 0) AS weight
FROM ({VOTE_TALLY_SQL}) t LEFT JOIN ({CLEAN_WEIGHTS_SQL}) w ON t.item = w.item
"""

RANK_ITEMS_SQL = f"""
SELECT period,
       row_number() OVER (PARTITION BY period
                          ORDER BY votes DESC, weight DESC, item ASC NULLS LAST) AS rank,
       item, votes, weight
FROM ({WEIGHTED_VOTES_SQL})
"""

TOP_ITEMS_SQL = f"SELECT * FROM ({RANK_ITEMS_SQL}) WHERE rank <= 10"

CONSENSUS_MONTH_SQL = f"""
SELECT item, votes, weight FROM ({TOP_ITEMS_SQL}) WHERE period = '2024-06' ORDER BY rank
"""

CONSENSUS_ALL_SQL = f"""
SELECT item, votes, weight FROM ({TOP_ITEMS_SQL}) ORDER BY rank, period DESC NULLS LAST
"""

PANEL_SQL = """
SELECT period, count(DISTINCT source) AS n FROM broker_picks GROUP BY period
"""

UNANIMOUS_ITEMS_SQL = f"""
SELECT t.period, t.item, t.votes, p.n AS n_sources
FROM ({TOP_ITEMS_SQL}) t JOIN ({PANEL_SQL}) p ON t.period IS NOT DISTINCT FROM p.period
WHERE t.votes = p.n AND p.n > 0
"""

BRL_TEXT_SQL = """
CASE WHEN {w} > 0 THEN 'R$ ' || replace(format('{{:,}}', {w}), ',', '.') || ',00' ELSE '' END
"""

FORMAT_VOLUME_BRL_SQL = ("SELECT item, weight, " + BRL_TEXT_SQL.format(w="weight")
                         + " AS weight_text FROM item_weights")

REPORT_ALL_PERIODS_SQL = f"""
SELECT t.period, t.rank AS position, t.item, t.votes,
       coalesce(t.votes = p.n AND p.n > 0, false) AS unanimous,
       {BRL_TEXT_SQL.format(w="t.weight")} AS weight_text
FROM ({TOP_ITEMS_SQL}) t LEFT JOIN ({PANEL_SQL}) p ON t.period IS NOT DISTINCT FROM p.period
"""

CONSENSUS_REPORT_SQL = f"""
SELECT position, item, votes, unanimous, weight_text
FROM ({REPORT_ALL_PERIODS_SQL}) WHERE period = '2024-06' ORDER BY position
"""

TOP_TIE_AUDIT_SQL = f"""
WITH r AS ({RANK_ITEMS_SQL}),
top AS (SELECT * FROM r WHERE rank <= 10),
ties AS (
  SELECT a.period, a.rank FROM top a JOIN top b
    ON a.period IS NOT DISTINCT FROM b.period AND a.votes = b.votes
   AND a.weight = b.weight AND a.rank <> b.rank
  GROUP BY a.period, a.rank),
tenth AS (SELECT period, votes, weight FROM r WHERE rank = 10),
cut AS (
  SELECT r.period, count(*) AS n FROM r JOIN tenth t
    ON r.period IS NOT DISTINCT FROM t.period AND r.votes = t.votes AND r.weight = t.weight
  WHERE r.rank > 10 GROUP BY r.period)
SELECT top.period,
       count(*) AS n_top,
       (SELECT count(*) FROM ties WHERE ties.period IS NOT DISTINCT FROM top.period) AS tied_rows,
       sum(CASE WHEN weight = 0 THEN 1 ELSE 0 END) AS zero_weight_rows,
       coalesce((SELECT n FROM cut WHERE cut.period IS NOT DISTINCT FROM top.period), 0) AS cut_ties
FROM top GROUP BY top.period
"""

UNWEIGHTED_ITEMS_SQL = f"""
SELECT p.item,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ({CLEAN_WEIGHTS_SQL}) w WHERE w.item = p.item)
            THEN 'absent' ELSE 'null' END AS reason,
       count(*) AS n_rows
FROM broker_picks p
WHERE p.item IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({CLEAN_WEIGHTS_SQL}) w
                  WHERE w.item = p.item AND w.weight IS NOT NULL)
GROUP BY p.item
"""
