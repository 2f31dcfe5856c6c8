"""What was known when: consensus without look-ahead, and the versions of each broker's list.

Saved pages are fetched again and again, often long after the month they show. Both operators
read them by the instant of the fetch, so a late fetch never changes what an earlier month knew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickrank.functions.periods import archive_period, period_of, url_base
from pickrank.operators.pages import ARCHIVE_MARK, extract_chosen, flatten_ballots, is_success, page_blocks
from pickrank.operators.ranking import TOP_K, rank_weighted, tally_votes
from pickrank.session import materialize


def ballots_known_by_month_end(pages: DataFrame) -> DataFrame:
    """Each month's ballots as its own fetches showed them: ``period, page_id, block, source, items``.

    Per month and site the latest successful fetch made within the month is read, be it of the
    current list or of the archive page of that very month.
    """
    month = period_of(F.col("fetched_at"))
    own = ~F.col("url").contains(ARCHIVE_MARK) | (archive_period(F.col("url")) == month)
    chosen = (pages.where(is_success() & own).groupBy(month.alias("period"), url_base(F.col("url")).alias("site"))
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest"))
              .select("period", F.col("_latest.page_id").alias("page_id")))
    return extract_chosen(pages, chosen).select("period", "page_id", "block", "source", "items")


def weights_as_of(wanted: DataFrame, feed: DataFrame) -> DataFrame:
    """Add to each ``(period, item)`` row the item's latest volume observed before the month ended, else 0.

    An as-of join without a range condition: observations are first reduced to one per item and
    month, then a running maximum by instant carries them forward. An item's window has at most
    two rows a month, however many observations or brokers it has.
    """
    valid = feed.where(F.col("item").isNotNull() & (F.col("weight") >= 0))
    monthly = valid.groupBy("item", period_of(F.col("observed_at")).alias("period")).agg(F.max(F.struct("observed_at", "weight")).alias("seen"))
    rows = wanted.withColumn("wanted", F.lit(True)).unionByName(monthly, allowMissingColumns=True)
    until = Window.partitionBy("item").orderBy("period").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.withColumn("seen", F.max("seen").over(until)).where("wanted")
    return known.select(*wanted.columns, F.coalesce("seen.weight", F.lit(0)).cast("long").alias("weight"))


def point_in_time_consensus(pages: DataFrame, feed: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each month's top ``k`` from the pages fetched and the volumes observed by the end of that month.

    Rows are ``period, rank, item, votes, weight``, ranked as in ``ranking.rank_items``. What is fetched or
    observed later changes no earlier month, so the result suits backtests.
    """
    votes = tally_votes(flatten_ballots(ballots_known_by_month_end(pages)))
    return rank_weighted(weights_as_of(votes, feed), k)


def ballot_versions(pages: DataFrame) -> DataFrame:
    """Every version of each broker's monthly list that saved pages showed, and when.

    Pages of one site and month that hold any ballot form a sequence by fetch time. A version is a
    longest run of successive pages on which a broker has the same set of items; a page with
    another set, or without the broker, ends it, so a list that returns is a new version. Rows:
    ``site, period, source, version, items, first_seen, last_seen, n_pages, latest`` (still on the last page).
    """
    ok = pages.where(is_success())
    blocks = page_blocks(ok).where(F.size("items") > 0)
    lists = materialize(blocks.groupBy("page_id", "source").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")))
    about = ok.select("page_id", "fetched_at", url_base(F.col("url")).alias("site"), F.coalesce("period", period_of(F.col("fetched_at"))).alias("period"))
    sequence = Window.partitionBy("site", "period").orderBy("fetched_at", "page_id")
    numbered = about.join(lists.select("page_id").distinct(), "page_id").withColumn("place", F.row_number().over(sequence))
    last = numbered.groupBy("site", "period").agg(F.max("place").alias("last_place"))
    seen = lists.join(numbered, "page_id")
    own = Window.partitionBy("site", "period", "source").orderBy("place")
    starts = F.coalesce((F.lag("place").over(own) != F.col("place") - 1) | (F.lag("items").over(own) != F.col("items")), F.lit(True))
    runs = seen.withColumn("starts", starts.cast("long")).withColumn("version", F.sum("starts").over(own))
    versions = runs.groupBy("site", "period", "source", "version").agg(
        F.first("items").alias("items"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
        F.count("*").alias("n_pages"), F.max("place").alias("place"))
    return versions.join(last, ["site", "period"]).select(
        "site", "period", "source", "version", "items", "first_seen", "last_seen", "n_pages", (F.col("place") == F.col("last_place")).alias("latest"))
