"""Hold the tickers of news articles against what brokers picked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.functions.periods import month_index, period_from_index, period_of
from pickrank.functions.text import nfc, normal_item
from pickrank.operators.names import resolve_names
from pickrank.session import materialize


def link_news(articles: DataFrame, tags: DataFrame, picks: DataFrame) -> DataFrame:
    """For each article and ticker how many brokers list it, then and a month later, and whether the quoted broker does.

    ``articles`` are fetched pages, ``tags(page_id, source, items)`` what editors noted on them. Rows: ``page_id, item, period, votes,
    next_votes, source, quoted_lists``. Tickers are compared in normal form, brokers as ``resolve_names`` finds them. Votes are NULL for
    months without stored picks, ``quoted_lists`` is NULL without a broker or if it published nothing that month.
    """
    read = articles.where((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id", period_of(F.col("fetched_at")).alias("period"))
    named = tags.join(resolve_names(tags, picks).select(F.col("name").alias("source"), F.col("source").alias("broker")), "source", "left")
    about = named.select("page_id", "broker", F.explode("items").alias("item")).select("page_id", "broker", normal_item(F.col("item")).alias("item"))
    wanted = read.join(about.where("item <> ''").distinct(), "page_id").withColumn("next", period_from_index(month_index(F.col("period")) + 1))

    names = picks.select("source").where("source IS NOT NULL").distinct().withColumn("broker", nfc(F.col("source")))
    rows = picks.select("period", "source", normal_item(F.col("item")).alias("item")).distinct()
    lists = materialize(rows.join(names, "source").select("period", "broker", "item").distinct())
    votes = lists.groupBy("period", "item").agg(F.count("*").alias("votes"))
    months = picks.select("period").distinct().withColumn("stored", F.lit(True))
    present = lists.select("period", "broker").distinct().withColumn("present", F.lit(True))
    counted = lambda votes: F.when(F.col("stored"), F.coalesce(votes, F.lit(0)))
    out = wanted.join(votes, ["period", "item"], "left").join(months, "period", "left").withColumn("votes", counted("votes")).drop("stored")
    later = votes.select(F.col("period").alias("next"), "item", F.col("votes").alias("next_votes"))
    out = out.join(later, ["next", "item"], "left").join(months.withColumnRenamed("period", "next"), "next", "left").withColumn("next_votes", counted("next_votes"))
    out = out.join(present, ["period", "broker"], "left").join(lists.withColumn("lists", F.lit(True)), ["period", "broker", "item"], "left")
    return out.select("page_id", "item", "period", "votes", "next_votes", F.col("broker").alias("source"),
                      F.when(F.col("present"), F.col("lists").isNotNull()).alias("quoted_lists"))
