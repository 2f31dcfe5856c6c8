"""Main text of saved news articles, extracted in parallel over a page table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.functions import html
from pickrank.functions.text import url_host
from pickrank.operators.pages import page_by_page, spread_pages
from pickrank.session import materialize, ship_package


def _with_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    ship_package(pages.sparkSession)
    rows = spread_pages(pages.select(*keep, "html"))
    return rows.select(*keep, page_by_page(html.main_text, "string")("html").alias("text"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every article page; NULL text when the
    download failed or nothing but boilerplate is left."""
    return _with_text(pages, ["page_id", "url"])


def ingest_article_text(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write the article text table (with fetch time and length) and read it back.

    The fetch time travels through the extraction with its page, so each
    page is read once and nothing is joined or shuffled afterwards.
    """
    text = _with_text(pages, ["page_id", "url", "fetched_at"])
    out = text.select("page_id", "url", "fetched_at", "text", F.length("text").cast("long").alias("n_chars"))
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def strip_site_template(pages: DataFrame) -> DataFrame:
    """Each page's text without what its site repeats: ``page_id, text, n_removed``.

    A piece of text is template when the same piece stands on at least two of a host's urls and on at least half of them,
    whatever its markup; so a menu in plain divs goes, and a story printed once stays, however often it
    was fetched. ``text`` has the other pieces, a line each, or is NULL if none is left.

    Pages are parsed once. Pieces are counted by digest, so no long text is shuffled to be counted. A host's template
    is small whatever its size, since each of its pieces fills half of the host's pages; it goes to the pages as one row.
    """
    ship_package(pages.sparkSession)
    rows = pages.where((F.col("status") == 200) & F.col("html").isNotNull()).select("page_id", url_host(F.col("url")).alias("host"), "url", "html")
    pieces = page_by_page(html.text_pieces, "array<string>")("html")
    parsed = materialize(spread_pages(rows).select("page_id", "host", "url", pieces.alias("pieces")))
    digest = lambda text: F.md5(text.cast("binary"))
    urls = parsed.groupBy("host").agg(F.count_distinct("url").alias("n_urls"))
    seen = parsed.select("host", "url", F.explode(F.array_distinct(F.transform("pieces", digest))).alias("piece")).distinct()
    common = seen.groupBy("host", "piece").agg(F.count("*").alias("n")).join(urls, "host").where("n >= 2 AND 2 * n >= n_urls")
    templates = common.groupBy("host").agg(F.collect_list("piece").alias("template"))
    own = F.when(F.col("template").isNull(), F.col("pieces")).otherwise(F.filter("pieces", lambda p: ~F.array_contains("template", digest(p))))
    return parsed.join(templates, "host", "left").withColumn("own", own).select(
        "page_id", F.when(F.size("own") > 0, F.array_join("own", "\n")).alias("text"), (F.size("pieces") - F.size("own")).cast("long").alias("n_removed"))
