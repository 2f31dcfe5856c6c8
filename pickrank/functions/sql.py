"""Functions for SQL users: ballot extraction as a lateral table function,
and article main text as a vectorised scalar function."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

from pickrank.functions import html
from pickrank.session import ship_package


@udtf(returnType="block long, source string, items array<string>", useArrow=True)
class BallotBlocks:
    """``SELECT p.page_id, b.* FROM pages p, LATERAL ballot_blocks(p.body) b``:
    the kept broker blocks of one page body."""

    def eval(self, body):
        if body is None:
            return
        for number, _named, source, items in html.ballot_blocks(html.page_text(bytes(body))):
            if items:
                yield number, source, items


@pandas_udf(T.StringType())
def main_text(pages: pd.Series) -> pd.Series:
    """``SELECT page_id, main_text(html) FROM article_pages``: an article's main text."""
    return pages.map(html.main_text)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``ballot_blocks`` and ``main_text`` for use in ``spark.sql``."""
    ship_package(spark)
    spark.udtf.register("ballot_blocks", BallotBlocks)
    spark.udf.register("main_text", main_text)
