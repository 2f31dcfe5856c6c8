"""Named relations for ad hoc SQL: two tables and four derived views."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickrank.operators import history, ranking

TABLES = ("picks", "weights")
VIEWS = ("ledger", "roster", "top_items", "changes")


def register_views(spark: SparkSession, picks: DataFrame, weights: DataFrame) -> DataFrame:
    """Register ``picks``, ``weights``, ``ledger``, ``roster``, ``top_items`` and
    ``changes`` as temporary views, and describe them.

    Registering again replaces the same names, and reading a view writes
    nothing. The result has one row per name with its kind and row count;
    the counts are lazy aggregates over the current tables.
    """
    relations = {
        "picks": picks,
        "weights": weights,
        "ledger": history.ledger(picks),
        "roster": history.roster(picks),
        "top_items": ranking.top_items(picks, weights),
        "changes": history.changes(picks),
    }
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    counts = [spark.table(name).agg(F.count("*").alias("n_rows")).select(
        F.lit(name).alias("name"), F.lit("table" if name in TABLES else "view").alias("kind"), "n_rows")
        for name in relations]
    return reduce(DataFrame.unionByName, counts)
