"""Match broker names as people typed them to the brokers of the pick store."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickrank.functions.text import nfc

MAX_EDITS = 2


def fold_name(name: str) -> str:
    """Lower case, no accents, single spaces."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn")
    return " ".join(plain.split())


@F.pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None else fold_name(n))


def _pieces(size: F.Column, number: F.Column, shift: F.Column | int = 0) -> tuple[F.Column, F.Column]:
    """Start (from 0) and length of one of the ``MAX_EDITS + 1`` nearly equal pieces of a text of ``size`` characters."""
    cut = lambda i: F.floor(i * size / (MAX_EDITS + 1)).cast("int")
    return cut(number) + shift, cut(number + 1) - cut(number)


def _close_pairs(typed: DataFrame, known: DataFrame) -> DataFrame:
    """``typed, known, distance`` for all folded names within ``MAX_EDITS`` edits.

    A known name is cut into one piece more than there may be edits, so at least one piece stands unchanged
    in any misspelling, moved by at most that many places. Only names that share such a piece are compared.
    """
    number, edits = F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))), MAX_EDITS
    blocks = known.select("known", F.length("known").alias("size"), number.alias("number"))
    start, length = _pieces(F.col("size"), F.col("number"))
    blocks = blocks.select("known", "size", "number", F.substring("known", start + 1, length).alias("piece")).where("piece <> ''")
    own = F.length("typed")
    places = (typed.select("typed", F.explode(F.sequence(F.greatest(own - edits, F.lit(1)), own + edits)).alias("size"))
              .select("*", number.alias("number")).select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("shift")))
    start, length = _pieces(F.col("size"), F.col("number"), F.col("shift"))
    places = places.withColumns({"start": start, "length": length}).where((F.col("start") >= 0) & (F.col("length") > 0) & (F.col("start") + F.col("length") <= own))
    places = places.select("typed", "size", "number", F.substring("typed", F.col("start") + 1, F.col("length")).alias("piece")).distinct()
    return (places.join(blocks, ["size", "number", "piece"]).select("typed", "known", F.levenshtein("typed", "known", edits).alias("distance"))
            .where("distance >= 0").distinct())


def resolve_names(names: DataFrame, picks: DataFrame) -> DataFrame:
    """For each distinct typed name (column ``source`` of ``names``) the one broker it can mean.

    Names are compared without case, accents and extra white space. A typed name of 16 characters or more may differ by
    two single-character edits, one of 8 to 15 by one, a shorter one by none. Rows: ``name, source, distance, n_candidates``.
    ``source`` is NULL when no broker, or more than one, is nearest: a doubtful name is never guessed.
    """
    typed = names.select(F.col("source").alias("name")).where("name IS NOT NULL").distinct().withColumn("typed", folded(F.col("name")))
    stored = picks.select("source").where("source IS NOT NULL").distinct().select(nfc(F.col("source")).alias("source")).distinct()
    known = stored.withColumn("known", folded(F.col("source"))).groupBy("known").agg(F.count("*").alias("n"), F.min("source").alias("source"))
    distinct = typed.select("typed").distinct()
    same = distinct.join(known.select("known"), F.col("typed") == F.col("known")).select("typed", "known", F.lit(0).alias("distance"))
    allowed = F.when(F.length("typed") >= 16, 2).when(F.length("typed") >= 8, 1).otherwise(0)
    close = _close_pairs(distinct.where(F.length("typed") >= 8), known.select("known")).where((F.col("distance") > 0) & (F.col("distance") <= allowed))
    nearest = (same.unionByName(close).join(known, "known").groupBy("typed", "distance").agg(F.sum("n").alias("n"), F.min("source").alias("source"))
               .groupBy("typed").agg(F.min(F.struct("distance", "n", "source")).alias("best")))
    return typed.join(nearest, "typed", "left").select(
        "name", F.when(F.col("best.n") == 1, F.col("best.source")).alias("source"), F.col("best.distance").cast("long").alias("distance"),
        F.coalesce("best.n", F.lit(0)).cast("long").alias("n_candidates"))
