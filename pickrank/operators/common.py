"""Small relational helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join where NULL keys match each other (NULL is a value of its own).

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys, so this
    costs the same as a plain equi-join. The output keeps one copy of each key,
    taken from the left side (or the right side for rows only it has).
    """
    la, ra = left.alias("_l"), right.alias("_r")
    cond = None
    for k in keys:
        c = F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}"))
        cond = c if cond is None else cond & c
    joined = la.join(ra, cond, how)
    others_left = [c for c in left.columns if c not in keys]
    others_right = [c for c in right.columns if c not in keys]
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return joined.select([F.col(f"_l.{c}") for c in left.columns])
    key_cols = []
    for k in keys:
        if how in ("right", "right_outer"):
            key_cols.append(F.col(f"_r.{k}").alias(k))
        elif how in ("full", "outer", "full_outer"):
            key_cols.append(F.when(F.col(f"_l.{k}").isNotNull() | F.col(f"_r.{k}").isNotNull(),
                                   F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}"))).alias(k))
        else:
            key_cols.append(F.col(f"_l.{k}").alias(k))
    return joined.select(key_cols + [F.col(f"_l.{c}") for c in others_left]
                         + [F.col(f"_r.{c}") for c in others_right])


def empty_string_array():
    return F.array().cast("array<string>")
