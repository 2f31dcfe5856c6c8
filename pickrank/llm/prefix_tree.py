"""The tree of conversation beginnings: what conversations share, and what caching it would save.

Each distinct sequence of first turns is a node. Totals over whole subtrees come from parallel tree
contraction, whose rounds grow with the logarithm of the tree, not with its depth: rounds that
rake all leaves into their parents alternate with rounds that fold nodes with one child into their
parents. Then the folded nodes are opened again, last ones first, and get their totals.

A node is known by its smallest conversation and its depth. Nodes carry the XOR of their children's
keys, so a node with one child knows it, and every join is between tables with unique keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pickrank.llm.frames import column, map_arrow, saved

WORDS = r"[^\x20\x09-\x0D]+"
#: Ids in one stretch of a list of conversations; bounds what a single row holds.
STRETCH = 1 << 16
KEY = ["conv_id", "depth"]
PREFIX = ["depth", "k1", "k2"]


def _running(rows: DataFrame, order: list[Column], values: dict[str, tuple[str, str]]) -> DataFrame:
    """Add running aggregates over each conversation's turns, however many there are.

    ``values`` maps a new column to the aggregate and the column it runs over. ``part`` is the range of the global
    order that a row lies in. Each part is summed up alone; what comes before it is one row for each part at most, since
    only one conversation can reach into it, so that table is small enough to broadcast.
    """
    within = Window.partitionBy("conv_id", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "part").agg(*(F.expr(f"{f}({c})").alias(f"_{name}") for name, (f, c) in values.items()))
    sums = sums.select("conv_id", "part", F.lag("part").over(Window.partitionBy("conv_id").orderBy("part")).alias("_last"),
                       *(F.expr(f"{f}(_{name})").over(earlier).alias(f"_{name}") for name, (f, _) in values.items())).where("_last IS NOT NULL")
    out = rows.select("*", *(F.expr(f"{f}({c})").over(within).alias(name) for name, (f, c) in values.items())).join(F.broadcast(sums), ["conv_id", "part"], "left")
    joined = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) if f == "sum" else F.col(name).bitwiseXOR(F.coalesce(f"_{name}", F.lit(0)))
              for name, (f, _) in values.items()}
    return out.withColumns(joined).drop("_last", *(f"_{name}" for name in values))


def _prefixes(turns: DataFrame) -> DataFrame:
    """For every turn the beginning that it ends: its depth, its 128-bit key and that of the beginning before it."""
    role, text = (F.coalesce(column(turns, c).cast("string"), F.lit("")) for c in ("role", "text"))
    light = turns.select(column(turns, "conv_id").cast("long").alias("conv_id"), column(turns, "turn").cast("long").alias("turn"),
                         F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"),
                         F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"), F.lit(1).cast("long").alias("one"))
    order = [F.asc_nulls_first("turn"), F.asc("h1"), F.asc("h2")]
    rows = saved(light.where("conv_id IS NOT NULL").repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    placed = _running(rows, order, {"depth": ("sum", "one")}).withColumns({"x1": F.xxhash64("depth", "h1"), "x2": F.xxhash64("depth", "h2")})
    keyed = _running(placed, order, {"k1": ("bit_xor", "x1"), "k2": ("bit_xor", "x2")})
    return keyed.select("conv_id", *PREFIX, F.expr("k1 ^ x1").alias("p1"), F.expr("k2 ^ x2").alias("p2"), "words")


def _digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ids of the conversations that end there, in order, joined by commas.

    Ids are first joined in stretches of bounded size; a task then hashes a node's stretches one after another.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *node, ids in zip(*(batch.column(c).to_pylist() for c in (*PREFIX, "ids")), strict=True):
                if node != key:
                    if key:
                        done.append([*key, digest.hexdigest()])
                    key, digest = node, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip((*PREFIX, "ends_sha256"), r, strict=True)) for r in done], schema)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip((*PREFIX, "ends_sha256"), [*key, digest.hexdigest()], strict=True))], schema)

    schema = pa.schema([(c, pa.int64()) for c in PREFIX] + [("ends_sha256", pa.string())])
    stretches = ends.groupBy(*PREFIX, F.floor(F.col("conv_id") / STRETCH).alias("stretch")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))
    return map_arrow(stretches.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "stretch"), work, "depth long, k1 long, k2 long, ends_sha256 string")


def subtree_totals(tree: DataFrame) -> DataFrame:
    """Sum ``leaves`` and ``saved`` over the subtree of every node of ``tree(conv_id, depth, parent_id,
    parent_depth, leaves, saved)``, by tree contraction; the root has no parent."""
    sums = ["leaves", "saved"]
    children = tree.where("parent_id IS NOT NULL").groupBy(F.col("parent_id").alias("conv_id"), F.col("parent_depth").alias("depth")).agg(
        F.count("*").alias("n"), F.expr("bit_xor(conv_id)").alias("child_id"), F.expr("bit_xor(depth)").alias("child_depth"))
    active = saved(tree.join(children, KEY, "left").fillna(0, ["n", "child_id", "child_depth"]), "tree")
    totals, folded, turn = [], [], 0
    while not active.isEmpty():
        # Rake: leaves have their totals, and hand them to their parents.
        leaves = active.where("n = 0").select(*KEY, *sums, "parent_id", "parent_depth")
        totals.append(leaves.select(*KEY, *sums))
        given = leaves.where("parent_id IS NOT NULL").groupBy(F.col("parent_id").alias("conv_id"), F.col("parent_depth").alias("depth")).agg(
            F.count("*").alias("gone"), F.expr("bit_xor(conv_id)").alias("x_id"), F.expr("bit_xor(depth)").alias("x_depth"), *(F.sum(c).alias(f"more_{c}") for c in sums))
        active = saved(active.where("n > 0").join(given, KEY, "left").fillna(0, ["gone", "x_id", "x_depth", *(f"more_{c}" for c in sums)]).select(
            *KEY, "parent_id", "parent_depth", (F.col("n") - F.col("gone")).alias("n"), F.expr("child_id ^ x_id").alias("child_id"),
            F.expr("child_depth ^ x_depth").alias("child_depth"), *((F.col(c) + F.col(f"more_{c}")).alias(c) for c in sums)), "raked")
        # Compress: of neighbours in a chain, coins choose some that do not touch. Their child takes their place.
        turn += 1
        coin = lambda a, b, turn=turn: F.xxhash64(F.lit(turn), a, b) % 2 == 0
        chosen = active.where((F.col("n") == 1) & F.col("parent_id").isNotNull() & coin("conv_id", "depth") & ~coin("parent_id", "parent_depth"))
        folded.append(chosen.select(*KEY, "child_id", "child_depth", *sums))
        none = F.lit(None).cast("long")
        news = chosen.select(F.col("child_id").alias("conv_id"), F.col("child_depth").alias("depth"), F.col("parent_id").alias("new_id"), F.col("parent_depth").alias("new_depth"),
                             F.lit(0).cast("long").alias("x_id"), F.lit(0).cast("long").alias("x_depth"), *(F.lit(0).cast("long").alias(f"more_{c}") for c in sums)
                             ).unionByName(chosen.select(F.col("parent_id").alias("conv_id"), F.col("parent_depth").alias("depth"), none.alias("new_id"), none.alias("new_depth"),
                                                         F.expr("conv_id ^ child_id").alias("x_id"), F.expr("depth ^ child_depth").alias("x_depth"), *(F.col(c).alias(f"more_{c}") for c in sums)))
        news = news.groupBy(*KEY).agg(F.max("new_id").alias("new_id"), F.max("new_depth").alias("new_depth"), F.expr("bit_xor(x_id)").alias("x_id"),
                                      F.expr("bit_xor(x_depth)").alias("x_depth"), *(F.sum(f"more_{c}").alias(f"more_{c}") for c in sums))
        rest = active.join(chosen.select(*KEY), KEY, "left_anti").join(news, KEY, "left").fillna(0, ["x_id", "x_depth", *(f"more_{c}" for c in sums)])
        active = saved(rest.select(*KEY, F.coalesce("new_id", "parent_id").alias("parent_id"), F.coalesce("new_depth", "parent_depth").alias("parent_depth"), "n",
                                   F.expr("child_id ^ x_id").alias("child_id"), F.expr("child_depth ^ x_depth").alias("child_depth"),
                                   *((F.col(c) + F.col(f"more_{c}")).alias(c) for c in sums)), "compressed")
    for chain in reversed(folded):
        known = totals[0]
        for more in totals[1:]:
            known = known.unionByName(more)
        below = known.select(F.col("conv_id").alias("child_id"), F.col("depth").alias("child_depth"), *(F.col(c).alias(f"more_{c}") for c in sums))
        opened = chain.join(below, ["child_id", "child_depth"]).select(*KEY, *((F.col(c) + F.col(f"more_{c}")).alias(c) for c in sums))
        totals.append(saved(opened, "opened"))
    out = totals[0] if totals else tree.select(*KEY, *sums)
    for more in totals[1:]:
        out = out.unionByName(more)
    return out


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``, as a tree.

    Turns are ordered by ``turn``, NULL first; turns with the same number are put in a fixed order by their content.
    NULL roles and texts are empty, rows without a ``conv_id`` are left out. ``conversations(conv_id)`` names conversations
    to count even if they have no turn. One row per node: ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``
    (NULL for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``, ``saved_tokens`` (words of its subtree that need not
    be processed again if each beginning is kept), ``ends_sha256`` (ids of the members that end here). No conversations, no rows.
    """
    prefixes = saved(_prefixes(turns), "prefixes")
    ids = prefixes.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select(column(conversations, "conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL"))
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*PREFIX)).alias("end"))
    zero = F.lit(0).cast("long")
    ends = saved(ids.distinct().join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"end.{c}", zero).alias(c) for c in PREFIX)), "ends")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(zero.alias(c) for c in PREFIX), "conv_id", "n_convs", zero.alias("words"), F.lit(None).cast("long").alias("p1"), F.lit(None).cast("long").alias("p2"))
    nodes = saved(prefixes.groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("words").alias("words"),
                                                F.min("p1").alias("p1"), F.min("p2").alias("p2")).unionByName(root), "nodes")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_id"))
    nodes = saved(nodes.join(above, ["depth", "p1", "p2"], "left"), "linked")
    children = nodes.where("parent_id IS NOT NULL").groupBy(F.col("parent_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "counted")
    totals = subtree_totals(nodes.select(*KEY, "parent_id", F.expr("if(parent_id IS NULL, NULL, depth - 1)").alias("parent_depth"),
                                         (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")))
    return nodes.join(totals, KEY).join(_digests(ends), PREFIX, "left").select(
        "conv_id", "depth", F.col("parent_id").alias("parent_conv_id"), "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
