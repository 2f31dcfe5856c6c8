"""Connected components of a link table, by label passing between executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``: the smallest node it reaches.

    Each pass gives a node the smallest label among its neighbours, then the label of that
    label, so long chains shorten by half a pass. Minima combine before the shuffle, and each
    pass is written to the shared folder.

    Both directions of a link come from one reading of ``links``: a second one may give other
    links, where these depend on the order in which rows reach a task.
    """
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = saved(links.where("a <> b").select(ways.alias("link")).select("link.a", "link.b").distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
        "node", F.least("node", "near").alias("component"))
    while True:
        near = (both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.least("component", "near").alias("next"), F.col("component").alias("old"))
        lower = saved(lower, "links")
        of = lower.select(F.col("node").alias("via"), F.col("next").alias("component"))
        after = saved(lower.join(of, lower.next == of.via).select("node", "component", "old"), "links")
        labels = after.select("node", "component")
        if after.where("component <> old").isEmpty():
            return labels
