"""Connected components of link tables."""

import random

import pyarrow as pa

from pickrank.llm.components import components


def test_links_that_differ_each_time_they_are_read(spark):
    """Each group of five is a star around a node that is drawn anew whenever the table is computed."""
    def stars(batches):
        drawn = random.SystemRandom()
        for batch in batches:
            for group in batch.column("id").to_pylist():
                nodes = [group * 5 + i for i in range(5)]
                centre = drawn.choice(nodes)
                rest = [n for n in nodes if n != centre]
                yield pa.RecordBatch.from_pydict({"a": [centre] * 4, "b": rest})

    got = {r.node: r.component for r in components(spark.range(50).mapInArrow(stars, "a long, b long")).collect()}
    assert got == {n: n // 5 * 5 for n in range(250)}


def test_chain_and_empty_table(spark):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b")
    assert {r.component for r in components(chain).collect()} == {0}
    assert components(chain.where("a < 0")).count() == 0
