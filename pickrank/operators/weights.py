"""The tie-break lookup: inserting new tickers' volumes without touching old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickrank.functions.periods import period_of
from pickrank.operators.ranking import clean_weights


def add_weights(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Existing items keep their weight; new items get the batch's largest weight.

    Both sides are reduced to one row per non-NULL item first, so the
    anti-join and union can never duplicate a key.
    """
    old = clean_weights(existing)
    new = clean_weights(batch.select("item", "weight"))
    return old.unionByName(new.join(old.select("item"), "item", "left_anti"))


ADD_WEIGHTS_SQL = """
WITH old AS (SELECT item, max(weight) AS weight FROM item_weights WHERE item IS NOT NULL GROUP BY item),
new AS (SELECT item, max(weight) AS weight FROM volume_feed WHERE item IS NOT NULL GROUP BY item)
SELECT * FROM old
UNION ALL
SELECT * FROM new WHERE item NOT IN (SELECT item FROM old)
"""


def weight_history(feed: DataFrame) -> DataFrame:
    """Each ticker's volume per UTC month, from a feed with late and repeated deliveries.

    Observations with a NULL ticker, or a NULL or negative volume (a feed
    sentinel), are not volumes. A redelivery repeats ticker, volume and
    instant under a new feed id and counts once. Per ticker and month:
    ``weight`` is the volume of the latest observation (by instant, then
    feed id), whenever it was delivered; ``observations`` counts distinct
    observations. One aggregation with map-side combine, so a hot ticker
    costs one partial row per task.
    """
    valid = feed.where(F.col("item").isNotNull() & F.col("weight").isNotNull() & (F.col("weight") >= 0))
    g = valid.groupBy("item", period_of(F.col("observed_at")).alias("period")).agg(
        F.max(F.struct("observed_at", "feed_id", "weight")).alias("_latest"),
        F.count_distinct("weight", "observed_at").alias("observations"))
    return g.select("item", "period", F.col("_latest.weight").alias("weight"), "observations")


WEIGHT_HISTORY_SQL = """
WITH v AS (SELECT * FROM volume_feed WHERE item IS NOT NULL AND weight IS NOT NULL AND weight >= 0)
SELECT item, strftime(observed_at, '%Y-%m') AS period,
       arg_max(weight, (observed_at, feed_id)) AS weight,
       count(DISTINCT (weight, observed_at)) AS observations
FROM v GROUP BY 1, 2
"""
