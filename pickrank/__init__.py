"""Consensus analytics over periodic recommendation lists, built on Spark.

Brokers publish a monthly list of recommended tickers. ``pickrank`` turns
saved list pages into stored picks, ranks each month's tickers by the number
of distinct brokers naming them (volume breaks ties), and reports who took
part and what each broker added, kept or dropped.

Every operator is a ``DataFrame -> DataFrame`` function; only the store and
load functions run Spark actions.
"""

__version__ = "0.1.0"
