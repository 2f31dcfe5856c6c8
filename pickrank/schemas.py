"""Declared schemas of the stored tables and of intermediate relations."""

from pyspark.sql import types as T

PICKS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("item", T.StringType()),
])

WEIGHTS = T.StructType([
    T.StructField("item", T.StringType()),
    T.StructField("weight", T.LongType()),
])

BALLOT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("period", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.BinaryType()),
])

ARTICLE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

ARTICLE_TAGS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

VOLUME_FEED = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("weight", T.LongType()),
    T.StructField("observed_at", T.TimestampNTZType()),
])

PERIOD_REQUESTS = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("spec", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

ARTICLE_TEXT = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("text", T.StringType()),
])
