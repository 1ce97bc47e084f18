"""Schemas of the input tables and of the records the jobs produce."""

from pyspark.sql import types as T

WEB_REQUESTS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

REQUEST_MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

REQUEST_LINES = T.StructType([
    T.StructField("spool_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

FLAG_WRITES = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("window_text", T.StringType()),
    T.StructField("transitions_rate", T.IntegerType()),
    T.StructField("click_rate", T.IntegerType()),
    T.StructField("requests_count", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])

HASH_WRITES = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

IP_REVIEWS = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("note", T.StringType()),
])

TABLES = {
    "web_requests": WEB_REQUESTS,
    "request_messages": REQUEST_MESSAGES,
    "request_lines": REQUEST_LINES,
    "flag_writes": FLAG_WRITES,
    "hash_writes": HASH_WRITES,
    "ip_reviews": IP_REVIEWS,
}

# A parsed request, as every detection step consumes it.
REQUEST_FIELDS = ["ip", "event_time", "event_type", "url"]

# The labelled report of the permanent store.
REPORT = T.StructType([
    T.StructField("id", T.StringType(), False),
    T.StructField("ip", T.StringType()),
    T.StructField("event_time", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("is_bot", T.BooleanType(), False),
])
