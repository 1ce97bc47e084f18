"""From log lines and broker records to typed requests.

Spool lines: strip the array framing, drop lines left empty, then parse.
Broker records: decode the payload as UTF-8 and parse it by field name.
Parsing by position (values taken by order, whatever the keys say) gives the
result positional consumers of the same lines see, for parity checks.
Every parse splits its input into valid requests and a quarantine, keyed by
the record's own coordinates (file and line, or partition and offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.columns import MAX_EVENT_TIME, MIN_EVENT_TIME, strip_framing
from botsieve.functions.request_json import decode_utf8, request_json_line, with_parsed_request
from botsieve.session import apply_required_conf
from botsieve.sources.tables import deal, spread

REQUEST_COLUMNS = ["ip", "event_time", "event_type", "url"]


# ---------------------------------------------------------------- spool lines


def strip_line_framing(lines: DataFrame) -> DataFrame:
    """Every line with its framing removed; no line is dropped."""
    return lines.select("spool_file", "line_no", strip_framing("value").alias("value"))


def ingest_spool_lines(lines: DataFrame) -> DataFrame:
    """Cleaned, non-empty lines: what the ingest publishes as messages."""
    cleaned = strip_line_framing(lines)
    return cleaned.where(F.length("value") > 0)


def parsed_spool_lines(lines: DataFrame) -> DataFrame:
    """Cleaned lines with their parse result in column ``p``."""
    apply_required_conf(lines.sparkSession)
    cleaned = strip_line_framing(spread(lines))
    return with_parsed_request(cleaned, F.col("value"))


def rows_where(parsed: DataFrame, keys: list[str], valid: bool, out: str = "p") -> DataFrame:
    """Rows of ``parsed`` whose parse result is (or is not) valid, with ``keys``
    and the fields of the parse struct.

    The split is a generator over a zero-or-one-element array rather than a
    filter: a filter on the parse result would be pushed below the parse and
    repeat it, while a generator keeps one parse per row.
    """
    keep = (lambda r: r["reason"] == "valid") if valid else (lambda r: r["reason"] != "valid")
    return parsed.select(*keys, F.inline(F.filter(F.array(F.col(out)), keep)))


def spool_requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, quarantine) parsed by field name from spool lines.

    The quarantine holds non-empty lines that are not a valid request, with
    their file, line number, text and reason; empty lines are framing only.
    """
    parsed = parsed_spool_lines(lines)
    valid = rows_where(parsed, ["spool_file", "line_no"], True).select(
        "spool_file", "line_no", *REQUEST_COLUMNS)
    quarantine = rows_where(parsed, ["spool_file", "line_no", "value"], False).where(
        F.length("value") > 0).select("spool_file", "line_no", "value", "reason")
    return valid, quarantine


def _after_first_colon(token: Column) -> Column:
    return F.substr(token, F.instr(token, ":") + F.lit(1))


def parse_lines_positional(lines: DataFrame) -> DataFrame:
    """Parse cleaned lines by position, the way positional consumers read them.

    Braces, quotes and spaces are deleted everywhere (inside values too),
    trailing commas dropped, and the text split on commas. With at least four
    tokens that all hold a colon, values one to four (text after the first
    colon) are event time, type, IP and URL whatever their keys say. Rows
    whose time is not a plain decimal integer in range are dropped.

    Each step is its own projection, so the split and the per-token work run
    once per line; the final keep-test is a generator, which later filters
    cannot be pushed below.
    """
    keys = ["spool_file", "line_no"]
    cleaned = strip_line_framing(spread(lines))
    squeezed = F.regexp_replace(F.translate("value", '{}" ', ""), r",+\z", "")
    tokens = cleaned.select(*keys, F.split(squeezed, ",").alias("tokens"))
    t = F.col("tokens")
    ok = (F.size(t) >= 4) & F.forall(t, lambda x: F.instr(x, ":") > 0)
    values = tokens.select(*keys, F.when(ok, F.transform(t, _after_first_colon)).alias("v"))
    v = F.col("v")
    time_text = F.get(v, 0)
    event_time = time_text.try_cast("long")
    keep = (v.isNotNull() & time_text.rlike(r"^[0-9]+\z")
            & F.coalesce(event_time.between(MIN_EVENT_TIME, MAX_EVENT_TIME), F.lit(False)))
    fields = values.select(*keys, F.struct(
        F.get(v, 2).alias("ip"),
        event_time.alias("event_time"),
        F.get(v, 1).alias("event_type"),
        F.get(v, 3).alias("url"),
        keep.alias("keep"),
    ).alias("r"))
    kept = fields.select(*keys, F.inline(F.filter(F.array("r"), lambda r: r["keep"])))
    return kept.select(*keys, *REQUEST_COLUMNS)


# ------------------------------------------------------------ broker records


def parsed_messages(messages: DataFrame, *keys: str) -> DataFrame:
    """Broker records with the decoded text and parse result ``p``.

    With ``keys``, records are dealt to tasks of bounded size by these columns,
    for callers that keep the parsed records or group them.
    """
    apply_required_conf(messages.sparkSession)
    return with_parsed_request(deal(messages, *keys) if keys else spread(messages), decode_utf8("payload"), raw=F.col("payload"))


def repaired_messages(rejected: DataFrame) -> DataFrame:
    """Rejected broker records parsed once more, with repairable faults put right; the result is in column ``p``.

    Framing is removed. A time may be text or have a fraction, which is dropped,
    and a time beyond the timestamp range is read as milliseconds.
    """
    apply_required_conf(rejected.sparkSession)
    text = F.regexp_replace(strip_framing(decode_utf8("payload")), r"[ \t\n\r,]+\z", "")
    sent = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit("]"))), "$[0].eventTime", "variant")
    # Plain numbers keep their digits in a variant; those with an exponent become doubles.
    read = rejected.withColumn("_text", text).withColumn("_sent", sent).withColumn(
        "_time", F.when(F.schema_of_variant("_sent") != "DOUBLE", F.try_variant_get("_sent", "$", "string"))).drop("_sent")
    digits = F.when(F.col("_time").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.regexp_extract("_time", "^[0-9]+", 0).try_cast("long"))
    timed = read.withColumn("_time", digits).withColumn(
        "_time", F.when(F.col("_time") > MAX_EVENT_TIME, F.floor(F.col("_time") / 1000).cast("long")).otherwise(F.col("_time")))
    # The last value of a repeated key counts, so the repaired time goes to the end of the object.
    repaired = F.when(F.col("_text").endswith("}") & F.col("_time").isNotNull(), F.concat(
        F.substr("_text", F.lit(1), F.length("_text") - 1), F.lit(',"eventTime":'), F.col("_time").cast("string"), F.lit("}")))
    return with_parsed_request(timed, repaired).drop("_text", "_time")


def message_requests(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(requests, quarantine) from broker records.

    Requests keep their partition and offset; byte-identical retries at other
    offsets each give a row. The quarantine keeps every invalid record's
    coordinates, payload and reason.
    """
    parsed = parsed_messages(messages)
    valid = rows_where(parsed, ["topic_partition", "msg_offset"], True).select(
        "topic_partition", "msg_offset", *REQUEST_COLUMNS)
    quarantine = rows_where(parsed, ["topic_partition", "msg_offset", "broker_time", "payload"], False).select(
        "topic_partition", "msg_offset", "broker_time", "payload", "reason")
    return valid, quarantine


def reject_summary(messages: DataFrame) -> DataFrame:
    """Records per parse outcome (``valid`` included)."""
    return parsed_messages(messages).groupBy(F.col("p.reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("records"))


def export_log_lines(requests: DataFrame) -> DataFrame:
    """Requests as compact JSON lines in wire order, ready for the ingest path.

    Rows without an event type or URL cannot be written in wire form and are
    left out; copies give copies.
    """
    complete = requests.where(F.col("event_type").isNotNull() & F.col("url").isNotNull())
    return complete.select(request_json_line("ip", "event_time", "event_type", "url").alias("line"))
