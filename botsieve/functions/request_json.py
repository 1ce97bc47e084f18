"""Strict, by-name parsing of one request object from JSON text.

A text is a valid request when, ignoring JSON white space before it and JSON
white space or commas after it, it is exactly one JSON object whose
``eventTime`` is a JSON integer in the timestamp range and whose
``eventType``, ``ip`` and ``url`` are JSON strings. Key order does not matter,
extra keys are ignored and a repeated key takes its last value (the session
must set ``spark.sql.variant.allowDuplicateKeys``; see ``botsieve.session``).

The text is parsed once into a VARIANT wrapped in a one-element array: the
wrapper makes trailing text after the object (a second object, cut text)
a parse error instead of being silently ignored. Field types are read from the
variant, so a quoted or decimal time, or a number where a string belongs, is
told apart from a valid value. All of it is built-in expressions; no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botsieve.functions.columns import MAX_EVENT_TIME, MIN_EVENT_TIME, col

# Reasons a record fails, in the order they are tested.
REASONS = ["null", "empty", "blank", "not_json", "missing_field", "bad_type", "time_range", "valid"]

# Wire names of the request fields, in wire order, and our column names.
WIRE_FIELDS = [("eventTime", "event_time"), ("eventType", "event_type"), ("ip", "ip"), ("url", "url")]

_LEADING_WS = r"^[ \t\n\r]+"
_TRAILING_WS_COMMAS = r"[ \t\n\r,]+\z"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def decode_utf8(payload: str | Column) -> Column:
    """Bytes to text, invalid UTF-8 sequences becoming U+FFFD."""
    return F.make_valid_utf8(col(payload).cast("string"))


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def with_parsed_request(df: DataFrame, text: Column, raw: Column | None = None,
                        out: str = "p") -> DataFrame:
    """Add struct column ``out``: ``reason`` and the four request fields.

    The fields are null unless ``reason`` is ``valid``. ``raw``, when given,
    is the undecoded payload, used only to tell a null payload from an empty
    one. The parse runs in stages (one projection per step) so the JSON text
    is parsed once per row and each later step reads plain columns.
    """
    raw = raw if raw is not None else text
    trimmed = F.regexp_replace(F.regexp_replace(F.col("_pr_text"), _LEADING_WS, ""), _TRAILING_WS_COMMAS, "")
    staged = df.withColumns({
        "_pr_text": text,
        "_pr_raw_null": raw.isNull(),
        "_pr_raw_empty": F.length(raw) == 0,
    })
    staged = staged.withColumn("_pr_arr", F.try_parse_json(F.concat(F.lit("["), trimmed, F.lit("]"))))
    staged = staged.withColumns({
        "_pr_obj": F.try_variant_get(F.col("_pr_arr"), "$[0]", "variant"),
        "_pr_more": F.try_variant_get(F.col("_pr_arr"), "$[1]", "variant").isNotNull(),
    })
    fields = {f"_pr_{col_name}": _field(F.col("_pr_obj"), wire) for wire, col_name in WIRE_FIELDS}
    staged = staged.withColumns({
        **fields,
        "_pr_is_object": F.coalesce(F.schema_of_variant(F.col("_pr_obj")).startswith("OBJECT"), F.lit(False)),
    })
    types = {f"_pr_type_{c}": F.schema_of_variant(F.col(f"_pr_{c}")) for _, c in WIRE_FIELDS}
    staged = staged.withColumns({
        **types,
        **{f"_pr_has_{c}": F.col(f"_pr_{c}").isNotNull() & ~F.is_variant_null(F.col(f"_pr_{c}"))
           for _, c in WIRE_FIELDS},
        "_pr_time": F.try_variant_get(F.col("_pr_event_time"), "$", "bigint"),
    })
    # Numbers beyond 64 bits are parsed as decimals or doubles; only their
    # written form tells an integer from a fraction.
    small_integer = F.col("_pr_type_event_time").isin(_INTEGER_TYPES)
    written = F.when(F.col("_pr_type_event_time").rlike("^(DECIMAL|DOUBLE)"),
                     F.from_json(trimmed, "eventTime string")["eventTime"])
    time_is_integer = small_integer | F.coalesce(written.rlike(r"^-?\d+\z"), F.lit(False))
    strings_ok = ((F.col("_pr_type_event_type") == "STRING") & (F.col("_pr_type_ip") == "STRING")
                  & (F.col("_pr_type_url") == "STRING"))
    all_present = (F.col("_pr_has_event_time") & F.col("_pr_has_event_type")
                   & F.col("_pr_has_ip") & F.col("_pr_has_url"))
    in_range = small_integer & F.coalesce(F.col("_pr_time").between(MIN_EVENT_TIME, MAX_EVENT_TIME), F.lit(False))
    single_object = F.col("_pr_arr").isNotNull() & ~F.col("_pr_more") & F.col("_pr_is_object")
    reason = (
        F.when(F.col("_pr_raw_null"), "null")
        .when(F.col("_pr_raw_empty"), "empty")
        .when(F.col("_pr_text").rlike(r"^\s*\z"), "blank")
        .when(~single_object, "not_json")
        .when(~all_present, "missing_field")
        .when(~(time_is_integer & strings_ok), "bad_type")
        .when(~in_range, "time_range")
        .otherwise("valid")
    )
    staged = staged.withColumn("_pr_reason", reason)
    valid = F.col("_pr_reason") == "valid"
    result = staged.withColumn(out, F.struct(
        F.col("_pr_reason").alias("reason"),
        F.when(valid, F.try_variant_get(F.col("_pr_ip"), "$", "string")).alias("ip"),
        F.when(valid, F.col("_pr_time")).alias("event_time"),
        F.when(valid, F.try_variant_get(F.col("_pr_event_type"), "$", "string")).alias("event_type"),
        F.when(valid, F.try_variant_get(F.col("_pr_url"), "$", "string")).alias("url"),
    ))
    return result.drop(*[c for c in result.columns if c.startswith("_pr_")])


def request_json_line(ip: str | Column, event_time: str | Column, event_type: str | Column,
                      url: str | Column) -> Column:
    """A compact JSON object with keys eventTime, eventType, ip, url in wire order.

    Strings are written as themselves apart from the escapes JSON requires
    (quote, backslash and control characters); non-ASCII text stays as is.
    """
    return F.to_json(F.struct(
        col(event_time).cast("long").alias("eventTime"),
        col(event_type).alias("eventType"),
        col(ip).alias("ip"),
        col(url).alias("url"),
    ))
