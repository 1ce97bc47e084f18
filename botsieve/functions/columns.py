"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation. Epoch arithmetic goes through microseconds and never through
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from botsieve.config import DEFAULTS

# Valid event times: epoch seconds from 1970-01-01 00:00:00 up to
# 9999-12-31 23:59:59 UTC, the range a Spark timestamp can hold.
MIN_EVENT_TIME = 0
MAX_EVENT_TIME = 253402300799


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_event_time(c: str | Column = "event_time") -> Column:
    """True when the event time lies in the timestamp range (null is false)."""
    c = col(c)
    return F.coalesce(c.between(MIN_EVENT_TIME, MAX_EVENT_TIME), F.lit(False))


def click_flag(event_type: str | Column = "event_type", click_type: str = DEFAULTS.click_type) -> Column:
    """1 for exactly the click type (case and white space count), else 0."""
    return F.coalesce((col(event_type) == F.lit(click_type)).cast("long"), F.lit(0).cast("long"))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(1_000_000)).cast("long")


def epoch_seconds_exact(ts: str | Column) -> Column:
    """Epoch seconds of a timestamp with the microseconds kept."""
    return F.unix_micros(col(ts)).cast("double") / F.lit(1_000_000.0)


def floor_div(c: str | Column, size: int) -> Column:
    """Integer division rounding toward negative infinity."""
    c = col(c)
    return ((c - F.pmod(c, F.lit(size))) / F.lit(size)).cast("long")


def aligned_start(t: str | Column, size: int) -> Column:
    """Start of the epoch-aligned bucket of ``size`` seconds holding ``t``."""
    t = col(t)
    return (t - F.pmod(t, F.lit(size))).cast("long")


def arrival_batch(received_at: str | Column, batch_seconds: int) -> Column:
    """Arrival batch: floor(arrival epoch seconds / batch length)."""
    micros = F.unix_micros(col(received_at))
    return floor_div(micros, batch_seconds * 1_000_000)


def registry_summary(ip: str | Column, clicks: str | Column, transitions: str | Column,
                     requests: str | Column) -> Column:
    """The text the shared blocklist stores for an IP (not JSON)."""
    return F.format_string(
        "{ip: %s, clickRate: %d, transitionsRate: %d, requestsCount: %d}",
        col(ip), col(clicks), col(transitions), col(requests),
    )


# A stored summary: the IP runs to the first comma; counts are decimal digits.
SUMMARY_PATTERN = r"^\{ip: ([^,]*), clickRate: (\d+), transitionsRate: (\d+), requestsCount: (\d+)\}\z"


def summary_fields(summary: str | Column) -> dict[str, Column]:
    """ip, clicks, transitions and requests read back from a summary."""
    s = col(summary)
    ok = F.coalesce(s.rlike(SUMMARY_PATTERN), F.lit(False))

    def group(i: int) -> Column:
        return F.regexp_extract(s, SUMMARY_PATTERN, i)

    return {
        "ip": F.when(ok, group(1)),
        "clicks": F.when(ok, group(2).try_cast("long")),
        "transitions": F.when(ok, group(3).try_cast("long")),
        "requests": F.when(ok, group(4).try_cast("long")),
    }


# A stored window: ``{yyyy-mm-dd hh:mm:ss, yyyy-mm-dd hh:mm:ss}`` in UTC.
WINDOW_TEXT_PATTERN = (
    r"^\{(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}), (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\}\z"
)


def _utc_text_to_epoch(text: Column) -> Column:
    ts = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return epoch_seconds(ts)


def window_text_bounds(window_text: str | Column) -> tuple[Column, Column]:
    """(start, end) epoch seconds of a stored window; both null if unreadable."""
    w = col(window_text)
    ok = F.coalesce(w.rlike(WINDOW_TEXT_PATTERN), F.lit(False))
    start = _utc_text_to_epoch(F.regexp_extract(w, WINDOW_TEXT_PATTERN, 1))
    end = _utc_text_to_epoch(F.regexp_extract(w, WINDOW_TEXT_PATTERN, 2))
    both = ok & start.isNotNull() & end.isNotNull()
    return F.when(both, start), F.when(both, end)


def strip_framing(value: str | Column) -> Column:
    """Remove one leading ``[`` and then one trailing ``]`` or ``,``.

    Nothing else is trimmed: white space, carriage returns and byte-order
    marks stay part of the text.
    """
    v = col(value)
    no_lead = F.when(v.startswith("["), F.substr(v, F.lit(2))).otherwise(v)
    return F.when(
        no_lead.endswith("]") | no_lead.endswith(","),
        F.substr(no_lead, F.lit(1), F.length(no_lead) - F.lit(1)),
    ).otherwise(no_lead)
