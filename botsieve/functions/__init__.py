"""Column expressions: time arithmetic, click flags, framing, JSON fields."""

from botsieve.functions.columns import (
    MAX_EVENT_TIME,
    MIN_EVENT_TIME,
    aligned_start,
    arrival_batch,
    click_flag,
    epoch_seconds,
    epoch_seconds_exact,
    registry_summary,
    strip_framing,
    summary_fields,
    valid_event_time,
    window_text_bounds,
)
from botsieve.functions.request_json import decode_utf8, request_json_line, with_parsed_request

__all__ = [
    "MAX_EVENT_TIME",
    "MIN_EVENT_TIME",
    "aligned_start",
    "arrival_batch",
    "click_flag",
    "decode_utf8",
    "epoch_seconds",
    "epoch_seconds_exact",
    "registry_summary",
    "request_json_line",
    "summary_fields",
    "valid_event_time",
    "window_text_bounds",
    "with_parsed_request",
]
