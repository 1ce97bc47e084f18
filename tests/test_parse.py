"""Parsing: framing, by-name JSON parsing against a plain-Python parser, the
positional rule, and export/parse round trips."""

import json
import re

import pyarrow.parquet as pq
import pytest

from botsieve.operators import parse as P
from botsieve.schema import REQUEST_LINES, REQUEST_MESSAGES


def _reject(token):
    raise ValueError(token)


def python_parse(payload: bytes | None):
    """Independent statement of the by-name rule, one record at a time."""
    if payload is None:
        return ("null",)
    if len(payload) == 0:
        return ("empty",)
    text = payload.decode("utf-8", errors="replace")
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", text):
        return ("blank",)
    body = text.lstrip(" \t\n\r").rstrip(" \t\n\r,")
    try:
        obj = json.loads(body, parse_constant=_reject)
    except ValueError:
        return ("not_json",)
    if not isinstance(obj, dict):
        return ("not_json",)
    if any(obj.get(k) is None for k in ("eventTime", "eventType", "ip", "url")):
        return ("missing_field",)
    t = obj["eventTime"]
    if not isinstance(t, int) or isinstance(t, bool):
        return ("bad_type",)
    if not all(isinstance(obj[k], str) for k in ("eventType", "ip", "url")):
        return ("bad_type",)
    if not 0 <= t <= 253402300799:
        return ("time_range",)
    return ("valid", obj["ip"], t, obj["eventType"], obj["url"])


def test_parse_rules_on_edge_cases(spark):
    # Payloads made up for the test.
    cases = {
        b'{"eventTime": 5, "eventType": "click", "ip": "1.2.3.4", "url": "u"}': "valid",
        b'  {"eventTime": 5, "eventType": "click", "ip": "1.2.3.4", "url": "u"},,\r\n': "valid",
        b'{"ip": "1.2.3.4", "url": "u", "eventTime": 5, "eventType": "view", "userAgent": "x"}': "valid",
        b'{"eventTime": 1, "eventTime": 5, "eventType": "v", "ip": "a", "url": "u"}': "valid",
        b'[{"eventTime": 5, "eventType": "click", "ip": "1.2.3.4", "url": "u"}': "not_json",
        b'{"eventTime": 5, "eventType": "click", "ip": "1.2.3.4", "url": "u"} x': "not_json",
        b'{"eventTime": 5, "eventType": "click", "ip": "1.2.3.4"': "not_json",
        b']': "not_json",
        b'\xef\xbb\xbf{"eventTime": 5, "eventType": "v", "ip": "a", "url": "u"}': "not_json",
        b'{"eventTime": "5", "eventType": "click", "ip": "1.2.3.4", "url": "u"}': "bad_type",
        b'{"eventTime": 5.0, "eventType": "click", "ip": "1.2.3.4", "url": "u"}': "bad_type",
        b'{"eventTime": 5, "eventType": "click", "ip": 7, "url": "u"}': "bad_type",
        b'{"eventTime": 5, "eventType": "click", "ip": null, "url": "u"}': "missing_field",
        b'{"eventTime": 5, "eventType": "click", "ip": "1.2.3.4"}': "missing_field",
        b'{"eventTime": -1, "eventType": "click", "ip": "1.2.3.4", "url": "u"}': "time_range",
        b'{"eventTime": 1777852813000000, "eventType": "c", "ip": "a", "url": "u"}': "time_range",
        b'{"eventTime": 5, "eventType": "v", "ip": "a\xffb", "url": "u"}': "valid",
        b'   ': "blank",
        b'': "empty",
        None: "null",
    }
    df = spark.createDataFrame([(0, i, None, p) for i, p in enumerate(cases)], REQUEST_MESSAGES)
    got = dict(P.parsed_messages(df).select("msg_offset", "p.reason").collect())
    want = {i: reason for i, reason in enumerate(cases.values())}
    assert got == want
    for i, payload in enumerate(cases):
        assert got[i] == python_parse(payload)[0]


def test_strip_framing_examples(spark):
    examples = {"[{a},": "{a}", "{a},": "{a}", "{a}]": "{a}", "]": "", "[": "", "[]": "", ",": "",
                "[,": "", "": "", "[[a]]": "[a]", "{a}],": "{a}]", "{a}, ": "{a}, ", " [{a}": " [{a}",
                "﻿[{a},": "﻿[{a}", "{a},\r": "{a},\r"}
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(examples)], REQUEST_LINES)
    got = dict(P.strip_line_framing(df).select("line_no", "value").collect())
    assert got == {i: out for i, out in enumerate(examples.values())}
    kept = {r.line_no for r in P.ingest_spool_lines(df).collect()}
    assert kept == {i for i, out in enumerate(examples.values()) if out}


def test_positional_rule(spark):
    base = '{"eventTime": 1629119999, "eventType": "click", "ip": "117.17.0.0", "url": "https://example.com/post/3003'
    lines = {
        base + '"},': ("117.17.0.0", 1629119999, "click", "https://example.com/post/3003"),
        base + '"},,': ("117.17.0.0", 1629119999, "click", "https://example.com/post/3003"),
        '[' + base + '"}': ("117.17.0.0", 1629119999, "click", "https://example.com/post/3003"),
        '{"ip": "1.2.3.4", "url": "u", "eventTime": "5", "eventType": "x"}': None,
        '{"eventTime": 7, "eventType": "v", "ip": "2001:db8::1", "url": "a b{c}"}': ("2001:db8::1", 7, "v", "abc"),
        '{"eventTime": 7, "eventType": "v", "ip": "1.2.3.4", "url": "a,b"}': None,
        '{"eventTime": 7, "eventType": "v", "ip": "1.2.3.4", "url": "a,b:c"}': ("1.2.3.4", 7, "v", "a"),
        '{"eventTime": "abc", "eventType": "v", "ip": "1.2.3.4", "url": "u"}': None,
        '{"eventTime": 7, "eventType": "v", "ip": null, "url": "u"}': ("null", 7, "v", "u"),
        'a:1,b:2,c:3,d:4': ("3", 1, "2", "4"),
        '': None,
        '   ': None,
    }
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], REQUEST_LINES)
    got = {r.line_no: (r.ip, r.event_time, r.event_type, r.url) for r in P.parse_lines_positional(df).collect()}
    want = {i: v for i, v in enumerate(lines.values()) if v is not None}
    assert got == want


def _json_string(value: str) -> str:
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    out = []
    for ch in value:
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def _clean(v):
    v = v[1:] if v.startswith("[") else v
    return v[:-1] if v.endswith("]") or v.endswith(",") else v
