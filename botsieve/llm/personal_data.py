"""Personal data in texts: fixed rules, and boosted trees over further candidates.

E-mail and IP addresses, payment cards and phone numbers in their plain form
are found by rules and always count. Generators of high recall then propose
spans in looser forms ("jo at example dot org", "(030) 555-0199"), which may
overlap. Boosted trees judge each by its format and the words before it, and a
threshold for each kind, set on documents kept out of the fit for the wanted
precision, selects those that count too.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.llm.boosting import BoostedTrees
from botsieve.llm.sampling import bounded_sample

KINDS = ["email", "ip", "card", "phone"]
FIT_DOCUMENTS = 3000
MADE_UP_TEXTS = 300
PRECISION = 0.99

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number never starts inside a run of digits, so each run is read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

LOOSE_AT = re.compile(r"(?: at | ?\[at\] ?| ?\(at\) ?)[A-Za-z0-9-]+(?:(?: dot | ?\[dot\] ?| ?\(dot\) ?| ?\[\.\] ?|\.)[A-Za-z0-9-]+)+", re.I)
LOOSE_NUMBERS = {
    "ip": re.compile(r"(?<![0-9.])[0-9]{1,3}(?:(?: ?\[\.\] ?| ?\(\.\) ?| \. )[0-9]{1,3}){3}(?![0-9.])"),
    "card": re.compile(r"(?<![0-9.])[0-9]{4}(?:[ ./_-]{1,2}[0-9]{3,6}){2,4}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9A-Za-z.+])(?:00[ -]?)?\(?[0-9]{1,5}\)?(?:[ ./-]{1,2}\(?[0-9]{2,5}\)?){1,4}(?![0-9A-Za-z])"),
}
HINTS = ["mail|contact|write", "call|phone|tel|mobile|fax", "card|visa|credit|pay", r"\bip\b|host|server|address", "order|invoice|version|isbn|date|page|no\\.|id\\b", "[$€£%]"]
HINT_PATTERNS = [re.compile(h, re.I) for h in HINTS]

Span = tuple[int, int, int]  # start, number of the kind, end


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans that the rules find, by start, then kind."""
    found, end, floor = [], 0, 0
    at = text.find("@")
    while at >= 0:
        # The part before the sign can't reach back over an earlier sign or address.
        start = floor + len(text[floor:at].rstrip(LOCAL_PART))
        if start < at and (m := DOMAIN.match(text, at + 1)):
            found.append((start, 0, m.end()))
            end = m.end()
        floor = max(at + 1, end)
        at = text.find("@", floor)
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def loose_spans(text: str) -> list[Span]:
    """Further candidates; one stretch of text can be proposed as several kinds."""
    found = []
    for m in LOOSE_AT.finditer(text):
        before = text[max(0, m.start() - 64):m.start()]
        if start := len(before) - len(before.rstrip(LOCAL_PART)):
            found.append((m.start() - start, 0, m.end()))
    if DIGIT.search(text):
        found += [(m.start(), KINDS.index(kind), m.end()) for kind, pattern in LOOSE_NUMBERS.items() for m in pattern.finditer(text)]
    return sorted(found)


def overlapping(span: Span, others: list[Span]) -> bool:
    return any(span[0] < end and start < span[2] for start, _, end in others)


def describe(text: str, span: Span) -> list[float]:
    """Format of a candidate and hints in the words before it."""
    start, kind, end = span
    own, before = text[start:end], text[max(0, start - 30):start]
    groups = re.findall(r"[0-9]+", own)
    digits = "".join(groups)
    words = re.findall(r"[A-Za-z]+", own)
    return [
        *(float(kind == k) for k in range(len(KINDS))), len(own), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        float(bool(digits) and passes_luhn(digits)), float(all(int(g[:9]) <= 255 for g in groups)), own.count("("), own.count("["), own.count("/"), own.count("."),
        own.count("-"), own.count(" "), float(own.startswith(("0", "(", "+"))), float(bool(groups) and groups[0][:2] in ("19", "20")),
        len(words), len(words[-1]) if words else 0, float("dot" in own.lower()), float("[at]" in own.lower() or "(at)" in own.lower()),
        float(bool(re.search(r"[0-9._+-]", own.split(" ")[0]))), *(float(bool(h.search(before))) for h in HINT_PATTERNS),
    ]


def disguised(kind: int, plain: str, rng: random.Random) -> str:
    """The same piece of personal data in a form that the rules don't find."""
    if kind == 0:
        name, _, domain = plain.partition("@")
        at, dot = rng.choice([(" at ", " dot "), ("[at]", "."), (" (at) ", " (dot) "), (" [at] ", "[.]")])
        return name + at + domain.replace(".", dot)
    groups = re.findall(r"[0-9]+", plain)
    if kind == 1:
        return rng.choice(["[.]", " . ", "(.)"]).join(groups)
    digits = "".join(groups)
    if kind == 2:
        return rng.choice([".", "/", " - ", "_"]).join(digits[k:k + 4] for k in range(0, len(digits), 4))
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return rng.choice([f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{digits[:-10]} {area} {first} {last}"])


def harmless(rng: random.Random) -> str:
    """A number or phrase that looks similar but is no personal data."""
    n = lambda a, b: rng.randint(a, b)
    return rng.choice([
        f"{n(1900, 2099)}-{n(1, 12):02}-{n(1, 28):02}", f"{n(1, 28)}/{n(1, 12)}/{n(1900, 2099)}", f"{n(1, 28)}.{n(1, 12)}.{n(1900, 2099)}", f"{n(1, 999)} {n(0, 999):03} {n(0, 999):03}",
        f"{n(1, 20)}.{n(0, 20)}.{n(0, 99)}-{n(1, 999)}", f"{n(10, 999)}-{n(10, 999)}", f"978-{n(0, 9)}-{n(10, 99)}-{n(100000, 999999)}-{n(0, 9)}", f"{n(1000, 9999)} {n(1000, 9999)} {n(1000, 9999)}",
        f"{n(1900, 2099)}-{n(1900, 2099)}", "look at this.That", "was at home.Then", "sold at auction.It", f"{n(1000, 9999)}/{n(1000, 9999)}/{n(1000, 9999)}",
    ])


class CandidateSelector:
    """Boosted trees and, for each kind, the least probability that counts."""

    def __init__(self, rows: list[tuple[bool, bool, list[float]]]):
        """``rows``: kept out of the fit, personal data, description."""
        out, real = (np.array([r[k] for r in rows], bool) for k in (0, 1))
        features = np.array([r[2] for r in rows])
        self.trees = BoostedTrees(features[~out], real[~out].astype(float))
        chance = self.trees.predict(features[out])
        self.least = np.full(len(KINDS), np.inf)
        for kind in range(len(KINDS)):
            own = features[out][:, kind] == 1
            p, y = chance[own], real[out][own]
            order = np.argsort(-p, kind="stable")
            right = np.cumsum(y[order]) / np.arange(1, len(order) + 1)
            good = np.flatnonzero((right >= PRECISION) & np.r_[p[order][1:] < p[order][:-1], True][:len(order)])
            if len(good):
                self.least[kind] = max(0.5, p[order][good[-1]])

    def select(self, text: str, plain: list[Span]) -> list[Span]:
        """Candidates that count and touch no span of the rules; of overlapping ones, the likeliest."""
        spans = [s for s in loose_spans(text) if not overlapping(s, plain)]
        if not spans:
            return []
        chance = self.trees.predict(np.array([describe(text, s) for s in spans]))
        kept: list[Span] = []
        for k in np.argsort(-chance, kind="stable"):
            if chance[k] >= self.least[spans[k][1]] and not overlapping(spans[k], kept):
                kept.append(spans[k])
        return kept


def examples(text: str, number: int) -> list[tuple[bool, bool, list[float]]]:
    """Descriptions made from one document: its personal data in disguise, and harmless text in the same places."""
    rng, rows = random.Random(f"{number}"), []
    for start, kind, end in plain_spans(text):
        for real in (True, False):
            made = disguised(kind, text[start:end], rng) if real else harmless(rng)
            head = text[max(0, start - 80):start]
            line = head + made + text[end:end + 20]
            for span in loose_spans(line):
                if overlapping(span, [(len(head), 0, len(head) + len(made))]):
                    whole = span[0] <= len(head) and span[2] >= len(head) + len(made) and span[1] == kind
                    rows.append((number % 3 == 0, real and whole, describe(line, span)))
    return rows


def made_up_text(number: int) -> str:
    """A sentence with one piece of invented personal data of each kind, the same for the same number."""
    rng = random.Random(f"made up {number}")
    word = lambda: "".join(rng.choice("aeioubcdfglmnprst") for _ in range(rng.randint(3, 8)))
    digits = lambda n: "".join(str(rng.randint(0, 9)) for _ in range(n))
    card = "4" + digits(14)
    card += next(d for d in "0123456789" if passes_luhn(card + d))
    return (f"{word()} {word()}: {word()}.{word()}@{word()}.example {word()} {'.'.join(str(rng.randint(1, 255)) for _ in range(4))} {word()} "
            f"{card} {word()} +{rng.randint(1, 99)} {digits(3)} {digits(3)} {digits(4)} {word()} {word()}.")


def fit_selector(documents: DataFrame, limit: int = FIT_DOCUMENTS) -> CandidateSelector:
    """Fit on examples made from at most ``limit`` documents with personal data, and from ``MADE_UP_TEXTS`` invented sentences.

    The sentences hold every kind, so a small table, or one where a kind is
    rare, gets a full selector too.
    """
    some = documents.select("text", "doc_id").filter(F.col("text").rlike(r"@[A-Za-z0-9]|[0-9]{2}\.[0-9]|[0-9]{12}|\+[0-9]"))
    some = bounded_sample(some, limit).select("text", F.xxhash64("text").alias("number"))

    def make(batches):
        for batch in batches:
            rows = [r for text, number in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for r in examples(text, number)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.bool_()), pa.array([r[1] for r in rows], pa.bool_()), pa.array([r[2] for r in rows], pa.list_(pa.float64()))], ["out", "real", "features"])

    rows = some.mapInArrow(make, "out boolean, real boolean, features array<double>").collect()
    invented = [r for number in range(MADE_UP_TEXTS) for r in examples(made_up_text(number), number)]
    return CandidateSelector([*invented, *(tuple(r) for r in rows)])


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span, or group of overlapping spans, replaced by its kind in brackets."""
    parts, end = [], 0
    for start, kind, stop in spans:
        if start >= end:
            parts += [text[end:start], f"[{KINDS[kind].upper()}]"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mark_personal_data(df: DataFrame, selector: CandidateSelector, text: str = "text", redact: bool = False) -> DataFrame:
    """Add ``spans``: kind, start, end (in characters, end exclusive) and whether a rule found it.

    Spans are ordered by start, then kind. With ``redact``, the column ``text``
    is replaced by the text with every span cut out. Whole texts are searched;
    null and empty ones have no spans and stay as they are. An input column
    called ``spans`` is replaced; other columns and repeated rows stay.
    """
    df = df.drop("spans")
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])
    schema = T.StructType([*df.schema, T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("by_rule", T.BooleanType())])))])
    place = df.columns.index(text)
    shared = df.sparkSession.sparkContext.broadcast(selector)

    def mark(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts, found = batch.column(place).to_pylist(), []
                for k, value in enumerate(texts):
                    plain = plain_spans(value) if value else []
                    more = shared.value.select(value, plain) if value else []
                    spans = sorted([*plain, *more])
                    found.append([{"kind": KINDS[s[1]], "start": s[0], "end": s[2], "by_rule": s not in more} for s in spans])
                    if redact and spans:
                        texts[k] = redacted(value, spans)
                columns = [*batch.columns]
                if redact:
                    columns[place] = pa.array(texts, batch.schema.field(place).type)
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.list_(span))], schema.names)

    return df.mapInArrow(mark, schema)


def document_personal_data(documents: DataFrame) -> DataFrame:
    """Counts by kind and places of the personal data in every document."""
    marked = mark_personal_data(documents.select("doc_id", "text"), fit_selector(documents))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    by_rule = F.filter("spans", lambda s: s["by_rule"])
    count = lambda kind: F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return marked.select("doc_id", *map(count, KINDS), F.sha2(places(by_rule), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
