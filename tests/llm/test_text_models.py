"""Quality, language and personal-data models on made-up texts with known answers."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from botsieve.llm import language, personal_data, quality

# Invented sentences; neither these nor the contact data below belong to anyone.
WORDS = {
    "en": "the of and to in that with for from house water people every morning through which would there right young".split(),
    "de": "der die und das nicht mit sich auch eine wasser haus jeden morgen durch welche würde dort recht jung schön".split(),
}


def prose(rng, lang="en", sentences=6):
    return "\n".join(" ".join(rng.choices(WORDS[lang], k=rng.randint(8, 14))).capitalize() + "." for _ in range(sentences))


def junk(rng):
    return "\n".join(rng.choice(["$$$ BUY NOW !!! ", "{};<>==[] ", "CLICK CLICK CLICK ", "#### 0000 |||| "]) * rng.randint(1, 5) for _ in range(6))


def test_quality_of_held_out_documents(spark):
    rng = random.Random(1)
    rows = [(k, prose(rng) if k % 3 else junk(rng), k) for k in range(300)]
    odd = [(1000, None, 0), (1001, "", 0), (1002, " \n ", 0), (1003, "one line", 0), (1004, prose(rng, sentences=3000), 0), (1004, None, 0)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, score long")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)] + [(1000, None)], "doc_id long, quality int")
    field = quality.fit_quality(documents, labels, F.col("doc_id") % 4 != 2)
    scores = quality.score_quality(documents, field).collect()
    assert len(scores) == len(rows) + len(odd)
    assert all(0 <= r.score <= 1 for r in scores)
    held_out = [r for r in scores if r.doc_id < 300 and r.doc_id % 4 == 2]
    assert sum((r.score >= quality.ACCEPT) == (r.doc_id % 3 > 0) for r in held_out) >= 0.97 * len(held_out)
    assert all(r.score > quality.ACCEPT for r in scores if r.doc_id == 1004 and r.text)


def test_quality_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.document_quality(documents, labels).first().score == 0.5
    assert quality.document_quality(documents.limit(0), labels).count() == 0


def test_language_of_held_out_documents(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, "de" if k % 3 else "en", 2), "de" if k % 3 else "en") for k in range(200)]
    odd = [(1000, None, "de"), (1001, "", "en"), (1002, "12 + 30 = 42 !", "en"), (1003, prose(rng, "en", 5000), None), (1003, "中文", None)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = {(r.doc_id, r.text): r for r in language.predict_languages(documents, language.fit_languages(documents, F.col("doc_id") % 5 > 0)).collect()}
    assert len(found) == len(rows) + len(odd)
    assert all(found[k, text].lang_pred == lang for k, text, lang in rows if k % 5 == 0)
    assert [found[k, text].lang_pred for k, text, _ in odd[:4]] == ["und", "und", "und", "en"]
    assert found[1003, "中文"].lang_pred in ("de", "en")
    assert all(0 <= r.score <= 1 for r in found.values())


def test_rare_language_is_learned_from_a_large_table(spark):
    rows = [(k, "the water", "en") for k in range(3000)] + [(3000, "das wasser", "de")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_languages(documents, F.lit(True), 100).languages == ["de", "en"]


def test_language_without_anything_to_learn(spark):
    documents = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.document_languages(documents).first().lang_pred == "und"
    assert language.document_languages(documents.limit(0)).count() == 0


def spans_by_pattern(text):
    """The rules as plain patterns with a check of each match."""
    digits = lambda s: [int(c) for c in s if c.isdigit()]
    luhn = lambda d: sum(x if k % 2 == 0 else 2 * x - 9 * (x > 4) for k, x in enumerate(reversed(d))) % 10 == 0
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m[0]))


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["+", "@", ".", "-", " ", "(", ")", "a", "é", "0", "1", "25", "4111 1111 1111 1111", "10.0.0.255", "x@y.org", "+49 30 5550199", "\n"]), max_size=25).map("".join))
def test_rules_equal_plain_patterns(text):
    assert personal_data.plain_spans(text) == spans_by_pattern(text)


def test_personal_data_is_marked_and_cut(spark):
    rng = random.Random(3)
    made = lambda: rng.choice([
        f"ann{rng.randint(1, 999)}@example.org", f"192.0.2.{rng.randint(0, 255)}", "4111 1111 1111 1111", f"+1 202 555 {rng.randint(1000, 9999)}"])
    rows = [(k, f"{prose(rng, sentences=1)} Write to {made()} or {made()} soon.", "clash") for k in range(300)]
    odd = [(1000, None, ""), (1001, "", ""), (1002, "mail ann@example.org " * 2000, ""), (1003, "ann [at] example [.] org wrote", ""), (1003, "no data", "")]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, spans string")
    selector = personal_data.fit_selector(documents)
    found = {(r.doc_id, r.text): r.spans for r in personal_data.mark_personal_data(documents, selector).collect()}
    assert len(found) == len(rows) + len(odd)
    for doc, text, _ in rows + odd:
        by_rule = [(s.start, personal_data.KINDS.index(s.kind), s.end) for s in found[doc, text] if s.by_rule]
        assert by_rule == spans_by_pattern(text or "")
    assert [s.kind for s in found[1003, odd[3][1]]] == ["email"]
    cut = {r.doc_id: r.text for r in personal_data.mark_personal_data(documents.filter("doc_id < 1003"), selector, redact=True).collect()}
    assert cut[1000] is None and cut[1001] == "" and cut[1002] == "mail [EMAIL] " * 2000
    assert not any(spans_by_pattern(text or "") for text in cut.values())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "nothing here")]])
def test_personal_data_with_nothing_to_find(spark, rows):
    found = personal_data.document_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone, r.spans) for r in found] == [(0, 0, 0, 0, "")] * len(rows)


def test_disguised_personal_data_in_a_small_table(spark):
    rows = [(1, "Please call me at (030) 555-0199 today."), (2, "write to ann [at] example [.] org, she answers"), (3, "on 2024-05-17 we met 12 people")]
    found = personal_data.document_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in found} == {1: ["phone"], 2: ["email"], 3: []}
