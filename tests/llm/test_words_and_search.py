"""Fertility rules, phrases and lexical search against plain versions over small tables."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from botsieve.llm import fertility, lexical, phrases
from botsieve.llm.tries import DoubleArrayTrie

# Made-up texts: repeated phrases, copies, odd separators, capitals beyond ASCII, empty and long ones.
PROSE = ["The red fox, the old red fox! saw\ta red  fox", "Éa éa ÉA x.y;z:1\r\nnew york new york new york", "new york is not new. York is"]
TEXTS = [None, "", " \t\n", "...", "a" * 70_000, "same same same same", *PROSE * 4, "new york " * 3000, "one\x00two \x01x", "中文 中文, 中文"]
LANGS = ["en", None, "fr"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, LANGS[k % 3], "clash", 7) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string, n_words int").repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def phrase_table(texts, least, limit):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if a >= least and len(p) > 1}
        covered = {q[i:i + size] for q, f in frequent.items() for size in range(2, len(q)) for i in range(len(q) - size + 1)
                   if 100 * f >= 80 * count[q[i:i + size]]}
        scored = []
        for p in frequent.keys() - covered:
            score, cut = min((2_000_000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        rows += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                 for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(rows)


@pytest.mark.parametrize("limits", [{}, {"max_words": 0}, {"max_phrases": 0}])
def test_phrases_equal_plain_counts_with_and_without_tries(documents, monkeypatch, limits):
    count = phrases.frequent_phrases
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *args: count(*args, **limits))
    for least, limit in ((2, 2000), (3, 4)):
        found = sorted(tuple(r) for r in phrases.collocations(documents, least, limit).collect())
        assert found == phrase_table([(t, LANGS[k % 3]) for k, t in enumerate(TEXTS)], least, limit)
    assert phrases.collocations(documents.limit(0)).count() == 0


@pytest.mark.parametrize("largest, width", [(2, 2), (900, 2), (1_000_000, 3)])
def test_trie_finds_exactly_its_rows(largest, width):
    random = np.random.default_rng(largest)
    rows = np.unique(np.minimum(random.zipf(1.3, (20_000, width)), largest), axis=0)
    trie = DoubleArrayTrie(rows)
    text = np.append(np.minimum(random.zipf(1.3, 20_000), largest), rows[:500].ravel())
    place = {tuple(r): i for i, r in enumerate(trie.rows.tolist())}
    numbers = text.tolist()
    assert trie.find(text).tolist() == [place.get(tuple(numbers[i:i + width]), -1) for i in range(len(numbers))]
    assert (DoubleArrayTrie(rows[:0]).find(text) == -1).all() and len(trie.find(text[:1])) == 1


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def search_table(documents, queries, limit):
    found = {k: Counter(terms(t)) for k, t in documents if terms(t)}
    total = sum(sum(own.values()) for own in found.values())
    holders = Counter(t for own in found.values() for t in own)
    asked = defaultdict(set)
    for item, text in queries:
        asked[item].update(terms(text))
    rows = []
    for item, own in asked.items():
        scored = []
        for doc, times in found.items():
            typical = 50 + 50 * sum(times.values()) * len(found) // total
            score = sum(math.floor(1000 * math.log((2 * len(found) + 2) / (2 * holders[t] + 1)))
                        * (1_000_000_000 * times[t] // (1000 * times[t] + 20 * typical)) for t in own if t in times)
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(rows, key=str)


QUERIES = [(1, "New York"), (1, "fox"), (2, "the red fox saw york"), (3, None), (4, ""), (5, "nowhere"), (None, "éa ÉA 中文"), (6, "same same a")]


@pytest.mark.parametrize("limit, query_terms, cells", [(50, 200_000, 4_000_000), (2, 3, 4_000_000), (3, 200_000, 4)])
def test_search_equals_scoring_every_document(spark, documents, monkeypatch, limit, query_terms, cells):
    monkeypatch.setattr(lexical, "RANK_CELLS", cells)
    monkeypatch.setattr(lexical, "AT_ONCE", 2)
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    found = lexical.search_documents(documents, queries, limit, query_terms=query_terms)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == search_table(enumerate(TEXTS), QUERIES, limit)


def test_search_in_empty_tables(spark, documents):
    queries = spark.createDataFrame(QUERIES, "item_id int, text string")
    assert lexical.search_documents(documents.limit(0), queries).count() == 0
    assert lexical.search_documents(documents, queries.limit(0)).count() == 0


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_and_measures_of_whole_texts(spark, documents):
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_file=fertility.default_model())
    extra = ["a line\n b\na line\n\n\na line\r\n", "x | y ### <b> x | y ###", "\U0001F9FFᚠ plain"]
    df = spark.createDataFrame([*enumerate(TEXTS + extra)], "doc_id long, text string")
    rows = fertility.measure_texts(df, fertility.default_model()).collect()
    assert len(rows) == len(TEXTS + extra)
    for row in rows:
        text = (TEXTS + extra)[row.doc_id]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == plain_counts(text)
        ids = [i for word in re.findall(r"[^ \t-\r]+", text or "") for i in tokenizer.encode(word)]
        shares = [c / len(ids) for c in Counter(ids).values()]
        assert row.n_tokens == len(ids)
        assert row.token_entropy == pytest.approx(-sum(s * math.log2(s) for s in shares), abs=1e-9)
        assert row.byte_share == pytest.approx(sum(map(tokenizer.is_byte, ids)) / max(len(ids), 1))
    assert any(r.byte_share > 0 for r in rows)


def test_rules_reject_noise_and_keep_prose(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    prose = documents.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").filter("quality = 1"), "doc_id").select(documents.columns)
    # Made-up noise: some of the prose again in capitals, or with symbols after every word.
    noise = [prose.filter("doc_id % 20 = 0").selectExpr(f"doc_id + {k}000000 as doc_id", f"{change} as text", "lang")
             for k, change in ((1, "upper(text)"), (2, "replace(text, ' ', '###$$ ')"))]
    found = fertility.document_verdicts(prose.unionByName(noise[0]).unionByName(noise[1]), fertility.default_model())
    kind = F.floor(F.col("doc_id") / 1_000_000).alias("kind")
    kept = {r.kind: r.share for r in found.filter("not base_failed").groupBy(kind).agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] > 0.99 and kept[1] < 0.2 and kept[2] < 0.2


def test_verdicts_on_odd_rows(spark, documents):
    found = fertility.document_verdicts(documents, fertility.default_model())
    assert found.count() == len(TEXTS) and found.filter("kept is null or base_failed is null").count() == 0
    assert found.filter("n_words = 0 and kept").count() == 0
    assert fertility.document_verdicts(documents.limit(0), fertility.default_model()).count() == 0
