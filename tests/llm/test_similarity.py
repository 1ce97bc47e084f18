"""Text and vector similarity against comparisons of all pairs."""

import math
import random
import re

import numpy as np
import pytest

from botsieve.llm import similar_texts, similar_vectors, top_vectors


def classes(ids, linked):
    """Number of links of each row, and the smallest id that it reaches."""
    root = {k: k for k in range(len(ids))}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    links = [0] * len(ids)
    for a in range(len(ids)):
        for b in range(a):
            if linked(a, b):
                links[a] += 1
                links[b] += 1
                root[find(a)] = find(b)
    least = {}
    for k, i in enumerate(ids):
        least[find(k)] = min(i, least.get(find(k), i))
    return [(i, links[k], least[find(k)]) for k, i in enumerate(ids)]


def shingles(text):
    words = re.findall(r"(?:[a-z0-9]|[^\x00-\x7f])+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def texts():
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    out = []
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(30, 120))
        for _ in range(rng.choice([1, 1, 2, 6])):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out + ["two words", "Two, words!", "", None, "...", None, out[0], out[0].upper(), " ".join(words * 40), " ".join(words * 40) + " end"]


def test_text_links_equal_comparison_of_all_pairs(spark):
    rows = [(3 * k + 1, t, "clash") for k, t in enumerate(texts())]
    sets = [shingles(t) for _, t, _ in rows]
    want = classes([r[0] for r in rows], lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0)
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    found = similar_texts.join_similar(df).collect()
    assert sorted((r.doc_id, r.n_links, r.class_id) for r in found) == want
    kept = similar_texts.drop_similar(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, least in want if i == least]


def test_texts_with_repeated_or_missing_keys(spark):
    long = "one two three four five six seven"
    df = spark.createDataFrame([(1, long), (1, long), (None, long), (2, "other words stand in this text"), (None, None)], "doc_id long, text string")
    found = similar_texts.join_similar(df).collect()
    assert sorted(r.n_links for r in found) == [0, 0, 2, 2, 2]
    assert similar_texts.drop_similar(df).count() == 3
    assert similar_texts.join_similar(df.limit(0)).count() == 0


def test_pruning_keeps_pairs_at_the_threshold():
    for n, least in similar_texts.least_matches(0.8, 1e-4):
        lost = sum(math.comb(n, m) * 0.8**m * 0.2 ** (n - m) for m in range(least))
        assert lost < 1e-3


ODD = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]


def vectors():
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 8))
    near = [c + 0.05 * rng.standard_normal(8) for c in centres for _ in range(rng.integers(1, 8))]
    rows = [(k, [float(x) for x in v], k % 2) for k, v in enumerate(near)]
    rows += [(1000 + k, rows[0][1], label) for k, label in enumerate([0, 0, 1, None])]
    return rows + [(2000 + k, v, 0) for k, v in enumerate(ODD)]


def test_vector_links_equal_comparison_of_all_pairs(spark):
    rows = vectors()

    def linked(a, b):
        (_, x, one), (_, y, other) = rows[a], rows[b]
        if one is None or one != other or not x or not y or len(x) != len(y) or None in x or None in y:
            return False
        x, y = np.array(x), np.array(y)
        size = np.linalg.norm(x) * np.linalg.norm(y)
        return bool(np.isfinite(size) and size > 0 and x @ y / size >= 0.93)

    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = similar_vectors.link_similar(df, recall=1.0).collect()
    want = classes([r[0] for r in rows], linked)
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert similar_vectors.link_similar(df.limit(0)).count() == 0


def test_vector_links_count_for_both_ends(spark):
    rng = np.random.default_rng(7)
    one = rng.standard_normal((1500, 8))
    other = one + 0.1 * rng.standard_normal(one.shape)
    rows = [(k, [float(x) for x in v], k % 1500) for k, v in enumerate(np.r_[one, other])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in similar_vectors.link_similar(df, recall=0.8).collect()}
    joined = [k for k in range(1500) if found[k + 1500].component_id == k]
    assert 0 < len(joined) < 1500
    assert all(found[k].n_links == found[k + 1500].n_links == int(found[k + 1500].component_id == k) for k in range(1500))


@pytest.mark.parametrize("decay", [0.0, 0.5, 1.0])
def test_vector_search_finds_neighbours_along_the_main_directions(decay):
    rng = np.random.default_rng(8)
    spread = np.arange(1.0, 65.0) ** -decay
    rows, turn = rng.standard_normal((2, 6000, 64)) * rng.permutation(spread)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    turn -= (turn * rows).sum(1, keepdims=True) * rows
    near = 0.93 * rows + math.sqrt(1 - 0.93**2) * turn / np.linalg.norm(turn, axis=1, keepdims=True)
    index = similar_vectors.MultiIndex(rows, 10, 0.93, 0.99)
    home = index.search(near)[0]
    _, row, cell = index.search(rows)
    assert (cell == home[row]).sum() >= 0.98 * len(rows)


@pytest.mark.parametrize("k", [1, 5])
def test_best_vectors_equal_comparison_of_all_pairs(spark, k):
    rows = [(i, v) for i, v, _ in vectors()]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if v and None not in v and all(map(math.isfinite, v))}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_vectors.top_by_inner_product(df, "vec_id % 50 = 0", k).collect()
    assert sorted(map(tuple, found)) == sorted(want)
    assert top_vectors.top_by_inner_product(df.limit(0), "true").count() == 0


def test_best_vectors_with_very_large_components(spark):
    rows = [(0, [1.0, 2.0**30]), (1, [3.0, 2.0**21]), (2, [2.0**45, -2.0**5]), (3, [1.0, 1.0]), (4, [1e300, 0.0]), (5, [0.0, 1e-3]), (50, [0.0, 1.0])]
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    want = []
    for q in (0, 50):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if abs(x[0]) < 2**63)[:3], 1)]
    found = top_vectors.top_by_inner_product(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0", 3)
    assert sorted(map(tuple, found.collect())) == want
