"""Similarity join of texts on the Jaccard index of their word n-grams.

Texts with the same set of five-word shingles are compared once. MinHash bands
bring possible partners together: all texts of a bucket hang on one of them, so
buckets give few rows however full they are, and the connected groups hold
every pair that shares a band. Inside a group, MinHash values are compared a
few at a time, and a pair is dropped as soon as the probability that it reaches
the threshold, given the matches so far, is below a tolerance. The shingles of
the pairs that remain are compared exactly. Large groups are compared in blocks
that many tasks share, and each task returns counts and group names, not pairs.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.bpe import segment_hashes, text_slices
from botsieve.llm.components import connected_components
from botsieve.operators.joins import broadcast_if_small
from botsieve.session import checkpoint_root

WORDS, THRESHOLD, TOLERANCE = 5, 0.8, 1e-4
BANDS, BAND_ROWS = 40, 7  # a pair at 0.8 shares no band once in 12,000 times
BLOCK_TEXTS, BLOCK_SHINGLES = 500, 1_000_000
CHECKED_AT_ONCE, CHECKED = 16, 128
MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


@functools.cache
def hash_keys(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(11)
    return rng.integers(0, 2**32, count, np.uint32), rng.integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1)


@functools.cache
def in_words() -> np.ndarray:
    """Bytes that belong to words: ASCII letters and digits, and all other characters' bytes."""
    return np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def shingle_sets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and their number.

    A text of fewer words than a shingle has one shingle, all its words.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(starts), np.int64)
    word = in_words()[data]
    edge = np.r_[True, word[1:] != word[:-1]]
    edge[starts[ends > starts]] = True
    first = np.flatnonzero(edge)
    hashes = segment_hashes(data, first, np.diff(np.r_[first, len(data)]))
    real = word[first]
    hashes, first = mixed(hashes[real]), first[real]
    begin, end = np.searchsorted(first, starts), np.searchsorted(first, ends)
    count = end - begin
    text = np.repeat(np.arange(len(starts)), count)
    left = np.repeat(end, count) - np.arange(len(hashes))  # words from here to the end of the text
    shingles = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        inside = np.flatnonzero(left > k)
        shingles[inside] += hashes[inside + k] * np.uint64(2 * k * k + 6 * k + 3)
    keep = (left >= words) | (left == np.repeat(count, count))
    shingles, text = mixed(shingles[keep]), text[keep]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    fresh = np.r_[True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])][:len(text)]
    return shingles[fresh], np.bincount(text[fresh], minlength=len(starts))


def min_hashes(shingles: np.ndarray, counts: np.ndarray, functions: int) -> np.ndarray:
    """One row of MinHash values for each non-empty set."""
    first = (np.cumsum(counts) - counts)[counts > 0]
    short, (flips, factors) = (shingles >> np.uint64(32)).astype(np.uint32), hash_keys(functions)
    return np.stack([np.minimum.reduceat((short ^ a) * b, first) for a, b in zip(flips, factors)], 1) if len(first) else np.empty((0, functions), np.uint32)


@functools.cache
def least_matches(threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """After how many MinHash values how many matches a pair needs to stay.

    With every similarity equally likely beforehand, ``m`` matches of ``n``
    give a Beta(m + 1, n - m + 1) posterior, whose part above the threshold is
    a binomial tail.
    """
    out = []
    for n in range(CHECKED_AT_ONCE, CHECKED + 1, CHECKED_AT_ONCE):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def exact_matches(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Size of the intersection of every left with every right set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    codes, names = pd.factorize(np.concatenate(sets))
    shared = np.bincount(codes, minlength=len(names)) > 1
    codes, owner = (np.cumsum(shared) - 1)[codes[shared[codes]]], owner[shared[codes]]
    order = np.argsort(codes, kind="stable")
    codes, owner, total = codes[order], owner[order], np.zeros((len(left), len(right)), np.float32)
    for low in range(0, int(shared.sum()), 8192):
        a, b = np.searchsorted(codes, [low, low + 8192])
        part = np.zeros((len(sets), 8192), np.float32)
        part[owner[a:b], codes[a:b] - low] = 1
        total += part[left] @ part[right].T
    return total


def compare_block(pdf: pd.DataFrame, threshold: float, tolerance: float) -> pd.DataFrame:
    """Links between the texts of one block or two: their number and the smallest text they lead to."""
    pdf = pdf.reset_index(drop=True)
    left, right = (np.flatnonzero(pdf[side].to_numpy()) for side in ("is_left", "is_right"))
    ids, group, copies = (pdf[c].to_numpy(np.int64) for c in ("id", "group", "copies"))
    sets = [np.frombuffer(s, np.uint64) for s in pdf["shingles"]]
    size = np.array([len(s) for s in sets])
    signature = min_hashes(np.concatenate(sets), size, CHECKED)
    near = (group[left][:, None] == group[right][None, :]) & (ids[left][:, None] != ids[right][None, :])
    near &= np.minimum.outer(size[left], size[right]) >= threshold * np.maximum.outer(size[left], size[right])
    a, b = np.nonzero(near)
    matches = np.zeros(len(a), np.int64)
    for n, least in least_matches(threshold, tolerance):
        step = slice(n - CHECKED_AT_ONCE, n)
        for at in range(0, len(a), 500_000):
            part = slice(at, at + 500_000)
            matches[part] += (signature[left[a[part]], step] == signature[right[b[part]], step]).sum(1)
        stay = matches >= least
        a, b, matches = a[stay], b[stay], matches[stay]
    if not len(a):
        return pd.DataFrame({"id": [], "links": [], "other": []}).astype("int64")
    near[:] = False
    near[a, b] = True
    rows, columns = near.any(1), near.any(0)
    left, right, near = left[rows], right[columns], near[rows][:, columns]
    used, place = np.unique(np.r_[left, right], return_inverse=True)
    common = exact_matches([sets[k] for k in used], place[:len(left)], place[len(left):])
    linked = near & (common >= threshold * (size[left][:, None] + size[right][None, :] - common) - 1e-3)
    low, other, none = ids[left], ids[right], np.iinfo(np.int64).max
    while True:
        low = np.minimum(low, np.where(linked, other[None, :], none).min(1))
        lower = np.minimum(other, np.where(linked, low[:, None], none).min(0))
        if (lower == other).all():
            break
        other = lower
    back = linked.T @ copies[left] if not np.array_equal(left, right) else np.zeros(len(right), np.int64)
    found = pd.DataFrame({"id": np.r_[ids[left], ids[right]], "links": np.r_[linked @ copies[right], back], "other": np.r_[low, other]})
    return found[np.r_[linked.any(1), linked.any(0)]]


def shingle_digests(df: DataFrame, text: str, words: int, key: str) -> DataFrame:
    """For each row: ``key``, ``text_hash``, ``set_id`` (equal for equal sets, null without words) and ``bands``."""
    kind = df.schema[key].dataType.simpleString()

    def digest(batches):
        factors = np.random.default_rng(13).integers(0, 2**63, (BANDS, BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            row = 0
            for part in text_slices(batch.column(2)):
                shingles, counts = shingle_sets(*part, words)
                full, number = counts > 0, len(counts)
                values = min_hashes(shingles, counts, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
                bands = np.zeros((number, BANDS), np.int64)
                bands[full] = mixed((values * factors).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                ids = np.zeros(number, np.int64)
                if full.any():
                    ids[full] = np.add.reduceat(mixed(shingles + MIX), (np.cumsum(counts) - counts)[full]).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(number + 1) * BANDS, pa.int32()), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, number), batch.column(1).slice(row, number), pa.array(ids, mask=~full), lists], ["key", "text_hash", "set_id", "bands"])
                row += number

    return df.select(key, F.xxhash64(text), F.lower(text)).mapInArrow(digest, f"key {kind}, text_hash long, set_id long, bands array<long>")


def similar_sets(df: DataFrame, digests: DataFrame, text: str, key: str, words: int, threshold: float, tolerance: float) -> DataFrame:
    """Each distinct set of shingles with its rows' number, least key and example, its ``links`` and ``root``."""
    sets = digests.filter("set_id is not null").groupBy("set_id").agg(
        F.count("*").alias("copies"), F.min("key").alias("least_key"), F.min(F.struct("key", "text_hash")).alias("example"), F.min("bands").alias("bands"))
    banded = sets.select("set_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).filter("hub <> last").select("band", "hub")
    groups = connected_components(banded.join(hubs, "band").filter("set_id <> hub").select("set_id", "hub").distinct(), "set_id", "hub")
    chosen = sets.join(groups.toDF("set_id", "group"), "set_id").select("set_id", "group", "copies", "example.text_hash", F.col("example.key").alias("key"))
    texts = df.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.lower(text).alias("text"))
    same = [texts["text_hash"] == F.col("c.text_hash"), texts["key"].eqNullSafe(F.col("c.key"))]
    texts = texts.join(broadcast_if_small(chosen, 1_000_000).alias("c"), same).select("set_id", "group", "copies", "text")

    def shingles(batches):
        for batch in batches:
            row = 0
            for part in text_slices(batch.column(3)):
                hashes, counts = shingle_sets(*part, words)
                blobs = [x.tobytes() for x in np.split(hashes, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(row, len(counts)) for k in range(3)), pa.array(blobs, pa.binary()), pa.array(counts)], ["id", "group", "copies", "shingles", "size"])
                row += len(counts)

    members = texts.mapInArrow(shingles, "id long, group long, copies long, shingles binary, size long").dropDuplicates(["id"]).checkpoint()
    sizes = members.groupBy("group").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    total = members.agg(F.count("*")).first()[0]
    # Small groups share a task; a large one has a task for each pair of its blocks.
    members = members.join(broadcast_if_small(sizes, 1_000_000), "group")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    task = F.when(F.col("blocks") > 1, F.col("group")).otherwise(F.pmod(F.xxhash64("group"), F.lit(max(1, total // (BLOCK_TEXTS // 4)))))
    dealt = members.withColumn("own", own).withColumn("task", task).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("id", "group", "copies", "shingles", "task", (F.col("blocks") > 1).alias("large"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own")
    dealt = dealt.withColumn("is_left", F.col("own") == F.col("i")).withColumn("is_right", F.col("own") == F.col("j"))
    links = dealt.groupBy("large", "task", "i", "j").applyInPandas(lambda pdf: compare_block(pdf, threshold, tolerance), "id long, links long, other long").checkpoint()
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(links, "id", "other").toDF("id", "root")
    found = counts.join(roots, "id").withColumnRenamed("id", "set_id")
    known = ["set_id", "copies", "least_key", "example"]
    return sets.select(known).join(found, "set_id", "left").select(*known, F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "set_id").alias("root"))


def join_similar(df: DataFrame, text: str = "text", key: str = "doc_id", words: int = WORDS, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """One row for each document: ``key``, ``text_hash``, ``class_id``, ``n_links`` and ``is_first``.

    Two texts are linked if their sets of ``words``-word shingles have a
    Jaccard index of at least ``threshold``; case and punctuation don't count.
    ``class_id`` is the smallest key that links lead to, ``n_links`` the number
    of other rows linked directly, copies included. Texts that are null, empty
    or without words link with nothing and are their own class. Rows that
    repeat a key or have none are documents of their own; a class without any
    key has a null ``class_id``. ``is_first`` marks the row of a class that
    stands for it, and any rows with the same key and text. An empty table
    gives no rows.
    """
    checkpoint_root(df.sparkSession)
    digests = shingle_digests(df, text, words, key).checkpoint()
    sets = similar_sets(df, digests, text, key, words, threshold, tolerance).checkpoint()
    classes = sets.groupBy("root").agg(F.min("least_key").alias("class_id"), F.min("example").alias("first"))
    named = sets.join(classes, "root").select("set_id", "class_id", "first", (F.col("links") + F.col("copies") - 1).alias("n_links"))
    alone = F.col("set_id").isNull()
    return digests.select("key", "text_hash", "set_id").join(broadcast_if_small(named, 1_000_000), "set_id", "left").select(
        F.col("key").alias(key), "text_hash", F.when(alone, F.col("key")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), (alone | F.struct("key", "text_hash").eqNullSafe(F.col("first"))).alias("is_first"))


def drop_similar(df: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """Keep one row of each class of :func:`join_similar`, and every row without words.

    The row with the smallest key stays, with all its columns.
    """
    has_words = F.lower(text).rlike(r"[a-z0-9]|[^\x00-\x7F]")
    found = join_similar(df.filter(has_words), text, key, **options).groupBy(key, "text_hash", "is_first").agg(F.count("*").alias("times")).checkpoint()
    match = [F.col("d.hash_of_text") == F.col("r.text_hash"), F.col(f"d.{key}").eqNullSafe(F.col(f"r.{key}"))]
    whole = df.withColumn("hash_of_text", F.xxhash64(text)).alias("d")
    gone = broadcast_if_small(found.filter("not is_first or times > 1"), 1_000_000).alias("r")
    repeated = broadcast_if_small(found.filter("is_first and times > 1"), 1_000_000).alias("r")
    once = whole.join(repeated, match, "left_semi").dropDuplicates([key, "hash_of_text"])
    return whole.join(gone, match, "left_anti").unionByName(once).select(df.columns)


def document_classes(documents: DataFrame) -> DataFrame:
    """Class of near copies and number of links of every document."""
    return join_similar(documents).select("doc_id", "class_id", "n_links")
