"""Links between similar vectors, found with an inverted multi-index.

Unit vectors are cut in halves, each with its own codebook; the pairs of codes
form a grid of cells. Every vector lies in the cell of its nearest codes and
searches the cells around it in the order of their distance, up to the distance
within which the target share of vectors at the threshold was found on the
sample that fitted the codebooks. What it meets there is compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.components import connected_components
from botsieve.llm.sampling import bounded_sample
from botsieve.llm.vectors import as_blobs, as_matrix, from_blobs, is_finite
from botsieve.operators.joins import broadcast_if_small

SAMPLE_ROWS = 20_000
CELL_ROWS = 64
BLOCK_ROWS = 2000


def fit_codebook(rows: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of ``codes`` groups of rows, by k-means."""
    centres = rows[rng.choice(len(rows), codes, replace=False)]
    for _ in range(10):
        nearest = distances(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        size = np.bincount(nearest, minlength=codes)[:, None]
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(1), 0)


def neighbours(rows: np.ndarray, turn: np.ndarray, cosine: float) -> np.ndarray:
    """Unit vectors at the given cosine from the rows, moved in the directions ``turn``."""
    turn = turn - (turn * rows).sum(1, keepdims=True) * rows
    turn /= np.maximum(np.linalg.norm(turn, axis=1, keepdims=True), 1e-12)
    return cosine * rows + math.sqrt(1 - cosine**2) * turn


def farthest_links(sample: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows that have neighbours in the sample, and the farthest neighbour of each."""
    whole, far, cosine = sample.astype(np.float32), [], []
    for at in range(0, len(whole), 1000):
        near = whole[at:at + 1000] @ whole.T
        near[near < threshold] = 2
        far.append(near.argmin(1))
        cosine.append(near.min(1))
    far, linked = np.concatenate(far), np.concatenate(cosine) < 0.9999
    return sample[linked], sample[far[linked]]


class MultiIndex:
    """Codebooks of both halves, and how far to search for a share ``recall`` of the links."""

    def __init__(self, sample: np.ndarray, codes: int, threshold: float, recall: float):
        rng = np.random.default_rng(5)
        self.half = sample.shape[1] // 2
        codes = min(codes, len(sample))
        self.books = [fit_codebook(part, codes, rng) for part in self.halves(sample)]
        # Neighbours in all directions alike, along the data's own directions, and those in the sample itself.
        made = [neighbours(sample, turn, threshold) for turn in (rng.standard_normal(sample.shape), sample[rng.permutation(len(sample))])]
        pairs = [(sample, made[0]), (sample, made[1]), farthest_links(sample, threshold)]
        self.reach = max(float(np.quantile(self.apart(*pair), recall)) for pair in pairs if len(pair[0])) + 1e-9

    def apart(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """How far each row must search to reach the cell of the other one."""
        row, apart = np.arange(len(rows)), 0
        for part, other, book in zip(self.halves(rows), self.halves(others), self.books):
            d = distances(part, book)
            apart = apart + d[row, distances(other, book).argmin(1)] - d.min(1)
        return apart

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, :self.half], rows[:, self.half:]

    def search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's own cell, and (row, cell) for all cells that it searches."""
        first, second = (distances(part, book) for part, book in zip(self.halves(rows), self.books))
        home = first.argmin(1) * len(self.books[1]) + second.argmin(1)
        near, far = np.argsort(first, 1), np.argsort(second, 1)
        first = np.take_along_axis(first, near, 1)
        second = np.take_along_axis(second, far, 1)
        found = []
        for step in range(first.shape[1]):
            left = self.reach - (first[:, step] - first[:, 0])
            if (left < 0).all():
                break
            row, code = np.nonzero(second - second[:, :1] <= left[:, None])
            found.append(np.stack([row, near[row, step] * len(self.books[1]) + far[row, code]], 1))
        row, cell = np.concatenate(found).T
        return home, row, cell


def compare(pdf: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between the searching rows and the rows at home in one cell.

    One row for each vector that has any: the number of its links, and the
    smallest id that the links of this cell lead it to. ``cells`` holds the
    home cell of a searching row, and the cells that a row at home searches
    itself. Where two searches meet each other, the link counts in the cell to
    which the smaller id came, so each link counts once for both its vectors.
    """
    asks = pdf["asks"].to_numpy()
    unit, ids, copies = from_blobs(pdf["unit"].to_numpy()), pdf["id"].to_numpy(np.int64), pdf["copies"].to_numpy(np.int64)
    own, homes = ids[asks], ids[~asks]
    linked = (unit[asks] @ unit[~asks].T >= threshold) & (own[:, None] != homes[None, :])
    cells = pdf["cells"].to_numpy()
    came_from, searched = from_blobs(cells[asks], np.int64).ravel(), cells[~asks]
    for k in np.flatnonzero(linked.any(0)):
        linked[:, k] &= (own < homes[k]) | ~np.isin(came_from, np.frombuffer(searched[k], np.int64))
    links, met = linked @ copies[~asks], copies[asks] @ linked
    rows, columns = linked.any(1), linked.any(0)
    linked, own, homes, links, met = linked[rows][:, columns], own[rows], homes[columns], links[rows], met[columns]
    left, right, none = own, homes, np.iinfo(np.int64).max
    while linked.size:
        left = np.minimum(left, np.where(linked, right[None, :], none).min(1))
        lower = np.minimum(right, np.where(linked, left[:, None], none).min(0))
        if (lower == right).all():
            break
        right = lower
    return pd.DataFrame({"id": np.r_[own, homes], "links": np.r_[links, met], "other": np.r_[left, right]})


def link_similar(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.99, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row for each vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of one label are linked if their cosine is at least
    ``threshold``; ``component_id`` is the smallest id that links lead to, and
    ``kept`` is true for the row that carries it. At most a share ``1 -
    recall`` of the links at the very threshold is missed, fewer of closer
    ones. Vectors that are null, empty or zero, hold null or non-finite
    components, or have a null label or id link with nothing: they have no
    links and are kept. Only vectors of equal length are compared. Equal
    vectors are compared once and always linked; rows that repeat an id count
    as vectors of their own. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(key, label, vector, F.size(vector).alias("d"))
    able = is_finite(vector) & F.exists(vector, lambda x: x != 0) & F.col(label).isNotNull() & F.col(key).isNotNull()
    distinct = rows.filter(able).groupBy("d", label, vector).agg(F.min(key).alias("id"), F.count("*").alias("copies"))
    links = None
    for d, count in distinct.groupBy("d").count().collect():
        found = search_cells(distinct.filter(F.col("d") == d), count, threshold, recall, vector, label)
        links = found if links is None else links.union(found)
    if links is None:
        return rows.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    links = links.checkpoint()
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(links, "id", "other").toDF("id", "root")
    groups = distinct.join(counts, "id", "left").join(roots, "id", "left").select(
        "d", label, vector, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    root = F.coalesce("component_id", key)
    return rows.join(groups, ["d", label, vector], "left").select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), root.alias("component_id"), F.coalesce(F.col(key) == root, F.lit(True)).alias("kept"))


def search_cells(distinct: DataFrame, count: int, threshold: float, recall: float, vector: str, label: str) -> DataFrame:
    """Links of distinct vectors of one length: see :func:`compare`."""
    sample = bounded_sample(distinct.select("id", vector), SAMPLE_ROWS).toPandas()[vector]
    sample = np.stack(sample.to_numpy()).astype(np.float64)
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    index = MultiIndex(sample, math.ceil(math.sqrt(count / CELL_ROWS)), threshold, recall)
    kind = distinct.schema[label].dataType.simpleString()

    def place(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                unit = as_matrix(part.column(2))
                unit /= np.abs(unit).max(1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                home, row, cell = index.search(unit)
                searched = np.split(cell[np.argsort(row, kind="stable")], np.cumsum(np.bincount(row, minlength=len(home)))[:-1])
                cells = pa.array([c.astype(np.int64).tobytes() for c in searched] + as_blobs(home[row].astype(np.int64)), pa.binary())
                row, cell = np.r_[np.arange(len(home)), row], np.r_[home, cell]
                asks = np.arange(len(row)) >= len(home)
                blobs = pa.array(as_blobs(unit), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(k).take(pa.array(row)) for k in (0, 1, 3)] + [pa.array(cell), pa.array(asks), cells, blobs.take(pa.array(row))],
                    ["id", "label", "copies", "cell", "asks", "cells", "unit"])

    placed = distinct.select("id", label, vector, "copies").mapInArrow(place, f"id long, label {kind}, copies long, cell long, asks boolean, cells binary, unit binary")
    # A cell with many rows is compared in blocks, each pair of blocks in a group of its own.
    sizes = placed.groupBy("label", "cell").agg(F.count_if("asks").alias("asking"), F.count_if(~F.col("asks")).alias("home"))
    blocks = sizes.filter("home > 0").select("label", "cell", *(F.ceil(F.col(c) / BLOCK_ROWS).cast("int").alias(c) for c in ("asking", "home")))
    dealt = placed.join(broadcast_if_small(blocks, 1_000_000), ["label", "cell"])
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = dealt.withColumn("a", F.explode(F.when(F.col("asks"), own("asking")).otherwise(every("asking"))))
    dealt = dealt.withColumn("b", F.explode(F.when(F.col("asks"), every("home")).otherwise(own("home"))))
    return dealt.groupBy("label", "cell", "a", "b").applyInPandas(lambda pdf: compare(pdf, threshold), "id long, links long, other long")
