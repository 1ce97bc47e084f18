"""Exact nearest vectors with vector-approximation blocks.

Vectors lie in blocks, each with a small approximation: every component is
replaced by its cell out of 256. For a query, the approximations bound each
vector's score from above; exact vectors are then read in the order of these
bounds until the k-th best score beats every bound that is left. Each block
gives its exact best k, and the best k of those are the answer.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from botsieve.llm.vectors import is_finite

BLOCK_ROWS = 4096
CELLS = 256


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of each query with its own row of vectors; those beyond 64 bits are the least long."""
    top = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if top < 2**62:
        return np.einsum("qd,qnd->qn", queries.astype(np.int64), vectors.astype(np.int64))
    out = np.full(vectors.shape[:2], np.iinfo(np.int64).min)
    for row, (query, own) in enumerate(zip(queries, vectors)):
        whole = [int(x) for x in query]
        for k, vector in enumerate(own):
            product = sum(a * int(b) for a, b in zip(whole, vector) if a)
            if abs(product) < 2**63:
                out[row, k] = product
    return out


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of one block that hold each query's best ``k`` inner products.

    Vectors are integers. Vectors with the query's own id are passed over.
    All vectors that tie with the k-th score are returned.
    """
    low = vectors.min(0)
    width = np.maximum((vectors.max(0) - low) / CELLS, 1e-9)
    cells = np.minimum((vectors - low) / width, CELLS - 1).astype(np.uint8)
    middle = queries @ (low + width / 2)
    reach = np.abs(queries) @ (width / 2)
    bound = (queries * width) @ cells.T.astype(np.float64) + (middle + reach)[:, None]
    slack = (np.abs(queries) @ np.abs(vectors).max(0)).max(initial=1)
    bound = np.nan_to_num(bound + 1e-9 * slack, nan=np.inf, posinf=np.inf)
    bound[query_ids[:, None] == ids[None, :]] = -np.inf
    order = np.argsort(-bound, axis=1, kind="stable")
    open_rows, seen = np.arange(len(queries)), min(len(ids), 4 * k)
    found = []
    while len(open_rows):
        pick = order[open_rows, :seen]
        exact = inner_products(queries[open_rows], vectors[pick])
        exact = np.where(np.isneginf(np.take_along_axis(bound[open_rows], pick, 1)), np.iinfo(np.int64).min, exact)
        kth = np.partition(exact, -min(k, seen), axis=1)[:, -min(k, seen)]
        rest = bound[open_rows, order[open_rows, seen]] if seen < len(ids) else np.full(len(open_rows), -np.inf)
        sure = kth > rest if seen < len(ids) else np.ones(len(open_rows), bool)
        q, n = np.nonzero(sure[:, None] & (exact >= kth[:, None]) & (exact > np.iinfo(np.int64).min))
        found.append(np.stack([open_rows[q], pick[q, n], exact[q, n]], 1))
        open_rows, seen = open_rows[~sure], min(len(ids), 4 * seen)
    return np.concatenate(found)


def top_by_inner_product(vectors: DataFrame, is_query: str, k: int = 5, scale: int = 256, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Each query's ``k`` best other vectors by the inner product of ``floor(scale * x)``.

    ``is_query`` is a SQL condition on the rows. Columns: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``; ties go to the smaller id. Rows
    with a null id, a null vector, or null or non-finite components take no
    part. A pair whose score does not fit a long is passed over. Vectors are
    compared with those of their own length. Rows that share an id are no candidates for each other, and if such
    an id is a query, its smallest vector is used. A table without queries
    gives no rows.
    """
    most = sys.float_info.max
    scaled = lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * scale))
    # A double from 2^52 on is whole, and may be too large for the long that floor gives.
    whole = F.transform(F.transform(vector, scaled), lambda x: F.when(F.abs(x) < 2**52, F.floor(x).cast("double")).otherwise(x))
    rows = vectors.filter(is_finite(vector) & F.col(key).isNotNull()).withColumn("v", whole)
    candidates = rows.select(F.col(key).alias("id"), "v", F.size("v").alias("d"))
    queries = rows.filter(is_query).groupBy(F.col(key).alias("id"), F.size("v").alias("d")).agg(F.min("v").alias("v"))
    # Every candidate block meets every query block; both are dealt by hash, so their size is known.
    spark = vectors.sparkSession
    count = candidates.agg(F.count("*")).first()[0]
    asked = queries.count()
    parts, groups = -(-count // BLOCK_ROWS) or 1, -(-asked // BLOCK_ROWS) or 1
    block = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("id", "v", "d", F.lit(True).alias("asks"), block(groups).alias("group")).withColumn("part", every(parts))
    right = candidates.select("id", "v", "d", F.lit(False).alias("asks"), block(parts).alias("part")).withColumn("group", every(groups))

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        asks = pdf["asks"].to_numpy()
        if not asks.any() or asks.all():
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        matrix, ids = np.stack(pdf["v"].to_numpy()), pdf["id"].to_numpy(np.int64)
        found = best_in_block(matrix[asks], ids[asks], matrix[~asks], ids[~asks], k)
        return pd.DataFrame({"query_id": ids[asks][found[:, 0]], "vec_id": ids[~asks][found[:, 1]], "score": found[:, 2]})

    tasks = max(parts * groups, 1)
    blocks = left.unionByName(right).repartition(min(tasks, 4 * spark.sparkContext.defaultParallelism + parts), "d", "part", "group")
    best = blocks.groupBy("d", "part", "group").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
