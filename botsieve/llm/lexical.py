"""Ranked lexical search: the best documents for each of many queries, found exactly.

A first pass keeps, for every document, how often it has each query term, and
gives the corpus counts that weigh the terms. A second pass searches documents
where they lie, some thousands at a time. A block has one posting list per
term, ordered by document, with each posting's share of a score, and a sparse
table that tells the largest share of any stretch of a list in two look-ups.

A query starts with the whole block as one interval. The sum over its terms of
the largest share in an interval bounds the score of every document inside.
Intervals with the highest bounds come first: each gives up the document with
its largest share, which is scored, and falls into the parts before and after
it. The search ends when no interval can hold a better document than the worst
one kept. What one block finds raises the bar for a task's next blocks.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.bpe import text_slices
from botsieve.llm.phrases import LOWER
from botsieve.llm.ranking import first_rows
from botsieve.llm.words import byte_set, count_codes, pair_codes, split_words, word_codes
from botsieve.session import job_folder

TERM = byte_set(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
LIMIT = 50
BLOCK = 4096  # documents searched together
AT_ONCE = 512  # intervals opened in one step
RANK_CELLS = 4_000_000  # of the table of one query's posting numbers
QUERY_TERMS = 200_000  # of the queries answered by one pass over the documents


def _query_terms(batches):
    for batch in batches:
        for row in range(len(batch)):
            for data, starts, _ in text_slices(batch.column(1).slice(row, 1)):
                found = split_words(LOWER[data], starts, TERM)[0].unique()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.full(len(found), row))), found.cast(pa.string())], ["item", "term"])


def _postings(terms):
    """Per document, the number of all its terms, and its query terms with their number."""
    def post(batches):
        listed = terms.value
        for batch in batches:
            row = 0
            for data, starts, ends in text_slices(batch.column(1), 4_000_000):
                doc = batch.column(0).slice(row, len(starts))
                row += len(starts)
                words, at = split_words(LOWER[data], starts, TERM)
                text = np.searchsorted(ends, at, "right")
                codes, distinct = word_codes(words)
                term = pc.fill_null(pc.index_in(distinct, value_set=listed), -1).to_numpy()[codes]
                known = np.flatnonzero(term >= 0)
                first, times = count_codes(pair_codes(text[known], term[known]))
                first = known[first]
                offsets = pa.array(np.append(0, np.cumsum(np.bincount(text[first], minlength=len(doc)))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [doc, pa.array(np.bincount(text, minlength=len(doc))), pa.ListArray.from_arrays(offsets, pa.array(term[first], pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(times))], ["doc_id", "length", "terms", "times"])
    return post


class Block:
    """Posting lists of some documents, each with a sparse table of its largest shares."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(batch.column(0).to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        self.ids = batch.column(0).to_numpy()
        term = batch.column(2).flatten().to_numpy().astype(np.int64)
        times = batch.column(3).flatten().to_numpy()
        doc = np.repeat(np.arange(len(batch)), pc.list_value_length(batch.column(2)).to_numpy())
        typical = 100 - 50 + 50 * batch.column(1).to_numpy() * n_docs // n_terms
        share = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * typical[doc]))
        by_term = np.argsort(term, kind="stable")
        self.doc, self.share = doc[by_term], np.append(share[by_term], 0)
        self.start = np.searchsorted(term[by_term], np.arange(len(weights) + 1))
        longest = int(np.diff(self.start).max(initial=1))
        level = np.arange(len(doc) + 1, dtype=np.int32)
        self.best = [level]  # best[k][i]: place of the largest share among 2**k postings from i
        for k in range(max(longest, 1).bit_length() - 1):
            other = np.append(level[1 << k:], np.full(min(1 << k, len(level)), len(doc), np.int32))
            level = np.where(self.share[level] >= self.share[other], level, other)
            self.best.append(level)
        self.best = np.stack(self.best)

    def search(self, terms: np.ndarray, top: tuple[np.ndarray, np.ndarray], limit: int) -> tuple[np.ndarray, np.ndarray]:
        """``top`` (scores and ids, best first) with this block's documents that belong among the first ``limit``."""
        terms = terms[self.start[terms + 1] > self.start[terms]]
        step = RANK_CELLS // max(len(terms), 1) + 1
        for low in range(0, len(self.ids) if len(terms) else 0, step):
            top = self._search(terms, low, min(low + step, len(self.ids)), top, limit)
        return top

    def _search(self, terms, low, high, top, limit):
        # place[t, d]: where the postings of term t for documents from low + d begin.
        place = np.zeros((len(terms), high - low + 1), np.int32)
        for row, t in zip(place, terms):
            docs = self.doc[self.start[t]:self.start[t + 1]]
            begin, end = np.searchsorted(docs, [low, high])
            row[docs[begin:end] - low + 1] = 1
            row[0] = self.start[t] + begin
        np.cumsum(place, axis=1, out=place)

        def bounds(first, last):
            a, b = place[:, first], place[:, last]
            k = np.maximum(np.frexp(b - a)[1] - 1, 0)
            left, right = self.best[k, a], self.best[k, np.maximum(b - (1 << k), 0)]
            most = np.where(self.share[left] >= self.share[right], left, right)
            most[b == a] = len(self.doc)
            share = self.share[most]
            largest = most[share.argmax(axis=0), np.arange(len(first))]
            return share.sum(axis=0), self.doc[np.minimum(largest, len(self.doc) - 1)] - low

        def can_win(bound, first):
            if len(top[0]) < limit:
                return bound > 0
            return (bound > top[0][-1]) | (bound == top[0][-1]) & (bound > 0) & (self.ids[low + first] < top[1][-1])

        first, last = np.array([0]), np.array([high - low])
        bound, split = bounds(first, last)
        while len(first):
            alive = can_win(bound, first)
            first, last, bound, split = first[alive], last[alive], bound[alive], split[alive]
            order = np.argsort(-bound, kind="stable")
            now, later = order[:AT_ONCE], order[AT_ONCE:]
            at = place[:, split[now]]
            score = np.where(place[:, split[now] + 1] > at, self.share[at], 0).sum(axis=0)
            score, ids = np.append(top[0], score), np.append(top[1], self.ids[low + split[now]])
            best = np.lexsort((ids, -score))[:limit]
            top = score[best], ids[best]
            a = np.append(first[now], split[now] + 1)
            b = np.append(split[now], last[now])
            a, b = a[b > a], b[b > a]
            inner, cut = bounds(a, b)
            first, last = np.append(first[later], a), np.append(last[later], b)
            bound, split = np.append(bound[later], inner), np.append(split[later], cut)
        return top


def _search_blocks(queries, weights, n_docs: int, n_terms: int, limit: int):
    def search(batches):
        none = np.empty(0, np.int64), np.empty(0, np.int64)
        tops = [none] * len(queries.value)
        for batch in batches:
            for row in range(0, len(batch), BLOCK):
                block = Block(batch.slice(row, BLOCK), weights.value, n_docs, n_terms)
                tops = [block.search(terms, top, limit) for terms, top in zip(queries.value, tops)]
        found = [len(t[0]) for t in tops]
        if sum(found):
            score, ids = (np.concatenate([t[k] for t in tops]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(tops)), found)), pa.array(ids), pa.array(score)], ["query", "doc_id", "score"])
    return search


def search_documents(docs: DataFrame, queries: DataFrame, limit: int = LIMIT, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text", query_terms: int = QUERY_TERMS) -> DataFrame:
    """The ``limit`` best documents of every query: item_id, rank (from 1), doc_id and score.

    Terms are runs of letters A to Z in either case, digits and all characters
    beyond ASCII. Only documents with a score above 0 are listed; equal scores
    go by the smaller id. Rows of ``queries`` with the same id count as one
    query. A null or empty text has no terms, so it finds nothing and is never
    found. ``doc_id`` is a whole number; rows without one are left out. Queries
    are answered in groups of about ``query_terms`` terms, one pass each.
    """
    spark = docs.sparkSession
    kind = queries.schema[item_id].dataType.simpleString()
    terms = queries.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).mapInArrow(
        _query_terms, f"item {kind}, term string").distinct().checkpoint()
    texts = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    groups = terms.count() // query_terms + 1
    found = [_answer(spark, texts, terms.filter(F.pmod(F.xxhash64("item"), F.lit(groups)) == g), kind, limit) for g in range(groups)]
    return reduce(DataFrame.unionByName, found).withColumnRenamed("item", item_id)


def _answer(spark, texts: DataFrame, terms: DataFrame, kind: str, limit: int) -> DataFrame:
    asked: dict = {}
    for r in terms.collect():
        asked.setdefault(r.item, []).append(r.term)
    words = sorted({t for own in asked.values() for t in own})
    number = {t: i for i, t in enumerate(words)}
    folder = job_folder(spark, "postings")
    texts.mapInArrow(_postings(spark.sparkContext.broadcast(pa.array(words, pa.large_string()))),
                     "doc_id long, length long, terms array<int>, times array<long>").filter("length > 0").write.parquet(folder)
    postings = spark.read.parquet(folder)
    size = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = dict(postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(words))], np.int64)
    share = spark.sparkContext.broadcast
    best = postings.mapInArrow(
        _search_blocks(share([np.array([number[t] for t in own]) for own in asked.values()]), share(weights), size[0], size[1], limit),
        "query long, doc_id long, score long")
    ranked = first_rows(best, "query", [F.desc("score"), F.asc("doc_id")], limit)
    items = spark.createDataFrame(list(enumerate(asked)), f"query long, item {kind}")
    return ranked.join(items, "query").select("item", "rank", "doc_id", "score")
