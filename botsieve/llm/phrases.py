"""Collocations: phrases of two to four words that stand together more than their parts suggest.

Counting goes by length. A phrase can only be frequent if all its parts are,
so tasks look at the text through a trie of the frequent phrases one word
shorter: all text positions go down the trie together, level by level, and two
neighbouring positions that both arrive form a candidate. Each task counts its
candidates by their pair of places in the trie, and Spark sums the tasks.

Texts are read twice, to count words and to write them as numbers; the longer
phrases are counted on the numbers. The broadcast word list and tries are
checked for size first. Without a trie, all phrases of frequent words are
candidates; without a word list, all phrases are, and Spark groups them as
text. Either way the counts are the same.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botsieve.llm.bpe import text_slices
from botsieve.llm.ranking import first_rows
from botsieve.llm.tries import BITS, DIGITS, LARGEST, DoubleArrayTrie
from botsieve.llm.words import byte_set, count_codes, pair_codes, split_words, word_codes
from botsieve.session import checkpoint_root, job_folder

WORD = byte_set(rb"[^\x20\x09.,;:!?\x0A-\x0D]")
BREAK = byte_set(rb"[.,;:!?\x0A-\x0D]")
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

LONGEST = 4
LEAST = 30
CONTAINED_PERCENT = 80
REPORTED = 2000
SLICE_BYTES = 4_000_000
SLICE_NUMBERS = 1_000_000
OUTPUT_ROWS = 50_000
# Limits of what is broadcast: the words and their bytes, the languages, and the phrases of one trie.
MAX_WORDS = LARGEST
MAX_LANGS = 10_000
MAX_WORD_BYTES = 32_000_000
MAX_PHRASES = 1_000_000


def _slices(batch: pa.RecordBatch):
    """The groups (Arrow dictionary), words, and flags of the words that open a piece, for some texts at a time."""
    row = 0
    for data, starts, ends in text_slices(batch.column(1), SLICE_BYTES):
        group = batch.column(0).slice(row, len(starts)).dictionary_encode()
        row += len(starts)
        words, at = split_words(LOWER[data], starts, WORD)
        text = np.searchsorted(ends, at, "right")
        piece = np.cumsum(BREAK[data])[at]
        opens = np.ones(len(at), bool)
        opens[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
        yield group, words, text, opens


def _in_parts(batch: pa.RecordBatch):
    """The batch a bounded number of rows at a time, so that neither side holds much of it twice."""
    return (batch.slice(row, OUTPUT_ROWS) for row in range(0, len(batch), OUTPUT_ROWS))


def _count_words(batches):
    for batch in batches:
        for group, words, text, _ in _slices(batch):
            owner = group.indices.to_numpy().astype(np.int64)[text]
            codes, distinct = word_codes(words)
            order = pc.sort_indices(distinct).to_numpy()  # like words next to each other compress well
            codes, distinct = np.argsort(order)[codes], distinct.take(pa.array(order))
            pair, times = np.unique(owner << 32 | codes, return_counts=True)
            totals = np.bincount(owner, minlength=len(group.dictionary))
            names = pa.concat_arrays([group.dictionary.take(pa.array(pair >> 32)), group.dictionary])
            found = pa.concat_arrays([distinct.take(pa.array(pair & 0xFFFFFFFF)), pa.nulls(len(totals), pa.large_string())])
            yield from _in_parts(pa.RecordBatch.from_arrays(
                [names, found.cast(pa.string()), pa.array(np.append(times, totals))], ["lang", "phrase", "n"]))


def _number_words(words, langs):
    """Languages and texts as numbers; 0 stands for a word that is not listed and for every break."""
    def number(batches):
        listed = words.value
        for batch in batches:
            for group, found, text, opens in _slices(batch):
                codes, distinct = word_codes(found)
                known = pc.fill_null(pc.index_in(distinct, value_set=listed), -1).to_numpy().astype(np.int32) + 1
                numbers = np.zeros(len(codes) + int(opens.sum()), np.int32)
                numbers[np.arange(len(codes)) + np.cumsum(opens)] = known[codes]
                size = np.bincount(text, minlength=len(group)) + np.bincount(text, opens, minlength=len(group)).astype(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(numbers))
                yield pa.RecordBatch.from_arrays([pc.index_in(group.cast(pa.string()), value_set=langs.value), lists], ["lang", "numbers"])
    return number


def _count_phrases(size: int, trie):
    """Count phrases of ``size`` words whose first and last words but one are both frequent phrases."""
    def slices(batches):
        for batch in batches:
            before = np.append(0, np.cumsum(pc.list_value_length(batch.column(1)).to_numpy()))
            row = 0
            while row < len(batch):
                end = max(row + 1, int(np.searchsorted(before, before[row] + SLICE_NUMBERS, "right")) - 1)
                yield batch.slice(row, end - row)
                row = end

    def count(batches):
        for batch in slices(batches):
            group = batch.column(0).dictionary_encode()
            lists = batch.column(1)
            numbers = lists.flatten().to_numpy()
            owner = np.repeat(group.indices.to_numpy().astype(np.int64), pc.list_value_length(lists).to_numpy())
            if trie is None or size == 2:
                part, alive = numbers.astype(np.int64), numbers > 0
                for k in range(1, size - 1):
                    alive = alive[:-1] & (numbers[k:] > 0)
                    part = pair_codes(part[:-1], numbers[k:])
                part = np.where(alive, part, -1)
            else:
                part = trie.value.find(numbers)
            at = np.flatnonzero((part[:-1] >= 0) & (part[1:] >= 0))
            first, times = count_codes(pair_codes(owner[at], pair_codes(part[at], part[at + 1])))
            # Neighbours in order have numbers in common, which shuffles compress.
            order = np.lexsort((part[at[first] + 1], part[at[first]], owner[at[first]]))
            at, times = at[first[order]], times[order]
            yield from _in_parts(pa.RecordBatch.from_arrays(
                [group.dictionary.take(pa.array(owner[at])), *(pa.array(numbers[at + k]) for k in range(size)), pa.array(times)],
                ["lang", *(f"w{k}" for k in range(size)), "n"]))
    return count


def _phrase_texts(words, langs, size: int):
    def spell(batches):
        for batch in batches:
            parts = [words.value.take(pc.subtract(batch.column(k + 1), 1)) for k in range(size)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string()))
            yield pa.RecordBatch.from_arrays([langs.value.take(batch.column(0)), phrase.cast(pa.string()), batch.column(size + 1)], ["lang", "phrase", "n"])
    return spell


def _group_phrases(texts: DataFrame, least: int) -> DataFrame:
    """Frequent phrases of two words and more, grouped as text."""
    capitals = "".join(map(chr, range(65, 91)))
    piece = texts.select("lang", F.explode(F.split(F.translate("text", capitals, capitals.lower()), r"[.,;:!?\x0A-\x0D]")).alias("piece"))
    words = piece.select("lang", F.filter(F.split("piece", r"[\x20\x09]+"), lambda w: w != "").alias("words"))
    sizes = words.select("*", F.explode(F.sequence(F.lit(2), F.lit(LONGEST))).alias("size")).filter(F.size("words") >= F.col("size"))
    phrases = sizes.select("lang", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
        lambda i: F.array_join(F.slice("words", i, F.col("size")), " "))).alias("phrase"))
    return phrases.groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def frequent_phrases(df: DataFrame, least: int = LEAST, text: str = "text", lang: str = "lang",
                     max_words: int = MAX_WORDS, max_phrases: int = MAX_PHRASES) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``LONGEST`` words that occur ``least`` times in a language.

    A row without a phrase has the number of all words of the language. Texts
    are lower-cased (A to Z); white space other than blanks and tabs, and
    ``.,;:!?``, end a piece, and phrases lie within pieces. Occurrences may
    overlap. A null language counts as ``und``; a null text has no words.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    texts = df.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    counted = "lang string, phrase string, n long"
    words = texts.mapInArrow(_count_words, counted).groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(
        F.col("phrase").isNull() | (F.col("n") >= least)).checkpoint()
    listed, totals = words.filter(F.col("phrase").isNotNull()).select("phrase").distinct(), words.filter(F.col("phrase").isNull())
    extent = listed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("phrase")), F.lit(0))).first()
    if extent[0] > max_words or extent[1] > MAX_WORD_BYTES or totals.count() > MAX_LANGS:
        return words.unionByName(_group_phrases(texts, least))
    langs = spark.sparkContext.broadcast(pa.array(sorted(r.lang for r in totals.collect()), pa.string()))
    known = spark.sparkContext.broadcast(pa.array(sorted(r.phrase for r in listed.collect()), pa.large_string()))
    folder = job_folder(spark, "phrases")
    texts.mapInArrow(_number_words(known, langs), "lang int, numbers array<int>").write.option("compression", "zstd").parquet(folder)
    numbered, found, trie = spark.read.parquet(folder), words, None
    for size in range(2, LONGEST + 1):
        columns = [f"w{k}" for k in range(size)]
        schema = ", ".join(["lang int", *(f"{c} int" for c in columns), "n long"])
        counted_here = numbered.mapInArrow(_count_phrases(size, trie), schema)
        phrases = _sum_packed(counted_here, ["lang", *columns]).filter(F.col("n") >= least).checkpoint()
        found = found.unionByName(phrases.mapInArrow(_phrase_texts(known, langs, size), counted))
        if size < LONGEST:
            parts = phrases.select(*columns).distinct()
            small = parts.count() <= max_phrases
            trie = spark.sparkContext.broadcast(DoubleArrayTrie(_rows(parts, size))) if small else None
    return found


def _sum_packed(df: DataFrame, numbers: list[str]) -> DataFrame:
    """Sum ``n`` by columns of numbers up to ``LARGEST``, which are shuffled three to a long."""
    shift = BITS * DIGITS
    parts = [numbers[k:k + 3] for k in range(0, len(numbers), 3)]
    pack = lambda part: reduce(lambda a, b: F.shiftleft(a, shift).bitwiseOR(b), [F.col(c).cast("long") for c in part])
    summed = df.groupBy(*(pack(part).alias(f"p{k}") for k, part in enumerate(parts))).agg(F.sum("n").alias("n"))
    unpack = lambda k, place: F.shiftright(f"p{k}", shift * place).bitwiseAND(F.lit(LARGEST)).cast("int")
    return summed.select(*(unpack(k, len(part) - 1 - i).alias(c) for k, part in enumerate(parts) for i, c in enumerate(part)), "n")


def _rows(df: DataFrame, width: int) -> np.ndarray:
    table = df.toArrow()
    return np.stack([c.to_numpy() for c in table.columns], axis=1) if len(table) else np.empty((0, width), np.int32)


def collocations(df: DataFrame, least: int = LEAST, limit: int = REPORTED, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``limit`` strongest phrases of every language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    and ``n`` all words of the language. The score is ``2000000 * a / (l + r)``,
    rounded down: a million where the parts never stand apart. A phrase is left
    out if a longer one covers 80 per cent of its occurrences. Equal scores are
    ordered by ``a``, then by the phrase. An empty table gives no rows.
    """
    checkpoint_root(df.sparkSession)
    found = frequent_phrases(df, least, text, lang).checkpoint()
    totals = found.filter(F.col("phrase").isNull()).select("lang", F.col("n").alias("total"))
    counts = found.filter(F.col("phrase").isNotNull())
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).withColumn("size", F.size("words")).filter("size > 1")

    inner = phrases.filter("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("part_size"))
    inner = inner.select("lang", "a", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("size") - F.col("part_size") + 1), lambda i: part(i, F.col("part_size")))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("a").alias("covered"))

    wide = lambda c: F.col(c).cast("decimal(20,0)")
    kept = phrases.join(covered, ["lang", "phrase"], "left").filter(
        F.col("covered").isNull() | (100 * wide("covered") < CONTAINED_PERCENT * wide("a")))
    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", part(1, F.col("cut")).alias("first"), part(F.col("cut") + 1, F.size("words")).alias("rest"))
    for side, column in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(column)), ["lang", side])
    score = F.expr("2000000 * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = first_rows(scored.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"), "lang", order, limit)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
