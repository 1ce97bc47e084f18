"""Quality rules on how well a public vocabulary fits a text.

A tokeniser's vocabulary knows the common pieces of ordinary prose. Shouted
words, symbol noise and garbled encodings break into more and shorter pieces,
some down to single bytes, and repetition uses few different pieces. Three
measures show this: characters per token, the share of byte-fallback tokens,
and the entropy of a text's tokens in bits.

What is usual differs between languages and with a text's length, so every
language has a band of accepted values for each octave of token counts. The
bands come from the quartiles of all documents, so noise must be rarer than one
document in four. A band that rests on few documents leans on the band of all
languages together: that one counts as much as ``POOL`` documents.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.llm.bpe import spans, text_slices
from botsieve.llm.words import byte_set, count_codes, pair_codes, split_words, text_sums, word_codes
from botsieve.session import checkpoint_root

WORD = byte_set(rb"[^\x20\x09-\x0D]")
LINE = byte_set(rb"[^\n]")
SYMBOL = byte_set(rb"[#*$%&|<>]")
CHARACTER = byte_set(rb"[^\x80-\xBF]")  # the first byte of every code point
SLICE_BYTES = 4_000_000

MIN_WORDS = 50
REPEATED_PERCENT = 50
POOL = 50
# A value is rejected when it lies further outside the quartiles than this many times their distance.
FENCE = 2.5
# The least distance between quartiles that counts, so that a uniform corpus rejects no slight deviation.
LEAST_SPREAD = {"chars_per_token": 0.04, "byte_share": 0.02, "token_entropy": 0.1}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]


def default_model() -> str:
    """The vocabulary with byte fallback in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@functools.lru_cache(maxsize=2)
def model(path: str):
    """The tokeniser of a file and which of its ids stand for single bytes, loaded once in each process."""
    from sentencepiece import SentencePieceProcessor

    tokenizer = SentencePieceProcessor(model_file=path)
    return tokenizer, np.array([tokenizer.is_byte(i) for i in range(tokenizer.vocab_size())])


def text_measures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, path: str) -> dict[str, np.ndarray]:
    """Counts and measures of texts that lie end to end in ``data``."""
    n = len(starts)
    words, at = split_words(data, starts, WORD)
    codes, distinct = word_codes(words)
    text = np.searchsorted(ends, at, "right")
    out = {
        "n_words": np.bincount(text, minlength=n),
        "word_chars": text_sums(WORD[data] & CHARACTER[data], starts, ends),
        "n_symbols": text_sums(SYMBOL[data], starts, ends),
    }

    lines, line_at = split_words(data, starts, LINE)
    line_text = np.searchsorted(ends, line_at, "right")
    has_word = np.diff(np.append(np.searchsorted(at, line_at), len(at))) > 0
    line = pair_codes(line_text, word_codes(lines)[0])[has_word]
    out["n_dup_lines"] = np.bincount(line_text[has_word], pd.Series(line).duplicated(), minlength=n)

    window = np.flatnonzero(text[2:] == text[:-2])
    triple = pair_codes(pair_codes(codes[window], codes[window + 1]), codes[window + 2])
    triple = pair_codes(text[window], triple)
    again = window[np.bincount(triple, minlength=1)[triple] > 1]
    repeated = np.zeros(len(at), bool)
    for k in range(3):
        repeated[again + k] = True
    out["n_repeat_words"] = np.bincount(text, repeated, minlength=n)

    tokenizer, is_byte = model(path)
    pieces = tokenizer.encode(distinct.to_pylist(), num_threads=1)
    size = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter((i for ids in pieces for i in ids), np.int64, int(size.sum()))
    tokens = flat[spans((np.cumsum(size) - size)[codes], size[codes])]
    token_text = np.repeat(text, size[codes])
    total = np.bincount(token_text, minlength=n)
    pair = pair_codes(token_text, tokens)
    first, times = count_codes(pair)
    some = np.maximum(total, 1)
    out["n_tokens"] = total
    out["chars_per_token"] = out["word_chars"] / some
    out["byte_share"] = np.bincount(token_text, is_byte[tokens], minlength=n) / some
    out["token_entropy"] = np.log2(some) - np.bincount(token_text[first], times * np.log2(np.maximum(times, 1)), minlength=n) / some
    return out


def measure_texts(df: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add the columns ``COUNTS`` (long) and ``MEASURES`` (double) of every whole text.

    A null, empty or blank text has 0 everywhere. Words are runs of anything
    but white space. Input columns with one of these names are replaced.
    """
    names = [*COUNTS, *MEASURES]
    kept = [c for c in df.columns if c not in names]
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(c, T.LongType()) for c in COUNTS),
                           *(T.StructField(c, T.DoubleType()) for c in MEASURES)])

    def measure(batches):
        for batch in batches:
            row = 0
            for data, starts, ends in text_slices(batch.column(batch.schema.get_field_index(text)), SLICE_BYTES):
                part = batch.slice(row, len(starts))
                row += len(starts)
                found = text_measures(data, starts, ends, path)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(part.schema.get_field_index(c)) for c in kept),
                     *(pa.array(found[c].astype(np.int64)) for c in COUNTS), *(pa.array(found[c]) for c in MEASURES)],
                    [*kept, *names])

    return df.mapInArrow(measure, schema)


def _quartiles(measured: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    quarters = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(f"{prefix}_{m}") for m in MEASURES]
    return measured.groupBy(*keys).agg(F.count(F.lit(1)).alias(f"{prefix}_n"), *quarters)


def judge_texts(df: DataFrame, path: str, text: str = "text", lang: str = "lang") -> DataFrame:
    """The columns of ``measure_texts`` without ``text``, with ``base_failed`` and ``kept`` (boolean).

    ``base_failed`` marks texts of fewer than 50 words, and those where over
    half of the words stand in a three-word sequence that the text repeats.
    ``kept`` is false for these and for texts outside a band of their language.
    A null language counts as one of its own. Empty texts fail.
    """
    checkpoint_root(df.sparkSession)
    measured = measure_texts(df, path, text).drop(text).withColumn(
        "_octave", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")).withColumn(
        "_lang", F.coalesce(F.col(lang), F.lit(""))).checkpoint()
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("base_failed", base_failed)
    sound = judged.filter(~F.col("base_failed"))
    own, pool = _quartiles(sound, ["_lang", "_octave"], "_own"), _quartiles(sound, ["_octave"], "_all")
    fits = F.lit(True)
    for m in MEASURES:
        low, high = ((F.col(f"_own_{m}")[k] * F.col("_own_n") + F.col(f"_all_{m}")[k] * POOL) / (F.col("_own_n") + POOL)
                     for k in (0, 1))
        room = FENCE * F.greatest(high - low, F.lit(LEAST_SPREAD[m]))
        fits &= (F.lit(True) if m == "byte_share" else F.col(m) >= low - room)
        fits &= (F.lit(True) if m == "token_entropy" else F.col(m) <= high + room)
    joined = judged.join(own.join(pool, "_octave"), ["_lang", "_octave"], "left")
    kept = ~F.col("base_failed") & F.coalesce(fits, F.lit(True))
    return joined.select(*[c for c in judged.columns if c not in ("_lang", "_octave")], kept.alias("kept"))


def document_verdicts(documents: DataFrame, path: str) -> DataFrame:
    """Counts, measures and verdict of every document."""
    judged = judge_texts(documents.select("doc_id", "text", "lang"), path)
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", *MEASURES)
