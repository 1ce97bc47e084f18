"""Language identification by prediction by partial matching.

For each language, a context tree over bytes holds how often each byte followed
each context of up to two bytes. A byte that a context has not seen is coded by
an escape and the next shorter context. After fitting, the counts are frozen
and the tree is written out as one table of code lengths, so the exact code
length of a whole text in every language is a sum of table entries. The
language that codes the text in the fewest bits is the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.llm.bpe import LETTER, code_point_classes, text_slices

ORDER = 2
FIT_DOCUMENTS = 8000
LEAST_DOCUMENTS = 20
UNKNOWN = "und"
BREAK = 32


def folded_bytes() -> np.ndarray:
    """Lower case for ASCII letters, one value for all other ASCII characters."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(c).lower()) if chr(c).isalpha() else BREAK for c in range(128)]
    return table


def grams(data: np.ndarray, starts: np.ndarray, symbols: np.ndarray, size: int) -> np.ndarray:
    """A number for each byte with the ``ORDER`` bytes before it; texts are set apart by breaks."""
    codes = symbols[folded_bytes()[data]].astype(np.int32)
    pad = symbols[BREAK]
    out = codes.copy()
    for back in range(1, ORDER + 1):
        before = np.r_[np.full(back, pad, np.int32), codes[:-back]][:len(codes)]
        for k in range(back):
            at = starts + k
            before[at[at < len(before)]] = pad
        out += before * size**back
    return out


class LanguageModel:
    """Code lengths in bits of every byte after every context, by language."""

    def __init__(self, counts: dict[str, dict[int, int]]):
        """``counts``: for each language, how often each run of ``ORDER + 1`` folded bytes occurs."""
        self.languages = sorted(counts)
        runs = {lang: np.array([*seen.items()], np.int64).reshape(-1, 2) for lang, seen in counts.items()}
        used = {BREAK} | {b for r in runs.values() for k in range(ORDER + 1) for b in np.unique(r[:, 0] >> 8 * k & 255).tolist()}
        # Bytes that no language has seen cost the same in all of them and share a symbol.
        self.size = len(used) + 1
        self.symbols = np.full(256, len(used), np.int32)
        self.symbols[sorted(used)] = np.arange(len(used))
        self.bits = np.empty((self.size**(ORDER + 1), len(self.languages)), np.float32)
        for k, lang in enumerate(self.languages):
            self.bits[:, k] = self.code_lengths(runs[lang])

    def code_lengths(self, runs: np.ndarray) -> np.ndarray:
        number = sum(self.symbols[runs[:, 0] >> 8 * k & 255].astype(np.int64) * self.size**k for k in range(ORDER + 1))
        full = np.bincount(number, runs[:, 1], self.size**(ORDER + 1))
        chance = np.full(self.size, 1 / 256)
        for order in range(ORDER + 1):
            seen = full.reshape(-1, self.size**order, self.size).sum(0)
            total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
            shorter = np.broadcast_to(chance.reshape(-1, self.size), (self.size, max(1, self.size**(order - 1)), self.size)) if order else chance[None]
            shorter = shorter.reshape(-1, self.size)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1)
            chance = np.where(seen > 0, seen / np.maximum(total + kinds, 1), escape * shorter)
        return -np.log2(chance.ravel())

    def score(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, -1 if it has no letter, and its probability."""
        best, chance = np.full(len(starts), -1), np.zeros(len(starts))
        full = np.flatnonzero(ends > starts)
        if not len(full):
            return best, chance
        row = grams(data, starts[full], self.symbols, self.size)
        bits = np.stack([np.add.reduceat(self.bits[:, k][row], starts[full], dtype=np.float64) for k in range(len(self.languages))], 1)
        folded = folded_bytes()[data]
        letters = np.add.reduceat((folded != BREAK) & (folded < 128), starts[full], dtype=np.int64) > 0
        for k in np.flatnonzero(~letters):
            text = data[starts[full[k]]:ends[full[k]]].tobytes().decode("utf-8", "replace")
            letters[k] = any(code_point_classes()[ord(c)] == LETTER for c in set(text))
        likely = np.exp2(np.minimum(bits.min(1, keepdims=True) - bits, 0))
        best[full] = np.where(letters, bits.argmin(1), -1)
        chance[full] = np.where(letters, 1 / likely.sum(1), 0)
        return best, chance


def fit_languages(documents: DataFrame, learn: Column, limit: int = FIT_DOCUMENTS) -> LanguageModel:
    """Fit on about ``limit`` documents that meet ``learn`` and have a text and a ``lang``.

    Rare languages get a larger share of their documents, so every one is
    learned at any table size. Only counts reach the driver.
    """
    sample = documents.filter(learn & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", "doc_id")
    sizes = dict(sample.groupBy("lang").count().collect())
    if not sizes:
        return LanguageModel({})
    share, least = 0.9 * limit / sum(sizes.values()), max(LEAST_DOCUMENTS, limit // (10 * len(sizes)))
    bounds = [F.lit(x) for lang, size in sizes.items() for x in (lang, int(min(1.0, max(share, least / size)) * 2**32))]
    sample = sample.filter(F.pmod(F.xxhash64("lang", "text", "doc_id", F.lit("sample")), F.lit(2**32)) < F.create_map(*bounds)[F.col("lang")])

    def count(batches):
        same = np.arange(256, dtype=np.int32)
        for batch in batches:
            row = 0
            for data, starts, ends in text_slices(batch.column(1)):
                langs = batch.column(0).slice(row, len(starts)).to_pylist()
                row += len(starts)
                if not len(data):
                    continue
                run = grams(data, starts[ends > starts], same, 256)
                names = sorted(set(langs))
                owner = np.repeat([names.index(x) for x in langs], ends - starts)
                for k, name in enumerate(names):
                    seen, times = np.unique(run[owner == k], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(seen), pa.string()), "run": pa.array(seen, pa.int32()), "times": pa.array(times, pa.int64())})

    seen = sample.mapInArrow(count, "lang string, run int, times long").groupBy("lang", "run").agg(F.sum("times").alias("times"))
    counts: dict[str, dict[int, int]] = {}
    for lang, run, times in seen.collect():
        counts.setdefault(lang, {})[run] = times
    return LanguageModel(counts)


def predict_languages(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language among those learned.

    The whole text counts. A text that is null, empty or without any letter is
    ``und`` with score 0, and so is every text if no language was learned.
    Input columns called ``lang_pred`` or ``score`` are replaced; other columns
    and repeated rows stay.
    """
    df = df.drop("lang_pred", "score")
    schema = T.StructType([*df.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            found = [shared.value.score(*part) for part in text_slices(batch.column(batch.schema.get_field_index(text)))] if len(names) > 1 else []
            best = np.concatenate([b for b, _ in found]) if found else np.full(batch.num_rows, -1)
            chance = np.concatenate([c for _, c in found]) if found else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names[best], pa.string()), pa.array(chance)], schema.names)

    return df.mapInArrow(predict, schema)


def document_languages(documents: DataFrame) -> DataFrame:
    """Language of every document; a fifth of them, by a checksum of the id, is held out of the fit."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_languages(documents, ~held_out)
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    return predict_languages(rows, model).select("doc_id", "held_out", "lang_pred", "score")
