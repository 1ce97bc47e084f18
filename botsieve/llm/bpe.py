"""Byte-pair encoding and decoding in batched numpy merge rounds.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE model. Ids
equal those the library gives with ``add_special_tokens=False``: text is split
into words by the byte-level rule, added tokens such as ``<|endoftext|>`` keep
their own id, and each word is merged by rank.

A task encodes many texts at once. Words are found with array operations over
the UTF-8 bytes, each distinct word is merged once, and its ids are copied to
every place where the word stands. The merge rounds hold the symbols of all
distinct words in one flat array; each round looks up changed pairs by binary
search over the sorted pair keys and merges the lowest-ranked pair of every
word.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.llm.words import word_codes

SPACE, LETTER, NUMBER, OTHER = range(4)
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NO_RANK = np.iinfo(np.int32).max
CHUNK_BYTES = 1_000_000
# Most words and bytes (of words and their ids) that a process remembers.
MAX_KNOWN_WORDS = 300_000
MAX_KNOWN_BYTES = 16_000_000


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@functools.cache
def code_point_classes() -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every Unicode code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every span, in order."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return np.arange(total, dtype=np.int64) + shift


def segment_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each of the adjoining, non-empty segments of ``data``."""
    with np.errstate(over="ignore"):
        place = np.arange(len(data), dtype=np.int64) - np.repeat(starts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64))
        mixed = byte_values()[data] * powers[place]
        return np.add.reduceat(mixed, starts) ^ (lengths.astype(np.uint64) << np.uint64(48))


@functools.cache
def byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Vocabulary:
    """Merge rules, added tokens and the bytes of every id of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        pieces = {i: bytes(alphabet[c] for c in token) for token, i in ids.items() if i not in self.added.values()}
        pieces |= {i: token for token, i in self.added.items()}
        self.pieces = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.byte_ids = np.array([ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])], np.int32)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([ids[m[k]] for m in merges], np.int64) for k in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.forget()

    def forget(self) -> None:
        """Empty the store of words merged so far."""
        self.known: dict[bytes, int] = {}
        self.known_bytes = 0
        self.known_start, self.known_length = np.empty(0, np.int64), np.empty(0, np.int64)
        self.known_ids = np.empty(0, np.int32)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for each word; ``data`` holds the words' bytes end to end."""
        done_ids, done_words = [], []
        symbols, word = self.byte_ids[data], np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(symbols), NO_RANK, np.int32)  # of the pair that starts at each symbol
        inner = np.flatnonzero(word[1:] == word[:-1])
        rank[inner] = self.pair_ranks(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            size = np.diff(np.r_[first, len(word)])
            least = np.minimum.reduceat(rank, first)
            if (over := least == NO_RANK).any():
                out = np.repeat(over, size)
                done_ids.append(symbols[out])
                done_words.append(word[out])
                symbols, word, rank = symbols[~out], word[~out], rank[~out]
                least, size = least[~over], size[~over]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(least, size))
            # In a run of overlapping equal pairs, every second one merges.
            fresh = np.r_[True, (at[1:] != at[:-1] + 1)]
            at = at[(np.arange(len(at)) - np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            touched = np.r_[at, at[at > 0] - 1]
            rank[touched] = NO_RANK
            touched = touched[touched < len(word) - 1]
            touched = touched[word[touched] == word[touched + 1]]
            rank[touched] = self.pair_ranks(symbols[touched], symbols[touched + 1])
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def word_starts(self, data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
        """Where words start in the joined bytes of texts, and the ids of added tokens by position."""
        n, raw = len(data), data.tobytes()
        hard = np.zeros(n + 1, bool)
        hard[text_starts] = hard[n] = True
        special: dict[int, int] = {}
        if self.added:
            for m in re.finditer(b"|".join(re.escape(t) for t in sorted(self.added, key=len, reverse=True)), raw):
                if not hard[m.start() + 1:m.end()].any():
                    special[m.start()] = self.added[m[0]]
        kind = code_point_classes()[data]
        lead = np.flatnonzero(data >= 0xC0)
        if len(lead):
            size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
            point = data[lead].astype(np.int64) & (0x7F >> size)
            for k in range(1, 4):
                more = size > k
                point[more] = point[more] << 6 | data[lead[more] + k] & 0x3F
            kinds = code_point_classes()[point]
            for k in range(4):
                more = size > k
                kind[lead[more] + k] = kinds[more]
        for start, i in special.items():
            end = start + len(self.pieces[i])
            kind[start:end] = OTHER
            hard[start] = hard[end] = True
        first = hard[:n].copy()
        first[1:] |= kind[1:] != kind[:-1]
        run = np.flatnonzero(first)
        end = np.r_[run[1:], n]
        # The last white-space character before a word stands alone or, if it is a blank, opens the word.
        blank = np.flatnonzero((kind[run] == SPACE) & ~hard[end])
        last, follows = end[blank] - 1, end[blank]
        for _ in range(3):
            last = last - ((data[last] & 0xC0) == 0x80)
        first[last] = True
        first[follows[data[last] == 32]] = False
        # 's 't 'm 'd 're 've 'll are words of their own where a word starts with the apostrophe.
        mark = np.flatnonzero((data[run] == 39) & (end - run == 1) & first[run] & ~hard[end])
        mark = mark[kind[run[mark] + 1] == LETTER] if len(mark) else mark
        if len(mark):
            a = run[mark] + 1
            room = end[mark + 1] - a
            b = data[np.minimum(a + 1, n - 1)]
            short = np.isin(data[a], list(b"stmd"))
            long = (room > 1) & (((data[a] == 114) | (data[a] == 118)) & (b == 101) | (data[a] == 108) & (b == 108))
            for cut, size in ((short, 1), (long, 2)):
                first[a[cut]] = False
                after = a[cut & (room > size)] + size
                first[after] = True
        return np.flatnonzero(first), special

    def encode(self, data: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts that lie end to end in ``data``, and the number of each text's ids."""
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(text_starts), np.int64)
        starts, special = self.word_starts(data, text_starts[text_ends > text_starts])
        lengths = np.diff(np.r_[starts, len(data)])
        offsets = np.append(starts, len(data)).astype(np.int64)
        codes, words = word_codes(pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]))
        names = words.to_pylist()
        at = np.fromiter((self.known.get(w, -1) for w in names), np.int64, len(names))
        new = np.flatnonzero(at < 0)
        if len(new):
            fresh = [names[k] for k in new]
            ids, counts = self.merge(np.frombuffer(b"".join(fresh), np.uint8), np.fromiter(map(len, fresh), np.int64, len(fresh)))
            size = sum(map(len, fresh)) + ids.nbytes
            if self.known and (len(self.known) + len(new) > MAX_KNOWN_WORDS or self.known_bytes + size > MAX_KNOWN_BYTES):
                self.forget()
                return self.encode(data, text_starts, text_ends)
            at[new] = len(self.known) + np.arange(len(new))
            self.known.update(zip(fresh, at[new].tolist()))
            self.known_bytes += size
            self.known_start = np.append(self.known_start, len(self.known_ids) + np.cumsum(counts) - counts)
            self.known_length = np.append(self.known_length, counts)
            self.known_ids = np.append(self.known_ids, ids)
        counts = self.known_length[at][codes]
        ids = self.known_ids[spans(self.known_start[at][codes], counts)]
        before = np.r_[0, np.cumsum(counts)]
        if special:
            place = np.searchsorted(starts, np.fromiter(special, np.int64))
            keep = np.ones(len(ids), bool)
            for p, i in zip(place, special.values()):
                ids[before[p]] = i
                keep[before[p] + 1:before[p + 1]] = False
                counts[p] = 1
            ids, before = ids[keep], np.r_[0, np.cumsum(counts)]
        bound = before[np.searchsorted(starts, np.c_[text_starts, text_ends])]
        return ids, bound[:, 1] - bound[:, 0]


@functools.lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once in each Python process."""
    return Vocabulary(path)


def text_slices(column: pa.Array, most_bytes: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of a string column's texts, some megabytes at a time, with where each text starts and ends.

    A text is never cut, and a null counts as an empty text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        own = offsets[row:end + 1]
        yield data[own[0]:own[-1]], own[:-1] - own[0], own[1:] - own[0]
        row = end


def encode_texts(df: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the column ``ids`` (array of int) with the ids of the whole ``text``.

    A null or empty text gives an empty array. Other columns stay as they are;
    one that is already called ``ids`` is replaced. ``path`` is the vocabulary
    file, which every worker must be able to read.
    """
    kept = [c for c in df.columns if c != ids]
    schema = T.StructType([*(df.schema[c] for c in kept), T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def encode(batches):
        vocab = vocabulary(path)
        for batch in batches:
            row = 0
            for data, starts, ends in text_slices(batch.column(batch.schema.get_field_index(text))):
                tokens, counts = vocab.encode(data, starts, ends)
                part = batch.slice(row, len(starts))
                row += len(starts)
                lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(tokens, pa.int32()))
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(c)) for c in kept), lists], [*kept, ids])

    return df.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, path: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` with the text of each array of ids, special tokens included.

    Bytes that are no valid UTF-8 become U+FFFD. A null array gives null.
    """
    @F.pandas_udf(T.StringType())
    def decode(arrays: pd.Series) -> pd.Series:
        pieces = vocabulary(path).pieces
        return arrays.map(lambda a: None if a is None else b"".join(map(pieces.__getitem__, a.tolist())).decode("utf-8", "replace"))

    return df.withColumn(text, decode(ids))


def encoded_digests(documents: DataFrame, path: str) -> DataFrame:
    """Number of ids, digest of the ids and digest of the text decoded from them, for each document."""
    tokens = decode_ids(encode_texts(documents.select("doc_id", "text"), path).drop("text"), path)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )
