"""Words of many texts at once, as Arrow arrays over the texts' UTF-8 bytes."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa


def byte_set(pattern: bytes) -> np.ndarray:
    """For every byte value, whether it matches the regular expression ``pattern``."""
    return np.array([re.fullmatch(pattern, bytes([b]), re.DOTALL) is not None for b in range(256)])


def split_words(data: np.ndarray, text_starts: np.ndarray, inside: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Every longest run of bytes that ``inside`` marks, and where it starts.

    ``data`` holds texts end to end; a run never crosses from one text to the next.
    """
    kept = inside[data]
    first = kept.copy()
    first[1:] &= ~kept[:-1]
    own = text_starts[text_starts < len(data)]
    first[own] = kept[own]
    at = np.flatnonzero(first)
    offsets = np.append((np.cumsum(kept) - kept)[at], kept.sum()).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data[kept])])
    return words, at


def word_codes(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each word, equal for equal words only, and the distinct words by number."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


def pair_codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair, equal for equal pairs only; both sides are below 2**31."""
    return pd.factorize(left.astype(np.int64) << 32 | right)[0]


def text_sums(marked: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of marked bytes in each text."""
    before = np.append(0, np.cumsum(marked))
    return before[ends] - before[starts]


def count_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each number from ``word_codes`` or ``pair_codes`` stands first, and how often it occurs."""
    seen = np.maximum.accumulate(np.append(-1, codes))[:-1]
    return np.flatnonzero(codes > seen), np.bincount(codes)
