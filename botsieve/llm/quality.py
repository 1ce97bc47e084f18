"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Its score depends on measures of its own bytes and
of the lines next to it, and neighbouring lines tend to agree. Forward-backward
passes give each line's probability of being good; the mean over a document,
weighted by line length, is mapped to the probability that the document is
labelled as good.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.llm.bpe import segment_hashes, text_slices
from botsieve.llm.sampling import bounded_sample
from botsieve.operators.joins import broadcast_if_small

FIT_DOCUMENTS = 6000
ACCEPT = 0.7
NEWLINE, BLANK = 10, 32
# Bounds that cut each measure of a line into bands.
BANDS = {
    "upper": [0.02, 0.06, 0.15, 0.4], "digit": [0.005, 0.03, 0.15], "mark": [0.02, 0.05, 0.1, 0.2], "symbol": [0.003, 0.02, 0.06, 0.15],
    "repeat": [0.02, 0.08, 0.2, 0.5], "word": [3, 4.5, 6, 8, 11], "length": [20, 60, 150, 400, 1200],
}


def byte_kinds() -> np.ndarray:
    """0 other, 1 upper case, 2 digit, 3 punctuation of prose, 4 further ASCII symbols."""
    kinds = np.zeros(256, np.int64)
    for c in range(33, 127):
        x = chr(c)
        kinds[c] = 0 if x.islower() else 1 if x.isupper() else 2 if x.isdigit() else 3 if x in ".,;:!?'\"()-" else 4
    return kinds


def line_measures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bands (one 0/1 column each) and length of each line that is not empty, and each text's number of lines."""
    if not len(data):
        return np.zeros((0, width())), np.zeros(0), np.zeros(len(starts), np.int64)
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = cut[np.flatnonzero(data == NEWLINE) + 1] = True
    first = np.flatnonzero(cut[:-1])
    size = np.diff(np.r_[first, len(data)])
    lines = np.repeat(np.arange(len(first)), size)
    kinds = np.bincount(lines * 5 + byte_kinds()[data], minlength=5 * len(first)).reshape(-1, 5)
    gap = (data == BLANK) | (data == NEWLINE)
    cut[:-1][1:] |= gap[1:] != gap[:-1]
    words = np.flatnonzero(cut[:-1])
    hashes = segment_hashes(data, words, np.diff(np.r_[words, len(data)]))
    real = ~gap[words]
    hashes, owner = hashes[real], lines[words[real]]
    count = np.bincount(owner, minlength=len(first))
    same = np.bincount(owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(first))
    letters = np.maximum(size - np.bincount(lines[gap], minlength=len(first)), 1)
    values = np.stack([*(kinds[:, k] / letters for k in (1, 2, 3, 4)), same / np.maximum(count, 1), letters / np.maximum(count, 1), size], 1)
    full = count > 0
    bands = np.concatenate([(np.searchsorted(b, values[:, k], "right")[:, None] == np.arange(len(b) + 1)) for k, b in enumerate(BANDS.values())], 1)
    text = np.searchsorted(starts, first[full], "right") - 1
    return bands[full].astype(np.float64), size[full].astype(np.float64), np.bincount(text, minlength=len(starts))


def width() -> int:
    return sum(len(b) + 1 for b in BANDS.values())


def with_neighbours(bands: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each line's bands with those of the line before and after it in the same text, and a constant."""
    last = np.cumsum(counts[counts > 0])
    before, after = np.roll(bands, 1, 0), np.roll(bands, -1, 0)
    before[np.r_[0, last[:-1]][:len(last)]] = 0
    after[last - 1] = 0
    return np.concatenate([bands, before, after, np.ones((len(bands), 1))], 1)


def chain_marginals(emission: np.ndarray, move: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) of every line and the expected number of moves between labels.

    ``emission`` is the log-odds of good from the line's features; ``move[a, b]``
    the score of label b after a. All texts step forward together.
    """
    counts = counts[counts > 0]
    order = np.argsort(-counts, kind="stable")
    first, size = (np.cumsum(counts) - counts)[order], counts[order]
    local = np.stack([np.ones(len(emission)), np.exp(np.clip(emission, -30, 30))], 1)
    ahead, back, step = np.empty_like(local), np.ones_like(local), np.exp(move)
    longest = int(size.max(initial=0))
    active = [int(np.searchsorted(-size, -t, "left")) for t in range(longest)]
    for t, n in enumerate(active):
        at = first[:n] + t
        value = local[at] * (ahead[at - 1] @ step if t else 1)
        ahead[at] = value / value.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(longest - 1, 0, -1):
        at = first[:active[t]] + t
        onward = local[at] * back[at]
        value = onward @ step.T
        back[at - 1] = value / value.sum(1, keepdims=True)
        joint = ahead[at - 1][:, :, None] * step * onward[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


class LineField:
    """Weights of the field and the map from a document's share of good lines to its score."""

    def __init__(self) -> None:
        self.weights, self.move = np.zeros(3 * width() + 1), np.zeros((2, 2))
        self.slope, self.offset, self.empty = 0.0, 0.0, 0.5
        self.fitted = False  # true once it has seen good and bad texts

    def good_share(self, bands: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted mean probability of good lines; nan for texts without lines."""
        share = np.full(len(counts), np.nan)
        if len(bands):
            good, _ = chain_marginals(with_neighbours(bands, counts) @ self.weights, self.move, counts)
            text = np.repeat(np.arange(len(counts)), counts)
            total = np.bincount(text, lengths, len(counts))
            share[total > 0] = (np.bincount(text, good * lengths, len(counts)) / np.maximum(total, 1))[total > 0]
        return share

    def score(self, bands: np.ndarray, lengths: np.ndarray, counts: np.ndarray) -> np.ndarray:
        share = self.good_share(bands, lengths, counts)
        return np.where(np.isnan(share), self.empty, 1 / (1 + np.exp(-np.clip(self.slope * np.nan_to_num(share) + self.offset, -500, 500))))

    def fit_lines(self, features: np.ndarray, labels: np.ndarray, counts: np.ndarray, steps: int = 150) -> None:
        """Raise the likelihood of the line labels, by gradient steps of adapted size."""
        text = np.repeat(np.arange(len(counts)), counts)
        inside = text[1:] == text[:-1]
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[:-1][inside], labels[1:][inside]), 1)
        theta = np.r_[self.weights, self.move.ravel()]
        mean, square = np.zeros_like(theta), np.zeros_like(theta)
        for k in range(1, steps + 1):
            good, pairs = chain_marginals(features @ theta[:-4], theta[-4:].reshape(2, 2), counts)
            slope = np.r_[features.T @ (labels - good), (seen - pairs).ravel()] / len(labels) - 1e-4 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta = theta + 0.1 * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
        self.weights, self.move = theta[:-4], theta[-4:].reshape(2, 2)

    def fit(self, bands: np.ndarray, lengths: np.ndarray, counts: np.ndarray, quality: np.ndarray) -> LineField:
        """Fit to documents labelled 0 or 1.

        Lines first take the label of their document. Then lines of bad
        documents that look like those of good ones are relabelled as good.
        """
        rate = (quality.sum() + 1) / (len(quality) + 2)
        self.empty = float(rate)
        if not len(bands) or quality.min() == quality.max():
            self.offset = float(np.log(rate / (1 - rate)))
            return self
        self.fitted = True
        features, own = with_neighbours(bands, counts), np.repeat(quality, counts)
        self.fit_lines(features, own, counts)
        good, _ = chain_marginals(features @ self.weights, self.move, counts)
        usual = np.median(good[own == 1])
        self.fit_lines(features, np.where((own == 0) & (good < usual / 2), 0, 1), counts)
        share = self.good_share(bands, lengths, counts)
        x, y = np.stack([share, np.ones_like(share)], 1)[~np.isnan(share)], quality[~np.isnan(share)]
        beta = np.zeros(2)
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (y - p) - 1e-3 * beta)
        self.slope, self.offset = map(float, beta)
        return self


def measured(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for part in text_slices(column):
        yield line_measures(*part)


def fit_quality(documents: DataFrame, labels: DataFrame, learn: Column, limit: int = FIT_DOCUMENTS) -> LineField:
    """Fit on at most ``limit`` labelled documents whose ``doc_id`` meets ``learn``.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; rows with other values
    are passed over. Only measures of lines reach the driver.
    """
    drawn = labels.filter(learn & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = broadcast_if_small(bounded_sample(drawn, limit), limit)
    sample = documents.select("doc_id", "text").join(drawn, "doc_id").select("quality", "text")

    def measure(batches):
        for batch in batches:
            row = 0
            for bands, lengths, counts in measured(batch.column(1)):
                last = np.cumsum(counts)
                packed = np.packbits(bands.astype(bool), axis=1) if len(bands) else np.zeros((0, -(-width() // 8)), np.uint8)
                cut = lambda a: pa.array([x.tobytes() for x in np.split(a, last[:-1])], pa.binary())
                yield pa.RecordBatch.from_pydict({"quality": batch.column(0).slice(row, len(counts)), "bands": cut(packed), "lengths": cut(lengths)})
                row += len(counts)

    rows = sample.mapInArrow(measure, "quality int, bands binary, lengths binary").collect()
    field = LineField()
    if not rows:
        return field
    lengths = [np.frombuffer(r["lengths"]) for r in rows]
    packed = np.frombuffer(b"".join(r["bands"] for r in rows), np.uint8).reshape(-1, -(-width() // 8))
    bands = np.unpackbits(packed, axis=1)[:, :width()].astype(np.float64)
    return field.fit(bands, np.concatenate(lengths), np.array([len(x) for x in lengths]), np.array([r["quality"] for r in rows]))


def score_quality(df: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """Add ``score``, the probability that the whole text is of good quality.

    Texts that are null, empty or blank get the share of good documents in the
    fit. An input column called ``score`` is replaced; other columns and
    repeated rows stay.
    """
    df = df.drop("score")
    schema = T.StructType([*df.schema, T.StructField("score", T.DoubleType())])

    def score(batches):
        for batch in batches:
            found = [field.score(*part) for part in measured(batch.column(batch.schema.get_field_index(text)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(found) if found else np.zeros(0))], schema.names)

    return df.mapInArrow(score, schema)


def document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document; a quarter of them, by a checksum of the id, is held out of the fit."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    field = fit_quality(documents, labels, ~held_out)
    scored = score_quality(documents.select("doc_id", "text"), field)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
