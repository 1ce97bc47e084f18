"""Packing of documents into sequences of power-of-two length.

Each document's ids are cut into full sequences and the binary parts of the
rest: 2,600 ids at a limit of 1,024 become 1024 + 1024 + 512 + 32 + 8. Every
part is a sequence of its own, so none holds ids of two documents and none
needs padding. Sequences of equal length form a bucket, from which batches of
one shape are drawn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botsieve.llm.bpe import text_slices, vocabulary

MAX_TOKENS = 1024


def binary_parts(counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Owner (index into ``counts``) and length of each part, long parts first."""
    sizes = [longest]
    while sizes[-1] > 1:
        sizes.append(sizes[-1] // 2)
    repeats = np.stack([counts // longest, *((counts % longest) // s % 2 for s in sizes[1:])], 1)
    owner = np.repeat(np.arange(len(counts)), repeats.sum(1))
    return owner, np.repeat(np.tile(sizes, len(counts)), repeats.ravel())


def pack_documents(df: DataFrame, path: str, longest: int = MAX_TOKENS, text: str = "text",
                   key: str = "doc_id", end_id: int = 0) -> DataFrame:
    """One row for each sequence of at most ``longest`` ids, a power of two.

    A document is the ids of its whole text followed by ``end_id``; a null or
    empty text is that id alone. Columns: ``key``, ``start`` (ids of the
    document before the sequence), ``length`` (the bucket), ``doc_tokens``,
    ``tokens`` (the ids as little-endian unsigned 32-bit numbers) and
    ``sequence_id``, which is unique in the result. Repeated documents and
    null keys are packed like any others; an empty table gives no rows.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("tokens", T.BinaryType()),
    ])

    def pack(batches):
        vocab = vocabulary(path)
        for batch in batches:
            row = 0
            for data, starts, ends in text_slices(batch.column(1)):
                ids, counts = vocab.encode(data, starts, ends)
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                counts = counts + 1
                owner, lengths = binary_parts(counts, longest)
                offsets = np.r_[0, np.cumsum(lengths)]
                first = np.cumsum(counts) - counts
                tokens = pa.Array.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(offsets * 4), pa.py_buffer(ids)])
                keys = batch.column(0).slice(row, len(counts)).take(pa.array(owner))
                row += len(counts)
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(offsets[:-1] - first[owner]), pa.array(lengths), pa.array(counts[owner]), tokens.cast(pa.binary())],
                    schema.names)

    return df.select(key, text).mapInArrow(pack, schema).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, folder: str) -> None:
    """Write sequences with one folder for each length, replacing what the folder held."""
    sequences.write.mode("overwrite").partitionBy("length").parquet(folder)


def packed_digests(documents: DataFrame, path: str) -> DataFrame:
    """Place and checksum of every packed sequence of the documents."""
    return pack_documents(documents, path).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", F.lit(0).cast("long").alias("offset"),
    )
