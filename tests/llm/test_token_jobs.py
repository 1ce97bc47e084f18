"""Encoding against the tokenizers library, and packing against its own input."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from botsieve.llm import bpe, packing

TEXTS = [
    None, "", " ", "\n\n  x", "it's they'll we've 'so ' s 're", "a" * 900, "naïve café — 中文字 👩‍👩‍👧 ½ ٣", "a b　c\t\td",
    "<|endoftext|>x <|endoftext|>", "word " * 5000, "tail   ", "\r\n \r\n", "x" * 100_000, "same", "same", "é ​﻿",
]


@pytest.fixture(scope="module")
def vocabulary_file():
    return bpe.default_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary_file):
    tokenizer = Tokenizer.from_file(vocabulary_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_and_decoded_text_equal_the_library(spark, vocabulary_file, library):
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], "doc_id long, text string, token_ids string")
    rows = bpe.decode_ids(bpe.encode_texts(df, vocabulary_file), vocabulary_file).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for row in rows:
        assert row.token_ids == ids_of(library, TEXTS[row.doc_id])
        assert row.decoded == library.decode(row.token_ids, skip_special_tokens=False)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab'slvedrtm \n\t09.!é中👩 <|>", max_size=40), min_size=1, max_size=6))
def test_random_texts_encoded_together(vocabulary_file, library, texts):
    vocab = bpe.vocabulary(vocabulary_file)
    found = []
    for part in bpe.text_slices(pa.array(texts), most_bytes=30):
        ids, counts = vocab.encode(*part)
        found += [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [ids_of(library, t) for t in texts]


def test_empty_table(spark, vocabulary_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encoded_digests(none, vocabulary_file).count() == 0
    assert packing.pack_documents(none, vocabulary_file).count() == 0


@pytest.mark.parametrize("longest", [8, 1024])
def test_sequences_hold_every_id_once(spark, vocabulary_file, library, longest):
    df = spark.createDataFrame([*enumerate(TEXTS)], "doc_id long, text string")
    rows = packing.pack_documents(df, vocabulary_file, longest).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.tokens) for r in own), "<u4").tolist()
        assert ids == [*ids_of(library, text), 0]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert all(r.doc_tokens == len(ids) and len(r.tokens) == 4 * r.length for r in own)
        assert all(r.length <= longest and r.length & (r.length - 1) == 0 for r in own)


def test_repeated_documents_and_null_keys_are_packed_each_time(spark, vocabulary_file):
    df = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one two")], "doc_id long, text string")
    rows = packing.pack_documents(df, vocabulary_file).collect()
    assert sum(r.length for r in rows) == 9
    assert sum(r.length for r in rows if r.doc_id is None) == 3


def test_length_must_be_a_power_of_two(spark, vocabulary_file):
    with pytest.raises(ValueError):
        packing.pack_documents(spark.createDataFrame([(1, "x")], "doc_id long, text string"), vocabulary_file, 1000)


def test_words_of_like_structure_are_told_apart(vocabulary_file, library, monkeypatch):
    """The Thue-Morse word and its complement agree in all sums of powers, which fools polynomial hashes."""
    bits = [bin(k).count("1") % 2 for k in range(1024)]
    texts = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)] * 2
    monkeypatch.setattr(bpe, "MAX_KNOWN_BYTES", 3000)
    vocab = bpe.Vocabulary(vocabulary_file)
    for part in bpe.text_slices(pa.array(texts), most_bytes=1500):
        ids, counts = vocab.encode(*part)
        assert ids.tolist() == ids_of(library, texts.pop(0)) and len(counts) == 1


def test_digests_of_real_texts(spark, data_root, vocabulary_file, library):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in bpe.encoded_digests(documents, vocabulary_file).collect():
        ids = ids_of(library, texts[r.doc_id])
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    pieces = packing.packed_digests(documents, vocabulary_file).collect()
    assert sum(r.length for r in pieces) == sum(len(ids_of(library, t)) + 1 for t in texts.values())
    for r in pieces:
        own = np.array([*ids_of(library, texts[r.doc_id]), 0], "<u4")
        assert r.doc_tokens == len(own) and r.ids_crc32 == zlib.crc32(own[r.start:r.start + r.length].tobytes()) and r.offset == 0
