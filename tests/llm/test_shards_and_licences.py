"""Sharding under a byte limit, and licence texts in other layouts."""

import textwrap
from collections import defaultdict
from pathlib import Path

import pytest

from botsieve.llm import licences, sharding
from botsieve.llm.licence_texts import KNOWN


def test_shards_fit_the_limit_and_hold_every_row(spark):
    rows = [(k, 1 + k % 40, "x") for k in range(2000)] + [(5000, 900, "x"), (5001, None, "x"), (5002, -3, "x")] + [(7, 30, "equal")] * 100
    df = spark.createDataFrame(rows, "doc_id long, n_bytes long, shard string")
    found = sharding.assign_shards(df, "n_bytes", 500).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    shards = defaultdict(list)
    for r in found:
        shards[r.shard].append(max(r.n_bytes or 0, 0))
    for sizes in shards.values():
        assert sum(sizes) <= 500 or sum(s > 0 for s in sizes) == 1
    plain = sorted(s for s in shards if "+" not in s)
    assert not any(b.startswith(a) for a, b in zip(plain, plain[1:]))


def test_one_shard_if_all_rows_fit(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "doc_id long, text string")
    assert len({r.shard for r in sharding.document_shards(df).collect()}) == 1
    assert sharding.document_shards(df.limit(0)).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(df, "doc_id", 0)


def test_licence_texts_are_found_in_any_layout(spark):
    name, text = max(KNOWN, key=lambda x: len(x[1]))
    notice = next((n, t) for n, t in KNOWN if len(t) < 100)
    rows = [
        (1, text), (2, "Copyright (c) 2020 Some Holder\n\n" + text.upper()), (3, " ".join(text.split())), (4, text + " And one more condition."),
        (5, f"A file.\n  # {notice[1]}\nIts text."), (6, None), (7, ""), (8, "..."), (9, notice[1]), (9, notice[1]),
    ]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, line string")
    found = licences.document_licences(df).collect()
    whole = sorted((r.doc_id, r.licence) for r in found if r.line == 0)
    assert whole == [(1, name), (2, name), (3, name), (9, notice[0]), (9, notice[0])]
    assert [(r.doc_id, r.licence) for r in found if r.line == 2 and r.doc_id == 5] == [(5, notice[0])]
    assert not {r.doc_id for r in found} & {6, 7, 8}
    assert licences.document_licences(df.limit(0)).count() == 0


LICENCE_FOLDER = Path("/usr/share/common-licenses")
LONG = {
    "Apache-2.0": "Apache-2.0", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1",
    "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0",
}


@pytest.mark.skipif(not LICENCE_FOLDER.is_dir(), reason="needs the system's licence texts")
def test_long_licences_are_found_as_entire_texts(spark):
    files = {name: (LICENCE_FOLDER / file).read_text() for file, name in LONG.items() if (LICENCE_FOLDER / file).exists()}
    wrapped = {name: "\n\n".join(textwrap.fill(part, 80) for part in text.split("\n\n")) for name, text in files.items()}
    rows = [(name, text) for texts in (files, wrapped) for name, text in texts.items()]
    rows += [("changed", text + "\nAnd one more condition.") for text in files.values()]
    found = licences.document_licences(spark.createDataFrame(rows, "doc_id string, text string")).filter("line = 0").collect()
    assert sorted((r.doc_id, r.licence) for r in found) == sorted((name, name) for name in [*files, *wrapped])
