"""Removal of repeated byte strings against a plain search over all strings."""

import random

import numpy as np
import pytest

from estatelens.llm.repeated_bytes import repeated_bytes
from estatelens.llm.text_arrays import byte_range_hashes


def plain(docs, length):
    data = {i: (text or "").encode() for i, text, *_ in docs}
    first, out = {}, {}
    for i in sorted(data):
        for p in range(len(data[i]) - length + 1):
            first.setdefault(data[i][p:p + length], i)
    for i, own in data.items():
        gone = bytearray(len(own))
        for p in range(len(own) - length + 1):
            if first[own[p:p + length]] < i:
                gone[p:p + length] = b"\1" * length
        spans = sum(1 for p, g in enumerate(gone) if g and (p == 0 or not gone[p - 1]))
        out[i] = (len(own), sum(gone), spans, bytes(b for b, g in zip(own, gone) if not g))
    return out


def made_up_documents():
    """Invented texts: copies, edits, shifted overlaps, long words, runs of white space and odd rows."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 9))) for _ in range(300)]
    base = " ".join(rng.choice(words) for _ in range(600))
    docs = [base[:900], base[:900], base[300:1500], base[300:349], base[300:350], None, "", "é" * 200, "é" * 60, "x" * 49, "x" * 50, "x" * 300, " " * 120, " " * 70,
            "".join(rng.choice("abc") for _ in range(700))]
    docs += [docs[-1][100:400], "ab " * 90, "ab " * 40, base[1000:1051] + "\n" + base[2000:2049], base[990:1200], base[1990:2060], base]
    for _ in range(25):
        start = rng.randrange(len(base) - 400)
        piece = list(base[start:start + rng.randrange(40, 400)])
        for _ in range(rng.randrange(4)):
            piece[rng.randrange(len(piece))] = rng.choice("xyz ")
        docs.append("".join(piece))
    rng.shuffle(docs)
    return [(11 * i % 503 - 30, text, "clash", 1) for i, text in enumerate(docs)]


@pytest.mark.parametrize("length,rows", [(50, 2048), (50, 3), (20, 5)])
def test_equals_a_plain_search(spark, monkeypatch, length, rows):
    monkeypatch.setattr("estatelens.llm.repeated_bytes.BLOCK_ROWS", rows)
    monkeypatch.setattr("estatelens.llm.repeated_bytes.RUN_BYTES", 100 * rows)
    docs = made_up_documents()
    got = repeated_bytes(spark.createDataFrame(docs, "doc_id bigint, text string, kept string, block int"), length).collect()
    want = plain(docs, length)
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) == want[r.doc_id], r.doc_id


def test_byte_hashes_do_not_depend_on_the_pieces(monkeypatch):
    data = np.frombuffer(random.Random(2).randbytes(1000), np.uint8)
    starts = np.array([990, 3, 64, 0, 500, 63, 500])
    ends = np.array([1000, 900, 64, 1, 564, 64, 564])
    whole = byte_range_hashes(data, starts, ends)
    monkeypatch.setattr("estatelens.llm.text_arrays.HASH_BYTES", 64)
    assert (byte_range_hashes(data, starts, ends) == whole).all() and whole[4] == whole[6]


def test_given_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    want = plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 50)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeated_bytes(docs).collect()} == want


def test_empty_table(spark):
    assert repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
