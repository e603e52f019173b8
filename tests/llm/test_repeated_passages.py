"""Repeated-passage removal against a plain search over all windows."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from estatelens.llm.blocks import dealt_into_blocks
from estatelens.llm.repeated_passages import repeated_passages, without_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, keys string, block string"


def plain(docs: list[tuple], n: int) -> dict:
    words = {i: WORD.findall(text or "") for i, text, *_ in docs}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - n + 1):
            first.setdefault(tuple(words[i][p:p + n]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for p in range(len(own) - n + 1):
            if first[tuple(own[p:p + n])] < i:
                gone |= set(range(p, p + n))
        out[i] = (len(own), len(gone), " ".join(w for p, w in enumerate(own) if p not in gone))
    return out


def made_up_documents() -> list[tuple]:
    """Invented texts: copies, shifted overlaps, repeats inside one text, separators of every kind, odd rows."""
    base = [f"w{(i * i) % 97}x{i % 31}" for i in range(400)]
    docs = [" ".join(base[:60]), " ".join(base[:60]), " ".join(base[50:120]), "\t".join(base[55:70]) + "\n\n" + " ".join(base[200:240]),
            None, "", " \n\t ", "one", " ".join(["same"] * 40), " ".join(["same"] * 14), " ".join(base[10:22]), " ".join(base[10:23]),
            " ".join(base[300:330] + ["é🙂"] + base[300:330]), "é🙂 " + " ".join(base[290:331]), "x" * 5000 + " " + " ".join(base[100:113]),
            "\v".join(base[0:30]) + "\f\r", " ".join(base * 5)]
    return [(7 * i % 101 - 20, text, "clash", None) for i, text in enumerate(docs)]


@pytest.mark.parametrize("n", [13, 4, 1])
def test_equals_a_plain_search(spark, n):
    docs = made_up_documents()
    rows = repeated_passages(spark.createDataFrame(docs, SCHEMA), n).collect()
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept or "") for r in rows}
    assert len(rows) == len(docs) and got == plain(docs, n)
    for r in rows:
        assert sum(s.end - s.start for s in r.repeats) == r.n_removed and all(s.end - s.start >= n for s in r.repeats)


def test_several_blocks_agree_with_one(spark, monkeypatch):
    docs = made_up_documents()
    monkeypatch.setattr("estatelens.llm.blocks.BLOCK_ROWS", 2)
    monkeypatch.setattr("estatelens.llm.repeated_passages.BLOCKS_PER_PART", 2)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept or "") for r in repeated_passages(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert got == plain(docs, 13)


def test_long_texts_lie_in_blocks_of_bounded_size(spark):
    docs = spark.range(16).selectExpr("id AS doc_id", "repeat(concat('word', id, ' '), 150000) AS text")
    texts, n_blocks = dealt_into_blocks(docs)
    sizes = [r.n for r in texts.groupBy("block").agg(F.sum(F.octet_length("text")).alias("n")).collect()]
    assert n_blocks >= 7 and max(sizes) < sum(sizes) / 2


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []


def test_given_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    want = plain([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], 13)
    got = {r.doc_id: hashlib.sha256((r.kept or "").encode()).digest() for r in repeated_passages(docs).collect()}
    assert got == {i: hashlib.sha256(kept.encode()).digest() for i, (_, _, kept) in want.items()}


def test_other_text_stays_as_it_is(spark):
    shared = " ".join(f"s{i}" for i in range(60))
    docs = [(1, f"A\n\n{shared}\tend", 3, "x"), (2, f" start \n{shared}\n\n tail ", None, "y"), (3, shared, 5, None), (4, None, 1, "z"), (5, "é  a", 1, "z")]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, n_chars bigint, kept string")
    rows = without_repeated_passages(frame).collect()
    assert sorted((r.doc_id, r.text, r.kept) for r in rows if r.text) == [(1, docs[0][1], "x"), (2, " start \ntail ", "y"), (5, "é  a", "z")]
    assert {r.doc_id: r.n_chars for r in rows} == {r.doc_id: len(r.text) if r.text else None for r in rows} and len(rows) == 4


def test_columns_may_have_any_name(spark):
    frame = spark.createDataFrame([(1, "a b", "x", 5), (2, "c", "y", 6)], "doc_id bigint, text string, _id string, kept int")
    assert sorted(map(tuple, without_repeated_passages(frame).collect())) == [(1, "a b", "x", 5), (2, "c", "y", 6)]
