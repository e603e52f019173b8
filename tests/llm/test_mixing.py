"""Mixing against targets found by repeated sharing."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from estatelens.llm import mixing
from estatelens.llm.mixing import mixed_documents, mixed_words

SCHEMA = "doc_id bigint, source string, text string, n_chars bigint, size string, target string"


def shared_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, open_sources, left = dict.fromkeys(order, 0.0), set(order), share * sum(sizes.values())
    while left > 1e-9 and open_sources:
        total = sum(weight[s] for s in open_sources)
        for s in open_sources:
            targets[s] += left * weight[s] / total
        full = {s for s in open_sources if targets[s] >= most * sizes[s]}
        left = sum(targets[s] - most * sizes[s] for s in full)
        for s in full:
            targets[s] = most * sizes[s]
        open_sources -= full
    return targets


def documents(spark):
    """Made-up texts; one source holds most words, one a single word, one none."""
    rows = [(i, ["big", "big", "mid", "z", None][i % 5], " ".join(f"w{i}-{k}" for k in range((i * 37) % 400 + 1)) + "\n") for i in range(200)]
    rows += [(900, "one", "word"), (901, "none", None), (902, "none", " \n"), (903, "", "é " * 500), (904, "big", "x\t" * 9000)]
    return spark.createDataFrame([(i, s, t, len(t or ""), "clash", None) for i, s, t in rows], SCHEMA)


@pytest.mark.parametrize("weights,share", [([3, 1, 2], 1.5), ([1], 0.3), ([1, 50], 2.0)])
def test_sources_meet_their_targets(spark, weights, share):
    docs = documents(spark)
    rows = mixed_words(docs, weights, share).collect()
    texts = {r.doc_id: r for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == {i: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for i, r in texts.items()}
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[texts[r.doc_id].source] += r["size"]
        taken[texts[r.doc_id].source] += r.taken
        assert 0 <= r.taken <= 2 * r["size"]
    want = shared_targets(sizes, weights, share, 2.0)
    for r in rows:
        source = texts[r.doc_id].source
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source], abs=1e-6)
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(1, 0.03 * sizes[source])
    assert sorted(rows) == sorted(mixed_words(docs, weights, share).collect())


def test_mixed_documents_hold_the_words_taken(spark):
    docs = documents(spark)
    taken = {r.doc_id: r.taken for r in mixed_words(docs, [3, 1, 2]).collect()}
    texts, got = {r.doc_id: r for r in docs.collect()}, defaultdict(int)
    mixed = mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns
    for r in mixed.collect():
        words, own = r.text.split(), texts[r.doc_id].text.split()
        got[r.doc_id] += len(words)
        assert r.n_chars == len(r.text) and not Counter(words) - Counter(own)
        assert len(words) < len(own) or r.text == texts[r.doc_id].text
    assert got == {i: n for i, n in taken.items() if n}


def test_mixed_texts_are_unbroken_parts_of_their_documents(spark):
    docs = documents(spark)
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixed_documents(docs, [3, 1, 2], share=0.5).collect()
    assert all(r.text in texts[r.doc_id] for r in mixed)
    assert max(Counter(r.doc_id for r in mixed).values()) > 2


def test_mixed_documents_lie_by_the_shard_drawn(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_BLOCKS", 100)
    docs = documents(spark)
    sizes = mixing._sizes(docs)
    targets = mixing.source_targets(sizes, [3, 1, 2], 1.5, 2.0)
    drawn = defaultdict(list)
    for r in mixing._passages(mixing.mixed_pieces(sizes, targets)).collect():
        for p in r.passages:
            drawn[r.doc_id, p.n_words].append(p.shard)
    order = []
    for r in mixed_documents(docs, [3, 1, 2]).collect():
        shards = set(drawn[r.doc_id, len(r.text.split())])
        if len(shards) == 1 and order[-1:] != [*shards]:
            order += shards
    assert len(order) == len(set(order)) > 2


def test_a_pass_takes_every_block_once_in_scattered_order(spark):
    # Sources of these many blocks, and one of more blocks than any step through them could multiply.
    sizes = [1, 2, 13, 67, 72, 81, 105, 108, 4999]
    sources = spark.createDataFrame([(i, f"s{i}", n, float(n)) for i, n in enumerate(128 * n if n > 63 else n for n in sizes)], "source_no int, source string, source_size bigint, target double")
    blocks = defaultdict(list)
    for r in mixing._draws(mixing._with_blocks(sources), 7).collect():
        blocks[r.source_no].append(r.block)
    for i, n in enumerate(sizes):
        assert len(set(blocks[i])) == len(blocks[i]) <= n * 1.08 + 1 and set(range(n)) <= set(blocks[i])
        if n > 60:
            assert sum(abs(a - b) == 1 for a, b in zip(blocks[i], blocks[i][1:])) < 0.2 * n
    huge = spark.createDataFrame([(0, "s", 128 * 10 ** 14, 5.0 * 128)], "source_no int, source string, source_size bigint, target double")
    drawn = mixing._draws(mixing._with_blocks(huge), 7).collect()
    assert len({r.block for r in drawn}) == 5 and all(0 <= r.block <= 10 ** 14 for r in drawn)


def test_columns_may_have_any_name(spark):
    docs = documents(spark).withColumnsRenamed({"size": "_id", "target": "_shard"}).withColumn("_passages", F.lit(1))
    mixed = mixed_documents(docs, [3, 1, 2])
    assert mixed.columns == docs.columns and {(r._id, r._passages) for r in mixed.collect()} == {("clash", 1)}


def test_empty_table(spark):
    docs = documents(spark).limit(0)
    assert mixed_words(docs, [3, 1, 2]).collect() == [] and mixed_documents(docs, [1]).collect() == []
