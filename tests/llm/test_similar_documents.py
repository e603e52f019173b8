"""Shingle similarity against all pairs."""

import random
import re

import pytest

from estatelens.llm.components import components
from estatelens.llm.similar_documents import SKETCH_WORDS, _pairs_apart, similar_documents
from estatelens.llm.tables import written


def shingles(text, k):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())


def plain(docs, k, percent):
    sets = {i: shingles(text, k) for i, text in docs}
    ids, group = sorted(sets), {i: i for i in sets}
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def made_up_documents():
    """Invented texts of many sizes with copies edited to lie on both sides of the limit."""
    rng, docs = random.Random(3), [None, "", " \n", "a b", "A B", "a b c", "the the the the the", "é " * 9000]
    for size in [4, 5, 7, 8, 9, 12, 20, 33, 60, 130, 300, 700, 2000]:
        base = [f"w{rng.randrange(10 * size)}" for _ in range(size)]
        docs += [edited(base, edits, rng) for edits in [0, 0, *(round(size * share) for share in (0.005, 0.01, 0.015, 0.02, 0.022, 0.03, 0.05, 0.1)), 1]]
        docs += [" ".join(base[: int(size * keep)]) for keep in (0.84, 0.85, 0.86, 0.9, 0.95)]
    rng.shuffle(docs)
    return [(3 * i - 40, text) for i, text in enumerate(docs)]


@pytest.mark.parametrize("k,percent", [(4, 85), (5, 80), (1, 90)])
def test_equals_all_pairs(spark, k, percent):
    docs = made_up_documents()
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id bigint, text string, set_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(frame, k, percent).collect()}
    assert got == plain(docs, k, percent)


def from_template(n, words, own, rng):
    """Invented texts that share a template and differ in the given share of words at its end."""
    template = [f"t{i}" for i in range(words - int(words * own))]
    return [" ".join(template + [f"own{rng.random()}" for _ in range(int(words * own))]) for _ in range(n)]


def test_documents_from_templates_equal_all_pairs(spark):
    rng, texts = random.Random(5), []
    for words, own in [(60, 0.4), (90, 0.2), (90, 0.1), (90, 0.04), (200, 0.3)]:
        some = from_template(25, words, own, rng)
        texts += some + [edited(some[0].split(), 1, rng), edited(some[1].split(), 2, rng)]
    docs = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert got == plain(docs, 4, 85)


def test_documents_from_a_template_are_not_compared_with_each_other(spark):
    docs = enumerate(from_template(300, 60, 0.4, random.Random(6)))
    sets = spark.createDataFrame([(i, i, [hash(w) for w in text.split()]) for i, text in docs], "set_id bigint, component bigint, shingles array<bigint>")
    sketches = sets.selectExpr("set_id", "cast(size(shingles) AS bigint) AS n_shingles", f"array_repeat(0L, {SKETCH_WORDS}) AS sketch")
    assert _pairs_apart(sets.select("set_id", "component"), sketches, sets.select("set_id", "shingles"), 85).count() == 0


def test_crowds_and_small_groups_give_the_same_links(spark, monkeypatch):
    """Made-up texts from templates, with every chunk of more than three sets treated as a crowd."""
    monkeypatch.setattr("estatelens.llm.similar_documents.CROWD", 3)
    rng, texts = random.Random(8), []
    for words, own in [(60, 0.4), (90, 0.1), (90, 0.04), (200, 0.3)]:
        some = from_template(12, words, own, rng)
        texts += some + [edited(some[0].split(), 1, rng), edited(some[1].split(), 2, rng), edited(some[1].split(), 3, rng)]
    docs = list(enumerate(texts))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()}
    assert got == plain(docs, 4, 85)


def test_texts_that_only_share_a_passage_are_ruled_out_without_their_shingles(spark, monkeypatch):
    tables = {}

    def kept(frame, label):
        tables[label] = written(frame, label)
        return tables[label]

    monkeypatch.setattr("estatelens.llm.similar_documents.written", kept)
    # Made-up texts: half of each is one passage, the rest is its own.
    docs = list(enumerate(from_template(20, 400, 0.5, random.Random(9))))
    got = similar_documents(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
    assert all(r.component_id == r.doc_id for r in got)
    assert tables["chunk-members"].count() > 0 and tables["shingles"].count() == 0


def test_given_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert got == plain(rows, 4, 85)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(7, 7), (-5, 300), (300, -5)]
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 150)}, **{i: 200 for i in range(200, 209)}, -5: -5, 300: -5}
