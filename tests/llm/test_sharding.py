"""Shards against the sizes and checksums that plain Python finds, and what an edited map moves."""

import zlib
from collections import defaultdict

import pytest

from estatelens.llm import sharding


@pytest.fixture(scope="module")
def documents(spark):
    texts = [None, "", "é", "same"] + ["same"] * 600 + [f"text {i} " * (i % 40) for i in range(2400)] + ["long " * 9000]
    return spark.createDataFrame([(7 * i, text, "clash", i) for i, text in enumerate(texts)], "doc_id bigint, text string, shard string, size int").cache()


def loads(rows):
    total = defaultdict(int)
    for row in rows:
        total[row.shard] += row.size
    return total


def test_places_are_whole_and_even(documents):
    rows, texts = sharding.document_shards(documents, 16).collect(), {r.doc_id: (r.text or "").encode() for r in documents.collect()}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # The longest text alone exceeds an even share; the other shards share the rest evenly.
    *others, longest = sorted(loads(rows).values())
    assert 45001 <= longest < 46000 and max(others) - min(others) < 0.02 * max(others)


def test_edited_map_moves_little(spark, documents, tmp_path):
    path = str(tmp_path / "map")
    documents = documents.where("length(text) < 9000 OR text IS NULL")
    before = {r.doc_id: r.shard for r in sharding.document_shards(documents, 8, path).collect()}
    slotted = sharding.with_slots(documents)
    sizes = sharding.slot_sizes(slotted)
    sharding.save_slot_map(sharding.slot_map(sizes, 9, sharding.saved_slot_map(spark, path)), path)
    assert {r.version for r in sharding.saved_slot_map(spark, path).collect()} == {2}
    grown = sharding.shard_places(slotted, sizes, sharding.saved_slot_map(spark, path)).collect()
    assert max(loads(grown).values()) < 1.03 * sum(loads(grown).values()) / 9
    moved = [r for r in grown if before[r.doc_id] != r.shard]
    assert sum(r.size for r in moved) < 1.3 * sum(r.size for r in grown) / 9
    assert {r.doc_id: r.shard for r in sharding.shard_places(slotted, sizes, sharding.saved_slot_map(spark, path, 1)).collect()} == before
    # A removed shard gives its slots away.
    fewer = sharding.slot_map(sizes, 8, sharding.saved_slot_map(spark, path)).collect()
    assert {r.shard for r in fewer} == set(range(8)) and len({r.virtual_slot for r in fewer}) == len(fewer) == sharding.SLOTS


def test_documents_keep_their_columns(spark, documents, tmp_path):
    path = str(tmp_path / "map")
    places = {r.doc_id: r.shard for r in sharding.document_shards(documents, 4, path).collect()}
    rows = sharding.sharded_documents(documents, sharding.saved_slot_map(spark, path))
    assert rows.columns == ["doc_id", "text", "size", "shard"]
    assert {r.doc_id: r.shard for r in rows.collect()} == places


def test_empty_table(documents):
    assert sharding.document_shards(documents.limit(0), 16).collect() == []
