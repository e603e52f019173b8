"""The trie against one built turn by turn.  All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from estatelens.llm.conversation_trie import conversation_trie


def plain(conversations):
    members, result = defaultdict(list), set()
    for i, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(i)
    below = lambda top: [p for p in members if p[:len(top)] == top]
    children = lambda top: [p for p in members if len(p) == len(top) + 1 and p[:-1] == top]
    for path, ids in members.items():
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(path))
        result.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children(path)), sum(not children(p) for p in below(path)),
                    sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below(path) if p), hashlib.sha256(ends.encode()).hexdigest()))
    return result


def rows_of(conversations, rng):
    rows = [(i, None if d == 0 else 3 * d, role or None, text or None, "clash") for i, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    return rows


SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string"


@pytest.mark.parametrize("small", [True, False])
def test_equals_turn_by_turn(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr("estatelens.llm.conversation_trie.CHUNK", 3)
        monkeypatch.setattr("estatelens.llm.conversation_trie.IDS", 2)
    rng = random.Random(4)
    said = [("user", "a b"), ("assistant", "c"), ("user", ""), ("", "a  b c"), ("user", "ab")]
    conversations = {i: [rng.choice(said[:1 + d % 5]) for d in range(rng.randrange(1, 9))] for i in range(-5, 60)}
    long = [(f"r{d % 3}", f"{d} words") for d in range(70)]
    conversations |= {100: long, 101: long[:40] + [("user", "other end")], 102: long, 103: long[:69], 7: long[:41], 104: [("user", "x")] * 30}
    turns = spark.createDataFrame(rows_of(conversations, rng), SCHEMA)
    turnless = spark.createDataFrame([(-9,), (100,), (500,)], "conv_id bigint")
    got = [tuple(r) for r in conversation_trie(turns, turnless).collect()]
    assert len(got) == len(set(got)) and set(got) == plain({-9: [], 500: []} | conversations)


def test_repeated_rows_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a", "")] * 3 + [(2, 0, "user", "a", "")], SCHEMA)
    assert {tuple(r) for r in conversation_trie(turns).collect()} == plain({1: [("user", "a")] * 3, 2: [("user", "a")]})
    assert conversation_trie(turns.limit(0)).collect() == []
