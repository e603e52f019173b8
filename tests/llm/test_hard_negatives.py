"""Hard negatives against a search through all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.llm.hard_negatives import _found, _Tree, hard_negatives


def plain(rows, positives=5, negatives=3):
    good = {i: (label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a in (i for i in good if i % 5 == 0):
        label, vector = good[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (own, v) in good.items() if i != a and len(v) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            found |= {(a, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("small", [True, False])
def test_equals_all_pairs(spark, monkeypatch, small):
    if small:
        for name, value in (("LEAF", 4), ("FANOUT", 3), ("LEAST_ROWS", 50)):
            monkeypatch.setattr(f"estatelens.llm.hard_negatives.{name}", value)
    rng = np.random.default_rng(3)
    rows = [(rng.normal(size=6) * rng.choice([0.3, 1])).round(1).tolist() for _ in range(300)]
    rows += [[0.5] * 6] * 40 + [None, [], [0.0] * 6, [None] + [1.0] * 5, [math.nan] * 6, [math.inf] + [1.0] * 5, [1.0], [2.0], [0.8], [-1.0]] * 2
    rows = [(7 * i % 997, v, None if i % 29 == 0 else i % 3) for i, v in enumerate(rows)]
    frame = spark.createDataFrame([(*row, "clash", 1) for row in rows], "vec_id bigint, embedding array<float>, label int, low string, tree int")
    got = hard_negatives(frame, F.col("vec_id") % 5 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain(rows)


def test_without_anchors_or_rows(spark):
    frame = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "vec_id bigint, embedding array<double>, label int")
    assert hard_negatives(frame, F.col("vec_id") == 5).collect() == []
    assert hard_negatives(frame.limit(0), F.col("vec_id") == 1).collect() == []


def test_every_tree_is_searched_by_its_own_task(spark):
    trees = 12
    rows = [(i, i % 2, 1, [float(i)], i % trees) for i in range(10 * trees)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, label bigint, size int, vector array<double>, tree int")
    queries = vectors.where(f"vec_id < {trees}").withColumns({c: F.lit(x) for c, x in (("low", -math.inf), ("high", math.inf), ("least", -math.inf))})
    found = _found(vectors, queries, trees, True, 3).select(F.spark_partition_id(), F.col("other") % trees).distinct().collect()
    assert len(found) == trees and len({task for task, _ in found}) == trees


@pytest.mark.parametrize("same_label", [True, False])
def test_queries_that_go_down_a_tree_together_find_what_each_finds_alone(monkeypatch, same_label):
    monkeypatch.setattr("estatelens.llm.hard_negatives.LEAF", 4)
    monkeypatch.setattr("estatelens.llm.hard_negatives.FANOUT", 3)
    rng = np.random.default_rng(5)
    # Every third vector is the same one, and some ids come twice.
    vectors = np.where(np.arange(200)[:, None] % 3 == 0, 4.0, rng.integers(-9, 9, (200, 3)))
    ids, labels = rng.permutation(200) // 2 * 2 % 150, rng.integers(3, size=200)
    least, high = rng.choice([-math.inf, 0, 20, 48], 200), rng.choice([math.inf, 48, 60, -30], 200)
    query, score, other = _Tree(ids, labels, vectors).best(ids, vectors, labels, same_label, least, high, 4)
    expected = []
    for q in range(200):
        fits = [(-s, i) for s, i, label in zip((vectors @ vectors[q]).tolist(), ids.tolist(), labels)
                if i != ids[q] and (label == labels[q]) == same_label and least[q] <= s <= high[q]]
        expected += [(q, -s, i) for s, i in sorted(fits)[:4]]
    assert list(zip(query.tolist(), score.tolist(), other.tolist())) == expected
