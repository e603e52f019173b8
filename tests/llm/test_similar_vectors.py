"""Near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest

from estatelens.llm.similar_vectors import similar_vectors


def plain(rows, cosine):
    def usable(v, label):
        return label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)

    good = {i: np.array(v, np.float32).astype(float) for i, v, label in rows if usable(v, label)}
    labels = {i: label for i, _, label in rows}
    group, links = {i: i for i, *_ in rows}, dict.fromkeys(labels, 0)
    for i in sorted(good):
        for j in sorted(good):
            if i < j and labels[i] == labels[j] and len(good[i]) == len(good[j]) and good[i] @ good[j] / np.linalg.norm(good[i]) / np.linalg.norm(good[j]) >= cosine:
                links[i] += 1
                links[j] += 1
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (links[i], group[i], group[i] == i) for i in labels}


@pytest.mark.parametrize("small", [True, False])
def test_equals_all_pairs(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr("estatelens.llm.similar_vectors.INTERVAL", 16)
        monkeypatch.setattr("estatelens.llm.similar_vectors.SMALL", 4)
    rng, rows = np.random.default_rng(2), []
    for _ in range(12):
        base = rng.normal(size=8)
        rows += [(base + rng.normal(size=8) * spread).tolist() for spread in (0, 0, 0.02, 0.1, 0.15, 0.2, 0.25, 0.3, 1) for _ in range(2)]
    rows += [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0], [2.0], [-1.0], [1.0, 0.0], [5.0, 0.1]] + [[3.0] * 8] * 30
    rows = [(5 * i % 997, v, None if i % 23 == 0 else i % 2) for i, v in enumerate(rows)]
    frame = spark.createDataFrame([(*row, "clash") for row in rows], "vec_id bigint, embedding array<float>, label int, weight string")
    got = {r.vec_id: tuple(r)[1:] for r in similar_vectors(frame, 0.98).collect()}
    assert got == plain(rows, 0.98)
    assert similar_vectors(frame.limit(0)).collect() == []


def test_given_tables(spark, odd):
    vectors = spark.read.parquet(f"{odd}/embeddings.parquet")
    rows = [tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()]
    assert {r.vec_id: tuple(r)[1:] for r in similar_vectors(vectors).collect()} == plain(rows, 0.98)
