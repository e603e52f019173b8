"""Exact and interpolated quantiles against a brute-force sort, and grouped medians against numpy."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from estatelens.operators import quantiles


def _values(seed, n):
    rnd = random.Random(seed)
    # Few repeated small integers mixed with spread-out fractions: ties and gaps both occur.
    return [float(rnd.choice([rnd.randint(0, 20), rnd.random() * 1000])) for _ in range(n)]


@pytest.mark.parametrize("seed,n", [(1, 1), (2, 2), (3, 5), (4, 37), (5, 1000), (6, 4000)])
@pytest.mark.parametrize("accuracy", [10_000, 3])
def test_exact_quantiles_match_sorted_values(spark, seed, n, accuracy):
    vals = _values(seed, n)
    df = spark.createDataFrame([(v,) for v in vals] + [(None,), (float("nan"),)], "x double")
    probs = [0.0, 0.1, 0.5, 0.9, 0.99, 1.0]
    got = quantiles.exact_quantiles(df, "x", probs, accuracy=accuracy)
    ordered = sorted(vals)
    assert got == [ordered[max(1, math.ceil(Fraction(str(p)) * n)) - 1] for p in probs]


def test_interpolated_quartiles_match_numpy(spark):
    vals = _values(11, 777)
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    n, got = quantiles.interpolated_quantiles(df, "x", [0.25, 0.5, 0.75])
    assert n == 777
    assert np.allclose(got, np.quantile(np.array(vals), [0.25, 0.5, 0.75]))


def test_empty_column_has_no_quantile(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert quantiles.exact_quantiles(df, "x", [0.5]) == [None]
    assert quantiles.trim_below(df.withColumnRenamed("x", "price"), None).count() == 0


def test_trim_is_strict_and_drops_constant_prices(spark):
    df = spark.createDataFrame([(float(v),) for v in [5, 5, 5, 5]], "price double")
    assert quantiles.trimmed_listings(df).count() == 0
    df = spark.createDataFrame([(float(v),) for v in range(1, 11)], "price double")
    assert sorted(r[0] for r in quantiles.trimmed_listings(df).collect()) == [float(v) for v in range(1, 9)]


def test_lower_medians_of_several_columns_match_single_runs(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice([None, float("nan"), float(rnd.randint(0, 9))]), float(rnd.randint(100, 999)),
             None) for _ in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    found, _ = quantiles.lower_quantiles_of_columns(df, ["a", "b", "c"], 0.5)
    assert found["c"] is None
    for col in ("a", "b"):
        present = sorted(r[("a", "b").index(col)] for r in rows
                         if r[("a", "b").index(col)] is not None and not math.isnan(r[("a", "b").index(col)]))
        assert found[col] == present[max(1, math.ceil(len(present) / 2)) - 1]
