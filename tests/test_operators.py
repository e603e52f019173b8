"""Operators on small hand-built rows, odd rows included."""

import math

import pytest
from pyspark.ml.feature import OneHotEncoder
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import types as T

from estatelens.operators import features, impute


def test_unknown_categories_encode_as_zeros(spark):
    fit_rows = spark.createDataFrame([("b",), ("b",), ("c",), ("a",)], "x string")
    labels = features.labels_by_column(features.vocabulary(fit_rows, ["x"]), ["x"])
    assert labels == {"x": ["b", "a", "c"]}
    indexer = features.indexer_models(labels, ["x"])[0]
    apply_rows = spark.createDataFrame([("b",), ("a",), ("c",), ("z",), (None,)], "x string")
    indexed = indexer.transform(apply_rows)
    encoder = OneHotEncoder(inputCols=["x_index"], outputCols=["x_vec"], dropLast=True).fit(indexed)
    out = encoder.transform(indexed).collect()
    assert [r["x_index"] for r in out] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert all(r["x_vec"].size == 3 for r in out)
    assert [r["x_vec"].numNonzeros() for r in out] == [1, 1, 1, 0, 0]


def test_imputer_fills_only_gaps_and_is_idempotent(spark):
    rows = [(1, 3.0, "x", 601.0), (2, None, None, None), (3, float("nan"), "y", 601.0), (4, 5.0, "y", 7001.0),
            (5, 4.0, "x", 7001.0)]
    df = spark.createDataFrame(rows, "id long, bed double, city string, zip double")
    model = impute.ListingImputer({"bed": "median", "city": "mode", "zip": "mode"}).fit(df)
    assert model.fills == {"bed": 4.0, "city": "x", "zip": 601.0}
    once = model.transform(df)
    twice = model.transform(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    got = {r["id"]: r for r in once.collect()}
    assert (got[2]["bed"], got[2]["city"], got[2]["zip"]) == (4.0, "x", 601.0)
    assert got[3]["bed"] == 4.0 and got[4]["bed"] == 5.0


def test_rounded_mean_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.25,), (0.5,), (0.45,), (None,), (float("nan"),)], "acre_lot double")
    r = impute.rounded_means(df, ["acre_lot"]).first()
    assert r["n_values"] == 3 and r["rounded_mean"] == 0.0
    df2 = spark.createDataFrame([(2.0,), (3.0,)], "v double")
    assert impute.rounded_means(df2, ["v"]).first()["rounded_mean"] == 3.0


def test_integer_column_widens_for_a_fractional_fill(spark):
    df = spark.createDataFrame([(1,), (None,)], "n long")
    out = impute.apply_fill_values(df, {"n": 2.5}).collect()
    assert sorted(r[0] for r in out) == [1.0, 2.5]


@pytest.fixture(scope="module")
def line_data(spark):
    rows = [(float(i), Vectors.dense([float(i), float(i % 3)]), 3.0 * i + 5.0 + (i % 3)) for i in range(200)]
    schema = T.StructType([T.StructField("id", T.DoubleType()), T.StructField("features", VectorUDT()),
                           T.StructField("label", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def test_modes_break_ties_by_smallest_value_and_skip_missing(spark):
    rows = [("b", 7001.0), ("a", 7001.0), ("b", 601.0), ("a", 601.0), (None, None), (None, None),
            (None, float("nan")), ("c", None)]
    df = spark.createDataFrame(rows, "city string, zip double")
    assert impute.modes_of_columns(df, ["city", "zip"]) == {"city": "a", "zip": 601.0}
    empty = spark.createDataFrame([(None, None)], "city string, zip double")
    assert impute.modes_of_columns(empty, ["city", "zip"]) == {"city": None, "zip": None}
