"""Model jobs: the laws their results must satisfy (values depend on solvers and seeds)."""

import math

import numpy as np
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql import types as T
from estatelens.plans import modeling
from tests.support import duckdb_rows


def _check_metric_laws(row):
    assert math.isclose(row["rmse"] ** 2, row["mse"], rel_tol=1e-9)
    assert row["mae"] <= row["rmse"] + 1e-9
    assert row["r2"] is None or row["r2"] <= 1.0


def _split_sizes(folder):
    _, rows = duckdb_rows(folder, modeling.TRIMMED_CTE_SQL + """
        SELECT count(*) FILTER (WHERE ((listing_id % 10) + 10) % 10 NOT IN (0, 1)),
               count(*) FILTER (WHERE ((listing_id % 10) + 10) % 10 IN (0, 1)) FROM trimmed""")
    return rows[0]


@pytest.fixture(scope="module")
def prepared(spark, sf0001):
    return modeling.prepare(spark, sf0001)


def test_linear_metrics(spark, sf001):
    row = modeling.linear_price_model_metrics(spark, sf001).collect()
    assert len(row) == 1 and row[0]["model"] == "linear"
    assert (row[0]["n_train"], row[0]["n_test"]) == _split_sizes(sf001)
    _check_metric_laws(row[0])
    assert row[0]["r2"] > 0.3


def test_leaderboard_agrees_with_single_models(spark, sf0001):
    board = {r["model"]: r for r in modeling.price_model_leaderboard(spark, sf0001).collect()}
    assert sorted(board) == ["gradient_boosting", "linear", "linear_tuned", "random_forest"]
    assert sorted(r["rank"] for r in board.values()) == [1, 2, 3, 4]
    assert len({r["n_test"] for r in board.values()}) == 1
    ranked = sorted(board.values(), key=lambda r: (r["rmse"], r["model"]))
    assert [r["model"] for r in ranked] == [r["model"] for r in sorted(board.values(), key=lambda r: r["rank"])]
    for r in board.values():
        _check_metric_laws(r)
    forest = modeling.random_forest_price_model_metrics(spark, sf0001).first()
    assert math.isclose(forest["mse"], board["random_forest"]["mse"], rel_tol=1e-9)
    boosted = modeling.gradient_boosted_price_model_metrics(spark, sf0001).first()
    assert math.isclose(boosted["mse"], board["gradient_boosting"]["mse"], rel_tol=1e-9)


def test_tuned_model_picks_a_grid_candidate(spark, sf0001):
    tuned = modeling.tuned_linear_price_model_metrics(spark, sf0001).first()
    scores = modeling.elastic_net_cv_scores(spark, sf0001).collect()
    assert len(scores) == 9 and sum(r["is_best"] for r in scores) == 1
    assert all(r["mean_mse"] > 0 for r in scores)
    best = [r for r in scores if r["is_best"]][0]
    assert (tuned["reg_param"], tuned["elastic_net_param"]) == (best["reg_param"], best["elastic_net_param"])
    _check_metric_laws(tuned)


def test_tuning_fits_one_model_on_the_rows(prepared, monkeypatch):
    fits = []
    monkeypatch.setattr(LinearRegression, "_fit", lambda self, *rows, own=LinearRegression._fit: fits.append(self) or own(self, *rows))
    row = modeling._tuned_row(prepared).first()
    assert [(m.getRegParam(), m.getElasticNetParam()) for m in fits] == [(row["reg_param"], row["elastic_net_param"])]


def test_forest_predictions_and_scores_stay_in_label_range(spark, sf0001, prepared):
    lo, hi = prepared.train.agg(F.min("label"), F.max("label")).first()
    held = modeling.held_out_price_predictions(spark, sf0001)
    rows = held.collect()
    assert len(rows) == len({r["listing_id"] for r in rows}) == prepared.test.select("listing_id").distinct().count()
    assert all(lo <= r["prediction"] <= hi for r in rows)
    scored = modeling.score_unpriced_listings(spark, sf0001).collect()
    _, want = duckdb_rows(sf0001,
                          "SELECT count(DISTINCT listing_id) FROM listings WHERE price IS NULL OR isnan(price)")
    assert len(scored) == len({r["listing_id"] for r in scored}) == want[0][0]
    assert all(lo <= r["predicted_price"] <= hi for r in scored)


def test_importances_sum_to_one(spark, sf0001):
    rows = modeling.feature_importance_by_source_column(spark, sf0001).collect()
    assert [r["rank"] for r in rows] == list(range(1, 8))
    assert sorted(r["source_column"] for r in rows) == sorted(
        ["bed", "bath", "house_size", "zip_code", "status", "city", "state"])
    assert all(0 <= r["importance"] <= 1 for r in rows)
    assert abs(sum(r["importance"] for r in rows) - 1) < 1e-9
