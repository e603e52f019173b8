"""Imputation, encoding and split jobs against their SQL statements; model laws."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatelens.operators import features
from estatelens.plans import modeling
from tests.support import assert_matches_sql, duckdb_rows

CHECKED = [
    (modeling.imputation_fill_values, modeling.IMPUTATION_FILL_VALUES_SQL),
    (modeling.rounded_column_means, modeling.ROUNDED_COLUMN_MEANS_SQL),
    (modeling.impute_listings, modeling.IMPUTE_LISTINGS_SQL),
    (modeling.null_counts_after_imputation, modeling.NULL_COUNTS_AFTER_IMPUTATION_SQL),
    (modeling.category_index_vocabulary, modeling.CATEGORY_INDEX_VOCABULARY_SQL),
    (modeling.encode_listing_categories, modeling.ENCODE_LISTING_CATEGORIES_SQL),
    (modeling.one_hot_slot_layout, modeling.ONE_HOT_SLOT_LAYOUT_SQL),
    (modeling.assembled_feature_vectors, modeling.ASSEMBLED_FEATURE_VECTORS_SQL),
    (modeling.train_test_split_assignment, modeling.TRAIN_TEST_SPLIT_ASSIGNMENT_SQL),
    (modeling.state_median_baseline_metrics, modeling.STATE_MEDIAN_BASELINE_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_modeling_job_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, folder), folder, sql, rel=1e-7)


def test_fold_and_split_handle_negative_keys(spark):
    df = spark.createDataFrame([(-1,), (-10,), (-11,), (9,), (10,), (21,), (123456789012345678,)], "listing_id long")
    got = {r[0]: (r[1], r[2]) for r in features.assign_split(df).collect()}
    for k, (split, fold) in got.items():
        rem = k % 10                       # Python's % is already the non-negative remainder
        assert split == ("test" if rem in (0, 1) else "train")
        assert fold == (None if split == "test" else (k // 10) % 5)


def test_assembled_vectors_agree_with_slots(spark, sf0001):
    imputed, _ = modeling.imputed_listings(spark, sf0001)
    plan = features.fit_feature_plan(imputed)
    vectors = plan.transform(imputed.dropDuplicates(["listing_id"])).select("listing_id", "features").collect()
    slots = {}
    for r in modeling.assembled_feature_vectors(spark, sf0001).collect():
        slots.setdefault(r["listing_id"], {})[r["slot"]] = r["value"]
    for r in vectors:
        v = r["features"].toArray()
        nonzero = {i: float(x) for i, x in enumerate(v) if x != 0}
        assert nonzero == slots.get(r["listing_id"], {})


def _closed_form_path_sql():
    return modeling.TRIMMED_CTE_SQL + """
    , r AS (SELECT house_size AS x, price AS y FROM trimmed
            WHERE house_size IS NOT NULL AND NOT isnan(house_size) AND ((listing_id % 10) + 10) % 10 NOT IN (0, 1))
    SELECT count(*), avg(x), avg(y), stddev_pop(x), stddev_pop(y), corr(x, y) FROM r"""


def test_single_feature_path_matches_closed_form(spark, sf001):
    _, rows = duckdb_rows(sf001, _closed_form_path_sql())
    n, mx, my, sx, sy, r = rows[0]
    got = {(g["reg_param"], g["elastic_net_param"]): g for g in
           modeling.elastic_net_single_feature_path(spark, sf001).collect()}
    assert len(got) == 9
    for (reg, alpha), g in got.items():
        slope = math.copysign(max(abs(r) - reg * alpha / sy, 0), r) / (1 + reg * (1 - alpha) / sy) * sy / sx
        assert g["n"] == n
        assert math.isclose(g["slope"], slope, rel_tol=1e-9)
        assert math.isclose(g["intercept"], my - slope * mx, rel_tol=1e-9)


def test_single_feature_cv_matches_direct_fits_of_each_fold(spark, sf001):
    _, known = duckdb_rows(sf001, modeling.TRIMMED_CTE_SQL + """
        SELECT listing_id, house_size, price FROM trimmed WHERE house_size IS NOT NULL AND NOT isnan(house_size)""")
    ids, x, y = (np.array(column) for column in zip(*known))
    fold = np.where(ids % 10 > 1, ids // 10 % 5, -1)
    rows = modeling.elastic_net_cv_single_feature(spark, sf001).collect()
    assert len(rows) == 9 and sum(r["is_best"] for r in rows) == 1
    assert [r["mean_mse"] for r in rows if r["is_best"]] == [min(r["mean_mse"] for r in rows)]
    for row in rows:
        reg, alpha, errors = row["reg_param"], row["elastic_net_param"], []
        for held in range(5):
            fit, test = (fold >= 0) & (fold != held), fold == held
            sx, sy, r = x[fit].std(), y[fit].std(), np.corrcoef(x[fit], y[fit])[0, 1]
            slope = math.copysign(max(abs(r) - reg * alpha / sy, 0), r) / (1 + reg * (1 - alpha) / sy) * sy / sx
            errors.append(np.mean((y[test] - y[fit].mean() - slope * (x[test] - x[fit].mean())) ** 2))
        assert math.isclose(row["mean_mse"], np.mean(errors), rel_tol=1e-9)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_bed_bath_medians_within_rank_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {r["column_name"]: r for r in modeling.approx_bed_bath_medians(spark, folder).collect()}
    assert sorted(got) == ["bath", "bed"]
    for column, r in got.items():
        _, rows = duckdb_rows(folder, modeling.TRIMMED_CTE_SQL + f"""
            SELECT count(*), count(*) FILTER (WHERE {column} < {r['median']}),
                   count(*) FILTER (WHERE {column} <= {r['median']})
            FROM trimmed WHERE {column} IS NOT NULL AND NOT isnan({column})""")
        n, below, upto = rows[0]
        assert r["n_values"] == n
        # Within n / 10000 ranks of n / 2; the exact middle value (one position off n / 2) always counts.
        assert below + 1 - n / 10000 - 1 <= n / 2 <= upto + n / 10000 + 1
