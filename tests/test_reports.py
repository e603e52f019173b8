"""Report jobs against their SQL statements, on the regular and the odd data sets."""

import pytest
from pyspark.sql import functions as F

from estatelens.plans import reports
from tests.support import assert_matches_sql, duckdb_rows

CHECKED = [
    (reports.drop_unpriced_listings, reports.DROP_UNPRICED_LISTINGS_SQL),
    (reports.dedupe_listings, reports.DEDUPE_LISTINGS_SQL),
    (reports.exact_price_quantiles, reports.EXACT_PRICE_QUANTILES_SQL),
    (reports.null_counts, reports.NULL_COUNTS_SQL),
    (reports.describe_numeric_columns, reports.DESCRIBE_NUMERIC_COLUMNS_SQL),
    (reports.describe_price_raw_and_trimmed, reports.DESCRIBE_PRICE_RAW_AND_TRIMMED_SQL),
    (reports.price_box_stats, reports.PRICE_BOX_STATS_SQL),
    (reports.price_outlier_flags, reports.PRICE_OUTLIER_FLAGS_SQL),
    (reports.null_profile_by_state, reports.NULL_PROFILE_BY_STATE_SQL),
    (reports.value_counts_city, reports.VALUE_COUNTS_CITY_SQL),
    (reports.value_counts_zip_code, reports.VALUE_COUNTS_ZIP_CODE_SQL),
    (reports.most_frequent_values, reports.MOST_FREQUENT_VALUES_SQL),
    (reports.price_correlation_matrix, reports.PRICE_CORRELATION_MATRIX_SQL),
    (reports.rank_states_by_median_price, reports.RANK_STATES_BY_MEDIAN_PRICE_SQL),
    (reports.top_zip_state_segments, reports.TOP_ZIP_STATE_SEGMENTS_SQL),
    (reports.top_city_state_segments, reports.TOP_CITY_STATE_SEGMENTS_SQL),
    (reports.median_price_by_capped_bedrooms, reports.MEDIAN_PRICE_BY_CAPPED_BEDROOMS_SQL),
    (reports.state_price_summary, reports.STATE_PRICE_SUMMARY_SQL),
    (reports.median_price_per_sqft_by_state, reports.MEDIAN_PRICE_PER_SQFT_BY_STATE_SQL),
    (reports.median_price_by_status, reports.MEDIAN_PRICE_BY_STATUS_SQL),
    (reports.house_size_price_line, reports.HOUSE_SIZE_PRICE_LINE_SQL),
    (reports.broker_listing_quality, reports.BROKER_LISTING_QUALITY_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, folder), folder, sql, rel=1e-7)


def _exact_rank_range(folder, value, column="price", where="TRUE"):
    """(rows below value, rows at or below value, n) over present values."""
    _, rows = duckdb_rows(folder, f"""
        SELECT count(*) FILTER (WHERE {column} < {value}), count(*) FILTER (WHERE {column} <= {value}), count(*)
        FROM listings WHERE {column} IS NOT NULL AND NOT isnan({column}) AND {where}""")
    return rows[0]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_price_quantiles_within_rank_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {r["probability"]: r["price"] for r in reports.approx_price_quantiles(spark, folder).collect()}
    assert sorted(got) == reports.QUANTILE_PROBABILITIES
    for p, v in got.items():
        below, upto, n = _exact_rank_range(folder, v)
        # The value's rank range [below + 1, upto] must come within 0.01 n of p n.
        assert below + 1 - 0.01 * n <= p * n <= upto + 0.01 * n


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_trim_price_outliers_publishes_table(spark, request, scale):
    folder = request.getfixturevalue(scale)
    out = reports.trim_price_outliers(spark, folder)
    cutoffs = {r[0] for r in out.select("cutoff").distinct().collect()}
    assert len(cutoffs) == 1
    cutoff = cutoffs.pop()
    below, upto, n = _exact_rank_range(folder, cutoff)
    assert below + 1 - 0.01 * n <= 0.9 * n <= upto + 0.01 * n
    assert out.count() == below
    assert spark.table("trimmed_listings").count() == below
    assert out.columns[-1] == "cutoff" and len(out.columns) == 13


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_median_by_state_within_rank_error(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = reports.approx_median_price_by_state(spark, folder).collect()
    exact = {r["state"]: r for r in reports.state_price_summary(spark, folder).collect()}
    assert {r["state"] for r in got} == set(exact)
    trimmed = reports.trimmed(spark, folder)
    for r in got[:20]:
        grp = trimmed.where(F.col("state").eqNullSafe(F.lit(r["state"])))
        n = r["n_rows"]
        assert n == exact[r["state"]]["n_rows"]
        below = grp.where(F.col("price") < r["median_price"]).count()
        upto = grp.where(F.col("price") <= r["median_price"]).count()
        # Within 0.01 n ranks of the middle; the exact middle value (one position off n / 2) always counts.
        assert below + 1 - 0.01 * n - 1 <= n / 2 <= upto + 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_top_cities_are_the_top_counts(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = reports.approx_top_cities(spark, folder).collect()
    _, rows = duckdb_rows(folder, "SELECT city, count(*) AS c FROM listings WHERE city IS NOT NULL "
                                 "GROUP BY city ORDER BY c DESC, city LIMIT 10")
    assert [(r["rank"], r["city"], r["approx_count"]) for r in got] == [
        (i + 1, c, n) for i, (c, n) in enumerate(rows)]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_approx_distinct_cities_within_bound(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {r["state"]: r for r in reports.approx_distinct_cities_by_state(spark, folder).collect()}
    _, rows = duckdb_rows(folder, "SELECT state, count(*), count(DISTINCT city) FROM listings GROUP BY state")
    assert len(got) == len(rows)
    for state, n, e in rows:
        assert got[state]["n_rows"] == n
        assert abs(got[state]["approx_cities"] - e) <= max(1, 0.05 * e)


def test_column_roles_from_schema(spark, sf0001):
    rows = reports.column_roles(spark, sf0001).collect()
    assert [r["column_name"] for r in rows][:3] == ["listing_id", "broker_id", "status"]
    roles = {r["column_name"]: (r["data_type"], r["role"]) for r in rows}
    assert roles["listing_id"] == ("bigint", "numeric")
    assert roles["city"] == ("string", "categorical")
    assert roles["prev_sold_date"] == ("date", "other")
    assert [r["position"] for r in rows] == list(range(1, 13))


def test_preview_rows_come_from_input(spark, sf0001):
    out = reports.preview_listings(spark, sf0001)
    assert out.count() == 20
    assert out.exceptAll(reports.listings(spark, sf0001)).count() == 0
