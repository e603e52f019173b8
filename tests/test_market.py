"""Comparable sales and the monthly report against searches and replays in plain Python, and against SQL."""

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from estatelens.operators import sequences
from estatelens.plans import market
from pyspark.sql import functions as F
from tests.support import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
@pytest.mark.parametrize("job, sql", [(market.comparable_sales, market.COMPARABLE_SALES_SQL), (market.monthly_market_report, market.MONTHLY_MARKET_REPORT_SQL)])
def test_jobs_match_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_running_sum_crosses_ranges(spark):
    rows = spark.createDataFrame([(i * 37 % 101, i % 5 - 1) for i in range(101)], "k int, v int")
    got = {r.k: r.total for r in sequences.running_sum(rows, ["k"], F.col("v"), "total", partitions=7).collect()}
    values = {i * 37 % 101: i % 5 - 1 for i in range(101)}
    assert got == {k: sum(values[j] for j in range(k + 1)) for k in range(101)}


def test_nearest_in_group_equals_search(spark):
    rng = random.Random(5)
    # One group holds most rows, and many candidates share a value.
    sold = [(i, rng.choice([1, 1, 1, 1, 2, 3]), float(rng.randrange(30)), i * 10) for i in range(400)]
    asked = [(rng.choice([1, 1, 2, 3, 4]), rng.randrange(-3, 35) / 1) for _ in range(60)]
    got = market.nearest_in_group(spark.createDataFrame(asked, "g int, v double"), spark.createDataFrame(sold, "id int, g int, v double, price int"),
                                  "g", "v", "id", "price", 5).collect()
    expected = {}
    for g, v in set(asked):
        near = sorted((abs(w - v), i, price) for i, h, w, price in sold if h == g)[:5]
        if near:
            expected[g, v] = near
    assert {(r.g, r.v): [tuple(n) for n in r.nearest] for r in got} == expected


def test_monthly_market_equals_daily_replay(spark):
    rng = random.Random(6)
    start, statuses, places = dt.datetime(2024, 1, 20), ["for_sale", "sold", "pending", None], ["North", "south ", None, "Nowhere"]
    snapshot = [(i, rng.choice(statuses), rng.choice(places), 100.0 * i) for i in range(60)]
    changes = []
    for n in range(300):
        op, at = rng.choice(["upsert"] * 5 + ["delete"]), start + dt.timedelta(hours=12 * rng.randrange(200))
        row = (rng.choice(statuses), rng.choice(places), rng.choice([None, float("nan"), 5.0 * n])) if op == "upsert" else (None, None, None)
        changes.append((n, rng.randrange(75), op, at, *row))
    reference = spark.createDataFrame([("NO", "North", "Upper"), ("SO", "South", "Lower")], "state_code string, state_name string, census_region string")
    got = market.monthly_market(spark.createDataFrame(snapshot + snapshot[:9], "listing_id bigint, status string, state string, price double"),
                                spark.createDataFrame(changes, "change_id bigint, listing_id bigint, op string, changed_at timestamp_ntz, status string, state string, price double"), reference)

    region = {"North": "Upper", "south ": "Lower"}
    now, sales, expected = {i: (status, state) for i, status, state, _ in snapshot}, defaultdict(list), {}
    changes.sort(key=lambda c: (c[3], c[0]))
    day, last = changes[0][3].replace(day=1, hour=0), changes[-1][3]
    while day <= last or day.day != 1:
        for _, i, op, at, status, state, price in changes:
            if day <= at < day + dt.timedelta(days=1):
                if status == "sold" and now.get(i, (None,))[0] != "sold":
                    sales[region.get(state)].append(price)
                now[i] = (status, state)
        day += dt.timedelta(days=1)
        if day.day == 1:
            month = (day - dt.timedelta(days=1)).date().replace(day=1)
            stock = defaultdict(int)
            for status, state in now.values():
                stock[region.get(state)] += status == "for_sale"
            for r in (None, "Upper", "Lower"):
                if sales[r] or stock[r]:
                    prices = [p for p in sales[r] if p is not None and p == p]
                    expected[month, r] = (len(sales[r]), statistics.median(prices) if prices else None, stock[r], stock[r] / len(sales[r]) if sales[r] else None)
            sales.clear()
    assert {(r.month, r.census_region): tuple(r)[2:] for r in got.collect()} == expected


SALES_SQL = market.DISTINCT_CHANGES_CTE_SQL + """
, events AS (
  SELECT DISTINCT ON (listing_id) listing_id, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id, status, price, false AS changed FROM listings
  UNION ALL SELECT listing_id, changed_at, change_id, CASE WHEN op = 'upsert' THEN status END, price, true FROM distinct_changes
), steps AS (
  SELECT *, lag(status) OVER (PARTITION BY listing_id ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST) AS before FROM events
)
SELECT listing_id, changed_at, price FROM steps
WHERE changed AND status = 'sold' AND before IS DISTINCT FROM 'sold' AND price > 1 AND NOT isnan(price) ORDER BY listing_id, changed_at, change_id
"""


def fitted_index(sales):
    """The index by a direct least-squares fit with one equation per repeat sale."""
    prices = sorted(price for *_, price in sales)
    cutoff = prices[-(-9 * len(prices) // 10) - 1]
    sales = [(i, at.date().replace(day=1), price) for i, at, price in sales if price < cutoff]
    pairs = [(a[1], b[1], math.log(b[2] / a[2])) for a, b in zip(sales, sales[1:]) if a[0] == b[0] and a[1] != b[1]]
    months = sorted({m for pair in pairs for m in pair[:2]})
    design = np.array([[(m == b) - (m == a) for m in months] for a, b, _ in pairs], float)
    levels = np.linalg.lstsq(design, np.array([rise for *_, rise in pairs]), rcond=None)[0]
    return {m: (sum(m in pair[:2] for pair in pairs), 100 * math.exp(level - levels[0])) for m, level in zip(months, levels)}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_price_index_equals_direct_fit(spark, request, scale):
    folder = request.getfixturevalue(scale)
    expected = fitted_index(duckdb_rows(folder, SALES_SQL)[1])
    got = {r.month: (r.n_pairs, r.price_index) for r in market.repeat_sales_price_index(spark, folder).collect()}
    assert len(got) > 2 and got.keys() == expected.keys()
    for month, (n, index) in got.items():
        assert n == expected[month][0] and index == pytest.approx(expected[month][1], rel=1e-9)


def test_price_index_needs_a_chain_to_the_first_month():
    months = [dt.date(2024, m, 1) for m in range(1, 6)]
    steps = [(months[0], months[2], 2, 2 * math.log(1.5)), (months[1], months[3], 1, 0.3), (months[2], months[4], 1, math.log(2))]
    got = market.monthly_levels(steps)
    assert [(m, n) for m, n, _ in got] == list(zip(months, [2, 1, 3, 1, 1]))
    assert [index and round(index, 6) for *_, index in got] == [100, None, 150, None, 300]
    assert market.monthly_levels([]) == []
