"""Refresh, drift and estimates of delivered listings."""

import datetime as dt
import math
import os
import random
import subprocess
import sys
from collections import Counter

import pytest
from estatelens.plans import deliveries, modeling
from tests.support import assert_matches_sql


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
@pytest.mark.parametrize("job, sql", [(deliveries.refresh_listings_from_feed, deliveries.REFRESH_LISTINGS_FROM_FEED_SQL),
                                      (deliveries.reconcile_feed_with_listings, deliveries.RECONCILE_FEED_WITH_LISTINGS_SQL),
                                      (deliveries.feed_drift_report, deliveries.FEED_DRIFT_REPORT_SQL)])
def test_jobs_match_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_drift_equals_direct_calculation(spark):
    rng = random.Random(8)
    sides = [[(rng.choice("abc" + more), rng.choice([None, math.nan, *range(shift, shift + 9)])) for _ in range(n)] for more, shift, n in (("d", 0, 70), ("", 3, 41))]
    left, right = (spark.createDataFrame([(t, None if x is None else float(x), None) for t, x in side], "t string, x double, nothing double") for side in sides)
    got = {r.column_name: r for r in deliveries.distribution_drift(left, right, ["t"], ["x", "nothing"]).collect()}
    texts = [Counter(t for t, _ in side) for side in sides]
    assert math.isclose(got["t"].drift, sum(abs(texts[0][v] / 70 - texts[1][v] / 41) for v in "abcd") / 2)
    numbers = [[x for _, x in side if x is not None and x == x] for side in sides]
    assert math.isclose(got["x"].drift, max(abs(sum(x <= v for x in numbers[0]) / len(numbers[0]) - sum(x <= v for x in numbers[1]) / len(numbers[1])) for v in range(13)))
    assert math.isclose(got["x"].left_missing, 1 - len(numbers[0]) / 70) and got["nothing"].drift is None and got["nothing"].right_missing == 1
    swapped = {r.column_name: r.drift for r in deliveries.distribution_drift(right, left, ["t"], ["x", "nothing"]).collect()}
    assert swapped == {c: r.drift for c, r in got.items()}
    empty = deliveries.distribution_drift(left.limit(0), right, ["t"], ["x"]).collect()
    assert [(r.left_missing, r.drift) for r in empty] == [(None, None)] * 2


LOAD_AND_SCORE = """
import sys
from estatelens.plans.modeling import load_price_model
from estatelens.session import build_session
spark = build_session(master="local[2]")
load_price_model(sys.argv[1]).transform(spark.read.parquet(sys.argv[2])).select("listing_id", "prediction").write.parquet(sys.argv[3])
"""


def test_records_are_held_against_their_own_day(spark):
    nan, image = float("nan"), "status string, price double, bed double, bath double, acre_lot double, city string, state string, zip_code double, house_size double, prev_sold_date date"

    def row(status, price=1.0, bed=0.0):
        return status, price, bed, None, None, "Town", None, None, None, None

    snapshot = [(1, *row("for_sale", nan)), (2, *row("for_sale")), (2, *row("for_sale"))]
    # Listing 1 is sold in the last second of 2 May and deleted at midnight; listing 3 is new on 3 May.
    changes = [(10, 1, "upsert", dt.datetime(2024, 5, 2, 23, 59, 59), *row("sold")), (11, 1, "delete", dt.datetime(2024, 5, 3), *[None] * 10),
               (12, 3, "upsert", dt.datetime(2024, 5, 3, 8), *row("for_sale")), (13, 3, "upsert", dt.datetime(2024, 5, 3, 8), *row("pending"))]
    records = [("in/2024-05-01/a.csv", 1, 1, *row("for_sale", nan, -0.0)), ("in/2024-05-02/a.csv", 1, 1, *row("for_sale", nan)), ("in/2024-05-03/a.csv", 1, 1, *row("sold")),
               ("in/2024-05-02/a.csv", 2, 3, *row("pending")), ("2024-05-03/a.csv", 2, 3, *row("pending")), ("in/2024-05-03/a.csv", 3, 2, *row("for_sale", None)),
               ("in/2024-13-03/a.csv", 1, 2, *row("for_sale")), ("in/a-2024-05-03.csv", 1, 2, *row("for_sale"))]
    got = deliveries.reconciled(spark.createDataFrame(records, f"file_name string, line_no int, listing_id bigint, {image}"),
                                spark.createDataFrame(snapshot, f"listing_id bigint, {image}"),
                                spark.createDataFrame(changes, f"change_id bigint, listing_id bigint, op string, changed_at timestamp_ntz, {image}"))
    assert {(r.file_name, r.line_no): (r.is_listed, r.differing_columns) for r in got.collect()} == {
        ("in/2024-05-01/a.csv", 1): (True, ""), ("in/2024-05-02/a.csv", 1): (True, "status,price"), ("in/2024-05-03/a.csv", 1): (False, None),
        ("in/2024-05-02/a.csv", 2): (False, None), ("2024-05-03/a.csv", 2): (True, ""), ("in/2024-05-03/a.csv", 3): (True, "price"),
        ("in/2024-13-03/a.csv", 1): (None, None), ("in/a-2024-05-03.csv", 1): (None, None)}
