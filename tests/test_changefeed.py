"""Change-feed jobs against their SQL statements, and the merge laws."""

import pytest
from pyspark.sql import functions as F

from estatelens.operators import changes as ops
from estatelens.plans import changefeed
from estatelens.session import run_dir
from estatelens.sources.tables import listing_changes, listings
from tests.support import assert_matches_sql, assert_same_rows

CHECKED = [
    (changefeed.dedupe_listing_changes, changefeed.DEDUPE_LISTING_CHANGES_SQL),
    (changefeed.apply_listing_changes, changefeed.APPLY_LISTING_CHANGES_SQL),
    (changefeed.late_change_counts, changefeed.LATE_CHANGE_COUNTS_SQL),
    (changefeed.price_change_history, changefeed.PRICE_CHANGE_HISTORY_SQL),
    (changefeed.status_transition_counts, changefeed.STATUS_TRANSITION_COUNTS_SQL),
    (changefeed.rank_states_after_changes, changefeed.RANK_STATES_AFTER_CHANGES_SQL),
    (changefeed.listing_price_intervals, changefeed.LISTING_PRICE_INTERVALS_SQL),
    (changefeed.price_drop_alerts, changefeed.PRICE_DROP_ALERTS_SQL),
    (changefeed.as_of_listing_state, changefeed.AS_OF_LISTING_STATE_SQL),
    (changefeed.days_on_market, changefeed.DAYS_ON_MARKET_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_changefeed_job_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, folder), folder, sql, rel=1e-7)


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def test_merge_is_idempotent_and_order_free(spark, odd):
    snapshot, feed = listings(spark, odd), listing_changes(spark, odd)
    expected = _rows(changefeed.apply_listing_changes(spark, odd))

    # Applying the whole feed again changes nothing.
    path = run_dir(spark, "merge-law")
    for _ in range(2):
        assert_same_rows(*_rows(changefeed.apply_listing_changes(spark, odd, path)), *expected)

    # Batches by arrival day, newest first, with one batch replayed, give the same listings.
    path = run_dir(spark, "merge-law")
    days = sorted({r[0] for r in feed.select(F.to_date("received_at")).distinct().collect()}, reverse=True)
    chunks = [days[i:i + 60] for i in range(0, len(days), 60)]
    for chunk in chunks + chunks[:1]:
        ops.record_changes(feed.where(F.to_date("received_at").isin(chunk)), path)
    assert_same_rows(*_rows(ops.with_changes(snapshot, ops.recorded_changes(spark, path))), *expected)

    # The recorded changes, reduced to one per listing in a new table, still take late batches.
    reduced = run_dir(spark, "merge-law")
    ops.recorded_changes(spark, path).write.parquet(reduced)
    ops.record_changes(feed.where(F.to_date("received_at").isin(chunks[-1])), reduced)
    assert_same_rows(*_rows(ops.with_changes(snapshot, ops.recorded_changes(spark, reduced))), *expected)


def test_a_merge_that_stops_loses_nothing(spark, sf0001):
    path = run_dir(spark, "stopped-merge")
    snapshot, feed = listings(spark, sf0001), listing_changes(spark, sf0001)
    early = feed.where("changed_at < TIMESTAMP_NTZ '2024-06-01'")

    def current():
        return _rows(ops.with_changes(snapshot, ops.recorded_changes(spark, path)))

    failing = feed.withColumn("price", F.when(F.col("changed_at") > F.lit("2024-06-02").cast("timestamp_ntz"),
                                              F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("price")))
    for applied in (feed.limit(0), early):
        ops.record_changes(applied, path)
        before = current()
        with pytest.raises(Exception, match="stopped"):
            ops.record_changes(failing, path)
        assert_same_rows(*current(), *before)
    assert_same_rows(*_rows(changefeed.apply_listing_changes(spark, sf0001, path)), *_rows(changefeed.apply_listing_changes(spark, sf0001)))


def test_listings_without_recorded_changes_are_the_snapshot(spark, sf0001):
    snapshot = listings(spark, sf0001)
    rows = ops.with_changes(snapshot, ops.recorded_changes(spark, run_dir(spark, "nothing-recorded")))
    assert rows.columns == changefeed.CURRENT_COLUMNS
    assert_same_rows(*_rows(rows.drop("last_changed_at")), *_rows(snapshot.distinct()))


def test_as_of_after_the_last_change_equals_the_merge(spark, odd):
    late = changefeed.listings_as_of(listings(spark, odd), listing_changes(spark, odd), "2100-01-01 00:00:00")
    assert_same_rows(*_rows(late), *_rows(changefeed.apply_listing_changes(spark, odd)))


def test_neighbors_cross_partition_boundaries_of_a_hot_key(spark):
    from estatelens.operators import sequences
    # One hot key with most rows plus small keys, split over many ranges.
    rows = [(1, i, float(i % 7)) for i in range(500)] + [(k, 0, 1.0) for k in range(2, 40)] + [(0, 5, 2.0), (0, 9, 3.0)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    out = sequences.with_neighbor(df, "k", ["t"], ["v"], partitions=16).collect()
    by_row = {(r["k"], r["t"]): r for r in out}
    assert len(out) == len(rows)
    for k, t, _ in rows:
        earlier = [x for x in rows if x[0] == k and x[1] < t]
        want = max(earlier, key=lambda x: x[1])[2] if earlier else None
        assert by_row[(k, t)]["prev_v"] == want and by_row[(k, t)]["has_prev"] == bool(earlier)
    nxt = {(r["k"], r["t"]): r["next_v"] for r in sequences.with_neighbor(df, "k", ["t"], ["v"], previous=False,
                                                                          partitions=7).collect()}
    assert nxt[(1, 498)] == float(499 % 7) and nxt[(1, 499)] is None and nxt[(0, 5)] == 3.0
