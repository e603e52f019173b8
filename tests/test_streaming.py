"""Streaming jobs: final results against SQL, and batching / restart laws on staged deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from estatelens.operators import changes as ops
from estatelens.plans import changefeed, ingest
from estatelens.session import run_dir
from estatelens.sources.tables import CHANGE_SCHEMA, listing_changes, listing_files, listings
from estatelens.streaming import changes as streams
from estatelens.streaming import feed as feed_streams
from tests.support import assert_matches_sql, duckdb_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_latest_state_stream_matches_batch_merge(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(streams.latest_listing_state_stream(spark, folder), folder,
                       changefeed.APPLY_LISTING_CHANGES_SQL)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_daily_activity_stream_matches_sql(spark, request, scale):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(streams.daily_change_activity_stream(spark, folder), folder,
                       streams.DAILY_CHANGE_ACTIVITY_SQL)


def test_ingest_stream_matches_batch_ingest(spark, sf001):
    assert_matches_sql(feed_streams.ingest_listing_files_stream(spark, sf001), sf001, ingest.INGEST_LISTING_FILES_SQL)


def test_quantile_stream_counts_each_change_once(spark, sf001):
    row = streams.approx_change_price_quantile_stream(spark, sf001).collect()
    assert len(row) == 1
    n, q = row[0]["n"], row[0]["quantile_90"]
    _, rows = duckdb_rows(sf001, f"""
        WITH u AS (SELECT DISTINCT change_id, price FROM listing_changes
                   WHERE op = 'upsert' AND price IS NOT NULL AND NOT isnan(price))
        SELECT count(*), count(*) FILTER (WHERE price < {q}), count(*) FILTER (WHERE price <= {q}) FROM u""")
    total, below, upto = rows[0]
    assert n == total
    assert below + 1 - 0.01 * n - 1 <= 0.9 * n <= upto + 0.01 * n + 1


def _stage_changes(spark, folder, target, parts):
    """Split the change table into ``parts`` files in arrival order (staged deliveries for the test)."""
    rows = listing_changes(spark, folder).withColumn(
        "_part", F.ntile(parts).over(Window.orderBy("received_at", "change_id")))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(target, f"part-{i:03d}")
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _staged_stream(spark, inbox):
    return spark.readStream.schema(CHANGE_SCHEMA).option("recursiveFileLookup", True) \
        .option("maxFilesPerTrigger", 1).parquet(inbox)


def test_change_streams_survive_restart(spark, odd, tmp_path):
    staged = _stage_changes(spark, odd, str(tmp_path / "staged"), 6)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    work = run_dir(spark, "stream-restart")
    # First run sees half the deliveries, the second run resumes from the same checkpoints.
    for chunk in (staged[:3], staged[3:]):
        for path in chunk:
            os.rename(path, inbox / os.path.basename(path))
        streams.run_latest_listing_state(_staged_stream(spark, str(inbox)), f"{work}/changes", f"{work}/ckpt-state")
        streams.run_daily_change_activity(_staged_stream(spark, str(inbox)), f"{work}/daily")
    current = ops.with_changes(listings(spark, odd), ops.recorded_changes(spark, f"{work}/changes"))
    assert_matches_sql(current, odd, changefeed.APPLY_LISTING_CHANGES_SQL)
    activity = streams.daily_activity(spark, f"{work}/daily")
    assert_matches_sql(activity, odd, streams.DAILY_CHANGE_ACTIVITY_SQL)


def test_totals_of_closed_days_are_final(spark):
    # Made-up changes: (change_id, listing_id, day of the change, moment of receipt), one batch each.
    def batch(*rows):
        full = [{f.name: None for f in CHANGE_SCHEMA} | {"change_id": c, "listing_id": l, "op": "upsert", "changed_at": dt.datetime.fromisoformat(day),
                                                         "received_at": dt.datetime.fromisoformat(received)} for c, l, day, received in rows]
        return spark.createDataFrame([tuple(row.values()) for row in full], CHANGE_SCHEMA)

    def totals():
        return {str(r["change_date"]): tuple(r)[2:] for r in streams.daily_activity(spark, work).collect()}

    work = run_dir(spark, "closed-days")
    assert totals() == {}
    first = batch((1, 1, "2024-01-31", "2024-01-31T10:00"), (2, 1, "2024-01-31", "2024-02-03"), (3, 2, "2024-02-01", "2024-02-03"))
    for number in (0, 0):
        streams.record_daily_activity(first, number, work)
    assert totals() == {"2024-01-31": (2, 1, 0), "2024-02-01": (1, 1, 0)}
    second = batch((4, 3, "2024-01-31", "2024-02-03T00:00:01"), (5, 3, "2024-02-01", "2024-02-03T00:00:01"), (1, 1, "2024-01-31", "2024-02-03T00:00:01"))
    for number in (1, 1):
        streams.record_daily_activity(second, number, work)
    assert totals() == {"2024-01-31": (2, 1, 1), "2024-02-01": (2, 2, 0)}
    assert [str(r[0]) for r in spark.read.parquet(f"{work}/closed_days").select("change_date").collect()] == ["2024-01-31"]
    # Out of order: received on time, but delivered after its day was closed.
    streams.record_daily_activity(batch((6, 4, "2024-01-31", "2024-02-01")), 2, work)
    assert totals() == {"2024-01-31": (2, 1, 2), "2024-02-01": (2, 2, 0)}


def test_stream_jobs_go_on_from_their_work_folder(spark, sf0001, tmp_path):
    changes = listing_changes(spark, sf0001).withColumn("_part", F.ntile(2).over(Window.orderBy("received_at", "change_id")))
    lines, folder = listing_files(spark, sf0001), str(tmp_path / "tables")
    for part in (1, 2):
        changes.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(f"{folder}/listing_changes.parquet")
        lines.where(F.col("line_no") % 2 == part - 1).write.mode("append").parquet(f"{folder}/listing_files.parquet")
        activity = streams.daily_change_activity_stream(spark, folder, f"{tmp_path}/daily")
        estimate = streams.approx_change_price_quantile_stream(spark, folder, f"{tmp_path}/quantile")
        loaded = feed_streams.ingest_listing_files_stream(spark, folder, f"{tmp_path}/feed")
    assert_matches_sql(activity, sf0001, streams.DAILY_CHANGE_ACTIVITY_SQL)
    assert_matches_sql(loaded, sf0001, ingest.INGEST_LISTING_FILES_SQL)
    _, want = duckdb_rows(sf0001, """SELECT count(DISTINCT change_id) FROM listing_changes
                                     WHERE op = 'upsert' AND price IS NOT NULL AND NOT isnan(price)""")
    assert estimate.first()["n"] == want[0][0]


def test_lines_are_kept_by_the_month_of_their_file(spark):
    names = [("incoming/2024-03-31/feed-001-00001.csv",), ("incoming/2023-12-01/2024-01-01.csv",), ("undated-1.csv",)]
    assert [r[0] for r in spark.createDataFrame(names, "file_name string").select(feed_streams.file_month()).collect()] == [202403, 202312, 0]


def test_lines_of_one_file_may_arrive_in_parts_and_again(spark, sf0001):
    lines = listing_files(spark, sf0001)
    work = run_dir(spark, "feed-parts")
    even = F.col("line_no") % 2 == 0
    for number, part in enumerate([lines.where(even), lines.where(~even), lines]):
        feed_streams.ingest_batch(part, number, work)
    assert_matches_sql(feed_streams.ingested_listings(spark, work), sf0001, ingest.INGEST_LISTING_FILES_SQL)


def test_quantile_stream_ignores_copies_across_batches(spark, sf001, tmp_path):
    staged = _stage_changes(spark, sf001, str(tmp_path / "staged"), 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Redeliver the first delivery again as a later file: every change in it arrives twice.
    os.rename(staged[0], inbox / "part-000")
    spark.read.parquet(str(inbox / "part-000")).write.parquet(str(inbox / "part-999"))
    for path in staged[1:]:
        os.rename(path, inbox / os.path.basename(path))
    work = run_dir(spark, "quantile-copies")
    path = streams.run_change_price_quantile(_staged_stream(spark, str(inbox)), work)
    n = spark.read.parquet(path).first()["n"]
    _, rows = duckdb_rows(sf001, """SELECT count(DISTINCT change_id) FROM listing_changes
                                    WHERE op = 'upsert' AND price IS NOT NULL AND NOT isnan(price)""")
    assert n == rows[0][0]


def test_quantile_stream_counts_late_changes_once_after_a_stop(spark, tmp_path):
    # Made-up changes: a copy of the first arrives 16 days later, and one received early is delivered last.
    days = [("2024-03-01", 1), ("2024-03-09", 2), ("2024-03-22", 3), ("2024-03-17", 1), ("2024-03-02", 4)]
    inbox, work = tmp_path / "inbox", run_dir(spark, "quantile-late")
    inbox.mkdir()
    for i, (day, change) in enumerate(days):
        row = {f.name: None for f in CHANGE_SCHEMA} | {"change_id": change, "listing_id": change, "op": "upsert", "price": 10.0 * change,
                                                       "changed_at": dt.datetime.fromisoformat(day), "received_at": dt.datetime.fromisoformat(day)}
        spark.createDataFrame([tuple(row.values())], CHANGE_SCHEMA).write.parquet(str(inbox / f"part-{i}"))
        path = streams.run_change_price_quantile(_staged_stream(spark, str(inbox)), work)
    assert spark.read.parquet(path).first()["n"] == 4


def test_quantile_stream_follows_the_earliest_copy(spark, odd, tmp_path):
    # In these tables copies of a change disagree; any batching must count what the first copy says.
    expected = duckdb_rows(odd, """SELECT count(*) FROM (SELECT arg_min(struct_pack(op := op, price := price), received_at) AS f FROM listing_changes GROUP BY change_id)
                                   WHERE f.op = 'upsert' AND f.price IS NOT NULL AND NOT isnan(f.price)""")[1][0][0]
    assert streams.approx_change_price_quantile_stream(spark, odd).first()["n"] == expected
    staged = _stage_changes(spark, odd, str(tmp_path), 5)
    path = streams.run_change_price_quantile(_staged_stream(spark, os.path.dirname(staged[0])), run_dir(spark, "quantile-disagreeing"))
    assert spark.read.parquet(path).first()["n"] == expected
