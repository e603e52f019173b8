"""Structured Streaming jobs over the listing change feed.

The feed is consumed as a stream in arrival order and in micro-batches of any
size.  Progress lives in each query's checkpoint folder; every sink is written
so that a micro-batch replayed after a failure or restart has no further
effect, which together gives exactly-once results across stops and restarts.

* :func:`run_latest_listing_state` appends each micro-batch's deciding changes
  to a table that is applied to the snapshot on reading (idempotent and
  order-free, see :mod:`estatelens.operators.changes`).
* :func:`run_daily_change_activity` keeps a durable table of first arrivals,
  partitioned by the month of the change; a batch only reads the months it
  touches.  Once a day's two-day allowance has passed, its totals are written
  down for good and read from there.
* :func:`run_change_price_quantile` keeps the ids of counted changes in a durable
  table and one small quantile sketch per micro-batch; an estimate merges the
  sketches, so no price is read twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.missing import is_present
from estatelens.operators import changes as ops
from estatelens.session import run_dir
from estatelens.sources.tables import CHANGE_SCHEMA, listings, read_if_exists, stream_table

# Days after the end of a change's day during which it still counts in the daily activity.
ALLOWANCE_DAYS = 2


def change_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``listing_changes`` table of ``data_dir`` read as a stream of its files."""
    return stream_table(spark, data_dir, "listing_changes", CHANGE_SCHEMA, max_files_per_trigger)


def run_query(writer, available_now: bool = True):
    """Start a query and wait for it: until the available input is processed, or until stopped."""
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    query.awaitTermination()
    return query


# --- current listings -----------------------------------------------------------

def run_latest_listing_state(changes: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Record the deciding changes of every micro-batch at ``path``; returns the (finished) query."""
    writer = (changes.writeStream
              .foreachBatch(lambda batch, _batch_id: ops.record_changes(batch, path))
              .option("checkpointLocation", checkpoint))
    return run_query(writer, available_now)


def latest_listing_state_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The current listings kept up to date from the change feed read as a stream.

    A later call with the same ``work`` folder goes on where the last one stopped.
    """
    work = work or run_dir(spark, "latest-listing-state")
    run_latest_listing_state(change_stream(spark, data_dir), f"{work}/changes", f"{work}/checkpoint")
    return ops.with_changes(listings(spark, data_dir), ops.recorded_changes(spark, f"{work}/changes"))


# --- daily activity ------------------------------------------------------------

def _first_arrivals(batch: DataFrame) -> DataFrame:
    first = F.min_by(F.struct("listing_id", "op", "changed_at"), F.col("received_at"))
    return (batch.groupBy("change_id")
            .agg(first.alias("f"), F.min("received_at").alias("first_received_at"))
            .select("change_id", "f.listing_id", "f.op", "f.changed_at", "first_received_at")
            .withColumn("change_date", F.to_date("changed_at"))
            .withColumn("change_month", F.trunc("change_date", "month")))


def _deadline():
    """The last moment at which a change still counts for its day."""
    return F.date_add("change_date", 1 + ALLOWANCE_DAYS).cast("timestamp_ntz")


def _counted(arrivals: DataFrame) -> DataFrame:
    return (arrivals.where("arrival = 'on_time'").groupBy("change_date", "op")
            .agg(F.count(F.lit(1)).alias("n_changes"), F.countDistinct("listing_id").alias("n_listings")))


def _not_closed(arrivals: DataFrame, last_closed: dt.date | None) -> DataFrame:
    """Arrivals of the days after last_closed; older months are not read."""
    if last_closed is None:
        return arrivals
    return arrivals.where((F.col("change_month") >= F.lit(last_closed.replace(day=1))) & (F.col("change_date") > F.lit(last_closed)))


def record_daily_activity(batch: DataFrame, batch_id: int, work: str) -> None:
    """Append the batch's new changes to the first arrivals, then close the days whose allowance has passed.

    The feed comes in order of receipt, so nothing on time can follow once a later receipt than a day's
    deadline has been seen.  Should it happen all the same, the change counts as too late: closed totals stay.

    Output of batch N goes to ``batch=N`` and is overwritten if the batch is replayed; earlier arrivals are
    looked up only in the months the batch touches (a literal list, pruning the scan to those folders).
    """
    spark, path = batch.sparkSession, f"{work}/first_arrivals"
    closed = read_if_exists(spark, f"{work}/closed_days")
    last_closed = None if closed is None else closed.where(F.col("batch") < batch_id).agg(F.max("change_date")).first()[0]
    firsts = _first_arrivals(batch)
    months = [r[0] for r in firsts.select("change_month").distinct().collect()]
    prior = read_if_exists(spark, path)
    if prior is not None:
        known = prior.where((F.col("batch") < batch_id) & F.col("change_month").isin(months)).select(
            "change_month", "change_id")
        firsts = firsts.join(known, ["change_month", "change_id"], "left_anti")
    on_time = F.col("first_received_at") <= _deadline()
    if last_closed is not None:
        on_time &= F.col("change_date") > F.lit(last_closed)
    (firsts.withColumn("arrival", F.when(on_time, "on_time").otherwise("late"))
     .write.mode("overwrite").partitionBy("arrival", "change_month").parquet(f"{path}/batch={batch_id}"))

    reached, arrivals = batch.agg(F.max("received_at")).first()[0], read_if_exists(spark, path)
    if reached is not None and arrivals is not None:
        due = _not_closed(arrivals, last_closed).where(_deadline() < F.lit(str(reached)).cast("timestamp_ntz"))
        _counted(due).write.mode("overwrite").parquet(f"{work}/closed_days/batch={batch_id}")


def daily_activity(spark: SparkSession, work: str) -> DataFrame:
    """Per (change_date, op): changes counted, their distinct listings, and changes dropped as too late.

    Totals of closed days are read as they were written; only open days and late changes are counted.
    """
    arrivals, closed = (read_if_exists(spark, f"{work}/{table}") for table in ("first_arrivals", "closed_days"))
    if arrivals is None:
        return spark.createDataFrame([], "change_date date, op string, n_changes bigint, n_listings bigint, n_dropped bigint")
    last_closed = None if closed is None else closed.agg(F.max("change_date")).first()[0]
    totals = _counted(_not_closed(arrivals, last_closed))
    if closed is not None:
        totals = totals.unionByName(closed.drop("batch"))
    dropped = arrivals.where("arrival = 'late'").groupBy("change_date", "op").agg(F.count(F.lit(1)).alias("n_dropped"))
    return totals.join(dropped, ["change_date", "op"], "full_outer").na.fill(0, ["n_changes", "n_listings", "n_dropped"])


def run_daily_change_activity(changes: DataFrame, work: str, available_now: bool = True):
    """Stream ``changes`` into the tables under ``work`` that :func:`daily_activity` reads; returns the (finished) query."""
    writer = (changes.writeStream.foreachBatch(lambda batch, batch_id: record_daily_activity(batch, batch_id, work))
              .option("checkpointLocation", f"{work}/checkpoint"))
    return run_query(writer, available_now)


def daily_change_activity_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Daily counts of upserts and deletes by event time, with a two-day allowance for late arrivals.

    A later call with the same ``work`` folder goes on where the last one stopped.
    """
    work = work or run_dir(spark, "daily-change-activity")
    run_daily_change_activity(change_stream(spark, data_dir), work)
    return daily_activity(spark, work)


DAILY_CHANGE_ACTIVITY_SQL = """
WITH firsts AS (
  SELECT change_id, arg_min(listing_id, received_at) AS listing_id, arg_min(op, received_at) AS op,
         arg_min(changed_at, received_at) AS changed_at, min(received_at) AS first_received_at
  FROM listing_changes GROUP BY change_id
), judged AS (
  SELECT *, CAST(changed_at AS DATE) AS change_date,
         first_received_at <= CAST(CAST(changed_at AS DATE) + 3 AS TIMESTAMP) AS on_time
  FROM firsts
)
SELECT change_date, op, count(*) FILTER (WHERE on_time) AS n_changes,
       count(DISTINCT CASE WHEN on_time THEN listing_id END) AS n_listings,
       count(*) FILTER (WHERE NOT on_time) AS n_dropped
FROM judged GROUP BY change_date, op
"""


# --- running price quantile ----------------------------------------------------------

#: Ids of a change table lie in ranges of this size; a batch is only checked against the ranges that it touches.
ID_RANGE = 1_000_000
#: Size of a sketch: its rank error is well below 0.5%.
SKETCH_SIZE = 1000


def record_prices(batch: DataFrame, batch_id: int, work: str) -> None:
    """Add a batch's new changes to the table of counted ids, and a sketch of their prices to that of sketches.

    Where copies of a change disagree, the earliest received one decides: the stream comes in that order, so
    it stands in the first batch that holds any.  Both writes replace what an earlier try of the batch left.
    """
    spark = batch.sparkSession
    first = F.min_by(F.struct("op", "price"), F.col("received_at"))
    changes = batch.groupBy("change_id").agg(first.alias("f")).select("change_id", "f.*", F.expr(f"change_id div {ID_RANGE}").alias("id_range"))
    prior = read_if_exists(spark, f"{work}/changes")
    if prior is not None:
        ranges = [r[0] for r in changes.select("id_range").distinct().collect()]
        known = prior.where((F.col("batch") < batch_id) & F.col("id_range").isin(ranges)).select("change_id")
        changes = changes.join(known, "change_id", "left_anti")
    path = f"{work}/changes/batch={batch_id}"
    changes.write.mode("overwrite").partitionBy("id_range").parquet(path)
    counted = read_if_exists(spark, path)
    if counted is not None:
        priced = counted.where((F.col("op") == "upsert") & is_present("price"))
        sketch = priced.agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("sketch"))
        sketch.write.mode("overwrite").parquet(f"{work}/sketches/batch={batch_id}")


def price_quantile(sketches: DataFrame, p: float = 0.9) -> DataFrame:
    """One row, ``n`` and ``quantile_90``: the number of prices and their quantile, from all sketches together."""
    merged = sketches.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("n", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias("quantile_90"))


def run_change_price_quantile(changes: DataFrame, work: str, available_now: bool = True) -> str:
    """Keep the running estimate in a one-row table under ``work`` (rewritten per micro-batch)."""
    path = f"{work}/estimate"

    def publish(batch: DataFrame, batch_id: int) -> None:
        record_prices(batch, batch_id, work)
        sketches = read_if_exists(batch.sparkSession, f"{work}/sketches")
        if sketches is not None:
            price_quantile(sketches).write.mode("overwrite").parquet(path)

    run_query(changes.writeStream.foreachBatch(publish).option("checkpointLocation", f"{work}/checkpoint"), available_now)
    return path


def approx_change_price_quantile_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The running 0.9 quantile of distinct upsert prices (the trim cutoff) after the whole stream.

    A later call with the same ``work`` folder goes on where the last one stopped.
    """
    path = run_change_price_quantile(change_stream(spark, data_dir), work or run_dir(spark, "change-price-quantile"))
    estimate = read_if_exists(spark, path)
    if estimate is None:
        estimate = spark.createDataFrame([], "n bigint, quantile_90 double")
    estimate = estimate.select("n", "quantile_90")
    # No priced upsert at all: report n = 0 and no quantile.
    return estimate.unionByName(
        spark.createDataFrame([(0, None)], "n bigint, quantile_90 double")).groupBy().agg(
        F.max("n").alias("n"), F.max("quantile_90").alias("quantile_90"))
