"""Jobs over the listing change feed.

The feed arrives out of order and partly twice; every job first reduces it to
distinct changes.  Per-listing histories pair each change with its neighbour
in (changed_at, change_id) order through a range-partitioned sort, so a
listing changed very often is spread over many tasks (see
:mod:`estatelens.operators.sequences`); per-listing totals are aggregates with
map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.missing import is_present
from estatelens.operators import changes as ops
from estatelens.operators import quantiles, segments, sequences
from estatelens.session import run_dir
from estatelens.sources.tables import LISTING_COLUMNS, ROW_IMAGE_COLUMNS, listing_changes, listings

DEDUPED_COLUMNS = ["change_id", "listing_id", "op", "changed_at", "first_received_at", "n_copies", *ROW_IMAGE_COLUMNS]
CURRENT_COLUMNS = [*LISTING_COLUMNS, "last_changed_at"]


def dedupe_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per change, with its first arrival and the number of copies delivered."""
    return ops.dedupe_changes(listing_changes(spark, data_dir)).select(*DEDUPED_COLUMNS)


# Distinct changes: the earliest-received copy of each change_id.
DISTINCT_CHANGES_CTE_SQL = """
WITH distinct_changes AS (
  SELECT * EXCLUDE (rn, received_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY received_at) AS rn,
           min(received_at) OVER (PARTITION BY change_id) AS first_received_at,
           count(*) OVER (PARTITION BY change_id) AS n_copies
    FROM listing_changes) WHERE rn = 1
)
"""

DEDUPE_LISTING_CHANGES_SQL = DISTINCT_CHANGES_CTE_SQL + f"SELECT {', '.join(DEDUPED_COLUMNS)} FROM distinct_changes"


def apply_listing_changes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The listings after merging the change feed: upserts applied, deletes removed, the rest kept.

    The changes are recorded at ``path`` (a new table by default), on top of those already there.
    """
    path = path or run_dir(spark, "recorded-changes")
    ops.record_changes(listing_changes(spark, data_dir), path)
    return ops.with_changes(listings(spark, data_dir), ops.recorded_changes(spark, path))


APPLIED_CTE_SQL = DISTINCT_CHANGES_CTE_SQL + f"""
, snapshot AS (SELECT DISTINCT * FROM listings),
decided AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM distinct_changes) WHERE rn = 1
), current AS (
  SELECT s.* EXCLUDE (listing_id), s.listing_id, CAST(NULL AS TIMESTAMP) AS last_changed_at
  FROM snapshot s WHERE listing_id NOT IN (SELECT listing_id FROM decided)
  UNION ALL BY NAME
  SELECT d.listing_id, s.broker_id, {", ".join(f"d.{c}" for c in ROW_IMAGE_COLUMNS)}, d.changed_at AS last_changed_at
  FROM decided d LEFT JOIN snapshot s USING (listing_id) WHERE d.op = 'upsert'
)
"""

APPLY_LISTING_CHANGES_SQL = APPLIED_CTE_SQL + f"SELECT {', '.join(CURRENT_COLUMNS)} FROM current"


def late_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day of the change: changes, changes over a day late, the longest delay, redeliveries."""
    distinct = ops.dedupe_changes(listing_changes(spark, data_dir), ["changed_at"])
    late = F.col("first_received_at") > F.col("changed_at") + F.expr("INTERVAL 24 HOURS")
    return (distinct.groupBy(F.to_date("changed_at").alias("change_date")).agg(
        F.count(F.lit(1)).alias("n_changes"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.max(F.expr("timestampdiff(SECOND, changed_at, first_received_at)")).cast("bigint")
        .alias("max_delay_seconds"),
        F.count(F.when(F.col("n_copies") > 1, 1)).alias("n_redelivered")))


LATE_CHANGE_COUNTS_SQL = DISTINCT_CHANGES_CTE_SQL + """
SELECT CAST(changed_at AS DATE) AS change_date, count(*) AS n_changes,
       count(*) FILTER (WHERE first_received_at > changed_at + INTERVAL 24 HOURS) AS n_late,
       max(CAST(floor(epoch_us(first_received_at - changed_at) / 1000000) AS BIGINT)) AS max_delay_seconds,
       count(*) FILTER (WHERE n_copies > 1) AS n_redelivered
FROM distinct_changes GROUP BY change_date
"""


def _ordered_upserts(spark: SparkSession, data_dir: str, value: str) -> DataFrame:
    """Distinct upserts (earliest-received copy of each change) with one attribute of the row image."""
    columns = ["listing_id", "op", "changed_at", value]
    return ops.dedupe_changes(listing_changes(spark, data_dir), columns).where(F.col("op") == "upsert")


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, how its asking price moved over its upserts (ordered by change time, then id)."""
    rows = _ordered_upserts(spark, data_dir, "price").where(is_present("price"))
    moved = sequences.with_neighbor(rows, "listing_id", ["changed_at", "change_id"], ["price"])
    first = F.min_by(F.col("price"), ops.change_order())
    last = F.max_by(F.col("price"), ops.change_order())
    out = moved.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_prices"),
        F.count(F.when(F.col("has_prev") & (F.col("prev_price") != F.col("price")), 1)).alias("n_moves"),
        first.alias("first_price"), last.alias("last_price"),
        F.min("changed_at").alias("first_changed_at"), F.max("changed_at").alias("last_changed_at"))
    pct = F.when(F.col("first_price") != 0,
                 100 * (F.col("last_price") - F.col("first_price")) / F.col("first_price"))
    return out.select("listing_id", "n_prices", "n_moves", "first_price", "last_price", pct.alias("pct_change"),
                      "first_changed_at", "last_changed_at")


PRICE_CHANGE_HISTORY_SQL = DISTINCT_CHANGES_CTE_SQL + """
, c AS (SELECT * FROM distinct_changes),
u AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at, change_id) AS prev,
             row_number() OVER (PARTITION BY listing_id ORDER BY changed_at, change_id) AS rn_first,
             row_number() OVER (PARTITION BY listing_id ORDER BY changed_at DESC, change_id DESC) AS rn_last
      FROM c WHERE op = 'upsert' AND price IS NOT NULL AND NOT isnan(price)),
g AS (SELECT listing_id, count(*) AS n_prices, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> price) AS n_moves,
             max(price) FILTER (WHERE rn_first = 1) AS first_price, max(price) FILTER (WHERE rn_last = 1) AS last_price,
             min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
      FROM u GROUP BY listing_id)
SELECT listing_id, n_prices, n_moves, first_price, last_price,
       CASE WHEN first_price <> 0 THEN 100 * (last_price - first_price) / first_price END AS pct_change,
       first_changed_at, last_changed_at
FROM g
"""


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive status changes (from, to) across each listing's upserts."""
    rows = _ordered_upserts(spark, data_dir, "status")
    paired = sequences.with_neighbor(rows, "listing_id", ["changed_at", "change_id"], ["status"])
    steps = (paired.where(F.col("has_prev") & ~F.col("prev_status").eqNullSafe(F.col("status")))
             .select("listing_id", F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("n_transitions"), F.countDistinct("listing_id").alias("n_listings"))


STATUS_TRANSITION_COUNTS_SQL = DISTINCT_CHANGES_CTE_SQL + """
, c AS (SELECT * FROM distinct_changes),
u AS (SELECT listing_id, lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS rn
      FROM c WHERE op = 'upsert' WINDOW w AS (PARTITION BY listing_id ORDER BY changed_at, change_id))
SELECT from_status, to_status, count(*) AS n_transitions, count(DISTINCT listing_id) AS n_listings
FROM u WHERE rn > 1 AND from_status IS DISTINCT FROM to_status GROUP BY from_status, to_status
"""


def rank_states_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by median trimmed price on the current listings, after merging the feed."""
    # Trimming and ranking read the merged prices several times.
    merged = run_dir(spark, "current-prices")
    listings_as_of(listings(spark, data_dir), listing_changes(spark, data_dir)).select("state", "price").write.parquet(merged)
    cut = quantiles.trimmed_listings(spark.read.parquet(merged))
    return segments.rank_segments(cut, ["state"]).select("rank", "state", "median_price", "n_rows")


RANK_STATES_AFTER_CHANGES_SQL = APPLIED_CTE_SQL + """
, priced AS (SELECT * FROM current WHERE price IS NOT NULL AND NOT isnan(price)),
ranked_prices AS (SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM priced),
cutoff AS (SELECT min(price) AS c FROM ranked_prices WHERE rn >= ceil(0.9 * n)),
trimmed AS (SELECT priced.* FROM priced, cutoff WHERE priced.price < cutoff.c),
m AS (SELECT state, median(price) AS median_price, count(*) AS n_rows FROM trimmed GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, state ASC NULLS FIRST) AS INTEGER) AS rank,
       state, median_price, n_rows
FROM m
"""


def listing_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each listing's row images: one row per distinct upsert.

    An upsert is valid from its ``changed_at`` until the listing's next change
    (upsert or delete, ordered by change time then id); the last one is
    current (``valid_to`` NULL).  Lets analysts look up any listing's price
    and status as of a point in time.
    """
    distinct = ops.dedupe_changes(listing_changes(spark, data_dir), ["listing_id", "op", "changed_at", "status", "price"])
    with_next = sequences.with_neighbor(distinct, "listing_id", ["changed_at", "change_id"], ["changed_at"],
                                        previous=False).withColumnRenamed("next_changed_at", "valid_to")
    return with_next.where(F.col("op") == "upsert").select(
        "listing_id", "change_id", F.col("changed_at").alias("valid_from"), "valid_to", "status", "price",
        F.col("valid_to").isNull().alias("is_current"))


LISTING_PRICE_INTERVALS_SQL = DISTINCT_CHANGES_CTE_SQL + """
, w AS (SELECT *, lead(changed_at) OVER (PARTITION BY listing_id ORDER BY changed_at, change_id) AS valid_to
        FROM distinct_changes)
SELECT listing_id, change_id, changed_at AS valid_from, valid_to, status, price, valid_to IS NULL AS is_current
FROM w WHERE op = 'upsert'
"""


def price_drop_alerts(spark: SparkSession, data_dir: str, min_drop_pct: float = 10.0) -> DataFrame:
    """Upserts whose asking price fell at least ``min_drop_pct`` percent below the listing's previous price."""
    rows = _ordered_upserts(spark, data_dir, "price").where(is_present("price"))
    paired = sequences.with_neighbor(rows, "listing_id", ["changed_at", "change_id"], ["price"])
    steps = paired.select("listing_id", "change_id", "changed_at", F.col("prev_price").alias("previous_price"),
                          "price")
    drop = 100 * (F.col("previous_price") - F.col("price")) / F.col("previous_price")
    return (steps.where(F.col("previous_price") > 0).withColumn("drop_pct", drop)
            .where(F.col("drop_pct") >= min_drop_pct))


PRICE_DROP_ALERTS_SQL = DISTINCT_CHANGES_CTE_SQL + """
, s AS (SELECT listing_id, change_id, changed_at,
               lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at, change_id) AS previous_price, price
        FROM distinct_changes WHERE op = 'upsert' AND price IS NOT NULL AND NOT isnan(price)),
d AS (SELECT *, 100 * (previous_price - price) / previous_price AS drop_pct FROM s WHERE previous_price > 0)
SELECT * FROM d WHERE drop_pct >= 10.0
"""


AS_OF_DEFAULT = "2024-07-01 00:00:00"


def listings_as_of(snapshot: DataFrame, changes: DataFrame, as_of: str | None = None) -> DataFrame:
    """The listings as they stood at ``as_of``: the snapshot with every change made before then applied.

    Without ``as_of``, all changes count.  One plan with no table writes: two aggregates keyed by
    listing and a full outer join that reuses their partitioning.
    """
    if as_of is not None:
        changes = changes.where(F.col("changed_at") < F.lit(as_of).cast("timestamp_ntz"))
    return ops.with_changes(snapshot, ops.deciding_changes(ops.dedupe_changes(changes)))


def as_of_listing_state(spark: SparkSession, data_dir: str, as_of: str = AS_OF_DEFAULT) -> DataFrame:
    """The listings at ``as_of`` (default mid-year), rebuilt from the snapshot and the change feed."""
    return listings_as_of(listings(spark, data_dir), listing_changes(spark, data_dir), as_of)


AS_OF_LISTING_STATE_SQL = APPLIED_CTE_SQL.replace(
    "FROM distinct_changes) WHERE rn = 1",
    f"FROM distinct_changes WHERE changed_at < TIMESTAMP '{AS_OF_DEFAULT}') WHERE rn = 1") + \
    f"SELECT {', '.join(CURRENT_COLUMNS)} FROM current"


def normalized_status(c: str = "status"):
    """Status with case, surrounding spaces and inner spaces ignored ('For Sale ' -> 'for_sale')."""
    return F.regexp_replace(F.lower(F.trim(F.col(c))), r"\s+", "_")


def days_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing, whole days from its first for-sale upsert to the first later sold upsert.

    Statuses are compared case- and space-insensitively.  Both moments are
    aggregates keyed by listing (combined map-side); the sold side joins the
    one-row-per-listing listing moments, a many-to-one join that adaptive
    execution splits if one listing is hot.
    """
    upserts = _ordered_upserts(spark, data_dir, "status").withColumn("_status", normalized_status())
    moment = F.struct(F.col("changed_at"), F.col("change_id"))
    listed = (upserts.where(F.col("_status") == "for_sale").groupBy("listing_id")
              .agg(F.min(moment).alias("listed")))
    sold = (upserts.where(F.col("_status") == "sold").join(listed, "listing_id")
            .where(moment > F.col("listed"))
            .groupBy("listing_id").agg(F.min(moment).alias("sold"), F.first("listed").alias("listed")))
    return sold.select("listing_id", F.col("listed.changed_at").alias("listed_at"),
                       F.col("sold.changed_at").alias("sold_at"),
                       F.timestamp_diff("DAY", F.col("listed.changed_at"), F.col("sold.changed_at"))
                       .cast("bigint").alias("days_on_market"))


DAYS_ON_MARKET_SQL = DISTINCT_CHANGES_CTE_SQL + """
, u AS (SELECT *, regexp_replace(lower(trim(status)), '\\s+', '_', 'g') AS s FROM distinct_changes WHERE op = 'upsert'),
l AS (SELECT listing_id, arg_min(changed_at, (changed_at, change_id)) AS listed_at,
             min((changed_at, change_id)) AS lk FROM u WHERE s = 'for_sale' GROUP BY listing_id),
d AS (SELECT u.listing_id, arg_min(u.changed_at, (u.changed_at, u.change_id)) AS sold_at, any_value(l.listed_at) AS listed_at
      FROM u JOIN l USING (listing_id) WHERE u.s = 'sold' AND (u.changed_at, u.change_id) > l.lk GROUP BY u.listing_id)
SELECT listing_id, listed_at, sold_at, CAST(floor(epoch_us(sold_at - listed_at) / 86400000000) AS BIGINT) AS days_on_market FROM d
"""
