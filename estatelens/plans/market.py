"""The housing market: comparable sales of each home for sale, a monthly report per region, and a price index."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.missing import is_present
from estatelens.operators import changes as ops
from estatelens.operators import quantiles, segments, sequences
from estatelens.plans.changefeed import DISTINCT_CHANGES_CTE_SQL
from estatelens.plans.places import STATE_KEYS_CTE_SQL, raw_state_matches
from estatelens.sources.tables import listing_changes, listings, states


# --- comparable sales ---------------------------------------------------------------

def nearest_in_group(targets: DataFrame, candidates: DataFrame, group: str, value: str, key: str, carry: str,
                     k: int) -> DataFrame:
    """The ``k`` candidates of each target's group whose ``value`` lies nearest to the target's.

    Ties go to the smaller ``key``.  Returns one row per distinct (``group``, ``value``) of the targets with
    ``nearest``: up to ``k`` structs of ``distance``, ``key`` and ``carry``, nearest first.  Groups and values
    must be present in both inputs.

    The distinct values of both sides are sorted together over many tasks, and those with candidates are
    numbered.  The nearest ones of a target then have the k numbers up to its place and the k after it: a
    join on unique numbers, whatever the size of a group.
    """
    # Among candidates of equal value only the k smallest keys can be chosen.
    first = F.row_number().over(Window.partitionBy(group, value).orderBy(key))
    homes = (candidates.select(group, value, key, carry).withColumn("_n", first).where(F.col("_n") <= k)
             .groupBy(group, value).agg(F.collect_list(F.struct(key, carry)).alias("_candidates")))
    points = (homes.withColumn("_asked", F.lit(False))
              .unionByName(targets.select(group, value).distinct().withColumn("_asked", F.lit(True)), allowMissingColumns=True))
    # At equal values candidates stand before the target.
    placed = sequences.running_sum(points, [group, value, "_asked"], F.when(F.col("_asked"), 0).otherwise(1), "_number")
    numbered = placed.where(~F.col("_asked")).select(F.col(group).alias("_group"), F.col(value).alias("_near"), "_candidates", "_number")
    asked = (placed.where("_asked").select(group, value, F.explode(F.sequence(F.col("_number") - k + 1, F.col("_number") + k)).alias("_number")))
    found = (asked.join(numbered, "_number").where(F.col("_group") == F.col(group))
             .select(group, value, F.explode("_candidates").alias("_c"), F.abs(F.col("_near") - F.col(value)).alias("distance"))
             .groupBy(group, value).agg(F.collect_list(F.struct("distance", f"_c.{key}", f"_c.{carry}")).alias("_all")))
    return found.select(group, value, F.slice(F.sort_array("_all"), 1, k).alias("nearest"))


def comparable_sales(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Value each home for sale by the ``k`` sold homes of its postal code that are nearest in floor area.

    ``comparable_price`` is the median of their prices, NULL where the postal code has no sold home.  Homes
    without a postal code or floor area are left out.
    """
    homes = (listings(spark, data_dir).select("listing_id", "status", "price", "zip_code", "house_size")
             .where(F.col("status").isin("for_sale", "sold") & is_present("zip_code") & is_present("house_size"))
             .dropDuplicates(["listing_id"]))
    for_sale, sold = homes.where("status = 'for_sale'"), homes.where((F.col("status") == "sold") & is_present("price"))
    nearest = nearest_in_group(for_sale, sold, "zip_code", "house_size", "listing_id", "price", k)
    prices, n = F.sort_array("nearest.price"), F.size("nearest")
    median = (F.get(prices, F.expr("(size(nearest) - 1) div 2").cast("int")) + F.get(prices, F.expr("size(nearest) div 2").cast("int"))) / 2
    valued = nearest.select("zip_code", "house_size", n.cast("bigint").alias("n_comparables"), median.alias("comparable_price"))
    return for_sale.join(valued, ["zip_code", "house_size"], "left").select(
        "listing_id", "price", F.coalesce("n_comparables", F.lit(0).cast("bigint")).alias("n_comparables"), "comparable_price")


COMPARABLE_SALES_SQL = """
WITH homes AS (
  SELECT DISTINCT ON (listing_id) listing_id, status, price, zip_code, house_size FROM listings
  WHERE zip_code IS NOT NULL AND NOT isnan(zip_code) AND house_size IS NOT NULL AND NOT isnan(house_size)
), pairs AS (
  SELECT h.listing_id, s.price, row_number() OVER (
           PARTITION BY h.listing_id ORDER BY abs(h.house_size - s.house_size), s.listing_id) AS rn
  FROM homes h JOIN homes s USING (zip_code)
  WHERE h.status = 'for_sale' AND s.status = 'sold' AND s.price IS NOT NULL AND NOT isnan(s.price)
), valued AS (
  SELECT listing_id, count(*) AS n, median(price) AS comparable_price FROM pairs WHERE rn <= 5 GROUP BY listing_id
)
SELECT h.listing_id, h.price, coalesce(v.n, 0) AS n_comparables, v.comparable_price
FROM homes h LEFT JOIN valued v USING (listing_id) WHERE h.status = 'for_sale'
"""


# --- monthly report -------------------------------------------------------------------

def listing_transitions(snapshot: DataFrame, distinct_changes: DataFrame, columns: list[str]) -> DataFrame:
    """Every change with the listing's row just before it: ``columns`` and ``before_<column>``.

    Before its first change a listing has its snapshot row; before that row, after a delete and for new
    listings all ``before_`` columns are NULL.  A delete's own columns are NULL.
    """
    changed = distinct_changes.select("listing_id").distinct()
    start = (snapshot.dropDuplicates(["listing_id"]).join(changed, "listing_id", "left_semi")
             .select("listing_id", *columns, F.lit("snapshot").alias("op")))
    steps = distinct_changes.select("listing_id", "change_id", "changed_at", "op", *[
        F.when(F.col("op") == "upsert", F.col(c)).alias(c) for c in columns])
    # NULL sorts first, so the snapshot row precedes all changes.
    both = steps.unionByName(start, allowMissingColumns=True)
    return (sequences.with_neighbor(both, "listing_id", ["changed_at", "change_id"], columns, prefix="before_")
            .where(F.col("op") != "snapshot").drop("has_before"))


def is_sale():
    """Whether a transition sells a home: it is 'sold' now and was not just before."""
    return (F.col("status") == "sold") & ~F.col("before_status").eqNullSafe(F.lit("sold"))


def monthly_market(snapshot: DataFrame, distinct_changes: DataFrame, reference: DataFrame) -> DataFrame:
    """Sales, median sale price, homes for sale and months of supply per calendar month and census region.

    A sale is an upsert to status 'sold' of a listing that was not 'sold' just before.  The stock of a month
    is the snapshot's homes for sale plus all that came on the market by its end, less all that left it.
    Regions follow the state as typed, NULL where it matches none.  Months run from the first change to the
    last; those without a sale or a home for sale are left out.
    """
    moves = listing_transitions(snapshot, distinct_changes, ["status", "state", "price"]).withColumn("month", F.trunc("changed_at", "MM"))
    sales = moves.where(is_sale()).select("month", "state", "price")
    came = moves.where("status = 'for_sale'").select("month", "state", F.lit(1).alias("more"))
    left = moves.where("before_status = 'for_sale'").select("month", F.col("before_state").alias("state"), F.lit(-1).alias("more"))
    # Homes for sale in the snapshot have no month: they come before all changes.
    stocked = snapshot.dropDuplicates(["listing_id"]).where("status = 'for_sale'").select(F.lit(None).cast("date").alias("month"), "state", F.lit(1).alias("more"))
    flows = came.union(left).union(stocked).groupBy("month", "state").agg(F.sum("more").alias("more"))

    typed = snapshot.select("state").union(distinct_changes.select("state"))
    regions = raw_state_matches(typed, reference).select("raw_state", "census_region")

    def in_regions(rows: DataFrame) -> DataFrame:
        return rows.join(regions, F.col("state").eqNullSafe(F.col("raw_state")), "left").drop("raw_state", "state")

    sales = in_regions(sales)
    counts = sales.groupBy("month", "census_region").agg(F.count(F.lit(1)).alias("n_sales"))
    medians = segments.grouped_median(sales, ["month", "census_region"], "price", median_name="median_sale_price").drop("n_rows")

    # From here on there is one row per month and region, of which there are few.
    flows = in_regions(flows).groupBy("month", "census_region").agg(F.sum("more").alias("more"))
    first, last = distinct_changes.agg(F.trunc(F.min("changed_at"), "MM"), F.trunc(F.max("changed_at"), "MM")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    grid = flows.select("census_region").union(counts.select("census_region")).distinct().withColumn("month", F.explode(months))
    still = grid.select("month", "census_region", F.lit(0).alias("more"))
    by_month = Window.partitionBy("census_region").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stock = (flows.union(still).groupBy("month", "census_region").agg(F.sum("more").alias("more"))
             .withColumn("n_for_sale", F.sum("more").over(by_month)).where("month IS NOT NULL").drop("more"))

    measures = ["n_sales", "median_sale_price", "n_for_sale"]
    report = (stock.unionByName(counts, allowMissingColumns=True).unionByName(medians, allowMissingColumns=True)
              .groupBy("month", "census_region").agg(*[F.max(c).alias(c) for c in measures]).fillna(0, ["n_sales", "n_for_sale"]))
    supply = F.when(F.col("n_sales") > 0, F.col("n_for_sale") / F.col("n_sales"))
    return report.where("n_sales > 0 OR n_for_sale > 0").withColumn("months_of_supply", supply)


def monthly_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market per month and census region, from the listings and the change feed."""
    changes = ops.dedupe_changes(listing_changes(spark, data_dir), ["listing_id", "op", "changed_at", "status", "state", "price"])
    return monthly_market(listings(spark, data_dir).select("listing_id", "status", "state", "price"), changes, states(spark, data_dir))


MONTHLY_MARKET_REPORT_SQL = DISTINCT_CHANGES_CTE_SQL + STATE_KEYS_CTE_SQL.replace("WITH state_keys", ", state_keys") + """
, events AS (
  SELECT DISTINCT ON (listing_id) listing_id, CAST(NULL AS TIMESTAMP) AS changed_at, CAST(NULL AS BIGINT) AS change_id,
         'snapshot' AS op, status, state, price FROM listings
  UNION ALL SELECT listing_id, changed_at, change_id, op, CASE WHEN op = 'upsert' THEN status END,
         CASE WHEN op = 'upsert' THEN state END, CASE WHEN op = 'upsert' THEN price END FROM distinct_changes
), spans AS (
  SELECT *, lag(status) OVER w AS before, lead(changed_at) OVER w AS until FROM events
  WINDOW w AS (PARTITION BY listing_id ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST)
), placed AS (
  SELECT s.*, k.census_region FROM spans s LEFT JOIN state_keys k ON k.key = lower(trim(nfc_normalize(s.state)))
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(changed_at)), date_trunc('month', max(changed_at)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM distinct_changes
), sales AS (
  SELECT CAST(date_trunc('month', changed_at) AS DATE) AS month, census_region, count(*) AS n_sales,
         median(price) FILTER (WHERE NOT isnan(price)) AS median_sale_price
  FROM placed WHERE op = 'upsert' AND status = 'sold' AND before IS DISTINCT FROM 'sold' GROUP BY ALL
), stock AS (
  SELECT m.month, p.census_region, count(*) AS n_for_sale FROM months m JOIN placed p
  ON p.status = 'for_sale' AND (p.changed_at IS NULL OR p.changed_at < m.month + INTERVAL 1 MONTH)
     AND (p.until IS NULL OR p.until >= m.month + INTERVAL 1 MONTH)
  GROUP BY ALL
)
SELECT coalesce(a.month, b.month) AS month, coalesce(a.census_region, b.census_region) AS census_region,
       coalesce(n_sales, 0) AS n_sales, median_sale_price, coalesce(n_for_sale, 0) AS n_for_sale,
       CASE WHEN n_sales > 0 THEN coalesce(n_for_sale, 0) / n_sales END AS months_of_supply
FROM sales a FULL JOIN stock b ON a.month = b.month AND a.census_region IS NOT DISTINCT FROM b.census_region
"""


# --- repeat-sales price index -----------------------------------------------------------

def repeat_sale_steps(sales: DataFrame) -> DataFrame:
    """How prices moved between two sales of one home, summed per pair of months.

    sales has listing_id, changed_at, change_id and a positive price.  Only consecutive sales of a home in
    different months count.  Returns from_month, to_month, n_pairs and log_ratio, the sum of
    ln(later price / earlier price).
    """
    dated = sales.withColumn("month", F.trunc("changed_at", "MM"))
    return (sequences.with_neighbor(dated, "listing_id", ["changed_at", "change_id"], ["month", "price"], prefix="before_")
            .where("before_month < month").groupBy(F.col("before_month").alias("from_month"), F.col("month").alias("to_month"))
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum(F.log(F.col("price") / F.col("before_price"))).alias("log_ratio")))


def monthly_levels(steps: list[tuple[dt.date, dt.date, int, float]]) -> list[tuple[dt.date, int, float | None]]:
    """Rows (month, n_pairs, price_index) whose levels fit all repeat sales best, by least squares.

    The earliest month has 100.  Months that no chain of repeat sales links to it have no index.
    """
    months = sorted({month for step in steps for month in step[:2]})
    place = {month: i for i, month in enumerate(months)}
    pairs, rises = np.zeros((len(months), len(months))), np.zeros(len(months))
    for earlier, later, n, log_ratio in steps:
        i, j = place[earlier], place[later]
        pairs[i, j] = pairs[j, i] = n
        rises[i] -= log_ratio
        rises[j] += log_ratio
    linked = np.arange(len(months)) == 0
    while (reached := linked | (pairs[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = reached
    # The normal equations of the fit; the earliest month's level is 0.
    later = np.flatnonzero(linked)[1:]
    equations = np.diag(pairs.sum(axis=0)) - pairs
    levels = np.zeros(len(months))
    levels[later] = np.linalg.solve(equations[np.ix_(later, later)], rises[later])
    return [(month, int(pairs[i].sum()), float(100 * np.exp(levels[i])) if linked[i] else None) for i, month in enumerate(months)]


def repeat_sales_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly house price index from homes sold more than once.

    Comparing each home with itself keeps a changing mix of homes from passing for a change in prices.
    Placeholder prices (0 and 1) and the top tenth of sale prices are left out.  Spark sums the repeat sales
    per pair of months; only these sums, whose number the calendar bounds, reach the driver for the fit.
    """
    changes = ops.dedupe_changes(listing_changes(spark, data_dir), ["listing_id", "op", "changed_at", "status", "price"])
    moves = listing_transitions(listings(spark, data_dir).select("listing_id", "status", "price"), changes, ["status", "price"])
    sales = moves.where(is_sale() & is_present("price") & (F.col("price") > 1)).select("listing_id", "change_id", "changed_at", "price")
    steps = repeat_sale_steps(quantiles.trimmed_listings(sales)).collect()
    return spark.createDataFrame(monthly_levels([tuple(step) for step in steps]), "month date, n_pairs bigint, price_index double")
