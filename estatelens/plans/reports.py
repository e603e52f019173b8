"""Profiling, trimming and segment reports over the listing export.

Each public function is one named job: it takes the session and the folder
holding the tables and returns a DataFrame.  "Trimmed" listings are the rows
whose price is present and strictly below the exact 0.9 price quantile (the
smallest price with at least 90% of priced rows at or below it); the
segment reports describe that population, the market without its top tenth.

Constants ending in ``_SQL`` state what a job returns in plain SQL over the
tables ``listings`` and ``states``; the test-suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.labels import cap_value, code_text, concat_label
from estatelens.functions.missing import is_present
from estatelens.operators import profile, quantiles, segments
from estatelens.session import run_dir
from estatelens.sources.tables import LISTING_COLUMNS, NUMERIC_ATTRIBUTES, listings

TRIM_PROBABILITY = 0.9
QUANTILE_PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
# Numeric attributes correlated with price, in report order.
CORRELATED_COLUMNS = ["bed", "bath", "acre_lot", "zip_code", "house_size", "price"]
# Columns whose gaps are profiled per state.
PROFILED_COLUMNS = ["broker_id", "status", "price", "bed", "bath", "acre_lot", "city", "zip_code",
                    "house_size", "prev_sold_date"]

# Shared SQL prefix: priced rows, the exact cutoff and the trimmed rows.
TRIMMED_CTE_SQL = """
WITH priced AS (
  SELECT * FROM listings WHERE price IS NOT NULL AND NOT isnan(price)
), ranked_prices AS (
  SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM priced
), cutoff AS (
  SELECT min(price) AS c FROM ranked_prices WHERE rn >= ceil(0.9 * n)
), trimmed AS (
  SELECT priced.* FROM priced, cutoff WHERE priced.price < cutoff.c
)
"""


def trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced strictly below the exact 0.9 price quantile, repeated rows kept."""
    return quantiles.trimmed_listings(listings(spark, data_dir), TRIM_PROBABILITY, exact=True)


# --- cleaning ---------------------------------------------------------------

DROP_UNPRICED_LISTINGS_SQL = "SELECT * FROM listings WHERE price IS NOT NULL AND NOT isnan(price)"


def drop_unpriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing whose target price is present (neither NULL nor NaN)."""
    return quantiles.priced(listings(spark, data_dir))


def trim_price_outliers(spark: SparkSession, data_dir: str, relative_error: float = 0.001,
                        view_name: str = "trimmed_listings") -> DataFrame:
    """Drop unpriced rows and rows at or above the sketch 0.9 price quantile.

    The cutoff comes from a quantile sketch (one pass, bounded memory), the
    trimmed rows are written as a table under the shared folder, and the table
    is registered as ``view_name`` so SQL reports can read it by name.
    """
    source = listings(spark, data_dir)
    cutoff = quantiles.price_cutoff(source, TRIM_PROBABILITY, exact=False, relative_error=relative_error)
    kept = quantiles.trim_below(source, cutoff).withColumn("cutoff", F.lit(cutoff).cast("double"))
    path = f"{run_dir(spark, 'trimmed-listings')}/table"
    kept.write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(view_name)
    return table


def dedupe_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing_id; copies of a listing are identical, so any copy serves."""
    return listings(spark, data_dir).dropDuplicates(["listing_id"])


DEDUPE_LISTINGS_SQL = "SELECT DISTINCT * FROM listings"


def preview_listings(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """A first look at ``n`` listing rows, all columns unchanged."""
    return listings(spark, data_dir).limit(n)


# --- quantiles ----------------------------------------------------------------

EXACT_PRICE_QUANTILES_SQL = """
WITH priced AS (SELECT price FROM listings WHERE price IS NOT NULL AND NOT isnan(price)),
ranked AS (SELECT price, row_number() OVER (ORDER BY price) AS rn, count(*) OVER () AS n FROM priced),
probs AS (SELECT unnest([0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS probability)
SELECT CAST(probability AS DOUBLE) AS probability, min(price) AS price
FROM probs, ranked WHERE rn >= greatest(1, ceil(probability * n))
GROUP BY probability
"""


def exact_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower price quantiles (always observed prices) over priced listings."""
    values = quantiles.exact_quantiles(listings(spark, data_dir), "price", QUANTILE_PROBABILITIES)
    rows = [(p, v) for p, v in zip(QUANTILE_PROBABILITIES, values) if v is not None]
    schema = T.StructType([T.StructField("probability", T.DoubleType()), T.StructField("price", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def approx_price_quantiles(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Sketch price quantiles: one pass, bounded state, rank error within ``relative_error * n``."""
    accuracy = int(round(1.0 / relative_error))
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBABILITIES])
    row = (listings(spark, data_dir).where(is_present("price"))
           .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("price", probs, accuracy).alias("q")))
    return (row.where(F.col("n") > 0)
            .select(F.explode(F.arrays_zip(probs.alias("probability"), F.col("q").alias("price"))).alias("z"))
            .select(F.col("z.probability").cast("double").alias("probability"),
                    F.col("z.price").cast("double").alias("price")))


# --- profiles ---------------------------------------------------------------

def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing column with its type name and role (numeric, categorical, other)."""
    return profile.column_roles(spark, listings(spark, data_dir).schema)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and NaN counts of every listing column in one pass, before cleaning."""
    return profile.null_counts(listings(spark, data_dir))


NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in NUMERIC_ATTRIBUTES else "CAST(0 AS BIGINT)")
    + " AS nan_count, count(*) AS n_rows FROM listings"
    for i, c in enumerate(LISTING_COLUMNS))


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric attribute."""
    return profile.describe_columns(listings(spark, data_dir), NUMERIC_ATTRIBUTES)


DESCRIBE_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, "
    f"CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max "
    f"FROM (SELECT CASE WHEN NOT isnan({c}) THEN {c} END AS v FROM listings)"
    for c in NUMERIC_ATTRIBUTES)


def describe_price_raw_and_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price summary before ('raw') and after ('trimmed') removing the top tenth."""
    source = listings(spark, data_dir)
    raw = quantiles.priced(source)
    cut = quantiles.trim_below(source, quantiles.price_cutoff(source, TRIM_PROBABILITY))
    return (profile.describe_columns(raw, ["price"], "stage").withColumn("stage", F.lit("raw"))
            .unionByName(profile.describe_columns(cut, ["price"], "stage").withColumn("stage", F.lit("trimmed"))))


DESCRIBE_PRICE_RAW_AND_TRIMMED_SQL = TRIMMED_CTE_SQL + """
SELECT 'raw' AS stage, count(price) AS n, avg(price) AS mean,
       CASE WHEN count(price) >= 2 THEN stddev_samp(price) END AS stddev, min(price) AS min, max(price) AS max
FROM priced
UNION ALL
SELECT 'trimmed', count(price), avg(price), CASE WHEN count(price) >= 2 THEN stddev_samp(price) END,
       min(price), max(price)
FROM trimmed
"""


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of price before and after trimming."""
    source = listings(spark, data_dir)
    raw = quantiles.priced(source)
    cut = quantiles.trim_below(source, quantiles.price_cutoff(source, TRIM_PROBABILITY))
    cols = ["stage", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"]
    return (profile.box_stats(raw, "price").withColumn("stage", F.lit("raw")).select(*cols)
            .unionByName(profile.box_stats(cut, "price").withColumn("stage", F.lit("trimmed")).select(*cols)))


PRICE_BOX_STATS_SQL = TRIMMED_CTE_SQL + """
, stages AS (
  SELECT 'raw' AS stage, price FROM priced UNION ALL SELECT 'trimmed', price FROM trimmed
), quartiles AS (
  SELECT stage, count(*) AS n, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
         quantile_cont(price, 0.75) AS q3
  FROM stages GROUP BY stage
)
SELECT q.stage, q.n, q.q1, q.median, q.q3,
       min(s.price) FILTER (WHERE s.price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(s.price) FILTER (WHERE s.price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE s.price < q.q1 - 1.5 * (q.q3 - q.q1) OR s.price > q.q3 + 1.5 * (q.q3 - q.q1))
         AS n_outliers
FROM quartiles q JOIN stages s USING (stage)
GROUP BY q.stage, q.n, q.q1, q.median, q.q3
"""


def price_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each priced listing flagged 'low', 'high' or 'normal' against the box-plot fences of all prices."""
    priced = quantiles.priced(listings(spark, data_dir))
    bounds = profile.fences(priced, "price")
    distinct = priced.select("listing_id", "price").dropDuplicates(["listing_id"])
    if bounds is None:
        return distinct.withColumn("flag", F.lit(None).cast("string"))
    low, high = bounds
    flag = (F.when(F.col("price") < low, "low").when(F.col("price") > high, "high").otherwise("normal"))
    return distinct.withColumn("flag", flag)


PRICE_OUTLIER_FLAGS_SQL = """
WITH priced AS (SELECT listing_id, price FROM listings WHERE price IS NOT NULL AND NOT isnan(price)),
q AS (SELECT quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM priced)
SELECT DISTINCT listing_id, price,
       CASE WHEN price < q1 - 1.5 * (q3 - q1) THEN 'low'
            WHEN price > q3 + 1.5 * (q3 - q1) THEN 'high' ELSE 'normal' END AS flag
FROM priced, q
"""


def null_profile_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value (NULL or NaN) rates of each attribute per raw state value."""
    return profile.missing_profile_by_group(listings(spark, data_dir), "state", PROFILED_COLUMNS)


NULL_PROFILE_BY_STATE_SQL = "\nUNION ALL\n".join(
    f"SELECT state, '{c}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in NUMERIC_ATTRIBUTES else ''}) AS n_missing, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if c in NUMERIC_ATTRIBUTES else ''}) / count(*) "
    f"AS missing_rate FROM listings GROUP BY state"
    for c in PROFILED_COLUMNS)


def value_counts_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed listings per raw city value, NULL included."""
    return profile.value_counts(trimmed(spark, data_dir), "city")


VALUE_COUNTS_CITY_SQL = TRIMMED_CTE_SQL + "SELECT city, count(*) AS n_rows FROM trimmed GROUP BY city"


def value_counts_zip_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed listings per postal code, NULL included."""
    return profile.value_counts(trimmed(spark, data_dir), "zip_code")


VALUE_COUNTS_ZIP_CODE_SQL = TRIMMED_CTE_SQL + "SELECT zip_code, count(*) AS n_rows FROM trimmed GROUP BY zip_code"


def most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most common city and postal code among trimmed listings (NULL never wins; ties to the smallest)."""
    rows = trimmed(spark, data_dir)
    city = profile.most_frequent(rows, "city").select(
        F.lit("city").alias("which"), F.col("city").alias("text"), F.lit(None).cast("double").alias("number"),
        "count")
    zip_code = profile.most_frequent(rows, "zip_code").select(
        F.lit("zip").alias("which"), F.lit(None).cast("string").alias("text"), F.col("zip_code").alias("number"),
        "count")
    both = city.unionByName(zip_code)
    return both.agg(
        F.max(F.when(F.col("which") == "city", F.col("text"))).alias("city_mode"),
        F.coalesce(F.max(F.when(F.col("which") == "city", F.col("count"))), F.lit(0)).cast("bigint")
        .alias("city_count"),
        F.max(F.when(F.col("which") == "zip", F.col("number"))).alias("zip_code_mode"),
        F.coalesce(F.max(F.when(F.col("which") == "zip", F.col("count"))), F.lit(0)).cast("bigint")
        .alias("zip_code_count"))


MOST_FREQUENT_VALUES_SQL = TRIMMED_CTE_SQL + """
, c AS (SELECT city, count(*) AS n FROM trimmed WHERE city IS NOT NULL GROUP BY city
        ORDER BY n DESC, city ASC LIMIT 1),
z AS (SELECT zip_code, count(*) AS n FROM trimmed WHERE zip_code IS NOT NULL AND NOT isnan(zip_code)
      GROUP BY zip_code ORDER BY n DESC, zip_code ASC LIMIT 1)
SELECT (SELECT city FROM c) AS city_mode, coalesce((SELECT n FROM c), 0) AS city_count,
       (SELECT zip_code FROM z) AS zip_code_mode, coalesce((SELECT n FROM z), 0) AS zip_code_count
"""


def price_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations of the numeric attributes over trimmed listings, before filling."""
    return profile.correlation_matrix(trimmed(spark, data_dir), CORRELATED_COLUMNS)


PRICE_CORRELATION_MATRIX_SQL = TRIMMED_CTE_SQL + ", clean AS (SELECT " + ", ".join(
    f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in CORRELATED_COLUMNS) + " FROM trimmed)\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)"
        f" AS n_pairs, CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
        f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0"
        f" THEN corr({a}, {b}) END AS correlation FROM clean"
        for a in CORRELATED_COLUMNS for b in CORRELATED_COLUMNS)


def approx_top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most listed raw city values with their counts.

    Counts are taken with a partial (map-side) aggregate, so a dominant city
    collapses to one row per task before the shuffle; the top ``k`` is a
    distributed ``TakeOrderedAndProject``.  The counts are exact, which is
    within any approximation bound.
    """
    counts = (listings(spark, data_dir).where(F.col("city").isNotNull())
              .groupBy("city").agg(F.count(F.lit(1)).alias("approx_count")))
    return segments.top_k(counts, [F.col("approx_count").desc(), F.col("city").asc()], k).select(
        "rank", "city", "approx_count")


def approx_distinct_cities_by_state(spark: SparkSession, data_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct non-NULL cities per raw state value."""
    return (listings(spark, data_dir).groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("city", rsd=relative_sd).alias("approx_cities")))


# --- segment medians ---------------------------------------------------------

def rank_states_by_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw state values ranked by the median trimmed price."""
    return segments.rank_segments(trimmed(spark, data_dir), ["state"]).select(
        "rank", "state", "median_price", "n_rows")


RANK_STATES_BY_MEDIAN_PRICE_SQL = TRIMMED_CTE_SQL + """
, m AS (SELECT state, median(price) AS median_price, count(*) AS n_rows FROM trimmed GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, state ASC NULLS FIRST) AS INTEGER) AS rank,
       state, median_price, n_rows
FROM m
"""


def top_zip_state_segments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (postal code, state) segments with the highest median trimmed price, labelled."""
    top = segments.rank_segments(trimmed(spark, data_dir), ["zip_code", "state"], k=k)
    return top.select("rank", "zip_code", "state", concat_label(code_text("zip_code"), "state").alias("segment"),
                      "median_price")


TOP_ZIP_STATE_SEGMENTS_SQL = TRIMMED_CTE_SQL + """
, m AS (SELECT zip_code, state, median(price) AS median_price FROM trimmed GROUP BY zip_code, state)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, zip_code ASC NULLS FIRST, state ASC NULLS FIRST)
            AS INTEGER) AS rank,
       zip_code, state, concat_ws('-', CAST(CAST(trunc(zip_code) AS BIGINT) AS VARCHAR), state) AS segment,
       median_price
FROM m ORDER BY rank LIMIT 10
"""


def top_city_state_segments(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` (city, state) segments with the highest median trimmed price, labelled."""
    top = segments.rank_segments(trimmed(spark, data_dir), ["city", "state"], k=k)
    return top.select("rank", "city", "state", concat_label("city", "state").alias("segment"), "median_price")


TOP_CITY_STATE_SEGMENTS_SQL = TRIMMED_CTE_SQL + """
, m AS (SELECT city, state, median(price) AS median_price FROM trimmed GROUP BY city, state)
SELECT CAST(row_number() OVER (ORDER BY median_price DESC, city ASC NULLS FIRST, state ASC NULLS FIRST)
            AS INTEGER) AS rank,
       city, state, concat_ws('-', city, state) AS segment, median_price
FROM m ORDER BY rank LIMIT 10
"""


def median_price_by_capped_bedrooms(spark: SparkSession, data_dir: str, cap: int = 10) -> DataFrame:
    """Median trimmed price per bedroom count, ``cap`` or more pooled; missing beds form a NULL bucket."""
    rows = trimmed(spark, data_dir).withColumn("bed_bucket", cap_value(F.col("bed").try_cast("int"), cap))
    return segments.grouped_median(rows, ["bed_bucket"], "price", median_name="median_price").select(
        "bed_bucket", "n_rows", "median_price")


MEDIAN_PRICE_BY_CAPPED_BEDROOMS_SQL = TRIMMED_CTE_SQL + """
, b AS (SELECT CASE WHEN bed IS NULL OR isnan(bed) THEN NULL
                    WHEN trunc(bed) >= 10 THEN 10 ELSE CAST(trunc(bed) AS INTEGER) END AS bed_bucket, price
        FROM trimmed)
SELECT CAST(bed_bucket AS INTEGER) AS bed_bucket, count(*) AS n_rows, median(price) AS median_price
FROM b GROUP BY bed_bucket
"""


def approx_median_price_by_state(spark: SparkSession, data_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Sketch median trimmed price per raw state value: bounded state per group, whatever its size."""
    return segments.approx_grouped_median(trimmed(spark, data_dir), ["state"], "price",
                                          relative_error=relative_error, median_name="median_price")


def state_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw state value: rows, distinct listings, price range, mean, median and distinct cities."""
    rows = trimmed(spark, data_dir)
    stats = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("listing_id").alias("n_listings"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.avg("price").alias("mean_price"),
        F.countDistinct("city").alias("n_cities"))
    medians = segments.grouped_median(rows, ["state"], "price", median_name="median_price").select(
        F.col("state").alias("_state"), "median_price")
    joined = stats.join(medians, stats["state"].eqNullSafe(medians["_state"]), "left")
    return joined.select("state", "n_rows", "n_listings", "min_price", "max_price", "mean_price",
                         "median_price", "n_cities")


STATE_PRICE_SUMMARY_SQL = TRIMMED_CTE_SQL + """
SELECT state, count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price, median(price) AS median_price,
       count(DISTINCT city) AS n_cities
FROM trimmed GROUP BY state
"""


def median_price_per_sqft_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw state values ranked by median price per square foot (rows with a positive floor area)."""
    rows = trimmed(spark, data_dir).where(is_present("house_size") & (F.col("house_size") > 0))
    rows = rows.withColumn("price_per_sqft", F.col("price") / F.col("house_size"))
    medians = segments.grouped_median_by_position(rows, ["state"], "price_per_sqft", median_name="median_price_per_sqft")
    return segments.rank_medians(medians, ["state"], "median_price_per_sqft").select(
        "rank", "state", "n_rows", "median_price_per_sqft")


MEDIAN_PRICE_PER_SQFT_BY_STATE_SQL = TRIMMED_CTE_SQL + """
, m AS (SELECT state, count(*) AS n_rows, median(price / house_size) AS median_price_per_sqft
        FROM trimmed WHERE house_size IS NOT NULL AND NOT isnan(house_size) AND house_size > 0 GROUP BY state)
SELECT CAST(row_number() OVER (ORDER BY median_price_per_sqft DESC, state ASC NULLS FIRST) AS INTEGER) AS rank,
       state, n_rows, median_price_per_sqft
FROM m
"""


def median_price_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median trimmed price per raw status value."""
    return segments.grouped_median(trimmed(spark, data_dir), ["status"], "price", median_name="median_price").select(
        "status", "n_rows", "median_price")


MEDIAN_PRICE_BY_STATUS_SQL = TRIMMED_CTE_SQL + """
SELECT status, count(*) AS n_rows, median(price) AS median_price FROM trimmed GROUP BY status
"""


def house_size_price_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of price on floor area over trimmed listings with a known floor area."""
    rows = trimmed(spark, data_dir).where(is_present("house_size"))
    y, x = F.col("price"), F.col("house_size")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.regr_sxy(y, x).alias("sxy"), F.regr_sxx(y, x).alias("sxx"),
                     F.regr_syy(y, x).alias("syy"), F.avg(x).alias("mx"), F.avg(y).alias("my"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    slope = F.when(ok, F.col("sxy") / F.col("sxx"))
    return stats.select(
        "n", slope.alias("slope"), F.when(ok, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(ok, F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))).alias("correlation"))


HOUSE_SIZE_PRICE_LINE_SQL = TRIMMED_CTE_SQL + """
, r AS (SELECT * FROM trimmed WHERE house_size IS NOT NULL AND NOT isnan(house_size))
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(house_size) > 0 THEN regr_slope(price, house_size) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(house_size) > 0 THEN regr_intercept(price, house_size) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(house_size) > 0 AND var_pop(price) > 0
            THEN corr(price, house_size) END AS correlation
FROM r
"""


def broker_listing_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per brokerage: rows, distinct listings and how often price and floor area are missing or junk.

    Junk prices are 0 and 1, placeholders some brokers type instead of leaving the field empty.
    """
    rows = listings(spark, data_dir)
    missing_price = F.col("price").isNull() | F.isnan("price")
    missing_size = F.col("house_size").isNull() | F.isnan("house_size")
    return rows.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("listing_id").alias("n_listings"),
        F.count(F.when(missing_price, 1)).alias("n_missing_price"),
        F.count(F.when(F.col("price").isin(0.0, 1.0), 1)).alias("n_junk_price"),
        F.count(F.when(missing_size, 1)).alias("n_missing_house_size"),
        (F.count(F.when(missing_price, 1)) / F.count(F.lit(1))).alias("missing_price_rate"))


BROKER_LISTING_QUALITY_SQL = """
SELECT broker_id, count(*) AS n_rows, count(DISTINCT listing_id) AS n_listings,
       count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS n_missing_price,
       count(*) FILTER (WHERE price IN (0.0, 1.0)) AS n_junk_price,
       count(*) FILTER (WHERE house_size IS NULL OR isnan(house_size)) AS n_missing_house_size,
       count(*) FILTER (WHERE price IS NULL OR isnan(price)) / count(*) AS missing_price_rate
FROM listings GROUP BY broker_id
"""
