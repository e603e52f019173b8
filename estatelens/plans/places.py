"""Place-name clean-up: matching state spellings, grouping city spellings, regional prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.text import city_key, state_key
from estatelens.operators import segments
from estatelens.plans.reports import TRIMMED_CTE_SQL, trimmed
from estatelens.sources.tables import listings, states


def state_lookup(reference: DataFrame) -> DataFrame:
    """``key, state_code, state_name, census_region`` for every state name and code.

    A key that is one state's name wins over another state's code.  The state
    list has a fixed size (it does not grow with the listings), so it is
    broadcast.
    """
    by_name = reference.select(state_key(F.col("state_name")).alias("key"), "state_code", "state_name",
                               "census_region", F.lit(0).alias("_priority"))
    by_code = reference.select(state_key(F.col("state_code")).alias("key"), "state_code", "state_name",
                               "census_region", F.lit(1).alias("_priority"))
    best = F.min_by(F.struct("state_code", "state_name", "census_region"), F.col("_priority"))
    keyed = by_name.unionByName(by_code).groupBy("key").agg(best.alias("s")).select("key", "s.*")
    return F.broadcast(keyed)


def raw_state_matches(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Per distinct raw ``state`` of ``rows``: the matched state (or NULLs) and the row count."""
    raw = rows.groupBy(F.col("state").alias("raw_state")).agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = raw.withColumn("key", state_key(F.col("raw_state")))
    return keyed.join(state_lookup(reference), "key", "left").drop("key")


def normalize_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw state spelling of the listings with the canonical state it matches."""
    return raw_state_matches(listings(spark, data_dir), states(spark, data_dir)).select(
        "raw_state", "state_code", "state_name", "n_rows")


STATE_KEYS_CTE_SQL = """
WITH state_keys AS (
  SELECT key, arg_min(state_code, priority) AS state_code, arg_min(state_name, priority) AS state_name,
         arg_min(census_region, priority) AS census_region
  FROM (SELECT lower(trim(nfc_normalize(state_name))) AS key, state_code, state_name, census_region, 0 AS priority
        FROM states
        UNION ALL
        SELECT lower(trim(nfc_normalize(state_code))), state_code, state_name, census_region, 1 FROM states)
  GROUP BY key
)
"""

NORMALIZE_STATE_NAMES_SQL = STATE_KEYS_CTE_SQL + """
SELECT r.raw_state, k.state_code, k.state_name, r.n_rows
FROM (SELECT state AS raw_state, count(*) AS n_rows FROM listings GROUP BY state) r
LEFT JOIN state_keys k ON k.key = lower(trim(nfc_normalize(r.raw_state)))
"""


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw city spelling with its normalised key and how many spellings share that key."""
    raw = (listings(spark, data_dir).where(F.col("city").isNotNull())
           .groupBy("city").agg(F.count(F.lit(1)).alias("n_rows")))
    keyed = raw.withColumn("city_key", city_key(F.col("city")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("city_key"))
    return keyed.select("city", "city_key", "n_rows", spellings.alias("n_spellings"))


CITY_NAME_VARIANTS_SQL = """
WITH raw AS (SELECT city, count(*) AS n_rows FROM listings WHERE city IS NOT NULL GROUP BY city),
keyed AS (SELECT city, lower(regexp_replace(trim(nfc_normalize(city)), '\\s+', ' ', 'g')) AS city_key, n_rows
          FROM raw)
SELECT city, city_key, n_rows, count(*) OVER (PARTITION BY city_key) AS n_spellings FROM keyed
"""


def region_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median trimmed price per census region, after matching state spellings to the state list.

    The spelling-to-state mapping is computed on distinct raw states and joined
    back to the rows; its size is the number of spellings, and adaptive
    execution picks a broadcast from its measured size.
    """
    rows = trimmed(spark, data_dir)
    mapping = (raw_state_matches(rows, states(spark, data_dir))
               .select(F.col("raw_state"), "state_code", "census_region"))
    tagged = rows.join(mapping, rows["state"].eqNullSafe(mapping["raw_state"]), "left")
    counts = tagged.groupBy("census_region").agg(F.count(F.lit(1)).alias("n_rows"),
                                                 F.countDistinct("state_code").alias("n_states"))
    medians = segments.grouped_median(tagged, ["census_region"], "price", median_name="median_price").select(
        F.col("census_region").alias("_region"), "median_price")
    return (counts.join(medians, counts["census_region"].eqNullSafe(medians["_region"]), "left")
            .select("census_region", "n_rows", "n_states", "median_price"))


REGION_PRICE_SUMMARY_SQL = TRIMMED_CTE_SQL + STATE_KEYS_CTE_SQL.replace("WITH state_keys", ", state_keys") + """
SELECT k.census_region, count(*) AS n_rows, count(DISTINCT k.state_code) AS n_states, median(t.price) AS median_price
FROM trimmed t LEFT JOIN state_keys k ON k.key = lower(trim(nfc_normalize(t.state)))
GROUP BY k.census_region
"""
