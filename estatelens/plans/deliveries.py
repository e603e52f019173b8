"""Jobs that hold the brokers' delivered records against the listings: refresh, check, drift and price estimates.

Except in the check, a delivered record counts once per listing: the last one by file name, then line, decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.missing import is_present
from estatelens.operators import changes as ops
from estatelens.operators import sequences
from estatelens.plans import modeling
from estatelens.plans.changefeed import DISTINCT_CHANGES_CTE_SQL
from estatelens.plans.ingest import PARSED_FEED_CTE_SQL, FEED_SQL_TYPES, write_ingest
from estatelens.session import run_dir
from estatelens.sources import feed
from estatelens.sources.tables import LISTING_COLUMNS, ROW_IMAGE_COLUMNS, listing_changes, listing_files, listings

ATTRIBUTES = LISTING_COLUMNS[1:]


def deciding_records(parsed: DataFrame) -> DataFrame:
    """Per listing, its last valid record by (file, line), with ``source_file`` and ``source_line``.

    Records without a listing_id are left out.  One aggregate, combined before the shuffle, so a listing
    delivered very many times costs no more than others.
    """
    place = F.struct(F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"))
    latest = F.max_by(F.struct(*ATTRIBUTES, place["source_file"].alias("source_file"), place["source_line"].alias("source_line")), place)
    return (parsed.where((F.col("outcome") == "valid") & F.col("listing_id").isNotNull())
            .groupBy("listing_id").agg(latest.alias("_r")).select("listing_id", "_r.*"))


DECIDING_RECORDS_CTE_SQL = PARSED_FEED_CTE_SQL + """
, records AS (
  SELECT * FROM (SELECT """ + ", ".join(f"CAST(v{i} AS {(FEED_SQL_TYPES[c] or 'VARCHAR').upper()}) AS {c}" for i, c in enumerate(LISTING_COLUMNS)) + """,
                        file_name AS source_file, line_no AS source_line FROM parsed WHERE outcome = 'valid')
  WHERE listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY source_file DESC, source_line DESC) = 1
), known AS (SELECT DISTINCT ON (listing_id) * FROM listings)
"""


# --- refresh ------------------------------------------------------------------------

def refreshed_listings(current: DataFrame, records: DataFrame) -> DataFrame:
    """``current`` with every listing's deciding record applied: one row per listing of either side.

    ``current`` is a snapshot, or an earlier result of this function: then a record only counts if its file
    and line come after those that decided the stored row.  So the order in which files are loaded never
    matters, and loading them again changes nothing.
    """
    if "source_file" not in current.columns:
        current = current.withColumns({"source_file": F.lit(None).cast("string"), "source_line": F.lit(None).cast("int")})
    columns = [*ATTRIBUTES, "source_file", "source_line"]
    stored = current.dropDuplicates(["listing_id"]).select("listing_id", F.struct(*columns).alias("_stored"))
    joined = stored.join(records.select("listing_id", F.struct(*columns).alias("_new")), "listing_id", "full_outer")

    def place(row: str):
        return F.struct(F.col(f"{row}.source_file"), F.col(f"{row}.source_line"))

    newer = F.col("_new").isNotNull() & (F.col("_stored").isNull() | F.col("_stored.source_file").isNull() | (place("_new") > place("_stored")))
    return joined.select("listing_id", F.when(newer, F.col("_new")).otherwise(F.col("_stored")).alias("_r")).select("listing_id", "_r.*")


def refresh_listings_from_feed(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """The listings brought up to date from the brokers' files, written as a table.

    Under ``tables`` (unless given, a new folder in the shared location) ``feed`` holds the typed records
    (outcome=valid) and the rejected lines with their reason (outcome=rejected), and ``listings`` the
    refreshed table.  Pass that to :func:`refreshed_listings` to load further files.
    """
    root = tables or run_dir(spark, "refreshed-listings")
    ingested = write_ingest(feed.parse_feed_lines(listing_files(spark, data_dir)), f"{root}/feed")
    refreshed_listings(listings(spark, data_dir), deciding_records(ingested)).write.parquet(f"{root}/listings")
    return spark.read.parquet(f"{root}/listings").drop("source_line")


REFRESH_LISTINGS_FROM_FEED_SQL = DECIDING_RECORDS_CTE_SQL + f"""
SELECT listing_id, {", ".join(ATTRIBUTES)}, source_file FROM records
UNION ALL SELECT listing_id, {", ".join(ATTRIBUTES)}, NULL FROM known WHERE listing_id NOT IN (SELECT listing_id FROM records)
"""


# --- check against the listings ---------------------------------------------------------

#: The folder that dates a delivery.
DATED_FOLDER = r"(?:^|/)(\d{4}-\d{2}-\d{2})/"


def listings_at_moments(snapshot: DataFrame, distinct_changes: DataFrame, moments: DataFrame) -> DataFrame:
    """Each distinct (``listing_id``, ``moment``) with ``standing``: the listing's attributes just before the moment.

    ``standing`` is NULL where there was no such listing.  Changes and moments are sorted together over many
    tasks and the changes numbered, so a moment finds its last change by a join on a unique number, however
    many changes and moments one listing has.
    """
    points = (distinct_changes.select("listing_id", F.col("changed_at").alias("moment"), "change_id", F.struct("op", *ROW_IMAGE_COLUMNS).alias("change"))
              .unionByName(moments.select("listing_id", "moment").distinct(), allowMissingColumns=True))
    # A moment has no change_id and so precedes the changes made right then.
    placed = sequences.running_sum(points, ["listing_id", "moment", "change_id"], F.when(F.col("change_id").isNull(), 0).otherwise(1), "n_before")
    changes = placed.where("change_id IS NOT NULL").select(F.col("listing_id").alias("changed_listing"), F.col("n_before").alias("number"), "change")
    first = snapshot.dropDuplicates(["listing_id"]).select("listing_id", F.struct(*ROW_IMAGE_COLUMNS).alias("first"))
    found = (placed.where("change_id IS NULL").select("listing_id", "moment", "n_before")
             .join(changes, (F.col("n_before") == F.col("number")) & (F.col("listing_id") == F.col("changed_listing")), "left")
             .join(first, "listing_id", "left"))
    changed = F.struct(*[F.col(f"change.{c}").alias(c) for c in ROW_IMAGE_COLUMNS])
    return found.select("listing_id", "moment", F.when(F.col("change").isNull(), F.col("first")).when(F.col("change.op") == "upsert", changed).alias("standing"))


def reconciled(records: DataFrame, snapshot: DataFrame, distinct_changes: DataFrame) -> DataFrame:
    """Every record with whether its listing existed at the end of the delivery's date, and the attributes that differed.

    The date is that of the folder YYYY-MM-DD in ``file_name``; without one, nothing can be compared and all
    findings are NULL.  Missing values equal each other.
    """
    dated = records.withColumn("feed_date", F.regexp_extract("file_name", DATED_FOLDER, 1).try_cast("date"))
    dated = dated.withColumn("moment", F.date_add("feed_date", 1).cast("timestamp_ntz"))
    standing = listings_at_moments(snapshot, distinct_changes, dated.where("moment IS NOT NULL"))
    is_listed = F.when(F.col("feed_date").isNotNull(), F.col("standing").isNotNull())
    differing = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"standing.{c}")), F.lit(c)) for c in ROW_IMAGE_COLUMNS])
    return dated.join(standing, ["listing_id", "moment"], "left").select(
        "file_name", "line_no", "listing_id", "feed_date", is_listed.alias("is_listed"), F.when(is_listed, differing).alias("differing_columns"))


def reconcile_feed_with_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each record of the brokers' files against the listing as it stood that day.

    Finds listings that the platform lacks or holds with other values.  Later changes never matter.
    """
    parsed = feed.parse_feed_lines(listing_files(spark, data_dir))
    records = parsed.where((F.col("outcome") == "valid") & F.col("listing_id").isNotNull()).select("file_name", "line_no", "listing_id", *ROW_IMAGE_COLUMNS)
    return reconciled(records, listings(spark, data_dir), ops.dedupe_changes(listing_changes(spark, data_dir)))


RECONCILE_FEED_WITH_LISTINGS_SQL = PARSED_FEED_CTE_SQL + DISTINCT_CHANGES_CTE_SQL.replace("WITH distinct_changes", ", distinct_changes") + """
, records AS (
  SELECT file_name, line_no, """ + ", ".join(f"CAST(v{i} AS {(FEED_SQL_TYPES[c] or 'VARCHAR').upper()}) AS {c}" for i, c in enumerate(LISTING_COLUMNS)) + f""",
         TRY_CAST(regexp_extract(file_name, '{DATED_FOLDER}', 1) AS DATE) AS feed_date
  FROM parsed WHERE outcome = 'valid'
), states AS (
  SELECT DISTINCT ON (listing_id) listing_id, NULL AS changed_at, NULL AS change_id, 'upsert' AS op, {", ".join(ROW_IMAGE_COLUMNS)} FROM listings
  UNION ALL SELECT listing_id, changed_at, change_id, op, {", ".join(ROW_IMAGE_COLUMNS)} FROM distinct_changes
), compared AS (
  SELECT r.file_name, r.line_no, r.listing_id, r.feed_date, s.op IS NOT DISTINCT FROM 'upsert' AS is_listed,
         concat_ws(',', {", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in ROW_IMAGE_COLUMNS)}) AS differing_columns
  FROM records r LEFT JOIN states s ON s.listing_id = r.listing_id AND (s.changed_at IS NULL OR s.changed_at < r.feed_date + INTERVAL 1 DAY)
  WHERE r.listing_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY r.file_name, r.line_no ORDER BY s.changed_at DESC NULLS LAST, s.change_id DESC NULLS LAST) = 1
)
SELECT file_name, line_no, listing_id, feed_date, CASE WHEN feed_date IS NOT NULL THEN is_listed END AS is_listed,
       CASE WHEN feed_date IS NOT NULL AND is_listed THEN differing_columns END AS differing_columns
FROM compared
"""


# --- drift --------------------------------------------------------------------------

TEXT_ATTRIBUTES = ["status", "city", "state"]
NUMBER_ATTRIBUTES = ["price", "bed", "bath", "acre_lot", "zip_code", "house_size"]


def distribution_drift(left: DataFrame, right: DataFrame, texts: list[str], numbers: list[str]) -> DataFrame:
    """How far each attribute's values differ between two tables: ``column_name, left_missing, right_missing, drift``.

    ``drift`` lies between 0 (same shares) and 1 (nothing in common).  For numbers it is the largest gap
    between the two running shares (Kolmogorov-Smirnov), for text half the sum of all gaps between shares.
    NULL and NaN are missing; figures without rows or values to divide by are NULL.

    Everything after the first aggregate works on distinct values.  The running sums are exact whole numbers
    that return to 0 at the end of each attribute, so one range-partitioned pass serves all of them.
    """
    def stacked(rows: DataFrame, side: str) -> DataFrame:
        values = [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).alias("text")) for c in texts]
        values += [F.struct(F.lit(c).alias("column_name"), F.when(is_present(c), F.col(c).cast("double")).alias("number"),
                            F.lit(None).cast("string").alias("text")) for c in numbers]
        return rows.select(F.inline(F.array(*values)), F.lit(side).alias("side"))

    both = stacked(left, "left").union(stacked(right, "right"))
    counted = both.groupBy("column_name", "number", "text").agg(*[F.count(F.when(F.col("side") == s, 1)).alias(s) for s in ("left", "right")])
    path = f"{run_dir(left.sparkSession, 'value-counts')}/table"
    counted.write.parquet(path)
    counted = left.sparkSession.read.parquet(path)
    present = F.col("number").isNotNull() | F.col("text").isNotNull()

    totals = counted.groupBy("column_name").agg(*[F.sum(s).alias(f"{s}_rows") for s in ("left", "right")],
                                                *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in ("left", "right")])
    # A gap between shares, times the number of values on either side.
    wide = "decimal(38,0)"
    gap = F.col("left").cast("decimal(19,0)") * F.col("right_values").cast("decimal(18,0)") - F.col("right").cast("decimal(19,0)") * F.col("left_values").cast("decimal(18,0)")
    gaps = counted.where(present).join(F.broadcast(totals), "column_name").select("column_name", "number", gap.cast(wide).alias("gap"))
    running = sequences.running_sum(gaps.where("number IS NOT NULL"), ["column_name", "number"], F.col("gap"), "total")
    largest = running.groupBy("column_name").agg(F.max(F.abs("total")).cast("double").alias("apart"))
    summed = gaps.where("number IS NULL").groupBy("column_name").agg((F.sum(F.abs("gap")).cast("double") / 2).alias("apart"))

    def missing(side: str):
        return F.when(F.col(f"{side}_rows") > 0, 1 - F.col(f"{side}_values") / F.col(f"{side}_rows")).alias(f"{side}_missing")

    every = left.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, texts + numbers))).alias("column_name"))
    pairs = F.col("left_values").cast("double") * F.col("right_values")
    return (every.join(totals, "column_name", "left").join(largest.union(summed), "column_name", "left")
            .select("column_name", missing("left"), missing("right"), F.when(pairs > 0, F.col("apart") / pairs).alias("drift")))


def feed_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per attribute, how far newly delivered listings have drifted from those the price model learned from."""
    columns = ["listing_id", *TEXT_ATTRIBUTES, *NUMBER_ATTRIBUTES]
    known = listings(spark, data_dir).select(*columns).dropDuplicates(["listing_id"])
    delivered = deciding_records(feed.parse_feed_lines(listing_files(spark, data_dir)))
    return distribution_drift(known, delivered, TEXT_ATTRIBUTES, NUMBER_ATTRIBUTES).withColumnsRenamed(
        {"left_missing": "listings_missing", "right_missing": "feed_missing"})


def _drift_sql(column: str) -> str:
    is_text = column in TEXT_ATTRIBUTES
    value = column if is_text else f"CASE WHEN NOT isnan({column}) THEN {column} END"
    measure = "sum(abs(a - b)) / 2" if is_text else "max(abs(run_a - run_b))"
    return f"""
SELECT '{column}' AS column_name, (SELECT 1 - count({value}) / count(*) FROM known) AS listings_missing,
       (SELECT 1 - count({value}) / count(*) FROM records) AS feed_missing, {measure} AS drift
FROM (SELECT *, sum(a) OVER (ORDER BY v) AS run_a, sum(b) OVER (ORDER BY v) AS run_b FROM (
        SELECT v, count(*) FILTER (WHERE side = 0) / (SELECT count({value}) FROM known) AS a,
               count(*) FILTER (WHERE side = 1) / (SELECT count({value}) FROM records) AS b
        FROM (SELECT {value} AS v, 0 AS side FROM known UNION ALL SELECT {value}, 1 FROM records) WHERE v IS NOT NULL GROUP BY v))"""


FEED_DRIFT_REPORT_SQL = DECIDING_RECORDS_CTE_SQL + "\nUNION ALL\n".join(map(_drift_sql, TEXT_ATTRIBUTES + NUMBER_ATTRIBUTES))


# --- price estimates ------------------------------------------------------------------

def score_new_feed_listings(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Price estimates for delivered listings that the listings table lacks, by a saved price model.

    The model is loaded from ``model_path``.  Without one it is first trained on the listings and saved in
    the shared location.  The scored listings are written as a table.
    """
    model = modeling.load_price_model(model_path or modeling.train_price_model(spark, data_dir))
    records = deciding_records(feed.parse_feed_lines(listing_files(spark, data_dir)))
    new = records.join(listings(spark, data_dir).select("listing_id"), "listing_id", "left_anti")
    path = f"{run_dir(spark, 'scored-new-listings')}/table"
    model.transform(new).select("listing_id", "price", F.col("prediction").alias("predicted_price")).write.parquet(path)
    return spark.read.parquet(path)
