"""Ingest of the brokers' CSV feed: typed rows, quarantine, per-file audit and type inference.

The feed is read with the declared twelve-column listing schema - never with
inference - and each line is classified once (see
:func:`estatelens.sources.feed.parse_feed_lines`).  :func:`ingest_listing_files`
writes valid rows and rejected lines in a single pass, as two partitions of
one output, and registers the valid rows as a named table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions import csvline
from estatelens.functions.csvline import FEED_COLUMNS
from estatelens.session import run_dir
from estatelens.sources import feed
from estatelens.sources.tables import listing_files

INGESTED_COLUMNS = ["file_name", "line_no", *FEED_COLUMNS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def write_ingest(parsed: DataFrame, path: str) -> DataFrame:
    """Write valid rows and rejected lines of ``parsed`` in one pass, by ``outcome``; return the table."""
    kept = parsed.where(F.col("outcome").isin("valid", "rejected"))
    kept.write.partitionBy("outcome").parquet(path)
    return parsed.sparkSession.read.schema(kept.schema).parquet(path)


def ingest_listing_files(spark: SparkSession, data_dir: str, view_name: str = "ingested_listings") -> DataFrame:
    """Typed listing rows of every valid feed line; rejected lines go to a quarantine table."""
    parsed = feed.parse_feed_lines(listing_files(spark, data_dir))
    written = write_ingest(parsed, f"{run_dir(spark, 'feed-ingest')}/tables")
    valid = written.where(F.col("outcome") == "valid").select(*INGESTED_COLUMNS)
    valid.createOrReplaceTempView(view_name)
    return valid


def quarantine_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected feed line, unmodified, with the reason it was rejected."""
    parsed = feed.parse_feed_lines(listing_files(spark, data_dir))
    return parsed.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS)


def broker_feed_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines per brokerage and reason; lines without a valid broker id count under NULL."""
    parsed = feed.parse_feed_lines(listing_files(spark, data_dir))
    return parsed.where(F.col("outcome") == "rejected").groupBy("broker_id", "reason").agg(
        F.count(F.lit(1)).alias("n_lines"))


def load_listing_csv_folder(spark: SparkSession, data_dir: str, tables: str | None = None) -> DataFrame:
    """Load all files under the folder ``data_dir``, CSV lines with headers, into a typed listings table.

    Typed rows and rejected lines with their reason are written in one pass, as the parts ``outcome=valid``
    and ``outcome=rejected`` of one table at ``tables`` (unless given, a new folder in the shared location).
    """
    lines = feed.read_csv_lines(spark, data_dir).withColumn("line_no", F.lit(None).cast("int"))
    parsed = feed.parse_feed_lines(lines).drop("line_no")
    written = write_ingest(parsed, tables or f"{run_dir(spark, 'csv-folder')}/tables")
    return written.where(F.col("outcome") == "valid").select("file_name", *FEED_COLUMNS)


def feed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, headers, empty lines, valid records, rejected lines and distinct listings."""
    parsed = feed.parse_feed_lines(listing_files(spark, data_dir))

    def count(kind: str):
        return F.count(F.when(F.col("outcome") == kind, 1))

    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), count("header").alias("n_headers"), count("empty").alias("n_empty"),
        count("valid").alias("n_valid"), count("rejected").alias("n_rejected"),
        F.countDistinct(F.when(F.col("outcome") == "valid", F.col("listing_id"))).alias("n_listings"))


def infer_listing_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type every feed column's values support: int, bigint, double, date or string."""
    fields = feed.positional_fields(listing_files(spark, data_dir))
    text = F.col("text")
    present = text.isNotNull()
    stats = fields.groupBy("position").agg(
        F.count(text).alias("non_empty"),
        F.bool_and(~present | csvline.parses_as_integer(text, 32)).alias("is_int"),
        F.bool_and(~present | csvline.parses_as_integer(text, 64)).alias("is_bigint"),
        F.bool_and(~present | csvline.parses_as_decimal(text)).alias("is_double"),
        F.bool_and(~present | csvline.parses_as_date(text)).alias("is_date"))
    names = F.element_at(F.array(*[F.lit(c) for c in FEED_COLUMNS]), F.col("position"))
    inferred = (F.when(F.col("non_empty") == 0, "string").when(F.col("is_int"), "int")
                .when(F.col("is_bigint"), "bigint").when(F.col("is_double"), "double")
                .when(F.col("is_date"), "date").otherwise("string"))
    # Columns without any data line still get a row.
    positions = spark.range(1, len(FEED_COLUMNS) + 1).select(F.col("id").cast("int").alias("position"))
    joined = positions.join(stats, "position", "left").fillna({"non_empty": 0})
    return joined.select(F.col("position").cast("int"), names.alias("column_name"), inferred.alias("inferred_type"),
                         F.col("non_empty").cast("bigint"))


# --- statements of what the jobs return -------------------------------------------

_TYPE_TESTS = {
    "int": "(regexp_full_match(@, '[+-]?[0-9]+') AND TRY_CAST(@ AS INTEGER) IS NOT NULL)",
    "bigint": "(regexp_full_match(@, '[+-]?[0-9]+') AND TRY_CAST(@ AS BIGINT) IS NOT NULL)",
    "double": "(@ = 'NaN' OR regexp_full_match(@, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'))",
    "date": "(regexp_full_match(@, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(@ AS DATE) IS NOT NULL)",
}


def _type_test_sql(kind: str, value: str) -> str:
    return _TYPE_TESTS[kind].replace("@", value)


FEED_SQL_TYPES = {c: ("bigint" if c in csvline.INTEGER_COLUMNS else "double" if c in csvline.DECIMAL_COLUMNS
                 else "date" if c in csvline.DATE_COLUMNS else None) for c in FEED_COLUMNS}


def _value_sql(i: int) -> str:
    tok = f"toks[{i + 1}]"
    return (f"nullif(CASE WHEN regexp_full_match({tok}, '\"([^\"]|\"\")*\"') "
            f"THEN replace({tok}[2:-2], '\"\"', '\"') ELSE {tok} END, '')")


PARSED_FEED_CTE_SQL = """
WITH cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '') AS clean
  FROM listing_files
), split AS (
  SELECT *, CASE WHEN clean = '' THEN 'empty' WHEN lower(clean) = '""" + csvline.HEADER_LINE + """' THEN 'header'
                 ELSE 'data' END AS kind,
         regexp_extract_all(',' || clean, ',("(?:[^"]|"")*"|[^,]*)', 1) AS toks
  FROM cleaned
), valued AS (
  SELECT *, """ + ", ".join(f"{_value_sql(i)} AS v{i}" for i in range(len(FEED_COLUMNS))) + """
  FROM split
), judged AS (
  SELECT *, CASE WHEN kind <> 'data' THEN NULL WHEN len(toks) <> 12 THEN 'field_count'
""" + "\n".join(
    f"    WHEN v{i} IS NOT NULL AND NOT {_type_test_sql(FEED_SQL_TYPES[c], f'v{i}')} THEN 'bad_value:{c}'"
    for i, c in enumerate(FEED_COLUMNS) if FEED_SQL_TYPES[c]) + """
    END AS failure
  FROM valued
), parsed AS (
  SELECT *, CASE WHEN kind <> 'data' THEN kind WHEN failure IS NULL THEN 'valid' ELSE 'rejected' END AS outcome
  FROM judged
)
"""

INGEST_LISTING_FILES_SQL = PARSED_FEED_CTE_SQL + "SELECT file_name, line_no, " + ", ".join(
    f"CAST(v{i} AS {(FEED_SQL_TYPES[c] or 'VARCHAR').upper()}) AS {c}" for i, c in enumerate(FEED_COLUMNS)) + \
    " FROM parsed WHERE outcome = 'valid'"

QUARANTINE_LISTING_LINES_SQL = PARSED_FEED_CTE_SQL + (
    "SELECT file_name, line_no, line, failure AS reason FROM parsed WHERE outcome = 'rejected'")

BROKER_FEED_REJECTIONS_SQL = PARSED_FEED_CTE_SQL + f"""
SELECT CASE WHEN {_type_test_sql('bigint', 'v1')} THEN TRY_CAST(v1 AS BIGINT) END AS broker_id, failure AS reason,
       count(*) AS n_lines
FROM parsed WHERE outcome = 'rejected' GROUP BY ALL
"""

FEED_FILE_AUDIT_SQL =PARSED_FEED_CTE_SQL + """
SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE outcome = 'header') AS n_headers,
       count(*) FILTER (WHERE outcome = 'empty') AS n_empty, count(*) FILTER (WHERE outcome = 'valid') AS n_valid,
       count(*) FILTER (WHERE outcome = 'rejected') AS n_rejected,
       count(DISTINCT CASE WHEN outcome = 'valid' THEN CAST(v0 AS BIGINT) END) AS n_listings
FROM parsed GROUP BY file_name
"""

INFER_LISTING_CSV_SCHEMA_SQL = PARSED_FEED_CTE_SQL + """
, cols AS (SELECT unnest(range(1, 13)) AS position,
                  unnest([""" + ", ".join(f"'{c}'" for c in FEED_COLUMNS) + """]) AS column_name),
f AS (SELECT p.position, nullif(CASE WHEN regexp_full_match(s.toks[p.position], '"([^"]|"")*"')
                       THEN replace(s.toks[p.position][2:-2], '""', '"') ELSE s.toks[p.position] END, '') AS t
      FROM split s, cols p WHERE s.kind = 'data' AND p.position <= len(s.toks)),
g AS (SELECT position, count(t) AS non_empty,
             bool_and(t IS NULL OR """ + _type_test_sql("int", "t") + """) AS is_int,
             bool_and(t IS NULL OR """ + _type_test_sql("bigint", "t") + """) AS is_bigint,
             bool_and(t IS NULL OR """ + _type_test_sql("double", "t") + """) AS is_double,
             bool_and(t IS NULL OR """ + _type_test_sql("date", "t") + """) AS is_date
      FROM f GROUP BY position)
SELECT CAST(c.position AS INTEGER) AS position, c.column_name,
       CASE WHEN coalesce(g.non_empty, 0) = 0 THEN 'string' WHEN is_int THEN 'int' WHEN is_bigint THEN 'bigint'
            WHEN is_double THEN 'double' WHEN is_date THEN 'date' ELSE 'string' END AS inferred_type,
       coalesce(g.non_empty, 0) AS non_empty
FROM cols c LEFT JOIN g USING (position)
"""
