"""Continuous ingest of the brokers' feed files.

A batch classifies its lines (see
:func:`estatelens.sources.feed.parse_feed_lines`), drops lines that an earlier
batch already wrote, and writes valid rows and rejected lines together under a
``batch=<id>`` folder.  A replayed batch overwrites its own folder, so every
line lands exactly once, however often the job stops and restarts, also when
a file is delivered again or its lines arrive in several parts.  Lines are kept by
the month in their file's name, and a batch is only checked against its own months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.plans.ingest import INGESTED_COLUMNS, QUARANTINE_COLUMNS
from estatelens.session import run_dir
from estatelens.sources.feed import parse_feed_lines
from estatelens.sources.tables import FEED_SCHEMA, read_if_exists, stream_table
from estatelens.streaming.changes import run_query


def feed_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``listing_files`` table of ``data_dir`` (lines of whole files) read as a stream."""
    return stream_table(spark, data_dir, "listing_files", FEED_SCHEMA)


def file_month() -> Column:
    """Year and month of the first date in ``file_name`` as a number such as 202403; 0 without a date."""
    digits = F.regexp_replace(F.regexp_extract("file_name", r"([0-9]{4}-[0-9]{2})-[0-9]{2}", 1), "-", "")
    return F.when(digits == "", 0).otherwise(digits.try_cast("int"))


def ingest_batch(batch: DataFrame, batch_id: int, work: str) -> None:
    """Write the batch's lines that no earlier batch has written, valid and rejected ones."""
    parsed = parse_feed_lines(batch).where(F.col("outcome").isin("valid", "rejected")).withColumn("file_month", file_month())
    done = read_if_exists(batch.sparkSession, f"{work}/ingested")
    if done is not None:
        months = [r[0] for r in batch.select(file_month()).distinct().collect()]
        earlier = done.where((F.col("batch") < batch_id) & F.col("file_month").isin(months)).select("file_name", "line_no")
        parsed = parsed.join(earlier, ["file_name", "line_no"], "left_anti")
    parsed.write.mode("overwrite").partitionBy("outcome", "file_month").parquet(f"{work}/ingested/batch={batch_id}")


def run_feed_ingest(lines: DataFrame, work: str, available_now: bool = True):
    """Ingest a stream of feed lines (``file_name, line_no, line``) into tables under ``work``."""
    writer = (lines.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, work))
              .option("checkpointLocation", f"{work}/checkpoint"))
    return run_query(writer, available_now)


def ingested_listings(spark: SparkSession, work: str) -> DataFrame:
    table = read_if_exists(spark, f"{work}/ingested")
    if table is None:
        return spark.createDataFrame([], parse_feed_lines(spark.createDataFrame([], FEED_SCHEMA)).schema).select(
            *INGESTED_COLUMNS)
    return table.where(F.col("outcome") == "valid").select(*INGESTED_COLUMNS)


def quarantined_lines(spark: SparkSession, work: str) -> DataFrame:
    table = read_if_exists(spark, f"{work}/ingested")
    if table is None:
        return spark.createDataFrame([], "file_name string, line_no int, line string, reason string")
    return table.where(F.col("outcome") == "rejected").select(*QUARANTINE_COLUMNS)


def ingest_listing_files_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Typed listing rows of every valid feed line, ingested as a stream of whole files.

    A later call with the same ``work`` folder goes on where the last one stopped.
    """
    work = work or run_dir(spark, "feed-ingest-stream")
    run_feed_ingest(feed_line_stream(spark, data_dir), work)
    return ingested_listings(spark, work)
