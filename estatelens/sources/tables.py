"""The listing tables: names, declared schemas and readers.

Tables are Parquet, one folder per data set, one file or folder per table
(``<data_dir>/<name>.parquet``).  Reading through ``spark.read.parquet`` keeps
column pruning and predicate pushdown available to every job.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of the listing export and of every row image derived from it.
LISTING_COLUMNS = [
    "listing_id", "broker_id", "status", "price", "bed", "bath", "acre_lot",
    "city", "state", "zip_code", "house_size", "prev_sold_date",
]

LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("broker_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("bed", T.DoubleType()),
    T.StructField("bath", T.DoubleType()),
    T.StructField("acre_lot", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip_code", T.DoubleType()),
    T.StructField("house_size", T.DoubleType()),
    T.StructField("prev_sold_date", T.DateType()),
])

# Attributes carried by a change's row image, in listing order (no ids).
ROW_IMAGE_COLUMNS = LISTING_COLUMNS[2:]

CHANGE_COLUMNS = ["change_id", "listing_id", "op", "changed_at", "received_at", *ROW_IMAGE_COLUMNS]

CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    *[f for f in LISTING_SCHEMA.fields if f.name in ROW_IMAGE_COLUMNS],
])

FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Numeric listing attributes that the profiles summarise.
NUMERIC_ATTRIBUTES = ["price", "bed", "bath", "acre_lot", "zip_code", "house_size"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of a data set folder as a stream of its files.

    A table stored as a folder of part files is streamed directly; a table
    stored as one local file is streamed from its folder with a name filter.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    local = path.removeprefix("file:") if "://" not in path or path.startswith("file:") else None
    if local is not None and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data set folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before anything has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_changes")


def listing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_files")


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "states")
