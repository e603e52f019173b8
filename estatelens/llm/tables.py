"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from estatelens.session import run_dir


def written(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, read back from a Parquet table in the session's shared folder.

    Later steps then neither compute them again nor depend on executors that may be lost.
    """
    path = run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
