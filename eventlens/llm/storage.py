"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventlens.session import run_location


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once, to a new folder below ``spark.checkpoint.dir``, and return the table written.

    Later steps read the table instead of computing ``df`` again, also after
    an executor is lost.
    """
    folder = run_location(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
