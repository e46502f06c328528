"""Shared plumbing of batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.catalog import feed_path
from eventlens.session import apply_conf, run_location
from eventlens.sources.sinks import write_table


def prepare(spark: SparkSession) -> None:
    """Apply the session settings every job relies on."""
    apply_conf(spark)


def feed(data_dir: str, name: str) -> str:
    """Location of a feed inside a data folder."""
    return feed_path(data_dir, name)


def output_for(spark: SparkSession, job: str, output: str | None) -> str:
    """The given output folder, or a fresh one below the checkpoint root."""
    return output or run_location(spark, job)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table (cuts the lineage)."""
    write_table(df, path)
    return spark.read.parquet(path)


def fail_if_rejected(rejects: DataFrame, what: str) -> None:
    """Strict mode: raise when any line was rejected."""
    if rejects.limit(1).count():
        raise ValueError(f"{what}: input has lines that do not parse (strict mode)")

