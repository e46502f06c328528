"""Table sinks: every result of a job is written under its own label.

Writes replace earlier output at the same location, so rerunning a job
never duplicates rows. Tables are Parquet folders on shared storage.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None) -> str:
    """Write ``df`` to ``path`` as Parquet, replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_labelled(outputs: Mapping[str, DataFrame], root: str) -> dict[str, str]:
    """Write each labelled DataFrame to ``<root>/<label>``; return label -> path."""
    return {label: write_table(df, f"{root}/{label}") for label, df in outputs.items()}
