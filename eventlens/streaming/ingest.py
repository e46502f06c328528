"""Continuous loading of landed CSV lines into the five typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.catalog import feed_path
from eventlens.session import run_location
from eventlens.sources.landed import INGEST_RULES, feed_lines, parse_feed_lines
from eventlens.streaming.common import configure, read_batches, read_stream, run

REJECTS = "feed STRING, file_name STRING, line_no BIGINT, line STRING, reason STRING"


def _load_batch(output: str):
    """``foreachBatch`` body: parse every feed of the batch; batch ``n`` goes to ``.../batch_id=n``.

    Each folder is overwritten when a batch is replayed, so every line lands
    exactly once however the stream is split or restarted.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejected = None
            for name in INGEST_RULES:
                typed, rejects = parse_feed_lines(feed_lines(batch, name), name)
                typed.write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")
                rejected = rejects if rejected is None else rejected.unionByName(rejects)
            rejected.write.mode("overwrite").parquet(f"{output}/rejects/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return load


def ingest_counts(spark: SparkSession, output: str) -> DataFrame:
    """Lines per (feed, outcome) in the tables written so far."""
    parts = []
    for name, rule in INGEST_RULES.items():
        schema = ", ".join(f"{f.name} {'STRING' if f.kind.startswith('text') else f.kind}" for f in rule.fields)
        loaded = read_batches(spark, f"{output}/{name}", schema)
        parts.append(loaded.agg(F.count(F.lit(1)).alias("lines")).select(F.lit(name).alias("feed"), F.lit("loaded").alias("outcome"), "lines"))
    rejects = read_batches(spark, f"{output}/rejects", REJECTS)
    parts.append(rejects.groupBy("feed").agg(F.count(F.lit(1)).alias("lines")).select("feed", F.lit("rejected").alias("outcome"), "lines"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.where(F.col("lines") > 0)


def run_stream_ingest(
    spark: SparkSession, input_path: str, output: str, *, max_files: int | None = 1, available_now: bool = True
) -> DataFrame:
    """Stream landed files, a bounded number per micro-batch, into typed and rejects tables."""
    configure(spark)
    lines = read_stream(spark, input_path, "landed_lines", max_files_per_trigger=max_files, stored_order=False)
    writer = lines.writeStream.foreachBatch(_load_batch(output))
    run(writer, f"{output}/_checkpoint", available_now=available_now)
    return ingest_counts(spark, output)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a data folder's landed lines into typed and rejects tables."""
    return run_stream_ingest(spark, feed_path(data_dir, "landed_lines"), run_location(spark, "stream_ingest"))
