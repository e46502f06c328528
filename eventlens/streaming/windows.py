"""Streaming window jobs: hourly page views and visitors, marketing counts, hot pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.catalog import feed_path
from eventlens.operators.ranking import top_n_sliding
from eventlens.session import run_location
from eventlens.sources.access_log import parse_access_log
from eventlens.streaming.common import (
    WHOLE_FEED,
    batch_folder_writer,
    behind,
    configure,
    late_rows_by_hour,
    read_batches,
    read_sink,
    read_stream,
    rows_by_hour,
    run,
    write_report,
)
from eventlens.streaming.sliding import DEFAULT_BUCKETS, key_struct_json, stream_count_runs

HOURLY = "window_start TIMESTAMP, window_end TIMESTAMP, count BIGINT"
HOURLY_UV = "window_start TIMESTAMP, window_end TIMESTAMP, uv BIGINT"


def _behavior_stream(spark: SparkSession, input_path: str, max_files: int | None) -> DataFrame:
    events = read_stream(spark, input_path, "user_behavior", max_files_per_trigger=max_files, stored_order=False)
    # Every row with a time moves the ascending watermark, page view or not.
    return events.where(F.col("epoch_s").isNotNull()).withColumn("ts", F.timestamp_seconds("epoch_s")).withWatermark(
        "ts", "1 millisecond"
    )


def run_page_view_stream(
    spark: SparkSession, input_path: str, output: str, *, max_files: int | None = 1, available_now: bool = True
) -> DataFrame:
    """Hourly page views, each hour appended once when the watermark closes it.

    The page-view test is applied inside the aggregate, so rows of other
    behaviours still advance event time. Writes ``output/hourly`` (file sink,
    exactly once) and appends the number of late rows, of any behaviour, to
    ``output/report``.
    """
    configure(spark)
    events = _behavior_stream(spark, input_path, max_files).observe("times", rows_by_hour(F.col("epoch_s")))
    hourly = (
        events.groupBy(F.window("ts", "1 hour"))
        .agg(F.sum(F.when(F.col("behavior") == "pv", 1).otherwise(0)).cast("bigint").alias("count"))
        .where(F.col("count") > 0)
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "count")
    )
    writer = hourly.writeStream.format("parquet").option("path", f"{output}/hourly").outputMode("append")
    late = run(
        writer, f"{output}/_checkpoint", available_now=available_now, count_late=lambda query: late_rows_by_hour(query, "times")
    )
    if available_now:
        write_report(spark, f"{output}/report", {"late_rows_dropped": late})
    return read_sink(spark, f"{output}/hourly", HOURLY)


def run_unique_visitor_stream(
    spark: SparkSession, input_path: str, output: str, *, max_files: int | None = 1, available_now: bool = True
) -> DataFrame:
    """Exact hourly distinct viewers: the viewers of each hash bucket of users first, then their number per hour.

    Two chained watermarked aggregations keep the count exact in append mode. A
    bucket's viewers are one row of state, as every row costs its own access.
    """
    configure(spark)
    events = _behavior_stream(spark, input_path, max_files)
    viewed = (F.col("behavior") == "pv") & F.col("user_id").isNotNull()
    bucket = F.pmod(F.hash("user_id"), F.lit(DEFAULT_BUCKETS)).alias("bucket")
    per_bucket = events.groupBy(F.window("ts", "1 hour").alias("w"), bucket).agg(
        F.size(F.collect_set(F.when(viewed, F.col("user_id")))).alias("viewed")
    )
    hourly = (
        per_bucket.groupBy("w")
        .agg(F.sum("viewed").cast("bigint").alias("uv"))
        .where(F.col("uv") > 0)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "uv")
    )
    writer = hourly.writeStream.format("parquet").option("path", f"{output}/hourly").outputMode("append")
    run(writer, f"{output}/_checkpoint", available_now=available_now)
    return read_sink(spark, f"{output}/hourly", HOURLY_UV)


def run_app_marketing_stream(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    max_files: int | None = 1,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Events per (channel, behaviour) over one-day windows sliding by 5 s, from pane state."""
    configure(spark)
    events = read_stream(spark, input_path, "market_events", max_files_per_trigger=max_files, stored_order=False)
    events = events.where(F.col("epoch_ms").isNotNull()).withColumn("ts", F.timestamp_millis("epoch_ms"))
    events = events.withWatermark("ts", "1 millisecond")
    runs = stream_count_runs(
        events,
        key_struct_json(["channel", "behavior"]),
        F.col("epoch_ms"),
        F.col("channel").isNotNull() & F.col("behavior").isNotNull(),
        event_time="ts",
        size=86_400_000,
        slide=5_000,
        unit_ms=1,
        buckets=buckets,
    )
    # Keys are parsed once per run, before it becomes one row per window.
    parsed = runs.withColumn("parsed", F.from_json("key", "channel STRING, behavior STRING"))
    window_ends = F.explode(F.sequence("first_end", "last_end", F.lit(5_000).cast("bigint"))).alias("window_end")
    rows = parsed.select("parsed", window_ends, "count").select(
        "parsed.channel",
        "parsed.behavior",
        F.timestamp_millis(F.col("window_end") - F.lit(86_400_000)).alias("window_start"),
        F.timestamp_millis("window_end").alias("window_end"),
        "count",
    )
    writer = rows.writeStream.format("parquet").option("path", f"{output}/counts").outputMode("append")
    run(writer, f"{output}/_checkpoint", available_now=available_now)
    return read_sink(
        spark,
        f"{output}/counts",
        "channel STRING, behavior STRING, window_start TIMESTAMP, window_end TIMESTAMP, count BIGINT",
    )


def _rank_batch(runs: DataFrame) -> DataFrame:
    return top_n_sliding(runs, "url", 3, 5).select(F.timestamp_seconds("_end").alias("window_end"), "rank", "url", "count")


def run_hot_pages_stream(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    max_files: int | None = 1,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Top 3 URLs per 10-minute window sliding by 5 s, tolerating 1 s of disorder.

    Two queries over the same lines: one appends rejected lines as they
    arrive; the other keeps per-URL pane counts and emits them as runs of window
    ends with one count. Each micro-batch ranks the runs of the window ends it closes,
    as the batch job does, and writes the ranking to ``output/ranked/batch_id=<n>``.
    """
    configure(spark)

    def lines():
        return read_stream(spark, input_path, "access_log", max_files_per_trigger=max_files, stored_order=False)

    _, rejects = parse_access_log(lines())
    reject_writer = rejects.writeStream.format("parquet").option("path", f"{output}/rejects").outputMode("append")
    run(reject_writer, f"{output}/_checkpoint_rejects", available_now=available_now)

    parsed, _ = parse_access_log(lines())
    parsed = parsed.withWatermark("ts", behind(1))
    runs = stream_count_runs(
        parsed,
        F.col("url"),
        F.unix_seconds("ts"),
        F.lit(True),
        event_time="ts",
        size=600,
        slide=5,
        unit_ms=1000,
        buckets=buckets,
    ).withColumnRenamed("key", "url")
    writer = runs.writeStream.foreachBatch(batch_folder_writer(f"{output}/ranked", transform=_rank_batch))
    late = run(writer, f"{output}/_checkpoint", available_now=available_now)
    if available_now:
        write_report(spark, f"{output}/report", {"late_lines_dropped": late})
    return read_batches(
        spark, f"{output}/ranked", "window_end TIMESTAMP, rank INT, url STRING, count BIGINT"
    ).select("window_end", "rank", "url", "count")


def page_view_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly page-view stream over a data folder's behaviour feed."""
    return run_page_view_stream(
        spark, feed_path(data_dir, "user_behavior"), run_location(spark, "page_view_stream"), max_files=WHOLE_FEED
    )


def unique_visitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact hourly visitor stream over a data folder's behaviour feed."""
    return run_unique_visitor_stream(
        spark, feed_path(data_dir, "user_behavior"), run_location(spark, "unique_visitor_stream"), max_files=WHOLE_FEED
    )


def app_marketing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-day sliding marketing stream over a data folder's marketing feed."""
    return run_app_marketing_stream(
        spark, feed_path(data_dir, "market_events"), run_location(spark, "app_marketing_stream"), max_files=WHOLE_FEED
    )


def hot_pages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-pages stream over a data folder's access log."""
    return run_hot_pages_stream(
        spark, feed_path(data_dir, "access_log"), run_location(spark, "hot_pages_stream"), max_files=WHOLE_FEED
    )
