"""Streaming detectors: logins, sensors, orders and the ad-click cap.

Each job reads its feed as a stream in stored order, sets the feed's
watermark, and applies a per-key rule (user, sensor, order, or user-ad-day)
in event-time mode. Rows with a NULL key still pass through, so they
move the watermark as in the feed's time declaration; the processors ignore
them.

``buckets`` says how state is grouped, and is fixed for the life of a checkpoint.
None keeps one state per key: a micro-batch then touches only keys with new rows
or something due, which suits a running stream with many idle keys. A number
keeps that many hash buckets of keys: this suits micro-batches that bring rows for
many keys, as a stored feed does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.catalog import feed_path
from eventlens.functions.time import day_at_offset
from eventlens.session import run_location
from eventlens.functions.text import trim_blanks
from eventlens.operators.orders import order_outcomes
from eventlens.sources.sinks import write_table
from eventlens.streaming.buckets import ClickCapBuckets, OrderedBuckets
from eventlens.streaming.common import (
    WHOLE_FEED,
    behind,
    configure,
    ensure_folder,
    read_sink,
    read_stream,
    run,
    write_report,
)
from eventlens.streaming.processors import (
    ClickCap,
    CreateThenPay,
    FailBursts,
    FailPairs,
    Reconcile,
    TemperatureRises,
)
from eventlens.streaming.sliding import DEFAULT_BUCKETS, stream_sliding_counts

ALERTS = "user_id BIGINT, first_fail_ts TIMESTAMP, last_fail_ts TIMESTAMP"


def _ordered_input(df: DataFrame, key: str, kind, value, delay: str) -> DataFrame:
    """``k, t, f, r, kind, v`` plus the watermarked ``ts``, ready for an OrderedProcessor."""
    timed = df.where(F.col("epoch_s").isNotNull()).withColumn("ts", F.timestamp_seconds("epoch_s"))
    return timed.withWatermark("ts", delay).select(
        F.col(key).alias("k"),
        F.col("epoch_s").alias("t"),
        F.col("src_file").alias("f"),
        F.col("src_row").alias("r"),
        kind.cast("string").alias("kind"),
        value.cast("double").alias("v"),
        "ts",
    )


def _apply(df: DataFrame, processor, output: str, keys: Sequence[str] = ("k",), buckets: int | None = None) -> DataFrame:
    if buckets is not None:
        key_type = df.schema["k"].dataType.simpleString()
        return df.select(
            F.pmod(F.hash("k"), F.lit(buckets)).alias("bucket"),
            F.coalesce("k", F.lit(0).cast(key_type)).alias("k"),
            F.col("k").isNotNull().alias("known"),
            *("t", "f", "r", "kind", "v", "ts"),
        ).groupBy("bucket").transformWithStateInPandas(
            statefulProcessor=OrderedBuckets(processor, key_type), outputStructType=output, outputMode="Append", timeMode="EventTime"
        )
    return df.groupBy(*keys).transformWithState(
        statefulProcessor=processor, outputStructType=output, outputMode="Append", timeMode="EventTime"
    )


def _sink(rows: DataFrame, path: str, checkpoint: str, available_now: bool, partition_by: str | None = None):
    writer = rows.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return run(writer, checkpoint, available_now=available_now)


def _login_stream(spark, input_path, max_files):
    events = read_stream(spark, input_path, "login_events", max_files_per_trigger=max_files)
    return _ordered_input(
        events,
        "user_id",
        F.when(F.col("event_type") == "fail", "fail").otherwise("other"),
        F.lit(None),
        behind(3),
    )


def run_login_failure_stream(
    spark: SparkSession, input_path: str, output: str, *, max_files: int | None = 1, available_now: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Two consecutive failures under 2 s, in event-time order, tolerating 3 s of disorder."""
    configure(spark)
    alerts = _apply(_login_stream(spark, input_path, max_files), FailPairs(2), "user_id LONG, first_s LONG, last_s LONG", buckets=buckets)
    rows = alerts.select("user_id", F.timestamp_seconds("first_s").alias("first_fail_ts"), F.timestamp_seconds("last_s").alias("last_fail_ts"))
    late = _sink(rows, f"{output}/alerts", f"{output}/_checkpoint", available_now)
    if available_now:
        write_report(spark, f"{output}/report", {"late_rows_dropped": late})
    return read_sink(spark, f"{output}/alerts", ALERTS)


def run_login_fail_bursts_stream(
    spark: SparkSession, input_path: str, output: str, *, max_files: int | None = 1, available_now: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Bursts of 2+ failures within 2 s of the first, one deadline per burst."""
    configure(spark)
    bursts = _apply(
        _login_stream(spark, input_path, max_files),
        FailBursts(2, 2),
        "user_id LONG, first_s LONG, last_s LONG, fail_count LONG",
        buckets=buckets,
    )
    rows = bursts.select(
        "user_id",
        F.timestamp_seconds("first_s").alias("first_fail_ts"),
        F.timestamp_seconds("last_s").alias("last_fail_ts"),
        "fail_count",
    )
    _sink(rows, f"{output}/alerts", f"{output}/_checkpoint", available_now)
    return read_sink(spark, f"{output}/alerts", ALERTS + ", fail_count BIGINT")


def run_temperature_alert_stream(
    spark: SparkSession, input_path: str, output: str, *, max_files: int | None = 1, available_now: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Rises not undone within a 1 s hold, tolerating 1 s of disorder."""
    configure(spark)
    readings = read_stream(spark, input_path, "sensor_readings", max_files_per_trigger=max_files)
    readings = readings.withColumn("sensor_id", trim_blanks(F.col("sensor_id"))).where(F.col("temperature").isNotNull())
    ordered = _ordered_input(readings, "sensor_id", F.lit("reading"), F.col("temperature"), behind(1))
    alerts = _apply(ordered, TemperatureRises(1, 1), "sensor_id STRING, rise_s LONG, alert_s LONG", buckets=buckets)
    rows = alerts.select(
        "sensor_id", F.timestamp_seconds("rise_s").alias("rise_ts"), F.timestamp_seconds("alert_s").alias("alert_ts")
    )
    _sink(rows, f"{output}/alerts", f"{output}/_checkpoint", available_now)
    return read_sink(spark, f"{output}/alerts", "sensor_id STRING, rise_ts TIMESTAMP, alert_ts TIMESTAMP")


def _order_stream(spark, input_path, max_files):
    events = read_stream(spark, input_path, "order_events", max_files_per_trigger=max_files)
    return _ordered_input(events, "order_id", trim_blanks(F.col("event_type")), F.lit(None), "1 millisecond")


def run_order_pattern_stream(
    spark: SparkSession, input_path: str, output: str, *, max_files: int | None = 1, available_now: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Creates matched to the next pay within 15 min; timeouts at their deadline.

    Paid and timed-out rows land under ``output/matches/status=<label>``.
    """
    configure(spark)
    matched = _apply(
        _order_stream(spark, input_path, max_files),
        CreateThenPay(900),
        "order_id LONG, status STRING, create_s LONG, pay_s LONG, deadline_s LONG",
        buckets=buckets,
    )
    rows = matched.select(
        "order_id",
        "status",
        F.timestamp_seconds("create_s").alias("create_ts"),
        F.timestamp_seconds("pay_s").alias("pay_ts"),
        F.timestamp_seconds("deadline_s").alias("deadline"),
    )
    _sink(rows, f"{output}/matches", f"{output}/_checkpoint", available_now, partition_by="status")
    schema = "order_id BIGINT, create_ts TIMESTAMP, pay_ts TIMESTAMP, deadline TIMESTAMP, status STRING"
    return read_sink(spark, f"{output}/matches", schema).select("order_id", "status", "create_ts", "pay_ts", "deadline")


def run_order_state_stream(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    grace_s: int = 3600,
    max_files: int | None = 1,
    available_now: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Order reconciliation with a finite grace; ``paid`` and each other status under its own label."""
    configure(spark)
    settled = _apply(
        _order_stream(spark, input_path, max_files),
        Reconcile(900, grace_s),
        "order_id LONG, status STRING, create_s LONG, pay_s LONG",
        buckets=buckets,
    )
    rows = settled.select(
        "order_id",
        "status",
        F.timestamp_seconds("create_s").alias("create_ts"),
        F.timestamp_seconds("pay_s").alias("pay_ts"),
    )
    _sink(rows, f"{output}/orders", f"{output}/_checkpoint", available_now, partition_by="status")
    schema = "order_id BIGINT, create_ts TIMESTAMP, pay_ts TIMESTAMP, status STRING"
    # An event repeated after its order was settled and forgotten opens the order anew.
    # The order's earliest create and pay over all its rows settle it for good.
    earliest = read_sink(spark, f"{output}/orders", schema).groupBy("order_id").agg(
        F.unix_seconds(F.min("create_ts")).alias("c"), F.unix_seconds(F.min("pay_ts")).alias("p")
    )
    return order_outcomes(earliest, timeout_s=900, grace_s=grace_s)


# Hash buckets of each day's click counts for a stored feed.
CAP_BUCKETS = 64

TAGGED = "user_id BIGINT, advert_id BIGINT, day DATE, epoch_s BIGINT, province STRING, tag STRING"


def run_ad_click_stream(
    spark: SparkSession, input_path: str, output: str, *, max_files: int | None = 1, available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS, cap_buckets: int | None = None,
) -> DataFrame:
    """Daily click cap with a blacklist side table, then passed clicks per province.

    Two chained queries: the first tags each click (exactly once, into
    ``output/tagged``, one folder per tag); the second streams the passed clicks from that table
    into per-province counts over 1-hour windows sliding by 5 s. A run that
    ends with its input also writes ``output/blacklist``, one row per (user,
    ad, day) over all runs so far; ``blacklist_table`` gives the same rows
    while a stream keeps running. ``cap_buckets`` is the number of hash buckets, in each day,
    that the click counts are kept in; None keeps one state per (user, ad, day).
    """
    configure(spark)
    clicks = read_stream(spark, input_path, "ad_clicks", max_files_per_trigger=max_files)
    clicks = clicks.where(F.col("epoch_s").isNotNull()).withColumn("ts", F.timestamp_seconds("epoch_s"))
    keyed = clicks.withWatermark("ts", "1 millisecond").select(
        "user_id",
        "advert_id",
        day_at_offset(F.col("epoch_s"), 8 * 3600).alias("day"),
        "epoch_s",
        "province",
        F.col("src_file").alias("f"),
        F.col("src_row").alias("r"),
        "ts",
    ).where(F.col("user_id").isNotNull() & F.col("advert_id").isNotNull())
    if cap_buckets is None:
        tagged = _apply(keyed, ClickCap(100, 8 * 3600), TAGGED, ["user_id", "advert_id", "day"])
    else:
        bucket = F.pmod(F.hash("user_id", "advert_id"), F.lit(cap_buckets)).alias("bucket")
        tagged = keyed.select("*", bucket).groupBy("bucket", "day").transformWithStateInPandas(
            statefulProcessor=ClickCapBuckets(100, 8 * 3600), outputStructType=TAGGED, outputMode="Append", timeMode="EventTime"
        )
    _sink(tagged, f"{output}/tagged", f"{output}/_checkpoint_tagged", available_now, partition_by="tag")
    if available_now:
        write_table(blacklist_table(spark, output), f"{output}/blacklist")

    ensure_folder(spark, f"{output}/tagged")
    passed = (
        spark.readStream.schema(TAGGED)
        .parquet(f"{output}/tagged")
        .where(F.col("tag") == "passed")
        .withColumn("ts", F.timestamp_seconds("epoch_s"))
        .withWatermark("ts", "1 millisecond")
    )
    counts = stream_sliding_counts(
        passed, F.col("province"), F.col("epoch_s"), F.col("province").isNotNull(),
        event_time="ts", size=3600, slide=5, unit_ms=1000, buckets=buckets,
    )
    rows = counts.select(
        F.col("key").alias("province"),
        F.timestamp_seconds(F.col("window_end") - 3600).alias("window_start"),
        F.timestamp_seconds("window_end").alias("window_end"),
        "count",
    )
    _sink(rows, f"{output}/province_counts", f"{output}/_checkpoint_counts", available_now)
    return read_sink(
        spark, f"{output}/province_counts", "province STRING, window_start TIMESTAMP, window_end TIMESTAMP, count BIGINT"
    )


def blacklist_table(spark: SparkSession, output: str) -> DataFrame:
    """The blacklist side table of ``run_ad_click_stream``: (user, ad, day) -> flagged time.

    Current at any moment of a running stream. It reads the files of blacklisted
    clicks and none of the others.
    """
    tagged = read_sink(spark, f"{output}/tagged", TAGGED)
    return (
        tagged.where(F.col("tag") == "blacklisted")
        .groupBy("user_id", "advert_id", "day")
        .agg(F.timestamp_seconds(F.min("epoch_s")).alias("flagged_ts"))
    )


def login_failure_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consecutive-failure stream over a data folder's login feed."""
    return run_login_failure_stream(
        spark, feed_path(data_dir, "login_events"), run_location(spark, "login_failure_stream"), max_files=WHOLE_FEED,
        buckets=DEFAULT_BUCKETS,
    )


def login_fail_bursts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The login-burst stream over a data folder's login feed."""
    return run_login_fail_bursts_stream(
        spark, feed_path(data_dir, "login_events"), run_location(spark, "login_fail_bursts_stream"), max_files=WHOLE_FEED,
        buckets=DEFAULT_BUCKETS,
    )


def temperature_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rising-temperature stream over a data folder's sensor feed."""
    return run_temperature_alert_stream(
        spark, feed_path(data_dir, "sensor_readings"), run_location(spark, "temperature_alert_stream"), max_files=WHOLE_FEED,
        buckets=DEFAULT_BUCKETS,
    )


def order_pattern_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The create-then-pay stream over a data folder's order feed."""
    return run_order_pattern_stream(
        spark, feed_path(data_dir, "order_events"), run_location(spark, "order_pattern_stream"), max_files=WHOLE_FEED,
        buckets=DEFAULT_BUCKETS,
    )


def order_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order reconciliation stream (one-hour grace) over a data folder's order feed."""
    return run_order_state_stream(
        spark, feed_path(data_dir, "order_events"), run_location(spark, "order_state_stream"), max_files=WHOLE_FEED,
        buckets=DEFAULT_BUCKETS,
    )


def ad_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click-cap stream and its province counts over a data folder's click feed."""
    return run_ad_click_stream(
        spark, feed_path(data_dir, "ad_clicks"), run_location(spark, "ad_click_stream"), max_files=WHOLE_FEED,
        cap_buckets=CAP_BUCKETS,
    )
