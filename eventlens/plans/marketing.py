"""App-promotion jobs: events per channel and behaviour over sliding days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import funnels
from eventlens.operators.windows import sliding_counts
from eventlens.plans.common import feed, output_for, prepare, write_and_read
from eventlens.sources.tables import read_feed

DAY_MS = 86_400_000
SLIDE_MS = 5_000


def channel_behavior_counts(events: DataFrame, *, size_ms: int = DAY_MS, slide_ms: int = SLIDE_MS) -> DataFrame:
    """Events per (channel, behaviour) verbatim and sliding window; nothing is filtered."""
    keyed = events.where(F.col("channel").isNotNull() & F.col("behavior").isNotNull())
    return sliding_counts(
        keyed.select("channel", "behavior", "epoch_ms"), ["channel", "behavior"], "epoch_ms", size_ms, slide_ms, unit="ms"
    )


def run_app_marketing_job(
    spark: SparkSession, input_path: str, output: str, *, size_ms: int = DAY_MS, slide_ms: int = SLIDE_MS
) -> DataFrame:
    """Channel and behaviour counts over one-day windows sliding by 5 s, to ``output/counts``."""
    prepare(spark)
    events = read_feed(spark, input_path, "market_events")
    return write_and_read(spark, channel_behavior_counts(events, size_ms=size_ms, slide_ms=slide_ms), f"{output}/counts")


def app_marketing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel and behaviour counts over one-day windows sliding by 5 s, for a data folder."""
    return run_app_marketing_job(spark, feed(data_dir, "market_events"), output_for(spark, "app_marketing_job", None))


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every marketing event with ``ts`` from its epoch milliseconds."""
    prepare(spark)
    events = read_feed(spark, feed(data_dir, "market_events"), "market_events")
    return events.withColumn("ts", F.timestamp_millis("epoch_ms"))


# Reference SQL (DuckDB dialect): every marketing event with its timestamp.
ASSIGN_EVENT_TIME_SQL = """
SELECT user_id, behavior, channel, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts FROM market_events
"""


def channel_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per day and channel at each promotion step, with step rates."""
    prepare(spark)
    return funnels.channel_funnel_daily(read_feed(spark, feed(data_dir, "market_events"), "market_events"))
