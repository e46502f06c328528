"""Shop traffic: page views, unique visitors and two-phase hourly counts.

A page view is a behaviour row whose ``behavior`` is exactly ``pv``
(case-sensitive, untrimmed: ``PV`` and `` pv`` are other behaviours).
Hours are whole UTC hours of ``epoch_s``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_floor
from eventlens.operators.windows import tumbling_counts

HOUR = 3600
PAGE_VIEW = "pv"


def filter_behavior(events: DataFrame, behavior: str = PAGE_VIEW) -> DataFrame:
    """Rows of one behaviour, with the fields later jobs need: ``user_id, item_id, ts``."""
    return events.where(F.col("behavior") == behavior).select(
        "user_id", "item_id", F.timestamp_seconds("epoch_s").alias("ts")
    )


def page_views_hourly(events: DataFrame, size: int = HOUR) -> DataFrame:
    """Page views per hour: ``window_start, window_end, count``."""
    views = events.where((F.col("behavior") == PAGE_VIEW) & F.col("epoch_s").isNotNull())
    return tumbling_counts(views.select("epoch_s"), [], "epoch_s", size)


def unique_visitors_hourly(events: DataFrame, size: int = HOUR) -> DataFrame:
    """Exact distinct viewers per hour: ``window_start, window_end, uv``.

    Planned as a two-level aggregation: (hour, user) pairs are deduplicated
    where they are produced, then counted per hour.
    """
    views = events.where(
        (F.col("behavior") == PAGE_VIEW) & F.col("epoch_s").isNotNull() & F.col("user_id").isNotNull()
    )
    start = epoch_floor(F.col("epoch_s"), size)
    return (
        views.groupBy(start.alias("_ws"))
        .agg(F.count_distinct("user_id").alias("uv"))
        .select(
            F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
            "uv",
        )
    )


def unique_visitors_estimate(events: DataFrame, size: int = HOUR, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct viewers per hour with a HyperLogLog++ sketch.

    Memory per hour is fixed by ``rsd`` (relative standard deviation), and
    sketches merge across partitions, so the result does not depend on row
    order or partitioning. Returns ``window_start, window_end, uv_estimate``.
    """
    views = events.where(
        (F.col("behavior") == PAGE_VIEW) & F.col("epoch_s").isNotNull() & F.col("user_id").isNotNull()
    )
    start = epoch_floor(F.col("epoch_s"), size)
    return (
        views.groupBy(start.alias("_ws"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("uv_estimate"))
        .select(
            F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
            F.col("uv_estimate").cast("bigint").alias("uv_estimate"),
        )
    )


def pv_uv_hourly(events: DataFrame, size: int = HOUR) -> DataFrame:
    """Page views and exact unique visitors per hour in one row.

    ``window_start, window_end, pv, uv``; ``uv`` counts non-null users and is
    0 when every view of the hour lacks one.
    """
    views = events.where((F.col("behavior") == PAGE_VIEW) & F.col("epoch_s").isNotNull())
    start = epoch_floor(F.col("epoch_s"), size)
    return (
        views.groupBy(start.alias("_ws"))
        .agg(F.count(F.lit(1)).alias("pv"), F.count_distinct("user_id").alias("uv"))
        .select(
            F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
            "pv",
            "uv",
        )
    )


def merge_window_counts(partials: DataFrame) -> DataFrame:
    """Final phase of a two-phase count: sum partial counts sharing a window.

    ``partials`` holds ``window_start, window_end, count`` rows from any
    number of shards or files, in any order. Returns one row per window with
    a positive total.
    """
    return (
        partials.groupBy("window_start", "window_end")
        .agg(F.sum("count").cast("bigint").alias("count"))
        .where(F.col("count") > 0)
    )


def behavior_hourly_counts(events: DataFrame, size: int = HOUR) -> DataFrame:
    """Rows per behaviour value (verbatim, NULL included) and hour."""
    return tumbling_counts(events.select("behavior", "epoch_s"), ["behavior"], "epoch_s", size)


# Reference SQL for the hourly page-view count (DuckDB dialect).
PAGE_VIEWS_HOURLY_SQL = """
SELECT to_timestamp(epoch_s - epoch_s % 3600) AS window_start,
       to_timestamp(epoch_s - epoch_s % 3600 + 3600) AS window_end,
       count(*) AS count
FROM user_behavior
WHERE behavior = 'pv' AND epoch_s IS NOT NULL
GROUP BY 1, 2
"""

# Reference SQL for exact hourly unique visitors (DuckDB dialect).
UNIQUE_VISITORS_HOURLY_SQL = """
SELECT to_timestamp(epoch_s - epoch_s % 3600) AS window_start,
       to_timestamp(epoch_s - epoch_s % 3600 + 3600) AS window_end,
       count(DISTINCT user_id) AS uv
FROM user_behavior
WHERE behavior = 'pv' AND epoch_s IS NOT NULL AND user_id IS NOT NULL
GROUP BY 1, 2
"""

# Reference SQL for the combined hourly traffic summary (DuckDB dialect).
PV_UV_HOURLY_SQL = """
SELECT to_timestamp(epoch_s - epoch_s % 3600) AS window_start,
       to_timestamp(epoch_s - epoch_s % 3600 + 3600) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM user_behavior
WHERE behavior = 'pv' AND epoch_s IS NOT NULL
GROUP BY 1, 2
"""

# Reference SQL for page views with their timestamp (DuckDB dialect).
FILTER_BEHAVIOR_SQL = """
SELECT user_id, item_id, to_timestamp(epoch_s) AS ts
FROM user_behavior
WHERE behavior = 'pv'
"""

# Reference SQL for per-behaviour hourly counts (DuckDB dialect).
BEHAVIOR_HOURLY_COUNTS_SQL = """
SELECT behavior,
       to_timestamp(epoch_s - epoch_s % 3600) AS window_start,
       to_timestamp(epoch_s - epoch_s % 3600 + 3600) AS window_end,
       count(*) AS count
FROM user_behavior
WHERE epoch_s IS NOT NULL
GROUP BY 1, 2, 3
"""
