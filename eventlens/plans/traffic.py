"""Page-view and unique-visitor jobs over the behaviour log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import funnels, traffic
from eventlens.operators.lateness import dropped_page_views
from eventlens.operators.ranking import top_n_sliding
from eventlens.operators.windows import sliding_count_runs
from eventlens.plans.common import feed, output_for, prepare, write_and_read
from eventlens.sources.tables import read_feed, with_stored_order
from eventlens.sources.sinks import write_table


def run_page_view_job(spark: SparkSession, input_path: str, output: str, *, size: int = 3600) -> DataFrame:
    """Hourly page views of the behaviour feed at ``input_path``, written to ``output/hourly``."""
    prepare(spark)
    events = read_feed(spark, input_path, "user_behavior")
    return write_and_read(spark, traffic.page_views_hourly(events, size), f"{output}/hourly")


def run_unique_visitor_job(spark: SparkSession, input_path: str, output: str, *, size: int = 3600) -> DataFrame:
    """Exact hourly distinct viewers, written to ``output/hourly``."""
    prepare(spark)
    events = read_feed(spark, input_path, "user_behavior")
    return write_and_read(spark, traffic.unique_visitors_hourly(events, size), f"{output}/hourly")


def run_late_event_drop(spark: SparkSession, input_path: str, output: str, *, size: int = 3600) -> DataFrame:
    """Per hour, the page views an ascending-watermark hourly count drops.

    Writes ``output/dropped`` (per hour) and ``output/total`` (one row with
    the number of dropped rows).
    """
    prepare(spark)
    events = with_stored_order(read_feed(spark, input_path, "user_behavior"))
    hourly = write_and_read(spark, dropped_page_views(events, size=size), f"{output}/dropped")
    write_table(hourly.agg(F.coalesce(F.sum("dropped"), F.lit(0)).alias("dropped_rows")), f"{output}/total")
    return hourly


def page_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views for a data folder, written as a table."""
    return run_page_view_job(spark, feed(data_dir, "user_behavior"), output_for(spark, "page_view_job", None))


def unique_visitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hourly distinct viewers for a data folder, written as a table."""
    return run_unique_visitor_job(spark, feed(data_dir, "user_behavior"), output_for(spark, "unique_visitor_job", None))


def late_event_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views an ascending-watermark hourly count would drop, per hour, for a data folder."""
    return run_late_event_drop(spark, feed(data_dir, "user_behavior"), output_for(spark, "late_event_drop", None))


def _behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_feed(spark, feed(data_dir, "user_behavior"), "user_behavior")


def filter_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views with ``user_id, item_id, ts``."""
    return traffic.filter_behavior(_behavior(spark, data_dir))


def pv_uv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and exact unique visitors per UTC hour in one row."""
    return traffic.pv_uv_hourly(_behavior(spark, data_dir))


def unique_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated hourly distinct viewers with bounded memory per hour."""
    return traffic.unique_visitors_estimate(_behavior(spark, data_dir))


def tumbling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour events per behaviour value and UTC hour."""
    return traffic.behavior_hourly_counts(_behavior(spark, data_dir))


def hot_items_top_n(
    spark: SparkSession, data_dir: str, *, size: int = 3600, slide: int = 300, top_n: int = 3
) -> DataFrame:
    """The most-viewed items in every sliding window: ``window_end, rank, item_id, count``."""
    events = _behavior(spark, data_dir)
    views = events.where(
        (F.col("behavior") == traffic.PAGE_VIEW) & F.col("item_id").isNotNull() & F.col("epoch_s").isNotNull()
    ).select("item_id", "epoch_s")
    runs = sliding_count_runs(views, ["item_id"], "epoch_s", size, slide)
    ranked = top_n_sliding(runs, "item_id", top_n, slide)
    return ranked.select(F.timestamp_seconds("_end").alias("window_end"), "rank", "item_id", "count")


# Reference SQL (DuckDB dialect): top 3 viewed items per 1-hour window sliding by 5 minutes.
HOT_ITEMS_SQL = """
WITH v AS (
  SELECT item_id, epoch_s AS t FROM user_behavior
  WHERE behavior = 'pv' AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), w AS (SELECT item_id, unnest(range(t - t % 300 + 300, t - t % 300 + 3900, 300)) AS e FROM v)
, c AS (SELECT e, item_id, count(*) AS count FROM w GROUP BY e, item_id)
, r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY count DESC, item_id) AS rank FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, item_id, count
FROM r WHERE rank <= 3
"""

# Reference SQL (DuckDB dialect; needs ``file_row_number`` for stored order):
# page views dropped by an ascending watermark, per hour.
LATE_EVENT_DROP_SQL = """
WITH s AS (
  SELECT behavior, epoch_s,
         max(epoch_s) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM user_behavior WHERE epoch_s IS NOT NULL
)
SELECT make_timestamp((epoch_s - epoch_s % 3600) * 1000000) AS window_start,
       make_timestamp((epoch_s - epoch_s % 3600 + 3600) * 1000000) AS window_end,
       count(*) AS dropped
FROM s WHERE behavior = 'pv' AND epoch_s - epoch_s % 3600 + 3600 < m
GROUP BY 1, 2
"""


def category_hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, carts, favourites and buys per category and hour, with buys per view."""
    return funnels.category_hourly_conversion(_behavior(spark, data_dir))
