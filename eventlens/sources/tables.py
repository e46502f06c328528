"""Typed feeds: fixed schemas and the stored (arrival) order of their rows.

Feeds are stored in arrival order: a row's position in its file, files in
name order. Several rules break ties between events of the same second by
that order, so readers can attach it as two columns taken from Parquet's
hidden file metadata. That needs no extra pass and no single-task numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed schemas of the typed feeds (epochs are UTC; `_ms` means milliseconds).
FEED_SCHEMAS = {
    "user_behavior": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, epoch_s BIGINT",
    "access_log": "file_name STRING, line_no BIGINT, line STRING",
    "market_events": "user_id STRING, behavior STRING, channel STRING, epoch_ms BIGINT",
    "ad_clicks": "user_id BIGINT, advert_id BIGINT, province STRING, city STRING, epoch_s BIGINT",
    "login_events": "user_id BIGINT, ip STRING, event_type STRING, epoch_s BIGINT",
    "order_events": "order_id BIGINT, event_type STRING, tx_id STRING, epoch_s BIGINT",
    "sensor_readings": "sensor_id STRING, epoch_s BIGINT, temperature DOUBLE",
    "landed_lines": "feed STRING, file_name STRING, line_no BIGINT, line STRING",
}

# Columns that carry stored order: the source file, then the row within it.
ORDER_COLS = ("src_file", "src_row")


def read_feed(spark: SparkSession, path: str, feed: str, *, stored_order: bool = False) -> DataFrame:
    """Read a typed feed with its fixed schema, optionally with stored-order columns."""
    df = spark.read.schema(FEED_SCHEMAS[feed]).parquet(path)
    return with_stored_order(df) if stored_order else df


def with_stored_order(df: DataFrame) -> DataFrame:
    """Attach ``src_file`` and ``src_row`` from the Parquet file metadata."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(ORDER_COLS[0]),
        F.col("_metadata.row_index").alias(ORDER_COLS[1]),
    )
