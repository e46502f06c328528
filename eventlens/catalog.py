"""Where feeds live: a data folder holds one Parquet dataset per feed."""

from __future__ import annotations

FEEDS = (
    "user_behavior",
    "access_log",
    "market_events",
    "ad_clicks",
    "login_events",
    "order_events",
    "sensor_readings",
    "landed_lines",
)


def feed_path(data_dir: str, feed: str) -> str:
    """Location of ``feed`` inside ``data_dir`` (``<data_dir>/<feed>.parquet``)."""
    if feed not in FEEDS:
        raise ValueError(f"unknown feed {feed!r}")
    return f"{data_dir.rstrip('/')}/{feed}.parquet"
