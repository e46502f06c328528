"""Operator-level queries: each operator's own result over a data folder.

The jobs in the other modules write labelled tables; these functions return
the result of one operator directly, for ad-hoc use and for checking an
operator on its own. Each takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import logins, orders, sensors, traffic
from eventlens.plans.ads import ad_click_outputs
from eventlens.plans.common import feed, prepare
from eventlens.plans.marketing import channel_behavior_counts as marketing_counts
from eventlens.plans.web import hot_pages, requests
from eventlens.sources.tables import read_feed


def _read(spark: SparkSession, data_dir: str, name: str, *, stored_order: bool = False) -> DataFrame:
    prepare(spark)
    return read_feed(spark, feed(data_dir, name), name, stored_order=stored_order)


def page_views_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per UTC hour."""
    return traffic.page_views_hourly(_read(spark, data_dir, "user_behavior"))


def unique_visitors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct viewers per UTC hour."""
    return traffic.unique_visitors_hourly(_read(spark, data_dir, "user_behavior"))


def channel_behavior_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per channel and behaviour over one-day windows sliding by 5 s."""
    return marketing_counts(_read(spark, data_dir, "market_events"))


def province_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks passing the daily cap, per province and 1-hour window sliding by 5 s."""
    counts, _ = ad_click_outputs(_read(spark, data_dir, "ad_clicks", stored_order=True))
    return counts


def hot_pages_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 URLs per 10-minute window sliding by 5 s."""
    prepare(spark)
    parsed, _ = requests(spark, feed(data_dir, "access_log"))
    return hot_pages(parsed)


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two consecutive failures of one account under 2 s apart."""
    return logins.fail_pairs(_read(spark, data_dir, "login_events", stored_order=True))


def orders_paid_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates followed by a pay within 15 minutes: ``order_id, begin_ts, follow_ts``."""
    matched = orders.creates_followed_by_pay(_read(spark, data_dir, "order_events", stored_order=True))
    return matched.where(F.col("status") == "paid").select(
        "order_id", F.col("create_ts").alias("begin_ts"), F.col("pay_ts").alias("follow_ts")
    )


def orders_timed_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creates with no pay within 15 minutes: ``order_id, begin_ts, deadline``."""
    matched = orders.creates_followed_by_pay(_read(spark, data_dir, "order_events", stored_order=True))
    return matched.where(F.col("status") == "timeout").select(
        "order_id", F.col("create_ts").alias("begin_ts"), "deadline"
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's earliest create and pay reconciled, whole input read first."""
    return orders.reconcile_orders(_read(spark, data_dir, "order_events"))


def temperature_rise_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rises not undone within a one-second hold."""
    return sensors.temperature_alerts(_read(spark, data_dir, "sensor_readings", stored_order=True))
