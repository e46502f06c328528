"""Daily view over all detectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ads, logins, orders
from eventlens.operators.alerts import daily_alert_counts
from eventlens.operators.sensors import temperature_alerts
from eventlens.plans.common import feed, prepare
from eventlens.sources.tables import read_feed


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-farm, login-pair, unpaid-order and temperature alerts per UTC day."""
    prepare(spark)
    clicks = read_feed(spark, feed(data_dir, "ad_clicks"), "ad_clicks")
    attempts = read_feed(spark, feed(data_dir, "login_events"), "login_events", stored_order=True)
    order_rows = read_feed(spark, feed(data_dir, "order_events"), "order_events")
    sensor_rows = read_feed(spark, feed(data_dir, "sensor_readings"), "sensor_readings", stored_order=True)
    timeouts = orders.reconcile_orders(order_rows).where(F.col("status") == "timeout")
    return daily_alert_counts(
        {
            "click_blacklist": (ads.click_blacklist(clicks), F.col("flagged_ts")),
            "login_pair": (logins.fail_pairs(attempts), F.col("last_fail_ts")),
            "order_timeout": (timeouts, F.col("create_ts") + F.expr("INTERVAL 900 SECONDS")),
            "temperature_rise": (temperature_alerts(sensor_rows), F.col("alert_ts")),
        }
    )
