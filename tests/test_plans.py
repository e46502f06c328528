"""Batch plans stay on the JVM and in parallel.

No Python UDF, no cartesian product or nested-loop join, and no window over a
single partition -- except the lateness checks, whose cross-file step orders
one summary row per input file.
"""

from __future__ import annotations

import pytest

from eventlens.plans import ads, landing, logins, marketing, operators, orders, sensors, summary, traffic, web
from tests.conftest import data_root

QUERIES = {
    "hot_pages_report": web.hot_pages_report,
    "url_sliding_counts": web.url_sliding_counts,
    "sliding_count_ranges": web.sliding_count_ranges,
    "hot_ips_top_n": web.hot_ips_top_n,
    "hot_items_top_n": traffic.hot_items_top_n,
    "pv_uv_hourly": traffic.pv_uv_hourly,
    "unique_visitors_approx": traffic.unique_visitors_approx,
    "tumbling_counts": traffic.tumbling_counts,
    "channel_behavior_counts": operators.channel_behavior_counts,
    "province_ad_clicks": operators.province_ad_clicks,
    "click_cap_filter": ads.click_cap_filter,
    "click_blacklist": ads.click_blacklist,
    "click_cap_no_reset": ads.click_cap_no_reset,
    "login_fail_pairs": operators.login_fail_pairs,
    "login_fail_bursts": logins.login_fail_bursts,
    "login_fail_pairs_sticky": logins.login_fail_pairs_sticky,
    "login_fail_n_consecutive": logins.login_fail_n_consecutive,
    "sliding_counts": logins.sliding_counts,
    "orders_paid_within": operators.orders_paid_within,
    "order_reconciliation": operators.order_reconciliation,
    "temperature_rise_alerts": operators.temperature_rise_alerts,
    "daily_alert_summary": summary.daily_alert_summary,
    "channel_funnel_daily": marketing.channel_funnel_daily,
    "category_hourly_conversion": traffic.category_hourly_conversion,
    "order_reconciliation_grace": orders.order_reconciliation_grace,
    "ingest_feed": lambda spark, d: landing.parse_landed(spark, f"{d}/landed_lines.parquet", "ad_clicks")[0],
    "temperature_from_lines": lambda spark, d: sensors.temperature_alerts(
        landing._ordered(landing.parse_landed(spark, f"{d}/landed_lines.parquet", "sensor_readings")[0])
    ),
}

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_is_parallel_and_jvm_only(spark, name):
    df = QUERIES[name](spark, f"{data_root()}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node} in plan"
    assert "SinglePartition" not in plan, f"{name}: a step runs in one partition"
