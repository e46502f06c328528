"""Each job equals its reference SQL (DuckDB) or brute-force model, as a multiset.

Run on the sf0.01 folder and on the small folder with nulls, repeats and
repeated keys.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators.ads import CLICK_BLACKLIST_SQL, CLICK_CAP_TOTALS_SQL
from eventlens.operators.baskets import BOUGHT_TOGETHER_SQL
from eventlens.operators.logins import ACCOUNT_TAKEOVERS_SQL
from eventlens.operators.orders import DUPLICATE_PAYMENTS_SQL, PAYMENT_LATENCY_SQL, RECONCILE_ORDERS_SQL
from eventlens.operators.traffic import (
    BEHAVIOR_HOURLY_COUNTS_SQL,
    FILTER_BEHAVIOR_SQL,
    PAGE_VIEWS_HOURLY_SQL,
    PV_UV_HOURLY_SQL,
    UNIQUE_VISITORS_HOURLY_SQL,
)
from eventlens.operators.visitors import UNBOUGHT_CARTS_SQL, VISITOR_RETENTION_SQL, VISITOR_SESSIONS_SQL
from eventlens.plans import ads, landing, logins, marketing, orders, sensors, traffic, visitors, web
from eventlens.operators.funnels import CATEGORY_HOURLY_CONVERSION_SQL, CHANNEL_FUNNEL_DAILY_SQL
from eventlens.plans.marketing import ASSIGN_EVENT_TIME_SQL
from eventlens.sources.landed import (
    INGEST_AD_CLICKS_SQL,
    INGEST_LOGINS_SQL,
    INGEST_ORDER_EVENTS_SQL,
    INGEST_SENSOR_READINGS_SQL,
    INGEST_USER_BEHAVIOR_SQL,
)
from eventlens.plans.ads import (
    AD_CLICK_PROVINCE_SQL,
    CLICK_CAP_FILTER_SQL,
    PROVINCE_CLICK_SHARE_SQL,
    SPLIT_OUTPUTS_SQL,
    WATERMARK_ASCENDING_SQL,
)
from eventlens.plans.logins import (
    LOGIN_FAIL_PAIRS_SQL,
    LOGIN_FAIL_PAIRS_STICKY_SQL,
    LOGIN_FAIL_STREAKS_SQL,
    LOGIN_SLIDING_COUNTS_SQL,
    WATERMARK_BOUNDED_SQL,
)
from eventlens.plans.orders import ORDER_PATTERN_SQL, reconciliation_sql
from eventlens.plans.traffic import HOT_ITEMS_SQL, LATE_EVENT_DROP_SQL
from eventlens.plans.web import (
    HOT_IPS_SQL,
    HOT_PAGES_REPORT_SQL,
    HOT_PAGES_SQL,
    INGEST_ACCESS_LOG_SQL,
    URL_SLIDING_COUNTS_SQL,
)
from eventlens.sources.tables import read_feed
from tests import models
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("page_view_job", traffic.page_view_job, PAGE_VIEWS_HOURLY_SQL),
    ("unique_visitor_job", traffic.unique_visitor_job, UNIQUE_VISITORS_HOURLY_SQL),
    ("pv_uv_hourly", traffic.pv_uv_hourly, PV_UV_HOURLY_SQL),
    ("filter_behavior", traffic.filter_behavior, FILTER_BEHAVIOR_SQL),
    ("tumbling_counts", traffic.tumbling_counts, BEHAVIOR_HOURLY_COUNTS_SQL),
    ("hot_items_top_n", traffic.hot_items_top_n, HOT_ITEMS_SQL),
    ("late_event_drop", traffic.late_event_drop, LATE_EVENT_DROP_SQL),
    ("ingest_access_log", web.ingest_access_log, INGEST_ACCESS_LOG_SQL),
    ("url_sliding_counts", web.url_sliding_counts, URL_SLIDING_COUNTS_SQL),
    ("hot_pages_job", web.hot_pages_job, HOT_PAGES_SQL),
    ("hot_ips_top_n", web.hot_ips_top_n, HOT_IPS_SQL),
    ("click_cap_filter", ads.click_cap_filter, CLICK_CAP_FILTER_SQL),
    ("split_outputs", ads.split_outputs, SPLIT_OUTPUTS_SQL),
    ("ad_click_job", ads.ad_click_job, AD_CLICK_PROVINCE_SQL),
    ("click_blacklist", ads.click_blacklist, CLICK_BLACKLIST_SQL),
    ("click_cap_no_reset", ads.click_cap_no_reset, CLICK_CAP_TOTALS_SQL),
    ("watermark_ascending", ads.watermark_ascending, WATERMARK_ASCENDING_SQL),
    ("login_failure_job", logins.login_failure_job, LOGIN_FAIL_PAIRS_SQL),
    ("login_fail_n_consecutive", logins.login_fail_n_consecutive, LOGIN_FAIL_STREAKS_SQL),
    ("login_fail_pairs_sticky", logins.login_fail_pairs_sticky, LOGIN_FAIL_PAIRS_STICKY_SQL),
    ("sliding_counts", logins.sliding_counts, LOGIN_SLIDING_COUNTS_SQL),
    ("watermark_bounded", logins.watermark_bounded, WATERMARK_BOUNDED_SQL),
    ("order_pattern_job", orders.order_pattern_job, ORDER_PATTERN_SQL),
    ("order_state_job", orders.order_state_job, RECONCILE_ORDERS_SQL),
    ("order_reconciliation_prompt", orders.order_reconciliation_prompt, reconciliation_sql(0)),
    ("order_reconciliation_grace", orders.order_reconciliation_grace, reconciliation_sql(3600)),
    ("hot_pages_report", web.hot_pages_report, HOT_PAGES_REPORT_SQL),
    ("assign_event_time", marketing.assign_event_time, ASSIGN_EVENT_TIME_SQL),
    ("channel_funnel_daily", marketing.channel_funnel_daily, CHANNEL_FUNNEL_DAILY_SQL),
    ("category_hourly_conversion", traffic.category_hourly_conversion, CATEGORY_HOURLY_CONVERSION_SQL),
    ("province_click_share_hourly", ads.province_click_share_hourly, PROVINCE_CLICK_SHARE_SQL),
    ("ingest_user_behavior", landing.ingest_user_behavior, INGEST_USER_BEHAVIOR_SQL),
    ("ingest_ad_clicks", landing.ingest_ad_clicks, INGEST_AD_CLICKS_SQL),
    ("ingest_logins", landing.ingest_logins, INGEST_LOGINS_SQL),
    ("ingest_order_events", landing.ingest_order_events, INGEST_ORDER_EVENTS_SQL),
    ("ingest_sensor_readings", landing.ingest_sensor_readings, INGEST_SENSOR_READINGS_SQL),
    ("visitor_sessions_job", visitors.visitor_sessions_job, VISITOR_SESSIONS_SQL),
    ("visitor_retention_job", visitors.visitor_retention_job, VISITOR_RETENTION_SQL),
    ("unbought_carts_job", visitors.unbought_carts_job, UNBOUGHT_CARTS_SQL),
    ("bought_together_job", visitors.bought_together_job, BOUGHT_TOGETHER_SQL),
    ("account_takeover_job", logins.account_takeover_job, ACCOUNT_TAKEOVERS_SQL),
    ("duplicate_payments_job", orders.duplicate_payments_job, DUPLICATE_PAYMENTS_SQL),
    ("order_payment_latency_hourly", orders.order_payment_latency_hourly, PAYMENT_LATENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    actual = rows_of_spark(job(spark, data_dir))
    expected = rows_of_duck(duck(data_dir), sql)
    assert expected, f"{name}: reference gives no rows, the check would be empty"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_login_bursts_match_model(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    actual = rows_of_spark(
        logins.login_fail_bursts(spark, data_dir).select(
            "user_id", F.unix_seconds("first_fail_ts"), F.unix_seconds("last_fail_ts"), "fail_count"
        )
    )
    raw = read_feed(spark, f"{data_dir}/login_events.parquet", "login_events", stored_order=True)
    rows = [(r.user_id, r.event_type, r.epoch_s, r.src_row) for r in raw.collect()]
    expected = models.login_bursts(rows)
    from collections import Counter

    assert expected
    assert_same_rows(actual, Counter(expected))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_temperature_alerts_match_model(spark, folder):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    actual = rows_of_spark(
        sensors.temperature_alert_job(spark, data_dir).select(
            "sensor_id", F.unix_seconds("rise_ts"), F.unix_seconds("alert_ts")
        )
    )
    raw = read_feed(spark, f"{data_dir}/sensor_readings.parquet", "sensor_readings", stored_order=True)
    rows = [
        (r.sensor_id.strip(" \t\r") if r.sensor_id is not None else None, r.epoch_s, r.temperature, r.src_row)
        for r in raw.collect()
    ]
    expected = models.temperature_alerts(rows)
    from collections import Counter

    assert expected
    assert_same_rows(actual, Counter(expected))


def test_lateness_across_files_follows_file_name_order(spark):
    import tempfile

    import pyarrow.parquet as pq

    from eventlens.operators.lateness import dropped_page_views
    from tests.conftest import data_root

    src = f"{data_root()}/sf0.01/user_behavior.parquet"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = pq.read_table(src)
    step = -(-table.num_rows // 4)
    for i in range(4):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")
    events = read_feed(spark, folder, "user_behavior", stored_order=True)
    actual = rows_of_spark(dropped_page_views(events))
    expected = rows_of_duck(duck(f"{data_root()}/sf0.01"), LATE_EVENT_DROP_SQL)
    assert expected
    assert_same_rows(actual, expected)


def _compose(ingest_sql: str, table: str, body_sql: str) -> str:
    head = (
        f"{table} AS (SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS file_row_number "
        f"FROM ({ingest_sql}))"
    )
    body = body_sql.strip()
    if body.upper().startswith("WITH"):
        return f"WITH {head}, {body[4:]}"
    return f"WITH {head} {body}"


FROM_FILES = [
    ("page_view_from_files", landing.page_view_from_files, INGEST_USER_BEHAVIOR_SQL, "user_behavior", PAGE_VIEWS_HOURLY_SQL),
    ("unique_visitor_from_files", landing.unique_visitor_from_files, INGEST_USER_BEHAVIOR_SQL, "user_behavior", UNIQUE_VISITORS_HOURLY_SQL),
    ("login_failure_from_files", landing.login_failure_from_files, INGEST_LOGINS_SQL, "login_events", LOGIN_FAIL_PAIRS_SQL),
    ("order_pattern_from_files", landing.order_pattern_from_files, INGEST_ORDER_EVENTS_SQL, "order_events", ORDER_PATTERN_SQL),
    ("order_state_from_files", landing.order_state_from_files, INGEST_ORDER_EVENTS_SQL, "order_events", RECONCILE_ORDERS_SQL),
    ("ad_click_from_files", landing.ad_click_from_files, INGEST_AD_CLICKS_SQL, "ad_clicks", AD_CLICK_PROVINCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,ingest_sql,table,body", FROM_FILES, ids=[c[0] for c in FROM_FILES])
def test_from_files_jobs_match_composed_sql(spark, folder, name, job, ingest_sql, table, body):
    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    actual = rows_of_spark(job(spark, data_dir))
    expected = rows_of_duck(duck(data_dir), _compose(ingest_sql, table, body))
    assert expected, f"{name}: reference gives no rows"
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_temperature_from_files_matches_model(spark, folder):
    from collections import Counter

    from tests.conftest import data_root

    data_dir = f"{data_root()}/{folder}"
    loaded = duck(data_dir).execute(
        f"SELECT sensor_id, epoch_s, temperature, file_name, line_no FROM ({INGEST_SENSOR_READINGS_SQL})"
    ).fetchall()
    rows = [(sid, t, temp, (f, n)) for sid, t, temp, f, n in loaded]
    expected = Counter(models.temperature_alerts(rows))
    actual = rows_of_spark(
        landing.temperature_alert_from_files(spark, data_dir).select(
            "sensor_id", F.unix_seconds("rise_ts"), F.unix_seconds("alert_ts")
        )
    )
    assert expected
    assert_same_rows(actual, expected)
