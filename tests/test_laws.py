"""Laws, round trips and held-out accuracy for jobs without reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.plans import ads, landing, logins, marketing, orders, sensors, summary, traffic, web
from eventlens.sources.tables import read_feed
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_ranges_expand_to_sliding_counts(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    ranges = web.sliding_count_ranges(spark, data_dir)
    expanded = ranges.select(
        "url",
        F.explode(F.sequence("first_window_end", "last_window_end", F.expr("INTERVAL 5 SECONDS"))).alias("window_end"),
        "count",
    )
    full = web.url_sliding_counts(spark, data_dir).select("url", "window_end", "count")
    assert expanded.exceptAll(full).count() == 0 and full.exceptAll(expanded).count() == 0
    # maximal: consecutive runs of a url differ in count or leave a gap
    from pyspark.sql import Window

    w = Window.partitionBy("url").orderBy("first_window_end")
    joined = ranges.select(
        "count", "first_window_end", F.lag("count").over(w).alias("pc"), F.lag("last_window_end").over(w).alias("pl")
    )
    touching = joined.where(
        (F.col("pc") == F.col("count")) & (F.unix_seconds("first_window_end") - F.unix_seconds("pl") == 5)
    )
    assert touching.count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_unique_visitor_estimate_is_within_five_percent(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    exact = {r.window_start: r.uv for r in traffic.unique_visitor_job(spark, data_dir).collect()}
    estimate = {r.window_start: r.uv_estimate for r in traffic.unique_visitors_approx(spark, data_dir).collect()}
    assert exact.keys() == estimate.keys()
    for hour, uv in exact.items():
        assert abs(estimate[hour] - uv) <= max(1, 0.05 * uv)


@pytest.mark.parametrize("folder", FOLDERS)
def test_marketing_counts_sum_to_windows_per_event(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    counts = marketing.app_marketing_job(spark, data_dir).groupBy("channel", "behavior").agg(F.sum("count").alias("s"))
    events = read_feed(spark, f"{data_dir}/market_events.parquet", "market_events").where(
        F.col("channel").isNotNull() & F.col("behavior").isNotNull() & F.col("epoch_ms").isNotNull()
    )
    rows = events.groupBy("channel", "behavior").agg((F.count("*") * 17280).alias("s"))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, rows.collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_summary_sums_to_each_detector(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    per_kind = {r.kind: r.n for r in summary.daily_alert_summary(spark, data_dir).groupBy("kind").agg(F.sum("alerts").alias("n")).collect()}
    expected = {
        "click_blacklist": ads.click_blacklist(spark, data_dir).count(),
        "login_pair": logins.login_failure_job(spark, data_dir).count(),
        "order_timeout": orders.order_state_job(spark, data_dir).where(F.col("status") == "timeout").count(),
        "temperature_rise": sensors.temperature_alert_job(spark, data_dir).count(),
    }
    assert {k: v for k, v in expected.items() if v} == per_kind


@pytest.mark.parametrize("folder", FOLDERS)
def test_labelled_sinks_account_for_every_row(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    report = {r.label: r.rows for r in orders.labelled_sinks(spark, data_dir).collect()}
    state = orders.order_state_job(spark, data_dir)
    assert set(report) == {"paid", "paid_late", "timeout", "pay_without_create", "input"}
    assert sum(report[s] for s in orders.STATUSES) == state.count()
    assert report["input"] == read_feed(spark, f"{data_dir}/order_events.parquet", "order_events").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_landing_ingest_accounts_for_every_line(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    report = {(r.feed, r.outcome): r.lines for r in landing.landing_ingest_job(spark, data_dir).collect()}
    lines = read_feed(spark, f"{data_dir}/landed_lines.parquet", "landed_lines")
    per_feed = {r.feed: r.n for r in lines.groupBy("feed").agg(F.count("*").alias("n")).collect()}
    for feed, n in per_feed.items():
        assert report.get((feed, "loaded"), 0) + report.get((feed, "rejected"), 0) == n
    assert report[("ad_clicks", "loaded")] == landing.ingest_ad_clicks(spark, data_dir).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_outputs_agrees_with_cap_and_blacklist(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    tags = {r.tag: r.n for r in ads.split_outputs(spark, data_dir).groupBy("tag").agg(F.count("*").alias("n")).collect()}
    assert tags.get("passed", 0) == ads.click_cap_filter(spark, data_dir).count()
    assert tags.get("blacklisted", 0) == ads.click_blacklist(spark, data_dir).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_burst_sources_match_model(spark, folder):
    from tests import models

    data_dir = f"{data_root()}/{folder}"
    raw = read_feed(spark, f"{data_dir}/login_events.parquet", "login_events", stored_order=True)
    rows = [(r.user_id, r.ip, r.event_type, r.epoch_s, r.src_row) for r in raw.collect()]
    expected = models.burst_sources(rows)
    got = {
        (r.day.isoformat(), r.ip): (r.bursts, r.accounts, r.failures)
        for r in logins.login_attack_sources(spark, data_dir).collect()
    }
    assert expected and got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_repartitioning_the_input_changes_nothing(spark, folder):
    from eventlens.operators import ads as ads_ops
    from eventlens.operators import logins as login_ops
    from eventlens.operators import orders as order_ops
    from eventlens.operators import sensors as sensor_ops

    data_dir = f"{data_root()}/{folder}"
    clicks = read_feed(spark, f"{data_dir}/ad_clicks.parquet", "ad_clicks", stored_order=True)
    attempts = read_feed(spark, f"{data_dir}/login_events.parquet", "login_events", stored_order=True)
    events = read_feed(spark, f"{data_dir}/order_events.parquet", "order_events", stored_order=True)
    readings = read_feed(spark, f"{data_dir}/sensor_readings.parquet", "sensor_readings", stored_order=True)
    cases = [
        (ads_ops.tag_clicks, clicks),
        (login_ops.fail_pairs, attempts),
        (login_ops.fail_bursts, attempts),
        (order_ops.creates_followed_by_pay, events),
        (sensor_ops.temperature_alerts, readings),
    ]
    from collections import Counter

    for op, df in cases:
        plain = Counter(map(tuple, op(df).collect()))
        shuffled = Counter(map(tuple, op(df.repartition(7, "epoch_s")).collect()))
        assert plain and plain == shuffled, op.__name__


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcomes_account_for_their_inputs(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    pattern = orders.order_pattern_job(spark, data_dir)
    events = read_feed(spark, f"{data_dir}/order_events.parquet", "order_events").where(
        F.col("order_id").isNotNull() & F.col("epoch_s").isNotNull()
    )
    creates = events.where(F.regexp_replace("event_type", r"^[ \t\r]+|[ \t\r]+\z", "") == "create").count()
    assert pattern.count() == creates
    tags = ads.split_outputs(spark, data_dir).count()
    clicks = read_feed(spark, f"{data_dir}/ad_clicks.parquet", "ad_clicks").where(
        F.col("user_id").isNotNull() & F.col("advert_id").isNotNull() & F.col("epoch_s").isNotNull()
    )
    assert tags == clicks.count()
    for r in traffic.pv_uv_hourly(spark, data_dir).collect():
        assert 0 <= r.uv <= r.pv


@pytest.mark.parametrize("folder", FOLDERS)
def test_climb_episodes_match_model(spark, folder):
    from collections import Counter

    from tests import models

    data_dir = f"{data_root()}/{folder}"
    raw = read_feed(spark, f"{data_dir}/sensor_readings.parquet", "sensor_readings", stored_order=True)
    rows = [
        (r.sensor_id.strip(" \t\r") if r.sensor_id is not None else None, r.epoch_s, r.temperature, r.src_row)
        for r in raw.collect()
    ]
    expected = Counter(models.climb_episodes(rows))
    got = Counter(
        (r.sensor_id, int(r.start_ts.timestamp()), int(r.end_ts.timestamp()), r.readings, r.rises,
         r.start_temperature, r.peak_temperature, r.ended_by_fall, r.alerts)
        for r in sensors.sensor_climb_episodes(spark, data_dir).collect()
    )
    assert expected and got == expected
    alerts = sensors.temperature_alert_job(spark, data_dir).count()
    assert sum(a[-1] * n for a, n in got.items()) == alerts
