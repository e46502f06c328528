"""Boundary cases of each rule, on small inputs made up for the tests.

Rows are written to a Parquet file in the given order, so stored order is
the list order.
"""

from __future__ import annotations

import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.operators import ads, logins, orders, sensors, traffic
from eventlens.operators.lateness import dropped_page_views, late_rows
from eventlens.operators.ranking import leaderboard_report, top_n_from_runs, top_n_per_window
from eventlens.operators.windows import sliding_count_runs, sliding_counts
from eventlens.sources.access_log import parse_access_log
from eventlens.sources.landed import parse_feed_lines
from eventlens.sources.tables import FEED_SCHEMAS, read_feed

T0 = 1_748_822_400  # 2025-06-02 00:00:00 UTC, a made-up base time


ARROW_TYPES = {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string(), "DOUBLE": pa.float64()}


def feed(spark, name, rows, columns):
    """Write ``rows`` as the feed's Parquet file, in list order, and read it back."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/{name}.parquet"
    fields = [f.strip().split(" ") for f in FEED_SCHEMAS[name].split(",")]
    schema = pa.schema([(n, ARROW_TYPES[t]) for n, t in fields])
    assert [n for n, _ in fields] == columns
    pq.write_table(pa.Table.from_pylist([dict(zip(columns, r)) for r in rows], schema=schema), path)
    return read_feed(spark, path, name, stored_order=True)


def secs(df, *cols):
    out = df.select(*[F.unix_seconds(c).alias(c) if dict(df.dtypes)[c] == "timestamp" else F.col(c) for c in cols])
    return sorted(tuple(r) for r in out.collect())


BEHAVIOR = ["user_id", "item_id", "category_id", "behavior", "epoch_s"]


def test_hourly_page_views_and_visitors(spark):
    rows = [(1, 9, 1, "pv", T0), (1, 9, 1, "pv", T0 + 3599), (1, 9, 1, "pv", T0 + 3600),
            (2, 9, 1, "PV", T0), (3, 9, 1, " pv", T0), (None, 9, 1, "pv", T0 + 10)]
    events = feed(spark, "user_behavior", rows, BEHAVIOR)
    assert secs(traffic.page_views_hourly(events), "window_start", "count") == [(T0, 3), (T0 + 3600, 1)]
    assert secs(traffic.unique_visitors_hourly(events), "window_start", "uv") == [(T0, 1), (T0 + 3600, 1)]
    assert secs(traffic.pv_uv_hourly(events), "window_start", "pv", "uv") == [(T0, 3, 1), (T0 + 3600, 1, 1)]


def test_sliding_window_edges(spark):
    df = spark.createDataFrame([("k", 5)], "k STRING, t BIGINT")
    got = sliding_counts(df, ["k"], "t", 10, 5)
    assert secs(got, "window_end", "count") == [(10, 1), (15, 1)]


def test_sliding_runs_are_maximal_and_expand_exactly(spark):
    df = spark.createDataFrame([("k", 0), ("k", 10), ("k", 20), ("j", 3)], "k STRING, t BIGINT")
    runs = sliding_count_runs(df, ["k"], "t", 10, 5).orderBy("k", "first_end").collect()
    assert [(r.k, r.first_end, r.last_end, r["count"]) for r in runs] == [
        ("j", 5, 10, 1), ("k", 5, 30, 1)]


def test_top_n_ties_break_by_key(spark):
    counts = spark.createDataFrame(
        [(100, u, 2) for u in "dcba"], "window_end BIGINT, url STRING, count BIGINT")
    got = top_n_per_window(counts, "url", 3).orderBy("rank").collect()
    assert [(r.rank, r.url) for r in got] == [(1, "a"), (2, "b"), (3, "c")]
    report = leaderboard_report(top_n_per_window(counts, "url", 3), "url").collect()[0]
    assert report.entries == 3
    assert report.report == "No.1 count=2\turl= a\nNo.2 count=2\turl= b\nNo.3 count=2\turl= c"


@pytest.mark.parametrize("block_ends", [1, 3, 128])
def test_pruned_top_n_equals_full_ranking(spark, block_ends):
    rows = [("/a", 0), ("/a", 1), ("/b", 2), ("/c", 3), ("/d", 300), ("/e", 301), ("/a", 302), ("/a", 900),
            ("/b", 3), ("/c", 4), ("/c", 40), ("/d", 41), ("/e", 42), ("/e", 43)]
    df = spark.createDataFrame(rows, "url STRING, t BIGINT")
    runs = sliding_count_runs(df, ["url"], "t", 60, 5)
    pruned = top_n_from_runs(runs, "url", 2, 5, block_ends=block_ends)
    full = top_n_per_window(
        sliding_counts(df, ["url"], "t", 60, 5).select(F.unix_seconds("window_end").alias("_end"), "url", "count"),
        "url", 2, window_col="_end")
    assert sorted(map(tuple, pruned.collect())) == sorted(map(tuple, full.collect()))


CLICKS = ["user_id", "advert_id", "province", "city", "epoch_s"]


def test_click_cap_resets_at_utc8_midnight(spark):
    day_turn = T0 + 16 * 3600  # 16:00 UTC is midnight at UTC+8
    rows = [(7, 1, "p", "c", day_turn - 40 + i) for i in range(4)] + [(7, 1, "p", "c", day_turn)]
    rows.append((7, 2, "p", "c", day_turn - 30))  # another ad counts apart
    clicks = feed(spark, "ad_clicks", rows, CLICKS)
    tagged = ads.tag_clicks(clicks, cap=2)
    got = secs(tagged, "advert_id", "epoch_s", "tag")
    assert got == [
        (1, day_turn - 40, "passed"), (1, day_turn - 39, "passed"), (1, day_turn - 38, "blacklisted"),
        (1, day_turn - 37, "dropped"), (1, day_turn, "passed"), (2, day_turn - 30, "passed")]
    black = ads.click_blacklist(clicks, cap=2).collect()
    assert [(r.advert_id, r.clicks) for r in black] == [(1, 4)]


def test_click_cap_same_second_uses_stored_order(spark):
    rows = [(7, 1, f"p{i}", "c", T0) for i in range(4)]
    tagged = ads.tag_clicks(feed(spark, "ad_clicks", rows, CLICKS), cap=2)
    got = sorted((r.province, r.tag) for r in tagged.collect())
    assert got == [("p0", "passed"), ("p1", "passed"), ("p2", "blacklisted"), ("p3", "dropped")]


def test_click_cap_without_reset(spark):
    rows = [(7, 1, "p", "c", T0 + 86400 * d) for d in range(5)]
    got = ads.click_cap_totals(feed(spark, "ad_clicks", rows, CLICKS), cap=3).collect()[0]
    assert (got.passed, got.last_passed_ts.timestamp()) == (3, T0 + 2 * 86400)


LOGINS = ["user_id", "ip", "event_type", "epoch_s"]


def login_feed(spark, events):
    return feed(spark, "login_events", [(1, "203.0.113.9", e, T0 + t) for e, t in events], LOGINS)


def pairs(df):
    return [(a - T0, b - T0) for _, a, b in secs(df, "user_id", "first_fail_ts", "last_fail_ts")]


@pytest.mark.parametrize(
    "events,expected,sticky",
    [
        ([("fail", 0), ("fail", 1), ("fail", 2)], [(0, 1), (1, 2)], [(0, 1), (1, 2)]),
        ([("fail", 0), ("fail", 2)], [], []),
        ([("fail", 0), ("success", 0), ("fail", 1)], [], []),
        ([("fail", 0), ("fail", 10), ("fail", 11)], [(10, 11)], []),
        ([("fail", 0), ("Fail", 1), ("fail", 1)], [], []),
        ([("fail", 5), ("fail", 5)], [(5, 5)], [(5, 5)]),
    ],
)
def test_login_pairs(spark, events, expected, sticky):
    df = login_feed(spark, events)
    assert pairs(logins.fail_pairs(df)) == expected
    assert pairs(logins.fail_pairs_sticky(df)) == sticky


def test_login_streaks_of_three(spark):
    df = login_feed(spark, [("fail", 0)] * 4)
    assert pairs(logins.fail_streaks(df, n=3)) == [(0, 0), (0, 0)]


def test_login_bursts(spark):
    df = login_feed(spark, [("fail", t) for t in range(5)])
    got = [(a - T0, b - T0, n) for _, a, b, n in secs(logins.fail_bursts(df), "user_id", "first_fail_ts", "last_fail_ts", "fail_count")]
    assert got == [(0, 2, 3), (3, 4, 2)]
    cancelled = login_feed(spark, [("fail", 0), ("fail", 1), ("success", 2)])
    assert logins.fail_bursts(cancelled).count() == 0


ORDERS = ["order_id", "event_type", "tx_id", "epoch_s"]


def order_feed(spark, events):
    return feed(spark, "order_events", [(o, e, None, T0 + t) for o, e, t in events], ORDERS)


def test_order_pattern_deadline_is_strict(spark):
    df = order_feed(spark, [(1, "create", 0), (1, "pay", 899), (2, "create", 0), (2, " pay", 900),
                            (3, "create", 0), (3, "create", 10), (3, "modify", 15), (3, "pay", 20)])
    got = sorted((r.order_id, r.status) for r in orders.creates_followed_by_pay(df).collect())
    assert got == [(1, "paid"), (2, "timeout"), (3, "paid"), (3, "paid")]


def test_order_reconciliation_with_grace(spark):
    df = order_feed(spark, [(1, "pay", 0), (1, "create", 5), (2, "create", 0), (2, "pay", 900), (3, "pay", 7)])
    loose = sorted((r.order_id, r.status) for r in orders.reconcile_orders(df).collect())
    assert loose == [(1, "paid"), (2, "paid_late"), (3, "pay_without_create")]
    tight = sorted((r.order_id, r.status) for r in orders.reconcile_orders(df, grace_s=0).collect())
    assert tight == [(1, "pay_without_create"), (1, "timeout"), (2, "paid_late"), (3, "pay_without_create")]
    five = sorted((r.order_id, r.status) for r in orders.reconcile_orders(df, grace_s=5).collect())
    assert (1, "paid") in five


SENSORS = ["sensor_id", "epoch_s", "temperature"]


def test_temperature_fall_cancels_and_equal_keeps(spark):
    fall = feed(spark, "sensor_readings", [("s", T0, 10.0), ("s", T0 + 1, 20.0), ("s", T0 + 2, 15.0)], SENSORS)
    assert sensors.temperature_alerts(fall, hold_s=5).count() == 0
    flat = feed(spark, "sensor_readings", [(" s", T0, 0.0), ("s", T0 + 1, 3.0), ("s\r", T0 + 2, 3.0)], SENSORS)
    got = secs(sensors.temperature_alerts(flat, hold_s=5), "sensor_id", "rise_ts", "alert_ts")
    assert got == [("s", T0 + 1, T0 + 6)]


def test_lateness_against_stored_order(spark):
    rows = [(1, 9, 1, "pv", T0 + 7200), (1, 9, 1, "pv", T0 + 10), (1, 9, 1, "cart", T0 + 3599),
            (1, 9, 1, "pv", T0 + 7200)]
    events = feed(spark, "user_behavior", rows, BEHAVIOR)
    assert secs(dropped_page_views(events), "window_start", "dropped") == [(T0, 1)]
    late = late_rows(events, "epoch_s", 0).collect()
    assert sorted(r.epoch_s - T0 for r in late) == [10, 3599]


def test_bad_lines_are_rejected(spark):
    lines = spark.createDataFrame(
        [("f", 1, "1,2,3,pv,100"), ("f", 2, "1,2,3"), ("f", 3, "x,2,3,pv,100"), ("f", 4, "1, 2,3,pv,100"),
         ("f", 5, "1,2,3,pv,100,extra\r"), ("f", 6, "1,2,3,pv,1.5")],
        "file_name STRING, line_no BIGINT, line STRING")
    typed, rejects = parse_feed_lines(lines, "user_behavior")
    assert sorted(r.line_no for r in typed.collect()) == [1, 5]
    assert sorted(r.line_no for r in rejects.collect()) == [2, 3, 4, 6]
    trimmed = spark.createDataFrame([("f", 1, " 9 , pay , , 100 \r")], "file_name STRING, line_no BIGINT, line STRING")
    row = parse_feed_lines(trimmed, "order_events")[0].collect()[0]
    assert (row.order_id, row.event_type, row.tx_id, row.epoch_s) == (9, "pay", None, 100)
    log = spark.createDataFrame(
        [("a", 1, "192.0.2.1 - - 02/06/2025:10:00:00 +0000 GET /x\r"), ("a", 2, "192.0.2.1 - - 32/06/2025:10:00:00 +0000 GET /x"),
         ("a", 3, "192.0.2.1 - - 2025-06-02T10:00:00 +0000 GET /x"), ("a", 4, "")],
        "file_name STRING, line_no BIGINT, line STRING")
    ok, bad = parse_access_log(log)
    assert [(r.url, int(r.ts.timestamp())) for r in ok.collect()] == [("/x", T0 + 36000)]
    assert sorted(r.line_no for r in bad.collect()) == [2, 3, 4]


def test_span_fold_across_many_small_blocks_matches_model(spark):
    import random

    from eventlens.operators.spans import fold_spans
    from tests import models

    rng = random.Random(7)
    events, t = [], 0
    for i in range(600):
        t += rng.choice([0, 1, 1, 1, 2, 2, 3, 5])
        kind = "stop" if rng.random() < 0.03 else "hit"
        events.append(("u", t, i, kind))
    expected = sorted(models.spans_model(events, 2, 2))
    rows, run = [], 0
    for _, sec, _, kind in events:
        if kind == "stop":
            rows.append(("u", run, sec, "stop"))
            run += 1
        else:
            rows.append(("u", run, sec, "hit"))
    df = spark.createDataFrame(rows, "user_id STRING, run_id BIGINT, sec BIGINT, kind STRING")
    hits = df.where("kind = 'hit'").groupBy("user_id", "run_id", "sec").agg(F.count("*").alias("n"))
    stops = df.where("kind = 'stop'").select("user_id", "run_id", F.col("sec").alias("stop_s"))
    for block_s in (3, 7, 3600):
        got = fold_spans(hits, stops, ["user_id"], 2, min_hits=2, block_s=block_s)
        assert sorted(map(tuple, got.select("user_id", "start_s", "last_s", "hits").collect())) == expected


def test_strict_ingest_fails_before_writing(spark):
    import os

    from eventlens.plans.landing import run_landing_ingest_job

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [{"feed": "logins", "file_name": "logins-a.csv", "line_no": 1, "line": "1,192.0.2.1,fail,100"},
            {"feed": "logins", "file_name": "logins-a.csv", "line_no": 2, "line": "1,192.0.2.1"}]
    schema = pa.schema([("feed", pa.string()), ("file_name", pa.string()), ("line_no", pa.int64()), ("line", pa.string())])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/landed_lines.parquet")
    with pytest.raises(ValueError):
        run_landing_ingest_job(spark, f"{folder}/landed_lines.parquet", f"{folder}/out", strict=True)
    assert not os.path.exists(f"{folder}/out")
    report = {(r.feed, r.outcome): r.lines for r in run_landing_ingest_job(spark, f"{folder}/landed_lines.parquet", f"{folder}/out").collect()}
    assert report == {("logins", "loaded"): 1, ("logins", "rejected"): 1}
