"""Streaming jobs against their batch rules, under split input and restarts.

Each feed is split, in stored order, into several files. The stream first
sees half of them, stops, and is restarted from its checkpoint with the
rest, one file per micro-batch. Rows late against the row-by-row watermark
may be left out; every result untouched by late rows must equal the batch
job exactly.
"""

from __future__ import annotations

import gc
import os
import shutil
import tempfile
import weakref
from datetime import date
from unittest.mock import MagicMock

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from eventlens.operators import logins, orders, sensors, traffic
from eventlens.operators.lateness import late_rows
from eventlens.plans.landing import run_landing_ingest_job
from eventlens.sources.tables import FEED_SCHEMAS, read_feed
from eventlens.streaming import detectors, ingest, windows
from eventlens.streaming.common import configure, dropped_by_watermark
from eventlens.streaming.processors import ClickCap, CreateThenPay, FailPairs
from eventlens.streaming.sliding import PaneWindowCounter
from tests.conftest import data_root

PARTS = 4


def split_feed(src: str, dest: str, parts: int = PARTS) -> list[str]:
    """Write ``src`` as ``parts`` files in stored order; return their paths."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def land(paths, landing: str, first_index: int = 0) -> None:
    """Copy files into the landing folder with modification times in name order.

    A file stream takes files in arrival (modification-time) order.
    """
    for i, path in enumerate(paths, start=first_index):
        target = f"{landing}/{os.path.basename(path)}"
        shutil.copy(path, target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def replay(spark, feed_name, run_job, parts: int = PARTS):
    """Run ``run_job(spark, landing, output)`` on half the parts, then again on all."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = split_feed(f"{data_root()}/sf0.01/{feed_name}.parquet", f"{scratch}/staged", parts)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(staged[: parts // 2], landing)
    run_job(spark, landing, f"{scratch}/out")
    land(staged[parts // 2:], landing, parts // 2)
    result = run_job(spark, landing, f"{scratch}/out")
    return result, read_feed(spark, landing, feed_name, stored_order=True)


def test_stream_ingest_equals_batch_ingest(spark):
    streamed, landed = replay(spark, "landed_lines", ingest.run_stream_ingest)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    batch = run_landing_ingest_job(spark, f"{data_root()}/sf0.01/landed_lines.parquet", scratch)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


@pytest.mark.parametrize("parts", [2, PARTS, 7])
def test_page_view_stream(spark, parts):
    streamed, events = replay(spark, "user_behavior", windows.run_page_view_stream, parts)
    batch = {r.window_start: r["count"] for r in traffic.page_views_hourly(events).collect()}
    start = F.timestamp_seconds(F.col("epoch_s") - F.pmod("epoch_s", F.lit(3600)))
    late = late_rows(events, "epoch_s", 0).where(F.col("behavior") == "pv")
    late_by_hour = {r.h: r.n for r in late.groupBy(start.alias("h")).agg(F.count("*").alias("n")).collect()}
    got = {r.window_start: r["count"] for r in streamed.collect()}
    assert len(got) == len(streamed.collect()), "an hour was emitted twice"
    assert len(got) >= len(batch) - 1
    for hour, count in got.items():
        lo = batch[hour] - late_by_hour.get(hour, 0)
        assert lo <= count <= batch[hour]
        if hour not in late_by_hour:
            assert count == batch[hour]


def _on_time_keys(events, key, delay):
    late = late_rows(events, "epoch_s", delay).select(key).distinct()
    return events.select(key).distinct().join(late, key, "left_anti")


def test_login_failure_stream(spark):
    streamed, events = replay(spark, "login_events", detectors.run_login_failure_stream)
    final_wm = events.agg(F.max("epoch_s")).collect()[0][0] - 3
    quiet = _on_time_keys(events, "user_id", 3)
    settled = events.groupBy("user_id").agg(F.max("epoch_s").alias("m")).where(F.col("m") < final_wm).select("user_id")
    keys = quiet.join(settled, "user_id")
    expected = sorted(map(tuple, logins.fail_pairs(events).join(keys, "user_id").collect()))
    got = sorted(map(tuple, streamed.join(keys, "user_id").collect()))
    assert expected and got == expected


def test_temperature_stream(spark):
    streamed, readings = replay(spark, "sensor_readings", detectors.run_temperature_alert_stream)
    trimmed = sensors.readings(readings)
    final_wm = readings.agg(F.max("epoch_s")).collect()[0][0] - 1
    quiet = _on_time_keys(trimmed, "sensor_id", 1)
    batch = sensors.temperature_alerts(readings).join(quiet, "sensor_id")
    expected = sorted(tuple(r) for r in batch.where(F.unix_seconds("alert_ts") < final_wm).collect())
    got = sorted(tuple(r) for r in streamed.join(quiet, "sensor_id").where(F.unix_seconds("alert_ts") < final_wm).collect())
    assert expected and got == expected


def test_order_pattern_stream(spark):
    streamed, events = replay(spark, "order_events", detectors.run_order_pattern_stream)
    final_wm = events.agg(F.max("epoch_s")).collect()[0][0]
    quiet = _on_time_keys(events, "order_id", 0)
    settled = (
        events.groupBy("order_id").agg(F.max("epoch_s").alias("m")).where(F.col("m") + 900 < final_wm).select("order_id")
    )
    keys = quiet.join(settled, "order_id")
    expected = sorted(map(tuple, orders.creates_followed_by_pay(events).join(keys, "order_id").collect()))
    got = sorted(map(tuple, streamed.join(keys, "order_id").collect()))
    assert expected and got == expected


def test_order_state_stream(spark):
    streamed, events = replay(spark, "order_events", detectors.run_order_state_stream)
    final_wm = events.agg(F.max("epoch_s")).collect()[0][0]
    quiet = _on_time_keys(events, "order_id", 0)
    settled = (
        events.groupBy("order_id").agg(F.max("epoch_s").alias("m")).where(F.col("m") + 4500 < final_wm).select("order_id")
    )
    keys = quiet.join(settled, "order_id")
    expected = sorted(map(tuple, orders.reconcile_orders(events, grace_s=3600).join(keys, "order_id").collect()))
    got = sorted(map(tuple, streamed.join(keys, "order_id").collect()))
    assert expected and got == expected


@pytest.mark.parametrize("n_files", [3])
def test_same_second_across_batches_is_kept_and_late_hour_is_dropped(spark, n_files):
    # Made-up rows: three micro-batches share one second; a later file
    # holds a view for an hour that closed two batches earlier.
    import pyarrow as pa

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    t0 = 1_748_822_400
    files = [[t0 + 100]] * n_files + [[t0 + 3600 + 5], [t0 + 7200 + 5], [t0 + 50] * 50, [t0 + 3 * 3600 + 1]]
    schema = pa.schema([("user_id", pa.int64()), ("item_id", pa.int64()), ("category_id", pa.int32()),
                        ("behavior", pa.string()), ("epoch_s", pa.int64())])
    for i, times in enumerate(files):
        rows = [{"user_id": 1, "item_id": 2, "category_id": 3, "behavior": "pv", "epoch_s": t} for t in times]
        path = f"{landing}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = f"{scratch}/out"
    got = {int(r.window_start.timestamp()): r["count"] for r in windows.run_page_view_stream(spark, landing, out).collect()}
    assert got[t0] == n_files
    assert got[t0 + 3600] == 1 and got[t0 + 7200] == 1
    report = spark.read.json(f"{out}/report").collect()
    assert sum(r.late_rows_dropped for r in report) == 50


def test_late_rows_of_all_batches_are_counted():
    class LongQuery:
        """Made-up query of 250 batches with two late rows each; it knows the last 100, as Spark does."""

        done = 0

        def awaitTermination(self, timeout=None):
            self.done = min(250, self.done + 60) if timeout else 250
            return self.done == 250

        @property
        def recentProgress(self):
            return [
                {"batchId": i, "stateOperators": [{"numRowsDroppedByWatermark": 2}]} for i in range(max(0, self.done - 100), self.done)
            ]

    assert dropped_by_watermark(LongQuery()) == 500


def test_ingest_counts_leave_out_missing_tables_only(spark, tmp_path):
    assert ingest.ingest_counts(spark, f"{tmp_path}/none").collect() == []
    spark.createDataFrame([("logins", "a", 1, "x", "short")], ingest.REJECTS).write.parquet(f"{tmp_path}/rejects/batch_id=0")
    assert [tuple(r) for r in ingest.ingest_counts(spark, str(tmp_path)).collect()] == [("logins", "rejected", 1)]
    # Deliberately broken file, made up for the test.
    os.makedirs(f"{tmp_path}/logins/batch_id=0")
    (tmp_path / "logins/batch_id=0/part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception, match="part-0.parquet"):
        ingest.ingest_counts(spark, str(tmp_path)).collect()


def test_pane_counts_do_not_hold_all_rows_of_a_key():
    state = MagicMock()
    state.getListState.return_value.exists.return_value = state.getValueState.return_value.exists.return_value = False
    counter = PaneWindowCounter(10, 5, 1000)
    counter.init(state)
    made, most = [], 0

    def pieces():
        nonlocal most
        for _ in range(20):
            piece = pd.DataFrame({"key": ["a"] * 10, "t": range(10), "counted": True})
            made.append(weakref.ref(piece))
            gc.collect()
            most = max(most, sum(x() is not None for x in made))
            yield piece
            del piece

    now = MagicMock()
    now.getCurrentWatermarkInMs.return_value = 10_000
    (out,) = counter.handleInputRows(None, pieces(), now)
    assert out.values.tolist() == [["a", 5, 5, 100], ["a", 10, 10, 200]]
    assert most <= 2


def test_unique_visitor_stream(spark):
    streamed, events = replay(spark, "user_behavior", windows.run_unique_visitor_stream)
    batch = {r.window_start: r.uv for r in traffic.unique_visitors_hourly(events).collect()}
    start = F.timestamp_seconds(F.col("epoch_s") - F.pmod("epoch_s", F.lit(3600)))
    late_hours = {r.h for r in late_rows(events, "epoch_s", 0).where(F.col("behavior") == "pv").select(start.alias("h")).collect()}
    got = {r.window_start: r.uv for r in streamed.collect()}
    assert got and len(got) >= len(batch) - 1
    for hour, uv in got.items():
        assert uv <= batch[hour]
        if hour not in late_hours:
            assert uv == batch[hour]


def test_hot_pages_stream(spark):
    from eventlens.plans.web import hot_pages, requests
    from eventlens.sources.access_log import parse_access_log

    streamed, _ = replay(spark, "access_log", windows.run_hot_pages_stream)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    split_feed(f"{data_root()}/sf0.01/access_log.parquet", scratch)
    lines = read_feed(spark, scratch, "access_log", stored_order=True)
    # A line is late when below the largest earlier parsed time minus 1 s, in arrival order.
    parsed = parse_access_log(lines)[0].join(lines.select("file_name", "line_no", "src_file", "src_row"), ["file_name", "line_no"])
    late = late_rows(parsed.withColumn("epoch_s", F.unix_seconds("ts")), "epoch_s", 1)
    late_ends = set()
    for r in late.select("epoch_s").collect():
        first = r.epoch_s - r.epoch_s % 5 + 5
        late_ends.update(range(first, first + 600, 5))
    batch = hot_pages(requests(spark, f"{data_root()}/sf0.01/access_log.parquet")[0])
    expected = {(int(r.window_end.timestamp()), r.rank, r.url, r["count"]) for r in batch.collect()}
    got = {(int(r.window_end.timestamp()), r.rank, r.url, r["count"]) for r in streamed.collect()}
    assert got and len(got) == streamed.count()
    clean = {row for row in got if row[0] not in late_ends}
    assert clean <= expected
    emitted_ends = {row[0] for row in got}
    assert {row for row in expected if row[0] in emitted_ends and row[0] not in late_ends} == clean


def test_app_marketing_stream(spark):
    streamed, events = replay(spark, "market_events", windows.run_app_marketing_stream)
    from eventlens.plans.marketing import channel_behavior_counts

    batch = {(r.channel, r.behavior, r.window_end): r["count"] for r in channel_behavior_counts(events).collect()}
    late = late_rows(events.withColumn("epoch_s", F.col("epoch_ms")), "epoch_s", 0)
    late_ms = [r.epoch_ms for r in late.select("epoch_ms").collect()]
    got = {(r.channel, r.behavior, r.window_end): r["count"] for r in streamed.collect()}
    assert got and len(got) == streamed.count()
    for key, count in got.items():
        end = int(key[2].timestamp() * 1000)
        touched = any(end - 86_400_000 <= t < end for t in late_ms)
        assert count <= batch[key]
        if not touched:
            assert count == batch[key]


def test_ad_click_stream_tags_match_batch_for_on_time_groups(spark):
    from eventlens.operators.ads import tag_clicks

    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = split_feed(f"{data_root()}/sf0.01/ad_clicks.parquet", f"{scratch}/staged")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(staged[: PARTS // 2], landing)
    detectors.run_ad_click_stream(spark, landing, f"{scratch}/out")
    land(staged[PARTS // 2:], landing, PARTS // 2)
    detectors.run_ad_click_stream(spark, landing, f"{scratch}/out")
    clicks = read_feed(spark, landing, "ad_clicks", stored_order=True)
    batch = tag_clicks(clicks)
    group = ["user_id", "advert_id", "day"]
    late_groups = late_rows(batch, "epoch_s", 0).select(*group).distinct()
    on_time = batch.select(*group).distinct().join(late_groups, group, "left_anti")
    tagged = spark.read.parquet(f"{scratch}/out/tagged").join(on_time, group)
    expected = batch.join(on_time, group).groupBy(*group, "tag").count()
    got = tagged.groupBy(*group, "tag").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    black = detectors.blacklist_table(spark, f"{scratch}/out").join(on_time, group)
    assert black.count() == expected.where(F.col("tag") == "blacklisted").count()


def test_login_fail_bursts_stream(spark):
    streamed, events = replay(spark, "login_events", detectors.run_login_fail_bursts_stream)
    final_wm = events.agg(F.max("epoch_s")).collect()[0][0] - 3
    quiet = _on_time_keys(events, "user_id", 3)
    settled = events.groupBy("user_id").agg(F.max("epoch_s").alias("m")).where(F.col("m") + 2 < final_wm).select("user_id")
    keys = quiet.join(settled, "user_id")
    expected = sorted(map(tuple, logins.fail_bursts(events).join(keys, "user_id").collect()))
    got = sorted(map(tuple, streamed.join(keys, "user_id").collect()))
    assert expected and got == expected


def test_login_pair_state_is_dropped_once_no_pair_can_form():
    import pandas as pd

    from eventlens.streaming.processors import FailPairs

    proc = FailPairs(2)
    st = proc.initial()
    out = []
    ev = pd.DataFrame([{"t": 100, "f": "a", "r": 0, "kind": "fail", "v": None}]).itertuples(index=False)
    proc.step(("u",), st, next(ev), out)
    proc.on_watermark(("u",), st, 101_000, out)
    assert not proc.empty(st)
    proc.on_watermark(("u",), st, 102_000, out)
    assert proc.empty(st) and out == []


def land_rows(folder: str, feed: str, files: list[list[tuple]]) -> None:
    """Write rows, made up for the test, as files that arrive one after another."""
    os.makedirs(folder)
    names, kinds = zip(*(column.split() for column in FEED_SCHEMAS[feed].split(", ")))
    schema = pa.schema([(n, {"BIGINT": pa.int64(), "INT": pa.int32(), "STRING": pa.string()}[k]) for n, k in zip(names, kinds)])
    for i, rows in enumerate(files):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


T0 = 1_748_822_400


def test_idle_keys_are_not_touched(spark, tmp_path):
    configure(spark)
    waiting = [(order, "create", None, T0) for order in range(3000)]
    files = [waiting, *([(10_000 + i, "create", None, T0 + 10 * i)] for i in range(1, 6)), [(1, "pay", None, T0 + 70)], [(2, "x", None, T0 + 2000)]]
    land_rows(f"{tmp_path}/landing", "order_events", files)
    matches = detectors._apply(
        detectors._order_stream(spark, f"{tmp_path}/landing", 1), CreateThenPay(900), "order_id LONG, status STRING, create_s LONG, pay_s LONG, deadline_s LONG"
    )
    query = (
        matches.writeStream.format("memory").queryName("idle_keys").option("checkpointLocation", f"{tmp_path}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    operators = [(p["numInputRows"], p["stateOperators"][0]) for p in query.recentProgress if p["stateOperators"]]
    changed = [op["numRowsUpdated"] + op["numRowsRemoved"] for _, op in operators]
    # All orders are written when they come in and when they are applied; after that, only the new ones are.
    assert changed[0] >= 3000 and max(changed[1:4]) >= 3000
    assert max(changed[4:7]) < 40
    # The deadline of all orders but one passes at the end.
    found = spark.table("idle_keys").groupBy("status").count().collect()
    assert {r.status: r["count"] for r in found} == {"paid": 1, "timeout": 3004}


def test_a_pay_repeated_hours_later_adds_no_row(spark, tmp_path):
    files = [
        [(1, "create", None, T0), (1, "pay", "a", T0 + 60), (2, "create", None, T0), (3, "pay", "c", T0)],
        [(9, "create", None, T0 + 5 * 3600)],
        [(1, "pay", "a", T0 + 6 * 3600), (2, "pay", "b", T0 + 6 * 3600), (3, "create", None, T0 + 6 * 3600)],
        [(9, "pay", "d", T0 + 20 * 3600)],
        [(8, "create", None, T0 + 30 * 3600)],
    ]
    land_rows(f"{tmp_path}/landing", "order_events", files)
    streamed = detectors.run_order_state_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out").where("order_id < 8")
    batch = orders.reconcile_orders(read_feed(spark, f"{tmp_path}/landing", "order_events"), grace_s=3600).where("order_id < 8")
    assert sorted(map(str, streamed.collect())) == sorted(map(str, batch.collect()))
    assert streamed.where("order_id = 1").count() == 1


def test_clicks_of_a_busy_key_pass_by_and_the_first_ones_count():
    counter = ClickCap(cap=3)
    counter.init(MagicMock())
    counter.count.get.return_value = (1,)
    made, most = [], 0

    class Click:
        def __init__(self, t: int):
            self.epoch_s, self.f, self.r, self.province = t, "a", t, "x"

    def clicks():
        nonlocal most
        for t in [*range(500, 1000), *range(500)]:
            click = Click(t)
            made.append(weakref.ref(click))
            most = max(most, sum(x() is not None for x in made))
            yield click

    tags = {}
    for row in counter.handleInputRows((1, 2, date(2025, 6, 2)), clicks(), None):
        tags.setdefault(row.tag, []).append(row.epoch_s)
    assert tags["passed"] == [0, 1] and tags["blacklisted"] == [2] and len(tags["dropped"]) == 997
    assert most < 10
    counter.count.update.assert_called_once_with((1001,))


def test_a_stored_feed_loses_no_rows_when_its_files_are_not_dated_in_order(spark, tmp_path):
    files = [[(user, "10.0.0.1", "fail", T0 + 3600 * part + i) for user in (1, 2) for i in (0, 1)] for part in range(3)]
    land_rows(f"{tmp_path}/login_events.parquet", "login_events", files)
    for part in range(3):
        os.utime(f"{tmp_path}/login_events.parquet/part-{part:03d}.parquet", (1_700_000_000 - part, 1_700_000_000 - part))
    # Later than all others, so that the last pairs are complete.
    end = pa.table({"user_id": [3], "ip": ["10.0.0.1"], "event_type": ["ok"], "epoch_s": [T0 + 20_000]})
    pq.write_table(end, f"{tmp_path}/login_events.parquet/part-003.parquet")
    found = detectors.login_failure_stream(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, logins.fail_pairs(read_feed(spark, f"{tmp_path}/login_events.parquet", "login_events", stored_order=True)).collect()))
    assert found.count() == 6


def test_rows_of_a_busy_key_wait_in_the_map_and_are_applied_in_order(monkeypatch):
    monkeypatch.setattr("eventlens.streaming.processors.FEW", 3)
    stored, values = {}, []
    handle = MagicMock()
    minutes, state = handle.getMapState.return_value, handle.getValueState.return_value
    minutes.keys.side_effect = lambda: list(stored)
    minutes.getValue.side_effect = stored.get
    minutes.updateValue.side_effect = stored.__setitem__
    minutes.removeKey.side_effect = stored.pop
    state.get.side_effect = lambda: values[-1] if values else None
    state.update.side_effect = values.append
    state.clear.side_effect = values.clear
    pairs, now = FailPairs(2), MagicMock()
    pairs.init(handle)
    times = [300, 181, 60, 180, 61, 301]
    rows = [Row(t=t, f="a", r=i, kind="fail", v=None) for i, t in enumerate(times)]
    assert list(pairs.handleInputRows((7,), iter(rows[:2]), now)) == [] and not stored
    assert list(pairs.handleInputRows((7,), iter(rows[2:]), now)) == []
    assert sorted(stored) == [(1,), (3,), (5,)] and values[-1][0] == 60_000
    now.getCurrentWatermarkInMs.return_value = 181_000
    assert [tuple(x) for x in pairs.handleExpiredTimer((7,), now, None)] == [(7, 60, 61)]
    now.getCurrentWatermarkInMs.return_value = 400_000
    assert [tuple(x) for x in pairs.handleExpiredTimer((7,), now, None)] == [(7, 180, 181), (7, 300, 301)]
    assert not stored and not values
