"""Streams whose state is kept by hash bucket give what one state per key gives, with fewer accesses."""

from __future__ import annotations

from datetime import date
from unittest.mock import MagicMock

import pandas as pd
import pytest

from eventlens.streaming import detectors, sliding, windows
from eventlens.streaming.buckets import ClickCapBuckets, OrderedBuckets
from eventlens.streaming.processors import CreateThenPay, FailBursts, Reconcile, TemperatureRises
from eventlens.streaming.sliding import PaneWindowCounter
from tests.test_streaming import T0, land_rows, replay


@pytest.mark.parametrize("feed, run", [
    ("login_events", detectors.run_login_fail_bursts_stream),
    ("order_events", detectors.run_order_pattern_stream),
    ("sensor_readings", detectors.run_temperature_alert_stream),
    ("order_events", detectors.run_order_state_stream),
    ("login_events", detectors.run_login_failure_stream),
])
def test_buckets_give_the_rows_of_single_keys(spark, feed, run):
    single, _ = replay(spark, feed, run)
    together, _ = replay(spark, feed, lambda *args: run(*args, buckets=4))
    expected = sorted(map(str, single.collect()))
    assert expected and sorted(map(str, together.collect())) == expected


class State:
    """A bucket's state in memory; it counts how often it is used."""

    def __init__(self):
        self.used, self.map, self.list, self.value = 0, {}, [], None
        self.handle = MagicMock()
        minutes, keys, mark = (getattr(self.handle, f"get{kind}State").return_value for kind in ("Map", "List", "Value"))
        minutes.keys.side_effect = lambda: self._use(list(self.map))
        minutes.getValue.side_effect = lambda at: self._use(self.map[at])
        minutes.updateValue.side_effect = lambda at, value: self._use(self.map.update({at: value}))
        minutes.removeKey.side_effect = lambda at: self._use(self.map.pop(at))
        keys.get.side_effect = lambda: self._use(iter(self.list))
        keys.put.side_effect = lambda rows: self._use(setattr(self, "list", rows))
        keys.clear.side_effect = lambda: self._use(setattr(self, "list", []))
        mark.get.side_effect = lambda: self._use(self.value)
        mark.update.side_effect = lambda value: self._use(setattr(self, "value", value))

    def _use(self, result):
        self.used += 1
        return result


@pytest.mark.parametrize("rule, kinds", [
    (FailBursts(2, 2), ["fail", "fail"]),
    (CreateThenPay(900), ["create", "pay"]),
    (TemperatureRises(1, 1), ["reading", "reading"]),
    (Reconcile(900, 3600), ["create", "pay"]),
])
def test_accesses_to_state_do_not_grow_with_the_keys(rule, kinds):
    used = []
    for keys in (10, 2000):
        state, now = State(), MagicMock()
        bucket = OrderedBuckets(rule, "LONG")
        bucket.init(state.handle)
        rows = pd.DataFrame(
            [(k, True, 1000 + i, "a", 2 * k + i, kind, float(i)) for k in range(keys) for i, kind in enumerate(kinds)],
            columns=["k", "known", "t", "f", "r", "kind", "v"],
        )
        assert list(bucket.handleInputRows((0,), iter([rows]), now)) == []
        now.getCurrentWatermarkInMs.return_value = 100_000_000
        found = pd.concat(bucket.handleExpiredTimer((0,), now, None))
        assert len(found) == keys and not state.map
        used.append(state.used)
    assert used[0] == used[1] < 20


def test_click_cap_counts_all_pairs_of_a_bucket_at_once(monkeypatch):
    monkeypatch.setattr("eventlens.streaming.buckets.HELD", 10)
    cap = ClickCapBuckets(cap=3)
    cap.init(MagicMock())
    # Pair (1, 1) has two clicks from before; pair (2, 1) is new and clicks in reverse order.
    cap.counts.get.return_value = ([1], [1], [2])
    clicks = [(1, 1, t, "a", t, "x") for t in range(30)] + [(2, 1, 100 - t, "a", t, None) for t in range(30)]
    pieces = (
        pd.DataFrame(clicks[i : i + 7], columns=["user_id", "advert_id", "epoch_s", "f", "r", "province"])
        for i in range(0, len(clicks), 7)
    )
    found = pd.concat(cap.handleInputRows((0, date(2025, 6, 2)), pieces, None))
    tags = found.groupby(["user_id", "tag"])["epoch_s"].apply(sorted).to_dict()
    assert tags[1, "passed"] == [0] and tags[1, "blacklisted"] == [1] and len(tags[1, "dropped"]) == 28
    assert tags[2, "passed"] == [71, 72, 73] and tags[2, "blacklisted"] == [74] and len(tags[2, "dropped"]) == 26
    cap.counts.update.assert_called_once_with(([1, 2], [1, 1], [32, 30]))


def test_click_cap_buckets_give_the_rows_of_single_pairs(spark):
    def tagged(**options):
        out = []

        def run(spark, landing, output):
            out.append(output)
            return detectors.run_ad_click_stream(spark, landing, output, **options)

        counts, _ = replay(spark, "ad_clicks", run)
        return sorted(map(str, spark.read.parquet(f"{out[0]}/tagged").collect())), counts.count()

    assert tagged(cap_buckets=4) == tagged()


def test_panes_are_saved_many_at_a_time():
    state, now = MagicMock(), MagicMock()
    state.getListState.return_value.exists.return_value = state.getValueState.return_value.exists.return_value = False
    counter = PaneWindowCounter(600, 5, 1000)
    counter.init(state)
    now.getCurrentWatermarkInMs.return_value = 0
    rows = pd.DataFrame({"key": ["a", "b"] * 1000, "t": range(5000, 7000), "counted": True})
    assert list(counter.handleInputRows(None, iter([rows]), now)) == []
    (saved,) = counter.panes.put.call_args.args
    assert len(saved) == 1 and sum(saved[0][3]) == 2000
    counter.panes.exists.return_value, counter.panes.get.return_value = True, iter(saved)
    now.getCurrentWatermarkInMs.return_value = 10_000_000
    (runs,) = counter.handleExpiredTimer(None, now, None)
    counts = sum(runs["count"] * ((runs["last_end"] - runs["first_end"]) // 5 + 1))
    assert counts == 2000 * 120


def test_a_page_is_emitted_as_runs_and_not_once_per_window():
    state, now = MagicMock(), MagicMock()
    state.getListState.return_value.exists.return_value = state.getValueState.return_value.exists.return_value = False
    counter = PaneWindowCounter(600, 5, 1000)
    counter.init(state)
    now.getCurrentWatermarkInMs.return_value = 10_000_000
    (runs,) = counter.handleInputRows(None, iter([pd.DataFrame({"key": ["/a"], "t": [1002], "counted": True})]), now)
    assert runs.values.tolist() == [["/a", 1005, 1600, 1]]


def test_work_on_panes_stays_in_proportion_to_the_rows(monkeypatch):
    summed = []
    monkeypatch.setattr(sliding, "_summed", lambda panes, own=sliding._summed: summed.append(len(panes)) or own(panes))
    state, now = MagicMock(), MagicMock()
    state.getListState.return_value.exists.return_value = state.getValueState.return_value.exists.return_value = False
    now.getCurrentWatermarkInMs.return_value = 0
    counter = PaneWindowCounter(86_400_000, 5_000, 1)
    counter.init(state)
    pieces = (pd.DataFrame({"key": "a", "t": range(i * 500_000, (i + 1) * 500_000, 5_000), "counted": True}) for i in range(100))
    assert list(counter.handleInputRows(None, pieces, now)) == []
    assert sum(summed) < 5 * 10_000


def test_visitors_of_an_hour_share_few_rows_of_state(spark, tmp_path, monkeypatch):
    rows = []

    def watch(query):
        query.awaitTermination()
        rows.extend(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"])
        return 0

    monkeypatch.setattr("eventlens.streaming.common.dropped_by_watermark", watch)
    views = [(user, 1, 1, "pv", T0 + user % 3600) for user in range(5000)] * 2
    land_rows(f"{tmp_path}/landing", "user_behavior", [views, [(1, 1, 1, "buy", T0 + 7200)]])
    (hour,) = windows.run_unique_visitor_stream(spark, f"{tmp_path}/landing", f"{tmp_path}/out").collect()
    assert hour.uv == 5000 and 0 < max(rows) < 1000
