"""Rows at the edges of what the rules accept. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventlens.functions.text import decimal_number, whole_number
from eventlens.plans import ads, orders
from eventlens.streaming import detectors


@pytest.mark.parametrize("read", [whole_number, decimal_number])
def test_numbers_that_end_in_a_line_break_are_rejected(spark, read):
    rows = spark.createDataFrame([("1",), ("1\n",), ("1\r",), ("1\r\n",), ("\n1",)], "text string")
    assert [r[0] is not None for r in rows.select(read(F.col("text"))).collect()] == [True, False, False, False, False]


def _land(folder: str, batches: list[dict]) -> str:
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        pq.write_table(pa.table(rows), f"{folder}/{i}.parquet")
        os.utime(f"{folder}/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_failure_exactly_at_the_allowed_disorder_is_on_time(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def attempt(user, kind, at):
        return {"user_id": [user], "ip": ["192.0.2.1"], "event_type": [kind], "epoch_s": [at]}

    # The third file arrives when the watermark stands at the latest time less three seconds.
    batches = [attempt(1, "success", 1000), attempt(1, "success", 1000), attempt(2, "fail", 997), attempt(2, "fail", 998)]
    batches.append(attempt(1, "success", 1100))
    alerts = detectors.run_login_failure_stream(spark, _land(f"{scratch}/in", batches), f"{scratch}/out")
    assert [r.user_id for r in alerts.collect()] == [2]


def test_jobs_without_any_match_return_no_rows(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    modified = {"order_id": [1], "event_type": ["modify"], "tx_id": [""], "epoch_s": [1000]}
    events = _land(f"{scratch}/orders", [modified])
    assert orders.run_order_pattern_job(spark, events, f"{scratch}/pattern").count() == 0
    found = orders.run_order_state_job(spark, events, f"{scratch}/state")
    assert found.count() == 0 and found.columns[:2] == ["order_id", "status"]
    click = {"user_id": [1], "advert_id": pa.array([None], pa.int64()), "province": ["x"], "city": ["y"], "epoch_s": [1000]}
    assert ads.run_split_outputs(spark, _land(f"{scratch}/clicks", [click]), f"{scratch}/tags").count() == 0
