"""Detectors stay exact when one key holds a third of all rows.

The rows are made up for the test: one account is attacked around the clock
(dense failures, many in the same second), next to many quiet accounts.
"""

from __future__ import annotations

import random
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventlens.operators import logins
from eventlens.plans.logins import LOGIN_FAIL_PAIRS_SQL, LOGIN_FAIL_PAIRS_STICKY_SQL
from eventlens.sources.tables import read_feed
from tests import models
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark

T0 = 1_748_822_400


def _hot_login_feed() -> str:
    rng = random.Random(11)
    rows = []
    t = T0
    for _ in range(30_000):  # the attacked account: a third of all rows
        t += rng.choice([0, 0, 1, 1, 2, 3, 40])
        rows.append((42, f"198.51.100.{rng.randint(1, 254)}", rng.choice(["fail"] * 5 + ["success"]), t))
    for user in range(1, 3001):  # quiet accounts
        u_t = T0 + rng.randint(0, 7 * 86400)
        for _ in range(20):
            u_t += rng.randint(0, 5000)
            rows.append((1000 + user, "192.0.2.1", rng.choice(["fail", "success", "success"]), u_t))
    rng.shuffle(rows)
    rows.sort(key=lambda r: r[3] + rng.choice([0, 0, 0, -2]))  # mostly in time order
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = pa.schema([("user_id", pa.int64()), ("ip", pa.string()), ("event_type", pa.string()), ("epoch_s", pa.int64())])
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, f"{folder}/login_events.parquet", row_group_size=8192)
    return folder


def test_detectors_exact_with_a_hot_account(spark, monkeypatch):
    from eventlens.operators import scans

    # Split the attacked account (30,000 rows) into minute buckets, not the quiet ones.
    monkeypatch.setattr(scans, "HOT_ROWS", 1000)
    folder = _hot_login_feed()
    events = read_feed(spark, f"{folder}/login_events.parquet", "login_events", stored_order=True)
    con = duck(folder)
    assert_same_rows(rows_of_spark(logins.fail_pairs(events)), rows_of_duck(con, LOGIN_FAIL_PAIRS_SQL))
    assert_same_rows(rows_of_spark(logins.fail_pairs_sticky(events)), rows_of_duck(con, LOGIN_FAIL_PAIRS_STICKY_SQL))
    raw = [(r.user_id, r.event_type, r.epoch_s, r.src_row) for r in events.collect()]
    expected = Counter(models.login_bursts(raw))
    got = rows_of_spark(
        logins.fail_bursts(events).select(
            "user_id", F.unix_seconds("first_fail_ts"), F.unix_seconds("last_fail_ts"), "fail_count"
        )
    )
    assert sum(n for (u, *_), n in expected.items() if u == 42) > 1000
    assert_same_rows(got, expected)
