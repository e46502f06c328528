"""Visits, retention, carts, joint purchases and takeovers on small rows, against plain loops.

All rows are made up for the tests. One visitor, a crawler, holds a third of them.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from eventlens.operators.baskets import bought_together
from eventlens.operators.logins import account_takeovers
from eventlens.operators.orders import duplicate_payments, payments
from eventlens.operators.visitors import unbought_carts, visit_slots, visitor_retention, visitor_sessions
from eventlens.sources.tables import FEED_SCHEMAS
from tests.conftest import assert_same_rows, rows_of_spark

T0 = 1_748_822_400
CRAWLER = 7


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    found = [(CRAWLER, draw.randint(1, 60), 1, draw.choice(["pv", "pv", "buy", "cart"]), T0 + draw.randint(0, 86400 * 3)) for _ in range(3000)]
    for user in range(100, 500):
        t = T0 + draw.randint(0, 86400 * 5)
        for _ in range(draw.randint(1, 25)):
            t += draw.choice([0, 1, 60, 1799, 1800, 1801, 40_000])
            found.append((user, draw.randint(1, 40), 1, draw.choice(["pv", "buy", "cart", "PV", None]), t))
    found += [(None, 1, 1, "pv", T0), (8, None, 1, "buy", T0), (8, 2, 1, "buy", None), (8, 3, 1, "buy", None), (9, 1, 1, "pv", -5)]
    return found + draw.sample(found, 50)


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["user_behavior"]).repartition(5).cache()


@pytest.mark.parametrize("gap", [0, 60, 1800])
def test_visits_equal_a_plain_loop(events, rows, gap):
    times = defaultdict(list)
    for user, _, _, behavior, t in rows:
        if user is not None and t is not None:
            times[user].append((t, behavior))
    expected = []
    for user, seen in times.items():
        visit = []
        for t, behavior in sorted(seen, key=lambda x: x[0]) + [(2**60, None)]:
            if visit and t - visit[-1][0] > gap:
                kinds = Counter(b for _, b in visit)
                expected.append((user, visit[0][0], visit[-1][0], len(visit), kinds["pv"], kinds["buy"]))
                visit = []
            visit.append((t, behavior))
    found = visitor_sessions(events, gap_s=gap)
    found = found.withColumns({c: F.unix_seconds(c) for c in ("session_start", "session_end")})
    assert_same_rows(rows_of_spark(found), Counter(expected))


def test_a_crawler_adds_one_row_per_slot_to_the_ordered_step(events):
    """What a visitor sends to one task depends on the time span, not on the number of events."""
    crawled = events.where(F.col("user_id") == CRAWLER)
    busy = crawled.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(20))))
    slots = visit_slots(busy)
    assert slots.count() == visit_slots(crawled).count() <= 3 * 48 + 1
    assert slots.agg(F.sum("events")).head()[0] == 20 * crawled.count()


def test_retention_laws(events):
    found = visitor_retention(events).collect()
    views = events.where("behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL")
    assert {r.retention for r in found if r.days_since == 0} == {1.0}
    assert sum(r.cohort_size for r in found if r.days_since == 0) == views.select("user_id").distinct().count()
    by_day = Counter()
    for r in found:
        by_day[r.cohort_day + timedelta(days=r.days_since)] += r.visitors
    daily = views.groupBy(F.to_date(F.timestamp_seconds("epoch_s")).alias("day")).agg(F.count_distinct("user_id").alias("n"))
    assert by_day == {r.day: r.n for r in daily.collect()}


def test_open_carts_equal_a_plain_loop(events, rows):
    carts, last_buy = defaultdict(list), {}
    for user, item, _, behavior, t in rows:
        if None not in (user, item, t) and behavior == "cart":
            carts[user, item].append(t)
        if None not in (user, item, t) and behavior == "buy":
            last_buy[user, item] = max(t, last_buy.get((user, item), t))
    kept = {k: [t for t in ts if t > last_buy.get(k, t - 1)] for k, ts in carts.items()}
    expected = Counter((*k, min(ts), max(ts), len(ts)) for k, ts in kept.items() if ts)
    found = unbought_carts(events).withColumns({c: F.unix_seconds(c) for c in ("first_cart_ts", "last_cart_ts")})
    assert_same_rows(rows_of_spark(found), expected)


@pytest.mark.parametrize("block", [200, 7, 1])
def test_joint_purchases_equal_a_plain_count_in_blocks_of_any_size(events, rows, block):
    items = defaultdict(set)
    for user, item, _, behavior, _ in rows:
        if behavior == "buy" and None not in (user, item):
            items[user].add(item)
    assert len(items[CRAWLER]) > 50
    both = defaultdict(Counter)
    for own in items.values():
        for a in own:
            both[a].update(own - {a})
    expected = Counter()
    for a, others in both.items():
        for i, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:10], 1):
            expected[a, i, b, n] += 1
    assert_same_rows(rows_of_spark(bought_together(events, block=block)), expected)


def test_items_are_ranked_before_they_are_shuffled(events):
    plan = bought_together(events)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan


def attempts(spark, rows):
    made = [(user, ip, kind, T0 + t, "a", i) for i, (user, ip, kind, t) in enumerate(rows)]
    return spark.createDataFrame(made, FEED_SCHEMAS["login_events"] + ", src_file STRING, src_row BIGINT")


def test_takeovers_need_quick_failures_and_a_new_address(spark):
    made = [
        (1, "a", "success", 0), (1, "x", "fail", 10), (1, "x", "fail", 11), (1, "x", "fail", 50), (1, "b", "success", 9000),  # found
        (1, "x", "fail", 9001), (1, "x", "fail", 9002), (1, "a", "success", 9003),  # known address
        (2, "x", "fail", 0), (2, "x", "fail", 2), (2, "b", "success", 3),  # too slow
        (3, "x", "fail", 0), (3, "x", "Fail", 0), (3, "x", "fail", 0), (3, "b", "success", 1),  # broken by another value
        (4, "x", "fail", 5), (4, "x", "fail", 5), (4, None, "success", 5),  # unknown address: always new
        (4, "x", "fail", 6), (4, "x", "fail", 6), (4, None, "success", 6),
        (5, "x", "fail", 0), (5, "x", "fail", 0), (5, "x", "SUCCESS", 1), (5, "c", "success", 2),  # run ended before
        (None, "x", "fail", 0), (None, "x", "fail", 0), (None, "x", "success", 0),
    ]
    found = account_takeovers(attempts(spark, made))
    found = found.withColumns({c: F.unix_seconds(c) - T0 for c in ("success_ts", "first_fail_ts", "last_fail_ts")})
    assert_same_rows(rows_of_spark(found), Counter([(1, 9000, "b", 3, 10, 50), (4, 5, None, 2, 5, 5), (4, 6, None, 2, 6, 6)]))


def test_an_order_with_n_payments_gives_n_less_one_rows(spark):
    made = [
        (1, "pay", "b", 5), (1, " pay\t", " a ", 5), (1, "pay", "b", 1), (1, "pay", "c", 9), (1, "pay", "", 0), (1, "pay", None, 0),
        (2, "pay", "x", 1), (2, "pay", "x", 2), (3, "create", "y", 1), (3, "Pay", "z", 1), (None, "pay", "q", 1), (4, "pay", "q", None),
    ]
    made += [(5, "pay", f"t{i:04d}", i % 400) for i in range(2000)]  # one order with most payments
    paid = payments(spark.createDataFrame(made, FEED_SCHEMAS["order_events"]))
    assert paid.where("tx_id IS NULL").count() == 2
    found = duplicate_payments(paid).withColumns({c: F.unix_seconds(c) for c in ("pay_ts", "first_pay_ts")})
    hot = sorted((i % 400, f"t{i:04d}") for i in range(2000))
    expected = [(1, "a", 5, 2, "b", 1), (1, "c", 9, 3, "b", 1)]
    expected += [(5, name, t, i, "t0000", 0) for i, (t, name) in enumerate(hot, 1) if i > 1]
    assert_same_rows(rows_of_spark(found), Counter(expected))
