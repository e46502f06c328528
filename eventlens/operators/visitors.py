"""What each visitor of the shop does over time: visits, return days and open carts.

All rules read the behaviour log. ``behavior`` is compared case-sensitively
and untrimmed; rows without the columns that a rule needs are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import day_at_offset, epoch_floor

SESSION_GAP_S = 1800


def _count(behavior: str):
    return F.count(F.when(F.col("behavior") == behavior, True))


def visit_slots(events: DataFrame, *, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each visitor's events summed up per slot of ``gap_s + 1`` seconds, within which no visit can end."""
    if gap_s < 0:
        raise ValueError("the gap cannot be negative")
    return (
        events.where(F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull())
        .groupBy("user_id", epoch_floor(F.col("epoch_s"), gap_s + 1).alias("slot"))
        .agg(
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
            F.count(F.lit(1)).alias("events"),
            _count("pv").alias("page_views"),
            _count("buy").alias("buys"),
        )
    )


def visitor_sessions(events: DataFrame, *, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each visitor's visits: longest runs of events at most ``gap_s`` apart.

    A visitor's events in one of the ``visit_slots`` always belong together, so
    they are summed up before the shuffle, however many they are. Only these sums are then put in
    order and joined into visits, across slots, days and weeks. A crawler thus
    adds one row per slot, not one per event.

    Returns ``user_id, session_start, session_end, events, page_views, buys``.
    """
    in_order = Window.partitionBy("user_id").orderBy("first_s")
    opens = F.coalesce(F.col("first_s") - F.lag("last_s").over(in_order) > gap_s, F.lit(True))
    numbered = visit_slots(events, gap_s=gap_s).withColumn("opens", opens.cast("long")).withColumn("visit", F.sum("opens").over(in_order))
    return (
        numbered.groupBy("user_id", "visit")
        .agg(
            F.timestamp_seconds(F.min("first_s")).alias("session_start"),
            F.timestamp_seconds(F.max("last_s")).alias("session_end"),
            *(F.sum(name).alias(name) for name in ("events", "page_views", "buys")),
        )
        .drop("visit")
    )


def visitor_retention(events: DataFrame) -> DataFrame:
    """How many visitors first seen on a day view pages again on each later day.

    A visitor is reduced to the set of UTC days with a page view, so the data
    is shuffled once and a visitor never takes more room than there are days.
    Returns ``cohort_day, days_since, cohort_size, visitors, retention``.
    """
    views = events.where((F.col("behavior") == "pv") & F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull())
    days = views.groupBy("user_id").agg(F.collect_set(day_at_offset(F.col("epoch_s"), 0)).alias("days"))
    seen = days.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    counted = seen.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_since")).agg(F.count(F.lit(1)).alias("visitors"))
    # One row per day and later day is left, and every visitor counts on day 0.
    size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return counted.select(
        "cohort_day", "days_since", size.alias("cohort_size"), "visitors", (F.col("visitors") / size).alias("retention")
    )


def unbought_carts(events: DataFrame) -> DataFrame:
    """Items that a visitor put in the cart and has not bought in that second or later.

    Events are first counted per visitor, item and second. The latest buy of
    the item then closes all cart rows up to its second.
    Returns ``user_id, item_id, first_cart_ts, last_cart_ts, adds``.
    """
    known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("epoch_s").isNotNull()
    seconds = (
        events.where(known & F.col("behavior").isin("cart", "buy"))
        .groupBy("user_id", "item_id", "epoch_s")
        .agg(_count("cart").alias("carts"), _count("buy").alias("buys"))
    )
    last_buy = F.max(F.when(F.col("buys") > 0, F.col("epoch_s"))).over(Window.partitionBy("user_id", "item_id"))
    still_open = F.col("last_buy").isNull() | (F.col("epoch_s") > F.col("last_buy"))
    return (
        seconds.withColumn("last_buy", last_buy)
        .where(still_open & (F.col("carts") > 0))
        .groupBy("user_id", "item_id")
        .agg(
            F.timestamp_seconds(F.min("epoch_s")).alias("first_cart_ts"),
            F.timestamp_seconds(F.max("epoch_s")).alias("last_cart_ts"),
            F.sum("carts").alias("adds"),
        )
    )


# Reference SQL (DuckDB dialect): visits separated by more than 1,800 s.
VISITOR_SESSIONS_SQL = """
WITH e AS (
  SELECT user_id, behavior, epoch_s,
         coalesce(epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) > 1800, true) AS opens
  FROM user_behavior WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), n AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY user_id ORDER BY epoch_s RANGE UNBOUNDED PRECEDING) AS visit FROM e
)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS session_start, make_timestamp(max(epoch_s) * 1000000) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE behavior = 'pv') AS page_views, count(*) FILTER (WHERE behavior = 'buy') AS buys
FROM n GROUP BY user_id, visit
"""

# Reference SQL (DuckDB dialect): returning visitors per first day and later day.
VISITOR_RETENTION_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, CAST(make_timestamp(epoch_s * 1000000) AS DATE) AS day
  FROM user_behavior WHERE behavior = 'pv' AND user_id IS NOT NULL AND epoch_s IS NOT NULL
), f AS (SELECT user_id, min(day) AS cohort_day FROM d GROUP BY user_id)
, s AS (SELECT cohort_day, count(*) AS cohort_size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_since, cohort_size, count(*) AS visitors,
       count(*) / cohort_size AS retention
FROM d JOIN f USING (user_id) JOIN s USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""

# Reference SQL (DuckDB dialect): cart rows without a later buy of the same item.
UNBOUGHT_CARTS_SQL = """
SELECT c.user_id, c.item_id, make_timestamp(min(c.epoch_s) * 1000000) AS first_cart_ts,
       make_timestamp(max(c.epoch_s) * 1000000) AS last_cart_ts, count(*) AS adds
FROM user_behavior c
WHERE c.behavior = 'cart' AND c.user_id IS NOT NULL AND c.item_id IS NOT NULL AND c.epoch_s IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_behavior b WHERE b.behavior = 'buy' AND b.user_id = c.user_id
                  AND b.item_id = c.item_id AND b.epoch_s >= c.epoch_s)
GROUP BY c.user_id, c.item_id
"""
