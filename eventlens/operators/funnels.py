"""Conversion funnels: how far devices and shoppers get, per day or hour.

Both are exact two-level aggregates (distinct pairs first, then counts), so
a hot device or category never needs more than its own pre-aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_floor

FUNNEL_STEPS = ("view", "download", "install", "uninstall")
SHOP_ACTIONS = ("pv", "cart", "fav", "buy")


def _rate(num, den):
    return F.when(den > 0, F.round(num / den, 6))


def channel_funnel_daily(events: DataFrame) -> DataFrame:
    """Devices per UTC day and channel that did each promotion step.

    Channel and behaviour are taken verbatim (as in the marketing counts);
    rows without device, channel or time are left out. Returns ``day,
    channel, viewed, downloaded, installed, uninstalled`` (distinct devices)
    and the step rates ``download_rate`` (downloaded / viewed) and
    ``install_rate`` (installed / downloaded), NULL when the base is 0.
    """
    valid = events.where(
        F.col("user_id").isNotNull() & F.col("channel").isNotNull() & F.col("epoch_ms").isNotNull()
        & F.col("behavior").isin(*FUNNEL_STEPS)
    )
    day = F.to_date(F.timestamp_millis(epoch_floor(F.col("epoch_ms"), 86_400_000)))
    pairs = valid.select(day.alias("day"), "channel", "behavior", "user_id").distinct()
    counts = pairs.groupBy("day", "channel").agg(
        *[F.sum(F.when(F.col("behavior") == b, 1).otherwise(0)).cast("bigint").alias(n)
          for b, n in zip(FUNNEL_STEPS, ("viewed", "downloaded", "installed", "uninstalled"))]
    )
    return counts.select(
        "*",
        _rate(F.col("downloaded"), F.col("viewed")).alias("download_rate"),
        _rate(F.col("installed"), F.col("downloaded")).alias("install_rate"),
    )


def category_hourly_conversion(events: DataFrame) -> DataFrame:
    """Shop actions per category and UTC hour, and buys per page view.

    Behaviours are matched exactly (``pv``, ``cart``, ``fav``, ``buy``);
    rows without category or time are left out, repeats count. Returns
    ``category_id, window_start, window_end, views, carts, favs, buys,
    buy_rate`` (buys / views, NULL without views) for every (category,
    hour) with at least one such action.
    """
    valid = events.where(
        F.col("category_id").isNotNull() & F.col("epoch_s").isNotNull() & F.col("behavior").isin(*SHOP_ACTIONS)
    )
    start = epoch_floor(F.col("epoch_s"), 3600)
    counts = valid.groupBy("category_id", start.alias("_ws")).agg(
        *[F.sum(F.when(F.col("behavior") == b, 1).otherwise(0)).cast("bigint").alias(n)
          for b, n in zip(SHOP_ACTIONS, ("views", "carts", "favs", "buys"))]
    )
    return counts.select(
        "category_id",
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + 3600).alias("window_end"),
        "views",
        "carts",
        "favs",
        "buys",
        _rate(F.col("buys"), F.col("views")).alias("buy_rate"),
    )


# Reference SQL (DuckDB dialect): daily promotion funnel per channel.
CHANNEL_FUNNEL_DAILY_SQL = """
WITH p AS (
  SELECT DISTINCT CAST(make_timestamp((epoch_ms - epoch_ms % 86400000) * 1000) AS DATE) AS day,
         channel, behavior, user_id
  FROM market_events
  WHERE user_id IS NOT NULL AND channel IS NOT NULL AND epoch_ms IS NOT NULL
    AND behavior IN ('view', 'download', 'install', 'uninstall')
), c AS (
  SELECT day, channel,
         count(*) FILTER (WHERE behavior = 'view') AS viewed,
         count(*) FILTER (WHERE behavior = 'download') AS downloaded,
         count(*) FILTER (WHERE behavior = 'install') AS installed,
         count(*) FILTER (WHERE behavior = 'uninstall') AS uninstalled
  FROM p GROUP BY day, channel
)
SELECT *, CASE WHEN viewed > 0 THEN round(downloaded / viewed, 6) END AS download_rate,
       CASE WHEN downloaded > 0 THEN round(installed / downloaded, 6) END AS install_rate
FROM c
"""

# Reference SQL (DuckDB dialect): hourly shop actions per category.
CATEGORY_HOURLY_CONVERSION_SQL = """
WITH c AS (
  SELECT category_id, epoch_s - epoch_s % 3600 AS ws,
         count(*) FILTER (WHERE behavior = 'pv') AS views,
         count(*) FILTER (WHERE behavior = 'cart') AS carts,
         count(*) FILTER (WHERE behavior = 'fav') AS favs,
         count(*) FILTER (WHERE behavior = 'buy') AS buys
  FROM user_behavior
  WHERE category_id IS NOT NULL AND epoch_s IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
  GROUP BY 1, 2
)
SELECT category_id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       views, carts, favs, buys, CASE WHEN views > 0 THEN round(buys / views, 6) END AS buy_rate
FROM c
"""
