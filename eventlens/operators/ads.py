"""Ad-click fraud: a daily click cap per user and ad, and its blacklist.

Per (user, ad, day) -- the day is the calendar date at UTC+8 by default --
clicks are taken by time, ties by stored order. Clicks 1..cap pass, click
cap+1 raises the group's one blacklist record, and later clicks are dropped.
Repeats are separate clicks; a user's clicks on other ads count apart.

A click farm can put a large share of all clicks into one group, so the
rank of a click is never computed by sorting its group. Instead:

1. clicks are counted per group, and only groups over the cap go on;
2. their clicks are counted per second, and a running sum over these counts
   finds the second that holds click cap+1;
3. the clicks of that one second are ranked by stored order, which gives the
   place of click cap+1;
4. every click is compared with that place. Groups without one pass whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import day_at_offset

UTC8 = 8 * 3600
DEFAULT_CAP = 100


def _with_day(clicks: DataFrame, reset_offset_s: int | None) -> DataFrame:
    if reset_offset_s is None:
        return clicks.withColumn("day", F.lit(None).cast("date"))
    return clicks.withColumn("day", day_at_offset(F.col("epoch_s"), reset_offset_s))


def _valid(clicks: DataFrame) -> DataFrame:
    return clicks.where(
        F.col("user_id").isNotNull() & F.col("advert_id").isNotNull() & F.col("epoch_s").isNotNull()
    )


def click_seconds(clicks: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per (group, second): ``n`` clicks, ``before`` clicks earlier in the group, group ``total``."""
    per_second = clicks.groupBy(*group, "epoch_s").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*group).orderBy("epoch_s")
    return per_second.select(
        *group,
        "epoch_s",
        "n",
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy(*group)).alias("total"),
    )


def tag_clicks(
    clicks: DataFrame,
    *,
    cap: int = DEFAULT_CAP,
    reset_offset_s: int | None = UTC8,
    order: Sequence[str] = ("src_file", "src_row"),
) -> DataFrame:
    """Tag every valid click ``passed``, ``blacklisted`` (click cap+1) or ``dropped``.

    ``clicks`` needs ``user_id, advert_id, epoch_s`` and the stored-order
    columns ``order``. Adds ``day`` (NULL when ``reset_offset_s`` is None,
    which never resets) and ``tag``.
    """
    group = ["user_id", "advert_id"] if reset_offset_s is None else ["user_id", "advert_id", "day"]
    valid = _with_day(_valid(clicks), reset_offset_s)
    over = valid.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > cap)
    capped = valid.select(*group, "epoch_s", *order).join(over, on=group, how="left_semi")
    deciding = click_seconds(capped, group).where((F.col("before") <= cap) & (F.col("before") + F.col("n") > cap))
    place = F.struct("epoch_s", *order)
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    flagged = (
        capped.join(deciding, on=[*group, "epoch_s"])
        .select(*group, place.alias("_flagged"), rank.alias("_rank"))
        .where(F.col("_rank") == cap + 1)
        .drop("_rank")
    )
    tag = (
        F.when(F.col("_flagged").isNull() | (place < F.col("_flagged")), F.lit("passed"))
        .when(place == F.col("_flagged"), F.lit("blacklisted"))
        .otherwise(F.lit("dropped"))
    )
    return valid.join(flagged, on=group, how="left").withColumn("tag", tag).drop("_flagged")


def capped_clicks(clicks: DataFrame, *, cap: int = DEFAULT_CAP, reset_offset_s: int | None = UTC8) -> DataFrame:
    """The clicks that pass the cap, with their columns and ``ts``."""
    tagged = tag_clicks(clicks, cap=cap, reset_offset_s=reset_offset_s)
    return tagged.where(F.col("tag") == "passed").select(
        "user_id", "advert_id", "province", "city", "epoch_s", F.timestamp_seconds("epoch_s").alias("ts")
    )


def click_blacklist(clicks: DataFrame, *, cap: int = DEFAULT_CAP, reset_offset_s: int = UTC8) -> DataFrame:
    """One record per (user, ad, day) with more than ``cap`` clicks.

    ``user_id, advert_id, day, flagged_ts, clicks``: the time of click cap+1
    and the group's total. Needs no stored order: only the second matters.
    """
    group = ["user_id", "advert_id", "day"]
    valid = _with_day(_valid(clicks), reset_offset_s)
    seconds = click_seconds(valid, group)
    return seconds.where((F.col("before") <= cap) & (F.col("before") + F.col("n") > cap)).select(
        "user_id",
        "advert_id",
        "day",
        F.timestamp_seconds("epoch_s").alias("flagged_ts"),
        F.col("total").alias("clicks"),
    )


def click_cap_totals(clicks: DataFrame, *, cap: int = DEFAULT_CAP) -> DataFrame:
    """Cap over all time per (user, ad): ``passed``, ``first_ts``, ``last_passed_ts``."""
    group = ["user_id", "advert_id"]
    seconds = click_seconds(_valid(clicks), group)
    last_passed = F.when(F.col("before") < cap, F.col("epoch_s"))
    return seconds.groupBy(*group).agg(
        F.least(F.max("total"), F.lit(cap)).cast("bigint").alias("passed"),
        F.timestamp_seconds(F.min("epoch_s")).alias("first_ts"),
        F.timestamp_seconds(F.max(last_passed)).alias("last_passed_ts"),
    )


def province_counts(passed: DataFrame) -> DataFrame:
    """Passed clicks with a province, keyed by province verbatim."""
    return passed.where(F.col("province").isNotNull()).select("province", "epoch_s")


# Reference SQL for the daily blacklist (DuckDB dialect).
CLICK_BLACKLIST_SQL = """
WITH c AS (
  SELECT user_id, advert_id,
         CAST(to_timestamp(epoch_s + 28800) AS DATE) AS day, epoch_s
  FROM ad_clicks
  WHERE user_id IS NOT NULL AND advert_id IS NOT NULL AND epoch_s IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, advert_id, day ORDER BY epoch_s) AS k,
         count(*) OVER (PARTITION BY user_id, advert_id, day) AS clicks
  FROM c
)
SELECT user_id, advert_id, day, to_timestamp(epoch_s) AS flagged_ts, clicks
FROM r WHERE k = 101
"""

# Reference SQL for the all-time cap per user and ad (DuckDB dialect).
CLICK_CAP_TOTALS_SQL = """
WITH r AS (
  SELECT user_id, advert_id, epoch_s,
         row_number() OVER (PARTITION BY user_id, advert_id ORDER BY epoch_s) AS k
  FROM ad_clicks
  WHERE user_id IS NOT NULL AND advert_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT user_id, advert_id, count(*) AS passed,
       to_timestamp(min(epoch_s)) AS first_ts, to_timestamp(max(epoch_s)) AS last_passed_ts
FROM r WHERE k <= 100
GROUP BY 1, 2
"""


def province_click_share(tagged: DataFrame) -> DataFrame:
    """Per UTC hour and province: clicks, clicks the cap removed, and shares.

    ``tagged`` is the output of ``tag_clicks``. Provinces are taken verbatim
    and NULL provinces left out. Returns ``window_start, window_end,
    province, clicks, passed, capped, passed_share`` (the province's share of
    the hour's passed clicks) and ``capped_rate`` (capped / clicks). The
    share divides by an hourly total computed over the hour's provinces
    only, a window bounded by the number of provinces.
    """
    start = F.col("epoch_s") - F.pmod("epoch_s", F.lit(3600))
    counts = (
        tagged.where(F.col("province").isNotNull())
        .groupBy(start.alias("_ws"), "province")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.sum(F.when(F.col("tag") == "passed", 1).otherwise(0)).cast("bigint").alias("passed"),
        )
    )
    hour_total = F.sum("passed").over(Window.partitionBy("_ws"))
    return counts.select(
        F.timestamp_seconds("_ws").alias("window_start"),
        F.timestamp_seconds(F.col("_ws") + 3600).alias("window_end"),
        "province",
        "clicks",
        "passed",
        (F.col("clicks") - F.col("passed")).alias("capped"),
        F.when(hour_total > 0, F.round(F.col("passed") / hour_total, 6)).alias("passed_share"),
        F.round((F.col("clicks") - F.col("passed")) / F.col("clicks"), 6).alias("capped_rate"),
    )
