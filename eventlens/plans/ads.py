"""Ad-click jobs: daily click cap, blacklist and per-province sliding counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import ads
from eventlens.operators.lateness import late_rows
from eventlens.operators.windows import sliding_counts
from eventlens.plans.common import feed, output_for, prepare, write_and_read
from eventlens.sources.sinks import write_table
from eventlens.sources.tables import read_feed

PROVINCE_WINDOW_S = 3600
PROVINCE_SLIDE_S = 5
TAGS = ("passed", "blacklisted", "dropped")


def province_sliding_counts(passed: DataFrame, *, size: int = PROVINCE_WINDOW_S, slide: int = PROVINCE_SLIDE_S) -> DataFrame:
    """Passed clicks per province (verbatim, non-null) and sliding window."""
    return sliding_counts(ads.province_counts(passed), ["province"], "epoch_s", size, slide)


def ad_click_outputs(clicks: DataFrame, *, cap: int = ads.DEFAULT_CAP, reset_offset_s: int = ads.UTC8) -> tuple[DataFrame, DataFrame]:
    """(province counts, blacklist) of the ad-click job over stored-order clicks.

    The blacklist needs only per-second click counts, so it does not repeat
    the tagging of every click that the province counts need.
    """
    tagged = ads.tag_clicks(clicks, cap=cap, reset_offset_s=reset_offset_s)
    passed = tagged.where(F.col("tag") == "passed")
    blacklist = ads.click_blacklist(clicks, cap=cap, reset_offset_s=reset_offset_s).select(
        "user_id", "advert_id", "day", "flagged_ts"
    )
    return province_sliding_counts(passed), blacklist


def run_ad_click_job(
    spark: SparkSession, input_path: str, output: str, *, cap: int = ads.DEFAULT_CAP, reset_offset_s: int = ads.UTC8
) -> DataFrame:
    """Writes ``output/blacklist`` and ``output/province_counts``; returns the counts."""
    prepare(spark)
    clicks = read_feed(spark, input_path, "ad_clicks", stored_order=True)
    counts, blacklist = ad_click_outputs(clicks, cap=cap, reset_offset_s=reset_offset_s)
    write_table(blacklist, f"{output}/blacklist")
    return write_and_read(spark, counts, f"{output}/province_counts")


def run_split_outputs(spark: SparkSession, input_path: str, output: str, *, cap: int = ads.DEFAULT_CAP) -> DataFrame:
    """Every click tagged passed, blacklisted or dropped, each tag in ``output/<tag>``."""
    prepare(spark)
    clicks = read_feed(spark, input_path, "ad_clicks", stored_order=True)
    tagged = ads.tag_clicks(clicks, cap=cap).select("user_id", "advert_id", "day", "epoch_s", "tag")
    write_table(tagged, f"{output}/tagged", partition_by=["tag"])
    return spark.read.schema(tagged.schema).parquet(f"{output}/tagged").select(*tagged.columns)


def ad_click_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily click cap, blacklist side table and per-province sliding counts for a data folder."""
    return run_ad_click_job(spark, feed(data_dir, "ad_clicks"), output_for(spark, "ad_click_job", None))


def split_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every click tagged passed, blacklisted or dropped, one output per tag, for a data folder."""
    return run_split_outputs(spark, feed(data_dir, "ad_clicks"), output_for(spark, "split_outputs", None))


def _clicks(spark: SparkSession, data_dir: str, *, stored_order: bool = True) -> DataFrame:
    prepare(spark)
    return read_feed(spark, feed(data_dir, "ad_clicks"), "ad_clicks", stored_order=stored_order)


def click_cap_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks passing the daily cap of 100 per user, ad and UTC+8 day."""
    return ads.capped_clicks(_clicks(spark, data_dir))


def click_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """One blacklist record per user, ad and UTC+8 day with more than 100 clicks."""
    return ads.click_blacklist(_clicks(spark, data_dir, stored_order=False))


def click_cap_no_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks passing a cap of 100 per user and ad over all time, with first and last passed times."""
    return ads.click_cap_totals(_clicks(spark, data_dir, stored_order=False))


def watermark_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks stamped earlier than some click stored before them."""
    late = late_rows(_clicks(spark, data_dir), "epoch_s", 0)
    return late.select(
        "user_id",
        "advert_id",
        "epoch_s",
        F.col("max_seen").alias("max_seen_s"),
        (F.col("max_seen") - F.col("epoch_s")).alias("behind_s"),
    )


# Reference SQL (DuckDB dialect; needs ``file_row_number`` for stored order):
# every valid click with its position in its (user, ad, UTC+8 day) group.
_RANKED_CLICKS_CTE = """
WITH c AS (
  SELECT *, CAST(make_timestamp((epoch_s + 28800) * 1000000) AS DATE) AS day
  FROM ad_clicks
  WHERE user_id IS NOT NULL AND advert_id IS NOT NULL AND epoch_s IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, advert_id, day ORDER BY epoch_s, file_row_number) AS k
  FROM c
)
"""

# Reference SQL: clicks that pass the daily cap.
CLICK_CAP_FILTER_SQL = _RANKED_CLICKS_CTE + """
SELECT user_id, advert_id, province, city, epoch_s, make_timestamp(epoch_s * 1000000) AS ts
FROM r WHERE k <= 100
"""

# Reference SQL: every click tagged passed, blacklisted or dropped.
SPLIT_OUTPUTS_SQL = _RANKED_CLICKS_CTE + """
SELECT user_id, advert_id, day, epoch_s,
       CASE WHEN k <= 100 THEN 'passed' WHEN k = 101 THEN 'blacklisted' ELSE 'dropped' END AS tag
FROM r
"""

# Reference SQL: passed clicks per province and 1-hour window sliding by 5 s.
AD_CLICK_PROVINCE_SQL = _RANKED_CLICKS_CTE + """
, w AS (
  SELECT province, unnest(range(epoch_s - epoch_s % 5 + 5, epoch_s - epoch_s % 5 + 3605, 5)) AS e
  FROM r WHERE k <= 100 AND province IS NOT NULL
)
SELECT province, make_timestamp((e - 3600) * 1000000) AS window_start,
       make_timestamp(e * 1000000) AS window_end, count(*) AS count
FROM w GROUP BY province, e
"""

# Reference SQL: clicks stamped below the largest earlier stored click time.
WATERMARK_ASCENDING_SQL = """
WITH s AS (
  SELECT user_id, advert_id, epoch_s,
         max(epoch_s) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM ad_clicks WHERE epoch_s IS NOT NULL
)
SELECT user_id, advert_id, epoch_s, m AS max_seen_s, m - epoch_s AS behind_s
FROM s WHERE epoch_s < m
"""


def province_click_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and province: clicks, clicks removed by the daily cap, and the province's share of passed clicks."""
    return ads.province_click_share(ads.tag_clicks(_clicks(spark, data_dir)))


# Reference SQL: hourly click share per province after the daily cap.
PROVINCE_CLICK_SHARE_SQL = _RANKED_CLICKS_CTE + """
, per_hour AS (
  SELECT epoch_s - epoch_s % 3600 AS ws, province, count(*) AS clicks,
         count(*) FILTER (WHERE k <= 100) AS passed
  FROM r WHERE province IS NOT NULL GROUP BY 1, 2
)
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       province, clicks, passed, clicks - passed AS capped,
       CASE WHEN sum(passed) OVER (PARTITION BY ws) > 0
            THEN round(passed / sum(passed) OVER (PARTITION BY ws), 6) END AS passed_share,
       round((clicks - passed) / clicks, 6) AS capped_rate
FROM per_hour
"""
