"""Login-failure jobs and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import logins
from eventlens.operators.lateness import late_rows
from eventlens.operators.windows import sliding_counts as keyed_sliding_counts
from eventlens.plans.common import feed, output_for, prepare, write_and_read
from eventlens.sources.tables import read_feed


def run_login_failure_job(spark: SparkSession, input_path: str, output: str, *, gap_s: int = 2) -> DataFrame:
    """Two consecutive failures of one account under ``gap_s`` apart, to ``output/alerts``."""
    prepare(spark)
    events = read_feed(spark, input_path, "login_events", stored_order=True)
    return write_and_read(spark, logins.fail_pairs(events, gap_s=gap_s), f"{output}/alerts")


def login_failure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-failure alerts for a data folder, written as an alert table."""
    return run_login_failure_job(spark, feed(data_dir, "login_events"), output_for(spark, "login_failure_job", None))


def run_account_takeover_job(spark: SparkSession, input_path: str, output: str, *, gap_s: int = 2) -> DataFrame:
    """Successes from a new address after quick failures (two under ``gap_s`` apart), to ``output/suspects``."""
    prepare(spark)
    events = read_feed(spark, input_path, "login_events", stored_order=True)
    return write_and_read(spark, logins.account_takeovers(events, gap_s=gap_s), f"{output}/suspects")


def account_takeover_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins that look like a successful attack, for a data folder."""
    return run_account_takeover_job(spark, feed(data_dir, "login_events"), output_for(spark, "account_takeover_job", None))


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_feed(spark, feed(data_dir, "login_events"), "login_events", stored_order=True)


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of at least two failures within 2 s of the burst's first, with no other attempt in between."""
    return logins.fail_bursts(_logins(spark, data_dir))


def login_fail_pairs_sticky(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair alerts where each failure is compared with the run's stuck anchor."""
    return logins.fail_pairs_sticky(_logins(spark, data_dir))


def login_fail_n_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts when an account's last three attempts are failures spanning under 2 s."""
    return logins.fail_streaks(_logins(spark, data_dir), n=3)


def sliding_counts(spark: SparkSession, data_dir: str, *, size: int = 3600, slide: int = 5) -> DataFrame:
    """Login attempts per event type (verbatim) over 1-hour windows sliding by 5 s."""
    events = _logins(spark, data_dir).select("event_type", "epoch_s")
    return keyed_sliding_counts(events, ["event_type"], "epoch_s", size, slide)


def watermark_bounded(spark: SparkSession, data_dir: str, *, delay_s: int = 3) -> DataFrame:
    """Login events behind a bounded-disorder watermark of ``delay_s``."""
    late = late_rows(_logins(spark, data_dir), "epoch_s", delay_s)
    return late.select(
        "user_id",
        "event_type",
        "epoch_s",
        F.col("watermark").alias("watermark_s"),
        (F.col("watermark") - F.col("epoch_s")).alias("behind_s"),
    )


# Reference SQL (DuckDB dialect; needs ``file_row_number`` for stored order):
# each attempt with the two attempts before it of the same user.
_ATTEMPTS_CTE = """
WITH a AS (
  SELECT user_id, epoch_s, coalesce(event_type = 'fail', false) AS f,
         lag(coalesce(event_type = 'fail', false), 1) OVER w AS f1,
         lag(epoch_s, 1) OVER w AS t1,
         lag(coalesce(event_type = 'fail', false), 2) OVER w AS f2,
         lag(epoch_s, 2) OVER w AS t2
  FROM login_events
  WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, file_row_number)
)
"""

# Reference SQL: two consecutive failures under 2 s apart.
LOGIN_FAIL_PAIRS_SQL = _ATTEMPTS_CTE + """
SELECT user_id, make_timestamp(t1 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts
FROM a WHERE f AND f1 AND epoch_s - t1 < 2
"""

# Reference SQL: three consecutive failures spanning under 2 s.
LOGIN_FAIL_STREAKS_SQL = _ATTEMPTS_CTE + """
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts
FROM a WHERE f AND f1 AND f2 AND epoch_s - t2 < 2
"""

# Reference SQL: pair alerts under the stuck-anchor rule.
LOGIN_FAIL_PAIRS_STICKY_SQL = """
WITH a AS (
  SELECT user_id, epoch_s, file_row_number AS rn, coalesce(event_type = 'fail', false) AS f,
         lag(coalesce(event_type = 'fail', false), 1, false) OVER w AS f1,
         lag(epoch_s, 1) OVER w AS t1,
         sum(CASE WHEN coalesce(event_type = 'fail', false) THEN 0 ELSE 1 END) OVER w AS run
  FROM login_events
  WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY epoch_s, file_row_number)
), b AS (
  SELECT *, f AND f1 AND epoch_s - t1 >= 2 AS slow FROM a
), c AS (
  SELECT *, sum(CASE WHEN slow THEN 1 ELSE 0 END) OVER (
           PARTITION BY user_id, run ORDER BY epoch_s, rn) AS slow_so_far
  FROM b
)
SELECT user_id, make_timestamp(t1 * 1000000) AS first_fail_ts, make_timestamp(epoch_s * 1000000) AS last_fail_ts
FROM c WHERE f AND f1 AND slow_so_far = 0
"""

# Reference SQL: login attempts per event type and 1-hour window sliding by 5 s.
LOGIN_SLIDING_COUNTS_SQL = """
WITH w AS (
  SELECT event_type, unnest(range(epoch_s - epoch_s % 5 + 5, epoch_s - epoch_s % 5 + 3605, 5)) AS e
  FROM login_events WHERE epoch_s IS NOT NULL
)
SELECT event_type, make_timestamp((e - 3600) * 1000000) AS window_start,
       make_timestamp(e * 1000000) AS window_end, count(*) AS count
FROM w GROUP BY event_type, e
"""

# Reference SQL: login events behind a 3-second bounded-disorder watermark.
WATERMARK_BOUNDED_SQL = """
WITH s AS (
  SELECT user_id, event_type, epoch_s,
         max(epoch_s) OVER (ORDER BY file_row_number ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3 AS wm
  FROM login_events WHERE epoch_s IS NOT NULL
)
SELECT user_id, event_type, epoch_s, wm AS watermark_s, wm - epoch_s AS behind_s
FROM s WHERE epoch_s < wm
"""


def login_attack_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client addresses behind login-failure bursts, per UTC day."""
    return logins.burst_sources(_logins(spark, data_dir))
