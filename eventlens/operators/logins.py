"""Login-failure detectors.

Per user, attempts are ordered by time, ties by stored order. A failure is
``event_type`` exactly ``fail``; anything else -- a success, a case variant,
NULL -- is not a failure and ends a run of failures. Times are whole epoch
seconds and "under 2 s" compares their difference.

All detectors look back along a user's attempts through the bucketed scans
of ``eventlens.operators.scans``, so an account under attack (a large share
of all rows) is still processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scans import materialize, previous_rows, running_aggregate
from eventlens.operators.spans import fold_spans

FAIL = "fail"
ORDER = ("epoch_s", "src_file", "src_row")


def _attempts(logins: DataFrame) -> DataFrame:
    return logins.where(F.col("user_id").isNotNull() & F.col("epoch_s").isNotNull()).withColumn(
        "is_fail", F.coalesce(F.col("event_type") == FAIL, F.lit(False))
    )


def _alert_cols(first: Column, last: Column) -> list[Column]:
    return [
        F.col("user_id"),
        F.timestamp_seconds(first).alias("first_fail_ts"),
        F.timestamp_seconds(last).alias("last_fail_ts"),
    ]


def fail_pairs(logins: DataFrame, *, gap_s: int = 2, order: Sequence[str] = ORDER) -> DataFrame:
    """A failure whose previous attempt is a failure under ``gap_s`` earlier.

    Returns ``user_id, first_fail_ts, last_fail_ts`` (a multiset: identical
    alerts can occur). Three quick failures give two alerts.
    """
    return fail_streaks(logins, n=2, gap_s=gap_s, order=order)


def fail_streaks(logins: DataFrame, *, n: int = 3, gap_s: int = 2, order: Sequence[str] = ORDER) -> DataFrame:
    """A failure that, with the ``n - 1`` attempts before it, makes ``n`` failures under ``gap_s``.

    Returns ``user_id, first_fail_ts, last_fail_ts`` with the first of the
    ``n`` failures and the alerting one.
    """
    attempts = _attempts(logins)
    prev = previous_rows(attempts, ["user_id"], list(order), ["is_fail", "epoch_s"], "_prev", k=n - 1)
    first = F.col("_prev")[0]
    all_fail = F.aggregate("_prev", F.lit(True), lambda acc, x: acc & x["is_fail"])
    hit = (
        F.col("is_fail")
        & (F.size("_prev") == n - 1)
        & all_fail
        & (F.col("epoch_s") - first["epoch_s"] < gap_s)
    )
    return prev.where(hit).select(*_alert_cols(first["epoch_s"], F.col("epoch_s")))


def _runs(attempts: DataFrame, is_stop: Column, order: Sequence[str]) -> DataFrame:
    """Number each user's runs: ``run_id`` counts stop events strictly before a row.

    The result is materialized: every detector reads it more than once.
    """
    return materialize(
        running_aggregate(
            attempts.withColumn("_stop", is_stop.cast("long")),
            ["user_id"],
            list(order),
            "_stop",
            "run_id",
            how="sum",
            inclusive=False,
        ).drop("_stop")
    )


def fail_pairs_sticky(logins: DataFrame, *, gap_s: int = 2, order: Sequence[str] = ORDER) -> DataFrame:
    """Pair alerts where each failure is compared with the run's stuck anchor.

    Within a run of failures, failure k (k >= 2) alerts, paired with failure
    k - 1, only if every gap between consecutive failures of the run up to k
    is under ``gap_s``: after one slow gap the run gives no more alerts.
    """
    attempts = _attempts(logins).select("user_id", "is_fail", *order)
    prev = previous_rows(attempts, ["user_id"], list(order), ["is_fail", "epoch_s"], "_prev", k=1)
    last = F.try_element_at("_prev", F.lit(-1))
    prev = materialize(
        prev.select(
            "user_id",
            "is_fail",
            *order,
            F.coalesce(last["is_fail"], F.lit(False)).alias("_pfail"),
            last["epoch_s"].alias("_pts"),
        )
    )
    chained = F.col("is_fail") & F.col("_pfail")
    slow = chained & (F.col("epoch_s") - F.col("_pts") >= gap_s)
    runs = _runs(prev, ~F.col("is_fail"), order).withColumn("_slow", slow).withColumn("_chained", chained)
    # Stored order of the first slow gap in each run; failures after it never alert.
    first_slow = (
        runs.where("_slow")
        .groupBy("user_id", "run_id")
        .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_cut"))
    )
    pos = F.struct(*[F.col(c) for c in order])
    alerts = runs.where("_chained").join(first_slow, on=["user_id", "run_id"], how="left")
    return alerts.where(F.col("_cut").isNull() | (pos < F.col("_cut"))).select(
        *_alert_cols(F.col("_pts"), F.col("epoch_s"))
    )


def account_takeovers(logins: DataFrame, *, gap_s: int = 2, order: Sequence[str] = ORDER) -> DataFrame:
    """Logins that succeeded from a new address right after a run of quick failures.

    A run holds the failures between two other attempts. It is quick if two of
    its neighbouring failures lie under ``gap_s`` apart. The success that ends a
    quick run is returned if the user never succeeded from its address before; an
    unknown address (NULL) is always new. Exact repeats are attempts of their own.

    Returns ``user_id, success_ts, ip, failures, first_fail_ts, last_fail_ts``.
    """
    attempts = _attempts(logins).select("user_id", "ip", "event_type", "is_fail", *order)
    last = F.try_element_at("_prev", F.lit(-1))
    quick = F.col("is_fail") & last["is_fail"] & (F.col("epoch_s") - last["epoch_s"] < gap_s)
    before = previous_rows(attempts, ["user_id"], list(order), ["is_fail", "epoch_s"], "_prev")
    runs = _runs(materialize(before.withColumn("quick", F.coalesce(quick, F.lit(False))).drop("_prev")), ~F.col("is_fail"), order)
    success = F.col("event_type") == "success"
    at = F.struct(*order)
    # The attempt that ends a run carries the run's number, so one aggregate meets both.
    ended = (
        runs.groupBy("user_id", "run_id")
        .agg(
            F.max("quick").alias("quick"),
            F.count(F.when(F.col("is_fail"), True)).alias("failures"),
            F.min(F.when(F.col("is_fail"), F.col("epoch_s"))).alias("first_s"),
            F.max(F.when(F.col("is_fail"), F.col("epoch_s"))).alias("last_s"),
            F.max(F.when(success, F.struct(at.alias("at"), "ip"))).alias("success"),
        )
        .where("quick AND success IS NOT NULL")
        .select("*", "success.ip", "success.at")
    )
    first_seen = runs.where(success & F.col("ip").isNotNull()).groupBy("user_id", "ip").agg(F.min(at).alias("at"))
    from_new = ended.join(first_seen, ["user_id", "ip", "at"], "left_semi").unionByName(ended.where(F.col("ip").isNull()))
    return from_new.select(
        "user_id",
        F.timestamp_seconds("at.epoch_s").alias("success_ts"),
        "ip",
        "failures",
        F.timestamp_seconds("first_s").alias("first_fail_ts"),
        F.timestamp_seconds("last_s").alias("last_fail_ts"),
    )


# Reference SQL (DuckDB dialect; needs ``file_row_number`` for stored order):
# successes from a new address after a run of failures with two under 2 s apart.
ACCOUNT_TAKEOVERS_SQL = """
WITH a AS (
  SELECT *, coalesce(event_type = 'fail', false) AS fail, row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, file_row_number) AS i
  FROM login_events WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), s AS (
  SELECT *, coalesce((SELECT max(b.i) FROM a b WHERE b.user_id = a.user_id AND b.i < a.i AND NOT b.fail), 0) AS before
  FROM a WHERE event_type = 'success'
)
SELECT s.user_id, make_timestamp(s.epoch_s * 1000000) AS success_ts, s.ip, count(*) AS failures,
       make_timestamp(min(f.epoch_s) * 1000000) AS first_fail_ts, make_timestamp(max(f.epoch_s) * 1000000) AS last_fail_ts
FROM s JOIN a f ON f.user_id = s.user_id AND f.i > s.before AND f.i < s.i
WHERE NOT EXISTS (SELECT 1 FROM a o WHERE o.user_id = s.user_id AND o.event_type = 'success' AND o.ip = s.ip AND o.i < s.i)
  AND EXISTS (SELECT 1 FROM a x JOIN a y ON y.user_id = x.user_id AND y.i = x.i + 1
              WHERE x.user_id = s.user_id AND x.i > s.before AND y.i < s.i AND y.epoch_s - x.epoch_s < 2)
GROUP BY s.user_id, s.i, s.epoch_s, s.ip
"""


def _burst_spans(attempts_with_runs: DataFrame, min_fails: int, span_s: int) -> DataFrame:
    runs = attempts_with_runs
    hits = runs.where("is_fail").groupBy("user_id", "run_id", F.col("epoch_s").alias("sec")).agg(
        F.count(F.lit(1)).alias("n")
    )
    stops = runs.where(~F.col("is_fail")).select("user_id", "run_id", F.col("epoch_s").alias("stop_s"))
    return fold_spans(hits, stops, ["user_id"], span_s, min_hits=min_fails, with_run=True)


def fail_bursts(
    logins: DataFrame, *, min_fails: int = 2, span_s: int = 2, order: Sequence[str] = ORDER
) -> DataFrame:
    """Bursts of at least ``min_fails`` failures within ``span_s`` of the burst's first.

    A failure at t opens ``[t, t + span_s]`` unless it falls in the previous
    burst of its run; a non-failure at or before the end cancels the burst.
    Returns ``user_id, first_fail_ts, last_fail_ts, fail_count``.
    """
    runs = _runs(_attempts(logins).select("user_id", "is_fail", *order), ~F.col("is_fail"), order)
    spans = _burst_spans(runs, min_fails, span_s)
    return spans.select(
        *_alert_cols(F.col("start_s"), F.col("last_s")), F.col("hits").cast("bigint").alias("fail_count")
    )


def burst_sources(
    logins: DataFrame, *, min_fails: int = 2, span_s: int = 2, order: Sequence[str] = ORDER
) -> DataFrame:
    """Client addresses behind alerting login bursts, per UTC day.

    Each failure of an alerting burst (rule of ``fail_bursts``) is tied to
    its burst: the latest burst of the same run starting at or before it,
    if the failure lies within that burst's span. That as-of lookup is a
    running maximum per (user, run), so an attacked account with millions of
    failures is still split across tasks. Returns ``day, ip, bursts,
    accounts, failures``: distinct bursts and accounts the address took part
    in, and its failures inside them; the day is the burst start's UTC date.
    """
    runs = _runs(_attempts(logins).select("user_id", "ip", "is_fail", *order), ~F.col("is_fail"), order)
    spans = materialize(_burst_spans(runs, min_fails, span_s))
    # Burst starts are marks sorted before the failures of the same second.
    fails = runs.where("is_fail").select(
        "user_id", "run_id", "epoch_s", "ip", F.lit(1).alias("_o"), F.lit(None).cast("long").alias("_start")
    )
    marks = spans.select(
        "user_id",
        "run_id",
        F.col("start_s").alias("epoch_s"),
        F.lit(None).cast("string").alias("ip"),
        F.lit(0).alias("_o"),
        F.col("start_s").alias("_start"),
    )
    tagged = running_aggregate(
        fails.unionByName(marks), ["user_id", "run_id"], ["epoch_s", "_o"], "_start", "_burst", how="max"
    )
    members = (
        tagged.where(F.col("_o") == 1)
        .join(spans.select("user_id", "run_id", F.col("start_s").alias("_burst"), "end_s"), ["user_id", "run_id", "_burst"])
        .where(F.col("epoch_s") <= F.col("end_s"))
    )
    return members.groupBy(F.to_date(F.timestamp_seconds("_burst")).alias("day"), "ip").agg(
        F.count_distinct("user_id", "_burst").alias("bursts"),
        F.count_distinct("user_id").alias("accounts"),
        F.count(F.lit(1)).alias("failures"),
    )
