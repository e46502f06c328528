"""Landed CSV feeds: ingest jobs and the jobs that run straight from files.

The ``*_from_files`` jobs are the classic jobs as first deployed: they parse
the day's landed files by the feed's fixed schema, set bad lines aside, and
run the job over the loaded rows. Stored order there is file name, then line
number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import logins, orders, traffic
from eventlens.operators.ads import DEFAULT_CAP, UTC8
from eventlens.operators.scans import materialize
from eventlens.operators.sensors import HOLD_S, temperature_alerts
from eventlens.plans.ads import ad_click_outputs
from eventlens.plans.common import fail_if_rejected, feed, output_for, prepare, write_and_read
from eventlens.plans.orders import write_by_status
from eventlens.sources.landed import INGEST_RULES, feed_lines, parse_feed_lines, rejected_lines
from eventlens.sources.sinks import write_table
from eventlens.sources.tables import read_feed


def _landed(spark: SparkSession, input_path: str) -> DataFrame:
    return read_feed(spark, input_path, "landed_lines")


def parse_landed(spark: SparkSession, input_path: str, feed_name: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of one landed feed."""
    return parse_feed_lines(feed_lines(_landed(spark, input_path), feed_name), feed_name)


def run_ingest_feed(spark: SparkSession, input_path: str, output: str, feed_name: str, *, strict: bool = False) -> DataFrame:
    """Load one landed feed: typed rows to ``output/<feed>``, bad lines to ``output/rejects``."""
    prepare(spark)
    typed, rejects = parse_landed(spark, input_path, feed_name)
    if strict:
        fail_if_rejected(rejects, feed_name)
    write_table(rejects, f"{output}/rejects")
    return write_and_read(spark, typed, f"{output}/{feed_name}")


def run_landing_ingest_job(spark: SparkSession, input_path: str, output: str, *, strict: bool = False) -> DataFrame:
    """Load all five landed feeds into typed tables plus one rejects table.

    Returns lines per (feed, outcome) with outcome ``loaded`` or ``rejected``.
    """
    prepare(spark)
    landed = _landed(spark, input_path)
    all_rejects = rejected_lines(landed)
    if strict:
        fail_if_rejected(all_rejects, "landed feeds")
    report = []
    for name in INGEST_RULES:
        write_table(parse_feed_lines(feed_lines(landed, name), name)[0], f"{output}/{name}")
        report.append(
            spark.read.parquet(f"{output}/{name}").agg(F.count(F.lit(1)).alias("lines")).select(
                F.lit(name).alias("feed"), F.lit("loaded").alias("outcome"), "lines"
            )
        )
    write_table(all_rejects, f"{output}/rejects")
    written = spark.read.parquet(f"{output}/rejects")
    rejected = written.groupBy("feed").agg(F.count(F.lit(1)).alias("lines")).select(
        "feed", F.lit("rejected").alias("outcome"), "lines"
    )
    result = rejected
    for part in report:
        result = result.unionByName(part)
    return result.where(F.col("lines") > 0)


def _ingest(spark: SparkSession, data_dir: str, feed_name: str, job: str) -> DataFrame:
    return run_ingest_feed(spark, feed(data_dir, "landed_lines"), output_for(spark, job, None), feed_name)


def ingest_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed behaviour lines of a data folder; bad lines go to a rejects table."""
    return _ingest(spark, data_dir, "user_behavior", "ingest_user_behavior")


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed ad-click lines of a data folder; bad lines go to a rejects table."""
    return _ingest(spark, data_dir, "ad_clicks", "ingest_ad_clicks")


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed login lines of a data folder; bad lines go to a rejects table."""
    return _ingest(spark, data_dir, "logins", "ingest_logins")


def ingest_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed order lines of a data folder, fields trimmed; bad lines go to a rejects table."""
    return _ingest(spark, data_dir, "order_events", "ingest_order_events")


def ingest_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed sensor lines of a data folder, fields trimmed; bad lines go to a rejects table."""
    return _ingest(spark, data_dir, "sensor_readings", "ingest_sensor_readings")


def landing_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all five landed feeds of a data folder and count loaded and rejected lines."""
    return run_landing_ingest_job(spark, feed(data_dir, "landed_lines"), output_for(spark, "landing_ingest_job", None))


def _ordered(typed: DataFrame) -> DataFrame:
    """Stored order of landed rows: file name, then line number."""
    return typed.withColumnRenamed("file_name", "src_file").withColumnRenamed("line_no", "src_row")


def _from_files(spark: SparkSession, input_path: str, output: str, feed_name: str) -> DataFrame:
    """Parsed rows of one feed in stored order; rejected lines go to ``output/rejects``.

    Jobs that scan the rows more than once materialize them.
    """
    prepare(spark)
    typed, rejects = parse_landed(spark, input_path, feed_name)
    write_table(rejects, f"{output}/rejects")
    return _ordered(typed)


def run_page_view_from_files(spark: SparkSession, input_path: str, output: str, *, size: int = 3600) -> DataFrame:
    """Page views per window of ``size`` seconds straight from landed behaviour lines (rejects set aside)."""
    rows = _from_files(spark, input_path, output, "user_behavior")
    return write_and_read(spark, traffic.page_views_hourly(rows, size), f"{output}/hourly")


def run_unique_visitor_from_files(spark: SparkSession, input_path: str, output: str, *, size: int = 3600) -> DataFrame:
    """Exact distinct viewers per window of ``size`` seconds straight from landed behaviour lines."""
    rows = _from_files(spark, input_path, output, "user_behavior")
    return write_and_read(spark, traffic.unique_visitors_hourly(rows, size), f"{output}/hourly")


def run_ad_click_from_files(
    spark: SparkSession, input_path: str, output: str, *, cap: int = DEFAULT_CAP, reset_offset_s: int = UTC8
) -> DataFrame:
    """Click cap, blacklist and province counts straight from landed click lines."""
    rows = materialize(_from_files(spark, input_path, output, "ad_clicks"))
    counts, blacklist = ad_click_outputs(rows, cap=cap, reset_offset_s=reset_offset_s)
    write_table(blacklist, f"{output}/blacklist")
    return write_and_read(spark, counts, f"{output}/province_counts")


def run_login_failure_from_files(spark: SparkSession, input_path: str, output: str, *, gap_s: int = 2) -> DataFrame:
    """Alerts on consecutive failures under ``gap_s`` apart straight from landed login lines."""
    rows = materialize(_from_files(spark, input_path, output, "logins"))
    return write_and_read(spark, logins.fail_pairs(rows, gap_s=gap_s), f"{output}/alerts")


def run_order_pattern_from_files(
    spark: SparkSession, input_path: str, output: str, *, timeout_s: int = orders.TIMEOUT_S
) -> DataFrame:
    """Creates matched to a pay within ``timeout_s`` straight from landed order lines, paid and timed-out rows labelled."""
    rows = materialize(_from_files(spark, input_path, output, "order_events"))
    return write_by_status(spark, orders.creates_followed_by_pay(rows, timeout_s=timeout_s), output)


def run_order_state_from_files(
    spark: SparkSession, input_path: str, output: str, *, timeout_s: int = orders.TIMEOUT_S, grace_s: int | None = None
) -> DataFrame:
    """Order reconciliation straight from landed order lines, each status labelled."""
    rows = _from_files(spark, input_path, output, "order_events")
    return write_by_status(spark, orders.reconcile_orders(rows, timeout_s=timeout_s, grace_s=grace_s), output)


def run_temperature_alert_from_files(spark: SparkSession, input_path: str, output: str, *, hold_s: int = HOLD_S) -> DataFrame:
    """Alerts on rises not undone within ``hold_s`` straight from landed sensor lines."""
    rows = materialize(_from_files(spark, input_path, output, "sensor_readings"))
    return write_and_read(spark, temperature_alerts(rows, hold_s=hold_s), f"{output}/alerts")


def page_view_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly page views from the landed lines of a data folder."""
    return run_page_view_from_files(spark, feed(data_dir, "landed_lines"), output_for(spark, "page_view_from_files", None))


def unique_visitor_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hourly distinct viewers from the landed lines of a data folder."""
    return run_unique_visitor_from_files(spark, feed(data_dir, "landed_lines"), output_for(spark, "unique_visitor_from_files", None))


def ad_click_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-click job from the landed lines of a data folder."""
    return run_ad_click_from_files(spark, feed(data_dir, "landed_lines"), output_for(spark, "ad_click_from_files", None))


def login_failure_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-failure alerts from the landed lines of a data folder."""
    return run_login_failure_from_files(spark, feed(data_dir, "landed_lines"), output_for(spark, "login_failure_from_files", None))


def order_pattern_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-then-pay matching from the landed lines of a data folder."""
    return run_order_pattern_from_files(spark, feed(data_dir, "landed_lines"), output_for(spark, "order_pattern_from_files", None))


def order_state_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order reconciliation from the landed lines of a data folder."""
    return run_order_state_from_files(spark, feed(data_dir, "landed_lines"), output_for(spark, "order_state_from_files", None))


def temperature_alert_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-temperature alerts from the landed lines of a data folder."""
    return run_temperature_alert_from_files(spark, feed(data_dir, "landed_lines"), output_for(spark, "temperature_alert_from_files", None))
