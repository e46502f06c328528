"""Jobs on what visitors do over time: visits, retention, open carts and joint purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import baskets, visitors
from eventlens.plans.common import feed, output_for, prepare, write_and_read
from eventlens.sources.tables import read_feed


def run_visitor_sessions_job(
    spark: SparkSession, input_path: str, output: str, *, gap_s: int = visitors.SESSION_GAP_S
) -> DataFrame:
    """Visits separated by more than ``gap_s`` seconds without an event, to ``output/sessions``."""
    prepare(spark)
    events = read_feed(spark, input_path, "user_behavior")
    return write_and_read(spark, visitors.visitor_sessions(events, gap_s=gap_s), f"{output}/sessions")


def run_visitor_retention_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Returning visitors per first day and later day, to ``output/retention``."""
    prepare(spark)
    events = read_feed(spark, input_path, "user_behavior")
    return write_and_read(spark, visitors.visitor_retention(events), f"{output}/retention")


def run_unbought_carts_job(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Items in a visitor's cart that were not bought since, to ``output/carts``."""
    prepare(spark)
    events = read_feed(spark, input_path, "user_behavior")
    return write_and_read(spark, visitors.unbought_carts(events), f"{output}/carts")


def run_bought_together_job(spark: SparkSession, input_path: str, output: str, *, top_n: int = 10) -> DataFrame:
    """The ``top_n`` items that most buyers of an item bought too, to ``output/ranked``."""
    prepare(spark)
    events = read_feed(spark, input_path, "user_behavior")
    return write_and_read(spark, baskets.bought_together(events, top_n=top_n), f"{output}/ranked")


def visitor_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's visits, 30 minutes without an event apart, for a data folder."""
    return run_visitor_sessions_job(spark, feed(data_dir, "user_behavior"), output_for(spark, "visitor_sessions_job", None))


def visitor_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many visitors first seen on a day come back on each later day, for a data folder."""
    return run_visitor_retention_job(spark, feed(data_dir, "user_behavior"), output_for(spark, "visitor_retention_job", None))


def unbought_carts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items left in carts, for reminders, for a data folder."""
    return run_unbought_carts_job(spark, feed(data_dir, "user_behavior"), output_for(spark, "unbought_carts_job", None))


def bought_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten items per item that the same visitors buy most often, for a data folder."""
    return run_bought_together_job(spark, feed(data_dir, "user_behavior"), output_for(spark, "bought_together_job", None))
