"""Temperature job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators.sensors import HOLD_S, climb_episodes, temperature_alerts
from eventlens.plans.common import feed, output_for, prepare, write_and_read
from eventlens.sources.tables import read_feed


def run_temperature_alert_job(spark: SparkSession, input_path: str, output: str, *, hold_s: int = HOLD_S) -> DataFrame:
    """Rises not undone within ``hold_s``, written to ``output/alerts``."""
    prepare(spark)
    readings = read_feed(spark, input_path, "sensor_readings", stored_order=True)
    return write_and_read(spark, temperature_alerts(readings, hold_s=hold_s), f"{output}/alerts")


def temperature_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rising-temperature alerts for a data folder, written as an alert table."""
    return run_temperature_alert_job(spark, feed(data_dir, "sensor_readings"), output_for(spark, "temperature_alert_job", None))


def sensor_climb_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor, each run of readings between falls, its climb and the alerts it raised."""
    prepare(spark)
    return climb_episodes(read_feed(spark, feed(data_dir, "sensor_readings"), "sensor_readings", stored_order=True))
