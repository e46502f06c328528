"""Rising-temperature alerts.

Per sensor, readings are ordered by time, ties by stored order. A reading is
a rise when strictly above the previous reading, a fall when strictly below,
else neither (the first reading is neither). Runs end at falls; rises open
hold periods through the shared span fold, and a hold that no fall cuts
short raises an alert at ``rise + hold``. A climb longer than the hold alerts
repeatedly; the end of input does not cancel a pending alert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import trim_blanks
from eventlens.operators.scans import materialize, previous_rows, running_aggregate
from eventlens.operators.spans import fold_spans

HOLD_S = 1
ORDER = ("epoch_s", "src_file", "src_row")


def readings(raw: DataFrame) -> DataFrame:
    """Readings with a time and a temperature; ``sensor_id`` trimmed."""
    return raw.where(F.col("epoch_s").isNotNull() & F.col("temperature").isNotNull()).withColumn(
        "sensor_id", trim_blanks(F.col("sensor_id"))
    ).where(F.col("sensor_id").isNotNull())


def _runs(raw: DataFrame, order: Sequence[str]) -> DataFrame:
    """Readings with rise and fall flags and ``run_id`` (falls strictly before), materialized."""
    r = readings(raw).select("sensor_id", "temperature", *order)
    prev = previous_rows(r, ["sensor_id"], list(order), ["temperature"], "_prev", k=1)
    before = F.try_element_at("_prev", F.lit(-1))["temperature"]
    flags = materialize(
        prev.select(
            "sensor_id",
            "temperature",
            *order,
            F.coalesce(F.col("temperature") > before, F.lit(False)).alias("_rise"),
            F.coalesce(F.col("temperature") < before, F.lit(False)).alias("_fall"),
        )
    )
    return materialize(
        running_aggregate(
            flags.withColumn("_stop", F.col("_fall").cast("long")),
            ["sensor_id"],
            list(order),
            "_stop",
            "run_id",
            how="sum",
            inclusive=False,
        ).select("sensor_id", "run_id", "temperature", *order, "_rise", "_fall")
    )


def _spans(runs: DataFrame, hold_s: int) -> DataFrame:
    hits = runs.where("_rise").groupBy("sensor_id", "run_id", F.col("epoch_s").alias("sec")).agg(
        F.count(F.lit(1)).alias("n")
    )
    stops = runs.where("_fall").select("sensor_id", "run_id", F.col("epoch_s").alias("stop_s"))
    return fold_spans(hits, stops, ["sensor_id"], hold_s, with_run=True)


def temperature_alerts(raw: DataFrame, *, hold_s: int = HOLD_S, order: Sequence[str] = ORDER) -> DataFrame:
    """``sensor_id, rise_ts, alert_ts`` for every rise not undone within ``hold_s``."""
    spans = _spans(_runs(raw, order), hold_s)
    return spans.select(
        "sensor_id",
        F.timestamp_seconds("start_s").alias("rise_ts"),
        F.timestamp_seconds("end_s").alias("alert_ts"),
    )


def climb_episodes(raw: DataFrame, *, hold_s: int = HOLD_S, order: Sequence[str] = ORDER) -> DataFrame:
    """Per sensor, the maximal runs of readings that end at a fall (or at the end of input).

    A run is what the alert rule works on: it starts after a fall and ends
    with the next fall, which belongs to it. Returns ``sensor_id, start_ts,
    end_ts, readings, rises, start_temperature, peak_temperature,
    ended_by_fall, alerts`` -- ``alerts`` being the rule's alerts raised in
    the run. Everything is a per-(sensor, run) aggregate over the run ids of
    the alert rule, so a long climb is never gathered in one place.
    """
    runs = _runs(raw, order)
    position = F.struct(*[F.col(c) for c in order])
    episodes = runs.groupBy("sensor_id", "run_id").agg(
        F.timestamp_seconds(F.min("epoch_s")).alias("start_ts"),
        F.timestamp_seconds(F.max("epoch_s")).alias("end_ts"),
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.col("_rise").cast("long")).alias("rises"),
        F.min_by("temperature", position).alias("start_temperature"),
        F.max("temperature").alias("peak_temperature"),
        F.max(F.col("_fall")).alias("ended_by_fall"),
    )
    alerts = _spans(runs, hold_s).groupBy("sensor_id", "run_id").agg(F.count(F.lit(1)).alias("alerts"))
    return (
        episodes.join(alerts, on=["sensor_id", "run_id"], how="left")
        .select(
            "sensor_id",
            "start_ts",
            "end_ts",
            "readings",
            "rises",
            "start_temperature",
            "peak_temperature",
            "ended_by_fall",
            F.coalesce(F.col("alerts"), F.lit(0)).alias("alerts"),
        )
    )
