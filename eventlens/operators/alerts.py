"""One daily view over all detectors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def daily_alert_counts(alerts: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Alerts per UTC day and kind: ``day, kind, alerts``.

    ``alerts`` maps a kind to (alert rows, the timestamp column that dates
    them). Identical alerts are counted separately.
    """
    parts = [df.select(F.to_date(ts).alias("day"), F.lit(kind).alias("kind")) for kind, (df, ts) in alerts.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("day", "kind").agg(F.count(F.lit(1)).alias("alerts"))
