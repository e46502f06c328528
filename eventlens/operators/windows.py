"""Tumbling and sliding event-time window counts.

Windows are half-open ``[start, start + size)`` with ``start`` a multiple of
the slide since the epoch; a key with no event in a window gives no row.
All arithmetic is on integer epochs (seconds or milliseconds), so results
are exact.

Sliding windows with a large overlap (1 day sliding by 5 s puts each event in
17,280 windows) are not expanded per event. Events are counted once per pane
(one slide long); each pane adds its count at its end and removes it one
window later, and a running sum of these changes per key gives the count of
every window end, as maximal runs of ends with the same count. The runs are
a compact, exact result; expanding them gives one row per window. Work and
state grow with the number of distinct (key, pane) pairs, not with
events x overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import epoch_floor


def _to_ts(epoch: Column, unit: str) -> Column:
    return F.timestamp_seconds(epoch) if unit == "s" else F.timestamp_millis(epoch)


def tumbling_counts(
    df: DataFrame, keys: Sequence[str], epoch: str, size: int, *, unit: str = "s", out: str = "count"
) -> DataFrame:
    """Rows per key and tumbling window: ``keys, window_start, window_end, out``."""
    start = epoch_floor(F.col(epoch), size)
    counted = df.where(F.col(epoch).isNotNull()).groupBy(*keys, start.alias("_ws")).agg(F.count(F.lit(1)).alias(out))
    return counted.select(
        *keys,
        _to_ts(F.col("_ws"), unit).alias("window_start"),
        _to_ts(F.col("_ws") + F.lit(size), unit).alias("window_end"),
        out,
    )


def sliding_count_runs(
    df: DataFrame, keys: Sequence[str], epoch: str, size: int, slide: int
) -> DataFrame:
    """Maximal runs of window ends with equal counts, per key.

    Returns ``keys, first_end, last_end, count`` with ends as epochs; every
    end from ``first_end`` to ``last_end`` (step ``slide``) has ``count``
    events in ``[end - size, end)``. Adjacent runs of a key differ in count
    or are separated by ends with no events.
    """
    if size % slide:
        raise ValueError("window size must be a multiple of the slide")
    t = F.col(epoch)
    panes = (
        df.where(t.isNotNull())
        .groupBy(*keys, (epoch_floor(t, slide) + F.lit(slide)).alias("_pane"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # Each pane adds its count at its end and removes it one window later.
    changes = panes.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.col("_pane").alias("at"), F.col("_n").alias("d")),
                F.struct((F.col("_pane") + F.lit(size)).alias("at"), (-F.col("_n")).alias("d")),
            )
        ).alias("_c"),
    ).select(*keys, F.col("_c.at").alias("_at"), F.col("_c.d").alias("_d"))
    # All per-key windows share one partitioning: a single shuffle by key.
    by_key = Window.partitionBy(*keys).orderBy("_at")
    level = changes.select(
        *keys,
        "_at",
        # RANGE frame: changes at the same instant are summed together.
        F.sum("_d").over(by_key.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("count"),
        F.lead("_at").over(by_key).alias("_next_row"),
    )
    instants = level.where(F.col("_next_row").isNull() | (F.col("_next_row") != F.col("_at")))
    starts = instants.withColumn("_prev", F.lag("count").over(by_key)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("count"))
    )
    runs = starts.select(*keys, "_at", "count", F.lead("_at").over(by_key).alias("_next"))
    return runs.where(F.col("count") > 0).select(
        *keys,
        F.col("_at").alias("first_end"),
        (F.col("_next") - F.lit(slide)).alias("last_end"),
        "count",
    )


def expand_runs(runs: DataFrame, keys: Sequence[str], size: int, slide: int, *, unit: str = "s") -> DataFrame:
    """One row per window from ``sliding_count_runs``: ``keys, window_start, window_end, count``."""
    ends = runs.select(
        *keys, F.explode(F.sequence("first_end", "last_end", F.lit(slide).cast("bigint"))).alias("_end"), "count"
    )
    return ends.select(
        *keys,
        _to_ts(F.col("_end") - F.lit(size), unit).alias("window_start"),
        _to_ts(F.col("_end"), unit).alias("window_end"),
        "count",
    )


def sliding_counts(
    df: DataFrame, keys: Sequence[str], epoch: str, size: int, slide: int, *, unit: str = "s"
) -> DataFrame:
    """Rows per key and sliding window: ``keys, window_start, window_end, count``."""
    return expand_runs(sliding_count_runs(df, keys, epoch, size, slide), keys, size, slide, unit=unit)


def runs_as_timestamps(runs: DataFrame, keys: Sequence[str], *, unit: str = "s") -> DataFrame:
    """``sliding_count_runs`` with window ends as timestamps."""
    return runs.select(
        *keys,
        _to_ts(F.col("first_end"), unit).alias("first_window_end"),
        _to_ts(F.col("last_end"), unit).alias("last_window_end"),
        "count",
    )
