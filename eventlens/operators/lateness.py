"""Lateness checks against event-time watermarks, in stored order.

Before each row, an ascending-time watermark is the largest event time of
all rows stored earlier, minus 1 ms; a bounded-disorder watermark subtracts
the allowed delay instead. These operators say which rows an event-time
engine would see as late, and what an hourly count would leave out.

The running maximum over stored order is computed in two levels, so it
runs in parallel: inside each file, per block of ``block_rows`` consecutive
rows stitched by a window over the file's block summaries; across files, by
a window over one summary row per file (files in name order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.scans import running_aggregate

BLOCK_ROWS = 1 << 16


def _max_seen_before(df: DataFrame, epoch: str, block_rows: int) -> DataFrame:
    """Add ``max_seen``: the largest ``epoch`` among rows stored before each row."""
    timed = df.where(F.col(epoch).isNotNull())
    block = F.col("src_row") - F.pmod("src_row", F.lit(block_rows))
    in_file = running_aggregate(
        timed, ["src_file"], ["src_row"], epoch, "_in_file", how="max", bucket=block, inclusive=False
    )
    earlier_files = Window.orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    per_file = timed.groupBy("src_file").agg(F.max(epoch).alias("_file_max")).select(
        "src_file", F.max("_file_max").over(earlier_files).alias("_before_file")
    )
    return in_file.join(per_file, on="src_file", how="left").withColumn(
        "max_seen", F.greatest(F.col("_in_file"), F.col("_before_file"))
    ).drop("_in_file", "_before_file")


def late_rows(df: DataFrame, epoch: str, delay: int, *, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows whose ``epoch`` is below ``max earlier epoch - delay``.

    Adds ``max_seen`` and ``watermark`` (``max_seen - delay``); rows exactly
    at the watermark are on time. With whole seconds and an ascending
    watermark (1 ms), pass ``delay=0``: a row is late exactly when it is
    below the largest earlier time.
    """
    seen = _max_seen_before(df, epoch, block_rows).withColumn("watermark", F.col("max_seen") - F.lit(delay))
    return seen.where(F.col(epoch) < F.col("watermark"))


def dropped_page_views(events: DataFrame, *, size: int = 3600, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Page views an hourly stream count with an ascending watermark leaves out.

    A view is dropped when its hour ends at or before the watermark left by
    earlier rows of any behaviour: ``end * 1000 <= max_seen * 1000 - 1``, that
    is ``end < max_seen`` in whole seconds. Returns ``window_start,
    window_end, dropped`` per hour with a drop.
    """
    seen = _max_seen_before(events, "epoch_s", block_rows)
    start = F.col("epoch_s") - F.pmod("epoch_s", F.lit(size))
    views = seen.where((F.col("behavior") == "pv") & (start + F.lit(size) < F.col("max_seen")))
    return (
        views.groupBy(start.alias("_ws"))
        .agg(F.count(F.lit(1)).alias("dropped"))
        .select(
            F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + F.lit(size)).alias("window_end"),
            "dropped",
        )
    )
