"""Event-time expressions: epochs to timestamps, window alignment, day boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_from_seconds(epoch_s: Column) -> Column:
    """Timestamp of whole epoch seconds (NULL stays NULL)."""
    return F.timestamp_seconds(epoch_s)


def ts_from_millis(epoch_ms: Column) -> Column:
    """Timestamp of epoch milliseconds, kept to the millisecond."""
    return F.timestamp_millis(epoch_ms)


def epoch_floor(epoch: Column, size: int) -> Column:
    """Start of the aligned interval of length ``size`` holding ``epoch``.

    Integer arithmetic (``pmod``), so it is exact for negative epochs and for
    millisecond values alike.
    """
    return epoch - F.pmod(epoch, F.lit(size))


def day_at_offset(epoch_s: Column, offset_s: int) -> Column:
    """Calendar date of ``epoch_s`` in a fixed UTC offset (UTC+8 is 28800)."""
    shifted = epoch_s + F.lit(offset_s)
    return F.date_from_unix_date(((shifted - F.pmod(shifted, F.lit(86400))) / 86400).cast("int"))
