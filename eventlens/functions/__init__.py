"""Column expressions shared by the jobs; all are JVM-side built-ins."""

from eventlens.functions.text import (
    decimal_number,
    split_fields,
    strip_one_cr,
    trim_blanks,
    trim_controls,
    whole_number,
)
from eventlens.functions.time import (
    day_at_offset,
    epoch_floor,
    ts_from_millis,
    ts_from_seconds,
)

__all__ = [
    "decimal_number",
    "split_fields",
    "strip_one_cr",
    "trim_blanks",
    "trim_controls",
    "whole_number",
    "day_at_offset",
    "epoch_floor",
    "ts_from_millis",
    "ts_from_seconds",
]
