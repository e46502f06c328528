"""Readers for typed feeds and raw lines, and the table sinks jobs write to."""

from eventlens.sources.access_log import parse_access_log
from eventlens.sources.landed import INGEST_RULES, parse_feed_lines
from eventlens.sources.sinks import write_labelled, write_table
from eventlens.sources.tables import FEED_SCHEMAS, ORDER_COLS, read_feed, with_stored_order

__all__ = [
    "parse_access_log",
    "INGEST_RULES",
    "parse_feed_lines",
    "write_labelled",
    "write_table",
    "FEED_SCHEMAS",
    "ORDER_COLS",
    "read_feed",
    "with_stored_order",
]
