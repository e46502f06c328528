"""Parse landed CSV lines of the five feeds into typed rows and rejects.

Each feed has a fixed field order and no header or quoting. The rules, per
feed, are declared in ``INGEST_RULES``: the minimum field count, whether
fields are trimmed (orders and sensors) or kept verbatim with one trailing CR
removed (the others), and how each output column is read from its field.
A line loads only when every numeric field parses in full; otherwise it goes
to the rejects table, with file name, line number and feed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import (
    decimal_number,
    split_fields,
    strip_one_cr,
    trim_controls,
    whole_number,
)


@dataclass(frozen=True)
class FieldRule:
    """How one output column is read: its name, field index and type."""
    name: str
    index: int
    kind: str  # "bigint", "int", "double", "text", "text_or_null"


@dataclass(frozen=True)
class IngestRule:
    """The loading rule of one landed feed: minimum fields, trimming and field layout."""
    feed: str
    min_fields: int
    trimmed: bool
    fields: tuple[FieldRule, ...]


def _rule(feed: str, min_fields: int, trimmed: bool, *fields: tuple[str, int, str]) -> IngestRule:
    return IngestRule(feed, min_fields, trimmed, tuple(FieldRule(*f) for f in fields))


# Field layout of each landed feed: (output column, field index, type).
INGEST_RULES = {
    "user_behavior": _rule(
        "user_behavior", 5, False,
        ("user_id", 0, "bigint"), ("item_id", 1, "bigint"), ("category_id", 2, "int"),
        ("behavior", 3, "text"), ("epoch_s", 4, "bigint")),
    "ad_clicks": _rule(
        "ad_clicks", 5, False,
        ("user_id", 0, "bigint"), ("advert_id", 1, "bigint"), ("province", 2, "text"),
        ("city", 3, "text"), ("epoch_s", 4, "bigint")),
    "logins": _rule(
        "logins", 4, False,
        ("user_id", 0, "bigint"), ("ip", 1, "text"), ("event_type", 2, "text"),
        ("epoch_s", 3, "bigint")),
    "order_events": _rule(
        "order_events", 4, True,
        ("order_id", 0, "bigint"), ("event_type", 1, "text"), ("tx_id", 2, "text_or_null"),
        ("epoch_s", 3, "bigint")),
    "sensor_readings": _rule(
        "sensor_readings", 3, True,
        ("sensor_id", 0, "text"), ("epoch_s", 1, "bigint"), ("temperature", 2, "double")),
}


def _read_field(fields: Column, rule: FieldRule, trimmed: bool) -> Column:
    raw = F.get(fields, rule.index)
    text = trim_controls(raw) if trimmed else raw
    if rule.kind in ("bigint", "int"):
        return whole_number(text, rule.kind)
    if rule.kind == "double":
        return decimal_number(text)
    if rule.kind == "text_or_null":
        return F.when(text != "", text)
    return text


def _fields(rule: IngestRule) -> Column:
    return split_fields(F.col("line") if rule.trimmed else strip_one_cr(F.col("line")), ",")


def _reject_reason(fields: Column, rule: IngestRule) -> Column:
    """Why a line cannot be loaded; NULL if it can."""
    reason = F.when(F.size(fields) < rule.min_fields, F.lit("too_few_fields"))
    for field in rule.fields:
        if field.kind in ("bigint", "int", "double"):
            reason = reason.when(_read_field(fields, field, rule.trimmed).isNull(), F.lit("bad_number"))
    return reason


def parse_feed_lines(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Parse ``(file_name, line_no, line)`` rows of one feed into (typed, rejects).

    Typed rows keep ``file_name`` and ``line_no`` first; rejects hold
    ``feed, file_name, line_no, line, reason``. Lines written twice load twice.
    """
    rule = INGEST_RULES[feed]
    split = lines.select("file_name", "line_no", _fields(rule).alias("_f"))
    typed = split.where(_reject_reason(F.col("_f"), rule).isNull()).select(
        "file_name", "line_no", *(_read_field(F.col("_f"), f, rule.trimmed).alias(f.name) for f in rule.fields)
    )
    return typed, rejected_lines(lines.withColumn("feed", F.lit(feed)), [feed])


def rejected_lines(landed: DataFrame, feeds: Iterable[str] = tuple(INGEST_RULES)) -> DataFrame:
    """The lines of all ``feeds`` that cannot be loaded, with the reason, found in one scan."""
    reason = F.lit(None)
    for feed in feeds:
        rule = INGEST_RULES[feed]
        reason = F.when(F.col("feed") == feed, _reject_reason(_fields(rule), rule)).otherwise(reason)
    return landed.select("feed", "file_name", "line_no", "line", reason.alias("reason")).where("reason IS NOT NULL")


def feed_lines(landed: DataFrame, feed: str) -> DataFrame:
    """The landed lines of one feed."""
    return landed.where(F.col("feed") == feed).select("file_name", "line_no", "line")


# Reference SQL (DuckDB dialect) for loading landed lines of each feed.
# ``f`` holds the split fields (1-based); whole numbers must match
# [+-]?[0-9]+ and fit their type; trimmed feeds strip characters <= U+0020.
_SPLIT_RAW = "string_split(regexp_replace(line, '\\r$', ''), ',')"
_WHOLE = "regexp_full_match({0}, '[+-]?[0-9]+')"
_TRIM = "regexp_replace({0}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"

INGEST_USER_BEHAVIOR_SQL = f"""
WITH s AS (SELECT file_name, line_no, {_SPLIT_RAW} AS f FROM landed_lines WHERE feed = 'user_behavior')
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS item_id,
       CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior, CAST(f[5] AS BIGINT) AS epoch_s
FROM s
WHERE len(f) >= 5 AND {_WHOLE.format('f[1]')} AND {_WHOLE.format('f[2]')} AND {_WHOLE.format('f[3]')}
  AND {_WHOLE.format('f[5]')} AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""

INGEST_AD_CLICKS_SQL = f"""
WITH s AS (SELECT file_name, line_no, {_SPLIT_RAW} AS f FROM landed_lines WHERE feed = 'ad_clicks')
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS advert_id,
       f[3] AS province, f[4] AS city, CAST(f[5] AS BIGINT) AS epoch_s
FROM s
WHERE len(f) >= 5 AND {_WHOLE.format('f[1]')} AND {_WHOLE.format('f[2]')} AND {_WHOLE.format('f[5]')}
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL
"""

INGEST_LOGINS_SQL = f"""
WITH s AS (SELECT file_name, line_no, {_SPLIT_RAW} AS f FROM landed_lines WHERE feed = 'logins')
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS user_id, f[2] AS ip, f[3] AS event_type,
       CAST(f[4] AS BIGINT) AS epoch_s
FROM s
WHERE len(f) >= 4 AND {_WHOLE.format('f[1]')} AND {_WHOLE.format('f[4]')}
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

INGEST_ORDER_EVENTS_SQL = f"""
WITH s AS (
  SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: {_TRIM.format('x')}) AS f
  FROM landed_lines WHERE feed = 'order_events'
)
SELECT file_name, line_no, CAST(f[1] AS BIGINT) AS order_id, f[2] AS event_type,
       nullif(f[3], '') AS tx_id, CAST(f[4] AS BIGINT) AS epoch_s
FROM s
WHERE len(f) >= 4 AND {_WHOLE.format('f[1]')} AND {_WHOLE.format('f[4]')}
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL
"""

INGEST_SENSOR_READINGS_SQL = f"""
WITH s AS (
  SELECT file_name, line_no, list_transform(string_split(line, ','), lambda x: {_TRIM.format('x')}) AS f
  FROM landed_lines WHERE feed = 'sensor_readings'
)
SELECT file_name, line_no, f[1] AS sensor_id, CAST(f[2] AS BIGINT) AS epoch_s, CAST(f[3] AS DOUBLE) AS temperature
FROM s
WHERE len(f) >= 3 AND {_WHOLE.format('f[2]')} AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f[3] AS DOUBLE))
"""
