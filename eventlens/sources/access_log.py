"""Parse raw web-server access-log lines into typed requests.

A line is ``IP USER - dd/MM/yyyy:HH:mm:ss ZONE METHOD URL [...]`` with single
spaces between fields. One trailing CR is dropped, then the line is split on
single spaces without trimming. It loads when it has at least seven fields
and field 3 is a real calendar date-time in exactly that form (read as UTC);
everything else goes to the rejects table with its file and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import split_fields, strip_one_cr

LOG_TIME_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
LOG_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"

REQUEST_COLS = ["file_name", "line_no", "ip", "user_id", "ts", "method", "url"]


def parse_access_log(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(file_name, line_no, line)`` rows into (requests, rejects).

    Requests have ``file_name, line_no, ip, user_id, ts, method, url``;
    rejects keep ``file_name, line_no, line`` and a ``reason``.
    Both outputs come from one projection of the input, so a caller that
    writes both should persist or checkpoint ``lines`` first.
    """
    fields = split_fields(strip_one_cr(F.col("line")), " ")
    stamp = F.get(F.col("_f"), 3)
    parsed = lines.select(
        "file_name", "line_no", "line", fields.alias("_f")
    ).withColumn(
        "ts",
        F.when(
            (F.size("_f") >= 7) & stamp.rlike(LOG_TIME_SHAPE),
            F.try_to_timestamp(stamp, F.lit(LOG_TIME_FORMAT)),
        ),
    )
    ok = F.col("ts").isNotNull()
    requests = parsed.where(ok).select(
        "file_name",
        "line_no",
        F.get("_f", 0).alias("ip"),
        F.get("_f", 1).alias("user_id"),
        "ts",
        F.get("_f", 5).alias("method"),
        F.get("_f", 6).alias("url"),
    )
    rejects = parsed.where(~ok).select(
        "file_name",
        "line_no",
        "line",
        F.when(F.size("_f") < 7, F.lit("too_few_fields")).otherwise(F.lit("bad_time")).alias("reason"),
    )
    return requests, rejects
