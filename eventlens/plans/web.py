"""Web-log jobs: parsing access logs, per-URL sliding counts and hot pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.ranking import leaderboard_report, top_n_sliding
from eventlens.operators.windows import runs_as_timestamps, sliding_count_runs, sliding_counts
from eventlens.plans.common import fail_if_rejected, feed, output_for, prepare, write_and_read
from eventlens.sources.access_log import parse_access_log
from eventlens.sources.sinks import write_table
from eventlens.sources.tables import read_feed

PAGE_WINDOW_S = 600
PAGE_SLIDE_S = 5
TOP_PAGES = 3


def requests(spark: SparkSession, input_path: str) -> tuple[DataFrame, DataFrame]:
    """Parsed requests (with ``epoch_s``) and rejected lines of an access log."""
    lines = read_feed(spark, input_path, "access_log")
    parsed, rejects = parse_access_log(lines)
    return parsed.withColumn("epoch_s", F.unix_seconds("ts")), rejects


def url_count_runs(parsed: DataFrame, size: int, slide: int) -> DataFrame:
    """Per-URL sliding-window counts as maximal runs of window ends."""
    return sliding_count_runs(parsed.select("url", "epoch_s"), ["url"], "epoch_s", size, slide)


def hot_pages(parsed: DataFrame, *, size: int = PAGE_WINDOW_S, slide: int = PAGE_SLIDE_S, top_n: int = TOP_PAGES) -> DataFrame:
    """Top URLs per sliding window: ``window_end, rank, url, count``.

    Only URLs that can still reach the top of a block of window ends are
    expanded (see ``top_n_sliding``).
    """
    ranked = top_n_sliding(url_count_runs(parsed, size, slide), "url", top_n, slide)
    return ranked.select(F.timestamp_seconds("_end").alias("window_end"), "rank", "url", "count")


def run_hot_pages_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    size: int = PAGE_WINDOW_S,
    slide: int = PAGE_SLIDE_S,
    top_n: int = TOP_PAGES,
) -> DataFrame:
    """Hot pages from raw log lines: writes ``output/rejects`` and ``output/ranked``."""
    prepare(spark)
    parsed, rejects = requests(spark, input_path)
    write_table(rejects, f"{output}/rejects")
    return write_and_read(spark, hot_pages(parsed, size=size, slide=slide, top_n=top_n), f"{output}/ranked")


def run_ingest_access_log(spark: SparkSession, input_path: str, output: str, *, strict: bool = False) -> DataFrame:
    """Typed requests to ``output/requests``, bad lines to ``output/rejects``."""
    prepare(spark)
    lines = read_feed(spark, input_path, "access_log")
    parsed, rejects = parse_access_log(lines)
    if strict:
        fail_if_rejected(rejects, "access log")
    write_table(rejects, f"{output}/rejects")
    return write_and_read(spark, parsed, f"{output}/requests")


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-pages job for a data folder: rejects and the ranked table."""
    return run_hot_pages_job(spark, feed(data_dir, "access_log"), output_for(spark, "hot_pages_job", None))


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed requests and rejected lines of the access log in a data folder."""
    return run_ingest_access_log(spark, feed(data_dir, "access_log"), output_for(spark, "ingest_access_log", None))


def hot_pages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One leaderboard text record per window end of the hot-pages ranking."""
    prepare(spark)
    parsed, _ = requests(spark, feed(data_dir, "access_log"))
    return leaderboard_report(hot_pages(parsed), "url")


def url_sliding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per URL and 10-minute window sliding by 5 s, before ranking."""
    prepare(spark)
    parsed, _ = requests(spark, feed(data_dir, "access_log"))
    return sliding_counts(parsed.select("url", "epoch_s"), ["url"], "epoch_s", PAGE_WINDOW_S, PAGE_SLIDE_S)


def sliding_count_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-URL sliding counts as maximal runs of window ends with one count."""
    prepare(spark)
    parsed, _ = requests(spark, feed(data_dir, "access_log"))
    return runs_as_timestamps(url_count_runs(parsed, PAGE_WINDOW_S, PAGE_SLIDE_S), ["url"])


def hot_ips_top_n(
    spark: SparkSession, data_dir: str, *, size: int = 60, slide: int = 5, top_n: int = 5
) -> DataFrame:
    """Client addresses with most requests per 1-minute window sliding by 5 s."""
    prepare(spark)
    parsed, _ = requests(spark, feed(data_dir, "access_log"))
    runs = sliding_count_runs(parsed.select("ip", "epoch_s"), ["ip"], "epoch_s", size, slide)
    ranked = top_n_sliding(runs, "ip", top_n, slide)
    return ranked.select(F.timestamp_seconds("_end").alias("window_end"), "rank", "ip", "count")


# Reference SQL (DuckDB dialect) over ``access_log``: loaded requests with
# their epoch second, shared by the web-log checks below.
_REQUESTS_CTE = """
WITH s AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\\r$', ''), ' ') AS f
  FROM access_log
), parsed AS (
  SELECT file_name, line_no, f[1] AS ip, f[2] AS user_id, f[6] AS method, f[7] AS url,
         try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts
  FROM s
  WHERE len(f) >= 7 AND regexp_full_match(f[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
), q AS (
  SELECT *, CAST(epoch(ts) AS BIGINT) AS t FROM parsed WHERE ts IS NOT NULL
)
"""

# Reference SQL: typed requests of the access log.
INGEST_ACCESS_LOG_SQL = _REQUESTS_CTE + """
SELECT file_name, line_no, ip, user_id, ts, method, url FROM q
"""

# Reference SQL: hits per URL and 10-minute window sliding by 5 s, by expansion.
URL_SLIDING_COUNTS_SQL = _REQUESTS_CTE + """
, w AS (SELECT url, unnest(range(t - t % 5 + 5, t - t % 5 + 605, 5)) AS e FROM q)
SELECT url, make_timestamp((e - 600) * 1000000) AS window_start,
       make_timestamp(e * 1000000) AS window_end, count(*) AS count
FROM w GROUP BY url, e
"""

# Reference SQL: top 3 URLs per window end.
HOT_PAGES_SQL = _REQUESTS_CTE + """
, w AS (SELECT url, unnest(range(t - t % 5 + 5, t - t % 5 + 605, 5)) AS e FROM q)
, c AS (SELECT e, url, count(*) AS count FROM w GROUP BY e, url)
, r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY count DESC, url) AS rank FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, url, count
FROM r WHERE rank <= 3
"""

# Reference SQL: top 5 client addresses per 1-minute window sliding by 5 s.
HOT_IPS_SQL = _REQUESTS_CTE + """
, w AS (SELECT ip, unnest(range(t - t % 5 + 5, t - t % 5 + 65, 5)) AS e FROM q)
, c AS (SELECT e, ip, count(*) AS count FROM w GROUP BY e, ip)
, r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY count DESC, ip) AS rank FROM c)
SELECT make_timestamp(e * 1000000) AS window_end, CAST(rank AS INTEGER) AS rank, ip, count
FROM r WHERE rank <= 5
"""

# Reference SQL: the leaderboard text per window end.
HOT_PAGES_REPORT_SQL = """
WITH h AS (""" + HOT_PAGES_SQL + """)
SELECT window_end, CAST(count(*) AS INTEGER) AS entries,
       string_agg('No.' || rank || ' count=' || count || chr(9) || 'url= ' || url, chr(10) ORDER BY rank) AS report
FROM h GROUP BY window_end
"""
