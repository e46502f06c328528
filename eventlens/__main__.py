"""Command line: run one job with explicit input and output locations.

    python -m eventlens <job> --input <feed location> --output <folder> [--param name=value ...]

Batch jobs read a Parquet feed (file or folder); ``*_stream`` jobs read a
landing folder as a stream (``--param available_now=false`` keeps them
running). Parameters are the keyword arguments of the job's ``run_*``
function, for example ``--param size=600 --param top_n=5``.
"""

from __future__ import annotations

import argparse
import ast

from pyspark.sql import SparkSession

from eventlens.plans import ads, landing, logins, marketing, orders, sensors, traffic, visitors, web
from eventlens.streaming import detectors, ingest, windows

JOBS = {
    "hot_pages_job": web.run_hot_pages_job,
    "ingest_access_log": web.run_ingest_access_log,
    "page_view_job": traffic.run_page_view_job,
    "unique_visitor_job": traffic.run_unique_visitor_job,
    "late_event_drop": traffic.run_late_event_drop,
    "app_marketing_job": marketing.run_app_marketing_job,
    "ad_click_job": ads.run_ad_click_job,
    "split_outputs": ads.run_split_outputs,
    "login_failure_job": logins.run_login_failure_job,
    "account_takeover_job": logins.run_account_takeover_job,
    "visitor_sessions_job": visitors.run_visitor_sessions_job,
    "visitor_retention_job": visitors.run_visitor_retention_job,
    "unbought_carts_job": visitors.run_unbought_carts_job,
    "bought_together_job": visitors.run_bought_together_job,
    "duplicate_payments_job": orders.run_duplicate_payments_job,
    "order_pattern_job": orders.run_order_pattern_job,
    "order_state_job": orders.run_order_state_job,
    "labelled_sinks": orders.run_labelled_sinks,
    "temperature_alert_job": sensors.run_temperature_alert_job,
    "landing_ingest_job": landing.run_landing_ingest_job,
    "page_view_from_files": landing.run_page_view_from_files,
    "unique_visitor_from_files": landing.run_unique_visitor_from_files,
    "ad_click_from_files": landing.run_ad_click_from_files,
    "login_failure_from_files": landing.run_login_failure_from_files,
    "order_pattern_from_files": landing.run_order_pattern_from_files,
    "order_state_from_files": landing.run_order_state_from_files,
    "temperature_alert_from_files": landing.run_temperature_alert_from_files,
    "hot_pages_stream": windows.run_hot_pages_stream,
    "page_view_stream": windows.run_page_view_stream,
    "unique_visitor_stream": windows.run_unique_visitor_stream,
    "app_marketing_stream": windows.run_app_marketing_stream,
    "ad_click_stream": detectors.run_ad_click_stream,
    "login_failure_stream": detectors.run_login_failure_stream,
    "login_fail_bursts_stream": detectors.run_login_fail_bursts_stream,
    "order_pattern_stream": detectors.run_order_pattern_stream,
    "order_state_stream": detectors.run_order_state_stream,
    "temperature_alert_stream": detectors.run_temperature_alert_stream,
    "stream_ingest": ingest.run_stream_ingest,
}


def _value(text: str):
    lowered = text.lower()
    if lowered in ("true", "false"):
        return lowered == "true"
    if lowered == "none":
        return None
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="eventlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="feed location (Parquet file or folder)")
    parser.add_argument("--output", required=True, help="output folder on shared storage")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = (
        SparkSession.builder.appName(f"eventlens-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    )
    values = {k: _value(v) for k, v in params.items()}
    result = JOBS[args.job](spark, args.input, args.output, **values)
    if values.get("available_now") is False:
        # A continuous stream: keep the process alive while its queries run.
        spark.streams.awaitAnyTermination()
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
