"""The command line runs a job with explicit locations and parameters."""

from __future__ import annotations

import tempfile

from eventlens.__main__ import JOBS, main
from tests.conftest import data_root


def test_cli_runs_a_job_with_parameters(spark, capsys):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main([
        "hot_pages_job",
        "--input", f"{data_root()}/sf0.001/access_log.parquet",
        "--output", out,
        "--param", "top_n=2",
        "--param", "size=60",
        "--show", "1",
    ])
    ranked = spark.read.parquet(f"{out}/ranked")
    assert ranked.count() > 0
    assert ranked.agg({"rank": "max"}).collect()[0][0] <= 2
    assert spark.read.parquet(f"{out}/rejects").columns == ["file_name", "line_no", "line", "reason"]
    assert "window_end" in capsys.readouterr().out


def test_every_stream_and_job_has_an_entry_point():
    assert {"page_view_stream", "stream_ingest", "landing_ingest_job", "order_state_job"} <= set(JOBS)


def test_cli_runs_a_stream_to_completion(spark):
    import os
    import shutil

    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{data_root()}/sf0.001/user_behavior.parquet", os.path.join(landing, "part-000.parquet"))
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["page_view_stream", "--input", landing, "--output", f"{out}/pv"])
    hourly = spark.read.parquet(f"{out}/pv/hourly")
    assert hourly.count() > 0
    assert spark.read.json(f"{out}/pv/report").count() == 1


def test_jobs_from_landed_files_take_their_rules_parameters(spark):
    counts = {}
    for name, param in [
        ("page_view_from_files", "size=86400"), ("unique_visitor_from_files", "size=86400"), ("ad_click_from_files", "cap=1"),
        ("login_failure_from_files", "gap_s=60"), ("order_pattern_from_files", "timeout_s=1"), ("order_state_from_files", "timeout_s=1"),
        ("temperature_alert_from_files", "hold_s=3"),
    ]:
        found = []
        for params in ([], ["--param", param]):
            out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            main([name, "--input", f"{data_root()}/sf0.001/landed_lines.parquet", "--output", out, *params])
            table = {"page": "hourly", "unique": "hourly", "ad": "blacklist", "order": "by_status"}.get(name.split("_")[0], "alerts")
            rows = spark.read.parquet(f"{out}/{table}")
            found.append(rows.where("status = 'paid'").count() if table == "by_status" else rows.count())
        counts[name] = found
    assert all(before != after for before, after in counts.values()), counts
