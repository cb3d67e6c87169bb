"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

import pytest

from freightlens.__main__ import job, main
from freightlens.plans import dashboard


def test_command_line_writes_a_job_result(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-cli-", dir="/tmp"), "routes")
    main(["top_routes_by_volume", sf0001, "--out", out])
    assert spark.read.parquet(out).count() == 10


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        job("no_such_job")


def test_a_warehouse_lasts_between_calls(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-cli-", dir="/tmp")
    feed = spark.read.parquet(os.path.join(sf0001, "segment_feed.parquet"))
    middle = feed.selectExpr("percentile_approx(ingest_seq, 0.5)").first()[0]
    for name, rows in (("first", feed.where(f"ingest_seq <= {middle}")), ("all", feed)):
        rows.write.parquet(os.path.join(folder, name, "segment_feed.parquet"))
        for table in ("fact_trips", "dim_date", "dim_location", "dim_vehicles"):
            os.symlink(os.path.join(sf0001, f"{table}.parquet"), os.path.join(folder, name, f"{table}.parquet"))
    trips = []
    for step, name in enumerate(("first", "all", "all")):
        common = [os.path.join(folder, name), "--warehouse", os.path.join(folder, "warehouse")]
        main(["load", *common])
        out = os.path.join(folder, f"reports-{step}")
        main(["refresh", *common, "--out", out, "--start-date", "2025-03-03"])
        report = spark.read.parquet(os.path.join(out, "daily_stats"))
        trips.append(report.selectExpr("sum(trip_count)").first()[0])
    stored = dashboard.daily_stats(spark, sf0001).selectExpr("sum(trip_count)").first()[0]
    assert stored < trips[0] < trips[1] == trips[2]


def test_warehouse_jobs_need_a_warehouse(spark, sf0001):
    with pytest.raises(SystemExit):
        main(["load", sf0001])
