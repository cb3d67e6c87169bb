"""Runs one job over a folder of tables from the command line.

    python -m freightlens route_performance /data/tables --show 20
    python -m freightlens load_trip_warehouse /data/tables --out /data/reports/load
    python -m freightlens load /data/tables --warehouse /data/warehouse
    python -m freightlens refresh /data/tables --warehouse /data/warehouse --out /data/dashboard --route-type Ftl

The job is any function of ``(spark, data_dir)`` in the modules of ``freightlens.plans``. More jobs
work on a lasting warehouse: ``load`` adds the feed files it does not hold yet, also after a
stop; ``refresh`` writes every dashboard report over all trips it holds, for the given filters;
``summary`` loads what is new and summarises the trips in one table; ``compact`` merges the small
files that many loads left. A result is written as Parquet with
``--out``, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from freightlens.plans import dashboard, etl, trips, warehouse
from freightlens.session import build_session, new_work_dir
from freightlens.sources.store import StarStore
from freightlens.sources.tables import read_feed, read_star


WAREHOUSE_JOBS = ("load", "refresh", "summary", "compact")


def job(name: str):
    fn = next((getattr(m, name) for m in (etl, dashboard, trips, warehouse) if hasattr(m, name)), None)
    if fn is None or name.startswith("_") or not callable(fn):
        raise SystemExit(f"unknown job: {name}")
    return fn


def warehouse_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Runs one of ``WAREHOUSE_JOBS`` on the warehouse at ``args.warehouse``."""
    if not args.warehouse:
        raise SystemExit(f"{args.job} needs --warehouse")
    store = StarStore(spark, args.warehouse, base=read_star(spark, args.data_dir))
    if args.job == "load":
        return etl.incremental_load_job(read_feed(spark, args.data_dir), store)
    if args.job == "compact":
        return warehouse.compact_warehouse_job(store)
    filters = dashboard.DashboardFilters(
        args.start_date, args.end_date, args.route_type, args.source, args.destination, args.threshold, args.route
    )
    if args.job == "summary":
        return warehouse.feed_to_dashboard_job(read_feed(spark, args.data_dir), store, filters)
    return dashboard.refresh_dashboard(store.star(), filters, args.out or new_work_dir(spark, "dashboard"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="freightlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, e.g. route_performance, load, refresh, summary or compact")
    parser.add_argument("data_dir", help="folder with one <table>.parquet per table")
    parser.add_argument("--out", help="write the result (for refresh: every report) here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    parser.add_argument("--warehouse", help="folder of the warehouse that load fills and refresh reads")
    parser.add_argument("--start-date", help="first creation date, e.g. 2025-03-10")
    parser.add_argument("--end-date", help="last creation date")
    parser.add_argument("--route-type", help="e.g. Ftl or Carting")
    parser.add_argument("--source", help="name of the source centre")
    parser.add_argument("--destination", help="name of the destination centre")
    parser.add_argument("--route", help="route of the drill-down reports, e.g. 'A → B'; the busiest by default")
    parser.add_argument("--threshold", type=float, default=30, help="minutes of deviation that count as a problem")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job in WAREHOUSE_JOBS:
        result = warehouse_job(spark, args)
    else:
        result = job(args.job)(spark, args.data_dir)
    if args.out and args.job != "refresh":
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
