"""Dashboard reports over the stored star, and the periodic refresh of all of them.

The functions taking ``(spark, data_dir)`` read the star from ``data_dir`` (one
``<name>.parquet`` per table) and return one report as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import alerts, quality, reports, sampling, views
from freightlens.operators.views import Star
from freightlens.session import new_work_dir, written
from freightlens.sources.tables import read_star

# Filters the filtered-trips report is checked with: two weeks of full-truck trips.
SAMPLE_FILTERS = {"start_date": "2025-03-10", "end_date": "2025-03-23", "route_type": "Ftl"}

# Seconds between two refreshes of the dashboard.
REFRESH_SECONDS = 300


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.trip_view(read_star(spark, data_dir))


def trip_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view(spark, data_dir)


def filtered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_trips(_view(spark, data_dir), **SAMPLE_FILTERS)


def trips_over_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.trips_over_threshold(_view(spark, data_dir), threshold=30)


def route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.route_trips(_view(spark, data_dir))


def measure_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_measure_ranges(_view(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_options(_view(spark, data_dir))


def filter_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_bounds(_view(spark, data_dir))


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.orphan_facts(read_star(spark, data_dir))


def daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_stats(read_star(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_performance(read_star(spark, data_dir))


def route_deviation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_deviation_matrix(read_star(spark, data_dir), k=20)


def trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.trip_kpis(_view(spark, data_dir))


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_kpis(_view(spark, data_dir))


def deviation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.deviation_histogram(_view(spark, data_dir), bins=50)


def route_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_type_distribution(_view(spark, data_dir))


def problem_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.problem_routes(_view(spark, data_dir), threshold=30, k=10)


def top_routes_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_routes_by_volume(_view(spark, data_dir), k=10)


def route_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_efficiency(_view(spark, data_dir), min_trips=5)


def route_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_scorecard(_view(spark, data_dir), threshold=30)


def day_of_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_of_week_stats(_view(spark, data_dir))


def weekend_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekend_comparison(_view(spark, data_dir))


def vehicle_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.vehicle_stats(_view(spark, data_dir))


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_summary(_view(spark, data_dir))


def route_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_daily_trend(_view(spark, data_dir))


def route_daily_trend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.route_daily_trend_all(_view(spark, data_dir))


def recent_route_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.recent_route_trips(_view(spark, data_dir), k=10)


def segment_factor_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.segment_factor_sample(_view(spark, data_dir), n=1000)


def distance_time_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.distance_time_sample(_view(spark, data_dir), n=500)


def critical_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.critical_routes(_view(spark, data_dir), threshold=30, cap=5)


def cutoff_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.cutoff_rate(_view(spark, data_dir), limit=10)


def inefficient_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.inefficient_routes(_view(spark, data_dir), floor=0.7, cap=3)


def operational_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return alerts.operational_alerts(_view(spark, data_dir), threshold=30)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_value_profile(_view(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.anomaly_counts(_view(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact summary reads its five columns several times, so they are written once, without the joins."""
    return quality.numeric_summary(written(_view(spark, data_dir).select(*quality.SUMMARY_MEASURES), "measures"))


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_numeric_summary(_view(spark, data_dir))


# ---------------------------------------------------------------------------
# Whole-dashboard refresh


@dataclass(frozen=True)
class DashboardFilters:
    """The user's current filter choices; None switches a filter off."""

    start_date: dt.date | str | None = None
    end_date: dt.date | str | None = None
    route_type: str | None = None
    source_name: str | None = None
    dest_name: str | None = None
    threshold: float = 30
    route: str | None = None


def dashboard_reports(star: Star, filters: DashboardFilters, trips: DataFrame, view: DataFrame) -> dict[str, DataFrame]:
    """Every table the dashboard shows, as lazy DataFrames over the given (cached) views."""
    t = filters.threshold
    return {
        "filter_options": views.filter_options(view),
        "filter_bounds": views.filter_bounds(view),
        "trip_kpis": reports.trip_kpis(trips),
        "daily_stats": reports.daily_stats(star),
        "route_performance": reports.route_performance(star),
        "route_deviation_matrix": reports.route_deviation_matrix(star),
        "deviation_histogram": reports.deviation_histogram(trips),
        "route_type_distribution": reports.route_type_distribution(trips),
        "problem_routes": reports.problem_routes(trips, threshold=t),
        "top_routes_by_volume": reports.top_routes_by_volume(trips),
        "route_efficiency": reports.route_efficiency(trips),
        "day_of_week_stats": reports.day_of_week_stats(trips),
        "weekend_comparison": reports.weekend_comparison(trips),
        "vehicle_stats": reports.vehicle_stats(trips),
        "segment_factor_sample": sampling.segment_factor_sample(trips),
        "operational_alerts": alerts.operational_alerts(trips, threshold=t),
        "missing_value_profile": quality.missing_value_profile(trips),
        "anomaly_counts": quality.anomaly_counts(trips),
        "numeric_summary": quality.numeric_summary(trips),
        "route_summary": reports.route_summary(trips, filters.route),
        "route_daily_trend": reports.route_daily_trend(trips, filters.route),
        "recent_route_trips": reports.recent_route_trips(trips, filters.route),
        "distance_time_sample": sampling.distance_time_sample(trips),
    }


def refresh_dashboard(star: Star, filters: DashboardFilters, out_dir: str, parallel_reports: int = 8) -> DataFrame:
    """Recomputes every dashboard table for the filters and writes each under ``out_dir``.

    The trip view and its filtered rows are persisted for the duration of the
    refresh, since two dozen reports read them. The reports are independent, so up
    to ``parallel_reports`` of them are submitted at once and Spark runs their jobs
    side by side. Returns one row per report with its row count and location.
    """
    spark = star.fact_trips.sparkSession
    view = views.trip_view(star).persist(StorageLevel.MEMORY_AND_DISK)
    trips = views.filter_trips(
        view, filters.start_date, filters.end_date, filters.route_type, filters.source_name, filters.dest_name
    ).persist(StorageLevel.MEMORY_AND_DISK)
    def write(item):
        name, df = item
        path = os.path.join(out_dir, name)
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count(), path

    try:
        # Fill the caches once before the reports that share them start side by side.
        trips.count()
        with ThreadPoolExecutor(max_workers=parallel_reports) as pool:
            index = list(pool.map(write, dashboard_reports(star, filters, trips, view).items()))
    finally:
        trips.unpersist()
        view.unpersist()
    return spark.createDataFrame(index, "report string, row_count bigint, path string")


def refresh_every(
    load_star: Callable[[], Star],
    filters: DashboardFilters,
    out_root: str,
    interval_seconds: float = REFRESH_SECONDS,
    refreshes: int | None = None,
) -> None:
    """Refreshes the dashboard every ``interval_seconds`` (all reports recomputed from fresh tables)."""
    done = 0
    while refreshes is None or done < refreshes:
        started = time.monotonic()
        refresh_dashboard(load_star(), filters, os.path.join(out_root, f"refresh-{done:06d}"))
        done += 1
        if refreshes is not None and done >= refreshes:
            break
        time.sleep(max(0.0, interval_seconds - (time.monotonic() - started)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One refresh of the whole dashboard with no filters; one row per report written."""
    return refresh_dashboard(read_star(spark, data_dir), DashboardFilters(), new_work_dir(spark, "dashboard"))

