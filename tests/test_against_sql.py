"""Every query whose result SQL can state returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from freightlens.operators import cleaning, loading
from freightlens.plans import dashboard, etl, sql, trips, warehouse
from freightlens.sources.tables import read_feed, read_star
from tests.conftest import assert_same_rows, data_root, duck_over

# Queries whose order is part of the result.
ORDERED = {
    "daily_stats",
    "route_performance",
    "daily_kpis",
    "deviation_histogram",
    "route_type_distribution",
    "problem_routes",
    "top_routes_by_volume",
    "day_of_week_stats",
    "route_daily_trend",
    "recent_route_trips",
    "critical_routes",
    "inefficient_routes",
    "operational_alerts",
    "missing_value_profile",
    "feed_to_route_performance",
    "centre_name_variants",
    "hub_load_share",
    "feed_to_busiest_routes",
    "quarantine_by_file",
    "centre_wait_times",
}

JOBS = (etl, dashboard, trips, warehouse)
BATCH_QUERIES = [n for n in sql.available() if any(hasattr(module, n) for module in JOBS)]


def _query(name):
    return next(getattr(module, name) for module in JOBS if hasattr(module, name))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_query_matches_its_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    want = duck_over(data_dir).execute(sql.render(name)).fetchall()
    got = [tuple(r) for r in _query(name)(spark, data_dir).collect()]
    assert_same_rows(got, want, ordered=name in ORDERED)


def test_every_batch_query_has_sql_or_a_property_test():
    without_sql = {"build_dim_date", "build_dim_location", "build_dim_vehicles", "extend_dim_date",
                   "extend_dim_location", "resolve_fact_keys", "segment_factor_sample",
                   "distance_time_sample", "approx_numeric_summary", "dashboard_refresh",
                   "leg_time_forecast", "centre_delay_effects"}
    assert not without_sql & set(BATCH_QUERIES)


ID_COLUMNS = {
    "build_dim_date": "date_id",
    "build_dim_location": "location_id",
    "build_dim_vehicles": "vehicle_id",
    "extend_dim_date": "date_id",
    "extend_dim_location": "location_id",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ID_COLUMNS))
def test_dimension_members_match_their_sql(spark, name, scale):
    data_dir = os.path.join(data_root(), scale)
    want = duck_over(data_dir).execute(sql.members(name)).fetchall()
    dim = getattr(etl, name)(spark, data_dir)
    assert_same_rows([tuple(r) for r in dim.drop(ID_COLUMNS[name]).collect()], want)
    assert dim.select(ID_COLUMNS[name]).distinct().count() == dim.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resolved_keys_name_the_right_members(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    keys = etl.resolve_fact_keys(spark, data_dir)
    dates = etl.extend_dim_date(spark, data_dir).select("date_id", "full_date")
    locations = etl.extend_dim_location(spark, data_dir)
    accepted = loading.accepted_rows(loading.with_reject_reason(cleaning.clean_segments(read_feed(spark, data_dir))))
    vehicles = loading.extend_dim_vehicles(read_star(spark, data_dir).dim_vehicles, accepted)
    src = locations.select(
        F.col("location_id").alias("source_location_id"),
        F.col("center_code").alias("source_center"),
        F.col("center_name").alias("source_name"),
    )
    dst = locations.select(
        F.col("location_id").alias("destination_location_id"),
        F.col("center_code").alias("destination_center"),
        F.col("center_name").alias("destination_name"),
    )
    named = (
        keys.join(dates, "date_id")
        .join(src, "source_location_id")
        .join(dst, "destination_location_id")
        .join(vehicles, "vehicle_id")
        .select(
            "ingest_seq", "trip_uuid", "full_date", "source_center", "source_name",
            "destination_center", "destination_name", "vehicle_type",
        )
    )
    want = duck_over(data_dir).execute(sql.members("resolve_fact_keys")).fetchall()
    assert_same_rows([tuple(r) for r in named.collect()], want)
