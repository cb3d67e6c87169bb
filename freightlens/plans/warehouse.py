"""Jobs on a lasting warehouse: fill it from the feed and report on it, restate, repair and compact it.

Each ``*_job`` takes DataFrames or a store and output locations; the functions taking
``(spark, data_dir)`` run a job over the tables in ``data_dir`` (one ``<name>.parquet`` per table).
Restated and repaired warehouses are written as such a folder of tables, so every dashboard
report runs on them; the tables they come from stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.expressions import ratio
from freightlens.operators import legs, loading, renames, reports, views
from freightlens.operators.views import Star
from freightlens.plans.dashboard import DashboardFilters
from freightlens.plans.etl import incremental_load_job
from freightlens.plans.trips import accepted_feed
from freightlens.schemas import STAR_SCHEMAS
from freightlens.session import new_work_dir, written
from freightlens.sources.store import StarStore
from freightlens.sources.tables import read_feed, read_star, table_path


def write_star(star: Star, folder: str) -> Star:
    """Writes the four tables as ``<name>.parquet`` in ``folder``, dimensions first, and reads them back."""
    spark = star.fact_trips.sparkSession
    tables = star.tables()
    for name in sorted(tables, key=lambda name: name == "fact_trips"):
        tables[name].select(*STAR_SCHEMAS[name].fieldNames()).write.parquet(table_path(folder, name))
    return read_star(spark, folder)


def report_on_warehouse(store: StarStore, filters: DashboardFilters) -> DataFrame:
    """The dashboard's summaries over all trips that the warehouse holds, for the filters given."""
    trips = views.filter_trips(
        views.trip_view(store.star()),
        filters.start_date,
        filters.end_date,
        filters.route_type,
        filters.source_name,
        filters.dest_name,
    )
    return reports.item_summaries(trips, filters.threshold)


def feed_to_dashboard_job(raw: DataFrame, store: StarStore, filters: DashboardFilters) -> DataFrame:
    """Loads the feed files that the warehouse lacks, without an error budget, then reports on it.

    A call after a stop carries on at the first file not loaded, and a call without new files only reports.
    """
    incremental_load_job(raw, store, max_errors=None)
    return report_on_warehouse(store, filters)


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole feed loaded into a new warehouse over the stored star, and the dashboard's summaries of it."""
    store = StarStore(spark, new_work_dir(spark, "feed-dashboard"), base=read_star(spark, data_dir))
    return feed_to_dashboard_job(read_feed(spark, data_dir), store, DashboardFilters())


def restate_whole_trips_job(rows: DataFrame, star: Star, out: str) -> DataFrame:
    """Restates the facts of all trips in the feed over all their legs, and writes the star with them to ``out``.

    ``rows`` come from ``legs.leg_rows`` with ``WHOLE_TRIP_FIELDS``. Trips that the feed lacks keep their
    stored facts. Returns every trip with its date, centre codes and names instead of keys.
    """
    whole = written(legs.whole_trips(rows), "whole-trips")
    others = star.fact_trips.join(whole.select("trip_uuid"), "trip_uuid", "left_anti")
    dates = loading.with_date_attributes(whole.select("full_date").distinct())
    dimensions = Star(
        star.fact_trips,
        loading.extend_dimension(star.dim_date, dates, ["full_date"], "date_id"),
        loading.extend_dim_location(star.dim_location, whole),
        loading.extend_dim_vehicles(star.dim_vehicles, whole),
    ).tables()
    dimensions = {name: written(df, name) for name, df in dimensions.items() if name != "fact_trips"}
    first_rows = whole.withColumn("route_schedule_uuid", F.lit(None).cast("string")).withColumn(
        "segment_factor", ratio("actual_time", "osrm_time")
    )
    facts = loading.project_fact(loading.keyed_first_rows(first_rows, **dimensions))
    write_star(Star(facts.unionByName(others.select(*facts.columns)), **dimensions), out)

    def named(role: str) -> DataFrame:
        return star.dim_location.select(
            F.col("location_id").alias(f"{role}_location_id"),
            F.col("center_code").alias(f"{role}_center"),
            F.col("center_name").alias(f"{role}_name"),
        )

    stored = (
        others.join(star.dim_date.select("date_id", "full_date"), "date_id", "left")
        .join(named("source"), "source_location_id", "left")
        .join(named("destination"), "destination_location_id", "left")
        .withColumn("leg_count", F.lit(None).cast("long"))
    )
    return whole.unionByName(stored.select(*whole.columns))


def restate_whole_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's fact over all its legs, written as a star that the reports can read."""
    rows = legs.leg_rows(accepted_feed(spark, data_dir), legs.WHOLE_TRIP_FIELDS)
    return restate_whole_trips_job(rows, read_star(spark, data_dir), new_work_dir(spark, "whole-trips-star"))


def merge_renamed_centres_job(star: Star, out: str) -> DataFrame:
    """Writes the star to ``out`` with one location per centre and role; returns each trip's route in it."""
    merged = written(renames.merged_locations(star), "merged-locations")
    repaired = write_star(renames.with_merged_locations(star, merged), out)
    return renames.fact_routes(repaired)


def merge_renamed_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored warehouse repaired after centres were renamed."""
    return merge_renamed_centres_job(read_star(spark, data_dir), new_work_dir(spark, "merged-star"))


def compact_warehouse_job(store: StarStore) -> DataFrame:
    """Merges the files that many load runs left; per table its rows and how many files readers open."""
    before = {name: store.file_count(name) for name in STAR_SCHEMAS}
    store.compact()
    files = [(name, before[name], store.file_count(name)) for name in STAR_SCHEMAS]
    counts = loading.table_row_counts(store.star().tables())
    return counts.join(
        store.spark.createDataFrame(files, "table_name string, files_before long, files_after long"), "table_name"
    )
