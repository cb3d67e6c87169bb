"""The dashboard's trip view and the filters applied to it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.expressions import ratio
from freightlens.schemas import FACT_TRIPS_SCHEMA, TRIP_LIST_COLUMNS, TRIP_VIEW_COLUMNS

# Separator between the source and destination names of a route label: space, U+2192, space.
ROUTE_ARROW = " → "


@dataclass(frozen=True)
class Star:
    """The four warehouse tables."""

    fact_trips: DataFrame
    dim_date: DataFrame
    dim_location: DataFrame
    dim_vehicles: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_trips": self.fact_trips,
            "dim_date": self.dim_date,
            "dim_location": self.dim_location,
            "dim_vehicles": self.dim_vehicles,
        }


def route_label(source: str = "source_name", destination: str = "dest_name"):
    """``source → destination``; NULL when either name is NULL."""
    return F.concat(F.col(source), F.lit(ROUTE_ARROW), F.col(destination))


def trip_view(star: Star) -> DataFrame:
    """Each fact joined to its two locations, its date and its vehicle, plus route and ratios.

    Inner joins, so a fact whose key is unknown drops out. The dimensions are
    small, so the planner broadcasts them and the fact table is scanned once with
    no shuffle.
    """
    f = star.fact_trips.select(*FACT_TRIPS_SCHEMA.fieldNames())
    src = star.dim_location.select(
        F.col("location_id").alias("source_location_id"),
        F.col("center_name").alias("source_name"),
        F.col("center_code").alias("source_code"),
    )
    dst = star.dim_location.select(
        F.col("location_id").alias("destination_location_id"),
        F.col("center_name").alias("dest_name"),
        F.col("center_code").alias("dest_code"),
    )
    dates = star.dim_date.select("date_id", "full_date", "day_of_week", "is_weekend", "month", "year")
    vehicles = star.dim_vehicles.select("vehicle_id", "vehicle_type")
    joined = (
        f.join(src, "source_location_id", "inner")
        .join(dst, "destination_location_id", "inner")
        .join(dates, "date_id", "inner")
        .join(vehicles, "vehicle_id", "inner")
    )
    derived = joined.transform(add_route_label).transform(add_efficiency_ratio).transform(add_distance_efficiency)
    return derived.select(*TRIP_VIEW_COLUMNS)


def add_route_label(view: DataFrame) -> DataFrame:
    """``route``: source name, an arrow, destination name; NULL when either name is NULL."""
    return view.withColumn("route", route_label())


def add_efficiency_ratio(view: DataFrame) -> DataFrame:
    """``efficiency_ratio`` = predicted / actual time; NULL when the actual time is 0 or missing."""
    return view.withColumn("efficiency_ratio", ratio("osrm_time", "actual_time"))


def add_distance_efficiency(view: DataFrame) -> DataFrame:
    """``distance_efficiency`` = predicted / actual distance; NULL when the actual distance is 0 or missing."""
    return view.withColumn("distance_efficiency", ratio("osrm_distance", "actual_distance_to_destination"))


def filter_trips(
    view: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    route_type: str | None = None,
    source_name: str | None = None,
    dest_name: str | None = None,
) -> DataFrame:
    """The dashboard filters: an inclusive date range (only when both ends are given) and
    exact-text equality on route type, source name and destination name (each only when given).
    """
    return filter_attributes(filter_date_range(view, start_date, end_date), route_type, source_name, dest_name)


def filter_date_range(view: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Trips with ``start_date <= full_date <= end_date``; no filter unless both ends are given."""
    if start_date is None or end_date is None:
        return view
    return view.where(F.col("full_date").between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))


def filter_attributes(
    view: DataFrame, route_type: str | None = None, source_name: str | None = None, dest_name: str | None = None
) -> DataFrame:
    """Exact-text equality on route type, source name and destination name, each only when given."""
    out = view
    for column, value in (("route_type", route_type), ("source_name", source_name), ("dest_name", dest_name)):
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    return out


def trips_over_threshold(trips: DataFrame, threshold: float = 30) -> DataFrame:
    """Trips with ``time_deviation`` strictly above the threshold (NULL never passes)."""
    return trips.where(F.col("time_deviation") > F.lit(threshold)).select(*TRIP_LIST_COLUMNS)


def busiest_route(trips: DataFrame) -> str | None:
    """The route label with the most trips; ties go to the smallest label. None when there is none.

    One aggregation and a top-1; only the label reaches the driver.
    """
    top = (
        trips.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("route"))
        .limit(1)
        .collect()
    )
    return top[0]["route"] if top else None


def route_trips(trips: DataFrame, route: str | None = None) -> DataFrame:
    """The trips of one route label (exact text); the busiest route when none is given."""
    if route is None:
        route = busiest_route(trips)
    return trips.where(F.col("route") == F.lit(route)).select(*TRIP_LIST_COLUMNS)


def measure_bounds(trips: DataFrame) -> tuple[float | None, float | None]:
    """Largest actual distance and largest actual time: the default upper bounds of the range filter."""
    row = trips.agg(
        F.max("actual_distance_to_destination").alias("d"), F.max("actual_time").alias("t")
    ).collect()[0]
    return row["d"], row["t"]


def filter_measure_ranges(
    trips: DataFrame,
    min_distance: float = 0.0,
    max_distance: float | None = None,
    min_time: float = 0.0,
    max_time: float | None = None,
) -> DataFrame:
    """Trips whose actual distance and actual time lie in the inclusive ranges.

    Missing upper bounds default to the largest value of the input; NULL values
    never pass, so even the defaults drop missing and negative measures.
    """
    if max_distance is None or max_time is None:
        top_distance, top_time = measure_bounds(trips)
        max_distance = top_distance if max_distance is None else max_distance
        max_time = top_time if max_time is None else max_time
    if max_distance is None or max_time is None:
        return trips.where(F.lit(False)).select(*TRIP_LIST_COLUMNS)
    return trips.where(
        F.col("actual_distance_to_destination").between(F.lit(min_distance), F.lit(max_distance))
        & F.col("actual_time").between(F.lit(min_time), F.lit(max_time))
    ).select(*TRIP_LIST_COLUMNS)


def filter_options(view: DataFrame, fields=("route_type", "source_name", "dest_name", "route")) -> DataFrame:
    """Distinct non-NULL values of each filter field with their 1-based rank in code-point order.

    The values are made distinct per field before ranking, so each ranking task holds
    one field's distinct values, not its rows.
    """
    stacked = view.select(
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in fields])
        ).alias("o")
    ).select("o.field", "o.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("field").orderBy("value")
    return distinct.withColumn("rank", F.row_number().over(w).cast("int"))


def filter_bounds(view: DataFrame) -> DataFrame:
    """First and last date, largest deviation truncated toward zero, trip count, largest distance and time."""
    return view.agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.max("time_deviation").cast("bigint").alias("max_deviation"),
        F.count(F.lit(1)).alias("total_trips"),
        F.max("actual_distance_to_destination").alias("max_distance"),
        F.max("actual_time").alias("max_actual_time"),
    )


def orphan_facts(star: Star) -> DataFrame:
    """Facts the trip view drops, with a flag per key telling whether it resolves.

    Each key is checked against the distinct ids of its dimension with a left join;
    the id sets are dimension-sized.
    """
    f = star.fact_trips.select("trip_uuid", "date_id", "source_location_id", "destination_location_id", "vehicle_id")
    dates = star.dim_date.select("date_id").distinct().withColumn("date_found", F.lit(True))
    locs = star.dim_location.select("location_id").distinct()
    src = locs.select(F.col("location_id").alias("source_location_id"), F.lit(True).alias("source_found"))
    dst = locs.select(F.col("location_id").alias("destination_location_id"), F.lit(True).alias("destination_found"))
    veh = star.dim_vehicles.select("vehicle_id").distinct().withColumn("vehicle_found", F.lit(True))
    flags = (
        f.join(dates, "date_id", "left")
        .join(src, "source_location_id", "left")
        .join(dst, "destination_location_id", "left")
        .join(veh, "vehicle_id", "left")
        .select(
            "trip_uuid",
            *[
                F.coalesce(F.col(c), F.lit(False)).alias(c)
                for c in ("date_found", "source_found", "destination_found", "vehicle_found")
            ],
        )
    )
    return flags.where(
        ~(F.col("date_found") & F.col("source_found") & F.col("destination_found") & F.col("vehicle_found"))
    )
