"""Aggregated reports over the star schema and the (filtered) trip view.

Every report is a grouped or global aggregation with partial aggregation before
the shuffle, so a hot group (a national hub, a busy route) reaches the reducers as
one partial row per map task. Top-k reports use an ordered limit, which keeps k
rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.expressions import count_true, round_half_even
from freightlens.operators.views import Star, busiest_route, trips_over_threshold

# Weekday names in report order, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def daily_stats(star: Star) -> DataFrame:
    """Per creation date over all stored trips: count, mean deviation, cutoffs, mean distance.

    Only the date key is joined, so facts with unknown locations or vehicles still count.
    """
    dates = star.dim_date.select("date_id", "full_date")
    return (
        star.fact_trips.join(dates, "date_id", "inner")
        .groupBy("full_date")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("time_deviation").alias("avg_deviation"),
            count_true("is_cutoff").alias("cutoff_count"),
            F.avg("actual_distance_to_destination").alias("avg_distance"),
        )
        .orderBy("full_date")
    )


def route_performance(star: Star, min_trips_exclusive: int = 10) -> DataFrame:
    """Source and destination name pairs with more than ``min_trips_exclusive`` stored trips.

    Joins only the two location roles; codes with the same name merge. Busiest first.
    """
    src = star.dim_location.select(
        F.col("location_id").alias("source_location_id"), F.col("center_name").alias("source")
    )
    dst = star.dim_location.select(
        F.col("location_id").alias("destination_location_id"), F.col("center_name").alias("destination")
    )
    return (
        star.fact_trips.join(src, "source_location_id", "inner")
        .join(dst, "destination_location_id", "inner")
        .groupBy("source", "destination")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("time_deviation").alias("avg_deviation"),
            F.avg("actual_time").alias("avg_actual_time"),
            F.avg("osrm_time").alias("avg_predicted_time"),
            count_true("is_cutoff").alias("cutoff_violations"),
        )
        .where(F.col("trip_count") > F.lit(min_trips_exclusive))
        .orderBy(F.desc("trip_count"), "source", "destination")
    )


def kpi_columns(efficiency_target: float = 100.0, on_time_target: float = 95.0) -> list:
    """Aggregate expressions of the headline KPIs over a group of trip-view rows."""
    total = F.count(F.lit(1))
    on_time = F.count_if(F.col("is_cutoff") == F.lit(False))
    efficiency = F.coalesce(F.avg("efficiency_ratio") * F.lit(100.0), F.lit(0.0))
    on_time_pct = on_time * F.lit(100.0) / total
    return [
        total.alias("total_trips"),
        on_time_pct.alias("on_time_pct"),
        count_true("is_cutoff").alias("cutoff_count"),
        F.avg("time_deviation").alias("avg_deviation"),
        efficiency.alias("efficiency_pct"),
        (on_time_pct - F.lit(on_time_target)).alias("on_time_gap"),
        F.when(efficiency != F.lit(0.0), efficiency - F.lit(efficiency_target)).alias("efficiency_gap"),
    ]


def trip_kpis(trips: DataFrame) -> DataFrame:
    """Headline numbers over all given trips; no row when there are none.

    On-time share counts rows whose flag is false (a NULL flag is not on time);
    efficiency is 100 times the mean of the per-trip ratios, 0 when none is known.
    """
    return trips.agg(*kpi_columns()).where(F.col("total_trips") > 0)


def daily_kpis(trips: DataFrame) -> DataFrame:
    """The headline KPIs for each creation date on its own."""
    return trips.groupBy("full_date").agg(*kpi_columns()).orderBy("full_date")


def deviation_bounds(trips: DataFrame) -> tuple[float | None, float | None]:
    row = trips.agg(F.min("time_deviation").alias("lo"), F.max("time_deviation").alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def deviation_histogram(trips: DataFrame, bins: int = 50) -> DataFrame:
    """Counts of ``time_deviation`` in ``bins`` equal-width bins from its minimum to its maximum.

    The maximum falls in the last bin; a constant column has one bin. The two bounds
    come from one aggregation; the binning is a grouped count.
    """
    lo, hi = deviation_bounds(trips)
    values = trips.where(F.col("time_deviation").isNotNull())
    if lo is None:
        return values.select(
            F.lit(0).alias("bin"), F.lit(0.0).alias("bin_start"), F.lit(0.0).alias("bin_end"),
            F.lit(0).cast("bigint").alias("trip_count"),
        ).where(F.lit(False))
    width = hi - lo
    x = F.col("time_deviation")
    if width == 0:
        bin_expr = F.lit(0)
    else:
        bin_expr = F.least(F.floor((x - F.lit(lo)) * F.lit(float(bins)) / F.lit(width)), F.lit(bins - 1))
    counted = values.groupBy(bin_expr.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("trip_count"))
    b = F.col("bin").cast("double")
    return counted.select(
        "bin",
        (F.lit(lo) + b * F.lit(width) / F.lit(float(bins))).alias("bin_start"),
        (F.lit(lo) + (b + F.lit(1.0)) * F.lit(width) / F.lit(float(bins))).alias("bin_end"),
        "trip_count",
    ).orderBy("bin")


def route_type_distribution(trips: DataFrame) -> DataFrame:
    """Trips per route type with its share of all typed trips, largest first.

    The share's denominator is a window over the aggregated rows (one per route type).
    """
    counts = (
        trips.where(F.col("route_type").isNotNull())
        .groupBy("route_type")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    total = F.sum("trip_count").over(Window.partitionBy())
    return counts.withColumn("share_pct", F.col("trip_count") * F.lit(100.0) / total).orderBy(
        F.desc("trip_count"), "route_type"
    )


def route_aggregates(trips: DataFrame, threshold: float = 30) -> DataFrame:
    """Every per-route figure the route reports need, from one grouped aggregation."""
    return (
        trips.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("time_deviation").alias("avg_deviation"),
            F.max("time_deviation").alias("max_deviation"),
            F.avg("efficiency_ratio").alias("avg_efficiency"),
            count_true("is_cutoff").alias("cutoff_count"),
            F.count_if(F.col("time_deviation") > F.lit(threshold)).alias("over_threshold"),
        )
    )


def route_scorecard(trips: DataFrame, threshold: float = 30, efficiency_floor: float = 0.7) -> DataFrame:
    """All routes in one pass, with the critical-delay and low-efficiency flags (false when the mean is NULL)."""
    agg = route_aggregates(trips, threshold)
    return agg.select(
        "route",
        "trip_count",
        "avg_deviation",
        "max_deviation",
        "avg_efficiency",
        "cutoff_count",
        "over_threshold",
        F.coalesce(F.col("avg_deviation") > F.lit(2 * threshold), F.lit(False)).alias("critical"),
        F.coalesce(F.col("avg_efficiency") < F.lit(efficiency_floor), F.lit(False)).alias("inefficient"),
    )


def problem_routes(trips: DataFrame, threshold: float = 30, k: int = 10) -> DataFrame:
    """Routes with the most trips above the threshold: violations, mean and worst deviation, cutoffs."""
    late = trips_over_threshold(trips, threshold).where(F.col("route").isNotNull())
    return (
        late.groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("violation_count"),
            round_half_even(F.avg("time_deviation")).alias("avg_deviation"),
            round_half_even(F.max("time_deviation")).alias("max_deviation"),
            count_true("is_cutoff").alias("cutoff_count"),
        )
        .orderBy(F.desc("violation_count"), "route")
        .limit(k)
    )


def top_routes_by_volume(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the most trips, with rounded mean deviation and cutoffs."""
    return (
        trips.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            round_half_even(F.avg("time_deviation")).alias("avg_deviation"),
            count_true("is_cutoff").alias("cutoff_count"),
        )
        .orderBy(F.desc("trip_count"), "route")
        .limit(k)
    )


def route_efficiency(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Routes with at least ``min_trips`` trips: mean efficiency ratio, count and mean deviation."""
    return (
        trips.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(
            F.avg("efficiency_ratio").alias("avg_efficiency"),
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("time_deviation").alias("avg_deviation"),
        )
        .where(F.col("trip_count") >= F.lit(min_trips))
    )


def route_deviation_matrix(star: Star, k: int = 20) -> DataFrame:
    """Mean deviation for every (source, destination) among the k busiest pairs' names, 0 elsewhere.

    The k pairs are gathered into one bounded row and expanded with generators, so
    the grid (at most k x k cells) needs no join.
    """
    top = route_performance(star).limit(k)
    cells = top.agg(
        F.collect_list(F.struct("source", "destination", "avg_deviation")).alias("cells"),
        F.array_distinct(F.collect_list("source")).alias("sources"),
        F.array_distinct(F.collect_list("destination")).alias("destinations"),
    )
    grid = cells.select("cells", F.explode("sources").alias("source"), "destinations").select(
        "cells", "source", F.explode("destinations").alias("destination")
    )
    hit = F.filter(
        "cells", lambda c: (c["source"] == F.col("source")) & (c["destination"] == F.col("destination"))
    )
    return grid.select(
        "source",
        "destination",
        F.coalesce(F.get(hit, 0)["avg_deviation"], F.lit(0.0)).alias("avg_deviation"),
    )


def day_of_week_stats(trips: DataFrame) -> DataFrame:
    """Per weekday present: trips, rounded mean deviation and cutoffs, Monday first."""
    order = F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), F.col("day_of_week"))
    return (
        trips.groupBy("day_of_week")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            round_half_even(F.avg("time_deviation")).alias("avg_deviation"),
            count_true("is_cutoff").alias("cutoff_count"),
        )
        .where(F.col("day_of_week").isNotNull())
        .orderBy(order, "day_of_week")
    )


def weekend_comparison(trips: DataFrame) -> DataFrame:
    """Weekday against weekend: trips, rounded mean deviation and actual time, cutoffs; only groups present."""
    return (
        trips.where(F.col("is_weekend").isNotNull())
        .groupBy("is_weekend")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            round_half_even(F.avg("time_deviation")).alias("avg_deviation"),
            round_half_even(F.avg("actual_time")).alias("avg_actual_time"),
            count_true("is_cutoff").alias("cutoff_count"),
        )
        .select(
            F.when(F.col("is_weekend"), F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("period"),
            "trip_count",
            "avg_deviation",
            "avg_actual_time",
            "cutoff_count",
        )
        .orderBy("period")
    )


def vehicle_stats(trips: DataFrame) -> DataFrame:
    """Per vehicle type: trips, rounded mean deviation and mean actual distance."""
    return (
        trips.where(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            round_half_even(F.avg("time_deviation")).alias("avg_deviation"),
            round_half_even(F.avg("actual_distance_to_destination")).alias("avg_distance"),
        )
    )


def _route_rows(trips: DataFrame, route: str | None) -> tuple[DataFrame, str | None]:
    if route is None:
        route = busiest_route(trips)
    return trips.where(F.col("route") == F.lit(route)), route


def route_summary(trips: DataFrame, route: str | None = None) -> DataFrame:
    """One route's card: trips, mean/min/max deviation, mean distance and success share.

    A NULL cutoff flag counts as a success here. No row when the route has no trips.
    """
    rows, route = _route_rows(trips, route)
    n = F.count(F.lit(1))
    return (
        rows.agg(
            n.alias("trip_count"),
            F.avg("time_deviation").alias("avg_deviation"),
            F.min("time_deviation").alias("min_deviation"),
            F.max("time_deviation").alias("max_deviation"),
            F.avg("actual_distance_to_destination").alias("avg_distance"),
            ((n - count_true("is_cutoff")) * F.lit(100.0) / n).alias("success_pct"),
        )
        .where(F.col("trip_count") > 0)
        .select(F.lit(route).alias("route"), "*")
    )


def route_daily_trend(trips: DataFrame, route: str | None = None) -> DataFrame:
    """One route's mean deviation and trip count per date."""
    rows, _ = _route_rows(trips, route)
    return (
        rows.groupBy("full_date")
        .agg(F.avg("time_deviation").alias("avg_deviation"), F.count(F.lit(1)).alias("trip_count"))
        .orderBy("full_date")
    )


def route_daily_trend_all(trips: DataFrame) -> DataFrame:
    """Mean deviation and trip count per route and date, every route at once."""
    return (
        trips.where(F.col("route").isNotNull())
        .groupBy("route", "full_date")
        .agg(F.avg("time_deviation").alias("avg_deviation"), F.count(F.lit(1)).alias("trip_count"))
    )


def recent_route_trips(trips: DataFrame, route: str | None = None, k: int = 10) -> DataFrame:
    """A route's k latest trips by date; among equal dates the smallest ``trip_uuid`` first."""
    rows, _ = _route_rows(trips, route)
    return (
        rows.select("trip_uuid", "full_date", "actual_time", "osrm_time", "time_deviation", "is_cutoff")
        .orderBy(F.desc("full_date"), F.asc("trip_uuid"))
        .limit(k)
    )



# Item that each grouped summary is about, and the column it comes from.
SUMMARY_ITEMS = {
    "date": "full_date",
    "weekday": "day_of_week",
    "route_type": "route_type",
    "vehicle_type": "vehicle_type",
    "route": "route",
}


def item_summaries(trips: DataFrame, threshold: float = 30) -> DataFrame:
    """Trips, mean deviation, cutoffs and late trips in total and per date, weekday, type, vehicle and route.

    All six reports come from one pass over the trips. ``item`` is the group's value as text,
    ``all`` in the report ``total``.
    """
    columns = list(SUMMARY_ITEMS.values())
    everything = 2 ** len(columns) - 1
    report, item = F.when(F.col("grouping") == everything, "total"), F.when(F.col("grouping") == everything, "all")
    for place, (name, column) in enumerate(SUMMARY_ITEMS.items()):
        # Spark sets one bit for each column that a row is not grouped by, the first column's the highest.
        only = F.col("grouping") == everything - 2 ** (len(columns) - 1 - place)
        report, item = report.when(only, name), item.when(only, F.col(column).cast("string"))
    return (
        trips.groupingSets([[], *[[c] for c in columns]], *columns)
        .agg(
            F.grouping_id().alias("grouping"),
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("time_deviation").alias("avg_deviation"),
            count_true("is_cutoff").alias("cutoff_count"),
            F.count_if(F.col("time_deviation") > F.lit(threshold)).alias("late_count"),
        )
        .where("trip_count > 0")
        .select(report.alias("report"), item.alias("item"), "trip_count", "avg_deviation", "cutoff_count", "late_count")
    )
