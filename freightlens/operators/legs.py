"""Whole trips: the feed's segments rolled up to legs, and what legs say about trips and centres.

The stored facts keep only a trip's first segment. These operators add up all of them. Every
total is exact before it becomes a double, so rows may arrive in any order and in any files
and still give identical results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.expressions import exact_sum, minutes_between, strip_whitespace
from freightlens.schemas import ARRIVAL_FIELDS, CLEAN_COLUMNS

LEG_KEY = ("trip_uuid", "source_center", "destination_center")

# Feed columns that a trip's restated fact needs beside those of its legs.
WHOLE_TRIP_FIELDS = (
    "trip_creation_time",
    "route_type",
    "source_name",
    "destination_name",
    "actual_distance_to_destination",
    "is_cutoff",
)

# Measures of a stored fact that a trip sent again may contradict.
RESENT_FIELDS = (
    "actual_time",
    "osrm_time",
    "time_deviation",
    "actual_distance_to_destination",
    "osrm_distance",
    "segment_factor",
)

# Rows of a hub's links that one task handles when relays are searched.
LINKS_PER_TASK = 1000


def leg_rows(accepted: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The accepted feed rows that legs count: each row once, however often or late it was sent again.

    Rows are the same when they agree in every cleaned column except those on arrival. Within a
    leg they are told apart by a 128-bit hash, so the shuffle carries the leg's key, the hash and
    the columns a leg needs (and ``carried``), not the whole row. ``ingest_seq`` is the lowest
    of the equal rows.
    """
    fields = [c for c in CLEAN_COLUMNS if c not in ARRIVAL_FIELDS]
    compared = [F.col(c) for c in fields] + [F.col(c).isNull() for c in fields]
    needed = ["od_start_time", "od_end_time", "segment_actual_time", "segment_osrm_time", "segment_osrm_distance"]
    needed += [c for c in carried if c not in needed]
    keyed = accepted.select(
        "trip_uuid",
        *[strip_whitespace(c).alias(c) for c in LEG_KEY[1:]],
        F.xxhash64(*compared).alias("_hash"),
        F.xxhash64(F.lit(1), *compared).alias("_other_hash"),
        "ingest_seq",
        *needed,
    )
    first = F.min(F.struct("ingest_seq", *needed)).alias("_row")
    return keyed.groupBy(*LEG_KEY, "_hash", "_other_hash").agg(first).select(*LEG_KEY, "_row.*")


def trip_legs(rows: DataFrame, *further: Column) -> DataFrame:
    """One row per trip, source and destination centre with the leg's full times and distance.

    ``rows`` come from :func:`leg_rows`. Legs are numbered from 1 within their trip by start
    time, those without one last. ``further`` aggregates over a leg's rows become columns at the end.
    """
    legs = rows.groupBy(*LEG_KEY).agg(
        F.count(F.lit(1)).alias("segment_count"),
        F.min("od_start_time").alias("start_time"),
        F.max("od_end_time").alias("end_time"),
        exact_sum("segment_actual_time").alias("actual_minutes"),
        exact_sum("segment_osrm_time").alias("predicted_minutes"),
        exact_sum("segment_osrm_distance").alias("predicted_km"),
        *further,
    )
    in_order = Window.partitionBy("trip_uuid").orderBy(F.col("start_time").asc_nulls_last(), *LEG_KEY[1:])
    return legs.select(
        *LEG_KEY,
        F.row_number().over(in_order).alias("leg_no"),
        "segment_count",
        "start_time",
        "end_time",
        "actual_minutes",
        "predicted_minutes",
        "predicted_km",
        *legs.columns[9:],
    )


def trip_totals(legs: DataFrame) -> DataFrame:
    """Each trip's driving time, delay and distance over all its legs, and the time from start to end."""
    totals = legs.groupBy("trip_uuid").agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        exact_sum("actual_minutes").alias("actual_minutes"),
        exact_sum("predicted_minutes").alias("predicted_minutes"),
        exact_sum("predicted_km").alias("predicted_km"),
    )
    return totals.select(
        "trip_uuid",
        "leg_count",
        "start_time",
        "end_time",
        minutes_between("start_time", "end_time").alias("elapsed_minutes"),
        "actual_minutes",
        "predicted_minutes",
        "predicted_km",
        (F.col("actual_minutes") - F.col("predicted_minutes")).alias("deviation_minutes"),
    )


def stops(legs: DataFrame) -> DataFrame:
    """``center_code`` and ``wait`` in minutes for each pair of legs that follow each other at one centre.

    The wait is negative when the next leg starts before the last one has ended. Pairs without
    both times are left out.
    """
    in_order = Window.partitionBy("trip_uuid").orderBy("leg_no")
    pairs = legs.select(
        F.col("destination_center").alias("center_code"),
        F.lead("source_center").over(in_order).alias("next_center"),
        minutes_between("end_time", F.lead("start_time").over(in_order)).alias("wait"),
    )
    return pairs.where("center_code = next_center and wait is not null").select("center_code", "wait")


def medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of ``value`` for each ``key``, also when one key holds very many rows.

    Equal values are counted together. Counts per whole number say in which of them the middle
    lies, and only the values there are put in order.
    """
    tally = values.groupBy(key, value).agg(F.count(F.lit(1)).alias("n")).withColumn("cell", F.floor(value))
    by_cell = Window.partitionBy(key).orderBy("cell")
    total = F.sum("n").over(Window.partitionBy(key))
    cells = (
        tally.groupBy(key, "cell")
        .agg(F.sum("n").alias("n"))
        .select(key, "cell", (F.sum("n").over(by_cell) - F.col("n")).alias("before"), "n", total.alias("total"))
        .withColumn("lower", F.floor((F.col("total") - 1) / 2))
        .withColumn("upper", F.floor(F.col("total") / 2))
        .where("before <= upper and before + n > lower")
        .drop("n")
    )
    last = F.col("before") + F.sum("n").over(Window.partitionBy(key, "cell").orderBy(value))
    placed = tally.join(cells, [key, "cell"]).withColumn("last", last).withColumn("first", F.col("last") - F.col("n"))

    def at(rank: str):
        return F.max(F.when((F.col("first") <= F.col(rank)) & (F.col("last") > F.col(rank)), F.col(value)))

    return placed.groupBy(key).agg(((at("lower") + at("upper")) / 2).alias("median"))


def centre_wait_times(waits: DataFrame) -> DataFrame:
    """Number, mean, exact median and maximum of the waits at each centre, longest mean first.

    ``waits`` come from :func:`stops` and are read three times.
    """
    means = waits.groupBy("center_code").agg(
        F.count(F.lit(1)).alias("stop_count"),
        (exact_sum("wait") / F.count(F.lit(1))).alias("avg_wait"),
        F.max("wait").alias("max_wait"),
    )
    return (
        means.join(medians(waits, "center_code", "wait"), "center_code")
        .select("center_code", "stop_count", "avg_wait", F.col("median").alias("median_wait"), "max_wait")
        .orderBy(F.desc("avg_wait"), "center_code")
    )


def connections(legs: DataFrame) -> DataFrame:
    """Each pair of different centres with driven legs: ``leg_count`` and mean ``minutes``."""
    driven = legs.where("actual_minutes is not null and source_center != destination_center")
    return driven.groupBy("source_center", "destination_center").agg(
        F.count(F.lit(1)).alias("leg_count"), (exact_sum("actual_minutes") / F.count(F.lit(1))).alias("minutes")
    )


def relay_alternatives(links: DataFrame, waits: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """For each connection the quickest way through one other centre, with the mean wait there.

    ``links`` come from :func:`connections` and ``waits`` from :func:`centre_wait_times`. A relay is a
    centre that the source leads to and that leads to the destination. Candidates are taken from
    whichever of the two has fewer links, which keeps their number far below all two-step ways
    through the hubs, and the links of a hub are dealt to several tasks.
    """
    out = links.groupBy("source_center").agg(F.count(F.lit(1)).alias("out_links"))
    into = links.groupBy("destination_center").agg(F.count(F.lit(1)).alias("in_links"))
    direct = links.join(out, "source_center").join(into, "destination_center")
    waiting = waits.select(F.col("center_code").alias("via_center"), "avg_wait")

    def parts(count: str):
        return F.ceil(F.col(count) / links_per_task)

    # First steps, and last steps with the wait before them; each with the part of its hub it belongs to.
    first_steps = links.join(out, "source_center").select(
        F.col("source_center").alias("from"),
        F.col("destination_center").alias("via_center"),
        F.col("minutes").alias("first_minutes"),
        F.pmod(F.xxhash64("destination_center"), parts("out_links")).alias("part"),
    )
    last_steps = links.join(into, "destination_center").select(
        F.col("source_center").alias("via_center"),
        F.col("destination_center").alias("to"),
        F.col("minutes").alias("last_minutes"),
        F.pmod(F.xxhash64("source_center"), parts("in_links")).alias("part"),
    )

    def in_parts(rows: DataFrame, count: str) -> DataFrame:
        return rows.select(
            F.col("source_center").alias("from"),
            F.col("destination_center").alias("to"),
            F.explode(F.sequence(F.lit(0).cast("long"), parts(count) - 1)).alias("part"),
        )

    from_source = in_parts(direct.where("out_links <= in_links"), "out_links").join(first_steps, ["from", "part"])
    from_destination = in_parts(direct.where("out_links > in_links"), "in_links").join(last_steps, ["to", "part"])
    relays = (
        from_source.join(last_steps.drop("part"), ["via_center", "to"])
        .unionByName(from_destination.join(first_steps.drop("part"), ["from", "via_center"]))
        .join(waiting, "via_center")
        .select("from", "to", (F.col("first_minutes") + F.col("avg_wait") + F.col("last_minutes")).alias("minutes"), "via_center")
    )
    best = relays.groupBy("from", "to").agg(F.min(F.struct("minutes", "via_center")).alias("best"))
    return links.join(
        best, (F.col("source_center") == F.col("from")) & (F.col("destination_center") == F.col("to"))
    ).select(
        "source_center",
        "destination_center",
        "leg_count",
        F.col("minutes").alias("direct_minutes"),
        "best.via_center",
        F.col("best.minutes").alias("relay_minutes"),
        (F.col("best.minutes") < F.col("minutes")).alias("relay_faster"),
    )


def whole_trips(rows: DataFrame) -> DataFrame:
    """Each trip's fact over all its legs, with the date, codes and names of its first and last leg.

    ``rows`` come from :func:`leg_rows` and carry ``WHOLE_TRIP_FIELDS``. Distance adds up the furthest
    point of each leg; a trip hit a cutoff when any of its rows did.
    """
    told = F.struct("ingest_seq", "trip_creation_time", "route_type", "source_name", "destination_name")
    legs = trip_legs(
        rows,
        F.min(told).alias("told"),
        F.max("actual_distance_to_destination").alias("km"),
        F.max("is_cutoff").alias("hit"),
    )
    ends = F.struct("told", "source_center", "destination_center")
    trips = legs.groupBy("trip_uuid").agg(
        F.count(F.lit(1)).alias("leg_count"),
        F.min_by(ends, "leg_no").alias("first"),
        F.max_by(ends, "leg_no").alias("last"),
        exact_sum("actual_minutes").alias("actual_time"),
        exact_sum("predicted_minutes").alias("osrm_time"),
        exact_sum("km").alias("actual_distance_to_destination"),
        exact_sum("predicted_km").alias("osrm_distance"),
        F.max("hit").alias("is_cutoff"),
    )
    return trips.select(
        "trip_uuid",
        "leg_count",
        F.to_date("first.told.trip_creation_time").alias("full_date"),
        "first.told.route_type",
        "first.source_center",
        "first.told.source_name",
        "last.destination_center",
        "last.told.destination_name",
        "actual_time",
        "osrm_time",
        (F.col("actual_time") - F.col("osrm_time")).alias("time_deviation"),
        "actual_distance_to_destination",
        "osrm_distance",
        "is_cutoff",
    )


def route_delay_changes(trips: DataFrame, least_trips: int = 5) -> DataFrame:
    """Since when each route runs later or earlier: the date that splits its trips' delays best.

    ``trips`` come from :func:`whole_trips`. Trips are first added up per route and date. Each date with
    ``least_trips`` on both sides splits a route in two, and the split with the largest squared
    difference of means, weighed by the numbers of trips, wins; the earliest of practically equal ones.
    """
    route = ("source_center", "destination_center")
    days = trips.where("time_deviation is not null").groupBy(*route, "full_date").agg(
        F.count(F.lit(1)).alias("n"), exact_sum("time_deviation").alias("delay")
    )
    before = Window.partitionBy(*route).orderBy("full_date").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*route).orderBy("full_date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    splits = (
        days.withColumn("trips_before", F.sum("n").over(before))
        .withColumn("trips_after", F.sum("n").over(after))
        .withColumn("avg_before", F.sum("delay").over(before) / F.col("trips_before"))
        .withColumn("avg_after", F.sum("delay").over(after) / F.col("trips_after"))
        .where((F.col("trips_before") >= least_trips) & (F.col("trips_after") >= least_trips))
    )
    weight = F.col("trips_before") * F.col("trips_after") / (F.col("trips_before") + F.col("trips_after"))
    scored = splits.withColumn("score", weight * F.pow(F.col("avg_after") - F.col("avg_before"), F.lit(2)))
    highest = F.max("score").over(Window.partitionBy(*route))
    figures = ("trips_before", "trips_after", "avg_before", "avg_after")
    return (
        scored.withColumn("highest", highest)
        .where(F.col("highest") - F.col("score") <= F.greatest(F.lit(1e-6), F.col("highest") * 1e-9))
        .groupBy(*route)
        .agg(F.min(F.struct("full_date", *figures)).alias("best"))
        .select(*route, F.col("best.full_date").alias("change_date"), *[f"best.{c}" for c in figures])
    )


def fleet_peaks(legs: DataFrame) -> DataFrame:
    """Per date with a departure or arrival: the most legs under way at once, when first, and on average.

    A leg is under way from its start up to, not including, its end. Starts and ends are added up
    per moment. Running counts go hour by hour from the number under way when the hour begins, so
    no task sees more than one hour's moments.
    """
    driven = legs.where("start_time < end_time")
    changes = F.array(
        F.struct(F.col("start_time").alias("moment"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("moment"), F.lit(-1).alias("change")),
    )
    moments = driven.select(F.inline(changes)).groupBy("moment").agg(F.sum("change").alias("change"))
    hour = F.date_trunc("hour", "moment").cast("timestamp_ntz")
    moments = moments.withColumn("hour", hour)
    dates = moments.select(F.to_date("hour").alias("date")).distinct()
    hours = dates.select(
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"), F.col("date").cast("timestamp_ntz").alias("midnight")
    ).select((F.col("midnight") + F.make_dt_interval(hours=F.col("h"))).alias("hour"), F.lit(0).cast("long").alias("change"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    under_way = (
        moments.select("hour", "change")
        .unionByName(hours)
        .groupBy("hour")
        .agg(F.sum("change").alias("change"))
        .select(F.col("hour").alias("of"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("at_start"))
    )
    in_order = Window.partitionBy("hour").orderBy("moment")
    next_moment = F.coalesce(F.lead("moment").over(in_order), F.col("hour") + F.make_dt_interval(hours=F.lit(1)))
    counted = (
        moments.unionByName(hours.withColumn("moment", F.col("hour")))
        .groupBy("hour", "moment")
        .agg(F.sum("change").alias("change"))
        .join(under_way, F.col("hour") == F.col("of"))
        .withColumn("legs", F.col("at_start") + F.sum("change").over(in_order))
        .withColumn("minutes", minutes_between(F.col("moment"), next_moment))
    )
    peak = F.min(F.struct((-F.col("legs")).alias("fewest"), "moment"))
    return (
        counted.groupBy(F.to_date("hour").alias("date"))
        .agg(peak.alias("peak"), exact_sum(F.col("legs") * F.col("minutes")).alias("leg_minutes"))
        .select(
            "date",
            (-F.col("peak.fewest")).alias("peak_legs"),
            F.col("peak.moment").alias("peak_time"),
            (F.col("leg_minutes") / 1440).alias("avg_legs"),
        )
    )


def resent_trip_changes(first_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Each measure in which a trip that was sent again differs from its stored fact.

    A missing value differs from any number, and two missing values are equal.
    """
    stored = facts.select("trip_uuid", F.struct(*RESENT_FIELDS).alias("stored"))
    pairs = F.array(
        *[
            F.struct(
                F.lit(c).alias("field"),
                "ingest_seq",
                F.col(f"stored.{c}").alias("stored_value"),
                F.col(c).alias("sent_value"),
            )
            for c in RESENT_FIELDS
        ]
    )
    changed = F.filter(pairs, lambda p: ~p["stored_value"].eqNullSafe(p["sent_value"]))
    return first_rows.join(stored, "trip_uuid").select("trip_uuid", F.inline(changed))
