"""Audits of the raw feed that help run the loads: renamed centres, late arrivals, hub skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def centre_name_variants(accepted: DataFrame) -> DataFrame:
    """Centre codes that appear with more than one cleaned name, one row per (code, name).

    A renamed centre splits into two location members; this lists them with how many
    rows used each name and when the name was first and last received. The window
    counting names per code runs over the (code, name) aggregates, one row per name.
    """
    roles = F.array(
        F.struct(F.col("source_center").alias("center_code"), F.col("source_name").alias("center_name")),
        F.struct(F.col("destination_center").alias("center_code"), F.col("destination_name").alias("center_name")),
    )
    uses = accepted.select(F.inline(roles), "received_at")
    per_name = uses.groupBy("center_code", "center_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    names = F.count(F.lit(1)).over(Window.partitionBy("center_code"))
    return (
        per_name.withColumn("names_for_code", names)
        .where(F.col("names_for_code") > 1)
        .orderBy("center_code", "first_received", "center_name")
    )


def feed_arrival_lag(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Rows and the lag in hours from trip creation to arrival (min, median, max), per feed file and per creation date.

    Rows about a file have no ``creation_date`` and rows about a date no ``feed_file``.
    Creation times are wall-clock; they are read as UTC, in any session time zone, to
    compare with the arrival time. The median is a fixed-size sketch per row.
    """
    created = F.convert_timezone(F.lit("UTC"), F.current_timezone(), F.col("trip_creation_time")).cast("timestamp")
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(created)) / F.lit(3.6e9)
    return (
        cleaned.where(F.col("trip_creation_time").isNotNull())
        .withColumn("lag_hours", lag)
        .withColumn("creation_date", F.to_date("trip_creation_time"))
        .groupingSets([["feed_file"], ["creation_date"]], "feed_file", "creation_date")
        .agg(
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("row_count"),
            F.min("lag_hours").alias("min_lag_hours"),
            F.percentile_approx("lag_hours", 0.5, accuracy).alias("median_lag_hours"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
        .orderBy(F.col("creation_date").asc_nulls_first(), "received_at", "feed_file")
    )


def hub_load_share(accepted: DataFrame) -> DataFrame:
    """Per source centre: segment rows and distinct trips, each with its share of the total, largest first.

    Distinct trips are counted by grouping (centre, trip) first, so no task holds a
    set of trip ids. A trip with several source centres counts for each of them, so
    the trip shares can add up to more than 100.
    """
    trips = accepted.select("trip_uuid").distinct().count()
    per_trip = accepted.groupBy("source_center", "trip_uuid").agg(F.count(F.lit(1)).alias("rows"))
    per_centre = per_trip.groupBy("source_center").agg(
        F.sum("rows").alias("segment_count"), F.count(F.lit(1)).alias("trip_count")
    )
    everything = Window.partitionBy()
    return per_centre.select(
        "source_center",
        "segment_count",
        (F.col("segment_count") * F.lit(100.0) / F.sum("segment_count").over(everything)).alias("segment_share_pct"),
        "trip_count",
        (F.col("trip_count") * F.lit(100.0) / F.lit(trips)).alias("trip_share_pct"),
    ).orderBy(F.desc("segment_count"), "source_center")


def quarantine_by_file(flagged: DataFrame) -> DataFrame:
    """Rejected rows per feed file and reason, with the first rejected ``ingest_seq``.

    Shows which delivery brought the rejects that use up a load's error budget.
    """
    return (
        flagged.where(F.col("reject_reason").isNotNull())
        .groupBy("feed_file", F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.min("ingest_seq").alias("first_ingest_seq"))
        .orderBy("first_ingest_seq", "reason")
    )
