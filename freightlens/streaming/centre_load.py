"""Hourly departures and arrivals of each centre, kept current while the feed streams in.

The stream keeps one small state per leg: the different hours of its starts and ends, and when each
came. When a row moves the earliest start or the latest end, the leg is taken out of the old hour and
put into the new one, however late the row arrives. Repeated rows move nothing. Each micro-batch
writes its changes to its own folder with overwrite, so a batch that is replayed after a stop
replaces its changes instead of adding to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.expressions import hour_from_number, hour_number, strip_whitespace
from freightlens.operators import cleaning, loading
from freightlens.operators.legs import LEG_KEY

CHANGES_SCHEMA = "center_code string, hour_no long, departures long, arrivals long"


def centre_changes(stream: DataFrame) -> DataFrame:
    """The changes to each centre's hourly counts as a stream, from a stream of raw feed rows."""
    raw = cleaning.null_na_tokens(cleaning.normalize_column_names(stream))
    accepted = loading.accepted_rows(loading.with_reject_reason(cleaning.standardize_fields(raw)))
    hours = accepted.select(
        "trip_uuid",
        *[strip_whitespace(c).alias(c) for c in LEG_KEY[1:]],
        hour_number("od_start_time").alias("start_hour"),
        hour_number("od_end_time").alias("end_hour"),
        F.current_timestamp().alias("at"),
    )
    # A micro-batch has one time, so what came before the latest time is what earlier ones knew of the leg.
    legs = hours.groupBy(*LEG_KEY).agg(F.collect_set(F.struct("at", "start_hour", "end_hour")).alias("told"))
    before = F.filter("told", lambda t: t["at"] < F.array_max("told.at"))
    moved = legs.select(
        *LEG_KEY[1:],
        F.array_min(before["start_hour"]).alias("old_start"),
        F.array_min("told.start_hour").alias("start"),
        F.array_max(before["end_hour"]).alias("old_end"),
        F.array_max("told.end_hour").alias("end"),
    )

    def change(center: str, hour: str, departures: int, arrivals: int):
        return F.struct(
            F.col(center).alias("center_code"),
            F.col(hour).alias("hour_no"),
            F.lit(departures).cast("long").alias("departures"),
            F.lit(arrivals).cast("long").alias("arrivals"),
        )

    changes = F.array(
        change("source_center", "old_start", -1, 0),
        change("source_center", "start", 1, 0),
        change("destination_center", "old_end", 0, -1),
        change("destination_center", "end", 0, 1),
    )
    # A leg that stays where it was is taken out and put back, which adds up to nothing.
    return moved.select(F.inline(changes)).where("hour_no is not null")


def run_centre_stream(stream: DataFrame, work_dir: str, once: bool = True):
    """Starts the stream; with ``once`` it processes what has arrived and stops.

    Progress and state are kept in ``work_dir``, so a later call carries on where this one stopped.
    """
    changes = os.path.join(work_dir, "changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("center_code", "hour_no").agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
        totals.write.mode("overwrite").parquet(os.path.join(changes, f"batch={batch_id}"))

    writer = (
        centre_changes(stream)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    )
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()


def centre_load(changes: DataFrame) -> DataFrame:
    """Departures and arrivals per centre and hour, from the changes written so far."""
    return (
        changes.groupBy("center_code", "hour_no")
        .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))
        .where("departures > 0 or arrivals > 0")
        .select("center_code", hour_from_number("hour_no").alias("hour"), "departures", "arrivals")
    )


def centre_load_stream(stream: DataFrame, work_dir: str) -> DataFrame:
    """Processes the feed rows that have arrived and returns the counts up to now."""
    run_centre_stream(stream, work_dir).awaitTermination()
    return centre_load(stream.sparkSession.read.schema(CHANGES_SCHEMA).parquet(os.path.join(work_dir, "changes")))
