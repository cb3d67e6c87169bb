"""Column names and schemas of the trip feed, the cleaned feed and the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Columns that describe where and when a feed row arrived; they are not trip data.
ARRIVAL_FIELDS = ("ingest_seq", "feed_file", "received_at")

# The 23 trip fields of a raw feed row, in feed order. Two rows that agree on all of
# them are exact repeats.
TRIP_FIELDS = (
    "trip_creation_time",
    "route_schedule_uuid",
    "route_type",
    "trip_uuid",
    "source_center",
    "source_name",
    "destination_center",
    "destination_name",
    "od_start_time",
    "od_end_time",
    "start_scan_to_end_scan",
    "is_cutoff",
    "cutoff_factor",
    "cutoff_timestamp",
    "actual_distance_to_destination",
    "actual_time",
    "osrm_time",
    "osrm_distance",
    "factor",
    "segment_actual_time",
    "segment_osrm_time",
    "segment_osrm_distance",
    "segment_factor",
)

# The trip fields that a load into the star reads.
LOADED_FIELDS = (
    "trip_creation_time",
    "route_schedule_uuid",
    "route_type",
    "trip_uuid",
    "source_center",
    "source_name",
    "destination_center",
    "destination_name",
    "is_cutoff",
    "actual_distance_to_destination",
    "actual_time",
    "osrm_time",
    "osrm_distance",
    "segment_factor",
)

# Date-time fields parsed into wall-clock timestamps.
TIME_FIELDS = ("trip_creation_time", "od_start_time", "od_end_time", "cutoff_timestamp")

# Free-text labels that are stripped and title-cased.
LABEL_FIELDS = ("route_type", "source_name", "destination_name")

# Measures filled with 0 when missing, then parsed as numbers.
MEASURE_FIELDS = (
    "actual_time",
    "osrm_time",
    "factor",
    "actual_distance_to_destination",
    "osrm_distance",
    "segment_actual_time",
    "segment_osrm_time",
    "segment_osrm_distance",
    "segment_factor",
)

RAW_FEED_SCHEMA = StructType(
    [
        StructField("ingest_seq", LongType()),
        StructField("feed_file", StringType()),
        StructField("received_at", TimestampType()),
    ]
    + [StructField(name, StringType()) for name in TRIP_FIELDS]
)

_CLEAN_TYPES = {
    "ingest_seq": LongType(),
    "feed_file": StringType(),
    "received_at": TimestampType(),
    "trip_creation_time": TimestampNTZType(),
    "od_start_time": TimestampNTZType(),
    "od_end_time": TimestampNTZType(),
    "cutoff_timestamp": TimestampNTZType(),
    "is_cutoff": BooleanType(),
    "time_deviation": DoubleType(),
    **{name: DoubleType() for name in MEASURE_FIELDS},
}

# Column order of the cleaned feed.
CLEAN_COLUMNS = (
    "ingest_seq",
    "feed_file",
    "received_at",
    "trip_creation_time",
    "route_schedule_uuid",
    "route_type",
    "trip_uuid",
    "source_center",
    "source_name",
    "destination_center",
    "destination_name",
    "od_start_time",
    "od_end_time",
    "start_scan_to_end_scan",
    "is_cutoff",
    "cutoff_factor",
    "cutoff_timestamp",
    "actual_distance_to_destination",
    "actual_time",
    "osrm_time",
    "osrm_distance",
    "factor",
    "segment_actual_time",
    "segment_osrm_time",
    "segment_osrm_distance",
    "segment_factor",
    "time_deviation",
)

CLEAN_FEED_SCHEMA = StructType(
    [StructField(name, _CLEAN_TYPES.get(name, StringType())) for name in CLEAN_COLUMNS]
)

# The feed row that becomes a trip's fact, in feed terms (names rather than keys).
FIRST_ROW_COLUMNS = (
    "trip_uuid",
    "ingest_seq",
    "full_date",
    "source_center",
    "source_name",
    "destination_center",
    "destination_name",
    "route_schedule_uuid",
    "route_type",
    "actual_time",
    "osrm_time",
    "time_deviation",
    "actual_distance_to_destination",
    "osrm_distance",
    "segment_factor",
    "is_cutoff",
)

FIRST_ROW_SCHEMA = StructType(
    [
        StructField(name, DateType() if name == "full_date" else CLEAN_FEED_SCHEMA[name].dataType)
        for name in FIRST_ROW_COLUMNS
    ]
)

FACT_TRIPS_SCHEMA = StructType(
    [
        StructField("trip_uuid", StringType()),
        StructField("route_schedule_uuid", StringType()),
        StructField("route_type", StringType()),
        StructField("date_id", LongType()),
        StructField("source_location_id", LongType()),
        StructField("destination_location_id", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("actual_time", DoubleType()),
        StructField("osrm_time", DoubleType()),
        StructField("time_deviation", DoubleType()),
        StructField("actual_distance_to_destination", DoubleType()),
        StructField("osrm_distance", DoubleType()),
        StructField("segment_factor", DoubleType()),
        StructField("is_cutoff", BooleanType()),
    ]
)

DIM_DATE_SCHEMA = StructType(
    [
        StructField("date_id", LongType()),
        StructField("full_date", DateType()),
        StructField("day", IntegerType()),
        StructField("month", IntegerType()),
        StructField("year", IntegerType()),
        StructField("day_of_week", StringType()),
        StructField("is_weekend", BooleanType()),
    ]
)

DIM_LOCATION_SCHEMA = StructType(
    [
        StructField("location_id", LongType()),
        StructField("center_code", StringType()),
        StructField("center_name", StringType()),
        StructField("type", StringType()),
    ]
)

DIM_VEHICLES_SCHEMA = StructType(
    [StructField("vehicle_id", LongType()), StructField("vehicle_type", StringType())]
)

STAR_SCHEMAS = {
    "fact_trips": FACT_TRIPS_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
    "dim_location": DIM_LOCATION_SCHEMA,
    "dim_vehicles": DIM_VEHICLES_SCHEMA,
}

# Columns of the dashboard's trip view: the fact columns, then the looked-up and derived ones.
TRIP_VIEW_COLUMNS = tuple(FACT_TRIPS_SCHEMA.fieldNames()) + (
    "source_name",
    "source_code",
    "dest_name",
    "dest_code",
    "full_date",
    "day_of_week",
    "is_weekend",
    "month",
    "year",
    "vehicle_type",
    "route",
    "efficiency_ratio",
    "distance_efficiency",
)

# Rows a trip list shows: the trip, its route and date, and its measures.
TRIP_LIST_COLUMNS = (
    "trip_uuid",
    "route",
    "full_date",
    "actual_time",
    "osrm_time",
    "time_deviation",
    "actual_distance_to_destination",
    "is_cutoff",
)
