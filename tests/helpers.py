"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from freightlens.schemas import RAW_FEED_SCHEMA, TRIP_VIEW_COLUMNS

_VIEW_TYPES = {
    "date_id": LongType(),
    "source_location_id": LongType(),
    "destination_location_id": LongType(),
    "vehicle_id": LongType(),
    "is_cutoff": BooleanType(),
    "is_weekend": BooleanType(),
    "full_date": DateType(),
    "month": IntegerType(),
    "year": IntegerType(),
}
_DOUBLES = {
    "actual_time",
    "osrm_time",
    "time_deviation",
    "actual_distance_to_destination",
    "osrm_distance",
    "segment_factor",
    "efficiency_ratio",
    "distance_efficiency",
}

VIEW_SCHEMA = StructType(
    [
        StructField(c, _VIEW_TYPES.get(c, DoubleType() if c in _DOUBLES else StringType()))
        for c in TRIP_VIEW_COLUMNS
    ]
)


def trip_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A trip view from partial rows; unspecified columns get plain defaults."""
    out = []
    for i, r in enumerate(rows):
        d = r.get("full_date", dt.date(2025, 3, 10))
        base = {
            "trip_uuid": f"trip-{i:04d}",
            "route_type": "Ftl",
            "date_id": 1,
            "source_location_id": 1,
            "destination_location_id": 2,
            "vehicle_id": 1,
            "actual_time": 100.0,
            "osrm_time": 80.0,
            "time_deviation": 20.0,
            "actual_distance_to_destination": 10.0,
            "osrm_distance": 9.0,
            "segment_factor": 1.0,
            "is_cutoff": False,
            "source_name": "A",
            "source_code": "CA",
            "dest_name": "B",
            "dest_code": "CB",
            "full_date": d,
            "day_of_week": d.strftime("%A"),
            "is_weekend": d.weekday() >= 5,
            "month": d.month,
            "year": d.year,
            "vehicle_type": "Unknown",
            "efficiency_ratio": 0.8,
            "distance_efficiency": 0.9,
        }
        base.update(r)
        if "route" not in r:
            base["route"] = f"{base['source_name']} → {base['dest_name']}"
        out.append(tuple(base.get(c) for c in TRIP_VIEW_COLUMNS))
    return spark.createDataFrame(out, VIEW_SCHEMA)


def feed_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A raw feed from partial rows, numbered in list order; unspecified fields get valid defaults."""
    out = []
    for i, r in enumerate(rows):
        base = {
            "ingest_seq": i + 1,
            "feed_file": "f1",
            "received_at": dt.datetime(2025, 3, 10, 12, 0, 0),
            "trip_creation_time": "2025-03-10 08:00:00",
            "route_schedule_uuid": "s1",
            "route_type": "FTL",
            "trip_uuid": f"t{i}",
            "source_center": "C1",
            "source_name": "alpha_dc (north)",
            "destination_center": "C2",
            "destination_name": "beta hub",
            "od_start_time": "2025-03-10 08:00:00",
            "od_end_time": "2025-03-10 09:00:00",
            "start_scan_to_end_scan": "60",
            "is_cutoff": "False",
            "cutoff_factor": "1",
            "cutoff_timestamp": "2025-03-10 09:00:00",
            "actual_distance_to_destination": "10",
            "actual_time": "100",
            "osrm_time": "80",
            "osrm_distance": "9",
            "factor": "1.25",
            "segment_actual_time": "100",
            "segment_osrm_time": "80",
            "segment_osrm_distance": "9",
            "segment_factor": "1.25",
        }
        base.update(r)
        out.append(tuple(base[f.name] for f in RAW_FEED_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_FEED_SCHEMA)
