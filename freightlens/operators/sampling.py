"""Fixed-size random samples of trips for the scatter charts.

A sample of n trips is the n smallest values of a salted 64-bit hash of
``trip_uuid``: every trip is equally likely, the size is exact, and the ordered
limit keeps only n rows per task instead of sorting the whole input. The same
seed always draws the same trips, so a retried task cannot change the sample.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.views import filter_measure_ranges


def sample_trips(trips: DataFrame, n: int, seed: int | None = None) -> DataFrame:
    """Exactly min(n, rows) distinct trips drawn without replacement."""
    if seed is None:
        seed = random.randrange(1 << 31)
    key = F.xxhash64(F.lit(seed), F.col("trip_uuid"))
    return trips.orderBy(key, F.col("trip_uuid")).limit(n)


def segment_factor_sample(trips: DataFrame, n: int = 1000, seed: int | None = None) -> DataFrame:
    """Sampled trips with segment factor, deviation and route type, for the segment-factor scatter."""
    return sample_trips(trips, n, seed).select("trip_uuid", "segment_factor", "time_deviation", "route_type")


def distance_time_sample(
    trips: DataFrame,
    n: int = 500,
    seed: int | None = None,
    min_distance: float = 0.0,
    max_distance: float | None = None,
    min_time: float = 0.0,
    max_time: float | None = None,
) -> DataFrame:
    """Sampled range-filtered trips with distance, times, deviation, route and cutoff flag."""
    in_range = filter_measure_ranges(trips, min_distance, max_distance, min_time, max_time)
    return sample_trips(in_range, n, seed).select(
        "trip_uuid", "actual_distance_to_destination", "actual_time", "osrm_time", "time_deviation", "route", "is_cutoff"
    )
