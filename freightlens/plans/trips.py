"""Jobs over whole trips: legs, waits, relays, restated facts and what changed, from the raw feed.

Each function runs over the tables in ``data_dir`` (one ``<name>.parquet`` per table).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators import cleaning, delay_effects, forecast, legs, loading
from freightlens.session import new_work_dir, written
from freightlens.sources.tables import read_feed, read_star


def accepted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loadable feed rows, cleaned; repeats are still in."""
    return loading.accepted_rows(loading.with_reject_reason(cleaning.clean_segments(read_feed(spark, data_dir), dedupe=False)))


def trip_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip leg with its full times and distance."""
    return legs.trip_legs(legs.leg_rows(accepted_feed(spark, data_dir)))


def trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's driving time, delay and elapsed time over all its legs."""
    return legs.trip_totals(trip_legs(spark, data_dir))


def centre_wait_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where trips wait longest between two legs."""
    return legs.centre_wait_times(written(legs.stops(trip_legs(spark, data_dir)), "stops"))


def relay_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each direct connection the quickest relay through one other centre."""
    all_legs = written(trip_legs(spark, data_dir), "trip-legs")
    waits = legs.centre_wait_times(written(legs.stops(all_legs), "stops"))
    return legs.relay_alternatives(written(legs.connections(all_legs), "connections"), written(waits, "waits"))


def route_delay_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Since when each route runs later or earlier than before, and by how much."""
    rows = legs.leg_rows(accepted_feed(spark, data_dir), legs.WHOLE_TRIP_FIELDS)
    return legs.route_delay_changes(legs.whole_trips(rows))


def fleet_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many legs are on the road at once at most, per date."""
    return legs.fleet_peaks(written(trip_legs(spark, data_dir), "trip-legs"))


def resent_trip_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a trip sent again differs from its stored fact."""
    first = loading.first_row_per_trip(accepted_feed(spark, data_dir))
    return legs.resent_trip_changes(first, read_star(spark, data_dir).fact_trips)


def forecast_job(all_legs: DataFrame, out: str) -> DataFrame:
    """Learns from all but the last two weeks of legs and forecasts those.

    Writes the ``model``, the ``forecasts`` and their ``errors`` (beside those of the feed's predicted
    times) as tables in ``out``; returns the forecasts. The model serves later legs through
    ``forecast.forecast_leg_times``.
    """
    spark = all_legs.sparkSession
    split = written(forecast.split_by_time(all_legs), "leg-split")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(os.path.join(out, name))
        return spark.read.schema(df.schema).parquet(os.path.join(out, name))

    model = stored(forecast.fit_leg_times(split.where("not held_out")), "model")
    forecasts = stored(forecast.forecast_leg_times(split.where("held_out"), model), "forecasts")
    stored(forecast.forecast_errors(forecasts), "errors")
    return forecasts


def leg_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast times of the last two weeks of legs, learned from the legs before them."""
    forecasts = forecast_job(trip_legs(spark, data_dir), new_work_dir(spark, "leg-forecast"))
    return forecasts.select(*legs.LEG_KEY, "actual_minutes", "predicted_minutes", "forecast_minutes")


def centre_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which centres cause delays themselves, and which only look late because of their partners."""
    return delay_effects.centre_delay_effects(trip_legs(spark, data_dir))
