"""Forecasts of how long a leg takes, learned from earlier legs.

The model corrects the feed's predicted minutes: one ratio for all legs, and for each route an
offset that starts at zero and grows with the number of legs behind it. It is a small table, so
it can be stored and used for later legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.expressions import exact_sum

ROUTE = ("source_center", "destination_center")
HELD_OUT_DAYS = 14

# A route's offset is its mean error as if it had this many more legs without error.
LEGS_OF_TRUST = 20

# How many times the mean error a single leg's error may count.
LARGEST_ERROR = 10


def split_by_time(legs: DataFrame, days: int = HELD_OUT_DAYS) -> DataFrame:
    """Legs with both times and a start, marked ``held_out`` when they start in the last ``days`` days."""
    usable = legs.where("start_time is not null and actual_minutes is not null and predicted_minutes is not null")
    last = usable.agg(F.max(F.to_date("start_time")).alias("last_date"))
    return usable.crossJoin(F.broadcast(last)).select(
        *legs.columns, (F.to_date("start_time") > F.date_sub("last_date", days)).alias("held_out")
    )


def fit_leg_times(legs: DataFrame, legs_of_trust: int = LEGS_OF_TRUST) -> DataFrame:
    """The model learned from ``legs``: a ``ratio`` and an ``offset`` in minutes for each route.

    The row without centres serves routes that were never driven. An error counts as no more than
    ``LARGEST_ERROR`` times the mean one, so that single broken measures don't spoil a route. Without
    legs the model is empty.
    """
    ratio = legs.agg(
        F.coalesce(F.try_divide(exact_sum("actual_minutes"), exact_sum("predicted_minutes")), F.lit(0.0)).alias("ratio"),
        F.count(F.lit(1)).alias("n"),
    ).where("n > 0")
    errors = legs.crossJoin(F.broadcast(ratio)).select(
        *ROUTE, "ratio", (F.col("actual_minutes") - F.col("ratio") * F.col("predicted_minutes")).alias("error")
    )
    largest = errors.agg((exact_sum(F.abs("error")) / F.count(F.lit(1)) * LARGEST_ERROR).alias("largest"))
    bounded = F.least(F.greatest("error", -F.col("largest")), "largest")
    routes = (
        errors.crossJoin(F.broadcast(largest))
        .select(*ROUTE, "ratio", bounded.alias("error"))
        .groupBy(*ROUTE, "ratio")
        .agg((exact_sum("error") / (F.count(F.lit(1)) + legs_of_trust)).alias("offset"))
    )
    anywhere = ratio.select(*[F.lit(None).cast("string").alias(c) for c in ROUTE], "ratio", F.lit(0.0).alias("offset"))
    return anywhere.unionByName(routes)


def forecast_leg_times(legs: DataFrame, model: DataFrame) -> DataFrame:
    """``legs`` with ``forecast_minutes``, from the predicted minutes and the route alone; never below zero.

    Without a model there is no forecast, and the result is empty.
    """
    anywhere = model.where("source_center is null").select(F.col("ratio").alias("any_ratio"))
    minutes = F.col("any_ratio") * F.col("predicted_minutes") + F.coalesce("offset", F.lit(0.0))
    return (
        legs.crossJoin(F.broadcast(anywhere))
        .join(model.select(*ROUTE, "offset"), list(ROUTE), "left")
        .select(*legs.columns, F.greatest(minutes, F.lit(0.0)).alias("forecast_minutes"))
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Number of legs, and the root mean square error of the forecasts and of the feed's predicted times."""

    def error(column: str):
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual_minutes"), F.lit(2))))

    return forecasts.agg(
        F.count(F.lit(1)).alias("legs"),
        error("forecast_minutes").alias("forecast_error"),
        error("predicted_minutes").alias("predicted_error"),
    )
