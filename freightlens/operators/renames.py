"""One location per centre and role, after renamed centres left several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.expressions import is_blank, strip_whitespace
from freightlens.operators.views import Star

UNNAMED = "Nan"


def last_uses(star: Star) -> DataFrame:
    """``location_id`` and the latest date on which a trip used it, in either role."""
    ends = F.explode(F.array("source_location_id", "destination_location_id")).alias("location_id")
    uses = star.fact_trips.select("date_id", ends).distinct()
    return uses.join(star.dim_date, "date_id").groupBy("location_id").agg(F.max("full_date").alias("last_used"))


def merged_locations(star: Star) -> DataFrame:
    """For each stored location the one it merges into: ``location_id``, ``merged_id``, code, name and type.

    Locations whose codes agree apart from outer white space are one centre. It takes the name that was
    used last, of equally late ones the first in the alphabet, and counts as unnamed only when it never
    had a name. Locations without a code stay as they are.
    """
    code = F.when(~is_blank("center_code"), strip_whitespace("center_code"))
    locations = star.dim_location.withColumn("code", code)
    rank = F.struct(
        (F.col("center_name") == UNNAMED).alias("unnamed"),
        F.coalesce(-F.unix_date("last_used"), F.lit(2**31 - 1)).alias("age"),
        "center_name",
    )
    current = (
        locations.join(last_uses(star), "location_id", "left")
        .groupBy("code")
        .agg(F.min(rank).getField("center_name").alias("current_name"))
    )
    lowest = locations.groupBy("code", "type").agg(F.min("location_id").alias("lowest_id"))
    return (
        locations.join(current, "code", "left")
        .join(lowest, ["code", "type"], "left")
        .select(
            "location_id",
            F.coalesce("lowest_id", "location_id").alias("merged_id"),
            F.coalesce("code", "center_code").alias("center_code"),
            F.coalesce("current_name", "center_name").alias("center_name"),
            "type",
        )
    )


def with_merged_locations(star: Star, merged: DataFrame) -> Star:
    """The star with the locations that stay, and facts that point to them; other ids are unchanged."""
    locations = merged.where("location_id = merged_id").drop("merged_id")
    facts = star.fact_trips
    for column in ("source_location_id", "destination_location_id"):
        ids = merged.where("location_id != merged_id").select(F.col("location_id").alias(column), "merged_id")
        facts = facts.join(ids, column, "left").withColumn(column, F.coalesce("merged_id", column)).drop("merged_id")
    return Star(facts, star.dim_date, locations, star.dim_vehicles)


def fact_routes(star: Star) -> DataFrame:
    """Each trip with its two locations and the route between them, NULL when a location is lacking."""

    def names(role: str) -> DataFrame:
        return star.dim_location.select(
            F.col("location_id").alias(f"{role}_location_id"), F.col("center_name").alias(f"{role}_name")
        )

    return (
        star.fact_trips.join(names("source"), "source_location_id", "left")
        .join(names("destination"), "destination_location_id", "left")
        .select(
            "trip_uuid",
            "source_location_id",
            "destination_location_id",
            F.concat("source_name", F.lit(" → "), "destination_name").alias("route"),
        )
    )
