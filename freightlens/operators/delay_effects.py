"""How much delay each centre causes itself, apart from the centres it is paired with.

A leg's delay is taken as one base value plus the effect of its source and of its destination.
Effects are drawn towards zero as if each centre had a few more legs without any, so centres with
few legs stay near it. The equations for this have exactly one solution. It is found by conjugate
gradients: Spark holds the legs, added up per pair of centres, and multiplies them in every step;
the driver holds a few numbers per centre.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.expressions import exact_sum
from freightlens.operators.loading import DESTINATION_ROLE, SOURCE_ROLE
from freightlens.session import written

# Legs without delay that each centre is credited with.
LEGS_OF_TRUST = 5
_TOLERANCE = 1e-10


def solve(times: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The vector that ``times`` turns into ``wanted``, by conjugate gradients scaled with the diagonal."""
    found, rest = np.zeros_like(wanted), wanted.copy()
    scaled = rest / diagonal
    direction, size = scaled, rest @ scaled
    while np.abs(scaled).max() > _TOLERANCE * max(1.0, np.abs(found).max()):
        turned = times(direction)
        step = size / (direction @ turned)
        found, rest = found + step * direction, rest - step * turned
        scaled = rest / diagonal
        size, before = rest @ scaled, size
        direction = scaled + size / before * direction
    return found


def _cross_products(pairs: DataFrame, values: np.ndarray) -> np.ndarray:
    """For each end (a centre in one role), the sum over its legs of the other end's value."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(values))
        for batch in batches:
            source, destination, n = (batch.column(c).to_numpy() for c in ("source", "destination", "n"))
            total += np.bincount(source, n * values[destination], len(values))
            total += np.bincount(destination, n * values[source], len(values))
        ends = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ends), pa.array(total[ends])], ["at", "total"])

    sums = np.zeros(len(values))
    for row in pairs.mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).collect():
        sums[row["at"]] = row["total"]
    return sums


def centre_delay_effects(legs: DataFrame, legs_of_trust: float = LEGS_OF_TRUST) -> DataFrame:
    """Per centre and role: ``leg_count``, ``avg_delay`` and ``delay_effect``, the minutes it adds itself."""
    spark = legs.sparkSession
    delay = F.col("actual_minutes") - F.col("predicted_minutes")
    pairs = written(
        legs.where(delay.isNotNull())
        .groupBy("source_center", "destination_center")
        .agg(F.count(F.lit(1)).alias("n"), exact_sum(delay).alias("delay")),
        "centre-pairs",
    )
    roles = F.array(
        F.struct(F.col("source_center").alias("center_code"), F.lit(SOURCE_ROLE).alias("role")),
        F.struct(F.col("destination_center").alias("center_code"), F.lit(DESTINATION_ROLE).alias("role")),
    )
    totals = pairs.select(F.inline(roles), "n", "delay").groupBy("center_code", "role")
    ends = totals.agg(F.sum("n").alias("n"), exact_sum("delay").alias("delay")).orderBy("role", "center_code").collect()
    schema = "center_code string, role string, leg_count long, avg_delay double, delay_effect double"
    if not ends:
        return spark.createDataFrame([], schema)

    numbers = spark.createDataFrame([(e["center_code"], e["role"], i) for i, e in enumerate(ends)], "code string, role string, at long")

    def numbered(role: str, name: str) -> DataFrame:
        return numbers.where(F.col("role") == role).select(F.col("code").alias(f"{name}_center"), F.col("at").alias(name))

    links = written(
        pairs.join(numbered(SOURCE_ROLE, "source"), "source_center")
        .join(numbered(DESTINATION_ROLE, "destination"), "destination_center")
        .select("source", "destination", "n"),
        "numbered-pairs",
    )
    count, delays = np.array([float(e["n"]) for e in ends]), np.array([e["delay"] for e in ends])
    legs_in_all = count.sum() / 2

    # The first unknown is the base value, the others are the effects.
    def times(x: np.ndarray) -> np.ndarray:
        effects = count * x[0] + (count + legs_of_trust) * x[1:] + _cross_products(links, x[1:])
        return np.concatenate([[legs_in_all * x[0] + count @ x[1:]], effects])

    diagonal = np.concatenate([[legs_in_all], count + legs_of_trust])
    effects = solve(times, diagonal, np.concatenate([[delays.sum() / 2], delays]))[1:]
    rows = [(e["center_code"], e["role"], e["n"], e["delay"] / e["n"], float(x)) for e, x in zip(ends, effects)]
    return spark.createDataFrame(rows, schema)
