"""Operational alert rules over the (filtered) trip view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from freightlens.functions.expressions import count_true

ALERT_SCHEMA = StructType(
    [
        StructField("alert_type", StringType()),
        StructField("description", StringType()),
        StructField("action", StringType()),
    ]
)


def _routes_by_name(trips: DataFrame, measure: str, alias: str) -> DataFrame:
    return (
        trips.where(F.col("route").isNotNull())
        .groupBy("route")
        .agg(F.avg(measure).alias(alias))
    )


def critical_routes(trips: DataFrame, threshold: float = 30, cap: int | None = 5) -> DataFrame:
    """Routes whose mean deviation exceeds twice the threshold, the first ``cap`` by route name.

    The cap keeps the first routes by name, not the worst, as the alert counts them;
    ``cap=None`` returns every qualifying route.
    """
    qualifying = (
        _routes_by_name(trips, "time_deviation", "avg_deviation")
        .where(F.col("avg_deviation") > F.lit(2 * threshold))
        .orderBy("route")
    )
    return qualifying.limit(cap) if cap is not None else qualifying


def inefficient_routes(trips: DataFrame, floor: float = 0.7, cap: int | None = 3) -> DataFrame:
    """Routes whose mean efficiency ratio is below ``floor``, the first ``cap`` by route name."""
    qualifying = (
        _routes_by_name(trips, "efficiency_ratio", "avg_efficiency")
        .where(F.col("avg_efficiency") < F.lit(floor))
        .orderBy("route")
    )
    return qualifying.limit(cap) if cap is not None else qualifying


def cutoff_rate(trips: DataFrame, limit: float = 10) -> DataFrame:
    """Share of trips with a true cutoff flag (0 for no trips) and whether it exceeds ``limit``."""
    rate = F.coalesce(
        F.try_divide(count_true("is_cutoff") * F.lit(100.0), F.count(F.lit(1))), F.lit(0.0)
    )
    return trips.agg(rate.alias("cutoff_rate_pct")).select(
        "cutoff_rate_pct", (F.col("cutoff_rate_pct") > F.lit(limit)).alias("breached")
    )


def operational_alerts(
    trips: DataFrame, threshold: float = 30, cutoff_limit: float = 10, efficiency_floor: float = 0.7
) -> DataFrame:
    """Zero to three alerts, in order: critical delay, high cutoff rate, low efficiency.

    The three rules are aggregations on the cluster; only their three numbers come
    back, and the messages are formatted with Python so the rate is printed from
    the exact binary value, ties to even.
    """
    n_critical = critical_routes(trips, threshold).count()
    rate_row = cutoff_rate(trips, cutoff_limit).collect()[0]
    n_inefficient = inefficient_routes(trips, efficiency_floor).count()
    rows = []
    if n_critical > 0:
        rows.append(
            (
                "Critical Delay",
                f"{n_critical} routes with extremely high deviations",
                "Immediate investigation required",
            )
        )
    if rate_row["breached"]:
        rows.append(
            (
                "High Cutoff Rate",
                f"Cutoff rate is {rate_row['cutoff_rate_pct']:.1f}% (above {cutoff_limit:g}% threshold)",
                "Review capacity planning",
            )
        )
    if n_inefficient > 0:
        rows.append(
            (
                "Low Efficiency",
                f"{n_inefficient} routes operating below {efficiency_floor * 100:g}% efficiency",
                "Route optimization needed",
            )
        )
    spark = SparkSession.getActiveSession() or trips.sparkSession
    return spark.createDataFrame(rows, ALERT_SCHEMA)
