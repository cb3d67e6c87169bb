"""Data-quality checks over the trip view: missing values, anomalies and summary statistics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightlens.functions.expressions import round_half_even

# The measures the statistical summary describes, in report order.
SUMMARY_MEASURES = (
    "actual_time",
    "osrm_time",
    "time_deviation",
    "actual_distance_to_destination",
    "osrm_distance",
)

# Anomaly rules: name, message after the count, and the test a trip must pass to count.
ANOMALY_RULES = (
    ("early", " trips arrived >1 hour early", lambda: F.col("time_deviation") < F.lit(-60)),
    ("late", " trips with >5 hour delays", lambda: F.col("time_deviation") > F.lit(300)),
    ("zero_distance", " trips with zero distance", lambda: F.col("actual_distance_to_destination") == F.lit(0)),
    ("same_place", " trips with same source and destination", lambda: F.col("source_name") == F.col("dest_name")),
)

_QUARTILES = (0.25, 0.5, 0.75)


def missing_value_profile(view: DataFrame) -> DataFrame:
    """Missing count and share of every column that has a gap, worst first.

    One global aggregation counts the NULLs of all columns at once; the result is
    unpivoted to one row per column.
    """
    cols = view.columns
    counts = view.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)],
    )
    per_column = counts.select(
        "_rows",
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count")) for i, c in enumerate(cols)]
            )
        ).alias("m"),
    )
    return (
        per_column.select(
            F.col("m.column_name").alias("column_name"),
            F.col("m.missing_count").alias("missing_count"),
            (F.col("m.missing_count") * F.lit(100.0) / F.col("_rows")).alias("missing_pct"),
        )
        .where(F.col("missing_count") > 0)
        .orderBy(F.desc("missing_pct"), "column_name")
    )


def anomaly_counts(view: DataFrame) -> DataFrame:
    """Counts of very early, very late, zero-distance and same-place trips; zero counts left out."""
    counts = view.agg(*[F.count_if(test()).alias(name) for name, _, test in ANOMALY_RULES])
    rows = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("anomaly"), F.col(name).alias("trip_count"), F.lit(text).alias("_text"))
                    for name, text, _ in ANOMALY_RULES
                ]
            )
        ).alias("a")
    ).select("a.*")
    return rows.where(F.col("trip_count") > 0).select(
        "anomaly", "trip_count", F.concat(F.col("trip_count").cast("string"), F.col("_text")).alias("description")
    )


def _summary_rows(view: DataFrame, quartile_exprs: dict[str, list], rounded: bool) -> DataFrame:
    aggs = []
    for i, m in enumerate(SUMMARY_MEASURES):
        aggs += [
            F.count(m).alias(f"n{i}"),
            F.avg(m).alias(f"mean{i}"),
            F.stddev_samp(m).alias(f"std{i}"),
            F.min(m).cast("double").alias(f"min{i}"),
            quartile_exprs[m].alias(f"q{i}"),
            F.max(m).cast("double").alias(f"max{i}"),
        ]
    one_row = view.agg(*aggs)
    fix = round_half_even if rounded else (lambda c: c)
    structs = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col(f"n{i}").alias("count"),
            fix(F.col(f"mean{i}")).alias("mean"),
            fix(F.col(f"std{i}")).alias("std"),
            fix(F.col(f"min{i}")).alias("min"),
            fix(F.col(f"q{i}")[0]).alias("q25"),
            fix(F.col(f"q{i}")[1]).alias("q50"),
            fix(F.col(f"q{i}")[2]).alias("q75"),
            fix(F.col(f"max{i}")).alias("max"),
        )
        for i, m in enumerate(SUMMARY_MEASURES)
    ]
    return one_row.select(F.inline(F.array(*structs)))


def exact_quartiles(view: DataFrame, measures=SUMMARY_MEASURES, accuracy: int | None = None) -> DataFrame:
    """Exact quartiles (linear interpolation at position p * (count - 1)) of each measure.

    No task holds a whole column. A quantile sketch brackets each needed rank between two
    values that are certainly below and above it. One pass then counts the values under every
    bracket, and another groups the few values inside, where a running count finds the ranks.
    With sketch accuracy A a bracket holds about 4 * count / A values; A defaults to
    sqrt(count), at least 10,000. A bracket that misses its rank raises an error.
    Returns (measure, q25, q50, q75); quartiles are NULL for a measure with no values.
    """
    spark = view.sparkSession
    x = {m: F.col(m).cast("double") for m in measures}
    counts = view.agg(*[F.count(x[m]).alias(m) for m in measures]).first().asDict()
    filled = [m for m in measures if counts[m]]
    if not filled:
        empty = [F.lit(None).cast("double").alias(q) for q in ("q25", "q50", "q75")]
        return spark.range(1).select(F.explode(F.array(*[F.lit(m) for m in measures])).alias("measure"), *empty)

    acc = {m: accuracy or max(10_000, math.isqrt(counts[m]) + 1) for m in filled}
    # The sketch is off by at most count / acc ranks; the rest covers p * count against p * (count - 1).
    slack = {m: 2.0 / acc[m] + 2.0 / counts[m] for m in filled}
    bounds = []
    for m in filled:
        probes = [F.lit(min(1.0, max(0.0, p + side))) for p in _QUARTILES for side in (-slack[m], slack[m])]
        ends = F.array(F.min(x[m]), F.max(x[m]))
        bounds.append(F.concat(F.percentile_approx(x[m], F.array(*probes), acc[m]), ends).alias(m))
    found = view.agg(*bounds).first().asDict()
    brackets = []
    for m in filled:
        lowest, highest = found[m][-2:]
        for i, p in enumerate(_QUARTILES):
            low = found[m][2 * i] if p > slack[m] else lowest
            high = found[m][2 * i + 1] if p + slack[m] < 1 else highest
            brackets.append((m, i, p * (counts[m] - 1), low, high))
    below = view.agg(*[F.count_if(x[m] < F.lit(low)).alias(f"b{k}") for k, (m, _, _, low, _) in enumerate(brackets)]).first()
    inside = [
        F.when(x[m].between(low, high), F.struct(F.lit(k).alias("bracket"), x[m].alias("x")))
        for k, (m, _, _, low, high) in enumerate(brackets)
    ]
    values = view.select(F.inline(F.filter(F.array(*inside), lambda v: v.isNotNull()))).groupBy("bracket", "x").count()
    targets = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.lit(i).alias("quartile"), F.lit(pos).alias("pos"), F.lit(below[k]).alias("below"))
            for k, (m, i, pos, _, _) in enumerate(brackets)
        ]
    )
    upto = Window.partitionBy("bracket").orderBy("x")
    ranked = (
        values.withColumn("upto", F.sum("count").over(upto))
        .withColumn("target", targets[F.col("bracket")])
        .select("target.*", "x", "count", (F.col("target.below") + F.col("upto") - 1).alias("last"))
        .withColumn("first", F.col("last") - F.col("count") + 1)
    )

    def value_at(rank):
        return F.min(F.when((F.col("first") <= rank) & (F.col("last") >= rank), F.col("x")))

    picked = ranked.groupBy("measure", "quartile", "pos").agg(
        value_at(F.floor("pos")).alias("v_lo"), value_at(F.ceil("pos")).alias("v_hi")
    )
    value = F.col("v_lo") + (F.col("pos") - F.floor("pos")) * (F.col("v_hi") - F.col("v_lo"))
    checked = F.coalesce(value, F.raise_error(F.lit("a quartile lies outside its bracket")).cast("double"))
    return (
        picked.select("measure", "quartile", checked.alias("q"))
        .groupBy("measure")
        .pivot("quartile", [0, 1, 2])
        .agg(F.first("q"))
        .select("measure", F.col("0").alias("q25"), F.col("1").alias("q50"), F.col("2").alias("q75"))
    )


def numeric_summary(view: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max of the five measures, to 2 decimals.

    Quartiles interpolate linearly at position p * (count - 1) and come from
    :func:`exact_quartiles`, which never gathers a whole column in one task.
    """
    q = exact_quartiles(view)
    no_quartiles = F.array(*[F.lit(None).cast("double")] * len(_QUARTILES))
    stats = _summary_rows(view, {m: no_quartiles for m in SUMMARY_MEASURES}, rounded=False)
    joined = stats.drop("q25", "q50", "q75").join(q, "measure", "left")
    cols = ["mean", "std", "min", "q25", "q50", "q75", "max"]
    return joined.select("measure", "count", *[round_half_even(F.col(c)).alias(c) for c in cols])


def approx_numeric_summary(view: DataFrame, accuracy: int = 10000) -> DataFrame:
    """The same summary, unrounded, with sketch quartiles (rank error at most count / accuracy).

    Count, mean, standard deviation, min and max stay exact; the quartile sketches
    have a fixed size, so memory does not grow with the input.
    """
    q = {
        m: F.percentile_approx(F.col(m), F.array(*[F.lit(p) for p in _QUARTILES]), accuracy).cast("array<double>")
        for m in SUMMARY_MEASURES
    }
    return _summary_rows(view, q, rounded=False)
