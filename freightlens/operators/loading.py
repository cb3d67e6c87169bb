"""Operators that turn cleaned feed rows into star-schema rows.

They are set operations over whole tables: rejected rows are flagged by a column
expression, dimension members are distinct projections extended with an anti-join,
foreign keys are equi-joins against the dimensions, and each trip's fact is the
first accepted row found by a map-side-combined aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.functions.expressions import is_blank
from freightlens.operators.cleaning import KEY_COLUMNS
from freightlens.schemas import (
    DIM_DATE_SCHEMA,
    DIM_LOCATION_SCHEMA,
    DIM_VEHICLES_SCHEMA,
    FACT_TRIPS_SCHEMA,
    FIRST_ROW_COLUMNS,
)

# Reasons a cleaned row cannot load, in the order they are tested.
REJECT_REASONS = (
    "missing trip_creation_time",
    "missing source",
    "missing destination",
    "missing trip_uuid",
)

# The one vehicle type the loader knows.
DEFAULT_VEHICLE_TYPE = "Unknown"

# Natural key and id column of each dimension.
DIMENSION_KEYS = {
    "dim_date": (("full_date",), "date_id"),
    "dim_location": (("center_code", "center_name", "type"), "location_id"),
    "dim_vehicles": (("vehicle_type",), "vehicle_id"),
}

# Roles a centre plays on a leg, as stored in dim_location.type.
SOURCE_ROLE = "Source"
DESTINATION_ROLE = "Destination"

_ID_MASK = 0x7FFFFFFFFFFFFFFF


def with_reject_reason(clean: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: the first reason the row cannot load, NULL for a loadable row.

    A label cleaned to the missing-name placeholder is present, not missing.
    """
    reason = (
        F.when(F.col("trip_creation_time").isNull(), F.lit(REJECT_REASONS[0]))
        .when(is_blank("source_center") | is_blank("source_name"), F.lit(REJECT_REASONS[1]))
        .when(is_blank("destination_center") | is_blank("destination_name"), F.lit(REJECT_REASONS[2]))
        .when(is_blank("trip_uuid"), F.lit(REJECT_REASONS[3]))
    )
    return clean.withColumn("reject_reason", reason)


def counted_rows(flagged: DataFrame) -> DataFrame:
    """What a load counts and quarantines of each feed file's rows, without the exact repeats in that file.

    Repeats share the row key that cleaning gave them. Only the key, where the row stands and why it
    is rejected are shuffled, not the row.
    """
    rejected_trip = F.when(F.col("reject_reason").isNotNull(), F.col("trip_uuid")).alias("trip_uuid")
    rows = flagged.select(*KEY_COLUMNS, "_file_pos", "feed_file", "reject_reason", rejected_trip, "ingest_seq")
    kept = rows.groupBy(*rows.columns[:-1]).agg(F.min("ingest_seq").alias("ingest_seq"))
    return kept.drop(*KEY_COLUMNS)


def rejected_rows(flagged: DataFrame, with_file: bool = False) -> DataFrame:
    """The rows that cannot load: ``ingest_seq``, ``trip_uuid`` as cleaned and ``reason`` (and ``feed_file``)."""
    extra = ["feed_file"] if with_file else []
    return flagged.where(F.col("reject_reason").isNotNull()).select(
        "ingest_seq", "trip_uuid", F.col("reject_reason").alias("reason"), *extra
    )


def accepted_rows(flagged: DataFrame) -> DataFrame:
    """The loadable rows, without the reason column."""
    return flagged.where(F.col("reject_reason").isNull()).drop("reject_reason")


def reject_reason_counts(flagged: DataFrame) -> DataFrame:
    """One row per reason that occurs, with its number of rejected rows."""
    return (
        rejected_rows(flagged)
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def error_budget_cutoff(flagged: DataFrame, max_errors: int | None = 100) -> int | None:
    """``ingest_seq`` of rejected row number ``max_errors + 1``, or None when the budget holds.

    A top-(max_errors + 1) over the rejected rows: each task keeps at most that many
    rows and only one value reaches the driver.
    """
    if max_errors is None:
        return None
    hit = (
        flagged.where(F.col("reject_reason").isNotNull())
        .select("ingest_seq")
        .orderBy("ingest_seq")
        .offset(max_errors)
        .limit(1)
        .collect()
    )
    return hit[0][0] if hit else None


def apply_error_budget(flagged: DataFrame, max_errors: int | None = 100) -> DataFrame:
    """Drops every row after rejected row number ``max_errors + 1``; that row itself stays."""
    cut = error_budget_cutoff(flagged, max_errors)
    if cut is None:
        return flagged
    return flagged.where(F.col("ingest_seq") <= F.lit(cut))


def error_budget_view(flagged: DataFrame, max_errors: int | None = 100) -> DataFrame:
    """The rows the budget keeps: ``ingest_seq``, ``trip_uuid`` and whether each is rejected."""
    return apply_error_budget(flagged, max_errors).select(
        "ingest_seq", "trip_uuid", F.col("reject_reason").isNotNull().alias("rejected")
    )


def error_budget_cuts(flagged: DataFrame, group_cols: Sequence[str], max_errors: int) -> DataFrame:
    """Per group, the ``ingest_seq`` of rejected row number ``max_errors + 1`` (groups within budget have no row).

    A ``row_number`` filter per group: Spark keeps at most ``max_errors + 1`` rows per
    group in each task before the shuffle, so a group with many rejects stays cheap.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group_cols).orderBy("ingest_seq")
    return (
        flagged.where(F.col("reject_reason").isNotNull())
        .select(*group_cols, "ingest_seq")
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") == F.lit(max_errors + 1))
        .select(*group_cols, F.col("ingest_seq").alias("budget_cut"))
    )


# ---------------------------------------------------------------------------
# Dimensions


def date_members(accepted: DataFrame, *by: str) -> DataFrame:
    """Distinct creation dates of the accepted rows (per value of ``by``), with their calendar attributes."""
    dates = accepted.select(F.to_date("trip_creation_time").alias("full_date"), *by).distinct()
    return with_date_attributes(dates, *by)


def with_date_attributes(dates: DataFrame, *by: str) -> DataFrame:
    """Day, month, year, full English weekday name and a Saturday/Sunday flag for ``full_date``."""
    d = F.col("full_date")
    return dates.select(
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        *by,
    )


def location_members(accepted: DataFrame, *by: str) -> DataFrame:
    """Distinct (code, name, role) members: each accepted row gives a Source and a Destination member."""
    roles = F.array(
        F.struct(
            F.col("source_center").alias("center_code"),
            F.col("source_name").alias("center_name"),
            F.lit(SOURCE_ROLE).alias("type"),
        ),
        F.struct(
            F.col("destination_center").alias("center_code"),
            F.col("destination_name").alias("center_name"),
            F.lit(DESTINATION_ROLE).alias("type"),
        ),
    )
    return accepted.select(F.inline(roles), *by).distinct()


def vehicle_members(accepted: DataFrame, *by: str) -> DataFrame:
    """The default vehicle type when there is at least one accepted row, else no rows."""
    return accepted.select(F.lit(DEFAULT_VEHICLE_TYPE).alias("vehicle_type"), *by).distinct()


def members_by_first_file(members: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """One row per member with the first ``feed_file`` that uses it, from members per file and ``_file_pos``."""
    attributes = [c for c in members.columns if c not in (*natural_key, "feed_file", "_file_pos")]
    return members.groupBy(*natural_key, *attributes).agg(F.min_by("feed_file", "_file_pos").alias("feed_file"))


def _hashed_id(key_cols: Sequence[str], salt: int):
    return F.xxhash64(F.lit(salt), *[F.col(c) for c in key_cols], *[F.col(c).isNull() for c in key_cols]).bitwiseAND(
        F.lit(_ID_MASK)
    )


def with_hashed_ids(members: DataFrame, key_cols: Sequence[str], id_col: str, salt: int = 0) -> DataFrame:
    """Members with a candidate id: a salted, non-negative 64-bit hash of the natural key."""
    return members.withColumn(id_col, _hashed_id(list(key_cols), salt))


def id_clashes(members: DataFrame, id_col: str, taken_ids: DataFrame | None = None) -> DataFrame:
    """Ids that two members share, or that a member shares with ``taken_ids``."""
    counts = members.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    if taken_ids is None:
        return counts.where(F.col("_n") > 1).select(id_col)
    taken = taken_ids.select(F.col(id_col)).distinct().withColumn("_taken", F.lit(True))
    return (
        counts.join(taken, id_col, "left")
        .where((F.col("_n") > 1) | F.col("_taken").isNotNull())
        .select(id_col)
    )


def assign_surrogate_ids(
    members: DataFrame,
    key_cols: Sequence[str],
    id_col: str,
    taken_ids: DataFrame | None = None,
    max_attempts: int = 16,
) -> DataFrame:
    """Gives each member a non-negative bigint id, unique among the members and not in ``taken_ids``.

    Ids are a salted 64-bit hash of the natural key, so a rerun or a recomputed task
    gives the same id. One aggregation checks uniqueness; members whose id collides
    are re-hashed with the next salt until none does.
    """
    key_cols = list(key_cols)
    members = with_hashed_ids(members, key_cols, id_col).persist(StorageLevel.MEMORY_AND_DISK)
    for salt in range(1, max_attempts + 1):
        clashing = id_clashes(members, id_col, taken_ids).select(id_col, F.lit(True).alias("_clash"))
        if clashing.isEmpty():
            return members
        rehashed = (
            members.join(clashing, id_col, "left")
            .withColumn(
                id_col,
                F.when(F.col("_clash"), _hashed_id(key_cols, salt)).otherwise(F.col(id_col)),
            )
            .drop("_clash")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        members.unpersist()
        members = rehashed
    raise RuntimeError(f"could not find unique ids for {key_cols} after {max_attempts} attempts")


def build_dim_date(accepted: DataFrame) -> DataFrame:
    """A fresh date dimension from the accepted rows."""
    members = assign_surrogate_ids(date_members(accepted), ["full_date"], "date_id")
    return members.select(*DIM_DATE_SCHEMA.fieldNames())


def build_dim_location(accepted: DataFrame) -> DataFrame:
    """A fresh location dimension from the accepted rows."""
    members = assign_surrogate_ids(
        location_members(accepted), ["center_code", "center_name", "type"], "location_id"
    )
    return members.select(*DIM_LOCATION_SCHEMA.fieldNames())


def build_dim_vehicles(accepted: DataFrame) -> DataFrame:
    """A fresh vehicle dimension: the default member, if anything loads."""
    members = assign_surrogate_ids(vehicle_members(accepted), ["vehicle_type"], "vehicle_id")
    return members.select(*DIM_VEHICLES_SCHEMA.fieldNames())


def missing_members(existing: DataFrame, members: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Members not yet stored: no stored row has the same natural key (NULL matches nothing)."""
    natural_key = list(natural_key)
    return members.join(existing.select(*natural_key), natural_key, "left_anti")


def new_dimension_members(
    existing: DataFrame, members: DataFrame, natural_key: Sequence[str], id_col: str
) -> DataFrame:
    """Members not yet stored, with fresh ids unique in the extended dimension."""
    missing = missing_members(existing, members, natural_key)
    return assign_surrogate_ids(missing, natural_key, id_col, taken_ids=existing)


def extend_dimension(
    existing: DataFrame, members: DataFrame, natural_key: Sequence[str], id_col: str
) -> DataFrame:
    """Get-or-create: every stored row unchanged, plus the missing members with new unique ids."""
    added = new_dimension_members(existing, members, natural_key, id_col)
    return existing.unionByName(added.select(*existing.columns))


def extend_dim_date(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    return extend_dimension(existing, date_members(accepted), ["full_date"], "date_id")


def extend_dim_location(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    return extend_dimension(
        existing, location_members(accepted), ["center_code", "center_name", "type"], "location_id"
    )


def extend_dim_vehicles(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    return extend_dimension(existing, vehicle_members(accepted), ["vehicle_type"], "vehicle_id")


# ---------------------------------------------------------------------------
# Keys and facts


def _lookup(dim: DataFrame, natural_key: Sequence[str], id_col: str) -> DataFrame:
    """One id per natural key (the smallest, should a stored dimension repeat a key)."""
    return dim.groupBy(*natural_key).agg(F.min(id_col).alias(id_col))


def resolve_dimension_keys(
    rows: DataFrame, dim_date: DataFrame, dim_location: DataFrame, dim_vehicles: DataFrame
) -> DataFrame:
    """Adds ``date_id``, ``source_location_id``, ``destination_location_id`` and ``vehicle_id``.

    How each lookup is joined is left to the planner, which broadcasts a dimension when its
    measured size is under the threshold and shuffles otherwise.
    """
    dates = _lookup(dim_date, ["full_date"], "date_id")
    vehicles = (
        _lookup(dim_vehicles, ["vehicle_type"], "vehicle_id")
        .where(F.col("vehicle_type") == DEFAULT_VEHICLE_TYPE)
    )
    locations = _lookup(dim_location, ["center_code", "center_name", "type"], "location_id")
    src = locations.select(
        F.col("center_code").alias("source_center"),
        F.col("center_name").alias("source_name"),
        F.col("type").alias("_src_type"),
        F.col("location_id").alias("source_location_id"),
    )
    dst = locations.select(
        F.col("center_code").alias("destination_center"),
        F.col("center_name").alias("destination_name"),
        F.col("type").alias("_dst_type"),
        F.col("location_id").alias("destination_location_id"),
    )
    keyed = (
        rows.withColumn("full_date", F.to_date("trip_creation_time"))
        .withColumn("_src_type", F.lit(SOURCE_ROLE))
        .withColumn("_dst_type", F.lit(DESTINATION_ROLE))
        .withColumn("vehicle_type", F.lit(DEFAULT_VEHICLE_TYPE))
        .join(dates, "full_date", "inner")
        .join(src, ["source_center", "source_name", "_src_type"], "inner")
        .join(dst, ["destination_center", "destination_name", "_dst_type"], "inner")
        .join(vehicles, "vehicle_type", "inner")
    )
    return keyed.drop("_src_type", "_dst_type", "vehicle_type")


def fact_keys(keyed: DataFrame) -> DataFrame:
    """``ingest_seq``, ``trip_uuid`` and the four resolved keys."""
    return keyed.select(
        "ingest_seq", "trip_uuid", "date_id", "source_location_id", "destination_location_id", "vehicle_id"
    )


def first_row_per_trip(
    accepted: DataFrame, order_cols: Sequence[str] = ("ingest_seq",), extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Each trip's first accepted row (lowest ``order_cols``); other segments are not summed.

    The minimum of a struct led by the order columns is combined map-side, so even a
    trip with a huge number of rows reaches the reducer as one row per map task.
    """
    order_cols = list(order_cols)
    carried = [c for c in FIRST_ROW_COLUMNS if c not in ("trip_uuid", "ingest_seq", "full_date")] + list(extra_cols)
    leading = order_cols + [c for c in ("ingest_seq",) if c not in order_cols]
    first = F.min(F.struct(*leading, "trip_creation_time", *carried)).alias("_f")
    return accepted.groupBy("trip_uuid").agg(first).select(
        "trip_uuid",
        F.col("_f.ingest_seq").alias("ingest_seq"),
        F.to_date(F.col("_f.trip_creation_time")).alias("full_date"),
        *[F.col(f"_f.{c}").alias(c) for c in carried],
    )


def new_trips(first_rows: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """First rows of trips the fact table does not hold yet (exact ``trip_uuid`` match).

    The stored ids are first narrowed to the incoming ones with a semi-join, whose
    build side is the incoming ids: a small batch is broadcast and the fact table
    is only scanned, never shuffled. The anti-join then runs against those hits.
    """
    incoming = first_rows.select("trip_uuid")
    stored_hits = stored_facts.select("trip_uuid").join(incoming, "trip_uuid", "left_semi")
    return first_rows.join(stored_hits, "trip_uuid", "left_anti")


def project_fact(keyed_first_rows: DataFrame) -> DataFrame:
    """The 14 fact columns of trips whose keys are resolved."""
    return keyed_first_rows.select(*FACT_TRIPS_SCHEMA.fieldNames())


def keyed_first_rows(
    first_rows: DataFrame, dim_date: DataFrame, dim_location: DataFrame, dim_vehicles: DataFrame
) -> DataFrame:
    """First rows with their dimension keys; a row's creation date is its ``full_date``."""
    with_time = first_rows.withColumn("trip_creation_time", F.col("full_date").cast("timestamp_ntz"))
    keyed = resolve_dimension_keys(with_time, dim_date, dim_location, dim_vehicles)
    return keyed.drop("trip_creation_time")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table with its number of rows."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

