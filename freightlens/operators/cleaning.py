"""Cleaning of the raw segment feed: NA tokens, exact repeats, types and labels.

The whole pass is one lazy plan with a single shuffle (the exact-repeat
aggregation); every other step is a per-row projection that stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from freightlens.functions.expressions import (
    NA_TOKENS,
    clean_label,
    na_to_null,
    parse_decimal,
    parse_flag,
    parse_wallclock,
)
from freightlens.schemas import (
    ARRIVAL_FIELDS,
    CLEAN_COLUMNS,
    LABEL_FIELDS,
    LOADED_FIELDS,
    MEASURE_FIELDS,
    TIME_FIELDS,
    TRIP_FIELDS,
)


# Names of the two hashes that tell rows apart by their trip fields.
KEY_COLUMNS = ["row_key_a", "row_key_b"]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strips and lower-cases every header and turns each space into ``_``.

    Raises ``ValueError`` when two headers end up with the same name.
    """
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"column names collide after normalising: {clashes}")
    if names == list(df.columns):
        return df
    return df.toDF(*names)


def null_na_tokens(df: DataFrame) -> DataFrame:
    """Turns NA tokens into NULL in every text column except the arrival columns.

    Trip fields missing from the input are added: ``is_cutoff`` as false (a feed
    without the column has no cutoffs), every other field as NULL text.
    """
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    out = df.select(
        *[
            na_to_null(c).alias(c) if c in string_cols and c not in ARRIVAL_FIELDS else F.col(c)
            for c in df.columns
        ]
    )
    for name in TRIP_FIELDS:
        if name not in out.columns:
            default = F.lit("False") if name == "is_cutoff" else F.lit(None).cast("string")
            out = out.withColumn(name, default)
    return out


def drop_exact_duplicates(df: DataFrame, key_cols=TRIP_FIELDS) -> DataFrame:
    """Keeps, of rows equal in every key column (NULL equals NULL), the one with the lowest ``ingest_seq``.

    A grouped ``min`` over a struct led by ``ingest_seq`` is combined map-side before
    the shuffle, so a group of copies holding a large share of the feed costs one
    row per map task, not one task holding the whole group. A hash of the key leads the
    grouping columns, so that sorting rarely has to compare the long text fields.
    """
    key_cols = list(key_cols)
    carried = [c for c in df.columns if c not in key_cols and c != "ingest_seq"]
    first = F.min(F.struct("ingest_seq", *carried)).alias("_first")
    kept = df.groupBy(F.xxhash64(*key_cols).alias("_key_hash"), *key_cols).agg(first)
    return kept.select(
        *[F.col(f"_first.{c}").alias(c) if c not in key_cols else F.col(c) for c in df.columns]
    )


def row_keys() -> list[Column]:
    """Two 64-bit hashes over all trip fields, which tell rows apart as one 128-bit key.

    Hashes pass over NULL, so an NA token stands in for it: no cleaned text equals one.
    """
    fields = [F.coalesce(F.col(c), F.lit(NA_TOKENS[-1])) for c in TRIP_FIELDS]
    return [F.xxhash64(F.lit(salt), *fields).alias(name) for salt, name in enumerate(KEY_COLUMNS)]


def exact_repeat_rows(df: DataFrame, key_cols=TRIP_FIELDS) -> DataFrame:
    """Every row that an exact repeat drops, with the ``ingest_seq`` of the row that is kept.

    The per-group minimum is aggregated map-side, and only groups with repeats are joined
    back, by hash and then NULL-safe equality; a very large group of copies is a skewed join
    partition, which adaptive execution splits.
    """
    key_cols = list(key_cols)
    df = df.withColumn("_key_hash", F.xxhash64(*key_cols))
    kept = df.groupBy("_key_hash", *key_cols).agg(F.min("ingest_seq").alias("kept_ingest_seq"), F.count("*").alias("_n"))
    kept = kept.where("_n > 1")
    k = kept.alias("k")
    r = df.alias("r")
    cond = [F.col("r._key_hash") == F.col("k._key_hash")]
    cond += [F.col(f"r.{c}").eqNullSafe(F.col(f"k.{c}")) for c in key_cols]
    return (
        r.join(k, cond, "inner")
        .where(F.col("r.ingest_seq") != F.col("k.kept_ingest_seq"))
        .select(F.col("r.ingest_seq"), F.col("r.feed_file"), F.col("k.kept_ingest_seq"))
    )


def parse_timestamps(df: DataFrame, cols=TIME_FIELDS) -> DataFrame:
    """Parses the date-time columns into TIMESTAMP_NTZ; anything but a trimmed ISO value becomes NULL."""
    return df.select(*[parse_wallclock(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def standardize_text(df: DataFrame, cols=LABEL_FIELDS, missing_label: str = "Nan") -> DataFrame:
    """Strips and title-cases the label columns; a missing label becomes ``missing_label``."""
    return df.select(*[clean_label(c, missing_label).alias(c) if c in cols else F.col(c) for c in df.columns])


def fill_missing_measures(df: DataFrame, cols=MEASURE_FIELDS) -> DataFrame:
    """Sets missing measure texts to ``0``."""
    return df.select(*[F.coalesce(F.col(c), F.lit("0")).alias(c) if c in cols else F.col(c) for c in df.columns])


def coerce_measures(df: DataFrame, cols=MEASURE_FIELDS) -> DataFrame:
    """Parses measure texts as numbers; anything but a plain decimal becomes NULL (and is not refilled)."""
    return df.select(*[parse_decimal(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def parse_cutoff_flag(df: DataFrame) -> DataFrame:
    """Parses ``is_cutoff`` spellings into BOOLEAN; unknown spellings become NULL."""
    return df.withColumn("is_cutoff", parse_flag("is_cutoff"))


def add_time_deviation(df: DataFrame) -> DataFrame:
    """``time_deviation = actual_time - osrm_time``, NULL when either is NULL."""
    return df.withColumn("time_deviation", F.col("actual_time") - F.col("osrm_time"))


def standardize_fields(df: DataFrame, missing_label: str = "Nan") -> DataFrame:
    """Types the trip fields and derives ``time_deviation``.

    Time fields become TIMESTAMP_NTZ (NULL unless ISO); labels are stripped and
    title-cased with ``missing_label`` for missing values; measures are filled with
    0 when missing, then parsed (junk stays NULL); ``is_cutoff`` becomes BOOLEAN.
    The steps are projections, which Spark merges into one.
    """
    return (
        df.transform(parse_timestamps)
        .transform(standardize_text, missing_label=missing_label)
        .transform(fill_missing_measures)
        .transform(coerce_measures)
        .transform(parse_cutoff_flag)
        .transform(add_time_deviation)
    )


def order_clean_columns(df: DataFrame) -> DataFrame:
    """The cleaned columns in their fixed order, then any extra input columns."""
    extra = [c for c in df.columns if c not in CLEAN_COLUMNS]
    return df.select(*CLEAN_COLUMNS, *extra)


def clean_segments(
    raw: DataFrame, dedupe: bool = True, missing_label: str = "Nan", dedupe_keys=TRIP_FIELDS
) -> DataFrame:
    """The whole cleaning pass over a raw feed of text columns plus ``ingest_seq``.

    With ``dedupe=False`` exact repeats are kept; jobs that only need each trip's
    first row or the distinct dimension members use that, because a dropped repeat
    always has an equal row with a lower ``ingest_seq`` and so never changes them.
    ``dedupe_keys`` can add ``feed_file`` to remove repeats only within each file.
    """
    df = null_na_tokens(normalize_column_names(raw))
    if dedupe:
        df = drop_exact_duplicates(df, dedupe_keys)
    return order_clean_columns(standardize_fields(df, missing_label))


def clean_for_loading(raw: DataFrame) -> DataFrame:
    """Cleans the columns that a load needs and adds each row's key; exact repeats stay in and share their key."""
    texts = null_na_tokens(normalize_column_names(raw))
    return standardize_fields(texts.select(*ARRIVAL_FIELDS, *row_keys(), *LOADED_FIELDS))
