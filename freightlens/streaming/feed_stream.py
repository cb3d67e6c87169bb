"""Structured Streaming jobs: clean and load the feed as files arrive.

The feed is read with a file stream source. Each micro-batch is cleaned and
loaded by the batch operators inside ``foreachBatch``:

* Exact repeats are dropped by a key, a 128-bit hash of the 23 trip fields, which the staging
  table keeps with every row. A micro-batch drops its own repeats and the rows whose key an
  earlier one staged, so a repeat arriving much later is still dropped. Repeats have the same
  creation date, so only the keys of the dates in the micro-batch are read. Rows may arrive in any order.
* Every write of batch ``N`` goes to its own ``batch=N`` / ``run=batch-N``
  folders with overwrite, and comparisons exclude batch ``N`` itself; a batch
  replayed after a restart therefore replaces its own output and never doubles it.
* Loading uses the batch loader with no error budget (a stream has no end).

Reports read the store like those of any other load, so they hold each trip once and
include every micro-batch that has finished.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.expressions import parse_wallclock
from freightlens.operators import cleaning
from freightlens.operators.cleaning import KEY_COLUMNS, row_keys
from freightlens.plans.etl import load_feed_job
from freightlens.schemas import CLEAN_COLUMNS, FIRST_ROW_COLUMNS, RAW_FEED_SCHEMA, TRIP_FIELDS
from freightlens.sources.store import StarStore, folder_names

BATCH_COLUMN = "batch"

# Column of the staging table that, beside the row keys, later micro-batches look for repeats by.
DATE_COLUMN = "created_on"


def feed_stream(
    spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet", max_files_per_trigger: int = 1
) -> DataFrame:
    """A stream of raw feed rows from the Parquet files landing in ``source_dir`` (sub-folders included)."""
    return (
        spark.readStream.schema(RAW_FEED_SCHEMA)
        .option("pathGlobFilter", file_pattern)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Per distinct row of trip fields, the one with the lowest ``ingest_seq``, with its key.

    The rows come out dealt and sorted by key, so looking the keys up needs no second shuffle of whole rows.
    """
    carried = [c for c in raw.columns if c not in TRIP_FIELDS and c != "ingest_seq"]
    first = F.min(F.struct("ingest_seq", *carried, *TRIP_FIELDS)).alias("_first")
    return raw.groupBy(*row_keys()).agg(first).select(*KEY_COLUMNS, "_first.*")


class StreamingCleaner:
    """Cleans the rows that are new in each micro-batch and appends them to the staging table."""

    def __init__(self, staging_path: str):
        self.staging_path = staging_path

    def staged_keys(self, raw: DataFrame, batch_id: int) -> DataFrame | None:
        """Keys that earlier micro-batches staged for the creation dates in ``raw``; None before the first."""
        spark = raw.sparkSession
        folders = [f for f in folder_names(spark, self.staging_path) if f.startswith(f"{BATCH_COLUMN}=")]
        earlier = [os.path.join(self.staging_path, f) for f in folders if int(f.partition("=")[2]) < batch_id]
        if not earlier:
            return None
        created = F.to_date(parse_wallclock("trip_creation_time"))
        first, last = raw.agg(F.min(created), F.max(created)).first()
        staged = spark.read.schema(f"{' bigint, '.join(KEY_COLUMNS)} bigint, {DATE_COLUMN} date").parquet(*earlier)
        return staged.where(F.col(DATE_COLUMN).between(first, last) | F.col(DATE_COLUMN).isNull()).select(*KEY_COLUMNS)

    def clean_batch(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Cleans the micro-batch's new rows; returns them as written to the staging table."""
        raw = cleaning.null_na_tokens(cleaning.normalize_column_names(batch))
        rows = first_arrivals(raw)
        staged = self.staged_keys(raw, batch_id)
        if staged is not None:
            rows = rows.join(staged, KEY_COLUMNS, "left_anti")
        cleaned = cleaning.order_clean_columns(cleaning.standardize_fields(rows))
        target = os.path.join(self.staging_path, f"{BATCH_COLUMN}={batch_id}")
        cleaned.withColumn(DATE_COLUMN, F.to_date("trip_creation_time")).write.mode("overwrite").parquet(target)
        return batch.sparkSession.read.parquet(target)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.clean_batch(batch, batch_id)


class StreamingLoader(StreamingCleaner):
    """Cleans each micro-batch's first arrivals, then loads them into the star with no error budget."""

    def __init__(self, store: StarStore):
        super().__init__(os.path.join(store.root, "staging"))
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cleaned = self.clean_batch(batch, batch_id)
        load_feed_job(self.store, cleaned, run_id=f"batch-{batch_id:010d}", max_errors=None, materialize=False)


def run_clean_stream(stream: DataFrame, staging_path: str, checkpoint: str, once: bool = True):
    """Starts the cleaning stream; with ``once`` it processes what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(StreamingCleaner(staging_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_load_stream(stream: DataFrame, store: StarStore, checkpoint: str, once: bool = True):
    """Starts the loading stream; with ``once`` it processes what has arrived and stops."""
    writer = stream.writeStream.foreachBatch(StreamingLoader(store)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def cleaned_staging(spark: SparkSession, staging_path: str) -> DataFrame:
    return spark.read.parquet(staging_path).select(*CLEAN_COLUMNS)


def appended_trips(store: StarStore) -> DataFrame:
    return store.read("trip_journal").select(*FIRST_ROW_COLUMNS)


# ---------------------------------------------------------------------------
# Whole jobs: run a stream over a landing folder and return its result.


def clean_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int = 1,
    once: bool = True,
) -> DataFrame:
    """Cleans the feed files in ``landing_dir`` as a stream; returns the staging table.

    With ``once`` the stream processes the files present and stops; otherwise it
    keeps running and the staging table grows as files land. Progress is kept in
    ``work_dir/checkpoint``, so calling this again resumes where it stopped.
    """
    stream = feed_stream(spark, landing_dir, file_pattern, max_files_per_trigger)
    staging = os.path.join(work_dir, "staging")
    query = run_clean_stream(stream, staging, os.path.join(work_dir, "checkpoint"), once)
    if not once:
        return query
    query.awaitTermination()
    return cleaned_staging(spark, staging)


def load_feed_stream(
    spark: SparkSession,
    landing_dir: str,
    store: StarStore,
    file_pattern: str = "*.parquet",
    max_files_per_trigger: int = 1,
    once: bool = True,
):
    """Loads the feed files in ``landing_dir`` into the store as a stream; returns the appended trips."""
    stream = feed_stream(spark, landing_dir, file_pattern, max_files_per_trigger)
    query = run_load_stream(stream, store, os.path.join(store.root, "_checkpoints", "load"), once)
    if not once:
        return query
    query.awaitTermination()
    return appended_trips(store)
