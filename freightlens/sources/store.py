"""A writable warehouse of append-only Parquet tables.

Each table is a folder under ``root``. A load run writes its rows into its own
sub-folder ``run=<run_id>`` with overwrite, so running the same run again (after a
crash, say) replaces its partial output instead of adding to it, and rows of other
runs are never touched. Tables can sit on top of read-only stored tables (the
warehouse as earlier loads left it), which are read in place rather than copied.

Readers see a row once the report row of its load is stored. A run that loads several feed files
can publish them one after another: each row carries the file it belongs to, and
the files' report rows are moved into place in order.

``compact`` merges the files of finished runs into a new version of every table. Readers take the
latest complete version and the runs after it, so a stop at any point leaves a usable warehouse.
Merged facts lie in buckets by a hash of their trip id, so a load looks for its trips only where
they can be.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from freightlens.operators.views import Star
from freightlens.schemas import FIRST_ROW_SCHEMA, STAR_SCHEMAS

QUARANTINE_SCHEMA = StructType(
    [
        StructField("ingest_seq", LongType()),
        StructField("trip_uuid", StringType()),
        StructField("reason", StringType()),
        StructField("feed_file", StringType()),
    ]
)

JOURNAL_SCHEMA = StructType(
    FIRST_ROW_SCHEMA.fields
    + [
        StructField("feed_file", StringType()),
        StructField("date_id", LongType()),
        StructField("source_location_id", LongType()),
        StructField("destination_location_id", LongType()),
        StructField("vehicle_id", LongType()),
    ]
)

LOAD_RUNS_SCHEMA = StructType(
    [
        StructField("feed_file", StringType()),
        StructField("rows_read", LongType()),
        StructField("inserted", LongType()),
        StructField("errors", LongType()),
        StructField("skipped", LongType()),
        StructField("processed", LongType()),
    ]
)

# Tables a load writes: the star, rejected rows, the appended trips in feed terms, and one report row per run.
STORE_SCHEMAS = {
    **STAR_SCHEMAS,
    "quarantine": QUARANTINE_SCHEMA,
    "trip_journal": JOURNAL_SCHEMA,
    "load_runs": LOAD_RUNS_SCHEMA,
}

RUN_COLUMN = "run"
# Feed file whose report row makes a row visible; empty in a run that is published as a whole.
PART_COLUMN = "load_part"

# Folders of the merged facts: trips whose hashed id leaves the same rest when divided by their number.
BUCKET_COLUMN = "bucket"

# Rows of one file of a compacted table.
ROWS_PER_FILE = 2_000_000


def bucket_of(trip_uuid: str, buckets: int) -> Column:
    """Name of the bucket a trip's fact lies in; it also says how many there are."""
    return F.format_string(f"%06d-of-{buckets}", F.pmod(F.xxhash64(trip_uuid), F.lit(buckets)))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it takes it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder, sorted; none when there is no such folder."""
    files, location = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in files.listStatus(location)) if files.exists(location) else []


def move_file(spark: SparkSession, source: str, target: str) -> None:
    files, location = _file_system(spark, target)
    files.mkdirs(location.getParent())
    if not files.rename(_file_system(spark, source)[1], location):
        raise OSError(f"could not move {source} to {target}")


@dataclass
class StarStore:
    """Append-only warehouse tables under ``root``, layered on an optional read-only ``base`` star."""

    spark: SparkSession
    root: str
    base: Star | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def run_path(self, name: str, run_id: str) -> str:
        return os.path.join(self.path(name), f"{RUN_COLUMN}={run_id}")

    def version_path(self, version: int, name: str) -> str:
        return os.path.join(self.root, "compacted", f"{version:08d}", name)

    def latest_version(self) -> tuple[int, set[str]]:
        """Number of the latest complete compacted version (0 before the first) and the runs that it holds."""
        for name in reversed(folder_names(self.spark, os.path.join(self.root, "compacted"))):
            runs = self.version_path(int(name), "runs")
            if "_SUCCESS" in folder_names(self.spark, runs):
                return int(name), {r[0] for r in self.spark.read.parquet(runs).collect()}
        return 0, set()

    def read_runs(self, name: str, trips: DataFrame | None = None) -> DataFrame:
        """Rows this store wrote to the table, with the run and part each belongs to; empty before the first write.

        With ``trips`` merged facts are read only from the buckets that those trips fall in.
        """
        own = STORE_SCHEMAS[name].fields + [StructField(PART_COLUMN, StringType())]
        schema = StructType(own + [StructField(RUN_COLUMN, StringType())])
        version, merged = self.latest_version()
        folders = [f for f in folder_names(self.spark, self.path(name)) if f.startswith(f"{RUN_COLUMN}=")]
        later = [os.path.join(self.path(name), f) for f in folders if f.partition("=")[2] not in merged]
        tables = []
        if version:
            merged_rows = self.spark.read.schema(schema).parquet(self.version_path(version, name))
            if trips is not None and BUCKET_COLUMN in merged_rows.columns:
                names = folder_names(self.spark, self.version_path(version, name))
                buckets = int(next(n for n in names if "-of-" in n).rpartition("-")[2])
                wanted = trips.select(bucket_of("trip_uuid", buckets)).distinct().collect()
                merged_rows = merged_rows.where(F.col(BUCKET_COLUMN).isin([r[0] for r in wanted]))
            tables.append(merged_rows.select(*schema.fieldNames()))
        if later:
            tables.append(self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*later))
        if not tables:
            return self.spark.createDataFrame([], schema)
        return tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])

    def finished_runs(self, name: str, trips: DataFrame | None = None) -> DataFrame:
        """The rows of :meth:`read_runs` whose load is finished; what a stopped load left behind is not seen."""
        runs = self.read_runs(name, trips).fillna("", [PART_COLUMN])
        if name == "load_runs":
            return runs
        finished = self.read_runs("load_runs").fillna("", [PART_COLUMN]).select(RUN_COLUMN, PART_COLUMN).distinct()
        return runs.join(finished, [RUN_COLUMN, PART_COLUMN], "left_semi")

    def read(self, name: str, exclude_run: str | None = None, trips: DataFrame | None = None) -> DataFrame:
        """The whole table: stored base rows plus the rows of every finished load (except run ``exclude_run``).

        With ``trips`` facts of other trips may be missing.
        """
        runs = self.finished_runs(name, trips)
        if exclude_run is not None:
            runs = runs.where(F.col(RUN_COLUMN) != F.lit(exclude_run))
        cols = STORE_SCHEMAS[name].fieldNames()
        out = runs.select(*cols)
        if self.base is not None and name in STAR_SCHEMAS:
            out = self.base.tables()[name].select(*cols).unionByName(out)
        return out

    def read_run(self, name: str, run_id: str) -> DataFrame:
        """What run ``run_id`` wrote to the table, finished or not."""
        path = self.run_path(name, run_id)
        if not folder_names(self.spark, path):
            return self.spark.createDataFrame([], STORE_SCHEMAS[name])
        return self.spark.read.schema(STORE_SCHEMAS[name]).parquet(path)

    def write_run(self, name: str, df: DataFrame, run_id: str) -> None:
        """Writes ``df`` as run ``run_id`` of the table, replacing what an earlier attempt of that run wrote.

        Rows without a ``load_part`` are published with the whole run.
        """
        if PART_COLUMN not in df.columns:
            df = df.withColumn(PART_COLUMN, F.lit(""))
        df.select(*STORE_SCHEMAS[name].fieldNames(), PART_COLUMN).write.mode("overwrite").parquet(self.run_path(name, run_id))

    def publish_parts(self, reports: DataFrame, order_column: str, run_id: str) -> None:
        """Stores the report row of each part of run ``run_id`` in the order of ``order_column``, one by one.

        The rows are written aside in one job. Moving one into place publishes its part.
        """
        aside = self.work_path(run_id, "load_runs")
        columns = (*STORE_SCHEMAS["load_runs"].fieldNames(), PART_COLUMN, order_column)
        reports.select(*columns).write.mode("overwrite").partitionBy(order_column).parquet(aside)
        parts = {f.partition("=")[2]: f for f in folder_names(self.spark, aside) if "=" in f}
        for number in sorted(parts, key=int):
            folder = os.path.join(aside, parts[number])
            for file in folder_names(self.spark, folder):
                if file.endswith(".parquet"):
                    target = os.path.join(self.run_path("load_runs", run_id), f"{int(number):08d}-{file}")
                    move_file(self.spark, os.path.join(folder, file), target)

    def star(self, exclude_run: str | None = None) -> Star:
        return Star(**{name: self.read(name, exclude_run) for name in STAR_SCHEMAS})

    def star_during(self, run_id: str) -> Star:
        """The star as run ``run_id`` sees it while it loads: all other finished runs and its own rows so far."""
        before = self.star(exclude_run=run_id).tables()
        return Star(**{name: df.unionByName(self.read_run(name, run_id)) for name, df in before.items()})

    def work_path(self, run_id: str, name: str) -> str:
        """Location for an intermediate table of run ``run_id``, written to cut lineage."""
        return os.path.join(self.root, "_work", run_id, name)

    def completed_files(self) -> set[str]:
        """Feed files whose load report row is written, i.e. whose load finished."""
        rows = (
            self.read_runs("load_runs").where(F.col("feed_file").isNotNull()).select("feed_file").distinct().collect()
        )
        return {r[0] for r in rows}

    def file_count(self, name: str) -> int:
        """Data files that a reader of the whole table opens."""
        stored = [] if self.base is None or name not in STAR_SCHEMAS else self.base.tables()[name].inputFiles()
        return len(stored) + len(self.read_runs(name).inputFiles())

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merges the files of all finished runs into a new version of every table.

        The number of files follows from the number of rows. The new version counts only after every
        table in it was read back and found equal; the old files stay where they are but are no
        longer read. Without new runs nothing is done.
        """
        version, merged = self.latest_version()
        finished = {r[0] for r in self.read_runs("load_runs").select(RUN_COLUMN).distinct().collect()}
        if finished == merged:
            return
        for name in STORE_SCHEMAS:
            rows = self.finished_runs(name).where(F.col(RUN_COLUMN).isin(*finished))
            rows = rows.select(*STORE_SCHEMAS[name].fieldNames(), PART_COLUMN, RUN_COLUMN)
            before = _fingerprint(rows)
            files = max(1, -(-before["n"] // rows_per_file))
            target = self.version_path(version + 1, name)
            if name == "fact_trips":
                dealt = rows.withColumn(BUCKET_COLUMN, bucket_of("trip_uuid", files)).repartition(files, BUCKET_COLUMN)
                dealt.write.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(target)
            else:
                rows.repartition(files).write.mode("overwrite").parquet(target)
            if _fingerprint(self.spark.read.schema(rows.schema).parquet(target).select(*rows.columns)) != before:
                raise RuntimeError(f"the merged files of {name} differ from those of its runs")
        runs = self.spark.createDataFrame([(run,) for run in sorted(finished)], f"{RUN_COLUMN} string")
        runs.coalesce(1).write.mode("overwrite").parquet(self.version_path(version + 1, "runs"))


def _fingerprint(rows: DataFrame) -> dict:
    """Number of rows and the sum of their hashes, which doesn't depend on their order."""
    row = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return rows.agg(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(38,0)")).alias("hash")).first().asDict()
