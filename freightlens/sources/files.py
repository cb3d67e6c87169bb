"""CSV feed files, the cleaned CSV export, the staging table and JDBC tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.schemas import CLEAN_FEED_SCHEMA

# Text layouts used for timestamps in CSV files, with microseconds so nothing is lost.
CSV_TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": CSV_TIMESTAMP_NTZ_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}

# Bits that number a row inside its file. A CSV file with quoted line breaks is read by one
# task, and these are the bits in which Spark counts the rows of a task.
_ROW_BITS = 33

# Rows of one file of the cleaned export, so that no task has to read a large one.
_ROWS_PER_CSV = 250_000


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads feed CSV files with headers, every column as text, and numbers the rows in arrival order.

    Adds ``feed_file`` (the file), ``received_at`` (its modification time) and
    ``ingest_seq``: files in order of arrival then name, rows in file order.
    NA tokens stay as text here; cleaning turns them into NULL.
    """
    raw = (
        spark.read.options(**{k: v for k, v in _CSV_OPTIONS.items() if "Format" not in k})
        .option("inferSchema", "false")
        .csv(path)
        .select(
            "*",
            F.col("_metadata.file_path").alias("feed_file"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1).alias("_row"),
        )
    )
    files = raw.select("feed_file", "received_at").distinct()
    place = F.row_number().over(Window.orderBy("received_at", "feed_file")).cast("long")
    numbered = raw.join(files.withColumn("_place", place), ["feed_file", "received_at"]).withColumn(
        "ingest_seq", F.shiftleft("_place", _ROW_BITS) + F.col("_row")
    )
    data_cols = [c for c in raw.columns if c not in ("_row", "feed_file", "received_at")]
    return numbered.select("ingest_seq", "feed_file", "received_at", *data_cols)


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Overwrites the cleaned CSV export at ``path``: files with a header and a bounded number of rows."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_CSV).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads the cleaned CSV export back with its fixed schema."""
    return spark.read.options(**_CSV_OPTIONS).schema(CLEAN_FEED_SCHEMA).csv(path)


def replace_staging_table(df: DataFrame, path: str) -> None:
    """Drops and refills the flat staging table (Parquet at ``path``), extra columns included."""
    df.write.mode("overwrite").parquet(path)


def read_sql(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    split_by: tuple[str, int, int, int] | None = None,
) -> DataFrame:
    """The result of a SQL query run by a JDBC database, as a DataFrame.

    ``split_by`` names a numeric column, its lower and upper bound, and how many tasks read
    the result side by side. The bounds only shape the ranges; rows outside them are read too.
    """
    table = f"({query}) AS q"
    if split_by is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    column, lower, upper, tasks = split_by
    return spark.read.jdbc(url, table, column, lower, upper, tasks, properties=properties or {})


def write_jdbc_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None) -> None:
    """Writes rows to a JDBC table: ``append`` adds rows, ``overwrite`` replaces the table."""
    df.write.jdbc(url, table, mode=mode, properties=properties or {})
