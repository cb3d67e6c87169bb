"""Reading the feed and the stored star schema from Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from freightlens.operators.views import Star
from freightlens.schemas import RAW_FEED_SCHEMA, STAR_SCHEMAS

FEED_TABLE = "segment_feed"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw segment feed: arrival columns plus the trip fields as text."""
    df = read_table(spark, data_dir, FEED_TABLE)
    cols = [c for c in RAW_FEED_SCHEMA.fieldNames() if c in df.columns]
    extra = [c for c in df.columns if c not in cols]
    return df.select(*cols, *extra)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """The stored fact table and its three dimensions, cast to their declared schemas."""
    frames = {}
    for name, schema in STAR_SCHEMAS.items():
        df = read_table(spark, data_dir, name)
        frames[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return Star(**frames)
