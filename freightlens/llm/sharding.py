"""Sharding by jump consistent hashing: shards can be added without dealing the corpus anew.

A key meets a fixed series of random numbers that says at which shard counts it moves, and
always to the shard just added. Its shard under any count is the last stop of that series
below the count, so nothing but the key and the count decides, no table of shards is kept,
and one more shard takes its fair part of the rows from all others and moves no other row.

A row without a key is placed by its text, so that such rows spread over all shards. Rows with
equal keys share a shard. A null text counts as empty. An empty input gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.session import written
from freightlens.sources.tables import read_table

SHARDS = 8


def shard_stops(key, most: int) -> F.Column:
    """Every shard that the text ``key`` moves to, in order, while shards are added up to ``most``.

    From shard b, draws u evenly from (0, 1] and jumps to shard floor((b + 1) / u).
    """

    def jump(state, _):
        draw = F.xxhash64(state["draw"])
        share = (F.shiftrightunsigned(draw, 33) + 1) / float(2**31)
        jumped = F.struct(
            draw.alias("draw"),
            F.concat(state["stops"], F.array(state["next"].cast("int"))).alias("stops"),
            F.floor((state["next"] + 1) / share).alias("next"),
        )
        return F.when(state["next"] < most, jumped).otherwise(state)

    start = F.struct(
        F.xxhash64(key).alias("draw"), F.array().cast("array<int>").alias("stops"), F.lit(0).cast("long").alias("next")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(most)), start, jump, lambda state: state["stops"])


def shard_at(stops, shards: int) -> F.Column:
    """The shard, from 0, among ``shards`` of a row with these stops."""
    return F.element_at(F.filter(stops, lambda stop: stop < shards), -1)


def _key(id_column: str, text_column: str) -> F.Column:
    return F.coalesce(F.col(id_column).cast("string"), F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256))


def write_shards(
    docs: DataFrame, path: str, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Writes ``docs`` to ``path`` as one folder ``shard=<n>`` for each shard, from the tasks that read them.

    A column already called ``shard`` is replaced.
    """
    stops = shard_stops(_key(id_column, text_column), shards)
    docs.withColumn("shard", shard_at(stops, shards)).write.partitionBy("shard").parquet(path)


def place_documents(
    docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The shard and slot of each row, and the shard it would have if there were one more.

    Slots number a shard's rows from 0 without gaps. They are counted for each task that read
    the rows and then moved up by what earlier tasks hold, so no task sees a whole shard.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_stops(_key(id_column, text_column), shards + 1).alias("stops"),
        F.monotonically_increasing_id().alias("row"),
    )
    placed = written(
        rows.select(
            "id",
            "size",
            "text_crc32",
            shard_at(F.col("stops"), shards).alias("shard"),
            shard_at(F.col("stops"), shards + 1).alias("grown_shard"),
            "row",
            F.shiftright("row", 33).alias("task"),
        ),
        "shard-places",
    )
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "task")
        .agg(F.count("*").alias("n"))
        .select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "task").orderBy("row")
    return placed.join(offsets, ["shard", "task"]).select(
        F.col("id").alias(id_column),
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        (F.col("offset") + F.row_number().over(within) - 1).alias("slot"),
        "grown_shard",
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents placed in eight shards by their id."""
    return place_documents(read_table(spark, data_dir, "documents"))
