"""Exact de-duplication of texts that stays even when a few texts make up much of the corpus.

A Misra-Gries style frequent-items sketch finds the digests that many rows share. Their
exact counts and first rows are then taken with map-side combining, and this bounded
table is broadcast, so copies of a frequent text are settled where they are read. Only
the remaining rows are shuffled by digest.

Texts are equal when they are identical after every run of white space has become one
space; a null text equals the empty one. Of equal texts the row with the smallest id stays.
A null id comes after all others, and of rows with the same id and text exactly one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.session import written
from freightlens.sources.tables import read_table

# Longer runs, or one white-space character other than the space: what must change to leave single spaces.
_UNEVEN_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Most digests the sketch reports, and with it the bound on the broadcast table.
FREQUENT_DIGESTS = 1000
_TRACKED_DIGESTS = 10_000


def text_digest(text) -> F.Column:
    """SHA-256 (binary) of the text in UTF-8 with its white space evened out."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), _UNEVEN_SPACE, " "), 256))


def frequent_digests(keys: DataFrame) -> DataFrame:
    """First row and exact number of copies of each text that the sketch finds frequent.

    ``keys`` has ``digest``, ``id`` and ``row``. At most ``FREQUENT_DIGESTS`` digests are
    looked at, so the result may be broadcast. Texts that occur once are not in it.
    """
    short = F.xxhash64("digest")
    sketch = keys.select(short.alias("short")).agg(
        F.expr(f"approx_top_k(short, {FREQUENT_DIGESTS}, {_TRACKED_DIGESTS})").alias("found")
    )
    candidates = sketch.select(F.explode("found.item").alias("short")).distinct()
    return (
        keys.withColumn("short", short)
        .join(F.broadcast(candidates), "short", "left_semi")
        .groupBy("digest")
        .agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", F.col("first.id").alias("keep_id"), F.col("first.row").alias("keep_row"), "n")
    )


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its id, the id of the row that stays, how many are equal, whether it stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``. An empty
    input gives an empty result.
    """
    keys = written(
        docs.select(F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "digests",
    )
    frequent = written(frequent_digests(keys), "frequent-digests")
    settled = keys.join(F.broadcast(frequent), "digest")
    same = Window.partitionBy("digest")
    in_order = same.orderBy(F.col("id").asc_nulls_last(), "row").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    others = (
        keys.join(F.broadcast(frequent.select("digest")), "digest", "left_anti")
        .withColumn("keep_id", F.first("id").over(in_order))
        .withColumn("keep_row", F.first("row").over(in_order))
        .withColumn("n", F.count("*").over(same))
    )
    return settled.unionByName(others).select(
        F.col("id").alias(id_column),
        "keep_id",
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Copies of frequent texts go before the shuffle, which then carries each remaining row
    once to pick the first of its digest. Columns may have any names.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.col(id_column).alias("id"), text_digest(F.col(text_column)).alias("digest")
    )
    keys = written(rows.select("id", "digest", F.lit(0).alias("row")), "digests")
    frequent = written(frequent_digests(keys), "frequent-digests")
    first = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    return (
        rows.join(F.broadcast(frequent), "digest", "left")
        .where(F.col("n").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
        .select("doc", "id", "digest", F.row_number().over(first).alias("place"))
        .where("place = 1")
        .select("doc.*")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return mark_copies(read_table(spark, data_dir, "documents"))
