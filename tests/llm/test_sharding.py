"""Sharding: the same shards as a plain walk over the same random numbers, and few rows moved by a new shard."""

from __future__ import annotations

import os
import struct
import zlib

import xxhash
from pyspark.sql import functions as F

from freightlens.llm import sharding


def _hash(data: bytes) -> int:
    return struct.unpack("<q", struct.pack("<Q", xxhash.xxh64(data, seed=42).intdigest()))[0]


def _shard(key: str, shards: int) -> int:
    draw, at, then = _hash(key.encode()), -1, 0
    while then < shards:
        at = then
        draw = _hash(struct.pack("<q", draw))
        then = int((at + 1) / ((((draw & (2**64 - 1)) >> 33) + 1) / 2**31))
    return at


def test_shards_equal_a_plain_walk(spark):
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"))
    for shards in (1, 2, 8, 100):
        stops = sharding.shard_stops(F.col("key"), shards + 1)
        rows = keys.select("key", sharding.shard_at(stops, shards), sharding.shard_at(stops, shards + 1)).collect()
        assert all((now, grown) == (_shard(key, shards), _shard(key, shards + 1)) for key, now, grown in rows)
        moved = [grown for _, now, grown in rows if grown != now]
        assert set(moved) <= {shards} and abs(len(moved) - 3000 / (shards + 1)) < 4 * (3000 / (shards + 1)) ** 0.5


def test_slots_are_gapless_and_odd_rows_have_a_place(spark):
    rows = [(i, "text %d" % i) for i in range(500)] + [(None, None), (None, ""), (7, "again"), (7, "again"), (501, "é" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    placed = sharding.place_documents(docs).collect()
    assert len(placed) == len(rows)
    for shard in range(sharding.SHARDS):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in placed if r["doc_id"] == 7}) == 1
    long_row = next(r for r in placed if r["doc_id"] == 501)
    assert long_row["size"] == 200_001 and long_row["text_crc32"] == zlib.crc32(("é" * 100_000).encode())
    assert sorted(r["size"] for r in placed if r["doc_id"] is None) == [1, 1]
    assert sharding.place_documents(docs.limit(0)).count() == 0


def test_a_third_of_the_rows_without_a_key_spreads_over_the_shards(spark):
    docs = spark.range(900).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text")
    )
    sizes = [r["count"] for r in sharding.place_documents(docs).groupBy("shard").count().collect()]
    assert len(sizes) == sharding.SHARDS and max(sizes) < 2 * 900 / sharding.SHARDS


def test_written_shards_hold_every_row_with_its_columns(spark, scratch_dir):
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.lit("a").alias("text"), F.lit("x").alias("shard"), F.lit(1).alias("size"))
    path = os.path.join(scratch_dir, "sharded")
    sharding.write_shards(docs, path)
    back = spark.read.parquet(path)
    assert back.count() == 100 and set(back.columns) == {"doc_id", "text", "size", "shard"}
    assert all(r["shard"] == _shard(str(r["doc_id"]), sharding.SHARDS) for r in back.collect())
