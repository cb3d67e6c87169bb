"""Writing web pages to WARC archives and reading archives back in parallel.

Writing: of pages with equal payloads the one with the largest id is stored as a response,
the others as revisit records that refer to it and carry no payload.

Reading: the text after each record magic is a candidate record, since payloads may contain
the magic too. A candidate's header says where its successor starts. Within each block of a
file, tasks shorten these chains to the point where they leave the block; pointer jumping
from the start of the file then tells where the true chain enters each block, and only
records on that chain are kept. A file is thus read by as many tasks as it has blocks, and
no task holds a whole file. A chain that ends before its file does is an error, since records
after the damage would be lost.

A null html counts as an empty payload. A null id is written as an empty one and read back
as null; it never wins over other ids. Rows that repeat both id and payload give one
response, the rest revisit it. An empty table gives an archive without records.
"""

from __future__ import annotations

from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.session import new_work_dir, written
from freightlens.sources.tables import read_table

MAGIC = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + _END
_ID = "urn:page:"
# What a revisit record says it has in common with the one it refers to.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINK_SCHEMA = "file string, block long, seq long, offset long, successor long, leaves long"
_TRUE_SCHEMA = "file string, block long, seq long, offset long, successor long"


def payload_digest(data) -> F.Column:
    """SHA-1 of binary data in upper-case base32, 20 bits (5 hex digits, 4 base32 digits) at a time."""
    hexed = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(hexed, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, date: str, refers_to, block) -> F.Column:
    """The text of one record up to, not including, the empty lines that end it."""
    uri = F.regexp_replace(F.col("url"), r"[\x00-\x20\x7F]", "%20")
    fields = [
        F.lit(f"{MAGIC}WARC-Type: {kind}"),
        F.concat(F.lit(f"WARC-Record-ID: <{_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Payload-Length: "), F.col("size").cast("string")),
        F.concat(F.lit(f"WARC-Refers-To: <{_ID}"), refers_to.cast("string"), F.lit(">")),
        F.lit(f"WARC-Profile: {_SAME_PAYLOAD}" if kind == "revisit" else None).cast("string"),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *fields), F.lit(_END), block)


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    revisit_from: int = 0,
    crawled_at: datetime | None = None,
) -> None:
    """Writes one record per page under ``path``, an archive per task.

    Payloads of fewer than ``revisit_from`` bytes are always stored as responses. All records have
    the date ``crawled_at``, by default the present time.
    """
    date = (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        html.alias("html"),
        payload_digest(html.cast("binary")).alias("digest"),
        F.octet_length(html).alias("size"),
    )
    shared = (
        rows.where(F.col("size") >= revisit_from)
        .groupBy("digest")
        .agg(F.count("*").alias("n"), F.max("id").alias("keep"))
        .where("n > 1")
        .select(F.col("digest").alias("shared_digest"), "keep")
    )
    joined = rows.join(written(shared, "shared-payloads"), F.col("digest") == F.col("shared_digest"), "left")
    is_shared, is_kept = F.col("shared_digest").isNotNull(), F.col("id").eqNullSafe(F.col("keep"))
    response = _record("response", date, F.lit(None), F.concat(F.lit(_HTTP), F.col("html")))
    revisit = _record("revisit", date, F.coalesce(F.col("keep").cast("string"), F.lit("")), F.lit(_HTTP))
    # Rows that repeat the id and payload of a response are numbered, and the first is the response.
    place = F.row_number().over(Window.partitionBy("digest").orderBy("url"))
    kept = joined.where(is_shared & is_kept)
    records = (
        joined.where(~is_shared | ~is_kept)
        .select(F.when(is_shared, revisit).otherwise(response).alias("record"))
        .unionByName(kept.withColumn("place", place).where("place = 1").select(response.alias("record")))
        .unionByName(kept.drop("html").withColumn("place", place).where("place > 1").select(revisit.alias("record")))
    )
    records.write.option("lineSep", _END).text(path)


def _field(name: str) -> F.Column:
    return F.regexp_extract("header", rf"(?:^|\r\n){name}: ([^\r]*)", 1)


def _with_payload(segments: DataFrame) -> DataFrame:
    """Splits the text after the magic (``value``) into header fields, body size and payload facts."""
    after_header = F.octet_length(F.substring_index("value", _END, 1)) + len(_END)
    after_http = F.octet_length(F.substring_index("value", _END, 2)) + len(_END)
    length = _field("Content-Length").try_cast("long")
    body_end = F.col("after_header") + F.col("length")
    payload = F.substr(
        F.col("value").cast("binary"), F.col("after_http") + 1, (body_end - F.col("after_http")).cast("int")
    )
    return (
        segments.withColumn("header", F.substring_index("value", _END, 1))
        .withColumn("after_header", after_header)
        .withColumn("after_http", after_http)
        .withColumn("length", length)
        .withColumn("payload", F.when(_field("WARC-Type") == "response", payload))
        .select(
            *[c for c in segments.columns if c != "value"],
            F.octet_length("value").alias("bytes"),
            (F.col("after_header") + F.col("length") + len(_END)).alias("record_bytes"),
            _field("WARC-Type").alias("record_type"),
            F.nullif(F.regexp_extract("header", rf"WARC-Record-ID: <{_ID}([^>]*)>", 1), F.lit("")).alias("record_id"),
            F.nullif(_field("WARC-Target-URI"), F.lit("")).alias("uri"),
            F.nullif(F.regexp_extract("header", rf"WARC-Refers-To: <{_ID}([^>]*)>", 1), F.lit("")).alias("refers_to"),
            F.coalesce(F.octet_length("payload").cast("long"), _field("WARC-Payload-Length").try_cast("long")).alias(
                "payload_bytes"
            ),
            F.coalesce(payload_digest(F.col("payload")), F.regexp_extract("header", "sha1:([A-Z2-7]+)", 1)).alias(
                "payload_digest"
            ),
        )
    )


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every record magic, each piece with its file, block and place in reading order."""
    return (
        spark.read.option("lineSep", MAGIC)
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            "value",
        )
    )


def _links(block: pd.DataFrame) -> pd.DataFrame:
    """Offset and successor of each candidate in a block, and where its chain leaves the block."""
    block = block.sort_values("seq", ignore_index=True)
    step = block["bytes"] + len(MAGIC)
    block["offset"] = block["base"] + step.cumsum() - step - len(MAGIC)
    block["successor"] = (block["offset"] + len(MAGIC) + block["record_bytes"]).fillna(-1).astype("int64")
    leaves: dict[int, int] = {}
    for offset, successor in zip(block["offset"][::-1], block["successor"][::-1]):
        leaves[offset] = leaves.get(successor, successor)
    block["leaves"] = block["offset"].map(leaves)
    return block[["file", "block", "seq", "offset", "successor", "leaves"]]


def _on_chain(key: tuple, links: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    """The candidates of a block that the chain entering it passes through."""
    successor = dict(zip(links["offset"], links["successor"]))
    reached, at = set(), entries["offset"].min() if len(entries) else None
    while at in successor:
        reached.add(at)
        at = successor[at]
    return links.loc[links["offset"].isin(reached), ["file", "block", "seq", "offset", "successor"]]


def _entries(links: DataFrame) -> DataFrame:
    """Offsets where the chain from each file's start enters a block, by pointer jumping.

    Every round doubles the number of blocks that a pointer skips, so a file of n blocks
    takes about log2(n) rounds.
    """
    jumps = links.select("file", "offset", F.col("leaves").alias("to")).where("to > offset")
    reached = links.where("offset = 0").select("file", "offset")
    known = reached.count()
    while True:
        ahead = reached.join(jumps, ["file", "offset"]).select("file", F.col("to").alias("offset"))
        reached = written(reached.unionByName(ahead).distinct(), "chain-entries")
        found = reached.count()
        if found == known:
            return reached
        known = found
        further = jumps.select("file", F.col("offset").alias("to"), F.col("to").alias("end"))
        jumps = written(
            jumps.join(further, ["file", "to"], "left").select("file", "offset", F.coalesce("end", "to").alias("to")),
            "chain-jumps",
        )


def _locate(pieces: DataFrame) -> DataFrame:
    """The offset and links of every piece in its file."""
    sizes = pieces.groupBy("file", "block").agg(F.sum(F.col("bytes") + len(MAGIC)).alias("size"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", "block", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return written(
        pieces.select("file", "block", "seq", "bytes", "record_bytes")
        .join(bases, ["file", "block"])
        .groupBy("file", "block")
        .applyInPandas(_links, _LINK_SCHEMA),
        "record-links",
    )


def _split_records(spark: SparkSession, path: str, split: DataFrame) -> DataFrame:
    """Records whose payload contains the magic, put together again from their pieces.

    ``split`` has the ``file``, ``offset`` and ``successor`` of each. Only their files are read again.
    """
    text = written(_segments(spark, path).join(split.select("file").distinct(), "file"), "split-pieces")
    sized = text.withColumn("bytes", F.octet_length("value")).withColumn("record_bytes", F.lit(None).cast("long"))
    places = _locate(sized).select("file", "block", "seq", "offset")
    starts = split.select("file", "offset", F.col("offset").alias("start"), "successor")
    before = Window.partitionBy("file").orderBy("offset")
    owned = (
        places.join(starts, ["file", "offset"], "left")
        .withColumn("owner", F.last(F.when(F.col("start").isNotNull(), F.struct("start", "successor")), True).over(before))
        .where("offset < owner.successor")
        .select("file", "block", "seq", "offset", F.col("owner.start").alias("start"))
    )
    whole = (
        text.join(owned, ["file", "block", "seq"])
        .groupBy("file", "start")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "value"))).alias("parts"))
        .select(F.array_join("parts.value", MAGIC).alias("value"))
    )
    return _with_payload(whole)


def _require_whole_chains(pieces: DataFrame, found: DataFrame) -> None:
    """Raises an error that names a file whose chain of records ends before the file does."""
    sizes = pieces.groupBy("file").agg((F.sum(F.col("bytes") + len(MAGIC)) - len(MAGIC)).alias("size"))
    ends = found.groupBy("file").agg(F.max("successor").alias("end"))
    broken = sizes.join(ends, "file", "left").where(F.coalesce("end", F.lit(0)) != F.col("size")).first()
    if broken:
        raise ValueError(f"{broken['file']}: no sound record after byte {broken['end'] or 0} of {broken['size']}")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per true record under ``path``. A damaged archive raises a ``ValueError``.

    Columns: ``record_id``, ``uri``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest``. The last two are taken from the payload itself where it is stored.
    """
    pieces = written(_with_payload(_segments(spark, path)), "archive-pieces")
    links = _locate(pieces)
    entries = written(links.join(_entries(links), ["file", "offset"]).select("file", "block", "offset"), "block-entries")
    chain = (
        links.groupBy("file", "block").cogroup(entries.groupBy("file", "block")).applyInPandas(_on_chain, _TRUE_SCHEMA)
    )
    found = written(chain.join(pieces, ["file", "block", "seq"]), "true-records")
    _require_whole_chains(pieces, found)
    in_one_piece = F.col("offset") + len(MAGIC) + F.col("bytes") >= F.col("successor")
    columns = ["record_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest"]
    records = found.where(in_one_piece).select(*columns)
    split = found.where(~in_one_piece)
    if not split.isEmpty():
        records = records.unionByName(_split_records(spark, path, split).select(*columns))
    return records


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to archives and read back: size, digest and kind of each record."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
