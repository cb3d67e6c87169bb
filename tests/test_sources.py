"""Feed CSV ingest order, the cleaned CSV export round trip, and the staging table."""

from __future__ import annotations

import os
import tempfile

from freightlens.plans import etl
from freightlens.sources import files as feed_files
from freightlens.sources.files import read_clean_csv, read_raw_csv, replace_staging_table, write_clean_csv
from freightlens.sources.tables import read_feed


def test_cleaned_csv_round_trip_on_dirty_rows(spark, sf0001):
    cleaned = etl.clean_trip_feed(spark, sf0001)
    folder = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    write_clean_csv(cleaned, os.path.join(folder, "cleaned"))
    back = read_clean_csv(spark, os.path.join(folder, "cleaned"))
    assert cleaned.exceptAll(back).count() == 0 and back.exceptAll(cleaned).count() == 0


def test_cleaned_csv_is_cut_into_files_that_one_task_can_read(spark, sf0001, monkeypatch):
    monkeypatch.setattr(feed_files, "_ROWS_PER_CSV", 100)
    cleaned = etl.clean_trip_feed(spark, sf0001).coalesce(1)
    path = os.path.join(tempfile.mkdtemp(prefix="run-csv-", dir="/tmp"), "cleaned")
    write_clean_csv(cleaned, path)
    back = read_clean_csv(spark, path)
    assert len(back.inputFiles()) == -(-cleaned.count() // 100) > 1
    assert cleaned.exceptAll(back).count() == 0 and back.exceptAll(cleaned).count() == 0


def test_staging_table_keeps_extra_columns(spark, sf0001):
    raw = read_feed(spark, sf0001).selectExpr("*", "'x' AS `Extra Column`")
    folder = tempfile.mkdtemp(prefix="run-staging-", dir="/tmp")
    staged = etl.clean_feed_job(raw, os.path.join(folder, "staging"))
    assert staged.columns[-1] == "extra_column"
    replace_staging_table(staged.limit(3), os.path.join(folder, "staging2"))
    assert spark.read.parquet(os.path.join(folder, "staging2")).count() == 3


def test_csv_rows_are_numbered_by_file_arrival_then_line(spark):
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    # Made-up feed files: b.csv lands first, so its rows come before a.csv's.
    files = {"a.csv": ["a1", "a2", "a3"], "b.csv": ["b1", "b2"]}
    for name, trips in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("trip_uuid,note\n" + "".join(f'{t},"line\nbreak {t}"\n' for t in trips))
    os.utime(os.path.join(folder, "b.csv"), (1_700_000_000, 1_700_000_000))
    os.utime(os.path.join(folder, "a.csv"), (1_700_000_100, 1_700_000_100))
    rows = read_raw_csv(spark, folder).orderBy("ingest_seq").collect()
    assert [r["trip_uuid"] for r in rows] == ["b1", "b2", "a1", "a2", "a3"]
    assert len({r["ingest_seq"] for r in rows}) == 5
    assert rows[0]["note"] == "line\nbreak b1"
    assert rows[0]["feed_file"].endswith("b.csv")
