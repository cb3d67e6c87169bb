"""A warehouse that lasts: stopped loads, compaction, and restated and repaired copies of the star."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from freightlens.plans import dashboard, etl, warehouse
from freightlens.plans.dashboard import DashboardFilters
from freightlens.sources import store as store_module
from freightlens.sources.store import StarStore
from freightlens.sources.tables import read_feed, read_star
from tests.helpers import feed_rows


def _new_store(spark, data_dir):
    return StarStore(spark, tempfile.mkdtemp(prefix="run-warehouse-", dir="/tmp"), base=read_star(spark, data_dir))


def _rows(store):
    return {name: sorted(map(str, df.collect())) for name, df in store.star().tables().items()}


def _first_files(spark, data_dir, n):
    raw = read_feed(spark, data_dir)
    files = [r[0] for r in raw.groupBy("feed_file").agg(F.min("received_at").alias("t")).orderBy("t", "feed_file").limit(n).collect()]
    return raw.where(F.col("feed_file").isin(*files)), files


def test_a_stopped_load_keeps_its_first_files_and_carries_on(spark, sf001, monkeypatch):
    raw, files = _first_files(spark, sf001, 5)
    move, moved = store_module.move_file, []

    def stop_after_three(*args):
        if len(moved) == 3:
            raise KeyboardInterrupt
        moved.append(args)
        move(*args)

    stopped = _new_store(spark, sf001)
    monkeypatch.setattr(store_module, "move_file", stop_after_three)
    with pytest.raises(KeyboardInterrupt):
        etl.incremental_load_job(raw, stopped)
    monkeypatch.undo()
    assert stopped.completed_files() == set(files[:3])
    three = _new_store(spark, sf001)
    etl.incremental_load_job(raw.where(F.col("feed_file").isin(*files[:3])), three)
    assert _rows(stopped) == _rows(three)

    etl.incremental_load_job(raw, stopped)
    whole = _new_store(spark, sf001)
    reports = sorted(map(tuple, etl.incremental_load_job(raw, whole).collect()))
    assert _rows(stopped) == _rows(whole)
    assert sorted(map(tuple, stopped.read("load_runs").collect())) == reports


def test_a_load_counts_repeats_once_per_file_without_shuffling_whole_rows(spark, sf001, monkeypatch):
    first, second = {"trip_uuid": "t1"}, {"trip_uuid": None}
    rows = [first, first, second, second, {"trip_uuid": "t2"}]
    rows += [{**r, "feed_file": "f2"} for r in (first, second, second)]
    load, cleaned = etl.load_feed_job, []

    def seen(store, rows, *args, **kwargs):
        cleaned.append(rows)
        return load(store, rows, *args, **kwargs)

    monkeypatch.setattr(etl, "load_feed_job", seen)
    store = _new_store(spark, sf001)
    reports = etl.incremental_load_job(feed_rows(spark, rows), store)
    assert sorted(map(tuple, reports.collect())) == [("f1", 3, 2, 1, 0, 3), ("f2", 2, 0, 1, 1, 1)]
    quarantine = sorted(map(tuple, store.read("quarantine").select("ingest_seq", "feed_file").collect()))
    assert quarantine == [(3, "f1"), (7, "f2")]
    assert "Exchange" not in cleaned[0]._jdf.queryExecution().toString()


def test_compaction_changes_no_row_and_loads_go_on(spark, sf001):
    raw, files = _first_files(spark, sf001, 6)
    store = _new_store(spark, sf001)
    for file in files[:4]:
        etl.incremental_load_job(raw.where(F.col("feed_file") == file), store)
    before = _rows(store)
    report = {r["table_name"]: r for r in warehouse.compact_warehouse_job(store).collect()}
    assert _rows(store) == before and store.completed_files() == set(files[:4])
    assert {n: r["row_count"] for n, r in report.items()} == {n: len(rows) for n, rows in before.items()}
    assert all(r["files_after"] <= 2 < r["files_before"] for r in report.values())
    again = {r["table_name"]: r for r in warehouse.compact_warehouse_job(store).collect()}
    assert all(r["files_after"] == r["files_before"] == report[n]["files_after"] for n, r in again.items())

    etl.incremental_load_job(raw, store)
    whole = _new_store(spark, sf001)
    etl.incremental_load_job(raw, whole)
    assert _rows(store) == _rows(whole)


def test_a_load_reads_only_the_buckets_of_its_trips(spark, sf001):
    raw, files = _first_files(spark, sf001, 40)
    store = _new_store(spark, sf001)
    etl.incremental_load_job(raw.where(F.col("feed_file").isin(*files[:39])), store)
    store.compact(rows_per_file=20)
    few = store.finished_runs("fact_trips").select("trip_uuid").orderBy("trip_uuid").limit(2).persist()

    def files_read(trips):
        return store.read_runs("fact_trips", trips).select(F.input_file_name()).distinct().count()

    assert 1 <= files_read(few) <= 2 < files_read(None)
    near = store.read("fact_trips", trips=few).join(few, "trip_uuid", "left_semi")
    assert near.count() == 2
    etl.incremental_load_job(raw, store)
    whole = _new_store(spark, sf001)
    etl.incremental_load_job(raw, whole)
    assert _rows(store) == _rows(whole)


def test_a_compaction_that_stops_is_not_read(spark, sf001, monkeypatch):
    raw, _ = _first_files(spark, sf001, 2)
    store = _new_store(spark, sf001)
    etl.incremental_load_job(raw, store)
    before, fingerprint = _rows(store), store_module._fingerprint
    seen = []
    monkeypatch.setattr(store_module, "_fingerprint", lambda rows: fingerprint(rows) | {"call": len(seen.append(1) or seen)})
    with pytest.raises(RuntimeError):
        store.compact()
    assert _rows(store) == before and store.latest_version() == (0, set())
    monkeypatch.undo()
    store.compact()
    assert _rows(store) == before and store.latest_version()[0] == 1


def test_a_second_call_only_reports_and_filters_apply(spark, sf0001):
    raw, store = read_feed(spark, sf0001), _new_store(spark, sf0001)
    first = sorted(map(tuple, warehouse.feed_to_dashboard_job(raw, store, DashboardFilters()).collect()))
    runs = store.read("load_runs").count()
    assert sorted(map(tuple, warehouse.feed_to_dashboard_job(raw, store, DashboardFilters()).collect())) == first
    assert store.read("load_runs").count() == runs
    later = StarStore(spark, store.root, base=read_star(spark, sf0001))
    ftl = warehouse.report_on_warehouse(later, DashboardFilters(route_type="Ftl", threshold=1e9)).collect()
    totals = {r["report"]: 0 for r in ftl}
    for r in ftl:
        totals[r["report"]] += r["trip_count"]
        assert r["late_count"] == 0
    assert set(totals) == {"total", "date", "weekday", "route_type", "vehicle_type", "route"} and len(set(totals.values())) == 1
    assert {r["item"] for r in ftl if r["report"] == "route_type"} == {"Ftl"}


def test_reports_run_on_restated_facts(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="run-whole-", dir="/tmp"), "star")
    rows = warehouse.legs.leg_rows(warehouse.accepted_feed(spark, sf0001), warehouse.legs.WHOLE_TRIP_FIELDS)
    stored = read_star(spark, sf0001)
    restated = warehouse.restate_whole_trips_job(rows, stored, out).persist()
    star = read_star(spark, out)
    assert star.fact_trips.count() == restated.count() == restated.select("trip_uuid").distinct().count()
    total = dashboard.daily_stats(spark, out).agg(F.sum("trip_count")).first()[0]
    dangling = dashboard.orphan_facts(spark, out).select("trip_uuid").distinct().count()
    assert total >= star.fact_trips.count() - dangling
    new = restated.where("leg_count is not null").select("trip_uuid", "time_deviation").collect()
    deviations = {r["trip_uuid"]: r["time_deviation"] for r in star.fact_trips.collect()}
    assert new and all(deviations[r["trip_uuid"]] == r["time_deviation"] for r in new)


def test_repairing_the_repaired_warehouse_changes_nothing(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-merged-", dir="/tmp")
    once = warehouse.merge_renamed_centres_job(read_star(spark, sf001), os.path.join(folder, "once"))
    repaired = read_star(spark, os.path.join(folder, "once"))
    twice = warehouse.merge_renamed_centres_job(repaired, os.path.join(folder, "twice"))
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
    locations = repaired.dim_location.where("trim(center_code) != ''")
    assert locations.count() == locations.select("center_code", "type").distinct().count()
    assert locations.count() < read_star(spark, sf001).dim_location.count()
