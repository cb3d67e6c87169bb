"""A seven-row feed with results worked out by hand, read from CSV and taken through the whole flow."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from freightlens.operators import alerts, cleaning, loading, quality, reports, views
from freightlens.plans.etl import load_feed_job
from freightlens.sources.files import read_clean_csv, read_raw_csv, write_clean_csv
from freightlens.sources.store import StarStore

# Made-up trips for the test. The nine trip fields not shown get one valid value each.
GOLDEN_CSV = """trip_uuid,trip_creation_time,route_type,source_center,source_name,destination_center,destination_name,actual_time,osrm_time,actual_distance_to_destination,osrm_distance,is_cutoff
t1,2024-01-05 08:00:00,FTL,C1," alder_DC (north) ",C2,BIRCH hub,100,60,50,55,True
t1,2024-01-05 08:00:00,FTL,C1," alder_DC (north) ",C2,BIRCH hub,100,60,50,55,True
t1,2024-01-05 08:00:00,FTL,C2,BIRCH hub,C3,cedar,400,90,80,85,False
t2,2024-01-06 09:00:00,carting,C1,alder_dc (north),C2,birch hub,,70,,55,False
t3,2024-01-06 10:00:00,Carting,C4,,C5,,500,100,40,44,True
t4,2024-01-08 11:00:00,FTL,C1,alder_dc (north),C2,birch hub,oops,60,50,55,False
t5,not a date,FTL,C6,dune,C2,birch hub,30,30,10,10,False
"""

FILLER = {
    "route_schedule_uuid": "s1",
    "od_start_time": "2024-01-05 08:00:00",
    "od_end_time": "2024-01-05 09:00:00",
    "start_scan_to_end_scan": "60",
    "cutoff_factor": "1",
    "cutoff_timestamp": "2024-01-05 09:00:00",
    "factor": "1",
    "segment_actual_time": "10",
    "segment_osrm_time": "10",
    "segment_osrm_distance": "10",
    "segment_factor": "1",
}


@pytest.fixture(scope="module")
def golden(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "golden")
    os.makedirs(folder, exist_ok=True)
    lines = GOLDEN_CSV.strip().split("\n")
    header = lines[0] + "," + ",".join(FILLER)
    body = [line + "," + ",".join(FILLER.values()) for line in lines[1:]]
    with open(os.path.join(folder, "feed.csv"), "w") as fh:
        fh.write("\n".join([header, *body]) + "\n")
    raw = read_raw_csv(spark, folder)
    cleaned = cleaning.clean_segments(raw)
    store = StarStore(spark, os.path.join(scratch_dir, "golden_store"))
    report = load_feed_job(store, cleaned, run_id="golden", max_errors=100).collect()[0]
    trips = views.trip_view(store.star()).cache()
    return {"raw": raw, "cleaned": cleaned, "store": store, "report": report, "trips": trips}


def test_csv_rows_keep_file_order(golden):
    seqs = [r["ingest_seq"] for r in golden["raw"].orderBy("ingest_seq").collect()]
    trips = [r["trip_uuid"] for r in golden["raw"].orderBy("ingest_seq").collect()]
    assert len(set(seqs)) == 7
    assert trips == ["t1", "t1", "t1", "t2", "t3", "t4", "t5"]


def test_cleaning(golden):
    rows = golden["cleaned"].collect()
    assert len(rows) == 6
    assert {r["route_type"] for r in rows} == {"Ftl", "Carting"}
    names = {r["source_name"] for r in rows} | {r["destination_name"] for r in rows}
    assert {"Alder_Dc (North)", "Birch Hub", "Nan", "Cedar"} <= names
    t4 = [r for r in rows if r["trip_uuid"] == "t4"][0]
    assert t4["actual_time"] is None and t4["time_deviation"] is None
    t2 = [r for r in rows if r["trip_uuid"] == "t2"][0]
    assert t2["actual_time"] == 0.0 and t2["time_deviation"] == -70.0
    t5 = [r for r in rows if r["trip_uuid"] == "t5"][0]
    assert t5["trip_creation_time"] is None


def test_cleaned_csv_round_trip(spark, golden, scratch_dir):
    path = os.path.join(scratch_dir, "golden_clean_csv")
    write_clean_csv(golden["cleaned"], path)
    back = read_clean_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, golden["cleaned"].collect()), key=lambda r: r[0]
    )


def test_load_report(golden):
    r = golden["report"]
    assert (r["rows_read"], r["inserted"], r["errors"], r["skipped"], r["processed"]) == (6, 4, 1, 1, 5)


def test_row_counts(golden):
    counts = {r["table_name"]: r["row_count"] for r in loading.table_row_counts(golden["store"].star().tables()).collect()}
    assert counts == {"fact_trips": 4, "dim_date": 3, "dim_location": 6, "dim_vehicles": 1}


def test_deviation_and_efficiency(golden):
    rows = {r["trip_uuid"]: r for r in golden["trips"].collect()}
    assert [rows[t]["time_deviation"] for t in ("t1", "t2", "t3", "t4")] == [40.0, -70.0, 400.0, None]
    assert [rows[t]["efficiency_ratio"] for t in ("t1", "t2", "t3", "t4")] == [0.6, None, 0.2, None]


def test_kpis(golden):
    k = reports.trip_kpis(golden["trips"]).collect()[0]
    assert k["total_trips"] == 4 and k["on_time_pct"] == 50.0 and k["cutoff_count"] == 2
    assert k["avg_deviation"] == pytest.approx(370 / 3)
    assert k["efficiency_pct"] == pytest.approx(40.0)


def test_top_routes(golden):
    rows = [tuple(r) for r in reports.top_routes_by_volume(golden["trips"]).collect()]
    assert rows == [("Alder_Dc (North) → Birch Hub", 3, -15.0, 1), ("Nan → Nan", 1, 400.0, 1)]


def test_day_of_week(golden):
    rows = [tuple(r) for r in reports.day_of_week_stats(golden["trips"]).collect()]
    assert rows == [("Monday", 1, None, 0), ("Friday", 1, 40.0, 1), ("Saturday", 2, 165.0, 1)]


def test_alerts(golden):
    rows = [tuple(r) for r in alerts.operational_alerts(golden["trips"]).collect()]
    assert rows == [
        ("Critical Delay", "1 routes with extremely high deviations", "Immediate investigation required"),
        ("High Cutoff Rate", "Cutoff rate is 50.0% (above 10% threshold)", "Review capacity planning"),
        ("Low Efficiency", "2 routes operating below 70% efficiency", "Route optimization needed"),
    ]


def test_missing_values(golden):
    rows = {r["column_name"]: r["missing_count"] for r in quality.missing_value_profile(golden["trips"]).collect()}
    assert rows == {"efficiency_ratio": 2, "actual_time": 1, "distance_efficiency": 1, "time_deviation": 1}


def test_anomalies(golden):
    rows = {r["anomaly"]: r["trip_count"] for r in quality.anomaly_counts(golden["trips"]).collect()}
    assert rows == {"early": 1, "late": 1, "zero_distance": 1, "same_place": 1}


def test_numeric_summary_of_deviation(golden):
    row = [r for r in quality.numeric_summary(golden["trips"]).collect() if r["measure"] == "time_deviation"][0]
    assert tuple(row)[1:] == (3, 123.33, 245.83, -70.0, -15.0, 40.0, 220.0, 400.0)


def test_dates(golden):
    dates = {r["full_date"]: (r["day_of_week"], r["is_weekend"]) for r in golden["store"].read("dim_date").collect()}
    assert dates == {
        dt.date(2024, 1, 5): ("Friday", False),
        dt.date(2024, 1, 6): ("Saturday", True),
        dt.date(2024, 1, 8): ("Monday", False),
    }
