"""Boundary cases of every threshold, empty input and NULL handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from freightlens.functions.expressions import NA_TOKENS
from freightlens.operators import alerts, cleaning, loading, quality, reports, sampling, views
from freightlens.operators.views import Star
from freightlens.schemas import STAR_SCHEMAS
from tests.helpers import feed_rows, trip_rows


def test_case_variants_are_both_kept(spark):
    feed = feed_rows(
        spark,
        [
            {"trip_uuid": "t", "source_name": "Alpha"},
            {"trip_uuid": "t", "source_name": "ALPHA"},
            {"trip_uuid": "t", "source_name": "Alpha"},
        ],
    )
    cleaned = cleaning.clean_segments(feed).collect()
    assert sorted(r["ingest_seq"] for r in cleaned) == [1, 2]
    assert {r["source_name"] for r in cleaned} == {"Alpha"}


def test_na_tokens_and_dirty_values(spark):
    feed = feed_rows(
        spark,
        [
            {"actual_time": token, "trip_uuid": f"na{i}", "is_cutoff": token}
            for i, token in enumerate(NA_TOKENS)
        ]
        + [
            {"actual_time": " 1e2 ", "osrm_time": "1,204.7", "is_cutoff": " yes\t", "trip_uuid": "x1"},
            {"actual_time": "1d", "osrm_time": "0x1F", "is_cutoff": "maybe", "trip_uuid": "x2"},
            {"actual_time": "-3.5", "osrm_time": "inf", "trip_creation_time": "2025-02-31 10:00:00", "trip_uuid": "x3"},
            {"trip_creation_time": " 2025-03-10T08:00:00.123456 ", "route_type": " carting\n", "trip_uuid": "x4"},
            {"trip_creation_time": "2025-03-10 08:00:00.1234567", "trip_uuid": "x5"},
        ],
    )
    rows = {r["trip_uuid"]: r for r in cleaning.clean_segments(feed).collect()}
    for i in range(len(NA_TOKENS)):
        assert rows[f"na{i}"]["actual_time"] == 0.0
        assert rows[f"na{i}"]["is_cutoff"] is None
    assert rows["x1"]["actual_time"] == 100.0 and rows["x1"]["osrm_time"] is None and rows["x1"]["is_cutoff"] is True
    assert rows["x1"]["time_deviation"] is None
    assert rows["x2"]["actual_time"] is None and rows["x2"]["osrm_time"] is None and rows["x2"]["is_cutoff"] is None
    assert rows["x3"]["actual_time"] == -3.5 and rows["x3"]["osrm_time"] is None
    assert rows["x3"]["trip_creation_time"] is None
    assert rows["x4"]["trip_creation_time"] == dt.datetime(2025, 3, 10, 8, 0, 0, 123456)
    assert rows["x4"]["route_type"] == "Carting"
    assert rows["x5"]["trip_creation_time"] is None


def test_reject_reasons_in_order(spark):
    feed = feed_rows(
        spark,
        [
            {"trip_creation_time": "bad", "source_center": None, "trip_uuid": "a"},
            {"source_center": "  ", "destination_center": None, "trip_uuid": "b"},
            {"destination_name": "\t", "trip_uuid": "c"},
            {"trip_uuid": " "},
            {"source_name": None, "trip_uuid": "e"},
        ],
    )
    flagged = loading.with_reject_reason(cleaning.clean_segments(feed))
    reasons = {r["ingest_seq"]: r["reason"] for r in loading.rejected_rows(flagged).collect()}
    assert reasons == {
        1: "missing trip_creation_time",
        2: "missing source",
        3: "missing destination",
        4: "missing trip_uuid",
    }


def test_location_members_per_role_and_name(spark):
    feed = feed_rows(
        spark,
        [
            {"source_center": "C1", "source_name": "one", "destination_center": "C2", "destination_name": "two"},
            {"source_center": "C1", "source_name": "uno", "destination_center": "C1", "destination_name": "one"},
        ],
    )
    accepted = loading.accepted_rows(loading.with_reject_reason(cleaning.clean_segments(feed)))
    members = {tuple(r)[1:] for r in loading.build_dim_location(accepted).collect()}
    assert members == {
        ("C1", "One", "Source"),
        ("C1", "Uno", "Source"),
        ("C2", "Two", "Destination"),
        ("C1", "One", "Destination"),
    }


def test_missing_cutoff_column_means_false(spark):
    feed = feed_rows(spark, [{}]).drop("is_cutoff")
    assert cleaning.clean_segments(feed).collect()[0]["is_cutoff"] is False


def _flagged(spark, n_bad, then_good=True):
    rows = [{"trip_creation_time": "bad", "trip_uuid": f"bad{i}"} for i in range(n_bad)]
    if then_good:
        rows.append({"trip_uuid": "good"})
    return loading.with_reject_reason(cleaning.clean_segments(feed_rows(spark, rows)))


def test_error_budget_boundary(spark):
    kept100 = loading.apply_error_budget(_flagged(spark, 100), max_errors=100)
    assert "good" in {r["trip_uuid"] for r in kept100.collect()}
    kept101 = loading.apply_error_budget(_flagged(spark, 101), max_errors=100)
    ids = {r["trip_uuid"] for r in kept101.collect()}
    assert "good" not in ids and "bad100" in ids and len(ids) == 101
    assert loading.apply_error_budget(_flagged(spark, 101), max_errors=None).count() == 102


def test_error_budget_cuts_per_group(spark):
    flagged = _flagged(spark, 7).withColumn("grp", F.lit(1))
    cuts = loading.error_budget_cuts(flagged, ["grp"], max_errors=5).collect()
    assert [(r["grp"], r["budget_cut"]) for r in cuts] == [(1, 6)]


def test_stored_trip_is_never_replaced(spark):
    feed = feed_rows(spark, [{"trip_uuid": "old", "actual_time": "999"}, {"trip_uuid": "new"}])
    accepted = loading.accepted_rows(loading.with_reject_reason(cleaning.clean_segments(feed)))
    stored = spark.createDataFrame([("old",)], "trip_uuid string")
    new = loading.new_trips(loading.first_row_per_trip(accepted), stored)
    assert [r["trip_uuid"] for r in new.collect()] == ["new"]


def _star(spark, facts, dates, locations, vehicles):
    return Star(
        spark.createDataFrame(facts, STAR_SCHEMAS["fact_trips"]),
        spark.createDataFrame(dates, STAR_SCHEMAS["dim_date"]),
        spark.createDataFrame(locations, STAR_SCHEMAS["dim_location"]),
        spark.createDataFrame(vehicles, STAR_SCHEMAS["dim_vehicles"]),
    )


def test_orphan_fact_drops_out_of_view(spark):
    fact = ("t1", "s", "Ftl", 1, 10, 20, 1, 10.0, 8.0, 2.0, 5.0, 4.0, 1.0, False)
    orphan = ("t2", "s", "Ftl", 1, 10, 99, 1, 10.0, 8.0, 2.0, 5.0, 4.0, 1.0, False)
    star = _star(
        spark,
        [fact, orphan],
        [(1, dt.date(2025, 3, 10), 10, 3, 2025, "Monday", False)],
        [(10, "C1", "A", "Source"), (20, "C2", "B", "Destination")],
        [(1, "Unknown")],
    )
    assert [r["trip_uuid"] for r in views.trip_view(star).collect()] == ["t1"]
    assert [tuple(r) for r in views.orphan_facts(star).collect()] == [("t2", True, True, False, True)]


def test_date_filter_is_inclusive_and_needs_both_ends(spark):
    trips = trip_rows(spark, [{"full_date": dt.date(2025, 3, d)} for d in (9, 10, 11, 12)])
    assert views.filter_trips(trips, "2025-03-10", "2025-03-11").count() == 2
    assert views.filter_trips(trips, "2025-03-10", None).count() == 4
    assert views.filter_trips(trips, route_type="Ftl", source_name="A", dest_name="B").count() == 4
    assert views.filter_trips(trips, route_type="ftl").count() == 0


def test_threshold_is_strict(spark):
    trips = trip_rows(spark, [{"time_deviation": 30.0}, {"time_deviation": 30.5}, {"time_deviation": None}])
    assert views.trips_over_threshold(trips, 30).count() == 1


def test_measure_range_defaults_drop_null_and_negative(spark):
    trips = trip_rows(
        spark,
        [{"actual_time": None}, {"actual_time": -5.0}, {"actual_distance_to_destination": -1.0}, {"actual_time": 50.0}, {}],
    )
    assert views.filter_measure_ranges(trips).count() == 2


def test_route_performance_needs_more_than_ten(spark):
    facts, locations = [], [(1, "C1", "A", "Source"), (2, "C2", "B", "Destination"), (3, "C3", "C", "Destination")]
    for i in range(10):
        facts.append((f"ab{i}", "s", "Ftl", 1, 1, 2, 1, 10.0, 8.0, 2.0, 5.0, 4.0, 1.0, False))
    for i in range(11):
        facts.append((f"ac{i}", "s", "Ftl", 1, 1, 3, 1, 10.0, 8.0, 2.0, 5.0, 4.0, 1.0, True))
    star = _star(spark, facts, [(1, dt.date(2025, 3, 10), 10, 3, 2025, "Monday", False)], locations, [(1, "Unknown")])
    rows = [tuple(r) for r in reports.route_performance(star).collect()]
    assert rows == [("A", "C", 11, 2.0, 10.0, 8.0, 11)]


def test_null_flag_is_not_on_time_but_is_a_success(spark):
    trips = trip_rows(spark, [{"is_cutoff": None}])
    assert reports.trip_kpis(trips).collect()[0]["on_time_pct"] == 0.0
    assert reports.route_summary(trips, "A → B").collect()[0]["success_pct"] == 100.0


def test_empty_input(spark):
    empty = trip_rows(spark, [{}]).where("false")
    assert reports.trip_kpis(empty).count() == 0
    assert tuple(alerts.cutoff_rate(empty).collect()[0]) == (0.0, False)
    assert reports.deviation_histogram(empty).count() == 0
    assert quality.missing_value_profile(empty).count() == 0
    assert alerts.operational_alerts(empty).count() == 0
    bounds = views.filter_bounds(empty).collect()[0]
    assert bounds["total_trips"] == 0 and bounds["first_date"] is None


def test_constant_deviation_is_one_bin(spark):
    trips = trip_rows(spark, [{"time_deviation": 5.0}] * 3)
    assert [tuple(r) for r in reports.deviation_histogram(trips).collect()] == [(0, 5.0, 5.0, 3)]


def test_histogram_maximum_in_last_bin(spark):
    trips = trip_rows(spark, [{"time_deviation": float(x)} for x in (0, 50, 100)])
    rows = {r["bin"]: r["trip_count"] for r in reports.deviation_histogram(trips).collect()}
    assert rows == {0: 1, 25: 1, 49: 1}


def test_route_efficiency_needs_five(spark):
    trips = trip_rows(spark, [{"source_name": "X"}] * 4 + [{"source_name": "Y"}] * 5)
    assert [r["route"] for r in reports.route_efficiency(trips).collect()] == ["Y → B"]


def test_weekdays_only_gives_one_period(spark):
    trips = trip_rows(spark, [{"full_date": dt.date(2025, 3, 10)}])
    assert [r["period"] for r in reports.weekend_comparison(trips).collect()] == ["Weekday"]


def test_vehicle_types(spark):
    trips = trip_rows(spark, [{"vehicle_type": "Unknown"}, {"vehicle_type": "Truck"}, {"vehicle_type": None}])
    assert sorted(r["vehicle_type"] for r in reports.vehicle_stats(trips).collect()) == ["Truck", "Unknown"]


def test_alerts_do_not_fire_at_their_limits(spark):
    rows = [{"time_deviation": 60.0, "efficiency_ratio": 0.7, "is_cutoff": i == 0} for i in range(10)]
    trips = trip_rows(spark, rows)
    assert alerts.critical_routes(trips).count() == 0
    assert alerts.cutoff_rate(trips).collect()[0]["breached"] is False
    assert alerts.inefficient_routes(trips).count() == 0
    assert alerts.operational_alerts(trips).count() == 0


def test_critical_routes_keep_first_five_by_name(spark):
    trips = trip_rows(spark, [{"source_name": n, "time_deviation": 100.0 + i} for i, n in enumerate("FEDCBA")])
    assert [r["route"] for r in alerts.critical_routes(trips).collect()] == [f"{n} → B" for n in "ABCDE"]
    assert alerts.critical_routes(trips, cap=None).count() == 6


def test_cutoff_rate_message_rounds_half_to_even(spark):
    # 49 cutoffs in 400 trips: 12.25%, printed as 12.2.
    trips = trip_rows(spark, [{"is_cutoff": i < 49} for i in range(400)])
    alert = [r for r in alerts.operational_alerts(trips).collect() if r["alert_type"] == "High Cutoff Rate"][0]
    assert alert["description"] == "Cutoff rate is 12.2% (above 10% threshold)"


def test_anomaly_bounds_are_strict(spark):
    trips = trip_rows(spark, [{"time_deviation": -60.0}, {"time_deviation": 300.0}])
    assert quality.anomaly_counts(trips).count() == 0


def test_recent_trips_ties_by_trip_uuid(spark):
    trips = trip_rows(spark, [{"trip_uuid": f"u{i:02d}"} for i in range(11, 0, -1)])
    assert [r["trip_uuid"] for r in reports.recent_route_trips(trips, "A → B").collect()] == [
        f"u{i:02d}" for i in range(1, 11)
    ]


def test_sample_smaller_than_cap_returns_all(spark):
    trips = trip_rows(spark, [{} for _ in range(7)])
    assert sampling.segment_factor_sample(trips, n=1000, seed=3).count() == 7


def test_day_order_starts_monday(spark):
    days = [dt.date(2025, 3, d) for d in (16, 15, 14, 13, 12, 11, 10)]
    trips = trip_rows(spark, [{"full_date": d} for d in days])
    assert [r["day_of_week"] for r in reports.day_of_week_stats(trips).collect()] == list(reports.WEEKDAYS)


def test_rounding_is_half_even(spark):
    trips = trip_rows(spark, [{"time_deviation": 0.125}, {"time_deviation": 0.375}])
    rows = {r["route"]: r["avg_deviation"] for r in reports.top_routes_by_volume(trips).collect()}
    assert rows == {"A → B": 0.25}
    neg = trip_rows(spark, [{"time_deviation": -0.001}])
    assert str(reports.top_routes_by_volume(neg).collect()[0]["avg_deviation"]) == "0.0"


def test_deviation_matrix_fills_missing_pairs_with_zero(spark):
    facts, locations = [], [(1, "C1", "A", "Source"), (2, "C2", "B", "Source"),
                            (3, "C3", "X", "Destination"), (4, "C4", "Y", "Destination")]
    for i in range(11):
        facts.append((f"ax{i}", "s", "Ftl", 1, 1, 3, 1, 10.0, 8.0, 2.0, 5.0, 4.0, 1.0, False))
        facts.append((f"by{i}", "s", "Ftl", 1, 2, 4, 1, 10.0, 7.0, 3.0, 5.0, 4.0, 1.0, False))
    star = _star(spark, facts, [(1, dt.date(2025, 3, 10), 10, 3, 2025, "Monday", False)], locations, [(1, "Unknown")])
    grid = sorted(tuple(r) for r in reports.route_deviation_matrix(star).collect())
    assert grid == [("A", "X", 2.0), ("A", "Y", 0.0), ("B", "X", 0.0), ("B", "Y", 3.0)]
