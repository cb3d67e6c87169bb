"""Legs and what is derived from them, against plain Python on small inputs and on shuffled feeds."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightlens.functions.expressions import exact_sum, hour_from_number, hour_number, minutes_between
from freightlens.operators import cleaning, delay_effects, forecast, legs, loading
from freightlens.plans import trips
from freightlens.schemas import FACT_TRIPS_SCHEMA
from freightlens.sources.tables import read_feed
from freightlens.streaming import centre_load
from tests.helpers import feed_rows

LEG_SCHEMA = (
    "trip_uuid string, source_center string, destination_center string, leg_no int, start_time timestamp_ntz, "
    "end_time timestamp_ntz, actual_minutes double, predicted_minutes double, predicted_km double"
)


def _accepted(raw):
    return loading.accepted_rows(loading.with_reject_reason(cleaning.clean_segments(raw, dedupe=False)))


def _legs(spark, rows):
    """Legs from (trip, source, destination, number, start minute, end minute, actual, predicted)."""
    day = dt.datetime(2025, 3, 10)

    def at(minute):
        return None if minute is None else day + dt.timedelta(minutes=minute)

    return spark.createDataFrame(
        [(t, a, b, n, at(s), at(e), x, y, 1.0) for t, a, b, n, s, e, x, y in rows], LEG_SCHEMA
    )


def test_legs_do_not_depend_on_how_rows_arrive(spark, sf0001):
    raw = read_feed(spark, sf0001)
    want = sorted(map(tuple, legs.trip_legs(legs.leg_rows(_accepted(raw))).collect()), key=str)
    shuffled = raw.orderBy(F.rand(5)).repartition(13).withColumn("ingest_seq", F.monotonically_increasing_id())
    shuffled = shuffled.withColumn("feed_file", F.concat(F.lit("file"), F.col("ingest_seq") % 7))
    again = shuffled.unionByName(shuffled.limit(500).withColumn("ingest_seq", F.col("ingest_seq") + 2**50))
    assert sorted(map(tuple, legs.trip_legs(legs.leg_rows(_accepted(again))).collect()), key=str) == want


def test_rows_that_differ_only_in_a_missing_field_both_count(spark):
    feed = feed_rows(
        spark,
        [
            {"trip_uuid": "t", "cutoff_factor": None, "route_schedule_uuid": "s", "segment_actual_time": "0.1"},
            {"trip_uuid": "t", "cutoff_factor": "s", "route_schedule_uuid": None, "segment_actual_time": "0.2"},
            {"trip_uuid": "t", "cutoff_factor": "s", "route_schedule_uuid": None, "segment_actual_time": "0.20"},
            {"trip_uuid": "t", "source_center": " C1 ", "segment_actual_time": "oops", "segment_osrm_time": "1e300"},
        ],
    )
    (leg,) = legs.trip_legs(legs.leg_rows(_accepted(feed))).collect()
    assert (leg["source_center"], leg["segment_count"], leg["actual_minutes"]) == ("C1", 3, 0.3)
    assert leg["predicted_minutes"] == pytest.approx(1e300)


def test_wall_clock_arithmetic_ignores_the_time_zone(spark):
    times = [("2025-03-30 01:30:00", "2025-03-30 03:30:00.5"), ("1969-12-31 23:30:00", "0001-01-01 00:00:00"), (None, None)]
    df = spark.createDataFrame(times, "a string, b string").select(*[F.col(c).cast("timestamp_ntz") for c in "ab"])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        hour = hour_from_number(hour_number("a"))
        rows = df.select(minutes_between("a", "b").alias("m"), hour_number("a").alias("n"), hour.alias("h")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0]["m"] == 120 + 0.5 / 60 and rows[0]["h"] == dt.datetime(2025, 3, 30, 1)
    assert rows[1]["n"] == -1 and rows[1]["h"] == dt.datetime(1969, 12, 31, 23) and rows[1]["m"] < -1e9
    assert tuple(rows[2]) == (None, None, None)


def test_medians_with_one_very_large_centre(spark):
    draw = random.Random(6)
    values = {"hub": [draw.choice([0.0, 7.25, draw.gauss(30, 20)]) for _ in range(20_001)]}
    values |= {f"c{i}": [draw.gauss(0, 5) for _ in range(i)] for i in range(1, 9)}
    rows = [(c, v) for c, many in values.items() for v in many]
    found = legs.medians(spark.createDataFrame(rows, "c string, v double").repartition(9), "c", "v")
    assert {r["c"]: r["median"] for r in found.collect()} == {c: statistics.median(many) for c, many in values.items()}


def test_relays_equal_trying_every_centre_with_split_hubs(spark):
    draw = random.Random(7)
    centres = [f"c{i:02d}" for i in range(14)]
    times = {(a, b): float(draw.randrange(10, 90)) for a, b in itertools.permutations(centres, 2) if draw.random() < 0.5 or "c00" in (a, b)}
    waits = {c: float(draw.randrange(0, 30)) for c in centres[:11]}
    links = spark.createDataFrame([(a, b, 1, t) for (a, b), t in times.items()], "source_center string, destination_center string, leg_count long, minutes double")
    waiting = spark.createDataFrame(list(waits.items()), "center_code string, avg_wait double")
    want = {}
    for (a, b), direct in times.items():
        ways = [(times[a, c] + waits[c] + times[c, b], c) for c in waits if (a, c) in times and (c, b) in times]
        if ways:
            want[a, b] = (min(ways)[1], min(ways)[0], min(ways)[0] < direct)
    for links_per_task in (3, 1000):
        found = legs.relay_alternatives(links, waiting, links_per_task).collect()
        assert {(r[0], r[1]): (r["via_center"], r["relay_minutes"], r["relay_faster"]) for r in found} == want


def test_peaks_of_touching_and_overnight_legs(spark):
    night = 24 * 60
    rows = [("a", 60, 120), ("b", 120, 180), ("c", 150, 170), ("d", night - 30, night + 30), ("e", None, 50), ("f", 90, 90)]
    found = legs.fleet_peaks(_legs(spark, [(t, "A", "B", 1, s, e, 1.0, 1.0) for t, s, e in rows])).orderBy("date").collect()
    assert [(r["peak_legs"], r["peak_time"]) for r in found] == [
        (2, dt.datetime(2025, 3, 10, 2, 30)),
        (1, dt.datetime(2025, 3, 11)),
    ]
    assert [r["avg_legs"] for r in found] == pytest.approx([(60 + 60 + 20 + 30) / 1440, 30 / 1440])


def test_a_change_of_delay_is_dated(spark):
    days = [dt.date(2025, 3, d) for d in range(1, 21)]
    rows = [("A", "B", d, 10.0 if d.day < 12 else 40.0) for d in days] + [("B", "A", d, 5.0) for d in days] + [("A", "C", days[0], 1.0)] * 30
    found = legs.route_delay_changes(spark.createDataFrame(rows, "source_center string, destination_center string, full_date date, time_deviation double"))
    changes = {(r[0], r[1]): tuple(r)[2:] for r in found.collect()}
    assert changes == {("A", "B"): (dt.date(2025, 3, 12), 11, 9, 10.0, 40.0), ("B", "A"): (dt.date(2025, 3, 6), 5, 15, 5.0, 5.0)}


def test_resent_values_compare_with_missing_ones(spark):
    first = {"trip_uuid": "t", "ingest_seq": 5, "actual_time": 1.0, "osrm_time": None, "time_deviation": None,
             "actual_distance_to_destination": 2.0, "osrm_distance": 3.0, "segment_factor": None}
    fact = first | {"osrm_time": 4.0, "actual_distance_to_destination": None, "osrm_distance": 3.5}
    columns = "trip_uuid string, ingest_seq long, " + ", ".join(f"{c} double" for c in legs.RESENT_FIELDS)
    sent = spark.createDataFrame([first, first | {"trip_uuid": "new"}], columns)
    stored = spark.createDataFrame([{f.name: fact.get(f.name) for f in FACT_TRIPS_SCHEMA.fields}], FACT_TRIPS_SCHEMA)
    found = {r["field"]: (r["ingest_seq"], r["stored_value"], r["sent_value"]) for r in legs.resent_trip_changes(sent, stored).collect()}
    assert found == {"osrm_time": (5, 4.0, None), "actual_distance_to_destination": (5, None, 2.0), "osrm_distance": (5, 3.5, 3.0)}


def test_delay_effects_solve_their_equations(spark):
    draw = random.Random(8)
    rows = [(f"t{i}", draw.choice(["hub", "b", "c", "d"]), draw.choice("bcdefg"), 1, 0, 1, draw.gauss(90, 30), 60.0) for i in range(900)]
    found = {(r["center_code"], r["role"]): r for r in delay_effects.centre_delay_effects(_legs(spark, rows)).collect()}
    ends = sorted(found)
    design = np.zeros((len(rows), len(ends) + 1))
    for i, row in enumerate(rows):
        design[i, [0, 1 + ends.index((row[1], "Source")), 1 + ends.index((row[2], "Destination"))]] = 1
    ridge = np.diag([0.0] + [5.0] * len(ends))
    want = np.linalg.solve(design.T @ design + ridge, design.T @ np.array([r[6] - r[7] for r in rows]))
    assert [found[e]["delay_effect"] for e in ends] == pytest.approx(want[1:], abs=1e-6)
    assert delay_effects.centre_delay_effects(_legs(spark, [])).count() == 0


def test_forecasts_beat_the_yardstick_and_ignore_held_out_times(spark, sf001):
    all_legs = trips.trip_legs(spark, sf001)
    split = forecast.split_by_time(all_legs).persist()
    train, late = split.where("not held_out"), split.where("held_out")
    model = forecast.fit_leg_times(train)
    rows = forecast.forecast_leg_times(late, model).collect()
    r = train.agg(F.sum("actual_minutes") / F.sum("predicted_minutes")).first()[0]

    def error(of):
        return (sum((of(x) - x["actual_minutes"]) ** 2 for x in rows) / len(rows)) ** 0.5

    assert len(rows) == late.count() > 0 and all(x["forecast_minutes"] >= 0 for x in rows)
    assert error(lambda x: x["forecast_minutes"]) <= 1.1 * error(lambda x: r * x["predicted_minutes"])
    late_day = F.to_date("start_time") > "2025-04-25"
    changed = all_legs.withColumn("actual_minutes", F.when(late_day & F.col("actual_minutes").isNotNull(), 1.0).otherwise(F.col("actual_minutes")))
    latest = late.agg(F.min(F.to_date("start_time"))).first()[0]
    assert latest <= dt.date(2025, 4, 26)
    again = forecast.split_by_time(changed)
    forecasts = forecast.forecast_leg_times(again.where("held_out"), forecast.fit_leg_times(again.where("not held_out")))
    key = (*legs.LEG_KEY, "forecast_minutes")
    assert {tuple(x[c] for c in key) for x in forecasts.collect()} == {tuple(x[c] for c in key) for x in rows}
    assert forecast.forecast_leg_times(late, forecast.fit_leg_times(train.limit(0))).count() == 0


def test_a_late_row_moves_a_leg_to_another_hour_and_a_replay_changes_nothing(spark):
    work = tempfile.mkdtemp(prefix="run-centres-", dir="/tmp")
    landing = os.path.join(work, "landing")
    row = {"trip_uuid": "t", "source_center": "A", "destination_center": "B"}
    first = [row | {"od_start_time": "2025-03-10 08:10:00", "od_end_time": "2025-03-10 10:00:00"},
             row | {"trip_uuid": "u", "destination_center": "A", "od_start_time": "2025-03-10 08:59:59", "od_end_time": "not a date"}]
    late = [row | {"od_start_time": "2025-03-10 07:59:00", "od_end_time": "2025-03-10 09:00:00"}]

    def counts(drop, rows):
        feed_rows(spark, rows).coalesce(1).write.parquet(os.path.join(landing, drop))
        stream = spark.readStream.schema(feed_rows(spark, rows).schema).option("recursiveFileLookup", "true").parquet(landing)
        found = centre_load.centre_load_stream(stream, work).collect()
        return {(r["center_code"], r["hour"].hour): (r["departures"], r["arrivals"]) for r in found}

    assert counts("first", first) == {("A", 8): (2, 0), ("B", 10): (0, 1)}
    moved = {("A", 8): (1, 0), ("A", 7): (1, 0), ("B", 10): (0, 1)}
    assert counts("late", late) == moved
    assert counts("again", first + late) == moved


def test_centre_changes_are_worked_out_without_python(spark):
    folder = tempfile.mkdtemp(prefix="run-centres-", dir="/tmp")
    stream = spark.readStream.schema(feed_rows(spark, [{}]).schema).parquet(folder)
    assert "Pandas" not in centre_load.centre_changes(stream)._jdf.queryExecution().analyzed().toString()


def test_sums_are_exact_in_any_order(spark):
    values = [0.1] * 10 + [1e15, -1e15, None]
    for seed in range(3):
        random.Random(seed).shuffle(values)
        df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
        assert df.agg(exact_sum("v")).first()[0] == 1.0
    assert spark.createDataFrame([(None,)], "v double").agg(exact_sum("v")).first()[0] is None
