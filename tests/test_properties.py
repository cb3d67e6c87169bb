"""Properties of the jobs: reruns add nothing, restarts resume, keys resolve, samples are exact."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from freightlens.operators import cleaning, loading, quality, reports, sampling, views
from freightlens.plans import dashboard, etl
from freightlens.schemas import RAW_FEED_SCHEMA
from freightlens.sources.store import StarStore
from freightlens.sources.tables import read_feed, read_star
from freightlens.streaming import feed_stream


def _fresh_dir(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def _star_rows(store: StarStore):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in store.star().tables().items()}


def test_loading_twice_adds_nothing(spark, sf0001):
    store = StarStore(spark, _fresh_dir("twice"), base=read_star(spark, sf0001))
    cleaned = cleaning.clean_segments(read_feed(spark, sf0001))
    first = etl.load_feed_job(store, cleaned, "first").collect()[0]
    after_first = _star_rows(store)
    second = etl.load_feed_job(store, cleaned, "second").collect()[0]
    assert first["inserted"] > 0 and second["inserted"] == 0
    assert _star_rows(store) == after_first
    assert second["rows_read"] == first["rows_read"]


def test_rerunning_a_run_replaces_its_output(spark, sf0001):
    store = StarStore(spark, _fresh_dir("rerun"), base=read_star(spark, sf0001))
    cleaned = cleaning.clean_segments(read_feed(spark, sf0001))
    one = tuple(etl.load_feed_job(store, cleaned, "only").collect()[0])
    rows = _star_rows(store)
    again = tuple(etl.load_feed_job(store, cleaned, "only").collect()[0])
    assert one == again and _star_rows(store) == rows


def test_incremental_load_resumes_and_matches_one_pass(spark, sf0001):
    raw = read_feed(spark, sf0001)
    whole = StarStore(spark, _fresh_dir("whole"), base=read_star(spark, sf0001))
    report_whole = sorted(map(tuple, etl.incremental_load_job(raw, whole).collect()))

    parts = StarStore(spark, _fresh_dir("parts"), base=read_star(spark, sf0001))
    files = [r[0] for r in raw.groupBy("feed_file").agg(F.min("received_at").alias("t")).orderBy("t", "feed_file").collect()]
    # The job stops after the first 40 files; a restart loads the rest in runs of 60.
    etl.incremental_load_job(raw.where(F.col("feed_file").isin(*files[:40])), parts)
    assert parts.completed_files() == set(files[:40])
    report_parts = sorted(map(tuple, etl.incremental_load_job(raw, parts, files_per_run=60).collect()))
    assert report_parts == report_whole
    assert _star_rows(parts) == _star_rows(whole)
    rerun = etl.incremental_load_job(raw, parts)
    assert rerun.count() == len(files) and _star_rows(parts) == _star_rows(whole)


def test_dimension_ids_are_unique_and_keys_resolve(spark, sf0001):
    keys = etl.resolve_fact_keys(spark, sf0001)
    for name, id_col in (("extend_dim_date", "date_id"), ("extend_dim_location", "location_id")):
        dim = getattr(etl, name)(spark, sf0001)
        assert dim.select(id_col).distinct().count() == dim.count()
    assert keys.where(
        F.col("date_id").isNull() | F.col("source_location_id").isNull() | F.col("destination_location_id").isNull()
        | F.col("vehicle_id").isNull()
    ).count() == 0
    stored = read_star(spark, sf0001)
    locations = etl.extend_dim_location(spark, sf0001)
    assert stored.dim_location.exceptAll(locations).count() == 0
    assert keys.count() == keys.select("ingest_seq").distinct().count()


def test_surrogate_ids_resolve_collisions(spark):
    members = spark.createDataFrame([(f"m{i}",) for i in range(50)], "name string")
    taken = loading.assign_surrogate_ids(members, ["name"], "id").select("id")
    again = loading.assign_surrogate_ids(members, ["name"], "id", taken_ids=taken)
    ids = {r["id"] for r in again.collect()}
    assert len(ids) == 50 and not ids & {r["id"] for r in taken.collect()}


def test_samples_are_exact_and_repeatable(spark, sf001):
    view = dashboard.trip_view(spark, sf001)
    a = sampling.segment_factor_sample(view, n=100, seed=7)
    b = sampling.segment_factor_sample(view, n=100, seed=7)
    ids = [r["trip_uuid"] for r in a.collect()]
    assert len(ids) == len(set(ids)) == 100
    assert ids == [r["trip_uuid"] for r in b.collect()]
    assert set(ids) <= {r["trip_uuid"] for r in view.select("trip_uuid").collect()}
    c = sampling.segment_factor_sample(view, n=100, seed=8)
    assert set(ids) != {r["trip_uuid"] for r in c.collect()}


def test_approximate_quartiles_stay_within_rank_tolerance(spark, sf001):
    view = dashboard.trip_view(spark, sf001)
    approx = {r["measure"]: r for r in quality.approx_numeric_summary(view).collect()}
    for measure, row in approx.items():
        values = sorted(r[0] for r in view.select(measure).where(F.col(measure).isNotNull()).collect())
        n = len(values)
        assert row["count"] == n
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            positions = [i for i, v in enumerate(values) if v == q]
            target = p * (n - 1)
            assert positions and min(abs(i - target) for i in positions) <= max(0.01 * n, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["clean_trip_feed", "first_row_per_trip", "rejected_rows", "trip_view", "route_scorecard", "numeric_summary"],
)
def test_plans_stay_in_the_jvm(spark, sf001, name):
    fn = getattr(etl, name, None) or getattr(dashboard, name)
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = views.filter_trips(dashboard.trip_view(spark, sf001), "2025-03-10", "2025-03-23", route_type="Ftl")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(route_type), EqualTo(route_type,Ftl)" in plan
    scan = dashboard.daily_stats(spark, sf001)
    assert "ReadSchema: struct<date_id:bigint,time_deviation:double,actual_distance_to_destination:double,is_cutoff:boolean>" in _plan(scan)


def test_streaming_restart_neither_loses_nor_repeats(spark, sf0001):
    work = _fresh_dir("stream")
    landing = os.path.join(work, "landing")
    feed = read_feed(spark, sf0001)
    files = [r[0] for r in feed.groupBy("feed_file").agg(F.min("received_at").alias("t")).orderBy("t", "feed_file").collect()]
    half = len(files) // 2
    feed.where(F.col("feed_file").isin(*files[:half])).coalesce(1).write.parquet(os.path.join(landing, "drop-0"))
    first = feed_stream.clean_feed_stream(spark, landing, work).count()
    feed.where(F.col("feed_file").isin(*files[half:])).coalesce(1).write.parquet(os.path.join(landing, "drop-1"))
    resumed = feed_stream.clean_feed_stream(spark, landing, work)
    batch = etl.clean_trip_feed(spark, sf0001)
    assert 0 < first < resumed.count()
    got = sorted(map(tuple, resumed.collect()), key=lambda r: r[0])
    want = sorted(map(tuple, batch.collect()), key=lambda r: r[0])
    assert got == want


def test_late_files_reach_the_stream(spark, sf0001):
    work = _fresh_dir("stream-late")
    landing = os.path.join(work, "landing")
    feed = read_feed(spark, sf0001)
    middle = feed.agg(F.expr("percentile_approx(ingest_seq, 0.5)")).first()[0]
    feed.where(F.col("ingest_seq") > middle).write.parquet(os.path.join(landing, "drop-0"))
    feed_stream.clean_feed_stream(spark, landing, work)
    feed.where(F.col("ingest_seq") <= middle).write.parquet(os.path.join(landing, "drop-1"))
    rows = feed_stream.clean_feed_stream(spark, landing, work)
    assert rows.count() == etl.clean_trip_feed(spark, sf0001).count()


def test_late_repeats_are_found_without_keeping_rows_in_state(spark):
    # Rows made up for this test: the same texts in other fields, an unreadable date, and NA tokens that count as equal.
    rows = [
        {"ingest_seq": 1, "trip_uuid": "trip-a", "source_name": "Pune", "factor": None},
        {"ingest_seq": 2, "trip_uuid": "trip-a", "source_name": None, "destination_name": "Pune"},
        {"ingest_seq": 3, "trip_uuid": "trip-b", "trip_creation_time": "soon"},
        {"ingest_seq": 4, "trip_uuid": "trip-b", "trip_creation_time": "2025-03-03 10:00:00"},
    ]
    repeats = [{**row, "ingest_seq": row["ingest_seq"] + 10, "factor": "NA"} for row in rows]
    new = {"ingest_seq": 9, "trip_uuid": "trip-c", "trip_creation_time": "2025-03-04 10:00:00"}
    work = _fresh_dir("stream-repeats")
    landing = os.path.join(work, "landing")
    for drop, arrived in enumerate([[rows[0], repeats[0], *rows[1:]], [*repeats, new], repeats]):
        frame = spark.createDataFrame([{c: row.get(c) for c in RAW_FEED_SCHEMA.fieldNames()} for row in arrived], RAW_FEED_SCHEMA)
        frame.coalesce(1).write.parquet(os.path.join(landing, f"drop-{drop}"))
        cleaned = feed_stream.clean_feed_stream(spark, landing, work)
    assert sorted(r["ingest_seq"] for r in cleaned.collect()) == [1, 2, 3, 4, 9]
    assert not os.path.exists(os.path.join(work, "checkpoint", "state"))


def test_later_calls_never_overwrite_loaded_files(spark, sf0001):
    raw = read_feed(spark, sf0001)
    files = [r[0] for r in raw.select("feed_file").distinct().orderBy("feed_file").collect()]
    parts = [raw.where(F.col("feed_file").isin(*files[a:b])) for a, b in ((30, 60), (60, 90), (0, 30))]
    store = StarStore(spark, _fresh_dir("later"), base=read_star(spark, sf0001))
    loaded = []
    for part in parts:  # each input holds new files only; the last ones sort before all finished ones
        etl.incremental_load_job(part, store)
        loaded.append(store.read("fact_trips").count())
    assert loaded == sorted(set(loaded)) and store.completed_files() == set(files[:90])


def test_what_a_stopped_load_left_is_not_seen(spark, sf0001):
    raw = read_feed(spark, sf0001)
    store = StarStore(spark, _fresh_dir("stopped"), base=read_star(spark, sf0001))
    before = _star_rows(store)
    # A run that wrote facts but stopped before its report.
    store.write_run("fact_trips", read_star(spark, sf0001).fact_trips.limit(5), "stopped")
    assert _star_rows(store) == before
    etl.incremental_load_job(raw, store)
    whole = StarStore(spark, _fresh_dir("unstopped"), base=read_star(spark, sf0001))
    etl.incremental_load_job(raw, whole)
    assert _star_rows(store) == _star_rows(whole)


def test_a_load_file_by_file_works_each_row_out_once(spark, sf0001):
    seen = spark.sparkContext.accumulator(0)

    def count(_):
        seen.add(1)
        return True

    counted = F.udf(count, "boolean").asNondeterministic()
    cleaned = cleaning.clean_segments(read_feed(spark, sf0001)).localCheckpoint()
    store = StarStore(spark, _fresh_dir("once"), base=read_star(spark, sf0001))
    etl.load_feed_job(store, cleaned.where(counted("ingest_seq")), "once", per_file=True)
    assert seen.value == cleaned.count()


def test_streaming_load_matches_batch(spark, sf0001):
    work = _fresh_dir("stream-load")
    landing = os.path.join(work, "landing")
    feed = read_feed(spark, sf0001)
    files = [r[0] for r in feed.groupBy("feed_file").agg(F.min("received_at").alias("t")).orderBy("t", "feed_file").collect()]
    for i in range(0, len(files), 60):
        feed.where(F.col("feed_file").isin(*files[i : i + 60])).coalesce(1).write.parquet(
            os.path.join(landing, f"drop-{i:04d}")
        )
    store = StarStore(spark, os.path.join(work, "warehouse"), base=read_star(spark, sf0001))
    appended = feed_stream.load_feed_stream(spark, landing, store)
    want = sorted(map(tuple, etl.append_new_trips(spark, sf0001).collect()), key=str)
    assert sorted(map(tuple, appended.collect()), key=str) == want
    # A micro-batch that is replayed after a crash replaces its own rows.
    before = _star_rows(store)
    daily = reports.daily_stats(store.star()).collect()
    last = max(r[0] for r in spark.read.parquet(os.path.join(store.root, "staging")).select("batch").distinct().collect())
    staged = spark.read.parquet(os.path.join(store.root, "staging", f"batch={last}"))
    etl.load_feed_job(store, staged, run_id=f"batch-{last:010d}", max_errors=None, materialize=False)
    assert _star_rows(store) == before
    assert reports.daily_stats(store.star()).collect() == daily


def test_arrival_lag_matches_a_direct_computation(spark, sf001):
    from freightlens.plans import sql
    from tests.conftest import duck_over

    rows = etl.feed_arrival_lag(spark, sf001).collect()
    got = {r["feed_file"]: r for r in rows if r["feed_file"] is not None}
    by_date = [r for r in rows if r["creation_date"] is not None]
    assert sum(r["row_count"] for r in by_date) == sum(r["row_count"] for r in got.values()) and len(by_date) > 50
    cleaned = sql.render("clean_trip_feed")
    want = duck_over(sf001).execute(
        f"""SELECT feed_file, count(*) AS n,
                   min(epoch_us(received_at) - epoch_us(trip_creation_time)) / 3.6e9 AS lo,
                   max(epoch_us(received_at) - epoch_us(trip_creation_time)) / 3.6e9 AS hi,
                   list(epoch_us(received_at) - epoch_us(trip_creation_time)) AS lags
            FROM ({cleaned}) c WHERE trip_creation_time IS NOT NULL GROUP BY feed_file"""
    ).fetchall()
    assert len(got) == len(want)
    for feed_file, n, lo, hi, lags in want:
        row = got[feed_file]
        assert row["row_count"] == n
        assert row["min_lag_hours"] == pytest.approx(lo) and row["max_lag_hours"] == pytest.approx(hi)
        ordered = sorted(v / 3.6e9 for v in lags)
        assert ordered[0] <= row["median_lag_hours"] <= ordered[-1]
        assert row["median_lag_hours"] in [pytest.approx(v) for v in ordered]


@pytest.mark.parametrize("accuracy", [50, 400])
def test_exact_quartiles_through_the_sketch_bracket(spark, sf001, accuracy):
    view = dashboard.trip_view(spark, sf001)
    got = {r["measure"]: r for r in quality.exact_quartiles(view, accuracy=accuracy).collect()}
    for measure in quality.SUMMARY_MEASURES:
        values = sorted(r[0] for r in view.select(measure).where(F.col(measure).isNotNull()).collect())
        n = len(values)
        for p, column in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            pos = p * (n - 1)
            lo, hi = values[int(pos)], values[min(int(pos) + 1, n - 1)]
            want = lo + (pos - int(pos)) * (hi - lo)
            assert got[measure][column] == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_error_budget_keeps_a_bounded_number_of_rows_per_task(spark, sf001):
    flagged = loading.with_reject_reason(cleaning.clean_segments(read_feed(spark, sf001)))
    single = _plan(loading.error_budget_cuts(flagged.withColumn("g", F.lit(1)), ["g"], 100))
    per_file = _plan(loading.error_budget_cuts(flagged, ["feed_file"], 100))
    assert "TakeOrderedAndProject(limit=101" in single or "WindowGroupLimit" in single
    assert "WindowGroupLimit" in per_file and "Partial" in per_file


def test_results_do_not_depend_on_partitioning(spark, sf001):
    def rows(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            first = sorted(map(tuple, etl.first_row_per_trip(spark, sf001).collect()), key=str)
            cleaned = sorted(map(tuple, etl.exact_repeat_rows(spark, sf001).collect()), key=str)
            scores = sorted(map(tuple, dashboard.route_scorecard(spark, sf001).collect()), key=str)
            return first, cleaned, scores
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")

    a, b = rows(3), rows(17)
    assert a[0] == b[0] and a[1] == b[1]
    assert len(a[2]) == len(b[2])
    for x, y in zip(a[2], b[2]):
        assert x[0] == y[0] and x[1] == y[1] and x[5:] == y[5:]
        assert all(pytest.approx(u, rel=1e-9) == v for u, v in zip(x[2:5], y[2:5]) if u is not None)


def test_without_a_budget_every_row_is_counted_once(spark, sf0001):
    store = StarStore(spark, _fresh_dir("nobudget"), base=read_star(spark, sf0001))
    cleaned = cleaning.clean_segments(read_feed(spark, sf0001))
    r = etl.load_feed_job(store, cleaned, "all", max_errors=None).collect()[0]
    assert r["rows_read"] == r["inserted"] + r["skipped"] + r["errors"]
    assert r["errors"] == loading.rejected_rows(loading.with_reject_reason(cleaned)).count()


def test_streaming_load_restart_neither_loses_nor_repeats_trips(spark, sf0001):
    work = _fresh_dir("stream-load-restart")
    landing = os.path.join(work, "landing")
    feed = read_feed(spark, sf0001)
    files = [r[0] for r in feed.groupBy("feed_file").agg(F.min("received_at").alias("t")).orderBy("t", "feed_file").collect()]
    third = len(files) // 3
    store = StarStore(spark, os.path.join(work, "warehouse"), base=read_star(spark, sf0001))
    feed.where(F.col("feed_file").isin(*files[:third])).coalesce(1).write.parquet(os.path.join(landing, "drop-0"))
    early = feed_stream.load_feed_stream(spark, landing, store).count()
    feed.where(F.col("feed_file").isin(*files[third:])).coalesce(1).write.parquet(os.path.join(landing, "drop-1"))
    appended = feed_stream.load_feed_stream(spark, landing, store)
    want = sorted(map(tuple, etl.append_new_trips(spark, sf0001).collect()), key=str)
    got = sorted(map(tuple, appended.collect()), key=str)
    assert 0 < early < len(got) and got == want
    facts = store.read("fact_trips")
    assert facts.count() == facts.select("trip_uuid").distinct().count()


def test_route_report_through_a_fresh_star_equals_the_direct_one(spark, sf001):
    direct = sorted(map(tuple, etl.feed_to_route_performance(spark, sf001).collect()), key=str)
    via_star = sorted(map(tuple, etl.feed_route_performance_via_star(spark, sf001).collect()), key=str)
    assert len(direct) == len(via_star) > 0
    for a, b in zip(direct, via_star):
        assert a[:3] == b[:3] and a[6] == b[6]
        assert all(x == pytest.approx(y, rel=1e-12) for x, y in zip(a[3:6], b[3:6]) if x is not None)


def test_dashboard_refreshes_on_a_timer(spark, sf0001):
    out = _fresh_dir("refresh")
    filters = dashboard.DashboardFilters(route_type="Ftl", threshold=45)
    dashboard.refresh_every(lambda: read_star(spark, sf0001), filters, out, interval_seconds=0, refreshes=2)
    done = sorted(os.listdir(out))
    assert done == ["refresh-000000", "refresh-000001"]
    kpis = spark.read.parquet(os.path.join(out, "refresh-000001", "trip_kpis")).collect()
    view = views.filter_trips(dashboard.trip_view(spark, sf0001), route_type="Ftl")
    assert kpis[0]["total_trips"] == view.count()
