"""Feed-to-warehouse jobs: clean the feed, load it into the star, load it file by file.

Each ``*_job`` takes DataFrames and output locations; the functions taking
``(spark, data_dir)`` run a job over the tables in ``data_dir`` (one
``<name>.parquet`` per table) and return its result.
"""

from __future__ import annotations

import hashlib
import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.functions.expressions import count_true
from freightlens.operators import cleaning, feed_audit, loading, reports, views
from freightlens.operators.views import Star
from freightlens.schemas import CLEAN_COLUMNS, FIRST_ROW_COLUMNS
from freightlens.session import new_work_dir
from freightlens.sources.files import read_clean_csv, replace_staging_table, write_clean_csv
from freightlens.sources.store import PART_COLUMN, StarStore
from freightlens.sources.tables import read_feed, read_star

# ---------------------------------------------------------------------------
# Jobs


def clean_feed_job(raw: DataFrame, staging_path: str, csv_path: str | None = None) -> DataFrame:
    """Cleans the raw feed, replaces the staging table and overwrites the cleaned CSV.

    The cleaned rows are computed once, written to the staging table, and the CSV
    export and the returned DataFrame both read that table.
    """
    spark = raw.sparkSession
    replace_staging_table(cleaning.clean_segments(raw), staging_path)
    staged = spark.read.parquet(staging_path)
    if csv_path is not None:
        write_clean_csv(staged, csv_path)
    return staged


def load_feed_job(
    store: StarStore,
    cleaned: DataFrame,
    run_id: str,
    max_errors: int | None = 100,
    per_file: bool = False,
    materialize: bool = True,
    with_repeats: bool = False,
) -> DataFrame:
    """Loads cleaned rows into the store's star as run ``run_id``; returns the report rows.

    With ``per_file=False`` the rows are one load with one error budget. With
    ``per_file=True`` every feed file is its own load, taken in order of arrival
    then name, each with its own budget and seeing the star as the earlier files
    left it; the files are still processed together, in one set of Spark jobs, and
    a trip belongs to the first file that has an accepted row for it. The files are then
    published one by one in that order: a stop leaves the first of them loaded, and those only.

    Order of writes: rejected rows to the quarantine table, new dimension members,
    the appended trips (journal, then facts), and last the report rows, which mark
    the run, or each file of it, done. Every write replaces the run's own earlier output and every
    comparison excludes it, so rerunning a run after a crash gives the same tables,
    and loading the same feed again as a new run adds nothing.

    The cleaned rows are written once so the later steps do not recompute them; pass
    ``materialize=False`` when ``cleaned`` already reads a written table. What is known of each
    feed file (its place and where its budget ends) is small and travels to the rows, so
    marking them shuffles nothing.

    With ``with_repeats`` (and ``per_file``) the rows come from ``cleaning.clean_for_loading`` and still hold
    each file's exact repeats. Those add no member and no first row, so only the rows that are counted leave them out.
    """
    existing = store.star(exclude_run=run_id)
    if materialize:
        cleaned = _written_aside(store, cleaned, run_id, "cleaned_feed")
    flagged = loading.with_reject_reason(cleaned)
    if per_file:
        files = cleaned.groupBy("feed_file").agg(F.min("received_at").alias("_received"))
        positions = files.select(
            "feed_file", F.row_number().over(Window.orderBy("_received", "feed_file")).alias("_file_pos")
        )
        flagged = flagged.join(F.broadcast(_written_aside(store, positions, run_id, "file_positions")), "feed_file")
    else:
        flagged = flagged.withColumn("_file_pos", F.lit(1))
    counted = _written_aside(store, loading.counted_rows(flagged), run_id, "counted_rows") if with_repeats else flagged
    cuts = None
    if max_errors is not None:
        cuts = loading.error_budget_cuts(counted, ["_file_pos"], max_errors)
        cuts = F.broadcast(_written_aside(store, cuts, run_id, "budget_cuts"))

    def marked_by_budget(rows: DataFrame) -> DataFrame:
        if cuts is None:
            return rows.withColumn("_in_budget", F.lit(True))
        within = F.col("budget_cut").isNull() | (F.col("ingest_seq") <= F.col("budget_cut"))
        return rows.join(cuts, "_file_pos", "left").withColumn("_in_budget", within)

    marked = marked_by_budget(counted)
    kept = marked.where(F.col("_in_budget"))
    accepted = loading.accepted_rows(marked_by_budget(flagged).where(F.col("_in_budget")))

    part = F.col("feed_file") if per_file else F.lit("")

    store.write_run("quarantine", loading.rejected_rows(kept, with_file=True).withColumn(PART_COLUMN, part), run_id)
    write_new_members(store, existing, accepted, run_id, per_file)

    current = store.star_during(run_id)
    first = loading.first_row_per_trip(accepted, order_cols=("_file_pos", "ingest_seq"), extra_cols=("feed_file",))
    appended = loading.new_trips(first, store.read("fact_trips", exclude_run=run_id, trips=first))
    keyed = loading.keyed_first_rows(appended, current.dim_date, current.dim_location, current.dim_vehicles)
    store.write_run("trip_journal", keyed.withColumn(PART_COLUMN, part), run_id)
    journal = store.read_run("trip_journal", run_id)
    store.write_run("fact_trips", journal.withColumn(PART_COLUMN, part), run_id)

    group = ["feed_file", "_file_pos"] if per_file else []
    rejected = F.col("reject_reason").isNotNull()
    totals = marked.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_in_budget") & rejected).alias("errors"),
        F.count_if(F.col("_in_budget") & ~rejected).alias("_accepted"),
    )
    if per_file:
        inserted = journal.groupBy("feed_file").agg(F.count(F.lit(1)).alias("_inserted"))
        report = totals.join(inserted, "feed_file", "left")
    else:
        report = totals.withColumn("_inserted", F.lit(journal.count())).withColumn(
            "feed_file", F.lit(None).cast("string")
        )
    n_inserted = F.coalesce(F.col("_inserted"), F.lit(0)).cast("bigint")
    report = report.select(
        "feed_file",
        "rows_read",
        n_inserted.alias("inserted"),
        "errors",
        (F.col("_accepted") - n_inserted).alias("skipped"),
        (n_inserted + F.col("errors")).alias("processed"),
        part.alias(PART_COLUMN),
        *group[1:],
    )
    if per_file:
        store.publish_parts(report, "_file_pos", run_id)
    else:
        store.write_run("load_runs", report, run_id)
    return store.read_run("load_runs", run_id)


def _written_aside(store: StarStore, df: DataFrame, run_id: str, name: str) -> DataFrame:
    """``df`` written as an intermediate table of the run, replacing an earlier attempt's, and read back."""
    path = store.work_path(run_id, name)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_new_members(
    store: StarStore, existing: Star, accepted: DataFrame, run_id: str, per_file: bool = False
) -> None:
    """Writes the dimension members the accepted rows add, as run ``run_id`` of each dimension.

    With ``per_file`` a member is published with the first feed file that uses it.

    Candidate ids are hashes of the natural key; one job then checks all three
    dimensions for an id used twice, and only a dimension with a clash is written
    again with ids that are checked one salt at a time.
    """
    by = ("feed_file", "_file_pos") if per_file else ()
    members = {
        "dim_date": loading.date_members(accepted, *by),
        "dim_location": loading.location_members(accepted, *by),
        "dim_vehicles": loading.vehicle_members(accepted, *by),
    }
    if per_file:
        for name, (key, _) in loading.DIMENSION_KEYS.items():
            first = loading.members_by_first_file(members[name], key)
            members[name] = first.withColumnRenamed("feed_file", PART_COLUMN)
    stored = existing.tables()
    for name, (key, id_col) in loading.DIMENSION_KEYS.items():
        fresh = loading.missing_members(stored[name], members[name], key)
        store.write_run(name, loading.with_hashed_ids(fresh, key, id_col), run_id)
    checks = [
        loading.id_clashes(store.read_run(name, run_id), id_col, stored[name]).select(F.lit(name).alias("dim"))
        for name, (_, id_col) in loading.DIMENSION_KEYS.items()
    ]
    clashing = checks[0].unionByName(checks[1]).unionByName(checks[2]).distinct().collect()
    for (name,) in clashing:
        key, id_col = loading.DIMENSION_KEYS[name]
        fresh = loading.missing_members(stored[name], members[name], key)
        store.write_run(name, loading.assign_surrogate_ids(fresh, key, id_col, taken_ids=stored[name]), run_id)


def incremental_load_job(
    raw: DataFrame, store: StarStore, max_errors: int | None = 100, files_per_run: int | None = None
) -> DataFrame:
    """Loads the feed file by file, in order of arrival then file name, resuming after a stop.

    Each file is cleaned on its own (repeats inside the file removed) and loaded with
    its own error budget into the star as the earlier files left it. Files whose
    report row is stored are done and skipped; the rest are worked out together, in runs of
    ``files_per_run`` files (all of them by default), and published file by file, so that
    the next call carries on at the first file not done. A run is named after the files it loads, so a later call never writes
    over a finished run, and readers see finished runs only: what a stopped run left
    behind stays out of sight, and its files are loaded again. Returns one report row per feed file.
    """
    files = raw.groupBy("feed_file").agg(F.min("received_at").alias("received_at"))
    done = store.completed_files()
    ordered = [r["feed_file"] for r in files.orderBy("received_at", "feed_file").collect()]
    pending = [f for f in ordered if f not in done]
    size = files_per_run or max(len(pending), 1)
    for start in range(0, len(pending), size):
        batch = pending[start : start + size]
        run_id = f"files-{hashlib.sha256(json.dumps(batch).encode()).hexdigest()[:16]}"
        rows = raw if len(batch) == len(ordered) else raw.where(F.col("feed_file").isin(*batch))
        load_feed_job(store, cleaning.clean_for_loading(rows), run_id, max_errors, per_file=True, with_repeats=True)
    return store.read("load_runs").where(F.col("feed_file").isNotNull())


def fresh_star_from_feed(cleaned: DataFrame) -> Star:
    """A star built from the feed alone, with no stored tables and no error budget."""
    accepted = loading.accepted_rows(loading.with_reject_reason(cleaned))
    dim_date = loading.build_dim_date(accepted)
    dim_location = loading.build_dim_location(accepted)
    dim_vehicles = loading.build_dim_vehicles(accepted)
    first = loading.first_row_per_trip(accepted)
    facts = loading.project_fact(loading.keyed_first_rows(first, dim_date, dim_location, dim_vehicles))
    return Star(facts, dim_date, dim_location, dim_vehicles)


# ---------------------------------------------------------------------------
# Jobs over the tables of a data folder


def _flagged(spark: SparkSession, data_dir: str, dedupe: bool = True) -> DataFrame:
    return loading.with_reject_reason(cleaning.clean_segments(read_feed(spark, data_dir), dedupe=dedupe))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loadable rows; exact repeats are kept, since they never change the members or first rows."""
    return loading.accepted_rows(_flagged(spark, data_dir, dedupe=False))


def clean_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feed, after writing the staging table and the cleaned CSV to a new work folder."""
    work = new_work_dir(spark, "clean")
    staged = clean_feed_job(
        read_feed(spark, data_dir), os.path.join(work, "staging"), os.path.join(work, "cleaned_csv")
    )
    return staged.select(*CLEAN_COLUMNS)


def exact_repeat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exact repeat the cleaning drops, with the ``ingest_seq`` it repeats."""
    raw = cleaning.null_na_tokens(cleaning.normalize_column_names(read_feed(spark, data_dir)))
    return cleaning.exact_repeat_rows(raw)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cannot load, written to a quarantine table (with their feed file) and read back."""
    path = os.path.join(new_work_dir(spark, "quarantine"), "quarantine")
    loading.rejected_rows(_flagged(spark, data_dir), with_file=True).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("ingest_seq", "trip_uuid", "reason")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.reject_reason_counts(_flagged(spark, data_dir))


def error_budget_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.error_budget_view(_flagged(spark, data_dir), max_errors=100)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.build_dim_date(_accepted(spark, data_dir))


def build_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.build_dim_location(_accepted(spark, data_dir))


def build_dim_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.build_dim_vehicles(_accepted(spark, data_dir))


def extend_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.extend_dim_date(read_star(spark, data_dir).dim_date, _accepted(spark, data_dir))


def extend_dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.extend_dim_location(read_star(spark, data_dir).dim_location, _accepted(spark, data_dir))


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of every accepted (de-duplicated) row against the extended dimensions."""
    star = read_star(spark, data_dir)
    accepted_all = _accepted(spark, data_dir)
    dim_date = loading.extend_dim_date(star.dim_date, accepted_all)
    dim_location = loading.extend_dim_location(star.dim_location, accepted_all)
    dim_vehicles = loading.extend_dim_vehicles(star.dim_vehicles, accepted_all)
    accepted = loading.accepted_rows(_flagged(spark, data_dir))
    keyed = loading.resolve_dimension_keys(accepted, dim_date, dim_location, dim_vehicles)
    return loading.fact_keys(keyed)


def first_row_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.first_row_per_trip(_accepted(spark, data_dir)).select(*FIRST_ROW_COLUMNS)


def append_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the feed's trips that the stored fact table lacks, with resolved keys; returns their first rows.

    The append goes to a warehouse layered on the stored star (which stays read-only),
    with no error budget; a second run over the same store appends nothing.
    """
    store = _store_over(spark, data_dir, "append")
    cleaned = cleaning.clean_segments(read_feed(spark, data_dir))
    load_feed_job(store, cleaned, run_id="append", max_errors=None)
    return store.read_run("trip_journal", "append").select(*FIRST_ROW_COLUMNS)


def _store_over(spark: SparkSession, data_dir: str, job: str) -> StarStore:
    return StarStore(spark, new_work_dir(spark, job), base=read_star(spark, data_dir))


def _full_load(spark: SparkSession, data_dir: str) -> tuple[StarStore, DataFrame]:
    """Cleans the feed (staging table and cleaned CSV), then loads the cleaned CSV, read back
    with its fixed schema, into a warehouse over the stored star with an error budget of 100."""
    store = _store_over(spark, data_dir, "load")
    csv_path = os.path.join(store.root, "cleaned_csv")
    clean_feed_job(read_feed(spark, data_dir), os.path.join(store.root, "staging"), csv_path)
    report = load_feed_job(store, read_clean_csv(spark, csv_path), run_id="full-load", max_errors=100)
    return store, report


def load_trip_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the feed, then loads it (budget 100) into a warehouse over the stored star; the report row."""
    _, report = _full_load(spark, data_dir)
    return report.select("rows_read", "inserted", "errors", "skipped", "processed")


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four star tables after a full load (budget 100) over the stored star."""
    store, _ = _full_load(spark, data_dir)
    return loading.table_row_counts(store.star().tables())


def incremental_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the feed file by file into a warehouse over the stored star; one report row per file."""
    store = _store_over(spark, data_dir, "incremental")
    return incremental_load_job(read_feed(spark, data_dir), store, max_errors=100)


def feed_to_route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest-route report over a star built from the feed alone.

    Trips group by their cleaned source and destination names, so the report is
    taken straight from each trip's first accepted row; the fresh dimensions would
    only map those names to ids and back.
    """
    first = loading.first_row_per_trip(_accepted(spark, data_dir))
    facts = first.select(
        F.col("source_name").alias("source"),
        F.col("destination_name").alias("destination"),
        "time_deviation",
        "actual_time",
        "osrm_time",
        "is_cutoff",
    )
    return (
        facts.groupBy("source", "destination")
        .agg(
            F.count(F.lit(1)).alias("trip_count"),
            F.avg("time_deviation").alias("avg_deviation"),
            F.avg("actual_time").alias("avg_actual_time"),
            F.avg("osrm_time").alias("avg_predicted_time"),
            count_true("is_cutoff").alias("cutoff_violations"),
        )
        .where(F.col("trip_count") > 10)
        .orderBy(F.desc("trip_count"), "source", "destination")
    )


def feed_route_performance_via_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report through a fresh star, as the warehouse would compute it."""
    cleaned = cleaning.clean_segments(read_feed(spark, data_dir), dedupe=False)
    return reports.route_performance(fresh_star_from_feed(cleaned))


def centre_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre codes the feed uses with more than one name."""
    return feed_audit.centre_name_variants(loading.accepted_rows(_flagged(spark, data_dir)))


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after trip creation each feed file's rows arrive."""
    return feed_audit.feed_arrival_lag(cleaning.clean_segments(read_feed(spark, data_dir)))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per feed file and reason."""
    return feed_audit.quarantine_by_file(_flagged(spark, data_dir))


def hub_load_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source centre's share of segments and trips."""
    return feed_audit.hub_load_share(loading.accepted_rows(_flagged(spark, data_dir)))


def feed_to_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow: clean the feed, load all of it over the stored star, then the ten busiest routes.

    Trips appended by the load are joined to their new dimension members, so the
    report covers stored and newly loaded trips alike.
    """
    store = _store_over(spark, data_dir, "flow")
    staged = clean_feed_job(read_feed(spark, data_dir), os.path.join(store.root, "staging"))
    load_feed_job(store, staged, run_id="flow", max_errors=None, materialize=False)
    return reports.top_routes_by_volume(views.trip_view(store.star()), k=10)
