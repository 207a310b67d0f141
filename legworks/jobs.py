"""Jobs over a folder of landing tables, one function per report or load.

Each job takes a ``SparkSession`` and the folder holding the landing tables
(see :mod:`legworks.sources.tables`) and returns a DataFrame; loads that
write a processed zone do so under the session's shared checkpoint folder
and return what they wrote, read back. Jobs pin the session time zone to
UTC, because every local time in the feed is a wall-clock value that must
not be shifted by a zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legworks import functions as lf
from legworks import schema as S
from legworks.functions.sql import null_tokens_sql
from legworks.operators import audit as A
from legworks.operators import curate as C
from legworks.operators import history as H
from legworks.operators import landing as L
from legworks.operators import models as M
from legworks.operators import network as NET
from legworks.operators import nowcast as NOW
from legworks.operators import profiles as PR
from legworks.operators import projection as P
from legworks.operators import quality as Q
from legworks.operators import repair as REP
from legworks.operators import reports as R
from legworks.operators import rotations as ROT
from legworks.operators.rule_counts import record_rule_counts, rule_totals
from legworks.plans import daily as D
from legworks.plans import salvage as SAL
from legworks.sources import processed as PZ
from legworks.sources import raw as RAW
from legworks.sources import tables as T
from legworks.workspace import new_location, stored

DEFAULT_RUN_DATE = "2025-09-01"
DEFAULT_LANDING_DATE = "2025-07-15"


def utc_session(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so wall-clock times read and print unshifted.

    Cleaning 27 columns makes more code than the JVM compiles as one method, and it would run many
    times slower uncompiled. The limit has Spark split such code. Loads write many small files, one per
    partition, which takes longer than their rows do; so small shuffles keep a task for every core.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return spark


def landing_day(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """The landed flight rows of one ingest date; the filter reaches the Parquet scan."""
    rows = T.flight_rows(spark, tables_dir)
    return rows.where(F.col("ingest_date") == F.lit(day).cast("date"))


def curated_all(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return C.curate_flights(T.flight_rows(utc_session(spark), tables_dir), run_date)


def current_legs(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return C.current_legs(T.flight_rows(utc_session(spark), tables_dir), run_date)


# --- curation steps -------------------------------------------------------

def curate_flights(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """All landed rows curated with one run date; one row out per row in."""
    return curated_all(spark, tables_dir, run_date)


def route_bucket_counts(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_LANDING_DATE) -> DataFrame:
    """For one run date's landing, flights per route and delay bucket, repeats counted."""
    day = landing_day(utc_session(spark), tables_dir, run_date)
    return R.route_bucket_counts(C.curate_flights(day, run_date))


def dedupe_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every leg."""
    return current_legs(spark, tables_dir).select(
        "file_id", "ingest_date", "flight_date", "airline_code", "flight_number", "origin", "dest",
        "scheduled_dep", "arr_time", "arr_delay_minutes", "dep_delay_minutes", "cancelled", "diverted",
        "ingest_ts", "route", "delay_bucket",
    )


# --- reports over current legs ----------------------------------------------

def carrier_on_time_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.carrier_on_time_daily(current_legs(spark, tables_dir))


def airport_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.airport_daily_traffic(current_legs(spark, tables_dir))


def route_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_delay_stats(current_legs(spark, tables_dir))


def top_delayed_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_delayed_routes(current_legs(spark, tables_dir))


def cancellation_reason_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cancellation_reason_mix(current_legs(spark, tables_dir))


def delay_bucket_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.delay_bucket_rollup(current_legs(spark, tables_dir))


def hourly_departure_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_departure_profile(current_legs(spark, tables_dir))


def taxi_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.taxi_time_profile(current_legs(spark, tables_dir))


def utc_block_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.utc_block_times(current_legs(spark, tables_dir), T.airports(spark, tables_dir))


def distance_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distance_conformance(current_legs(spark, tables_dir), T.airports(spark, tables_dir))


def delay_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.delay_percentiles_approx(current_legs(spark, tables_dir))


def distinct_tails_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_tails_approx(current_legs(spark, tables_dir))


def tail_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ROT.tail_rotations(current_legs(spark, tables_dir), T.airports(spark, tables_dir))


def delay_cascade_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ROT.delay_cascade_chains(current_legs(spark, tables_dir), T.airports(spark, tables_dir))


def reachable_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NET.reachable_airports(current_legs(spark, tables_dir))


def arrival_delay_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ROT.arrival_delay_sources(current_legs(spark, tables_dir), T.airports(spark, tables_dir))


def airline_vs_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.airline_vs_peers(current_legs(spark, tables_dir))


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return NET.missed_connections(current_legs(spark, tables_dir))


def delay_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each flight date's figures changed from landing to landing."""
    return H.delay_restatements(D.keyed_legs(_rows(spark, tables_dir)))


def pre_departure_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features of every current leg from what had landed by its flight date."""
    return H.pre_departure_features(D.keyed_legs(_rows(spark, tables_dir)))


def delay_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landings once; training and scoring go over the stored legs."""
    legs = current_legs(spark, tables_dir).select(*S.LEG_KEY, *M.USED)
    return M.delay_risk_model(stored(legs, "risk-legs"))


def delay_nowcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate the landings once, then score every week's legs with that week's model."""
    path = new_location(spark, "nowcast-versions")
    D.keyed_legs(_rows(spark, tables_dir)).select(*S.LEG_KEY, *NOW.USED).write.parquet(path)
    return NOW.delay_nowcast(spark.read.parquet(path))


def arrival_delay_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landings once; training and scoring go over the stored legs."""
    legs = current_legs(spark, tables_dir).select(*S.LEG_KEY, *M.USED)
    return M.arrival_delay_regression(stored(legs, "regression-legs"))


# --- single transform steps over the landed rows ------------------------------

def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.flight_rows(utc_session(spark), tables_dir)


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.normalize_strings(_rows(spark, tables_dir))


def normalize_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalized(spark, tables_dir).select(
        "file_id", "ingest_date", "flight_date", "airline_code", "origin", "dest",
        "cancellation_code", "arr_delay_minutes", "ingest_ts",
    )


def keep_legal_codes(spark: SparkSession, tables_dir: str, legal: dict | None = None) -> DataFrame:
    """Cleaned text in which null-like words that are codes of their column stay, by default NA as cancellation code."""
    legal = {"cancellation_code": ["NA"]} if legal is None else legal
    return P.normalize_strings(_rows(spark, tables_dir), legal).select(
        "file_id", "ingest_date", "flight_date", "airline_code", "flight_number", "origin", "dest", "cancelled", "cancellation_code",
    )


def uppercase_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.uppercase_codes(_normalized(spark, tables_dir)).select(
        "file_id", "origin", "dest", "airline_code", "flight_number"
    )


def apply_cast_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.apply_cast_plan(_normalized(spark, tables_dir)).select(
        "flight_date", "scheduled_dep", "dep_delay_minutes", "arr_delay_minutes", "distance_miles",
        "cancelled", "diverted", "ingest_ts", "origin",
    )


def require_columns(spark: SparkSession, tables_dir: str, names=S.TRANSFORM_INPUT_NAMES) -> DataFrame:
    return P.column_presence(_rows(spark, tables_dir), names)


def canonical_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.canonical_projection(_rows(spark, tables_dir))


def derive_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = P.uppercase_codes(_normalized(spark, tables_dir))
    return P.derive_route(codes).select("origin", "dest", "route")


def delay_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    typed = _rows(spark, tables_dir).select(lf.lenient_int(F.col("arr_delay_minutes")).alias("arr_delay_minutes"))
    return P.add_delay_bucket(typed)


def run_date_partitions(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return P.run_date_partitions(_rows(spark, tables_dir), run_date).select(
        "file_id", "flight_date", "year", "month", "day"
    )


def origin_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = P.uppercase_codes(_normalized(spark, tables_dir))
    return P.origin_sentinel(codes).select("origin", "dest")


def flight_date_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.flight_date_partitions(_rows(spark, tables_dir)).select(
        "file_id", "flight_date", "year", "month", "day"
    )


def default_ingest_ts(spark: SparkSession, tables_dir: str, load_ts: str = "2025-09-01 02:00:00") -> DataFrame:
    return P.default_ingest_ts(_rows(spark, tables_dir), load_ts).select("file_id", "ingest_ts", "filled")


# --- value profiles ---------------------------------------------------------------

def null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.null_token_profile(_rows(spark, tables_dir))


def lenient_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.lenient_int_profile(_rows(spark, tables_dir))


def lenient_double(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.lenient_double_profile(_rows(spark, tables_dir))


def multi_format_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.date_profile(_rows(spark, tables_dir))


def multi_format_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.timestamp_profile(_rows(spark, tables_dir))


def lenient_bool(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.bool_profile(_rows(spark, tables_dir))


# --- data-quality rules --------------------------------------------------------------

def check_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_schema(_rows(spark, tables_dir))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_not_null(_rows(spark, tables_dir))


def check_code_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_code_formats(_rows(spark, tables_dir))


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_ranges(_rows(spark, tables_dir))


def check_time_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_time_formats(_rows(spark, tables_dir))


def check_delay_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_delay_integrity(_rows(spark, tables_dir))


def check_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_cancellation(_rows(spark, tables_dir))


def check_diversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_diversion(_rows(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.check_primary_key(_rows(spark, tables_dir))


def validation_gate(
    spark: SparkSession, tables_dir: str, day: str = DEFAULT_LANDING_DATE, enabled: bool = True
) -> DataFrame:
    """The rule report for one landing day; empty when the gate is disabled.

    The report is returned whole whether or not it passes; ``gate_passed`` is false in every row when an
    error rule failed. Loads use :func:`legworks.operators.quality.validation_gate` to stop then.
    """
    result = Q.validation_gate(landing_day(utc_session(spark), tables_dir, day), enabled)
    if result is None:
        return spark.createDataFrame(
            [], "rule string, severity string, checked_rows bigint, failed_rows bigint, passed boolean, gate_passed boolean"
        )
    return result.report


def landing_rule_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule report over all landings, added up from the counts kept for each landing date."""
    kept = new_location(spark, "rule-counts")
    record_rule_counts(_rows(spark, tables_dir), kept)
    return rule_totals(spark, kept)


def quality_trend_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quality_trend(_rows(spark, tables_dir), ["ingest_date", "data_source"])


# --- landing profiles and audits ------------------------------------------------------

def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.late_arrival_report(_rows(spark, tables_dir))


def source_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.source_file_profile(_rows(spark, tables_dir), T.landed_files(spark, tables_dir))


def unknown_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.unknown_codes_report(
        _rows(spark, tables_dir), T.airports(spark, tables_dir), T.carriers(spark, tables_dir)
    )


def city_name_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.city_name_conformance(_rows(spark, tables_dir), T.airports(spark, tables_dir))


def duplicate_landing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.duplicate_landing_report(_rows(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str, columns=("origin", "route")) -> DataFrame:
    """Distinct combinations of curated columns with the rows carrying each."""
    curated = curated_all(spark, tables_dir)
    return curated.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))


# Curated origin and route pairs with their rows, in SQL.
DISTINCT_VALUES_SQL = f"""
SELECT coalesce(upper({null_tokens_sql('origin')}), 'UNK') AS origin,
       concat_ws('→', upper({null_tokens_sql('origin')}), upper({null_tokens_sql('dest')})) AS route,
       count(*) AS rows
FROM flight_rows
GROUP BY ALL
"""


def delivery_volume_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PR.delivery_volume_watch(T.landed_files(spark, tables_dir), _rows(spark, tables_dir), T.csv_lines(spark, tables_dir))


def raw_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.raw_readiness(T.load_requests(spark, tables_dir), T.landed_files(spark, tables_dir))


def audit_csv_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.audit_csv_headers(T.csv_lines(spark, tables_dir), T.landed_files(spark, tables_dir))


def header_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.header_drift_report(T.csv_lines(spark, tables_dir), T.landed_files(spark, tables_dir))


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.malformed_line_report(T.csv_lines(spark, tables_dir))


# --- loads into a processed zone under the shared folder ----------------------------------

def _curated_day(spark: SparkSession, tables_dir: str, day: str, run_date: str | None = None) -> DataFrame:
    return C.curate_flights(landing_day(utc_session(spark), tables_dir, day), run_date or day)


def reconcile_counts(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Write all curated rows, read them back, and compare counts and partition keys."""
    zone = new_location(spark, "reconcile")
    written = PZ.write_processed(curated_all(spark, tables_dir, run_date), zone)
    return A.reconcile(spark, written, PZ.read_for_counts(spark, zone))


def parquet_read_back(spark: SparkSession, tables_dir: str, day: str = DEFAULT_LANDING_DATE,
                      run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    zone = new_location(spark, "read-back")
    PZ.write_processed(_curated_day(spark, tables_dir, day, run_date), zone)
    return PZ.read_processed(spark, zone).select(
        "flight_date", "airline_code", "flight_number", "dest", "scheduled_dep", "arr_delay_minutes",
        "cancelled", "route", "delay_bucket", "year", "month", "day", "origin",
    )


def partitioned_parquet_write(spark: SparkSession, tables_dir: str,
                              first: str = "2025-07-01", last: str = "2025-07-07") -> DataFrame:
    """Load each landing day of a range with itself as run date; report rows per partition folder."""
    zone = new_location(spark, "partitioned")
    for day in _days(first, last):
        PZ.write_processed(_curated_day(spark, tables_dir, day), zone)
    return PZ.partition_counts(spark, zone, name="rows")


def verify_output(spark: SparkSession, tables_dir: str, day: str = DEFAULT_LANDING_DATE) -> DataFrame:
    zone = new_location(spark, "verify")
    PZ.write_processed(_curated_day(spark, tables_dir, day), zone)
    return PZ.verify_output(spark, zone, day)


def register_processed_table(spark: SparkSession, tables_dir: str,
                             days=("2025-07-15", "2025-07-16"), later: str = "2025-07-17",
                             table: str = "processed_flights") -> DataFrame:
    """Register a zone as a table, load a later day, add its partitions, and count rows per partition by SQL."""
    zone = new_location(spark, "catalog")
    for day in days:
        PZ.write_processed(_curated_day(spark, tables_dir, day), zone)
    PZ.register_table(spark, table, zone)
    PZ.add_partitions(spark, table, PZ.write_recorded(_curated_day(spark, tables_dir, later), zone))
    return spark.sql(
        f"SELECT year, month, day, origin, count(*) AS row_count FROM {table} "
        "GROUP BY year, month, day, origin"
    )


def backfill_run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = new_location(spark, "backfill")
    D.backfill_run_dates(spark, _rows(spark, tables_dir), T.load_requests(spark, tables_dir), zone)
    return PZ.partition_counts(spark, zone)


def flight_date_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    zone = new_location(spark, "flight-date")
    left_out = D.flight_date_reload(spark, _rows(spark, tables_dir), zone)
    excluded = spark.createDataFrame(
        [(None, None, None, None, left_out)],
        "year int, month int, day int, origin string, row_count bigint",
    )
    return PZ.partition_counts(spark, zone).unionByName(excluded)


def upsert_late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = new_location(spark, "legs")
    legs = D.upsert_late_corrections(spark, _rows(spark, tables_dir), table)
    return legs.select(
        "flight_date", "airline_code", "flight_number", "origin", "dest", "scheduled_dep",
        "ingest_date", "arr_delay_minutes", "delay_bucket",
    )


def withdraw_landing(spark: SparkSession, tables_dir: str, file_ids: DataFrame | None = None,
                     first: str = "2025-07-14", last: str = "2025-07-20") -> DataFrame:
    """Build the leg table, then take faulty files out: those given, or all with rows landed from ``first`` to ``last``."""
    rows, table = _rows(spark, tables_dir), new_location(spark, "withdrawn-legs")
    D.merge_batch(spark, C.keep_latest(D.keyed_legs(rows)), table)
    if file_ids is None:
        file_ids = rows.where(F.col("ingest_date").between(first, last)).select("file_id")
    return D.withdraw_files(spark, rows, file_ids, table)


def leg_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every state that each leg was in, with the landing dates between which it held."""
    path = new_location(spark, "leg-history")
    H.leg_history(D.keyed_legs(_rows(spark, tables_dir))).write.parquet(path)
    return spark.read.parquet(path).select(
        *S.LEG_KEY, "valid_from", "valid_to", "dep_delay_minutes", "arr_delay_minutes", "cancelled", "diverted"
    )


def network_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the current legs of all landing areas as one table; files with drifted headers are read by column name."""
    path = new_location(spark, "network-legs")
    landings = {"flight_rows": _rows(spark, tables_dir)}
    for lines, files in (("csv_lines", "landed_files"), ("export_lines", "export_files")):
        landings[lines] = SAL.placed_rows(T.read_table(spark, tables_dir, lines), T.read_table(spark, tables_dir, files))
    SAL.write_network_legs(landings, path)
    return SAL.read_network_legs(spark, path).select(
        *S.LEG_KEY, "ingest_date", "landing", "arr_delay_minutes", "cancelled", "delay_bucket"
    )


def quarantine_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rule breakers with reasons and load the rest; return the quarantine read back."""
    quarantine = new_location(spark, "quarantine")
    zone = new_location(spark, "quarantine-loaded")
    D.quarantine_load(_rows(spark, tables_dir), quarantine, zone)
    return spark.read.parquet(quarantine).select(
        "file_id", "ingest_date", "flight_date", "airline_code", "flight_number", "origin", "dest",
        "scheduled_dep", "arr_delay_minutes", "cancelled", "reasons",
    )


def repair_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all rows with codes repaired from names; return those that had an unknown code."""
    rows = REP.repair_codes(
        C.clean_flights(_rows(spark, tables_dir)), T.airports(spark, tables_dir), T.carriers(spark, tables_dir)
    )
    PZ.write_processed(C.curate_flights(rows.drop("unknown", "repaired"), DEFAULT_RUN_DATE), new_location(spark, "repaired"))
    return rows.where(F.size("unknown") > 0).select(
        "file_id", "ingest_date", "flight_number", "scheduled_dep", "origin", "dest", "airline_code", "repaired"
    )


def salvage_csv_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed lines by the column names of their own file's header; return the loaded ones."""
    zone = new_location(utc_session(spark), "salvaged")
    SAL.salvage_landings(
        T.csv_lines(spark, tables_dir), T.landed_files(spark, tables_dir), zone, new_location(spark, "salvage-quarantine")
    )
    return SAL.read_salvaged(spark, zone).select(
        "file_id", "line_no", "flight_date", "airline_code", "flight_number", "origin", "dest", "scheduled_dep", "dep_delay_minutes",
        "arr_delay_minutes", "cancelled", "ingest_ts", "route", "delay_bucket", "year", "month", "day",
    )


def land_raw_batch(spark: SparkSession, tables_dir: str, day: str = DEFAULT_LANDING_DATE,
                   dry_run: bool = False) -> DataFrame:
    """Land one day's rows as CSV under a fresh raw area and read the landing back as text."""
    root = new_location(spark, "raw")
    rows = landing_day(utc_session(spark), tables_dir, day)
    landed = RAW.land_raw_batch(rows, root, day, dry_run=dry_run)
    if dry_run:
        return landed.withColumn("ingest_date", F.lit(day).cast("date"))
    return RAW.read_text_day(spark, root, day).select(
        "flight_date", "airline_code", "origin", "dest", "flight_number", "scheduled_dep",
        "dep_delay_minutes", "arr_delay_minutes", "cancelled", "ingest_ts", "ingest_date",
    )


def _days(first: str, last: str) -> list[str]:
    a = P.parse_run_date(first)
    b = P.parse_run_date(last)
    return [(a + _dt.timedelta(days=i)).isoformat() for i in range((b - a).days + 1)]
