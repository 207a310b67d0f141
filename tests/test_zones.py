import os

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from legworks import schema as S
from legworks.jobs import utc_session
from legworks.operators.curate import curate_flights
from legworks.plans import daily as D
from legworks.sources import processed as P
from legworks.sources import raw as RAW
from tests.helpers import leg, text_rows


def _landed(spark, root, day, rows):
    RAW.land_raw_batch(text_rows(spark, rows), root, day)


def test_landing_keeps_spaces_and_replaces_only_its_day(spark, scratch):
    rows = [leg(origin=" aaa ", airline_name="Comma, Inc"), leg(flight_number="0202")]
    _landed(spark, scratch, "2025-07-15", rows)
    _landed(spark, scratch, "2025-07-16", [leg()])
    _landed(spark, scratch, "2025-07-15", rows)
    back = RAW.read_text_day(spark, scratch, "2025-07-15").orderBy("flight_number").collect()
    assert [(r.origin, r.airline_name, str(r.ingest_date)) for r in back] == [
        (" aaa ", "Comma, Inc", "2025-07-15"), ("AAA", "Made Up Air", "2025-07-15")]
    assert RAW.read_text_day(spark, scratch, "2025-07-16").count() == 1
    dry = RAW.land_raw_batch(text_rows(spark, [leg()]), scratch, "2025-07-17", dry_run=True)
    assert dry.count() == 1 and not os.path.exists(RAW.day_folder(scratch, "2025-07-17"))


def _write_file(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


HEADER = ",".join(S.FLIGHT_NAMES)
GOOD = ("2025-07-14,AJ,Made Up Air,0101,N1,AAA,Alpha,BBB,Beta,2025-07-14T10:00:00,2025-07-14 10:05:00,5,"
        "2025-07-14T12:00:00,,,false,,FALSE,,,10,5,110,800,A320,feed_x,2025-07-15T03:00:00Z")


def test_strict_scan_accepts_good_and_rejects_bad(spark, scratch):
    good = os.path.join(scratch, "good.csv")
    _write_file(good, [HEADER, GOOD, ""])
    rows = RAW.strict_csv_scan(spark, good).collect()
    assert len(rows) == 1 and rows[0].dep_delay_minutes == 5 and rows[0].diverted is False
    cases = {
        "short.csv": [HEADER, GOOD.rsplit(",", 1)[0]],
        "value.csv": [HEADER, GOOD.replace(",800,", ',"1,800",')],
        "header.csv": [HEADER.upper(), GOOD],
        "swapped.csv": [HEADER.replace("origin,origin_city", "origin_city,origin"), GOOD],
    }
    for name, lines in cases.items():
        path = os.path.join(scratch, name)
        _write_file(path, lines)
        with pytest.raises((RAW.MalformedLandingError, SparkRuntimeException), match="malformed value|break the CSV contract"):
            RAW.strict_csv_scan(spark, path).select("flight_date").collect()


def test_daily_load_reruns_and_other_days(spark, scratch):
    raw, zone = os.path.join(scratch, "raw"), os.path.join(scratch, "zone")
    for day in ("2025-07-15", "2025-07-16"):
        _write_file(os.path.join(RAW.day_folder(raw, day), "f1.csv"), [HEADER, GOOD, GOOD.replace("AAA", "CCC")])
    first = D.daily_batch_load(spark, raw, zone, "2025-07-15").collect()
    again = D.daily_batch_load(spark, raw, zone, "2025-07-15").collect()
    assert len(first) == 2 and sorted(map(repr, first)) == sorted(map(repr, again))
    D.daily_batch_load(spark, raw, zone, "2025-07-16")
    counts = {tuple(r[:4]): r.row_count for r in P.partition_counts(spark, zone).collect()}
    assert counts == {(2025, 7, 15, "AAA"): 1, (2025, 7, 15, "CCC"): 1,
                      (2025, 7, 16, "AAA"): 1, (2025, 7, 16, "CCC"): 1}
    verified = P.verify_output(spark, zone, "2025-07-15").collect()
    assert {(r.origin, r.parquet_files, r.row_count) for r in verified} == {("AAA", 1, 1), ("CCC", 1, 1)}
    with pytest.raises(P.OutputCheckError, match="no output partition"):
        P.verify_output(spark, zone, "2025-07-20")
    assert D.daily_batch_load(spark, raw, zone, "2025-07-21").count() == 0
    schema = D.dry_run_check(spark, raw, "2025-07-15").collect()
    assert [r.column_name for r in schema] == list(S.curated_names())


def test_replace_day_removes_stale_origins(spark, scratch):
    zone = os.path.join(scratch, "zone")
    rows = text_rows(spark, [leg(), leg(origin="CCC")])
    P.write_processed(curate_flights(rows, "2025-07-15"), zone)
    P.write_processed(curate_flights(text_rows(spark, [leg()]), "2025-07-16"), zone)
    P.write_processed(curate_flights(text_rows(spark, [leg(flight_number="9")]), "2025-07-15"), zone)
    dyn = {tuple(r[:4]): r.row_count for r in P.partition_counts(spark, zone).collect()}
    assert dyn[(2025, 7, 15, "CCC")] == 1 and dyn[(2025, 7, 15, "AAA")] == 1
    D.replace_run_date(text_rows(spark, [leg(flight_number="9")]), zone, "2025-07-15")
    rep = {tuple(r[:4]): r.row_count for r in P.partition_counts(spark, zone).collect()}
    assert rep == {(2025, 7, 15, "AAA"): 1, (2025, 7, 16, "AAA"): 1}


def test_reconcile_and_read_back(spark, scratch):
    from legworks.operators.audit import reconcile

    zone = os.path.join(scratch, "zone")
    curated = curate_flights(text_rows(spark, [leg(), leg(origin=None), leg(origin="007")]), "2025-07-15")
    written = P.write_processed(curated, zone)
    back = P.read_processed(spark, zone)
    r = reconcile(spark, written, back).collect()[0]
    assert (r.written_rows, r.read_rows, r.null_partition_keys, r.matched) == (3, 3, 0, True)
    assert sorted(x.origin for x in back.select("origin").collect()) == ["007", "AAA", "UNK"]
    counted = reconcile(spark, written + 1, P.read_for_counts(spark, zone))
    assert tuple(counted.collect()[0]) == (4, 3, 0, False)
    assert "PushedAggregation: [COUNT(*)]" in counted._jdf.queryExecution().executedPlan().toString()
    plan = P.read_day(spark, zone, "2025-07-15")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_flight_date_reload_one_at_a_time_equals_catch_up(spark, scratch):
    rows = text_rows(spark, [
        leg(file_id=1, ingest_date="2025-07-15", flight_date="2025-07-14"),
        leg(file_id=2, ingest_date="2025-07-16", flight_date="2025-07-14", flight_number="2"),
        leg(file_id=2, ingest_date="2025-07-16", flight_date="2025-07-15", flight_number="3"),
        leg(file_id=3, ingest_date="2025-07-17", flight_date=None),
    ])
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    assert D.flight_date_reload(spark, rows, a, one_at_a_time=True) == 1
    assert D.flight_date_reload(spark, rows, b, one_at_a_time=False) == 1
    ca = sorted(map(tuple, P.partition_counts(spark, a).collect()))
    cb = sorted(map(tuple, P.partition_counts(spark, b).collect()))
    assert ca == cb == [(2025, 7, 14, "AAA", 2), (2025, 7, 15, "AAA", 1)]


def test_upsert_is_repeatable(spark, scratch):
    rows = text_rows(spark, [
        leg(file_id=1, ingest_date="2025-07-15", arr_delay_minutes="5"),
        leg(file_id=2, ingest_date="2025-07-16", arr_delay_minutes="50"),
        leg(file_id=2, ingest_date="2025-07-16", flight_number="2"),
    ])
    table = os.path.join(scratch, "legs")
    first = D.upsert_late_corrections(spark, rows, table)
    got = sorted((r.flight_number, r.arr_delay_minutes) for r in first.collect())
    assert got == [("0101", 50), ("2", 10)]
    D.merge_batch(spark, D.keyed_legs(rows.where(F.col("file_id") == 1)), table)
    again = sorted((r.flight_number, r.arr_delay_minutes) for r in D.read_leg_table(spark, table).collect())
    assert again == got


def test_backfill_replays_requests_in_order(spark, scratch):
    import datetime as dt

    rows = text_rows(spark, [
        leg(file_id=1, ingest_date="2025-07-15"),
        leg(file_id=1, ingest_date="2025-07-15", origin="CCC", flight_date=None),
        leg(file_id=2, ingest_date="2025-07-16", flight_date="2025-07-14", flight_number="9"),
    ])
    requests = spark.createDataFrame([
        (1, dt.date(2025, 7, 15), dt.datetime(2025, 7, 15, 2), True, "run_date"),
        (2, dt.date(2025, 7, 16), dt.datetime(2025, 7, 16, 2), True, "flight_date"),
        (3, dt.date(2025, 7, 20), dt.datetime(2025, 7, 20, 2), False, "run_date"),
        (4, dt.date(2025, 7, 15), dt.datetime(2025, 7, 21, 2), True, "flight_date"),
    ], "request_id long, run_date date, requested_ts timestamp, validate boolean, partition_by string")
    zone = os.path.join(scratch, "zone")
    D.backfill_run_dates(spark, rows, requests, zone)
    counts = {tuple(r[:4]): r.row_count for r in P.partition_counts(spark, zone).collect()}
    # Request 4 replaces the 2025-07-14 partition that request 2 wrote; the leg without a
    # flight date lands with null year, month and day.
    assert counts == {
        (None, None, None, "CCC"): 1,
        (2025, 7, 14, "AAA"): 1,
        (2025, 7, 15, "AAA"): 1,
        (2025, 7, 15, "CCC"): 1,
    }


def test_merge_that_stops_before_its_state_is_complete_loses_nothing(spark, scratch):
    table = os.path.join(scratch, "legs")
    merge = lambda rows: D.merge_batch(spark, D.keyed_legs(text_rows(spark, rows)), table)
    legs = lambda: sorted((r.flight_number, r.arr_delay_minutes) for r in D.read_leg_table(spark, table).collect())
    merge([leg(flight_number="1"), leg(flight_number="2")])
    # What a merge leaves that stopped after writing its legs, and one that stopped while writing its state.
    for number, folder in ((2, "legs/merge=2/flight_date=2025-07-14"), (3, "legs/merge=3"), (3, "states/3")):
        os.makedirs(os.path.join(table, folder))
    assert legs() == [("1", 10), ("2", 10)]
    correction = [leg(flight_number="2", ingest_date="2025-07-16", arr_delay_minutes="99")]
    merge(correction)
    merge(correction)
    assert legs() == [("1", 10), ("2", 99)]


def test_compaction_keeps_rows_and_leaves_one_file_per_small_partition(spark, scratch):
    zone, target = os.path.join(scratch, "zone"), os.path.join(scratch, "compacted")
    rows = text_rows(spark, [leg(flight_number=str(k), origin="AAA" if k % 3 else None) for k in range(30)])
    curated = curate_flights(rows, "2025-07-15")
    curated.repartition(6).write.partitionBy(*S.PARTITION_NAMES).parquet(zone)
    report = {r.origin: (r.rows, r.files_after) for r in P.compact(spark, zone, target).collect()}
    assert report == {"AAA": (20, 1), "UNK": (10, 1)}
    numbers = lambda path: sorted(r.flight_number for r in P.read_processed(spark, path).collect())
    assert numbers(target) == numbers(zone)


def test_small_loads_write_their_many_partitions_in_several_tasks(spark, scratch):
    rows = text_rows(spark, [leg(flight_number=str(k), origin=f"A{chr(65 + k % 26)}{chr(65 + k // 26)}") for k in range(60)])
    zone = os.path.join(scratch, "zone")
    utc_session(spark)
    P.write_processed(curate_flights(rows, "2025-07-15"), zone)
    written = P.read_processed(spark, zone).select(F.regexp_extract("_metadata.file_path", r"part-(\d+)", 1).alias("task"))
    assert written.distinct().count() > 1
    assert written.count() == 60


def test_late_legs_leave_the_other_legs_of_their_date_where_they_are(spark, scratch):
    table = os.path.join(scratch, "legs")
    want = {str(k): 10 for k in range(20)}
    D.merge_batch(spark, D.keyed_legs(text_rows(spark, [leg(flight_number=n) for n in want])), table)
    for late in range(1, D.MOST_FOLDERS + 2):
        day = f"2025-07-{15 + late}"
        D.merge_batch(spark, D.keyed_legs(text_rows(spark, [leg(flight_number=str(late), ingest_date=day, arr_delay_minutes="70")])), table)
        want[str(late)] = 70
        rows = spark.read.parquet(f"{table}/legs/merge={late + 1}").count()
        assert rows == (20 if late == D.MOST_FOLDERS else 1)
    got = D.read_leg_table(spark, table).collect()
    assert {r.flight_number: r.arr_delay_minutes for r in got} == want and len(got) == 20
