import datetime as dt

import pytest
from pyspark.sql import functions as F

from legworks import schema as S
from legworks.operators import curate as C
from legworks.operators import projection as P
from tests.helpers import leg, text_rows


#: Arrival delay, origin and destination as landed, then route and bucket as curated; made up for the tests.
EDGES = [
    ("-12", "qqa", " ZZB", "QQA→ZZB", "on_time"),
    ("1", "QQB", "zzc ", "QQB→ZZC", "0-15"),
    ("15", "QQC", "ZZD", "QQC→ZZD", "0-15"),
    ("16", "QQD", "ZZE", "QQD→ZZE", "16-60"),
    ("60", "QQE", "ZZF", "QQE→ZZF", "16-60"),
    ("61", "QQF", "ZZG", "QQF→ZZG", "60+"),
    ("N/A", "", "ZZH", "ZZH", "on_time"),
    (None, "null", None, "", "on_time"),
]


def edge_rows(spark):
    """Legs at the edges of the delay buckets, with untidy and missing airport codes."""
    return text_rows(spark, [leg(arr_delay_minutes=delay, origin=o, dest=d) for delay, o, d, *_ in EDGES])


def test_curate_basics(spark):
    out = C.curate_flights(edge_rows(spark), "2025-10-21")
    assert out.columns == list(S.LANDING_NAMES) + list(S.FLIGHT_NAMES) + list(S.DERIVED_NAMES)
    rows = out.collect()
    assert {(r.year, r.month, r.day) for r in rows} == {(2025, 10, 21)}
    assert [(r.route, r.delay_bucket) for r in rows] == [(route, bucket) for *_, route, bucket in EDGES]
    assert [r.origin for r in rows][-3:] == ["QQF", "UNK", "UNK"] and [r.dest for r in rows][-3:] == ["ZZG", "ZZH", None]
    types = {f.name: f.dataType.simpleString() for f in out.schema.fields}
    assert types["flight_date"] == "date" and types["scheduled_dep"] == "timestamp"
    assert types["arr_delay_minutes"] == "int" and types["cancelled"] == "boolean"
    assert types["year"] == "int"


def test_curate_plans_no_shuffle(spark):
    plan = C.curate_flights(edge_rows(spark), "2025-10-21")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_curate_is_idempotent_on_typed_output(spark):
    once = C.curate_flights(edge_rows(spark), "2025-10-21").drop("route", "delay_bucket", "year", "month", "day")
    twice = C.curate_flights(once, "2025-10-21")
    cols = [c for c in once.columns if c != "origin"]
    assert sorted(map(tuple, once.select(*cols).collect()), key=repr) == sorted(
        map(tuple, twice.select(*cols).collect()), key=repr
    )


def test_require_columns_fails_without_reading(spark):
    df = text_rows(spark, [leg()]).drop("dest")
    with pytest.raises(P.MissingColumnsError, match="dest"):
        C.curate_flights(df, "2025-10-21")
    with pytest.raises(P.MissingColumnsError, match="route"):
        P.require_columns(df, ["origin", "route"])


def test_canonical_projection_rejects_extra_columns(spark):
    df = text_rows(spark, [leg()])
    assert P.canonical_projection(df).columns == list(S.FLIGHT_NAMES)
    with pytest.raises(P.UnexpectedColumnsError, match="surprise"):
        P.canonical_projection(df.withColumn("surprise", F.lit(1)))


def test_run_date_is_checked_before_reading(spark):
    df = text_rows(spark, [leg()])
    with pytest.raises(ValueError):
        P.run_date_partitions(df, "2025-02-30")
    out = P.run_date_partitions(df, "2025-09-01").select("year", "month", "day").collect()[0]
    assert tuple(out) == (2025, 9, 1)


def test_flight_date_partitions_and_default_ingest(spark):
    df = text_rows(spark, [leg(flight_date="07/03/2025", ingest_ts=" NA "), leg(flight_date="bad")])
    parts = P.flight_date_partitions(df).select("year", "month", "day").collect()
    assert [tuple(r) for r in parts] == [(2025, 7, 3), (None, None, None)]
    filled = P.default_ingest_ts(df, "2025-09-01 02:00:00").select("ingest_ts", "filled").collect()
    assert filled[0] == (dt.datetime(2025, 9, 1, 2, 0), True)
    assert filled[1] == (dt.datetime(2025, 7, 15, 3, 0), False)


def test_normalize_strings_twice_equals_once(spark):
    df = text_rows(spark, [leg(airline_name="  Mixed Case  ", equipment=" none ", origin_city="\tTab")])
    once = P.normalize_strings(df)
    twice = P.normalize_strings(once)
    assert once.collect() == twice.collect()
    r = once.collect()[0]
    assert r.airline_name == "Mixed Case" and r.equipment is None and r.origin_city == "\tTab"


def test_current_legs_keeps_latest_version(spark):
    rows = [
        leg(file_id=1, ingest_date="2025-07-15", arr_delay_minutes="10", ingest_ts="2025-07-15T01:00:00Z"),
        leg(file_id=2, ingest_date="2025-07-15", arr_delay_minutes="10", ingest_ts="2025-07-15T01:00:00Z"),
        leg(file_id=3, ingest_date="2025-07-16", arr_delay_minutes="30", ingest_ts=None),
        leg(file_id=4, ingest_date="2025-07-16", arr_delay_minutes="20", ingest_ts="2025-07-16T01:00:00Z"),
        leg(file_id=5, origin=None, arr_delay_minutes="99"),
        leg(file_id=6, flight_number="0202", arr_delay_minutes="1"),
        leg(file_id=7, origin=" unk ", arr_delay_minutes="2"),
    ]
    got = C.current_legs(text_rows(spark, rows)).select("file_id", "origin", "arr_delay_minutes").collect()
    assert sorted(map(tuple, got)) == [(4, "AAA", 20), (6, "AAA", 1), (7, "UNK", 2)]
