"""Landing audits and profiles against values worked out by hand. All rows are made up for these tests."""

import datetime as dt
from legworks.operators import quality as Q
from legworks.operators.curate import curate_flights
from tests.helpers import leg, text_rows


def day(n):
    return dt.date(2025, 7, n)


def test_distinct_values_of_curated_columns(spark):
    rows = text_rows(spark, [leg(origin=" aaa "), leg(), leg(origin="n/a"), leg(dest=None), leg(origin=None, dest=None)])
    found = curate_flights(rows, "2025-07-15").groupBy("origin", "route").count().collect()
    assert {tuple(r) for r in found} == {("AAA", "AAA→BBB", 2), ("UNK", "BBB", 1), ("AAA", "AAA", 1), ("UNK", "", 1)}


def test_versions_of_a_key(spark):
    rows = text_rows(spark, [leg(), leg(), leg(origin=" aaa"), leg(cancellation_code=""), leg(flight_number="8"), leg(origin=None), leg(origin=None)])
    found = [(r.origin, r.flight_number, r.occurrences, r.versions) for r in Q.check_primary_key(rows).collect()]
    assert found == [("AAA", "0101", 4, 3)]


def test_error_rules_that_fail_per_landing_date(spark):
    rows = text_rows(spark, [
        leg(ingest_date="2025-07-01"), leg(ingest_date="2025-07-02"), leg(ingest_date="2025-07-02"),
        leg(ingest_date="2025-07-03", origin="aaa", distance_miles="0"), leg(ingest_date="2025-07-03", origin=None),
    ])
    found = {r.ingest_date: r.failing for r in Q.failing_error_rules(rows, "ingest_date").collect()}
    assert found == {day(1): 0, day(2): 1, day(3): 3}
