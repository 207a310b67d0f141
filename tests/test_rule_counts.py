"""Counts kept per landing date add up to the report over the rows themselves."""

import datetime as dt
import os

from legworks.operators import quality as Q
from legworks.operators.rule_counts import record_rule_counts, rule_totals
from tests.helpers import leg, text_rows

FIRST = [leg(), leg(flight_number="0202", taxi_in_minutes="-2"), leg(flight_number="0303", diverted="true")]
SECOND = [leg(ingest_date="2025-07-16"), leg(ingest_date="2025-07-16", flight_number="0404", origin="a1"),
          leg(ingest_date="2025-07-16", flight_number=None)]


def _rows(report):
    return {r.rule: tuple(r)[1:] for r in report.collect()}


def test_deliveries_recorded_one_by_one_equal_a_full_run(spark, scratch):
    kept = os.path.join(scratch, "counts")
    record_rule_counts(text_rows(spark, FIRST), kept)
    record_rule_counts(text_rows(spark, SECOND), kept)
    record_rule_counts(text_rows(spark, SECOND), kept)  # a repeated delivery replaces itself
    totals = _rows(rule_totals(spark, kept))
    assert totals == _rows(Q.suite_report(text_rows(spark, FIRST + SECOND)))
    # One leg landed on both dates, so its two rows repeat a key only when the dates are taken together.
    assert totals["primary_key"] == ("error", 5, 2, False)
    assert totals["ranges"][2] == 1 and totals["not_null"][2] == 1
    later = _rows(rule_totals(spark, kept, [dt.date(2025, 7, 16)]))
    assert later["primary_key"] == ("error", 2, 0, True)
    assert later["ranges"] == ("error", 3, 0, True)
    assert later == _rows(Q.suite_report(text_rows(spark, SECOND)))


def test_no_rows_give_an_empty_key_rule(spark, scratch):
    kept = os.path.join(scratch, "counts")
    record_rule_counts(text_rows(spark, FIRST), kept)
    assert _rows(rule_totals(spark, kept, [dt.date(2020, 1, 1)])) == {"primary_key": ("error", 0, 0, True)}
