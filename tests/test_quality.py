from legworks.operators import quality as Q
from tests.helpers import leg, text_rows


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_rules_count_checked_and_failed_rows(spark):
    rows = [
        leg(),
        leg(airline_code="aj", origin=" AAA", dest="BB1", taxi_out_minutes="-1", distance_miles="0"),
        leg(flight_date="20250714", scheduled_dep="2025-07-14 10:00:00", ingest_ts="2025-07-15T03:00:00"),
        leg(dep_time="2025-07-14T10:01:30", dep_delay_minutes="2", arr_delay_minutes="11"),
        leg(cancelled="true", cancellation_code=None, arr_time="2025-07-14T12:10:00"),
        leg(cancelled="false", cancellation_code="ZZ"),
        leg(cancelled="Y", cancellation_code="NA", diverted="maybe", dep_delay_minutes="x"),
        leg(flight_number=" na ", data_source=None),
    ]
    raw = text_rows(spark, rows)
    nn = _by(Q.check_not_null(raw), "column_name")
    assert nn["flight_number"]["failed_rows"] == 1 and nn["data_source"]["failed_rows"] == 1
    assert nn["origin"]["checked_rows"] == 8
    codes = _by(Q.check_code_formats(raw), "column_name")
    assert codes["airline_code"]["failed_rows"] == 1
    assert codes["origin"]["failed_rows"] == 1 and codes["dest"]["failed_rows"] == 1
    ranges = _by(Q.check_ranges(raw), "column_name")
    assert ranges["taxi_out_minutes"]["failed_rows"] == 1 and ranges["distance_miles"]["failed_rows"] == 1
    times = _by(Q.check_time_formats(raw), "column_name")
    assert times["flight_date"]["failed_rows"] == 1
    assert times["scheduled_dep"]["failed_rows"] == 1
    assert times["ingest_ts"]["failed_rows"] == 1
    delays = _by(Q.check_delay_integrity(raw), "rule")
    assert delays["departure"]["failed_rows"] == 0
    assert delays["arrival"]["failed_rows"] == 1
    canc = Q.check_cancellation(raw).collect()[0]
    assert (canc.checked_rows, canc.failed_rows) == (8, 2)
    div = Q.check_diversion(raw).collect()[0]
    assert (div.checked_rows, div.failed_rows, div.severity) == (2, 2, "warning")
    schema = _by(Q.check_schema(raw), "column_name")
    assert schema["dep_delay_minutes"]["failed_rows"] == 1
    assert schema["diverted"]["failed_rows"] == 1
    assert schema["airline_name"]["failed_rows"] == 0 and len(schema) == 27


def test_primary_key_reports_repeats_and_versions(spark):
    rows = [leg(), leg(), leg(arr_delay_minutes="99"), leg(origin="aaa "), leg(flight_number="0202"),
            leg(flight_number=None)]
    out = Q.check_primary_key(text_rows(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0].occurrences, out[0].versions) == (4, 3)


def test_gate_reports_every_rule_and_stops_on_errors(spark):
    clean = text_rows(spark, [leg(), leg(flight_number="0202")])
    result = Q.validation_gate(clean)
    report = _by(result.report, "rule")
    assert set(report) == {"schema", "not_null", "code_formats", "ranges", "time_formats",
                           "delay_integrity", "cancellation", "diversion", "primary_key"}
    assert result.passed and all(r["passed"] for r in report.values())
    dirty = text_rows(spark, [leg(), leg()])
    failed = Q.validation_gate(dirty)
    assert not failed.passed and failed.failing_error_rules == 1
    try:
        Q.validation_gate(dirty, raise_on_failure=True)
        raise AssertionError("gate should have raised")
    except Q.GateFailed as exc:
        assert "primary_key" in str(exc)
    assert Q.validation_gate(dirty, enabled=False) is None


def test_diversion_alone_never_fails_the_gate(spark):
    raw = text_rows(spark, [leg(diverted="true", arr_time="2025-07-14T12:10:00")])
    result = Q.validation_gate(raw)
    assert result.passed
    assert _by(result.report, "rule")["diversion"]["failed_rows"] == 1


def test_rules_behind_the_reasons_are_compiled(spark):
    flagged = Q.with_reasons(text_rows(spark, [leg()]))
    assert "lambda" not in flagged._jdf.queryExecution().optimizedPlan().toString()


def test_reasons_and_trend(spark):
    rows = [leg(), leg(airline_code="x9", taxi_in_minutes="-2"), leg(origin=" aaa ")]
    reasons = [r.reasons for r in Q.with_reasons(text_rows(spark, rows)).collect()]
    assert reasons == [[], ["code_formats", "ranges"], []]
    trend = Q.quality_trend(text_rows(spark, rows), ["ingest_date", "data_source"]).collect()[0]
    assert trend.rows == 3 and trend.code_format_failed == 2 and trend.range_failed == 1
