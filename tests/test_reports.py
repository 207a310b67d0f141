import datetime as dt

from pyspark.sql import functions as F

from legworks.operators import curate as C
from legworks.operators import reports as R
from legworks.operators import rotations as ROT
from tests.helpers import leg, text_rows


def _legs(spark, rows):
    return C.current_legs(text_rows(spark, rows))


def _airports(spark):
    return spark.createDataFrame(
        [("AAA", "Alpha", "Alpha", "XA", -300, 40.0, -70.0),
         ("BBB", "Beta", "Beta", "XA", -360, 41.0, -80.0),
         ("CCC", "Gamma", "Gamma", "XB", 60, 50.0, 0.0)],
        "airport_code string, airport_name string, city string, country_code string, "
        "utc_offset_minutes int, latitude double, longitude double",
    )


def test_airport_traffic_counts_both_sides(spark):
    rows = [leg(flight_number="1"), leg(flight_number="2", cancelled="true", cancellation_code="WX"),
            leg(flight_number="3", origin="BBB", dest="AAA")]
    got = {(r.airport_code, r.departures, r.arrivals, r.cancelled_departures)
           for r in R.airport_daily_traffic(_legs(spark, rows)).collect()}
    assert got == {("AAA", 2, 1, 1), ("BBB", 1, 1, 0)}


def test_top_routes_rank_and_threshold(spark):
    rows = []
    for i in range(25):
        rows.append(leg(flight_number=f"A{i}", arr_delay_minutes=str(30)))
        rows.append(leg(flight_number=f"B{i}", origin="BBB", dest="AAA", arr_delay_minutes=str(10)))
    rows += [leg(flight_number=f"C{i}", origin="CCC", arr_delay_minutes="500") for i in range(3)]
    out = R.top_delayed_routes(_legs(spark, rows)).collect()
    assert [(r.rank, r.route, r.n) for r in out] == [(1, "AAA→BBB", 25), (2, "BBB→AAA", 25)]


def test_rollup_levels_sum_to_legs(spark):
    rows = [leg(flight_number=str(i), arr_delay_minutes=str(i * 7), origin=["AAA", "BBB"][i % 2]) for i in range(12)]
    legs = _legs(spark, rows)
    out = R.delay_bucket_rollup(legs)
    totals = {r.level: r.s for r in out.groupBy("level").agg(F.sum("legs").alias("s")).collect()}
    assert totals == {"airline_origin": 12, "airline": 12, "total": 12}


def test_utc_block_times_ignore_session_zone(spark):
    rows = [leg(scheduled_dep="2025-07-14T10:00:00", scheduled_arr="2025-07-14T12:00:00")]
    out = R.utc_block_times(_legs(spark, rows), _airports(spark)).collect()[0]
    assert out.sched_dep_utc == dt.datetime(2025, 7, 14, 15, 0)
    assert out.sched_arr_utc == dt.datetime(2025, 7, 14, 18, 0)
    assert out.block_minutes == 180


def test_percentiles_within_rank_tolerance(spark):
    values = list(range(-20, 180))
    rows = [leg(flight_number=str(i), arr_delay_minutes=str(v)) for i, v in enumerate(values)]
    out = R.delay_percentiles_approx(_legs(spark, rows)).collect()[0]
    n = len(values)
    for q, got in ((0.5, out.p50), (0.9, out.p90), (0.99, out.p99)):
        assert sum(v <= got for v in values) >= int((q - 0.01) * n)
        assert sum(v >= got for v in values) >= int((1 - q - 0.01) * n)


def test_rotations_stitch_across_days_and_chains(spark):
    rows = [
        leg(tail_number="n1", flight_number="1", origin="AAA", dest="BBB", scheduled_dep="2025-07-14T22:00:00",
            scheduled_arr="2025-07-14T23:30:00", arr_delay_minutes="40", dep_delay_minutes="35"),
        leg(tail_number="N1 ", flight_number="2", origin="BBB", dest="CCC", flight_date="2025-07-15",
            scheduled_dep="2025-07-15T08:00:00", scheduled_arr="2025-07-15T20:00:00",
            arr_delay_minutes="50", dep_delay_minutes="30"),
        leg(tail_number="N1", flight_number="3", origin="CCC", dest="AAA", flight_date="2025-07-16",
            scheduled_dep="2025-07-16T08:00:00", scheduled_arr="2025-07-16T10:00:00",
            arr_delay_minutes="0", dep_delay_minutes="20"),
        leg(tail_number="N2", flight_number="4"),
    ]
    legs = _legs(spark, rows)
    pairs = ROT.tail_rotations(legs, _airports(spark)).orderBy("prev_dep_utc").collect()
    assert [(p.tail_number, p.prev_dest, p.next_origin, p.connects) for p in pairs] == [
        ("N1", "BBB", "BBB", True), ("N1", "CCC", "CCC", True)]
    # 22:00 at UTC-5 arrives 23:30 at UTC-6 (05:30 UTC); the next leg leaves 08:00 at UTC-6 (14:00 UTC).
    assert pairs[0].turn_minutes == 510
    # The third leg leaves on the next UTC day, so the pair is stitched across day windows.
    assert pairs[1].next_dep_utc == dt.datetime(2025, 7, 16, 7, 0)
    chains = ROT.delay_cascade_chains(legs, _airports(spark)).collect()
    assert [(c.tail_number, c.legs) for c in chains] == [("N1", 3)]
