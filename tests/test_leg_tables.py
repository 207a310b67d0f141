"""Tables kept of legs over many landings, and reports on them, against plain Python or values worked out by hand.

All rows and files are made up for the tests.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from legworks.operators import curate, history, reports, rotations
from legworks.plans import daily, salvage
from tests.helpers import leg, text_rows
from tests.test_landing_files import GOOD, HEADER

START = date(2025, 7, 1)


def _landed(spark):
    """Legs of a few days, landed up to four times by different files, sometimes unchanged or twice in a file."""
    rng = random.Random(7)
    rows = [leg(flight_number=None)]
    for number in range(40):
        day = START + timedelta(rng.randrange(6))
        for landing in sorted(rng.sample(range(1, 9), rng.randrange(1, 5))):
            rows += [leg(
                flight_number=str(number), flight_date=str(day), scheduled_dep=f"{day}T08:00:00", ingest_date=str(day + timedelta(landing)),
                file_id=landing * 10 + number % 3, arr_delay_minutes=rng.choice([None, "0", "40"]), cancelled=rng.choice(["true", "false"]),
                ingest_ts=f"2025-07-{10 + landing}T03:00:00Z",
            )] * rng.choice([1, 1, 2])
    return text_rows(spark, rows)


def _key(r):
    return r.flight_date, r.origin, r.dest, r.airline_code, r.flight_number, r.scheduled_dep


def _current(rows):
    return {_key(r): r for r in sorted(rows, key=lambda r: (r.ingest_date, r.ingest_ts, r.file_id))}


def test_history_shows_the_legs_of_every_past_landing_date(spark):
    keyed = daily.keyed_legs(_landed(spark))
    rows, states = keyed.collect(), history.leg_history(keyed).collect()
    facts = lambda r: (r.arr_delay_minutes, r.cancelled)
    for day in sorted({r.ingest_date for r in rows}):
        known = {k: facts(r) for k, r in _current(r for r in rows if r.ingest_date <= day).items()}
        held = [(_key(s), facts(s)) for s in states if s.valid_from <= day and (s.valid_to is None or s.valid_to > day)]
        assert len(held) == len(known) and dict(held) == known
    following = {(_key(s), s.valid_from): facts(s) for s in states}
    assert all(following[_key(s), s.valid_to] != facts(s) for s in states if s.valid_to)


def test_withdrawn_files_give_way_to_other_landings_and_can_come_back(spark, scratch):
    landed = _landed(spark).cache()
    keyed = daily.keyed_legs(landed).cache()
    daily.merge_batch(spark, curate.keep_latest(keyed), scratch)
    table = lambda: {_key(r): (r.file_id, r.ingest_date, r.arr_delay_minutes) for r in daily.read_leg_table(spark, scratch).collect()}
    before, rows = table(), keyed.collect()
    # One file of several landings, and every file that knows legs of the first day, which then has none left.
    faulty = {31, 52} | {r.file_id for r in rows if r.flight_date == START}
    files = spark.createDataFrame([(f,) for f in faulty], "file_id long")

    left = _current(r for r in rows if r.file_id not in faulty)
    want = {}
    for r in (r for r in rows if r.file_id in faulty):
        now = left.get(_key(r))
        outcome = "removed" if now is None else "restored" if before[_key(r)][0] in faulty else "kept"
        want[_key(r)] = (outcome, now and now.ingest_date, now and now.arr_delay_minutes)
    assert {w[0] for w in want.values()} == {"removed", "restored", "kept"}
    for _ in range(2):
        outcome = daily.withdraw_files(spark, landed, files, scratch)
        # The landed rows were cleaned and stored before; the outcome does not go back to them.
        assert "InMemoryRelation" not in outcome._jdf.queryExecution().optimizedPlan().toString()
        got = outcome.collect()
        assert len(got) == len(want) and {_key(r): (r.outcome, r.ingest_date, r.arr_delay_minutes) for r in got} == want
        assert table() == {k: (r.file_id, r.ingest_date, r.arr_delay_minutes) for k, r in left.items()}

    daily.merge_batch(spark, keyed.join(files, "file_id", "left_semi"), scratch)
    assert table() == before


def test_network_has_every_leg_once_as_the_latest_area_has_it(spark, scratch):
    rows = text_rows(spark, [leg(flight_number="1"), leg(flight_number="2"), leg(flight_number=None)])
    lines = spark.createDataFrame([
        (8, 1, "DEST,origin,flight_date,airline_code,flight_number,scheduled_dep,arr_delay_minutes"),
        (8, 2, "BBB,AAA,2025-07-14,AJ,2,2025-07-14T10:00:00,90"), (8, 3, "BBB,AAA,2025-07-14,AJ,3,2025-07-14T10:00:00,20"),
        (8, 4, "BBB,AAA,2025-07-14"), (9, 1, HEADER), (9, 2, GOOD),
    ], "file_id long, line_no int, line string")
    files = spark.createDataFrame([(8, date(2025, 7, 20))], "file_id long, ingest_date date")
    salvage.write_network_legs({"feed": rows, "exports": salvage.placed_rows(lines, files)}, scratch + "/legs")
    got = salvage.read_network_legs(spark, scratch + "/legs").orderBy("flight_number").collect()
    assert [(r.flight_number, r.landing, r.arr_delay_minutes, r.delay_bucket, r.origin) for r in got] == [
        ("1", "feed", 10, "0-15", "AAA"), ("2", "exports", 90, "60+", "AAA"), ("3", "exports", 20, "16-60", "AAA")]


def test_late_arrivals_are_compared_with_other_airlines_at_the_airport_that_day(spark):
    rng = random.Random(3)
    rows = [leg(
        flight_number=str(k), airline_code=rng.choice(["AJ", "CF", "IB"]), origin=rng.choice(["AAA", "CCC", "DDD"]),
        flight_date=f"2025-0{rng.choice([6, 7])}-0{rng.choice([1, 2])}", arr_delay_minutes=rng.choice([None, "15", "16"]),
        cancelled=rng.choice(["false", "false", "true", None]),
    ) for k in range(90)]
    legs = curate.current_legs(text_rows(spark, rows)).cache()
    counted = [r for r in legs.collect() if not r.cancelled and r.arr_delay_minutes is not None]
    want = {}
    for r in counted:
        peers = [p.arr_delay_minutes > 15 for p in counted if (p.origin, p.flight_date) == (r.origin, r.flight_date) and p.airline_code != r.airline_code]
        if peers:
            sums = want.setdefault((r.airline_code, r.flight_date.year, r.flight_date.month), [0, 0, 0.0])
            for k, x in enumerate((1, r.arr_delay_minutes > 15, sum(peers) / len(peers))):
                sums[k] += x
    got = {tuple(r)[:3]: r for r in reports.airline_vs_peers(legs).collect()}
    assert got.keys() == want.keys()
    for k, (n, late, expected) in want.items():
        assert (got[k].legs, got[k].late) == (n, late) and abs(got[k].expected_late - expected) < 1e-9
        assert got[k].late_ratio is None if expected == 0 else abs(got[k].late_ratio - late / expected) < 1e-9


def test_arrival_delay_is_split_into_inherited_ground_and_en_route(spark):
    airports = spark.createDataFrame([("AAA", 0), ("BBB", 60), ("CCC", 0)], "airport_code string, utc_offset_minutes int")
    hop = lambda number, a, b, dep, arr, dep_delay, arr_delay, **kw: leg(
        flight_number=number, tail_number="N1", origin=a, dest=b, scheduled_dep=f"2025-07-14T{dep}:00", scheduled_arr=f"2025-07-14T{arr}:00",
        dep_delay_minutes=dep_delay, arr_delay_minutes=arr_delay, **kw)
    rows = [
        hop("1", "AAA", "BBB", "06:00", "08:00", "50", "60"),     # nothing before it
        hop("2", "BBB", "AAA", "08:50", "09:00", "45", "30"),     # turns in 50 minutes: 60 - 20 = 40 inherited, 5 on the ground
        hop("3", "AAA", "CCC", "09:20", "10:00", "10", None),     # no arrival delay: left out, and hands nothing on
        hop("4", "CCC", "AAA", "10:30", "11:00", "20", "25"),
        hop("5", "AAA", "CCC", "11:10", "12:00", "15", "-5"),     # 25 carried, but it left only 15 late
        hop("6", "BBB", "AAA", "14:00", "14:30", "30", "30"),     # the aircraft was elsewhere
        hop("7", "AAA", "CCC", "13:40", "15:00", "9", "9", cancelled="true"),
    ]
    got = {r.origin: tuple(r)[2:] for r in rotations.arrival_delay_sources(curate.current_legs(text_rows(spark, rows)), airports).collect()}
    assert got == {"AAA": (2, 15, 50, -10), "BBB": (2, 40, 35, -15), "CCC": (1, 0, 20, 5)}
