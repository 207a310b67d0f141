"""Restated figures, features without hindsight, connections and repaired codes, against plain Python.

All rows are made up for the tests.
"""

import random
from datetime import date, datetime, timedelta

from legworks.operators import history, repair
from legworks.operators.curate import clean_flights
from legworks.operators.projection import normalize_strings
from legworks.plans.daily import keyed_legs
from tests.helpers import leg, text_rows

START = date(2025, 7, 1)


def _landings(spark):
    """Legs of a few days and routes, most of them landed several times with other figures."""
    rng = random.Random(4)
    rows = []
    for number in range(60):
        day = START + timedelta(rng.randrange(9))
        key = {
            "flight_date": str(day), "origin": rng.choice("AB") * 3, "dest": rng.choice("CD") * 3, "airline_code": rng.choice(["AJ", "CF"]),
            "flight_number": str(number), "scheduled_dep": f"{day}T{rng.choice(['08', '09'])}:{rng.choice(['00', '30'])}:00",
        }
        for landing in sorted(rng.sample(range(1, 12), rng.randrange(1, 4))):
            rows += [leg(
                **key, ingest_date=str(day + timedelta(landing)), file_id=number * 20 + landing,
                arr_delay_minutes=rng.choice([None, "0", "15", "16", "40"]), cancelled=rng.choice(["true", "false", None]),
            )] * rng.choice([1, 1, 2])
    rows.append(leg(flight_number=None))
    return keyed_legs(text_rows(spark, rows)).cache()


def _known(rows, by):
    """The last version of each leg among those landed by a date."""
    key = lambda r: (r.flight_date, r.origin, r.dest, r.airline_code, r.flight_number, r.scheduled_dep)
    return {key(r): r for r in sorted((r for r in rows if r.ingest_date <= by), key=lambda r: (r.ingest_date, r.file_id))}


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def test_restatements_equal_figures_recomputed_for_every_landing(spark):
    keyed = _landings(spark)
    rows, want = keyed.collect(), set()
    for day, landed in {(r.flight_date, r.ingest_date) for r in rows}:
        own = [r for r in rows if r.flight_date == day]
        now, before = _known(own, landed), _known(own, landed - timedelta(1))
        want.add((
            day, landed, len(now), sum(bool(r.cancelled) for r in now.values()),
            sum((r.arr_delay_minutes or 0) > 15 for r in now.values()), _mean([r.arr_delay_minutes for r in now.values()]),
            len(now.keys() - before.keys()), sum(now[k].arr_delay_minutes != before[k].arr_delay_minutes for k in before),
        ))
    got = [tuple(r) for r in history.delay_restatements(keyed).collect()]
    assert len(got) == len(want) and set(got) == want


def test_features_use_only_what_had_landed_by_the_flight_date(spark):
    keyed = _landings(spark)
    rows = keyed.collect()
    current = _known(rows, date(2026, 1, 1))
    want = set()
    for key, r in current.items():
        past = [x for x in _known(rows, r.flight_date).values() if 1 <= (r.flight_date - x.flight_date).days <= 7 and x.origin == r.origin]
        route = [x for x in past if x.dest == r.dest]
        hour = r.scheduled_dep.replace(minute=0)
        want.add((
            *key, len(route), _mean([x.arr_delay_minutes for x in route]),
            _mean([x.arr_delay_minutes for x in past if x.airline_code == r.airline_code]), _mean([int(bool(x.cancelled)) for x in past]),
            sum(x.origin == r.origin and x.scheduled_dep.replace(minute=0) == hour for x in current.values()),
        ))
    got = [tuple(r) for r in history.pre_departure_features(keyed).collect()]
    assert len(got) == len(want) and set(got) == want


def test_codes_are_repaired_from_unambiguous_names_only(spark):
    airports = spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Twin"), ("DDD", "Twin")], "airport_code string, city string")
    carriers = spark.createDataFrame([("AJ", "Made Up Air")], "airline_code string, airline_name string")
    rows = [
        leg(flight_number="1", origin=None, origin_city=" ALPHA "),
        leg(flight_number="2", origin="ZZZ", origin_city="Twin", dest=None, dest_city=None),
        leg(flight_number="3", origin="AAA", origin_city="Beta", airline_code="X9"),
        leg(flight_number="4"),
    ]
    out = repair.repair_codes(clean_flights(text_rows(spark, rows)), airports, carriers)
    assert {r.flight_number: (r.origin, r.dest, r.airline_code, r.unknown, r.repaired) for r in out.collect()} == {
        "1": ("AAA", "BBB", "AJ", ["origin"], ["origin"]),
        "2": ("ZZZ", None, "AJ", ["dest", "origin"], []),
        "3": ("AAA", "BBB", "AJ", ["airline_code"], ["airline_code"]),
        "4": ("AAA", "BBB", "AJ", [], []),
    }


def test_legal_codes_survive_cleaning_in_their_column_only(spark):
    rows = [leg(flight_number=str(k), cancellation_code=c, origin="NA") for k, c in enumerate([" NA ", "na", "n/a", "WX"])]
    once = normalize_strings(text_rows(spark, rows), {"cancellation_code": ["NA"]})
    for out in (once, normalize_strings(once, {"cancellation_code": ["NA"]})):
        assert [(r.cancellation_code, r.origin) for r in out.orderBy("flight_number").collect()] == [
            ("NA", None), (None, None), (None, None), ("WX", None)]
