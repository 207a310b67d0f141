"""Landing folders of files, loading requests through their gates, and salvaging drifted files.

All files are made up for these tests.
"""

import datetime as dt
import os

import pytest

from legworks import schema as S
from legworks.plans import daily as D
from legworks.plans import salvage as SAL
from legworks.sources import landing as LAND
from legworks.sources import processed as P
from legworks.sources import raw as RAW

HEADER = ",".join(S.FLIGHT_NAMES)
GOOD = ("2025-07-14,AJ,Made Up Air,0101,N1,AAA,Alpha,BBB,Beta,2025-07-14T10:00:00,2025-07-14T10:05:00,5,"
        "2025-07-14T12:00:00,2025-07-14T12:00:00,0,false,,false,2025-07-14T10:15:00,2025-07-14T11:55:00,10,5,100,800,A320,feed_x,2025-07-15T03:00:00Z")


def put(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data if isinstance(data, bytes) else "".join(line + "\n" for line in data).encode())


def landed_bytes(root):
    found = {}
    for folder, _, names in os.walk(root):
        for name in names:
            path = os.path.join(folder, name)
            with open(path, "rb") as fh:
                found[os.path.relpath(path, root)] = (fh.read(), os.stat(path).st_mtime_ns)
    return found


@pytest.fixture()
def sources(scratch):
    """Two batches: one sound but for odd bytes, one with a short header."""
    odd = ("﻿" + HEADER + "\r\n" + GOOD + "\r\n\r\n").encode() + b"\xff\x00 no line end"
    put(f"{scratch}/one/a.csv", odd)
    put(f"{scratch}/one/deep/b c.csv", HEADER.encode())
    put(f"{scratch}/one/notes.txt", b"not a feed")
    put(f"{scratch}/two/c.csv", [HEADER, GOOD])
    put(f"{scratch}/two/d.csv", [HEADER.rsplit(",", 1)[0], GOOD])
    return {f"{scratch}/one": "2025-07-15", f"{scratch}/two": dt.date(2025, 7, 16)}


def report(df):
    return {r.path.split("=")[1]: (r.columns, r.landed, r.length) for r in df.collect()}


def test_batches_land_byte_for_byte_or_not_at_all(spark, scratch, sources):
    raw = f"{scratch}/area"
    put(f"{raw}/raw/flight_delays/ingest_date=2025-07-15/earlier.csv", [HEADER])
    dry = LAND.land_csv_files(spark, sources, raw, dry_run=True)
    assert report(dry) == {k: (v[0], False, None) for k, v in report(dry).items()} and len(landed_bytes(raw)) == 1
    with open(f"{scratch}/one/a.csv", "rb") as fh:
        odd = fh.read()
    expected = {
        "2025-07-15/a.csv": (27, True, len(odd)), "2025-07-15/deep/b c.csv": (27, True, len(HEADER)),
        "2025-07-16/c.csv": (27, False, None), "2025-07-16/d.csv": (26, False, None),
    }
    assert report(LAND.land_csv_files(spark, sources, raw)) == expected
    first = landed_bytes(f"{raw}/raw/flight_delays")
    assert {k: v[0] for k, v in first.items()} == {
        "ingest_date=2025-07-15/a.csv": odd, "ingest_date=2025-07-15/deep/b c.csv": HEADER.encode(),
        "ingest_date=2025-07-15/earlier.csv": f"{HEADER}\n".encode(),
    }
    assert report(LAND.land_csv_files(spark, sources, raw)) == expected
    assert landed_bytes(f"{raw}/raw/flight_delays") == first


def test_a_landing_that_stopped_half_way_is_finished_by_the_next(spark, scratch, sources, monkeypatch):
    raw, published = f"{scratch}/new area", LAND._published

    def stopping(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                if batch["path"][k].as_py().endswith("a.csv"):
                    raise RuntimeError("stopped for the test")
                yield from published(iter([batch.slice(k, 1)]))

    monkeypatch.setattr(LAND, "_published", stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        LAND.land_csv_files(spark, sources, raw)
    monkeypatch.undo()
    seen = landed_bytes(raw)
    assert set(seen) <= {"raw/flight_delays/ingest_date=2025-07-15/deep/b c.csv"} and all(v[0] == HEADER.encode() for v in seen.values())
    put(f"{raw}/raw/flight_delays/ingest_date=2025-07-15/a.csv", b"half a file of another tool")
    assert report(LAND.land_csv_files(spark, sources, raw))["2025-07-15/a.csv"][1]
    with open(f"{scratch}/one/a.csv", "rb") as fh:
        assert landed_bytes(raw)["raw/flight_delays/ingest_date=2025-07-15/a.csv"][0] == fh.read()


def test_a_folder_without_csv_files_lands_nothing(spark, scratch, sources):
    os.makedirs(f"{scratch}/none")
    with pytest.raises(LAND.EmptyBatchError, match="none"):
        LAND.land_csv_files(spark, sources | {f"{scratch}/none": None}, f"{scratch}/area")
    assert not os.path.exists(f"{scratch}/area")


def test_folders_without_a_date_land_under_today(spark, scratch):
    put(f"{scratch}/new/a.csv", [HEADER])
    before = dt.date.today()
    row = LAND.land_csv_files(spark, {f"{scratch}/new": None}, f"{scratch}/area").first()
    assert row.ingest_date in (before, dt.date.today()) and f"ingest_date={row.ingest_date}/" in row.path


def test_every_request_gets_its_own_stages(spark, scratch):
    raw, zone = f"{scratch}/area", f"{scratch}/zone"
    days = {
        15: [HEADER, GOOD, GOOD.replace("AAA", "CCC")],  # sound
        16: [HEADER, GOOD.replace(",800,", ",0,")],  # a distance of zero breaks a rule, but can be read
        17: [HEADER, GOOD.rsplit(",", 1)[0]],  # a field is missing
        18: [HEADER],  # nothing but a header
        19: [HEADER, GOOD.replace(",800,", ",800.0,")],  # keeps the rules, but is no whole number as written
        20: [HEADER, GOOD.replace("2025-07-14,AJ", "2025-07-13,AJ"), GOOD.replace("0101", "0202")],
    }
    for day, lines in days.items():
        put(f"{RAW.day_folder(raw, f'2025-07-{day}')}/f.csv", lines)
    put(f"{RAW.day_folder(raw, '2025-07-21')}/empty.csv", b"")
    asked = [(15, True, "run_date"), (16, True, "run_date"), (16, False, "run_date"), (17, True, "run_date"), (17, False, "run_date"),
             (18, False, "run_date"), (19, True, "run_date"), (20, True, "flight_date"), (21, True, "run_date"), (22, True, "run_date"), (15, False, "run_date")]
    requests = spark.createDataFrame(
        [(k, dt.date(2025, 7, day), dt.datetime(2025, 8, 1, k), validate, by) for k, (day, validate, by) in enumerate(asked)],
        "request_id long, run_date date, requested_ts timestamp, validate boolean, partition_by string")
    found = {}
    for r in D.load_run_report(spark, raw, zone, requests).collect():
        found.setdefault(r.request_id, {})[r.stage] = (r.status, r.detail_count)
    no = ("not_run", None)
    stages = lambda *s: dict(zip(("readiness", "validation", "load", "verify"), [*s, *[no] * (4 - len(s))], strict=True))
    one, skipped = ("passed", 1), ("skipped", None)
    assert found == {
        0: stages(one, ("passed", 0), ("passed", 2), ("passed", 2)),
        1: stages(one, ("failed", 1)),
        2: stages(one, skipped, one, one),
        3: stages(one, ("failed", None)),
        4: stages(one, skipped, ("failed", None)),
        5: stages(one, skipped, ("passed", 0), ("failed", 0)),
        6: stages(one, ("passed", 0), ("failed", None)),
        7: stages(one, ("passed", 0), ("passed", 2), ("passed", 2)),
        8: stages(("failed", 0)),
        9: stages(("failed", 0)),
        10: stages(one, skipped, ("passed", 2), ("passed", 2)),
    }
    counts = {tuple(r[:4]): r.row_count for r in P.partition_counts(spark, zone).collect()}
    assert counts == {(2025, 7, 15, "AAA"): 1, (2025, 7, 15, "CCC"): 1, (2025, 7, 16, "AAA"): 1, (2025, 7, 13, "AAA"): 1, (2025, 7, 14, "AAA"): 1}


def test_gated_load_of_one_day(spark, scratch):
    raw = f"{scratch}/area"
    put(f"{RAW.day_folder(raw, '2025-07-15')}/f.csv", [HEADER, GOOD])
    put(f"{RAW.day_folder(raw, '2025-07-16')}/f.csv", [HEADER, GOOD.replace("AJ,", "aj,")])
    stages = lambda day, validate: [tuple(r)[1:] for r in D.gated_daily_load(spark, raw, f"{scratch}/zone-{day}", day, validate).collect()]
    assert stages("2025-07-15", True) == [("passed", 1), ("passed", 0), ("passed", 1), ("passed", 1)]
    assert stages("2025-07-16", True) == [("passed", 1), ("failed", 1), ("not_run", None), ("not_run", None)]
    assert not os.path.exists(f"{scratch}/zone-2025-07-16")
    assert stages("2025-07-17", True) == [("failed", 0)] + [("not_run", None)] * 3


def test_salvage_places_fields_by_header_name(spark, scratch):
    values = dict(zip(S.FLIGHT_NAMES, GOOD.split(","), strict=True)) | {"airline_name": '"Made ""Up"", Air"'}
    moved = [*reversed(S.FLIGHT_NAMES), "gate"]
    few = ["dest", "origin", "flight_date"]
    files = {
        1: [HEADER, GOOD, GOOD, "", GOOD + ",more"],
        2: ["﻿" + ",".join(f" {n.upper()} " for n in moved) + "\r", ",".join((values | {"gate": "B7"})[n] for n in moved) + "\r", "\r"],
        3: [",".join(few), "bbb,aaa,2025-07-14", "bbb"],
        4: ["origin,flight_date", "AAA,2025-07-14"],
        5: ["origin,dest,dest", "AAA,BBB,CCC"],
        6: ["origin,dest,x,x", '"AAA",BBB,"1,2",3'],
    }
    lines = spark.createDataFrame([(f, k, line) for f, text in files.items() for k, line in enumerate(text, 1)], "file_id long, line_no int, line string")
    landed = spark.createDataFrame([(f, dt.date(2025, 7, 14 + f)) for f in files], "file_id long, ingest_date date")
    zone, apart = f"{scratch}/zone", f"{scratch}/apart"
    assert SAL.salvage_landings(lines, landed, zone, apart) == (5, 4)
    got = {(r.file_id, r.line_no): r for r in SAL.read_salvaged(spark, zone).collect()}
    assert got.keys() == {(1, 2), (1, 3), (2, 2), (3, 2), (6, 2)}
    assert got[2, 2].airline_name == 'Made "Up", Air' and (got[2, 2].day, got[1, 2].day) == (16, 15)
    same = [n for n in S.curated_names() if n not in ("airline_name", "day")]
    assert [got[2, 2][n] for n in same] == [got[1, 2][n] for n in same]
    assert (got[3, 2].route, got[3, 2].flight_number, got[6, 2].route) == ("AAA→BBB", None, "AAA→BBB")
    reasons = {(r.file_id, r.line_no): r.reason for r in spark.read.parquet(apart).collect()}
    assert reasons == {
        (1, 5): "field count differs from header", (3, 3): "field count differs from header",
        (4, 2): "no origin or dest column", (5, 2): "column named twice",
    }


def test_a_later_load_adds_only_its_partitions_to_the_catalogue(spark, scratch):
    from legworks.operators.curate import curate_flights
    from tests.helpers import leg, text_rows

    rows = text_rows(spark, [leg(), leg(origin="O'H"), leg(origin="back\\slash")])
    P.write_processed(curate_flights(rows, "2025-07-15"), f"{scratch}/zone")
    P.register_table(spark, "later_partitions", f"{scratch}/zone")
    written = P.write_recorded(curate_flights(rows, "2025-07-16"), f"{scratch}/zone")
    count = lambda: spark.sql("SELECT day, count(*) FROM later_partitions GROUP BY day ORDER BY day").collect()
    assert [tuple(r) for r in count()] == [(15, 3)]
    P.add_partitions(spark, "later_partitions", written, at_once=2)
    assert [tuple(r) for r in count()] == [(15, 3), (16, 3)]
    spark.sql("DROP TABLE later_partitions")
