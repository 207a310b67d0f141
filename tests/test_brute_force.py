"""Reports checked against plain Python over the smallest landing tables."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from legworks import jobs
from legworks import schema as S


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _flight_rows(folder):
    table = pq.read_table(os.path.join(folder, "flight_rows.parquet")).to_pylist()
    return [(r["file_id"], tuple(r[n] for n in S.FLIGHT_NAMES)) for r in table]


def test_duplicate_landing_report(spark, small):
    rows = _flight_rows(small)
    per_file = defaultdict(list)
    for fid, content in rows:
        per_file[fid].append(content)
    files_of = defaultdict(set)
    for fid, content in rows:
        files_of[content].add(fid)
    sets = {fid: frozenset(c) for fid, c in per_file.items()}
    want = {}
    for fid, contents in per_file.items():
        copies = sorted(o for o in per_file if o != fid and sets[o] == sets[fid])
        want[fid] = (
            len(contents),
            len(contents) - len(set(contents)),
            sum(1 for c in contents if len(files_of[c]) > 1),
            copies[0] if copies else None,
        )
    got = {r.file_id: (r.rows, r.repeated_within, r.shared_rows, r.copy_of)
           for r in jobs.duplicate_landing_report(spark, small).collect()}
    assert got == want


def test_source_file_profile_counts(spark, small):
    rows = _flight_rows(small)
    counts = Counter(fid for fid, _ in rows)
    distinct = Counter(fid for fid, _ in set(rows))
    got = {r.file_id: (r.rows, r.distinct_rows) for r in jobs.source_file_profile(spark, small).collect()}
    assert got == {fid: (counts[fid], distinct[fid]) for fid in counts}


def test_curated_bucket_totals_match_rows(spark, small):
    buckets = jobs.route_bucket_counts(spark, small).groupBy().sum("flights").collect()[0][0]
    day = [r for r in pq.read_table(os.path.join(small, "flight_rows.parquet")).to_pylist()
           if str(r["ingest_date"]) == jobs.DEFAULT_LANDING_DATE]
    assert buckets == len(day)
