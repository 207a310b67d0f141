"""The flight transform and the current version of each leg.

``curate_flights`` is the daily job's transform: 27 landed columns in (text
or typed), 32 out, one row per row, no shuffle. ``current_legs`` keeps the
latest landed version of each leg key, the table every analytical report
starts from.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legworks import schema as S
from legworks.operators.projection import (
    add_delay_bucket,
    apply_cast_plan,
    derive_route,
    flight_date_partitions,
    landing_date_partitions,
    normalize_strings,
    origin_sentinel,
    require_columns,
    run_date_partitions,
    uppercase_codes,
)


def clean_flights(df: DataFrame) -> DataFrame:
    """Normalise text, upper-case codes and type every declared column."""
    require_columns(df, S.TRANSFORM_INPUT_NAMES)
    return df.transform(normalize_strings).transform(uppercase_codes).transform(apply_cast_plan)


def _ordered(df: DataFrame) -> DataFrame:
    lead = [c for c in S.LANDING_NAMES if c in df.columns]
    body = [c for c in S.FLIGHT_NAMES if c in df.columns]
    known = set(lead) | set(body) | set(S.DERIVED_NAMES)
    others = [c for c in df.columns if c not in known]
    return df.select(*lead, *body, *others, *S.DERIVED_NAMES)


def curate_flights(
    df: DataFrame,
    run_date: str | _dt.date | None,
    *,
    partition_by: str = "run_date",
    sentinel: bool = True,
) -> DataFrame:
    """Turn landed flight rows into typed, cleaned legs with derived columns.

    Steps, in order: clean text, upper-case codes, type columns, derive
    ``route`` (before the sentinel, so a leg with no origin has route
    ``DEST``), bin the arrival delay, add ``year/month/day`` and finally turn
    a null origin into ``UNK``. ``partition_by="flight_date"`` takes the
    partition columns from each leg's own date instead of the run date, and
    ``"ingest_date"`` takes them from the date its file landed on.
    Unknown columns pass through, cleaned if they are text.
    """
    out = clean_flights(df).transform(derive_route).transform(add_delay_bucket)
    if partition_by == "run_date":
        out = run_date_partitions(out, run_date)
    elif partition_by == "flight_date":
        out = flight_date_partitions(out)
    elif partition_by == "ingest_date":
        out = landing_date_partitions(out)
    else:
        raise ValueError(f"partition_by must be 'run_date', 'flight_date' or 'ingest_date', not {partition_by!r}")
    if sentinel:
        out = origin_sentinel(out)
    require_columns(out, S.OUTPUT_CONTRACT_NAMES)
    return _ordered(out)


def latest_version_order():
    """Ordering that puts the newest landed version of a leg first."""
    return [
        F.col("ingest_date").desc_nulls_last(),
        F.col("ingest_ts").desc_nulls_last(),
        F.col("file_id").desc_nulls_last(),
    ]


def keep_latest(df: DataFrame, key=S.LEG_KEY) -> DataFrame:
    """One row per key: the greatest ingest_date, then ingest_ts (null lowest), then file_id.

    Written as ``row_number() = 1`` over the key so Spark plans a partial
    per-key limit before the shuffle (window group limit) and one sort-based
    window after it; the key spreads legs evenly, as no leg has more than a
    handful of versions.
    """
    w = Window.partitionBy(*key).orderBy(*latest_version_order())
    return (
        df.withColumn("_version_rank", F.row_number().over(w))
        .where(F.col("_version_rank") == 1)
        .drop("_version_rank")
    )


def current_legs(flight_rows: DataFrame, run_date: str | _dt.date = "2025-09-01") -> DataFrame:
    """The current version of every leg from curated landings.

    Rows whose key has a null part -- origin judged before the ``UNK``
    sentinel -- are dropped, then :func:`keep_latest` picks the newest
    version per key. Columns are those of :func:`curate_flights`.
    """
    curated = curate_flights(flight_rows, run_date, sentinel=False)
    keyed = curated.dropna(how="any", subset=list(S.LEG_KEY))
    return keep_latest(keyed).transform(origin_sentinel)
