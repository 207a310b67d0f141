"""Row-preserving steps of the flight transform.

Each step maps a DataFrame to a DataFrame with one row out per row in and
builds a single projection (``withColumns``) from the input schema, so a
chain of steps collapses into one Catalyst ``Project`` and plans no shuffle.
Column checks look at ``df.columns`` only and never launch a job.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legworks import functions as lf
from legworks import schema as S


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns a step needs."""


class UnexpectedColumnsError(ValueError):
    """Raised when a table carries columns outside its declared schema."""


def require_columns(df: DataFrame, names: Iterable[str] = S.TRANSFORM_INPUT_NAMES) -> DataFrame:
    """Fail, naming them, when any of ``names`` is absent; otherwise return ``df``.

    Names match exactly and case-sensitively. Only the analysed schema is
    consulted, so no rows are read.
    """
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise MissingColumnsError(f"missing required columns: {', '.join(missing)}")
    return df


def column_presence(df: DataFrame, names: Iterable[str] = S.TRANSFORM_INPUT_NAMES) -> DataFrame:
    """One row per required name with ``present`` true, after :func:`require_columns`."""
    names = list(names)
    require_columns(df, names)
    spark = df.sparkSession
    return spark.createDataFrame(
        [(n, True) for n in names], "column_name string, present boolean"
    )


def canonical_projection(
    df: DataFrame,
    allowed_extra: Iterable[str] = S.LANDING_NAMES,
    names: Iterable[str] = S.FLIGHT_NAMES,
) -> DataFrame:
    """Exactly the declared columns in declared order.

    Extra columns are checked before projecting, so a column outside the
    schema (and not in ``allowed_extra``) fails the job instead of being
    dropped silently; a missing schema column fails too.
    """
    names = list(names)
    allowed = set(names) | set(allowed_extra)
    extra = [c for c in df.columns if c not in allowed]
    if extra:
        raise UnexpectedColumnsError(f"columns outside the schema: {', '.join(extra)}")
    require_columns(df, names)
    return df.select(*names)


def normalize_strings(df: DataFrame, legal: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    """Apply :func:`legworks.functions.null_tokens` to every string column, found by type.

    ``legal`` names, per column, null-like words that are values there.
    """
    targets = {
        f.name: lf.null_tokens(F.col(f.name), (legal or {}).get(f.name, ()))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(targets) if targets else df


def uppercase_codes(df: DataFrame, names: Iterable[str] = S.CODE_NAMES) -> DataFrame:
    """Upper-case the airport and airline code columns that exist; absent ones are skipped."""
    targets = {n: lf.upper_code(F.col(n)) for n in names if n in df.columns}
    return df.withColumns(targets) if targets else df


def _cast_for(name: str, kind: str, field_type: T.DataType) -> Column | None:
    target = S.spark_type(kind)
    if field_type == target:
        return None
    c = F.col(name)
    if not isinstance(field_type, T.StringType):
        return c.try_cast(target)
    if kind == "int":
        return lf.lenient_int(c)
    if kind == "date":
        return lf.multi_format_date(c)
    if kind == "boolean":
        return lf.lenient_bool(c)
    if kind == "timestamp":
        return lf.ingest_timestamp(c) if name == "ingest_ts" else lf.multi_format_timestamp(c)
    return None


def apply_cast_plan(df: DataFrame, columns: Iterable[S.Column] = S.FLIGHT_COLUMNS) -> DataFrame:
    """Type text columns by their declared types with the lenient parsers.

    Absent columns are skipped and columns already of their target type are
    left untouched, so typed input (a strict CSV read) costs nothing. Bad
    values become null; the step never fails on data.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    targets = {}
    for col in columns:
        if col.kind == "string" or col.name not in fields:
            continue
        expr = _cast_for(col.name, col.kind, fields[col.name])
        if expr is not None:
            targets[col.name] = expr
    return df.withColumns(targets) if targets else df


def derive_route(df: DataFrame) -> DataFrame:
    """Add ``route`` from the cleaned codes, before any origin sentinel."""
    return df.withColumn("route", lf.route(F.col("origin"), F.col("dest")))


def add_delay_bucket(df: DataFrame, delay_column: str = "arr_delay_minutes") -> DataFrame:
    """Add ``delay_bucket``; every row is ``on_time`` when the delay column is absent."""
    delay = F.col(delay_column) if delay_column in df.columns else F.lit(None).cast("int")
    return df.withColumn("delay_bucket", lf.delay_bucket(delay))


def parse_run_date(run_date: str | _dt.date) -> _dt.date:
    """The run date as a calendar date; malformed or impossible text raises ``ValueError``."""
    if isinstance(run_date, _dt.date):
        return run_date
    try:
        return _dt.datetime.strptime(run_date, "%Y-%m-%d").date()
    except (TypeError, ValueError) as exc:
        raise ValueError(f"run date must be a real yyyy-MM-dd date, got {run_date!r}") from exc


def run_date_partitions(df: DataFrame, run_date: str | _dt.date) -> DataFrame:
    """Add int ``year``, ``month``, ``day`` of the run date to every row.

    The date is checked in Python before any plan is built, so a bad run date
    fails without reading rows. The values fold into constants in the plan.
    """
    d = parse_run_date(run_date)
    return df.withColumns({
        "year": F.lit(d.year).cast("int"),
        "month": F.lit(d.month).cast("int"),
        "day": F.lit(d.day).cast("int"),
    })


def flight_date_partitions(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` from each row's own ``flight_date`` (null stays null)."""
    fd = F.col("flight_date")
    if not isinstance(df.schema["flight_date"].dataType, T.DateType):
        fd = lf.multi_format_date(lf.null_tokens(fd))
    return df.withColumns({
        "flight_date": fd,
        "year": F.year(fd),
        "month": F.month(fd),
        "day": F.dayofmonth(fd),
    })


def landing_date_partitions(df: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` of the date that each row's file landed on, its ``ingest_date``."""
    return df.withColumns({"year": F.year("ingest_date"), "month": F.month("ingest_date"), "day": F.dayofmonth("ingest_date")})


UNKNOWN_ORIGIN = "UNK"  # stands for a missing origin in the partition key


def origin_sentinel(df: DataFrame) -> DataFrame:
    """Replace a null ``origin`` by ``UNK`` so the partition key is never null."""
    return df.withColumn("origin", F.coalesce(F.col("origin"), F.lit(UNKNOWN_ORIGIN)))


def default_ingest_ts(df: DataFrame, load_ts: str | _dt.datetime) -> DataFrame:
    """Fill a missing or unreadable ``ingest_ts`` with the given load time (UTC).

    ``filled`` tells which rows took the load time. The time is a parameter,
    not the clock, so results repeat.
    """
    if isinstance(load_ts, str):
        load_ts = _dt.datetime.fromisoformat(load_ts)
    ts = F.col("ingest_ts")
    if isinstance(df.schema["ingest_ts"].dataType, T.StringType):
        ts = lf.ingest_timestamp(lf.null_tokens(ts))
    fill = F.to_timestamp(F.lit(load_ts.strftime("%Y-%m-%dT%H:%M:%SZ")), "yyyy-MM-dd'T'HH:mm:ssX")
    return df.withColumns({"filled": ts.isNull(), "ingest_ts": F.coalesce(ts, fill)})
