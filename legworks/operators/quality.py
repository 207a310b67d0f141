"""Data-quality rules for landed flight rows.

Rules run on the raw text, before cleaning, so that what the feed really
sent is judged (a landed ``NA`` is a legal cancellation code here, and a
lower-case airport code is a format failure even though curation would fix
it). Every row rule is a pair of boolean columns per tested value --
*checked* and *failed* -- computed in one projection; any report is then a
single aggregation over them, so the whole suite costs one scan of the rows
plus one shuffle for the key-uniqueness rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legworks import functions as lf
from legworks import schema as S
from legworks.functions.flight import rounded_minutes_between
from legworks.functions.sql import (
    lenient_bool_sql,
    lenient_int_sql,
    multi_format_date_sql,
    multi_format_timestamp_sql,
    null_tokens_sql,
)

ALLOWED_CANCELLATION_CODES: tuple[str, ...] = ("WX", "MX", "ATC", "NA")
AIRLINE_CODE_TEXT = r"\A[A-Z]{2,3}\z"
AIRPORT_CODE_TEXT = r"\A[A-Z]{3}\z"

# Columns that must be at least 0, and the one that must be above 0.
NON_NEGATIVE_NAMES: tuple[str, ...] = ("taxi_out_minutes", "taxi_in_minutes", "air_time_minutes")
POSITIVE_NAMES: tuple[str, ...] = ("distance_miles",)

# Columns whose text form is checked, with the documented form each must have.
TIME_FORMAT_NAMES: tuple[str, ...] = ("flight_date",) + S.LOCAL_TIME_NAMES + ("ingest_ts",)

# (rule name, scheduled column, actual column, recorded delay column)
DELAY_PAIRS: tuple[tuple[str, str, str, str], ...] = (
    ("departure", "scheduled_dep", "dep_time", "dep_delay_minutes"),
    ("arrival", "scheduled_arr", "arr_time", "arr_delay_minutes"),
)


@dataclass(frozen=True)
class Check:
    """One tested value: the rule it belongs to, what it tests, and its two flags."""

    rule: str
    item: str
    checked: Column
    failed: Column


def _col(name: str) -> Column:
    return F.col(name)


def _clean(name: str) -> Column:
    return lf.null_tokens(_col(name))


def _parser(column: S.Column):
    if column.kind == "int":
        return lf.lenient_int
    if column.kind == "date":
        return lf.multi_format_date
    if column.kind == "boolean":
        return lf.lenient_bool
    if column.kind == "timestamp":
        return lf.ingest_timestamp if column.name == "ingest_ts" else lf.multi_format_timestamp
    return None


def schema_checks(present: set[str]) -> list[Check]:
    out = []
    for c in S.FLIGHT_COLUMNS:
        if c.name not in present:
            continue
        v = _clean(c.name)
        parse = _parser(c)
        failed = v.isNotNull() & parse(v).isNull() if parse else F.lit(False)
        out.append(Check("schema", c.name, v.isNotNull(), failed))
    return out


def not_null_checks(present: set[str]) -> list[Check]:
    return [
        Check("not_null", n, F.lit(True), _clean(n).isNull() if n in present else F.lit(True))
        for n in S.REQUIRED_NAMES
    ]


def code_format_checks(present: set[str], cleaned: bool = False) -> list[Check]:
    """Codes must be all A-Z capitals: airline 2 or 3, airports exactly 3.

    ``cleaned`` judges the codes after trimming spaces and upper-casing, as a
    load that repairs case and padding would see them.
    """
    out = []
    for name, rx in (("airline_code", AIRLINE_CODE_TEXT), ("origin", AIRPORT_CODE_TEXT),
                     ("dest", AIRPORT_CODE_TEXT)):
        if name not in present:
            continue
        v = _col(name)
        if cleaned:
            v = F.upper(F.trim(v, F.lit(" ")))
        out.append(Check("code_formats", name, v.isNotNull(), v.isNotNull() & ~v.rlike(rx)))
    return out


def range_checks(present: set[str]) -> list[Check]:
    out = []
    for name in NON_NEGATIVE_NAMES + POSITIVE_NAMES:
        if name not in present:
            continue
        v = lf.lenient_int(_col(name))
        bad = v <= 0 if name in POSITIVE_NAMES else v < 0
        out.append(Check("ranges", name, v.isNotNull(), F.coalesce(bad, F.lit(False))))
    return out


def time_format_checks(present: set[str]) -> list[Check]:
    out = []
    for name in TIME_FORMAT_NAMES:
        if name not in present:
            continue
        v = _clean(name)
        if name == "flight_date":
            ok = lf.iso_date_strict(v)
        elif name == "ingest_ts":
            ok = lf.iso_utc_time_strict(v)
        else:
            ok = lf.iso_local_time_strict(v)
        out.append(Check("time_formats", name, v.isNotNull(), v.isNotNull() & ~ok))
    return out


def delay_checks(present: set[str]) -> list[Check]:
    out = []
    for rule, sched, actual, delay in DELAY_PAIRS:
        if not {sched, actual, delay} <= present:
            continue
        s = lf.multi_format_timestamp(_clean(sched))
        a = lf.multi_format_timestamp(_clean(actual))
        d = lf.lenient_int(_col(delay))
        checked = s.isNotNull() & a.isNotNull() & d.isNotNull()
        failed = checked & (d.cast("long") != rounded_minutes_between(s, a))
        out.append(Check("delay_integrity", rule, checked, F.coalesce(failed, F.lit(False))))
    return out


def cancellation_checks(present: set[str]) -> list[Check]:
    if not {"cancelled", "cancellation_code"} <= present:
        return []
    cancelled = lf.lenient_bool(_col("cancelled"))
    code = F.trim(_col("cancellation_code"), F.lit(" "))
    has_code = code.isNotNull() & (code != F.lit(""))
    failed = (
        (has_code & ~code.isin(*ALLOWED_CANCELLATION_CODES))
        | (cancelled & ~has_code)
        | (~cancelled & has_code)
    )
    return [Check("cancellation", "cancellation_code", cancelled.isNotNull(),
                  cancelled.isNotNull() & F.coalesce(failed, F.lit(False)))]


def diversion_checks(present: set[str]) -> list[Check]:
    if not {"cancelled", "diverted", "arr_time"} <= present:
        return []
    cancelled = F.coalesce(lf.lenient_bool(_col("cancelled")), F.lit(False))
    diverted = F.coalesce(lf.lenient_bool(_col("diverted")), F.lit(False))
    checked = cancelled | diverted
    arr = lf.multi_format_timestamp(_clean("arr_time"))
    return [Check("diversion", "arr_time", checked, checked & arr.isNotNull())]


# Row rules of the suite, in report order, with their severity.
ROW_RULES: tuple[tuple[str, str], ...] = (
    ("schema", "error"),
    ("not_null", "error"),
    ("code_formats", "error"),
    ("ranges", "error"),
    ("time_formats", "error"),
    ("delay_integrity", "error"),
    ("cancellation", "error"),
    ("diversion", "warning"),
)
KEY_RULE = ("primary_key", "error")

_BUILDERS = {
    "schema": schema_checks,
    "not_null": not_null_checks,
    "code_formats": code_format_checks,
    "ranges": range_checks,
    "time_formats": time_format_checks,
    "delay_integrity": delay_checks,
    "cancellation": cancellation_checks,
    "diversion": diversion_checks,
}


def checks_for(df: DataFrame, rule: str) -> list[Check]:
    return _BUILDERS[rule](set(df.columns))


def _any(cols: list[Column]) -> Column:
    if not cols:
        return F.lit(False)
    return F.coalesce(F.greatest(*cols), F.lit(False)) if len(cols) > 1 else F.coalesce(cols[0], F.lit(False))


def _count_true(c: Column) -> Column:
    return F.count_if(F.coalesce(c, F.lit(False)))


def rule_row_flags(checks: list[Check]) -> tuple[Column, Column]:
    """Row-level flags of a rule: tested at least one value, failed at least one test."""
    return _any([c.checked for c in checks]), _any([c.failed for c in checks])


def item_report(df: DataFrame, rule: str, name_column: str = "column_name") -> DataFrame:
    """Per tested item of one rule: ``checked_rows`` and ``failed_rows`` from one aggregation."""
    checks = checks_for(df, rule)
    aggs = []
    for i, c in enumerate(checks):
        aggs += [_count_true(c.checked).alias(f"c{i}"), _count_true(c.failed).alias(f"f{i}")]
    totals = df.agg(*aggs)
    stack = ", ".join(f"'{c.item}', c{i}, f{i}" for i, c in enumerate(checks))
    return totals.selectExpr(
        f"stack({len(checks)}, {stack}) as ({name_column}, checked_rows, failed_rows)"
    )


def check_schema(raw: DataFrame) -> DataFrame:
    """Per schema column: present, rows with a value, and rows whose value does not parse."""
    present = set(raw.columns)
    report = item_report(raw, "schema")
    missing = [c.name for c in S.FLIGHT_COLUMNS if c.name not in present]
    out = report.withColumn("present", F.lit(True))
    if missing:
        absent = raw.sparkSession.createDataFrame(
            [(n, False, 0, 0) for n in missing],
            "column_name string, present boolean, checked_rows bigint, failed_rows bigint",
        )
        out = out.unionByName(absent)
    return out.select("column_name", "present", "checked_rows", "failed_rows")


def check_not_null(raw: DataFrame) -> DataFrame:
    return item_report(raw, "not_null")


def check_code_formats(raw: DataFrame) -> DataFrame:
    return item_report(raw, "code_formats")


def check_ranges(raw: DataFrame) -> DataFrame:
    return item_report(raw, "ranges")


def check_time_formats(raw: DataFrame) -> DataFrame:
    return item_report(raw, "time_formats")


def check_delay_integrity(raw: DataFrame) -> DataFrame:
    return item_report(raw, "delay_integrity", name_column="rule")


def check_cancellation(raw: DataFrame) -> DataFrame:
    return item_report(raw, "cancellation").select("checked_rows", "failed_rows")


def check_diversion(raw: DataFrame) -> DataFrame:
    return (
        item_report(raw, "diversion")
        .select("checked_rows", "failed_rows")
        .withColumn("severity", F.lit("warning"))
    )


def cleaned_key(raw: DataFrame) -> list[Column]:
    """The leg key as curation types it, before the ``UNK`` sentinel."""
    return [
        lf.multi_format_date(_clean("flight_date")).alias("flight_date"),
        F.upper(_clean("origin")).alias("origin"),
        F.upper(_clean("dest")).alias("dest"),
        F.upper(_clean("airline_code")).alias("airline_code"),
        _clean("flight_number").alias("flight_number"),
        lf.multi_format_timestamp(_clean("scheduled_dep")).alias("scheduled_dep"),
    ]


def _keyed(raw: DataFrame) -> DataFrame:
    keyed = raw.select(*cleaned_key(raw), lf.row_digest(S.FLIGHT_NAMES).alias("_version"))
    return keyed.dropna(how="any", subset=list(S.LEG_KEY))


def check_primary_key(raw: DataFrame) -> DataFrame:
    """Keys held by two or more rows, with occurrences and distinct raw versions.

    The rows are read once. They are counted by key and a digest of their raw
    content, then by key alone, each time combined in every task first, so a
    key held by a third of all rows never piles up.
    """
    versions = _keyed(raw).groupBy(*S.LEG_KEY, "_version").agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(*S.LEG_KEY).agg(F.sum("_n").alias("occurrences"), F.count(F.lit(1)).alias("versions")).where("occurrences > 1")


def primary_key_totals(raw: DataFrame) -> DataFrame:
    """One row: rows with a full key (checked) and rows whose key repeats (failed)."""
    per_key = _keyed(raw).groupBy(*S.LEG_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long").alias("failed_rows"),
    )


def suite_report(raw: DataFrame) -> DataFrame:
    """One row per rule of the suite: rule, severity, checked_rows, failed_rows, passed.

    All row rules are folded into a single aggregation over the raw rows; the
    key rule adds one shuffle by key.
    """
    aggs, order = [], []
    for rule, severity in ROW_RULES:
        checked, failed = rule_row_flags(checks_for(raw, rule))
        aggs += [_count_true(checked).alias(f"{rule}__c"), _count_true(failed).alias(f"{rule}__f")]
        order.append((rule, severity))
    totals = raw.agg(*aggs)
    stack = ", ".join(f"'{r}', '{s}', {r}__c, {r}__f" for r, s in order)
    rows = totals.selectExpr(
        f"stack({len(order)}, {stack}) as (rule, severity, checked_rows, failed_rows)"
    )
    key = primary_key_totals(raw).select(
        F.lit(KEY_RULE[0]).alias("rule"), F.lit(KEY_RULE[1]).alias("severity"),
        "checked_rows", "failed_rows",
    )
    return rows.unionByName(key).withColumn("passed", F.col("failed_rows") == 0)


def failing_error_rules(raw: DataFrame, by: str) -> DataFrame:
    """How many error rules of the suite fail within each value of ``by``: rows (by, failing).

    All groups are judged together, each rule in one aggregation that combines in every task.
    """
    rules = [rule for rule, severity in ROW_RULES if severity == "error"]
    failed = raw.groupBy(by).agg(*[F.max(rule_row_flags(checks_for(raw, rule))[1]).alias(rule) for rule in rules])
    per_key = raw.select(by, *[c.alias(f"_{n}") for n, c in zip(S.LEG_KEY, cleaned_key(raw), strict=True)]).dropna(
        how="any", subset=[f"_{n}" for n in S.LEG_KEY]
    ).groupBy(by, *[f"_{n}" for n in S.LEG_KEY]).agg((F.count("*") > 1).alias("_repeats"))
    repeats = per_key.groupBy(by).agg(F.max("_repeats").alias(KEY_RULE[0]))
    return failed.join(repeats, by, "left").select(
        by, sum(F.coalesce(F.col(rule).cast("long"), F.lit(0)) for rule in [*rules, KEY_RULE[0]]).alias("failing")
    )


class GateFailed(RuntimeError):
    """Raised when an error-severity rule fails; carries the collected report rows."""

    def __init__(self, report_rows):
        self.report_rows = report_rows
        failing = [r["rule"] for r in report_rows if r["severity"] == "error" and not r["passed"]]
        super().__init__(f"validation failed for rules: {', '.join(failing)}")


@dataclass
class GateResult:
    report: DataFrame
    passed: bool
    failing_error_rules: int


def validation_gate(raw: DataFrame, enabled: bool = True, *, raise_on_failure: bool = False) -> GateResult | None:
    """Run the rule suite on raw rows and decide whether the load may go on.

    Disabled, it returns ``None`` and never fails. Enabled, it always runs:
    the small report (one row per rule) is collected, failing error rules are
    counted, and with ``raise_on_failure`` a failure raises
    :class:`GateFailed`.
    """
    if not enabled:
        return None
    spark = raw.sparkSession
    rows = suite_report(raw).collect()
    failing = sum(1 for r in rows if r["severity"] == "error" and not r["passed"])
    if failing and raise_on_failure:
        raise GateFailed(rows)
    report = spark.createDataFrame(
        rows,
        T.StructType([
            T.StructField("rule", T.StringType()),
            T.StructField("severity", T.StringType()),
            T.StructField("checked_rows", T.LongType()),
            T.StructField("failed_rows", T.LongType()),
            T.StructField("passed", T.BooleanType()),
        ]),
    )
    return GateResult(report.withColumn("gate_passed", F.lit(failing == 0)), failing == 0, failing)


# Per-row rules used to quarantine rows and to track failures per delivery.
QUARANTINE_RULES: tuple[str, ...] = (
    "not_null", "parse", "ranges", "delay_integrity", "cancellation", "code_formats",
)


def row_failures(raw: DataFrame, cleaned_codes: bool) -> dict[str, Column]:
    """Per-row failure flag of each error rule (``parse`` is the schema rule)."""
    present = set(raw.columns)
    flags = {
        "not_null": rule_row_flags(not_null_checks(present))[1],
        "parse": rule_row_flags(schema_checks(present))[1],
        "ranges": rule_row_flags(range_checks(present))[1],
        "delay_integrity": rule_row_flags(delay_checks(present))[1],
        "cancellation": rule_row_flags(cancellation_checks(present))[1],
        "code_formats": rule_row_flags(code_format_checks(present, cleaned=cleaned_codes))[1],
    }
    return flags


def with_reasons(raw: DataFrame) -> DataFrame:
    """Adds ``reasons``: the sorted names of the error rules the row breaks (empty if none)."""
    flags = row_failures(raw, cleaned_codes=True)
    names = sorted(flags)
    # Functions that take a lambda run uncompiled, and so would every rule inside them.
    reasons = F.array_except(F.array(*[F.when(flags[n], F.lit(n)) for n in names]), F.array(F.lit(None).cast("string")))
    return raw.withColumn("reasons", reasons)


def quality_trend(raw: DataFrame, by: list[str]) -> DataFrame:
    """Rows and per-rule failed-row counts per group, from one aggregation."""
    present = set(raw.columns)
    flags = row_failures(raw, cleaned_codes=False)
    diversion = rule_row_flags(diversion_checks(present))[1]
    return raw.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_true(flags["not_null"]).alias("not_null_failed"),
        _count_true(flags["parse"]).alias("parse_failed"),
        _count_true(flags["code_formats"]).alias("code_format_failed"),
        _count_true(flags["ranges"]).alias("range_failed"),
        _count_true(flags["delay_integrity"]).alias("delay_integrity_failed"),
        _count_true(flags["cancellation"]).alias("cancellation_failed"),
        _count_true(diversion).alias("diversion_warned"),
    )


# Missing required values per column, in SQL.
CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, CAST(count(*) AS BIGINT) AS checked_rows, "
    f"CAST(count_if({null_tokens_sql(n)} IS NULL) AS BIGINT) AS failed_rows FROM flight_rows"
    for n in S.REQUIRED_NAMES
)

# Code formats on the landed text, in SQL.
CHECK_CODE_FORMATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, CAST(count({n}) AS BIGINT) AS checked_rows, "
    f"CAST(count_if({n} IS NOT NULL AND NOT regexp_full_match({n}, '{rx}')) AS BIGINT) AS failed_rows "
    "FROM flight_rows"
    for n, rx in (("airline_code", "[A-Z]{2,3}"), ("origin", "[A-Z]{3}"), ("dest", "[A-Z]{3}"))
)

# Range rules on leniently read integers, in SQL.
CHECK_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, CAST(count({lenient_int_sql(n)}) AS BIGINT) AS checked_rows, "
    f"CAST(count_if({lenient_int_sql(n)} {'<= 0' if n in POSITIVE_NAMES else '< 0'}) AS BIGINT) AS failed_rows "
    "FROM flight_rows"
    for n in NON_NEGATIVE_NAMES + POSITIVE_NAMES
)

# Cancellation codes against the cancelled flag, in SQL.
CHECK_CANCELLATION_SQL = f"""
WITH r AS (
  SELECT {lenient_bool_sql('cancelled')} AS c, trim(cancellation_code, ' ') AS code FROM flight_rows
), f AS (
  SELECT c, code IS NOT NULL AND code <> '' AS has_code, code FROM r
)
SELECT CAST(count(c) AS BIGINT) AS checked_rows,
       CAST(count_if(c IS NOT NULL AND (
         (has_code AND code NOT IN ({", ".join(f"'{x}'" for x in ALLOWED_CANCELLATION_CODES)}))
         OR (c AND NOT has_code) OR (NOT c AND has_code))) AS BIGINT) AS failed_rows
FROM f
"""

# Cancelled or diverted legs that still carry an arrival time, in SQL.
CHECK_DIVERSION_SQL = f"""
WITH r AS (
  SELECT coalesce({lenient_bool_sql('cancelled')}, false) OR coalesce({lenient_bool_sql('diverted')}, false) AS flagged,
         {multi_format_timestamp_sql(null_tokens_sql('arr_time'))} AS arr
  FROM flight_rows
)
SELECT CAST(count_if(flagged) AS BIGINT) AS checked_rows,
       CAST(count_if(flagged AND arr IS NOT NULL) AS BIGINT) AS failed_rows,
       'warning' AS severity
FROM r
"""


def _time_form_sql(name: str) -> str:
    v = null_tokens_sql(name)
    if name == "flight_date":
        rx, fmt = "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"
    elif name == "ingest_ts":
        rx, fmt = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z", "%Y-%m-%dT%H:%M:%SZ"
    else:
        rx, fmt = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"
    ok = f"(regexp_full_match({v}, '{rx}') AND try_strptime({v}, '{fmt}') IS NOT NULL)"
    return (
        f"SELECT '{name}' AS column_name, CAST(count({v}) AS BIGINT) AS checked_rows, "
        f"CAST(count_if({v} IS NOT NULL AND NOT {ok}) AS BIGINT) AS failed_rows FROM flight_rows"
    )


# Documented text forms of dates and times, in SQL.
CHECK_TIME_FORMATS_SQL = "\nUNION ALL\n".join(_time_form_sql(n) for n in TIME_FORMAT_NAMES)


def _delay_sql(rule: str, sched: str, actual: str, delay: str) -> str:
    s = multi_format_timestamp_sql(null_tokens_sql(sched))
    a = multi_format_timestamp_sql(null_tokens_sql(actual))
    d = lenient_int_sql(delay)
    checked = f"({s} IS NOT NULL AND {a} IS NOT NULL AND {d} IS NOT NULL)"
    expected = f"round((epoch({a}) - epoch({s})) / 60.0)"
    return (
        f"SELECT '{rule}' AS rule, CAST(count_if({checked}) AS BIGINT) AS checked_rows, "
        f"CAST(count_if({checked} AND {d} <> {expected}) AS BIGINT) AS failed_rows FROM flight_rows"
    )


# Recorded delays against rounded time differences, in SQL.
CHECK_DELAY_INTEGRITY_SQL = "\nUNION ALL\n".join(_delay_sql(*p) for p in DELAY_PAIRS)


def _parse_sql(column: S.Column, v: str) -> str | None:
    if column.kind == "int":
        return lenient_int_sql(v)
    if column.kind == "date":
        return multi_format_date_sql(v)
    if column.kind == "boolean":
        return lenient_bool_sql(v)
    if column.kind == "timestamp":
        local = multi_format_timestamp_sql(v)
        if column.name != "ingest_ts":
            return local
        utc = (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
               f"THEN try_strptime({v}, '%Y-%m-%dT%H:%M:%SZ') END")
        return f"coalesce({local}, {utc})"
    return None


def _schema_sql(column: S.Column) -> str:
    v = null_tokens_sql(column.name)
    parsed = _parse_sql(column, v)
    failed = f"count_if({v} IS NOT NULL AND {parsed} IS NULL)" if parsed else "0"
    return (
        f"SELECT '{column.name}' AS column_name, true AS present, CAST(count({v}) AS BIGINT) AS checked_rows, "
        f"CAST({failed} AS BIGINT) AS failed_rows FROM flight_rows"
    )


# Declared types of every column, in SQL.
CHECK_SCHEMA_SQL = "\nUNION ALL\n".join(_schema_sql(c) for c in S.FLIGHT_COLUMNS)
