"""The cleaning functions written as portable SQL expressions over a text column.

They state the same rules as the Spark column functions in plain SQL (as
DuckDB reads it), so reports can be cross-checked by an independent engine.
"""

from __future__ import annotations

from legworks.functions.text import NULL_TOKENS


def null_tokens_sql(col: str) -> str:
    tokens = ", ".join(f"'{t}'" for t in NULL_TOKENS)
    return f"(CASE WHEN lower(trim({col}, ' ')) IN ({tokens}) THEN NULL ELSE trim({col}, ' ') END)"


_NUMBER_NOISE_SQL = "'[,\\s\\x0B]'"


def lenient_int_sql(col: str) -> str:
    s = f"regexp_replace({col}, {_NUMBER_NOISE_SQL}, '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)') "
        f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]*)', 1) || "
        f"CASE WHEN regexp_extract({s}, '^[+-]?([0-9]*)', 1) = '' THEN '0' ELSE '' END AS INTEGER) END)"
    )


def lenient_double_sql(col: str) -> str:
    s = f"regexp_replace({col}, {_NUMBER_NOISE_SQL}, '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({s}, '(?i)[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)(e[+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS DOUBLE) "
        f"WHEN regexp_full_match({s}, '(?i)nan') THEN CAST('NaN' AS DOUBLE) "
        f"WHEN regexp_full_match({s}, '(?i)[+]?inf(inity)?') THEN CAST('Infinity' AS DOUBLE) "
        f"WHEN regexp_full_match({s}, '(?i)-inf(inity)?') THEN CAST('-Infinity' AS DOUBLE) END)"
    )


def multi_format_date_sql(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{8}}') THEN TRY_CAST(try_strptime({col}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN TRY_CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) END)"
    )


def multi_format_timestamp_sql(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%m/%d/%Y %H:%M') END)"
    )


def lenient_bool_sql(col: str) -> str:
    t = f"lower(trim({col}, ' '))"
    return (
        f"(CASE WHEN {t} IN ('1', 'true', 't', 'yes', 'y') THEN true "
        f"WHEN {t} IN ('0', 'false', 'f', 'no', 'n') THEN false END)"
    )


def delay_bucket_sql(delay: str) -> str:
    d = f"coalesce({delay}, 0)"
    return (
        f"(CASE WHEN {d} <= 0 THEN 'on_time' WHEN {d} <= 15 THEN '0-15' "
        f"WHEN {d} <= 60 THEN '16-60' ELSE '60+' END)"
    )
