"""Column expressions for cleaning and typing landed flight text.

Every function takes and returns a Spark ``Column`` built from built-in
expressions only, so whole tables are cleaned inside whole-stage code
generation with no Python in the data path. All parsers return null for bad
input and never raise, whatever the session's ANSI setting.
"""

from legworks.functions.text import NULL_TOKENS, null_tokens, row_digest, upper_code
from legworks.functions.parse import (
    FALSE_WORDS,
    TRUE_WORDS,
    lenient_bool,
    lenient_double,
    lenient_int,
    multi_format_date,
    multi_format_timestamp,
    iso_date_strict,
    iso_local_time_strict,
    iso_utc_time_strict,
    ingest_timestamp,
)
from legworks.functions.flight import (
    DELAY_BUCKETS,
    ROUTE_SEPARATOR,
    delay_bucket,
    haversine_miles,
    route,
    rounded_minutes_between,
)

__all__ = [
    "NULL_TOKENS", "null_tokens", "row_digest", "upper_code",
    "TRUE_WORDS", "FALSE_WORDS", "lenient_bool", "lenient_double", "lenient_int",
    "multi_format_date", "multi_format_timestamp", "ingest_timestamp",
    "iso_date_strict", "iso_local_time_strict", "iso_utc_time_strict",
    "DELAY_BUCKETS", "ROUTE_SEPARATOR", "delay_bucket", "haversine_miles", "route",
    "rounded_minutes_between",
]
