"""Lenient parsers for integers, decimals, dates, local times and booleans.

Each parser first checks the whole text against a regular expression
(``\\A`` ... ``\\z``, so a trailing line break cannot slip through as ``$``
would let it) and only then hands it to Spark's ``try_*`` conversion. That
gives exact digit counts, keeps the result independent of ANSI mode, and
rejects inputs Spark's casts would otherwise accept (``1.5d``, ``2024-1-5``).
ISO dates and times are cast, which is many times faster than reading them
by a pattern; only the other layouts need one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from legworks.functions.text import trim_spaces

# Words read as true and as false, after trimming spaces and lower-casing.
TRUE_WORDS: tuple[str, ...] = ("1", "true", "t", "yes", "y")
FALSE_WORDS: tuple[str, ...] = ("0", "false", "f", "no", "n")

# Commas and ASCII white space (space, tab, line feed, vertical tab, form
# feed, carriage return) are dropped from numbers before parsing.
_NUMBER_NOISE = ", \t\n\x0b\f\r"
_PLAIN_INT = r"\A[+-]?\d{1,9}\z"  # needs no cleaning and fits 32 bits
_INT_TEXT = r"\A[+-]?(\d+(\.\d+)?|\.\d+)\z"
_DECIMAL_TEXT = r"(?i)\A[+-]?(\d+(\.\d*)?|\.\d+)(e[+-]?\d+)?\z"
_NAN_TEXT = r"(?i)\Anan\z"
_POS_INF_TEXT = r"(?i)\A\+?inf(inity)?\z"
_NEG_INF_TEXT = r"(?i)\A-inf(inity)?\z"

# Accepted date layouts, tried in this order: the regex that must match the
# whole text, and the Spark pattern that reads it. There is no year 0000.
DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"\A(?!0000)\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd"),
    (r"\A\d{8}\z", "yyyyMMdd"),
    (r"\A\d{2}/\d{2}/\d{4}\z", "MM/dd/yyyy"),
)

# Accepted local date-time layouts, tried in this order.
TIMESTAMP_FORMATS: tuple[tuple[str, str], ...] = (
    (r"\A(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
    (r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"\A\d{2}/\d{2}/\d{4} \d{2}:\d{2}\z", "MM/dd/yyyy HH:mm"),
)

# The documented UTC form of the ingest time.
UTC_TIMESTAMP_FORMAT: tuple[str, str] = (
    r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z", "yyyy-MM-dd'T'HH:mm:ssX",
)


def _strip_number_noise(c: Column) -> Column:
    return F.translate(c, _NUMBER_NOISE, "")


def lenient_int(c: Column) -> Column:
    """32-bit integer from text such as ``"1,234"``, ``" +5 "`` or ``"-12.7"``.

    Commas and ASCII white space are removed; what remains must be an optional
    sign and digits with an optional fraction. The fraction is truncated toward
    zero. Exponents, junk and values outside the 32-bit range give null.
    """
    s = _strip_number_noise(c)
    whole = F.substring_index(s, ".", 1)
    whole = F.when(whole.isin("", "+", "-"), F.lit("0")).otherwise(whole)
    return F.when(c.rlike(_PLAIN_INT), c.try_cast("int")).when(s.rlike(_INT_TEXT), whole.try_cast("int"))


def lenient_double(c: Column) -> Column:
    """Double from text after removing commas and ASCII white space.

    Accepts an optional sign, fraction and exponent, ``NaN`` and signed
    ``Inf``/``Infinity`` in any case; anything else is null.
    """
    s = _strip_number_noise(c)
    return (
        F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))
        .when(s.rlike(_NAN_TEXT), F.lit(float("nan")))
        .when(s.rlike(_POS_INF_TEXT), F.lit(float("inf")))
        .when(s.rlike(_NEG_INF_TEXT), F.lit(float("-inf")))
    )


def _to_date(c: Column, fmt: str) -> Column:
    return c.try_cast("date") if fmt.startswith("yyyy-") else F.try_to_date(c, fmt)


def _first_match(c: Column, formats, convert) -> Column:
    return F.coalesce(*[F.when(c.rlike(rx), convert(c, fmt)) for rx, fmt in formats])


def multi_format_date(c: Column) -> Column:
    """Date for the first of ``yyyy-MM-dd``, ``yyyyMMdd``, ``MM/dd/yyyy`` that fits.

    The digit counts must match exactly and the date must exist, so
    ``2025-02-30`` and ``7/3/2025`` are null.
    """
    return _first_match(c, DATE_FORMATS, _to_date)


def _to_timestamp(c: Column, fmt: str) -> Column:
    return c.try_cast("timestamp") if fmt.startswith("yyyy-") else F.try_to_timestamp(c, F.lit(fmt))


def multi_format_timestamp(c: Column) -> Column:
    """Wall-clock timestamp for the first of the three local layouts that fits.

    A zone suffix, fractional seconds, unpadded fields or a bare date give
    null. Values are read in the session time zone, which should be UTC so
    that wall-clock values are stored unshifted.
    """
    return _first_match(c, TIMESTAMP_FORMATS, _to_timestamp)


def ingest_timestamp(c: Column) -> Column:
    """The local layouts plus ``yyyy-MM-dd'T'HH:mm:ss`` followed by ``Z`` (UTC)."""
    return _first_match(c, TIMESTAMP_FORMATS + (UTC_TIMESTAMP_FORMAT,), _to_timestamp)


def lenient_bool(c: Column) -> Column:
    """Boolean from common yes/no words in any case, after trimming spaces."""
    t = F.lower(trim_spaces(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def iso_date_strict(c: Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` and a real date."""
    rx, fmt = DATE_FORMATS[0]
    return c.rlike(rx) & _to_date(c, fmt).isNotNull()


def iso_local_time_strict(c: Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd'T'HH:mm:ss`` and real, with no zone."""
    rx, fmt = TIMESTAMP_FORMATS[1]
    return c.rlike(rx) & _to_timestamp(c, fmt).isNotNull()


def iso_utc_time_strict(c: Column) -> Column:
    """True when the text is exactly ``yyyy-MM-dd'T'HH:mm:ss`` followed by ``Z``, and real."""
    rx, fmt = UTC_TIMESTAMP_FORMAT
    return c.rlike(rx) & _to_timestamp(c, fmt).isNotNull()
