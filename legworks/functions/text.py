"""Text cleaning: blank and null-like tokens, code case."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no value" once trimmed and lower-cased.
NULL_TOKENS: tuple[str, ...] = ("", "na", "n/a", "null", "none", "nan")
_LONGEST_TOKEN = max(len(t) for t in NULL_TOKENS)


def trim_spaces(c: Column) -> Column:
    """Remove U+0020 spaces at both ends; tabs and no-break spaces stay (Spark's ``trim``)."""
    return F.trim(c)


def null_tokens(c: Column, legal: Iterable[str] = ()) -> Column:
    """Trimmed text, or null when it is blank or a null-like token in any case.

    Case of other values is kept: ``" Paris "`` becomes ``"Paris"``, ``" NA "``
    becomes null and ``"n.a."`` is left alone. Values that equal one of ``legal`` once trimmed are kept.
    """
    t = trim_spaces(c)
    # Every token is at most four bytes, so longer text skips the lower-casing.
    token = (F.octet_length(t) <= F.lit(_LONGEST_TOKEN)) & F.lower(t).isin(*NULL_TOKENS)
    if legal := list(legal):
        token = token & ~t.isin(*legal)
    return F.when(~token, t)


def upper_code(c: Column) -> Column:
    """Upper-case a code with full Unicode case mapping; null stays null."""
    return F.upper(c)


def row_digest(names: Iterable[str]) -> Column:
    """A 128-bit digest of some columns' exact text. Rows share it if they agree in every one, null with null."""
    # JSON keeps the field names, so a null in one column never looks like a null in another.
    return F.unhex(F.md5(F.to_json(F.struct(*names))))
