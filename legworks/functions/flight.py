"""Derived flight values: route text, delay bucket, rounded minutes, distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_SEPARATOR = "→"  # the arrow between origin and destination codes

# Bucket labels, in order of increasing delay.
DELAY_BUCKETS: tuple[str, ...] = ("on_time", "0-15", "16-60", "60+")

EARTH_RADIUS_MILES = 3958.8


def route(origin: Column, dest: Column) -> Column:
    """``ORIGIN→DEST`` over the non-null codes; one code alone, or ``''`` for none."""
    return F.concat_ws(ROUTE_SEPARATOR, origin, dest)


def delay_bucket(arr_delay_minutes: Column) -> Column:
    """Bin an arrival delay in whole minutes.

    Null or at most 0 is ``on_time`` -- so cancelled legs, which have no
    arrival delay, count as on time -- 1 to 15 is ``0-15``, 16 to 60 is
    ``16-60`` and anything above is ``60+``.
    """
    d = F.coalesce(arr_delay_minutes, F.lit(0))
    return (
        F.when(d <= 0, F.lit(DELAY_BUCKETS[0]))
        .when(d <= 15, F.lit(DELAY_BUCKETS[1]))
        .when(d <= 60, F.lit(DELAY_BUCKETS[2]))
        .otherwise(F.lit(DELAY_BUCKETS[3]))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, independent of the session zone."""
    return F.unix_micros(end) / F.lit(1_000_000) - F.unix_micros(start) / F.lit(1_000_000)


def rounded_minutes_between(start: Column, end: Column) -> Column:
    """``(end - start)`` in minutes, rounded to the nearest integer, halves away from zero."""
    return F.round(seconds_between(start, end) / F.lit(60.0), 0).cast("long")


def whole_minutes_between(start: Column, end: Column) -> Column:
    """``(end - start)`` in whole minutes, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return (micros / F.lit(60_000_000)).cast("int")


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
