"""Analytical reports over curated legs.

All are grouped aggregations that Spark runs as partial (map-side) plus
final hash aggregation, so the shuffle carries one partial row per group and
task however skewed the airports and carriers are. How reference lists are
joined is left to Spark, which broadcasts those below its size threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legworks import functions as lf
from legworks.functions.sql import (
    delay_bucket_sql,
    lenient_bool_sql,
    lenient_int_sql,
    multi_format_date_sql,
    multi_format_timestamp_sql,
    null_tokens_sql,
)

def _not_cancelled() -> F.Column:
    return F.coalesce(F.col("cancelled"), F.lit(False)) == F.lit(False)


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def route_bucket_counts(curated: DataFrame) -> DataFrame:
    """Flights per route and delay bucket."""
    return curated.groupBy("route", "delay_bucket").agg(F.count(F.lit(1)).alias("flights"))


def carrier_on_time_daily(legs: DataFrame) -> DataFrame:
    """Flights, cancellations, diversions, bucket counts and mean arrival delay per airline and day."""
    b = F.col("delay_bucket")
    return legs.groupBy("airline_code", "flight_date").agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("cancelled")).alias("cancelled"),
        _count_if(F.col("diverted")).alias("diverted"),
        _count_if(b == "on_time").alias("on_time"),
        _count_if(b == "0-15").alias("d0_15"),
        _count_if(b == "16-60").alias("d16_60"),
        _count_if(b == "60+").alias("d60_plus"),
        F.avg(F.col("arr_delay_minutes").cast("double")).alias("mean_arr_delay"),
    )


def airport_daily_traffic(legs: DataFrame) -> DataFrame:
    """Departures, arrivals (not cancelled) and cancelled departures per airport and date.

    Each leg is exploded into its departure and arrival side in one pass, so
    the input is scanned once and aggregated once.
    """
    cancelled = F.coalesce(F.col("cancelled"), F.lit(False))
    sides = F.array(
        F.struct(
            F.col("origin").alias("airport_code"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
            cancelled.cast("int").alias("cdep"),
        ),
        F.struct(
            F.col("dest").alias("airport_code"),
            F.lit(0).alias("dep"),
            (~cancelled).cast("int").alias("arr"),
            F.lit(0).alias("cdep"),
        ),
    )
    exploded = legs.select("flight_date", F.inline(sides)).where(F.col("airport_code").isNotNull())
    return exploded.groupBy("airport_code", "flight_date").agg(
        F.sum("dep").cast("long").alias("departures"),
        F.sum("arr").cast("long").alias("arrivals"),
        F.sum("cdep").cast("long").alias("cancelled_departures"),
    )


def route_delay_stats(legs: DataFrame) -> DataFrame:
    """Arrival delay statistics per route over legs not cancelled."""
    d = F.col("arr_delay_minutes")
    flown = legs.where(_not_cancelled())
    return (
        flown.groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            _count_if(d > 15).alias("delayed_legs"),
            F.avg(d.cast("double")).alias("mean_arr_delay"),
            F.max(d).alias("max_arr_delay"),
            F.count(d).alias("_with_delay"),
        )
        .withColumn(
            "share_delayed",
            F.when(F.col("_with_delay") > 0, F.col("delayed_legs") / F.col("_with_delay")),
        )
        .drop("_with_delay")
    )


def top_delayed_routes(legs: DataFrame, top: int = 10, min_legs: int = 20) -> DataFrame:
    """Per month, the ``top`` routes by mean arrival delay among routes with ``min_legs`` legs.

    Ranking runs over the small per-month route aggregate, ties broken by
    route in binary order; the ``row_number() <= top`` filter lets Spark
    keep only ``top`` rows per month before the window's shuffle.
    """
    d = F.col("arr_delay_minutes")
    per_route = (
        legs.where(_not_cancelled() & d.isNotNull())
        .groupBy(F.year("flight_date").alias("year"), F.month("flight_date").alias("month"), "route")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(d.cast("double")).alias("mean_arr_delay"))
        .where(F.col("n") >= min_legs)
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("mean_arr_delay").desc(), F.col("route").asc())
    return (
        per_route.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year", "month", "rank", "route", "n", "mean_arr_delay")
    )


def cancellation_reason_mix(legs: DataFrame) -> DataFrame:
    """Cancelled legs per airline and code, with each code's share of the airline's cancellations."""
    per_code = (
        legs.where(F.col("cancelled") == F.lit(True))
        .groupBy("airline_code", "cancellation_code")
        .agg(F.count(F.lit(1)).alias("cancelled_legs"))
    )
    # The window runs over the aggregate: a few rows per airline.
    w = Window.partitionBy("airline_code")
    return per_code.withColumn(
        "share", F.col("cancelled_legs") / F.sum("cancelled_legs").over(w)
    )


def delay_bucket_rollup(legs: DataFrame) -> DataFrame:
    """Bucket counts for (airline, origin), (airline) and the total, as one grouping-sets aggregate."""
    g = legs.groupingSets(
        [
            [F.col("airline_code"), F.col("origin"), F.col("delay_bucket")],
            [F.col("airline_code"), F.col("delay_bucket")],
            [F.col("delay_bucket")],
        ],
        "airline_code", "origin", "delay_bucket",
    ).agg(F.count(F.lit(1)).alias("legs"), F.grouping_id().alias("_gid"))
    # grouping_id bits, high to low: airline_code, origin, delay_bucket.
    level = (
        F.when(F.col("_gid") == 0, F.lit("airline_origin"))
        .when(F.col("_gid") == 2, F.lit("airline"))
        .otherwise(F.lit("total"))
    )
    return g.select(level.alias("level"), "airline_code", "origin", "delay_bucket", "legs")


def hourly_departure_profile(legs: DataFrame) -> DataFrame:
    """Legs, cancellations and mean departure delay per origin and scheduled local hour."""
    return (
        legs.where(F.col("scheduled_dep").isNotNull())
        .groupBy("origin", F.hour("scheduled_dep").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("legs"),
            _count_if(F.col("cancelled")).alias("cancelled"),
            F.avg(F.col("dep_delay_minutes").cast("double")).alias("mean_dep_delay"),
        )
    )


def taxi_time_profile(legs: DataFrame) -> DataFrame:
    """Taxi-out per origin (``out``) and taxi-in per destination (``in``); negative values ignored."""
    sides = F.array(
        F.struct(F.col("origin").alias("airport_code"), F.lit("out").alias("kind"),
                 F.col("taxi_out_minutes").alias("minutes")),
        F.struct(F.col("dest").alias("airport_code"), F.lit("in").alias("kind"),
                 F.col("taxi_in_minutes").alias("minutes")),
    )
    valid = (
        legs.select(F.inline(sides))
        .where(F.col("airport_code").isNotNull() & (F.col("minutes") >= 0))
    )
    return valid.groupBy("airport_code", "kind").agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg(F.col("minutes").cast("double")).alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def airline_vs_peers(legs: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Late arrivals per airline and month beside those expected from other airlines at the same airports and days.

    Each leg is expected to be late as often as the legs that other airlines flew from its origin on its
    date, so weather and busy airports weigh on both sides. Legs without such peers, cancelled legs and
    those without an arrival delay are left out. Legs are counted per airport, day and airline first; only
    these counts are compared.
    """
    own = legs.where(_not_cancelled() & F.col("arr_delay_minutes").isNotNull()).groupBy("origin", "flight_date", "airline_code").agg(
        F.count("*").alias("legs"), F.count_if(F.col("arr_delay_minutes") > late_minutes).alias("late")
    )
    there = Window.partitionBy("origin", "flight_date")
    peers = own.withColumns({f"peer_{n}": F.sum(n).over(there) - F.col(n) for n in ("legs", "late")}).where("peer_legs > 0")
    return (
        peers.groupBy("airline_code", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
        .agg(F.sum("legs").alias("legs"), F.sum("late").alias("late"),
             F.sum(F.col("legs") * F.col("peer_late") / F.col("peer_legs")).alias("expected_late"))
        .withColumn("late_ratio", F.try_divide("late", "expected_late"))
    )


def with_utc_times(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Legs whose airports are both listed, with scheduled times shifted to UTC.

    Local wall-clock time minus the airport's fixed offset gives UTC;
    subtracting a minute interval moves the instant and never consults the
    session time zone. Airports are a small reference list.
    """
    ap = airports.select("airport_code", "utc_offset_minutes")
    o = ap.select(F.col("airport_code").alias("_o_code"), F.col("utc_offset_minutes").alias("_o_off"))
    d = ap.select(F.col("airport_code").alias("_d_code"), F.col("utc_offset_minutes").alias("_d_off"))
    j = (
        legs.where(F.col("scheduled_dep").isNotNull() & F.col("scheduled_arr").isNotNull())
        .join(o, F.col("origin") == F.col("_o_code"))
        .join(d, F.col("dest") == F.col("_d_code"))
    )
    return j.withColumns({
        "sched_dep_utc": F.col("scheduled_dep") - F.make_dt_interval(mins=F.col("_o_off")),
        "sched_arr_utc": F.col("scheduled_arr") - F.make_dt_interval(mins=F.col("_d_off")),
    }).drop("_o_code", "_o_off", "_d_code", "_d_off")


def utc_block_times(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Scheduled departure and arrival in UTC and the scheduled block minutes per leg."""
    j = with_utc_times(legs, airports)
    return j.select(
        "flight_date", "origin", "dest", "airline_code", "flight_number", "scheduled_dep",
        "sched_dep_utc", "sched_arr_utc",
        lf.flight.whole_minutes_between(F.col("sched_dep_utc"), F.col("sched_arr_utc")).alias("block_minutes"),
    )


def distance_conformance(legs: DataFrame, airports: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Landed distances per route against the great-circle distance of the listed airports."""
    ap = airports.select("airport_code", "latitude", "longitude")
    o = ap.select(F.col("airport_code").alias("_o_code"), F.col("latitude").alias("_o_lat"),
                  F.col("longitude").alias("_o_lon"))
    d = ap.select(F.col("airport_code").alias("_d_code"), F.col("latitude").alias("_d_lat"),
                  F.col("longitude").alias("_d_lon"))
    j = (
        legs.where(F.col("distance_miles").isNotNull())
        .join(o, F.col("origin") == F.col("_o_code"))
        .join(d, F.col("dest") == F.col("_d_code"))
        .withColumn("_gc", lf.haversine_miles(F.col("_o_lat"), F.col("_o_lon"), F.col("_d_lat"), F.col("_d_lon")))
    )
    off = F.abs(F.col("distance_miles") - F.col("_gc")) > F.lit(tolerance) * F.col("_gc")
    return j.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min("distance_miles").alias("min_miles"),
        F.max("distance_miles").alias("max_miles"),
        F.first("_gc").alias("gc_miles"),
        _count_if(off).alias("off_legs"),
    )


def delay_percentiles_approx(legs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th arrival-delay percentiles per origin.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1/accuracy``) and merges sketches after the shuffle, so a hub with
    a third of all legs costs no more memory than a small airport.
    """
    d = F.col("arr_delay_minutes")
    return (
        legs.where(d.isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("n"),
             F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy).alias("_p"))
        .select("origin", "n",
                F.col("_p")[0].cast("int").alias("p50"),
                F.col("_p")[1].cast("int").alias("p90"),
                F.col("_p")[2].cast("int").alias("p99"))
    )


def distinct_tails_approx(legs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Legs and an approximate count of distinct aircraft per airline and month (HyperLogLog++)."""
    tail = F.upper(F.trim(F.col("tail_number"), F.lit(" ")))
    return (
        legs.where(F.col("tail_number").isNotNull())
        .groupBy("airline_code", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("legs"),
             F.approx_count_distinct(tail, rsd).cast("double").alias("tails_estimate"))
    )


# Flights per route and delay bucket for the 2025-07-15 landing, in SQL.
ROUTE_BUCKET_COUNTS_SQL = f"""
SELECT concat_ws('→', upper({null_tokens_sql('origin')}), upper({null_tokens_sql('dest')})) AS route,
       {delay_bucket_sql(lenient_int_sql('arr_delay_minutes'))} AS delay_bucket,
       count(*) AS flights
FROM flight_rows
WHERE ingest_date = DATE '2025-07-15'
GROUP BY ALL
"""


def _ingest_ts_sql(v: str) -> str:
    utc = (f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z') "
           f"THEN try_strptime({v}, '%Y-%m-%dT%H:%M:%SZ') END")
    return f"coalesce({multi_format_timestamp_sql(v)}, {utc})"


# The current version of every leg, in SQL (key parts cleaned as curation does).
CURRENT_LEGS_SQL = f"""
WITH parsed AS (
  SELECT {multi_format_date_sql(null_tokens_sql('flight_date'))} AS flight_date,
         upper({null_tokens_sql('origin')}) AS origin,
         upper({null_tokens_sql('dest')}) AS dest,
         upper({null_tokens_sql('airline_code')}) AS airline_code,
         {null_tokens_sql('flight_number')} AS flight_number,
         {multi_format_timestamp_sql(null_tokens_sql('scheduled_dep'))} AS scheduled_dep,
         {lenient_int_sql('arr_delay_minutes')} AS arr_delay_minutes,
         {lenient_int_sql('dep_delay_minutes')} AS dep_delay_minutes,
         {null_tokens_sql('cancellation_code')} AS cancellation_code,
         {lenient_bool_sql('cancelled')} AS cancelled,
         {lenient_bool_sql('diverted')} AS diverted,
         ingest_date, {_ingest_ts_sql(null_tokens_sql('ingest_ts'))} AS ingest_ts, file_id
  FROM flight_rows
), ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY flight_date, origin, dest, airline_code, flight_number, scheduled_dep
           ORDER BY ingest_date DESC NULLS LAST, ingest_ts DESC NULLS LAST, file_id DESC NULLS LAST
         ) AS version_rank
  FROM parsed
  WHERE flight_date IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND airline_code IS NOT NULL AND flight_number IS NOT NULL AND scheduled_dep IS NOT NULL
)
SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1
"""

# Daily on-time performance per airline over current legs, in SQL.
CARRIER_ON_TIME_DAILY_SQL = f"""
WITH legs AS ({CURRENT_LEGS_SQL}),
b AS (SELECT *, {delay_bucket_sql('arr_delay_minutes')} AS bucket FROM legs)
SELECT airline_code, flight_date, count(*) AS flights,
       count_if(cancelled) AS cancelled, count_if(diverted) AS diverted,
       count_if(bucket = 'on_time') AS on_time, count_if(bucket = '0-15') AS d0_15,
       count_if(bucket = '16-60') AS d16_60, count_if(bucket = '60+') AS d60_plus,
       avg(arr_delay_minutes) AS mean_arr_delay
FROM b GROUP BY airline_code, flight_date
"""

# Departures, arrivals and cancelled departures per airport and date, in SQL.
AIRPORT_DAILY_TRAFFIC_SQL = f"""
WITH legs AS ({CURRENT_LEGS_SQL}),
sides AS (
  SELECT origin AS airport_code, flight_date, 1 AS dep, 0 AS arr,
         CASE WHEN coalesce(cancelled, false) THEN 1 ELSE 0 END AS cdep FROM legs
  UNION ALL
  SELECT dest, flight_date, 0, CASE WHEN coalesce(cancelled, false) THEN 0 ELSE 1 END, 0 FROM legs
)
SELECT airport_code, flight_date, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(cdep) AS BIGINT) AS cancelled_departures
FROM sides GROUP BY airport_code, flight_date
"""

# Arrival delay statistics per route over legs not cancelled, in SQL.
ROUTE_DELAY_STATS_SQL = f"""
WITH legs AS ({CURRENT_LEGS_SQL})
SELECT origin || '→' || dest AS route, count(*) AS legs,
       count_if(arr_delay_minutes > 15) AS delayed_legs,
       avg(arr_delay_minutes) AS mean_arr_delay, max(arr_delay_minutes) AS max_arr_delay,
       CASE WHEN count(arr_delay_minutes) > 0
            THEN count_if(arr_delay_minutes > 15) / count(arr_delay_minutes) END AS share_delayed
FROM legs WHERE NOT coalesce(cancelled, false)
GROUP BY 1
"""

# Legs, cancellations and mean departure delay per origin and scheduled hour, in SQL.
HOURLY_DEPARTURE_PROFILE_SQL = f"""
WITH legs AS ({CURRENT_LEGS_SQL})
SELECT origin, CAST(hour(scheduled_dep) AS INTEGER) AS hour, count(*) AS legs,
       count_if(cancelled) AS cancelled, avg(dep_delay_minutes) AS mean_dep_delay
FROM legs GROUP BY 1, 2
"""

# Cancelled legs per airline and code with their share, in SQL.
CANCELLATION_REASON_MIX_SQL = f"""
WITH legs AS ({CURRENT_LEGS_SQL})
SELECT airline_code, cancellation_code, count(*) AS cancelled_legs,
       count(*) / sum(count(*)) OVER (PARTITION BY airline_code) AS share
FROM legs WHERE cancelled GROUP BY 1, 2
"""

# Bucket counts for (airline, origin), (airline) and the total, in SQL.
DELAY_BUCKET_ROLLUP_SQL = f"""
WITH legs AS ({CURRENT_LEGS_SQL}),
b AS (SELECT *, {delay_bucket_sql('arr_delay_minutes')} AS bucket FROM legs)
SELECT CASE WHEN grouping(airline_code) = 0 AND grouping(origin) = 0 THEN 'airline_origin'
            WHEN grouping(airline_code) = 0 THEN 'airline' ELSE 'total' END AS level,
       airline_code, origin, bucket AS delay_bucket, count(*) AS legs
FROM b
GROUP BY GROUPING SETS ((airline_code, origin, bucket), (airline_code, bucket), (bucket))
"""
