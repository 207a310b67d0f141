"""Aircraft rotations: consecutive legs of one tail and chains of late legs.

Consecutive legs are found with ``lead`` over windows keyed by tail *and*
UTC day, so a tail number that carries an outsized share of the rows (a
placeholder such as ``UNKNOWN``) is spread over many small window
partitions instead of one. The last leg of each day is then stitched to the
first leg of the tail's next flying day through a per-(tail, day) summary,
whose own window holds one row per flying day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legworks.functions.flight import whole_minutes_between
from legworks.operators.reports import with_utc_times

_ORDER = ("sched_dep_utc", "airline_code", "flight_number", "origin")
_SECONDS_PER_DAY = 86_400
LATE_MINUTES = 15


def _leg_struct():
    return F.struct(
        *[F.col(c) for c in _ORDER],
        F.col("dest"), F.col("flight_date"), F.col("sched_arr_utc"),
        F.col("dep_delay_minutes"), F.col("arr_delay_minutes"), F.col("cancelled"),
    )


def rotation_pairs(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Every consecutive (prev, next) pair of legs of each tail, as two leg structs."""
    base = (
        legs.where(F.col("tail_number").isNotNull())
        .withColumn("tail_number", F.upper(F.trim(F.col("tail_number"), F.lit(" "))))
    )
    u = with_utc_times(base, airports).withColumn(
        "_day", F.floor(F.unix_seconds(F.col("sched_dep_utc")) / _SECONDS_PER_DAY)
    ).select("tail_number", "_day", _leg_struct().alias("leg"))

    # Within a tail's day. The first legs come from the same window, so the legs are planned and shuffled once.
    w = Window.partitionBy("tail_number", "_day").orderBy("leg")
    days = u.withColumns({"next": F.lead("leg").over(w), "_before": F.lag("leg").over(w)})

    # First leg of the tail's next flying day, from one summary row per day.
    following = days.where(F.col("_before").isNull()).select(
        "tail_number", "_day", F.lead("leg").over(Window.partitionBy("tail_number").orderBy("_day")).alias("_next_first")
    )
    return (
        days.join(following, ["tail_number", "_day"])
        .select("tail_number", F.col("leg").alias("prev"), F.coalesce("next", "_next_first").alias("next"))
        .where(F.col("next").isNotNull())
    )


def tail_rotations(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Per consecutive pair: where and when it turns, and the delay it carries over."""
    p = rotation_pairs(legs, airports)
    return p.select(
        "tail_number",
        F.col("prev.sched_dep_utc").alias("prev_dep_utc"),
        F.col("next.sched_dep_utc").alias("next_dep_utc"),
        F.col("prev.dest").alias("prev_dest"),
        F.col("next.origin").alias("next_origin"),
        (F.col("next.origin") == F.col("prev.dest")).alias("connects"),
        whole_minutes_between(F.col("prev.sched_arr_utc"), F.col("next.sched_dep_utc")).alias("turn_minutes"),
        F.col("prev.arr_delay_minutes").alias("prev_arr_delay"),
        F.col("next.dep_delay_minutes").alias("next_dep_delay"),
    )


def arrival_delay_sources(legs: DataFrame, airports: DataFrame, least_turn: int = 30) -> DataFrame:
    """Minutes of arrival delay per airline and origin: brought along by the aircraft, arisen before departure, and on the way.

    An aircraft brings along what its last leg was late by, less the turn time beyond ``least_turn``, and never
    more than the leg's own departure delay. Legs whose aircraft came from elsewhere, or is unknown, inherit
    nothing. Cancelled legs and those without both delays are left out. The three parts add up to the arrival delay.
    """
    def complete(prefix: str = "") -> Column:
        known = F.col(f"{prefix}dep_delay_minutes").isNotNull() & F.col(f"{prefix}arr_delay_minutes").isNotNull()
        return known & ~F.coalesce(F.col(f"{prefix}cancelled"), F.lit(False))

    pairs = rotation_pairs(legs, airports).where(complete("next.") & (F.col("next.origin") == F.col("prev.dest")))
    turn = whole_minutes_between(F.col("prev.sched_arr_utc"), F.col("next.sched_dep_utc"))
    carried = F.col("prev.arr_delay_minutes") - F.greatest(turn - least_turn, F.lit(0))
    # A previous leg without a delay of its own carries nothing; least() would skip the missing value.
    inherited = F.when(carried.isNotNull(), F.greatest(F.least(carried, "next.dep_delay_minutes"), F.lit(0)))
    brought = pairs.groupBy("next.airline_code", "next.origin").agg(F.coalesce(F.sum(inherited), F.lit(0)).alias("inherited_minutes"))
    total = legs.where(complete()).groupBy("airline_code", "origin").agg(
        F.count("*").alias("legs"), F.sum("dep_delay_minutes").alias("departed"), F.sum("arr_delay_minutes").alias("arrived")
    )
    inherited_minutes = F.coalesce("inherited_minutes", F.lit(0))
    return total.join(brought, ["airline_code", "origin"], "left").select(
        "airline_code", "origin", "legs", inherited_minutes.alias("inherited_minutes"),
        (F.col("departed") - inherited_minutes).alias("ground_minutes"), (F.col("arrived") - F.col("departed")).alias("en_route_minutes"),
    )


def delay_cascade_chains(legs: DataFrame, airports: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Maximal chains of legs of one tail joined by late arrival then late departure at the same airport.

    Only linking pairs are kept -- a small share of all pairs -- and a chain
    breaks wherever a link's previous leg is not the next leg of the link
    before it (gaps and islands over the tail's links).
    """
    p = rotation_pairs(legs, airports)
    links = p.where(
        (F.col("next.origin") == F.col("prev.dest"))
        & (F.col("prev.arr_delay_minutes") > late_minutes)
        & (F.col("next.dep_delay_minutes") > late_minutes)
    )
    w = Window.partitionBy("tail_number").orderBy("prev")
    starts = links.withColumn(
        "_starts", F.coalesce(F.lag("next").over(w) != F.col("prev"), F.lit(True)).cast("int")
    ).withColumn("_chain", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return starts.groupBy("tail_number", "_chain").agg(
        F.min("prev").alias("_first"), F.max("next").alias("_last"), F.count(F.lit(1)).alias("_links"),
    ).select(
        "tail_number",
        F.col("_first.sched_dep_utc").alias("start_dep_utc"),
        F.col("_last.sched_dep_utc").alias("end_dep_utc"),
        (F.col("_links") + 1).cast("int").alias("legs"),
    )
