"""What was known of each leg at which landing date: restated figures and features without hindsight.

Both start from the versions of a leg. A version holds from the landing date that brought it until the
day before the next one, so anything "as known on a date" is a sum over the versions that hold then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from legworks import schema as S
from legworks.operators.curate import keep_latest

FACTS = ("arr_delay_minutes", "cancelled")
# Columns that say where a row came from. They differ between landings that say the same of a leg.
ORIGINS = (*S.LANDING_NAMES, "ingest_ts", "data_source")


def leg_versions(keyed: DataFrame) -> DataFrame:
    """The last version of every leg per landing date, with ``next_date`` and the facts of the version before.

    ``keyed`` holds curated rows with a complete key. ``earlier`` is null for a leg's first version.
    """
    narrow = keyed.select(*S.LEG_KEY, "ingest_date", "ingest_ts", "file_id", *FACTS)
    per_leg = Window.partitionBy(*S.LEG_KEY).orderBy("ingest_date")
    return keep_latest(narrow, (*S.LEG_KEY, "ingest_date")).withColumns({
        "next_date": F.lead("ingest_date").over(per_leg),
        "earlier": F.lag(F.struct(*FACTS)).over(per_leg),
    })


def leg_history(keyed: DataFrame) -> DataFrame:
    """Every state that a leg was in, with the landing dates from which (included) to which (not included) it held.

    ``keyed`` holds curated rows with a complete key. A landing that repeats what the last one said of a leg
    adds no state, whatever file it came in. The state of any past landing date is found by its dates alone.
    """
    facts = [c for c in keyed.columns if c not in (*ORIGINS, *S.LEG_KEY)]
    per_leg = Window.partitionBy(*S.LEG_KEY).orderBy("ingest_date")
    states = keep_latest(keyed, (*S.LEG_KEY, "ingest_date")).select(*S.LEG_KEY, "ingest_date", F.struct(*facts).alias("state"))
    changed = states.withColumn("before", F.lag("state").over(per_leg)).where(~F.col("state").eqNullSafe(F.col("before")))
    return changed.select(
        *S.LEG_KEY, F.col("ingest_date").alias("valid_from"), F.lead("ingest_date").over(per_leg).alias("valid_to"), "state.*"
    )


def delay_restatements(keyed: DataFrame) -> DataFrame:
    """Per flight date and landing date with rows of it: its figures as known after that landing.

    Each version adds its own facts and takes back those of the version before it. Running totals of
    these changes, one row per flight date and landing date, are the figures.
    """
    def change(value: Callable[[str], Column]) -> Column:
        return F.sum(F.coalesce(value(""), F.lit(0)) - F.coalesce(value("earlier."), F.lit(0)))

    first = F.col("earlier").isNull()
    changes = leg_versions(keyed).groupBy("flight_date", F.col("ingest_date").alias("as_of_date")).agg(
        F.count_if(first).alias("new_legs"),
        F.count_if(~first & ~F.col("arr_delay_minutes").eqNullSafe(F.col("earlier.arr_delay_minutes"))).alias("restated_legs"),
        change(lambda v: F.col(f"{v}cancelled").cast("long")).alias("cancelled"),
        change(lambda v: (F.col(f"{v}arr_delay_minutes") > 15).cast("long")).alias("late"),
        change(lambda v: F.col(f"{v}arr_delay_minutes").cast("long")).alias("minutes"),
        change(lambda v: F.col(f"{v}arr_delay_minutes").isNotNull().cast("long")).alias("known"),
    )
    so_far = Window.partitionBy("flight_date").orderBy("as_of_date")
    total = {n: F.sum(n).over(so_far) for n in ("new_legs", "cancelled", "late", "minutes", "known")}
    return changes.select(
        "flight_date", "as_of_date", total["new_legs"].alias("legs"), total["cancelled"].alias("cancelled"),
        total["late"].alias("late"), F.try_divide(total["minutes"], total["known"]).alias("mean_arr_delay"),
        "new_legs", "restated_legs",
    )


def pre_departure_features(keyed: DataFrame, days: int = 7) -> DataFrame:
    """Per current leg: what its route, airline and origin did in the ``days`` before, as landed by its flight date.

    A version of a leg counts for those of the following ``days`` on which it was the last one landed.
    Later landings never change a feature, so a model can't learn from what was unknown at departure.
    """
    until = F.least(F.date_add("flight_date", days), F.date_sub("next_date", 1))
    since = F.greatest(F.date_add("flight_date", 1), "ingest_date")
    known = leg_versions(keyed).withColumns({"since": since, "until": until}).where("since <= until")
    delay = F.col("arr_delay_minutes")
    daily = (
        known.withColumn("as_of", F.explode(F.sequence("since", "until")))
        .groupBy("as_of", "origin", "dest", "airline_code")
        .agg(F.count("*").alias("legs"), F.sum(delay.cast("long")).alias("minutes"), F.count(delay).alias("timed"),
             F.count_if("cancelled").alias("cancelled"))
        .withColumnRenamed("as_of", "flight_date")
    )
    mean = F.try_divide(F.sum("minutes"), F.sum("timed"))
    route = daily.groupBy("flight_date", "origin", "dest").agg(F.sum("legs").alias("route_legs"), mean.alias("route_mean_delay"))
    airline = daily.groupBy("flight_date", "origin", "airline_code").agg(mean.alias("airline_mean_delay"))
    origin = daily.groupBy("flight_date", "origin").agg((F.sum("cancelled") / F.sum("legs")).alias("origin_cancel_share"))
    current = keep_latest(keyed.select(*S.LEG_KEY, "ingest_date", "ingest_ts", "file_id")).withColumn("hour", F.date_trunc("hour", "scheduled_dep"))
    hourly = current.groupBy("origin", "hour").agg(F.count("*").alias("origin_hour_legs"))
    return (
        current.join(route, ["flight_date", "origin", "dest"], "left")
        .join(airline, ["flight_date", "origin", "airline_code"], "left")
        .join(origin, ["flight_date", "origin"], "left")
        .join(hourly, ["origin", "hour"])
        .select("flight_date", "origin", "dest", "airline_code", "flight_number", "scheduled_dep",
                F.coalesce("route_legs", F.lit(0)).alias("route_legs"), "route_mean_delay", "airline_mean_delay",
                "origin_cancel_share", "origin_hour_legs")
    )
