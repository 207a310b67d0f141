"""Filling unknown airport and airline codes from the names that stand beside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Code columns, the column with the name of the same thing, and the list that knows both.
NAMED_CODES = (("origin", "origin_city", "airports"), ("dest", "dest_city", "airports"), ("airline_code", "airline_name", "carriers"))


def comparable(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def repair_codes(cleaned: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Cleaned rows with unknown codes filled, and ``unknown`` and ``repaired``: the sorted names of such columns.

    A code is unknown if it is null or not in its list. It becomes the one whose city or airline name
    equals the row's, apart from case and outer spaces; if none or several have that name it stays.
    Known codes never change.
    """
    lists = {
        "airports": airports.select(F.col("airport_code").alias("code"), comparable("city").alias("name")),
        "carriers": carriers.select(F.col("airline_code").alias("code"), comparable("airline_name").alias("name")),
    }
    out = cleaned
    for column, name, kind in NAMED_CODES:
        known = lists[kind].select(F.col("code").alias(column), F.lit(True).alias(f"_known_{column}")).distinct()
        named = lists[kind].groupBy(F.col("name").alias(f"_name_{column}")).agg(F.count("*").alias("_n"), F.min("code").alias(f"_code_{column}"))
        out = (
            out.join(known, column, "left").withColumn(f"_name_{column}", comparable(name))
            .join(named.where("_n = 1").drop("_n"), f"_name_{column}", "left")
        )
    unknown = {c: F.col(f"_known_{c}").isNull() for c, _, _ in NAMED_CODES}
    filled = {c: unknown[c] & F.col(f"_code_{c}").isNotNull() for c in unknown}
    listed = lambda flags: F.array_compact(F.array(*[F.when(flags[c], F.lit(c)) for c in sorted(flags)]))
    return out.withColumns({
        "unknown": listed(unknown), "repaired": listed(filled),
        **{c: F.when(filled[c], F.col(f"_code_{c}")).otherwise(F.col(c)) for c in unknown},
    }).select(*cleaned.columns, "unknown", "repaired")
