"""Rule counts kept per landing date, so that a new delivery is judged without reading earlier ones.

Every landing date leaves two small tables behind: how many rows each rule tested and failed, and how
often each leg key occurs. Both add up, so the report over any choice of dates is a sum of what is kept
and equals the report over their rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legworks import schema as S
from legworks.operators import quality as Q

RULE_COUNTS = "rule string, severity string, checked_rows bigint, failed_rows bigint, ingest_date date"
KEY_COUNTS = "flight_date date, origin string, dest string, airline_code string, flight_number string, scheduled_dep timestamp, rows bigint, ingest_date date"


def record_rule_counts(raw: DataFrame, path: str) -> None:
    """Keep the counts of the landing dates in ``raw`` under ``path``; dates recorded before are replaced.

    ``raw`` holds all rows of its landing dates (column ingest_date) as landed text.
    """
    flags = {rule: Q.rule_row_flags(Q.checks_for(raw, rule)) for rule, _ in Q.ROW_RULES}
    totals = raw.groupBy("ingest_date").agg(
        *[F.count_if(flag).alias(f"{rule}_{part}") for rule, pair in flags.items() for part, flag in zip(("checked", "failed"), pair, strict=True)]
    )
    stack = ", ".join(f"'{rule}', '{severity}', {rule}_checked, {rule}_failed" for rule, severity in Q.ROW_RULES)
    rules = totals.selectExpr(f"stack({len(Q.ROW_RULES)}, {stack}) as (rule, severity, checked_rows, failed_rows)", "ingest_date")
    keys = raw.select("ingest_date", F.struct(*Q.cleaned_key(raw)).alias("key")).select("key.*", "ingest_date").dropna(subset=list(S.LEG_KEY))
    keys = keys.groupBy(*S.LEG_KEY, "ingest_date").agg(F.count("*").alias("rows"))
    for name, kept in (("rules", rules), ("keys", keys.select(*S.LEG_KEY, "rows", "ingest_date"))):
        kept.hint("rebalance", "ingest_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("ingest_date").parquet(f"{path}/{name}")


def rule_totals(spark: SparkSession, path: str, days: Iterable[dt.date] | None = None) -> DataFrame:
    """The rule report over the recorded landing dates, or those of ``days``; only their counts are read.

    One row per rule: rule, severity, checked_rows, failed_rows and passed. Rows whose key occurs more
    than once fail the key rule, also where the other row landed on another of the dates.
    """
    def kept(name: str, columns: str) -> DataFrame:
        counts = spark.read.schema(columns).parquet(f"{path}/{name}")
        return counts if days is None else counts.where(F.col("ingest_date").isin([F.lit(d) for d in days]))

    rules = kept("rules", RULE_COUNTS).groupBy("rule", "severity").agg(F.sum("checked_rows").alias("checked_rows"), F.sum("failed_rows").alias("failed_rows"))
    per_key = kept("keys", KEY_COUNTS).groupBy(*S.LEG_KEY).agg(F.sum("rows").alias("rows"))
    none = F.lit(0).cast("long")
    key_rule = per_key.agg(F.coalesce(F.sum("rows"), none).alias("checked_rows"), F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows"))), none).alias("failed_rows"))
    rule, severity = Q.KEY_RULE
    return rules.union(key_rule.select(F.lit(rule), F.lit(severity), "checked_rows", "failed_rows")).withColumn("passed", F.col("failed_rows") == 0)
