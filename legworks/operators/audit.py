"""Reconciling what a load wrote with what a reader gets back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legworks import schema as S
from legworks.operators.projection import parse_run_date


def reconcile(spark: SparkSession, written_rows: int, read_back: DataFrame) -> DataFrame:
    """One row: rows handed to the write, rows read back, read-back rows with a null partition key.

    ``written_rows`` is observed during the write. The read-back side is counted per
    partition, so that a zone read for counts answers from its file footers.
    """
    any_null = F.greatest(*[F.col(c).isNull() for c in S.PARTITION_NAMES])
    back = read_back.groupBy(*S.PARTITION_NAMES).agg(F.count(F.lit(1)).alias("rows")).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("read_rows"),
        F.coalesce(F.sum(F.when(any_null, F.col("rows"))), F.lit(0)).alias("null_partition_keys"),
    )
    return back.select(
        F.lit(written_rows).cast("long").alias("written_rows"),
        "read_rows",
        "null_partition_keys",
        ((F.lit(written_rows) == F.col("read_rows")) & (F.col("null_partition_keys") == 0)).alias("matched"),
    )


def stale_partitions(zone: DataFrame, rerun: DataFrame, run_date) -> DataFrame:
    """Partitions of a run date that hold rows but received none from a re-run: stale leftovers.

    ``rerun`` is the curated data of the re-run; its partition keys are a
    small distinct set, so finding the leftovers is an anti-join after one
    aggregation of the zone's run-date partitions.
    """
    d = parse_run_date(run_date)
    day = (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    held = zone.where(day).groupBy(*S.PARTITION_NAMES).agg(F.count(F.lit(1)).alias("rows"))
    rewritten = rerun.where(day).select(*S.PARTITION_NAMES).distinct()
    return held.join(rewritten, list(S.PARTITION_NAMES), "left_anti")
