"""Loading what can be loaded from landed files whose headers drifted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legworks import schema as S
from legworks.operators.curate import curate_flights, keep_latest
from legworks.operators.salvage import place_fields
from legworks.plans.daily import keyed_legs
from legworks.sources.processed import write_processed

NOT_LISTED = "file not listed"


def salvage_landings(csv_lines: DataFrame, landed_files: DataFrame, processed_path: str, quarantine_path: str) -> tuple[int, int]:
    """Load the lines whose fields can be placed and quarantine the others with their text and a reason.

    Each file is curated with the date it landed on as run date. ``csv_lines`` has file_id, line_no and line,
    ``landed_files`` file_id and ingest_date. Every non-empty data line ends in exactly one of the two
    places, repeated lines as often as they came. Returns the rows (loaded, quarantined).
    """
    lines = place_fields(csv_lines).join(landed_files.select("file_id", "ingest_date"), "file_id", "left")
    lines = lines.withColumn("reason", F.coalesce("reason", F.when(F.col("ingest_date").isNull(), NOT_LISTED)))
    kept_apart = Observation("quarantined")
    (
        lines.where("reason is not null").select("file_id", "line_no", "ingest_date", "reason", "line")
        .observe(kept_apart, F.count("*").alias("rows")).write.parquet(quarantine_path)
    )
    loaded = write_processed(
        curate_flights(lines.where("reason is null").drop("reason", "line"), None, partition_by="ingest_date"), processed_path
    )
    return loaded, int(kept_apart.get["rows"])


def read_salvaged(spark: SparkSession, processed_path: str) -> DataFrame:
    """The loaded lines, each with the file and line it came from."""
    return spark.read.schema(S.curated_schema().add("file_id", T.LongType()).add("line_no", T.IntegerType())).parquet(processed_path)


def placed_rows(csv_lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines that can be placed, as landed flight rows: file_id, ingest_date and the declared columns as text."""
    placed = place_fields(csv_lines).where("reason is null")
    return placed.join(files.select("file_id", "ingest_date"), "file_id").select(*S.LANDING_NAMES, *S.FLIGHT_NAMES)


def write_network_legs(landings: dict[str, DataFrame], path: str) -> None:
    """Write the current version of every leg found in any of several landing areas, a folder per flight date.

    ``landings`` names each area's landed flight rows. A leg that several areas know counts once, as the
    latest of them has it; the column ``landing`` names that area.
    """
    columns = (*S.LANDING_NAMES, *S.FLIGHT_NAMES, "route", "delay_bucket")
    versions = [keyed_legs(rows).select(*columns, F.lit(name).alias("landing")) for name, rows in landings.items()]
    legs = keep_latest(reduce(DataFrame.unionByName, versions))
    legs.hint("rebalance", "flight_date").write.partitionBy("flight_date").parquet(path)


def read_network_legs(spark: SparkSession, path: str) -> DataFrame:
    fields = {f.name: f for f in S.curated_schema().fields}
    names = [n for n in (*S.FLIGHT_NAMES, "route", "delay_bucket") if n != "flight_date"]
    schema = T.StructType([fields[n] for n in names]).add("file_id", "long").add("ingest_date", "date").add("landing", "string")
    return spark.read.schema(schema.add("flight_date", "date")).parquet(path)
