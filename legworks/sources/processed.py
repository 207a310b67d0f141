"""The processed zone: Parquet partitioned ``year=/month=/day=/origin=``.

Writes replace partitions dynamically -- a run replaces exactly the
partitions it has rows for and leaves every other day untouched -- and can
rebalance rows by partition first, so each output partition gets a bounded
number of files even when one origin carries a large share of a day. Reads
always supply the declared schema, so partition values keep their written
text (``origin=007`` stays ``007``) and filters on ``year/month/day`` prune
folders before any file is opened.
"""

from __future__ import annotations

import datetime as _dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from legworks import schema as S
from legworks.operators.projection import parse_run_date
from legworks.sources.raw import path_exists

TARGET_FILE_BYTES = 128 * 1024 * 1024


class OutputCheckError(RuntimeError):
    """Raised when a run's output is missing or incomplete."""


@dataclass(frozen=True)
class Written:
    """What one write put into a zone: its rows, and the values of each partition it replaced."""

    rows: int
    partitions: list[Row]


def write_processed(
    df: DataFrame,
    path: str,
    *,
    rebalance: bool = True,
    partition_by: tuple[str, ...] = S.PARTITION_NAMES,
) -> int:
    """Write curated rows with dynamic partition replacement; returns the rows handed to the write."""
    return write_recorded(df, path, rebalance=rebalance, partition_by=partition_by).rows


def write_recorded(
    df: DataFrame,
    path: str,
    *,
    rebalance: bool = True,
    partition_by: tuple[str, ...] = S.PARTITION_NAMES,
) -> Written:
    """Write curated rows with dynamic partition replacement and record exactly what was written.

    Rows and partitions are observed during the write itself, so no second
    pass or listing is needed to reconcile. ``rebalance`` asks adaptive
    execution to shuffle by the partition columns, splitting a hot origin
    over several files and merging small ones, instead of every task writing
    a file per origin.
    """
    obs = Observation("written")
    # Observed after the shuffle: an empty one is dropped from the plan, and its observations with it.
    out = df.hint("rebalance", *partition_by) if rebalance else df
    replace_partitions(
        out.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(F.struct(*partition_by)).alias("partitions")), path, partition_by
    )
    return Written(int(obs.get["rows"]), list(obs.get["partitions"]))


def write_batch(df: DataFrame, path: str) -> None:
    """The same write inside a stream's micro-batch, where observations are not delivered."""
    replace_partitions(df.hint("rebalance", *S.PARTITION_NAMES), path, S.PARTITION_NAMES)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write rows as they are dealt out over tasks, replacing the partitions they have rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def replace_day(df: DataFrame, path: str, run_date: str | _dt.date, *, count_rows: bool = True) -> int | None:
    """Replace every partition of one day, including origins the new rows no longer have.

    The day's folder is overwritten statically with the new rows partitioned
    by origin; other days are never touched. Returns the rows written, observed
    during the write, unless ``count_rows`` is off (inside a stream's
    micro-batch, where observations are not delivered).
    """
    d = parse_run_date(run_date)
    day_path = f"{path.rstrip('/')}/year={d.year}/month={d.month}/day={d.day}"
    rows = df.where(
        (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    ).drop("year", "month", "day")
    obs = Observation("replaced") if count_rows else None
    if obs is not None:
        rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        rows.hint("rebalance", "origin")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("origin")
        .parquet(day_path)
    )
    return int(obs.get["rows"]) if obs is not None else None


def read_processed(spark: SparkSession, path: str) -> DataFrame:
    """The processed zone with its declared schema; partition columns come from folder names.

    Given the folders of the days, Spark lists them all in one job instead of one job for each.
    """
    reader = spark.read.schema(S.curated_schema())
    if any(name.startswith("year=") for name in list_folders(spark, path)):
        return reader.option("basePath", path).parquet(f"{path.rstrip('/')}/year=*/month=*/day=*")
    return reader.parquet(path)


def read_for_counts(spark: SparkSession, path: str) -> DataFrame:
    """The zone in a session of its own, where row counts per partition come from Parquet footers.

    Spark pushes counts into the scan only with its newer Parquet reader, which is set per session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return read_processed(session, path)


def read_day(spark: SparkSession, path: str, run_date: str | _dt.date) -> DataFrame:
    """One day of the processed zone; the filter prunes every other day's folders."""
    d = parse_run_date(run_date)
    return read_processed(spark, path).where(
        (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
    )


def _day_path(path: str, year: int | None, month: int | None, day: int | None) -> str:
    """The folder of a day; Spark names a missing value's folder ``__HIVE_DEFAULT_PARTITION__``."""
    parts = (("year", year), ("month", month), ("day", day))
    return "/".join([path.rstrip("/"), *(f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in parts)])


def written_rows(spark: SparkSession, path: str, written: Written) -> dict[Row, int]:
    """Rows that each partition of a load holds now; only the folders of their days are listed."""
    if not written.partitions:
        return {}
    days = sorted({_day_path(path, r["year"], r["month"], r["day"]) for r in written.partitions})
    found = spark.read.schema(S.curated_schema()).option("basePath", path).parquet(*days).groupBy(*S.PARTITION_NAMES).count()
    ours = set(written.partitions)
    return {r[:-1]: r["count"] for r in found.collect() if r[:-1] in ours}


def partition_counts(spark: SparkSession, path: str, *, name: str = "row_count") -> DataFrame:
    """Rows per ``year, month, day, origin`` over the whole zone (empty when it does not exist)."""
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], f"year int, month int, day int, origin string, {name} bigint"
        )
    return read_for_counts(spark, path).groupBy(*S.PARTITION_NAMES).agg(F.count(F.lit(1)).alias(name))


def partition_layout(spark: SparkSession, path: str, where=None) -> DataFrame:
    """Per partition: distinct Parquet data files and rows, from file metadata and one scan."""
    df = read_processed(spark, path)
    if where is not None:
        df = df.where(where)
    return df.groupBy(*S.PARTITION_NAMES).agg(
        F.count_distinct(F.col("_metadata.file_path")).alias("parquet_files"),
        F.count(F.lit(1)).alias("row_count"),
    )


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def verify_output(spark: SparkSession, path: str, run_date: str | _dt.date) -> DataFrame:
    """Partitions of the run date with their Parquet file and row counts; fails when there are none.

    Only the run date's folders are read. An absent day and an origin folder
    holding no Parquet file are reported as different failures.
    """
    d = parse_run_date(run_date)
    day_path = f"{path.rstrip('/')}/year={d.year}/month={d.month}/day={d.day}"
    origins = [n for n in list_folders(spark, day_path) if n.startswith("origin=")]
    if not origins:
        raise OutputCheckError(f"no output partition exists for run date {d.isoformat()}")
    layout = partition_layout(
        spark, path,
        (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day),
    ).cache()
    found = layout.count()
    if found < len(origins):
        layout.unpersist()
        raise OutputCheckError(
            f"{len(origins) - found} partition(s) of run date {d.isoformat()} hold no Parquet file"
        )
    return layout


def register_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register the zone as a partitioned Parquet table and discover its partitions.

    After later loads call :func:`add_partitions`, or :func:`discover_partitions`
    to list the whole zone; until then the catalog does not know their folders.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in S.curated_schema().fields)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(S.PARTITION_NAMES)}) LOCATION '{path}'"
    )
    discover_partitions(spark, table)
    return spark.table(table)


def add_partitions(spark: SparkSession, table: str, written: Written, at_once: int = 500) -> None:
    """Make the partitions of one load known to the catalog, without listing the rest of the zone."""
    types = {f.name: f.dataType.simpleString() for f in S.curated_schema().fields}

    def value(name: str, x: object) -> str:
        text = str(x).replace("\\", "\\\\").replace("'", "\\'")
        return "NULL" if x is None else f"'{text}'" if types[name] == "string" else str(x)

    specs = [f"PARTITION ({', '.join(f'{k}={value(k, v)}' for k, v in r.asDict().items())})" for r in written.partitions]
    for start in range(0, len(specs), at_once):
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(specs[start:start + at_once])}")


def discover_partitions(spark: SparkSession, table: str) -> None:
    spark.catalog.recoverPartitions(table)


def compact(spark: SparkSession, path: str, target: str, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite the zone at ``path`` into ``target`` with few files per partition.

    Each partition gets ``max(1, ceil(bytes / target_file_bytes))`` files:
    rows are shuffled by partition columns plus a deterministic bucket (a
    hash of the row, so a retried task sends every row to the same bucket),
    and each bucket lands in one task. Readers switch to ``target`` only once
    it is complete -- by path or with :func:`swap_table_location` -- so none
    ever sees a partition with rows missing or doubled. Returns rows and
    files per partition of the new location.
    """
    zone = read_processed(spark, path)
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/", 1).alias("_folder")
    # The listing alone has the sizes; no file is opened for them.
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(
        f"{path.rstrip('/')}/year=*/month=*/day=*"
    )
    sizes = listing.select(folder, "length").groupBy("_folder").agg(
        F.greatest(F.lit(1), F.ceil(F.sum("length") / F.lit(target_file_bytes))).alias("_files")
    )
    row_hash = F.xxhash64(*[F.col(n) for n in zone.columns])
    planned = (
        zone.select("*", folder).join(sizes, "_folder")
        .withColumn("_bucket", F.pmod(row_hash, F.col("_files")))
        .repartition(*S.PARTITION_NAMES, "_bucket")
        .drop("_folder", "_files", "_bucket")
    )
    planned.write.mode("errorifexists").partitionBy(*S.PARTITION_NAMES).parquet(target)
    return partition_layout(spark, target).select(
        *S.PARTITION_NAMES, F.col("row_count").alias("rows"), F.col("parquet_files").alias("files_after")
    )


def swap_table_location(spark: SparkSession, table: str, new_path: str) -> None:
    """Point a registered table at a new location in one catalog update, then rediscover partitions."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new_path}'")
    discover_partitions(spark, table)


def expected_files(partition_bytes: int, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    return max(1, math.ceil(partition_bytes / target_file_bytes))
