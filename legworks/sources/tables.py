"""Loading the landing tables a job reads.

The landing area is described by a few Parquet tables kept side by side in
one folder: ``flight_rows`` (one row per landed CSV data line, every field
text), ``csv_lines`` (raw text of landed files), ``landed_files`` (the
listing), ``load_requests`` and the reference lists ``airports`` and
``carriers``. Column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "flight_rows", "csv_lines", "landed_files", "load_requests", "airports", "carriers",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landing table by name from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def flight_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_rows")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")


def landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "load_requests")


def airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "airports")


def carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "carriers")
