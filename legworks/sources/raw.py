"""The raw landing area: headed UTF-8 CSV under ``raw/<dataset>/ingest_date=YYYY-MM-DD/``.

Reading comes in two strengths. The *text* read returns the 27 fields as
landed, for rules and lenient typing. The *strict* read enforces the file
contract: the header must be the 27 canonical names in order, every data
line must have 27 fields, and every value must have its declared form. Wrong
field counts stop the scan (``FAILFAST``); bad values stop it through
``raise_error`` inside the typing projection, so strictness costs no extra
pass over the data and a failed load commits nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from legworks import schema as S
from legworks.functions import parse as lp
from legworks.operators import landing as L

DATASET = "flight_delays"

# CSV dialect of the landing area: RFC 4180 quoting, UTF-8, one record per line.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "false",
}


class MalformedLandingError(ValueError):
    """Raised when landed files break the file contract."""


def dataset_root(raw_root: str, dataset: str = DATASET) -> str:
    return f"{raw_root.rstrip('/')}/raw/{dataset}"


def day_folder(raw_root: str, day: str | _dt.date, dataset: str = DATASET) -> str:
    return f"{dataset_root(raw_root, dataset)}/ingest_date={day}"


def landing_date(path: str) -> Column:
    """The landing date in the folder names of a column of file paths."""
    return F.to_date(F.regexp_extract(path, r"ingest_date=(\d{4}-\d{2}-\d{2})", 1))


def _text_schema_with_date() -> T.StructType:
    return T.StructType(
        list(S.flight_text_schema().fields) + [T.StructField("ingest_date", T.DateType(), True)]
    )


def read_text_day(spark: SparkSession, raw_root: str, day: str, *, strict_shape: bool = False) -> DataFrame:
    """One landing day's rows as text, with ``ingest_date`` taken from the folder name.

    Only the day's folder is listed and opened; ``basePath`` keeps partition
    discovery, so ``ingest_date`` still comes from the path. ``strict_shape``
    fails on a line with the wrong number of fields instead of padding it.
    """
    reader = (
        spark.read.schema(_text_schema_with_date())
        .options(**CSV_OPTIONS)
        .option("basePath", dataset_root(raw_root))
        .option("mode", "FAILFAST" if strict_shape else "PERMISSIVE")
    )
    return reader.csv(day_folder(raw_root, day))


def read_text_area(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every landing day as text; filter on ``ingest_date`` to prune folders."""
    return (
        spark.read.schema(_text_schema_with_date())
        .options(**CSV_OPTIONS)
        .csv(dataset_root(raw_root))
    )


def land_raw_batch(
    rows: DataFrame,
    raw_root: str,
    day: str | _dt.date,
    *,
    dry_run: bool = False,
    dataset: str = DATASET,
) -> DataFrame:
    """Land text flight rows as headed CSV under the day's folder, replacing any earlier landing of it.

    Values are written exactly: leading and trailing spaces are kept (the
    CSV writer trims by default) and fields are quoted as needed. Other days
    are untouched. A dry run writes nothing and returns the rows it would
    have landed.
    """
    out = rows.select(*[F.col(n).cast("string") for n in S.FLIGHT_NAMES])
    if dry_run:
        return out
    (
        out.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(day_folder(raw_root, day, dataset))
    )
    return out


def check_shape(spark: SparkSession, paths: list[str]) -> None:
    """Fail unless every file's first line is the canonical header and every other non-blank line has 27 fields.

    One scan of the files as text: per file, the first line (smallest line
    id within the file's first split) is compared exactly -- the CSV
    reader's own header check ignores case -- and data lines are counted
    with commas inside double quotes not separating. The CSV reader cannot
    be trusted with field counts, because it pads or drops fields for the
    columns it was asked for.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        L.strip_line_end(F.col("value")).alias("line"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_id"),
    )
    broken = (
        L.file_shape(lines)
        .where(~F.col("header_ok") | (F.col("bad_lines") > 0))
        .select("file_path", (~F.col("header_ok")).alias("bad_header"), "bad_lines")
    )
    problems = broken.limit(5).collect()
    if problems:
        detail = "; ".join(
            f"{r['file_path']}: " + ("wrong header" if r["bad_header"] else f"{r['bad_lines']} line(s) without 27 fields")
            for r in problems
        )
        raise MalformedLandingError(f"{broken.count()} landing file(s) break the CSV contract, among them {detail}")


def _strict(name: str, kind: str) -> tuple[Column, Column]:
    """(value is acceptable, typed value) for one column of the strict read."""
    c = F.col(name)
    if kind == "string":
        return F.lit(True), c
    missing = c.isNull() | (c == F.lit(""))
    if kind == "int":
        value = F.when(c.rlike(r"\A[+-]?\d+\z"), c.try_cast("int"))
    elif kind == "date":
        value = F.when(lp.iso_date_strict(c), F.try_to_date(c, "yyyy-MM-dd"))
    elif kind == "boolean":
        value = F.when(F.lower(c).isin("true", "false"), F.lower(c) == F.lit("true"))
    else:
        forms = lp.TIMESTAMP_FORMATS[:2]
        if name == "ingest_ts":
            forms = forms + (lp.UTC_TIMESTAMP_FORMAT,)
        value = F.coalesce(*[F.when(c.rlike(rx), F.try_to_timestamp(c, F.lit(fmt))) for rx, fmt in forms])
    return missing | value.isNotNull(), F.when(~missing, value)


def strict_typing(text: DataFrame) -> DataFrame:
    """Type the 27 text columns, failing the job on the first value of the wrong form.

    The check is a filter over all 27 columns, so it is never pruned away:
    every column is parsed and checked whatever the caller later selects,
    and the CSV reader cannot skip the field-count check of unread columns.
    """
    checks = {c.name: _strict(c.name, c.kind) for c in S.FLIGHT_COLUMNS}
    first_bad = F.coalesce(*[
        F.when(~ok, F.concat(F.lit(f"malformed value in column {name}: "), F.coalesce(F.col(name), F.lit(""))))
        for name, (ok, _) in checks.items()
    ])
    guarded = text.where(F.when(first_bad.isNotNull(), F.raise_error(first_bad)).otherwise(F.lit(True)))
    return guarded.withColumns({name: value for name, (_, value) in checks.items()})


def strict_value_failure(text: DataFrame) -> DataFrame:
    """Adds ``bad_value``: the first column whose text breaks the strict read, or null."""
    checks = {c.name: _strict(c.name, c.kind) for c in S.FLIGHT_COLUMNS}
    first_bad = F.coalesce(*[F.when(~ok, F.lit(name)) for name, (ok, _) in checks.items()])
    return text.withColumn("bad_value", first_bad)


def parse_csv_lines(lines: DataFrame, line_column: str = "line") -> DataFrame:
    """The 27 text fields of CSV data lines held in a column (double quotes group a field)."""
    parsed = F.from_csv(F.col(line_column), S.flight_text_schema().simpleString(),
                        {"quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return lines.withColumn("_fields", parsed).select("*", "_fields.*").drop("_fields")


def strict_csv_scan(spark: SparkSession, paths: str | list[str], *, base_path: str | None = None) -> DataFrame:
    """Read landed CSV against the fixed typed schema, failing on any malformed input.

    A text scan first checks every file's header exactly and every line's
    field count (:func:`check_shape`); the typed read then fails on the first
    value that does not have its declared form.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    check_shape(spark, paths)
    reader = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").option("enforceSchema", "false")
    schema = S.flight_text_schema()
    if base_path:
        reader = reader.option("basePath", base_path)
        schema = _text_schema_with_date()
    text = reader.schema(schema).csv(paths)
    return strict_typing(text)


def strict_day_scan(spark: SparkSession, raw_root: str, *days: str | _dt.date) -> DataFrame | None:
    """The strict read of some landing days, or ``None`` when nothing landed for any of them."""
    folders = [f for f in (day_folder(raw_root, day) for day in days) if path_exists(spark, f)]
    return strict_csv_scan(spark, folders, base_path=dataset_root(raw_root)) if folders else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty file under ``root``, recursively: relative path, size and modification time.

    The binary-file source lists files in parallel and never reads their
    contents when only metadata is selected.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length", "modificationTime")
        )
    except AnalysisException:
        return spark.createDataFrame([], "path string, length bigint, modified timestamp")
    prefix = qualified_path(spark, root).rstrip("/") + "/"
    rel = F.when(
        F.startswith(F.col("path"), F.lit(prefix)),
        F.substring(F.col("path"), len(prefix) + 1, 1 << 30),
    ).otherwise(F.col("path"))
    return files.select(rel.alias("path"), "length", F.col("modificationTime").alias("modified"))


def qualified_path(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority), as file listings show it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString())
