"""Landing existing CSV files: whole folders, byte for byte, under their landing date.

A source folder is one batch. The first lines of all its files are read before any file is copied, and
one wrong header refuses the whole batch. Spark deals the files out to tasks, which stream them from the
source's file system to a hidden folder of the landing area, a block at a time. Once every copy is
complete they are moved to their places. A landing that stops at any point leaves nothing half written
in sight, and repeating it finishes the rest.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping
from itertools import zip_longest
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legworks.operators import landing as L
from legworks.sources.raw import DATASET, qualified_path
from legworks.workspace import new_location

BLOCK = 1 << 22


class EmptyBatchError(ValueError):
    """Raised when a source folder has no CSV file."""


def _address(spark: SparkSession, path: str) -> str:
    """The full address of a path, with special characters escaped as Arrow wants them."""
    return quote(qualified_path(spark, path).rstrip("/"), safe=":/@")


def _blocks(files: pafs.FileSystem, path: str) -> Iterator[bytes]:
    with files.open_input_stream(path) as stream:
        while block := stream.read(BLOCK):
            yield block


def _first_line(files: pafs.FileSystem, path: str) -> str:
    line = b""
    for block in _blocks(files, path):
        line += block
        if b"\n" in block:
            break
    return line.split(b"\n", 1)[0].decode("utf-8", "replace")


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every CSV file in some folders, also in folders inside them."""
    for batch in batches:
        for row in batch.to_pylist():
            files, top = pafs.FileSystem.from_uri(row["folder"])
            found = files.get_file_info(pafs.FileSelector(top, recursive=True))
            names = [posixpath.relpath(f.path, top) for f in found if f.type == pafs.FileType.File and f.extension.lower() == "csv"]
            yield pa.RecordBatch.from_pylist([row | {"name": n} for n in names], pa.schema([*batch.schema, ("name", pa.string())]))


def _with_header(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        headers = []
        for row in batch.to_pylist():
            files, top = pafs.FileSystem.from_uri(row["folder"])
            headers.append(_first_line(files, f"{top}/{row['name']}"))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(headers, pa.string())], [*batch.schema.names, "header"])


def _same(source: pafs.FileSystem, a: str, target: pafs.FileSystem, b: str) -> bool:
    found = target.get_file_info(b)
    if found.type != pafs.FileType.File or found.size != source.get_file_info(a).size:
        return False
    return all(x == y for x, y in zip_longest(_blocks(source, a), _blocks(target, b)))


def _copied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copy each file to a hidden name of its own, unless it has landed already; ``staged`` is that name."""
    for batch in batches:
        staged, lengths = [], []
        for row in batch.to_pylist():
            source, top = pafs.FileSystem.from_uri(row["folder"])
            target, root = pafs.FileSystem.from_uri(row["root"])
            path, place, hidden, length = f"{top}/{row['name']}", f"{root}/{row['path']}", f"{root}/{row['hidden']}", 0
            if _same(source, path, target, place):
                staged.append(None)
                lengths.append(target.get_file_info(place).size)
                continue
            copy = f"{hidden}/{uuid.uuid4().hex}"  # a second attempt of this task never writes to the first one's file
            target.create_dir(hidden, recursive=True)
            with target.open_output_stream(copy) as out:
                for block in _blocks(source, path):
                    length += out.write(block)
            staged.append(copy)
            lengths.append(length)
        yield pa.RecordBatch.from_arrays(
            [batch["root"], batch["path"], pa.array(staged, pa.string()), pa.array(lengths, pa.int64())], ["root", "path", "staged", "length"])


def _published(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Move complete copies to their places. An attempt that comes second finds them moved."""
    for batch in batches:
        for row in batch.to_pylist():
            target, root = pafs.FileSystem.from_uri(row["root"])
            place = f"{root}/{row['path']}"
            if row["staged"] and target.get_file_info(row["staged"]).type == pafs.FileType.File:
                target.create_dir(posixpath.dirname(place), recursive=True)
                target.move(row["staged"], place)
            if target.get_file_info(place).size != row["length"]:
                raise OSError(f"{row['path']} did not land completely")
        yield batch.select(["path", "length"])


def land_csv_files(
    spark: SparkSession,
    folders: Mapping[str, str | _dt.date | None],
    raw_root: str,
    *,
    dry_run: bool = False,
    dataset: str = DATASET,
    expected: int = L.EXPECTED_FIELDS,
) -> DataFrame:
    """Land source folders under ``raw/<dataset>/ingest_date=...``, each refused whole if a header is wrong.

    ``folders`` names the landing date of each source folder; None stands for today. Every ``.csv`` file
    keeps its name and its bytes. Files that landed before with the same bytes are left alone, and so is
    everything else under the date. A dry run reads the headers only. Folders must be reachable from
    every executor, by a path or address that Arrow's file systems understand.

    Returns one row per source file: path under ``raw_root``, ingest_date, columns (fields of its first
    line, split on every comma), landed, and length in bytes, null if it did not land. Raises
    :class:`EmptyBatchError` before anything lands if a folder has no CSV file.
    """
    today = _dt.date.today()
    batches = [(_address(spark, folder), _dt.date.fromisoformat(str(day or today))) for folder, day in folders.items()]
    tasks = min(max(1, len(batches)), 4 * spark.sparkContext.defaultParallelism)
    table = spark.createDataFrame(batches, "folder string, ingest_date date").repartition(tasks)
    listed = T.StructType([*table.schema.fields, T.StructField("name", T.StringType())])
    headed = T.StructType([*listed.fields, T.StructField("header", T.StringType())])
    relative = F.concat(F.lit(f"raw/{dataset}/ingest_date="), F.col("ingest_date").cast("string"), F.lit("/"), "name")
    # Headers are read once and kept, so that a file that changes meanwhile can't pass half of the check.
    location = new_location(spark, "landing-headers")
    (
        table.mapInArrow(_listed, listed).repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(_with_header, headed)
        .select("*", relative.alias("path"), L.naive_field_count(L.strip_line_end(F.col("header"))).alias("columns"))
        .drop("header").write.parquet(location)
    )
    files = spark.read.parquet(location)
    empty = table.join(files, "folder", "left_anti").select("folder").limit(5).collect()
    if empty:
        raise EmptyBatchError("no CSV file in " + ", ".join(sorted(r["folder"] for r in empty)))
    twice = files.groupBy("path").count().where("count > 1").limit(5).collect()
    if twice:
        raise ValueError("several source files would land as " + ", ".join(sorted(r["path"] for r in twice)))
    refused = files.where(F.col("columns") != expected).select("folder").distinct().withColumn("refused", F.lit(True))
    judged = files.join(refused, "folder", "left").withColumn("refused", F.coalesce("refused", F.lit(False)))
    report = ["path", "ingest_date", "columns"]
    if dry_run:
        return judged.select(*report, F.lit(False).alias("landed"), F.lit(None).cast("long").alias("length"))
    root = _address(spark, raw_root)
    hidden = f"raw/{dataset}/_landing-{uuid.uuid4().hex[:12]}"
    accepted = judged.where(~F.col("refused")).select("folder", "name", F.lit(root).alias("root"), "path", F.lit(hidden).alias("hidden"))
    copies, landed = new_location(spark, "landing-copies"), new_location(spark, "landing-landed")
    try:
        spread = accepted.repartition(4 * spark.sparkContext.defaultParallelism)
        spread.mapInArrow(_copied, "root string, path string, staged string, length long").write.parquet(copies)
        # All copies of all batches are complete before the first one shows.
        spark.read.parquet(copies).mapInArrow(_published, "path string, length long").write.parquet(landed)
    finally:
        target, top = pafs.FileSystem.from_uri(root)
        if target.get_file_info(f"{top}/{hidden}").type == pafs.FileType.Directory:  # may hold copies of attempts that failed
            target.delete_dir(f"{top}/{hidden}")
    found = spark.read.parquet(landed)
    return judged.join(found, "path", "left").select(*report, F.col("length").isNotNull().alias("landed"), "length")
