"""Daily loads of the processed zone and their catch-up and repair variants.

A daily load reads one landing day strictly, curates it and replaces the
partitions it has rows for. Around it sit the gated load (readiness, rule
gate, load, verification), the dry run, the backfill of queued requests,
the replacement of a whole run date, the flight-date reload that never lets
a late row wipe earlier rows, and the keyed merge of late corrections.
Every load is a handful of Spark actions over one day's data; Spark's driver
only sequences them and collects tiny reports.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legworks import schema as S
from legworks.operators import landing as L
from legworks.operators import quality as Q
from legworks.operators.curate import clean_flights, curate_flights, keep_latest
from legworks.operators.projection import canonical_projection, origin_sentinel, parse_run_date
from legworks.sources import processed as P
from legworks.sources import raw as RAW
from legworks.workspace import new_location, stored


def load_day(
    spark: SparkSession, raw_root: str, processed_path: str, *run_dates: str | _dt.date, partition_by: str = "run_date"
) -> P.Written:
    """Strictly read one landing day, curate it with the run date and write it.

    Returns the rows and partitions written; a day with no folder, or only
    headers, writes nothing. A malformed header, line or value fails before
    any commit. ``partition_by="flight_date"`` files each leg under its own
    date instead of the run date. Several days are written by one job, which
    fails whole.
    """
    strict = RAW.strict_day_scan(spark, raw_root, *map(parse_run_date, run_dates))
    if strict is None:
        return P.Written(0, [])
    # The run date is also the date of the folder. Taken from there, it leaves all days the same compiled code.
    by = "ingest_date" if partition_by == "run_date" else partition_by
    projected = canonical_projection(strict, names=(*S.FLIGHT_NAMES, "ingest_date"))
    return P.write_recorded(curate_flights(projected, None, partition_by=by).drop("ingest_date"), processed_path)


def daily_batch_load(spark: SparkSession, raw_root: str, processed_path: str, run_date: str) -> DataFrame:
    """Run :func:`load_day` and return the run date's partitions read back."""
    load_day(spark, raw_root, processed_path, run_date)
    if not RAW.path_exists(spark, processed_path):
        return spark.createDataFrame([], S.curated_schema()).select(*S.curated_names())
    return P.read_day(spark, processed_path, run_date).select(*S.curated_names())


def dry_run_check(spark: SparkSession, raw_root: str, run_date: str) -> DataFrame:
    """Evaluate the whole load for a date into the no-op sink and report the output schema.

    Every line is read, checked and curated, so malformed input fails the
    dry run as it would fail the load, but nothing is written.
    """
    parse_run_date(run_date)
    strict = RAW.strict_day_scan(spark, raw_root, run_date)
    if strict is None:
        strict = spark.createDataFrame([], S.flight_schema())
    projected = canonical_projection(strict, allowed_extra=("ingest_date",))
    curated = curate_flights(projected, run_date).select(*S.curated_names())
    curated.write.format("noop").mode("overwrite").save()
    rows = [
        (i + 1, f.name, f.dataType.simpleString())
        for i, f in enumerate(curated.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


@dataclass
class Stage:
    stage: str
    status: str
    detail_count: int | None


def run_stages(
    files: int, validate: bool, failing_rules: Callable[[], int | None], load: Callable[[], P.Written], verify: Callable[[P.Written], int]
) -> list[Stage]:
    """Readiness, validation, load and verification of one requested load; the first failure stops the rest.

    ``failing_rules`` counts the error rules that fail, or gives None where the files can't be judged.
    ``verify`` counts the partitions found after the load.
    """
    stages = [Stage("readiness", "passed" if files else "failed", files)]
    if files and not validate:
        stages.append(Stage("validation", "skipped", None))
    elif files:
        failing = failing_rules()
        stages.append(Stage("validation", "passed" if failing == 0 else "failed", failing))
    if stages[-1].status != "failed":
        try:
            written = load()
            stages.append(Stage("load", "passed", written.rows))
        except (RAW.MalformedLandingError, SparkRuntimeException):  # bad input; a lost cluster is no failed load
            stages.append(Stage("load", "failed", None))
    if len(stages) == 3 and stages[-1].status == "passed":
        partitions = verify(written)
        stages.append(Stage("verify", "passed" if partitions else "failed", partitions))
    names = ("readiness", "validation", "load", "verify")
    return stages + [Stage(name, "not_run", None) for name in names[len(stages):]]


STAGE_COLUMNS = "stage string, status string, detail_count bigint"


def gated_daily_load(
    spark: SparkSession,
    raw_root: str,
    processed_path: str,
    run_date: str,
    validate: bool,
) -> DataFrame:
    """Readiness, optional rule gate, load and verification; each stage needs the one before.

    Nothing is written unless files have landed and, when enabled, no
    error rule fails on the day's raw lines.
    """
    def verified(written: P.Written) -> int:
        try:
            return P.verify_output(spark, processed_path, run_date).count()
        except P.OutputCheckError:
            return 0

    stages = run_stages(
        RAW.file_manifest(spark, RAW.day_folder(raw_root, run_date)).count(),
        validate,
        lambda: Q.validation_gate(RAW.read_text_day(spark, raw_root, run_date)).failing_error_rules,
        lambda: load_day(spark, raw_root, processed_path, run_date),
        verified,
    )
    return spark.createDataFrame([(s.stage, s.status, s.detail_count) for s in stages], STAGE_COLUMNS)


@dataclass
class LandingVerdict:
    """What stands against loading a landing date: rules its rows break, and text that the strict read refuses."""

    failing_rules: int = 0
    misshapen: bool = False
    bad_values: bool = False


def judge_landings(spark: SparkSession, raw_root: str, days: Iterable[_dt.date]) -> dict[_dt.date, LandingVerdict]:
    """Judge many landing dates together, in one pass over their lines and two over their rows."""
    verdicts = {day: LandingVerdict() for day in days}
    of_days = F.col("ingest_date").isin([F.lit(d) for d in verdicts])
    lines = spark.read.text(RAW.dataset_root(raw_root)).where(of_days).select(
        F.col("_metadata.file_path").alias("file_path"), L.strip_line_end(F.col("value")).alias("line"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_id"),
    )
    for row in L.file_shape(lines).where(~F.col("header_ok") | (F.col("bad_lines") > 0)).select(RAW.landing_date("file_path")).distinct().collect():
        verdicts[row[0]].misshapen = True
    rows = RAW.read_text_area(spark, raw_root).where(of_days)
    for row in RAW.strict_value_failure(rows).where("bad_value is not null").select("ingest_date").distinct().collect():
        verdicts[row[0]].bad_values = True
    for row in Q.failing_error_rules(rows, "ingest_date").collect():
        verdicts[row["ingest_date"]].failing_rules = row["failing"]
    return verdicts


def load_run_report(spark: SparkSession, raw_root: str, processed_path: str, requests: DataFrame) -> DataFrame:
    """Run every requested load through its gates: one row per request and stage.

    All landing dates are judged first. Requests then load in the order they were made; neighbours that
    can't touch each other's partitions load in one job. A request that fails writes nothing and stops no
    other. Each load is verified by the partitions that it wrote itself. Validation counts the error rules
    that fail over the date's rows; a wrong header or field count fails it without a count. ``requests`` has
    request_id, run_date, requested_ts, validate and partition_by, and is small enough to be collected.
    """
    ordered = requests.select("request_id", "run_date", "validate", "partition_by").orderBy("requested_ts", "request_id").collect()
    listed = RAW.file_manifest(spark, RAW.dataset_root(raw_root)).where("length > 0").groupBy(RAW.landing_date("path").alias("day")).count()
    files = {r["day"]: r["count"] for r in listed.collect()}
    verdicts = judge_landings(spark, raw_root, {r["run_date"] for r in ordered} & files.keys())

    def may_load(request: Row) -> bool:
        verdict = verdicts.get(request["run_date"])
        return verdict is not None and not (verdict.misshapen or verdict.bad_values or request["validate"] and verdict.failing_rules)

    def load(group: list[Row]) -> dict[int, P.Written | None]:
        """What each request of a group wrote; None where its files turn out malformed after all."""
        try:
            written = load_day(spark, raw_root, processed_path, *(r["run_date"] for r in group), partition_by=group[0]["partition_by"])
        except (RAW.MalformedLandingError, SparkRuntimeException):  # bad input; a lost cluster is no failed load
            return {group[0]["request_id"]: None} if len(group) == 1 else {k: v for r in group for k, v in load([r]).items()}
        rows, found = P.written_rows(spark, processed_path, written), {}
        for request in group:
            day = request["run_date"]
            own = [p for p in rows if len(group) == 1 or p[:3] == (day.year, day.month, day.day)]
            found[request["request_id"]] = P.Written(sum(rows[p] for p in own), own)
        return found

    loads: dict[int, P.Written | None] = {}
    for group in independent_loads(r for r in ordered if may_load(r)):
        loads |= load(group)

    def loaded(request: Row) -> P.Written:
        written = loads.get(request["request_id"])
        if written is None:
            raise RAW.MalformedLandingError(f"the files of {request['run_date']} can't be read strictly")
        return written

    def failing_rules(request: Row) -> int | None:
        verdict = verdicts[request["run_date"]]
        return None if verdict.misshapen else verdict.failing_rules

    rows = [
        (r["request_id"], s.stage, s.status, s.detail_count) for r in ordered
        for s in run_stages(files.get(r["run_date"], 0), r["validate"], partial(failing_rules, r), partial(loaded, r), lambda w: len(w.partitions))
    ]
    return spark.createDataFrame(rows, "request_id bigint, " + STAGE_COLUMNS)


def _day(rows: DataFrame, day) -> DataFrame:
    return rows.where(F.col("ingest_date") == F.lit(str(day)).cast("date"))


def by_landing_date(rows: DataFrame) -> DataFrame:
    """``rows`` stored with a folder per landing date, so that each of many loads opens its own day only."""
    path = new_location(rows.sparkSession, "landing-dates")
    rows.hint("rebalance", "ingest_date").write.partitionBy("ingest_date").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def independent_loads(requests: Iterable[Row]) -> Iterator[list[Row]]:
    """Cut requests, in order, into groups whose loads cannot replace each other's partitions.

    Loads by run date touch that date only. A load by flight date may touch any date, so it stands alone.
    """
    group: list[Row] = []
    for request in requests:
        alone = "flight_date" in (request["partition_by"], *(r["partition_by"] for r in group[-1:]))
        if group and (alone or request["run_date"] in {r["run_date"] for r in group}):
            yield group
            group = []
        group.append(request)
    if group:
        yield group


def backfill_run_dates(
    spark: SparkSession, flight_rows: DataFrame, requests: DataFrame, processed_path: str, side_by_side: int = 8
) -> None:
    """One load per request, each replacing the partitions it has rows for, later requests over earlier ones.

    Requests are a small control table collected in order. Up to ``side_by_side`` neighbouring loads run
    at the same time where none can touch another's partitions; all others wait for those before them.
    Rows are cleaned once and stored by landing date. Requests that partition by flight date take
    ``year/month/day`` from each leg's own date.
    """
    ordered = requests.select("request_id", "run_date", "partition_by").orderBy(
        "requested_ts", "request_id"
    ).collect()
    # A request for a date with nothing landed writes nothing; its load is skipped.
    landed = {r["ingest_date"] for r in flight_rows.select("ingest_date").distinct().collect()}
    landings = by_landing_date(clean_flights(flight_rows))

    def load(request: Row) -> None:
        day = request["run_date"]
        P.write_processed(curate_flights(_day(landings, day), day, partition_by=request["partition_by"]), processed_path)

    with ThreadPoolExecutor(side_by_side) as pool:
        for group in independent_loads(r for r in ordered if r["run_date"] in landed):
            list(pool.map(load, group))


def replace_run_date(new_rows: DataFrame, processed_path: str, run_date: str) -> int:
    """Reload a run date so its partitions hold exactly ``new_rows`` curated with it."""
    curated = curate_flights(new_rows, run_date)
    return P.replace_day(curated, processed_path, run_date)


def by_flight_date(rows: DataFrame) -> DataFrame:
    """``rows`` curated and stored with a folder per flight date, so that a rebuild opens only the dates it needs."""
    path = new_location(rows.sparkSession, "flight-dates")
    curated = curate_flights(rows, None, partition_by="flight_date").where("flight_date is not null")
    curated.hint("rebalance", "flight_date").write.partitionBy("flight_date").parquet(path)
    return rows.sparkSession.read.schema(curated.schema).parquet(path)


def reload_flight_dates(kept: DataFrame, processed_path: str, through: _dt.date, touched: Iterable[_dt.date]) -> None:
    """Rebuild the ``touched`` flight dates from all rows that landed up to ``through``.

    Rows of a flight date only accumulate from one landing to the next, so replacing its partition never
    drops an earlier row. A date is one folder with all its origins: a late row rewrites few files.
    ``kept`` comes from :func:`by_flight_date`: curated already and stored by date, its rows are copied without a shuffle.
    """
    rows = kept.where(F.col("flight_date").isin(list(touched)) & (F.col("ingest_date") <= F.lit(through)))
    P.replace_partitions(rows, processed_path, ("year", "month", "day"))


def flight_date_reload(spark: SparkSession, flight_rows: DataFrame, processed_path: str, one_at_a_time: bool = True) -> int:
    """Load every landing date, in order, into a zone partitioned by flight date; returns the rows without a date.

    An index of the flight dates that each landing has rows for limits every load to those. Without
    ``one_at_a_time`` all landings are caught up in one rebuild, which leaves the same zone.
    """
    kept = by_flight_date(flight_rows)
    landings: dict[_dt.date, list[_dt.date]] = {}
    for row in kept.select("ingest_date", "flight_date").distinct().collect():
        landings.setdefault(row["ingest_date"], []).append(row["flight_date"])
    if landings and not one_at_a_time:
        landings = {max(landings): sorted({day for days in landings.values() for day in days})}
    for landing in sorted(landings):
        reload_flight_dates(kept, processed_path, landing, landings[landing])
    return flight_rows.count() - kept.count()


# --- keyed merge of late corrections ---------------------------------------

MERGED_LOG = "_merged_dates"
# A flight date's legs lie in at most so many folders. The merge that would need one more rewrites the date.
MOST_FOLDERS = 8


def _merged_dates(spark: SparkSession, table_path: str) -> set:
    log = f"{table_path.rstrip('/')}/{MERGED_LOG}"
    if not RAW.path_exists(spark, log):
        return set()
    return {r["ingest_date"] for r in spark.read.parquet(log).collect()}


def _leg_versions(spark: SparkSession, table_path: str) -> tuple[int, dict]:
    """The last merge begun, and for each flight date the merges that wrote its present legs."""
    begun = [int(n.removeprefix("merge=")) for n in P.list_folders(spark, f"{table_path}/legs") if n.startswith("merge=")]
    for merge in sorted(begun, reverse=True):
        state = f"{table_path}/states/{merge}"
        if RAW.path_exists(spark, f"{state}/_SUCCESS"):
            rows = spark.read.schema("flight_date date, merge int").parquet(state).collect()
            versions: dict[_dt.date, list[int]] = {}
            for r in rows:
                versions.setdefault(r["flight_date"], []).append(r["merge"])
            return max(begun), versions
    return max(begun, default=0), {}


def _read_legs(spark: SparkSession, table_path: str, versions: dict) -> DataFrame:
    schema = _leg_table_schema()
    if not versions:
        return spark.createDataFrame([], schema)
    with_merge = T.StructType([*schema.fields, T.StructField("merge", T.IntegerType())])

    def read(of: list[_dt.date]) -> DataFrame:
        paths = [f"{table_path}/legs/merge={merge}/flight_date={day}" for day in of for merge in versions[day]]
        return spark.read.schema(with_merge).option("basePath", f"{table_path}/legs").parquet(*paths).select(*schema.names)

    # Only dates in several folders can hold more than one version of a leg.
    settled, merged = ([day for day in versions if (len(versions[day]) > 1) == several] for several in (False, True))
    parts = ([read(settled)] if settled else []) + ([keep_latest(read(merged))] if merged else [])
    return reduce(DataFrame.unionByName, parts)


def merge_batch(spark: SparkSession, batch_legs: DataFrame, table_path: str) -> None:
    """Upsert curated, keyed legs into the leg table, which has one writer at a time.

    The newest version per key wins, so merging a batch twice or out of order changes nothing. The
    batch's legs go to a folder of their own, beside those that hold the earlier legs of its flight
    dates; readers take the newest version from all folders of a date. A few late legs thus don't
    rewrite a whole date: only one that is spread over ``MOST_FOLDERS`` is merged into one folder again.
    Then a new state says which folders hold each date. Until that is complete, readers and later
    merges keep to the state before it, so a merge that stops at any point loses nothing. Replaced
    folders stay for readers that still use them.
    """
    table_path = table_path.rstrip("/")
    legs = batch_legs.select(*_leg_table_schema().names)
    _, versions = _leg_versions(spark, table_path)
    spread = [day for day, folders in versions.items() if len(folders) >= MOST_FOLDERS]
    if spread:
        spread = [r["flight_date"] for r in legs.where(F.col("flight_date").isin(spread)).select("flight_date").distinct().collect()]
        legs = legs.unionByName(_read_legs(spark, table_path, {day: versions[day] for day in spread}))
    _publish(keep_latest(legs), table_path, spread)


def _publish(legs: DataFrame, table_path: str, replaced: list[_dt.date]) -> None:
    """Add ``legs`` to the table, as all that it has of the ``replaced`` flight dates."""
    spark = legs.sparkSession
    last, versions = _leg_versions(spark, table_path)
    written = f"{table_path}/legs/merge={last + 1}"
    legs.hint("rebalance", "flight_date").write.partitionBy("flight_date").parquet(written)
    # A date that has lost all its legs has no folder.
    found = {_dt.date.fromisoformat(n.removeprefix("flight_date=")) for n in P.list_folders(spark, written)}
    if not found and not replaced:
        return
    state = [(day, merge) for day, folders in versions.items() if day not in replaced for merge in folders] + [(day, last + 1) for day in found]
    spark.createDataFrame(state, "flight_date date, merge int").coalesce(1).write.parquet(f"{table_path}/states/{last + 1}")


def withdraw_files(spark: SparkSession, flight_rows: DataFrame, files: DataFrame, table_path: str) -> DataFrame:
    """Take the rows of ``files`` (file_id) out of the leg table; returns what became of each leg they had.

    ``flight_rows`` has every landed row, those of the faulty files too. Only the flight dates that these
    touch are rebuilt, from the rows that remain, and readers switch to them at once. Legs are removed,
    restored to what another landing says, or kept because the faulty row was not the current one.
    Withdrawing twice changes nothing; merging the files' rows again brings the old legs back.
    """
    table_path = table_path.rstrip("/")
    faulty = files.select("file_id", F.lit(True).alias("faulty")).distinct()
    faulty_legs = keyed_legs(flight_rows.join(faulty, "file_id", "left_semi"))
    touched = [r["flight_date"] for r in faulty_legs.select("flight_date").distinct().collect()]
    rows = keyed_legs(flight_rows).where(F.col("flight_date").isin(touched)).join(faulty, "file_id", "left")
    rows = stored(rows.withColumn("faulty", F.col("faulty").isNotNull()), "touched-legs")
    _publish(keep_latest(rows.where(~F.col("faulty"))).select(*_leg_table_schema().names), table_path, touched)
    version = F.struct("ingest_date", "ingest_ts", "file_id")
    had = rows.groupBy(*S.LEG_KEY).agg(F.bool_or("faulty").alias("touched"), F.max_by("faulty", version).alias("was_current")).where("touched")
    left = read_leg_table(spark, table_path).select(*S.LEG_KEY, "ingest_date", "arr_delay_minutes", "cancelled")
    outcome = F.when(F.col("ingest_date").isNull(), "removed").when(F.col("was_current"), "restored").otherwise("kept")
    return had.join(left, list(S.LEG_KEY), "left").select(*S.LEG_KEY, outcome.alias("outcome"), "ingest_date", "arr_delay_minutes", "cancelled")


def _leg_table_schema() -> T.StructType:
    fields = [T.StructField(n, T.LongType() if n == "file_id" else T.DateType(), True) for n in S.LANDING_NAMES]
    typed = {f.name: f for f in S.flight_schema().fields}
    fields += [typed[n] for n in S.FLIGHT_NAMES if n != "flight_date"]
    fields += [T.StructField("route", T.StringType()), T.StructField("delay_bucket", T.StringType())]
    fields += [T.StructField("flight_date", T.DateType())]
    return T.StructType(fields)


def keyed_legs(rows: DataFrame, run_date: str = "2025-09-01") -> DataFrame:
    """Curated rows with a complete key (origin judged before the sentinel)."""
    curated = curate_flights(rows, run_date, sentinel=False)
    return curated.dropna(how="any", subset=list(S.LEG_KEY)).transform(origin_sentinel)


def upsert_late_corrections(spark: SparkSession, flight_rows: DataFrame, table_path: str) -> DataFrame:
    """Merge landing dates one at a time, in date order, into the keyed leg table.

    A log of merged dates is appended after each merge; a restart skips the
    dates already merged, and re-merging one changes nothing.
    """
    done = _merged_dates(spark, table_path)
    days = sorted({r["ingest_date"] for r in flight_rows.select("ingest_date").distinct().collect()} - done)
    landings = by_landing_date(keyed_legs(flight_rows.where(F.col("ingest_date").isin(days))))
    for day in days:
        merge_batch(spark, _day(landings, day), table_path)
        spark.createDataFrame([(day,)], "ingest_date date").coalesce(1).write.mode("append").parquet(
            f"{table_path.rstrip('/')}/{MERGED_LOG}"
        )
    return read_leg_table(spark, table_path)


def read_leg_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current legs, as of the last complete merge."""
    table_path = table_path.rstrip("/")
    return _read_legs(spark, table_path, _leg_versions(spark, table_path)[1])


# --- quarantine ------------------------------------------------------------

def quarantine_load(
    raw: DataFrame, quarantine_path: str, processed_path: str, run_date: str = "2025-09-01"
) -> tuple[int, int]:
    """Split raw rows: rule breakers with their reasons to the quarantine, the rest curated and loaded.

    The rules are deterministic, so each write evaluates them on its own scan
    of the raw rows instead of materialising a flagged copy of the input.
    Counts are observed during the writes. Returns (quarantined, loaded).
    """
    flagged = Q.with_reasons(raw)
    obs = Observation("quarantined")
    bad = flagged.where(F.size("reasons") > 0).observe(obs, F.count(F.lit(1)).alias("rows"))
    good = flagged.where(F.size("reasons") == 0).drop("reasons")
    bad.write.mode("errorifexists").parquet(quarantine_path)
    loaded = P.write_processed(curate_flights(good, run_date), processed_path)
    return int(obs.get["rows"]), loaded
