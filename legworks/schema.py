"""The flight table contract.

One declaration drives the strict CSV reader, the lenient cast plan, the
rule suite and the output contract: column names in file order, declared
types, which columns are required, and the proposed leg key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    kind: str  # one of: string, int, date, timestamp, boolean
    required: bool = False


# The 27 columns of a landed flight row, in file order, with their declared
# types and whether the schema documents them as non-null.
FLIGHT_COLUMNS: tuple[Column, ...] = (
    Column("flight_date", "date", True),
    Column("airline_code", "string", True),
    Column("airline_name", "string"),
    Column("flight_number", "string", True),
    Column("tail_number", "string"),
    Column("origin", "string", True),
    Column("origin_city", "string"),
    Column("dest", "string", True),
    Column("dest_city", "string"),
    Column("scheduled_dep", "timestamp", True),
    Column("dep_time", "timestamp"),
    Column("dep_delay_minutes", "int"),
    Column("scheduled_arr", "timestamp", True),
    Column("arr_time", "timestamp"),
    Column("arr_delay_minutes", "int"),
    Column("cancelled", "boolean", True),
    Column("cancellation_code", "string"),
    Column("diverted", "boolean", True),
    Column("wheels_off", "timestamp"),
    Column("wheels_on", "timestamp"),
    Column("taxi_out_minutes", "int"),
    Column("taxi_in_minutes", "int"),
    Column("air_time_minutes", "int"),
    Column("distance_miles", "int"),
    Column("equipment", "string"),
    Column("data_source", "string", True),
    Column("ingest_ts", "timestamp", True),
)

FLIGHT_NAMES: tuple[str, ...] = tuple(c.name for c in FLIGHT_COLUMNS)
REQUIRED_NAMES: tuple[str, ...] = tuple(c.name for c in FLIGHT_COLUMNS if c.required)

# The proposed leg key; never enforced by the files, checked by the rules.
LEG_KEY: tuple[str, ...] = (
    "flight_date", "origin", "dest", "airline_code", "flight_number", "scheduled_dep",
)

# Columns added by curation, in output order.
DERIVED_NAMES: tuple[str, ...] = ("route", "delay_bucket", "year", "month", "day")
PARTITION_NAMES: tuple[str, ...] = ("year", "month", "day", "origin")

# Columns the transform needs in its input, and the ones its output must have.
TRANSFORM_INPUT_NAMES: tuple[str, ...] = ("origin", "dest")
OUTPUT_CONTRACT_NAMES: tuple[str, ...] = ("origin", "year", "month", "day", "route", "delay_bucket")

# Columns that a landing adds to the 27 flight fields.
LANDING_NAMES: tuple[str, ...] = ("file_id", "ingest_date")

CODE_NAMES: tuple[str, ...] = ("origin", "dest", "airline_code")
INT_NAMES = tuple(c.name for c in FLIGHT_COLUMNS if c.kind == "int")
TIMESTAMP_NAMES = tuple(c.name for c in FLIGHT_COLUMNS if c.kind == "timestamp")
LOCAL_TIME_NAMES = tuple(n for n in TIMESTAMP_NAMES if n != "ingest_ts")
BOOL_NAMES = tuple(c.name for c in FLIGHT_COLUMNS if c.kind == "boolean")
DATE_NAMES = tuple(c.name for c in FLIGHT_COLUMNS if c.kind == "date")
STRING_NAMES = tuple(c.name for c in FLIGHT_COLUMNS if c.kind == "string")

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "boolean": T.BooleanType(),
}


def spark_type(kind: str) -> T.DataType:
    return _SPARK_TYPES[kind]


def flight_schema() -> T.StructType:
    """The typed 27-column schema, every field nullable as files cannot promise more."""
    return T.StructType([T.StructField(c.name, spark_type(c.kind), True) for c in FLIGHT_COLUMNS])


def flight_text_schema() -> T.StructType:
    """The 27 columns read as text, for lenient typing and for rules run before typing."""
    return T.StructType([T.StructField(c.name, T.StringType(), True) for c in FLIGHT_COLUMNS])


def curated_schema() -> T.StructType:
    """The 32 columns of the processed zone, partition columns last as a reader sees them."""
    fields = [f for f in flight_schema().fields if f.name != "origin"]
    fields += [
        T.StructField("route", T.StringType(), True),
        T.StructField("delay_bucket", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("origin", T.StringType(), True),
    ]
    return T.StructType(fields)


def curated_names() -> tuple[str, ...]:
    """Curated output order: the 27 schema columns, then the derived ones."""
    return FLIGHT_NAMES + DERIVED_NAMES
