"""Reading landed CSV lines whose files don't keep the declared column order.

A file's own header says what its fields are. Names are matched to the declared columns whatever their
order and case, so a feed that adds, drops or moves columns still loads with every value in its place.
Lines that can't be placed are kept apart with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legworks import schema as S
from legworks.operators.landing import csv_fields, strip_line_end, without_bom

NO_HEADER, NO_ROUTE, REPEATED_COLUMN, FIELD_COUNT = "no header", "no origin or dest column", "column named twice", "field count differs from header"


def read_headers(csv_lines: DataFrame) -> DataFrame:
    """Per file: how many fields its header has, where each declared column stands, and what rules it out.

    ``places`` holds 1-based positions in the order of the schema, 0 for an absent column.
    """
    names = F.transform(csv_fields(without_bom(strip_line_end(F.col("line")))), lambda x: F.lower(F.trim(x)))
    known = F.array(*[F.lit(n) for n in S.FLIGHT_NAMES])
    declared = F.filter("names", lambda x: F.array_contains(known, x))
    return csv_lines.where("line_no = 1").select("file_id", names.alias("names")).select(
        "file_id",
        F.size("names").alias("header_fields"),
        F.array(*[F.array_position("names", n) for n in S.FLIGHT_NAMES]).alias("places"),
        F.when(~(F.array_contains("names", "origin") & F.array_contains("names", "dest")), NO_ROUTE)
        .when(F.size(declared) > F.size(F.array_distinct(declared)), REPEATED_COLUMN).alias("refused"),
    )


def place_fields(csv_lines: DataFrame) -> DataFrame:
    """Every non-empty data line of ``csv_lines`` (file_id, line_no, line) with its declared columns as text.

    Columns outside the schema are dropped, absent ones are null. ``reason`` says why a line can't be
    loaded, and is null for the others. Lines before a byte-order mark or carriage return are stripped of it.
    """
    line = strip_line_end(F.col("line"))
    lines = csv_lines.where("line_no > 1").select("file_id", "line_no", line.alias("line")).where("line <> ''")
    fields = lines.select("*", csv_fields(F.col("line")).alias("fields")).join(read_headers(csv_lines), "file_id", "left")
    reason = (
        F.when(F.col("places").isNull(), NO_HEADER).when(F.col("refused").isNotNull(), F.col("refused"))
        .when(F.size("fields") != F.col("header_fields"), FIELD_COUNT)
    )
    values = [F.when(F.col("places")[k] > 0, F.get("fields", (F.col("places")[k] - 1).cast("int"))).alias(n) for k, n in enumerate(S.FLIGHT_NAMES)]
    return fields.select("file_id", "line_no", "line", reason.alias("reason"), *values)
