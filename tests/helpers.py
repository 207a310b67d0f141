"""Small hand-built landing rows for tests.

Every value here is made up for the tests; rows are given as dicts of the
text fields that matter and the rest are null.
"""

from pyspark.sql import DataFrame, SparkSession

from legworks import schema as S


def text_rows(spark: SparkSession, rows: list[dict], *, landing: bool = True) -> DataFrame:
    names = list(S.FLIGHT_NAMES)
    cols = (["file_id", "ingest_date"] if landing else []) + names
    data = []
    for i, r in enumerate(rows):
        base = [r.get("file_id", 1), r.get("ingest_date", "2025-07-15")] if landing else []
        data.append(tuple(base + [r.get(n) for n in names]))
    ddl = ", ".join(
        (["file_id bigint", "ingest_date string"] if landing else []) + [f"{n} string" for n in names]
    )
    df = spark.createDataFrame(data, ddl)
    if landing:
        df = df.withColumn("ingest_date", df["ingest_date"].cast("date"))
    return df.select(*cols)


def leg(**kw) -> dict:
    """A clean landed leg with sensible defaults; keyword arguments override fields."""
    base = {
        "flight_date": "2025-07-14", "airline_code": "AJ", "airline_name": "Made Up Air",
        "flight_number": "0101", "tail_number": "N100AJ", "origin": "AAA", "origin_city": "Alpha",
        "dest": "BBB", "dest_city": "Beta", "scheduled_dep": "2025-07-14T10:00:00",
        "dep_time": "2025-07-14T10:05:00", "dep_delay_minutes": "5",
        "scheduled_arr": "2025-07-14T12:00:00", "arr_time": "2025-07-14T12:10:00",
        "arr_delay_minutes": "10", "cancelled": "false", "cancellation_code": None, "diverted": "false",
        "wheels_off": "2025-07-14T10:15:00", "wheels_on": "2025-07-14T12:05:00",
        "taxi_out_minutes": "10", "taxi_in_minutes": "5", "air_time_minutes": "110",
        "distance_miles": "800", "equipment": "A320", "data_source": "feed_x",
        "ingest_ts": "2025-07-15T03:00:00Z",
    }
    base.update(kw)
    return base
