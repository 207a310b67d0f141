"""Physical plans of the main jobs: filters reach the scan, aggregations combine map-side."""

import os

from legworks import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_landing_day_filter_and_pruning_reach_the_scan(spark, data_dir):
    plan = _plan(jobs.route_bucket_counts(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(ingest_date), EqualTo(ingest_date," in plan
    assert "ReadSchema: struct<ingest_date:date,origin:string,dest:string,arr_delay_minutes:string>" in plan
    assert "partial_count" in plan
    assert "PythonUDF" not in plan


def test_current_legs_limit_each_key_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.dedupe_flight_legs(spark, os.path.join(data_dir, "sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_airports_are_broadcast(spark, data_dir):
    plan = _plan(jobs.utc_block_times(spark, os.path.join(data_dir, "sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_curation_of_the_landing_table_never_shuffles(spark, data_dir):
    plan = _plan(jobs.curate_flights(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" not in plan and "PythonUDF" not in plan


def test_file_profile_shuffles_digests_instead_of_the_text(spark, data_dir):
    plan = _plan(jobs.source_file_profile(spark, os.path.join(data_dir, "sf0.001")))
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert shuffles and not any("airline_name" in line for line in shuffles)
