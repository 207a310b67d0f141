"""Held-out accuracy of the delay models on legs after the training cut-off."""

import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from legworks import jobs
from legworks import schema as S
from tests.helpers import leg, text_rows


def _truth(spark, folder):
    return jobs.current_legs(spark, folder).select(*S.LEG_KEY, "arr_delay_minutes", "dep_delay_minutes", "cancelled")


def test_risk_model_ranks_late_legs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = jobs.delay_risk_model(spark, folder).join(_truth(spark, folder), list(S.LEG_KEY))
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    labelled = scored.withColumn("label", (F.col("arr_delay_minutes") > 15).cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc >= 0.55


@pytest.mark.parametrize("job", [jobs.delay_risk_model, jobs.arrival_delay_regression])
def test_models_read_stored_legs_instead_of_cleaning_them_for_every_pass(spark, scratch, job):
    """The legs are made up."""
    rows = [
        leg(flight_number=str(k), flight_date=day, scheduled_dep=f"{day}T10:00:00", arr_delay_minutes=str(k * 5), dep_delay_minutes=str(k * 4))
        for k in range(8) for day in ("2025-07-14", "2025-08-14")
    ]
    text_rows(spark, rows).write.parquet(f"{scratch}/flight_rows.parquet")
    scored = job(spark, scratch)
    assert "Window" not in scored._jdf.queryExecution().optimizedPlan().toString()
    assert scored.count() == 8


def test_nowcast_ranks_late_legs_of_later_weeks(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = jobs.delay_nowcast(spark, folder)
    # What models see of the legs is stored once, not worked out again for every week.
    assert "Window" not in scored._jdf.queryExecution().optimizedPlan().toString()
    scored = scored.cache()
    truth = _truth(spark, folder).where("flight_date >= '2025-07-07' and not coalesce(cancelled, false) and arr_delay_minutes is not null")
    labelled = scored.join(truth, list(S.LEG_KEY)).withColumn("label", (F.col("arr_delay_minutes") > 15).cast("double"))
    assert scored.count() == truth.count() == labelled.where("score between 0 and 1").count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc >= 0.58, auc


def test_regression_beats_the_training_median(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = _truth(spark, folder)
    train = truth.where(
        (F.col("flight_date") < F.lit("2025-08-01").cast("date"))
        & (F.coalesce(F.col("cancelled"), F.lit(False)) == F.lit(False))
        & F.col("arr_delay_minutes").isNotNull() & F.col("dep_delay_minutes").isNotNull()
    )
    median = train.agg(F.percentile("arr_delay_minutes", 0.5)).collect()[0][0]
    scored = jobs.arrival_delay_regression(spark, folder).join(truth, list(S.LEG_KEY))
    errors = scored.agg(
        F.avg(F.abs(F.col("predicted_arr_delay") - F.col("arr_delay_minutes"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("arr_delay_minutes"))).alias("median"),
    ).collect()[0]
    assert errors.model <= 0.8 * errors.median
