"""The lasting prediction log under appended scores, feedback, late rows and reruns."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from talentspark.operators import logs
from talentspark.plans import monitoring, prediction_log, serving
from talentspark.sources.tables import HIRE_FEEDBACK, PREDICTION_LOGS
from tests.support import duck, rows_of_duck, rows_of_spark


def at(day: int, hour: int) -> datetime:
    return datetime(2026, 5, day, hour, tzinfo=timezone.utc)


def scores(spark, rows):
    return spark.createDataFrame([(i, t, "V", a, p, o, "{}", "{}") for i, t, a, p, o in rows], PREDICTION_LOGS)


def outcomes(log) -> dict:
    return {r["id"]: r["actual_outcome"] for r in log.read().collect()}


def test_only_changed_days_are_written_again(spark, scratch_dir):
    log = prediction_log.open_log(spark, f"{scratch_dir}/log")
    assert log.read() is None and log.version() == 0
    first = scores(spark, [(1, at(4, 9), "A", 0.5, None), (2, at(5, 9), "A", 0.5, True), (3, at(6, 9), "B", 0.5, None)])
    prediction_log.append_scores(log, first)
    prediction_log.append_scores(log, first)
    assert log.version() == 1
    feedback = spark.createDataFrame([(1, at(4, 12), "V", "A", True), (2, at(7, 1), "V", "B", False)], HIRE_FEEDBACK)
    before = log._manifest()["parts"]
    prediction_log.settle_outcomes(log, feedback)
    assert outcomes(log) == {1: True, 2: True, 3: False}
    after = log._manifest()["parts"]
    assert [day for day in after if after[day] != before[day]] == ["2026-05-04", "2026-05-06"]
    prediction_log.settle_outcomes(log, feedback)
    assert log.version() == 2 and log.read(version=1).filter("id = 1 and actual_outcome is null").count() == 1


def test_a_score_that_arrives_late_takes_the_message_from_the_earlier_one(spark, scratch_dir):
    log = prediction_log.open_log(spark, f"{scratch_dir}/log")
    feedback = spark.createDataFrame([(1, at(4, 12), "V", "A", True)], HIRE_FEEDBACK)
    prediction_log.append_scores(log, scores(spark, [(1, at(4, 9), "A", 0.5, False)]))
    prediction_log.settle_outcomes(log, feedback)
    assert outcomes(log) == {1: True}
    prediction_log.append_scores(log, scores(spark, [(2, at(4, 11), "A", 0.5, None)]))
    prediction_log.settle_outcomes(log, feedback)
    assert outcomes(log) == {1: False, 2: True}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_maintained_log_holds_old_and_new_scores_and_stays_put(spark, data_root, scratch_dir, folder):
    data_dir = f"{data_root}/{folder}"
    kept = rows_of_spark(prediction_log.maintain_prediction_log(spark, data_dir, scratch_dir))
    log = prediction_log.open_log(spark, f"{scratch_dir}/log")
    metrics, version = rows_of_spark(spark.read.parquet(f"{scratch_dir}/drift/metrics")), log.version()
    ids = [row[0] for row in kept]
    assert len(set(ids)) == len(ids) == monitoring.prediction_logs(spark, data_dir).count() + serving.expand_requests(spark, data_dir).count()
    learned = log.read().select("id", "predicted_probability").filter(F.col("id") >= 1_000_000)
    learned.coalesce(1).write.parquet(f"{scratch_dir}/learned")
    expected = rows_of_duck(duck(data_dir), prediction_log.MAINTAINED_LOG_SQL.format(
        learned=f"read_parquet('{scratch_dir}/learned/*.parquet')"))
    assert kept == expected
    assert log.read().filter("id >= 1000000 and (input_features_job is null or input_features_applicant is null)").count() == 0
    assert rows_of_spark(prediction_log.maintain_prediction_log(spark, data_dir, scratch_dir)) == kept
    assert log.version() == version and rows_of_spark(spark.read.parquet(f"{scratch_dir}/drift/metrics")) == metrics
    assert metrics and set(logs.LOG_COLUMNS) <= set(log.read().columns)
