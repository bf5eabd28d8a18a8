"""Streams equal their batch jobs, whatever the batch boundaries, also after a restart."""

from __future__ import annotations

import math
import os
import shutil

import pyarrow.parquet as pq
import pytest

from talentspark.plans import common, monitoring, serving, telemetry
from talentspark.streaming import jobs as streaming
from tests.support import rows_of_spark

STATIC = ["applicants", "job_postings", "prospect_lists", "prediction_logs", "hire_feedback",
          "service_events", "gauge_samples", "score_requests"]


def staged_folder(source: str, target: str, streamed: str, parts: int, order: str | None = None) -> list:
    """Copy the static tables and cut the streamed one into ``parts`` files; return the file paths."""
    os.makedirs(target, exist_ok=True)
    for name in STATIC:
        if name != streamed:
            shutil.copyfile(f"{source}/{name}.parquet", f"{target}/{name}.parquet")
    table = pq.read_table(f"{source}/{streamed}.parquet")
    if order:
        table = table.sort_by(order)
    size = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = f"{target}/{streamed}-{i:02d}.parquet"
        pq.write_table(table.slice(i * size, size), path + ".staged")
        paths.append(path)
    return paths


def release(paths: list) -> None:
    for p in paths:
        if os.path.exists(p + ".staged"):
            os.rename(p + ".staged", p)


def test_stream_event_rate_equals_batch_after_restart(spark, sf001, scratch_dir):
    data = f"{scratch_dir}/data"
    paths = staged_folder(sf001, data, "service_events", 3)
    release(paths[:2])
    streaming.stream_event_rate(spark, data, f"{scratch_dir}/out", max_files_per_trigger=1)
    release(paths[2:])
    result = streaming.stream_event_rate(spark, data, f"{scratch_dir}/out", max_files_per_trigger=1)
    assert rows_of_spark(result) == rows_of_spark(telemetry.event_rate(spark, sf001))


def test_stream_feedback_equals_attach_feedback(spark, sf001, scratch_dir):
    data = f"{scratch_dir}/data"
    paths = staged_folder(sf001, data, "hire_feedback", 4)
    release(paths[:1])
    streaming.stream_feedback(spark, data, f"{scratch_dir}/out", max_files_per_trigger=1)
    release(paths[1:])
    result = streaming.stream_feedback(spark, data, f"{scratch_dir}/out", max_files_per_trigger=1)
    expected = monitoring.attach_feedback(spark, sf001).select("id", "codigo_vaga", "codigo_profissional",
                                                               "actual_outcome")
    assert rows_of_spark(result) == rows_of_spark(expected)


def test_stream_drift_equals_drift_report_with_late_rows(spark, sf001, scratch_dir):
    data = f"{scratch_dir}/data"
    paths = staged_folder(sf001, data, "prediction_logs", 3, order="id")
    release(paths[:2])
    streaming.stream_drift(spark, data, f"{scratch_dir}/out", max_files_per_trigger=1)
    release(paths[2:])
    result = streaming.stream_drift(spark, data, f"{scratch_dir}/out", max_files_per_trigger=1)
    expected = monitoring.drift_report(spark, sf001, f"{scratch_dir}/batch_metrics")
    assert rows_of_spark(result) == rows_of_spark(expected)


def test_stream_scoring_equals_rank_requests(spark, sf001, scratch_dir):
    data = f"{scratch_dir}/data"
    paths = staged_folder(sf001, data, "score_requests", 3, order="request_id")
    release(paths)
    common.remember_model(spark, data, common.model_path(spark, sf001))
    result = streaming.stream_scoring(spark, data, f"{scratch_dir}/out", max_files_per_trigger=1)
    again = streaming.stream_scoring(spark, data, f"{scratch_dir}/out", max_files_per_trigger=1)
    expected = serving.rank_requests(spark, sf001)
    assert rows_of_spark(result, 9) == rows_of_spark(expected, 9)
    assert again.count() == result.count()


def rows_as_folder(source: str, path: str, parts: int = 3) -> None:
    """Write a table the way Spark does: a folder of part files."""
    table = pq.read_table(source)
    os.makedirs(path)
    size = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), f"{path}/part-{i:05d}.parquet")


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch_dir):
    data = f"{scratch_dir}/data"
    os.makedirs(data)
    for name in ("service_events", "hire_feedback", "prediction_logs"):
        rows_as_folder(f"{sf0001}/{name}.parquet", f"{data}/{name}.parquet")
    events = rows_of_spark(streaming.stream_event_rate(spark, data))
    assert events and events == rows_of_spark(telemetry.event_rate(spark, sf0001))
    attached = monitoring.attach_feedback(spark, sf0001).select("id", "codigo_vaga", "codigo_profissional", "actual_outcome")
    assert rows_of_spark(streaming.stream_feedback(spark, data)) == rows_of_spark(attached)


def test_scores_logged_after_their_feedback_get_its_outcome(spark, sf0001, scratch_dir):
    data = f"{scratch_dir}/data"
    release(staged_folder(sf0001, data, "hire_feedback", 1))
    logs = pq.read_table(f"{sf0001}/prediction_logs.parquet")
    pq.write_table(logs.slice(0, logs.num_rows // 2), f"{data}/prediction_logs.parquet")
    streaming.stream_feedback(spark, data, f"{scratch_dir}/out")
    pq.write_table(logs, f"{data}/prediction_logs.parquet")
    attached = monitoring.attach_feedback(spark, sf0001).select("id", "codigo_vaga", "codigo_profissional", "actual_outcome")
    assert rows_of_spark(streaming.stream_feedback(spark, data, f"{scratch_dir}/out")) == rows_of_spark(attached)


def test_drift_report_follows_feedback_that_comes_after_the_scores(spark, sf001, scratch_dir):
    data = f"{scratch_dir}/data"
    release(staged_folder(sf001, data, "prediction_logs", 1))
    feedback = pq.read_table(f"{sf001}/hire_feedback.parquet")
    pq.write_table(feedback.slice(0, feedback.num_rows // 2), f"{data}/hire_feedback.parquet")
    streaming.stream_drift(spark, data, f"{scratch_dir}/out")
    pq.write_table(feedback, f"{data}/hire_feedback.parquet")
    assert rows_of_spark(streaming.stream_drift(spark, data, f"{scratch_dir}/out")) == rows_of_spark(monitoring.drift_report(spark, sf001))
