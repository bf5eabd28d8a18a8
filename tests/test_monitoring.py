"""Feedback attachment edge cases, the drift fixture and the approximate queries."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from talentspark.operators import logs
from talentspark.plans import monitoring, telemetry
from talentspark.sources.tables import HIRE_FEEDBACK, PREDICTION_LOGS


def ts(h, m, s=0):
    return datetime(2026, 5, 4, h, m, s, tzinfo=timezone.utc)


def log_row(i, t, job, app, p, outcome=None, applicant=None, job_fields=None):
    return (i, t, job, app, p, outcome, json.dumps(applicant or {}), json.dumps(job_fields or {}))


def test_feedback_targets_the_latest_earlier_score(spark):
    # Made-up log and feedback rows covering ties, late scores, redelivery and corrections.
    logs_df = spark.createDataFrame([
        log_row(1, ts(10, 0), "V1", "A1", 0.1), log_row(2, ts(10, 5), "V1", "A1", 0.2),
        log_row(3, ts(10, 5), "V1", "A1", 0.3), log_row(4, ts(11, 0), "V1", "A1", 0.4),
        log_row(5, ts(10, 0), "V1", "a1", 0.5), log_row(6, ts(9, 0), "V2", "A2", 0.6, True),
    ], PREDICTION_LOGS)
    feedback = spark.createDataFrame([
        (10, ts(10, 5), "V1", "A1", True), (10, ts(10, 5), "V1", "A1", True),
        (11, ts(10, 30), "V1", "A1", False), (12, ts(9, 0), "V1", "A1", True),
        (13, ts(12, 0), "V3", "A9", True), (14, ts(12, 0), "V1", None, True),
    ], HIRE_FEEDBACK)
    valid = logs.validate_feedback(feedback)
    assert sorted(r["feedback_id"] for r in valid.collect()) == [10, 11, 12, 13]
    assert [r["missing_fields"] for r in logs.rejected_feedback(feedback).collect()] == [["codigo_profissional"]]
    out = {r["id"]: r["actual_outcome"] for r in logs.attach_feedback(logs_df, valid).collect()}
    # 10 and 11 both target id 3 (equal times: larger id); the later message wins.
    assert out == {1: None, 2: None, 3: False, 4: None, 5: None, 6: True}
    unmatched = sorted(r["feedback_id"] for r in logs.unmatched_feedback(logs_df, valid).collect())
    assert unmatched == [12, 13]


def test_rerunning_the_drift_report_leaves_the_metrics_table_unchanged(spark, sf001, scratch_dir):
    first = monitoring.drift_report(spark, sf001, scratch_dir)
    rows = sorted(map(tuple, first.collect()))
    second = monitoring.drift_report(spark, sf001, scratch_dir)
    assert sorted(map(tuple, second.collect())) == rows
    runs = spark.read.parquet(f"{scratch_dir}/drift_runs").count()
    assert runs == len({r[0] for r in rows})


def test_latency_quantiles_are_values_of_rank_within_one_percent(spark, sf001):
    approx = {(r["service"], r["endpoint"]): r for r in telemetry.latency_quantiles_approx(spark, sf001).collect()}
    events = telemetry.service_events(spark, sf001).filter("kind = 'http_request' AND duration_s IS NOT NULL")
    values = {}
    for r in events.select("service", "endpoint", "duration_s").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert approx[key]["n"] == n
        for q, col in ((0.5, "p50_s"), (0.95, "p95_s"), (0.99, "p99_s")):
            v = approx[key][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_applicant_estimates_are_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    approx = monitoring.approx_distinct_applicants(spark, data_dir)
    exact = (monitoring.prediction_logs(spark, data_dir)
             .groupBy("codigo_vaga", F.to_date("timestamp").alias("day"))
             .agg(F.countDistinct("codigo_profissional").alias("exact")))
    joined = approx.join(exact, ["codigo_vaga", "day"]).collect()
    assert len(joined) == approx.count()
    assert all(abs(r["applicants"] - r["exact"]) <= 0.05 * r["exact"] and r["applicants"] <= r["n_scores"]
               for r in joined)


def test_large_groups_keep_the_sketch(spark):
    # Made-up log: one job-day group with 3000 distinct applicants, one with 3.
    from talentspark.operators import logs as log_ops
    rows = [(i, ts(10, 0), "V1", f"A{i}", 0.5, None, "{}", "{}") for i in range(3000)]
    rows += [(10_000 + i, ts(11, 0), "V2", f"B{i % 3}", 0.5, None, "{}", "{}") for i in range(9)]
    out = {r["codigo_vaga"]: r for r in log_ops.approx_distinct_applicants(
        spark.createDataFrame(rows, PREDICTION_LOGS)).collect()}
    assert out["V2"]["applicants"] == 3 and out["V2"]["n_scores"] == 9
    assert abs(out["V1"]["applicants"] - 3000) <= 0.05 * 3000
