"""Physical plan shapes that the jobs rely on to scale."""

from __future__ import annotations

from talentspark.plans import monitoring, serving, training


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns_and_push_filters(spark, sf001):
    plan = plan_of(training.extract_skills(spark, sf001))
    applicant_scan = [line for line in plan.splitlines() if "applicants.parquet" in line][0]
    assert "objetivo_profissional" in applicant_scan and "email" not in applicant_scan
    assert "PushedFilters: [IsNotNull(codigo_profissional)]" in applicant_scan


def test_log_window_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(monitoring.scan_log_window(spark, sf001))
    scan = [line for line in plan.splitlines() if "prediction_logs.parquet" in line][0]
    assert "GreaterThanOrEqual(timestamp" in scan and "LessThan(timestamp" in scan


def test_shortlists_limit_each_job_before_the_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan_of(monitoring.job_shortlists(spark, sf001))


def test_recommendations_never_pair_everything(spark, sf001):
    plan = plan_of(serving.recommend_candidates(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_udfs_in_the_jobs(spark, sf001):
    for job in (training.assemble_features, serving.backtest, monitoring.drift_report):
        plan = plan_of(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
