"""Every job with reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from talentspark.plans import monitoring, telemetry
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("job,sql", [
    (monitoring.daily_model_quality, monitoring.DAILY_MODEL_QUALITY_SQL),
    (monitoring.approx_distinct_applicants, None),
    (monitoring.categorical_drift, monitoring.CATEGORICAL_DRIFT_SQL),
    (telemetry.event_rate, telemetry.EVENT_RATE_SQL),
    (monitoring.scan_log_window, monitoring.LOG_WINDOW_SQL),
], ids=["daily_model_quality", "approx_distinct_applicants", "categorical_drift", "event_rate", "scan_log_window"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, job, sql):
    utc_rows = rows_of_spark(job(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        local_rows = rows_of_spark(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local_rows == utc_rows
    if sql:
        assert_same_rows(utc_rows, rows_of_duck(duck(sf001), sql))
