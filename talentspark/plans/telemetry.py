"""Dashboard jobs over service telemetry and scraped gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentspark.operators import telemetry
from talentspark.sources.tables import read_table


def service_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_events")


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.event_totals(service_events(spark, data_dir))


def event_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.event_rate(service_events(spark, data_dir))


def mean_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.mean_latency(service_events(spark, data_dir))


def bucket_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.bucket_histogram(service_events(spark, data_dir))


def histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.histogram_quantile(service_events(spark, data_dir))


def error_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.error_ratio(service_events(spark, data_dir))


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.latest_gauges(read_table(spark, data_dir, "gauge_samples"))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.latency_quantiles_approx(service_events(spark, data_dir))


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables registered under their own names.

_BOUNDS = "[0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, 'Infinity'::DOUBLE]"


def _bucket(seconds: int) -> str:
    step = seconds * 1_000_000
    return f"make_timestamp(CAST(floor(epoch_us(ts) / {step}) AS BIGINT) * {step})"


EVENT_TOTALS_SQL = """
SELECT service, kind, method, endpoint, status_code, count(*) AS n FROM service_events GROUP BY ALL
"""

EVENT_RATE_SQL = f"""
SELECT {_bucket(60)} AS minute, service, kind, CASE WHEN kind = 'http_request' THEN endpoint END AS endpoint,
       count(*) AS n, count(*) / 60.0 AS per_second
FROM service_events GROUP BY ALL
"""

MEAN_LATENCY_SQL = f"""
WITH r AS (SELECT {_bucket(300)} AS bucket_start, service, endpoint, duration_s FROM service_events
           WHERE kind = 'http_request' AND duration_s IS NOT NULL)
SELECT bucket_start, service, endpoint, count(*) AS n, avg(duration_s) AS mean_s FROM r
WHERE endpoint IS NOT NULL GROUP BY ALL
UNION ALL
SELECT bucket_start, service, NULL, count(*), avg(duration_s) FROM r GROUP BY bucket_start, service
"""

BUCKET_HISTOGRAM_SQL = f"""
WITH v AS (
  SELECT 'http_request_duration_seconds' AS series, service, method, endpoint, status_code, duration_s AS v
  FROM service_events WHERE kind = 'http_request' AND duration_s IS NOT NULL
  UNION ALL
  SELECT 'applicants_per_prediction_request', service, NULL, NULL, NULL, n_applicants
  FROM service_events WHERE kind = 'prediction_success' AND n_applicants IS NOT NULL
  UNION ALL
  SELECT 'drift_calculation_seconds', service, NULL, NULL, NULL, duration_s
  FROM service_events WHERE kind = 'drift_run' AND duration_s IS NOT NULL),
g AS (SELECT series, service, method, endpoint, status_code, sum(v) AS total, count(*) AS count,
             list(v) AS vals FROM v GROUP BY ALL)
SELECT series, service, method, endpoint, status_code, le,
       len(list_filter(vals, lambda x: x <= le)) AS cumulative_count, total, count
FROM g, (SELECT unnest({_BOUNDS}) AS le)
"""

HISTOGRAM_QUANTILE_SQL = f"""
WITH r AS (SELECT {_bucket(300)} AS bucket_start, service, endpoint, duration_s FROM service_events
           WHERE kind = 'http_request' AND duration_s IS NOT NULL),
b AS (SELECT unnest({_BOUNDS}) AS le, generate_subscripts({_BOUNDS}, 1) AS i),
c AS (SELECT bucket_start, service, endpoint, b.i, b.le, count(*) FILTER (WHERE duration_s <= b.le) AS c,
             (SELECT count(*) FROM r r2 WHERE r2.bucket_start = r.bucket_start AND r2.service = r.service
                AND r2.endpoint IS NOT DISTINCT FROM r.endpoint) AS n
      FROM r, b GROUP BY bucket_start, service, endpoint, b.i, b.le),
k AS (SELECT *, lag(le, 1, 0.0) OVER w AS lo, lag(c, 1, 0) OVER w AS c_prev FROM c
      WINDOW w AS (PARTITION BY bucket_start, service, endpoint ORDER BY i)),
f AS (SELECT *, row_number() OVER (PARTITION BY bucket_start, service, endpoint ORDER BY i) AS o
      FROM k WHERE c >= 0.95 * n)
SELECT bucket_start, service, endpoint, n,
       CASE WHEN le = 'Infinity'::DOUBLE THEN 10.0 ELSE lo + (le - lo) * (0.95 * n - c_prev) / (c - c_prev) END AS p95_s
FROM f WHERE o = 1
"""

ERROR_RATIO_SQL = f"""
WITH span AS (SELECT min({_bucket(300)}) AS lo, max({_bucket(300)}) AS hi FROM service_events),
cal AS (SELECT unnest(generate_series(lo, hi, INTERVAL 5 MINUTE)) AS bucket_start FROM span),
r AS (SELECT {_bucket(300)} AS bucket_start, count(*) AS n, count(*) FILTER (WHERE status_code = 500) AS n500,
             count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS n5xx
      FROM service_events WHERE kind = 'http_request' GROUP BY 1)
SELECT cal.bucket_start, coalesce(n, 0) AS n_requests, coalesce(n500, 0) / 300.0 AS rate_500_per_s,
       CASE WHEN coalesce(n, 0) > 0 THEN 100.0 * n5xx / n ELSE 0.0 END AS pct_5xx
FROM cal LEFT JOIN r USING (bucket_start)
"""

LATEST_GAUGES_SQL = """
SELECT instance, gauge, feature, sample_ts, value
FROM (SELECT *, row_number() OVER (PARTITION BY instance, gauge, feature ORDER BY sample_ts DESC, value DESC) AS r
      FROM gauge_samples WHERE value IS NOT NULL AND NOT isnan(value)) WHERE r = 1
"""
