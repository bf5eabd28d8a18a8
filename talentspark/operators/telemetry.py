"""Service telemetry analytics over an event table.

The services count requests, successes, failed applicants and drift runs,
time requests and drift runs in cumulative-bucket histograms and publish
gauges.  These are the dashboard's queries, computed from raw events: each
is one grouped aggregation (with partial, map-side aggregation), so hot
endpoints or incident windows add rows to tasks but never gather a group
in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentspark.functions.timeutil import bucket_start

# Default latency histogram bounds of the services (seconds), +Inf last.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                  float("inf")]
BUCKET_S = 300
GROUP_LABELS = ["service", "kind", "method", "endpoint", "status_code"]


def event_totals(events: DataFrame) -> DataFrame:
    """Events per (service, kind, method, endpoint, status); NULL labels group together."""
    return events.groupBy(*GROUP_LABELS).agg(F.count(F.lit(1)).alias("n"))


def minute_counts(events: DataFrame) -> DataFrame:
    """Events per UTC minute, service, kind and endpoint (endpoint only for requests)."""
    endpoint = F.when(F.col("kind") == "http_request", F.col("endpoint"))
    return (events.select(bucket_start(F.col("ts"), 60).alias("minute"), "service", "kind",
                          endpoint.alias("endpoint"))
            .groupBy("minute", "service", "kind", "endpoint").agg(F.count(F.lit(1)).alias("n")))


def event_rate(events: DataFrame) -> DataFrame:
    return minute_counts(events).withColumn("per_second", F.col("n") / 60.0)


def requests_with_latency(events: DataFrame) -> DataFrame:
    return events.filter((F.col("kind") == "http_request") & F.col("duration_s").isNotNull())


def mean_latency(events: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Mean request latency per bucket and endpoint, plus a per-service row with endpoint NULL.

    Requests without an endpoint count only in the per-service row, so the
    NULL endpoint always means "all endpoints".
    """
    timed = requests_with_latency(events).withColumn("bucket_start", bucket_start(F.col("ts"), bucket_s))
    grouped = (timed.groupingSets([["bucket_start", "service", "endpoint"], ["bucket_start", "service"]],
                                  "bucket_start", "service", "endpoint")
               .agg(F.count(F.lit(1)).alias("n"), F.avg("duration_s").alias("mean_s"),
                    F.grouping_id().alias("_set")))
    per_endpoint_or_total = (F.col("_set") != 0) | F.col("endpoint").isNotNull()
    return grouped.filter(per_endpoint_or_total).select(
        "bucket_start", "service", "endpoint", F.col("n").cast("long"), "mean_s")


def _bound_lits() -> list:
    return [F.lit(b) for b in LATENCY_BOUNDS]


def cumulative_buckets(value: Column) -> list:
    return [F.count_if(value <= F.lit(b)) for b in LATENCY_BOUNDS]


def bucket_histogram(events: DataFrame) -> DataFrame:
    """Cumulative ``le`` buckets, sum and count of the three exported histograms."""
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    series = [
        requests_with_latency(events).select(
            F.lit("http_request_duration_seconds").alias("series"), "service", "method", "endpoint",
            "status_code", F.col("duration_s").alias("v")),
        events.filter((F.col("kind") == "prediction_success") & F.col("n_applicants").isNotNull()).select(
            F.lit("applicants_per_prediction_request").alias("series"), "service", null_s.alias("method"),
            null_s.alias("endpoint"), null_i.alias("status_code"), F.col("n_applicants").cast("double").alias("v")),
        events.filter((F.col("kind") == "drift_run") & F.col("duration_s").isNotNull()).select(
            F.lit("drift_calculation_seconds").alias("series"), "service", null_s.alias("method"),
            null_s.alias("endpoint"), null_i.alias("status_code"), F.col("duration_s").alias("v")),
    ]
    values = series[0].unionByName(series[1]).unionByName(series[2])
    keys = ["series", "service", "method", "endpoint", "status_code"]
    agg = values.groupBy(*keys).agg(
        F.array(*[c for c in cumulative_buckets(F.col("v"))]).alias("cum"),
        F.sum("v").alias("total"), F.count(F.lit(1)).alias("count"))
    pairs = F.arrays_zip(F.array(*_bound_lits()).alias("le"), F.col("cum").alias("cumulative_count"))
    return (agg.select(*keys, F.inline(pairs), "total", "count")
            .select(*keys, "le", F.col("cumulative_count").cast("long"), "total", F.col("count").cast("long")))


def histogram_quantile(events: DataFrame, q: float = 0.95, bucket_s: int = BUCKET_S) -> DataFrame:
    """Quantile per bucket and endpoint, interpolated linearly inside a histogram bucket.

    The first bound whose cumulative count reaches ``q * n`` holds the
    quantile; the +Inf bucket answers with the largest finite bound.
    """
    finite = [b for b in LATENCY_BOUNDS if b != float("inf")]
    timed = requests_with_latency(events).withColumn("bucket_start", bucket_start(F.col("ts"), bucket_s))
    agg = timed.groupBy("bucket_start", "service", "endpoint").agg(
        F.count(F.lit(1)).alias("n"), F.array(*cumulative_buckets(F.col("duration_s"))).alias("cum"))
    rank = F.lit(q) * F.col("n")
    idx = F.array_position(F.transform("cum", lambda c: c >= rank), True)  # 1-based
    bounds = F.array(*_bound_lits())
    hi = F.element_at(bounds, idx.cast("int"))
    lo = F.when(idx > 1, F.element_at(bounds, (idx - 1).cast("int"))).otherwise(F.lit(0.0))
    c_hi = F.element_at("cum", idx.cast("int")).cast("double")
    c_lo = F.when(idx > 1, F.element_at("cum", (idx - 1).cast("int"))).otherwise(F.lit(0)).cast("double")
    value = F.when(idx == len(LATENCY_BOUNDS), F.lit(finite[-1])) \
        .otherwise(lo + (hi - lo) * (rank - c_lo) / (c_hi - c_lo))
    return agg.select("bucket_start", "service", "endpoint", F.col("n").cast("long"), value.alias("p95_s"))


def error_ratio(events: DataFrame, bucket_s: int = BUCKET_S) -> DataFrame:
    """Per bucket from the first to the last event: 500s per second and percent 5xx, 0 when idle."""
    spark = events.sparkSession
    requests = events.filter(F.col("kind") == "http_request")
    code = F.col("status_code")
    per_bucket = (requests.withColumn("bucket_start", bucket_start(F.col("ts"), bucket_s))
                  .groupBy("bucket_start")
                  .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(code == 500).alias("n_500"),
                       F.count_if((code >= 500) & (code <= 599)).alias("n_5xx")))
    step = bucket_s * 1_000_000
    span = events.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame([], "bucket_start timestamp, n_requests long, rate_500_per_s double, pct_5xx double")
    first = span["lo"] // step * step
    n_buckets = span["hi"] // step - span["lo"] // step + 1
    calendar = spark.range(n_buckets).select(
        F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(step)).alias("bucket_start"))
    joined = calendar.join(per_bucket, "bucket_start", "left")
    n = F.coalesce(F.col("n_requests"), F.lit(0))
    return joined.select(
        "bucket_start", n.cast("long").alias("n_requests"),
        (F.coalesce(F.col("n_500"), F.lit(0)) / F.lit(float(bucket_s))).alias("rate_500_per_s"),
        F.when(n > 0, 100.0 * F.col("n_5xx") / n).otherwise(F.lit(0.0)).alias("pct_5xx"))


def latest_gauges(samples: DataFrame) -> DataFrame:
    """Latest counted sample per (instance, gauge, feature); ties by larger value."""
    counted = samples.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return (counted.groupBy("instance", "gauge", "feature")
            .agg(F.max(F.struct("sample_ts", "value")).alias("s"))
            .select("instance", "gauge", "feature", "s.sample_ts", "s.value"))


def latency_quantiles_approx(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 latency per service and endpoint (rank error below n/accuracy)."""
    q = F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy)
    return (requests_with_latency(events).groupBy("service", "endpoint")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("service", "endpoint", F.col("n").cast("long"), F.col("q")[0].alias("p50_s"),
                    F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s")))
