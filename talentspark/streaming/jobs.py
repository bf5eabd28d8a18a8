"""The streaming jobs and the tables they maintain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.functions.timeutil import bucket_start, utc_date
from talentspark.operators import drift, logs, telemetry
from talentspark.operators import requests as req
from talentspark.session import run_folder
from talentspark.sources import bundle
from talentspark.sources.tables import read_stream_table, read_table


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop.

    A later call with the same checkpoint resumes after the last committed
    batch.
    """
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Union of all batch folders under ``root`` (empty with ``schema`` before the first)."""
    try:
        return spark.read.parquet(root)
    except AnalysisException as error:  # no batch written yet
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return spark.createDataFrame([], schema)
        raise


# ------------------------------------------------------------ telemetry counts

MINUTE_SCHEMA = "minute timestamp, service string, kind string, endpoint string, n long, batch_id int"


def event_rate_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        telemetry.minute_counts(batch).write.mode("overwrite").parquet(batch_path(f"{out_dir}/partials", batch_id))
    return handle


def event_rate_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-minute counts: the sum over batches, so late events count in their own minute."""
    partials = read_batches(spark, f"{out_dir}/partials", MINUTE_SCHEMA)
    return (partials.groupBy("minute", "service", "kind", "endpoint").agg(F.sum("n").alias("n"))
            .select("minute", "service", "kind", "endpoint", F.col("n").cast("long"),
                    (F.col("n") / 60.0).alias("per_second")))


def stream_event_rate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-minute request, success and error counts current as telemetry streams in."""
    out_dir = out_dir or run_folder(spark, "stream_event_rate")
    run_available(read_stream_table(spark, data_dir, "service_events", max_files_per_trigger), event_rate_handler(out_dir),
                  f"{out_dir}/checkpoint")
    return event_rate_table(spark, out_dir)


# --------------------------------------------------------------------- scoring

def scoring_handler(spark: SparkSession, model_dir: str, out_dir: str) -> Callable[[DataFrame, int], None]:
    model = bundle.load_model(spark, model_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        target = batch_path(out_dir, batch_id)
        req.rejected_requests(batch).write.mode("overwrite").parquet(f"{target}/rejected")
        ranked = req.rank_requests(batch, model)
        ranked.write.mode("overwrite").parquet(f"{target}/ranked_full")
        stored = spark.read.parquet(f"{target}/ranked_full")
        (req.prediction_log_rows(stored).withColumn("date", utc_date(F.col("timestamp")))
         .write.mode("overwrite").parquet(f"{target}/prediction_log"))
    return handle


def stream_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Score, rank and log scoring requests as they arrive."""
    from talentspark.plans import common
    out_dir = out_dir or run_folder(spark, "stream_scoring")
    handler = scoring_handler(spark, common.model_path(spark, data_dir), f"{out_dir}/batches")
    run_available(read_stream_table(spark, data_dir, "score_requests", max_files_per_trigger), handler, f"{out_dir}/checkpoint")
    ranked = spark.read.option("basePath", f"{out_dir}/batches").parquet(f"{out_dir}/batches/*/ranked_full")
    return ranked.select(*req.RANKED_COLUMNS)


# -------------------------------------------------------------------- feedback

FEEDBACK_SCHEMA = ("feedback_id long, feedback_ts timestamp, codigo_vaga string, "
                   "codigo_profissional string, was_hired boolean, batch_id int")


def feedback_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    """Store the valid messages of a batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        logs.validate_feedback(batch).write.mode("overwrite").parquet(batch_path(f"{out_dir}/messages", batch_id))
    return handle


def stream_feedback(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply hiring feedback to the prediction log continuously, redeliveries included.

    The stream keeps the messages; the log's outcomes follow from all messages
    and scores there are when it is read.  So a message that comes before its
    pair's score is applied as soon as the score is logged.
    """
    out_dir = out_dir or run_folder(spark, "stream_feedback")
    run_available(read_stream_table(spark, data_dir, "hire_feedback", max_files_per_trigger),
                  feedback_handler(out_dir), f"{out_dir}/checkpoint")
    messages = logs.deduplicate_feedback(read_batches(spark, f"{out_dir}/messages", FEEDBACK_SCHEMA).drop("batch_id"))
    attached = logs.attach_feedback(read_table(spark, data_dir, "prediction_logs"), messages.select(*logs.FEEDBACK_COLUMNS))
    return attached.select("id", "codigo_vaga", "codigo_profissional", "actual_outcome")


# ----------------------------------------------------------------------- drift

LOG_STORE_SCHEMA = ("id long, timestamp timestamp, codigo_vaga string, codigo_profissional string, "
                    "predicted_probability double, actual_outcome boolean, batch_id int")


def refresh_drift(stored: DataFrame, changed: DataFrame, feedback: DataFrame, out_dir: str) -> None:
    """Recompute the report of every tick that rows logged at the ``changed`` times count in.

    Only log rows of those ticks' buckets are read again.  Rows of a tick are
    replaced whole (dynamic partition overwrite on ``window_end``).
    """
    step = drift.STEP_S
    reach = (drift.RECENT_S + drift.BASELINE_S) // step

    def shifted(time: str, steps: Column, name: str) -> Column:
        return F.timestamp_micros(F.unix_micros(time) + steps * F.lit(step * 1_000_000)).alias(name)

    steps = F.explode(F.sequence(F.lit(1), F.lit(reach))).alias("k")
    ticks = (changed.select(bucket_start(F.col("timestamp"), step).alias("bucket")).distinct()
             .select("bucket", steps).select(shifted("bucket", F.col("k"), "window_end")).distinct())
    buckets = ticks.select("window_end", steps).select(shifted("window_end", -F.col("k"), "bucket")).distinct()
    window = (stored.withColumn("bucket", bucket_start(F.col("timestamp"), step))
              .join(buckets, "bucket", "left_semi").drop("bucket"))
    # Outcomes of the window's rows depend on their pairs' whole history, and only on it.
    history = stored.join(window.select(*logs.PAIR).distinct(), logs.PAIR, "left_semi")
    attached = logs.attach_feedback(history, feedback).join(window.select("id"), "id", "left_semi")
    report = drift.drift_report(drift.resolve_log_features(window), attached).join(ticks, "window_end", "left_semi")
    drift.write_drift_metrics(report, f"{out_dir}/metrics")


def drift_handler(spark: SparkSession, feedback: DataFrame, out_dir: str) -> Callable[[DataFrame, int], None]:
    """Store the batch's log rows, then refresh every tick they can change.

    By changing which score a message labels, a row can also change the
    outcome of earlier rows of its pair, so the ticks of those rows count too.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(f"{out_dir}/logs", batch_id))
        pairs = spark.read.parquet(batch_path(f"{out_dir}/logs", batch_id)).select(*logs.PAIR).distinct()
        stored = read_batches(spark, f"{out_dir}/logs", LOG_STORE_SCHEMA).filter(F.col("batch_id") <= batch_id) \
            .drop("batch_id")
        refresh_drift(stored, stored.join(pairs, logs.PAIR, "left_semi"), feedback, out_dir)
    return handle


def apply_new_feedback(spark: SparkSession, feedback: DataFrame, out_dir: str) -> None:
    """Refresh the ticks whose outcomes change through messages that came since the last run."""
    seen = read_batches(spark, f"{out_dir}/feedback", "feedback_id long, batch_id int")
    new = feedback.join(seen, "feedback_id", "left_anti")
    stored = read_batches(spark, f"{out_dir}/logs", LOG_STORE_SCHEMA).drop("batch_id")
    touched = stored.join(new.select(*logs.PAIR).distinct(), logs.PAIR, "left_semi")
    if not touched.isEmpty():
        refresh_drift(stored, touched, feedback, out_dir)
    run = (seen.agg(F.max("batch_id")).first()[0] or 0) + 1
    new.select("feedback_id").write.mode("overwrite").parquet(batch_path(f"{out_dir}/feedback", run))


def stream_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit the drift report from the prediction log read as a stream, late rows and late feedback included."""
    out_dir = out_dir or run_folder(spark, "stream_drift")
    feedback = logs.validate_feedback(read_table(spark, data_dir, "hire_feedback"))
    apply_new_feedback(spark, feedback, out_dir)
    run_available(read_stream_table(spark, data_dir, "prediction_logs", max_files_per_trigger), drift_handler(spark, feedback, out_dir),
                  f"{out_dir}/checkpoint")
    return read_batches(spark, f"{out_dir}/metrics",
                        "window_end timestamp, metric_name string, feature_name string, metric_value double") \
        .select(*drift.METRIC_COLUMNS)
