"""The prediction log: hiring feedback, as-of outcome attachment and log analytics.

Parquet has no in-place update, so outcomes are attached by a set operation:
each feedback message targets the latest log row of its (job, applicant)
pair scored at or before the message time.  Only pairs that received
feedback take part in that step, which keeps it to a small slice of the log.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentspark.functions.timeutil import utc_date

PAIR = ["codigo_vaga", "codigo_profissional"]
FEEDBACK_FIELDS = ["codigo_vaga", "codigo_profissional", "was_hired"]
FEEDBACK_COLUMNS = ["feedback_id", "feedback_ts", "codigo_vaga", "codigo_profissional", "was_hired"]
LOG_COLUMNS = ["id", "timestamp", "codigo_vaga", "codigo_profissional", "predicted_probability", "actual_outcome"]


def deduplicate_feedback(feedback: DataFrame) -> DataFrame:
    """One row per message; redelivered copies are identical rows with the same id."""
    return feedback.dropDuplicates(["feedback_id"])


def validate_feedback(feedback: DataFrame) -> DataFrame:
    ok = F.lit(True)
    for f in FEEDBACK_FIELDS:
        ok = ok & F.col(f).isNotNull()
    return deduplicate_feedback(feedback).filter(ok).select(*FEEDBACK_COLUMNS)


def rejected_feedback(feedback: DataFrame) -> DataFrame:
    """Messages missing a required field, with the names of the missing fields."""
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FEEDBACK_FIELDS]))
    return (deduplicate_feedback(feedback).select(*FEEDBACK_COLUMNS, missing.alias("missing_fields"))
            .filter(F.size("missing_fields") > 0))


def feedback_targets(logs: DataFrame, feedback: DataFrame) -> DataFrame:
    """Each valid message with ``target_id``: the log row it labels, or NULL.

    Scores and messages of a pair are merged in time order - on equal times a
    score comes before a message, and scores by id - and a message takes the
    last score seen.  Logs of pairs without feedback are filtered out first by
    a semi join.

    The merge runs in two levels so that a pair scored very often is never
    gathered into one task: first within (pair, UTC day), then, for messages
    with no earlier score on their own day, over the last score of each
    earlier day of the pair, which is one row per day rather than per score.
    """
    pairs = feedback.select(*PAIR).distinct()
    scores = (logs.select("id", "timestamp", *PAIR).join(pairs, PAIR, "left_semi")
              .withColumn("_day", utc_date(F.col("timestamp"))))
    messages = feedback.select(*FEEDBACK_COLUMNS).withColumn("_day", utc_date(F.col("feedback_ts")))

    same_day = (scores.select(*PAIR, "_day", F.col("timestamp").alias("_ts"), F.lit(0).alias("_kind"),
                              F.col("id").alias("_log_id"), F.lit(None).cast("long").alias("feedback_id"))
                .unionByName(messages.select(*PAIR, "_day", F.col("feedback_ts").alias("_ts"), F.lit(1).alias("_kind"),
                                             F.lit(None).cast("long").alias("_log_id"), "feedback_id")))
    in_day = Window.partitionBy(*PAIR, "_day").orderBy("_ts", "_kind", "_log_id") \
        .rowsBetween(Window.unboundedPreceding, 0)
    found_same_day = (same_day.withColumn("_target", F.last("_log_id", ignorenulls=True).over(in_day))
                      .filter(F.col("_kind") == 1).select("feedback_id", "_target"))

    day_last = (scores.groupBy(*PAIR, "_day")
                .agg(F.max_by("id", F.struct("timestamp", "id")).alias("_log_id"))
                .select(*PAIR, "_day", F.lit(1).alias("_kind"), "_log_id", F.lit(None).cast("long").alias("feedback_id")))
    earlier = day_last.unionByName(messages.select(*PAIR, "_day", F.lit(0).alias("_kind"),
                                                   F.lit(None).cast("long").alias("_log_id"), "feedback_id"))
    by_day = Window.partitionBy(*PAIR).orderBy("_day", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    found_earlier = (earlier.withColumn("_earlier", F.last("_log_id", ignorenulls=True).over(by_day))
                     .filter(F.col("_kind") == 0).select("feedback_id", "_earlier"))
    return (messages.join(found_same_day, "feedback_id", "left").join(found_earlier, "feedback_id", "left")
            .select(*FEEDBACK_COLUMNS, F.coalesce("_target", "_earlier").alias("target_id")))


def outcome_updates(targets: DataFrame) -> DataFrame:
    """Per targeted log row, the outcome of its latest message (ties by larger id)."""
    return (targets.filter(F.col("target_id").isNotNull())
            .groupBy("target_id")
            .agg(F.max_by("was_hired", F.struct("feedback_ts", "feedback_id")).alias("new_outcome")))


def apply_outcomes(logs: DataFrame, updates: DataFrame) -> DataFrame:
    """The log with targeted rows' outcomes replaced; other rows keep their own."""
    joined = logs.join(updates, logs["id"] == updates["target_id"], "left")
    outcome = F.when(F.col("target_id").isNotNull(), F.col("new_outcome")).otherwise(F.col("actual_outcome"))
    return joined.select(*[outcome.alias(c) if c == "actual_outcome" else F.col(c)
                           for c in logs.columns])


def changed_outcomes(logs: DataFrame, valid_feedback: DataFrame, logged_outcome: str) -> DataFrame:
    """Rows ``id, timestamp, new_outcome`` of a stored log whose outcome differs from what all messages say.

    ``logged_outcome`` is the column with the outcome a score was logged with.
    A score that arrives late can take a message from an earlier one, which
    then returns to that outcome.
    """
    updates = outcome_updates(feedback_targets(logs, valid_feedback))
    expected = F.when(F.col("target_id").isNotNull(), F.col("new_outcome")).otherwise(F.col(logged_outcome))
    return (logs.select("id", "timestamp", "actual_outcome", logged_outcome)
            .join(updates, F.col("id") == F.col("target_id"), "left")
            .filter(~expected.eqNullSafe(F.col("actual_outcome")))
            .select("id", "timestamp", expected.alias("new_outcome")))


def attach_feedback(logs: DataFrame, valid_feedback: DataFrame) -> DataFrame:
    return apply_outcomes(logs, outcome_updates(feedback_targets(logs, valid_feedback)))


def unmatched_feedback(logs: DataFrame, valid_feedback: DataFrame) -> DataFrame:
    """Messages with no earlier score of their pair (never scored, or sent before the first score)."""
    return feedback_targets(logs, valid_feedback).filter(F.col("target_id").isNull()).select(*FEEDBACK_COLUMNS)


def latest_prediction(logs: DataFrame) -> DataFrame:
    """Newest score of every pair (ties by larger id) and how often it was scored."""
    latest = F.max_by(F.struct("id", "timestamp", "predicted_probability"), F.struct("timestamp", "id"))
    return (logs.groupBy(*PAIR).agg(latest.alias("l"), F.count(F.lit(1)).alias("n_scores"))
            .select(*PAIR, "l.id", "l.timestamp", "l.predicted_probability", "n_scores"))


def job_shortlists(latest: DataFrame, k: int = 5) -> DataFrame:
    """Per job, the k pairs with the highest latest probability (ties by smaller applicant id).

    A rank filter over a window lets Spark keep only the top k per job in
    every partition before the shuffle, so a hot job costs no more than k rows.
    """
    order = Window.partitionBy("codigo_vaga").orderBy(F.desc("predicted_probability"), F.asc("codigo_profissional"))
    return (latest.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= k)
            .select("codigo_vaga", "rank", "codigo_profissional", "predicted_probability"))


def scan_log_window(logs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Log rows with ``start <= timestamp < end``, whatever their write order.

    When the log is partitioned by a ``date`` column the same bounds prune
    partitions; the timestamp predicate is pushed to the Parquet scan.
    """
    start, end = (t if t.tzinfo else t.replace(tzinfo=timezone.utc) for t in (start, end))
    cond = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    if "date" in logs.columns:
        cond = cond & (F.col("date") >= F.lit(start.date())) & (F.col("date") <= F.lit(end.date()))
    return logs.filter(cond)


def approx_distinct_applicants(logs: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per job and UTC day: exact score count and distinct applicants within 5 %.

    A theta sketch is exact up to ``2 ** sketch_bits`` applicants per group and
    within about 2 % beyond, and groups are sketched before they are shuffled.
    An estimate above the number of scores is cut to it.
    """
    return (logs.groupBy("codigo_vaga", utc_date(F.col("timestamp")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_scores"),
                 F.theta_sketch_estimate(F.theta_sketch_agg("codigo_profissional", F.lit(sketch_bits))).alias("applicants"))
            .select("codigo_vaga", "day", F.col("n_scores").cast("long"),
                    F.least("n_scores", F.col("applicants").cast("long")).alias("applicants")))
