"""The live model's quality as it was known at the end of each day.

Every change of a score's outcome becomes signed counts on the day the change
became known: the new outcome counts one up, the one before it one down.
Running sums over the days then give all of them in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentspark.functions.timeutil import utc_date
from talentspark.functions.vocab import BASELINE_F1, DECISION_THRESHOLD
from talentspark.operators.evaluate import f1_from_counts, ratio
from talentspark.operators.logs import feedback_targets

COUNTS = ["n_scored", "n_labelled", "tp", "fp", "fn", "tn"]


def outcome_changes(logs: DataFrame, valid_feedback: DataFrame) -> DataFrame:
    """``id, day, predicted_probability, outcome, before``: a score's outcome at the end of each day that set it.

    A score's own outcome is known from its timestamp, a message's from its arrival.
    """
    own = logs.filter(F.col("actual_outcome").isNotNull()).select(
        "id", utc_date(F.col("timestamp")).alias("day"), F.lit(None).cast("timestamp").alias("feedback_ts"),
        F.lit(None).cast("long").alias("feedback_id"), F.col("actual_outcome").alias("outcome"))
    told = feedback_targets(logs, valid_feedback).filter(F.col("target_id").isNotNull()).select(
        F.col("target_id").alias("id"), utc_date(F.col("feedback_ts")).alias("day"), "feedback_ts", "feedback_id",
        F.col("was_hired").alias("outcome"))
    # Nulls come first, so any message of the day outweighs the score's own outcome.
    last = own.unionByName(told).groupBy("id", "day").agg(F.max(F.struct("feedback_ts", "feedback_id", "outcome"))["outcome"].alias("outcome"))
    before = F.lag("outcome").over(Window.partitionBy("id").orderBy("day"))
    return last.withColumn("before", before).join(logs.select("id", "predicted_probability"), "id")


def quality_as_known(logs: DataFrame, valid_feedback: DataFrame, threshold: float = DECISION_THRESHOLD,
                     baseline_f1: float = BASELINE_F1) -> DataFrame:
    """One row per midnight that ends a day with a score or a message, over all scores before it."""
    positive = F.col("predicted_probability") >= threshold

    def change(cell):
        return F.sum(F.coalesce(cell(F.col("outcome")).cast("int"), F.lit(0)) - F.coalesce(cell(F.col("before")).cast("int"), F.lit(0)))

    cells = {"n_labelled": lambda y: y.isNotNull(), "tp": lambda y: positive & y, "fp": lambda y: positive & ~y,
             "fn": lambda y: ~positive & y, "tn": lambda y: ~positive & ~y}
    changes = outcome_changes(logs, valid_feedback).groupBy("day").agg(*[change(cell).alias(name) for name, cell in cells.items()])
    scored = logs.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(F.count("*").alias("n_scored"))
    heard = valid_feedback.select(utc_date(F.col("feedback_ts")).alias("day")).distinct()
    days = scored.unionByName(changes, True).unionByName(heard, True).groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    # One row per day.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    known = days.select("day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in COUNTS])
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    f1 = f1_from_counts(tp, fp, fn)
    values = {"precision": ratio(tp, tp + fp), "recall": ratio(tp, tp + fn), "f1": f1,
              "accuracy": ratio(tp + tn, tp + fp + fn + tn), "f1_drop": F.lit(baseline_f1) - f1}
    midnight = F.timestamp_micros((F.unix_date("day").cast("long") + 1) * F.lit(86_400_000_000))
    return known.select(midnight.alias("as_of"), "n_scored", "n_labelled",
                        *[F.when(F.col("n_labelled") > 0, value).alias(name) for name, value in values.items()])
