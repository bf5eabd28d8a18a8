"""Quality of scores against known outcomes, computed without a global sort.

Input is any DataFrame with a ``score`` and a 0/1 ``label`` column.

ROC and precision-recall need, for every distinct score, the counts of
positives and negatives at or above it.  Rather than one ordered window over
all scores (a single task), scores are cut into fixed range buckets: bucket
totals are tiny and are summed on a one-partition table, and the running sum
inside each bucket is a window partitioned by bucket.  Exact results, fully
parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentspark.functions.rows import inline_rows
from talentspark.functions.vocab import DECISION_THRESHOLD


def ratio(num: Column, den: Column) -> Column:
    """num / den, with 0 for 0/0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


def confusion_counts(scored: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    return scored.agg(
        F.count_if(pred & pos).alias("tp"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(~pred & ~pos).alias("tn"))


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(2 * tp, 2 * tp + fp + fn)


def classification_report(scored: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means."""
    c = confusion_counts(scored, threshold)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    n1, n0 = tp + fn, tn + fp
    total = n0 + n1
    p1, r1, f1 = ratio(tp, tp + fp), ratio(tp, tp + fn), f1_from_counts(tp, fp, fn)
    p0, r0, f0 = ratio(tn, tn + fn), ratio(tn, tn + fp), f1_from_counts(tn, fn, fp)
    acc = ratio(tp + tn, total)
    rows = [
        ("0", p0, r0, f0, n0),
        ("1", p1, r1, f1, n1),
        ("accuracy", acc, acc, acc, total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        ("weighted avg", ratio(p0 * n0 + p1 * n1, total), ratio(r0 * n0 + r1 * n1, total),
         ratio(f0 * n0 + f1 * n1, total), total),
    ]
    report = c.select(inline_rows(["label", "precision", "recall", "f1_score", "support"], rows))
    return report.select(
        "label", "precision", "recall", "f1_score", F.col("support").cast("long").alias("support"))


def score_counts(scored: DataFrame) -> DataFrame:
    """Per distinct score: positives, negatives, both counted at or above it, and the class totals.

    Output ``score, pos, neg, pos_ge, neg_ge, n_pos, n_neg``.  Scores are cut
    into ranges of about equally many distinct values, wherever they lie, so no
    range gathers most of them.
    """
    per_score = scored.groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg"))
    # Range partitions hold the highest scores first; storing them keeps each score's range.
    per_score = per_score.repartitionByRange(F.desc("score")).withColumn("bucket", F.spark_partition_id()).checkpoint()
    totals = per_score.groupBy("bucket").agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
    above = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = totals.select("bucket",
                            F.coalesce(F.sum("b_pos").over(above), F.lit(0)).alias("off_pos"),
                            F.coalesce(F.sum("b_neg").over(above), F.lit(0)).alias("off_neg"),
                            F.sum("b_pos").over(everything).alias("n_pos"),
                            F.sum("b_neg").over(everything).alias("n_neg"))
    inside = Window.partitionBy("bucket").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    return (per_score.join(F.broadcast(offsets), "bucket")
            .select("score", "pos", "neg",
                    (F.col("off_pos") + F.sum("pos").over(inside)).alias("pos_ge"),
                    (F.col("off_neg") + F.sum("neg").over(inside)).alias("neg_ge"),
                    "n_pos", "n_neg"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """Exact area under ROC; ties count half; NULL when a class is absent.

    Per score s, positives beat the negatives strictly below s and tie with
    those at s, so the area is ``P*N - sum pos_s*(neg_ge_s - neg_s) - sum pos_s*neg_s/2``
    over ``P*N``.
    """
    pairs = score_counts(scored).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_ge") - F.col("neg"))).alias("beaten"),
        F.sum(F.col("pos").cast("double") * F.col("neg")).alias("tied"))
    p = F.coalesce(F.col("n_pos"), F.lit(0)).cast("double")
    n = F.coalesce(F.col("n_neg"), F.lit(0)).cast("double")
    auc = (p * n - F.col("beaten") - 0.5 * F.col("tied")) / (p * n)
    return pairs.select(F.when((p > 0) & (n > 0), auc).alias("roc_auc"),
                        p.cast("long").alias("n_positive"), n.cast("long").alias("n_negative"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall at every distinct score, plus (NULL, 1, 0); empty without positives."""
    counts = score_counts(scored).filter(F.col("n_pos") > 0)
    points = counts.select(
        F.col("score").alias("threshold"),
        (F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))).alias("precision"),
        (F.col("pos_ge") / F.col("n_pos")).alias("recall"))
    start = counts.limit(1).select(F.lit(None).cast("double").alias("threshold"),
                                   F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(start)


def pr_auc(scored: DataFrame) -> DataFrame:
    """Trapezoid area under the precision-recall points (not average precision); NULL without positives.

    Points ordered by recall, ties by precision descending, are the scores in
    descending order after the (0, 1) start; the point before a score holds
    the counts of all higher scores, which ``score_counts`` already has.
    """
    counts = score_counts(scored)
    prev_tp = F.col("pos_ge") - F.col("pos")
    prev_pp = prev_tp + F.col("neg_ge") - F.col("neg")
    prec = F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge"))
    prev_prec = F.when(prev_pp == 0, F.lit(1.0)).otherwise(prev_tp / prev_pp)
    area = F.sum(F.col("pos") * (prec + prev_prec) / 2) / F.max("n_pos")
    return counts.agg(F.when(F.max("n_pos") > 0, F.coalesce(area, F.lit(0.0))).alias("pr_auc"))


def best_threshold(scored: DataFrame) -> DataFrame:
    """The score with the highest F1 when it and all above count as positive, ties by the larger: ``threshold, f1``."""
    f1 = 2 * F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge") + F.col("n_pos"))
    return score_counts(scored).agg(F.max(F.struct(f1.alias("f1"), F.col("score").alias("threshold"))).alias("best")) \
        .select("best.threshold", "best.f1")


def quality_summary(scored: DataFrame) -> DataFrame:
    """Rows ``metric, value``: row counts, quality at the decision threshold, and both areas."""
    report = classification_report(scored)
    hired = report.filter(F.col("label") == "1").select(inline_rows(["metric", "value"], [
        ("n_hired", F.col("support").cast("double")), ("precision", F.col("precision")), ("recall", F.col("recall")),
        ("f1", F.col("f1_score"))]))
    overall = report.filter(F.col("label") == "accuracy").select(inline_rows(["metric", "value"], [
        ("n_rows", F.col("support").cast("double")), ("accuracy", F.col("precision"))]))
    areas = [area.select(F.lit(name).alias("metric"), F.col(name).alias("value"))
             for name, area in (("roc_auc", roc_auc(scored)), ("pr_auc", pr_auc(scored)))]
    return hired.unionByName(overall).unionByName(areas[0]).unionByName(areas[1])


def quality_by_group(scored: DataFrame, group: list, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """Counts and positive-class precision, recall, F1 and accuracy per group.

    ``scored`` has ``score`` and a nullable ``label``; unlabelled rows count in
    ``n_scored`` only.  The four ratios are NULL when a group has no labels.
    """
    labelled = F.col("label").isNotNull()
    pred = F.col("score") >= F.lit(threshold)
    pos = F.col("label") == 1
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(labelled).alias("n_labelled"),
        F.count_if(labelled & pred & pos).alias("tp"), F.count_if(labelled & pred & ~pos).alias("fp"),
        F.count_if(labelled & ~pred & pos).alias("fn"), F.count_if(labelled & ~pred & ~pos).alias("tn"))
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    has = F.col("n_labelled") > 0
    return agg.select(
        *group, F.col("n_scored").cast("long"), F.col("n_labelled").cast("long"),
        F.when(has, ratio(tp, tp + fp)).alias("precision"),
        F.when(has, ratio(tp, tp + fn)).alias("recall"),
        F.when(has, f1_from_counts(tp, fp, fn)).alias("f1"),
        F.when(has, ratio(tp + tn, tp + fp + fn + tn)).alias("accuracy"),
        "tp", "fp", "fn", "tn")


def calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Per equal-width score bin: labelled rows, mean score and observed positive rate.

    A well-calibrated model has ``mean_score`` close to ``observed_rate`` in
    every bin.  Bin ``i`` holds scores in ``[i/n, (i+1)/n)``; a score of 1
    falls into the last bin.
    """
    bin_index = F.least(F.floor(F.col("score") * n_bins), F.lit(n_bins - 1)).cast("int")
    return (scored.withColumn("bin", bin_index)
            .groupBy("bin")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"),
                 F.avg(F.col("label").cast("double")).alias("observed_rate"))
            .select("bin", (F.col("bin") / F.lit(float(n_bins))).alias("bin_start"),
                    F.col("n").cast("long"), "mean_score", "observed_rate"))


def group_selection(attached: DataFrame, applicants: DataFrame, threshold: float = DECISION_THRESHOLD) -> DataFrame:
    """How the model treats groups of applicants by disability and by ten years of age.

    One row per attribute and group: scores, selected ones and their rate, that
    rate over the best known group's rate, hires, and the share of them that
    was selected.  Unknown values form the group "", which is never the best.
    All attributes are counted in one pass over the log.
    """
    decade = (F.floor(F.col("idade") / 10) * 10).cast("string")
    groups = applicants.select("codigo_profissional", F.col("pcd"), decade.alias("idade"))
    selected, hired = F.col("predicted_probability") >= threshold, F.col("actual_outcome")
    counted = (attached.select("codigo_profissional", selected.alias("chosen"), hired.alias("hired"))
               .join(groups, "codigo_profissional", "left")
               .select("chosen", "hired", inline_rows(["attribute", "group_value"], [
                   (name, F.coalesce(name, F.lit(""))) for name in ("pcd", "idade")]))
               .groupBy("attribute", "group_value")
               .agg(F.count("*").alias("n_scored"), F.count_if("chosen").alias("selected"), F.count_if("hired").alias("n_hired"),
                    F.count_if(F.col("chosen") & F.col("hired")).alias("found"))
               .withColumn("selection_rate", F.col("selected") / F.col("n_scored")))
    best = F.max(F.when(F.col("group_value") != "", F.col("selection_rate"))).over(Window.partitionBy("attribute"))
    return counted.select("attribute", "group_value", "n_scored", "selected", "selection_rate",
                          F.try_divide("selection_rate", best).alias("impact_ratio"), "n_hired",
                          F.try_divide("found", "n_hired").alias("recall"))
