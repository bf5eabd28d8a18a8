"""Folds that keep all rows of a job together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def job_folds(rows: DataFrame, n_folds: int, seed: int = 42) -> DataFrame:
    """Deal jobs out to folds, whose numbers of jobs differ by at most one: ``codigo_vaga, fold``.

    Jobs are numbered in the order of a seeded hash, bucket by bucket, so no task
    sorts them all and reruns agree.
    """
    hashed = F.xxhash64(F.lit(seed), "codigo_vaga")
    jobs = rows.select("codigo_vaga").distinct().select("codigo_vaga", hashed.alias("hash"), F.pmod(hashed, F.lit(BUCKETS)).alias("bucket"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = jobs.groupBy("bucket").agg(F.count("*").alias("jobs")).select(
        "bucket", F.coalesce(F.sum("jobs").over(before), F.lit(0)).alias("offset"))
    number = F.col("offset") + F.row_number().over(Window.partitionBy("bucket").orderBy("hash", "codigo_vaga"))
    return jobs.join(F.broadcast(offsets), "bucket").select("codigo_vaga", (number % n_folds).cast("int").alias("fold"))
