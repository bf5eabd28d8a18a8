"""Sharing applicants out among jobs, the likeliest hires first.

The plan is the one that a single pass over all pairs in order of probability
would give: a pair is taken when its job still has a place and its applicant is
free.  It is found in parallel rounds instead.  A pair can be taken at once if
no remaining pair of its applicant comes earlier and fewer remaining pairs of
its job do than the job has places, because nothing later can change that.  The
first remaining pair always qualifies, so every round makes progress, and most
rounds settle many jobs together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentspark.operators.logs import PAIR

ORDER = ["precedence", *PAIR]


def _settled(open_pairs: DataFrame, places: int) -> DataFrame:
    """Open pairs that are their applicant's first and within their job's free places."""
    first = open_pairs.groupBy("codigo_profissional").agg(F.min(F.struct(*ORDER)).alias("first")).select("first.*")
    # Ranks above a fixed limit are cut before the shuffle, so a job with very many pairs stays small.
    in_job = Window.partitionBy("codigo_vaga").orderBy(*ORDER)
    front = (open_pairs.withColumn("place", F.row_number().over(in_job)).filter(F.col("place") <= places)
             .filter(F.col("place") <= F.col("free")))
    return front.join(first.select(*PAIR), PAIR, "left_semi").select(*PAIR, "precedence")


def assign_candidates(pairs: DataFrame, places: int = 5) -> DataFrame:
    """At most ``places`` applicants for every job, no applicant for two jobs, the highest probabilities first.

    ``pairs`` has one row per job and applicant.  Ties go to the smaller job id,
    then to the smaller applicant id; pairs without a probability or an id are left out.
    """
    probability = F.col("predicted_probability")
    open_pairs = (pairs.dropna(subset=[*PAIR, "predicted_probability"]).filter(~F.isnan(probability))
                  .select(*PAIR, (F.lit(0.0) - probability).alias("precedence"), F.lit(places).alias("free")).checkpoint())
    taken = []
    while not open_pairs.isEmpty():
        settled = _settled(open_pairs, places).checkpoint()
        taken.append(settled)
        used = settled.groupBy("codigo_vaga").agg(F.count("*").cast("int").alias("used"))
        open_pairs = (open_pairs.join(settled.select("codigo_profissional"), "codigo_profissional", "left_anti")
                      .join(used, "codigo_vaga", "left")
                      .withColumn("free", F.col("free") - F.coalesce("used", F.lit(0))).drop("used")
                      .filter(F.col("free") > 0).checkpoint())
    plan = open_pairs.select(*PAIR, "precedence")
    for settled in taken:
        plan = plan.unionByName(settled)
    in_job = Window.partitionBy("codigo_vaga").orderBy(*ORDER)
    return plan.select("codigo_vaga", F.row_number().over(in_job).cast("int").alias("rank"), "codigo_profissional",
                       (F.lit(0.0) - F.col("precedence")).alias("predicted_probability"))
