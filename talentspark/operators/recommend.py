"""Exact top-k candidates for every job without pairing every job with every applicant.

Under the model, ``z(job, applicant) = b + J(job) + A(applicant) + w * |S_a & S_j|``
where ``S`` are skill sets: only the shared-skill count couples the sides.
With ``w >= 0`` write ``base = A`` and ``ov = S_j``; with ``w < 0`` write
``base = A + w|S_a|`` and ``ov = skills - S_j`` and use ``-w``.  Either way
``z = b + J + base + w' * |S_a & ov|`` with ``w' >= 0``, so:

* an applicant sharing nothing with ``ov`` scores exactly ``base``; such an
  applicant can only reach a job's top k if fewer than ``k + h_j`` applicants
  (``h_j`` = the job's excluded pairs) precede it in the global
  ``(base desc, id asc)`` order;
* applicants with the same skill set are ordered the same way for every job,
  so per skill set only its first ``k + h_j`` members can matter.

Candidates of a job are therefore the first ``k + h_j`` applicants of the
global order plus, for each skill set sharing at least one skill with ``ov``
and whose best member can still beat the job's k-th global candidate, the
first ``k + h_j`` members of that set.  Both are equi-joins on a rank or on
(skill set, rank); the result equals ranking every pair.  Ranks are counted in
ranges of the order, so neither a job with very many excluded pairs nor a very
common skill set gathers its applicants in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentspark.functions.text import skills_array
from talentspark.operators.model import MatchModel, category_contribution, text_contributions


def side_scores(entities: DataFrame, key: str, text_col: str, model: MatchModel, side: str) -> DataFrame:
    """Per entity: its part of the margin (text, skills, categories) and its skill set."""
    contrib = text_contributions(entities, text_col, model, side)
    keyed = entities.withColumn("text_key", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    keyed, cat_score = category_contribution(keyed, [key], model)
    return (keyed.join(contrib, "text_key")
            .select(key, (F.col("score") + cat_score).alias("score"), "skills"))


# Margins this close can round to one probability, so candidates are kept down to it.
MARGIN_TOLERANCE = 1e-6
# Skill rows of the skill sets broadcast at most; beyond it the join is salted.
SET_SKILL_BROADCAST_ROWS = 2_000_000
SKILL_SALT_BUCKETS = 64


def join_on_skill(job_skills: DataFrame, set_skills: DataFrame) -> DataFrame:
    """Join job skills to skill-set skills on the skill, which has only a few distinct values.

    A key with so few values would put each skill's rows into one task of a
    shuffle join, so the set side is broadcast when its row count is within
    the limit; otherwise jobs are spread over salt buckets and the set side
    is replicated once per bucket.
    """
    if set_skills.count() <= SET_SKILL_BROADCAST_ROWS:
        return job_skills.join(F.broadcast(set_skills), "skill")
    salted_jobs = job_skills.withColumn("_salt", F.pmod(F.xxhash64("codigo_vaga"), F.lit(SKILL_SALT_BUCKETS)))
    replicated = set_skills.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SKILL_SALT_BUCKETS - 1))))
    return salted_jobs.join(replicated.withColumn("_salt", F.col("_salt").cast("long")), ["skill", "_salt"]).drop("_salt")


def in_ranges(rows: DataFrame, order: list) -> DataFrame:
    """Store rows cut into ranges of ``order``, numbered by ``_range``, so that they can be ranked in parallel."""
    return rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()


def with_rank(ranged: DataFrame, name: str, order: list, group: tuple = ()) -> DataFrame:
    """Rank rows from 1 within their group: the rows of earlier ranges plus the place in the own range.

    No task holds more of a group than one range has, however large the group is.
    """
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (ranged.groupBy(*group, "_range").agg(F.count("*").alias("_rows"))
               .select(*group, "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_earlier")))
    place = F.row_number().over(Window.partitionBy(*group, "_range").orderBy(*order))
    return (ranged.withColumn("_place", place).join(earlier, [*group, "_range"])
            .withColumn(name, (F.col("_earlier") + F.col("_place")).cast("int")).drop("_earlier", "_place"))


def recommend_candidates(jobs: DataFrame, applicants: DataFrame, excluded: DataFrame, model: MatchModel,
                         k: int = 10) -> DataFrame:
    """Per job, the k most likely applicants outside ``excluded`` pairs.

    ``jobs`` has ``codigo_vaga``, ``job_text_features`` and the job's
    categorical columns; ``applicants`` has ``codigo_profissional``,
    ``applicant_text_features`` and ``local``; ``excluded`` holds
    ``codigo_vaga, codigo_profissional`` pairs never to recommend.
    Ranks by probability descending, ties by smaller ``codigo_profissional``.
    """
    w = model.coefficients[model.offsets()["overlap"]]
    w_pos = abs(w)
    all_skills = skills_array(model.skills)

    job_side = side_scores(jobs, "codigo_vaga", "job_text_features", model, "job") \
        .withColumnRenamed("score", "j_score").withColumnRenamed("skills", "j_skills")
    if w >= 0:
        job_side = job_side.withColumn("ov", F.col("j_skills"))
    else:
        job_side = job_side.withColumn("ov", F.array_except(all_skills, F.col("j_skills")))
    app_side = side_scores(applicants, "codigo_profissional", "applicant_text_features", model, "applicant") \
        .withColumnRenamed("score", "a_score").withColumnRenamed("skills", "a_skills")
    base = F.col("a_score") + (F.lit(w) * F.size("a_skills") if w < 0 else F.lit(0.0))
    app_side = (app_side.withColumn("base", base)
                .withColumn("skill_key", F.array_join(F.col("a_skills"), "\u0001")))
    # Both sides feed several branches below; materialise them once in the
    # checkpoint folder instead of re-scoring every text per branch.
    order = [F.desc("base"), F.asc("codigo_profissional")]
    app_side = in_ranges(app_side, order)

    excluded = excluded.select("codigo_vaga", "codigo_profissional").distinct()
    per_job_excluded = excluded.groupBy("codigo_vaga").agg(F.count(F.lit(1)).alias("h"))
    job_side = (job_side.join(per_job_excluded, "codigo_vaga", "left")
                .withColumn("reach", (F.lit(k) + F.coalesce(F.col("h"), F.lit(0))).cast("int"))
                .checkpoint())
    max_reach = job_side.agg(F.max("reach")).first()[0] or k

    # The global order's first applicants, as far as some job looks.
    prefix = with_rank(app_side, "g_rank", order).filter(F.col("g_rank") <= max_reach)
    from_prefix = (job_side.select("codigo_vaga", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("g_rank"))
                   .join(prefix.select("g_rank", "codigo_profissional"), "g_rank")
                   .select("codigo_vaga", "codigo_profissional"))

    # Per skill set, its first max_reach members, ranked within the set.
    set_members = (with_rank(app_side.filter(F.size("a_skills") > 0), "s_rank", order, ("skill_key",))
                   .filter(F.col("s_rank") <= max_reach))
    sets = set_members.groupBy("skill_key").agg(F.max("base").alias("best_base"),
                                                F.first("a_skills").alias("a_skills"),
                                                F.count(F.lit(1)).alias("n_members"))

    def score(df: DataFrame) -> DataFrame:
        z = (F.lit(model.intercept) + F.col("j_score") + F.col("a_score")
             + F.lit(w) * F.size(F.array_intersect("a_skills", "j_skills")))
        return df.withColumn("z", z).withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("z"))))

    app_cols = app_side.select("codigo_profissional", "a_score", "a_skills", "base")
    job_cols = job_side.select("codigo_vaga", "j_score", "j_skills", "ov", "reach")
    scored_prefix = score(from_prefix.join(excluded, ["codigo_vaga", "codigo_profissional"], "left_anti")
                          .join(job_cols, "codigo_vaga").join(app_cols, "codigo_profissional"))
    scored_prefix = scored_prefix.checkpoint()
    # The job's k-th best candidate from the prefix bounds what a skill set must reach.
    kth = (scored_prefix.withColumn("r", F.row_number().over(
        Window.partitionBy("codigo_vaga").orderBy(F.desc("z"), F.asc("codigo_profissional"))))
        .filter(F.col("r") == k).select("codigo_vaga", (F.col("z") - F.lit(MARGIN_TOLERANCE)).alias("kth_z")))
    # A set sharing s skills with a job reaches at most best_base + w' * s <= best_base + w' * |S|,
    # so sets below every job's threshold are dropped before pairing them with jobs.
    thresholds = (kth.join(job_cols.select("codigo_vaga", "j_score"), "codigo_vaga")
                  .agg(F.count(F.lit(1)).alias("n"),
                       F.min(F.col("kth_z") - F.lit(model.intercept) - F.col("j_score")).alias("lowest")).first())
    if thresholds["n"] == job_side.count() and thresholds["lowest"] is not None:
        sets = sets.filter(F.col("best_base") + F.lit(w_pos) * F.size("a_skills") >= F.lit(thresholds["lowest"]))

    set_skills = sets.select("skill_key", F.explode("a_skills").alias("skill"))
    job_skills = job_side.select("codigo_vaga", F.explode("ov").alias("skill"))
    shared = (join_on_skill(job_skills, set_skills)
              .groupBy("codigo_vaga", "skill_key").agg(F.count(F.lit(1)).alias("shared")))
    reachable = (shared.join(sets.select("skill_key", "best_base", "n_members"), "skill_key")
                 .join(job_cols.select("codigo_vaga", "j_score", "reach"), "codigo_vaga")
                 .join(kth, "codigo_vaga", "left")
                 .filter(F.col("kth_z").isNull()
                         | (F.lit(model.intercept) + F.col("j_score") + F.col("best_base")
                            + F.lit(w_pos) * F.col("shared") >= F.col("kth_z"))))
    from_sets = (reachable.select("codigo_vaga", "skill_key",
                                  F.explode(F.sequence(F.lit(1), F.least(F.col("reach"), F.col("n_members").cast("int")))).alias("s_rank"))
                 .join(set_members.select("skill_key", "s_rank", "codigo_profissional"), ["skill_key", "s_rank"])
                 .select("codigo_vaga", "codigo_profissional"))
    candidates = (from_sets.join(excluded, ["codigo_vaga", "codigo_profissional"], "left_anti")
                  .join(job_cols, "codigo_vaga").join(app_cols, "codigo_profissional"))
    pool = scored_prefix.unionByName(score(candidates)).dropDuplicates(["codigo_vaga", "codigo_profissional"])
    ranked = pool.withColumn("rank", F.row_number().over(
        Window.partitionBy("codigo_vaga").orderBy(F.desc("probability"), F.asc("codigo_profissional"))).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("codigo_vaga", "rank", "codigo_profissional", "probability")


def recommend_by_all_pairs(jobs: DataFrame, applicants: DataFrame, excluded: DataFrame, model: MatchModel,
                           k: int = 10) -> DataFrame:
    """Reference form for tests: score every (job, applicant) pair and rank.

    Quadratic in the inputs; only for checking :func:`recommend_candidates`
    on small tables.
    """
    job_side = side_scores(jobs, "codigo_vaga", "job_text_features", model, "job") \
        .withColumnRenamed("score", "j_score").withColumnRenamed("skills", "j_skills")
    app_side = side_scores(applicants, "codigo_profissional", "applicant_text_features", model, "applicant") \
        .withColumnRenamed("score", "a_score").withColumnRenamed("skills", "a_skills")
    w = model.coefficients[model.offsets()["overlap"]]
    pairs = job_side.crossJoin(app_side).join(excluded.select("codigo_vaga", "codigo_profissional"),
                                               ["codigo_vaga", "codigo_profissional"], "left_anti")
    z = (F.lit(model.intercept) + F.col("j_score") + F.col("a_score")
         + F.lit(w) * F.size(F.array_intersect("a_skills", "j_skills")))
    ranked = pairs.withColumn("probability", 1.0 / (1.0 + F.exp(-z))).withColumn("rank", F.row_number().over(
        Window.partitionBy("codigo_vaga").orderBy(F.desc("probability"), F.asc("codigo_profissional"))).cast("int"))
    return ranked.filter(F.col("rank") <= k).select("codigo_vaga", "rank", "codigo_profissional", "probability")
