"""Scoring jobs: validate and rank requests, log scores, recommend candidates, backtest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.functions.text import blank_if_null, combined_text
from talentspark.operators import explain, prepare, recommend, requests as req
from talentspark.operators.model import score_rows
from talentspark.plans import common
from talentspark.plans.prediction_log import append_scores, open_log
from talentspark.plans.preparation import applications_with_texts
from talentspark.session import run_folder
from talentspark.sources import bundle
from talentspark.sources.lasting import LastingTable
from talentspark.sources.tables import REQUEST_APPLICANT_FIELDS, REQUEST_JOB_FIELDS, read_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.validate_requests(read_table(spark, data_dir, "score_requests"))


def expand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return req.expand_requests(read_table(spark, data_dir, "score_requests"))


def rank_and_log(spark: SparkSession, requests: DataFrame, model_dir: str, out_dir: str, log: LastingTable) -> DataFrame:
    """Rank requests, write ``rejected/`` and ``ranked_full/``, and add the scores to the lasting ``log``.

    A run's log rows become visible together, so a request's rows appear all
    or none; scores that the log has already stay as they are.
    """
    model = bundle.load_model(spark, model_dir)
    req.rejected_requests(requests).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    ranked = req.rank_requests(requests, model)
    ranked.write.mode("overwrite").parquet(f"{out_dir}/ranked_full")
    stored = spark.read.parquet(f"{out_dir}/ranked_full")
    append_scores(log, req.prediction_log_rows(stored))
    return stored.select(*req.RANKED_COLUMNS)


def rank_requests(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Score and rank every valid request, adding the scores to the lasting log at ``log_dir``.

    Without ``log_dir`` the run starts a log of its own in the shared folder.
    """
    out_dir = run_folder(spark, "rank_requests")
    return rank_and_log(spark, read_table(spark, data_dir, "score_requests"), common.model_path(spark, data_dir), out_dir,
                        open_log(spark, log_dir or f"{out_dir}/prediction_log"))


def explain_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five applicant features that moved each ranked applicant's score most, up or down."""
    model = bundle.load_model(spark, common.model_path(spark, data_dir))
    pairs = req.pair_features_input(req.expand_request_pairs(read_table(spark, data_dir, "score_requests")))
    return explain.explain_pairs(pairs, model, req.PAIR_KEY)


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every historical application with known applicant and job; total the outcomes."""
    model = bundle.load_model(spark, common.model_path(spark, data_dir))
    rows = applications_with_texts(spark, data_dir, inner=True)
    scored = score_rows(rows, model).withColumn("outcome", prepare.hired_label(F.col("situacao_candidado")))
    positive = F.col("probability") >= 0.7
    return scored.agg(
        F.count(F.lit(1)).alias("predictions"), F.count_if(F.col("outcome") == 1).alias("hires"),
        F.count_if(F.col("outcome") == 0).alias("non_hires"), F.count_if(positive).alias("predicted_positive"),
        F.count_if(positive & (F.col("outcome") == 1)).alias("true_positive"))


def recommendation_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Jobs and applicants with pair texts as the training table builds them, and hired pairs.

    A posting's own title stands for the application list's title.
    """
    jobs = common.jobs(spark, data_dir).select(
        "codigo_vaga",
        combined_text(["titulo_vaga", "titulo_vaga", "principais_atividades",
                       "competencia_tecnicas_e_comportamentais", "demais_observacoes", "areas_atuacao"])
        .alias("job_text_features"),
        *[blank_if_null(c).alias(c) for c in req.JOB_CATEGORICALS if c != "cidade"])
    applicants = common.applicants(spark, data_dir).select(
        "codigo_profissional", prepare.applicant_text().alias("applicant_text_features"),
        blank_if_null("local").alias("local"))
    hired = (prepare.label_applications(common.prospects(spark, data_dir))
             .filter(F.col("contratado") == 1).select("codigo_vaga", "codigo_profissional"))
    return jobs, applicants, hired


def recommend_candidates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every job, the k applicants most likely to be hired, hired pairs left out."""
    model = bundle.load_model(spark, common.model_path(spark, data_dir))
    jobs, applicants, hired = recommendation_inputs(spark, data_dir)
    return recommend.recommend_candidates(jobs, applicants, hired, model, k)


# ------------------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables registered under their own names.

_JOB_ERRORS = ", ".join(f"CASE WHEN job.{f} IS NULL THEN 'job.{f}' END" for f in REQUEST_JOB_FIELDS)
_APPLICANT_ERRORS = ", ".join(
    f"CASE WHEN applicants[i].{f} IS NULL THEN 'applicants[' || (i - 1) || '].{f}' END"
    for f in REQUEST_APPLICANT_FIELDS)
REQUEST_ERRORS_SQL = (
    f"list_sort(list_filter(list_concat([{_JOB_ERRORS}], "
    f"CASE WHEN applicants IS NULL THEN ['applicants'] "
    f"ELSE flatten(list_transform(generate_series(1, len(applicants)), lambda i: [{_APPLICANT_ERRORS}])) END), "
    f"lambda e: e IS NOT NULL))")

REQUEST_VALIDATION_SQL = f"""
SELECT request_id, len(errors) = 0 AS valid, errors, CAST(len(applicants) AS INTEGER) AS n_applicants
FROM (SELECT request_id, applicants, {REQUEST_ERRORS_SQL} AS errors FROM score_requests)
"""

REQUEST_PAIRS_SQL = f"""
WITH v AS (SELECT * FROM score_requests WHERE len({REQUEST_ERRORS_SQL}) = 0),
e AS (SELECT request_id, job, applicants, generate_subscripts(applicants, 1) AS i FROM v)
SELECT request_id, CAST(i - 1 AS INTEGER) AS applicant_index, job.codigo_vaga AS codigo_vaga,
       applicants[i].codigo_profissional AS codigo_profissional
FROM e
"""
