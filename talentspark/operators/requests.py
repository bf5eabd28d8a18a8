"""Scoring requests: validation, one row per (request, applicant), ranking and log rows.

A request is one job and a list of applicants.  Every field is required: one
missing field rejects the whole request.  Valid requests are exploded with
the applicant's position, featured exactly like training rows and ranked
within their request.  Ranking windows are partitioned by request, whose
size is bounded by the request itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentspark.functions.text import combined_text
from talentspark.operators.model import MatchModel, score_rows
from talentspark.operators.prepare import JOB_TEXT_PARTS
from talentspark.sources.tables import REQUEST_APPLICANT_FIELDS, REQUEST_JOB_FIELDS

PAIR_KEY = ["request_id", "applicant_index"]
JOB_CATEGORICALS = ["nivel_profissional", "nivel_academico", "nivel_ingles", "nivel_espanhol",
                    "pais", "estado", "cidade", "regiao"]


def request_errors(job: Column, applicants: Column) -> Column:
    """Sorted names of the missing required fields of one request."""
    job_errors = F.array(*[F.when(job[f].isNull(), F.lit(f"job.{f}")) for f in REQUEST_JOB_FIELDS])

    def entry_errors(a: Column, i: Column) -> Column:
        return F.array(*[F.when(a[f].isNull(), F.concat(F.lit("applicants["), i.cast("string"), F.lit(f"].{f}")))
                         for f in REQUEST_APPLICANT_FIELDS])

    applicant_errors = F.when(applicants.isNull(), F.array(F.lit("applicants"))) \
        .otherwise(F.flatten(F.transform(applicants, entry_errors)))
    return F.array_sort(F.filter(F.concat(job_errors, applicant_errors), lambda e: e.isNotNull()))


def validate_requests(requests: DataFrame) -> DataFrame:
    errors = request_errors(F.col("job"), F.col("applicants"))
    return requests.select(
        "request_id", (F.size(errors) == 0).alias("valid"), errors.alias("errors"),
        F.when(F.col("applicants").isNotNull(), F.size("applicants")).cast("int").alias("n_applicants"))


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests with at least one missing field, with their errors, for repair."""
    return (requests.select("request_id", "received_at",
                            request_errors(F.col("job"), F.col("applicants")).alias("errors"))
            .filter(F.size("errors") > 0))


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(F.size(request_errors(F.col("job"), F.col("applicants"))) == 0)


def expand_request_pairs(requests: DataFrame) -> DataFrame:
    """Valid requests exploded to one row per applicant entry, inputs carried along."""
    return (valid_requests(requests)
            .select("request_id", "received_at", "job",
                    F.posexplode("applicants").alias("applicant_index", "applicant"))
            .withColumn("applicant_index", F.col("applicant_index").cast("int")))


def expand_requests(requests: DataFrame) -> DataFrame:
    return expand_request_pairs(requests).select(
        "request_id", "applicant_index", F.col("job.codigo_vaga").alias("codigo_vaga"),
        F.col("applicant.codigo_profissional").alias("codigo_profissional"))


def pair_features_input(pairs: DataFrame) -> DataFrame:
    """Texts and categories of each pair, built exactly like training rows."""
    a, j = F.col("applicant"), F.col("job")
    return pairs.select(
        *PAIR_KEY, "received_at", "job", "applicant",
        j["codigo_vaga"].alias("codigo_vaga"), a["codigo_profissional"].alias("codigo_profissional"),
        combined_text([a["objetivo_profissional"], a["historico_profissional_texto"], a["cv_completo"]])
        .alias("applicant_text_features"),
        combined_text([j[c] for c in JOB_TEXT_PARTS]).alias("job_text_features"),
        *[F.coalesce(j[c], F.lit("")).alias(c) for c in JOB_CATEGORICALS if c != "cidade"],
        F.coalesce(a["local"], F.lit("")).alias("local"))


def rank_within(scored: DataFrame, group: list, order: list, name: str = "rank") -> DataFrame:
    return scored.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))


def rank_requests(requests: DataFrame, model: MatchModel) -> DataFrame:
    """Score every pair of every valid request and rank within the request.

    Output keeps the request's job and applicant structs and ``received_at``
    so that log rows can be written from it.
    """
    pairs = pair_features_input(expand_request_pairs(requests))
    scored = score_rows(pairs, model, key=PAIR_KEY)
    return rank_within(scored, ["request_id"], [F.desc("probability"), F.asc("applicant_index")])


RANKED_COLUMNS = ["request_id", "applicant_index", "codigo_vaga", "codigo_profissional", "probability", "rank"]


def log_id(request_id: Column, applicant_index: Column) -> Column:
    """Log row id: unique per (request, position) for requests of under a million applicants."""
    return request_id * F.lit(1_000_000) + applicant_index


def prediction_log_rows(ranked: DataFrame) -> DataFrame:
    """Rows of the prediction log for ranked pairs: time, ids, probability, NULL outcome, inputs."""
    keep_nulls = {"ignoreNullFields": "false"}
    return ranked.select(
        log_id(F.col("request_id"), F.col("applicant_index")).alias("id"),
        F.col("received_at").alias("timestamp"), "codigo_vaga", "codigo_profissional",
        F.col("probability").alias("predicted_probability"),
        F.lit(None).cast("boolean").alias("actual_outcome"),
        F.to_json("applicant", keep_nulls).alias("input_features_applicant"),
        F.to_json("job", keep_nulls).alias("input_features_job"),
        "request_id")
