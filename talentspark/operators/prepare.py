"""From raw hiring records to the labelled training table.

Applicants and job postings are flattened to one row per entity, application
lists are exploded to one row per application, and the three are joined into
one wide row per application.  Pending or withdrawn applications are dropped
and the rest are labelled as hired or not by their status.  Everything is one
lazy plan: Catalyst pushes the status filter below the joins and prunes the
columns no output needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentspark.functions.text import blank_if_null, combined_text
from talentspark.functions.vocab import EXCLUDED_STATUSES, HIRED_STATUSES

APPLICANT_COLUMNS = [
    "codigo_profissional", "nome", "email", "telefone_celular", "objetivo_profissional",
    "local", "data_criacao", "fonte_indicacao", "idade", "cidade", "pcd", "cv_completo",
    "historico_profissional_texto",
]

# Job fields in output order, each with the key it is read from.
JOB_FIELDS = [
    ("titulo_vaga", "titulo_vaga"),
    ("principais_atividades", "principais_atividades"),
    ("competencia_tecnicas_e_comportamentais", "competencia_tecnicas_e_comportamentais"),
    ("demais_observacoes", "demais_observacoes"),
    ("areas_atuacao", "areas_atuacao"),
    ("nivel_profissional", "nivel profissional"),
    ("nivel_academico", "nivel_academico"),
    ("nivel_ingles", "nivel_ingles"),
    ("nivel_espanhol", "nivel_espanhol"),
    ("pais", "pais"),
    ("estado", "estado"),
    ("cidade", "cidade"),
    ("regiao", "regiao"),
]

POSTING_SECTIONS = "struct<informacoes_basicas: map<string,string>, perfil_vaga: map<string,string>>"

PROSPECT_COLUMNS = [
    "codigo_vaga", "prospect_index", "titulo_vaga_prospect", "modalidade_vaga_prospect",
    "codigo_profissional", "nome", "situacao_candidado", "data_candidatura",
    "ultima_atualizacao", "comentario", "recrutador",
]

JOINED_COLUMNS = [
    "codigo_vaga", "prospect_index", "titulo_vaga_prospect", "modalidade_vaga_prospect",
    "codigo_profissional", "situacao_candidado", "data_candidatura", "ultima_atualizacao",
    "comentario", "recrutador", "nome_prospect", "nome_applicant", "email",
    "telefone_celular", "objetivo_profissional", "local", "data_criacao", "fonte_indicacao",
    "idade", "cidade_prospect_job", "pcd", "cv_completo", "historico_profissional_texto",
    "titulo_vaga", "principais_atividades", "competencia_tecnicas_e_comportamentais",
    "demais_observacoes", "areas_atuacao", "nivel_profissional", "nivel_academico",
    "nivel_ingles", "nivel_espanhol", "pais", "estado", "cidade_job_details", "regiao",
]

APPLICANT_TEXT_PARTS = ["objetivo_profissional", "historico_profissional_texto", "cv_completo"]
JOB_TEXT_PARTS = [
    "titulo_vaga_prospect", "titulo_vaga", "principais_atividades",
    "competencia_tecnicas_e_comportamentais", "demais_observacoes", "areas_atuacao",
]
# Categorical columns of the training table; local is the applicant's.
TRAINING_CATEGORICALS = [
    "nivel_profissional", "nivel_academico", "nivel_ingles", "nivel_espanhol", "local",
    "pais", "estado", "regiao", "cidade_job_details", "cidade_prospect_job",
]
TRAINING_COLUMNS = [
    "codigo_vaga", "prospect_index", "codigo_profissional", "contratado",
    "applicant_text_features", "job_text_features", "nivel_profissional", "nivel_academico",
    "nivel_ingles", "nivel_espanhol", "local", "pais", "estado", "regiao",
    "cidade_job_details", "cidade_prospect_job",
]


# ---------------------------------------------------------------- applicants

def work_history_text(history: Column) -> Column:
    """Space-joined activity descriptions in entry order; NULL or empty gives ""."""
    return F.coalesce(
        F.array_join(F.transform(history, lambda h: blank_if_null(h["descricao_atividades"])), " "),
        F.lit(""))


def flatten_applicants(applicants: DataFrame) -> DataFrame:
    """One row per applicant: basic fields, then personal fields overriding them."""
    basic, personal = F.col("infos_basicas"), F.col("informacoes_pessoais")
    return applicants.select(
        "codigo_profissional",
        F.coalesce(personal["nome"], basic["nome"]).alias("nome"),
        F.coalesce(personal["email"], basic["email"]).alias("email"),
        basic["telefone_celular"].alias("telefone_celular"),
        basic["objetivo_profissional"].alias("objetivo_profissional"),
        basic["local"].alias("local"),
        basic["data_criacao"].alias("data_criacao"),
        basic["fonte_indicacao"].alias("fonte_indicacao"),
        personal["idade"].alias("idade"),
        personal["cidade"].alias("cidade"),
        personal["pcd"].alias("pcd"),
        blank_if_null("cv").alias("cv_completo"),
        work_history_text(F.col("historico_profissional")).alias("historico_profissional_texto"),
    )


# -------------------------------------------------------------- job postings

def posting_is_object(body: Column) -> Column:
    """True when ``body`` is one complete JSON object."""
    # Inside brackets, an object followed by more text is no longer a list of one element.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.json_object_keys(body).isNotNull() & F.coalesce(alone, F.lit(False))


def job_posting_quarantine(postings: DataFrame) -> DataFrame:
    """Distinct export rows whose body is NULL or not a JSON object, with the reason."""
    body = F.col("body")
    return (postings.dropDuplicates(["codigo_vaga", "exported_at", "body"])
            .filter(body.isNull() | ~F.coalesce(posting_is_object(body), F.lit(False)))
            .select("codigo_vaga", "exported_at",
                    F.when(body.isNull(), "null_body").otherwise("invalid_json").alias("reason"),
                    F.length(body).cast("int").alias("body_length")))


def latest_valid_postings(postings: DataFrame) -> DataFrame:
    """Per job, the valid export with the latest time; equal times keep the greatest body."""
    valid = postings.filter(posting_is_object(F.col("body")))
    return (valid.groupBy("codigo_vaga")
            .agg(F.max(F.struct("exported_at", "body")).alias("latest"))
            .select("codigo_vaga", "latest.exported_at", "latest.body"))


def flatten_posting_body(latest: DataFrame) -> DataFrame:
    """Merge the two sections of a posting body, which stays as the last column; a key present in perfil_vaga wins."""
    sections = F.from_json("body", POSTING_SECTIONS)
    parsed = latest.select("codigo_vaga", "exported_at", sections.alias("s"), "body")
    basic, profile = F.col("s.informacoes_basicas"), F.col("s.perfil_vaga")
    fields = [
        F.when(F.coalesce(F.map_contains_key(profile, key), F.lit(False)), profile[key])
         .otherwise(basic[key]).alias(name)
        for name, key in JOB_FIELDS
    ]
    return parsed.select("codigo_vaga", "exported_at", *fields, "body")


def ingest_job_postings(postings: DataFrame) -> DataFrame:
    """One flattened row per job from its latest valid export."""
    return flatten_posting_body(latest_valid_postings(postings)).drop("body")


# ----------------------------------------------------------------- prospects

def explode_prospects(prospect_lists: DataFrame) -> DataFrame:
    """One row per application, with its 0-based list position and the job's title."""
    exploded = prospect_lists.select(
        "codigo_vaga",
        blank_if_null("titulo").alias("titulo_vaga_prospect"),
        blank_if_null("modalidade").alias("modalidade_vaga_prospect"),
        F.posexplode("prospects").alias("prospect_index", "p"))
    return exploded.select(
        "codigo_vaga", F.col("prospect_index").cast("int").alias("prospect_index"),
        "titulo_vaga_prospect", "modalidade_vaga_prospect",
        F.col("p.codigo").alias("codigo_profissional"),
        *[F.col(f"p.{c}").alias(c) for c in
          ["nome", "situacao_candidado", "data_candidatura", "ultima_atualizacao", "comentario", "recrutador"]])


def is_excluded(status: Column) -> Column:
    """True for pending or withdrawn statuses; a NULL status is kept."""
    return F.coalesce(status.isin(EXCLUDED_STATUSES), F.lit(False))


def hired_label(status: Column) -> Column:
    return F.when(status.isin(HIRED_STATUSES), 1).otherwise(0).cast("int")


def label_applications(prospects: DataFrame) -> DataFrame:
    """Drop excluded statuses and label the rest with ``contratado``."""
    status = F.col("situacao_candidado")
    return (prospects.filter(~is_excluded(status))
            .select("codigo_vaga", "prospect_index", "codigo_profissional", "situacao_candidado",
                    hired_label(status).alias("contratado")))


def hire_rate_by_job(labelled: DataFrame) -> DataFrame:
    return (labelled.groupBy("codigo_vaga")
            .agg(F.count(F.lit(1)).alias("applications"),
                 F.sum("contratado").cast("long").alias("hires"))
            .withColumn("hire_rate", F.col("hires") / F.col("applications")))


# --------------------------------------------------------------------- joins

def join_applications(prospects: DataFrame, applicants: DataFrame, jobs: DataFrame,
                      with_match_flags: bool = False) -> DataFrame:
    """Left-join every application to its applicant and its job.

    ``applicants`` is flatten_applicants output and ``jobs`` ingest_job_postings
    output.  Clashing names get suffixes.  With ``with_match_flags`` two extra
    columns, ``applicant_found`` and ``job_found``, tell whether a side matched.
    Spark decides at run time whether a side is small enough to broadcast; a
    large side is sort-merge joined, with skewed keys split by adaptive execution.
    """
    left = prospects.withColumnRenamed("nome", "nome_prospect")
    right_a = (applicants.withColumnRenamed("nome", "nome_applicant")
               .withColumnRenamed("cidade", "cidade_prospect_job")
               .withColumn("applicant_found", F.lit(True)))
    right_j = (jobs.drop("exported_at").withColumnRenamed("cidade", "cidade_job_details")
               .withColumn("job_found", F.lit(True)))
    joined = (left.join(right_a, "codigo_profissional", "left")
              .join(right_j, "codigo_vaga", "left"))
    columns = JOINED_COLUMNS + (["applicant_found", "job_found"] if with_match_flags else [])
    return joined.select(*columns)


# ------------------------------------------------------------ training table

def applicant_text(parts=APPLICANT_TEXT_PARTS) -> Column:
    return combined_text(parts)


def job_text(parts=JOB_TEXT_PARTS) -> Column:
    return combined_text(parts)


def training_rows(joined: DataFrame) -> DataFrame:
    """Training-table rows from join_applications output (extra columns carried)."""
    status = F.col("situacao_candidado")
    extra = [c for c in joined.columns if c in ("applicant_found", "job_found")]
    return (joined.filter(~is_excluded(status))
            .select("codigo_vaga", "prospect_index", "codigo_profissional",
                    hired_label(status).alias("contratado"),
                    applicant_text().alias("applicant_text_features"),
                    job_text().alias("job_text_features"),
                    *[blank_if_null(c).alias(c) for c in TRAINING_CATEGORICALS],
                    *extra))


def build_training_table(joined: DataFrame) -> DataFrame:
    return training_rows(joined).select(*TRAINING_COLUMNS)


def profile_training_table(joined_with_flags: DataFrame) -> DataFrame:
    """Row counts of the build, one row per metric."""
    status = F.col("situacao_candidado")
    kept = ~is_excluded(status)
    hired = hired_label(status) == 1
    counts = joined_with_flags.agg(
        F.count(F.lit(1)).alias("prospects_total"),
        F.count_if(~kept).alias("excluded"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & hired).alias("hired"),
        F.count_if(kept & ~hired).alias("not_hired"),
        F.count_if(kept & F.col("applicant_found").isNull()).alias("missing_applicant"),
        F.count_if(kept & F.col("job_found").isNull()).alias("missing_job"),
        F.count_if(kept & (applicant_text() == "")).alias("empty_applicant_text"),
        F.count_if(kept & (job_text() == "")).alias("empty_job_text"),
    )
    metrics = counts.columns
    return counts.unpivot([], metrics, "metric", "value").select(
        "metric", F.col("value").cast("long").alias("value"))
