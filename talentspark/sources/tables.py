"""Explicit schemas of the hiring tables and a reader that never infers types.

Ids are strings (``"00020007"`` is not ``"20007"``) and times are UTC
timestamps; reading with a fixed schema keeps both exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()


def _struct(*names: str, types: dict[str, T.DataType] | None = None) -> T.StructType:
    types = types or {}
    return T.StructType([T.StructField(n, types.get(n, S), True) for n in names])


APPLICANTS = T.StructType([
    T.StructField("codigo_profissional", S, True),
    T.StructField("infos_basicas", _struct(
        "nome", "email", "telefone_celular", "objetivo_profissional", "local",
        "data_criacao", "fonte_indicacao"), True),
    T.StructField("informacoes_pessoais", _struct(
        "nome", "email", "idade", "cidade", "pcd", types={"idade": T.IntegerType()}), True),
    T.StructField("formacao_e_idiomas", _struct("nivel_academico", "nivel_ingles", "nivel_espanhol"), True),
    T.StructField("cv", S, True),
    T.StructField("historico_profissional", T.ArrayType(_struct(
        "empresa", "cargo", "data_inicio", "data_fim", "descricao_atividades")), True),
])

JOB_POSTINGS = T.StructType([
    T.StructField("codigo_vaga", S, True),
    T.StructField("exported_at", T.TimestampType(), True),
    T.StructField("body", S, True),
])

PROSPECT_LISTS = T.StructType([
    T.StructField("codigo_vaga", S, True),
    T.StructField("titulo", S, True),
    T.StructField("modalidade", S, True),
    T.StructField("prospects", T.ArrayType(_struct(
        "nome", "codigo", "situacao_candidado", "data_candidatura", "ultima_atualizacao",
        "comentario", "recrutador")), True),
])

# The 15 job fields and 5 applicant fields of a scoring request, in request order.
REQUEST_JOB_FIELDS = [
    "codigo_vaga", "titulo_vaga_prospect", "titulo_vaga", "principais_atividades",
    "competencia_tecnicas_e_comportamentais", "demais_observacoes", "areas_atuacao",
    "nivel_profissional", "nivel_academico", "nivel_ingles", "nivel_espanhol", "pais",
    "estado", "cidade", "regiao",
]
REQUEST_APPLICANT_FIELDS = [
    "codigo_profissional", "objetivo_profissional", "historico_profissional_texto",
    "cv_completo", "local",
]

SCORE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("job", _struct(*REQUEST_JOB_FIELDS), True),
    T.StructField("applicants", T.ArrayType(_struct(*REQUEST_APPLICANT_FIELDS)), True),
])

PREDICTION_LOGS = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("codigo_vaga", S, True),
    T.StructField("codigo_profissional", S, True),
    T.StructField("predicted_probability", T.DoubleType(), True),
    T.StructField("actual_outcome", T.BooleanType(), True),
    T.StructField("input_features_applicant", S, True),
    T.StructField("input_features_job", S, True),
])

HIRE_FEEDBACK = T.StructType([
    T.StructField("feedback_id", T.LongType(), True),
    T.StructField("feedback_ts", T.TimestampType(), True),
    T.StructField("codigo_vaga", S, True),
    T.StructField("codigo_profissional", S, True),
    T.StructField("was_hired", T.BooleanType(), True),
])

SERVICE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), True),
    T.StructField("ts", T.TimestampType(), True),
    T.StructField("service", S, True),
    T.StructField("kind", S, True),
    T.StructField("method", S, True),
    T.StructField("endpoint", S, True),
    T.StructField("status_code", T.IntegerType(), True),
    T.StructField("duration_s", T.DoubleType(), True),
    T.StructField("n_applicants", T.IntegerType(), True),
])

GAUGE_SAMPLES = T.StructType([
    T.StructField("sample_ts", T.TimestampType(), True),
    T.StructField("instance", S, True),
    T.StructField("gauge", S, True),
    T.StructField("feature", S, True),
    T.StructField("value", T.DoubleType(), True),
])

SCHEMAS: dict[str, T.StructType] = {
    "applicants": APPLICANTS,
    "job_postings": JOB_POSTINGS,
    "prospect_lists": PROSPECT_LISTS,
    "score_requests": SCORE_REQUESTS,
    "prediction_logs": PREDICTION_LOGS,
    "hire_feedback": HIRE_FEEDBACK,
    "service_events": SERVICE_EVENTS,
    "gauge_samples": GAUGE_SAMPLES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one hiring table of ``data_dir`` with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its explicit schema.

    The table may be a single file or a folder of part files.  New files in
    that folder, or new ones beside it named like the table, are picked up in
    arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")
