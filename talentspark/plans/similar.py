"""Jobs to learn from: similar ones that led to hires."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.operators import similar
from talentspark.plans import preparation
from talentspark.plans.training import TOKENS_SQL


def similar_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every job, the ten most similar jobs that led to hires, and how their applications went."""
    outcomes = preparation.label_applications(spark, data_dir).groupBy("codigo_vaga").agg(
        F.count("*").alias("n_applications"), F.count_if(F.col("contratado") == 1).alias("n_hired"))
    return similar.similar_jobs(preparation.job_texts(spark, data_dir), outcomes)


SIMILAR_JOBS_SQL = f"""
WITH jobs AS ({preparation.INGESTED_JOBS_SQL}),
terms AS (SELECT codigo_vaga, unnest({TOKENS_SQL.format(text=preparation.JOB_TEXT_SQL)}) AS term FROM jobs),
counts AS (SELECT codigo_vaga, term, count(*) AS tf FROM terms GROUP BY ALL),
weights AS (
    SELECT codigo_vaga, term,
           tf * (ln((1 + (SELECT count(*) FROM jobs)) / (1 + count(*) OVER (PARTITION BY term))) + 1) AS weight FROM counts),
norms AS (SELECT codigo_vaga, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY codigo_vaga),
outcomes AS (
    SELECT codigo_vaga, count(*) AS n_applications, count_if(contratado = 1) AS n_hired
    FROM ({preparation.LABELLED_APPLICATIONS_SQL}) GROUP BY codigo_vaga),
products AS (
    SELECT a.codigo_vaga, b.codigo_vaga AS similar_vaga, sum(a.weight * b.weight) AS product
    FROM weights a JOIN weights b ON a.term = b.term AND a.codigo_vaga <> b.codigo_vaga GROUP BY ALL),
likenesses AS (
    SELECT p.codigo_vaga, similar_vaga, round(product / (a.norm * b.norm), 6) AS likeness
    FROM products p JOIN norms a ON a.codigo_vaga = p.codigo_vaga JOIN norms b ON b.codigo_vaga = similar_vaga)
SELECT l.codigo_vaga,
       CAST(row_number() OVER (PARTITION BY l.codigo_vaga ORDER BY likeness DESC, similar_vaga) AS INTEGER) AS rank,
       similar_vaga, likeness, n_applications, n_hired
FROM likenesses l JOIN outcomes o ON o.codigo_vaga = similar_vaga
WHERE n_hired > 0 AND likeness > 0 QUALIFY rank <= 10
"""
