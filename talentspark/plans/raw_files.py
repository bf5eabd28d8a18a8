"""Loading the three raw JSON files into the tables that all other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentspark.operators.fields import field_fill
from talentspark.session import run_folder
from talentspark.sources.keyed_json import BLOCK_BYTES, read_records
from talentspark.sources.tables import APPLICANTS, PROSPECT_LISTS, table_path


def _record_columns(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Records as rows of ``schema``, whose first column is the id."""
    key, *rest = schema.fields
    return (records.select(F.col("id").alias(key.name), F.from_json("body", T.StructType(rest)).alias("record"))
            .select(key.name, "record.*"))


def import_raw_files(spark: SparkSession, applicants: str, jobs: str, prospects: str, out_dir: str | None = None,
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Load the files of applicants, jobs and application lists and report how well their fields are filled.

    Each file is one JSON object from id to record.  The tables written to
    ``out_dir`` have the names and columns that the other jobs expect, so these
    can run on it; a job's record becomes its only export, of unknown time.
    Missing or malformed files fail the import before any table is written.
    """
    out_dir = out_dir or run_folder(spark, "imported_files")
    for name, path in (("applicants", applicants), ("vagas", jobs), ("prospects", prospects)):
        read_records(spark, path, block_bytes).write.parquet(f"{out_dir}/records/file={name}")
    records = spark.read.schema("id string, body string, file string").parquet(f"{out_dir}/records")

    def of(name: str) -> DataFrame:
        return records.filter(F.col("file") == name)

    _record_columns(of("applicants"), APPLICANTS).write.parquet(table_path(out_dir, "applicants"))
    (of("vagas").select(F.col("id").alias("codigo_vaga"), F.lit(None).cast("timestamp").alias("exported_at"), "body")
     .write.parquet(table_path(out_dir, "job_postings")))
    _record_columns(of("prospects"), PROSPECT_LISTS).write.parquet(table_path(out_dir, "prospect_lists"))
    return field_fill(records)
