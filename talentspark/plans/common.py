"""Shared inputs of the jobs: source tables, the training table and the trained model.

The training table feeds many steps (vocabularies, categories, the split,
training and test scoring), so it is written once to the shared folder and
read back, which also cuts its lineage.  The trained model is saved as a
bundle there and loaded by every scoring job.  Both are kept per session and
data folder, so a session trains once however many jobs it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentspark.operators import prepare
from talentspark.session import run_folder
from talentspark.sources.tables import read_table

_TRAINING_TABLES: dict[tuple, str] = {}
_MODELS: dict[tuple, str] = {}
_LAYOUTS: dict[tuple, object] = {}


def _key(spark: SparkSession, data_dir: str, *extra) -> tuple:
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), *extra)


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.flatten_applicants(read_table(spark, data_dir, "applicants"))


def jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.ingest_job_postings(read_table(spark, data_dir, "job_postings"))


def prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.explode_prospects(read_table(spark, data_dir, "prospect_lists"))


def joined_applications(spark: SparkSession, data_dir: str, with_match_flags: bool = False) -> DataFrame:
    return prepare.join_applications(prospects(spark, data_dir), applicants(spark, data_dir),
                                     jobs(spark, data_dir), with_match_flags)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as a lazy plan over the raw tables."""
    return prepare.build_training_table(joined_applications(spark, data_dir))


def stored_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table written once per session to the shared folder."""
    key = _key(spark, data_dir)
    if key not in _TRAINING_TABLES:
        path = run_folder(spark, "training_table")
        training_table(spark, data_dir).write.mode("overwrite").parquet(path)
        _TRAINING_TABLES[key] = path
    from talentspark.sources.files import TRAINING_SCHEMA
    return spark.read.schema(TRAINING_SCHEMA).parquet(_TRAINING_TABLES[key])


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model trained on ``data_dir``, training it on first use."""
    key = _key(spark, data_dir)
    if key not in _MODELS:
        from talentspark.plans.training import fit_match_model
        _MODELS[key] = fit_match_model(spark, data_dir)["bundle"]
    return _MODELS[key]


def remember_model(spark: SparkSession, data_dir: str, path: str) -> None:
    _MODELS[_key(spark, data_dir)] = path


def fitted_layout(spark: SparkSession, data_dir: str):
    """Vocabularies and one-hot layout fitted on all training rows, collected once per session.

    The layout is bounded by the vocabulary limit and the category count.
    """
    key = _key(spark, data_dir)
    if key not in _LAYOUTS:
        from talentspark.operators import features, model
        training = stored_training_table(spark, data_dir)
        _LAYOUTS[key] = model.layout_from_fit(features.fit_vocabulary(training), features.fit_categories(training))
    return _LAYOUTS[key]
