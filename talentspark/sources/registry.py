"""Numbered versions of the match model.

Every version keeps its bundle, the ids of the logged scores it was trained on
and, where one was chosen for it, its decision threshold.  Saving a version never touches earlier ones, and it becomes visible only
when all its files are written.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from talentspark.operators.model import MatchModel
from talentspark.sources import bundle
from talentspark.sources.lasting import LastingTable


class ModelRegistry:
    """The model versions stored at ``path``, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._versions = LastingTable(spark, f"{self.path}/versions", F.col("version"))

    def newest(self) -> int:
        """Number of the newest version; 0 when there is none."""
        return self._versions.version()

    def add(self, model: MatchModel, log_ids: DataFrame | None = None, threshold: float | None = None) -> int:
        """Save a model as the next version, with the ids of the logged scores that taught it and its threshold."""
        version, folder = self.newest() + 1, uuid.uuid4().hex
        bundle.save_model(self.spark, replace(model, version=str(version)), f"{self.path}/models/{folder}/bundle")
        if log_ids is None:
            log_ids = self.spark.createDataFrame([], "log_id long")
        log_ids.write.parquet(f"{self.path}/models/{folder}/log_ids")
        self._versions.add(self.spark.createDataFrame(
            [(version, folder, threshold)], "version int, folder string, threshold double"))
        return version

    def _entry(self, version: int | None) -> Row:
        version = version or self.newest()
        found = self._versions.read([version]) if version else None
        row = found.first() if found is not None else None
        if row is None:
            raise FileNotFoundError(f"no model version {version} under {self.path}")
        return row

    def _folder(self, version: int | None) -> str:
        return f"{self.path}/models/{self._entry(version)['folder']}"

    def threshold(self, version: int | None = None) -> float | None:
        """The decision threshold chosen for a version; None if it has none of its own."""
        return self._entry(version)["threshold"]

    def load(self, version: int | None = None) -> MatchModel:
        """A version's model, by default the newest."""
        return bundle.load_model(self.spark, f"{self._folder(version)}/bundle")

    def log_ids(self, version: int | None = None) -> DataFrame:
        """Ids of the logged scores that a version was trained on."""
        return self.spark.read.schema("log_id long").parquet(f"{self._folder(version)}/log_ids")
