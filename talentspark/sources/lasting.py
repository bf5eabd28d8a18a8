"""Tables that outlive a run and that several jobs update.

A table is cut into parts, such as the days of a log.  A run writes the parts
it changes to files of its own, and then a manifest that lists the files of
every part.  Readers follow the newest manifest, so they see all of a run or
nothing of it, and untouched parts are never written again.  Two runs that
change a table at the same time can't both publish: the second one fails.
Files of earlier manifests stay, so earlier states can still be read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "part"
NO_PART = "none"


class LastingTable:
    """The table at ``path``, cut into parts by ``part``, an expression over its columns."""

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark, self.path = spark, path.rstrip("/")
        self.part = F.coalesce(part.cast("string"), F.lit(NO_PART))

    def _manifest(self, version: int | None = None) -> dict:
        """The manifest of a version, by default the newest: its number, the schema and the runs of every part."""
        try:
            stored = self.spark.read.text(f"{self.path}/manifest")
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return {"version": 0, "schema": None, "parts": {}}
        if version is not None:
            stored = stored.where(F.col("version") == version)
        newest = stored.orderBy(F.desc("version")).first()
        return {"version": newest["version"], **json.loads(newest["value"])}

    def version(self) -> int:
        """Number of the newest state; 0 before the first."""
        return self._manifest()["version"]

    def read(self, parts: Iterable | None = None, version: int | None = None) -> DataFrame | None:
        """All rows, or those of some parts; None before the first write."""
        manifest = self._manifest(version)
        if manifest["schema"] is None:
            return None
        chosen = manifest["parts"] if parts is None else {str(p) for p in parts} & set(manifest["parts"])
        schema = T.StructType.fromJson(manifest["schema"])
        folders = [f"{self.path}/data/{run}/{PART}={p}" for p in sorted(chosen) for run in manifest["parts"][p]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that rows belong to."""
        return sorted(row[0] for row in rows.select(self.part).distinct().collect())

    def add(self, rows: DataFrame) -> None:
        """Put rows beside those that their parts have already."""
        self._publish(rows, replace=False)

    def replace(self, rows: DataFrame) -> None:
        """Make rows the whole content of the parts they belong to."""
        self._publish(rows, replace=True)

    def replace_changed(self, rows: DataFrame) -> None:
        """Like ``replace``, but leave parts alone whose rows are the same already.

        Rows are compared by count and by the sum of their hashes.
        """
        rows = rows.checkpoint()
        stored = self.read(self.parts_of(rows))
        if stored is not None:
            def sums(table: DataFrame) -> DataFrame:
                return table.groupBy(self.part.alias("_part")).agg(
                    F.count("*").alias("_rows"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("_sum"))
            changed = [row[0] for row in sums(rows).join(sums(stored), ["_part", "_rows", "_sum"], "left_anti").collect()]
            if not changed:
                return
            rows = rows.where(self.part.isin(changed))
        self.replace(rows)

    def _publish(self, rows: DataFrame, replace: bool) -> None:
        manifest, run = self._manifest(), uuid.uuid4().hex
        folder = f"{self.path}/data/{run}"
        rows.withColumn(PART, self.part).write.partitionBy(PART).parquet(folder)
        written = self.spark.read.schema(T.StructType([*rows.schema.fields, T.StructField(PART, T.StringType())])).parquet(folder)
        parts = dict(manifest["parts"])
        for row in written.select(PART).distinct().collect():
            parts[row[0]] = [run] if replace else [*parts.get(row[0], []), run]
        value = json.dumps({"schema": rows.schema.jsonValue(), "parts": parts}, sort_keys=True)
        self.spark.createDataFrame([(value,)], "value string").coalesce(1).write.text(
            f"{self.path}/manifest/version={manifest['version'] + 1}")
