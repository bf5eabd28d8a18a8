"""Every job's versions over time, and rows read against the job as it stood then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentspark.operators import prepare

FIELDS = [name for name, _ in prepare.JOB_FIELDS]
HISTORY_COLUMNS = ["codigo_vaga", "version", "valid_from", "valid_to", "changed", *FIELDS]


def job_versions(exports: DataFrame) -> DataFrame:
    """Versions from valid exports ``codigo_vaga, exported_at, body``: ``HISTORY_COLUMNS`` and ``exports``.

    Consecutive exports with equal fields form one version, which lasts until
    the next one begins.  ``exports`` lists the times and bodies a version came
    from, so versions can be split or joined when an earlier export turns up.
    Of several bodies with one time, the greatest counts.
    """
    exports = exports.groupBy("codigo_vaga", "exported_at").agg(F.max("body").alias("body"))
    in_time = Window.partitionBy("codigo_vaga").orderBy("exported_at")
    fields = F.struct(*FIELDS)
    started = prepare.flatten_posting_body(exports).withColumn(
        "new", F.when(F.row_number().over(in_time) == 1, 1).otherwise((~fields.eqNullSafe(F.lag(fields).over(in_time))).cast("int")))
    versions = (started.withColumn("version", F.sum("new").over(in_time).cast("int"))
                .groupBy("codigo_vaga", "version", *FIELDS)
                .agg(F.min("exported_at").alias("valid_from"), F.sort_array(F.collect_list(F.struct("exported_at", "body"))).alias("exports")))
    by_version = Window.partitionBy("codigo_vaga").orderBy("version")
    differs = [F.when((F.col("version") > 1) & ~F.col(f).eqNullSafe(F.lag(f).over(by_version)), F.lit(f)) for f in FIELDS]
    return versions.select("codigo_vaga", "version", "valid_from", F.lead("valid_from").over(by_version).alias("valid_to"),
                           F.sort_array(F.array_compact(F.array(*differs))).alias("changed"), *FIELDS, "exports")


def stored_exports(versions: DataFrame) -> DataFrame:
    """The exports that stored versions came from."""
    return versions.select("codigo_vaga", F.inline("exports"))


def as_of(rows: DataFrame, versions: DataFrame, time_column: str) -> DataFrame:
    """Add to every row the version of its job that was valid at its time.

    Rows before a job's first export, of unknown jobs or without a time get
    nulls.  Columns of the rows keep their names; the job's fields are one
    struct, ``job_then``.
    """
    then = versions.select(F.col("codigo_vaga").alias("_job"), "valid_from", "valid_to",
                           F.struct("version", *FIELDS).alias("job_then"))
    valid = (F.col(time_column) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(time_column) < F.col("valid_to")))
    return rows.drop("job_then").join(then, (F.col("codigo_vaga") == F.col("_job")) & valid, "left").drop("_job", "valid_from", "valid_to")
