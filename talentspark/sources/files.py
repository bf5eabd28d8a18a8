"""CSV interchange of the training table and raw keyed-JSON files.

CSV keeps every value: fields are quoted where needed, quotes doubled, line
breaks kept inside quoted fields, white space never trimmed, ``""`` stays an
empty string and NULL is written as ``\\N``.  It is always read back with an
explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentspark.operators.prepare import TRAINING_COLUMNS
from talentspark.sources.keyed_json import read_records

TRAINING_SCHEMA = T.StructType([
    T.StructField(c, T.IntegerType() if c in ("prospect_index", "contratado") else T.StringType(), True)
    for c in TRAINING_COLUMNS
])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_training_csv(training: DataFrame, path: str) -> None:
    training.select(*TRAINING_COLUMNS).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_training_csv(spark: SparkSession, path: str, schema: T.StructType = TRAINING_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)


def read_keyed_json(spark: SparkSession, path: str, record_schema: T.DataType | str) -> DataFrame:
    """Read files shaped ``{id: record, ...}`` into ``id, record`` rows; large files are split."""
    return read_records(spark, path).select("id", F.from_json("body", record_schema).alias("record"))


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read JSON Lines records (one object per line) with an explicit schema; malformed lines fail the read.

    Spark splits such files at their lines, in one pass.
    """
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
