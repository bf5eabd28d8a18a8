"""Which fields JSON records hold, found in the records themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_VALUES = ["null", '""', "[]"]


def _entries(records: DataFrame, value: Column) -> DataFrame:
    """One row per key of a JSON object; other values give one row without a key."""
    return records.lateralJoin(records.sparkSession.tvf.variant_explode_outer(value.outer()))


def field_fill(records: DataFrame) -> DataFrame:
    """Per file, section and field: the records that have it, and those with a value in it.

    ``records`` has ``file`` and ``body``, a record's JSON text.  A key that
    holds an object is a section and the object's keys are its fields; any
    other key is a field of section "".  Null, "" and [] count as no value.
    """
    parsed = records.select("file", F.parse_json("body").alias("record")).filter("schema_of_variant(record) like 'OBJECT<%'")
    top = (_entries(parsed, F.col("record")).filter(F.col("key").isNotNull())
           .select("file", F.col("key").alias("top_key"), F.col("value").alias("top_value"), F.to_json("value").alias("top_text")))
    is_section = F.col("top_text").startswith("{")
    inner = _entries(top.withColumn("section_value", F.when(is_section, F.col("top_value"))), F.col("section_value"))
    # An empty section has no fields.
    found = inner.filter(~is_section | F.col("key").isNotNull()).select(
        "file", F.when(is_section, F.col("top_key")).otherwise("").alias("section"),
        F.when(is_section, F.col("key")).otherwise(F.col("top_key")).alias("field"),
        F.when(is_section, F.to_json("value")).otherwise(F.col("top_text")).alias("text"))
    return found.groupBy("file", "section", "field").agg(
        F.count("*").alias("records"), F.count_if(~F.col("text").isin(EMPTY_VALUES)).alias("filled"))
