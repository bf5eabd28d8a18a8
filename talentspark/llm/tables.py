"""Helpers for intermediate tables and group labels shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from talentspark.session import run_folder
from talentspark.sources.tables import table_path

# A side of a join is broadcast only when it was counted and has at most this many rows.
BROADCAST_ROWS = 200_000


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one corpus table of ``data_dir``, a Parquet file or a folder of them."""
    return spark.read.parquet(table_path(data_dir, name))


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    and nothing before them is computed twice.
    """
    spark = df.sparkSession
    folder = run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small(df: DataFrame) -> DataFrame:
    """Mark a kept table for broadcast if it is small; otherwise leave the join to Spark."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def connected(links: DataFrame, purpose: str) -> DataFrame:
    """Label linked nodes: one row ``(node, root)`` for every node of ``links(a, b)``.

    The root is the smallest node of the connected group.  Links point from
    larger to smaller nodes.  Each step moves the larger end to the smallest
    neighbour of the smaller end, then ties all smaller neighbours of a node to
    the smallest of them, until nothing changes.  No step collects a group, so
    a node may have any number of links.
    """
    pairs = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 purpose)
    state = None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = now
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("least"))
        pairs = pairs.join(least, "b").select("a", F.least("b", "least").alias("b")).distinct()
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        pairs = keep(pairs.join(least, "a").where("b <> least").select("b", "least")
                     .union(least).toDF("a", "b").distinct(), purpose)
