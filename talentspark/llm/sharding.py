"""Even shards by a consistent-hash ring with bounded loads.

Every shard owns many points of a ring.  A row belongs to the first point
clockwise of its key's hash; when that shard is full it goes on clockwise to
the next shard with room.  Only the number of rows per ring position reaches
the driver, so the plan costs the same for any number of rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from talentspark.llm.tables import corpus_table, keep

RING_POSITIONS = 1 << 16
POINTS_PER_SHARD = 128


def _position(text: Column, positions: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(positions)).cast("int")


def ring_points(spark: SparkSession, shards: int, points: int, positions: int) -> list[tuple[int, int]]:
    """The ring's points as (position, shard); a shard's points never depend on the other shards."""
    rows = spark.range(shards * points).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).alias("point"))
    rows = rows.select(_position(F.concat_ws("/", F.lit("point"), "shard", "point"), positions).alias("at"), "shard")
    return sorted((row["at"], row["shard"]) for row in rows.collect())


def fill_shards(counts: Sequence[tuple[int, int]], ring: Sequence[tuple[int, int]],
                capacity: Sequence[int]) -> list[tuple[int, int, int, int, int]]:
    """Deal the rows of every ring position to shards: (position, from rank, to rank, shard, first slot).

    All rows first try their own shard; what overflows moves on point by point,
    so rows leave their shard only when it is full.
    """
    load, dealt = [0] * len(capacity), []
    starts = [at for at, _ in ring]
    waiting = [(at, 0, n, bisect_left(starts, at) % len(ring)) for at, n in sorted(counts)]
    while waiting:
        overflow = []
        for at, low, high, point in waiting:
            shard = ring[point][1]
            taken = min(high - low, capacity[shard] - load[shard])
            if taken:
                dealt.append((at, low, low + taken, shard, load[shard]))
                load[shard] += taken
            if low + taken < high:
                overflow.append((at, low + taken, high, (point + 1) % len(ring)))
        waiting = overflow
    return dealt


def assign_shards(rows: DataFrame, key: str, shards: int, headroom: float = 0.0, tie_columns: Sequence[str] = (),
                  points: int = POINTS_PER_SHARD, positions: int = RING_POSITIONS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard) to every row.

    With ``headroom`` 0 the shards' row counts differ by at most one; with 0.25
    a shard may hold a quarter more than the mean and fewer rows move when a
    shard is added.  Null keys count as a key of their own, and rows that repeat
    a key share its ring position and still spread over shards when theirs is
    full; ``tie_columns`` order them, so that reruns agree.  Existing columns
    called ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    name = F.coalesce(F.concat(F.lit("k"), F.col(key).cast("string")), F.lit(""))
    placed = rows.drop("shard", "slot").withColumn("_position", _position(name, positions))
    counts = [(row["_position"], row["count"]) for row in placed.groupBy("_position").count().collect()]
    total = sum(n for _, n in counts)
    if headroom:
        capacity = [int(total / shards * (1 + headroom)) + 1] * shards
    else:
        capacity = [total // shards + (shard < total % shards) for shard in range(shards)]
    dealt = fill_shards(counts, ring_points(spark, shards, points, positions), capacity)
    # At most one row per ring position plus one per overflow: a bounded broadcast.
    plan = F.broadcast(spark.createDataFrame(dealt, "_position int, _low long, _high long, shard int, _slot long"))
    order = Window.partitionBy("_position").orderBy(F.xxhash64(name), F.col(key), *tie_columns)
    return (placed.withColumn("_rank", F.row_number().over(order) - 1)
            .join(plan, "_position").where("_rank >= _low and _rank < _high")
            .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_low"))
            .drop("_position", "_rank", "_low", "_high", "_slot"))


def write_shards(rows: DataFrame, folder: str) -> None:
    """Write sharded rows to ``folder``, one subfolder per shard."""
    rows.write.partitionBy("shard").parquet(folder)


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The shard and slot of every document, with its size in bytes plus one and its text's checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = corpus_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(keep(docs, "sharding/sizes"), "doc_id", shards, tie_columns=["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
