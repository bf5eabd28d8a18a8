"""The tree of all beginnings that conversations share.

A node is a distinct sequence of first turns; its members are the conversations
that start with it.  Tasks take conversations in shards of consecutive ids and
index every (position, turn) with a bitmap of the conversations that have it.
Cutting a node's bitmap with these gives its children.  A shard sends, per node,
the number of its members, the smallest one and the list of those that end
there; the shards' nodes are then added up by a hash of the whole beginning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from talentspark.llm.tables import keep

# Conversations whose bitmaps a task holds at a time.
SHARD_CONVERSATIONS = 4096
# Copies of a shared node among which its children look it up, since one node may have very many.
LOOKUP_COPIES = 16
ROOT = bytes(16)

_PART = "key binary, depth int, above array<binary>, chars long, members long, first_id long, ends array<long>"


def gather_turns(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """Turn rows of single turns into ``(id, turns)``, one row per conversation with its turns in order.

    A null turn number comes first; equal ones are ordered by role and text.
    Null roles and texts become empty.  Rows without a conversation are left out.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(role_column, F.lit("")).alias("role"),
                    F.coalesce(text_column, F.lit("")).alias("text"))
    return rows.where(F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")).select(
        "id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _numbers(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_nodes(ids: list[int], turns: list[list[bytes]], chars: list[list[int]]) -> Iterator[tuple]:
    """The nodes of one shard, parents first: ``(key, depth, above, chars, members, first_id, ends)``.

    ``above`` holds the keys of the nodes 1, 2, 4, ... levels up.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, sequence in enumerate(turns):
        bit = 1 << i
        for place in enumerate(sequence):
            postings[place] = postings.get(place, 0) | bit
        ended[len(sequence)] = ended.get(len(sequence), 0) | bit
    path: list[bytes] = []
    waiting = [(ROOT, 0, 0, (1 << len(ids)) - 1)] if ids else []
    while waiting:
        key, depth, size, members = waiting.pop()
        del path[depth:]
        above = [path[depth - (1 << k)] for k in range(depth.bit_length())]
        path.append(key)
        ends = members & ended.get(depth, 0)
        first = ids[(members & -members).bit_length() - 1]
        yield key, depth, above, size, members.bit_count(), first, [ids[i] for i in _numbers(ends)] if ends else None
        going = members ^ ends
        while going:
            i = (going & -going).bit_length() - 1
            turn = turns[i][depth]
            child = going & postings[depth, turn]
            going ^= child
            waiting.append((hashlib.blake2b(key + turn, digest_size=16).digest(), depth + 1, chars[i][depth], child))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["key", "depth", "above", "chars", "members", "first_id", "ends"]
    kinds = [pa.binary(), pa.int32(), pa.list_(pa.binary()), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    for batch in batches:
        for i in range(0, batch.num_rows, SHARD_CONVERSATIONS):
            part = batch.slice(i, SHARD_CONVERSATIONS)
            nodes = zip(*shard_nodes(*(part.column(name).to_pylist() for name in ("id", "digests", "chars"))))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(nodes, kinds)], names)


def conversation_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all conversations ``(id, turns)``, and the lists of conversations that end at them.

    ``turns`` is a list of ``(role, text)``, as ``gather_turns`` makes it; ids
    are whole numbers and unique.  A null or empty list ends at the root, the
    node of depth 0; null roles and texts count as empty.  No conversations make
    no nodes.  Other columns play no part.

    The nodes have ``key``, ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    below or at the node) and ``saved_tokens`` (what sharing the turns below or at
    the node saves, in characters).  The lists have ``key``, ``first_id`` and
    ``ends``: one list per shard, each in ascending order and before all lists
    with a larger ``first_id``, so a crowded node is never gathered in one place.
    """
    def digest(turn):
        role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        whole = F.concat(F.length(role).cast("string"), F.lit(" "), role, text)
        return F.substring(F.unhex(F.sha2(whole.cast("binary"), 256)), 1, 16)

    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    short = keep(conversations.select(
        F.col("id").cast("long").alias("id"), F.transform(turns, digest).alias("digests"),
        F.transform(turns, lambda t: F.length(F.coalesce(t["text"], F.lit("")))).alias("chars")), "conversation-tree/turns")
    parts = keep(short.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(_shards, _PART), "conversation-tree/parts")

    nodes = parts.groupBy("key", "depth", "above", "chars").agg(F.sum("members").alias("n_convs"), F.min("first_id").alias("conv_id"))
    nodes = keep(nodes.withColumn("parent", F.get("above", F.lit(0))), "conversation-tree/merged")
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone"))
    nodes = keep(nodes.join(children, "key", "left").fillna(0, ["n_children", "lone"]), "conversation-tree/nodes")

    # A node with one member has one leaf and saves nothing, so only shared nodes are summed up.
    shared = nodes.where("n_convs > 1").select(
        "key", "above", F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    # Sums over the levels below double their reach with every step.
    steps = nodes.where("n_convs > 1").agg(F.max(F.size("above"))).first()[0] or 0
    for step in range(steps):
        below = shared.where(F.size("above") > step).groupBy(F.get("above", F.lit(step)).alias("key")).agg(
            F.sum("n_leaves").alias("more_leaves"), F.sum("saved_tokens").alias("more_saved"))
        shared = keep(shared.join(below, "key", "left").fillna(0, ["more_leaves", "more_saved"]).select(
            "key", "above", (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"),
            (F.col("saved_tokens") + F.col("more_saved")).alias("saved_tokens")), "conversation-tree/sums")

    # A parent with one member has the same smallest member as its child.
    parents = nodes.where("n_convs > 1").select(
        F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_COPIES - 1))).alias("copy"))
    result = nodes.join(shared.drop("above"), "key", "left").withColumn(
        "copy", F.pmod(F.xxhash64("key"), F.lit(LOOKUP_COPIES)).cast("int")).join(parents, ["parent", "copy"], "left")
    result = result.select(
        "key", "conv_id", F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"))
    return result, parts.where(F.col("ends").isNotNull()).select("key", F.get("ends", F.lit(0)).alias("first_id"), "ends")


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    key, digest, done = None, None, []
    for batch in batches:
        for node, ids in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            text = ",".join(map(str, ids))
            if node == key:
                digest.update(b",")
            else:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = node, hashlib.sha256()
            digest.update(text.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*done)], ["key", "ends_sha256"])
            done = []
    if key is not None:
        yield pa.RecordBatch.from_arrays([pa.array([key]), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined conversations that end at every node: ``(key, ends_sha256)``.

    A task streams through the lists of its nodes and holds one at a time.
    """
    return ends.repartition("key").sortWithinPartitions("key", "first_id").mapInArrow(_digest_lists, "key binary, ends_sha256 string")
