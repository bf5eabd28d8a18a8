"""Token files, vector codes and conversation trees against plain recomputation, odd rows included."""

from __future__ import annotations

import glob
import hashlib
import os
import pickle
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from talentspark.llm import conversation_tree, token_files, vector_codes

# Made-up texts that mix scripts, white space, marks and strings that look like special tokens.
TEXTS = [None, "", " \n\t ", "it's  a 12a3²½ x_y \n\n ab́c \x1f\x1f! 中文字 <|endoftext|>x 　z", "one two", "one two",
         "'S's've'' ok", " ".join(f"word{i % 977}," for i in range(200_000))]


@pytest.fixture(scope="module")
def encoder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return token_files.ByteLevelEncoder()


def stream(texts) -> tuple[list[list[int]], list[int]]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    return ids, [token for document in ids for token in document]


def test_token_files_give_back_every_id_in_order(spark, scratch_dir, encoder):
    docs = spark.createDataFrame([(i * 3, text, "kept", i) for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, source string, tokens int").repartition(4)
    folder = f"{scratch_dir}/tokens"
    token_files.write_token_files(docs, folder, encoder, file_text_bytes=500_000, row_group_bytes=200_000, page_bytes=20_000)
    ids, whole = stream(TEXTS)
    found = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    assert [list(row["tokens"]) for row in found] == ids
    assert [row["start"] for row in found] == [sum(map(len, ids[:i])) for i in range(len(ids))]
    assert {row["source"] for row in found} == {"kept"} and [row["n_tokens"] for row in found] == list(map(len, ids))
    for first, last in [(0, 5), (3, 60), (len(whole) - 100_000, len(whole) + 10), (7, 7), (len(whole), len(whole) + 5)]:
        rows = token_files.read_token_range(spark, folder, first, last).orderBy("start").collect()
        assert [token for row in rows for token in row["tokens"]] == whole[first:last]
        assert not rows or rows[0]["start"] == first


def test_tasks_of_a_process_share_one_tokenizer(encoder):
    first, second = (pickle.loads(pickle.dumps(encoder)) for _ in range(2))
    assert first.encode("one two") == second.encode("one two")
    assert first.pieces is not second.pieces and first.pieces.tokenizer is second.pieces.tokenizer


def test_all_texts_of_a_step_equal_the_tokenizer_and_known_parts_are_not_encoded_again(encoder):
    draw = random.Random(4)
    # Made-up texts of signs at which texts are cut, or must not be.
    signs = [*"ab'sd ,.  \n\t_12²é\u3000\u00a0\u0301“中\x1f<|>Ñ", "<|endoftext|>", "'s", " the"]
    texts = [None, ""] + ["".join(draw.choices(signs, k=draw.randint(0, 14))) for _ in range(5000)]
    own = pickle.loads(pickle.dumps(encoder))
    ids, offsets = own.encode_all(pa.array(texts))
    assert [ids[a:b].tolist() + [0] for a, b in zip(offsets[:-1], offsets[1:])] == stream(texts)[0]
    known = len(own.pieces.known)
    again, _ = own.encode_all(pa.array(texts[::-1]))
    assert len(again) == len(ids) and len(own.pieces.known) == known


def test_token_files_are_encoded_for_selective_reads(spark, scratch_dir, encoder):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("common words"), "id").alias("text"))
    token_files.write_token_files(docs, f"{scratch_dir}/t", encoder, file_text_bytes=30_000)
    files = sorted(glob.glob(f"{scratch_dir}/t/tokens/*.parquet"))
    assert len(files) > 1
    last = -1
    for file in files:
        group = pq.ParquetFile(file).metadata.row_group(0)
        columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
        assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings
        assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
        assert columns["doc_id"].has_column_index and columns["doc_id"].statistics.min > last
        last = columns["doc_id"].statistics.max
    plan = token_files.read_token_files(spark, f"{scratch_dir}/t").select("doc_id", "start")._jdf.queryExecution().toString()
    assert "tokens:array" not in plan.split("== Physical Plan ==")[1]


def test_an_empty_table_has_no_tokens(spark, scratch_dir, encoder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"{scratch_dir}/none", encoder)
    assert token_files.read_token_files(spark, f"{scratch_dir}/none").count() == 0
    assert token_files.read_token_range(spark, f"{scratch_dir}/none", 0, 10).count() == 0


def test_products_are_exact_where_floating_point_is_not():
    draw = np.random.default_rng(1)
    a, b = (draw.integers(-2 ** 26, 2 ** 26, (n, 300)) for n in (40, 30))
    exact = np.array([[sum(int(x) * int(y) for x, y in zip(p, q)) for q in b] for p in a])
    assert (vector_codes.exact_products(a, b) == exact).all()
    assert (vector_codes.exact_products(a >> 18, b >> 18) == (a >> 18) @ (b >> 18).T).all()
    assert vector_codes.exact_products(a[:0], b).shape == (0, 30)


def plain_codes(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    whole = [[int(np.floor(1024 * x)) for x in vector] for vector in vectors]
    cut = [[v.tolist() for v in np.array_split(np.array(vector), parts)] for vector in whole]
    books = [[cut[i][p] for i in range(min(entries, len(cut)))] for p in range(parts)]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    for step in range(rounds + 1):
        chosen = [[min(range(len(book)), key=lambda e: (distance(row[p], book[e]), e)) for p, book in enumerate(books)] for row in cut]
        if step == rounds:
            return [(bytes(row), sum(distance(cut[i][p], books[p][e]) for p, e in enumerate(row))) for i, row in enumerate(chosen)], books
        for p, book in enumerate(books):
            for e in range(len(book)):
                members = [cut[i][p] for i, row in enumerate(chosen) if row[p] == e]
                if members:
                    book[e] = [sum(column) // len(members) for column in zip(*members)]


def test_codes_equal_plain_clustering(spark):
    draw = random.Random(5)
    good = [[draw.uniform(-2, 2) for _ in range(6)] for _ in range(60)]
    good[7] = good[3]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1e30] * 6, [1.0] * 5]
    rows = [(i, vector, "clash") for i, vector in enumerate(good)] + [(100 + i, vector, "clash") for i, vector in enumerate(odd)]
    table = spark.createDataFrame(rows, "id long, v array<double>, code string").repartition(5)
    codes, books = vector_codes.compress_vectors(table, "id", "v", parts=4, entries=8, rounds=3)
    expected, plain = plain_codes(good, 4, 8, 3)
    assert [(bytes(r["code"]), r["error"]) for r in codes.orderBy("id").collect()] == expected
    assert [book.tolist() for book in books] == plain
    codes, books = vector_codes.compress_vectors(table.limit(0), "id", "v")
    assert codes.count() == 0 and books == []


def plain_tree(conversations: dict) -> dict:
    members, children = defaultdict(list), defaultdict(set)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    found, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = sorted(key for key in members[node] if len(conversations[key]) == len(node))
        found[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else None)
    return found


def tree_of(spark, conversations: dict) -> dict:
    rows = spark.createDataFrame(list(conversations.items()), "id long, turns array<struct<role string, text string>>").repartition(3)
    nodes, ends = conversation_tree.conversation_tree(rows)
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                                         r["ends_sha256"])
            for r in nodes.join(conversation_tree.end_digests(ends), "key", "left").collect()}


def test_tree_equals_plain_prefix_counts(spark, monkeypatch):
    monkeypatch.setattr(conversation_tree, "SHARD_CONVERSATIONS", 16)
    # Made-up turns: few distinct ones, so that many conversations share their beginnings; one is very long.
    draw = random.Random(2)
    talks = {i: [(draw.choice(["user", "bot"]), draw.choice(["hi", "", "né"])) for _ in range(draw.randrange(7))] for i in range(150)}
    talks |= {200 + i: [("user", "same")] * 40 for i in range(50)}
    assert tree_of(spark, talks) == plain_tree(talks)
    assert tree_of(spark, {5: []}) == plain_tree({5: []})
    nodes, ends = conversation_tree.conversation_tree(
        spark.createDataFrame([], "id long, turns array<struct<role string, text string>>"))
    assert nodes.count() == 0 and conversation_tree.end_digests(ends).count() == 0


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "b", "x"), (1, None, None, "first"), (1, 1, "a", None), (1, 1, "a", None), (None, 1, "a", "lost")]
    found = conversation_tree.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["id"], [tuple(t) for t in r["turns"]]) for r in found] == [(1, [("", "first"), ("a", ""), ("a", ""), ("b", "x")])]
