"""Token ids in Parquet files that can be read in part.

The files hold documents in ascending order of their ids, one range of ids per
file.  Token ids are dictionary-encoded lists; document ids, positions and
counts are delta-encoded columns of their own, so they can be read without the
tokens.  Row groups and pages have a fixed size and an index of their smallest
and largest values, so a stretch of the token stream touches few of them.
A small table beside the files tells at which position of the stream each file
starts.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from tokenizers import Tokenizer

from talentspark.llm.tables import corpus_table
from talentspark.llm.words import text_bytes
from talentspark.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
# Text whose token ids share a file, and the sizes of the files' row groups and pages.
FILE_TEXT_BYTES = 64_000_000
ROW_GROUP_BYTES = 16_000_000
PAGE_BYTES = 256_000
# Ids leave a task in groups of about so much text; longer texts are encoded in steps of so many parts.
GROUP_BYTES = 4_000_000
PARTS_AT_ONCE = 1_000_000
# New words that are encoded as one text, and the length from which other parts are encoded piece by piece.
WORDS_AT_ONCE = 1000
LONG_PART = 10_000
# Room in which a task remembers the ids of parts.
REMEMBERED_BYTES = 32_000_000

# Unicode white space.  The tokenizer never joins characters across the cuts between these pieces.
_SPACE = r"\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = re.compile(rf" ?[^\W_]+| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

# Texts are cut before a space, unless white space may follow it, and between a letter or digit and a mark, all of ASCII.
_BYTES = np.arange(256)
_BEGINS_WORD = ~np.isin(_BYTES, [*range(9, 14), 32, 0xC2, 0xE1, 0xE2, 0xE3])
_LETTER = np.array([byte < 128 and chr(byte).isalnum() for byte in range(256)])
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER
# The character that stands for a space in the tokenizer's vocabulary.
_SPACE_SIGN = "\u0120"


def _lists(ids: list[bytes]) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, ids)]) // 4, np.frombuffer(b"".join(ids), np.int32))


class _Parts:
    """The ids of distinct parts of text, found when first asked for and remembered as Arrow columns."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.begins = np.zeros(tokenizer.get_vocab_size(), bool)
        self.begins[[i for token, i in tokenizer.get_vocab().items() if token[0] == _SPACE_SIGN]] = True
        self.known, self.ids = pa.array([], pa.large_string()), _lists([])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("i", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, parts: list[str]) -> list[bytes]:
        found, other = {}, []
        words = []
        for part in parts:
            (words if part[0] == " " and part[1:].isalpha() else other).append(part)
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i:i + WORDS_AT_ONCE]
            data = self._encode(["".join(some)])[0]
            # A word's first token, and no other, begins with its space.
            starts = np.flatnonzero(self.begins[np.frombuffer(data, np.int32)]) * 4
            found.update(zip(some, map(data.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(data)])), strict=True))
        short = [part for part in other if len(part) < LONG_PART]
        found.update(zip(short, self._encode(short)))
        for part in other:
            if len(part) >= LONG_PART:
                pieces = _PIECE.findall(part)
                found[part] = b"".join(chain.from_iterable(
                    self._encode(pieces[i:i + WORDS_AT_ONCE]) for i in range(0, len(pieces), WORDS_AT_ONCE)))
        return [found[part] for part in parts]

    def find(self, parts: pa.LargeStringArray) -> pa.LargeListArray:
        """The ids of distinct parts."""
        places = pc.index_in(parts, value_set=self.known)
        new = parts.filter(places.is_null())
        if len(new):
            places = pc.replace_with_mask(places, places.is_null(), pa.array(np.arange(len(new)) + len(self.known), pa.int32()))
            self.known = pa.concat_arrays([self.known, new])
            self.ids = pa.concat_arrays([self.ids, _lists(self._learn(new.to_pylist()))])
        found = self.ids.take(places)
        if self.known.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            # Parts in recent use stay, if there is room for them.
            few = parts.nbytes + found.nbytes < REMEMBERED_BYTES // 2
            self.known, self.ids = (parts, found) if few else (parts[:0], found[:0])
        return found


@lru_cache(maxsize=1)
def _tokenizer(settings: str) -> Tokenizer:
    """The tokenizer of a file's text, loaded once per process: a process may run very many tasks."""
    tokenizer = Tokenizer.from_str(settings)
    tokenizer.encode_special_tokens = True
    return tokenizer


class ByteLevelEncoder:
    """Encodes whole texts with a byte-level BPE tokenizer file, each distinct piece of text once.

    Strings that look like special tokens are ordinary text.
    """

    def __init__(self, path: str | None = None):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
            self.settings = file.read()
        self.pieces = None

    def __getstate__(self):
        return {"settings": self.settings, "pieces": None}

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers."""
        return self.encode_all(pa.array([text]))[0].tobytes()

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets between the texts; null texts have none.

        Texts are cut before words, and each distinct part of a step is looked up once.
        """
        if self.pieces is None:
            self.pieces = _Parts(_tokenizer(self.settings))
        data, bounds = text_bytes(texts)
        data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        cuts = np.zeros(len(data), bool)
        cuts[:-1] = (data[:-1] == 32) & _BEGINS_WORD[data[1:]]
        cuts[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
        full = np.flatnonzero(np.diff(bounds))
        cuts[bounds[full + 1] - 1] &= data[bounds[full + 1] - 1] != 32
        cuts[bounds[full]] = True
        starts = np.append(np.flatnonzero(cuts), len(data))
        found, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for i in range(0, len(starts) - 1, PARTS_AT_ONCE):
            edges = starts[i:i + PARTS_AT_ONCE + 1]
            parts = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
            ids = self.pieces.find(parts.dictionary).take(parts.indices)
            found.append(np.asarray(ids.flatten()))
            sizes.append(np.asarray(ids.value_lengths()))
        return np.concatenate(found), np.cumsum(np.concatenate(sizes))[np.searchsorted(starts, bounds)]


def _groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Consecutive rows whose texts have at most ``GROUP_BYTES`` together; a longer text is alone."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > GROUP_BYTES:
            yield start, i
            start, total = i, 0
        total += size
    if sizes:
        yield start, len(sizes)


def _encode(encoder: ByteLevelEncoder, end_id: int, text_column: str, names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = 0
        for batch in batches:
            texts = batch.column(text_column)
            for i, j in _groups(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
                ids, offsets = encoder.encode_all(texts.slice(i, j - i))
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                tokens = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(i, j - i) for name in names), pa.array(offsets[:-1] + position, pa.int64()),
                     pa.array(np.diff(offsets), pa.int64()), tokens], [*names, "file_position", "n_tokens", "tokens"])
                position += int(offsets[-1])
    return run


def write_token_files(docs: DataFrame, folder: str, encoder: ByteLevelEncoder, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID, file_text_bytes: int = FILE_TEXT_BYTES,
                      row_group_bytes: int = ROW_GROUP_BYTES, page_bytes: int = PAGE_BYTES) -> None:
    """Write the token ids of every document to a new folder, each document closed by ``end_id``.

    Null and empty texts have the closing id only.  Rows without an id come
    first; rows of one id follow each other in the order of a hash of their
    text.  All other columns are stored beside the tokens, but for those named
    ``file_number``, ``file_position``, ``n_tokens`` and ``tokens``, which are
    replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("file_number", "file_position", "n_tokens", "tokens")
    names = [name for name in docs.columns if name != text_column] + ["file_number"]
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    order = [F.col(id_column), F.xxhash64(text_column)]
    rows = docs.repartitionByRange(size // file_text_bytes + 1, *order).sortWithinPartitions(*order).withColumn(
        "file_number", F.spark_partition_id())
    schema = rows.drop(text_column).withColumns({"file_position": F.lit(0).cast("long"), "n_tokens": F.lit(0).cast("long"),
                                                 "tokens": F.array().cast("array<int>")}).schema
    writer = rows.mapInArrow(_encode(encoder, end_id, text_column, names), schema).write
    for name in (id_column, "file_position", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{name}", "false")
    # Format version 2 stores whole numbers without a dictionary as deltas.
    writer.option("parquet.writer.version", "PARQUET_2_0").option("parquet.block.size", row_group_bytes).option(
        "parquet.page.size", page_bytes).parquet(f"{folder}/tokens")
    # One row per file.
    files = spark.read.parquet(f"{folder}/tokens").groupBy("file_number").agg(F.sum("n_tokens").alias("file_tokens"))
    before = Window.orderBy("file_number").rowsBetween(Window.unboundedPreceding, -1)
    files.withColumn("file_start", F.coalesce(F.sum("file_tokens").over(before), F.lit(0).cast("long"))).coalesce(1).write.parquet(
        f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents with ``start``, the number of token ids of all documents before them.

    Only the columns that are used are read, so metadata costs no tokens.
    """
    files = spark.read.parquet(f"{folder}/files").select("file_number", "file_start")
    return spark.read.parquet(f"{folder}/tokens").join(files, "file_number").withColumn(
        "start", F.col("file_start") + F.col("file_position")).drop("file_number", "file_start", "file_position")


def read_token_range(spark: SparkSession, folder: str, first: int, last: int) -> DataFrame:
    """The token ids from position ``first`` of the stream up to but without ``last``: ``(start, tokens)``.

    There is one row per document that has some of them, cut to the stretch.
    The positions are pushed down to the files' row groups and pages.
    """
    files = spark.read.parquet(f"{folder}/files").where(
        (F.col("file_start") < last) & (F.col("file_start") + F.col("file_tokens") > first))
    bounds = files.agg(F.min("file_number"), F.max("file_number"), F.min("file_start")).first()
    rows = spark.read.parquet(f"{folder}/tokens")
    if bounds[0] is None or first >= last:
        return rows.where(F.lit(False)).select(F.col("file_position").alias("start"), "tokens")
    rows = rows.where(F.col("file_number").between(bounds[0], bounds[1]))
    if bounds[0] == bounds[1]:
        rows = rows.where((F.col("file_position") < last - bounds[2])
                          & (F.col("file_position") + F.col("n_tokens") > first - bounds[2]))
    start = F.col("file_start") + F.col("file_position")
    skipped, end = F.greatest(F.lit(first) - start, F.lit(0)), F.least(F.lit(last) - start, F.col("n_tokens"))
    return rows.join(files, "file_number").where((start < last) & (start + F.col("n_tokens") > first)).select(
        (start + skipped).alias("start"), F.slice("tokens", (skipped + 1).cast("int"), (end - skipped).cast("int")).alias("tokens"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("tokens")
        values, offsets = np.asarray(lists.values).astype("<u4"), np.asarray(lists.offsets)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"),
                                          pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def stored_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents and read back their place, number and checksum."""
    folder = run_folder(spark, "token-files")
    write_token_files(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), folder, ByteLevelEncoder())
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", "tokens").mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
