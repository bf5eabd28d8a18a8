"""Encode and decode text with a SentencePiece model through the tokenizers library.

The model file is read field by field, and its normaliser, space marker,
vocabulary, scores and byte fallback are rebuilt as a tokenizer that encodes
batches on several threads.  Both unigram and BPE models are supported.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from talentspark.llm.tables import corpus_table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# Piece types and model types as the model format numbers them.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
# Texts are encoded in groups of about this many characters, which bounds the memory of their encodings.
GROUP_CHARS = 1_000_000
# Words whose ids a task remembers at a time.
REMEMBERED_WORDS = 1_000_000
WORDS_AT_ONCE = 1000

_SPACED_WORD = re.compile(f"[ {SPACE}]+[^ {SPACE}]*")


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    character_map: bytes = b""
    add_prefix: bool = True
    remove_extra_spaces: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at:at + size]
            at += size


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for tag, value in _fields(data):
        if tag == 1:
            piece = {1: b"", 2: bytes(4), 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif tag == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif tag == 3:
            normal = dict(_fields(value))
            model.character_map = normal.get(2, b"")
            model.add_prefix, model.remove_extra_spaces = bool(normal.get(3, 1)), bool(normal.get(4, 1))
    return model


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """The tokenizer that gives the same ids as the model's own library."""
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        inner = models.Unigram([(piece, score) for piece, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
        scores = {piece: score for piece, score, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
        merges = [(-score, ids[piece[:cut]], ids[piece[cut:]], piece[:cut], piece[cut:])
                  for piece, score in scores.items() for cut in range(1, len(piece))
                  if piece[:cut] in scores and piece[cut:] in scores]
        inner = models.BPE(ids, [merge[3:] for merge in sorted(merges)], unk_token=model.pieces[unknown][0],
                           fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"unsupported SentencePiece model type {model.kind}")
    tokenizer = Tokenizer(inner)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.remove_extra_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps.append(normalizers.Replace(" ", SPACE))
    if model.add_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    # Words are encoded on their own, and remembered, if no piece reaches from one word into the next.
    if not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _, _ in model.pieces):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    return tokenizer


class PieceCodec:
    """Encodes and decodes whole texts with a SentencePiece model.

    Where no piece spans two words and the normaliser leaves words alone, each
    distinct word is encoded once and its ids are remembered.
    """

    def __init__(self, model: PieceModel):
        tokenizer = build_tokenizer(model)
        self.settings, self.add_prefix = tokenizer.to_str(), model.add_prefix
        self.by_word = (tokenizer.pre_tokenizer is not None and model.add_prefix
                        and not model.character_map and not model.remove_extra_spaces)
        self.pieces = [bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(SPACE, " ").encode()
                       for piece, _, kind in model.pieces]
        self.begins = np.array([kind != BYTE and piece.startswith(SPACE) for piece, _, kind in model.pieces])
        self.space = next((i for i, (piece, _, _) in enumerate(model.pieces) if piece == SPACE), 0)
        self.tokenizer, self.known = None, {}

    def __getstate__(self):
        return self.__dict__ | {"tokenizer": None, "known": {}}

    def _ids(self, texts: list[str]) -> list[bytes]:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.settings)
        return [array("i", found.ids).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, encoding many plain ones as one text."""
        plain = [word for word in words if word[0] == " " and word[1:].lstrip(SPACE + " ") == word[1:] != ""]
        for i in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[i:i + WORDS_AT_ONCE]
            ids = np.frombuffer(self._ids(["".join(some)[1:]])[0], np.int32)
            # Every word begins with the one piece that holds its space.
            starts = np.append(np.flatnonzero(self.begins[ids]), len(ids)) * 4
            data = ids.tobytes()
            self.known.update(zip(some, [data[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]))
        other = [word for word in words if word not in self.known]
        self.known.update(zip(other, self._ids([word[1:] for word in other])))
        # A lone space leaves the tokenizer nothing to put a prefix on.
        self.known[" "] = self.known[SPACE] = array("i", [self.space]).tobytes()

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of every text."""
        if self.by_word:
            # A word keeps the spaces before it; the tokenizer puts the first of them back itself.
            split = [_SPACED_WORD.findall(" " + text) if text else [] for text in texts]
            if len(self.known) > REMEMBERED_WORDS:
                self.known.clear()
            self._learn(list(set(chain.from_iterable(split)).difference(self.known)))
            found = [b"".join(map(self.known.__getitem__, words)) for words in split]
        else:
            found = self._ids(texts)
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(found), np.int32))

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The text of every row of ids; null rows give empty texts."""
        found = pa.array(self.pieces, pa.large_binary()).take(ids.flatten())
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)
        data = found.buffers()[2].to_pybytes() if len(found) else b""
        stops = ends[np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])]
        texts = [data[a:b].decode(errors="replace") for a, b in zip(stops[:-1], stops[1:])]
        return [text[1:] if self.add_prefix and text.startswith(" ") else text for text in texts]


def load_codec(path: str | None = None) -> PieceCodec:
    """Read a model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return PieceCodec(parse_model(file.read()))


def _groups(sizes: list[int]) -> Iterator[tuple[int, int]]:
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > GROUP_CHARS:
            yield start, i
            start, total = i, 0
        total += size
    if sizes:
        yield start, len(sizes)


def encode_texts(docs: DataFrame, codec: PieceCodec, text_column: str = "text") -> DataFrame:
    """Add ``tokens``, the ids of the whole text, and ``restored``, whether decoding them gives the text back.

    Null and empty texts have no tokens and count as restored.  Existing
    columns of these names are replaced.
    """
    docs = docs.drop("tokens", "restored")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(names.index(text_column)).to_pylist()]
            for i, j in _groups([len(text) for text in texts]):
                ids = codec.encode(texts[i:j])
                restored = pa.array([a == b for a, b in zip(codec.decode(ids), texts[i:j])], pa.bool_())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, j - i).columns, ids, restored], [*names, "tokens", "restored"])
    return docs.mapInArrow(run, docs.withColumns({"tokens": F.array().cast("array<int>"), "restored": F.lit(True)}).schema)


def decode_tokens(docs: DataFrame, codec: PieceCodec, token_column: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text of a column of token ids; null or empty ids give an empty text."""
    docs = docs.drop("decoded")
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(codec.decode(batch.column(names.index(token_column))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*names, "decoded"])
    return docs.mapInArrow(run, docs.withColumn("decoded", F.lit("")).schema)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every document and whether they restore its text."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, load_codec()).select("doc_id", "tokens", F.size("tokens").alias("n_tokens"), "restored")
