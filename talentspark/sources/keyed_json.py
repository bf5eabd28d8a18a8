"""Reading large files that hold one JSON object ``{id: record, ...}``.

Such a file has no line to split at, so it is read in two passes over blocks of
bytes.  The first counts how quotes and brackets change within every block;
running sums of these tell where in the object each block starts.  The second
lets every block read the records whose separator lies in it, past its end where
needed.  Every byte is parsed by a task, so a malformed file always fails.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
MAX_TASKS = 4096
OUTPUT_BYTES = 8 << 20

SPACE = b" \t\n\r"
# The rest of a text after its opening quote, escapes included.
_TEXT = rb'[^"\\]*+(?:\\.[^"\\]*+)*+'
_TOKEN = re.compile(rb'"' + _TEXT + rb'"?|[{}\[\],]', re.DOTALL)
_TEXT_END = re.compile(_TEXT + rb'"', re.DOTALL)
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_GAP = re.compile(r"[ \t\n\r]*")


def _refuse_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse_constant)


def _open(path: str):
    system, name = fs.FileSystem.from_uri(quote(path, safe="/:@"))
    return system.open_input_file(name)


def _starts_escaped(file, start: int) -> bool:
    """Whether an odd number of backslashes stands before the byte at ``start``."""
    count = 0
    while count < start:
        file.seek(start - count - 1)
        if file.read(1) != b"\\":
            break
        count += 1
    return count % 2 == 1


def _depth_change(parts: list[bytes]) -> int:
    text = b"".join(parts)
    return text.count(b"{") + text.count(b"[") - text.count(b"}") - text.count(b"]")


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per block: its quotes, and its change of depth if it starts outside or inside a text."""
    for blocks in batches:
        rows = []
        for path, start, size in blocks.itertuples(index=False):
            with _open(path) as file:
                escaped = _starts_escaped(file, start)
                file.seek(start)
                parts = _ESCAPE.sub(b"", file.read(size)[int(escaped):]).split(b'"')
            rows.append((path, start, size, escaped, len(parts) - 1, _depth_change(parts[0::2]), _depth_change(parts[1::2])))
        yield pd.DataFrame(rows, columns=["path", "start", "size", "escaped", "quotes", "outside", "inside"])


def _first_record(data: bytes, start: int, escaped: bool, in_text: bool, depth: int) -> int | None:
    """Position after the block's first separator of records; None if it has none."""
    if start == 0:
        opening = len(data) - len(data.lstrip(SPACE))
        if data[opening:opening + 1] != b"{":
            raise ValueError("the file does not hold a JSON object")
        return opening + 1
    at = int(escaped)
    if in_text:
        closing = _TEXT_END.match(data, at)
        if closing is None:
            return None
        at = closing.end()
    for token in _TOKEN.finditer(data, at):
        if depth == 1 and token[0] == b",":
            return token.end()
        depth += (token[0] in b"{[") - (token[0] in b"}]")
    return None


class _Records:
    """The records of one block as ``(id, body)``, both exactly as in the file."""

    def __init__(self, file, start: int, size: int):
        file.seek(start)
        self.file, self.start, self.size = file, start, size
        self.data = file.read(size)
        # One character per byte, so positions in the text are positions in the file.
        self.text = self.data.decode("latin-1")

    def _more(self) -> bool:
        added = self.file.read(max(len(self.text), 1 << 16))
        self.text += added.decode("latin-1")
        return bool(added)

    def _skip(self, at: int) -> int:
        """Position of the next character that is not white space."""
        while True:
            at = _GAP.match(self.text, at).end()
            if at < len(self.text) or not self._more():
                return at

    def _value(self, at: int) -> tuple[object, int, int]:
        """The JSON value at ``at``, the position after it and that of the next character."""
        while True:
            try:
                value, end = _DECODER.raw_decode(self.text, at)
                following = _GAP.match(self.text, end).end()
                if following < len(self.text) or not self._more():
                    return value, end, following
            except json.JSONDecodeError as error:
                # Only a value that the loaded bytes cut off can be mended by reading on.
                cut = error.msg.startswith("Unterminated string") or error.pos >= len(self.text) - 12
                if not cut or not self._more():
                    raise ValueError(f"malformed JSON near byte {self.start + error.pos}: {error.msg}") from None

    def _expect(self, at: int, allowed: str) -> str:
        found = self.text[at:at + 1]
        if not found or found not in allowed:
            raise ValueError(f"malformed JSON near byte {self.start + at}: expected one of {allowed}")
        return found

    def _raw(self, start: int, end: int) -> str:
        return self.text[start:end].encode("latin-1").decode("utf-8")

    def read(self, escaped: bool, in_text: bool, depth: int) -> Iterator[tuple[str, str]]:
        at = _first_record(self.data, self.start, escaped, in_text, depth)
        if at is None:
            return
        at = self._skip(at)
        closed = self.start == 0 and self.text[at:at + 1] == "}"
        while not closed:
            self._expect(at, '"')
            _, end, colon = self._value(at)
            self._expect(colon, ":")
            record_id, body = json.loads(self._raw(at, end)), self._skip(colon + 1)
            _, end, separator = self._value(body)
            yield record_id, self._raw(body, end)
            closed = self._expect(separator, ",}") == "}"
            if not closed and separator >= self.size:
                return
            at = separator if closed else self._skip(separator + 1)
        if self._skip(at + 1) < len(self.text):
            raise ValueError("the file holds more than one JSON object")


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for blocks in batches:
        for path, start, size, escaped, in_text, depth in blocks.itertuples(index=False):
            rows, held = [], 0
            with _open(path) as file:
                for row in _Records(file, start, size).read(escaped, in_text, depth):
                    rows.append(row)
                    held += len(row[1])
                    if held >= OUTPUT_BYTES:
                        yield pd.DataFrame(rows, columns=["id", "body"])
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=["id", "body"], dtype=object)


def read_records(spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows ``id, body`` of the files at ``path``, each one JSON object from id to record.

    ``body`` is the record's JSON text as it stands in the file.  An id that a
    file repeats gives a row each time.  Reading fails when there is no file or
    one is not a valid JSON object.  Executors open the files through Arrow, so
    they must lie on a file system that it knows: local, HDFS, S3 or GCS.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    n_blocks = files.agg(F.sum(F.greatest(F.ceil(F.col("length") / block_bytes), F.lit(1)))).first()[0]
    if not n_blocks:
        raise FileNotFoundError(f"no file under {path}")
    tasks = min(int(n_blocks), MAX_TASKS)
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_bytes).cast("long"))
    blocks = files.select("path", F.explode(starts).alias("start"), F.lit(block_bytes).cast("long").alias("size"))
    measured = blocks.repartition(tasks).mapInPandas(
        _measure, "path string, start long, size long, escaped boolean, quotes long, outside long, inside long")
    before = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    placed = (measured
              .withColumn("in_text", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
              .withColumn("change", F.when(F.col("in_text"), F.col("inside")).otherwise(F.col("outside")))
              .withColumn("depth", F.coalesce(F.sum("change").over(before), F.lit(0))))
    return (placed.select("path", "start", "size", "escaped", "in_text", "depth").repartition(tasks)
            .mapInPandas(_read, "id string, body string"))
