"""Turn raw chat transcripts into a canonical format.

A transcript is plain text whose lines may or may not say who speaks.  A hidden
Markov model, counted from labelled lines, knows how each role marks, opens and
writes its lines and which role follows which.  The likeliest roles of all
lines together are found with the Viterbi algorithm; neighbouring lines of one
role form a turn.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

TURN = "<|{role}|>\n{text}\n<|end|>"

# A speaker marker: one or two words or a bracketed word at the start of a line, before a colon or an angle bracket.
_MARKER = re.compile(r"\s*(?:[#*>]+\s*)?[\[(<]?\s*([^\W\d_]+(?: [^\W\d_]+)?)\s*[\])>]?\s*\**\s*[:>]+\**\s*")


def split_marker(line: str) -> tuple[str, str]:
    """The speaker marker of a line in lower case, if it has one, and the rest of the line."""
    found = _MARKER.match(line)
    return (found.group(1).lower(), line[found.end():]) if found else ("", line)


def line_features(line: str) -> tuple[str, str, str]:
    """What the model sees of a line: its marker, its length class and how it ends."""
    marker, text = split_marker(line)
    return marker, f"length {len(text).bit_length()}", f"ends {text.rstrip()[-1:] if text.rstrip()[-1:] in '?!:' else ''}"


@dataclass
class RoleModel:
    roles: list[str]
    start: np.ndarray
    follow: np.ndarray  # [marked line or not, previous role, role]
    emit: list[dict[str, np.ndarray]]
    unseen: list[np.ndarray]
    speakers: set[str]  # the markers that name a speaker

    def roles_of(self, lines: Sequence[str]) -> list[str]:
        """The likeliest role of every line; ties go to the role that sorts first."""
        if not lines:
            return []
        best, back = self.start, []
        for i, line in enumerate(lines):
            features = line_features(line)
            if i:
                steps = best[:, None] + self.follow[int(bool(features[0]))]
                back.append(steps.argmax(0))
                best = steps.max(0)
            best = best + sum(seen.get(f, unseen) for f, seen, unseen in zip(features, self.emit, self.unseen))
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return [self.roles[state] for state in reversed(path)]


def fit_role_model(transcripts: Iterable[Sequence[tuple[str, str]]]) -> RoleModel:
    """Count a model from transcripts given as lists of (role, line).

    A marker names a speaker if most of its lines open a turn and have the same
    role.  Others, as in "Note: ...", are part of what is said.
    """
    transcripts = [t for t in transcripts if t]
    roles = sorted({role for t in transcripts for role, _ in t}) or ["user"]
    at = {role: i for i, role in enumerate(roles)}
    start, follow = np.ones(len(roles)), np.ones((2, len(roles), len(roles)))
    emit = [defaultdict(lambda: np.full(len(roles), 0.1)) for _ in range(3)]
    lines, opening = Counter(), Counter()
    for transcript in transcripts:
        start[at[transcript[0][0]]] += 1
        for i, (role, line) in enumerate(transcript):
            features = line_features(line)
            lines[features[0], role] += 1
            opening[features[0]] += not i or transcript[i - 1][0] != role
            if i:
                follow[int(bool(features[0])), at[transcript[i - 1][0]], at[role]] += 1
            for seen, feature in zip(emit, features):
                seen[feature][at[role]] += 1
    speakers = {marker for marker in opening if marker and 2 * opening[marker] > (total := sum(lines[marker, role] for role in roles))
                and 2 * max(lines[marker, role] for role in roles) > total}
    totals = [sum(seen.values()) + 0.1 if seen else np.ones(len(roles)) for seen in emit]
    return RoleModel(roles, np.log(start / start.sum()), np.log(follow / follow.sum(2, keepdims=True)),
                     [{f: np.log(n / total) for f, n in seen.items()} for seen, total in zip(emit, totals)],
                     [np.log(0.1 / total) for total in totals], speakers)


def read_turns(text: str | None, model: RoleModel) -> list[tuple[str, str]]:
    """The turns of a transcript as (role, text), speaker markers removed; blank lines separate but say nothing."""
    lines = [line for line in re.split(r"\r\n|\n|\r", text or "") if line.strip()]
    turns: list[tuple[str, list[str]]] = []
    for role, line in zip(model.roles_of(lines), lines):
        marker, rest = split_marker(line)
        marked = marker in model.speakers
        if not turns or turns[-1][0] != role or marked:
            turns.append((role, []))
        turns[-1][1].append((rest if marked else line).strip())
    return [(role, "\n".join(part for part in parts if part)) for role, parts in turns]


def render(turns: Sequence[tuple[str, str]]) -> str:
    return "\n".join(TURN.format(role=role, text=text) for role, text in turns)


def format_transcripts(docs: DataFrame, model: RoleModel, text_column: str = "transcript") -> DataFrame:
    """Add ``turns`` (array of role and text) and ``chat``, the canonical text, to every transcript.

    Null, empty and blank transcripts have no turns and an empty chat.  Existing
    columns of these names are replaced.
    """
    docs = docs.drop("turns", "chat")
    names = docs.columns
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read_turns(text.as_py(), model) for text in batch.column(names.index(text_column))]
            turns = pa.array([[{"role": role, "text": text} for role, text in t] for t in found], kind)
            yield pa.RecordBatch.from_arrays([*batch.columns, turns, pa.array([render(t) for t in found], pa.string())],
                                             [*names, "turns", "chat"])
    schema = T.StructType(docs.schema.fields + [
        T.StructField("turns", T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))),
        T.StructField("chat", T.StringType())])
    return docs.mapInArrow(run, schema)

