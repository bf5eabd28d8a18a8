"""CSV interchange and keyed-JSON reading."""

from __future__ import annotations

import json
import os
import random

import pytest

from talentspark.plans import common
from talentspark.operators.fields import field_fill
from talentspark.sources import files
from talentspark.sources.keyed_json import read_records
from tests.support import rows_of_spark


def test_training_csv_round_trip_is_lossless(spark, sf001, scratch_dir):
    table = common.training_table(spark, sf001)
    # Made-up row with quotes, line breaks, edge spaces, an empty string and a NULL id.
    odd = spark.createDataFrame([("00042", 7, None, 1, 'say "hi"\nnext\rline', "  edge  ", "", "", "", "",
                                  "Sao Paulo ", "", "", "", "", "")], files.TRAINING_SCHEMA)
    both = table.unionByName(odd)
    files.write_training_csv(both, f"{scratch_dir}/csv")
    back = files.read_training_csv(spark, f"{scratch_dir}/csv")
    assert rows_of_spark(back) == rows_of_spark(both)


def test_keyed_json_files_give_one_row_per_id(spark, scratch_dir):
    # Made-up applicants file shaped {id: record}.
    path = os.path.join(scratch_dir, "applicants.json")
    with open(path, "w", encoding="utf-8") as handle:
        json.dump({"001": {"infos_basicas": {"nome": "Ana"}, "cv": "Python"},
                   "002": {"infos_basicas": {"nome": "Bia"}}}, handle)
    rows = files.read_keyed_json(spark, path, "struct<infos_basicas: struct<nome: string>, cv: string>").collect()
    got = {r["id"]: (r["record"]["infos_basicas"]["nome"], r["record"]["cv"]) for r in rows}
    assert got == {"001": ("Ana", "Python"), "002": ("Bia", None)}


@pytest.mark.parametrize("block_bytes, indent, ascii_only", [(11, None, False), (64, 1, True), (500, None, False), (1 << 20, 1, False)])
def test_records_are_whole_wherever_blocks_cut_the_file(spark, scratch_dir, block_bytes, indent, ascii_only):
    # Made-up records full of brackets, quotes and escapes.
    rng = random.Random(block_bytes)

    def text(most: int) -> str:
        return "".join(rng.choice(['{', '}', '[', ']', ',', ':', '"', '\\', '\n', ' ', 'é', '😀', 'a']) for _ in range(rng.randrange(most)))

    records = {f"é{i:02}{text(4)}": rng.choice([{text(5): text(40), "b": [text(9), None, {"q": text(3)}]}, text(30), 1.5, None, [], {}])
               for i in range(60)}
    path = os.path.join(scratch_dir, "made up.json")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(" " + json.dumps(records, ensure_ascii=ascii_only, indent=indent) + "\n ")
    found = read_records(spark, path, block_bytes).collect()
    assert len(found) == len(records) and {r["id"]: json.loads(r["body"]) for r in found} == records


@pytest.mark.parametrize("text", ["", "[1]", '{"a": 1', '{"a": 1}}', '{"a": 1,}', '{"a": NaN}', '{"a": 1} {"b": 2}', '{"a": {"b": 1}',
                                  '{"a" 1}', '{"a": "x', '{"a": 1 "b": 2}', '{"a": 1, "b": {"c": ]}}'])
def test_malformed_files_fail_the_read(spark, scratch_dir, text):
    with open(f"{scratch_dir}/broken.json", "w", encoding="utf-8") as handle:
        handle.write(text)
    for block_bytes in (4, 1000):
        with pytest.raises(Exception):
            read_records(spark, f"{scratch_dir}/broken.json", block_bytes).collect()


def test_missing_files_fail_the_read_and_empty_objects_have_no_records(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_records(spark, f"{scratch_dir}/none.json")
    with open(f"{scratch_dir}/empty.json", "w", encoding="utf-8") as handle:
        handle.write("{ }")
    assert read_records(spark, f"{scratch_dir}/empty.json", 2).count() == 0


def test_fields_are_counted_by_section(spark):
    # Made-up records: a text that looks like an object is no section, and names keep their case.
    bodies = ['{"s": {"x": "", "X": [], "y": 0}, "cv": "{}"}', '{"s": {"x": "a", "X": [null], "y": null}, "cv": ""}',
              '{"s": {}, "cv": null}', '{"s": "a"}', 'null', '[{"x": 1}]']
    report = field_fill(spark.createDataFrame([("f", b) for b in bodies], "file string, body string"))
    assert sorted(map(tuple, report.collect())) == [
        ("f", "", "cv", 3, 1), ("f", "", "s", 1, 1), ("f", "s", "X", 2, 1), ("f", "s", "x", 2, 1), ("f", "s", "y", 2, 1)]


def test_attached_log_rewrite_is_idempotent(spark, sf001, scratch_dir):
    from talentspark.operators import logs
    from talentspark.plans import monitoring, prediction_log
    once = monitoring.attach_feedback(spark, sf001, f"{scratch_dir}/v1")
    stored = prediction_log.open_log(spark, f"{scratch_dir}/v1").read()
    raw = monitoring.prediction_logs(spark, sf001)
    again = logs.attach_feedback(stored.select(*raw.columns), monitoring.valid_feedback(spark, sf001))
    assert rows_of_spark(again.select(*logs.LOG_COLUMNS)) == rows_of_spark(once)
    changed = once.join(raw.select("id", "input_features_job"), "id").count()
    assert changed == raw.count()


def test_json_lines_records_are_read_with_their_schema(spark, scratch_dir):
    # Made-up job records, one JSON object per line.
    path = os.path.join(scratch_dir, "jobs.jsonl")
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(json.dumps({"codigo_vaga": "0007", "titulo": "Dev"}) + "\n")
        handle.write(json.dumps({"codigo_vaga": "0008", "titulo": None}) + "\n")
    rows = files.read_json_lines(spark, path, "codigo_vaga string, titulo string").collect()
    assert sorted(tuple(r) for r in rows) == [("0007", "Dev"), ("0008", None)]
