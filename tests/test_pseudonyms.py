"""Shared copies hold no original name, and nothing else in them changes."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from talentspark.functions.postings import names_in_body
from talentspark.plans.pseudonyms import pseudonymise_people
from talentspark.sources.tables import SCHEMAS, read_table

TABLES = ["applicants", "job_postings", "prospect_lists"]


def rows_with(data: dict, change) -> dict[str, list[str]]:
    """All rows as text, after ``change(kind, text)`` has been applied to every place that holds a name."""
    def at(record, key, kind):
        if record and isinstance(record.get(key), str) and record[key]:
            record[key] = change(kind, record[key])
    out = {}
    for name in TABLES:
        rows = []
        for row in (json.loads(json.dumps(r, default=str)) for r in data[name]):
            if name == "applicants":
                for section in ("infos_basicas", "informacoes_pessoais"):
                    for key, kind in (("nome", "name"), ("email", "email"), ("telefone_celular", "phone")):
                        at(row[section], key, kind)
            elif name == "prospect_lists":
                for prospect in row["prospects"] or []:
                    at(prospect, "nome", "name")
                    at(prospect, "recrutador", "name")
            else:
                try:
                    row["body"] = json.loads(row["body"])
                except (TypeError, ValueError):
                    continue
                if not isinstance(row["body"], dict):
                    continue
                basic = row["body"].get("informacoes_basicas")
                if isinstance(basic, dict):
                    at(basic, "cliente", "client")
                    at(basic, "analista_responsavel", "name")
            rows.append(json.dumps(row, sort_keys=True))
        out[name] = sorted(rows)
    return out


def load(spark, folder: str) -> dict:
    return {name: [r.asDict(recursive=True) for r in read_table(spark, folder, name).collect()] for name in TABLES}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_differ_only_in_the_replaced_texts(spark, data_root, scratch_dir, folder):
    found = pseudonymise_people(spark, f"{data_root}/{folder}", f"{scratch_dir}/copy", f"{scratch_dir}/list").collect()
    new = {(r["kind"], r["original"]): r["replacement"] for r in found}
    assert len(new) == len(found) == len({(r["kind"], r["replacement"]) for r in found})
    assert not {(kind, text) for (kind, _), text in new.items()} & set(new)

    places = Counter()
    data = load(spark, f"{data_root}/{folder}")
    expected = rows_with(data, lambda kind, text: places.update([(kind, text)]) or new[kind, text])
    assert {(r["kind"], r["original"]): r["occurrences"] for r in found} == places
    assert rows_with(load(spark, f"{scratch_dir}/copy"), lambda kind, text: text) == expected
    for name in TABLES:
        assert spark.read.parquet(f"{scratch_dir}/copy/{name}.parquet").schema == SCHEMAS[name]


def test_later_runs_keep_earlier_replacements(spark, sf0001, sf001, scratch_dir):
    def run(data: str, copy: str) -> dict:
        rows = pseudonymise_people(spark, data, f"{scratch_dir}/{copy}", f"{scratch_dir}/list").collect()
        return {(r["kind"], r["original"]): r["replacement"] for r in rows}
    first, second = run(sf0001, "first"), run(sf001, "second")
    assert run(sf0001, "third") == first
    assert all(second[key] == first[key] for key in set(first) & set(second))
    assert len(set(second.values()) | set(first.values())) == len(set(first) | set(second))
    with pytest.raises(ValueError, match="earlier run"):
        run(f"{scratch_dir}/first", "fourth")


def test_names_are_found_only_where_they_belong():
    # Made-up bodies for this test, with keys and values in unusual places.
    body = r'''{"cliente": "top", "perfil_vaga": {"cliente": "other"}, "informacoes_basicas": {"x": ["cliente", {"cliente": "deep"}],
      "cliente" : "A \"b\" ç", "analista_responsavel": 'It\'s "me"', "n": 1.50}, "z": {"cliente": "later"}}'''
    found = names_in_body(body)
    assert [(kind, text) for kind, text, _, _ in found] == [("client", 'A "b" ç'), ("name", 'It\'s "me"')]
    assert [body[start:end] for _, _, start, end in found] == [r'"A \"b\" ç"', r"""'It\'s "me"'"""]
    assert names_in_body('{"informacoes_basicas": {"cliente": null, "analista_responsavel": ["x"]}}') == []
    assert names_in_body('{"informacoes_basicas": "cliente"}') == names_in_body("{}") == []
