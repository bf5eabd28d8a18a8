"""Invented replacements for names, clients, e-mails and phone numbers.

Every table states which texts it holds as ``places``, an array of kind and
text.  Each distinct text gets one replacement, and rows with the same places
share one look-up, so only narrow rows meet the list of replacements.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentspark.functions.postings import names_in_bodies, with_names
from talentspark.operators.prepare import posting_is_object

# How replacements look: a tag that no other text holds, then a number.
FORMS = {"name": "Pessoa %s-%d", "client": "Cliente %s-%d", "email": "p%2$d@%1$s.invalid", "phone": "%s-%d"}
PLACES_TYPE = "array<struct<kind: string, original: string>>"


def place(kind: str, text: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), text.alias("original"))


def with_places(table: DataFrame, places: Column) -> DataFrame:
    """Rows as ``row``, whatever their columns are called, beside their ``places``."""
    return table.select(F.struct("*").alias("row"), F.coalesce(places, F.array().cast(PLACES_TYPE)).alias("places"))


def applicant_places(applicants: DataFrame) -> DataFrame:
    basic, personal = F.col("infos_basicas"), F.col("informacoes_pessoais")
    return with_places(applicants, F.array(
        place("name", basic["nome"]), place("email", basic["email"]), place("phone", basic["telefone_celular"]),
        place("name", personal["nome"]), place("email", personal["email"])))


def prospect_places(prospect_lists: DataFrame) -> DataFrame:
    return with_places(prospect_lists, F.flatten(F.transform(
        "prospects", lambda p: F.array(place("name", p["nome"]), place("name", p["recrutador"])))))


def posting_places(postings: DataFrame) -> DataFrame:
    """Places of the postings whose body is one JSON object; the others are left out."""
    valid = postings.where(posting_is_object(F.col("body")))
    return with_places(valid, F.transform(names_in_bodies("body"), lambda n: F.struct(n["kind"], n["original"])))


def occurrences(tables: list[DataFrame]) -> DataFrame:
    """How often every non-empty text occurs: ``kind, original, occurrences``."""
    found = None
    for table in tables:
        texts = table.select(F.inline("places")).where("original <> ''")
        found = texts if found is None else found.unionByName(texts)
    return found.groupBy("kind", "original").agg(F.count("*").alias("occurrences"))


def invent(originals: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Replacements ``kind, original, replacement`` of the texts that ``known`` doesn't have yet.

    All replacements of a run hold a random tag that occurs in no original and
    in no earlier replacement, so they differ from all of them.  Numbers follow a
    secret order and tell nothing about the texts.  Texts that are themselves
    earlier replacements are refused: the data was replaced before.
    """
    used = originals.select("original")
    if known is not None:
        if originals.join(known.select("kind", F.col("replacement").alias("original")), ["kind", "original"], "left_semi").head(1):
            raise ValueError("the tables hold invented texts of an earlier run; give the original tables")
        used = used.unionByName(known.select(F.explode(F.array("original", "replacement")).alias("original")))
        originals = originals.join(known, ["kind", "original"], "left_anti")
    tag = secrets.token_hex(6)
    while used.where(F.col("original").contains(tag)).head(1):
        tag = secrets.token_hex(6)
    hidden = F.sha2(F.concat(F.lit(secrets.token_hex(16)), "original"), 256)
    numbered = (originals.select("kind", "original", hidden.alias("hidden")).repartition("hidden").sortWithinPartitions("hidden")
                .select("kind", "original", F.monotonically_increasing_id().alias("number")))
    text = F.coalesce(*[F.when(F.col("kind") == kind, F.format_string(form, F.lit(tag), "number")) for kind, form in FORMS.items()])
    # Stored before use: numbers must not change when a task runs again.
    return numbered.select("kind", "original", text.alias("replacement")).checkpoint()


def look_up(table: DataFrame, replacements: DataFrame) -> DataFrame:
    """Add ``new``, the replacements in the order of ``places``; null where a text has none."""
    keyed = table.withColumn("key", F.sha2(F.to_json("places"), 256))
    texts = keyed.select("key", "places").dropDuplicates(["key"]).select("key", F.posexplode("places").alias("position", "place"))
    found = (texts.select("key", "position", "place.*").join(replacements, ["kind", "original"], "left")
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("position", "replacement"))).alias("found")))
    return keyed.join(found, "key", "left").select("row", F.col("found.replacement").alias("new"))


def replaced_applicants(table: DataFrame, replacements: DataFrame) -> DataFrame:
    def renewed(section: str, fields: dict[str, int]) -> Column:
        value = F.col(f"row.{section}")
        for name, position in fields.items():
            value = value.withField(name, F.coalesce(F.col("new")[position], F.col(f"row.{section}.{name}")))
        return value.alias(section)
    sections = {"infos_basicas": renewed("infos_basicas", {"nome": 0, "email": 1, "telefone_celular": 2}),
                "informacoes_pessoais": renewed("informacoes_pessoais", {"nome": 3, "email": 4})}
    return _renewed_rows(table, replacements, sections)


def replaced_prospects(table: DataFrame, replacements: DataFrame) -> DataFrame:
    def renewed(p: Column, i: Column) -> Column:
        return p.withField("nome", F.coalesce(F.get("new", 2 * i), p["nome"])) \
                .withField("recrutador", F.coalesce(F.get("new", 2 * i + 1), p["recrutador"]))
    return _renewed_rows(table, replacements, {"prospects": F.transform("row.prospects", renewed).alias("prospects")})


def replaced_postings(table: DataFrame, replacements: DataFrame) -> DataFrame:
    body = F.col("row.body")
    return _renewed_rows(table, replacements, {"body": with_names(body, names_in_bodies(body), F.col("new")).alias("body")})


def _renewed_rows(table: DataFrame, replacements: DataFrame, renewed: dict[str, Column]) -> DataFrame:
    columns = table.schema["row"].dataType.names
    return look_up(table, replacements).select(*[renewed.get(c, F.col(f"row.`{c}`")) for c in columns])
