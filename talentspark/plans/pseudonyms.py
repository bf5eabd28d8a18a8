"""A copy of the raw hiring tables that can be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentspark.operators import pseudonyms
from talentspark.session import run_folder
from talentspark.sources.lasting import LastingTable
from talentspark.sources.tables import read_table, table_path

# Each raw table: how its texts are found, and how they are replaced.
TABLES = {
    "applicants": (pseudonyms.applicant_places, pseudonyms.replaced_applicants),
    "job_postings": (pseudonyms.posting_places, pseudonyms.replaced_postings),
    "prospect_lists": (pseudonyms.prospect_places, pseudonyms.replaced_prospects),
}


def pseudonymise_people(spark: SparkSession, data_dir: str, copy_dir: str | None = None,
                        list_dir: str | None = None) -> DataFrame:
    """Write copies of the raw tables with invented names, clients, e-mails and phone numbers.

    The copies in ``copy_dir`` can be read like the originals.  The list of
    replacements is kept apart, in the lasting table at ``list_dir``; a later run
    with the same list keeps its replacements and adds new ones.  Without these
    folders the run gets its own in the shared folder.  Returns the texts of
    these tables with their number of places and replacements.
    """
    copy_dir = copy_dir or run_folder(spark, "shared_copy")
    stored = LastingTable(spark, list_dir or run_folder(spark, "replacements"), F.col("kind"))
    found = {name: places(read_table(spark, data_dir, name)) for name, (places, _) in TABLES.items()}
    originals = pseudonyms.occurrences(list(found.values())).checkpoint()
    new = pseudonyms.invent(originals, stored.read())
    if new.head(1):
        stored.add(new)
    known = stored.read()
    if known is None:
        known = new
    for name, (_, replaced) in TABLES.items():
        replaced(found[name], known).write.parquet(table_path(copy_dir, name))
    return originals.join(known, ["kind", "original"]).select("kind", "original", "occurrences", "replacement")
