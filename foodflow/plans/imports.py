"""Starting from CSV files: build the four tables, then ask about them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foodflow.operators.feeds import SPECS, load_feed
from foodflow.plans.reports import with_parties
from foodflow.session import fresh_path
from foodflow.sources.csv_files import read_csv_lines
from foodflow.sources.tables import Source, job, table_path


def import_tables(spark: SparkSession, csv_folder: str, out: str) -> Source:
    """Build the tables of the new folder ``out`` from ``<table>_data.csv`` files, by the rules for feeds.

    Lines that break a rule go to the table ``rejects`` with their reasons. Any job can then run on ``out``.
    """
    rejects = []
    for spec in SPECS.values():
        lines = read_csv_lines(spark, f"{csv_folder.rstrip('/')}/{spec.table}_data.csv", spec.schema.names)
        loaded = load_feed(lines, None, spec, repeats=False)
        loaded.kept.write.parquet(table_path(out, spec.table))
        rejects.append(loaded.rejects.withColumn("feed", F.lit(spec.table)))
    reduce(DataFrame.unionByName, rejects).write.parquet(table_path(out, "rejects"))
    return Source(spark, out)


@job
def import_csv_folder(src: Source, out: str | None = None) -> DataFrame:
    """Build the tables from a folder of four CSV files, and show each claim with who gave and who took.

    The tables go to the new folder ``out``, by default one under the shared folder.
    """
    tables = import_tables(src.spark, src.folder, out or fresh_path(src.spark, "imported"))
    parties = {
        role: table.select(f"{role}_id", *[F.col(c).alias(f"{role}_{c}") for c in columns])
        for role, table, columns in (
            ("provider", tables.providers, ["name", "address", "contact"]),
            ("receiver", tables.receivers, ["name", "city", "contact"]),
        )
    }
    listings = tables.food_listings.select("food_id", "provider_id", "food_name", "quantity", "expiry_date")
    return with_parties(tables.claims, listings, parties["provider"], parties["receiver"]).select(
        *["claim_id", "status", "timestamp", "food_name", "quantity", "expiry_date"],
        *["provider_name", "provider_address", "provider_contact"],
        *["receiver_name", "receiver_city", "receiver_contact"],
    )
