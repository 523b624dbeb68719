"""Cleaned copies of the loaded tables: one row per provider, one spelling per value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodflow.functions.columns import normalise_text, trim_unicode
from foodflow.functions.joins import MAX_WIDE_BROADCAST_ROWS, checked_small, skew_split_join
from foodflow.operators.rollup import listing_claims, listing_quantity_by_provider
from foodflow.plans.quality import provider_duplicate_groups
from foodflow.schemas import COMPLETED, FOOD_TYPES, KEYS, MEAL_TYPES, TABLES
from foodflow.session import fresh_path
from foodflow.sources.store import publish
from foodflow.sources.tables import Source, job

#: The domain of each cleaned column. Columns of one domain share their spellings.
DOMAINS = {
    "providers": {"city": "city", "type": "provider_type"},
    "receivers": {"city": "city", "type": "receiver_type"},
    "food_listings": {
        "location": "city",
        "provider_type": "provider_type",
        "food_name": "food_name",
        "food_type": "food_type",
        "meal_type": "meal_type",
    },
    "claims": {"status": "status"},
}

#: Spellings that the stored questions and the change rules ask for; they win over more frequent ones.
FIXED_SPELLINGS = {"status": [COMPLETED], "food_type": FOOD_TYPES, "meal_type": MEAL_TYPES}


def merged_providers(src: Source) -> tuple[DataFrame, DataFrame]:
    """The merged providers, and the listings with ``provider_id`` pointing to them, both written as tables."""
    inputs = (src.providers, src.food_listings)
    columns = [c for c in src.providers.columns if c != "provider_id"]

    def merged() -> DataFrame:
        groups = provider_duplicate_groups(src).select("provider_id", "group_id")
        rows = src.providers.join(groups, "provider_id", "left").withColumn("kept", F.coalesce("group_id", "provider_id"))
        first = [F.min(F.when(F.col(c).isNotNull(), F.struct("provider_id", c)))[c].alias(c) for c in columns]
        others = F.collect_set(F.when(F.col("provider_id") != F.col("kept"), F.col("provider_id")))
        merged = rows.groupBy("kept").agg(*first, F.array_sort(others).alias("merged_ids"))
        return merged.withColumnRenamed("kept", "provider_id")

    providers = publish(merged, "merged_providers", *inputs)
    moved = providers.select(F.col("provider_id").alias("kept"), F.explode("merged_ids").alias("provider_id"))

    def relinked() -> DataFrame:
        listings = skew_split_join(src.food_listings, moved, "provider_id", "left")
        return listings.withColumn("provider_id", F.coalesce("kept", "provider_id")).select(*src.food_listings.columns)

    return providers, publish(relinked, "merged_provider_listings", *inputs)


@job
def merge_duplicate_providers(src: Source) -> DataFrame:
    """One row per provider, however often it was registered, with its listings counted together.

    A merged provider keeps the smallest id and, per column, the value of its
    earliest row that has one. Writes the merged providers, and the listings with
    ``provider_id`` pointing to them.
    """
    providers, listings = merged_providers(src)
    columns = [c for c in src.providers.columns if c != "provider_id"]
    return providers.join(listing_quantity_by_provider(listings), "provider_id", "left").select(
        "provider_id",
        *columns,
        "merged_ids",
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("n_listings"),
        F.col("quantity").alias("listed_quantity"),
    )


def respellings(src: Source) -> DataFrame:
    """(domain, old, new) for every stored value that takes another spelling.

    Values are alike when they are equal trimmed and lower-cased. They take the fixed
    spelling if there is one, else the trimmed one that most rows of the domain have,
    of several the first in code point order.
    """
    counts = []
    for table, columns in DOMAINS.items():
        values = F.array(*[F.struct(F.lit(d).alias("domain"), F.col(c).alias("old")) for c, d in columns.items()])
        counts.append(src.table(table).select(F.inline(values)).where("old IS NOT NULL").groupBy("domain", "old").count())
    spelled = reduce(DataFrame.unionByName, counts).groupBy("domain", "old").agg(F.sum("count").alias("count"))
    spelled = spelled.select("*", trim_unicode(F.col("old")).alias("new"), normalise_text(F.col("old")).alias("alike"))
    rows = spelled.groupBy("domain", "alike", "new").agg(F.sum("count").alias("rows"))
    chosen = rows.groupBy("domain", "alike").agg(F.min(F.struct(-F.col("rows"), "new"))["new"].alias("new"))
    fixed = F.create_map(*[F.lit(x) for d, names in FIXED_SPELLINGS.items() for n in names for x in (f"{d} {n.lower()}", n)])
    chosen = chosen.withColumn("new", F.coalesce(fixed[F.concat_ws(" ", "domain", "alike")], "new"))
    return spelled.drop("new", "count").join(chosen, ["domain", "alike"]).where("old != new").select("domain", "old", "new")


def cleaned_tables(src: Source) -> tuple[Source, DataFrame]:
    """The source with the four tables in one spelling, written with the same keys and rows, and every changed value."""
    path = fresh_path(src.spark, "respellings")
    respellings(src).write.parquet(path)
    changes, small = checked_small(src.spark.read.schema("domain string, old string, new string").parquet(path), MAX_WIDE_BROADCAST_ROWS)
    inputs = [src.table(name) for name in TABLES]
    found, tables = [], {}
    for table, columns in DOMAINS.items():
        rows = src.table(table)
        for column, domain in columns.items():
            new = changes.where(F.col("domain") == domain).select(F.col("old").alias(column), F.col("new").alias(f"new_{column}"))
            rows = rows.join(F.broadcast(new) if small else new, column, "left")
        cleaned = [F.coalesce(f"new_{c}", c).alias(c) if c in columns else F.col(c) for c in src.table(table).columns]
        tables[table] = publish(rows.select(*cleaned), f"clean_{table}", *inputs)
        changed = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_value"), F.col(f"new_{c}").alias("new_value")) for c in columns])
        found.append(
            rows.select(F.lit(table).alias("table_name"), F.col(KEYS[table]).alias("row_key"), F.inline(changed)).where("new_value IS NOT NULL")
        )
    return src.with_frames(**tables), reduce(DataFrame.unionByName, found)


@job
def clean_text_columns(src: Source) -> DataFrame:
    """Every value of a city, type, food name or status that changes when each gets one spelling in all tables.

    Writes the four cleaned tables, with the same keys and rows.
    """
    return cleaned_tables(src)[1]


@job
def clean_city_report(src: Source) -> DataFrame:
    """Per city: providers, receivers, listings, food listed, completed claims and food left over, from cleaned tables.

    Text is cleaned first and repeated providers are merged, so a city counts once however it is spelled, and a
    provider however often it was registered. Rows without a city share one row. Writes the cleaned
    tables, the merged providers and the listings that point to them.
    """
    clean, _ = cleaned_tables(src)
    providers, listings = merged_providers(clean)
    listings = listing_claims(listings, clean.claims, ["food_id", "location", "quantity"])
    listings = listings.groupBy(F.col("location").alias("city")).agg(
        F.count("*").alias("n_listings"),
        F.sum("quantity").alias("listed_quantity"),
        F.sum("n_completed").alias("n_completed"),
        F.sum(F.when(F.col("n_completed") == 0, F.col("quantity"))).alias("unclaimed_quantity"),
    )
    cities = providers.groupBy("city").agg(F.count("*").alias("n_providers"))
    cities = cities.unionByName(clean.receivers.groupBy("city").agg(F.count("*").alias("n_receivers")), allowMissingColumns=True)
    cities = cities.unionByName(listings, allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    total = lambda c: F.sum(c).alias(c)
    return cities.groupBy("city").agg(
        count("n_providers"), count("n_receivers"), count("n_listings"), total("listed_quantity"), count("n_completed"), total("unclaimed_quantity")
    )
