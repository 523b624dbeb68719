"""Data-quality reports: dangling references, disagreeing copies, odd spellings,
repeated claims and probable duplicate providers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodflow.functions.columns import completed_only, count_if, is_completed, normalise_text, trim_unicode
from foodflow.functions.joins import MAX_WIDE_BROADCAST_ROWS, checked_small, semi_join_checked, skew_split_join
from foodflow.operators.components import connected_components
from foodflow.operators.keys import key_violations
from foodflow.schemas import KEYS, KNOWN_STATUSES
from foodflow.sources.store import write_scratch
from foodflow.sources.tables import Source, job


def _dangling(rows: DataFrame, row_id: str, target: DataFrame, key: str, relation: str) -> DataFrame:
    """Rows whose ``key`` isn't null and isn't in ``target``.

    Each key is looked up once, however many rows hold it, and the few missing ones
    are then sent to the rows.
    """
    missing = rows.select(key).where(F.col(key).isNotNull()).distinct().join(target.select(key), key, "left_anti")
    found = semi_join_checked(rows, write_scratch(missing, "missing-keys"), key)
    return found.select(F.lit(relation).alias("relation"), F.col(row_id).alias("row_id"), F.col(key).alias("ref_id"))


@job
def orphan_references(src: Source) -> DataFrame:
    """Rows whose non-null reference finds no row in the referenced table."""
    return (
        _dangling(src.food_listings, "food_id", src.providers, "provider_id", "listing_provider")
        .unionByName(_dangling(src.claims, "claim_id", src.food_listings, "food_id", "claim_listing"))
        .unionByName(_dangling(src.claims, "claim_id", src.receivers, "receiver_id", "claim_receiver"))
    )


@job
def denormalised_mismatches(src: Source) -> DataFrame:
    """Listings whose copied provider type or location disagrees with the provider row."""
    p = src.providers.select("provider_id", F.col("type").alias("provider_type_p"), F.col("city").alias("provider_city"))
    listings = src.food_listings.select("food_id", "provider_id", "provider_type", "location")
    p, small = checked_small(p, MAX_WIDE_BROADCAST_ROWS)
    j = listings.join(F.broadcast(p), "provider_id") if small else skew_split_join(listings, p, "provider_id")
    type_differs = ~F.col("provider_type").eqNullSafe(F.col("provider_type_p"))
    city_differs = ~F.col("location").eqNullSafe(F.col("provider_city"))
    return j.where(type_differs | city_differs).select(
        "food_id",
        "provider_id",
        F.col("provider_type").alias("listing_provider_type"),
        F.col("provider_type_p").alias("provider_type"),
        F.col("location").alias("listing_location"),
        "provider_city",
        type_differs.alias("type_differs"),
        city_differs.alias("city_differs"),
    )


@job
def multiply_completed_listings(src: Source) -> DataFrame:
    """Listings with two or more completed claims, with distinct receivers and quantity."""
    per_listing = (
        src.claims.where(completed_only() & F.col("food_id").isNotNull())
        .groupBy("food_id")
        .agg(F.count(F.lit(1)).alias("n_completed"), F.countDistinct("receiver_id").alias("n_receivers"))
        .where(F.col("n_completed") >= 2)
    )
    return per_listing.join(src.food_listings.select("food_id", "quantity"), "food_id").select(
        "food_id", "n_completed", "n_receivers", "quantity"
    )


@job
def repeat_receiver_claims(src: Source) -> DataFrame:
    """(listing, receiver) pairs claimed more than once by the same receiver."""
    c = src.claims.where(F.col("food_id").isNotNull() & F.col("receiver_id").isNotNull())
    g = c.groupBy("food_id", "receiver_id").agg(
        F.count(F.lit(1)).alias("n_claims"),
        count_if(is_completed()).alias("n_completed"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
    return g.where(F.col("n_claims") >= 2)


@job
def status_values_report(src: Source) -> DataFrame:
    """Distinct status spellings with counts, whether known, and a normalised form."""
    g = src.claims.groupBy("status").agg(F.count(F.lit(1)).alias("n"))
    t = trim_unicode(F.col("status"))
    normalised = F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    return g.select(
        "status",
        "n",
        F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False)).alias("known"),
        normalised.alias("normalised"),
    )


@job
def city_spelling_variants(src: Source) -> DataFrame:
    """City names written several ways across providers, receivers and listing locations."""
    def counts(df: DataFrame, col: str, out: str) -> DataFrame:
        return (
            df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("spelling"))
            .agg(F.count(F.lit(1)).alias(out))
        )

    p = counts(src.providers, "city", "n_providers")
    r = counts(src.receivers, "city", "n_receivers")
    listings = counts(src.food_listings, "location", "n_listings")
    spellings = p.join(r, "spelling", "full").join(listings, "spelling", "full")
    spellings = spellings.select(
        normalise_text(F.col("spelling")).alias("city_key"),
        "spelling",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_providers", "n_receivers", "n_listings")],
    )
    multi = spellings.groupBy("city_key").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2).select("city_key")
    return spellings.join(multi, "city_key", "left_semi")


@job
def provider_duplicate_groups(src: Source) -> DataFrame:
    """Providers that are probably one: linked by equal contact, or equal name and address.

    Text is compared trimmed and lower-cased. Links chain, so groups are the
    connected components of the link graph, found by alternating
    stars over (provider, link key) edges: no pair of providers is ever
    materialised, so a contact shared by very many rows costs one key, not
    all its pairs.
    """
    p = src.providers
    contact = normalise_text(F.col("contact"))
    name = normalise_text(F.col("name"))
    address = normalise_text(F.col("address"))
    by_contact = p.where(contact.isNotNull()).select(
        F.col("provider_id").alias("node"), F.concat(F.lit("c\u0001"), contact).alias("link")
    )
    by_name_address = p.where(name.isNotNull() & address.isNotNull()).select(
        F.col("provider_id").alias("node"), F.concat(F.lit("n\u0001"), name, F.lit("\u0001"), address).alias("link")
    )
    edges = by_contact.unionByName(by_name_address)
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return labels.join(sizes, "component").select(
        F.col("node").alias("provider_id"), F.col("component").alias("group_id"), F.col("group_size").cast("bigint")
    )


@job
def table_key_violations(src: Source) -> DataFrame:
    """Keys of the four loaded tables that are null or held by more than one row.

    The analyses rely on unique, non-null keys (a listing joined to its claim
    roll-up must be one row); this report shows where a table breaks that.
    """
    frames = [
        key_violations(df, KEYS[name]).select(
            F.lit(name).alias("table_name"), F.col(KEYS[name]).alias("key_value"), "rows", "problem"
        )
        for name, df in src.loaded_tables()
    ]
    return reduce(DataFrame.unionByName, frames)
