"""The stored analyses of the surplus-food catalogue.

Each function takes a :class:`~foodflow.sources.tables.Source` (or, through
:func:`~foodflow.sources.tables.job`, a session and a folder) and returns a
lazy DataFrame. Text groups are taken as stored: case, white space and
Unicode form matter and null is a group of its own. Top-k results rank by the
measure and break ties by the group key in binary order with null last, so
every cut is deterministic.

Plan shape: claims are rolled up per listing (or per listing and receiver)
before any join; dimension tables join only after their side is reduced to
one row per key; top-k uses Spark's bounded take-ordered operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodflow.functions.columns import completed_only, is_late, percent_rounded, weekday_name_padded
from foodflow.operators.rollup import listing_quantity_by_provider, listing_rollup, receiver_quantity
from foodflow.sources.tables import Source, job


def _top(df: DataFrame, k: int, measure: str, key: str, nulls_first_measure: bool = False) -> DataFrame:
    m = F.col(measure).desc_nulls_first() if nulls_first_measure else F.col(measure).desc_nulls_last()
    return df.orderBy(m, F.col(key).asc_nulls_last()).limit(k)


# ---------------------------------------------------------------- listings only


@job
def city_counts(src: Source) -> DataFrame:
    """Providers and receivers per city; a city of one side gets 0 for the other.

    Cities pair by exact equality, so a null city never pairs and can appear
    twice. Both sides are aggregated before the full outer join.
    """
    p = src.providers.groupBy(F.col("city").alias("p_city")).agg(F.count(F.lit(1)).alias("num_providers"))
    r = src.receivers.groupBy(F.col("city").alias("r_city")).agg(F.count(F.lit(1)).alias("num_receivers"))
    j = p.join(r, F.col("p_city") == F.col("r_city"), "full")
    return j.select(
        F.coalesce("p_city", "r_city").alias("city"),
        F.coalesce("num_providers", F.lit(0)).cast("bigint").alias("num_providers"),
        F.coalesce("num_receivers", F.lit(0)).cast("bigint").alias("num_receivers"),
    )


@job
def provider_type_quantity(src: Source, k: int = 3) -> DataFrame:
    """The k listing provider types (listing's own column) with most quantity."""
    g = src.food_listings.groupBy("provider_type").agg(F.sum("quantity").cast("bigint").alias("total_quantity"))
    return _top(g, k, "total_quantity", "provider_type", nulls_first_measure=True)


@job
def provider_contacts(src: Source, city: str | None = "Quarfanholm") -> DataFrame:
    """Name, type and contact of providers whose city equals ``city`` exactly."""
    return src.providers.where(F.col("city") == F.lit(city).cast("string")).select("name", "type", "contact")


@job
def total_quantity(src: Source) -> DataFrame:
    """Sum of quantity over all listings; null when no listing has a quantity."""
    return src.food_listings.agg(F.sum("quantity").cast("bigint").alias("total_food_quantity"))


@job
def city_quantity(src: Source, k: int = 5) -> DataFrame:
    """Top provider cities (provider's own city) by listed quantity, with listing counts."""
    per_provider = listing_quantity_by_provider(src.food_listings)
    j = per_provider.join(src.providers.select("provider_id", "city"), "provider_id", "inner")
    g = j.groupBy("city").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("listings").cast("bigint").alias("total_listings"),
    )
    return _top(g, k, "total_quantity", "city", nulls_first_measure=True)


@job
def location_listings(src: Source) -> DataFrame:
    """The listing location with most listings."""
    g = src.food_listings.groupBy(F.col("location").alias("city")).agg(
        F.count(F.lit(1)).alias("number_of_listings")
    )
    return _top(g, 1, "number_of_listings", "city")


@job
def food_type_listings(src: Source, k: int = 3) -> DataFrame:
    """The k food types with most listings."""
    g = src.food_listings.groupBy("food_type").agg(F.count(F.lit(1)).alias("total_listings"))
    return _top(g, k, "total_listings", "food_type")


def _provider_dimension_sum(src: Source, group_col: str, out_col: str, sum_name: str) -> DataFrame:
    per_provider = listing_quantity_by_provider(src.food_listings)
    j = per_provider.join(src.providers.select("provider_id", F.col(group_col).alias(out_col)), "provider_id")
    return j.groupBy(out_col).agg(F.sum("quantity").cast("bigint").alias(sum_name))


@job
def provider_quantity(src: Source) -> DataFrame:
    """Listed quantity per provider name (namesakes merge)."""
    return _provider_dimension_sum(src, "name", "provider_name", "total_quantity_donated")


@job
def joined_provider_type_quantity(src: Source) -> DataFrame:
    """Listed quantity per provider type taken from the provider table."""
    return _provider_dimension_sum(src, "type", "provider_type", "total_quantity")


# ------------------------------------------------------- listing/claim roll-up


@job
def food_type_claim_rate(src: Source) -> DataFrame:
    """Listings, claims on them, and claims per hundred listings, per food type."""
    lc = listing_rollup(src, ["food_type"])
    g = lc.groupBy("food_type").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.sum("n_claims").cast("bigint").alias("total_claims"),
    )
    g = g.withColumn("claim_rate", percent_rounded(F.col("total_claims"), F.col("total_listings")))
    return g.orderBy(F.col("claim_rate").asc_nulls_last(), F.col("food_type").asc_nulls_last())


@job
def item_claims(src: Source, k: int = 5) -> DataFrame:
    """The k listings with most claims of any status, with their food names."""
    lc = listing_rollup(src, ["food_name"]).where(F.col("n_claims") > 0)
    g = lc.select("food_name", "food_id", F.col("n_claims").alias("total_claims"))
    return g.orderBy(F.col("total_claims").desc(), F.col("food_id").asc()).limit(k)


@job
def food_name_claims(src: Source) -> DataFrame:
    """Claims of any status per food name, for every name that has claims."""
    lc = listing_rollup(src, ["food_name"]).where(F.col("n_claims") > 0)
    return lc.groupBy("food_name").agg(F.sum("n_claims").cast("bigint").alias("number_of_claims"))


@job
def provider_completed_claims(src: Source, k: int = 2) -> DataFrame:
    """Provider names whose listings received most completed claims."""
    lc = listing_rollup(src, ["provider_id"]).where(F.col("n_completed") > 0)
    per_provider = lc.groupBy("provider_id").agg(F.sum("n_completed").alias("n"))
    j = per_provider.join(src.providers.select("provider_id", F.col("name").alias("provider_name")), "provider_id")
    g = j.groupBy("provider_name").agg(F.sum("n").cast("bigint").alias("successful_claims"))
    return _top(g, k, "successful_claims", "provider_name")


def _meal_claims(src: Source, count_col: str, out_col: str) -> DataFrame:
    lc = listing_rollup(src, ["meal_type"]).where(F.col(count_col) > 0)
    g = lc.groupBy("meal_type").agg(F.sum(count_col).cast("bigint").alias(out_col))
    return _top(g, 1, out_col, "meal_type")


@job
def meal_claims_completed(src: Source) -> DataFrame:
    """The meal type with most completed claims."""
    return _meal_claims(src, "n_completed", "total_claims")


@job
def meal_claims_all(src: Source) -> DataFrame:
    """The meal type with most claims of any status."""
    return _meal_claims(src, "n_claims", "claim_count")


@job
def provider_unclaimed_quantity(src: Source) -> DataFrame:
    """Quantity of listings with no completed claim, per provider name.

    Follows 'food_id NOT IN (completed claims' food_id)': when a completed
    claim has a null food_id the set test is never true and no row results.
    That guard is a scalar subquery over one global aggregate, not a
    null-aware anti-join (which Spark would always broadcast).
    """
    claims = src.claims
    no_null_completed = (
        claims.where(completed_only() & F.col("food_id").isNull()).agg(F.count(F.lit(1)) == 0).scalar()
    )
    lc = listing_rollup(src, ["provider_id", "quantity"]).where(F.col("n_completed") == 0)
    per_provider = lc.groupBy("provider_id").agg(F.sum("quantity").cast("bigint").alias("q"))
    j = per_provider.join(src.providers.select("provider_id", F.col("name").alias("provider_name")), "provider_id")
    g = j.groupBy("provider_name").agg(F.sum("q").cast("bigint").alias("total_unclaimed_quantity"))
    return g.where(no_null_completed)


@job
def weekday_net_quantity(src: Source) -> DataFrame:
    """Per expiry weekday: quantity weighted by completed claims minus their number.

    Equals pairing each listing with each completed claim (a listing with none
    forms one row), summing quantity over the pairs and subtracting the pairs
    with a claim, computed from the per-listing roll-up without the fan-out.
    """
    lc = listing_rollup(src, ["expiry_date", "quantity"])
    rows = F.greatest(F.col("n_completed"), F.lit(1))
    g = lc.groupBy(weekday_name_padded("expiry_date").alias("day_of_week")).agg(
        F.sum(F.col("quantity").cast("bigint") * rows).alias("a"),
        F.sum("n_completed").alias("b"),
    )
    return g.select("day_of_week", (F.col("a") - F.col("b")).cast("bigint").alias("unclaimed_quantity"))


@job
def weekday_unclaimed_quantity(src: Source) -> DataFrame:
    """Per expiry weekday: quantity over listing-claim pairs that are not completed.

    A listing with no claim counts once; otherwise once per claim with a
    non-null status other than 'Completed'.
    """
    lc = listing_rollup(src, ["expiry_date", "quantity"])
    rows = F.when(F.col("n_claims") == 0, F.lit(1)).otherwise(F.col("n_other"))
    g = (
        lc.where(rows > 0)
        .groupBy(weekday_name_padded("expiry_date").alias("day_of_week"))
        .agg(F.sum(F.col("quantity").cast("bigint") * rows).cast("bigint").alias("unclaimed_quantity"))
    )
    return g


@job
def meal_waste(src: Source) -> DataFrame:
    """Per meal type: quantity over listing-claim pairs minus quantity of completed pairs."""
    lc = listing_rollup(src, ["meal_type", "quantity"])
    q = F.col("quantity").cast("bigint")
    g = lc.groupBy("meal_type").agg(
        F.sum(q * F.greatest(F.col("n_claims"), F.lit(1))).alias("a"),
        F.sum(q * F.col("n_completed")).alias("b"),
    )
    return g.select("meal_type", (F.col("a") - F.coalesce("b", F.lit(0))).cast("bigint").alias("unclaimed_quantity"))


@job
def food_never_claimed(src: Source, k: int = 5) -> DataFrame:
    """The k food names with most listings that have no claim at all."""
    lc = listing_rollup(src, ["food_name"]).where(F.col("n_claims") == 0)
    g = lc.groupBy("food_name").agg(F.count(F.lit(1)).alias("total_listed"))
    return _top(g, k, "total_listed", "food_name")


@job
def food_not_completed(src: Source, k: int = 10) -> DataFrame:
    """The k food names with most listings lacking a claim or having a non-completed one."""
    lc = listing_rollup(src, ["food_name"]).where(
        (F.col("n_claims") == 0) | (F.col("n_other") > 0)
    )
    g = lc.groupBy("food_name").agg(F.count(F.lit(1)).alias("unclaimed_listings"))
    return _top(g, k, "unclaimed_listings", "food_name")


@job
def provider_unclaimed_listings(src: Source, k: int = 5) -> DataFrame:
    """Provider names with the largest gap between listings and claims on them."""
    lc = listing_rollup(src, ["provider_id"]).where(F.col("provider_id").isNotNull())
    per_provider = lc.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("n_claims").alias("claims")
    )
    j = per_provider.join(src.providers.select("provider_id", F.col("name").alias("provider_name")), "provider_id")
    g = j.groupBy("provider_name").agg(
        F.sum("listings").cast("bigint").alias("total_listings"),
        F.sum("claims").cast("bigint").alias("total_claims"),
    )
    g = g.withColumn("unclaimed_listings", F.col("total_listings") - F.col("total_claims"))
    return _top(g, k, "unclaimed_listings", "provider_name")


@job
def location_unclaimed_listings(src: Source, k: int = 5) -> DataFrame:
    """Listing locations with the largest gap between listings and claims on them."""
    lc = listing_rollup(src, ["location"])
    g = lc.groupBy(F.col("location").alias("city")).agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.sum("n_claims").cast("bigint").alias("claimed_listings"),
    )
    g = g.withColumn("unclaimed_listings", F.col("total_listings") - F.col("claimed_listings"))
    return _top(g, k, "unclaimed_listings", "city")


# ------------------------------------------------------------ claim / receiver


def _receiver_claims(src: Source, only_completed: bool, k: int) -> DataFrame:
    c = src.claims.where(F.col("receiver_id").isNotNull())
    if only_completed:
        c = c.where(completed_only())
    per_receiver = c.groupBy("receiver_id").agg(F.count(F.lit(1)).alias("n"))
    j = per_receiver.join(src.receivers.select("receiver_id", F.col("name").alias("receiver_name")), "receiver_id")
    g = j.groupBy("receiver_name").agg(F.sum("n").cast("bigint").alias("total_claims"))
    return _top(g, k, "total_claims", "receiver_name")


@job
def receiver_claims_completed(src: Source, k: int = 5) -> DataFrame:
    """The k receiver names with most completed claims."""
    return _receiver_claims(src, True, k)


@job
def receiver_claims_all(src: Source, k: int = 5) -> DataFrame:
    """The k receiver names with most claims of any status."""
    return _receiver_claims(src, False, k)


def _status_counts(claims: DataFrame) -> DataFrame:
    """Claims per status with the number of all claims alongside.

    The total is a scalar subquery over the grouped result (one row per
    status), evaluated once and kept in its own column.
    """
    g = claims.groupBy("status").agg(F.count(F.lit(1)).alias("total_claims"))
    return g.withColumn("all_claims", g.agg(F.sum("total_claims")).scalar())


@job
def status_share_rounded(src: Source) -> DataFrame:
    """Claims per status with their percentage of all claims, rounded to 2 places."""
    g = _status_counts(src.claims)
    return g.select(
        "status", "total_claims", percent_rounded(F.col("total_claims"), F.col("all_claims")).alias("percentage")
    )


@job
def status_share(src: Source) -> DataFrame:
    """Unrounded percentage of claims per status."""
    g = _status_counts(src.claims)
    return g.select(
        "status", (F.col("total_claims") * F.lit(100.0) / F.col("all_claims")).cast("double").alias("percentage")
    )


def _receiver_avg(src: Source, only_completed: bool, out_col: str) -> DataFrame:
    per_receiver = receiver_quantity(src.claims, src.food_listings, only_completed)
    j = per_receiver.join(src.receivers.select("receiver_id", F.col("name").alias("receiver_name")), "receiver_id")
    g = j.groupBy("receiver_name").agg(
        F.try_divide(F.sum("quantity_sum").cast("double"), F.sum("quantity_claims")).alias(out_col)
    )
    return g


@job
def receiver_avg_quantity_all(src: Source, k: int = 20) -> DataFrame:
    """The k receiver names with the highest average listing quantity over their claims."""
    g = _receiver_avg(src, False, "avg_quantity_claimed")
    return _top(g, k, "avg_quantity_claimed", "receiver_name", nulls_first_measure=True)


@job
def receiver_avg_quantity_completed(src: Source) -> DataFrame:
    """Average listing quantity over completed claims, for every receiver name."""
    return _receiver_avg(src, True, "average_quantity_claimed")


def _receiver_dimension_quantity(src: Source, group_col: str, out_key: str, out_col: str) -> DataFrame:
    per_receiver = receiver_quantity(src.claims, src.food_listings, True)
    j = per_receiver.join(src.receivers.select("receiver_id", F.col(group_col).alias(out_key)), "receiver_id")
    return j.groupBy(out_key).agg(F.sum("quantity_sum").cast("bigint").alias(out_col))


@job
def receiver_type_quantity(src: Source) -> DataFrame:
    """Listing quantity received through completed claims, per receiver type."""
    return _receiver_dimension_quantity(src, "type", "receiver_type", "total_quantity_received")


@job
def receiver_city_quantity(src: Source) -> DataFrame:
    """Listing quantity received through completed claims, per receiver city."""
    return _receiver_dimension_quantity(src, "city", "city", "total_claimed")


def claims_with_lateness(claims: DataFrame, listings: DataFrame, *listing_cols: str) -> DataFrame:
    """Each claim on a known listing: columns of the listing, and ``late`` if made after midnight at the start of its expiry day.

    Claims meet their listings one by one. Few claims share listing and day, so counting
    these first would only fill each task's memory with groups. Nor are the listings
    broadcast: their columns take little space in files, but much in memory.
    """
    made = claims.where(F.col("food_id").isNotNull()).select("food_id", "timestamp")
    j = made.join(listings.select("food_id", "expiry_date", *listing_cols).hint("merge"), "food_id")
    return j.select(*listing_cols, is_late().alias("late"))


@job
def late_claims(src: Source) -> DataFrame:
    """Number of claims made after midnight at the start of their listing's expiry day."""
    return claims_with_lateness(src.claims, src.food_listings).agg(F.count_if("late").alias("late_claims"))
