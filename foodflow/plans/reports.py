"""Operational reports over listings, claims, providers and receivers.

Same conventions as :mod:`foodflow.plans.analyses`: text as stored, null a
group of its own, status 'Completed' matched exactly. Claims are reduced per
key (listing, receiver, listing and day) before they meet a dimension table;
the only per-claim joins are the ones whose output has a row per claim.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodflow.functions.columns import completed_only, count_if, is_completed, is_late, minutes_after_midnight
from foodflow.functions.joins import hot_keys, skew_split_join
from foodflow.operators.rollup import listing_claims, listing_rollup, receiver_quantity
from foodflow.plans.analyses import claims_with_lateness
from foodflow.sources.store import publish
from foodflow.sources.tables import Source, job

SUMMARY_COLUMNS = ["food_id", "food_name", "quantity", "expiry_date", "provider_id", "location", "food_type", "meal_type"]


def _date(value) -> F.Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def listing_claim_summary_frame(src: Source) -> DataFrame:
    """One row per listing with claim counts by outcome (not written)."""
    return listing_claims(src.food_listings, src.claims, SUMMARY_COLUMNS)


@job
def listing_claim_summary(src: Source) -> DataFrame:
    """Per listing: its columns and counts of all, completed, other and null-status claims.

    Written as a table so later analyses can start from it instead of the claims.
    """
    df = listing_claim_summary_frame(src)
    return publish(df, "listing_claim_summary", src.food_listings, src.claims)


@job
def receiver_claim_summary(src: Source) -> DataFrame:
    """Per receiver: claims, completed claims, quantity received, first and last claim time."""
    claims = src.claims.where(F.col("receiver_id").isNotNull())
    counts = claims.groupBy("receiver_id").agg(
        F.count(F.lit(1)).alias("n_claims"),
        count_if(is_completed()).alias("n_completed"),
        F.min("timestamp").alias("first_claim_at"),
        F.max("timestamp").alias("last_claim_at"),
    )
    qty = receiver_quantity(claims, src.food_listings, only_completed=True).select(
        "receiver_id", F.col("quantity_sum").alias("completed_quantity")
    )
    r = src.receivers.select("receiver_id", "name", "type", "city")
    j = r.join(counts, "receiver_id", "left").join(qty, "receiver_id", "left")
    return j.select(
        "receiver_id",
        "name",
        "type",
        "city",
        F.coalesce("n_claims", F.lit(0)).cast("bigint").alias("n_claims"),
        F.coalesce("n_completed", F.lit(0)).cast("bigint").alias("n_completed"),
        F.col("completed_quantity").cast("bigint").alias("completed_quantity"),
        "first_claim_at",
        "last_claim_at",
    )


@job
def provider_scorecard(src: Source) -> DataFrame:
    """Per provider: listings, quantity listed, claims, completed claims, quantity never completed."""
    lc = listing_rollup(src, ["provider_id", "quantity"]).where(F.col("provider_id").isNotNull())
    q = F.col("quantity").cast("bigint")
    per_provider = lc.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.sum(q).alias("listed_quantity"),
        F.sum("n_claims").alias("n_claims"),
        F.sum("n_completed").alias("n_completed"),
        F.sum(F.when(F.col("n_completed") == 0, q)).alias("unclaimed_quantity"),
    )
    p = src.providers.select("provider_id", "name", "type", "city")
    j = p.join(per_provider, "provider_id", "left")
    return j.select(
        "provider_id",
        "name",
        "type",
        "city",
        F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"),
        F.col("listed_quantity").cast("bigint").alias("listed_quantity"),
        F.coalesce("n_claims", F.lit(0)).cast("bigint").alias("n_claims"),
        F.coalesce("n_completed", F.lit(0)).cast("bigint").alias("n_completed"),
        F.col("unclaimed_quantity").cast("bigint").alias("unclaimed_quantity"),
    )


def with_parties(claims: DataFrame, listings: DataFrame, providers: DataFrame, receivers: DataFrame) -> DataFrame:
    """Every claim with the columns of its listing, that listing's provider, and its receiver.

    Listings meet their provider first, one row per listing. A listing or receiver
    may hold a large share of all claims: such keys are found in the claims alone
    and joined through a bounded broadcast, the rest through the shuffle join.
    """
    hot = {key: hot_keys(claims, key) for key in ("food_id", "receiver_id")}
    offered = skew_split_join(claims, listings.join(providers, "provider_id", "left"), "food_id", "left", hot=hot["food_id"])
    return skew_split_join(offered, receivers, "receiver_id", "left", hot=hot["receiver_id"])


@job
def claim_facts(src: Source) -> DataFrame:
    """One wide row per claim with its listing, provider and receiver attributes.

    Written as a table for ad hoc analysis.
    """
    listings = src.food_listings.drop("provider_type")
    parties = {
        role: table.select(f"{role}_id", *[F.col(c).alias(f"{role}_{c}") for c in ("name", "type", "city")])
        for role, table in (("provider", src.providers), ("receiver", src.receivers))
    }

    def facts() -> DataFrame:
        return with_parties(src.claims, listings, parties["provider"], parties["receiver"]).select(
            *src.claims.columns,
            *["food_name", "quantity", "expiry_date", "food_type", "meal_type", "location"],
            *["provider_id", "provider_name", "provider_type", "provider_city"],
            *["receiver_name", "receiver_type", "receiver_city"],
            is_completed().alias("is_completed"),
            is_late().alias("is_late"),
        )

    return publish(facts, "claim_facts", src.claims, src.food_listings, src.providers, src.receivers)


@job
def available_listings_as_of(src: Source, as_of="2026-06-15") -> DataFrame:
    """Listings not expired on ``as_of`` and without a completed claim."""
    d = _date(as_of)
    lc = listing_rollup(src.with_filter("food_listings", F.col("expiry_date") >= d), SUMMARY_COLUMNS)
    lc = lc.where((F.col("expiry_date") >= d) & (F.col("n_completed") == 0))
    return lc.select(
        *SUMMARY_COLUMNS,
        F.datediff("expiry_date", d).cast("int").alias("days_left"),
        F.col("n_other").alias("open_claims"),
    )


@job
def expired_unclaimed_as_of(src: Source, as_of="2026-07-01") -> DataFrame:
    """Per provider: listings expired before ``as_of`` with no completed claim, and their quantity."""
    d = _date(as_of)
    lc = listing_rollup(src.with_filter("food_listings", F.col("expiry_date") < d), ["provider_id", "quantity", "expiry_date"])
    lc = lc.where((F.col("expiry_date") < d) & (F.col("n_completed") == 0) & F.col("provider_id").isNotNull())
    per_provider = lc.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("wasted_listings"),
        F.sum("quantity").cast("bigint").alias("wasted_quantity"),
    )
    p = src.providers.select("provider_id", F.col("name").alias("provider_name"))
    return per_provider.join(p, "provider_id").select(
        "provider_id", "provider_name", "wasted_listings", "wasted_quantity"
    )


@job
def expiry_calendar(src: Source) -> DataFrame:
    """Per expiry date: listings, quantity, listings with a completed claim, quantity left unclaimed."""
    lc = listing_rollup(src, ["expiry_date", "quantity"])
    q = F.col("quantity").cast("bigint")
    return lc.groupBy("expiry_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(q).alias("listed_quantity"),
        count_if(F.col("n_completed") > 0).alias("completed_listings"),
        F.sum(F.when(F.col("n_completed") == 0, q)).alias("unclaimed_quantity"),
    )


@job
def city_supply_demand(src: Source) -> DataFrame:
    """Per city: food listed there against food received there through completed claims.

    Supply groups listings by location; demand groups completed claims by the
    receiver's city. The sides pair on equal city with null matching null.
    """
    supply = src.food_listings.groupBy(F.col("location").alias("s_city")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum("quantity").cast("bigint").alias("listed_quantity"),
    )
    per_receiver = receiver_quantity(src.claims, src.food_listings, only_completed=True)
    r = src.receivers.select("receiver_id", "city")
    demand = (
        per_receiver.join(r, "receiver_id")
        .groupBy(F.col("city").alias("d_city"))
        .agg(
            F.sum("claims").cast("bigint").alias("completed_claims"),
            F.sum("quantity_sum").cast("bigint").alias("received_quantity"),
        )
    )
    j = supply.join(demand, supply["s_city"].eqNullSafe(demand["d_city"]), "full")
    return j.select(
        F.coalesce("s_city", "d_city").alias("city"),
        F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        "listed_quantity",
        F.coalesce("completed_claims", F.lit(0)).cast("bigint").alias("completed_claims"),
        "received_quantity",
    )


@job
def daily_claims_by_status(src: Source) -> DataFrame:
    """Claims per calendar day and status (claims without a timestamp left out)."""
    c = src.claims.where(F.col("timestamp").isNotNull())
    return c.groupBy(F.to_date("timestamp").alias("claim_date"), "status").agg(F.count(F.lit(1)).alias("n"))


@job
def late_claims_detail(src: Source) -> DataFrame:
    """Every claim made after midnight at the start of its listing's expiry day."""
    listings = src.food_listings.where(F.col("expiry_date").isNotNull()).select("food_id", "expiry_date")
    claims = src.claims.where(F.col("timestamp").isNotNull() & F.col("food_id").isNotNull())
    j = skew_split_join(claims, listings, "food_id").where(is_late())
    return j.select(
        "claim_id",
        "food_id",
        "receiver_id",
        "status",
        "timestamp",
        "expiry_date",
        F.greatest(minutes_after_midnight(), F.lit(1)).cast("bigint").alias("minutes_late"),
    )


@job
def late_claims_by_location(src: Source) -> DataFrame:
    """Per listing location: claims and claims made after expiry, with the late share."""
    j = claims_with_lateness(src.claims, src.food_listings, "location")
    g = j.groupBy("location").agg(F.count("*").alias("claims"), F.count_if("late").alias("late_claims"))
    return g.withColumn("late_share", (F.col("late_claims") / F.col("claims")).cast("double"))


@job
def provider_receiver_flows(src: Source) -> DataFrame:
    """Completed claims and their listing quantity from each provider to each receiver."""
    pairs = (
        src.claims.where(completed_only() & F.col("food_id").isNotNull() & F.col("receiver_id").isNotNull())
        .groupBy("food_id", "receiver_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    listings = src.food_listings.where(F.col("provider_id").isNotNull()).select("food_id", "provider_id", "quantity")
    flows = (
        pairs.join(listings, "food_id")
        .groupBy("provider_id", "receiver_id")
        .agg(
            F.sum("n").cast("bigint").alias("completed_claims"),
            F.sum(F.col("quantity").cast("bigint") * F.col("n")).cast("bigint").alias("quantity"),
        )
    )
    p = src.providers.select("provider_id", F.col("name").alias("provider_name"))
    r = src.receivers.select("receiver_id", F.col("name").alias("receiver_name"))
    return flows.join(p, "provider_id").join(r, "receiver_id").select(
        "provider_id", "provider_name", "receiver_id", "receiver_name", "completed_claims", "quantity"
    )


@job
def receiver_type_city_claims(src: Source) -> DataFrame:
    """Claims and completed claims per (receiver type, receiver city)."""
    per_receiver = (
        src.claims.where(F.col("receiver_id").isNotNull())
        .groupBy("receiver_id")
        .agg(F.count(F.lit(1)).alias("claims"), count_if(is_completed()).alias("completed"))
    )
    r = src.receivers.select("receiver_id", F.col("type").alias("receiver_type"), "city")
    return (
        per_receiver.join(r, "receiver_id")
        .groupBy("receiver_type", "city")
        .agg(F.sum("claims").cast("bigint").alias("claims"), F.sum("completed").cast("bigint").alias("completed"))
    )


@job
def claim_hour_profile(src: Source) -> DataFrame:
    """Claims and completed claims per (weekday 1=Monday..7=Sunday, hour of day)."""
    c = src.claims.where(F.col("timestamp").isNotNull())
    return c.groupBy(
        (F.weekday("timestamp") + 1).cast("int").alias("weekday"),
        F.hour("timestamp").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("claims"), count_if(is_completed()).alias("completed"))


@job
def monthly_status_trend(src: Source) -> DataFrame:
    """Per month: claims, completed, null status and completion rate."""
    c = src.claims.where(F.col("timestamp").isNotNull())
    g = c.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("claims"),
        count_if(is_completed()).alias("completed"),
        count_if(F.col("status").isNull()).alias("null_status"),
    )
    return g.withColumn("completion_rate", (F.col("completed") / F.col("claims")).cast("double"))


@job
def rolling_weekly_completions(src: Source) -> DataFrame:
    """Per receiver city and day with completed claims: that day's and the 7-day count.

    Claims are first counted per (receiver, day), joined to receivers, and
    summed per (city, day); the 7-day window then runs over at most one row
    per city and day.
    """
    c = src.claims.where(completed_only() & F.col("timestamp").isNotNull() & F.col("receiver_id").isNotNull())
    per_receiver_day = c.groupBy("receiver_id", F.to_date("timestamp").alias("claim_date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    r = src.receivers.select("receiver_id", "city")
    daily = (
        per_receiver_day.join(r, "receiver_id")
        .groupBy("city", "claim_date")
        .agg(F.sum("n").cast("bigint").alias("completed_day"))
    )
    w = Window.partitionBy("city").orderBy(F.unix_date("claim_date")).rangeBetween(-6, 0)
    return daily.select("city", "claim_date", "completed_day", F.sum("completed_day").over(w).cast("bigint").alias("completed_7d"))


@job
def status_by_food_type(src: Source) -> DataFrame:
    """Claim counts per (food type, status) with the share within the food type."""
    per_listing_status = (
        src.claims.where(F.col("food_id").isNotNull())
        .groupBy("food_id", "status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    g = (
        per_listing_status.join(src.food_listings.select("food_id", "food_type"), "food_id")
        .groupBy("food_type", "status")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
    totals = g.groupBy(F.col("food_type").alias("t_food_type")).agg(F.sum("n").alias("total"))
    j = g.join(totals, g["food_type"].eqNullSafe(totals["t_food_type"]))
    return j.select("food_type", "status", "n", (F.col("n") / F.col("total")).cast("double").alias("share"))


@job
def completed_claim_lead_time(src: Source) -> DataFrame:
    """Per food type: how long before (or after) the start of the expiry day completed claims happen.

    lead_hours is the time from the claim to midnight at the start of the
    listing's expiry day, in hours; negative values are claims made on or
    after the expiry day. Claims are joined to their listing one by one (the
    output depends on each claim's time); heavily claimed listings go through
    a bounded broadcast (:func:`~foodflow.functions.joins.skew_split_join`).
    """
    claims = src.claims.where(completed_only() & F.col("timestamp").isNotNull() & F.col("food_id").isNotNull())
    listings = src.food_listings.where(F.col("expiry_date").isNotNull()).select("food_id", "food_type", "expiry_date")
    j = skew_split_join(claims.select("food_id", "timestamp"), listings, "food_id")
    lead = (-minutes_after_midnight()).cast("double") / F.lit(60.0)
    return j.groupBy("food_type").agg(
        F.count(F.lit(1)).alias("completed_claims"),
        F.avg(lead).alias("avg_lead_hours"),
        F.min(lead).alias("min_lead_hours"),
        F.max(lead).alias("max_lead_hours"),
        (count_if(is_late()) / F.count(F.lit(1))).cast("double").alias("late_share"),
    )


@job
def receiver_monthly_retention(src: Source) -> DataFrame:
    """Per month: receivers active, new, retained from the previous month, and lost since it.

    Activity is one row per (receiver, month with a claim); first months,
    month-over-month retention and losses are joins on those pairs, so a
    receiver with very many claims still contributes one row per month.
    """
    activity = (
        src.claims.where(F.col("receiver_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("receiver_id", F.trunc(F.to_date("timestamp"), "month").alias("month"))
        .distinct()
    )
    first = activity.groupBy("receiver_id").agg(F.min("month").alias("first_month"))
    active = activity.join(first, "receiver_id").groupBy("month").agg(
        F.count(F.lit(1)).alias("active_receivers"),
        count_if(F.col("month") == F.col("first_month")).alias("new_receivers"),
    )
    previous = activity.select("receiver_id", F.add_months("month", 1).alias("month"))
    retained = activity.join(previous, ["receiver_id", "month"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("retained_receivers")
    )
    before = active.select(F.add_months("month", 1).alias("month"), F.col("active_receivers").alias("previous_active"))
    j = active.join(retained, "month", "left").join(before, "month", "left")
    retained_n = F.coalesce("retained_receivers", F.lit(0)).cast("bigint")
    return j.select(
        "month",
        F.col("active_receivers").cast("bigint"),
        F.col("new_receivers").cast("bigint"),
        retained_n.alias("retained_receivers"),
        (F.coalesce("previous_active", F.lit(0)) - retained_n).cast("bigint").alias("lost_receivers"),
    )


@job
def provider_expiry_waste_share(src: Source) -> DataFrame:
    """Per provider and month of expiry: quantity listed, quantity left without a completed claim, and its share.

    The share is null when nothing was listed with a quantity above zero.
    """
    lc = listing_rollup(src, ["provider_id", "quantity", "expiry_date"]).where(
        F.col("provider_id").isNotNull() & F.col("expiry_date").isNotNull()
    )
    q = F.col("quantity").cast("bigint")
    per = lc.groupBy("provider_id", F.trunc("expiry_date", "month").alias("expiry_month")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(q).alias("listed_quantity"),
        F.sum(F.when(F.col("n_completed") == 0, q)).alias("unclaimed_quantity"),
    )
    p = src.providers.select("provider_id", F.col("name").alias("provider_name"))
    return per.join(p, "provider_id").select(
        "provider_id",
        "provider_name",
        "expiry_month",
        "listings",
        "listed_quantity",
        F.coalesce("unclaimed_quantity", F.lit(0)).cast("bigint").alias("unclaimed_quantity"),
        F.try_divide(F.coalesce("unclaimed_quantity", F.lit(0)), F.col("listed_quantity")).cast("double").alias("waste_share"),
    )


@job
def location_weekly_waste(src: Source) -> DataFrame:
    """Per listing location and expiry week (weeks start on Monday): listings, quantity
    listed, and quantity whose listing never got a completed claim."""
    lc = listing_rollup(src, ["location", "expiry_date", "quantity"]).where(F.col("expiry_date").isNotNull())
    q = F.col("quantity").cast("bigint")
    week = F.date_sub(F.col("expiry_date"), F.weekday("expiry_date"))
    return lc.groupBy("location", week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(q).alias("listed_quantity"),
        F.coalesce(F.sum(F.when(F.col("n_completed") == 0, q)), F.lit(0)).cast("bigint").alias("wasted_quantity"),
    )
