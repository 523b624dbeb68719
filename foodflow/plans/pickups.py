"""How food gets from listings to receivers: waiting times, what is left, and who could take it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodflow.functions.columns import completed_only, expiry_midnight, normalise_text, ntz_micros
from foodflow.functions.joins import skew_split_join
from foodflow.operators.numbering import numbered_within
from foodflow.plans.reports import available_listings_as_of
from foodflow.sources.store import publish, write_scratch
from foodflow.sources.tables import Source, job

HOUR_MICROS = 3_600_000_000.0


@job
def listing_leftovers(src: Source) -> DataFrame:
    """Per listing: completed claims, the quantity they took, and the quantity left.

    A claim without a quantity of its own takes the whole listing. Claims are summed
    per listing before they meet the listing table.
    """
    claims = src.claims.where(completed_only() & F.col("food_id").isNotNull()).select("claim_id", "food_id")
    taken = claims.join(src.table("claim_quantities"), "claim_id", "left").groupBy("food_id")
    taken = taken.agg(
        F.count("*").alias("n"), F.count_if(F.col("claimed_quantity").isNull()).alias("whole"), F.sum("claimed_quantity").alias("parts")
    )
    some = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    total = some("parts") + some("whole") * some("quantity")
    return src.food_listings.join(taken, "food_id", "left").select(
        "food_id",
        "provider_id",
        "quantity",
        some("n").alias("n_completed"),
        total.alias("taken_quantity"),
        F.when(F.col("quantity").isNotNull(), F.greatest(F.col("quantity") - total, F.lit(0))).cast("long").alias("left_quantity"),
    )


@job
def time_to_first_claim(src: Source) -> DataFrame:
    """Per listing location: listings, those ever claimed, and the mean and longest wait for the first claim in hours."""
    posts = src.table("listing_posts").where(F.col("listed_at").isNotNull())
    claims = src.claims.where(F.col("food_id").isNotNull() & F.col("timestamp").isNotNull()).select("food_id", "timestamp")
    first = skew_split_join(claims, posts, "food_id").where(F.col("timestamp") >= F.col("listed_at"))
    first = first.groupBy("food_id").agg(F.min("timestamp").alias("first_claim"))
    waits = src.food_listings.select("food_id", "location").join(posts, "food_id").join(first, "food_id", "left")
    hours = (ntz_micros(F.col("first_claim")) - ntz_micros(F.col("listed_at"))) / F.lit(HOUR_MICROS)
    return waits.groupBy("location").agg(
        F.count("*").alias("n_listings"),
        F.count("first_claim").alias("n_claimed"),
        F.avg(hours).alias("avg_hours"),
        F.max(hours).alias("max_hours"),
    )


@job
def completed_claim_lead_time_quantiles(src: Source) -> DataFrame:
    """Per food type: approximate quartiles of the hours between completed claims and the start of the expiry day."""
    claims = src.claims.where(completed_only() & F.col("timestamp").isNotNull() & F.col("food_id").isNotNull())
    listings = src.food_listings.where(F.col("expiry_date").isNotNull()).select("food_id", "food_type", "expiry_date")
    joined = skew_split_join(claims.select("food_id", "timestamp"), listings, "food_id")
    hours = (ntz_micros(expiry_midnight()) - ntz_micros(F.col("timestamp"))) / F.lit(HOUR_MICROS)
    quartiles = joined.groupBy("food_type").agg(F.count("*").alias("n"), F.percentile_approx(hours, [0.25, 0.5, 0.75], 10_000).alias("q"))
    names = ("p25_hours", "p50_hours", "p75_hours")
    return quartiles.select("food_type", "n", *[F.col("q")[k].alias(name) for k, name in enumerate(names)])


@job
def match_open_listings(src: Source, as_of="2026-06-15", k: int = 3) -> DataFrame:
    """For every listing open on ``as_of``: the ``k`` receivers of its city with the most completed claims.

    Cities match without regard to case and surrounding spaces. Receivers are ranked
    within their city first, so listings only meet the best ones.
    """
    completed = src.claims.where(completed_only()).groupBy("receiver_id").agg(F.count("*").alias("n"))
    receivers = src.receivers.withColumn("place", normalise_text(F.col("city"))).where(F.col("place").isNotNull())
    receivers = receivers.join(completed, "receiver_id", "left").withColumn("completed_claims", F.coalesce("n", F.lit(0)))
    best = Window.partitionBy("place").orderBy(F.desc("completed_claims"), "receiver_id")
    best = receivers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    listings = available_listings_as_of(src, as_of).select("food_id", normalise_text(F.col("location")).alias("place"))
    return listings.join(best, "place").select("food_id", "rank", "receiver_id", "name", "contact", "completed_claims")


@job
def plan_pickups(src: Source, as_of="2026-06-15") -> DataFrame:
    """The pickups of a day: every listing open on ``as_of`` goes to one receiver of its city, with both addresses.

    Cities match without regard to case and surrounding spaces; listings without food or without a
    receiver in their city are left out. The listings of a city are dealt in turn, largest
    first, so any two of its receivers differ by no more than the largest listing.
    Written as a table.
    """

    def plan() -> DataFrame:
        place = lambda c: normalise_text(F.col(c)).alias("place")
        receivers = src.receivers.select(place("city"), "receiver_id", F.col("name").alias("receiver_name"), F.col("contact").alias("receiver_contact"))
        receivers = receivers.where(F.col("place").isNotNull() & F.col("receiver_id").isNotNull())
        columns = ["food_id", "food_name", "quantity", "expiry_date", "location", "provider_id"]
        listings = available_listings_as_of(src, as_of).where("quantity >= 1").select(*columns, place("location")).where("place IS NOT NULL")
        # Each step is written, because the joins below read their inputs several times.
        listings = write_scratch(numbered_within(write_scratch(listings, "open_listings"), "place", "food_id", F.col("quantity")), "numbered_listings")
        listings = skew_split_join(listings, receivers.groupBy("place").agg(F.count("*").alias("takers")), "place")
        # A city with one receiver and very many listings is a hot turn, so turns are joined like other hot keys.
        turn = lambda number: F.concat_ws(" ", number, "place").alias("turn")
        takers = numbered_within(receivers, "place", "receiver_id", F.lit(0)).select(turn(F.col("number")), "receiver_id", "receiver_name", "receiver_contact")
        listings = write_scratch(listings.select(*columns, turn(F.col("number") % F.col("takers"))), "turns")
        planned = write_scratch(skew_split_join(listings, write_scratch(takers, "takers"), "turn"), "planned")
        providers = src.providers.select("provider_id", *[F.col(c).alias(f"provider_{c}") for c in ("name", "address", "contact")])
        planned = skew_split_join(planned, providers, "provider_id", "left")
        return planned.select(*columns, "provider_name", "provider_address", "provider_contact", "receiver_id", "receiver_name", "receiver_contact")

    return publish(plan, "pickup_plan", src.food_listings, src.claims, src.providers, src.receivers, params=str(as_of))
