"""Roll-ups that answer many questions: kept current delivery by delivery, with all subtotals, or as sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodflow.functions.columns import normalise_text
from foodflow.operators.feeds import load_feed
from foodflow.operators.rollup import ROLLUP_COUNTS, add_claims, claim_rollup, listing_claims, listing_rollup
from foodflow.plans.loads import SPECS
from foodflow.plans.reports import listing_claim_summary
from foodflow.sources.bucketed import by_listing
from foodflow.sources.store import publish
from foodflow.sources.tables import Source, job

CUBE_DIMENSIONS = ["location", "food_type", "meal_type", "expiry_month"]

#: Logarithm of the values a sketch keeps; estimates are off by about one in 128, or 0.8%.
SKETCH_LOG = 14


def delivered_counts(src: Source) -> DataFrame:
    """Per file of the claim feed and listing, the claims that the file adds. Written as a table.

    A file delivered again adds nothing, as all its claims are known by then.
    """
    feed, claims = src.table("claim_feed"), src.claims
    return publish(lambda: claim_rollup(load_feed(feed, claims, SPECS["claim_feed"]).delivered, "source_file"), "claim_counts", feed, claims)


@job
def summary_after(src: Source, source_file: str | None = None) -> DataFrame:
    """The listing summary as it is after ``source_file`` has arrived, or after all files.

    It comes from the summary of the loaded claims and the counts of each file, never from the claims again.
    """
    counts = delivered_counts(src)
    return add_claims(listing_claim_summary(src), counts if source_file is None else counts.where(F.col("source_file") <= source_file))


@job
def claim_counts_by_delivery(src: Source) -> DataFrame:
    """Per file of the claim feed and listing it concerns: claims added, and the listing's counts after it."""
    counts = delivered_counts(src)
    before = listing_claim_summary(src).select("food_id", *[F.col(c).alias(f"old_{c}") for c in ROLLUP_COUNTS])
    so_far = Window.partitionBy("food_id").orderBy("source_file").rowsBetween(Window.unboundedPreceding, 0)
    after = [(F.col(f"old_{c}") + F.sum(c).over(so_far)).alias(c) for c in ROLLUP_COUNTS]
    return counts.join(before, "food_id").select("source_file", "food_id", F.col("n_claims").alias("new_claims"), *after)


@job
def listing_outcomes_by_bucket(src: Source, buckets: int = 8) -> DataFrame:
    """Per listing, its provider, quantity and claims by outcome, from tables laid out by listing.

    The layout is written once; after that neither this nor any other question about
    listings and their claims shuffles them. Pass ``by_listing(source)`` to other jobs to use it there.
    """
    laid_out = by_listing(src, buckets)
    return listing_claims(laid_out.food_listings, laid_out.claims, ["food_id", "provider_id", "quantity"])


@job
def waste_cube(src: Source) -> DataFrame:
    """Food listed, claimed and left over for each combination of place, food type, meal type and month, with all subtotals.

    ``grouped_by`` names the dimensions of a row; the others are null. Listings are added up
    for each full combination first, so the subtotals come from a small table. Written as a table.
    """
    listings = listing_rollup(src, ["location", "food_type", "meal_type", "expiry_date", "quantity"])
    month = F.trunc("expiry_date", "month").alias("expiry_month")
    cells = listings.groupBy(*CUBE_DIMENSIONS[:3], month).agg(
        F.count("*").alias("n_listings"),
        F.sum("n_claims").alias("n_claims"),
        F.sum("n_completed").alias("n_completed"),
        F.sum("quantity").alias("listed_quantity"),
        F.sum(F.when(F.col("n_completed") == 0, F.col("quantity"))).alias("unclaimed_quantity"),
    )
    measures = ["n_listings", "n_claims", "n_completed", "listed_quantity", "unclaimed_quantity"]
    named = [F.when(F.grouping(c) == 0, c) for c in CUBE_DIMENSIONS]
    cube = cells.cube(*CUBE_DIMENSIONS).agg(F.concat_ws(",", *named).alias("grouped_by"), *[F.sum(c).alias(c) for c in measures])
    # A total over no listings at all is a row of zeros, like any other count.
    counts = {c: F.coalesce(c, F.lit(0)) for c in measures[:3]}
    return publish(cube.withColumns(counts).select("grouped_by", *CUBE_DIMENSIONS, *measures), "waste_cube", src.food_listings, src.claims)


@job
def city_receiver_sketches(src: Source) -> DataFrame:
    """Per city of listings, a theta sketch of the receivers that claimed food there. Written as a table.

    Sketches can be united and intersected later, so receivers in common are estimated without the claims.
    """
    pairs = src.claims.where("receiver_id IS NOT NULL").select("food_id", "receiver_id").distinct()
    city = normalise_text(F.col("location"))
    cities = src.food_listings.select("food_id", city.alias("city")).where("city IS NOT NULL")
    sketches = pairs.join(cities, "food_id").groupBy("city").agg(F.theta_sketch_agg("receiver_id", SKETCH_LOG).alias("receivers"))
    return publish(sketches, "city_receivers", src.food_listings, src.claims)


@job
def approx_shared_receivers(src: Source) -> DataFrame:
    """For each two cities, about how many receivers claimed food in either and how many in both."""
    sketches = city_receiver_sketches(src)
    a, b = (sketches.select(F.col("city").alias(f"city_{x}"), F.col("receivers").alias(f"sketch_{x}")) for x in "ab")
    estimate = F.theta_sketch_estimate
    return a.join(b, F.col("city_a") < F.col("city_b")).select(
        "city_a",
        "city_b",
        estimate("sketch_a").alias("receivers_a"),
        estimate("sketch_b").alias("receivers_b"),
        estimate(F.theta_intersection("sketch_a", "sketch_b")).alias("shared"),
    )
