"""Claim roll-ups: aggregate claims once per key before any join.

Many analyses join listings to claims and then either undo the fan-out with
DISTINCT or keep it inside sums. Both follow from a per-listing roll-up of
claim counts by outcome: every such analysis becomes a one-to-one join of
listings with the roll-up followed by a small group-by. The roll-up's
aggregation runs partial (map-side) first, so a listing that holds a large
share of all claims is reduced to one row per input partition before the
shuffle, and the join afterwards is on unique keys on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodflow.functions.columns import completed_only, count_if, is_completed, is_other_status
from foodflow.functions.joins import MAX_WIDE_BROADCAST_ROWS, checked_small

ROLLUP_COUNTS = ["n_claims", "n_completed", "n_other", "n_null_status"]


def claim_rollup(claims: DataFrame, *by: str) -> DataFrame:
    """Per non-null food_id (and ``by``): all claims, completed, other non-null status, null status."""
    return (
        claims.where(F.col("food_id").isNotNull())
        .groupBy(*by, "food_id")
        .agg(
            F.count(F.lit(1)).alias("n_claims"),
            count_if(is_completed()).alias("n_completed"),
            count_if(is_other_status()).alias("n_other"),
            count_if(F.col("status").isNull()).alias("n_null_status"),
        )
    )


def listing_claims(listings: DataFrame, claims: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exactly one row per listing with its claim counts (0 when unclaimed).

    ``columns`` limits the listing columns carried, so the join shuffles only
    what the caller needs.
    """
    cols = columns or listings.columns
    if "food_id" not in cols:
        cols = ["food_id", *cols]
    joined = listings.select(*cols).join(claim_rollup(claims), "food_id", "left")
    return joined.select(*cols, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ROLLUP_COUNTS])


def add_claims(summary: DataFrame, counts: DataFrame) -> DataFrame:
    """A listing summary with the counts of further claims added, as if it had been built from all claims.

    ``counts`` is a :func:`claim_rollup` of the new claims, or several of them together. Neither
    the earlier claims nor, if the new ones concern few listings, the summary are shuffled.
    """
    added = counts.groupBy("food_id").agg(*[F.sum(c).alias(f"new_{c}") for c in ROLLUP_COUNTS])
    added, small = checked_small(added, MAX_WIDE_BROADCAST_ROWS)
    joined = summary.join(F.broadcast(added) if small else added, "food_id", "left")
    new = {c: F.col(c) + F.coalesce(f"new_{c}", F.lit(0)) for c in ROLLUP_COUNTS}
    return joined.select(*[new.get(c, F.col(c)).alias(c) for c in summary.columns])


def receiver_quantity(claims: DataFrame, listings: DataFrame, only_completed: bool) -> DataFrame:
    """Per receiver_id: claims on a known listing, the listing quantity summed once
    per claim, and the number of those claims whose listing has a quantity.

    Claims meet their listings one by one. Few receivers claim a listing twice, so counting
    claims per pair first would only fill each task's memory with pairs. Nor are the listings
    broadcast: their two columns take little space in files, but much in memory.
    """
    c = claims.where(F.col("food_id").isNotNull() & F.col("receiver_id").isNotNull())
    if only_completed:
        c = c.where(completed_only())
    joined = c.select("food_id", "receiver_id").join(listings.select("food_id", "quantity").hint("merge"), "food_id")
    return joined.groupBy("receiver_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum("quantity").alias("quantity_sum"),
        F.count("quantity").alias("quantity_claims"),
    )


def listing_quantity_by_provider(listings: DataFrame) -> DataFrame:
    """Per provider_id: number of listings and their summed quantity (null if none)."""
    return (
        listings.where(F.col("provider_id").isNotNull())
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.sum("quantity").cast("bigint").alias("quantity"),
        )
    )


SUMMARY_TABLE = "listing_claim_summary"


def listing_rollup(src, columns: list[str]) -> DataFrame:
    """Listing columns plus claim counts, from a published summary when the source has one.

    A source carrying a ``listing_claim_summary`` frame (one row per listing
    with its counts, see :func:`listing_claims`) answers from it without
    touching the claims again; otherwise the roll-up is computed.
    """
    if SUMMARY_TABLE in getattr(src, "frames", {}):
        summary = src.frames[SUMMARY_TABLE]
        if all(c in summary.columns for c in columns):
            cols = ["food_id", *[c for c in columns if c != "food_id"]]
            return summary.select(*cols, *ROLLUP_COUNTS)
    return listing_claims(src.food_listings, src.claims, columns)
