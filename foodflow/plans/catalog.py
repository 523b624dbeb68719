"""The question catalogue: every stored analysis with its title and chart shape.

``CATALOG`` maps a key to the analysis function, a title, and how the result
is shown: a table, a bar chart of (x, y), or a single metric.
:func:`analysis_catalog` runs them all and returns one long DataFrame with a
row per result row, carrying the row as JSON and its chart pair, so a front
end can render any question without knowing its columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodflow.operators.rollup import SUMMARY_TABLE
from foodflow.plans import analyses as a
from foodflow.session import fresh_path
from foodflow.sources.tables import Source, job


@dataclass(frozen=True)
class Question:
    key: str
    title: str
    fn: Callable[[Source], DataFrame]
    kind: str = "table"
    x: str | None = None
    y: str | None = None


CATALOG: dict[str, Question] = {
    q.key: q
    for q in [
        Question("city_counts", "Providers and receivers in each city", a.city_counts, "bar", "city", "num_providers"),
        Question("provider_type_quantity", "Listing provider types that list the most food", a.provider_type_quantity, "bar", "provider_type", "total_quantity"),
        Question("provider_contacts", "Contacts of the providers in a city", a.provider_contacts),
        Question("receiver_claims_completed", "Receivers with the most completed claims", a.receiver_claims_completed, "bar", "receiver_name", "total_claims"),
        Question("receiver_claims_all", "Receivers with the most claims", a.receiver_claims_all, "bar", "receiver_name", "total_claims"),
        Question("total_quantity", "Total quantity of food listed", a.total_quantity, "metric", None, "total_food_quantity"),
        Question("city_quantity", "Provider cities listing the most food", a.city_quantity, "bar", "city", "total_quantity"),
        Question("location_listings", "Listing location with the most listings", a.location_listings, "bar", "city", "number_of_listings"),
        Question("food_type_listings", "Most listed food types", a.food_type_listings, "bar", "food_type", "total_listings"),
        Question("item_claims", "Listings with the most claims", a.item_claims, "bar", "food_name", "total_claims"),
        Question("food_name_claims", "Claims per food name", a.food_name_claims, "bar", "food_name", "number_of_claims"),
        Question("provider_completed_claims", "Providers with the most completed claims", a.provider_completed_claims, "bar", "provider_name", "successful_claims"),
        Question("status_share_rounded", "Share of claims per status (rounded)", a.status_share_rounded, "bar", "status", "percentage"),
        Question("status_share", "Share of claims per status", a.status_share, "bar", "status", "percentage"),
        Question("receiver_avg_quantity_all", "Receivers claiming the largest listings on average", a.receiver_avg_quantity_all, "bar", "receiver_name", "avg_quantity_claimed"),
        Question("receiver_avg_quantity_completed", "Average quantity per completed claim by receiver", a.receiver_avg_quantity_completed, "bar", "receiver_name", "average_quantity_claimed"),
        Question("meal_claims_completed", "Meal type with the most completed claims", a.meal_claims_completed, "bar", "meal_type", "total_claims"),
        Question("meal_claims_all", "Meal type with the most claims", a.meal_claims_all, "bar", "meal_type", "claim_count"),
        Question("provider_quantity", "Food listed per provider", a.provider_quantity, "bar", "provider_name", "total_quantity_donated"),
        Question("food_type_claim_rate", "Claims per hundred listings by food type", a.food_type_claim_rate, "bar", "food_type", "claim_rate"),
        Question("provider_unclaimed_quantity", "Quantity never completed per provider", a.provider_unclaimed_quantity, "bar", "provider_name", "total_unclaimed_quantity"),
        Question("receiver_type_quantity", "Food received per receiver type", a.receiver_type_quantity, "bar", "receiver_type", "total_quantity_received"),
        Question("weekday_net_quantity", "Net quantity by expiry weekday", a.weekday_net_quantity, "bar", "day_of_week", "unclaimed_quantity"),
        Question("weekday_unclaimed_quantity", "Unclaimed quantity by expiry weekday", a.weekday_unclaimed_quantity, "bar", "day_of_week", "unclaimed_quantity"),
        Question("late_claims", "Claims made after expiry", a.late_claims, "metric", None, "late_claims"),
        Question("joined_provider_type_quantity", "Food listed per provider type", a.joined_provider_type_quantity, "bar", "provider_type", "total_quantity"),
        Question("receiver_city_quantity", "Food received per receiver city", a.receiver_city_quantity, "bar", "city", "total_claimed"),
        Question("meal_waste", "Quantity left per meal type", a.meal_waste, "bar", "meal_type", "unclaimed_quantity"),
        Question("food_never_claimed", "Food names most often never claimed", a.food_never_claimed, "bar", "food_name", "total_listed"),
        Question("food_not_completed", "Food names most often left without a completed claim", a.food_not_completed, "bar", "food_name", "unclaimed_listings"),
        Question("provider_unclaimed_listings", "Providers with the most listings beyond their claims", a.provider_unclaimed_listings, "bar", "provider_name", "unclaimed_listings"),
        Question("location_unclaimed_listings", "Locations with the most listings beyond their claims", a.location_unclaimed_listings, "bar", "city", "unclaimed_listings"),
    ]
}


def chart_frame(df: DataFrame, x: str, y: str) -> DataFrame:
    """The (x, y) pair of a result, ready for a bar chart."""
    return df.select(F.col(x), F.col(y))


def run(src: Source, key: str) -> DataFrame:
    return CATALOG[key].fn(src)


def with_summary(src: Source) -> Source:
    """The source plus the published per-listing claim summary, so that every
    roll-up question reads the summary instead of aggregating claims again."""
    from foodflow.plans.reports import listing_claim_summary

    return src.with_frames(**{SUMMARY_TABLE: listing_claim_summary(src)})


@job
def analysis_catalog(src: Source) -> DataFrame:
    """Every catalogue question with its result rows as JSON and their chart pair.

    The claim roll-up shared by most questions is published once (or reused
    when already published for the same tables) and read by all of them. Questions
    are answered one after another and their rows written, so that the driver holds the
    plan and the broadcast tables of one question at a time.
    """
    src = with_summary(src)
    out = fresh_path(src.spark, "catalogue")
    for q in CATALOG.values():
        df = q.fn(src)
        rows = df.select(
            F.lit(q.key).alias("question"),
            F.lit(q.title).alias("title"),
            F.lit(q.kind).alias("kind"),
            F.lit(q.x).cast("string").alias("x_col"),
            F.lit(q.y).cast("string").alias("y_col"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row_json"),
            (F.col(q.x).cast("string") if q.x else F.lit(None).cast("string")).alias("x"),
            (F.col(q.y).cast("double") if q.y else F.lit(None).cast("double")).alias("y"),
        )
        rows.write.mode("append").parquet(out)
    return src.spark.read.schema(rows.schema).parquet(out)
