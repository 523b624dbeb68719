"""Fixed schemas of the surplus-food tables.

Four loaded tables (providers, receivers, food_listings, claims), four raw
feeds holding the same rows as delivered CSV text, and the listing change log.
Every job reads with these schemas: nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

PROVIDERS = T.StructType(
    [
        T.StructField("provider_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("contact", T.StringType()),
    ]
)

RECEIVERS = T.StructType(
    [
        T.StructField("receiver_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("contact", T.StringType()),
    ]
)

FOOD_LISTINGS = T.StructType(
    [
        T.StructField("food_id", T.LongType()),
        T.StructField("food_name", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("provider_id", T.LongType()),
        T.StructField("provider_type", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("food_type", T.StringType()),
        T.StructField("meal_type", T.StringType()),
    ]
)

CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("food_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("timestamp", T.TimestampNTZType()),
    ]
)

LISTING_CHANGES = T.StructType(
    [T.StructField("change_id", T.LongType()), T.StructField("op", T.StringType())]
    + list(FOOD_LISTINGS.fields)
    + [T.StructField("changed_at", T.TimestampNTZType())]
)

# When listings were put up, and how much of a listing each claim is for.
COMPANIONS: dict[str, T.StructType] = {
    "listing_posts": T.StructType([T.StructField("food_id", T.LongType()), T.StructField("listed_at", T.TimestampNTZType())]),
    "claim_quantities": T.StructType([T.StructField("claim_id", T.LongType()), T.StructField("claimed_quantity", T.IntegerType())]),
}

# Loaded tables and their key column.
TABLES: dict[str, T.StructType] = {
    "providers": PROVIDERS,
    "receivers": RECEIVERS,
    "food_listings": FOOD_LISTINGS,
    "claims": CLAIMS,
}

KEYS: dict[str, str] = {
    "providers": "provider_id",
    "receivers": "receiver_id",
    "food_listings": "food_id",
    "claims": "claim_id",
}

# Each feed delivers rows of one loaded table as text.
FEEDS: dict[str, str] = {
    "provider_feed": "providers",
    "receiver_feed": "receivers",
    "listing_feed": "food_listings",
    "claim_feed": "claims",
}


def feed_schema(feed: str) -> T.StructType:
    """Schema of a raw feed: file name, line number, then every field as text."""
    target = TABLES[FEEDS[feed]]
    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
        + [T.StructField(f.name, T.StringType()) for f in target.fields]
    )


# The eight listing columns that an insert or update carries.
LISTING_PAYLOAD = [f.name for f in FOOD_LISTINGS.fields if f.name != "food_id"]

# Allowed values on listing changes.
FOOD_TYPES = ["Vegetarian", "Non-Vegetarian", "Vegan"]
MEAL_TYPES = ["Breakfast", "Lunch", "Dinner", "Snacks"]
# The three claim statuses the application writes.
KNOWN_STATUSES = ["Completed", "Pending", "Cancelled"]
COMPLETED = "Completed"
