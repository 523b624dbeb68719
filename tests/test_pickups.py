"""Pickup reports and keyless inserts on small made-up tables, with results worked out by hand."""

import datetime as dt

import pytest

from foodflow.plans import analyses, changes, pickups, reports
from foodflow.schemas import COMPANIONS, LISTING_CHANGES, TABLES
from foodflow.sources.tables import Source


def day(d, hour=0, minute=0):
    return dt.datetime(2026, 6, d, hour, minute)


@pytest.fixture(scope="module")
def src(spark):
    listing = lambda i, name, quantity, expiry, location, food, meal: (i, name, quantity, expiry, 1, "Shop", location, food, meal)
    rows = {
        "providers": [(1, "P", "Shop", "", "Ellby", ""), (2, "Q", "Shop", "", "ellby", ""), (3, "R", "Shop", "", None, "")],
        "receivers": [(1, "Ann", "NGO", "Ellby ", "a"), (2, "Bob", "NGO", "ELLBY", "b"), (3, "Bob", "NGO", None, "c"), (4, "Eve", "NGO", "Ellby", "d")],
        "food_listings": [
            listing(1, "Rice", 10, dt.date(2026, 6, 20), "ellby", "Vegan", "Lunch"),
            listing(2, "Soup", 4, dt.date(2026, 6, 10), "Ellby", "Vegan", "Lunch"),
            listing(3, "Pie", None, dt.date(2026, 6, 20), None, None, "Dinner"),
            listing(4, "Jam", 7, None, "Ellby", "Vegan", "Dinner"),
        ],
        "claims": [
            (1, 2, 1, "Completed", day(9, 12)),
            (2, 2, 2, "Completed", day(9, 18)),
            (3, 1, 2, "Pending", day(8)),
            (4, 2, 2, "Completed", day(10, 6)),
            (5, 3, 3, "completed", None),
            (6, 99, 4, "Completed", day(1)),
        ],
        "listing_posts": [(1, day(9)), (2, day(9, 12)), (3, None), (77, day(1))],
        "claim_quantities": [(1, 1), (2, None), (99, 5)],
    }
    schemas = {**TABLES, **COMPANIONS}
    return Source(spark, None, {name: spark.createDataFrame(r, schemas[name]) for name, r in rows.items()})


def got(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_leftovers(src):
    assert got(pickups.listing_leftovers(src)) == [(1, 1, 10, 0, 0, 10), (2, 1, 4, 3, 9, 0), (3, 1, None, 0, 0, None), (4, 1, 7, 0, 0, 7)]


def test_time_to_first_claim(src):
    assert got(pickups.time_to_first_claim(src)) == [("Ellby", 1, 1, 0.0, 0.0), ("ellby", 1, 0, None, None)]


def test_lead_time_quartiles(src):
    assert got(pickups.completed_claim_lead_time_quantiles(src)) == [("Vegan", 3, -6.0, 6.0, 12.0)]


def test_match_open_listings(src):
    assert got(pickups.match_open_listings(src, k=2)) == [(1, 1, 2, "Bob", "b", 2), (1, 2, 1, "Ann", "a", 1)]


def test_cities_pair_as_stored(src):
    want = [("ELLBY", 0, 1), ("Ellby", 1, 1), ("Ellby ", 0, 1), ("ellby", 1, 0), (None, 0, 1), (None, 1, 0)]
    assert got(analyses.city_counts(src)) == sorted(want, key=str)


def test_meal_waste_counts_a_listing_once_per_claim(src):
    assert got(analyses.meal_waste(src)) == [("Dinner", 7), ("Lunch", 10 + 3 * 4 - 3 * 4)]


def test_average_quantity_per_receiver(src):
    assert got(analyses.receiver_avg_quantity_all(src)) == [("Ann", 4.0), ("Bob", 6.0)]
    assert got(analyses.receiver_avg_quantity_completed(src)) == [("Ann", 4.0), ("Bob", 4.0)]


def test_keyless_inserts_are_posted_once(spark, tmp_path):
    payload = ("Rice", 5, dt.date(2026, 7, 1), 1, "Shop", "Ellby", "Vegan", "Lunch")
    bad = ("Rice", 0, *payload[2:])
    log = [(1, "I", None, *payload, day(1)), (1, "I", None, *payload, day(1)), (2, "I", None, *bad, day(1)), (3, "I", None, *payload, day(2)), (4, "D", 7, *[None] * 8, day(2))]
    folder = f"{tmp_path}/with space"
    spark.createDataFrame([(7, *payload), (8, *payload)], TABLES["food_listings"]).write.parquet(f"{folder}/food_listings.parquet")
    spark.createDataFrame(log, LISTING_CHANGES).write.parquet(f"{folder}/listing_changes.parquet")
    for _ in range(2):
        report = changes.insert_keyless_listings(spark, folder)
        assert [(r.change_id, r.outcome, r.food_id) for r in report.orderBy("change_id").collect()] == [(1, "applied", 9), (2, "bad_payload", None), (3, "applied", 11)]
        assert sorted(r.food_id for r in changes.listing_versions(Source(spark, folder)).read().collect()) == [8, 9, 11]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_pickups_are_shared_evenly(spark, data_dir, folder_name):
    folder = str(data_dir / folder_name)
    source = Source(spark, folder)
    plan = pickups.plan_pickups(spark, folder).toPandas()
    alike = lambda names: names.str.strip().str.lower()
    receivers = source.receivers.toPandas().assign(place=lambda t: alike(t["city"])).dropna(subset=["place", "receiver_id"])
    listings = reports.available_listings_as_of(spark, folder, "2026-06-15").toPandas()
    listings = listings[(listings["quantity"] >= 1) & alike(listings["location"]).isin(receivers["place"])]
    assert sorted(plan["food_id"]) == sorted(listings["food_id"]) and len(plan)
    place = receivers.set_index("receiver_id")["place"]
    assert (plan["receiver_id"].map(place) == alike(plan["location"])).all()
    for city, planned in plan.groupby(alike(plan["location"])):
        got = planned.groupby("receiver_id")["quantity"].sum().reindex(place[place == city].index, fill_value=0)
        assert got.max() - got.min() <= planned["quantity"].max()
    contacts = source.providers.toPandas().set_index("provider_id")["contact"]
    assert (plan["provider_id"].map(contacts).fillna("") == plan["provider_contact"].fillna("")).all()
