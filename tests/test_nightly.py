"""The nightly run on made-up tables: two nights, a rerun, and a run that stops halfway."""

import datetime as dt

import pytest

from foodflow.plans import nightly
from foodflow.schemas import FEEDS, LISTING_CHANGES, TABLES, feed_schema

DAY = dt.date(2026, 7, 1)


def listing(key, quantity, provider=1):
    return (key, "Rice", quantity, DAY, provider, "Shop", "Ellby", "Vegan", "Lunch")


def change(number, op, *row):
    return (number, op, *row, dt.datetime(2026, 6, 1))


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "providers": [(1, "Corner Shop", "Shop", "1 Mill Way", "Ellby", "555"), (2, "Idle", "Shop", None, None, None)],
        "food_listings": [listing(10, 5), listing(11, 7)],
        "claims": [(1, 10, 7, "Completed", None)],
    }
    for name, schema in TABLES.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{tmp_path}/{name}.parquet")
    deliver(spark, tmp_path, {}, [])
    return str(tmp_path)


def deliver(spark, folder, feeds, log):
    for feed in FEEDS:
        spark.createDataFrame(feeds.get(feed, []), feed_schema(feed)).write.mode("overwrite").parquet(f"{folder}/{feed}.parquet")
    spark.createDataFrame(log, LISTING_CHANGES).write.mode("overwrite").parquet(f"{folder}/listing_changes.parquet")


def report(spark, folder):
    return {r.provider_id: tuple(r)[2:] for r in nightly.nightly_refresh(spark, folder).collect()}


def test_nothing_delivered_changes_nothing(spark, folder):
    assert report(spark, folder) == {1: (2, 2, 1, 1, 7, 7), 2: (0, 0, 0, 0, None, None)}
