"""Roll-ups kept by differences, with subtotals and as sketches equal what the claims give."""

import datetime as dt
from collections import defaultdict
from itertools import combinations

import pandas as pd

from foodflow.operators.rollup import listing_claims, receiver_quantity
from foodflow.plans import rollups
from foodflow.plans.analyses import late_claims
from foodflow.sources.tables import Source


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_cube_equals_each_grouping_alone(spark, sf001):
    got = rollups.waste_cube(spark, sf001).toPandas()
    listings = pd.read_parquet(f"{sf001}/food_listings.parquet")
    claims = pd.read_parquet(f"{sf001}/claims.parquet")
    listings["n_claims"] = listings.food_id.map(claims.groupby("food_id").size()).fillna(0)
    listings["n_completed"] = listings.food_id.map(claims[claims.status == "Completed"].groupby("food_id").size()).fillna(0)
    listings["expiry_month"] = pd.to_datetime(listings.expiry_date).dt.strftime("%Y-%m-01")
    listings["left"] = listings.quantity.where(listings.n_completed == 0)
    dimensions = rollups.CUBE_DIMENSIONS
    wanted = {}
    for n in range(5):
        for chosen in combinations(dimensions, n):
            keys = [listings[c].astype(object).where(listings[c].notna(), None) if c in chosen else None for c in dimensions]
            rows = zip(*[k if k is not None else [None] * len(listings) for k in keys])
            groups = defaultdict(list)
            for i, key in enumerate(rows):
                groups[(",".join(chosen), *key)].append(i)
            for key, at in groups.items():
                part = listings.iloc[at]
                sums = (part.quantity.sum(min_count=1), part.left.sum(min_count=1))
                wanted[key] = (len(at), int(part.n_claims.sum()), int(part.n_completed.sum()), *(None if pd.isna(x) else int(x) for x in sums))
    assert len(got) == len(wanted)
    for r in got.itertuples(index=False):
        key = (r.grouped_by, *(None if pd.isna(x) else str(x) for x in (r.location, r.food_type, r.meal_type, r.expiry_month)))
        sums = tuple(None if pd.isna(x) else int(x) for x in (r.listed_quantity, r.unclaimed_quantity))
        assert wanted[key] == (r.n_listings, r.n_claims, r.n_completed, *sums), key


def test_shared_receivers(spark, sf001):
    src = Source(spark, sf001)
    got = rollups.approx_shared_receivers(src).collect()
    listings = src.food_listings.select("food_id", rollups.normalise_text(rollups.F.col("location")).alias("city"))
    receivers = defaultdict(set)
    for city, receiver in src.claims.join(listings, "food_id").where("city IS NOT NULL AND receiver_id IS NOT NULL").select("city", "receiver_id").distinct().collect():
        receivers[city].add(receiver)
    assert len(got) == len(receivers) * (len(receivers) - 1) // 2
    for r in got:
        a, b = receivers[r.city_a], receivers[r.city_b]
        assert r.city_a < r.city_b and abs(r.shared - len(a & b)) <= 0.05 * len(a | b)
        assert abs(r.receivers_a - len(a)) <= 0.05 * len(a) and abs(r.receivers_b - len(b)) <= 0.05 * len(b)


def test_tables_by_listing_join_without_a_shuffle(spark, sf0001):
    src = Source(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    found = rollups.listing_outcomes_by_bucket(src)
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Exchange" not in plan and "SortMergeJoin" in plan
    assert same(found, listing_claims(src.food_listings, src.claims, ["food_id", "provider_id", "quantity"]))
    for table in spark.catalog.listTables():  # as in a new session, which has the files but no table
        if "_by_listing_" in table.name:
            spark.sql(f"DROP TABLE {table.name}")
    assert same(rollups.listing_outcomes_by_bucket(src), found)


def _claims_on_listings(spark):
    t = dt.datetime(2026, 1, 2)
    claims = spark.createDataFrame(
        [(1, 1, 7, None, t), (2, 1, 7, "Completed", t + dt.timedelta(minutes=1)), (3, 2, 7, "Pending", None), (4, 9, 7, "Pending", t), (5, None, 7, "Pending", t)],
        "claim_id long, food_id long, receiver_id long, status string, timestamp timestamp_ntz",
    )
    return claims, spark.createDataFrame([(1, 5, t.date()), (2, None, t.date())], "food_id long, quantity int, expiry_date date")


def test_receiver_quantity_does_not_group_pairs(spark):
    """Nearly every claim would be a group of its own in the memory of the tasks that read claims."""
    received = receiver_quantity(*_claims_on_listings(spark), False)
    assert [tuple(r) for r in received.collect()] == [(7, 3, 10, 2)]
    assert received._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1


def test_late_claims_do_not_group_by_listing_and_day(spark):
    claims, listings = _claims_on_listings(spark)
    late = late_claims(Source(spark, None, {"claims": claims, "food_listings": listings}))
    assert [tuple(r) for r in late.collect()] == [(1,)]
    assert late._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
