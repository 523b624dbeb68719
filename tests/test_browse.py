"""Browsing jobs: SQL statements where they exist, brute force for profiles and estimates."""

import datetime as dt

import pandas as pd
import pytest
from foodflow.operators.browse import DateRange, In, Range, bitmap_distincts, compact_columns, filter_table, profile
TABLES = ["providers", "receivers", "food_listings", "claims"]


def _exact_profile(folder):
    out = {}
    for t in TABLES:
        pdf = pd.read_parquet(f"{folder}/{t}.parquet")
        for c in pdf.columns:
            s = pdf[c]
            out[(t, c)] = (len(pdf), int(s.isna().sum()), int(s.dropna().nunique()))
    return out


def test_neighbouring_keys_are_counted_by_bitmaps(spark):
    """Growing keys, with repeats and negative ones, become bitmaps; the same keys far apart don't. Counts are exact for both."""
    df = spark.range(-70_000, 130_000, 1, 4).selectExpr("id DIV 2 AS k", "id * 1000003 AS far", "IF(id % 3 = 0, NULL, id) AS gaps", "CAST(NULL AS int) AS none")
    df = df.unionByName(df.limit(500)).unionByName(spark.sql("SELECT bigint(-9223372036854775808) k, 9223372036854775807 far, 5L gaps, int(NULL) none"))
    assert set(compact_columns(df)) == {"k", "gaps", "none"}
    want = df.selectExpr(*[f"count(DISTINCT {c}) AS {c}" for c in df.columns]).first().asDict()
    assert {r.column_name: r.n_distinct for r in profile(df, "t").collect()} == want
    assert {r.column_name: r.n_distinct for r in bitmap_distincts(df, df.columns[:3]).collect()} == {c: want[c] for c in df.columns[:3]}


def test_profile_flags_on_made_up_rows(spark):
    df = spark.createDataFrame(
        [(1, None, "a", dt.date(2026, 1, 1)), (1, None, None, dt.date(2026, 1, 1))],
        "k bigint, empty string, s string, d date",
    )
    by = {r.column_name: r for r in profile(df, "t").collect()}
    assert by["k"].constant and not by["k"].all_null and by["k"].min_value == "1"
    assert by["empty"].all_null and not by["empty"].constant and by["empty"].n_distinct == 0
    assert by["s"].constant and by["s"].nulls == 1
    assert by["d"].min_value == "2026-01-01" and by["d"].constant


def test_filters_commute_and_push_down(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    listings = spark.read.parquet(f"{folder}/food_listings.parquet")
    fs = [Range("quantity", 10, 50), DateRange("expiry_date", "2026-06-01", "2026-06-30"), In("meal_type", ("Lunch",))]
    a = filter_table(listings, fs)
    b = filter_table(listings, list(reversed(fs)))
    assert sorted(a.collect()) == sorted(b.collect())
    plan = a._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "quantity" in plan


def test_in_filter_with_null_and_empty_set(spark):
    df = spark.createDataFrame([("Vegan",), ("vegan",), (None,)], "food_type string")
    assert filter_table(df, [In("food_type", ("Vegan", None))]).count() == 2
    assert filter_table(df, [In("food_type", ())]).count() == 0
