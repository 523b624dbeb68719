"""Physical plans: filters reach the scan, no pair-producing joins, no Python in the hot path."""

import inspect

import pytest

from foodflow.plans import analyses, reports


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs(module, skip=()):
    return [
        (name, fn)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if hasattr(fn, "__wrapped__") and fn.__module__ == module.__name__ and name not in skip
    ]


@pytest.mark.parametrize("fn", [analyses.food_type_claim_rate, analyses.provider_unclaimed_listings,
                                analyses.location_unclaimed_listings, analyses.food_not_completed])
def test_distinct_counts_need_no_expand(spark, sf0001, fn):
    assert "Expand" not in _plan(fn(spark, sf0001))


@pytest.mark.parametrize(
    "fn,needle",
    [
        (analyses.receiver_claims_completed, "EqualTo(status,Completed)"),
        (reports.available_listings_as_of, "GreaterThanOrEqual(expiry_date,"),
    ],
)
def test_filters_are_pushed_to_parquet(spark, sf0001, fn, needle):
    plan = _plan(fn(spark, sf0001))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any(needle in line for line in pushed), pushed


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(analyses.food_type_claim_rate(spark, sf0001))
    assert "ReadSchema: struct<food_id:bigint,food_type:string>" in plan
    assert "ReadSchema: struct<food_id:bigint>" in plan


def test_many_keys_are_not_broadcast(spark):
    """Keys of a large batch are shuffled; only few may pass through the driver."""
    from foodflow.functions.joins import semi_join_checked

    big = spark.range(5_000_000).withColumnRenamed("id", "k")
    plan = lambda n: semi_join_checked(big, big.where(f"k < {n}"), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan(1_000)
    assert "broadcast" not in plan(2_000_000)
