"""The nightly run: take in every delivery and all listing changes, and report what changed per provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodflow.operators import changes as ops
from foodflow.operators.feeds import SPECS
from foodflow.operators.rollup import listing_claims
from foodflow.plans.loads import Database, delivery_id, run_load
from foodflow.sources.store import committed_attempt, input_fingerprint, write_once
from foodflow.sources.tables import Source, job

OUTCOMES = ["change_id", "op", "food_id", "outcome"]


def provider_totals(listings: DataFrame, claims: DataFrame, suffix: str) -> DataFrame:
    """Per provider: its listings, the completed claims on them, and the quantity of those without one."""
    per_listing = listing_claims(listings.where("provider_id IS NOT NULL"), claims, ["food_id", "provider_id", "quantity"])
    return per_listing.groupBy("provider_id").agg(
        F.count("*").alias(f"listings{suffix}"),
        F.sum("n_completed").alias(f"completed{suffix}"),
        F.sum(F.when(F.col("n_completed") == 0, F.col("quantity"))).alias(f"unclaimed_quantity{suffix}"),
    )


@job
def nightly_refresh(src: Source) -> DataFrame:
    """Load the four feeds, apply the change log and the keyless inserts, and compare each provider before and after.

    Loaded rows are appended, and the listings written as a new version that
    becomes current last; :meth:`~foodflow.plans.loads.Database.source` gives later
    jobs the new tables. A run that was stopped picks up what it had
    written. Changes applied by an earlier night are not applied again.
    """
    spark, db, log = src.spark, Database(src), src.listing_changes
    own = {spec.table: delivery_id(src, feed) for feed, spec in SPECS.items()}
    for feed in SPECS:
        run_load(src, feed)
    versions, batches = db.versions("food_listings"), {table: db.batches(table) for table in own}
    version = input_fingerprint(log, *[src.table(t) for t in own], extra=str(sorted(own.items())) + str(sorted(batches.items())))
    place = versions.location(version)

    if version not in versions.switched():
        before = provider_totals(db.table("food_listings", own["food_listings"]), db.table("claims", own["claims"]), "_before")
        grown = {table: db.table(table) for table in own}
        for earlier in versions.switched():
            done = spark.read.parquet(committed_attempt(spark, f"{versions.location(earlier)}/outcomes"))
            log = log.join(done.select("change_id"), "change_id", "left_anti")

        changed, outcomes = ops.apply_changes(grown["food_listings"], log)
        taken = grown["food_listings"].select("food_id").unionAll(grown["claims"].select("food_id"))
        inserts = spark.read.parquet(write_once(ops.keyless_inserts(taken, log), f"{place}/keyless"))
        keyed = outcomes.where("NOT (op <=> 'I' AND food_id IS NULL)").select(*OUTCOMES)
        write_once(keyed.unionByName(inserts.withColumn("op", F.lit("I")).select(*OUTCOMES)), f"{place}/outcomes")
        posted = inserts.where("outcome = 'applied'").select(*changed.columns)
        db.write_version("food_listings", changed.unionByName(posted), version, batches["food_listings"])

        after = provider_totals(spark.read.parquet(versions.folder(version)), grown["claims"], "_after")
        report = grown["providers"].select("provider_id", "name").join(before, "provider_id", "left").join(after, "provider_id", "left")
        counts = [f"{what}_{when}" for what in ("listings", "completed") for when in ("before", "after")]
        report = report.fillna(0, counts).select("provider_id", "name", *counts, "unclaimed_quantity_before", "unclaimed_quantity_after")
        write_once(report, f"{place}/report")
        versions.switch(version)
    return spark.read.parquet(committed_attempt(spark, f"{place}/report"))
