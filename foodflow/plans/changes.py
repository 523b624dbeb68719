"""Change jobs on the listing table: apply a change log, report outcomes,
assign keys to keyless inserts, and look listings up for editing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foodflow.functions.columns import is_late
from foodflow.functions.joins import checked_small, semi_join_checked, skew_split_join
from foodflow.operators import changes as ops
from foodflow.operators.asof import as_of_join
from foodflow.sources.store import VersionedTable, input_fingerprint, publish, write_scratch
from foodflow.session import work_path
from foodflow.sources.tables import Source, job


def listing_versions(src: Source) -> VersionedTable:
    """Version history of the listing table named by the source's base listings."""
    return VersionedTable(src.spark, work_path(src.spark, "tables", "food_listings", input_fingerprint(src.food_listings)))


@job
def apply_listing_changes(src: Source) -> DataFrame:
    """Apply the change log to the listing table and publish the new version.

    The version and the outcome of every change are written before the
    current-version pointer moves; the old version stays readable. The
    version id comes from the inputs, so a rerun after a stop reuses a version
    that was already committed.
    """
    base, log = src.food_listings, src.listing_changes
    table, outcomes = ops.apply_changes(base, log)
    versions = listing_versions(src)
    version = input_fingerprint(base, log)
    publish(outcomes.select("change_id", "op", "food_id", "outcome"), "listing_change_outcomes", base, log)
    versions.write_version(table, version)
    versions.switch(version)
    return versions.read(version)


@job
def listing_change_outcomes(src: Source) -> DataFrame:
    """What happened to each distinct change when the log is applied."""
    _, outcomes = ops.apply_changes(src.food_listings, src.listing_changes)
    return outcomes.select("change_id", "op", "food_id", "outcome")


@job
def listing_version_diff(src: Source) -> DataFrame:
    """Keys the change log inserted, updated or deleted, comparing before and after.

    Only the keys named by the log are compared; see :func:`~foodflow.operators.changes.change_diff`.
    """
    return ops.change_diff(src.food_listings, src.listing_changes)


@job
def listing_history(src: Source) -> DataFrame:
    """Every version a listing has had with the time it held, so that claims can be judged by what it said then.

    Written as a table.
    """
    base, log = src.food_listings, src.listing_changes
    return publish(lambda: ops.version_history(base, log), "listing_history", base, log)


@job
def claims_as_listed(src: Source) -> DataFrame:
    """Every claim with the version of its listing that held when it was made, and whether it was late then and is now.

    A claim is late when made after the start of the expiry day. Where ``late_then`` and
    ``late_now`` differ, the listing was changed or deleted afterwards. Only claims on
    changed listings are put in order with the versions; the others need the listing alone.
    """
    base, log = src.food_listings, src.listing_changes
    seen = ["version", "quantity", "expiry_date"]
    timeline = write_scratch(ops.version_timeline(base, log).select("food_id", "since", *seen), "timeline")
    now = ops.apply_changes(base, log)[0].select("food_id", F.col("quantity").alias("quantity_now"), F.col("expiry_date").alias("expiry_now"))
    changed, small = checked_small(timeline.select("food_id").distinct())
    changed = F.broadcast(changed) if small else changed
    claims = skew_split_join(src.claims.select("claim_id", "food_id", "timestamp"), now.withColumn("listed", F.lit(1)), "food_id", "left")
    moved = as_of_join(claims.join(changed, "food_id", "left_semi"), timeline, "food_id", "timestamp", "since", seen)
    known = F.col("timestamp").isNotNull()
    same = {"version": F.when(known, F.col("listed")), "quantity": F.when(known, F.col("quantity_now")), "expiry_date": F.when(known, F.col("expiry_now"))}
    claims = claims.join(changed, "food_id", "left_anti").withColumns(same).unionByName(moved)
    late = [is_late("timestamp", "expiry_date").alias("late_then"), is_late("timestamp", "expiry_now").alias("late_now")]
    return claims.select("claim_id", "food_id", "timestamp", *seen, *late)


@job
def assign_listing_keys(src: Source) -> DataFrame:
    """New dense food_id values for inserts that arrive without one."""
    return ops.assign_keys(src.food_listings, src.listing_changes)


@job
def insert_keyless_listings(src: Source) -> DataFrame:
    """Give inserts without a key one, add the valid ones to the listing table, and report all of them.

    The new listing version also has all other changes of the log applied. It is
    named by its inputs, so running the job again on the same log adds nothing.
    """
    base, log = src.food_listings, src.listing_changes
    report = publish(lambda: ops.keyless_inserts(base, log), "keyless_listings", base, log)
    table, _ = ops.apply_changes(base, log)
    versions, version = listing_versions(src), input_fingerprint(base, log, extra="keyless")
    versions.write_version(table.unionByName(report.where("outcome = 'applied'").select(*base.columns)), version)
    versions.switch(version)
    return report


@job
def listing_index(src: Source) -> DataFrame:
    """Every listing key with its food name, in key order."""
    return src.food_listings.select("food_id", "food_name").orderBy("food_id")


@job
def listing_lookup(src: Source, keys: DataFrame | list | None = None) -> DataFrame:
    """Full rows of the listings whose key is in ``keys``.

    ``keys`` is a DataFrame with a food_id column or a list of ids; by default
    the keys named in the change log. The match is a semi-join, so a key named
    twice gives one row and the key set can be as large as the table.
    """
    if keys is None:
        key_df = src.listing_changes.where(F.col("food_id").isNotNull()).select("food_id")
    elif isinstance(keys, DataFrame):
        key_df = keys.select("food_id")
    else:
        key_df = src.spark.createDataFrame([(k,) for k in keys], "food_id bigint")
    return semi_join_checked(src.food_listings, key_df, "food_id")
