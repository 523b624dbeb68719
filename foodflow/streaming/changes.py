"""Merging the listing change log into the listing table as changes arrive.

Each micro-batch applies its changes (same rules as the batch job, see
:mod:`foodflow.operators.changes`) to the listings they name, and writes only
these as the batch left them, together with the outcome of every change. Every so
many batches the changed listings are merged into a new version of the whole
table; in between, readers put them over the last version. A retried batch starts
again from what the batches before it left and skips change ids recorded by these,
so no change is applied twice and a resent change has no effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foodflow.functions.joins import MAX_WIDE_BROADCAST_ROWS, checked_small, keys_present, semi_join_checked
from foodflow.operators.changes import apply_changes
from foodflow.schemas import FOOD_LISTINGS
from foodflow.sources.store import VersionedTable, committed_attempt, list_names, write_scratch
from foodflow.streaming.sinks import MERGED_BATCHES, BatchLog, newest_rows

OUTCOME_SCHEMA = "change_id bigint, op string, food_id bigint, outcome string"

#: A changed listing, or just the key of one that is gone.
CHANGED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FOOD_LISTINGS.fields) + ", live boolean"


def _over(table: DataFrame, changed: DataFrame) -> DataFrame:
    """``table`` with the changed listings as their newest batch left them."""
    changed = newest_rows(changed, "food_id")
    keys, small = checked_small(changed.select("food_id").distinct(), MAX_WIDE_BROADCAST_ROWS)
    kept = table.join(F.broadcast(keys) if small else keys, "food_id", "left_anti")
    return kept.select(table.columns).unionByName(changed.where("live").select(table.columns))


class ListingTable:
    """The listing table under ``root``: whole versions, and the listings changed since the last one."""

    def __init__(self, spark: SparkSession, root: str, base: DataFrame):
        self.base = base
        self.versions = VersionedTable(spark, f"{root}/table")
        self.changed = BatchLog(spark, f"{root}/changed", CHANGED_SCHEMA, shrink=lambda rows: newest_rows(rows, "food_id"))

    def parts(self, before: int | None = None) -> tuple[DataFrame, DataFrame]:
        """The last whole version, and what changed since, as the batches before an id left them."""
        spark, prefix = self.versions.spark, "v=batch"
        made = [int(n[len(prefix) :]) for n in list_names(spark, self.versions.root) if n.startswith(prefix)]
        for bid in sorted(made, reverse=True):
            if (before is None or bid < before) and (folder := committed_attempt(spark, self.versions.location(f"batch{bid:012d}"))):
                return spark.read.parquet(folder), self.changed.read(bid, before)
        return self.base, self.changed.read(before=before)

    def read(self, before: int | None = None) -> DataFrame:
        return _over(*self.parts(before))

    def named(self, changes: DataFrame, before: int) -> DataFrame:
        """The listings that ``changes`` name."""
        return _over(*(semi_join_checked(part, changes, "food_id") for part in self.parts(before)))

    def write(self, listings: DataFrame, changes: DataFrame, batch_id: int) -> None:
        """Record what a batch made of the listings that ``changes`` name."""
        gone = changes.select("food_id").where("food_id IS NOT NULL").distinct().join(listings, "food_id", "left_anti")
        listings = listings.withColumn("live", F.lit(True))
        self.changed.write(listings.unionByName(gone.withColumn("live", F.lit(False)), allowMissingColumns=True), batch_id)
        if (batch_id + 1) % MERGED_BATCHES == 0:
            version = f"batch{batch_id:012d}"
            self.versions.write_version(self.read(batch_id + 1), version)
            self.versions.switch(version)


def listing_changes_stream(
    changes: DataFrame, base: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the merge of a change-log stream into the listing table kept under ``root``."""
    spark = changes.sparkSession
    table = ListingTable(spark, root, base)
    outcomes = BatchLog(spark, f"{root}/outcomes", OUTCOME_SCHEMA)

    def handle(batch: DataFrame, bid: int) -> None:
        done = keys_present(outcomes.read(before=bid), batch, "change_id")
        # Both are read many times below, from few files rather than all the partitions of a shuffle.
        fresh = write_scratch(batch.join(done, "change_id", "left_anti"), "fresh-changes")
        named = write_scratch(table.named(fresh, bid), "named-listings")
        listings, result = apply_changes(named, fresh)
        table.write(listings, fresh, bid)
        outcomes.write(result.select("change_id", "op", "food_id", "outcome"), bid)

    w = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def listing_table_result(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    return ListingTable(spark, root, base).read()
