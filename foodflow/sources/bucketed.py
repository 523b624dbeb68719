"""Listings and claims laid out by listing, so that joining them moves no rows.

Both tables are written once in the same number of buckets by ``food_id``, each sorted.
Spark then joins and groups them bucket by bucket without a shuffle, however often the
tables are used. A listing that holds a large share of all claims makes its bucket large;
jobs that group the claims first, like the listing summary, only stream through it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from foodflow.sources.store import committed_attempt, table_location
from foodflow.sources.tables import Source

BUCKETED = ("food_listings", "claims")


def _bucketed(df: DataFrame, name: str, buckets: int) -> DataFrame:
    """The table in buckets, written unless it was before, also by an earlier session."""
    spark = df.sparkSession
    location = table_location(spark, f"{name}_by_listing", df, params=str(buckets))
    table = f"{name}_by_listing_{posixpath.basename(location)}"
    if spark.catalog.tableExists(table):
        return spark.table(table)
    if folder := committed_attempt(spark, location):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        layout = f"CLUSTERED BY (food_id) SORTED BY (food_id) INTO {buckets} BUCKETS"
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {layout} LOCATION '{folder}'")
    else:  # dealt by bucket first, so that each is one file
        dealt = df.repartition(buckets, "food_id").write.bucketBy(buckets, "food_id").sortBy("food_id")
        dealt.option("path", posixpath.join(location, "attempt=first")).saveAsTable(table, format="parquet")
    return spark.table(table)


def by_listing(src: Source, buckets: int = 200) -> Source:
    """The same source with listings and claims in ``buckets`` buckets by listing.

    Choose ``buckets`` so that one of the claims fits a task, about 256 MB.
    """
    return src.with_frames(**{name: _bucketed(src.table(name), name, buckets) for name in BUCKETED})
