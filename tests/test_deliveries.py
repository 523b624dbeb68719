"""Published tables, loads and streams follow their inputs as these change."""

import datetime as dt

from foodflow.plans import reports
from foodflow.schemas import TABLES, feed_schema
from foodflow.streaming import jobs as streams


def claims(spark, rows):
    return spark.createDataFrame([(i, 1, 1, "Completed", t) for i, t in rows], TABLES["claims"]).coalesce(1)


def test_published_summary_follows_a_rewritten_table(spark, tmp_path):
    """Made-up claims in a folder whose name has a space."""
    folder = f"{tmp_path}/some tables"
    listing = [(1, "Rice", 5, dt.date(2026, 7, 1), 1, "Shop", "Ellby", "Vegan", "Lunch")]
    spark.createDataFrame(listing, TABLES["food_listings"]).write.parquet(f"{folder}/food_listings.parquet")
    for n in (1, 3):
        claims(spark, [(i, dt.datetime(2026, 6, 1)) for i in range(n)]).write.mode("overwrite").parquet(f"{folder}/claims.parquet")
        assert [r.n_claims for r in reports.listing_claim_summary(spark, folder).collect()] == [n]


def test_stream_reads_only_new_files_and_counts_late_claims(spark, tmp_path):
    """Made-up claims delivered newest first, more than a month apart."""
    folder = str(tmp_path)
    counted = []
    for k, month in enumerate((9, 6, 3)):
        claims(spark, [(10 * k + i, dt.datetime(2026, month, 1, i)) for i in range(5)]).write.mode("append").parquet(f"{folder}/claims.parquet")
        counted.append(sum(r.n for r in streams.stream_hourly_claims(spark, folder).collect()))
        assert sum(r.n for r in streams.stream_status_counts(spark, folder).collect()) == counted[-1]
    assert counted == [5, 10, 15]
