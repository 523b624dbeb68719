"""Streaming jobs run over a folder of tables until all available data has passed.

Each job streams its table's Parquet files (about a gigabyte per micro-batch,
or ``max_files`` files), processes everything available, stops, and returns the
final result read back from its outputs. Checkpoint and outputs live under the
shared folder at a place named by the job and the folder of tables, so running a
job again after new files arrived reads only these: nothing is lost and nothing
is counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame

from foodflow.session import work_path
from foodflow.sources.store import path_exists
from foodflow.sources.tables import Source, job
from foodflow.streaming import claims as sc
from foodflow.streaming.changes import listing_changes_stream, listing_table_result


def table_glob(folder: str, name: str) -> str:
    """A path pattern matching only the files of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def _stream(src: Source, name: str, max_files: int | None) -> DataFrame:
    return sc.read_stream(src.spark, table_glob(src.folder, name), name, max_files)


def _root(src: Source, job_name: str) -> str:
    place = hashlib.sha256(src.folder.rstrip("/").encode()).hexdigest()[:16]
    return work_path(src.spark, "streams", job_name, place)


@job
def stream_status_counts(src: Source, max_files: int | None = None) -> DataFrame:
    """Claims per status, kept current as claims stream in."""
    root = _root(src, "claims_by_status")
    sc.status_counts(_stream(src, "claims", max_files), f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    return sc.status_counts_result(src.spark, f"{root}/out")


@job
def stream_hourly_claims(src: Source, max_files: int | None = None) -> DataFrame:
    """Claims per event-time hour and status, late entries included."""
    root = _root(src, "hourly_claims")
    sc.hourly_claims(_stream(src, "claims", max_files), f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    return sc.hourly_claims_result(src.spark, f"{root}/out")


@job
def stream_late_claim_alerts(src: Source, max_files: int | None = None) -> DataFrame:
    """One alert per streamed claim made after its listing's expiry."""
    root = _root(src, "late_claim_alerts")
    q = sc.late_claim_alerts(_stream(src, "claims", max_files), src.food_listings, f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return sc.late_claim_alerts_result(src.spark, f"{root}/out")


@job
def stream_receiver_sessions(src: Source, max_files: int | None = None) -> DataFrame:
    """Bursts of claims per receiver split by gaps of more than two hours."""
    root = _root(src, "receiver_sessions")
    sc.receiver_sessions(_stream(src, "claims", max_files), f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    return sc.receiver_sessions_result(src.spark, f"{root}/out")


@job
def stream_listing_claim_state(src: Source, max_files: int | None = None) -> DataFrame:
    """Current claim state of each listing as claims stream in."""
    root = _root(src, "listing_states")
    sc.listing_claim_state(_stream(src, "claims", max_files), f"{root}/out", f"{root}/_checkpoint").awaitTermination()
    return sc.listing_claim_state_result(src.spark, f"{root}/out")


@job
def stream_claim_ingest(src: Source, max_files: int | None = None) -> DataFrame:
    """The claim feed parsed, deduplicated by key and appended as it arrives."""
    feed = src.table("claim_feed")
    root = _root(src, "claim_ingest")
    q = sc.claim_ingest(
        _stream(src, "claim_feed", max_files), src.claims, f"{root}/out", f"{root}/quarantine", f"{root}/_checkpoint"
    )
    q.awaitTermination()
    return sc.claim_ingest_result(src.spark, f"{root}/out")


def ingested_claims(src: Source) -> DataFrame | None:
    """Claims that :func:`stream_claim_ingest` has taken in for the source's folder, if it ever ran."""
    if src.folder is None:
        return None
    out = f"{_root(src, 'claim_ingest')}/out"
    return sc.claim_ingest_result(src.spark, out) if path_exists(src.spark, out) else None


@job
def stream_listing_changes(src: Source, max_files: int | None = None) -> DataFrame:
    """The change log merged into the listing table as changes arrive."""
    base = src.food_listings
    root = _root(src, "listing_changes")
    q = listing_changes_stream(_stream(src, "listing_changes", max_files), base, root, f"{root}/_checkpoint")
    q.awaitTermination()
    return listing_table_result(src.spark, root, base)
