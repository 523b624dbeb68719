"""Streaming jobs over claims and the claim feed.

Each job reads a stream, keeps its state in Spark's state store or in
per-batch outputs, and writes through a :class:`~foodflow.streaming.sinks.BatchLog`,
so that a restart from the checkpoint neither loses nor repeats anything.
``result`` functions read the final answer back from the outputs.

Claim times carry no zone, and no session zone is involved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foodflow import schemas
from foodflow.functions.columns import (
    count_if,
    is_completed,
    is_late,
    minutes_after_midnight,
)
from foodflow.functions.joins import keys_present, semi_join_checked
from foodflow.operators.feeds import SPECS, parse_lines
from foodflow.sources.store import write_scratch
from foodflow.sources.tables import ALL_SOURCES
from foodflow.streaming.sinks import BatchLog

CLAIM_COUNTS_SCHEMA = "status string, n bigint"
HOURLY_SCHEMA = "window_start timestamp_ntz, status string, n bigint"
ALERT_SCHEMA = (
    "claim_id bigint, food_id bigint, receiver_id bigint, timestamp timestamp_ntz, expiry_date date, minutes_late bigint"
)
FRAGMENT_SCHEMA = (
    "receiver_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, claims bigint, completed bigint"
)
STATE_SCHEMA = (
    "food_id bigint, n_claims bigint, n_completed bigint, last_claim_at timestamp_ntz, "
    "last struct<has_ts:boolean,ts:timestamp_ntz,claim_id:bigint,status:string>"
)
CLAIMS_DDL = "claim_id bigint, food_id bigint, receiver_id bigint, status string, timestamp timestamp_ntz"
REJECT_SCHEMA = "feed string, source_file string, line_no bigint, reasons array<string>"

SESSION_GAP_MICROS = 2 * 3_600_000_000

#: Files that one micro-batch takes in, by their size together.
BATCH_BYTES = 1 << 30


def read_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or glob) with table ``name``'s schema.

    A micro-batch takes in waiting files up to ``BATCH_BYTES``, unless their number is limited. Every batch has
    a fixed cost, so a table of many small files should not take a batch for each.
    """
    reader = spark.readStream.schema(ALL_SOURCES[name])
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)


def _run(df: DataFrame, checkpoint: str, mode: str, handler, available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ----------------------------------------------------------------- status counts


def _summed_statuses(counts: DataFrame) -> DataFrame:
    return counts.groupBy("status").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))


def status_counts(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running count per status; each micro-batch adds the claims it brought."""
    log = BatchLog(stream.sparkSession, out, CLAIM_COUNTS_SCHEMA, shrink=_summed_statuses)

    def handle(batch: DataFrame, bid: int) -> None:
        log.write(batch.groupBy("status").agg(F.count(F.lit(1)).alias("n")), bid)

    return _run(stream, checkpoint, "append", handle, available_now)


def status_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return _summed_statuses(BatchLog(spark, out, CLAIM_COUNTS_SCHEMA).read()).drop("batch_id")


# ----------------------------------------------------------------- hourly claims


def _summed_hours(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "status").agg(F.sum("n").alias("n"), F.max("batch_id").alias("batch_id"))


def hourly_claims(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Claims per event-time hour and status, counted per micro-batch.

    Counts are added up when they are read, so a claim counts however late it comes.
    """
    log = BatchLog(stream.sparkSession, out, HOURLY_SCHEMA, shrink=_summed_hours)
    hour = F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("window_start")

    def handle(batch: DataFrame, bid: int) -> None:
        log.write(batch.where("timestamp IS NOT NULL").groupBy(hour, "status").agg(F.count("*").alias("n")), bid)

    return _run(stream, checkpoint, "append", handle, available_now)


def hourly_claims_result(spark: SparkSession, out: str) -> DataFrame:
    return _summed_hours(BatchLog(spark, out, HOURLY_SCHEMA).read()).drop("batch_id")


# ------------------------------------------------------------------ late alerts


def late_claim_alerts(
    stream: DataFrame, listings: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """One alert per streamed claim made after midnight at the start of its listing's expiry day.

    Each micro-batch looks up only the listings its claims name: the batch's
    keys are broadcast (after a size check) into a scan of the listing keys
    and expiry dates, so the listing table is never shuffled per batch.
    """
    log = BatchLog(stream.sparkSession, out, ALERT_SCHEMA)
    expiry = listings.where(F.col("expiry_date").isNotNull()).select("food_id", "expiry_date")

    def handle(batch: DataFrame, bid: int) -> None:
        claims = batch.where(F.col("food_id").isNotNull() & F.col("timestamp").isNotNull())
        named = semi_join_checked(expiry, claims, "food_id")
        alerts = claims.join(named, "food_id").where(is_late()).select(
            "claim_id",
            "food_id",
            "receiver_id",
            "timestamp",
            "expiry_date",
            F.greatest(minutes_after_midnight(), F.lit(1)).cast("bigint").alias("minutes_late"),
        )
        log.write(alerts, bid)

    return _run(stream, checkpoint, "append", handle, available_now)


def late_claim_alerts_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out, ALERT_SCHEMA).read().drop("batch_id")


# ------------------------------------------------------------ receiver sessions


def _joined_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for pieces within the gap of each other; they come sorted by receiver and start."""
    last = None  # the piece that the next batch may go on with
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if last is None else pa.concat_tables([last, rows])
        if not len(rows):
            continue
        schema, rows = rows.schema, rows.combine_chunks()
        receiver, start, end, *sums, batch_id = (c.cast(pa.int64()).to_numpy() for c in rows.columns)
        changes = np.append(True, receiver[1:] != receiver[:-1])
        # The latest end so far of each receiver: a running maximum of ranks that are higher for each receiver
        order = np.argsort(end, kind="stable")
        rank = np.empty(len(end), dtype=np.int64)
        rank[order] = np.arange(len(end))
        reach = end[order[np.maximum.accumulate(np.cumsum(changes) * len(end) + rank) % len(end)]]
        first = np.flatnonzero(changes | np.append(True, start[1:] - reach[:-1] > SESSION_GAP_MICROS))
        ends = np.append(first[1:], len(end)) - 1
        found = [receiver[first], start[first], reach[ends], *(np.add.reduceat(x, first) for x in sums), np.maximum.reduceat(batch_id, first)]
        found = pa.table([pa.array(x).cast(field.type) for x, field in zip(found, schema)], schema=schema)
        last = found.slice(len(found) - 1)
        yield from found.slice(0, len(found) - 1).to_batches()
    if last is not None:
        yield from last.to_batches()


def _joined_in_place(pieces: DataFrame) -> DataFrame:
    """The pieces of each task, joined where they lie within the gap of each other; nothing is shuffled."""
    return pieces.sortWithinPartitions("receiver_id", "session_start").mapInArrow(_joined_pieces, f"{FRAGMENT_SCHEMA}, batch_id bigint")


def session_fragments(batch: DataFrame) -> DataFrame:
    """Session pieces among the claims of one micro-batch.

    Each task joins the claims that it reads. Claims within the gap of each other are in one
    session whatever other claims there are, so every piece lies inside one session, and
    a receiver with very many claims leaves few pieces: those of a task are more than the gap apart.
    """
    events = batch.where(F.col("receiver_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "receiver_id",
        F.col("timestamp").alias("session_start"),
        F.col("timestamp").alias("session_end"),
        F.lit(1).cast("bigint").alias("claims"),
        F.coalesce(is_completed().cast("bigint"), F.lit(0)).alias("completed"),
        F.lit(0).cast("bigint").alias("batch_id"),
    )
    return _joined_in_place(events).drop("batch_id")


def _merged_pieces(fragments: DataFrame) -> DataFrame:
    """The sessions of all fragments, with the newest batch of each; the fragments are shuffled once."""
    return _joined_in_place(fragments.repartition("receiver_id"))


def merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge per-batch session fragments into the sessions over all claims.

    Two events belong to one session iff no gap above two hours separates
    them; a fragment never spans such a gap, so merging fragments whose spans
    come within the gap of each other gives exactly the sessions of the union.
    """
    return _merged_pieces(fragments.withColumn("batch_id", F.lit(0).cast("bigint"))).drop("batch_id")


def receiver_sessions(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Bursts of claims per receiver; late claims merge sessions as if they had come in time."""
    log = BatchLog(stream.sparkSession, out, FRAGMENT_SCHEMA, shrink=_merged_pieces)
    return _run(stream, checkpoint, "append", lambda df, bid: log.write(session_fragments(df), bid), available_now)


def receiver_sessions_result(spark: SparkSession, out: str) -> DataFrame:
    """The sessions so far."""
    return merge_fragments(BatchLog(spark, out, FRAGMENT_SCHEMA).read())


# --------------------------------------------------------- listing claim state


def _latest_claim() -> Column:
    has_ts = F.col("timestamp").isNotNull()
    ts = F.coalesce(F.col("timestamp"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz"))
    return F.struct(has_ts.alias("has_ts"), ts.alias("ts"), F.col("claim_id").alias("claim_id"), F.col("status").alias("status"))


def _summed_states(states: DataFrame) -> DataFrame:
    """One state per listing from what several batches found."""
    return states.groupBy("food_id").agg(
        F.sum("n_claims").alias("n_claims"),
        F.sum("n_completed").alias("n_completed"),
        F.max("last_claim_at").alias("last_claim_at"),
        F.max("last").alias("last"),
        F.max("batch_id").alias("batch_id"),
    )


def listing_claim_state(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per listing: claims, completed claims, latest claim time and the status of the latest claim.

    Each micro-batch adds what its own claims say of their listings. No listing is kept in
    memory between batches, however many there are.
    """
    log = BatchLog(stream.sparkSession, out, STATE_SCHEMA, shrink=_summed_states)

    def handle(batch: DataFrame, bid: int) -> None:
        found = batch.where(F.col("food_id").isNotNull()).groupBy("food_id").agg(
            F.count(F.lit(1)).alias("n_claims"),
            count_if(is_completed()).alias("n_completed"),
            F.max("timestamp").alias("last_claim_at"),
            F.max(_latest_claim()).alias("last"),
        )
        log.write(found, bid)

    return _run(stream, checkpoint, "append", handle, available_now)


def listing_claim_state_result(spark: SparkSession, out: str) -> DataFrame:
    state = _summed_states(BatchLog(spark, out, STATE_SCHEMA).read())
    return state.select("food_id", "n_claims", "n_completed", "last_claim_at", F.col("last.status").alias("last_status"))


# ----------------------------------------------------------------- claim ingest


def claim_ingest(
    feed_stream: DataFrame, claims: DataFrame, out: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Parse the claim feed as it arrives and append each new claim once.

    Per micro-batch: the load rules pick the first good line per claim_id;
    keys already in the claim table or appended by an earlier batch are
    rejected, so a resent file adds nothing.
    """
    spark = feed_stream.sparkSession
    log = BatchLog(spark, out, CLAIMS_DDL)
    bad = BatchLog(spark, quarantine, REJECT_SCHEMA)
    spec = SPECS["claim_feed"]
    cols = [f.name for f in schemas.CLAIMS.fields]

    def handle(batch: DataFrame, bid: int) -> None:
        parsed = write_scratch(parse_lines(batch, spec), "parsed")  # each line is parsed once
        good = parsed.where(F.size("reasons") == 0)
        firsts = good.groupBy("claim_id").agg(F.min(F.struct("source_file", "line_no", *cols)).alias("f"))
        # The batch's keys are looked up in the claim table and in earlier
        # batches' output; neither is shuffled when the batch is small.
        earlier = log.read(before=bid)
        known = keys_present(claims, good, "claim_id").unionByName(keys_present(earlier, good, "claim_id"))
        kept = firsts.join(known, "claim_id", "left_anti").select(*[F.col("f")[c].alias(c) for c in cols])
        rejected = parsed.where(F.size("reasons") > 0).select(
            F.lit("claim_feed").alias("feed"), "source_file", "line_no", "reasons"
        )
        bad.write(rejected, bid)
        log.write(kept.select(*[F.col(c).cast(schemas.CLAIMS[c].dataType) for c in cols]), bid)

    return _run(feed_stream, checkpoint, "append", handle, available_now)


def claim_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, out, CLAIMS_DDL).read().drop("batch_id")
