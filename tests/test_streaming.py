"""Streaming jobs: after all input has passed, results equal batch computations,
also when the input arrives over several micro-batches and the job restarts."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from foodflow.operators.changes import apply_changes
from foodflow.plans import reports
from foodflow.sources.tables import Source
from foodflow.streaming import changes as stream_changes
from foodflow.streaming import claims as sc
from foodflow.streaming import sinks
from foodflow.streaming.changes import listing_changes_stream, listing_table_result


def _split(df, order, parts, folder):
    """Write ``df`` as ``parts`` files, each a range of ``order``, written one after another."""
    ranged = df.repartitionByRange(parts, order).withColumn("_p", F.spark_partition_id()).checkpoint()
    for p in range(parts):
        ranged.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(folder)


def _fresh():
    return tempfile.mkdtemp(prefix="foodflow-stream-")


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def src(spark, data_dir):
    return Source(spark, str(data_dir / "odd"))


def _claims_stream(spark, folder):
    return sc.read_stream(spark, folder, "claims", max_files_per_trigger=1)


def _two_phase(spark, df, order, start, parts=4):
    """Deliver the first half of the files, run, deliver the rest, run again from the checkpoint."""
    landing, work = _fresh(), _fresh()
    ranged = df.repartitionByRange(parts, order).withColumn("_p", F.spark_partition_id()).checkpoint()
    for p in range(parts // 2):
        ranged.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(landing)
    start(landing, work).awaitTermination()
    for p in range(parts // 2, parts):
        ranged.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(landing)
    start(landing, work).awaitTermination()
    return work


def test_status_counts_restart(spark, src):
    work = _two_phase(
        spark, src.claims, "claim_id",
        lambda land, w: sc.status_counts(_claims_stream(spark, land), f"{w}/out", f"{w}/ck"),
    )
    got = sc.status_counts_result(spark, f"{work}/out").collect()
    want = src.claims.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()
    assert _sorted(got) == _sorted(want)


def test_hourly_claims_with_late_entries(spark, src):
    work = _two_phase(
        spark, src.claims, "claim_id",
        lambda land, w: sc.hourly_claims(_claims_stream(spark, land), f"{w}/out", f"{w}/ck"),
    )
    got = sc.hourly_claims_result(spark, f"{work}/out").collect()
    want = (
        src.claims.where("timestamp is not null")
        .groupBy(F.date_trunc("hour", "timestamp").cast("timestamp_ntz").alias("w"), "status")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert _sorted(got) == _sorted(want)


def test_late_alerts_equal_detail(spark, src):
    work = _two_phase(
        spark, src.claims, "claim_id",
        lambda land, w: sc.late_claim_alerts(_claims_stream(spark, land), src.food_listings, f"{w}/out", f"{w}/ck"),
    )
    got = sc.late_claim_alerts_result(spark, f"{work}/out").collect()
    want = reports.late_claims_detail(src).drop("status").collect()
    assert _sorted(got) == _sorted(want)


def _brute_sessions(pdf):
    pdf = pdf.dropna(subset=["receiver_id", "timestamp"]).sort_values(["receiver_id", "timestamp"])
    out = []
    for rid, g in pdf.groupby("receiver_id"):
        cur = None
        for t, st in zip(g.timestamp, g.status):
            if cur is None or t - cur[2] > pd.Timedelta(hours=2):
                if cur:
                    out.append(tuple(cur))
                cur = [int(rid), t, t, 0, 0]
            cur[2] = t
            cur[3] += 1
            cur[4] += int(st == "Completed")
        out.append(tuple(cur))
    return out


def test_receiver_sessions_merge_across_batches(spark, src, data_dir):
    claims = src.claims
    work = _two_phase(
        spark, claims, "claim_id",
        lambda land, w: sc.receiver_sessions(_claims_stream(spark, land), f"{w}/out", f"{w}/ck"),
        parts=6,
    )
    got = [
        (r.receiver_id, pd.Timestamp(r.session_start), pd.Timestamp(r.session_end), r.claims, r.completed)
        for r in sc.receiver_sessions_result(spark, f"{work}/out").collect()
    ]
    want = _brute_sessions(pd.read_parquet(f"{data_dir / 'odd'}/claims.parquet"))
    assert sorted(got) == sorted(want)


def test_session_gap_is_inclusive(spark):
    import datetime as dt

    t = dt.datetime(2026, 1, 1, 8, 0)
    rows = [(1, 1, 5, "Completed", t), (2, 1, 5, "Pending", t + dt.timedelta(hours=2)),
            (3, 1, 5, "Pending", t + dt.timedelta(hours=4, minutes=1)), (4, 1, 5, None, t + dt.timedelta(hours=4, minutes=1))]
    df = spark.createDataFrame(rows, "claim_id bigint, receiver_id bigint, food_id bigint, status string, timestamp timestamp_ntz")
    got = sorted((r.claims, r.completed) for r in sc.merge_fragments(sc.session_fragments(df)).collect())
    assert got == [(2, 0), (2, 1)]


def test_sessions_shuffle_their_pieces_once(spark):
    """Made-up claims at odd times: pieces of any part of them give the sessions of all."""
    import datetime as dt
    import random

    rng, t = random.Random(5), dt.datetime(2026, 1, 1)
    rows = [(i, rng.choice([1, 2, 2, 2, 2, 7]), rng.choice(["Completed", None]), t + dt.timedelta(minutes=rng.randrange(60_000))) for i in range(3000)]
    claims = spark.createDataFrame(rows, "claim_id bigint, receiver_id bigint, status string, timestamp timestamp_ntz")
    pieces = sc.session_fragments(claims.where("claim_id < 700").repartition(3)).unionByName(sc.session_fragments(claims.where("claim_id >= 700")))
    sessions = sc.merge_fragments(pieces)
    want = _brute_sessions(pd.DataFrame(rows, columns=["claim_id", "receiver_id", "status", "timestamp"]))
    assert sorted(tuple(r) for r in sessions.collect()) == sorted(want)
    plan = lambda frame: frame._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan(sc.session_fragments(spark.read.schema(claims.schema).parquet(_written_claims(claims))))
    assert plan(sc.merge_fragments(spark.createDataFrame([], sc.FRAGMENT_SCHEMA).repartition(2))).count("Exchange hashpartitioning") == 1


def _written_claims(claims):
    path = f"{_fresh()}/claims"
    claims.write.parquet(path)
    return path


def test_listing_claim_state(spark, src, data_dir):
    work = _two_phase(
        spark, src.claims, "claim_id",
        lambda land, w: sc.listing_claim_state(_claims_stream(spark, land), f"{w}/out", f"{w}/ck"),
    )
    got = {r.food_id: (r.n_claims, r.n_completed, r.last_claim_at, r.last_status)
           for r in sc.listing_claim_state_result(spark, f"{work}/out").collect()}
    pdf = pd.read_parquet(f"{data_dir / 'odd'}/claims.parquet").dropna(subset=["food_id"])
    want = {}
    for fid, g in pdf.groupby("food_id"):
        g = g.assign(has=g.timestamp.notna(), ts=g.timestamp.fillna(pd.Timestamp("1900-01-01")))
        last = g.sort_values(["has", "ts", "claim_id"]).iloc[-1]
        lt = g.timestamp.max()
        want[int(fid)] = (len(g), int((g.status == "Completed").sum()),
                          None if pd.isna(lt) else lt.to_pydatetime(), last.status if isinstance(last.status, str) else None)
    assert got == want


def test_listing_changes_stream_equals_batch(spark, src):
    log = src.listing_changes
    work = _two_phase(
        spark, log, "change_id",
        lambda land, w: listing_changes_stream(
            sc.read_stream(spark, land, "listing_changes", 1), src.food_listings, w, f"{w}/_checkpoint"
        ),
    )
    got = listing_table_result(spark, work, src.food_listings).collect()
    want, _ = apply_changes(src.food_listings, log)
    assert _sorted(got) == _sorted(want.collect())


def test_whole_listing_versions_are_rare(spark, src, monkeypatch):
    """Eight batches write two whole versions; each batch writes only the listings it changed."""
    for module in (sinks, stream_changes):
        monkeypatch.setattr(module, "MERGED_BATCHES", 4)
    log = src.listing_changes.where("change_id % 5 = 0 OR food_id < 40")
    work = _two_phase(
        spark, log, "change_id",
        lambda land, w: listing_changes_stream(
            sc.read_stream(spark, land, "listing_changes", 1), src.food_listings, w, f"{w}/_checkpoint"
        ),
        parts=9,
    )
    want, _ = apply_changes(src.food_listings, log)
    assert _sorted(listing_table_result(spark, work, src.food_listings).collect()) == _sorted(want.collect())
    table = stream_changes.ListingTable(spark, work, src.food_listings)
    assert table.versions.switched() == ["batch000000000003", "batch000000000007"]
    assert 0 < table.changed.read(7).count() <= log.select("food_id").distinct().count()


def _claim_files(spark, src, files=6):
    """A folder of tables whose claims are in several small files."""
    folder = _fresh()
    src.claims.repartition(files).write.parquet(f"{folder}/claims.parquet")
    src.food_listings.write.parquet(f"{folder}/food_listings.parquet")
    return folder


@pytest.mark.parametrize("name", ["status_counts", "listing_claim_state", "receiver_sessions"])
def test_small_files_share_a_micro_batch(spark, src, name, monkeypatch):
    from foodflow.streaming import jobs

    batches = []
    write = sinks.BatchLog.write
    monkeypatch.setattr(sinks.BatchLog, "write", lambda log, df, bid: (batches.append(bid), write(log, df, bid)))
    assert getattr(jobs, f"stream_{name}")(spark, _claim_files(spark, src)).count() > 0
    assert batches == [0]


def test_claim_counts_keep_no_state_between_batches(spark, src):
    """Memory must not hold every listing: each batch's counts go to the outputs."""
    for start in (sc.listing_claim_state, sc.status_counts):
        work = _fresh()
        query = start(_claims_stream(spark, _claim_files(spark, src, 2) + "/claims.parquet"), f"{work}/out", f"{work}/ck")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []


def test_feed_lines_are_parsed_once_per_batch(spark, src, monkeypatch):
    """What a batch appends and rejects is computed from the written lines, not from the feed again."""
    plans = []
    write = sinks.BatchLog.write
    monkeypatch.setattr(sinks.BatchLog, "write", lambda log, df, bid: (plans.append(df._jdf.queryExecution().toString()), write(log, df, bid)))
    landing, work = _fresh(), _fresh()
    src.table("claim_feed").limit(500).coalesce(1).write.mode("append").parquet(landing)
    feed = sc.read_stream(spark, landing, "claim_feed")
    sc.claim_ingest(feed, src.claims, f"{work}/out", f"{work}/bad", f"{work}/ck").awaitTermination()
    assert len(plans) == 2
    assert not any("try_make_timestamp_ntz" in plan for plan in plans)
