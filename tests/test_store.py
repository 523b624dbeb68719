"""Publishing: written once per input, partial attempts ignored, versions switch cleanly."""

import os
import tempfile

from foodflow.session import shuffle_partitions_for
from foodflow.sources.store import VersionedTable, committed_attempt, write_once
from foodflow.streaming import sinks
from foodflow.streaming.sinks import BatchLog


def test_write_once_reuses_the_committed_copy(spark):
    root = tempfile.mkdtemp(prefix="foodflow-store-")
    df = spark.range(10)
    first = write_once(df, f"{root}/t")
    second = write_once(spark.range(99), f"{root}/t")
    assert first == second
    assert spark.read.parquet(second).count() == 10


def test_unfinished_attempt_is_ignored_and_kept(spark):
    root = tempfile.mkdtemp(prefix="foodflow-store-")
    partial = f"{root}/t/attempt=0000-stopped"
    os.makedirs(partial)
    with open(f"{partial}/part-0.parquet", "w") as f:
        f.write("not parquet: a made-up leftover of a stopped job")
    assert committed_attempt(spark, f"{root}/t") is None
    folder = write_once(spark.range(3), f"{root}/t")
    assert folder != partial and os.path.exists(partial)
    assert spark.read.parquet(folder).count() == 3


def test_versions_switch_and_old_versions_stay(spark):
    root = tempfile.mkdtemp(prefix="foodflow-store-")
    v = VersionedTable(spark, root)
    assert v.current() is None
    v.write_version(spark.range(1), "a")
    v.switch("a")
    v.write_version(spark.range(2), "b")
    assert v.current() == "a"
    v.switch("b")
    v.switch("b")
    assert v.current() == "b"
    assert v.read().count() == 2 and v.read("a").count() == 1


def test_batch_log_latest_per_key(spark):
    root = tempfile.mkdtemp(prefix="foodflow-store-")
    log = BatchLog(spark, root, "k string, n bigint")
    log.write(spark.createDataFrame([("a", 1), (None, 5)], "k string, n bigint"), 0)
    log.write(spark.createDataFrame([("a", 3)], "k string, n bigint"), 1)
    log.write(spark.createDataFrame([("a", 99)], "k string, n bigint"), 1)
    got = sorted((r.k or "", r.n) for r in log.latest(["k"]).collect())
    assert got == [("", 5), ("a", 3)]


def test_merged_batches_read_the_same(spark, monkeypatch):
    """After 20 batches, merged by threes, few folders are read; a repeated batch changes nothing."""
    monkeypatch.setattr(sinks, "MERGED_BATCHES", 3)
    root = tempfile.mkdtemp(prefix="foodflow-store-")
    log = BatchLog(spark, root, "k string, n bigint", shrink=lambda rows: sinks.newest_rows(rows, "k"))
    for b in [*range(20), 17]:
        log.write(spark.createDataFrame([(f"k{b % 4}", b), (None, b)], "k string, n bigint").coalesce(1), b)
    spans = [f.split("/")[-2].split("=")[1].split("-") for f in log.committed()]
    assert [(int(x[0]), int(x[-1])) for x in spans] == [(0, 8), (9, 17), (18, 18), (19, 19)]
    assert sorted((r.k or "", r.n) for r in log.latest(["k"]).collect()) == [("", 19), ("k0", 16), ("k1", 17), ("k2", 18), ("k3", 19)]
    assert sorted(r.n for r in log.read(17).collect()) == [18, 18, 19, 19]
    assert {r.batch_id for r in log.read(before=2).collect()} == {0, 1}


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions_for(10) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600
