"""Publishing tables under the shared folder, without ever deleting anything.

A published table lives at ``<location>/attempt=<uuid>/`` and is written by
one Spark job. Spark's file committer moves task output into the folder only
when the whole job commits and then writes ``_SUCCESS``, so a stopped job
leaves an attempt without that marker, which readers ignore.

Locations are derived from the identity of the inputs (file names, sizes and
modification times, listed once per folder without reading data) and the
parameters. Running a job again on the same inputs finds the committed
attempt and reuses it instead of writing a second copy; a rerun after a stop
writes a fresh attempt next to the unfinished one. Nothing here removes or
overwrites files, so a rerun never destroys a table someone may be reading.
"""

from __future__ import annotations

import hashlib
import posixpath
import time
import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from foodflow import __version__
from foodflow.session import fresh_path, work_path


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def input_fingerprint(*frames: DataFrame, extra: str = "") -> str:
    """A short stable id of the files behind some DataFrames (plus parameters).

    Each input file contributes its path, size and modification time, so a
    file rewritten in place gives a new id. The library's version counts too, so
    tables published by an older version are built again.
    """
    h = hashlib.sha256(f"{__version__}\0".encode())
    for df in frames:
        by_dir: dict[str, list[str]] = {}
        for f in sorted(df.inputFiles()):
            by_dir.setdefault(posixpath.dirname(f), []).append(unquote(urlsplit(f).path))
        spark = df.sparkSession
        for d, names in sorted(by_dir.items()):
            fs, jdir = _jvm_fs(spark, unquote(d))
            stats = {s.getPath().toUri().getPath(): (s.getLen(), s.getModificationTime()) for s in fs.listStatus(jdir)}
            for f in names:
                if f not in stats:
                    raise FileNotFoundError(f"{f} is gone from {d}")
                h.update(f"{f}\0{stats[f][0]}\0{stats[f][1]}\0".encode())
        h.update(b"|")
    h.update(extra.encode())
    return h.hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a job finished writing the folder (its _SUCCESS marker exists)."""
    return path_exists(spark, posixpath.join(path, "_SUCCESS"))


def committed_attempt(spark: SparkSession, location: str) -> str | None:
    """The first committed attempt folder under ``location``, if any."""
    fs, jloc = _jvm_fs(spark, location)
    if not fs.exists(jloc):
        return None
    attempts = sorted(str(s.getPath()) for s in fs.listStatus(jloc) if s.isDirectory())
    for a in attempts:
        if posixpath.basename(a).startswith("attempt=") and is_committed(spark, a):
            return a
    return None


def write_once(df: DataFrame, location: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` under ``location`` unless a committed copy is already there.

    Returns the folder holding the committed table.
    """
    spark = df.sparkSession
    done = committed_attempt(spark, location)
    if done is not None:
        return done
    target = posixpath.join(location, f"attempt={uuid.uuid4().hex}")
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return committed_attempt(spark, location) or target


def table_location(spark: SparkSession, name: str, *inputs: DataFrame, params: str = "") -> str:
    return work_path(spark, "tables", name, input_fingerprint(*inputs, extra=params))


def publish(df: DataFrame | Callable[[], DataFrame], name: str, *inputs: DataFrame, params: str = "") -> DataFrame:
    """Write ``df`` as table ``name`` for the given inputs once, and read it back.

    A function is called only when the table isn't there yet, which saves the jobs that planning it may need.
    """
    spark = inputs[0].sparkSession
    location = table_location(spark, name, *inputs, params=params)
    folder = committed_attempt(spark, location) or write_once(df() if callable(df) else df, location)
    return spark.read.parquet(folder)


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder for this run and read it back, so that it is computed once."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_marker(spark: SparkSession, folder: str, name: str, text: str = "") -> None:
    """Create a new small file ``folder/name``: written under a hidden name, then renamed."""
    fs, _ = _jvm_fs(spark, folder)
    jvm = spark.sparkContext._jvm
    final = jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, name))
    tmp = jvm.org.apache.hadoop.fs.Path(posixpath.join(folder, f"_{uuid.uuid4().hex}.tmp"))
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise IOError(f"could not create {final}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jdir = _jvm_fs(spark, folder)
    if not fs.exists(jdir):
        return []
    return sorted(posixpath.basename(str(s.getPath())) for s in fs.listStatus(jdir))


class VersionedTable:
    """A table kept as immutable versions plus an append-only log of switches.

    ``root/v=<id>/attempt=<uuid>/`` holds each version. The current version is
    the one named by the newest entry in ``root/_switches/``; a switch adds an
    entry only after the version committed, so readers see the old or the new
    version, never a mix, and old versions stay readable. Version ids come
    from the inputs, so a rerun after a stop reuses a committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def location(self, version: str) -> str:
        return f"{self.root}/v={version}"

    def switched(self) -> list[str]:
        """Every version that has been the current one, oldest first."""
        entries = [n for n in list_names(self.spark, f"{self.root}/_switches") if not n.startswith(("_", "."))]
        return [n.split("-", 1)[1] for n in entries]

    def current(self) -> str | None:
        return next(reversed(self.switched()), None)

    def folder(self, version: str | None = None) -> str:
        v = version or self.current()
        if v is None:
            raise FileNotFoundError(f"no current version under {self.root}")
        done = committed_attempt(self.spark, self.location(v))
        if done is None:
            raise FileNotFoundError(f"version {v} under {self.root} is not committed")
        return done

    def read(self, version: str | None = None) -> DataFrame:
        return self.spark.read.parquet(self.folder(version))

    def write_version(self, df: DataFrame, version: str) -> str:
        return write_once(df, self.location(version))

    def switch(self, version: str) -> None:
        self.folder(version)
        if self.current() == version:
            return
        write_marker(self.spark, f"{self.root}/_switches", f"{time.time_ns():020d}-{version}")
