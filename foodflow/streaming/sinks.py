"""Exactly-once outputs for micro-batch jobs.

``foreachBatch`` may run a micro-batch again after a failure, with the same
batch id and the same input (the source offsets are in the checkpoint). A
:class:`BatchLog` writes each batch's output once under its batch id and
skips a batch that already committed, so a restart neither loses nor repeats
output. Readers only see committed batches.

Every so many batches their outputs are merged into one, and so are the merged
ones in turn. A job that has run for a million batches reads a hundred folders.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foodflow.sources.store import committed_attempt, list_names, write_once

#: Batches whose outputs are merged into one, and merged outputs that are merged again.
MERGED_BATCHES = 32


def newest_rows(log: DataFrame, *keys: str) -> DataFrame:
    """The rows that the newest batch of each key wrote."""
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return log.withColumn("_newest", newest).where("batch_id = _newest").drop("_newest")


class BatchLog:
    """Per-micro-batch outputs under ``root/batch=<id>/`` and merged ones under ``root/merged=<first>-<last>/``.

    ``shrink`` turns the rows of several batches into fewer that say the same, with
    the same columns; without it, merging keeps every row.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, shrink: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.shrink = shrink or (lambda log: log)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_once(df, f"{self.root}/batch={batch_id:012d}")
        width = MERGED_BATCHES
        while (batch_id + 1) % width == 0:
            first = batch_id + 1 - width
            merged = self.shrink(self.read(first - 1, batch_id + 1))
            write_once(merged, f"{self.root}/merged={first:012d}-{batch_id:012d}")
            width *= MERGED_BATCHES

    def committed(self, after: int = -1, before: int | None = None) -> list[str]:
        """Folders that hold the committed batches between two ids, oldest first, as few as there are."""
        spans = []
        for name in list_names(self.spark, self.root):
            kind, _, ids = name.partition("=")
            if kind in ("batch", "merged"):
                first, last = int(ids.split("-")[0]), int(ids.split("-")[-1])
                if first > after and (before is None or last < before):
                    spans.append((first, -last, name))
        folders = []
        for first, last, name in sorted(spans):  # the widest of those that begin together comes first
            if first > after and (folder := committed_attempt(self.spark, f"{self.root}/{name}")):
                folders.append(folder)
                after = -last
        return folders

    def read(self, after: int = -1, before: int | None = None) -> DataFrame:
        """All rows with their ``batch_id``, or those of batches between two ids."""
        folders = self.committed(after, before)
        single = [f for f in folders if basename(dirname(f)).startswith("batch=")]
        merged = [f for f in folders if f not in single]
        frames = []
        if single:
            df = self.spark.read.schema(self.schema).parquet(*single)
            bid = F.regexp_extract(F.col("_metadata.file_path"), r"batch=([0-9]+)/attempt=", 1).cast("long")
            frames.append(df.select("*", bid.alias("batch_id")))
        if merged:
            frames.append(self.spark.read.schema(f"{self.schema}, batch_id long").parquet(*merged))
        return reduce(DataFrame.unionByName, frames) if frames else self.spark.createDataFrame([], f"{self.schema}, batch_id long")

    def latest(self, keys: list[str]) -> DataFrame:
        """For an upsert log: the row of each key from its newest batch."""
        return newest_rows(self.read(), *keys).drop("batch_id")
