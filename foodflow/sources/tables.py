"""Scans of the loaded tables, feeds and change log.

Tables sit in one folder as ``<name>.parquet``. Every scan uses the fixed
schema, so Parquet only decodes the columns a plan asks for and filters reach
the scan as pushed predicates.
"""

from __future__ import annotations

import functools
import posixpath

from pyspark.sql import DataFrame, SparkSession

from foodflow import schemas

ALL_SOURCES = {
    **schemas.TABLES,
    **schemas.COMPANIONS,
    **{feed: schemas.feed_schema(feed) for feed in schemas.FEEDS},
    "listing_changes": schemas.LISTING_CHANGES,
}


def table_path(folder: str, name: str) -> str:
    return posixpath.join(folder.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table, feed or the change log by name with its fixed schema."""
    if name not in ALL_SOURCES:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(ALL_SOURCES)}")
    schema = ALL_SOURCES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


class Source:
    """Where a job finds its inputs: a folder of Parquet tables, or given frames.

    Frames passed explicitly win over the folder, so tests and callers can feed
    any DataFrame (for example a newer table version) under a table's name.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, frames: dict | None = None):
        self.spark = spark
        self.folder = folder
        self.frames = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            return self.frames[name]
        if self.folder is None:
            raise KeyError(f"no frame or folder for table {name!r}")
        df = read_table(self.spark, self.folder, name)
        self.frames[name] = df
        return df

    def with_frames(self, **frames: DataFrame) -> "Source":
        return Source(self.spark, self.folder, {**self.frames, **frames})

    def with_filter(self, name: str, condition) -> "Source":
        """The same source with table ``name`` narrowed by ``condition``.

        A published summary is kept: jobs filter it themselves, so both paths
        give the same rows.
        """
        return self.with_frames(**{name: self.table(name).where(condition)})

    @property
    def providers(self) -> DataFrame:
        return self.table("providers")

    @property
    def receivers(self) -> DataFrame:
        return self.table("receivers")

    @property
    def food_listings(self) -> DataFrame:
        return self.table("food_listings")

    @property
    def claims(self) -> DataFrame:
        return self.table("claims")

    @property
    def listing_changes(self) -> DataFrame:
        return self.table("listing_changes")

    def loaded_tables(self) -> list[tuple[str, DataFrame]]:
        return [(name, self.table(name)) for name in schemas.TABLES]


def job(fn):
    """Let a job taking a :class:`Source` also be called as ``fn(spark, folder, ...)``."""

    @functools.wraps(fn)
    def wrapper(*args, **kwargs):
        if args and isinstance(args[0], SparkSession):
            spark, folder, *rest = args
            return fn(Source(spark, folder), *rest, **kwargs)
        return fn(*args, **kwargs)

    return wrapper
