"""Table browsing: column kinds, profiles, value lists and typed filters.

A profile needs, per column, counts, nulls, distinct values and a range. All
columns of a table are profiled together: one global aggregate (no shuffle
beyond a single partial-result merge) for counts and ranges, and one
(column, value) aggregation for exact distinct counts, which combines map-side
so a value held by a large share of rows is counted in place. Integer columns
whose values lie close together in each task's rows, as growing keys do, are
counted by bitmaps instead, so their values are not shuffled.

Filters are plain column predicates, so Spark pushes them into the Parquet
scan; a date range on a timestamp column is written as a half-open timestamp
range for the same reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foodflow.functions.columns import ntz_micros

NUMERIC = "numeric"
DATE = "date"
CATEGORICAL = "categorical"

#: About what a bitmap of neighbouring values and a single value (with its column and count) take in a shuffle.
BITMAP_BYTES, VALUE_BYTES = 4096, 16


def column_kind(field: T.StructField) -> str:
    """numeric for integer columns, date for DATE and timestamp columns, else categorical."""
    t = field.dataType
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return NUMERIC
    if isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return DATE
    return CATEGORICAL


def _as_text(c: Column, kind: str) -> Column:
    if kind == DATE:
        return F.date_format(F.to_date(c), "yyyy-MM-dd")
    return c.cast("string")


def column_ranges(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: kind, rows, nulls, and min/max as text for numeric and date columns.

    One aggregate over the table for all columns at once.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        kind = column_kind(f)
        aggs.append(F.count(F.col(f.name)).alias(f"__nn{i}"))
        if kind != CATEGORICAL:
            aggs.append(F.min(F.col(f.name)).alias(f"__min{i}"))
            aggs.append(F.max(F.col(f.name)).alias(f"__max{i}"))
    one = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        kind = column_kind(f)
        if kind == CATEGORICAL:
            lo = hi = F.lit(None).cast("string")
        else:
            lo = _as_text(F.col(f"__min{i}"), kind)
            hi = _as_text(F.col(f"__max{i}"), kind)
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(kind).alias("kind"),
                (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
                lo.alias("min_value"),
                hi.alias("max_value"),
            )
        )
    return one.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        "e.kind",
        F.col("rows").cast("bigint").alias("rows"),
        F.col("e.nulls").cast("bigint").alias("nulls"),
        "e.min_value",
        "e.max_value",
    )


def value_counts(df: DataFrame, table_name: str, columns: Iterable[str] | None = None) -> DataFrame:
    """(table_name, column_name, value, n) for every value, null included, of the columns.

    Values are compared as text, so the columns are cast to STRING before the
    unpivot (a no-op for text columns).
    """
    cols = list(columns) if columns is not None else df.columns
    if not cols:
        schema = "table_name string, column_name string, value string, n bigint"
        return df.sparkSession.createDataFrame([], schema)
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "n"
    )


def compact_columns(df: DataFrame) -> list[str]:
    """Integer columns that take fewer bytes to shuffle as bitmaps than as single values.

    Every task makes a bitmap for each bucket of values it meets; how many that
    are, and how many values they stand for, is estimated in one pass over these columns.
    """
    columns = [f.name for f in df.schema.fields if column_kind(f) == NUMERIC]
    if not columns:
        return []
    met = lambda c, x: F.approx_count_distinct(F.when(F.col(c).isNotNull(), F.struct("__task", x)))
    sizes = df.select(F.spark_partition_id().alias("__task"), *columns).agg(*[F.struct(met(c, F.bitmap_bucket_number(c)) * BITMAP_BYTES, met(c, F.col(c)) * VALUE_BYTES) for c in columns]).first()
    return [c for c, (as_bitmaps, as_values) in zip(columns, sizes) if as_bitmaps <= as_values]


def bitmap_distincts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, n_distinct) of integer columns, exactly; only bitmaps are shuffled, each for 32,768 neighbouring values."""
    long = df.select(*[F.col(c).cast("bigint").alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
    buckets = long.where(F.col("value").isNotNull()).groupBy("column_name", F.bitmap_bucket_number("value").alias("bucket"))
    bits = buckets.agg(F.bitmap_construct_agg(F.bitmap_bit_position("value")).alias("bits"))
    return bits.groupBy("column_name").agg(F.sum(F.bitmap_count("bits")).alias("n_distinct"))


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Kind, rows, nulls, distinct count, range and constant/empty flags per column."""
    ranges = column_ranges(df, table_name)
    compact = compact_columns(df)
    distinct = (
        value_counts(df, table_name, [c for c in df.columns if c not in compact])
        .where(F.col("value").isNotNull())
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    if compact:
        distinct = distinct.unionByName(bitmap_distincts(df, compact))
    j = ranges.join(distinct, "column_name", "left")
    n_distinct = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint")
    all_null = F.col("nulls") == F.col("rows")
    constant = F.when(all_null, F.lit(False)).otherwise(
        F.when(F.col("kind") == CATEGORICAL, n_distinct == 1).otherwise(F.col("min_value") == F.col("max_value"))
    )
    return j.select(
        "table_name",
        "column_name",
        "kind",
        "rows",
        "nulls",
        n_distinct.alias("n_distinct"),
        "min_value",
        "max_value",
        constant.alias("constant"),
        all_null.alias("all_null"),
    )


def _sketch_input(c: Column, t: T.DataType) -> Column:
    """A value the HLL sketch accepts (int, long or string) that keeps distinct values distinct."""
    if isinstance(t, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c
    if isinstance(t, T.StringType):
        return F.concat(F.lit("="), c)  # the sketch passes over empty text
    if isinstance(t, T.DateType):
        return F.unix_date(c)
    if isinstance(t, T.TimestampNTZType):
        return ntz_micros(c)
    if isinstance(t, T.TimestampType):
        return F.unix_micros(c)
    return c.cast("string")


def approx_distincts(df: DataFrame, table_name: str, lg_config_k: int = 12) -> DataFrame:
    """Exact null counts and HyperLogLog distinct estimates for every column, in one pass.

    Uses mergeable HLL sketches with 2^lg_config_k buckets (relative standard
    error about 1.04 / sqrt(2^lg_config_k), 1.6% at the default); the
    per-partition sketches merge in a single small final step.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count(F.col(f.name)).alias(f"__nn{i}"))
        sketch = F.hll_sketch_agg(_sketch_input(F.col(f.name), f.dataType), lg_config_k)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"__ad{i}"))
    one = df.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("__rows") - F.col(f"__nn{i}")).alias("nulls"),
            F.coalesce(F.col(f"__ad{i}"), F.lit(0)).alias("approx_distinct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table_name).alias("table_name"),
        "e.column_name",
        F.col("e.nulls").cast("bigint").alias("nulls"),
        F.col("e.approx_distinct").cast("bigint").alias("approx_distinct"),
    )


# ------------------------------------------------------------------- filters


@dataclass(frozen=True)
class Range:
    """Closed numeric range lo <= column <= hi; null never matches."""

    column: str
    lo: int | float
    hi: int | float

    def predicate(self) -> Column:
        return F.col(self.column).between(F.lit(self.lo), F.lit(self.hi))


def _to_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


@dataclass(frozen=True)
class DateRange:
    """Closed range of calendar days; a timestamp matches on any time of those days."""

    column: str
    start: dt.date | str
    end: dt.date | str

    def predicate(self, data_type: T.DataType | None = None) -> Column:
        d0, d1 = _to_date(self.start), _to_date(self.end)
        c = F.col(self.column)
        if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
            lo = dt.datetime.combine(d0, dt.time())
            hi = dt.datetime.combine(d1 + dt.timedelta(days=1), dt.time())
            cast = "timestamp_ntz" if isinstance(data_type, T.TimestampNTZType) else "timestamp"
            return (c >= F.lit(lo).cast(cast)) & (c < F.lit(hi).cast(cast))
        return c.between(F.lit(d0), F.lit(d1))


@dataclass(frozen=True)
class In:
    """Value-set filter; ``None`` among the values selects null."""

    column: str
    values: tuple

    def predicate(self) -> Column:
        non_null = [v for v in self.values if v is not None]
        c = F.col(self.column)
        pred = c.isin(*non_null) if non_null else F.lit(False)
        if any(v is None for v in self.values):
            pred = pred | c.isNull()
        # A null comparison drops the row in a filter, so no coalesce is
        # needed, and the plain predicate can be pushed into the scan.
        return pred


def filter_table(df: DataFrame, filters: Iterable) -> DataFrame:
    """Keep rows meeting every filter (AND); order does not matter."""
    out = df
    types = {f.name: f.dataType for f in df.schema.fields}
    for flt in filters:
        if isinstance(flt, DateRange):
            out = out.where(flt.predicate(types.get(flt.column)))
        else:
            out = out.where(flt.predicate())
    return out
