"""Primary-key checks: every row has a key and no key is held by two rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """(key, rows, problem) for a null key or a key held by more than one row.

    One aggregation with map-side combine, so a key repeated on a large share
    of rows is counted where it sits before the shuffle.
    """
    g = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    problem = F.when(F.col(key).isNull(), F.lit("null_key")).otherwise(F.lit("duplicate_key"))
    return g.where(F.col(key).isNull() | (F.col("rows") > 1)).select(key, "rows", problem.alias("problem"))
