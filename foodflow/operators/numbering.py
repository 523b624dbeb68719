"""Numbering the rows of large groups without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered_within(rows: DataFrame, group: str, key: str, falling: Column, blocks: int = 64) -> DataFrame:
    """The rows with ``number``, from 0 within each ``group``, where larger values of ``falling`` come first.

    ``group`` and ``falling`` are never null. Rows with equal values are dealt into ``blocks`` by their key. Each
    block numbers its own rows and goes on where the one before it ends, which takes only the blocks' sizes.
    """
    rows = rows.withColumn("__falling", falling).withColumn("__block", F.pmod(F.xxhash64(key), F.lit(blocks)))
    cell = [group, "__falling", "__block"]
    earlier = Window.partitionBy(group).orderBy(F.desc("__falling"), "__block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*cell).agg(F.count("*").alias("__rows"))
    sizes = sizes.select(*cell, F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    sizes = sizes.repartition(*cell)  # or the join would deal the rows by group, as the window does the sizes
    own = F.row_number().over(Window.partitionBy(*cell).orderBy(key))
    return rows.join(sizes, cell).withColumn("number", F.col("__before") + own - 1).drop("__falling", "__block", "__before")
