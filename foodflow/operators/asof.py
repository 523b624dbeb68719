"""Join rows to what held at their time.

Neither side is paired with the other: rows and marks are put in one order, and
each row takes the last mark before it. To keep a hot key out of a single task, the
order is kept within an hour of a key only. What held at the start of each hour comes
from a summary with one row for each key and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foodflow.functions.columns import ntz_micros

HOUR_MICROS = 3_600_000_000
BEGINNING = -(1 << 62)


def as_of_join(rows: DataFrame, marks: DataFrame, key: str, at: str, since: str, columns: list[str]) -> DataFrame:
    """Add to each row the ``columns`` of the last mark of its ``key`` with ``since`` at or before ``at``.

    Both times are TIMESTAMP_NTZ. A mark with null ``since`` holds from the beginning. A key has
    one mark at most for each time. Rows without a mark, key or time get nulls; all rows are kept.
    """
    time = F.coalesce(ntz_micros(F.col(since)), F.lit(BEGINNING))
    marks = marks.select(key, time.alias("time"), F.struct(*columns).alias("held"))
    rows = rows.select(key, ntz_micros(F.col(at)).alias("time"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    marks, rows = (df.withColumn("hour", F.floor(F.col("time") / HOUR_MICROS)) for df in (marks, rows))

    hours = marks.groupBy(key, "hour").agg(F.max_by("held", "time").alias("last"))
    hours = hours.unionByName(rows.select(key, "hour").distinct(), allowMissingColumns=True).groupBy(key, "hour").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy(key).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(F.col(key).alias("of"), F.col("hour").alias("in"), F.last("last", ignorenulls=True).over(earlier).alias("before"))

    in_order = Window.partitionBy(key, "hour").orderBy("time", F.col("row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = rows.unionByName(marks, allowMissingColumns=True).withColumn("held", F.last("held", ignorenulls=True).over(in_order))
    found = both.where("row IS NOT NULL").join(hours, (F.col(key) == F.col("of")) & (F.col("hour") == F.col("in")), "left")
    held = F.when(F.col("time").isNotNull() & F.col(key).isNotNull(), F.coalesce("held", "before"))
    return found.select("row.*", *[held[c].alias(c) for c in columns])
