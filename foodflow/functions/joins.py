"""Joins whose small side is broadcast only after its size has been checked.

Checking keys of a small batch (a feed delivery, a change log) against a
large table should not shuffle the large table. The small side is counted
first (an action over the small input only) and broadcast when it has at
most ``max_rows`` rows; above that the join falls back to an ordinary
shuffle join. Inputs are immutable files, so the counted side and the
broadcast side are the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a key-only side that may be broadcast. They pass through the driver, for each micro-batch of a stream anew.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

# Rows of a side with all columns of a listing that may be broadcast.
MAX_WIDE_BROADCAST_ROWS = 1_000_000


def checked_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """Say whether ``df`` has at most ``max_rows`` rows and so may be broadcast."""
    return df, df.count() <= max_rows


def _checked_keys(keys: DataFrame, key: str, max_rows: int) -> tuple[DataFrame, Column]:
    """The distinct non-null keys, broadcast if they are few, and a filter to their range.

    The filter reaches the scan of the large table. Keys mostly grow with time, so
    the keys of new rows skip nearly all older files.
    """
    keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
    count, low, high = keys.agg(F.count("*"), F.min(key), F.max(key)).first()
    return F.broadcast(keys) if count <= max_rows else keys, F.col(key).between(F.lit(low), F.lit(high))


def keys_present(big: DataFrame, keys: DataFrame, key: str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """The distinct non-null ``key`` values of ``keys`` that also occur in ``big``.

    When ``keys`` is small it is broadcast into a scan of ``big``'s key column,
    so ``big`` is read but never shuffled.
    """
    right, in_range = _checked_keys(keys, key, max_rows)
    return big.select(key).where(in_range).join(right, key, "left_semi").distinct()


def semi_join_checked(big: DataFrame, keys: DataFrame, key: str, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``big`` whose ``key`` is in ``keys``; broadcasts ``keys`` when small enough."""
    right, in_range = _checked_keys(keys, key, max_rows)
    return big.where(in_range).join(right, key, "left_semi")


def hot_keys(big: DataFrame, key: str, share: float = 0.01) -> list:
    """Keys of ``big`` held by more than ``share`` of its rows (at most 1/share of them).

    One aggregation over the key column with map-side combine; only the hot
    keys themselves, a list bounded by 1/share, come back to the driver.
    """
    counts = big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = big.agg(F.count(F.lit(1))).scalar()
    rows = counts.where(F.col("n") > total * F.lit(share)).select(key).collect()
    return [r[0] for r in rows]


def skew_split_join(
    big: DataFrame, dim: DataFrame, key: str, how: str = "inner", share: float = 0.01, hot: list | None = None
) -> DataFrame:
    """Join a large table to a keyed dimension, splitting off keys that hold a large share of rows.

    Rows of ``big`` whose key is hot join a broadcast of just those keys'
    dimension rows (at most 1/share keys, so the broadcast is bounded); all
    other rows take the ordinary shuffle join. A key holding a third of all
    rows is therefore joined in place by every task that reads it, instead of
    landing in one shuffle partition. ``how`` is 'inner' or 'left' with
    ``big`` on the left. ``hot`` names the keys when they are known already, as
    from the table that ``big`` was joined from.
    """
    hot = hot_keys(big, key, share) if hot is None else hot
    if not hot:
        return big.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = big.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold_part = big.where(F.col(key).isNull() | ~is_hot).join(dim.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
