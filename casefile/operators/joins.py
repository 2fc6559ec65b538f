"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (for example a
    test group with a null fold). Output keeps the left key columns."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


# Largest table broadcast by ``broadcast_if_small``.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, bytes_per_row: int,
                       limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``df`` marked for broadcast when its row count (one small job) times
    ``bytes_per_row`` fits under ``limit``; otherwise unchanged, so the join
    is planned as a shuffle join (with adaptive skew handling)."""
    if df.count() * bytes_per_row <= limit:
        return F.broadcast(df)
    return df
