"""Joins whose small side is broadcast only behind a size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we are willing to ship to every executor for a lookup side.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(small: DataFrame, row_bound: int | None, limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``row_bound`` (a bound known without scanning) is within ``limit``.

    Callers pass a bound that follows from the plan, such as the number of input files, shuffle
    partitions or 2**bits buckets. Without a bound the side is left to the optimizer (and AQE),
    which falls back to a shuffle join when it is large.
    """
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(small)
    return small


def join_lookup(big: DataFrame, lookup: DataFrame, on, how: str = "left", limit: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only after checking that its row count is within ``limit``.

    The count is one cheap action over the lookup side; beyond the limit a shuffle join is used.
    """
    n = lookup.count()
    return big.join(broadcast_if_bounded(lookup, n, limit), on, how)
