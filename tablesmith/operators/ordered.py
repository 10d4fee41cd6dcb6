"""Ordered scans per key (previous value, last value so far) that do not funnel a key into one task.

A window ``partitionBy(User_ID).orderBy(ts)`` puts a customer's whole history in one task; one
shared household account holding a large share of all events would then dominate the job. Here the
scan runs in two levels: inside ``(key, time bucket)`` windows, plus a carry from earlier buckets
computed on a per-(key, bucket) summary whose size is bounded by the time span, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import epoch_micros, micros_between

DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: str | Column, seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(epoch_micros(t) / F.lit(seconds * 1_000_000)).cast("long")


def running_maxima(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    values: Sequence[tuple[str, Column, bool]],
) -> DataFrame:
    """Several running maxima in one pass: for each ``(name, value, inclusive)`` add ``name`` = max of
    ``value`` over the key's rows up to this one in ``order`` (the row itself only if inclusive).

    ``bucket`` must never decrease along ``order`` inside a key. All maxima share one window sort
    per (key, bucket), one per-bucket summary and one join of the carries from earlier buckets.
    ``value`` may be a struct, so "the latest record so far" is a running max of
    ``struct(order..., payload...)``. Rows whose ``value`` is null contribute nothing.
    """
    base = Window.partitionBy(*keys, bucket).orderBy(*order)
    out = df
    for i, (_, value, inclusive) in enumerate(values):
        frame = base.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        out = out.withColumn(f"_in{i}", F.max(value).over(frame))
    per_bucket = df.groupBy(*keys, bucket).agg(*[F.max(v).alias(f"_bm{i}") for i, (_, v, _) in enumerate(values)])
    w_b = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, bucket, *[F.max(f"_bm{i}").over(w_b).alias(f"_cy{i}") for i in range(len(values))])
    out = out.join(carry, [*keys, bucket], "left")
    for i, (name, _, _) in enumerate(values):
        out = out.withColumn(name, F.greatest(F.col(f"_in{i}"), F.col(f"_cy{i}"))).drop(f"_in{i}", f"_cy{i}")
    return out


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """``name`` = max of ``value`` over the key's rows up to this one in ``order`` (see
    :func:`running_maxima`). With ``inclusive=False`` the row itself is left out, which turns a
    running max of the order column into "the previous value"."""
    return running_maxima(df, keys, bucket, order, [(name, value, inclusive)])


def sessionize(
    df: DataFrame,
    key: str,
    ts: str,
    tiebreak: str,
    gap_seconds: int,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``session_start``: rows of a key, in (ts, tiebreak) order, stay in one session while each
    is at most ``gap_seconds`` after the previous one. Two running maxima: the previous timestamp,
    then the latest session start so far."""
    b = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    order = [F.col(ts), F.col(tiebreak)]
    b = running_max(b, [key], "_bucket", order, F.col(ts), "_prev_ts", inclusive=False)
    gap = micros_between(F.col("_prev_ts"), F.col(ts))
    starts = F.when(F.col("_prev_ts").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col(ts))
    b = b.withColumn("_start_here", starts)
    b = running_max(b, [key], "_bucket", order, F.col("_start_here"), "session_start", inclusive=True)
    return b.drop("_bucket", "_prev_ts", "_start_here")
