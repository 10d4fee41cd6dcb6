"""Reproducible random draws.

A draw is a pure function of (seed, salt, key): the first 60 bits of the MD5 of ``seed|salt|key``
as a non-negative bigint. Spark may recompute a column for every output and on every task retry,
so draws must not depend on partitioning or execution order the way ``rand(seed)`` does. Using
MD5 also lets plain SQL engines reproduce every draw for testing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def draw(key: Column | str, salt: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform non-negative 60-bit integer for the row ``key`` (which must be unique and non-null).

    ``salt`` names the generated column, so different columns draw independently; it may also be
    a string column when one pass draws for several columns at once.
    """
    k = F.col(key) if isinstance(key, str) else key
    s = salt if isinstance(salt, Column) else F.lit(salt)
    digest = F.md5(F.concat_ws("|", F.lit(str(seed)), s, k.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def draw_below(key: Column | str, salt: str, bound: int | Column, seed: int = DEFAULT_SEED) -> Column:
    """Uniform integer in ``[0, bound)``; the 60-bit source makes the modulo bias negligible."""
    b = bound if isinstance(bound, Column) else F.lit(int(bound))
    return F.pmod(draw(key, salt, seed), b.cast("long"))


def random_choice(key: Column | str, salt: str, choices: Sequence[str], seed: int = DEFAULT_SEED) -> Column:
    """One of ``choices`` uniformly, with replacement across rows."""
    if not choices:
        raise ValueError("random_choice needs at least one choice")
    idx = draw_below(key, salt, len(choices), seed) + 1
    return F.element_at(F.array(*[F.lit(c) for c in choices]), idx.cast("int"))


def random_date(
    key: Column | str,
    salt: str,
    start: str,
    end: str,
    inclusive: bool,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Uniform date in ``[start, end]`` when inclusive, else in ``[start, end)``. Empty ranges fail."""
    import datetime as _dt

    s = _dt.date.fromisoformat(start)
    e = _dt.date.fromisoformat(end)
    span = (e - s).days + (1 if inclusive else 0)
    if span <= 0:
        raise ValueError(f"empty date range {start}..{end} (inclusive={inclusive})")
    return F.date_add(F.lit(s), draw_below(key, salt, span, seed).cast("int"))
