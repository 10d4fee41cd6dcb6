"""Apply a caller's Python function to each row or to each value of a column.

Built-in expressions are always preferred; these wrappers exist for logic a caller only has in
Python. Values cross in Arrow batches and reach the function as they are: large integers, arrays and
nulls included.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def apply_rows(
    df: DataFrame,
    fn: Callable[..., Any],
    return_type: DataType | str,
    columns: Sequence[str] | None = None,
    **kwargs: Any,
) -> Column:
    """Column of ``fn(row, **kwargs)`` for each row, where ``row`` maps column names to values."""
    cols = list(columns) if columns else list(df.columns)

    udf = F.udf(lambda row: fn(dict(zip(cols, row, strict=True)), **kwargs), return_type, useArrow=True)
    return udf(F.struct(*[F.col(f"`{c}`") for c in cols]))


def apply_values(column: str | Column, fn: Callable[[Any], Any], return_type: DataType | str) -> Column:
    """Column of ``fn(value)`` for each value of ``column`` (nulls are passed as None)."""
    udf = F.udf(lambda value: fn(value), return_type, useArrow=True)
    return udf(F.col(column) if isinstance(column, str) else column)
