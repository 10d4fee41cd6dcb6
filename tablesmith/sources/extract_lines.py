"""Parse raw CSV extract files stored one physical line per row.

Line 1 of each file is its header; fields of the other non-blank lines bind to columns by header
name. Fields split on commas outside double quotes; a quoted field loses its quotes and doubled
quotes become one. Parsing is all native expressions (regex split and higher-order functions), so
each line is parsed where it lies, and the per-file header table is the only thing joined in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from tablesmith.operators.joins import join_lookup
from tablesmith.session import materialize

# One field after a comma: plain text and quoted parts (with doubled quotes inside) in any order; an
# unclosed quote runs to the end of the line. The line gets a leading comma so every match consumes one.
# Nothing is matched twice, so fields of any length parse in linear time.
FIELD_PATTERN = r',((?:[^",]++|"[^"]*+(?:""[^"]*+)*+(?:"|$))*+)'
QUOTED_PART = r'"([^"]*+(?:""[^"]*+)*+)(?:"|$)'
DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Tokens that mean "missing" in an extract field.
NA_TOKENS = ("NA", "")


def split_fields(line: Column) -> Column:
    """The line's fields, with the quotes of quoted parts removed and doubled quotes made single."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)

    return F.transform(raw, lambda f: F.replace(F.regexp_replace(f, QUOTED_PART, "$1"), F.lit('""'), F.lit('"')))


def parse_extract_lines(
    lines: DataFrame,
    fields: Sequence[tuple[str, DataType]],
    na_tokens: Sequence[str] = NA_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``lines`` (file_name, line_no, line) into typed rows and quarantined lines.

    Returns ``(parsed, quarantine)``: parsed has file_name, line_no and the declared columns;
    quarantine has file_name, line_no, line and a reason (missing_column, wrong_field_count or
    bad_number). Blank lines are dropped without quarantine; header lines are not data.
    """
    headers = lines.where(F.col("line_no") == 1).select("file_name", split_fields(F.col("line")).alias("_header"))
    data = lines.where((F.col("line_no") > 1) & F.col("line").rlike(r"\S"))
    data = join_lookup(data, headers, "file_name", "left")
    data = data.withColumn("_fields", split_fields(F.col("line")))

    # First project each declared column's raw text, then type and check it in a second projection;
    # one projection holding every lookup, cast and check would exceed the code generator's limits.
    raw_cols: list[Column] = []
    for i, (name, _) in enumerate(fields):
        idx = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        raw = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx))
        raw_cols.append(F.when(raw.isin(*na_tokens), F.lit(None).cast("string")).otherwise(raw).alias(f"_raw{i}"))
        raw_cols.append(F.coalesce(idx == 0, F.lit(True)).alias(f"_missing{i}"))
    data = data.select("file_name", "line_no", "line", F.size("_fields").alias("_n_fields"),
                       F.size("_header").alias("_n_header"), *raw_cols)

    typed: list[Column] = []
    bad_number = F.lit(False)
    missing_column = F.lit(False)
    for i, (name, dtype) in enumerate(fields):
        value = F.col(f"_raw{i}")
        missing_column = missing_column | F.col(f"_missing{i}")
        if isinstance(dtype, StringType):
            typed.append(value.alias(name))
            continue
        cast = value.try_cast(dtype)
        if isinstance(dtype, LongType):
            cast = F.when(value.rlike(r"^\s*[+-]?[0-9]+\s*$"), cast)
        elif isinstance(dtype, DoubleType):
            cast = F.when(value.rlike(DECIMAL_NUMBER), cast)
        bad_number = bad_number | (value.isNotNull() & cast.isNull())
        typed.append(cast.alias(name))

    wrong_count = F.col("_n_fields") != F.col("_n_header")
    reason = (
        F.when(missing_column, F.lit("missing_column"))
        .when(wrong_count, F.lit("wrong_field_count"))
        .when(bad_number, F.lit("bad_number"))
    )
    # Both outputs come from one computed copy; filtering the lazy projection would let the optimizer
    # inline the parse into each filter and output again.
    checked = materialize(data.select("file_name", "line_no", "line", *typed, reason.alias("_reason")))
    parsed = checked.where(F.col("_reason").isNull()).drop("line", "_reason")
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason"))
    return parsed, quarantine
