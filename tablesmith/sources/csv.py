"""Headered CSV tables: scan, sink and typed reload.

Spark's CSV defaults trim values, escape quotes with a backslash and read a quoted empty field as
null. The options here keep text exactly: quotes are doubled, outer spaces stay, and an empty
string survives a round trip as an empty string while a missing value stays missing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablesmith.sources.tables import require_columns

# Written null is an unquoted empty field; an empty string is written as "".
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# On read, only an unquoted empty field is null: the null token is a control character that does
# not occur in text, so a quoted "" comes back as the empty string.
READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\u0001",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "mode": "FAILFAST",
}

# Tokens that mean "missing" in raw input files.
DEFAULT_NA_VALUES = ("NA", "")


def csv_sink(df: DataFrame, path: str, options: Mapping[str, str] | None = None) -> None:
    """Write a headered CSV folder, replacing any old output at ``path``."""
    opts = dict(WRITE_OPTIONS)
    opts.update(options or {})
    df.write.mode("overwrite").options(**opts).csv(path)


def csv_header(spark: SparkSession, path: str | list[str]) -> list[str]:
    """Column names from the header line of the CSV table at ``path`` (reads one line)."""
    return spark.read.options(header="true", quote='"', escape='"').csv(path).columns


def reload_csv(spark: SparkSession, path: str | list[str], schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read a table written by :func:`csv_sink` back with its declared types.

    Headers must equal the schema's names exactly (case-sensitive, in order); every file's header
    is checked again by Spark while reading.
    """
    header = csv_header(spark, path)
    if header != schema.fieldNames():
        raise ValueError(f"header of {path} does not match the declared columns: {header}")
    opts = dict(READ_OPTIONS)
    opts["enforceSchema"] = "false"
    opts["multiLine"] = "true" if multi_line else "false"
    return spark.read.schema(schema).options(**opts).csv(path)


def csv_scan(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    na_values: Sequence[str] = DEFAULT_NA_VALUES,
    multi_line: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Read raw headered CSV input whose column order is unknown, binding columns by header name.

    Every field is read as text, tokens in ``na_values`` become null, and each declared column is
    cast by name (ANSI casts: bad numbers fail the query). Other columns are ignored; a missing
    declared column fails. ``extra`` columns are computed in the scan, such as the file's name.
    """
    opts = dict(READ_OPTIONS)
    opts["multiLine"] = "true" if multi_line else "false"
    raw = spark.read.options(**opts).csv(path)
    require_columns(raw.columns, schema.fieldNames(), str(path))
    cols = []
    for field in schema.fields:
        c = F.col(f"`{field.name}`")
        nulled = F.when(c.isin(*na_values), F.lit(None)).otherwise(c) if na_values else c
        cols.append(nulled.cast(field.dataType).alias(field.name))
    return raw.select(*cols, *extra)


def csv_files_scan(spark: SparkSession, path: str, schema: StructType, na_values: Sequence[str] = DEFAULT_NA_VALUES) -> DataFrame:
    """Read headered CSV files that each have their own column order, line breaks in quotes included.

    Files with the same header are scanned together. Adds ``_file`` and ``_line``, which counts up by one
    from row to row of a file; write the result before using ``_line`` twice, as another scan may start
    it elsewhere.
    """
    file, number = F.col("_metadata.file_path"), F.monotonically_increasing_id()
    lines = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0).select(file.alias("file"), "value", number.alias("n"))
    headers = lines.groupBy("file").agg(F.min_by("value", "n").alias("header")).groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    scans = [csv_scan(spark, [unquote(f) for f in r["files"]], schema, na_values, True, [file.alias("_file"), number.alias("_line")])
             for r in headers.collect()]
    if not scans:
        raise ValueError(f"no CSV header found in {path}")
    return reduce(DataFrame.unionByName, scans)
