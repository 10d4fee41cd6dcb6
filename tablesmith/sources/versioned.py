"""Keyed tables that change in committed versions.

A change writes only the rows it brings, as a new part beside the old ones. A small file then lists the
parts that make up the table from now on; putting that file in place is the single step that publishes
the change. Readers see the table before it or after it, never between, and a job that stops at any
earlier point leaves the table as it was.

For a key that several parts hold, the newest part counts. Parts are merged when a newer one has grown to
a fair share of the older one, so a table has few parts and a row is rewritten a few times in all, however
many small changes come. Nothing is deleted: every version stays readable, and :func:`unused_parts`
names what only old versions need. A table takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# An older part is merged with newer ones once it is at most this many times their size.
MERGE_BELOW = 3
# Rows are sorted by a hash of their first key, so that a reader of few keys skips most row groups.
_HASH_RANGE = 4096
_MARKS = "_live boolean, _hash int"


def _files(spark: SparkSession, path: str):
    """The file system that holds ``path``, and its constructor of paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of all committed versions, oldest first."""
    files, make = _files(spark, path)
    folder = make(f"{path}/versions")
    names = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(n) for n in names if n.isdigit())


def manifest(spark: SparkSession, path: str, version: int) -> dict:
    """What a version consists of: ``parts``, ``keys`` and the ``note`` given when it was committed."""
    return json.loads(spark.read.text(f"{path}/versions/{version:010}", wholetext=True).first()[0])


def _publish(spark: SparkSession, path: str, version: int, content: dict) -> None:
    files, make = _files(spark, path)
    draft, final = make(f"{path}/drafts/{uuid.uuid4().hex}"), make(f"{path}/versions/{version:010}")
    out = files.create(draft)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    files.mkdirs(final.getParent())
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"another writer has committed version {version} of {path}")


def _hash(key: str):
    return F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)).cast("int")


def _resolve(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str], parts: list[dict], hashes: list[int] | None = None) -> DataFrame:
    """Rows of ``parts`` whose keys no newer one of them holds, deletion marks included."""
    stored = StructType([*schema.fields, *StructType.fromDDL(_MARKS).fields])
    rows = spark.read.schema(stored).parquet(*[f"{path}/parts/{p['name']}" for p in parts])
    if hashes is not None:
        rows = rows.where(F.col("_hash").isin(hashes))
    if len(parts) == 1:
        return rows
    rows = rows.withColumn("_part", F.regexp_extract("_metadata.file_path", r"/parts/(\d+)-[^/]*/[^/]*$", 1).cast("long"))
    oldest = int(parts[0]["name"].split("-")[0])
    newest = rows.where(F.col("_part") > oldest).groupBy(*[F.col(k).alias(f"_r_{k}") for k in keys]).agg(F.max("_part").alias("_newest"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    current = rows.join(newest, same, "left").where(F.col("_newest").isNull() | (F.col("_part") == F.col("_newest")))
    return current.select(*stored.fieldNames())


def _write_part(rows: DataFrame, path: str, version: int) -> dict:
    name = f"{version:010}-{uuid.uuid4().hex}"
    # Rebalancing keeps files few, and splits a hash that holds very many rows.
    rows.hint("rebalance", "_hash").sortWithinPartitions("_hash").write.parquet(f"{path}/parts/{name}")
    files, make = _files(rows.sparkSession, path)
    return {"name": name, "bytes": files.getContentSummary(make(f"{path}/parts/{name}")).getLength()}


def read_rows(spark: SparkSession, path: str, schema: StructType | str, version: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """Rows of a committed version, by default the last one; without any version there are no rows.

    ``only`` holds values of the table's first key: rows with other values are left out, and most of
    them are not read. It should be a small share of all keys.
    """
    schema, known = _schema(schema), versions(spark, path)
    if not known:
        return spark.createDataFrame([], schema)
    content = manifest(spark, path, known[-1] if version is None else version)
    hashes = None
    if only is not None:
        hashes = [r[0] for r in only.select(_hash(only.columns[0])).distinct().collect()]  # at most _HASH_RANGE numbers
    rows = _resolve(spark, path, schema, content["keys"], content["parts"], hashes)
    if only is not None:
        rows = rows.join(only.select(F.col(only.columns[0]).alias("_only")), F.col(content["keys"][0]).eqNullSafe(F.col("_only")), "left_semi")
    return rows.where("_live").select(*schema.fieldNames())


def replace_rows(rows: DataFrame, path: str, keys: Sequence[str], restart: bool = False, live: str | None = None, note: object = None) -> int:
    """Commit ``rows`` in the place of all rows with the same ``keys``; returns the new version's number.

    The boolean column ``live`` is false for keys without a row from now on. ``restart`` begins the table
    anew; older versions stay readable. ``note`` is kept in the manifest, such as the input's progress:
    it is published together with the rows or not at all. Committing the same rows again changes nothing.
    """
    spark, known = rows.sparkSession, versions(rows.sparkSession, path)
    version = known[-1] + 1 if known else 0
    out = rows.withColumnRenamed(live, "_live") if live else rows.withColumn("_live", F.lit(True))
    schema = StructType([f for f in out.schema.fields if f.name != "_live"])
    out = out.select(*schema.fieldNames(), "_live", _hash(keys[0]).alias("_hash"))
    parts = [] if restart or not known else manifest(spark, path, known[-1])["parts"]
    parts = [*parts, _write_part(out, path, version)]
    first, size = len(parts) - 1, parts[-1]["bytes"]
    while first and parts[first - 1]["bytes"] <= MERGE_BELOW * size:
        first -= 1
        size += parts[first]["bytes"]
    if first < len(parts) - 1:
        merged = _resolve(spark, path, schema, keys, parts[first:])
        # Deletion marks are needed only as long as an older part may hold the key.
        parts = [*parts[:first], _write_part(merged if first else merged.where("_live"), path, version)]
    _publish(spark, path, version, {"keys": list(keys), "parts": parts, "note": note})
    return version


def last_note(spark: SparkSession, path: str) -> object:
    """The note of the last committed version; None without one."""
    known = versions(spark, path)
    return manifest(spark, path, known[-1])["note"] if known else None


def unused_parts(spark: SparkSession, path: str, keep: int = 1) -> list[str]:
    """Folders that none of the last ``keep`` versions needs, for whoever looks after the storage."""
    files, make = _files(spark, path)
    used = {p["name"] for v in versions(spark, path)[-keep:] for p in manifest(spark, path, v)["parts"]}
    return [s.getPath().toString() for s in files.listStatus(make(f"{path}/parts")) if s.getPath().getName() not in used]
