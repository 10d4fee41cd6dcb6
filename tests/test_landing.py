"""Profiles of landed rows equal plain counts, and old files are not read again."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablesmith.plans import landing
from tablesmith.sources.tables import read_table


def _close(found: int, exact: int) -> bool:
    return abs(found - exact) <= max(1, 0.05 * exact)


@pytest.mark.parametrize("tables", ["odd", "sf001"])
def test_profile_equals_plain_counts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    found = {(r["table_name"], r["ingest_date"], r["column_name"]): r for r in landing.daily_landing_profile(spark, folder).collect()}
    expected = 0
    for name in landing.LANDING_TABLES:
        rows = read_table(spark, folder, name).toPandas()
        rows["day"] = rows["ingest_ts"].dt.date
        for column in rows.columns.drop("day"):
            seen, n, nulls = set(), 0, 0
            for day, part in rows.groupby("day")[column]:
                values, expected = part.dropna(), expected + 1
                seen.update(values)
                n, nulls = n + len(part), nulls + len(part) - len(values)
                r = found[name, day, column]
                assert (r["n_rows"], r["n_nulls"], r["n_rows_to_date"], r["n_nulls_to_date"]) == (len(part), len(part) - len(values), n, nulls)
                assert _close(r["approx_distinct_to_date"], len(seen))
    assert len(found) == expected > 0


def test_only_new_files_are_read(spark, tmp_path):
    def land(name, days, text):
        rows = spark.range(1000).select("id", F.lit(text).alias("text"), F.expr(f"timestamp_ntz'2015-01-01 10:00:00' + make_dt_interval({days})").alias("ingest_ts"))
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        part = next(f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        os.makedirs(tmp_path / "table", exist_ok=True)
        shutil.copy2(tmp_path / name / part, tmp_path / "table" / f"{name} 1%.parquet")
        return tmp_path / "table" / f"{name} 1%.parquet"

    path, store = str(tmp_path / "table"), str(tmp_path / "profiles")
    first = land("a", 0, "")
    assert landing.profile_new_files(spark, path, store) == 1
    # Values of the first file become unreadable, while its name, size, time and footer stay.
    footer, times = pq.ParquetFile(first).metadata.serialized_size + 8, os.stat(first)
    content = first.read_bytes()
    first.write_bytes(b"PAR1" + b"\xff" * (len(content) - footer - 4) + content[-footer:])
    os.utime(first, ns=(times.st_atime_ns, times.st_mtime_ns))
    land("b", 1, "x")
    assert landing.profile_new_files(spark, path, store) == 1
    assert landing.profile_new_files(spark, path, store) == 0
    rows = {(r["ingest_date"].day, r["column_name"]): r for r in landing.deliveries(spark, path, store).collect()}
    assert len(rows) == 6 and rows[2, "id"]["n_rows_to_date"] == 2000
    assert _close(rows[2, "id"]["approx_distinct_to_date"], 1000)
    assert [rows[day, "text"]["approx_distinct_to_date"] for day in (1, 2)] == [1, 2]
    # A file written anew replaces its earlier profile.
    os.replace(tmp_path / "table" / "b 1%.parquet", first)
    assert landing.profile_new_files(spark, path, store) == 1
    assert {r["n_rows_to_date"] for r in landing.deliveries(spark, path, store).collect()} == {1000}
