"""Extract files added to exported tables: nothing stored changes, nothing is lost or repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from tablesmith.plans import ingest, marketing
from tablesmith.plans.marketing_schema import PERMUTATION_KEYS, TABLE_COLUMNS, WIDE_TABLE
from tablesmith.sources.tables import read_table, table_path


def test_appended_files(spark, odd, tmp_path, monkeypatch):
    out, first = str(tmp_path / "warehouse"), read_table(spark, odd, "extract_lines").select("file_name", "line_no", "line")
    junk = spark.createDataFrame([("zz-empty.csv", 1, "no header")], "file_name string, line_no long, line string")
    ingest.start_warehouse(spark, marketing.read_extract(spark, table_path(odd, "marketing_raw")), out)
    old = normalized(ingest.warehouse_table(spark, out, WIDE_TABLE).collect())
    assert ingest.append_extract_files(spark, first, out) > 0
    sink, calls = marketing.csv_sink, []

    def stop_between_tables(df, path):
        calls.append(path)
        return 1 / 0 if len(calls) == 4 else sink(df, path)

    monkeypatch.setattr(marketing, "csv_sink", stop_between_tables)
    every = first.unionByName(first.withColumn("file_name", F.concat(F.lit("z"), "file_name"))).unionByName(junk)
    with pytest.raises(ZeroDivisionError):
        ingest.append_extract_files(spark, every, out)
    added = ingest.append_extract_files(spark, every, out)
    assert ingest.append_extract_files(spark, every, out) == 0
    tables = {name: ingest.warehouse_table(spark, out, name) for name in TABLE_COLUMNS}
    wide = tables[WIDE_TABLE].collect()
    n, rows = sum(old.values()), ingest.ingest_extract_lines(spark, every, str(tmp_path / "plain")).orderBy("file_name", "line_no").collect()
    assert len(wide) == n + len(rows) and 0 < added < len(rows) and not old - normalized(wide)
    by_number = {int(r["Complain_Code"][1:]): r for r in wide}
    assert sorted(by_number) == list(range(1, len(wide) + 1))
    assert [by_number[n + i]["User_ID"] for i in range(1, len(rows) + 1)] == [r["User_ID"] for r in rows]
    for key in PERMUTATION_KEYS:
        assert sorted(r[key] for r in wide) == sorted(by_number)
        assert {r[key] for number, r in by_number.items() if number <= n} == set(range(1, n + 1))
    for name, columns in TABLE_COLUMNS.items():
        assert normalized(tables[name].collect()) == normalized([[r[c] for c in columns] for r in wide])
