"""Deleted customers leave every table, and nothing else does."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, duck_rows, normalized
from tablesmith.plans import erasure
from tablesmith.sources.tables import read_table


@pytest.mark.parametrize("bitmaps", [8_192, 1])
def test_deleted_customers_are_erased(spark, odd, tmp_path, monkeypatch, bitmaps):
    monkeypatch.setattr(erasure, "_MOST_BITMAPS", bitmaps)
    monkeypatch.setattr(erasure, "_BITS_PER_ID", 5_000 if bitmaps > 1 else 16)
    out = str(tmp_path / "clean")
    tables = {name: read_table(spark, odd, name) for name in erasure.TABLES}
    assert_same_rows(erasure.erase_customers(spark, tables, out), erasure.ERASE_DELETED_CUSTOMERS_SQL, odd)
    gone = "SELECT User_ID FROM profile_updates GROUP BY User_ID HAVING arg_max(op, (changed_ts, update_id)) = 'delete'"
    cleaned = {name: erasure.cleaned_table(spark, out, name) for name in erasure.TABLES}
    for name in ("web_visits", "profile_updates"):
        kept = " OR op = 'delete'" if name == "profile_updates" else ""
        columns, rows = duck_rows(f"SELECT * FROM {name} WHERE User_ID IS NULL OR User_ID NOT IN ({gone}){kept}", odd)
        assert cleaned[name].columns == columns and normalized(cleaned[name].collect()) == normalized(rows)
    again = erasure.erase_customers(spark, cleaned, out).collect()
    assert sum(r["n_erased"] for r in again) == 0 and {r["table_name"]: r["n_rows"] for r in again} == {n: df.count() for n, df in cleaned.items()}
