"""Warehouse writes: month-partitioned facts reload only their months; reruns are idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablesmith.plans.sales import events, fact_rows, write_fact_months


def test_fact_months_replace_only_loaded_months(spark, sf001, tmp_path):
    facts = fact_rows(events(spark, sf001))
    path = str(tmp_path / "facts")
    months = sorted(r[0] for r in facts.select("event_month").distinct().collect())
    first, second = months[: len(months) // 2], months[len(months) // 2:]
    write_fact_months(facts.where(F.col("event_month").isin(*first)), path)
    write_fact_months(facts.where(F.col("event_month").isin(*second)), path)
    total = facts.count()
    assert spark.read.parquet(path).count() == total
    write_fact_months(facts.where(F.col("event_month") == months[0]), path)
    write_fact_months(facts.where(F.col("event_month") == months[0]), path)
    table = spark.read.parquet(path)
    assert table.count() == total
    assert table.select("event_id").distinct().count() == total


def test_validation_splits_every_row(spark, odd):
    from tablesmith.plans import customers
    from tablesmith.session import output_path

    reasons = customers.validate_marketing_raw(spark, odd)
    clean = spark.read.parquet(output_path(spark, odd, "validated", "marketing_clean"))
    quarantine = spark.read.parquet(output_path(spark, odd, "validated", "marketing_quarantine"))
    total = spark.read.parquet(f"{odd}/marketing_raw.parquet").count()
    assert clean.count() + quarantine.count() == total
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    assert reasons.select("row_ordinal").distinct().count() == quarantine.count()


def test_ingest_accounts_for_every_data_line(spark, odd):
    from tablesmith.plans import ingest
    from tablesmith.session import output_path

    parsed = ingest.csv_extract_ingest(spark, odd).count()
    quarantine = spark.read.parquet(output_path(spark, odd, "ingest", "extract_quarantine"))
    lines = spark.read.parquet(f"{odd}/extract_lines.parquet")
    data_lines = lines.where((F.col("line_no") > 1) & (F.trim("line") != "")).count()
    assert parsed + quarantine.count() == data_lines
    assert quarantine.where(F.col("reason").isNull()).count() == 0
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {
        "missing_column", "wrong_field_count", "bad_number"}
