"""The extract job: enrich the raw customer extract and split it into the warehouse tables.

The raw extract gets a complaint code and category, five independent permutation keys, a response
date, a click date and a survey channel; its enrolment date and campaign flags are typed. The
wide result is written as ``Marketing_Dataset_Full`` and projected into seven entity tables that
share the generated keys, then reloaded and profiled.

Every generated value is a pure function of (seed, column name, row ordinal), where the ordinal is
the row's 1-based position in stored order. Any query, retry or recomputation therefore sees the
same codes, keys and dates, and an entity query needs to compute only the keys it carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tablesmith.functions.columns import CHANNELS, cast_flag, classify_prefix, format_code, parse_date
from tablesmith.functions.draws import DEFAULT_SEED, random_choice, random_date
from tablesmith.operators.joins import join_lookup
from tablesmith.operators.numbering import dense_keys, file_ordinal, line_ordinal, permutation_keys
from tablesmith.operators.profile import head_rows, profile_columns
from tablesmith.operators.ranking import null_safe_join
from tablesmith.plans.marketing_schema import (
    CLICK_DATE_RANGE,
    COMPLAINT_LABELS,
    COMPLAINT_LETTERS,
    ENTITY_KEYS,
    ENTITY_TABLES,
    FLAG_COLUMNS,
    PERMUTATION_KEYS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    RESPONSE_DATE_RANGE,
    TABLE_COLUMNS,
    WIDE_COLUMNS,
    WIDE_TABLE,
    WIDE_TABLE_SQL,
    WIDE_TYPES,
    keys_needed,
    table_schema,
)
from tablesmith.session import output_path, stage_table
from tablesmith.sources.csv import csv_files_scan, csv_sink, reload_csv
from tablesmith.sources.tables import read_declared, require_columns, table_path

ORDINAL = "_ordinal"

MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column_names", ArrayType(StringType(), False), False),
    StructField("row_count", LongType(), False),
])


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The raw extract with its declared 28-column schema and a stored-order ordinal ``_ordinal``."""
    return file_ordinal(read_declared(spark, path, RAW_SCHEMA, "customer extract"), ORDINAL)


def enrich(
    raw: DataFrame,
    seed: int = DEFAULT_SEED,
    keys: list[str] | None = None,
    ordinal: str = ORDINAL,
) -> DataFrame:
    """Add the generated columns and types to ``raw`` (28 columns plus an ordinal without gaps).

    ``keys`` selects which permutation keys to build (all five by default); the other generated
    columns are plain expressions that Catalyst drops when a projection does not use them.
    """
    require_columns(raw.columns, RAW_COLUMNS + [ordinal], "enrichment input")
    keys = PERMUTATION_KEYS if keys is None else keys
    letter = random_choice(ordinal, "Complain_Code", COMPLAINT_LETTERS, seed)
    prefix = F.when(F.col("Complain") == 0, F.lit("N")).otherwise(letter)
    code = format_code(prefix, F.col(ordinal))
    r_start, r_end, r_incl = RESPONSE_DATE_RANGE
    c_start, c_end, c_incl = CLICK_DATE_RANGE
    generated = {
        "Complain_Code": code,
        "Complain_Category": classify_prefix(code, COMPLAINT_LABELS, "Other"),
        "Date_Response": random_date(ordinal, "Date_Response", r_start, r_end, r_incl, seed),
        "Channel_Type": random_choice(ordinal, "Channel_Type", CHANNELS, seed),
        "Date_Click": random_date(ordinal, "Date_Click", c_start, c_end, c_incl, seed),
        "Date_Enroll": parse_date("Date_Enroll"),
    }
    generated.update({flag: cast_flag(flag) for flag in FLAG_COLUMNS})
    out = raw.withColumns(generated).withColumnRenamed("Complain", "Complain_Times")
    return permutation_keys(out, ordinal, keys, seed)


def build_table(spark: SparkSession, folder: str, table: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """One of the eight warehouse tables, computing only the permutation keys it carries."""
    cols = TABLE_COLUMNS[table]
    raw = read_extract(spark, table_path(folder, "marketing_raw"))
    return enrich(raw, seed, keys_needed(cols)).select(*cols)


def _write_and_reload(spark: SparkSession, folder: str, df: DataFrame, table: str) -> DataFrame:
    path = output_path(spark, folder, "warehouse", table)
    csv_sink(df, path)
    return reload_csv(spark, path, table_schema(table), multi_line=True)


def marketing_full(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 38-column enriched wide table and return it as written."""
    return _write_and_reload(spark, folder, build_table(spark, folder, WIDE_TABLE), WIDE_TABLE)


def customer_table(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_reload(spark, folder, build_table(spark, folder, "Customer"), "Customer")


def complain_table(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_reload(spark, folder, build_table(spark, folder, "Complain"), "Complain")


def purchases_table(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_reload(spark, folder, build_table(spark, folder, "Purchases"), "Purchases")


def product_consumption_table(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_reload(spark, folder, build_table(spark, folder, "Product_Consumption"), "Product_Consumption")


def campaign_response_table(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_reload(spark, folder, build_table(spark, folder, "Campaign_Response"), "Campaign_Response")


def survey_approach_table(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_reload(spark, folder, build_table(spark, folder, "Survey_Approach"), "Survey_Approach")


def deals_table(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_reload(spark, folder, build_table(spark, folder, "Deals"), "Deals")


def export_tables(spark: SparkSession, raw: DataFrame, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build the wide table once from ``raw`` (28 columns plus ``_ordinal``) and write all eight tables.

    The wide table is computed once and staged as a columnar table in the shared checkpoint folder,
    so all eight outputs share one copy of the generated values and each entity table reads only
    its columns; every projection is resolved before the first write. Returns the manifest: table,
    written columns, row count.
    """
    return write_tables(spark, enrich(raw, seed), out_dir)


def write_tables(spark: SparkSession, enriched: DataFrame, out_dir: str) -> DataFrame:
    """Write the rows of :func:`enrich` as the eight warehouse tables and return their manifest."""
    wide = stage_table(enriched.select(*WIDE_COLUMNS), "wide-table")
    outputs = {name: wide.select(*cols) for name, cols in TABLE_COLUMNS.items()}
    for name, df in outputs.items():
        if df.columns != TABLE_COLUMNS[name]:
            raise ValueError(f"{name} resolved to unexpected columns {df.columns}")
    n = wide.count()
    for name, df in outputs.items():
        csv_sink(df, f"{out_dir.rstrip('/')}/{name}")
    rows = [(name, list(cols), n) for name, cols in TABLE_COLUMNS.items()]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def export_csv_files(spark: SparkSession, path: str, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Run the extract job on headered CSV files and return the manifest of written tables.

    Every file may have its own column order; empty and ``NA`` fields are missing values. The rows are
    numbered by file name and line, so they get the values that the same rows in a table would get.
    """
    staged = stage_table(csv_files_scan(spark, path, RAW_SCHEMA), "csv-extract")
    return export_tables(spark, line_ordinal(staged, "_file", "_line", ORDINAL), out_dir, seed)


def reload_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read the eight written tables back with their declared schemas.

    Files are read whole (``multiLine``) so quoted line breaks inside text survive; each written
    part file is still its own task.
    """
    return {name: reload_csv(spark, f"{out_dir.rstrip('/')}/{name}", table_schema(name), multi_line=True)
            for name in TABLE_COLUMNS}


def split_export(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole extract job on the landed extract and return the manifest of written tables."""
    raw = read_extract(spark, table_path(folder, "marketing_raw"))
    return export_tables(spark, raw, output_path(spark, folder, "warehouse"))


def reload_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Export, reload every table with its declared types and profile each column."""
    split_export(spark, folder)
    tables = reload_tables(spark, output_path(spark, folder, "warehouse"))
    profiles = [profile_columns(df, name) for name, df in tables.items()]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def written_table_previews(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Export, reload, and show what each written table holds of the extract's first ``n`` rows.

    Complaint codes end in the row's position. The other tables are searched by the keys that the wide
    table gives these rows; a customer row, which has no key of its own, by all its values.
    """
    split_export(spark, folder)
    tables = reload_tables(spark, output_path(spark, folder, "warehouse"))
    position = F.regexp_extract("Complain_Code", "([0-9]+)$", 1).cast("long")
    first = head_rows(tables[WIDE_TABLE].withColumn("row_position", position).where(F.col("row_position") <= n), ["row_position"], n)
    first = first.withColumn("row_position", F.col("row_position").cast("int"))
    out = first.withColumn("table_name", F.lit(WIDE_TABLE))
    for name, columns in ENTITY_TABLES.items():
        by = [ENTITY_KEYS[name]] if name in ENTITY_KEYS else columns
        wanted = first.select("row_position", F.struct(*by).alias("_by"))
        held = tables[name].withColumn("_by", F.struct(*by)).join(F.broadcast(wanted), "_by").drop("_by").distinct()
        out = out.unionByName(held.withColumn("table_name", F.lit(name)), allowMissingColumns=True)
    return out.select("table_name", "row_position", *WIDE_COLUMNS)


def _previews_sql() -> str:
    parts = []
    for name, held in TABLE_COLUMNS.items():
        columns = ", ".join(c if c in held else f"CAST(NULL AS {WIDE_TYPES[c].simpleString()}) AS {c}" for c in WIDE_COLUMNS)
        parts.append(f"SELECT '{name}' AS table_name, row_position, {columns} FROM first")
    position = "CAST(regexp_extract(Complain_Code, '([0-9]+)$', 1) AS INTEGER)"
    return (f"WITH first AS (SELECT *, {position} AS row_position FROM ({WIDE_TABLE_SQL}) WHERE {position} <= 5)\n"
            + "\nUNION ALL\n".join(parts))


WRITTEN_TABLE_PREVIEWS_SQL = _previews_sql()


def compare_rejoined(tables: dict[str, DataFrame]) -> DataFrame:
    """Put the seven entity tables together again and count how the rows differ from the wide table's.

    Six tables join on their own keys, which the wide table holds too; columns that several tables hold
    must agree. Customer rows have only ``User_ID``, which may repeat. Within it they are placed so that as
    many rows as possible come out right, which takes counts of equal customer rows only.
    """
    wide = tables[WIDE_TABLE]
    rows = wide.withColumns({"_user": F.col("User_ID"), "_right": F.lit(True)})
    for name, key in ENTITY_KEYS.items():
        columns = ENTITY_TABLES[name]
        part = tables[name].select(F.col(key).alias("_key"), F.struct(*columns).alias("_part"))
        user = F.coalesce("_user", "_part.User_ID") if "User_ID" in columns else F.col("_user")
        agrees = F.coalesce("_right", F.lit(False)) & F.struct(*columns).eqNullSafe(F.col("_part"))
        rows = rows.join(part, F.col(key) == F.col("_key"), "full_outer").withColumns({"_right": agrees, "_user": user}).drop("_key", "_part")
    customer = F.struct(*ENTITY_TABLES["Customer"]).alias("_customer")
    places = rows.groupBy("_user", customer).agg(F.count(F.lit(1)).alias("_places"), F.sum(F.col("_right").cast("long")).alias("_right"))
    held = tables["Customer"].groupBy(F.col("User_ID").alias("_user"), customer).agg(F.count(F.lit(1)).alias("_held"))
    both = places.join(held, places["_user"].eqNullSafe(held["_user"]) & (places["_customer"] == held["_customer"]), "full_outer").select(
        F.coalesce(places["_user"], held["_user"]).alias("_user"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_places", "_right", "_held")])
    users = both.groupBy("_user").agg(
        F.greatest(F.sum("_places"), F.sum("_held")).alias("_rows"), F.sum(F.least("_right", "_held")).alias("_equal"))
    n, equal = F.lit(wide.count()).cast("long"), F.coalesce(F.sum("_equal"), F.lit(0))
    rejoined = F.coalesce(F.sum("_rows"), F.lit(0))
    return users.agg(n.alias("wide_rows"), rejoined.alias("rejoined_rows"), (n - equal).alias("missing_rows"), (rejoined - equal).alias("extra_rows"))


def entity_rejoin_check(spark: SparkSession, folder: str) -> DataFrame:
    """Export, reload, rejoin the seven entity tables and compare with the wide table."""
    split_export(spark, folder)
    return compare_rejoined(reload_tables(spark, output_path(spark, folder, "warehouse")))


ENTITY_REJOIN_CHECK_SQL = """
SELECT count(*) AS wide_rows, count(*) AS rejoined_rows, CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM marketing_raw
"""


ROW_KEYS = ["extract_row", "customer_key"]


def export_keyed_tables(spark: SparkSession, raw: DataFrame, out_dir: str, seed: int = DEFAULT_SEED) -> None:
    """Write the seven entity tables with each row's number in the extract and its customer's surrogate key.

    The two columns come first. Rows without a ``User_ID`` have no customer key.
    """
    keys = dense_keys(raw, "User_ID", "customer_key")
    keyed = join_lookup(enrich(raw, seed).withColumnRenamed(ORDINAL, "extract_row"), keys, "User_ID")
    wide = stage_table(keyed.select(*ROW_KEYS, *WIDE_COLUMNS), "keyed-wide-table")
    for name, columns in ENTITY_TABLES.items():
        csv_sink(wide.select(*ROW_KEYS, *columns), f"{out_dir}/{name}")


def rejoin_keyed_tables(spark: SparkSession, out_dir: str) -> DataFrame:
    """Put the wide rows together again from the seven written tables, by row number and customer key alone."""
    row_keys = StructType([StructField(k, LongType()) for k in ROW_KEYS])
    out = None
    for name in ENTITY_TABLES:
        table = reload_csv(spark, f"{out_dir}/{name}", StructType([*row_keys.fields, *table_schema(name).fields]), multi_line=True)
        if out is None:
            out = table
        else:
            out = null_safe_join(out, table.select(*ROW_KEYS, *[c for c in table.columns if c not in out.columns]), ROW_KEYS)
    return out.select(*ROW_KEYS, *WIDE_COLUMNS)


def customer_key_in_entity_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write entity tables whose rows can be told apart and rejoined exactly, and return them rejoined."""
    out_dir = output_path(spark, folder, "keyed_warehouse")
    export_keyed_tables(spark, read_extract(spark, table_path(folder, "marketing_raw")), out_dir)
    return rejoin_keyed_tables(spark, out_dir)


CUSTOMER_KEY_IN_ENTITY_TABLES_SQL = f"""
WITH w AS ({WIDE_TABLE_SQL}),
k AS (SELECT User_ID, row_number() OVER (ORDER BY User_ID) AS customer_key
      FROM (SELECT DISTINCT User_ID FROM marketing_raw WHERE User_ID IS NOT NULL))
SELECT CAST(substr(Complain_Code, 2) AS BIGINT) AS extract_row, customer_key, w.* FROM w LEFT JOIN k USING (User_ID)
"""
