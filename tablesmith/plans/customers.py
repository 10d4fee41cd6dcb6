"""Customer-extract jobs: deduplication, validation, reconciliation, keys and customer analytics.

All per-customer reductions are aggregates (partial on the map side, then final), so a customer
that appears many times never concentrates work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import parse_date, trim_lower, trim_upper
from tablesmith.functions.draws import DEFAULT_SEED, draw
from tablesmith.operators.joins import broadcast_if_bounded, join_lookup
from tablesmith.operators.numbering import dense_keys, file_ordinal
from tablesmith.operators.profile import profile_columns
from tablesmith.operators.ranking import group_positions
from tablesmith.plans.marketing_schema import FLAG_COLUMNS, RAW_COLUMNS, RAW_SCHEMA
from tablesmith.session import output_path
from tablesmith.sources.tables import LANDED_TABLES, read_declared, read_table, table_path


def read_extract_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_declared(spark, table_path(folder, "marketing_raw"), RAW_SCHEMA, "customer extract")


# --- one row per customer -------------------------------------------------------------------------

def latest_customer_rows(raw: DataFrame) -> DataFrame:
    """One row per User_ID: smallest Recency (the newest re-extract), then larger Income (nulls last),
    then the row smallest over the 28 columns in table order (nulls first).

    Implemented as ``min`` over a struct whose leading fields encode that order, which Spark
    reduces with a partial aggregate per task before the shuffle.
    """
    order_key = F.struct(
        F.col("Recency").alias("_k0"),
        F.col("Income").isNull().alias("_k1"),
        (-F.col("Income")).alias("_k2"),
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(RAW_COLUMNS)],
    )
    best = raw.groupBy("User_ID").agg(F.min(order_key).alias("_best"))
    return best.select(*[F.col(f"_best._c{i}").alias(c) for i, c in enumerate(RAW_COLUMNS)])


DEDUPE_MARKETING_RAW_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY User_ID
    ORDER BY Recency, Income DESC NULLS LAST, User_ID, Year_Birth NULLS FIRST, Education NULLS FIRST,
      Marital_Status NULLS FIRST, Income NULLS FIRST, Kidhome NULLS FIRST, Teenhome NULLS FIRST,
      Date_Enroll NULLS FIRST, Recency NULLS FIRST, Country NULLS FIRST, Complain NULLS FIRST,
      NumWebPurchases NULLS FIRST, NumCatalogPurchases NULLS FIRST, NumStorePurchases NULLS FIRST,
      NumWebVisitsMonth NULLS FIRST, MntWines NULLS FIRST, MntFruits NULLS FIRST, MntMeats NULLS FIRST,
      MntFishs NULLS FIRST, MntSweets NULLS FIRST, MntGolds NULLS FIRST, AcceptedCmp1 NULLS FIRST,
      AcceptedCmp2 NULLS FIRST, AcceptedCmp3 NULLS FIRST, AcceptedCmp4 NULLS FIRST, AcceptedCmp5 NULLS FIRST,
      Response NULLS FIRST, NumDealsPurchases NULLS FIRST) AS _rn
  FROM marketing_raw) WHERE _rn = 1
"""


def dedupe_marketing_raw(spark: SparkSession, folder: str) -> DataFrame:
    return latest_customer_rows(read_extract_rows(spark, folder))


def customers(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated customers every customer-level analysis starts from."""
    return latest_customer_rows(read_extract_rows(spark, folder))


# --- validation -----------------------------------------------------------------------------------

def rule_violations(raw_with_ordinal: DataFrame, ordinal: str = "row_ordinal") -> DataFrame:
    """Every (row, broken rule) of the extract: bad_enroll_date, bad_complain, bad_flag, duplicate_user."""
    dup_ids = raw_with_ordinal.groupBy("User_ID").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    marked = raw_with_ordinal.join(dup_ids, "User_ID", "left")
    bad_flag = None
    for flag in FLAG_COLUMNS:
        e = F.col(flag).isNull() | ~F.col(flag).isin(0, 1)
        bad_flag = e if bad_flag is None else bad_flag | e
    checks = [
        ("bad_enroll_date", F.col("Date_Enroll").isNull() | parse_date("Date_Enroll").isNull()),
        ("bad_complain", F.col("Complain").isNull() | ~F.col("Complain").isin(0, 1)),
        ("bad_flag", bad_flag),
        ("duplicate_user", F.col("_n").isNotNull()),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return marked.withColumn("_reasons", reasons).drop("_n")


VALIDATE_MARKETING_RAW_SQL = """
WITH r AS (SELECT *, row_number() OVER () AS row_ordinal FROM marketing_raw),
d AS (SELECT User_ID FROM marketing_raw GROUP BY User_ID HAVING count(*) > 1),
parsed AS (
  SELECT r.*, coalesce(
    try_strptime(trim(Date_Enroll), '%Y-%m-%d'),
    CASE WHEN regexp_matches(trim(Date_Enroll), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN
      try_strptime(split_part(trim(Date_Enroll), '/', 1) || '/' || split_part(trim(Date_Enroll), '/', 2)
                   || '/20' || split_part(trim(Date_Enroll), '/', 3), '%m/%d/%Y') END) AS _d
  FROM r)
SELECT row_ordinal, User_ID, 'bad_enroll_date' AS reason FROM parsed WHERE Date_Enroll IS NULL OR _d IS NULL
UNION ALL SELECT row_ordinal, User_ID, 'bad_complain' FROM r WHERE Complain IS NULL OR Complain NOT IN (0, 1)
UNION ALL SELECT row_ordinal, User_ID, 'bad_flag' FROM r
  WHERE AcceptedCmp1 IS NULL OR AcceptedCmp1 NOT IN (0, 1) OR AcceptedCmp2 IS NULL OR AcceptedCmp2 NOT IN (0, 1)
     OR AcceptedCmp3 IS NULL OR AcceptedCmp3 NOT IN (0, 1) OR AcceptedCmp4 IS NULL OR AcceptedCmp4 NOT IN (0, 1)
     OR AcceptedCmp5 IS NULL OR AcceptedCmp5 NOT IN (0, 1) OR Response IS NULL OR Response NOT IN (0, 1)
UNION ALL SELECT row_ordinal, User_ID, 'duplicate_user' FROM r WHERE User_ID IN (SELECT User_ID FROM d)
"""


def validate_marketing_raw(spark: SparkSession, folder: str) -> DataFrame:
    """List every rule a raw extract row breaks; write clean rows and quarantined rows separately."""
    raw = file_ordinal(read_extract_rows(spark, folder), "row_ordinal")
    checked = rule_violations(raw)
    clean = checked.where(F.size("_reasons") == 0).select(*RAW_COLUMNS)
    quarantine = checked.where(F.size("_reasons") > 0).select("row_ordinal", *RAW_COLUMNS, "_reasons")
    clean.write.mode("overwrite").parquet(output_path(spark, folder, "validated", "marketing_clean"))
    quarantine.withColumnRenamed("_reasons", "reasons").write.mode("overwrite").parquet(
        output_path(spark, folder, "validated", "marketing_quarantine"))
    q = spark.read.parquet(output_path(spark, folder, "validated", "marketing_quarantine"))
    return q.select("row_ordinal", "User_ID", F.explode("reasons").alias("reason"))


# --- reconciliation -------------------------------------------------------------------------------

def conflicting_records(raw: DataFrame) -> DataFrame:
    """Customers whose rows disagree: row count, distinct versions and the differing columns.

    Rows are first collapsed to distinct versions (nulls equal), so the per-customer step only
    compares versions with min/max and null counts, never collecting a customer's rows.
    """
    versions = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_cnt"))
    aggs = [F.sum("_cnt").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for i, c in enumerate(RAW_COLUMNS):
        if c == "User_ID":
            continue
        aggs += [F.min(c).alias(f"_mn{i}"), F.max(c).alias(f"_mx{i}"), F.count(c).alias(f"_nn{i}")]
    per_user = versions.groupBy("User_ID").agg(*aggs).where(F.col("n_versions") >= 2)
    names = []
    for i, c in enumerate(RAW_COLUMNS):
        if c == "User_ID":
            continue
        differs = (F.col(f"_mn{i}") != F.col(f"_mx{i}")) | (
            (F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("n_versions")))
        names.append(F.when(differs, F.lit(c)))
    return per_user.select(
        "User_ID",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_versions").cast("long").alias("n_versions"),
        F.array_compact(F.array(*names)).alias("differing_columns"),
    )


def conflicting_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    return conflicting_records(read_extract_rows(spark, folder))


def normalize_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw Country value (null included) with its clean code and looked-up country."""
    raw = read_table(spark, folder, "marketing_raw").select("Country")
    values = raw.groupBy(F.col("Country").alias("raw_country")).agg(F.count(F.lit(1)).alias("n_rows"))
    values = values.withColumn("code", trim_upper("raw_country"))
    lookup = read_table(spark, folder, "country_codes").select("code", "country_name", "region_name")
    out = join_lookup(values, lookup, "code", "left")
    return out.select("raw_country", "code", "country_name", "region_name", F.col("n_rows").cast("long"))


NORMALIZE_COUNTRY_CODES_SQL = """
SELECT m.raw_country, m.code, c.country_name, c.region_name, m.n_rows
FROM (SELECT Country AS raw_country, upper(trim(Country)) AS code, count(*) AS n_rows
      FROM marketing_raw GROUP BY Country) m
LEFT JOIN country_codes c ON c.code = m.code
"""


def customer_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense warehouse keys 1..N for the distinct User_IDs in ascending order; written as a table."""
    keys = dense_keys(read_table(spark, folder, "marketing_raw"), "User_ID", "customer_key")
    path = output_path(spark, folder, "warehouse", "customer_keys")
    keys.select("User_ID", "customer_key").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CUSTOMER_SURROGATE_KEYS_SQL = """
SELECT User_ID, row_number() OVER (ORDER BY User_ID) AS customer_key
FROM (SELECT DISTINCT User_ID FROM marketing_raw WHERE User_ID IS NOT NULL)
"""


# --- customer analytics ---------------------------------------------------------------------------

def _is_one(c: str):
    return F.when(F.col(c) == 1, 1).otherwise(0)


def age_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    c = customers(spark, folder)
    return c.groupBy(age_band(F.col("Year_Birth")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg("Income").alias("avg_income"),
        F.avg(_is_one("Response")).alias("response_rate"),
    )


_DEDUPED_CTE = "WITH customers AS (" + DEDUPE_MARKETING_RAW_SQL + ")\n"

AGE_BAND_DISTRIBUTION_SQL = _DEDUPED_CTE + """
SELECT age_band, count(*) AS n_customers, avg(Income) AS avg_income,
       avg(CASE WHEN Response = 1 THEN 1 ELSE 0 END) AS response_rate
FROM (SELECT *, CASE WHEN Year_Birth IS NULL OR 2015 - Year_Birth > 100 OR 2015 - Year_Birth < 18 THEN 'invalid'
                     WHEN 2015 - Year_Birth < 30 THEN '18-29' WHEN 2015 - Year_Birth < 40 THEN '30-39'
                     WHEN 2015 - Year_Birth < 50 THEN '40-49' WHEN 2015 - Year_Birth < 60 THEN '50-59'
                     WHEN 2015 - Year_Birth < 70 THEN '60-69' ELSE '70+' END AS age_band
      FROM customers)
GROUP BY age_band
"""


def campaign_acceptance_overlap(spark: SparkSession, folder: str) -> DataFrame:
    c = customers(spark, folder)
    n = sum((_is_one(f"AcceptedCmp{i}") for i in range(1, 6)), F.lit(0))
    return c.groupBy(n.cast("int").alias("n_accepted_campaigns")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.avg(_is_one("Response")).alias("response_rate"),
    )


CAMPAIGN_ACCEPTANCE_OVERLAP_SQL = _DEDUPED_CTE + """
SELECT CAST((CASE WHEN AcceptedCmp1 = 1 THEN 1 ELSE 0 END) + (CASE WHEN AcceptedCmp2 = 1 THEN 1 ELSE 0 END)
          + (CASE WHEN AcceptedCmp3 = 1 THEN 1 ELSE 0 END) + (CASE WHEN AcceptedCmp4 = 1 THEN 1 ELSE 0 END)
          + (CASE WHEN AcceptedCmp5 = 1 THEN 1 ELSE 0 END) AS INTEGER) AS n_accepted_campaigns,
       count(*) AS n_customers, avg(CASE WHEN Response = 1 THEN 1 ELSE 0 END) AS response_rate
FROM customers GROUP BY 1
"""


def response_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    c = customers(spark, folder)
    return c.groupBy(trim_lower("Education").alias("education"), trim_lower("Marital_Status").alias("marital_status")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum(_is_one("Response")).cast("long").alias("n_responded"),
    ).withColumn("response_rate", F.col("n_responded") / F.col("n_customers"))


RESPONSE_BY_SEGMENT_SQL = _DEDUPED_CTE + """
SELECT lower(trim(Education)) AS education, lower(trim(Marital_Status)) AS marital_status,
       count(*) AS n_customers, CAST(sum(CASE WHEN Response = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_responded,
       CAST(sum(CASE WHEN Response = 1 THEN 1 ELSE 0 END) AS BIGINT) / count(*) AS response_rate
FROM customers GROUP BY 1, 2
"""


def campaign_acceptance_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance of each campaign from the flag column its ``campaign_code`` names (one pass)."""
    c = customers(spark, folder)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for flag in FLAG_COLUMNS:
        aggs += [F.sum(_is_one(flag)).alias(f"_a_{flag}"), F.sum(F.col(flag).isNull().cast("int")).alias(f"_u_{flag}")]
    one = c.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(flag).alias("campaign_code"), F.col(f"_a_{flag}").alias("a"), F.col(f"_u_{flag}").alias("u"))
        for flag in FLAG_COLUMNS
    ])
    per_flag = one.select(F.col("_n").alias("n_customers"), F.explode(entries).alias("e")).select(
        "n_customers", "e.campaign_code", F.col("e.a").alias("n_accepted"), F.col("e.u").alias("n_unknown"))
    campaigns = read_table(spark, folder, "campaigns").select("campaign_no", "campaign_name", "campaign_code")
    out = campaigns.join(broadcast_if_bounded(per_flag, len(FLAG_COLUMNS)), "campaign_code", "left")
    known = F.col("n_customers") - F.col("n_unknown")
    return out.select(
        F.col("campaign_no").cast("int"),
        "campaign_name",
        F.coalesce(F.col("n_customers"), F.lit(0)).cast("long").alias("n_customers"),
        F.coalesce(F.col("n_accepted"), F.lit(0)).cast("long").alias("n_accepted"),
        F.coalesce(F.col("n_unknown"), F.lit(0)).cast("long").alias("n_unknown"),
        F.when(known > 0, F.col("n_accepted") / known).alias("acceptance_rate"),
    )


CAMPAIGN_ACCEPTANCE_RATES_SQL = _DEDUPED_CTE + """
, flags AS (
  SELECT 'AcceptedCmp1' AS campaign_code, AcceptedCmp1 AS v FROM customers
  UNION ALL SELECT 'AcceptedCmp2', AcceptedCmp2 FROM customers
  UNION ALL SELECT 'AcceptedCmp3', AcceptedCmp3 FROM customers
  UNION ALL SELECT 'AcceptedCmp4', AcceptedCmp4 FROM customers
  UNION ALL SELECT 'AcceptedCmp5', AcceptedCmp5 FROM customers
  UNION ALL SELECT 'Response', Response FROM customers),
agg AS (SELECT campaign_code, count(*) AS n_customers, CAST(sum(CASE WHEN v = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_accepted,
               CAST(sum(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_unknown FROM flags GROUP BY 1)
SELECT c.campaign_no, c.campaign_name, coalesce(a.n_customers, 0) AS n_customers,
       coalesce(a.n_accepted, 0) AS n_accepted, coalesce(a.n_unknown, 0) AS n_unknown,
       CASE WHEN a.n_customers - a.n_unknown > 0 THEN a.n_accepted / (a.n_customers - a.n_unknown) END AS acceptance_rate
FROM campaigns c LEFT JOIN agg a USING (campaign_code)
"""


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction_tenths: int = 1, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly round-half-up(fraction * n), at least 1, rows per stratum, uniformly without replacement.

    Rows are ordered inside their stratum by a keyed draw; positions come from a global sort, so a
    stratum holding most rows is still ranked by many tasks.
    """
    keyed = df.withColumn("_draw", draw(key, "stratified_sample", seed))
    pos = group_positions(keyed, [stratum], [F.col("_draw").asc(), F.col(key).asc()])
    take = F.greatest(F.lit(1), F.floor((F.col("_gsize") * fraction_tenths + 5) / 10))
    return pos.where(F.col("_pos") <= take).drop("_draw", "_pos", "_gsize")


def stratified_customer_sample(spark: SparkSession, folder: str) -> DataFrame:
    c = customers(spark, folder).withColumn("stratum", F.coalesce(trim_upper("Country"), F.lit("UNKNOWN")))
    return stratified_sample(c, "stratum", "User_ID").select(*RAW_COLUMNS, "stratum")


# --- cross-table checks ---------------------------------------------------------------------------

ACTIVITY_TABLES = ("purchase_events", "web_visits", "campaign_contacts", "complaints", "profile_updates")


def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids used by activity tables without a row in the extract, with their row counts."""
    known = read_table(spark, folder, "marketing_raw").select("User_ID").where(F.col("User_ID").isNotNull()).distinct()
    parts = []
    for name in ACTIVITY_TABLES:
        counts = (
            read_table(spark, folder, name).select("User_ID").where(F.col("User_ID").isNotNull())
            .groupBy("User_ID").agg(F.count(F.lit(1)).alias("n_rows"))
        )
        parts.append(counts.join(known, "User_ID", "left_anti").select(F.lit(name).alias("table_name"), "User_ID", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, User_ID, count(*) AS n_rows FROM {t} "
    f"WHERE User_ID IS NOT NULL AND User_ID NOT IN (SELECT User_ID FROM marketing_raw WHERE User_ID IS NOT NULL) "
    f"GROUP BY User_ID"
    for t in ACTIVITY_TABLES
)


def table_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every column of every landed table."""
    out = None
    for name in LANDED_TABLES:
        p = profile_columns(read_table(spark, folder, name), name, distinct=True).select(
            "table_name", "position", "column_name", "data_type", "row_count", "null_count", "distinct_count")
        out = p if out is None else out.unionByName(p)
    return out


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per deduplicated customer with activity totals (0 when none).

    Each activity table is reduced to one row per customer before joining, so the joins are
    one-to-one and a customer with a huge activity history adds no skew to them.
    """
    c = customers(spark, folder).select("User_ID", "Country", "Income")
    events = read_table(spark, folder, "purchase_events").dropDuplicates(["event_id"])
    ev = events.groupBy("User_ID").agg(
        F.sum((F.col("event_type") == "purchase").cast("long")).alias("n_purchases"),
        F.sum("amount").alias("net_amount"),
        F.max("event_ts").alias("last_event_ts"),
    )
    visits = read_table(spark, folder, "web_visits").dropDuplicates(["visit_id"])
    vi = visits.groupBy("User_ID").agg(F.count(F.lit(1)).alias("n_visits"))
    co = read_table(spark, folder, "campaign_contacts").groupBy("User_ID").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.sum(F.when(F.col("accepted"), 1).otherwise(0)).cast("long").alias("n_accepted"),
    )
    cp = read_table(spark, folder, "complaints").groupBy("User_ID").agg(F.count(F.lit(1)).alias("n_complaints"))
    out = c.join(ev, "User_ID", "left").join(vi, "User_ID", "left").join(co, "User_ID", "left").join(cp, "User_ID", "left")
    return out.select(
        "User_ID", "Country", "Income",
        F.coalesce("n_purchases", F.lit(0)).cast("long").alias("n_purchases"),
        F.coalesce("net_amount", F.lit(0.0)).alias("net_amount"),
        "last_event_ts",
        F.coalesce("n_visits", F.lit(0)).cast("long").alias("n_visits"),
        F.coalesce("n_contacts", F.lit(0)).cast("long").alias("n_contacts"),
        F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted"),
        F.coalesce("n_complaints", F.lit(0)).cast("long").alias("n_complaints"),
    )


CUSTOMER_360_SQL = _DEDUPED_CTE + """
, ev AS (SELECT User_ID, CAST(sum(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS BIGINT) AS n_purchases,
                sum(amount) AS net_amount, max(event_ts) AS last_event_ts
         FROM (SELECT DISTINCT * FROM purchase_events) GROUP BY User_ID),
vi AS (SELECT User_ID, count(*) AS n_visits FROM (SELECT DISTINCT * FROM web_visits) GROUP BY User_ID),
co AS (SELECT User_ID, count(*) AS n_contacts, CAST(sum(CASE WHEN accepted THEN 1 ELSE 0 END) AS BIGINT) AS n_accepted
       FROM campaign_contacts GROUP BY User_ID),
cp AS (SELECT User_ID, count(*) AS n_complaints FROM complaints GROUP BY User_ID)
SELECT c.User_ID, c.Country, c.Income, coalesce(ev.n_purchases, 0) AS n_purchases,
       coalesce(ev.net_amount, 0.0) AS net_amount, ev.last_event_ts, coalesce(vi.n_visits, 0) AS n_visits,
       coalesce(co.n_contacts, 0) AS n_contacts, coalesce(co.n_accepted, 0) AS n_accepted,
       coalesce(cp.n_complaints, 0) AS n_complaints
FROM customers c LEFT JOIN ev USING (User_ID) LEFT JOIN vi USING (User_ID)
LEFT JOIN co USING (User_ID) LEFT JOIN cp USING (User_ID)
"""


def _conflicting_sql() -> str:
    cols = [c for c in RAW_COLUMNS if c != "User_ID"]
    per_col = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) > 1 OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END" for c in cols)
    return f"""
WITH v AS (SELECT *, count(*) AS _cnt FROM marketing_raw GROUP BY ALL)
SELECT User_ID, CAST(sum(_cnt) AS BIGINT) AS n_rows, count(*) AS n_versions,
       list_filter([{per_col}], lambda x: x IS NOT NULL) AS differing_columns
FROM v GROUP BY User_ID HAVING count(*) >= 2
"""


CONFLICTING_CUSTOMER_RECORDS_SQL = _conflicting_sql()

STRATIFIED_CUSTOMER_SAMPLE_SQL = _DEDUPED_CTE + """
, s AS (SELECT *, coalesce(upper(trim(Country)), 'UNKNOWN') AS stratum,
               CAST(('0x' || substr(md5(concat_ws('|', '42', 'stratified_sample', CAST(User_ID AS VARCHAR))), 1, 15)) AS BIGINT) AS _d
        FROM customers),
r AS (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY _d, User_ID) AS _r, count(*) OVER (PARTITION BY stratum) AS _n FROM s)
SELECT * EXCLUDE (_d, _r, _n) FROM r WHERE _r <= greatest(1, CAST(floor((_n + 5) / 10) AS BIGINT))
"""

# Column names and Spark type names of the landed tables, for the profile's reference SQL.
LANDED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "marketing_raw": [(f.name, f.dataType.simpleString()) for f in RAW_SCHEMA.fields],
    "extract_lines": [("file_name", "string"), ("line_no", "bigint"), ("line", "string")],
    "purchase_events": [("event_id", "bigint"), ("User_ID", "bigint"), ("event_type", "string"), ("channel", "string"),
                        ("category", "string"), ("quantity", "int"), ("amount", "double"), ("is_deal", "boolean"),
                        ("event_ts", "timestamp_ntz"), ("ingest_ts", "timestamp_ntz")],
    "web_visits": [("visit_id", "bigint"), ("User_ID", "bigint"), ("source_channel", "string"), ("campaign_no", "int"),
                   ("landing_url", "string"), ("duration_s", "int"), ("visit_ts", "timestamp_ntz"), ("ingest_ts", "timestamp_ntz")],
    "campaign_contacts": [("contact_id", "bigint"), ("User_ID", "bigint"), ("campaign_no", "int"), ("channel", "string"),
                          ("sent_ts", "timestamp_ntz"), ("responded_ts", "timestamp_ntz"), ("accepted", "boolean")],
    "complaints": [("complaint_id", "bigint"), ("User_ID", "bigint"), ("opened_ts", "timestamp_ntz"),
                   ("contact_channel", "string"), ("category_hint", "string"), ("reason_text", "string"),
                   ("resolved_ts", "timestamp_ntz")],
    "profile_updates": [("update_id", "bigint"), ("User_ID", "bigint"), ("op", "string"), ("changed_ts", "timestamp_ntz"),
                        ("Income", "double"), ("Marital_Status", "string"), ("Kidhome", "bigint"), ("Teenhome", "bigint"),
                        ("Country", "string")],
    "campaigns": [("campaign_no", "int"), ("campaign_code", "string"), ("campaign_name", "string"), ("start_date", "date"),
                  ("end_date", "date"), ("offer_channel", "string"), ("cost_per_contact", "double")],
    "country_codes": [("code", "string"), ("country_name", "string"), ("region_name", "string")],
}


def _quality_sql() -> str:
    parts = []
    for table, cols in LANDED_SCHEMAS.items():
        for i, (c, t) in enumerate(cols):
            parts.append(f"SELECT '{table}' AS table_name, {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
                         f"count(*) AS row_count, count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


TABLE_QUALITY_PROFILE_SQL = _quality_sql()


# --- conformed customer dimension -----------------------------------------------------------------

def age_band(year_birth, as_of_year: int = 2015):
    """Age band of a birth year in ``as_of_year``; implausible or missing years are ``invalid``."""
    age = F.lit(as_of_year) - year_birth
    return (
        F.when(year_birth.isNull() | (age > 100) | (age < 18), "invalid")
        .when(age < 30, "18-29").when(age < 40, "30-39").when(age < 50, "40-49")
        .when(age < 60, "50-59").when(age < 70, "60-69").otherwise("70+")
    )


def customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse customer dimension: one row per customer with its dense surrogate key, the
    latest extract attributes, the parsed enrolment date, the clean country with name and region
    from the lookup (null when unknown) and the age band."""
    c = customers(spark, folder)
    keys = dense_keys(c, "User_ID", "customer_key")
    lookup = read_table(spark, folder, "country_codes").select(
        F.col("code").alias("country_code"), "country_name", "region_name")
    dim = c.join(keys, "User_ID").withColumn("_code", trim_upper("Country"))
    dim = join_lookup(dim, lookup, F.col("_code") == F.col("country_code"), "left")
    return dim.select(
        "customer_key", "User_ID", "Year_Birth", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome",
        parse_date("Date_Enroll").alias("enroll_date"), "country_code", "country_name", "region_name",
        age_band(F.col("Year_Birth")).alias("age_band"),
    )


CUSTOMER_DIMENSION_SQL = _DEDUPED_CTE + """
SELECT row_number() OVER (ORDER BY c.User_ID) AS customer_key, c.User_ID, c.Year_Birth, c.Education, c.Marital_Status,
       c.Income, c.Kidhome, c.Teenhome,
       coalesce(CAST(try_strptime(trim(c.Date_Enroll), '%Y-%m-%d') AS DATE),
                CASE WHEN regexp_matches(trim(c.Date_Enroll), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$') THEN
                  CAST(try_strptime(split_part(trim(c.Date_Enroll), '/', 1) || '/' || split_part(trim(c.Date_Enroll), '/', 2)
                                    || '/20' || split_part(trim(c.Date_Enroll), '/', 3), '%m/%d/%Y') AS DATE) END) AS enroll_date,
       k.code AS country_code, k.country_name, k.region_name,
       CASE WHEN c.Year_Birth IS NULL OR 2015 - c.Year_Birth > 100 OR 2015 - c.Year_Birth < 18 THEN 'invalid'
            WHEN 2015 - c.Year_Birth < 30 THEN '18-29' WHEN 2015 - c.Year_Birth < 40 THEN '30-39'
            WHEN 2015 - c.Year_Birth < 50 THEN '40-49' WHEN 2015 - c.Year_Birth < 60 THEN '50-59'
            WHEN 2015 - c.Year_Birth < 70 THEN '60-69' ELSE '70+' END AS age_band
FROM customers c LEFT JOIN country_codes k ON k.code = upper(trim(c.Country))
"""
