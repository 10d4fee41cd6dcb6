"""The customer change feed: current attributes (upsert/delete merge) and their full history (SCD2).

Updates apply in (changed_ts, update_id) order, whatever order they arrive in. An upsert sets its
non-null attributes, or inserts the customer when absent; a delete removes the customer.

The current state is an order-aware aggregate: per customer the latest event, the latest delete
and, per attribute, the latest non-null upsert value. Such maxima combine in any order, so the same
reduction serves batch runs and the streaming merge, and a customer with many updates is reduced
on the map side like any aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.functions.columns import epoch_micros, month_start
from tablesmith.operators.ordered import running_maxima, time_bucket
from tablesmith.operators.ranking import group_positions
from tablesmith.plans.customers import customers
from tablesmith.session import output_path, stage_table
from tablesmith.sources.tables import landed_since, read_table, table_path
from tablesmith.sources.versioned import last_note, manifest, read_rows, replace_rows, versions

ATTRIBUTES = ["Income", "Marital_Status", "Kidhome", "Teenhome", "Country"]

# Time of the starting attributes in the history scan: before any real update.
START_OF_TIME = "0001-01-01 00:00:00"


def update_summary(updates: DataFrame) -> DataFrame:
    """Per User_ID: latest event, latest delete and latest non-null upsert value of each attribute."""
    is_upsert = F.col("op") == "upsert"
    aggs = [
        F.max(F.struct("changed_ts", "update_id", "op")).alias("_last"),
        F.max(F.when(F.col("op") == "delete", F.struct("changed_ts", "update_id"))).alias("_last_delete"),
    ]
    for a in ATTRIBUTES:
        aggs.append(F.max(F.when(is_upsert & F.col(a).isNotNull(), F.struct("changed_ts", "update_id", F.col(a).alias("v")))).alias(f"_v_{a}"))
    return updates.groupBy("User_ID").agg(*aggs)


def merged_customers(base: DataFrame, summary: DataFrame, how: str = "full_outer") -> DataFrame:
    """Starting attributes merged with an :func:`update_summary`; ``present`` is false for deleted customers.

    With ``how="right"`` only customers of the summary are returned.
    """
    b = base.select("User_ID", *[F.col(a).alias(f"_b_{a}") for a in ATTRIBUTES], F.lit(True).alias("_in_base"))
    j = b.join(summary, "User_ID", how)
    present = F.when(F.col("_last").isNull(), F.coalesce(F.col("_in_base"), F.lit(False))).otherwise(F.col("_last.op") == "upsert")
    cols = []
    for a in ATTRIBUTES:
        v = F.col(f"_v_{a}")
        after_delete = F.col("_last_delete").isNull() | (
            F.struct(v.getField("changed_ts"), v.getField("update_id")) > F.struct(
                F.col("_last_delete.changed_ts"), F.col("_last_delete.update_id")))
        value = F.when(v.isNotNull() & after_delete, v.getField("v")).when(F.col("_last_delete").isNotNull(), F.lit(None)).otherwise(
            F.col(f"_b_{a}"))
        cols.append(value.alias(a))
    return j.select("User_ID", *cols, F.col("_last.update_id").alias("last_update_id"), present.alias("present"))


def apply_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    return merged_customers(base, update_summary(updates)).where("present").drop("present")


APPLY_PROFILE_UPDATES_SQL_TAIL = """
, ev AS (SELECT * FROM profile_updates),
s AS (SELECT User_ID,
        arg_max(op, (changed_ts, update_id)) AS last_op, arg_max(update_id, (changed_ts, update_id)) AS last_id,
        max(CASE WHEN op = 'delete' THEN (changed_ts, update_id) END) AS last_del,
        max(CASE WHEN op = 'upsert' AND Income IS NOT NULL THEN (changed_ts, update_id) END) AS o_Income,
        arg_max(Income, (changed_ts, update_id)) FILTER (WHERE op = 'upsert' AND Income IS NOT NULL) AS v_Income,
        max(CASE WHEN op = 'upsert' AND Marital_Status IS NOT NULL THEN (changed_ts, update_id) END) AS o_Marital_Status,
        arg_max(Marital_Status, (changed_ts, update_id)) FILTER (WHERE op = 'upsert' AND Marital_Status IS NOT NULL) AS v_Marital_Status,
        max(CASE WHEN op = 'upsert' AND Kidhome IS NOT NULL THEN (changed_ts, update_id) END) AS o_Kidhome,
        arg_max(Kidhome, (changed_ts, update_id)) FILTER (WHERE op = 'upsert' AND Kidhome IS NOT NULL) AS v_Kidhome,
        max(CASE WHEN op = 'upsert' AND Teenhome IS NOT NULL THEN (changed_ts, update_id) END) AS o_Teenhome,
        arg_max(Teenhome, (changed_ts, update_id)) FILTER (WHERE op = 'upsert' AND Teenhome IS NOT NULL) AS v_Teenhome,
        max(CASE WHEN op = 'upsert' AND Country IS NOT NULL THEN (changed_ts, update_id) END) AS o_Country,
        arg_max(Country, (changed_ts, update_id)) FILTER (WHERE op = 'upsert' AND Country IS NOT NULL) AS v_Country
      FROM ev GROUP BY User_ID),
j AS (SELECT coalesce(b.User_ID, s.User_ID) AS User_ID, b.User_ID IS NOT NULL AS in_base, b.Income AS b_Income,
             b.Marital_Status AS b_Marital_Status, b.Kidhome AS b_Kidhome, b.Teenhome AS b_Teenhome, b.Country AS b_Country, s.*
      FROM customers b FULL OUTER JOIN s ON b.User_ID = s.User_ID)
SELECT User_ID,
  CASE WHEN o_Income IS NOT NULL AND (last_del IS NULL OR o_Income > last_del) THEN v_Income WHEN last_del IS NOT NULL THEN NULL ELSE b_Income END AS Income,
  CASE WHEN o_Marital_Status IS NOT NULL AND (last_del IS NULL OR o_Marital_Status > last_del) THEN v_Marital_Status WHEN last_del IS NOT NULL THEN NULL ELSE b_Marital_Status END AS Marital_Status,
  CASE WHEN o_Kidhome IS NOT NULL AND (last_del IS NULL OR o_Kidhome > last_del) THEN v_Kidhome WHEN last_del IS NOT NULL THEN NULL ELSE b_Kidhome END AS Kidhome,
  CASE WHEN o_Teenhome IS NOT NULL AND (last_del IS NULL OR o_Teenhome > last_del) THEN v_Teenhome WHEN last_del IS NOT NULL THEN NULL ELSE b_Teenhome END AS Teenhome,
  CASE WHEN o_Country IS NOT NULL AND (last_del IS NULL OR o_Country > last_del) THEN v_Country WHEN last_del IS NOT NULL THEN NULL ELSE b_Country END AS Country,
  last_id AS last_update_id
FROM j WHERE (last_op IS NULL AND in_base) OR last_op = 'upsert'
"""


def _apply_sql() -> str:
    from tablesmith.plans.customers import DEDUPE_MARKETING_RAW_SQL

    return "WITH customers AS (" + DEDUPE_MARKETING_RAW_SQL + ")\n" + APPLY_PROFILE_UPDATES_SQL_TAIL


APPLY_PROFILE_UPDATES_SQL = _apply_sql()


def customer_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return customers(spark, folder).select("User_ID", *ATTRIBUTES)


# The stored state of a customer: latest event and delete, and latest known value of each attribute.
_STATE = ("User_ID long, _last struct<changed_ts: timestamp_ntz, update_id: long, op: string>, "
          "_last_delete struct<changed_ts: timestamp_ntz, update_id: long>, "
          + ", ".join(f"_v_{a} struct<changed_ts: timestamp_ntz, update_id: long, v: {t}>" for a, t in
                      zip(ATTRIBUTES, ("double", "string", "long", "long", "string"), strict=True)))


def starting_updates(base: DataFrame) -> DataFrame:
    """The starting customers as upserts from before every real update."""
    return base.select(
        F.lit(-1).cast("long").alias("update_id"), "User_ID", F.lit("upsert").alias("op"),
        F.lit(START_OF_TIME).cast("timestamp_ntz").alias("changed_ts"), *ATTRIBUTES)


def merge_updates(updates: DataFrame, table: str, note: object = None) -> int:
    """Merge more of the change feed into the customer table at ``table``, as one committed version.

    Only customers of these updates are read and written. Each value is stored with the time that it is
    from, so updates may come in any order and more than once. Returns the version's number.
    """
    summary = stage_table(update_summary(updates), "update-summary")
    stored = read_rows(updates.sparkSession, table, _STATE, only=summary.select("User_ID"))
    columns = [c for c in summary.columns if c != "User_ID"]
    stored = stored.withColumnsRenamed({c: f"_old{c}" for c in columns})
    merged = summary.join(stored, "User_ID", "left").select("User_ID", *[F.greatest(c, f"_old{c}").alias(c) for c in columns])
    return replace_rows(merged, table, ["User_ID"], note=note)


def stored_customers(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The customers of a version of the table that :func:`merge_updates` keeps."""
    def value(a: str) -> Column:
        v = F.col(f"_v_{a}")
        return F.when(_after(v, F.col("_last_delete")), v.getField("v")).alias(a)

    present = read_rows(spark, table, _STATE, version).where(F.col("_last.op") == "upsert")
    return present.select("User_ID", *map(value, ATTRIBUTES), F.nullif(F.col("_last.update_id"), F.lit(-1)).alias("last_update_id"))


def apply_profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Merge what is new in the change feed into the customer table, which starts from the extract."""
    table = output_path(spark, folder, "warehouse", "customer_current")
    if not versions(spark, table):
        merge_updates(starting_updates(customer_attributes(spark, folder)), table)
    updates, mark = landed_since(spark, table_path(folder, "profile_updates"), last_note(spark, table))
    merge_updates(updates, table, mark)
    return stored_customers(spark, table)


# --- committed versions ---------------------------------------------------------------------------

def commit_months(base: DataFrame, updates: DataFrame, table: str) -> None:
    """One version of the customer table before all updates, and one after each month that has some.

    Months that are already committed are left out, so a run that was stopped goes on where it was.
    """
    spark = base.sparkSession
    if not versions(spark, table):
        merge_updates(starting_updates(base), table)
    done = last_note(spark, table)
    month = month_start("changed_ts")
    months = [r[0] for r in updates.select(month.alias("month")).distinct().orderBy("month").collect()]
    for m in months:
        if done is None or m.isoformat() > done:
            merge_updates(updates.where(month == F.lit(m)), table, m.isoformat())


def version_changes(spark: SparkSession, table: str) -> DataFrame:
    """Per version of the customer table: its month, its customers, and how many came, went or changed."""
    def state(version: int, name: str) -> DataFrame:
        return stored_customers(spark, table, version).select("User_ID", F.struct(*ATTRIBUTES).alias(name))

    out = None
    for v in versions(spark, table):
        both = state(v, "now").join(state(v - 1, "old") if v else state(0, "old").where(F.lit(False)), "User_ID", "full_outer")
        now, old = F.col("now").isNotNull(), F.col("old").isNotNull()
        counts = both.agg(F.count_if(now).alias("n_customers"), F.count_if(now & ~old).alias("n_added"), F.count_if(old & ~now).alias("n_removed"),
                          F.count_if(now & old & (F.col("now") != F.col("old"))).alias("n_changed"))
        row = counts.select(F.lit(v).alias("version"), F.lit(manifest(spark, table, v)["note"]).cast("date").alias("month"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def versioned_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Commit the customer table once per month of the change feed and report what each version changed."""
    table = output_path(spark, folder, "warehouse", "customer_versions")
    commit_months(customer_attributes(spark, folder), read_table(spark, folder, "profile_updates"), table)
    return version_changes(spark, table)


# --- history --------------------------------------------------------------------------------------

def _null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def _after(latest: Column, segment_start: Column) -> Column:
    """True when the (changed_ts, update_id) of ``latest`` comes after ``segment_start`` (or there is none)."""
    return segment_start.isNull() | (F.struct(latest.getField("changed_ts"), latest.getField("update_id")) > segment_start)


def attribute_history(base: DataFrame, updates: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Dated versions of each customer's attributes (SCD type 2) from the change feed.

    Each event is evaluated against the state just before it: per attribute the latest non-null
    upsert value since the customer's last delete (or the starting value before any delete). These
    "latest so far" values come from two-level ordered scans over (customer, day) windows with
    carries from earlier days, and versions are numbered over a global sort, so a customer with a
    very long change history is still spread over many tasks. Customers without updates skip the
    scan and keep their single open version.
    """
    changed_ids = updates.select("User_ID").distinct()
    quiet = base.join(changed_ids, "User_ID", "left_anti").select(
        "User_ID", F.lit(1).cast("int").alias("version"), *ATTRIBUTES, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("is_current"))
    base = base.join(changed_ids, "User_ID", "left_semi")
    order_key = F.struct("changed_ts", "update_id")
    # The starting attributes enter the scan as upserts at a time before every update, so the scan
    # alone carries them forward (a later delete hides them like any upsert); no join by customer.
    start_rows = base.select(
        "User_ID", F.lit(-1).cast("long").alias("update_id"), F.lit("upsert").alias("op"),
        F.lit(START_OF_TIME).cast("timestamp_ntz").alias("changed_ts"), *ATTRIBUTES, F.lit(True).alias("_start"))
    events = updates.select("User_ID", "update_id", "op", "changed_ts", *ATTRIBUTES, F.lit(False).alias("_start"))
    u = start_rows.unionByName(events).withColumn("_bucket", time_bucket("changed_ts", bucket_seconds))
    is_upsert = F.col("op") == "upsert"
    specs = [
        ("_last_delete", F.when(F.col("op") == "delete", order_key), False),
        ("_last_upsert", F.when(is_upsert, order_key), False),
    ]
    for a in ATTRIBUTES:
        latest = F.when(is_upsert & F.col(a).isNotNull(), F.struct("changed_ts", "update_id", F.col(a).alias("v")))
        specs += [(f"_upto_{a}", latest, True), (f"_before_{a}", latest, False)]
    u = running_maxima(u, ["User_ID"], "_bucket", [F.col("changed_ts"), F.col("update_id")], specs)
    u = u.where(~F.col("_start"))

    seg = F.col("_last_delete")
    changed = F.lit(False)
    for a in ATTRIBUTES:
        for when_, col in (("after", f"_upto_{a}"), ("before", f"_before_{a}")):
            latest = F.col(col)
            u = u.withColumn(f"_{when_}_{a}", F.when(latest.isNotNull() & _after(latest, seg), latest.getField("v")))
        changed = changed | _null_safe_differs(F.col(f"_after_{a}"), F.col(f"_before_{a}"))
    present_before = F.col("_last_upsert").isNotNull() & _after(F.col("_last_upsert"), seg)
    u = u.withColumn("_present_before", present_before)
    u = u.withColumn("_opens", is_upsert & (~F.col("_present_before") | changed))
    u = u.withColumn("_closes", (F.col("op") == "delete") & F.col("_present_before"))

    # Marks in time order: the starting version, versions opened by upserts, and closing deletes.
    first_key = F.lit(-(1 << 62))
    opened = u.where("_opens").select(
        "User_ID", *[F.col(f"_after_{a}").alias(a) for a in ATTRIBUTES], F.col("changed_ts").alias("valid_from"),
        F.lit(True).alias("_is_version"), epoch_micros("changed_ts").alias("_k"), F.col("update_id").alias("_id"),
        F.col("changed_ts").alias("_ts"))
    initial = base.select("User_ID", *ATTRIBUTES, F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                          F.lit(True).alias("_is_version"), first_key.alias("_k"), F.lit(-1).cast("long").alias("_id"),
                          F.lit(None).cast("timestamp_ntz").alias("_ts"))
    closing = u.where("_closes").select(
        "User_ID", *[F.lit(None).alias(a) for a in ATTRIBUTES], F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(False).alias("_is_version"), epoch_micros("changed_ts").alias("_k"), F.col("update_id").alias("_id"),
        F.col("changed_ts").alias("_ts"))
    marks = initial.unionByName(opened).unionByName(closing)
    # valid_to is the time of the next mark: a running max over the marks in reverse order of the
    # negated keys, so the nearest later mark wins.
    marks = marks.withColumn("_rbucket", -F.floor(F.col("_k") / F.lit(bucket_seconds * 1_000_000)).cast("long"))
    nxt = F.struct((-F.col("_k")).alias("nk"), (-F.col("_id")).alias("nid"), F.col("_ts").alias("ts"))
    marks = running_maxima(marks, ["User_ID"], "_rbucket", [F.col("_k").desc(), F.col("_id").desc()],
                           [("_next", nxt, False)])
    versions = marks.where("_is_version").withColumn("valid_to", F.col("_next.ts"))
    numbered = group_positions(versions, ["User_ID"], [F.col("_k").asc(), F.col("_id").asc()])
    changed = numbered.select(
        "User_ID", F.col("_pos").cast("int").alias("version"), *ATTRIBUTES, "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"))
    return quiet.select(*changed.columns).unionByName(changed)


HISTORY = ("User_ID long, version int, Income double, Marital_Status string, Kidhome long, Teenhome long, Country string, "
           "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean")


def update_history(base: DataFrame, updates: DataFrame, changed: DataFrame, table: str, note: object = None) -> int:
    """Commit anew the histories of the customers in ``changed``; those of all others stay as they are.

    ``updates`` is the whole change feed: a late update may fall between versions that exist already.
    """
    changed = changed.select("User_ID").distinct()
    history = attribute_history(*[df.join(changed, "User_ID", "left_semi") for df in (base, updates)])
    return replace_rows(history, table, ["User_ID"], note=note)


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the attribute history table up to date with the change feed: one row per customer version."""
    table = output_path(spark, folder, "warehouse", "customer_history")
    base, mark = customer_attributes(spark, folder), last_note(spark, table)
    updates = read_table(spark, folder, "profile_updates")
    new, newest = landed_since(spark, table_path(folder, "profile_updates"), mark)
    changed = new.select("User_ID") if versions(spark, table) else new.select("User_ID").unionByName(base.select("User_ID"))
    update_history(base, updates, changed, table, newest)
    return read_rows(spark, table, HISTORY)
