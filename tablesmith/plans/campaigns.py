"""Campaign jobs: contact outcomes, response latency, conversion funnel, last-touch attribution and spend lift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith.functions.columns import canonical_channel, date_key, epoch_micros, hours_between
from tablesmith.operators.numbering import dense_keys
from tablesmith.operators.ordered import running_max, time_bucket
from tablesmith.operators.ranking import exact_percentiles
from tablesmith.plans.sales import events
from tablesmith.plans.visits import CHANNEL_SQL, visits
from tablesmith.session import output_path, stage_table
from tablesmith.sources.tables import read_table

ATTRIBUTION_WINDOW_DAYS = 7
VISIT_WINDOW_DAYS = 7
PURCHASE_WINDOW_DAYS = 14


def campaign_contact_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    contacts = read_table(spark, folder, "campaign_contacts")
    per = contacts.groupBy("campaign_no").agg(
        F.count(F.lit(1)).alias("n_contacts"),
        F.count_distinct("User_ID").alias("n_customers"),
        F.count("responded_ts").alias("n_responded"),
        F.sum(F.when(F.col("accepted"), 1).otherwise(0)).cast("long").alias("n_accepted"),
    )
    camp = read_table(spark, folder, "campaigns").select("campaign_no", "cost_per_contact")
    out = camp.join(per, "campaign_no", "left").fillna(0, ["n_contacts", "n_customers", "n_responded", "n_accepted"])
    total = F.col("n_contacts") * F.col("cost_per_contact")
    return out.select(
        F.col("campaign_no").cast("int"),
        F.col("n_contacts").cast("long"), F.col("n_customers").cast("long"),
        F.col("n_responded").cast("long"), F.col("n_accepted").cast("long"),
        total.alias("total_cost"),
        F.when(F.col("n_accepted") > 0, total / F.col("n_accepted")).alias("cost_per_acceptance"),
    )


CAMPAIGN_CONTACT_OUTCOMES_SQL = """
WITH p AS (SELECT campaign_no, count(*) AS n_contacts, count(DISTINCT User_ID) AS n_customers,
                  count(responded_ts) AS n_responded, CAST(sum(CASE WHEN accepted THEN 1 ELSE 0 END) AS BIGINT) AS n_accepted
           FROM campaign_contacts GROUP BY 1)
SELECT c.campaign_no, coalesce(p.n_contacts, 0) AS n_contacts, coalesce(p.n_customers, 0) AS n_customers,
       coalesce(p.n_responded, 0) AS n_responded, coalesce(p.n_accepted, 0) AS n_accepted,
       coalesce(p.n_contacts, 0) * c.cost_per_contact AS total_cost,
       CASE WHEN coalesce(p.n_accepted, 0) > 0 THEN p.n_contacts * c.cost_per_contact / p.n_accepted END AS cost_per_acceptance
FROM campaigns c LEFT JOIN p USING (campaign_no)
"""


def response_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of offer-to-response hours per campaign.

    Campaigns are few and large, so ranks come from a global sort rather than a per-campaign
    collection of values.
    """
    contacts = read_table(spark, folder, "campaign_contacts").where(F.col("responded_ts").isNotNull())
    lat = contacts.select("campaign_no", hours_between("sent_ts", "responded_ts").alias("latency"))
    out = exact_percentiles(lat, ["campaign_no"], "latency", {"p50_hours": 50, "p90_hours": 90},
                            count_name="n_responses", max_name="max_hours")
    return out.select(F.col("campaign_no").cast("int"), F.col("n_responses").cast("long"), "p50_hours", "p90_hours", "max_hours")


def _percentile_sql(value: str, pct: int) -> str:
    return f"max(CASE WHEN _r = CAST(floor((_n * {pct} + 99) / 100) AS BIGINT) THEN {value} END)"


RESPONSE_LATENCY_PERCENTILES_SQL = f"""
WITH l AS (SELECT campaign_no, (epoch_us(responded_ts) - epoch_us(sent_ts)) / 3600000000.0 AS h
           FROM campaign_contacts WHERE responded_ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY campaign_no ORDER BY h) AS _r, count(*) OVER (PARTITION BY campaign_no) AS _n FROM l)
SELECT campaign_no, count(*) AS n_responses, {_percentile_sql('h', 50)} AS p50_hours, {_percentile_sql('h', 90)} AS p90_hours,
       max(h) AS max_hours
FROM r GROUP BY campaign_no
"""


def reached_within(pairs: DataFrame, activity: DataFrame, ts: str, days: int, name: str) -> DataFrame:
    """Flag each (User_ID, campaign_no, first_sent) pair with activity in [first_sent, first_sent + days].

    A bucketed range join: each pair is expanded to the calendar days its window touches
    (days + 1 rows) and joined on (User_ID, day) with a per-customer-day summary of the activity
    (earliest and latest time), so no pair meets more than one summary row per day.
    """
    per_day = activity.groupBy("User_ID", F.to_date(ts).alias("_day")).agg(F.min(ts).alias("_dmin"), F.max(ts).alias("_dmax"))
    end = F.col("first_sent") + F.expr(f"INTERVAL {days} DAYS")
    windows = pairs.select("User_ID", "campaign_no", "first_sent", end.alias("_end")).withColumn(
        "_day", F.explode(F.sequence(F.to_date("first_sent"), F.to_date("_end"))))
    hits = windows.join(per_day, ["User_ID", "_day"]).where(
        (F.col("_dmax") >= F.col("first_sent")) & (F.col("_dmin") <= F.col("_end")))
    flagged = hits.select("User_ID", "campaign_no").distinct().withColumn(name, F.lit(True))
    return pairs.join(flagged, ["User_ID", "campaign_no"], "left").fillna(False, [name])


def campaign_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    contacts = read_table(spark, folder, "campaign_contacts")
    pairs = contacts.groupBy("User_ID", "campaign_no").agg(
        F.min("sent_ts").alias("first_sent"),
        F.max(F.coalesce(F.col("accepted"), F.lit(False))).alias("accepted"),
    )
    v = visits(spark, folder).where(F.col("User_ID").isNotNull()).select("User_ID", "visit_ts")
    p = events(spark, folder, "purchase").select("User_ID", "event_ts")
    flagged = reached_within(pairs, v, "visit_ts", VISIT_WINDOW_DAYS, "visited")
    flagged = reached_within(flagged, p, "event_ts", PURCHASE_WINDOW_DAYS, "purchased")
    return flagged.groupBy(F.col("campaign_no").cast("int").alias("campaign_no")).agg(
        F.count(F.lit(1)).alias("n_contacted"),
        F.sum(F.col("visited").cast("long")).alias("n_visited"),
        F.sum(F.col("purchased").cast("long")).alias("n_purchased"),
        F.sum(F.col("accepted").cast("long")).alias("n_accepted"),
    )


CAMPAIGN_CONVERSION_FUNNEL_SQL = """
WITH pairs AS (SELECT User_ID, campaign_no, min(sent_ts) AS first_sent, bool_or(coalesce(accepted, false)) AS accepted
               FROM campaign_contacts GROUP BY 1, 2),
v AS (SELECT DISTINCT * FROM web_visits),
e AS (SELECT DISTINCT * FROM purchase_events)
SELECT campaign_no, count(*) AS n_contacted,
  CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM v WHERE v.User_ID = pairs.User_ID AND v.visit_ts >= pairs.first_sent
                        AND v.visit_ts <= pairs.first_sent + INTERVAL 7 DAYS) THEN 1 ELSE 0 END) AS BIGINT) AS n_visited,
  CAST(sum(CASE WHEN EXISTS (SELECT 1 FROM e WHERE e.User_ID = pairs.User_ID AND e.event_type = 'purchase'
                        AND e.event_ts >= pairs.first_sent AND e.event_ts <= pairs.first_sent + INTERVAL 14 DAYS)
      THEN 1 ELSE 0 END) AS BIGINT) AS n_purchased,
  CAST(sum(CASE WHEN accepted THEN 1 ELSE 0 END) AS BIGINT) AS n_accepted
FROM pairs GROUP BY campaign_no
"""


_TOUCH = "struct<visit_ts:timestamp_ntz,visit_id:bigint,channel:string,ingest_ts:timestamp_ntz>"


def latest_touch(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Add ``touch``, the customer's latest visit up to each purchase, however long ago.

    Visits and purchases are merged per customer in time order (visits first at equal times) and
    the latest visit so far is carried forward with the bucketed ordered scan, an as-of join that
    never pairs a purchase with more than one visit.
    """
    p = purchases.select("User_ID", F.col("event_ts").alias("_ts"), F.lit(1).alias("_kind"),
                         F.col("event_id").alias("_id"), "amount", "ingest_ts", F.lit(None).cast(_TOUCH).alias("_touch"))
    t = touches.select("User_ID", F.col("visit_ts").alias("_ts"), F.lit(0).alias("_kind"), F.col("visit_id").alias("_id"),
                       F.lit(None).cast("double").alias("amount"), "ingest_ts",
                       F.struct("visit_ts", "visit_id", "channel", "ingest_ts").cast(_TOUCH).alias("_touch"))
    merged = p.unionByName(t).withColumn("_bucket", time_bucket("_ts"))
    scanned = running_max(merged, ["User_ID"], "_bucket", [F.col("_ts"), F.col("_kind"), F.col("_id")],
                          F.col("_touch"), "touch", inclusive=True)
    return scanned.where(F.col("_kind") == 1).select(
        "User_ID", F.col("_id").alias("event_id"), F.col("_ts").alias("event_ts"), "amount", "ingest_ts", "touch")


def touch_channel(touch: str, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> Column:
    """Channel of a purchase's touch, or ``direct`` when there is none in the days before ``event_ts``."""
    in_window = F.col(f"{touch}.visit_ts") >= F.col("event_ts") - F.expr(f"INTERVAL {window_days} DAYS")
    return F.when(in_window, F.col(f"{touch}.channel")).otherwise(F.lit("direct"))


def last_touch(purchases: DataFrame, touches: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Give each purchase the channel of its customer's latest visit in [event_ts - window, event_ts]."""
    return latest_touch(purchases, touches).select("User_ID", "event_id", "event_ts", "amount", touch_channel("touch", window_days).alias("channel"))


def identified_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of known customers with their clean channel."""
    return visits(spark, folder).where(F.col("User_ID").isNotNull()).select(
        "User_ID", "visit_id", "visit_ts", "ingest_ts", canonical_channel("source_channel").alias("channel"))


def last_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    credited = last_touch(events(spark, folder, "purchase"), identified_touches(spark, folder))
    return credited.groupBy("channel").agg(F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("amount"))


LAST_TOUCH_ATTRIBUTION_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM purchase_events WHERE event_type = 'purchase'),
v AS (SELECT DISTINCT visit_id, User_ID, visit_ts, {CHANNEL_SQL} AS channel FROM web_visits WHERE User_ID IS NOT NULL),
t AS (SELECT p.event_id, p.amount,
             (SELECT v.channel FROM v WHERE v.User_ID = p.User_ID AND v.visit_ts <= p.event_ts
                AND v.visit_ts >= p.event_ts - INTERVAL 7 DAYS ORDER BY v.visit_ts DESC, v.visit_id DESC LIMIT 1) AS ch
      FROM p)
SELECT coalesce(ch, 'direct') AS channel, count(*) AS n_purchases, sum(amount) AS amount FROM t GROUP BY 1
"""


# 2**40 microseconds are 12.7 days, more than the attribution window.
_LARGEST_BLOCK = 40


def touches_near(purchases: DataFrame, touches: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS) -> DataFrame:
    """Visits on the days that the attribution windows of their customer's purchases cover."""
    bought = F.to_date("event_ts")
    days = purchases.select("User_ID", F.explode(F.sequence(F.date_sub(bought, window_days), bought)).alias("_day")).distinct()
    return touches.withColumn("_day", F.to_date("visit_ts")).join(days, ["User_ID", "_day"], "left_semi").drop("_day")


def touch_when_landed(purchases: DataFrame, touches: DataFrame) -> DataFrame:
    """Per ``event_id`` the latest visit up to the purchase among those that had landed when it landed.

    Visits older than the attribution window may be missing. This asks for a maximum under two time
    limits at once. The time before a purchase is cut into blocks whose lengths are powers of two
    microseconds, one for each binary digit of its time. Inside a block only the landing time is left to
    compare, and that is an ordered scan. A purchase asks for about twenty blocks, so the work grows in
    proportion to the rows, also for one customer with a large share of them. Only visits near a purchase
    are put into blocks.
    """
    sizes = F.sequence(F.lit(0), F.lit(_LARGEST_BLOCK))
    end = epoch_micros("event_ts") + 1
    asked = purchases.select("User_ID", "event_id", "ingest_ts", end.alias("_end"), F.explode(sizes).alias("size"))
    block = F.expr("shiftright(_end, size)")
    # The last block before the largest ones begin closes the gap to earlier days.
    before = F.expr(f"shiftleft(shiftright(_end, {_LARGEST_BLOCK + 1}), 1) - 1")
    blocks = F.when(block % 2 == 1, F.array(block - 1)).otherwise(F.array().cast("array<bigint>"))
    blocks = F.when(F.col("size") == _LARGEST_BLOCK, F.concat(blocks, F.array(before))).otherwise(blocks)
    asked = asked.select("User_ID", "event_id", "ingest_ts", "size", F.explode(blocks).alias("block"))
    held = touches_near(purchases, touches).withColumn("size", F.explode(sizes)).withColumn("_t", epoch_micros("visit_ts")).withColumn("block", F.expr("shiftright(_t, size)"))
    held = held.where((F.col("block") % 2 == 0) | (F.col("size") == _LARGEST_BLOCK))
    key = ["User_ID", "size", "block"]
    held = held.join(asked.select(key).distinct(), key, "left_semi")
    touch = F.struct("visit_ts", "visit_id", "channel", "ingest_ts").cast(_TOUCH)
    merged = held.select(*key, "ingest_ts", F.lit(0).alias("_kind"), F.col("visit_id").alias("_id"), touch.alias("_touch")).unionByName(
        asked.select(*key, "ingest_ts", F.lit(1).alias("_kind"), F.col("event_id").alias("_id"), F.lit(None).cast(_TOUCH).alias("_touch")))
    merged = merged.withColumn("_bucket", time_bucket("ingest_ts"))
    scanned = running_max(merged, key, "_bucket", [F.col("ingest_ts"), F.col("_kind"), F.col("_id")], F.col("_touch"), "first_touch")
    return scanned.where(F.col("_kind") == 1).groupBy(F.col("_id").alias("event_id")).agg(F.max("first_touch").alias("first_touch"))


def late_visit_attribution_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per day whose channel changed because a visit landed after them.

    Only purchases whose latest visit had not landed yet need a second look for the visit known then.
    """
    touches = identified_touches(spark, folder)
    credited = stage_table(latest_touch(events(spark, folder, "purchase"), touches), "credited-purchases")
    unsettled = credited.where(F.col("touch.ingest_ts") > F.col("ingest_ts"))
    both = unsettled.join(touch_when_landed(unsettled, touches), "event_id")
    changed = both.where(touch_channel("touch") != touch_channel("first_touch"))
    day = F.to_date("event_ts").alias("purchase_date")
    total = credited.groupBy(day).agg(F.count(F.lit(1)).alias("n_purchases"))
    moved = changed.groupBy(day).agg(F.count(F.lit(1)).alias("n_changed"), F.sum("amount").alias("changed_amount"))
    out = total.join(moved, "purchase_date", "left")
    return out.select("purchase_date", "n_purchases", F.coalesce("n_changed", F.lit(0)).alias("n_changed"), F.coalesce("changed_amount", F.lit(0.0)).alias("changed_amount"))


LATE_VISIT_ATTRIBUTION_AUDIT_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM purchase_events WHERE event_type = 'purchase'),
v AS (SELECT DISTINCT visit_id, User_ID, visit_ts, ingest_ts, {CHANNEL_SQL} AS channel FROM web_visits WHERE User_ID IS NOT NULL),
t AS (SELECT p.event_id, p.event_ts, p.amount,
             coalesce(arg_max(v.channel, (v.visit_ts, v.visit_id)), 'direct') AS final_channel,
             coalesce(arg_max(v.channel, (v.visit_ts, v.visit_id)) FILTER (WHERE v.ingest_ts <= p.ingest_ts), 'direct') AS first_channel
      FROM p LEFT JOIN v ON v.User_ID = p.User_ID AND v.visit_ts <= p.event_ts AND v.visit_ts >= p.event_ts - INTERVAL 7 DAYS
      GROUP BY ALL)
SELECT CAST(event_ts AS DATE) AS purchase_date, count(*) AS n_purchases, count(*) FILTER (WHERE final_channel <> first_channel) AS n_changed,
       coalesce(sum(amount) FILTER (WHERE final_channel <> first_channel), 0.0) AS changed_amount
FROM t GROUP BY 1
"""


# Money sums are exact, so that a group without spend has none after subtraction as well.
_MONEY = "decimal(28,8)"


def spend_at_boundaries(daily: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``spent``: a customer's whole spend up to the end of each look-up's ``day``.

    ``daily`` has one row per customer and day. The difference of two look-ups is the spend of any period.
    """
    columns = [c for c in lookups.columns if c not in ("User_ID", "day")]
    rows = daily.withColumn("_asked", F.lit(False)).unionByName(lookups.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("User_ID").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    spent = F.coalesce(F.sum("amount").over(so_far), F.lit(0).cast(_MONEY))
    return rows.withColumn("spent", spent).where("_asked").select("User_ID", "day", *columns, "spent")


def campaign_spend_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Spend growth of each campaign's contacted customers against that of all others over the same days.

    Events are reduced once to daily sums; each campaign then costs three look-ups per contacted customer.
    """
    known = read_table(spark, folder, "marketing_raw").select("User_ID").distinct()
    spend = events(spark, folder).where(F.col("amount").isNotNull()).groupBy("User_ID", F.to_date("event_ts").alias("day")).agg(F.sum(F.col("amount").cast(_MONEY)).cast(_MONEY).alias("amount"))
    daily = stage_table(spend.join(known, "User_ID", "left_semi"), "daily-spend")
    campaigns = read_table(spark, folder, "campaigns").select("campaign_no", "start_date", "end_date")
    days = F.datediff("end_date", "start_date") + 1
    # A period's spend is that up to its last day less that up to the day before it.
    edges = F.array(*[F.struct(day.alias("day"), F.lit(before).alias("before"), F.lit(during).alias("during")) for day, before, during in (
        (F.date_sub("start_date", days + 1), -1, 0), (F.date_sub("start_date", 1), 1, -1), (F.col("end_date"), 0, 1))])
    edges = campaigns.select(F.col("campaign_no").cast("int"), F.explode(edges).alias("edge")).select("campaign_no", "edge.*")

    def sums(at_edges: DataFrame, who: str) -> DataFrame:
        return at_edges.groupBy("campaign_no").agg(*[F.sum(F.col(p) * F.col("spent")).alias(f"{who}_{p}") for p in ("before", "during")])

    contacted = read_table(spark, folder, "campaign_contacts").select("User_ID", F.col("campaign_no").cast("int")).distinct().join(known, "User_ID", "left_semi")
    reached = sums(spend_at_boundaries(daily, contacted.join(edges, "campaign_no")), "contacted")
    everyone = daily.groupBy("day").agg(F.sum("amount").cast(_MONEY).alias("amount")).withColumn("User_ID", F.lit(0).cast("long"))
    everyone = sums(spend_at_boundaries(everyone, edges.withColumn("User_ID", F.lit(0).cast("long"))), "all")
    counts = contacted.groupBy("campaign_no").agg(F.count(F.lit(1)).alias("n_contacted"))
    out = everyone.join(reached, "campaign_no", "left").join(counts, "campaign_no", "left").fillna(0, ["n_contacted"])
    out = out.withColumn("n_others", F.lit(known.count()) - F.col("n_contacted"))
    for p in ("before", "during"):
        inside = F.coalesce(f"contacted_{p}", F.lit(0).cast(_MONEY))
        out = out.withColumn(f"others_{p}", F.try_divide((F.col(f"all_{p}") - inside).cast("double"), "n_others"))
        out = out.withColumn(f"contacted_{p}", F.try_divide(inside.cast("double"), "n_contacted"))
    usable = (F.col("contacted_before") > 0) & (F.col("others_before") > 0) & (F.col("others_during") > 0)
    lift = F.when(usable, (F.col("contacted_during") / F.col("contacted_before")) / (F.col("others_during") / F.col("others_before")))
    return out.select("campaign_no", "n_contacted", "n_others", "contacted_before", "contacted_during", "others_before", "others_during", lift.alias("lift"))


CAMPAIGN_SPEND_LIFT_SQL = """
WITH c AS (SELECT DISTINCT User_ID FROM marketing_raw),
e AS (SELECT User_ID, CAST(event_ts AS DATE) AS day, amount FROM (SELECT DISTINCT * FROM purchase_events)),
g AS (SELECT k.campaign_no, k.start_date, k.end_date, k.end_date - k.start_date + 1 AS days, c.User_ID,
             EXISTS (SELECT 1 FROM campaign_contacts x WHERE x.User_ID = c.User_ID AND x.campaign_no = k.campaign_no) AS contacted
      FROM campaigns k CROSS JOIN c),
s AS (SELECT g.campaign_no, g.User_ID, any_value(g.contacted) AS contacted,
             coalesce(sum(e.amount) FILTER (WHERE e.day < g.start_date), 0) AS b, coalesce(sum(e.amount) FILTER (WHERE e.day >= g.start_date), 0) AS d
      FROM g LEFT JOIN e ON e.User_ID = g.User_ID AND e.day BETWEEN g.start_date - CAST(g.days AS INTEGER) AND g.end_date GROUP BY 1, 2),
m AS (SELECT CAST(campaign_no AS INTEGER) AS campaign_no, count(*) FILTER (WHERE contacted) AS n_contacted, count(*) FILTER (WHERE NOT contacted) AS n_others,
             avg(b) FILTER (WHERE contacted) AS contacted_before, avg(d) FILTER (WHERE contacted) AS contacted_during,
             avg(b) FILTER (WHERE NOT contacted) AS others_before, avg(d) FILTER (WHERE NOT contacted) AS others_during FROM s GROUP BY 1)
SELECT *, CASE WHEN contacted_before > 0 AND others_before > 0 AND others_during > 0
               THEN (contacted_during / contacted_before) / (others_during / others_before) END AS lift FROM m
"""


def contact_facts(contacts: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """One fact row per campaign contact with date keys, the customer's surrogate key (null for ids
    without a customer), response latency and whether it re-sends an earlier offer of the same
    campaign to the same customer. The first contact of each pair comes from an aggregate, not a
    window over the pair."""
    first = contacts.groupBy("User_ID", "campaign_no").agg(F.min(F.struct("sent_ts", "contact_id")).alias("_first"))
    tagged = contacts.join(first, ["User_ID", "campaign_no"]).join(customer_keys, "User_ID", "left")
    return tagged.select(
        "contact_id", "customer_key", "User_ID", F.col("campaign_no").cast("int"),
        date_key("sent_ts").alias("sent_date_key"),
        F.when(F.col("responded_ts").isNotNull(), date_key("responded_ts")).alias("responded_date_key"),
        "channel", "accepted",
        F.when(F.col("responded_ts").isNotNull(), hours_between("sent_ts", "responded_ts")).alias("response_hours"),
        (F.col("contact_id") != F.col("_first.contact_id")).alias("is_resend"),
    )


def campaign_contact_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Write the campaign contact fact table of the warehouse and return it."""
    keys = dense_keys(read_table(spark, folder, "marketing_raw"), "User_ID", "customer_key")
    out = contact_facts(read_table(spark, folder, "campaign_contacts"), keys)
    path = output_path(spark, folder, "warehouse", "campaign_contact_fact")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


CAMPAIGN_CONTACT_FACT_SQL = """
WITH k AS (SELECT User_ID, row_number() OVER (ORDER BY User_ID) AS customer_key
           FROM (SELECT DISTINCT User_ID FROM marketing_raw WHERE User_ID IS NOT NULL)),
f AS (SELECT User_ID, campaign_no, arg_min(contact_id, (sent_ts, contact_id)) AS first_id FROM campaign_contacts GROUP BY 1, 2)
SELECT c.contact_id, k.customer_key, c.User_ID, c.campaign_no,
       CAST(strftime(c.sent_ts, '%Y%m%d') AS INTEGER) AS sent_date_key,
       CAST(strftime(c.responded_ts, '%Y%m%d') AS INTEGER) AS responded_date_key,
       c.channel, c.accepted,
       (epoch_us(c.responded_ts) - epoch_us(c.sent_ts)) / 3600000000.0 AS response_hours,
       c.contact_id <> f.first_id AS is_resend
FROM campaign_contacts c JOIN f USING (User_ID, campaign_no) LEFT JOIN k USING (User_ID)
"""
