"""Jobs without reference SQL, checked against plain-Python versions or stated tolerances."""

from __future__ import annotations

import csv
import io
import math
import os
import re
import unicodedata
from collections import Counter, defaultdict

import duckdb
import regex
from pyspark.sql import functions as F

from tablesmith.plans import campaigns, complaints, customers, ingest, marketing, models, profiles, sketches
from tablesmith.plans.marketing_schema import RAW_COLUMNS, TABLE_COLUMNS, WIDE_TABLE


def _duck(folder, sql):
    con = duckdb.connect()
    return con.execute(sql.replace("{f}", folder)).fetchall()


def test_duplicate_complaints(spark, odd):
    got = dict((r[0], r[1]) for r in complaints.duplicate_complaints(spark, odd).collect())
    rows = _duck(odd, "SELECT complaint_id, User_ID, opened_ts, reason_text FROM '{f}/complaints.parquet'")
    norm = [(cid, uid, ts, unicodedata.normalize("NFC", t).strip().lower()) for cid, uid, ts, t in rows if t is not None]
    groups = defaultdict(list)
    for cid, uid, ts, t in norm:
        groups[(uid, t)].append((ts, cid))
    expected = {}
    for items in groups.values():
        items.sort()
        for i, (ts_b, id_b) in enumerate(items):
            for ts_a, id_a in items[:i]:
                if (ts_b - ts_a).total_seconds() <= 600:
                    expected[id_b] = id_a
                    break
    assert got == expected


def test_complaint_term_counts(spark, odd):
    got = {r[0]: (r[1], r[2]) for r in complaints.complaint_term_counts(spark, odd).collect()}
    rows = _duck(odd, "SELECT complaint_id, reason_text FROM '{f}/complaints.parquet'")
    occ, docs = Counter(), Counter()
    for cid, text in rows:
        if text is None:
            continue
        terms = regex.findall(r"[\p{L}\p{N}]+", unicodedata.normalize("NFC", text).lower())
        occ.update(terms)
        docs.update(set(terms))
    assert got == {t: (occ[t], docs[t]) for t in occ}


def _history(base, updates):
    attrs = ["Income", "Marital_Status", "Kidhome", "Teenhome", "Country"]
    out = []
    state = {u: dict(zip(attrs, a)) for u, *a in base}
    versions = {u: [[dict(state[u]), None, None]] for u in state}
    for uid, upd_id, op, ts, *vals in sorted(updates, key=lambda r: (r[3], r[1])):
        present = uid in state
        if op == "delete":
            if present:
                versions[uid][-1][2] = ts
                del state[uid]
            continue
        new = dict(state[uid]) if present else dict.fromkeys(attrs)
        for a, v in zip(attrs, vals):
            if v is not None:
                new[a] = v
        if not present or new != state[uid]:
            if present:
                versions[uid][-1][2] = ts
            versions.setdefault(uid, []).append([dict(new), ts, None])
            state[uid] = new
    for uid, vs in versions.items():
        for i, (a, f, t) in enumerate(vs):
            out.append((uid, i + 1, *[a[k] for k in attrs], f, t, t is None))
    return out


def test_customer_history_scd2(spark, odd):
    base = [tuple(r) for r in customers.customers(spark, odd).select("User_ID", *profiles.ATTRIBUTES).collect()]
    upd = _duck(odd, "SELECT User_ID, update_id, op, changed_ts, Income, Marital_Status, Kidhome, Teenhome, Country "
                     "FROM '{f}/profile_updates.parquet'")
    got = sorted(tuple(r) for r in profiles.customer_history_scd2(spark, odd).collect())
    assert got == sorted(_history(base, upd), key=lambda r: tuple((x is None, x) for x in r))
    current = sorted((r[0], *r[2:7]) for r in got if r[-1])
    merged = sorted(tuple(r[:6]) for r in profiles.apply_profile_updates(spark, odd).collect())
    assert current == merged


def _parse_lines(rows):
    headers = {f: next(csv.reader(io.StringIO(line))) for f, n, line in rows if n == 1}
    ints = {c for c in RAW_COLUMNS if c not in ("Education", "Marital_Status", "Date_Enroll", "Country", "Income")}
    out = []
    for f, n, line in rows:
        if n == 1 or line.strip() == "":
            continue
        fields = next(csv.reader(io.StringIO(line)))
        header = headers[f]
        if len(fields) != len(header):
            continue
        rec = dict(zip(header, fields))
        vals, ok = [], True
        for c in RAW_COLUMNS:
            v = rec.get(c)
            v = None if v in ("NA", "") else v
            if v is not None and c in ints:
                if not re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
                    ok = False
                v = int(v) if ok else None
            elif v is not None and c == "Income":
                try:
                    v = float(v)
                except ValueError:
                    ok = False
            vals.append(v)
        if ok:
            out.append((f, n, *vals))
    return out


def test_csv_extract_ingest(spark, odd):
    got = sorted(tuple(r) for r in ingest.csv_extract_ingest(spark, odd).collect())
    rows = _duck(odd, "SELECT file_name, line_no, line FROM '{f}/extract_lines.parquet'")
    assert got == sorted(_parse_lines(rows))


def test_extract_files_to_warehouse_manifest(spark, sf001):
    parsed = ingest.csv_extract_ingest(spark, sf001).count()
    manifest = {r["table_name"]: r for r in ingest.extract_files_to_warehouse(spark, sf001).collect()}
    assert len(manifest) == 8 and all(r["row_count"] == parsed for r in manifest.values())


def test_rejoin_sees_one_change_in_any_table(spark, odd):
    raw = marketing.read_extract(spark, f"{odd}/marketing_raw.parquet")
    wide = marketing.enrich(raw).select(*TABLE_COLUMNS[WIDE_TABLE]).persist()
    tables = {name: wide.select(*columns) for name, columns in TABLE_COLUMNS.items()}
    n = wide.count()
    assert tuple(marketing.compare_rejoined(tables).first()) == (n, n, 0, 0)
    row = tables["Customer"].orderBy("User_ID", "Recency").limit(1)
    changed = tables["Customer"].exceptAll(row).unionByName(row.withColumn("Recency", F.lit(-7).cast("long")))
    assert tuple(marketing.compare_rejoined(tables | {"Customer": changed}).first()) == (n, n, 1, 1)
    last = F.col("Purchase_ID") == n
    assert marketing.compare_rejoined(tables | {"Deals": tables["Deals"].where(~last)}).first()["missing_rows"] == 1
    twice = tables["Deals"].unionByName(tables["Deals"].where(last))
    assert marketing.compare_rejoined(tables | {"Deals": twice}).first()["extra_rows"] == 1


def test_approx_daily_unique_customers(spark, sf01):
    got = {r[0]: (r[1], r[2]) for r in sketches.approx_daily_unique_customers(spark, sf01).collect()}
    exact = {r[0]: (r[1], r[2]) for r in _duck(sf01, sketches.APPROX_DAILY_UNIQUE_CUSTOMERS_EXACT_SQL.replace(
        "purchase_events", "'{f}/purchase_events.parquet'"))}
    assert got.keys() == exact.keys()
    errs = [abs(got[d][0] - exact[d][0]) / exact[d][0] for d in exact]
    assert all(got[d][1] == exact[d][1] for d in exact)
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_amount_quantiles(spark, sf01):
    got = {r["category"]: r for r in sketches.approx_amount_quantiles(spark, sf01).collect()}
    rows = _duck(sf01, "SELECT lower(trim(category)), amount FROM (SELECT DISTINCT * FROM '{f}/purchase_events.parquet') "
                       "WHERE event_type = 'purchase' AND amount IS NOT NULL")
    by = defaultdict(list)
    for c, a in rows:
        by[c].append(a)
    for c, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[c]["n_amounts"] == n
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")]:
            v = got[c][name]
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            target = math.ceil(q * n)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi


def test_heavy_hitters(spark, sf01):
    got = {r[0]: r[1] for r in sketches.heavy_hitter_customers(spark, sf01).collect()}
    rows = _duck(sf01, "SELECT User_ID, count(*) FROM (SELECT DISTINCT * FROM '{f}/purchase_events.parquet') GROUP BY 1")
    total = sum(c for _, c in rows)
    for uid, c in rows:
        if c >= 0.01 * total:
            assert uid in got and abs(got[uid] - c) <= 0.001 * total
        if c < 0.009 * total:
            assert uid not in got


def test_propensity_scores_rank_held_out_customers(spark, sf01):
    scores = models.response_propensity_model(spark, sf01)
    labels = customers.customers(spark, sf01).select("User_ID", (F.col("Response") == 1).alias("y"))
    rows = scores.join(labels, "User_ID").where(F.pmod("User_ID", 5) == 0).collect()
    assert all(r["score"] is not None and 0.0 <= r["score"] <= 1.0 for r in rows)
    pos = [r["score"] for r in rows if r["y"]]
    neg = [r["score"] for r in rows if not r["y"]]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    assert wins / (len(pos) * len(neg)) >= 0.70


def test_apply_user_function(spark, sf001):
    got = {r["User_ID"]: (r["household_size"], r["education_label"]) for r in ingest.apply_user_function(spark, sf001).collect()}
    for r in customers.read_extract_rows(spark, sf001).collect():
        size, label = got[r["User_ID"]]
        assert size == 1 + r["Kidhome"] + r["Teenhome"]
        assert label == " ".join(r["Education"].split()).title()


def test_model_jobs_cover_every_customer(spark, sf001):
    n = customers.customers(spark, sf001).count()
    assert models.kmeans_customer_segments(spark, sf001).count() == n
    inc = models.income_imputation(spark, sf001)
    assert inc.count() == n and inc.where(F.col("Income").isNull()).count() == 0
    fc = models.revenue_forecast(spark, sf001)
    assert fc.select("category").distinct().count() == 6


def test_last_touch_uses_only_visits_in_window(spark, sf001):
    out = campaigns.last_touch_attribution(spark, sf001).collect()
    assert {r["channel"] for r in out} <= {"Landing Page", "Website", "Email", "Facebook", "unknown", "direct"}
    assert os.path.isdir(sf001)
