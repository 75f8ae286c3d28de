"""A plain-Python statement of the staging and replay rules, row by row.

Written independently of the Spark code, for tests only: it applies the
batches one after another to a dict holding the fact.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

DEC = re.compile(r"[0-9]*\.?[0-9]+")
INT = re.compile(r"[0-9]+")
US = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
TIME = re.compile(r"([0-9]{2}):([0-9]{2})")

DECIMALS = {"unit_price": (10, 2), "tax_5_percent": (10, 4), "total": (10, 4), "cogs": (10, 2),
            "gross_margin_percentage": (10, 6), "gross_income": (10, 4), "rating": (3, 1)}
RAW = {"invoice_id": "invoice_id_text", "branch": "branch_text", "city": "city_text",
       "customer_type": "customer_type_text", "gender": "gender_text", "product_line": "product_line_text",
       "unit_price": "unit_price_text", "quantity": "quantity_text", "tax_5_percent": "tax_text",
       "total": "total_text", "date": "date_text", "time": "time_text", "payment": "payment_text",
       "cogs": "cogs_text", "gross_margin_percentage": "gross_margin_text",
       "gross_income": "gross_income_text", "rating": "rating_text"}
LIMITS = {"invoice_id": 50, "customer_type": 50, "payment": 50, "city": 100, "product_line": 100,
          "gender": 10, "branch": 1}
UPDATED = ["branch", "city", "customer_type", "product_line", "unit_price", "quantity", "total",
           "payment", "rating"]
KEPT = ["gender", "tax_5_percent", "date", "time", "cogs", "gross_margin_percentage", "gross_income"]


def parse(row: dict) -> tuple[dict, bool]:
    """Typed values of one raw row and whether any value is unconvertible."""
    out, bad = {}, False
    for name, raw in RAW.items():
        t = row[raw]
        if name in ("invoice_id", "city", "customer_type", "gender", "product_line"):
            out[name] = None if t == "" else t
        elif name == "branch":
            out[name] = t.strip(" ").upper()
        elif name == "payment":
            out[name] = t.strip(" ")
        elif name in DECIMALS:
            p, s = DECIMALS[name]
            out[name] = None
            if DEC.fullmatch(t):
                q = Decimal(t).quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
                if q < Decimal(10) ** (p - s):
                    out[name] = q
                else:
                    bad = True
        elif name == "quantity":
            out[name] = None
            if INT.fullmatch(t):
                if int(t) <= 2147483647:
                    out[name] = int(t)
                else:
                    bad = True
        elif name == "date":
            out[name] = None
            m = US.fullmatch(t)
            parts = (int(m.group(3)), int(m.group(1)), int(m.group(2))) if m else None
            m = ISO.fullmatch(t)
            parts = (int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else parts
            if parts:
                try:
                    out[name] = dt.date(*parts)
                except ValueError:
                    bad = True
        elif name == "time":
            out[name] = None
            m = TIME.fullmatch(t)
            if m:
                h, mi = int(m.group(1)), int(m.group(2))
                if (h <= 23 and mi <= 59) or t == "24:00":
                    out[name] = t + ":00"
                else:
                    bad = True
    return out, bad


def valid(r: dict) -> bool:
    return (r["date"] is not None and r["quantity"] is not None and r["quantity"] > 0
            and r["unit_price"] is not None and r["unit_price"] >= 0
            and r["total"] is not None and r["total"] >= 0
            and r["payment"] in ("Cash", "Credit card", "Ewallet"))


def stage(rows: list[dict]) -> tuple[str | None, list[dict]]:
    """(failed check or None, staged rows with raw_id) of one batch's raw rows."""
    latest, conv = {}, False
    for row in sorted(rows, key=lambda r: r["raw_id"]):
        typed, bad = parse(row)
        if typed["invoice_id"] is None:
            continue
        conv = conv or bad
        typed["raw_id"] = row["raw_id"]
        latest[typed["invoice_id"]] = typed
    survivors = [r for r in latest.values() if valid(r)]
    if conv:
        return "conversion", []
    for r in survivors:
        for c, n in LIMITS.items():
            if r[c] is not None and len(r[c].rstrip(" ")) > n:
                return "length", []
    if not survivors:
        return "empty", []
    for r in survivors:
        for c, n in LIMITS.items():
            if r[c] is not None and len(r[c]) > n:
                r[c] = r[c][:n]
    return None, survivors


def replay(raw_rows: list[dict], fact_rows: list[dict]):
    """Sequential replay: final fact by key, per-batch stats and lineage."""
    fact = {r["invoice_id"]: dict(r) for r in fact_rows}
    batches: dict[int, list[dict]] = {}
    for r in raw_rows:
        batches.setdefault(r["batch_no"], []).append(r)
    stats, lineage, history, drift = {}, {}, [], {}
    for b in sorted(batches):
        check, staged = stage(batches[b])
        if check:
            continue
        landed = batches[b][0]["landed_at"]
        inserted = 0
        for s in staged:
            k = s["invoice_id"]
            action = "update" if k in fact else "insert"
            changed = None
            if k in fact:
                changed = sorted(c for c in UPDATED if fact[k][c] != s[c])
            version = (lineage[k][3] if k in lineage else 0) + 1
            history.append((k, b, s["raw_id"], version, action, batches[b][0]["landed_at"], changed))
            if k in fact:
                for c in KEPT:
                    if fact[k][c] != s[c]:
                        drift[(b, c)] = drift.get((b, c), 0) + 1
            if k in fact:
                for c in UPDATED:
                    fact[k][c] = s[c]
            else:
                inserted += 1
                fact[k] = {c: s[c] for c in RAW}
            fact[k]["loaded_at"] = landed
            prev = lineage.get(k)
            lineage[k] = (b, s["raw_id"], action, (prev[3] if prev else 0) + 1)
        revenue = sum((r["total"] for r in fact.values() if r["total"] is not None), Decimal(0))
        stats[b] = (len(staged), inserted, len(staged) - inserted, len(fact), revenue)
    replay.history = history
    replay.drift = drift
    return fact, stats, lineage
