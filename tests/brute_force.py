"""Plain-Python models of the import and ledger jobs, row by row.

They follow the behaviour the jobs reproduce -- one row at a time, in file or
sequence order, with dictionaries for lookups -- and serve as independent
references for the set-based Spark versions.
"""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import re

import pyarrow.parquet as pq


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_csv_text(text: str) -> list[dict]:
    if text.startswith("\ufeff"):
        text = text[1:]
    return list(csv.DictReader(io.StringIO(text, newline="")))


def parse_time(text: str):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_demand(uploads: list[dict]) -> list[dict]:
    rows = []
    for u in uploads:
        if u["form"] != "demand":
            continue
        for i, r in enumerate(read_csv_text(u["content"]), start=1):
            def get(k):
                return (r.get(k) or "").strip()
            status = get("Status").lower()
            order_id = get("Order ID")
            if status == "cancelled" or not order_id:
                continue
            rows.append({"upload_id": u["upload_id"], "row_no": i, "order_id": order_id,
                         "inventory_id": get("Inventory ID"), "product": get("Product"), "brand": get("Brand"),
                         "size": get("Size"), "status": status, "order_date": parse_time(get("Created At"))})
    return rows


def classify(title: str, rules: list[dict]) -> tuple:
    t = title.lower()
    best = {}
    for r in sorted(rules, key=lambda r: (r["rule_set"], r["priority"])):
        if r["rule_set"] in best:
            continue
        kw = r["keyword"]
        if r["match_kind"] == "word":
            hit = re.search(r"(?<!\w)" + re.escape(kw) + r"(?!\w)", t) is not None
        else:
            hit = kw in t
        if hit:
            best[r["rule_set"]] = r["label"]
    return best.get("garment"), best.get("color")


def resolve(product: str, size: str, mappings: list[dict], blanks: list[dict], rules: list[dict],
            max_tier: int = 4) -> tuple:
    garment, color = classify(product, rules)
    hits = [m["blank_id"] for m in mappings if m["product"] == product and m["size"] == size]
    if hits:
        return garment, color, min(hits), 1
    if garment is None:
        return garment, color, None, None
    active = [b for b in blanks if b["is_active"] is True and b["size"] == size]
    def low(v):
        return v.lower() if v is not None else None
    if color is not None:
        hits = [b["blank_id"] for b in active if low(b["garment_type"]) == garment.lower()
                and low(b["color"]) == color.lower()]
        if hits:
            return garment, color, min(hits), 2
    hits = [b["blank_id"] for b in active if low(b["garment_type"]) == garment.lower()]
    if hits:
        return garment, color, min(hits), 3
    if max_tier >= 4:
        suggested = f"{color} {garment}" if color else garment
        hits = [b["blank_id"] for b in active if suggested.lower() in b["blank_name"].lower()]
        if hits:
            return garment, color, min(hits), 4
    return garment, color, None, None


def import_uploads(folder: str) -> dict:
    """The upload import, file by file and row by row."""
    uploads = sorted(load(folder, "csv_uploads"), key=lambda u: (u["uploaded_at"], u["upload_id"]))
    blanks = load(folder, "blanks")
    mappings = load(folder, "sku_mappings")
    rules = load(folder, "keyword_rules")
    stock = {b["blank_id"]: b["current_stock"] for b in blanks}
    parsed = parse_demand(uploads)
    cache = {}
    seen_hashes, seen_orders = set(), set()
    demand, movements, batches = [], [], []
    for u in uploads:
        if u["form"] != "demand":
            continue
        digest = hashlib.sha256(u["content"].encode("utf-8")).hexdigest()
        if digest in seen_hashes:
            continue
        seen_hashes.add(digest)
        rows = [r for r in parsed if r["upload_id"] == u["upload_id"]]
        if not rows:
            continue
        counts = {"deducted": 0, "unmapped": 0, "skipped": 0}
        for r in rows:
            if r["order_id"] in seen_orders:
                counts["skipped"] += 1
                continue
            seen_orders.add(r["order_id"])
            key = (r["product"], r["size"])
            if key not in cache:
                cache[key] = resolve(r["product"], r["size"], mappings, blanks, rules)
            blank_id = cache[key][2]
            demand.append({**r, "blank_id": blank_id, "tier": cache[key][3], "uploaded_at": u["uploaded_at"]})
            if blank_id is None:
                counts["unmapped"] += 1
                continue
            counts["deducted"] += 1
            if stock.get(blank_id) is not None:
                stock[blank_id] -= 1
            movements.append({"order_id": r["order_id"], "blank_id": blank_id, "balance_after": stock.get(blank_id),
                              "reference_id": u["upload_id"], "movement_date": u["uploaded_at"].date()})
        batches.append({"batch_id": u["upload_id"], "file_hash": digest, "order_count": len(rows), **counts})
    return {"demand": demand, "movements": movements, "batches": batches, "resolution": cache}


def stock_ledger(folder: str) -> dict:
    """Counts and receipts applied one event at a time in ``seq`` order."""
    blanks = load(folder, "blanks")
    events = sorted(load(folder, "inventory_events"), key=lambda e: e["seq"])
    stock = {b["blank_id"]: b["current_stock"] for b in blanks}
    orders, adjustments, receipts, moves = {}, [], [], {}
    for e in events:
        if e["event_type"] == "restock_order" and e["blank_id"] in stock:
            orders[e["restock_id"]] = e
        elif e["event_type"] == "stock_count" and e["blank_id"] in stock:
            before = stock[e["blank_id"]]
            stock[e["blank_id"]] = e["quantity"]
            adjustments.append({"seq": e["seq"], "quantity": e["quantity"] - (before or 0),
                                "balance_after": e["quantity"]})
            moves[e["blank_id"]] = moves.get(e["blank_id"], 0) + 1
        elif e["event_type"] == "receipt" and e["restock_id"] in orders:
            order = orders[e["restock_id"]]
            qty = e["quantity"] if e["quantity"] is not None else order["quantity"]
            b = order["blank_id"]
            stock[b] = stock[b] + qty if stock[b] is not None else None
            receipts.append({"seq": e["seq"], "quantity": qty, "balance_after": stock[b]})
            moves[b] = moves.get(b, 0) + 1
    return {"stock": stock, "adjustments": adjustments, "receipts": receipts, "moves": moves}
