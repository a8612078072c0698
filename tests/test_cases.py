"""Hand-worked cases: each input is tiny and built here, each expectation worked out by hand."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from loomledger.operators import order_reports as reports
from loomledger.operators import orders as order_ops
from loomledger.operators.classify import classify_titles
from loomledger.operators.demand import DemandImport
from loomledger.sources.order_feed import counted_payloads, read_order_feed
from loomledger.sources.stock_sheet import unpivot_stock_sheet
from tests import brute_force
from tests.builders import (BLANKS, CELLS, MAPPINGS, PAYLOADS, RULES, UPLOADS, T0, blank, order_json,
                            payload_rows, rule)


def _orders(spark, docs):
    return order_ops.order_snapshot(counted_payloads(spark.createDataFrame(payload_rows(docs), PAYLOADS)))


def _kpi_orders(spark):
    def o(oid, pay, ful, day, total, cancelled=False):
        fields = {"fulfillment_status": ful, "total_price": total,
                  "created_at": f"2025-03-{day:02d}T10:00:00+05:30"}
        if pay != "<absent>":
            fields["financial_status"] = pay
        if cancelled:
            fields["cancelled_at"] = "2025-03-10T12:00:00+05:30"
        return order_json(oid, **fields)
    docs = [("A", o(1, "paid", "unfulfilled", 10, "100.00")), ("A", o(2, "pending", "fulfilled", 9, "50.00")),
            ("A", o(3, "refunded", "fulfilled", 9, "70.00")), ("B", o(4, "paid", "partial", 10, "30.00", True)),
            ("C", o(5, None, "unfulfilled", 10, "20.00")), ("D", o(1, "", "unfulfilled", 10, "50.00"))]
    return _orders(spark, docs)


def test_dashboard_counts_differ_from_order_page(spark):
    orders = _kpi_orders(spark)
    k = reports.dashboard_kpis(orders, dt.date(2025, 3, 10)).first()
    assert (k.total_orders, k.unfulfilled_orders, k.fulfilled_orders, k.partial_orders, k.store_count,
            k.today_orders, k.yesterday_orders, k.change_pct) == (3, 2, 2, 1, 3, 2, 1, 100.0)
    s = reports.order_stats(orders).first()
    assert (s.total_orders, s.unfulfilled, s.fulfilled, s.partial, s.paid, s.pending_payment, s.store_count,
            s.total_revenue) == (3, 2, 1, 0, 1, 1, 2, decimal.Decimal("200.00"))


def test_sales_share_and_run_rate(spark):
    scope = reports.sales_scope(_kpi_orders(spark), dt.date(2025, 3, 1), dt.date(2025, 3, 31))
    t = reports.sales_totals(scope).first()
    assert (t.total_orders, t.total_sales, t.brands_with_sales, t.active_days) == (3, decimal.Decimal("200.00"), 2, 2)
    rows = {r.store_prefix: r for r in reports.sales_by_store(scope).collect()}
    assert rows["A"].total_sales == decimal.Decimal("150.00") and rows["A"].daily_run_rate == 75.0
    assert rows["A"].share_pct == 75.0 and rows["D"].share_pct == 25.0 and rows["A"].rank == 1


def test_absent_and_null_keys_differ(spark):
    docs = [("S", order_json(10, phone="", customer={"phone": "+91 1"}, created_at="2025-03-01T23:30:00-05:00")),
            ("S", order_json(11, financial_status=None, customer=None))]
    rows = {r.order_id: r for r in _orders(spark, docs).collect()}
    assert rows[10].financial_status == "" and rows[11].financial_status is None
    assert rows[10].phone == "+91 1"
    assert rows[10].created_at == dt.datetime(2025, 3, 1, 23, 30)
    assert rows[10].currency == "INR" and rows[10].total_price == decimal.Decimal("0.00")
    assert rows[11].customer_first_name == "" and rows[11].customer_id is None
    live = {r.order_id for r in _orders(spark, docs).filter(order_ops.is_live()).collect()}
    assert live == {10}


def test_last_arrival_wins_and_lines_are_kept(spark):
    first = order_json(7, updated_at="2025-03-05T00:00:00Z", fulfillment_status="partial",
                       line_items=[{"id": 1, "title": "A", "product_id": 100, "quantity": 1},
                                   {"id": 2, "title": "B", "product_id": 200}],
                       fulfillments=[{"id": 9, "status": "open", "tracking_urls": [], "tracking_url": "u1",
                                      "created_at": "2025-03-02T00:00:00Z"}])
    later = order_json(7, updated_at="2025-03-01T00:00:00Z", fulfillment_status=None,
                       line_items=[{"id": 2, "title": "B2", "product_id": 999, "quantity": None}],
                       fulfillments=[{"id": 9, "status": "success", "tracking_urls": ["u2"],
                                      "created_at": "2025-03-04T00:00:00Z"}])
    df = spark.createDataFrame(payload_rows([("S", first), ("S", later)]), PAYLOADS)
    counted = counted_payloads(df)
    order = order_ops.order_snapshot(counted).first()
    assert order.fulfillment_status == "unfulfilled"
    assert order.source_updated_at == dt.datetime(2025, 3, 1)
    lines = {r.line_item_id: r for r in order_ops.line_items_snapshot(counted).collect()}
    assert set(lines) == {1, 2}
    assert lines[2].title == "B2" and lines[2].product_id == 200 and lines[2].quantity is None
    assert lines[1].quantity == 1 and lines[1].line_no == 1 and lines[2].line_no == 2
    ship = order_ops.fulfillments_snapshot(counted).first()
    assert ship.tracking_url == "u2" and ship.status == "success" and ship.created_at == dt.datetime(2025, 3, 2)
    units = sorted(r.unit_count for r in order_ops.normalize_orders(counted).collect())
    assert units == [0, 1]


def test_fetch_status_tags(spark):
    rows = [("S", 1, 0, 0, T0, 200, '{"id": 5}'), ("S", 1, 0, 1, T0, 200, '{"id": 5'),
            ("S", 1, 0, 2, T0, 200, '{"id": "5"}'), ("S", 1, 0, None, T0, 403, "no permission"),
            ("S", 1, 0, 3, T0, 200, "[1]")]
    tags = [r.status for r in read_order_feed(spark.createDataFrame(rows, PAYLOADS)).orderBy("position").collect()]
    assert sorted(tags) == sorted(["ok", "bad_payload", "bad_payload", "fetch_failed", "bad_payload"])


RULE_ROWS = [rule(1, "garment", 10, "Hoodie", "hoodie"), rule(2, "garment", 20, "Oversized T-Shirt", "t-shirt"),
             rule(3, "garment", 30, "Oversized T-Shirt", "tee", "word"), rule(4, "garment", 40, "Cargo", "cargo"),
             rule(10, "color", 10, "NAVY BLUE", "midnight navy"), rule(11, "color", 20, "BLACK", "midnight"),
             rule(12, "color", 30, "GREY", "ash"), rule(13, "color", 40, "RED", "red"),
             rule(14, "color", 50, "BLACK", "black")]


def test_rule_order_and_word_boundaries(spark):
    # Made-up titles covering rule order, substrings inside words and word edges.
    titles = ["Midnight Navy Hoodie", "Midnight Hoodie", "Washed Cargo", "Flared Tee", "Teepee Hoodie", "tee",
              "Street-Tee!", "TEE_SHIRT", "Grey T-Shirt", "Steel Bottle", "", "Café Tee", "İstanbul tee"]
    rules = spark.createDataFrame(RULE_ROWS, RULES)
    got = {r.product: (r.garment_type, r.color) for r in
           classify_titles(spark.createDataFrame([(t,) for t in titles], "product string"), rules).collect()}
    rule_dicts = [dict(zip(["rule_id", "rule_set", "priority", "label", "keyword", "match_kind"], r)) for r in RULE_ROWS]
    for t in titles:
        assert got[t] == brute_force.classify(t, rule_dicts), t
    assert got["Midnight Navy Hoodie"] == ("Hoodie", "NAVY BLUE")
    assert got["Washed Cargo"] == ("Cargo", "GREY")
    assert got["TEE_SHIRT"] == (None, None)
    assert got["Street-Tee!"] == ("Oversized T-Shirt", None)


def test_stock_sheet_carry_down_and_quantities(spark):
    rows = [["Garment Type", "Color", "S", "m"], ["", "red", "1", "1"], ["Hoodie", "black", "3.9", "n/a"],
            ["Jogger"], ["", "white", "-2.7"], ["Cargo", "", "5"], ["", "olive", "1,200", "1e2"]]
    cells = spark.createDataFrame([("sheet", T0, i, r) for i, r in enumerate(rows)], CELLS)
    got = sorted((r.garment_type, r.color, r.size, r.qty) for r in unpivot_stock_sheet(cells).collect())
    assert got == sorted([("Hoodie", "BLACK", "S", 3), ("Hoodie", "BLACK", "M", 0), ("Hoodie", "WHITE", "S", -2),
                          ("Hoodie", "WHITE", "M", 0), ("Cargo", "OLIVE", "S", 0), ("Cargo", "OLIVE", "M", 100)])


def _upload_scenario(spark):
    blanks = spark.createDataFrame([blank(1, "BLACK Hoodie", "Hoodie", "BLACK", "M", 1)], BLANKS)
    mappings = spark.createDataFrame([], MAPPINGS)
    rules = spark.createDataFrame(RULE_ROWS, RULES)
    content = ("Order ID,Product,Size,Status\r\nX1,Black Hoodie,M,Paid\r\nX1,Black Hoodie,M,Paid\r\n"
               "X2,Red Hoodie,M,Paid\r\nX3,Black Hoodie,M,CANCELLED\r\nX4,Keychain,M,Paid\r\n,Black Hoodie,M,Paid\r\n")
    uploads = spark.createDataFrame([(1, "demand", "a.csv", T0, content)], UPLOADS)
    return uploads, mappings, blanks, rules


def test_upload_tiers_balances_and_batch(spark):
    uploads, mappings, blanks, rules = _upload_scenario(spark)
    imp = DemandImport(uploads, mappings, blanks, rules)
    demand = {r.order_id: r.blank_id for r in imp.demand().collect()}
    assert demand == {"X1": 1, "X2": 1, "X4": None}
    tiers = {r.product: r.tier for r in imp.resolution.collect()}
    assert tiers["Black Hoodie"] == 2 and tiers["Red Hoodie"] == 3 and tiers["Keychain"] is None
    balances = sorted((r.order_id, r.balance_after) for r in imp.movements().collect())
    assert balances == [("X1", 0), ("X2", -1)]
    b = imp.batches().first()
    assert (b.order_count, b.deducted_count, b.unmapped_count, b.skipped_count) == (4, 2, 1, 1)
    assert imp.learned_mappings().count() == 2
    assert [r.product for r in imp.unmapped_rows().collect()] == ["Keychain"]
    twice = DemandImport(uploads.unionByName(uploads.withColumn("upload_id", F.lit(2).cast("bigint"))),
                         mappings, blanks, rules)
    assert sorted(twice.demand().collect()) == sorted(imp.demand().collect())
    assert twice.batches().count() == 1
