"""The common stock ledger, restock status changes and the print plan on hand-worked rows made up for the test."""

import datetime as dt
import os

from loomledger.operators import movements, print_plan
from tests.builders import BLANKS, MAPPINGS, RULES, T0, blank

EVENTS = ("seq bigint, event_type string, event_at timestamp_ntz, blank_id bigint, restock_id bigint, quantity bigint, "
          "event_date date, notes string, changes struct<blank_name:string, size:string, current_stock:bigint>")
FILES = "order_id string, blank_id bigint, uploaded_at timestamp_ntz, upload_id bigint, row_no int"
TABS = "order_id string, blank_id bigint, tab string, pulled_on date, row_no int"


def hours(n):
    return T0 + dt.timedelta(hours=n)


def event(seq, kind, hour, blank_id=None, restock_id=None, quantity=None, changes=None):
    return (seq, kind, hours(hour), blank_id, restock_id, quantity, None, " ", changes)


def test_all_kinds_in_one_order(spark):
    blanks = spark.createDataFrame([blank(1, "BLACK Hoodie", "Hoodie", "Black", "M", 10),
                                    blank(2, "RED Tee", "Tee", "Red", "S", None)], BLANKS)
    events = spark.createDataFrame([
        event(1, "receipt", 1, restock_id=7, quantity=99),      # not posted yet
        event(2, "restock_order", 2, 1, 7, 5),
        event(3, "stock_count", 9, 1, quantity=4),              # same time as the pulled tab: first
        event(4, "receipt", 12, restock_id=7),                  # no quantity: as ordered
        event(5, "stock_count", 13, 3, quantity=1),             # unknown blank
        event(6, "blank_create", 14, changes=("NEW Cap", "L", 3)),
        event(7, "stock_count", 15, 2, quantity=6)], EVENTS)
    files = spark.createDataFrame([("a", 1, hours(3), 50, 1), ("b", None, hours(3), 50, 2), ("d", 2, hours(3), 50, 3),
                                   ("c", 1, hours(20), 51, 1)], FILES)
    tabs = spark.createDataFrame([("b", 1, "t", T0.date(), 1), ("c", 1, "t", T0.date(), 2)], TABS)
    got = movements.stock_movements(events, blanks, files, tabs)
    rows = [(r.movement_id, r.blank_id, r.movement_type, r.quantity, r.balance_after, r.reference_id)
            for r in got.orderBy("movement_id").collect()]
    assert rows == [
        (1, 1, "CSV_DEDUCTION", -1, 9, 50),
        (2, 2, "CSV_DEDUCTION", -1, None, 50),                  # unknown stock stays unknown until counted
        (3, 1, "MANUAL_ADJUSTMENT", -5, 4, None),
        (4, 1, "CSV_DEDUCTION", -1, 3, None),                   # order c from the tab; order b was seen unmatched
        (5, 1, "RESTOCK", 5, 8, 7),
        (6, None, "INITIAL", 3, 3, None),
        (7, 2, "MANUAL_ADJUSTMENT", 6, 6, None)]
    assert {r.blank_id: r.current_stock for r in movements.stock_after_movements(blanks, got).collect()} == {1: 8, 2: 6}


def test_restock_status_changes(spark):
    blanks = spark.createDataFrame([blank(1, "BLACK Hoodie", "Hoodie", "Black", "M", 10)], BLANKS)
    events = spark.createDataFrame([event(1, "restock_order", 2, 1, 7, 5), event(2, "receipt", 5, restock_id=7),
                                    event(3, "restock_order", 6, 1, 7, 5)], EVENTS)
    updates = spark.createDataFrame(
        [(1, 7, "in_transit", hours(1)), (2, 7, "in_transit", hours(2)), (3, 7, "Cancelled", hours(3)), (4, 7, None, hours(4)),
         (5, 7, "cancelled", hours(5)), (6, 7, "cancelled", hours(7)), (7, 8, "cancelled", hours(7)), (8, None, "cancelled", hours(7))],
        "update_id bigint, restock_id bigint, status string, changed_at timestamp_ntz")
    got = movements.restock_status_changes(updates, events, blanks).orderBy("update_id").collect()
    assert [(r.applied, r.old_status, r.new_status) for r in got] == [
        (False, None, None), (True, "in_production", "in_transit"), (False, "in_transit", "in_transit"),
        (False, "in_transit", "in_transit"), (True, "received", "cancelled"), (True, "cancelled", "cancelled"),
        (False, None, None), (False, None, None)]


def test_blanks_for_open_orders(spark):
    orders = spark.createDataFrame(
        [("A", 1, "unfulfilled", None, "paid"), ("A", 2, "partial", None, "paid"), ("A", 3, "unfulfilled", None, None),
         ("A", 4, "unfulfilled", T0, "paid"), ("B", 1, "unfulfilled", None, "refunded")],
        "store_prefix string, order_id bigint, fulfillment_status string, cancelled_at timestamp_ntz, financial_status string")
    items = spark.createDataFrame(
        [("A", 1, " Fox  ", "M / Black", 3, None), ("A", 2, "Fox", "M", 9, "fulfilled"), ("A", 2, "Fox", "M", 4, "partial"),
         ("A", 2, None, None, 2, None), ("A", 3, "Fox", "M", 50, None), ("A", 4, "Fox", "M", 50, None), ("B", 1, "Fox", "M", 50, None)],
        "store_prefix string, order_id bigint, title string, variant_title string, quantity int, fulfillment_status string")
    blanks = spark.createDataFrame([blank(1, "BLACK Hoodie", "Hoodie", "Black", "M", 5)], BLANKS)
    mappings = spark.createDataFrame([("Fox", None, "M", 1, T0)], MAPPINGS)
    got = print_plan.blanks_for_open_orders(orders, items, blanks, mappings, spark.createDataFrame([], RULES)).collect()
    assert {(r.blank_id, r.needed_units, r.orders, r.current_stock, r.shortage) for r in got} == {(1, 7, 2, 5, 2), (None, 2, 1, None, 2)}
