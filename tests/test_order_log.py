"""Sync log, order details and operator actions on a few hand-worked orders. All rows are made up for the tests."""

import datetime as dt

import pytest

from loomledger.operators import order_actions, order_reports, orders, sync_log
from loomledger.sources.order_feed import counted_payloads, parse_fetches
from tests.builders import PAYLOADS, T0, order_json

REGISTRY = "prefix string, display_name string, domain string, is_active boolean"
ACTIONS = ("seq bigint, store_prefix string, order_id bigint, action string, tracking_number string, "
           "tracking_company string, tracking_url string, cancel_reason string, note string, tags string, "
           "acted_at timestamp_ntz, accepted boolean, fulfillment_id bigint")


def hour(n):
    return T0 + dt.timedelta(hours=n)


def fetch(store, run, n, status, payload):
    return (store, run, 0, n, hour(n), status, payload)


@pytest.fixture(scope="module")
def payloads(spark):
    lines = [{"id": 11, "title": "Tee", "quantity": 2}, {"id": 12, "title": "Cap", "quantity": 1}]
    ships = [{"id": 22, "created_at": "2025-03-03T00:00:00"}, {"id": 21, "created_at": "2025-03-02T00:00:00"}]
    return spark.createDataFrame([
        fetch("A", 1, 0, 200, order_json(1, tags=" red, ,blue", line_items=lines, fulfillments=ships)),
        fetch("A", 1, 1, 200, order_json(2)),
        fetch("B", 1, 2, 200, order_json(1)),
        fetch("B", 1, 3, 500, "busy"),
        fetch("A", 2, 4, 200, order_json(2)),
        fetch("A", 2, 5, 200, order_json(3)),
        fetch("A", 2, 6, 200, order_json(3)),
        fetch("B", 2, 7, 401, "No Permission for orders"),
        fetch("C", 2, 8, 200, "{cut off"),
    ], PAYLOADS)


@pytest.fixture(scope="module")
def registry(spark):
    return spark.createDataFrame([("A", "Shop A", "a.example", True), ("B", "Shop B", "b.example", True),
                                  ("C", "Shop C", "c.example", False)], REGISTRY)


def test_runs_count_new_and_updated_orders(payloads):
    got = {(r.run_id, r.store_prefix): tuple(r)[2:] for r in sync_log.sync_run_summary(parse_fetches(payloads)).collect()}
    assert got == {
        (1, "A"): (2, 2, 0, False, None), (1, "B"): (1, 1, 0, True, "other"), (1, "ALL"): (3, 3, 0, True, None),
        (2, "A"): (2, 1, 1, False, None), (2, "B"): (0, 0, 0, True, "permission"), (2, "C"): (0, 0, 0, True, "other"),
        (2, "ALL"): (2, 1, 1, True, None)}


def test_only_runs_without_a_failure_stamp_a_store(payloads, registry):
    got = [tuple(r) for r in sync_log.store_sync_state(parse_fetches(payloads), registry).collect()]
    assert got == [("A", "Shop A", "a.example", hour(6))]


def test_store_health_looks_at_the_latest_run(payloads, registry):
    current = orders.order_snapshot(counted_payloads(payloads))
    got = sorted(tuple(r) for r in sync_log.store_health(registry, parse_fetches(payloads), current).collect())
    assert got == [("A", "Shop A", True, hour(6), 3, "connected"), ("B", "Shop B", True, None, 1, "blocked"),
                   ("C", "Shop C", False, None, 0, "empty")]


def test_tags_keep_empty_pieces(payloads):
    got = sorted(tuple(r) for r in order_reports.order_tags(orders.order_snapshot(counted_payloads(payloads))).collect())
    assert got == [("A", 1, 1, "red"), ("A", 1, 2, ""), ("A", 1, 3, "blue")]


def test_details_list_lines_and_shipments_in_order(payloads):
    counted = counted_payloads(payloads)
    got = {(r.store_prefix, r.order_id): r for r in order_reports.order_details(
        orders.order_snapshot(counted), orders.line_items_snapshot(counted), orders.fulfillments_snapshot(counted)).collect()}
    assert [(x.line_no, x.title) for x in got["A", 1].lines] == [(1, "Tee"), (2, "Cap")]
    assert [x.fulfillment_id for x in got["A", 1].shipments] == [21, 22]
    assert (got["A", 2].line_count, got["A", 2].lines, got["A", 2].shipments) == (0, [], [])


def act(seq, order_id, action, accepted=True, **fields):
    names = ["tracking_number", "tracking_company", "tracking_url", "cancel_reason", "note", "tags"]
    return (seq, "A", order_id, action, *[fields.get(n) for n in names], hour(seq), accepted, fields.get("fulfillment_id"))


@pytest.fixture(scope="module")
def actions(spark):
    return spark.createDataFrame([
        act(1, 1, "fulfill", fulfillment_id=21), act(2, 1, "fulfill", fulfillment_id=30, tracking_number="T1"),
        act(3, 1, "close"), act(4, 1, "reopen"), act(5, 1, "update_note", note=""),
        act(6, 2, "cancel", cancel_reason=""), act(7, 2, "close"), act(8, 2, "update_tags", tags="late"),
        act(9, 3, "cancel", accepted=False), act(10, 3, "Close"), act(11, 99, "fulfill", fulfillment_id=31),
    ], ACTIONS)


def test_the_last_action_on_a_field_counts(payloads, actions):
    current = orders.order_snapshot(counted_payloads(payloads))
    got = {r.order_id: tuple(r)[2:] for r in order_actions.apply_order_actions(current, actions).collect()
           if r.store_prefix == "A"}
    assert got == {1: ("fulfilled", None, None, None, "", " red, ,blue"),
                   2: ("cancelled", hour(6), "other", hour(7), "", "late"),
                   3: ("unfulfilled", None, None, None, "", "")}


def test_applied_fulfilments_add_unknown_shipments_only(payloads, actions):
    counted = counted_payloads(payloads)
    got = order_actions.applied_fulfillments(orders.order_snapshot(counted), actions, orders.fulfillments_snapshot(counted))
    assert [(r.order_id, r.fulfillment_id, r.tracking_number, r.created_at) for r in got.collect()] == [(1, 30, "T1", hour(2))]


def test_outbox_asks_for_every_open_line(spark, actions):
    work = spark.createDataFrame(
        [(7, "A", 1, "open", [(71, 11, 2), (72, 12, 1)]), (8, "A", 1, "closed", [(81, 11, 1)])],
        "fulfillment_order_id bigint, store_prefix string, order_id bigint, status string, "
        "line_items array<struct<id:bigint,line_item_id:bigint,quantity:int>>")
    got = sorted((r.seq, r.line_id, r.quantity, r.tracking_number)
                 for r in order_actions.fulfillment_requests(actions, work).collect())
    assert got == [(1, 71, 2, None), (1, 72, 1, None), (2, 71, 2, "T1"), (2, 72, 1, "T1")]
