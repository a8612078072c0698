"""Stored order tables merged run by run, and stock counts as of their time. All rows are made up for the tests."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loomledger.functions.as_of import last_before
from loomledger.functions.staging import staged
from loomledger.operators import orders as order_ops
from loomledger.operators import sync_log
from loomledger.operators.order_store import KEY, OrderStore
from loomledger.plans import order_tables
from loomledger.sources.order_feed import typed_fetches
from loomledger.sources.stock_sheet import unpivot_stock_sheet
from loomledger.tables import read_table
from tests.builders import PAYLOADS, T0, order_json


@pytest.fixture(scope="module")
def fetches(spark, odd):
    return staged(typed_fetches(read_table(spark, odd, "order_payloads")), "fetches")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_merging_in_steps_equals_merging_at_once(spark, fetches, scratch):
    runs = sorted(r[0] for r in fetches.select("run_id").distinct().collect())
    store, whole = (OrderStore(spark, f"{scratch}/{name}", fetches, 8) for name in ("steps", "whole"))
    for last in (runs[len(runs) // 3], runs[2 * len(runs) // 3], runs[-1]):
        assert store.merge_runs(fetches.where(F.col("run_id") <= last)) is not None
    whole.merge_runs(fetches)
    assert rows(store.order_log().select(sorted(store.order_log().columns))) == rows(
        whole.order_log().select(sorted(whole.order_log().columns)))
    counted = fetches.where("status = 'ok'")
    assert rows(store.lines()) == rows(order_ops.line_items_snapshot(counted))
    assert rows(store.shipments()) == rows(order_ops.fulfillments_snapshot(counted))
    assert rows(store.orders()) == rows(order_ops.order_snapshot(counted))
    before = store.tables.version()
    assert store.merge_runs(fetches) is None and store.tables.version() == before
    summary = {(r.run_id, r.store_prefix): (r.orders_new, r.orders_updated) for r in sync_log.sync_run_summary(fetches).collect()}
    logged = defaultdict(lambda: [0, 0])
    for r in store.order_log().collect():
        logged[r.run_id, r.store_prefix][r.outcome == "updated"] += 1
    assert {k: list(v) for k, v in summary.items() if k[1] != "ALL" and any(v)} == dict(logged)


def _fetches(spark, docs):
    made = [(store, run, 0, i, T0 + dt.timedelta(days=run, minutes=i), status, doc) for i, (run, store, status, doc) in enumerate(docs)]
    return staged(typed_fetches(spark.createDataFrame(made, PAYLOADS)), "made")


def test_a_merge_leaves_other_buckets_and_stores_alone(spark, scratch):
    line = lambda *ids: [{"id": i, "title": f"t{i}"} for i in ids]
    first = [(1, "A", 200, order_json(i, total_price="5.00", line_items=line(1))) for i in range(40)]
    second = [(2, "A", 200, order_json(7, total_price="9.00", financial_status="paid", line_items=line(1, 2, 3))),
              (2, "B", 403, "no permission"), (2, "C", 200, order_json(7))]
    fetches = _fetches(spark, first + second)
    store = OrderStore(spark, scratch, fetches, 16)
    store.merge_runs(fetches.where("run_id = 1"))
    before = store.tables.version()["tables"]["orders"]
    log = {(r.store_prefix, r.order_id): r for r in store.merge_runs(fetches).collect()}
    after = store.tables.version()["tables"]["orders"]
    assert sum(before.get(b) != path for b, path in after.items()) <= 2 < len(after)
    assert all(os.path.isdir(f"{scratch}/{path}") for path in after.values())
    changed = log["A", 7]
    assert (changed.outcome, changed.old_total_price, changed.total_price, changed.lines_added) == ("updated", 5, 9, 2)
    assert log["C", 7].outcome == "new" and len(log) == 2
    assert [(r.store_prefix, r.failed) for r in store.sync_runs().where("run_id = 2 AND failed AND store_prefix != 'ALL'").collect()] == [("B", True)]


def test_refresh_applies_the_newest_fetch_and_reports_unknown_keys(spark, scratch):
    docs = [(1, "A", 200, order_json(1, tags="old", line_items=[{"id": 1}])), (1, "A", 200, order_json(2, tags="kept")),
            (2, "A", 200, order_json(1, tags="new", line_items=[{"id": 2}])), (2, "A", 200, order_json(3))]
    fetches = _fetches(spark, docs)
    store = OrderStore(spark, scratch, fetches, 4)
    store.merge_runs(fetches.where("run_id = 1"))
    keys = spark.createDataFrame([("A", 1), ("A", 1), ("A", 3), ("A", 9)], "store_prefix string, order_id bigint")
    found = {r.order_id: (r.outcome, r.tags, r.line_count) for r in store.refresh(keys, fetches).collect()}
    assert found == {1: ("updated", "new", 2), 3: ("new", "", 0), 9: ("not_found", None, None)}
    again = {r.order_id: r.tags for r in store.refresh(keys, fetches).collect()}
    assert again == {1: "new", 3: "", 9: None}
    assert {r.order_id: r.tags for r in store.orders().collect()} == {1: "new", 2: "kept", 3: ""}


def test_order_refresh_reports_every_acted_on_order(spark, odd, fetches):
    found = {(r.store_prefix, r.order_id): r for r in order_tables.order_refresh(spark, odd, 8).collect()}
    asked = {tuple(r) for r in read_table(spark, odd, "order_actions").select(*KEY).distinct().collect()}
    assert set(found) == asked
    times = defaultdict(set)
    for r in fetches.where("status = 'ok'").select(*KEY, "fetched_at").collect():
        times[r.store_prefix, r.order_id].add(r.fetched_at)
    state = {(r.store_prefix, r.order_id): r for r in order_ops.order_snapshot(fetches.where("status = 'ok'")).collect()}
    for key, r in found.items():
        assert r.outcome == ("not_found" if not times[key] else "updated" if len(times[key]) > 1 else "new"), key
        if times[key]:
            assert (r.tags, r.total_price, r.source_updated_at) == tuple(state[key][c] for c in ("tags", "total_price", "source_updated_at"))


def test_last_before_equals_a_plain_search(spark):
    facts = [(k, i * 3 % 50, n, n * 10) for k in (1, 2) for n, i in enumerate(sorted(range(20), key=lambda i: i * 3 % 50))]
    asked = [(k, at) for k in (1, 2, 3) for at in range(-1, 52)]
    found = last_before(spark.createDataFrame(asked, "k int, at int"), spark.createDataFrame(facts, "k int, at int, n int, v int"),
                        ["k"], "at", "n", "v", F.floor(F.col("at") / 7)).collect()
    plain = lambda k, at: max(((n, v) for fk, fat, n, v in facts if fk == k and fat <= at), default=(None, None))[1]
    assert sorted((r.k, r["at"], r.found, r.v) for r in found) == sorted((k, at, plain(k, at) is not None, plain(k, at)) for k, at in asked)


def test_whole_orders_equal_the_snapshot(fetches):
    counted = fetches.where("status = 'ok'")
    assert rows(order_ops.whole_orders(counted)) == rows(order_ops.order_snapshot(counted))
    few = ["created_at", "total_price"]
    assert rows(order_ops.whole_orders(counted, few)) == rows(order_ops.order_snapshot(counted).select(*KEY, *few, "synced_at"))
