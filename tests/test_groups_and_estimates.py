"""Buyer groups against union-find; estimates within their stated error."""

import math

from pyspark.sql import functions as F

from loomledger.operators import buyer_groups, sketches
from loomledger.operators import orders as order_ops
from loomledger.sources.order_feed import counted_payloads
from loomledger.tables import Tables


def _snapshot(spark, folder):
    counted = counted_payloads(Tables(spark, folder).order_payloads)
    return order_ops.order_snapshot(counted), order_ops.line_items_snapshot(counted)


def test_buyer_groups_match_union_find(spark, sf001):
    orders, _ = _snapshot(spark, sf001)
    pairs = [(r.customer_id, r.identity) for r in buyer_groups.identities(orders).collect()]
    nodes = {r.customer_id for r in orders.filter(F.col("customer_id").isNotNull()).select("customer_id").collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    first = {}
    for c, ident in pairs:
        if ident in first:
            a, b = find(c), find(first[ident])
            parent[max(a, b)] = min(a, b)
        else:
            first[ident] = c
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in members.values() for n in g}
    got = {r.customer_id: (r.group_id, r.group_size) for r in buyer_groups.buyer_groups(orders).collect()}
    assert got == want


def test_sketches_within_error(spark, sf001):
    orders, items = _snapshot(spark, sf001)
    live = orders.filter(order_ops.is_live())
    email = F.lower(F.trim("email"))
    exact = {(r.store_prefix, r.month): r.n for r in live.groupBy(
        "store_prefix", F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count_distinct(F.when(email != "", email)).alias("n")).collect()}
    for r in sketches.approx_distinct_buyers(orders).collect():
        n = exact[(r.store_prefix, r.month)]
        assert abs(r.buyers_est - n) <= max(2, 0.05 * n)
    values = {}
    for r in live.select("store_prefix", F.col("total_price").cast("double").alias("v")).collect():
        values.setdefault(r.store_prefix, []).append(r.v)
    for r in sketches.approx_order_value_quantiles(orders).collect():
        vs = sorted(values[r.store_prefix])
        n = len(vs)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
    hitters = {r.title: r.units_est for r in sketches.heavy_hitter_products(orders, items).collect()}
    assert hitters
