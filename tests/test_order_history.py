"""Sales summaries, backlog history, retention and stock allocation against plain versions. All rows are made up."""

import datetime as dt
from collections import Counter, defaultdict
from random import Random

import pytest

from loomledger.operators import print_plan, sales_summaries
from loomledger.operators.order_history import backlog_history, buyer_retention
from loomledger.plans import orders as order_jobs
from loomledger.plans import reports
from tests.builders import BLANKS, MAPPINGS, RULES, T0, blank


def is_live(order):
    return order.financial_status is not None and order.financial_status not in ("voided", "refunded") and order.cancelled_at is None


@pytest.fixture(scope="module")
def odd_orders(spark, odd):
    return order_jobs.current_orders(spark, odd).collect()


def figures(orders, first, last):
    """Orders, sales and customers per store and for all."""
    scopes = defaultdict(list)
    for o in orders:
        if is_live(o) and o.created_at and first <= o.created_at.date() <= last:
            scopes[o.store_prefix].append(o)
            scopes["ALL"].append(o)
    return {store: (len(os), sum(o.total_price or 0 for o in os), len({o.customer_id for o in os} - {None})) for store, os in scopes.items()}


def test_summaries_answer_any_range(spark, odd, odd_orders, scratch):
    rolling = order_jobs.rolling_sales(spark, odd, f"{scratch}/summaries").collect()
    days = sorted({o.created_at.date() for o in odd_orders if o.created_at and is_live(o)})
    random = Random(3)
    for _ in range(6):
        first, last = sorted(random.choices(days, k=2))
        found = sales_summaries.sales_between(spark, f"{scratch}/summaries", first, last).collect()
        assert {r.store_prefix: tuple(r)[1:] for r in found} == figures(odd_orders, first, last)
    got = {(r.store_prefix, r.day): tuple(r)[2:] for r in rolling}
    assert len(got) == len(rolling)
    expected, day = {}, days[0]
    while day <= days[-1]:
        week, month = (figures(odd_orders, day - dt.timedelta(days=n - 1), day) for n in (7, 30))
        expected.update({(store, day): (*week.get(store, (0, 0, 0)), *f) for store, f in month.items()})
        day += dt.timedelta(days=1)
    assert got == expected


def test_backlog_follows_the_last_state_of_each_day(spark):
    at = lambda day, hour=0: T0 + dt.timedelta(days=day, hours=hour)
    rows = [("A", 1, at(0), "paid", None, "unfulfilled"), ("A", 1, at(0, 5), "paid", None, "fulfilled"), ("A", 2, at(0), "paid", None, "unfulfilled"),
            ("B", 1, at(2), None, None, "unfulfilled"), ("A", 1, at(3), "paid", None, "unfulfilled"), ("A", 2, at(3), "refunded", None, "unfulfilled"),
            ("B", 1, at(5), "paid", None, "unfulfilled"), ("B", 1, at(6), "paid", at(6), "unfulfilled")]
    frame = spark.createDataFrame([(*r, 0, i) for i, r in enumerate(rows)], (
        "store_prefix string, order_id bigint, fetched_at timestamp_ntz, financial_status string, cancelled_at timestamp_ntz, "
        "fulfillment_status string, page_no int, position int"))
    found = {(r.store_prefix, (r.day - T0.date()).days): tuple(r)[2:] for r in backlog_history(frame).collect()}
    assert found == {("A", 0): (2, 1, 1, 0), ("A", 2): (2, 1, 0, 0), ("A", 3): (1, 1, 1, 1), ("A", 5): (1, 1, 0, 0), ("A", 6): (1, 1, 0, 0),
                     ("B", 2): (0, 0, 0, 0), ("B", 3): (0, 0, 0, 0), ("B", 5): (1, 1, 1, 0), ("B", 6): (0, 0, 0, 1)}
    assert backlog_history(frame.limit(0)).count() == 0


def test_last_backlog_is_todays(spark, odd):
    history = order_jobs.backlog_history(spark, odd).collect()
    last = max(r.day for r in history)
    today = {r.store_prefix: r.unfulfilled for r in order_jobs.store_backlog(spark, odd).collect()}
    found = {r.store_prefix: r.backlog for r in history if r.day == last}
    assert {s: n for s, n in found.items() if n} == {s: n for s, n in today.items() if n}


def test_retention_counts_buyers_over_all_stores(spark, odd, odd_orders):
    group = {r.customer_id: r.group_id for r in reports.cross_store_buyers(spark, odd).collect()}
    months, counted = defaultdict(list), 0
    for o in odd_orders:
        if is_live(o) and o.customer_id is not None and o.created_at:
            months[group[o.customer_id]].append((o.created_at.year * 12 + o.created_at.month - 1, o.total_price or 0))
            counted += 1
    buyers, orders, sales = Counter(), Counter(), Counter()
    for bought in months.values():
        first = min(bought)[0]
        buyers.update({(first, m - first) for m, _ in bought})
        for m, price in bought:
            orders[first, m - first] += 1
            sales[first, m - first] += price
    found = reports.buyer_retention(spark, odd).collect()
    assert sum(r.orders for r in found) == counted
    assert {(r.cohort.year * 12 + r.cohort.month - 1, r.months_since): tuple(r)[2:] for r in found} == {
        k: (buyers[k[0], 0], n, orders[k], sales[k], n / buyers[k[0], 0]) for k, n in buyers.items()}


def test_stock_goes_to_the_oldest_orders(spark):
    day = lambda n: T0 + dt.timedelta(days=n)
    orders = spark.createDataFrame(
        [("A", 1, "unfulfilled", None, "paid", day(5)), ("A", 2, "partial", None, "paid", day(1)), ("B", 1, "unfulfilled", None, "paid", None),
         ("B", 2, "unfulfilled", None, "paid", day(1)), ("B", 3, "fulfilled", None, "paid", day(0))],
        "store_prefix string, order_id bigint, fulfillment_status string, cancelled_at timestamp_ntz, financial_status string, created_at timestamp_ntz")
    items = spark.createDataFrame(
        [("A", 1, 1, 10, "Fox", "M", 3, None), ("A", 2, 1, 11, "Fox", "M", 4, None), ("A", 2, 2, 12, "Fox", "M", None, None),
         ("B", 1, 1, 13, "Fox", "M", 1, None), ("B", 2, 1, 14, "Fox", "M", -2, None), ("B", 2, 2, 15, None, None, 1, None),
         ("B", 3, 1, 16, "Fox", "M", 9, None), ("A", 1, 2, 17, "Owl", "M", 2, None)],
        "store_prefix string, order_id bigint, line_no int, line_item_id bigint, title string, variant_title string, quantity int, "
        "fulfillment_status string")
    blanks = spark.createDataFrame([blank(1, "BLACK Hoodie", "Hoodie", "Black", "M", 6), blank(2, "RED Tee", "Tee", "Red", "M", -4)], BLANKS)
    mappings = spark.createDataFrame([("Fox", None, "M", 1, T0), ("Owl", None, "M", 2, T0)], MAPPINGS)
    rules = spark.createDataFrame([], RULES)
    found = print_plan.allocate_stock(orders, items, blanks, mappings, rules).collect()
    assert {r.line_item_id: tuple(r)[3:] for r in found} == {
        11: (1, 4, 4, True), 12: (1, 0, 0, True), 14: (1, 0, 0, False), 15: (None, 1, 0, False), 10: (1, 3, 2, False),
        17: (2, 2, 0, False), 13: (1, 1, 0, False)}
    assert print_plan.allocate_stock(orders.limit(0), items, blanks, mappings, rules).count() == 0
