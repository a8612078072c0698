"""Monthly stock statements against a plain count over all movements. Rows built here are made up for the test."""

import datetime as dt
from collections import defaultdict

from loomledger.operators.stock_statement import SUMS, StatementBook
from tests.builders import BLANKS, blank
from tests.test_movements import EVENTS, FILES, TABS

COLUMNS = ("month", "blank_id", "blank_name", "size", "opening_stock", *SUMS, "closing_stock")


def plain_statement(moves, blanks):
    """One row per blank and month, walked movement by movement."""
    stocks = {b.blank_id: b.current_stock for b in blanks}
    by_blank = defaultdict(lambda: defaultdict(list))
    for m in sorted(moves, key=lambda m: m.movement_id):
        by_blank[m.blank_id, m.blank_name, m.size][m.movement_date.replace(day=1)].append(m)
    last = max(m.movement_date.replace(day=1) for m in moves)
    rows = []
    for key, months in by_blank.items():
        month, balance = min(months), stocks.get(key[0], 0)
        while month <= last:
            logged = months.get(month, [])
            sums = [sum(m.quantity or 0 for m in logged if m.movement_type == kind) for kind in SUMS.values()]
            closing = logged[-1].balance_after if logged else balance
            rows.append((month, *key, balance, *sums, closing))
            balance, month = closing, (month + dt.timedelta(days=32)).replace(day=1)
    return sorted(rows, key=repr)


def stated(df):
    assert df.columns == list(COLUMNS)
    return sorted(map(tuple, df.collect()), key=repr)


def at(month, day=5):
    return dt.datetime(2025, month, day, 12)


def inputs(spark, events, files):
    blanks = spark.createDataFrame([blank(1, "BLACK Hoodie", "Hoodie", "Black", "M", 10), blank(2, "RED Tee", "Tee", "Red", "S", None),
                                    blank(3, "RED Cap", "Cap", "Red", "S", 4)], BLANKS)
    return (spark.createDataFrame(events, EVENTS), blanks, spark.createDataFrame(files, FILES), spark.createDataFrame([], TABS))


def test_a_late_movement_restates_its_own_and_later_months(spark, scratch):
    count = lambda seq, month, blank_id, n: (seq, "stock_count", at(month), blank_id, None, n, None, None, None)
    new = (9, "blank_create", at(2), None, None, None, None, None, ("NEW Cap", "L", 3))
    events = [count(1, 1, 1, 8), new, count(2, 4, 2, 6)]
    files = [("a", 1, at(2), 50, 1), ("b", 2, at(2), 50, 2)]
    book = StatementBook(spark, scratch)
    first = lambda m: dt.date(2025, m, 1)
    assert book.restate(*inputs(spark, events, files)) == [first(m) for m in (1, 2, 3, 4)]
    assert {(r.month.month, r.opening_stock, r.adjusted, r.deducted, r.closing_stock) for r in book.rows().where("blank_id = 2").collect()} == {
        (2, None, 0, -1, None), (3, None, 0, 0, None), (4, None, 6, 0, 6)}
    assert book.restate(*inputs(spark, events, files)) == []
    january = book.store.version()["tables"]["statement"][str(2025 * 12)]

    def same_as_new(name):
        fresh = StatementBook(spark, f"{scratch}-{name}")
        fresh.restate(*inputs(spark, events, files))
        return stated(book.rows()) == stated(fresh.rows())

    files.append(("c", 1, at(3), 51, 1))                       # a file of March, landed after April was closed
    assert book.restate(*inputs(spark, events, files)) == [first(3), first(4)] and same_as_new("late")
    files.append(("d", 3, at(7), 52, 1))                       # May and June had no movement at all
    assert book.restate(*inputs(spark, events, files)) == [first(m) for m in (5, 6, 7)] and same_as_new("gap")
    assert book.store.version()["tables"]["statement"][str(2025 * 12)] == january
    files.pop()                                                # withdrawn: the statement ends in April again
    assert book.restate(*inputs(spark, events, files)) == [first(m) for m in (5, 6, 7)] and same_as_new("withdrawn")


def test_no_movement_gives_no_rows(spark, scratch):
    book = StatementBook(spark, scratch)
    assert book.restate(*inputs(spark, [], [])) == [] and book.rows().count() == 0
