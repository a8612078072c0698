"""The packing-list CSV reads back exactly as written, in file order."""

import csv
import glob

from loomledger.operators import export
from loomledger.operators import orders as order_ops
from loomledger.sources.order_feed import counted_payloads
from loomledger.tables import Tables


def test_csv_round_trip(spark, sf001, scratch):
    counted = counted_payloads(Tables(spark, sf001).order_payloads)
    orders = order_ops.order_snapshot(counted).filter(order_ops.is_live())
    rows = export.pick_list(orders, order_ops.line_items_snapshot(counted))
    export.write_pick_list(rows, f"{scratch}/out")
    read = []
    for part in sorted(glob.glob(f"{scratch}/out/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            r = list(csv.reader(fh))
            assert r[0] == export.PICK_LIST_HEADERS
            read.extend(r[1:])
    want = [list(x) for x in export.export_order(rows).collect()]
    assert read == want
    assert len(want) >= orders.count()
    assert all(len(r) == 25 for r in read)
