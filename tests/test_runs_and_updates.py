"""Recorded imports of all kinds, restock statuses and the packing-list files."""

import csv
import datetime as dt
import glob

from loomledger.plans import jobs, orders, reports, sheets
from loomledger.tables import read_table


def test_recent_runs_hold_all_kinds_of_imports(spark, odd):
    found = reports.recent_runs(spark, odd, k=100_000).orderBy("rank").collect()
    nine = lambda day: dt.datetime.combine(day, dt.time(9))
    pulls = {(r.file_name, nine(r.pulled_on), r.order_count) for r in sheets.sheet_import_summary(spark, odd).where("tab != 'ALL'").collect()}
    counted = {f"sheet:{r.sheet_id}": r.cells for r in sheets.stock_sheet_summary(spark, odd).where("cells > 0").collect()}
    assert pulls and counted
    assert {(r.file_name, r.imported_at, r.order_count) for r in found if r.batch_id is None and r.file_name not in counted} == pulls
    assert {r.file_name: r.order_count for r in found if r.file_name in counted} == counted
    uploads = {r.upload_id for r in read_table(spark, odd, "csv_uploads").where("form = 'demand'").collect()}
    assert {r.batch_id for r in found if r.batch_id is not None} <= uploads
    kind = lambda r: 0 if r.batch_id is not None else 2 if r.file_name in counted else 1
    keys = [(-r.imported_at.timestamp(), kind(r), -(r.batch_id or 0), r.file_name if kind(r) else "") for r in found]
    assert keys == sorted(keys) and [r.rank for r in found] == list(range(1, len(found) + 1))
    assert {r.latest_import for r in found} == {found[0].imported_at}


def test_restock_job_writes_statuses_and_reasons(spark, odd, scratch):
    tables = jobs.run_restock_updates(spark, odd, scratch)
    changes, status = tables["restock_changes"].collect(), {r.restock_id: r.status for r in tables["restock_status"].collect()}
    assert {r.update_id for r in tables["rejected_restock_updates"].collect()} == {r.update_id for r in changes if not r.applied}
    assert all(r.reason for r in tables["rejected_restock_updates"].collect())
    received = {r.restock_id for r in read_table(spark, odd, "inventory_events").where("event_type = 'receipt'").collect()}
    for r in changes:
        if r.applied and r.restock_id not in received and sum(c.applied and c.restock_id == r.restock_id for c in changes) == 1:
            assert status[r.restock_id] == r.new_status


def test_pick_list_files_follow_the_order(spark, odd, scratch):
    path = jobs.run_pick_list(spark, odd, scratch)
    expected = [list(r) for r in orders.export_pick_list(spark, odd).collect()]
    found = []
    for name in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(name, newline="", encoding="utf-8") as file:
            found += list(csv.reader(file))[1:]
    assert found == expected
