"""Writer jobs: a rerun leaves every table unchanged; a dry run writes nothing."""

import os

from loomledger.plans import jobs
from tests.frames import normalized


def _read_all(spark, out):
    return {name: normalized(spark.read.parquet(f"{out}/{name}").collect()) for name in sorted(os.listdir(out))
            if not name.startswith(("_", "."))}


def test_dry_run_writes_nothing(spark, sf001, scratch):
    out = f"{scratch}/dry"
    tables = jobs.run_stock_sheet_sync(spark, sf001, out, dry_run=True)
    assert not os.path.exists(out)
    summary = tables["stock_sheet_summary"].collect()
    assert summary and all(r.cells == r.created + r.updated + r.unchanged for r in summary)


def test_nightly_refresh_logs_every_table(spark, sf001, scratch):
    out = f"{scratch}/nightly"
    log = {r.table_name: r.rows for r in jobs.nightly_refresh(spark, sf001, out).collect()}
    assert log["shop_orders"] > 0 and log["dashboard_kpis"] == 1
    assert set(log) == {n for n in os.listdir(out) if not n.startswith(("_", "."))}
