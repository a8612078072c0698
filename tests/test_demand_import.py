"""The set-based upload import against the row-by-row model."""

import pytest

from loomledger.operators.demand import DemandImport
from loomledger.plans import demand as plans
from loomledger.tables import Tables
from tests import brute_force


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    t = Tables(spark, folder)
    imp = DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules)
    return folder, imp, brute_force.import_uploads(folder)


def test_parsed_rows_match_python_csv(spark, case):
    folder = case[0]
    got = sorted(tuple(r) for r in plans.parse_demand_csv(spark, folder).collect())
    want = sorted(tuple(r.values()) for r in brute_force.parse_demand(brute_force.load(folder, "csv_uploads")))
    assert got == want


def test_stored_demand(case):
    _, imp, model = case
    got = sorted((r.order_id, r.product, r.size, r.blank_id, r.import_batch_id) for r in imp.demand().collect())
    want = sorted((d["order_id"], d["product"], d["size"], d["blank_id"], d["upload_id"]) for d in model["demand"])
    assert got == want


def test_deductions_and_balances(case):
    _, imp, model = case
    got = sorted((r.order_id, r.blank_id, r.balance_after, r.reference_id, r.movement_date)
                 for r in imp.movements().collect())
    want = sorted((m["order_id"], m["blank_id"], m["balance_after"], m["reference_id"], m["movement_date"])
                  for m in model["movements"])
    assert got == want


def test_batches_and_conservation(case):
    _, imp, model = case
    got = sorted((r.batch_id, r.file_hash, r.order_count, r.deducted_count, r.unmapped_count, r.skipped_count)
                 for r in imp.batches().collect())
    want = sorted((b["batch_id"], b["file_hash"], b["order_count"], b["deducted"], b["unmapped"], b["skipped"])
                  for b in model["batches"])
    assert got == want
    for b in got:
        assert b[2] == b[3] + b[4] + b[5]


def test_tiers(case):
    _, imp, model = case
    got = {(r.product, r.size): (r.garment_type, r.color, r.blank_id, r.tier) for r in imp.resolution.collect()}
    for key, want in model["resolution"].items():
        assert got[key] == want, key


def test_reimport_changes_nothing(spark, case):
    """Uploading every file again, later, adds no demand: bytes repeat, order ids repeat."""
    from pyspark.sql import functions as F
    folder, imp, _ = case
    t = Tables(spark, folder)
    uploads = t.csv_uploads
    later = (uploads.withColumn("upload_id", F.col("upload_id") + F.lit(10 ** 12))
             .withColumn("uploaded_at", F.col("uploaded_at") + F.expr("INTERVAL 3650 DAYS")))
    again = DemandImport(uploads.unionByName(later), t.sku_mappings, t.blanks, t.keyword_rules)
    assert sorted(again.demand().collect()) == sorted(imp.demand().collect())
