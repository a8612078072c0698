"""Streams equal the batch jobs however the input is split, across stops and replays."""

import os

from pyspark.sql import functions as F

from loomledger.operators import orders as order_ops
from loomledger.operators.demand import DemandImport
from loomledger.sources.order_feed import counted_payloads, parse_fetches
from loomledger.operators.order_reports import store_daily_sales as batch_daily_sales
from loomledger.operators.sync_log import sync_run_summary
from loomledger.streaming import demand_import, epochs, order_sync, store_daily_sales
from loomledger.streaming.epochs import read_state
from loomledger.tables import Tables
from tests.frames import normalized


def _land(df, folder, parts):
    """Append ``df`` to ``folder`` as ``parts`` files in order of ``_k``."""
    for k in parts:
        df.filter(F.col("_k") == k).drop("_k").coalesce(1).write.mode("append").parquet(folder)


def test_order_sync_survives_a_stop(spark, scratch, sf001):
    payloads = Tables(spark, sf001).order_payloads.withColumn("_k", F.date_format("fetched_at", "yyyy"))
    years = sorted(r[0] for r in payloads.select("_k").distinct().collect())
    landing, state, ckpt = f"{scratch}/in", f"{scratch}/state", f"{scratch}/ckpt"
    _land(payloads, landing, years[:1])
    order_sync.start_order_sync(spark, landing, state, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(payloads, landing, years[1:])
    order_sync.start_order_sync(spark, landing, state, ckpt, max_files_per_trigger=1).awaitTermination()
    got = order_sync.OrderState(spark, state)
    counted = counted_payloads(Tables(spark, sf001).order_payloads)
    assert normalized(got.orders().collect()) == normalized(order_ops.order_snapshot(counted).collect())
    assert normalized(got.lines().collect()) == normalized(order_ops.line_items_snapshot(counted).collect())


def test_replayed_batch_writes_the_same_partition(spark, scratch, sf001):
    t = Tables(spark, sf001)
    uploads = t.csv_uploads.filter(F.col("form") == "demand")
    state = f"{scratch}/state"
    demand_import.process_batch(uploads, 0, state, t.sku_mappings, t.blanks, t.keyword_rules)
    first = normalized(read_state(spark, state, "movements", "order_id string").collect())
    demand_import.process_batch(uploads, 0, state, t.sku_mappings, t.blanks, t.keyword_rules)
    assert normalized(read_state(spark, state, "movements", "order_id string").collect()) == first
    demand_import.process_batch(uploads, 1, state, t.sku_mappings, t.blanks, t.keyword_rules)
    assert read_state(spark, state, "demand", "order_id string").count() == \
        DemandImport(t.csv_uploads, t.sku_mappings, t.blanks, t.keyword_rules).demand().count()
    assert read_state(spark, state, "movements", "order_id string").count() == len(first)


def test_daily_sales_follow_changed_orders_over_merged_state(spark, scratch, sf001, monkeypatch):
    monkeypatch.setattr(epochs, "MERGE_EVERY", 2)
    payloads = Tables(spark, sf001).order_payloads
    state = f"{scratch}/state"
    part = F.pmod(F.xxhash64("order_id_text", "position"), F.lit(4))
    dealt = payloads.withColumn("order_id_text", F.substring("payload", 1, 40)).withColumn("_k", part).drop("order_id_text")
    for epoch in (0, 1, 2, 2, 3, 3):  # two batches are replayed
        store_daily_sales.process_batch(dealt.filter(F.col("_k") == epoch).drop("_k"), epoch, state)
    orders = order_ops.order_snapshot(counted_payloads(payloads))
    assert normalized(store_daily_sales.current_daily_sales(spark, state).collect()) == \
        normalized(batch_daily_sales(orders).collect())
    got = order_sync.OrderState(spark, state)
    assert normalized(got.sync_runs().collect()) == normalized(sync_run_summary(parse_fetches(payloads)).collect())
    assert sorted(os.listdir(f"{state}/orders_merged")) == ["end=1", "end=3"]
