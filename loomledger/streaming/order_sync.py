"""Keeping the order tables current from a stream of landed order-feed fetches.

Every batch reduces its fetches to mergeable state:

* ``orders`` -- the typed fields of each order's last-arriving counted fetch in
  the batch (the latest over all batches is the latest over these);
* ``lines`` / ``shipments`` -- line and shipment partials;
* ``store_runs`` / ``run_keys`` -- store-run times and failures, and counted keys.

Reading merges the partitions: the order table is the last-arriving fetch per
order over all batches, so a late fetch of an old order still overwrites it
and an exact duplicate changes nothing. A store whose fetches fail only adds
failure facts; other stores' rows go through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomledger.operators import orders as order_ops
from loomledger.operators import sync_log
from loomledger.sources.order_feed import typed_fetches
from loomledger.streaming.epochs import read_parts, write_parts

PAYLOAD_SCHEMA = ("store_prefix string, run_id bigint, page_no int, position int, fetched_at timestamp_ntz, "
                  "http_status int, payload string")


def process_batch(batch: DataFrame, epoch_id: int, state_dir: str) -> None:
    """Reduce one batch of fetches, parsed once, to its state partitions."""
    fetches = typed_fetches(batch).persist()
    counted = fetches.filter(F.col("status") == "ok")
    for table, part, merge in (
            ("orders", order_ops.latest_fetches(counted), order_ops.latest_fetches),
            ("lines", order_ops.line_partials(counted), order_ops.merge_line_partials),
            ("shipments", order_ops.shipment_partials(counted), order_ops.merge_shipment_partials),
            ("store_runs", sync_log.store_run_facts(fetches), sync_log.merge_store_run_facts),
            ("run_keys", sync_log.counted_keys(fetches), DataFrame.distinct)):
        write_parts(part, state_dir, table, epoch_id, merge)
    fetches.unpersist()


def start_order_sync(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                     available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over ``landing_dir`` (Parquet fetch files)."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir)
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: process_batch(df, epoch, state_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class OrderState:
    """Current order tables read back from the stream's state, or as they were before an epoch."""

    def __init__(self, spark: SparkSession, state_dir: str, before_epoch: int | None = None):
        self.spark = spark
        self.state_dir = state_dir
        self.before_epoch = before_epoch

    def _parts(self, table: str) -> DataFrame:
        return read_parts(self.spark, self.state_dir, table, self.before_epoch)

    def orders(self, fields: Sequence[str] = order_ops.ORDER_FIELDS) -> DataFrame:
        return order_ops.whole_orders(self._parts("orders"), fields)

    def lines(self) -> DataFrame:
        return order_ops.finish_lines(order_ops.merge_line_partials(self._parts("lines")))

    def shipments(self) -> DataFrame:
        return order_ops.finish_shipments(order_ops.merge_shipment_partials(self._parts("shipments")))

    def sync_runs(self) -> DataFrame:
        return sync_log.sync_run_summary_from(sync_log.merge_store_run_facts(self._parts("store_runs")),
                                              self._parts("run_keys"))

    def store_stamps(self, registry: DataFrame) -> DataFrame:
        return sync_log.store_sync_state_from(sync_log.merge_store_run_facts(self._parts("store_runs")), registry)
