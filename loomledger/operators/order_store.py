"""Stored order tables that each sync run or refresh changes in place.

Orders, lines and shipments are kept in buckets of the order key
(:mod:`loomledger.functions.bucketed`), so a merge reads and rewrites only the
buckets of the orders it brings. Lines and shipments are stored as partials
that merge; :meth:`OrderStore.lines` and :meth:`OrderStore.shipments` finish
them.

Runs apply in ``run_id`` order. A run at or below the last merged one counts as
merged, so merging it again changes nothing. A store whose fetches fail adds
only its failure to the run log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomledger.functions.bucketed import BucketStore
from loomledger.functions.staging import staged
from loomledger.operators import orders as order_ops
from loomledger.operators import sync_log
from loomledger.sources.order_feed import arrival

KEY = order_ops.ORDER_KEY
SHOWN = ["financial_status", "fulfillment_status", "total_price"]


def _last_of_each_run(counted: DataFrame) -> DataFrame:
    """Per run and order, its last-arriving fetch as ``o``."""
    fields = F.struct(*order_ops.ORDER_FIELDS, "page_no", "position", "fetched_at")
    return counted.groupBy(*KEY, "run_id").agg(F.max_by(fields, arrival()).alias("o"))


def run_log(incoming: DataFrame, stored: DataFrame, added: DataFrame) -> DataFrame:
    """What each run did to each order it fetched.

    ``incoming`` and ``stored`` have ``run_id`` and ``o`` per order; ``added``
    has ``lines_added`` per run and order. The values before a run are those of
    the run before it, or else the stored ones.
    """
    steps = incoming.withColumn("fresh", F.lit(True)).unionByName(stored.withColumn("fresh", F.lit(False)))
    shown = F.struct(*[F.col(f"o.{c}").alias(c) for c in SHOWN])
    before = F.lag(shown).over(Window.partitionBy(*KEY).orderBy("fresh", "run_id"))
    judged = steps.withColumn("before", before).where("fresh").join(added, ["run_id", *KEY], "left")
    pairs = [c for name in SHOWN for c in (F.col(f"before.{name}").alias(f"old_{name}"), F.col(f"o.{name}").alias(name))]
    return judged.select(
        "run_id", *KEY, F.when(F.col("before").isNull(), "new").otherwise("updated").alias("outcome"), *pairs,
        F.col("o.cancelled_at").alias("cancelled_at"), F.coalesce("lines_added", F.lit(0)).cast("bigint").alias("lines_added"))


class OrderStore:
    """The stored order tables under ``root``. Fetches given to it are those of ``typed_fetches``, already written."""

    def __init__(self, spark: SparkSession, root: str, fetches: DataFrame, buckets: int = 64):
        counted = fetches.where("status = 'ok'")
        self.shapes = {
            "orders": _last_of_each_run(counted).select(*KEY, "run_id", "o"), "lines": order_ops.line_partials(counted),
            "shipments": order_ops.shipment_partials(counted)}
        self.log_shapes = {"store_runs": sync_log.store_run_facts(fetches), "run_keys": sync_log.counted_keys(fetches)}
        self.tables = BucketStore(spark, root, KEY, {name: df.schema for name, df in self.shapes.items()}, buckets)
        self.spark, self.root = spark, root.rstrip("/")

    def _merged(self, counted: DataFrame, incoming: DataFrame, buckets: list[int]) -> dict[str, DataFrame]:
        """The new content of ``buckets``."""
        read = lambda table: self.tables.read(table, buckets)
        orders = read("orders").withColumn("fresh", F.lit(False)).unionByName(incoming.withColumn("fresh", F.lit(True)))
        last = F.max_by(F.struct("run_id", "o"), F.struct("fresh", "run_id")).alias("last")
        return {
            "orders": orders.groupBy(*KEY).agg(last).select(*KEY, "last.run_id", "last.o"),
            "lines": order_ops.merge_line_partials(read("lines").unionByName(order_ops.line_partials(counted))),
            "shipments": order_ops.merge_shipment_partials(read("shipments").unionByName(order_ops.shipment_partials(counted)))}

    def merge_runs(self, fetches: DataFrame) -> DataFrame | None:
        """Merge all runs not merged yet; returns :func:`run_log` of them, or ``None`` if there was none."""
        version = self.tables.version()
        last = version["notes"].get("last_run") if version else None
        fresh = fetches.where(F.col("run_id") > last) if last is not None else fetches.where("run_id IS NOT NULL")
        newest = fresh.agg(F.max("run_id")).first()[0]
        if newest is None:
            return None
        counted = fresh.where("status = 'ok'")
        buckets = self.tables.touched(counted)
        incoming = staged(_last_of_each_run(counted), "run-orders")
        lines = counted.select(*KEY, "run_id", F.explode("lines.line_item_id").alias("line_item_id")).where("line_item_id IS NOT NULL")
        added = (lines.groupBy(*KEY, "line_item_id").agg(F.min("run_id").alias("run_id"))
                 .join(self.tables.read("lines", buckets).select(*KEY, "line_item_id"), [*KEY, "line_item_id"], "left_anti")
                 .groupBy("run_id", *KEY).agg(F.count(F.lit(1)).alias("lines_added")))
        log = staged(run_log(incoming, self.tables.read("orders", buckets), added), "run-log")
        for name, rows in (("order_log", log), ("store_runs", sync_log.store_run_facts(fresh)), ("run_keys", sync_log.counted_keys(fresh))):
            rows.write.mode("overwrite").parquet(f"{self.root}/log/{name}/last_run={newest}")
        self.tables.commit(self._merged(counted, incoming, buckets), buckets, {"last_run": newest})
        return log

    def refresh(self, keys: DataFrame, fetches: DataFrame) -> DataFrame:
        """Re-apply the newest of ``fetches`` to each order of ``keys``; reports every key.

        Reads and rewrites only the buckets of the found keys. An order that no
        fetch has is ``not_found`` and stays as stored.
        """
        asked = keys.select(*KEY).distinct()
        wanted = fetches.where("status = 'ok'").join(asked, KEY, "left_semi")
        newest = wanted.withColumn("newest", F.max(arrival()).over(Window.partitionBy(*KEY))).where(arrival() == F.col("newest"))
        counted = staged(newest.drop("newest").dropDuplicates(KEY), "newest-fetches")
        buckets = self.tables.touched(counted)
        incoming = _last_of_each_run(counted)
        held = staged(self.tables.read("orders", buckets).select(*KEY).join(counted, KEY, "left_semi"), "held-orders")
        if buckets:
            self.tables.commit(self._merged(counted, incoming, buckets), buckets, {})
        lines = self.tables.read("lines", buckets).groupBy(*KEY).agg(F.count(F.lit(1)).alias("line_count"))
        after = self.tables.read("orders", buckets).join(counted.select(*KEY), KEY, "left_semi").join(lines, KEY, "left")
        found = after.join(held.withColumn("held", F.lit(True)), KEY, "left").withColumn("found", F.lit(True))
        outcome = F.when(F.col("found").isNull(), "not_found").when(F.col("held"), "updated").otherwise("new")
        shown = [*SHOWN, "tags", "note", "cancelled_at", "closed_at", "source_updated_at"]
        return asked.join(found, KEY, "left").select(
            *KEY, outcome.alias("outcome"), *[F.col(f"o.{c}").alias(c) for c in shown],
            F.when(F.col("found"), F.coalesce("line_count", F.lit(0))).cast("bigint").alias("line_count"))

    def orders(self) -> DataFrame:
        return self.tables.read("orders").select(*KEY, *[f"o.{c}" for c in order_ops.ORDER_FIELDS], F.col("o.fetched_at").alias("synced_at"))

    def lines(self) -> DataFrame:
        return order_ops.finish_lines(self.tables.read("lines"))

    def shipments(self) -> DataFrame:
        return order_ops.finish_shipments(self.tables.read("shipments"))

    def _logged(self, name: str) -> DataFrame:
        """Rows of all runs up to the last merged one; a merge that stopped half-way left none that count."""
        last = self.tables.version()["notes"]["last_run"]
        return self.spark.read.parquet(f"{self.root}/log/{name}").where(F.col("last_run") <= last).drop("last_run")

    def order_log(self) -> DataFrame:
        return self._logged("order_log")

    def sync_runs(self) -> DataFrame:
        return sync_log.sync_run_summary_from(sync_log.merge_store_run_facts(self._logged("store_runs")), self._logged("run_keys"))

    def store_stamps(self, registry: DataFrame) -> DataFrame:
        return sync_log.store_sync_state_from(sync_log.merge_store_run_facts(self._logged("store_runs")), registry)
