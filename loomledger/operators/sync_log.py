"""Sync bookkeeping from the fetch log: store stamps, run summaries, store health.

A *store-run* is one ``(run_id, store_prefix)`` with at least one fetch. It
succeeded when none of its fetches failed and none of its payloads was
unparsable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STORE_RUN = ["run_id", "store_prefix"]


def _permission_error() -> F.Column:
    """A failed fetch that says the store refused access."""
    return (F.col("http_status") == 403) | F.coalesce(
        F.lower(F.col("error_text")).contains("permission"), F.lit(False))


def store_run_facts(fetches: DataFrame) -> DataFrame:
    """Per store-run: first and last fetch time, whether it failed and whether access was refused.

    Facts of disjoint sets of fetches merge with :func:`merge_store_run_facts`.
    """
    failed = F.col("status") != "ok"
    facts = (fetches
             .withColumn("error_text", F.when(failed, F.col("payload")))
             .select(*STORE_RUN, F.col("fetched_at").alias("first_fetched_at"),
                     F.col("fetched_at").alias("last_fetched_at"), failed.alias("failed"),
                     (failed & _permission_error()).alias("permission_failed")))
    return merge_store_run_facts(facts)


def merge_store_run_facts(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*STORE_RUN).agg(
        F.min("first_fetched_at").alias("first_fetched_at"), F.max("last_fetched_at").alias("last_fetched_at"),
        F.max("failed").alias("failed"), F.max("permission_failed").alias("permission_failed"))


def counted_keys(fetches: DataFrame) -> DataFrame:
    """Distinct ``(run_id, store_prefix, order_id)`` of the counted fetches."""
    return fetches.filter(F.col("status") == "ok").select(*STORE_RUN, "order_id").distinct()


def store_sync_state_from(facts: DataFrame, registry: DataFrame) -> DataFrame:
    ok_runs = (facts.filter(~F.col("failed"))
               .groupBy("store_prefix").agg(F.max("last_fetched_at").alias("last_synced_at")))
    reg = registry.select(F.col("prefix"), F.col("display_name").alias("store_name"), "domain")
    return (ok_runs.withColumnRenamed("store_prefix", "prefix")
            .join(F.broadcast(reg), "prefix", "left")
            .select("prefix", "store_name", "domain", "last_synced_at"))


def store_sync_state(fetches: DataFrame, registry: DataFrame) -> DataFrame:
    """Each store's last successful sync time; stores that never succeeded have no row."""
    return store_sync_state_from(store_run_facts(fetches), registry)


def sync_run_summary_from(facts: DataFrame, keys: DataFrame) -> DataFrame:
    first_run = keys.groupBy("store_prefix", "order_id").agg(F.min("run_id").alias("first_run"))
    per_key = keys.distinct().join(first_run, ["store_prefix", "order_id"])
    counts = (per_key.groupBy(*STORE_RUN)
              .agg(F.count(F.lit(1)).alias("orders_fetched"),
                   F.count_if(F.col("first_run") == F.col("run_id")).alias("orders_new")))
    runs = facts.join(counts, STORE_RUN, "left")
    per_store = runs.select(
        *STORE_RUN,
        F.coalesce("orders_fetched", F.lit(0)).cast("bigint").alias("orders_fetched"),
        F.coalesce("orders_new", F.lit(0)).cast("bigint").alias("orders_new"),
        (F.coalesce("orders_fetched", F.lit(0)) - F.coalesce("orders_new", F.lit(0))).cast("bigint")
        .alias("orders_updated"),
        F.col("failed"),
        F.when(F.col("permission_failed"), F.lit("permission"))
        .when(F.col("failed"), F.lit("other")).alias("error_class"))
    whole_run = (per_store.groupBy("run_id")
                 .agg(F.sum("orders_fetched").cast("bigint").alias("orders_fetched"),
                      F.sum("orders_new").cast("bigint").alias("orders_new"),
                      F.sum("orders_updated").cast("bigint").alias("orders_updated"),
                      F.max("failed").alias("failed"))
                 .select("run_id", F.lit("ALL").alias("store_prefix"), "orders_fetched", "orders_new",
                         "orders_updated", "failed", F.lit(None).cast("string").alias("error_class")))
    return per_store.unionByName(whole_run)


def sync_run_summary(fetches: DataFrame) -> DataFrame:
    """Orders fetched, new and updated per store-run, plus an ``ALL`` row per run."""
    return sync_run_summary_from(store_run_facts(fetches), counted_keys(fetches))


def store_health(registry: DataFrame, fetches: DataFrame, orders: DataFrame) -> DataFrame:
    """Connection state, last sync time and order count of each configured store."""
    latest_run = fetches.agg(F.max("run_id")).scalar()
    blocked = (fetches.filter(F.col("run_id") == latest_run)
               .withColumn("error_text", F.when(F.col("http_status") != 200, F.col("payload")))
               .groupBy("store_prefix").agg(F.max(_permission_error()).alias("blocked"))
               .withColumnRenamed("store_prefix", "prefix"))
    synced = store_sync_state(fetches, registry).select("prefix", "last_synced_at")
    counts = (orders.groupBy("store_prefix").agg(F.count(F.lit(1)).alias("order_count"))
              .withColumnRenamed("store_prefix", "prefix"))
    joined = (registry.select("prefix", "display_name", "is_active")
              .join(synced, "prefix", "left").join(counts, "prefix", "left").join(blocked, "prefix", "left"))
    order_count = F.coalesce("order_count", F.lit(0)).cast("bigint")
    state = (F.when(F.coalesce("blocked", F.lit(False)), F.lit("blocked"))
             .when(order_count == 0, F.lit("empty")).otherwise(F.lit("connected")))
    return joined.select("prefix", "display_name", "is_active", "last_synced_at",
                         order_count.alias("order_count"), state.alias("state"))
