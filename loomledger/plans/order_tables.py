"""Stored order tables: merging sync runs and refreshing given orders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.staging import staged
from loomledger.operators.order_store import KEY, OrderStore
from loomledger.session import checkpoint_root
from loomledger.sources.order_feed import typed_fetches
from loomledger.tables import Tables


def _new_store(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/order-tables-{uuid.uuid4().hex}"


def merge_order_runs(spark: SparkSession, folder: str, store_dir: str | None = None, buckets: int = 64) -> DataFrame:
    """Merge all sync runs that the stored tables lack; returns what every merged run did to each order.

    Tables are kept in ``store_dir``, or in a new folder beside the checkpoints.
    """
    fetches = staged(typed_fetches(Tables(spark, folder).order_payloads), "order-fetches")
    store = OrderStore(spark, store_dir or _new_store(spark), fetches, buckets)
    store.merge_runs(fetches)
    return store.order_log()


def order_refresh(spark: SparkSession, folder: str, buckets: int = 64) -> DataFrame:
    """Refresh every order that operators acted on with its newest fetch, on tables that hold all earlier ones."""
    t = Tables(spark, folder)
    fetches = staged(typed_fetches(t.order_payloads), "order-fetches")
    keys = t.order_actions.select(*KEY).distinct()
    newest = fetches.where("status = 'ok'").join(keys, KEY, "left_semi").groupBy(*KEY).agg(F.max("fetched_at").alias("newest"))
    earlier = fetches.join(newest, KEY, "left").where("newest IS NULL OR fetched_at < newest").drop("newest")
    store = OrderStore(spark, _new_store(spark), fetches, buckets)
    store.merge_runs(earlier.select(fetches.columns))
    return store.refresh(keys, fetches)
