"""Daily live sales per store, kept current from the order-feed stream.

The stream keeps the order state of :mod:`loomledger.streaming.order_sync`.
After each batch it counts anew the days of each store that the batch's orders
are on now or were on before, so a later fetch that cancels, refunds or
re-dates an order moves it out of its old day. Reading takes each day's latest
figures; a day left without live orders has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomledger.operators.order_reports import store_daily_sales
from loomledger.operators.orders import ORDER_KEY, order_day
from loomledger.streaming import order_sync
from loomledger.streaming.epochs import table_dir, write_epoch

STORE_DAY = ["store_prefix", "day"]
FIGURES = ["orders", "sales", "customers"]
#: The order fields that the figures depend on.
READ = ["created_at", "financial_status", "cancelled_at", "total_price", "customer_id"]


def process_batch(batch: DataFrame, epoch_id: int, state_dir: str) -> None:
    order_sync.process_batch(batch, epoch_id, state_dir)
    spark = batch.sparkSession
    changed = spark.read.parquet(f"{table_dir(state_dir, 'orders')}/epoch={epoch_id}").select(*ORDER_KEY)
    before = order_sync.OrderState(spark, state_dir, epoch_id).orders(READ)
    now = order_sync.OrderState(spark, state_dir, epoch_id + 1).orders(READ)
    days = (before.unionByName(now).join(changed, ORDER_KEY, "left_semi")
            .select("store_prefix", order_day().alias("day")).distinct())
    on_days = now.alias("o").join(days.alias("d"), F.col("o.store_prefix").eqNullSafe(F.col("d.store_prefix"))
                                  & F.to_date("o.created_at").eqNullSafe(F.col("d.day")), "left_semi")
    sales = store_daily_sales(on_days)
    empty = days.select(*STORE_DAY, *[F.lit(None if c == "sales" else 0).cast(sales.schema[c].dataType).alias(c)
                                      for c in FIGURES])
    write_epoch(sales.unionByName(empty).groupBy(*STORE_DAY).agg(*[F.max(c).alias(c) for c in FIGURES]),
                state_dir, "daily_sales", epoch_id)


def start_store_daily_sales(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(order_sync.PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(lambda df, epoch: process_batch(df, epoch, state_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_daily_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    latest = spark.read.parquet(table_dir(state_dir, "daily_sales")).groupBy(*STORE_DAY).agg(
        F.max_by(F.struct(*FIGURES), "epoch").alias("f"))
    return latest.select(*STORE_DAY, "f.*").filter(F.col("orders") > 0)
