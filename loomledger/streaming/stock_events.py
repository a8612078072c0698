"""Applying stock form posts as they arrive.

Posts arrive in ``seq`` order. A batch starts from each blank's stock after
the earlier epochs (the catalog snapshot for blanks not touched yet), applies
its counts and receipts in order, and writes its movements and the new stock
of the blanks it touched. Restock orders are kept so a later receipt finds its
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomledger.operators import ledger
from loomledger.streaming.epochs import read_state, write_epoch

EVENT_SCHEMA = (
    "seq bigint, event_type string, event_at timestamp_ntz, blank_id bigint, restock_id bigint, quantity bigint, "
    "event_date date, product string, size string, mode string, notes string, changes struct<blank_name:string,"
    "garment_type:string,color:string,size:string,current_stock:bigint,reorder_level:bigint,lead_time_days:int,"
    "min_batch_size:int,safety_buffer_days:int,is_active:boolean>")
ORDER_SCHEMA = ("restock_id bigint, blank_id bigint, qty_ordered bigint, date_triggered date, "
                "expected_delivery date, status string, notes string, order_seq bigint")
STOCK_SCHEMA = "blank_id bigint, stock bigint, last_seq bigint, moves bigint"


def _current_stock(spark: SparkSession, state_dir: str, blanks: DataFrame, before_epoch: int | None) -> DataFrame:
    touched = read_state(spark, state_dir, "stock", STOCK_SCHEMA, before_epoch)
    latest = touched.groupBy("blank_id").agg(F.max_by("stock", "last_seq").alias("stock"),
                                             F.sum("moves").alias("moves"))
    return (blanks.select("blank_id", F.col("current_stock").alias("opening_stock"))
            .join(latest, "blank_id", "left")
            .select("blank_id", "opening_stock",
                    F.when(F.col("moves").isNull(), F.col("opening_stock")).otherwise(F.col("stock"))
                    .alias("current_stock"),
                    F.coalesce("moves", F.lit(0)).cast("bigint").alias("moves")))


def process_batch(batch: DataFrame, epoch_id: int, state_dir: str, blanks: DataFrame) -> None:
    spark = batch.sparkSession
    events = batch.persist()
    new_orders = ledger.restock_orders(events, blanks)
    orders = read_state(spark, state_dir, "restock_orders", ORDER_SCHEMA, epoch_id).unionByName(new_orders)
    stock = _current_stock(spark, state_dir, blanks, epoch_id)
    opening = stock.select("blank_id", F.col("current_stock").alias("opening_stock"))
    led = ledger.StockLedger(events, blanks, orders=orders, opening=opening)
    led.moves = led.moves.persist()
    moves = led.moves
    write_epoch(new_orders, state_dir, "restock_orders", epoch_id)
    write_epoch(led.adjustments(), state_dir, "adjustments", epoch_id)
    write_epoch(led.receipts(), state_dir, "receipts", epoch_id)
    touched = moves.groupBy("blank_id").agg(F.max_by("stock_after", "seq").alias("stock"),
                                            F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("moves"))
    write_epoch(touched, state_dir, "stock", epoch_id)
    moves.unpersist()
    events.unpersist()


def start_stock_events(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                       blanks: DataFrame, max_files_per_trigger: int | None = 1,
                       available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(lambda df, epoch: process_batch(df, epoch, state_dir, blanks))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def closing_stock(spark: SparkSession, state_dir: str, blanks: DataFrame) -> DataFrame:
    """Per blank: opening stock, stock after all batches so far, and movement count."""
    stock = _current_stock(spark, state_dir, blanks, None)
    return stock.select("blank_id", F.col("opening_stock").cast("bigint"),
                        F.col("current_stock").cast("bigint").alias("closing_stock"),
                        F.col("moves").alias("movement_count"))
