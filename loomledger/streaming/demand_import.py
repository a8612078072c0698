"""Importing demand files as they land.

Files arrive in ``(uploaded_at, upload_id)`` order. Each batch is imported
after everything earlier: fingerprints and order ids of earlier epochs count
as seen, and their deductions as already taken, so an order id repeated in
any later file, however late, is skipped and deducts nothing. A replayed
batch recomputes its partition from the same earlier epochs and writes the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomledger.operators.demand import DemandImport, PriorImports
from loomledger.streaming.epochs import read_state, write_epoch

UPLOAD_SCHEMA = "upload_id bigint, form string, file_name string, uploaded_at timestamp_ntz, content string"


def _prior(spark: SparkSession, state_dir: str, epoch_id: int) -> PriorImports:
    fingerprints = read_state(spark, state_dir, "fingerprints", "fingerprint string", epoch_id)
    demand = read_state(spark, state_dir, "demand", "order_id string", epoch_id).select("order_id")
    moves = read_state(spark, state_dir, "movements", "blank_id bigint, quantity bigint", epoch_id)
    taken = moves.groupBy("blank_id").agg(F.count(F.lit(1)).alias("taken"))
    learned = read_state(spark, state_dir, "learned_mappings", "product string, size string", epoch_id)
    return PriorImports(fingerprints.select("fingerprint"), demand, taken, learned.select("product", "size"))


def process_batch(batch: DataFrame, epoch_id: int, state_dir: str, mappings: DataFrame,
                  blanks: DataFrame, rules: DataFrame) -> None:
    spark = batch.sparkSession
    uploads = batch.filter(F.col("form") == "demand").persist()
    imp = DemandImport(uploads, mappings, blanks, rules, prior=_prior(spark, state_dir, epoch_id))
    write_epoch(imp.fingerprints.filter(~F.col("duplicate")).select("upload_id", "fingerprint"),
                state_dir, "fingerprints", epoch_id)
    write_epoch(imp.demand(), state_dir, "demand", epoch_id)
    write_epoch(imp.movements(), state_dir, "movements", epoch_id)
    write_epoch(imp.batches(), state_dir, "import_batches", epoch_id)
    write_epoch(imp.unmapped_rows(), state_dir, "unmapped_queue", epoch_id)
    write_epoch(imp.learned_mappings(), state_dir, "learned_mappings", epoch_id)
    uploads.unpersist()


def start_demand_import(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str,
                        mappings: DataFrame, blanks: DataFrame, rules: DataFrame,
                        max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start the import stream over ``landing_dir`` (Parquet files of uploads, landing in order)."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(landing_dir).writeStream
              .foreachBatch(lambda df, epoch: process_batch(df, epoch, state_dir, mappings, blanks, rules))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def imported_demand(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored demand written by all batches so far."""
    return read_state(spark, state_dir, "demand",
                      "order_id string, inventory_id string, product string, brand string, size string, "
                      "status string, order_date timestamp_ntz, blank_id bigint, import_batch_id bigint")
