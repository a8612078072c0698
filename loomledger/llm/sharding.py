"""Contiguous shards of nearly equal byte size.

Documents are taken in ascending ``doc_id`` order. The bytes before each
document come from per-partition totals, and the whole byte range is cut at
equal targets; a document goes to the shard that holds its middle byte. A
shard therefore differs from the target by at most one document at each end.

A null text has no bytes. Repeated rows are separate documents with
neighbouring places. An empty table gives an empty result. Columns other than
``doc_id`` and ``text`` are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.staging import in_global_order
from loomledger.tables import read_table

#: Bytes a record takes in a shard besides its text.
RECORD_BYTES = 16


def shard_at(before: Column, size: Column, total: Column, shards: int) -> Column:
    """The shard, from 0, that holds the middle byte of a record with ``before`` of ``total`` bytes before it."""
    wide = "decimal(38,0)"
    return F.call_function("div", (before.cast(wide) * 2 + size) * shards, total.cast(wide) * 2).cast("int")


def byte_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)``; ``slot`` is the place in the shard from 0."""
    sizes = docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("bigint").alias("size"),
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    placed = in_global_order(sizes, ["doc_id", "text_crc32", "size"], "size", "shards")
    cut = placed.withColumn("shard", shard_at(F.col("before"), F.col("size"), F.col("grand_total"), shards))
    first = cut.groupBy("shard").agg(F.min("position").alias("_first"))
    return (cut.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("_first")).alias("slot")))


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Put every document into one of ``shards`` contiguous shards of nearly equal bytes."""
    docs = read_table(spark, folder, "documents")
    return byte_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
