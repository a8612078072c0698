"""Per-batch state partitions for ``foreachBatch`` sinks.

Tables whose partitions merge are also written merged every ``MERGE_EVERY``
epochs. Readers take the last complete merged table and the epochs after it, so
a batch never reads its whole history; older partitions may be deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.files import names_in

MERGE_EVERY = 10


def table_dir(state_dir: str, table: str) -> str:
    return f"{state_dir.rstrip('/')}/{table}"


def write_epoch(df: DataFrame, state_dir: str, table: str, epoch_id: int) -> None:
    """Write (or rewrite, on replay) one batch's partition of a state table."""
    df.write.mode("overwrite").parquet(f"{table_dir(state_dir, table)}/epoch={epoch_id}")


def read_state(spark: SparkSession, state_dir: str, table: str, schema: str,
               before_epoch: int | None = None) -> DataFrame:
    """All partitions of a state table (only epochs before ``before_epoch`` if given)."""
    path = table_dir(state_dir, table)
    if not names_in(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(path)
    if before_epoch is not None:
        df = df.filter(F.col("epoch") < before_epoch)
    return df.drop("epoch")


def read_parts(spark: SparkSession, state_dir: str, table: str, before_epoch: int | None = None) -> DataFrame:
    """Partials that merge to the state of ``table`` (before ``before_epoch`` if given)."""
    parts = spark.read.parquet(table_dir(state_dir, table))
    if before_epoch is not None:
        parts = parts.filter(F.col("epoch") < before_epoch)
    merged = table_dir(state_dir, f"{table}_merged")
    ends = sorted((int(name.split("=")[1]) for name in names_in(spark, merged)), reverse=True)
    for end in ends:
        if (before_epoch is None or end < before_epoch) and "_SUCCESS" in names_in(spark, f"{merged}/end={end}"):
            later = parts.filter(F.col("epoch") > end).drop("epoch")
            return spark.read.parquet(f"{merged}/end={end}").unionByName(later)
    return parts.drop("epoch")


def write_parts(df: DataFrame, state_dir: str, table: str, epoch_id: int,
                merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write one batch's partials, and every ``MERGE_EVERY`` epochs all partials so far, merged."""
    write_epoch(df, state_dir, table, epoch_id)
    if epoch_id % MERGE_EVERY == MERGE_EVERY - 1:
        spark = df.sparkSession
        own = spark.read.parquet(f"{table_dir(state_dir, table)}/epoch={epoch_id}")
        earlier = read_parts(spark, state_dir, table, epoch_id)
        merge(earlier.unionByName(own)).write.mode("overwrite").parquet(
            table_dir(state_dir, f"{table}_merged") + f"/end={epoch_id}")
