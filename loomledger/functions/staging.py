"""Tables written between the steps of one job.

A step whose result several later steps read is written once to the shared
checkpoint folder and read back, so a lost executor costs a re-read instead of
a recomputation, and every reader sees the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loomledger.session import checkpoint_root


def staged(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return the table."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _number_rows(weight: str):
    def number(batches):
        import numpy as np
        import pyarrow as pa
        row, total = 0, 0
        for batch in batches:
            n = batch.num_rows
            sizes = batch.column(batch.schema.get_field_index(weight)).to_numpy(zero_copy_only=False).astype("int64")
            ends = total + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.arange(row, row + n)), pa.array(ends - sizes)],
                names=[*batch.schema.names, "_row", "_before"])
            row, total = row + n, int(ends[-1]) if n else total
    return number


def in_global_order(df: DataFrame, order: list[str], weight: str, label: str = "ordered") -> DataFrame:
    """Sort by ``order`` over the whole table and add running figures.

    ``position`` is the row's place from 0, ``before`` the sum of ``weight``
    (a non-null integer column) over all earlier rows and ``grand_total`` the
    sum over all rows. Rows are range-partitioned and summed within their
    partition; each partition then gets the total of the partitions before it,
    from one row per partition, so no task ever sees the whole table.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id().cast("bigint")))
    schema = StructType([*ranged.schema.fields, StructField("_row", LongType()), StructField("_before", LongType())])
    local = staged(ranged.mapInArrow(_number_rows(weight), schema), label)
    totals = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.sum(weight).alias("_sum"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                            F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
                            F.sum("_sum").over(Window.partitionBy()).alias("grand_total"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_row") + F.col("_rows_before"))
            .withColumn("before", F.col("_before") + F.col("_sum_before"))
            .drop("_part", "_row", "_before", "_rows_before", "_sum_before"))


def join_small(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner",
               broadcast_rows: int = 200_000) -> DataFrame:
    """Join with a table that is usually small.

    ``right`` (narrow rows, already staged) is counted: up to
    ``broadcast_rows`` rows it is sent to every executor, beyond that Spark
    shuffles both sides. The result is the same.
    """
    small = right.limit(broadcast_rows + 1).count() <= broadcast_rows
    return left.join(F.broadcast(right) if small else right, on, how)
