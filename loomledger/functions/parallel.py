"""Spreading CPU-heavy rows over all task slots.

A table stored as one large file (one Parquet row group) is scanned by one
task, so parsing its rows would use one core. When a DataFrame has fewer
partitions than the session's default parallelism, :func:`spread`
round-robins it over that many; inputs already split into enough partitions
(the usual case on a cluster) are left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def distinct_spread(df: DataFrame) -> DataFrame:
    """The distinct rows of a small table that much work follows, dealt over all task slots.

    Left alone, Spark would put them into one partition for their few bytes.
    """
    spark = df.sparkSession
    slots = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.distinct().repartition(slots, *df.columns)


def with_computed(df: DataFrame, name: str, expr, keep: list[str] | None = None) -> DataFrame:
    """Add column ``name = expr``, evaluated exactly once per row.

    The optimizer pushes filters below projections by substituting the
    projected expression, so a filter on a parsed document would parse it a
    second time (and below any repartition). Producing the value as the output
    of a one-element ``explode`` keeps filters above it.
    """
    from pyspark.sql import functions as F
    cols = keep if keep is not None else df.columns
    return df.select(*cols, F.explode(F.array(expr)).alias(name))
