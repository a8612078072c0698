"""As-of joins: the last row at or before a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.functions.ordering import running


def last_before(asked: DataFrame, facts: DataFrame, key: list[str], at: str, place: str, value: str, chunk: Column) -> DataFrame:
    """``asked`` with ``value`` of the last of ``facts`` at or before its time ``at``, NULL if there is none.

    Both have the columns ``key`` and ``at``; ``place`` orders ``facts`` of one
    key and must rise with ``at``. Rows of both sides are put in one order and
    the last fact is carried along, so no row is paired with another. ``chunk``
    is a number that follows ``at``; a key with very many rows is split by it.
    """
    row = F.struct(*[F.col(c) for c in asked.columns])
    kind = asked.select(row.alias("r")).schema["r"].dataType
    fact = F.struct(F.col(place).alias("place"), F.col(value).alias("value"))
    fact_kind = facts.select(fact.alias("f")).schema["f"].dataType
    both = (facts.select(*key, at, F.lit(0).alias("_side"), F.lit(None).cast(kind).alias("_row"), fact.alias("_fact"))
            .unionByName(asked.select(*key, at, F.lit(1).alias("_side"), row.alias("_row"), F.lit(None).cast(fact_kind).alias("_fact"))))
    carried = running(both.withColumn("_chunk", chunk), key, ["_chunk"], [at, "_side", F.col("_fact.place")], F.col("_fact"), "_last", "max")
    return carried.where("_side = 1").select("_row.*", F.col("_last.value").alias(value), F.col("_last").isNotNull().alias("found"))
