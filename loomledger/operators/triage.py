"""Operator decisions on the unmatched queue.

Decisions apply after the import in ``seq`` order. A *map* decision inserts a
mapping when the pair has none yet (otherwise it is rejected) and marks the
pair's pending rows ``mapped``; a *skip* marks them ``skipped``. Rows leave
``pending`` once, so a pair's rows take the status of its first effective
decision: the first accepted map or the first skip, whichever comes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR = ["product", "size"]


def decisions(events: DataFrame, mappings: DataFrame) -> DataFrame:
    """Map and skip decisions with ``accepted`` (maps on an unmapped pair, first only)."""
    dec = events.filter(F.col("event_type").isin("map", "skip")).select("seq", "event_type", *PAIR, "blank_id")
    mapped = mappings.select(*PAIR).distinct().withColumn("already", F.lit(True))
    first_map = (dec.filter(F.col("event_type") == "map").groupBy(*PAIR).agg(F.min("seq").alias("first_map")))
    joined = dec.join(mapped, PAIR, "left").join(first_map, PAIR, "left")
    accepted = F.when(F.col("event_type") == "skip", F.lit(True)).otherwise(
        ~F.coalesce("already", F.lit(False)) & (F.col("seq") == F.col("first_map")))
    return joined.select("seq", "event_type", *PAIR, "blank_id", accepted.alias("accepted"))


def inserted_mappings(decided: DataFrame) -> DataFrame:
    return decided.filter((F.col("event_type") == "map") & F.col("accepted")).select(*PAIR, "blank_id")


def rejected_mappings(decided: DataFrame) -> DataFrame:
    return decided.filter((F.col("event_type") == "map") & ~F.col("accepted")).select("seq", *PAIR, "blank_id")


def triage_unmapped(queue: DataFrame, events: DataFrame, mappings: DataFrame) -> DataFrame:
    """Per queued pair: rows left pending, mapped and skipped, and the blank a map inserted."""
    decided = decisions(events, mappings).filter("accepted")
    per_pair = decided.groupBy(*PAIR).agg(
        F.min_by("event_type", "seq").alias("first_effective"),
        F.max(F.when(F.col("event_type") == "map", F.col("blank_id"))).alias("mapped_blank_id"))
    rows = queue.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n"))
    joined = rows.join(per_pair, PAIR, "left")
    status = F.coalesce("first_effective", F.lit("pending"))
    return joined.select(
        *PAIR,
        F.when(status == "pending", F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("pending_rows"),
        F.when(status == "map", F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("mapped_rows"),
        F.when(status == "skip", F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("skipped_rows"),
        F.col("mapped_blank_id").cast("bigint"))
