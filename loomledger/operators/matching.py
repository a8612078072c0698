"""Matching demand (product, size) pairs to stock blanks.

Tiers, first hit wins, lowest ``blank_id`` on ties:

1. a saved mapping with exactly this product and size (active blank or not);
2. an active blank of this size whose type and colour equal the detected
   garment and colour, ignoring case;
3. an active blank of this size whose type equals the garment, any colour;
4. an active blank of this size whose lower-cased name contains the
   suggested name (``"{color} {garment}"`` or the garment alone).

Tiers 2 to 4 need a detected garment. Each lookup is first reduced to one row
per join key, so joining never multiplies demand. Tier 4 compares names only
for the distinct (suggested name, size) values, which depend on the rule
labels, not on the volume of demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.operators.classify import classify_titles


def _active(blanks: DataFrame) -> DataFrame:
    return blanks.filter(F.col("is_active") == F.lit(True))


def resolve_pairs(pairs: DataFrame, mappings: DataFrame, blanks: DataFrame, rules: DataFrame,
                  max_tier: int = 4) -> DataFrame:
    """``(product, size, garment_type, color, blank_id, tier)`` per distinct pair."""
    distinct = pairs.select("product", "size").distinct()
    labels = classify_titles(distinct, rules, "product")
    labelled = distinct.join(labels, "product", "left")

    tier1 = (mappings.groupBy("product", "size").agg(F.min("blank_id").alias("b1")))
    active = _active(blanks)
    by_type_color = (active.groupBy("size", F.lower("garment_type").alias("g"), F.lower("color").alias("c"))
                     .agg(F.min("blank_id").alias("b2")))
    by_type = active.groupBy("size", F.lower("garment_type").alias("g")).agg(F.min("blank_id").alias("b3"))

    out = (labelled
           .withColumn("g", F.lower("garment_type"))
           .withColumn("c", F.lower("color"))
           .join(tier1, ["product", "size"], "left")
           .join(by_type_color, ["size", "g", "c"], "left")
           .join(by_type, ["size", "g"], "left"))
    tiers = [(1, F.col("b1")),
             (2, F.when(F.col("garment_type").isNotNull() & F.col("color").isNotNull(), F.col("b2"))),
             (3, F.when(F.col("garment_type").isNotNull(), F.col("b3")))]
    if max_tier >= 4:
        names = labelled.filter(F.col("suggested_name").isNotNull()).select("suggested_name", "size").distinct()
        by_name = (names.join(active.select("blank_id", "size", F.lower("blank_name").alias("name_lc")), "size")
                   .filter(F.col("name_lc").contains(F.lower("suggested_name")))
                   .groupBy("suggested_name", "size").agg(F.min("blank_id").alias("b4")))
        out = out.join(by_name, ["suggested_name", "size"], "left")
        tiers.append((4, F.when(F.col("garment_type").isNotNull(), F.col("b4"))))
    blank_id = F.coalesce(*[c for _, c in tiers])
    tier = F.lit(None).cast("int")
    for n, c in reversed(tiers):
        tier = F.when(c.isNotNull(), F.lit(n)).otherwise(tier)
    return out.select("product", "size", "garment_type", "color",
                      blank_id.cast("bigint").alias("blank_id"), tier.cast("int").alias("tier"))
