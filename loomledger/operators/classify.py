"""Garment and colour detection in product titles with ordered keyword rules.

Rules are caller data ``(rule_set, priority, label, keyword, match_kind)``: the
matching rule with the lowest priority wins, so rule order, not keyword length
or position, decides. ``substring`` rules match anywhere in the lower-cased
title, even inside a word; ``word`` rules need no letter, digit or underscore
on either side.

Only distinct titles are classified, through an equi-join of title substrings
against keywords, so the work does not grow with titles times rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomledger.functions.parallel import distinct_spread


def _rule_hits(titles: DataFrame, rules: DataFrame) -> DataFrame:
    """Exact matches through an equi-join on every title substring of a keyword length."""
    lengths = rules.select(F.length("keyword").alias("klen")).distinct()
    starts = (titles.join(F.broadcast(lengths), F.length("title_lc") >= F.col("klen"))
              .select("*", F.explode(F.sequence(F.lit(1), F.length("title_lc") - F.col("klen") + 1)).alias("start")))
    grams = starts.select("*", F.substring("title_lc", F.col("start"), F.col("klen")).alias("keyword"))
    joined = grams.join(rules, ["keyword"])
    before = F.substring("title_lc", F.col("start") - 1, 1)
    after = F.substring("title_lc", F.col("start") + F.col("klen"), 1)
    bounded = ((F.col("start") == 1) | ~before.rlike(r"(?U)\w")) & \
              ((F.col("start") + F.col("klen") > F.length("title_lc")) | ~after.rlike(r"(?U)\w"))
    return (joined.filter((F.col("match_kind") != "word") | bounded)
            .drop("klen", "start"))


def classify_titles(titles: DataFrame, rules: DataFrame, title_col: str = "product") -> DataFrame:
    """Garment type, colour, confidence, method and suggested blank name per distinct title."""
    distinct = distinct_spread(titles.select(title_col))
    lowered = distinct.select(title_col, F.lower(F.col(title_col)).alias("title_lc"))
    rule_cols = rules.select("rule_set", "priority", "label", "keyword", "match_kind")
    hits = _rule_hits(lowered, rule_cols)
    best = (hits.groupBy(title_col)
            .agg(F.min_by("label", F.when(F.col("rule_set") == "garment", F.col("priority"))).alias("garment_type"),
                 F.min_by("label", F.when(F.col("rule_set") == "color", F.col("priority"))).alias("color")))
    labelled = distinct.join(best, title_col, "left")
    garment, color = F.col("garment_type"), F.col("color")
    confidence = (F.when(garment.isNotNull() & color.isNotNull(), F.lit("high"))
                  .when(garment.isNotNull(), F.lit("medium")).otherwise(F.lit("none")))
    suggested = F.when(garment.isNotNull() & color.isNotNull(), F.concat_ws(" ", color, garment)) \
        .when(garment.isNotNull(), garment)
    return labelled.select(
        title_col, "garment_type", "color", confidence.alias("confidence"),
        F.when(confidence == "none", F.lit("none")).otherwise(F.lit("keyword")).alias("method"),
        suggested.alias("suggested_name"))
