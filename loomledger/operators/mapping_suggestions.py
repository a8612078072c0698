"""Suggested blanks for unmatched products: that of the most similarly titled product already mapped.

Titles are compared as sets of words by the share of words they have in common
(Jaccard). The best match is found exactly, without comparing all titles:

1. Equal word sets of one size count once, however many products have them.
2. Each title is first compared with the mapped titles that hold its rarest
   known word. The best of them sets a floor.
3. A title that reaches the floor must hold one of the title's first few words,
   rarest first; how few follows from the floor. Only titles with one of those
   words are compared, so the most common words seldom take part.

Mapped titles that share one common word are split into slices, so no task
gets all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomledger.functions.staging import staged
from loomledger.functions.text import WHITESPACE_CLASS, strip

TITLE = ["size_key", "words"]
WORD = ["size_key", "word"]
SLICE_TITLES = 10_000


def _titled(df: DataFrame) -> DataFrame:
    """Add the size without case and outer blanks, and the title's distinct words in order."""
    pieces = F.split(F.lower("product"), WHITESPACE_CLASS + "+")
    return (df.withColumn("size_key", F.lower(strip("size")))
            .withColumn("words", F.array_sort(F.array_distinct(F.filter(pieces, lambda w: w != "")))))


def _compared(asked: DataFrame, mapped: DataFrame) -> DataFrame:
    """The best mapped title among those holding ``word``, for each asked title; ``asked`` has one row per word to look up."""
    sliced = asked.withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(*WORD, "slice", "words")
    shared = F.size(F.array_intersect("words", "mapped_words"))
    union = F.size("words") + F.size("mapped_words") - shared
    return (sliced.join(mapped, [*WORD, "slice"]).withColumn("shared", shared).withColumn("union", union)
            .groupBy(*TITLE).agg(F.min(F.struct((-F.col("shared") / F.col("union")).alias("distance"), "target", "shared", "union"))
                                 .alias("best")))


def _first_words(terms: Column, best: Column) -> Column:
    """The words, rarest first, of which any title as similar as ``best`` must hold one."""
    size = F.size(terms)
    needed = F.ceil(best["shared"] * size / best["union"] - F.lit(1e-9)).cast("int")
    return F.slice(terms, F.lit(1), size - needed + 1)


def suggest_mappings(pairs: DataFrame, mappings: DataFrame) -> DataFrame:
    """The most similar mapped product of the same size for each ``(product, size)`` of ``pairs``, and its blank.

    ``mappings`` has ``product, size, blank_id``. Equal similarities take the
    least product, then the least size. Pairs that share no word with a mapped
    product keep their row, with NULL and a similarity of 0.
    """
    targets = staged(_titled(mappings).groupBy(*TITLE).agg(F.min(F.struct("product", "size", "blank_id")).alias("target")), "mapped-titles")
    by_word = targets.withColumn("word", F.explode("words"))
    counts = by_word.groupBy(*WORD).agg(F.count(F.lit(1)).alias("titles")).withColumn(
        "slices", F.ceil(F.col("titles") / SLICE_TITLES).cast("int"))
    mapped = by_word.join(counts, WORD).select(
        *WORD, F.pmod(F.xxhash64("words"), "slices").cast("int").alias("slice"), F.col("words").alias("mapped_words"), "target")

    asked = _titled(pairs.select("product", "size").distinct())
    terms = (asked.select(*TITLE).distinct().withColumn("word", F.explode("words")).join(counts, WORD, "left")
             .groupBy(*TITLE).agg(F.array_sort(F.collect_list(F.struct(F.coalesce("titles", F.lit(0)).alias("titles"), "word", "slices")))
                                  .alias("terms")))
    terms = staged(terms.withColumn("rarest", F.get(F.filter("terms", lambda t: t["titles"] > 0), F.lit(0))).where("rarest IS NOT NULL"), "asked-titles")
    floor = staged(_compared(terms.select(*TITLE, "rarest.word", "rarest.slices"), mapped), "nearest-titles")
    others = (terms.join(floor, TITLE).withColumn("term", F.explode(_first_words(F.col("terms"), F.col("best"))))
              .where("term.titles > 0 AND term.word != rarest.word").select(*TITLE, "term.word", "term.slices"))
    best = floor.unionByName(_compared(others, mapped)).groupBy(*TITLE).agg(F.min("best").alias("best"))
    return asked.join(best, TITLE, "left").select(
        "product", "size", F.col("best.target.product").alias("similar_product"),
        F.coalesce(F.col("best.shared") / F.col("best.union"), F.lit(0.0)).alias("similarity"),
        F.col("best.target.blank_id").cast("bigint").alias("blank_id"))
