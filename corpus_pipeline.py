"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)`` and works on all documents its
predecessor kept; ``folder`` holds the tables a stage reads besides. All but
the last return the columns of ``docs``. :func:`run` writes each stage's result
to the shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.staging import join_small, staged
from loomledger.llm import benchmark_leaks, language, packing, personal_data, simhash
from loomledger.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter or that the learned languages together don't explain; if none was learned, keep all."""
    model = language.fit_language_model(docs.select("text", "lang"))
    if not model.languages:
        return docs
    found = language.identify(docs.select("text", F.struct("*").alias("row")), model, ["row"])
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("gain") >= 0)).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least ``doc_id`` of each near-duplicate group, once; rows without an id stay."""
    groups = simhash.near_duplicates(docs, words=4, radius=4)
    gone = staged(groups.where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    again = docs.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    left = join_small(docs, gone, "doc_id", "left_anti")
    if again.isEmpty():
        return left
    again = staged(again, "repeated-ids")
    once = join_small(left, again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return join_small(left, again, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark question, also with other values."""
    leaks = benchmark_leaks.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return join_small(docs, staged(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and words that disclose it by labels; ``n_chars`` follows the text."""
    found = personal_data.find_personal_data(docs.select("doc_id", "text", F.struct("*").alias("row")))
    clean = found.select("row", personal_data.sanitise(F.col("text"), F.col("found")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into sequences of 2048 tokens."""
    return packing.piece_digests(packing.pack(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data removal", replace_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
