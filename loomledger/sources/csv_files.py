"""Large CSV files on shared storage, each read by many tasks.

Spark cuts a text file into byte ranges and each task reads the lines that
start in its own. A line break inside a quoted field doesn't end a record, so
where records begin depends on all quotes before. Each line is therefore
reduced to what it does to that state: it leaves a field open or closed, keeps
the state, or turns it round. Running aggregates over these effects, combined
from one row per range, give every line's state, and no task reads a file from
its start.

Reading rules are those of :mod:`loomledger.sources.csv_text`. A record must
fit in one task's memory; a quote that is never closed makes the rest of its
file one record, without the file's last line break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.ordering import Running, running, running_many
from loomledger.functions.staging import staged
from loomledger.sources.csv_text import fields, split_records

# Closed fields with their separators, then a quoted field that the line doesn't close.
_CLOSED = r'(?:"(?:[^"]++|"")*+"[^,\r]*+|(?!")[^,\r]*+)'
_LEFT_OPEN = rf'(?s)\A(?:{_CLOSED}[,\r])*+"(?:[^"]++|"")*+\z'


def _leaves_open(line: Column) -> Column:
    return line.rlike(_LEFT_OPEN)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its place, whether it starts and ends inside a quoted field, and where its record starts."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value",
        _leaves_open(F.col("value")).alias("from_closed"), _leaves_open(F.concat(F.lit('"'), "value")).alias("from_open"))
    key, chunk, order = ["file"], ["block"], ["line"]
    turns = (F.col("from_closed") & ~F.col("from_open")).cast("int")
    settles = F.when(F.col("from_closed") == F.col("from_open"), F.struct(
        "block", "line", F.col("from_closed").cast("int").alias("open"), "turned"))
    counted = running(lines, key, chunk, order, turns, "turned")
    settled = running_many(counted, key, chunk, order, [Running("settled", settles, "max", inclusive=False)])
    before = (F.coalesce("settled.open", F.lit(0)) + F.col("turned") - turns - F.coalesce("settled.turned", F.lit(0))) % 2 == 1
    known = settled.withColumn("starts_open", before).withColumn(
        "ends_open", F.when(F.col("starts_open"), F.col("from_open")).otherwise(F.col("from_closed")))
    begins = F.when(~F.col("starts_open"), F.struct("block", "line"))
    return running(known, key, chunk, order, begins, "start", "max").select("file", "block", "line", "value", "starts_open", "ends_open", "start")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per data record of the files under ``path``: ``file, header, row_no, cells``.

    Each file's first non-blank record is its header; ``row_no`` numbers its
    data records from 1.
    """
    lines = staged(_lines(spark, path), "csv-lines")
    inside = F.col("starts_open") | F.col("ends_open")
    whole = lines.where(~inside).select("file", "block", "line", "value")
    joined = lines.where(inside).groupBy("file", "start").agg(F.array_sort(F.collect_list(F.struct("block", "line", "value"))).alias("parts"))
    texts = whole.unionByName(joined.select("file", "start.block", "start.line", F.array_join("parts.value", "\n").alias("value")))
    found = texts.select("file", "block", "line", F.posexplode(split_records(F.col("value"))).alias("pos", "record"))
    # The greatest negated place is the first one, so this carries each file's header to all its records.
    first = F.struct((-F.col("block")).alias("b"), (-F.col("line")).alias("l"), (-F.col("pos")).alias("p"), "record")
    numbered = running_many(found, ["file"], ["block"], ["line", "pos"], [
        Running("number", F.lit(1)), Running("first", first, "max")])
    return numbered.where("number > 1").select("file", fields(F.col("first.record")).alias("header"),
                                               (F.col("number") - 1).cast("int").alias("row_no"), fields(F.col("record")).alias("cells"))
