"""CSV files held as text cells, split into records and fields inside Spark.

RFC 4180 with the reading rules of Python's ``csv`` module: an optional BOM,
CRLF, LF or CR line ends, quoted fields that may hold commas, doubled quotes
and line breaks, a quote that is special only at the start of a field, and
blank lines skipped. Splitting is two regular expressions with possessive
quantifiers, so it runs in linear time in the JVM without backtracking.

A file is one cell, so splitting one file is one task's work; the records it
yields are ordinary rows that later stages spread out. Files too large for a
cell are read from storage by :mod:`loomledger.sources.csv_files`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field: quoted (doubled quotes inside, text after the closing quote kept)
# or unquoted up to the next comma or line end.
_FIELD = r'(?:"(?:[^"]++|"")*+(?:"|$)[^,\r\n]*+|[^,\r\n]*+)'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\n|\r|$)"
_FIELD_AFTER_COMMA = rf",({_FIELD})"
_QUOTED = r'(?s)^"((?:[^"]|"")*)"?(.*)$'


def strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, r"^\uFEFF", "")


def split_records(text: Column) -> Column:
    """The non-blank records of a text that starts and ends with a record."""
    return F.filter(F.regexp_extract_all(text, F.lit(_RECORD), 1), lambda r: r != "")


def records(content: Column) -> Column:
    """The non-blank records of a file, in file order."""
    return split_records(strip_bom(content))


def _unquote(field: Column) -> Column:
    body = F.regexp_replace(F.regexp_extract(field, _QUOTED, 1), '""', '"')
    return F.when(field.startswith('"'), F.concat(body, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)


def fields(record: Column) -> Column:
    """The fields of one record, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA), 1)
    return F.transform(raw, _unquote)


def header_position(header: Column, name: str) -> Column:
    """1-based position of the last header equal to ``name`` (a later column wins); 0 if none."""
    pos_in_reversed = F.array_position(F.reverse(header), name)
    return F.when(pos_in_reversed > 0, F.size(header) - pos_in_reversed + 1).otherwise(F.lit(0))


def value_at(cells: Column, position: Column) -> Column:
    """The cell at a 1-based position; NULL when the row is shorter or there is no column."""
    return F.when(position > 0, F.get(cells, position - 1))


def explode_records(files: DataFrame, content_col: str, keep: list[str]) -> DataFrame:
    """One row per data record: ``keep`` columns, ``header`` fields, ``row_no`` and ``cells``.

    The first non-blank record is the header; ``row_no`` numbers the data
    records from 1. Fields are split inside the generator, so later filters on
    the cells read its output instead of splitting the record again.
    """
    staged = files.select(*keep, records(F.col(content_col)).alias("recs"))
    data = F.slice("recs", 2, F.greatest(F.size("recs") - 1, F.lit(0)))
    rows = staged.select(*keep, fields(F.get(F.col("recs"), 0)).alias("header"),
                         F.posexplode_outer(F.transform(data, fields)).alias("pos", "cells"))
    return (rows.filter(F.col("pos").isNotNull())
            .select(*keep, "header", (F.col("pos") + 1).cast("int").alias("row_no"), "cells"))
