"""Reading fields of parsed JSON documents (Spark VARIANT).

A VARIANT keeps the difference between a key that is absent and one that is
present with a JSON ``null``. Both read as SQL NULL through
``try_variant_get``; :func:`absent` tells them apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(doc: Column, path: str, type_name: str) -> Column:
    """The value at ``path`` cast to ``type_name``; NULL when absent, null or not castable."""
    return F.try_variant_get(doc, path, type_name)


def absent(doc: Column, path: str) -> Column:
    """True when ``path`` names no key (a JSON null counts as present)."""
    return F.try_variant_get(doc, path, "variant").isNull()


def field_or(doc: Column, path: str, type_name: str, default) -> Column:
    """``dict.get(key, default)``: the default only when the key is absent."""
    return F.coalesce(field(doc, path, type_name), F.when(absent(doc, path), F.lit(default).cast(type_name)))


def is_integer(doc: Column, path: str) -> Column:
    """True when the value at ``path`` is a JSON integer."""
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    return kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT")


def local_time(doc: Column, path: str) -> Column:
    """An ISO-8601 time as local wall clock: the offset is dropped, not applied."""
    return field(doc, path, "string").try_cast("timestamp_ntz")
