"""Running totals in a fixed order without one task per hot key.

A window partitioned by a key sorts all of that key's rows in one task. When
one key can hold a large share of the rows (a best-selling blank), the running
total is split in two levels: rows are aggregated within ``(key, chunk)`` and
each chunk gets the total of the chunks before it, computed from one row per
chunk. ``chunk`` must follow the order, e.g. an import batch or a block of
sequence numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of a block of sequence numbers used as a chunk.
SEQ_BLOCK = 1 << 20


def seq_block(seq: Column) -> Column:
    return F.floor(seq / F.lit(SEQ_BLOCK)).cast("bigint")


@dataclass
class Running:
    """One running aggregate: ``out`` is the ``how`` (sum or max) of ``value``."""
    out: str
    value: Column
    how: str = "sum"
    inclusive: bool = True


def running_many(df: DataFrame, key: list[str], chunk: list[str], order: list[Column | str],
                 specs: list[Running]) -> DataFrame:
    """Add every running aggregate in ``specs`` in one pass (one window, one aggregate, one join).

    Rows are ordered by ``chunk`` then ``order`` within each key. Sums start
    at 0; maxima (of any orderable type, structs included) are NULL until a
    non-NULL value is seen.
    """
    agg = {"sum": F.sum, "max": F.max}
    staged = df.select("*", *[s.value.alias(f"_v{i}") for i, s in enumerate(specs)])
    w = Window.partitionBy(*key, *chunk).orderBy(*order)
    incl = w.rowsBetween(Window.unboundedPreceding, 0)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    staged = staged.select("*", *[agg[s.how](f"_v{i}").over(incl if s.inclusive else excl).alias(f"_w{i}")
                                  for i, s in enumerate(specs)])
    totals = staged.groupBy(*key, *chunk).agg(*[agg[s.how](f"_v{i}").alias(f"_t{i}") for i, s in enumerate(specs)])
    before = Window.partitionBy(*key).orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*key, *chunk, *[agg[s.how](f"_t{i}").over(before).alias(f"_o{i}")
                                            for i, s in enumerate(specs)])
    joined = staged.join(offsets, [*key, *chunk], "left")
    outs = []
    for i, s in enumerate(specs):
        o, wv = F.col(f"_o{i}"), F.col(f"_w{i}")
        if s.how == "sum":
            outs.append((F.coalesce(o, F.lit(0)) + F.coalesce(wv, F.lit(0))).alias(s.out))
        else:
            outs.append(F.greatest(o, wv).alias(s.out))
    helper = [c for i in range(len(specs)) for c in (f"_v{i}", f"_w{i}", f"_o{i}")]
    return joined.select("*", *outs).drop(*helper)


def running(df: DataFrame, key: list[str], chunk: list[str], order: list[Column | str],
            value: Column, out: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Add ``out``: one running ``sum`` or ``max`` of ``value`` within ``key``."""
    return running_many(df, key, chunk, order, [Running(out, value, how, inclusive)])


def running_sum(df: DataFrame, key: list[str], chunk: list[str], order: list[Column | str],
                value: Column, out: str) -> DataFrame:
    """Inclusive running sum of ``value`` within ``key`` (see :func:`running`)."""
    return running(df, key, chunk, order, value, out, "sum", True)
