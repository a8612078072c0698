"""The stock ledger against one-event-at-a-time application, and its laws."""

import os

import pytest
from pyspark.sql import functions as F

from loomledger.functions.ordering import running


def test_two_level_running_sum_equals_a_plain_window(spark):
    # One hot key spread over many chunks, another key with one row.
    rows = [("hot", i // 7, i, i % 5 - 2) for i in range(200)] + [("cold", 0, 0, 4)]
    df = spark.createDataFrame(rows, "k string, chunk long, o long, v long")
    got = {(r.k, r.o): r.run for r in running(df, ["k"], ["chunk"], ["o"], F.col("v"), "run").collect()}
    total = {}
    for k, _, o, v in sorted(rows, key=lambda r: (r[0], r[2])):
        total[k] = total.get(k, 0) + v
        assert got[(k, o)] == total[k]
    prev = {r.o: r.m for r in running(df.filter("k = 'hot'"), ["k"], ["chunk"], ["o"],
                                      F.when(F.col("v") > 0, F.col("o")), "m", "max", inclusive=False).collect()}
    best = None
    for _, _, o, v in rows[:200]:
        assert prev[o] == best
        if v > 0:
            best = o
