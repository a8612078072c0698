"""CSV files cut into byte ranges, against Python's csv module. All files are made up for the test, some with odd quotes."""

import csv
import io
import random

import pytest

from loomledger.sources.csv_files import read_csv_files

HAND_MADE = ('﻿id,note\r\n1,"two\nlines, one ""field"""\n\n2,a "quote" inside\r3,"closed" and more"\n'
             '4,"\n\n"\n"5","ends, with\r\nbreak\n"\n6,""\n7,"é\n \n"""\n8,last')


def random_file(seed):
    draw = random.Random(seed)
    pieces = ['"', '""', '"a', 'b"', ",", ",", "\n", "\r\n", "x", "é", ' "', '\n"']
    return "id,note\n" + "".join(draw.choice(pieces) for _ in range(160)) + '"\n"end"\nz'


def plain(text):
    header, *rows = [r for r in csv.reader(io.StringIO(text.removeprefix("﻿"), newline="")) if r] or [None]
    return [(i, header, r) for i, r in enumerate(rows, 1)]


@pytest.fixture()
def ranges(spark):
    """Sets how many bytes a task reads."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


def test_every_cut_gives_the_same_records(spark, scratch, ranges):
    texts = {"hand.csv": HAND_MADE, "empty.csv": "", "header.csv": "id,note\n", **{f"r{i}.csv": random_file(i) for i in range(8)}}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", newline="") as f:
            f.write(text)
    expected = {name: plain(text) for name, text in texts.items() if plain(text)}
    for size in (31, 100_000):
        ranges(size)
        got = {}
        for r in read_csv_files(spark, scratch).collect():
            got.setdefault(r.file.rsplit("/", 1)[1], []).append((r.row_no, r.header, r.cells))
        assert {k: sorted(v) for k, v in got.items()} == expected
