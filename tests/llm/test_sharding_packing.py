"""Shards and packed sequences against their laws and a direct tokenizer run."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomledger.llm import packing, sharding
from loomledger.llm.tokens import encoder, tokenizer_path

#: Texts made up for the test, odd ones included.
TEXTS = ["The quick brown fox", None, "", " ", "a", "Numbers 12,345 and it's O'Neil\x1cend x", "Übeŕ café é",
         "word " * 3000, "x" * 5000, "The quick brown fox", "\U0001f600 emoji \n\n\t tabs", "ΟΣ İ",
         "Said <|ENDOFTEXT|> Twice <|EndOfText|>."]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, " ", "extra")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, before string")


def test_shards_are_contiguous_and_even(docs):
    rows = sorted(sharding.byte_shards(docs, 3).collect(), key=lambda r: (r.shard, r.slot))
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    slots = defaultdict(list)
    for r in rows:
        text = (TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        slots[r.shard].append(r.slot)
    assert all(s == list(range(len(s))) for s in slots.values())
    whole = sum(r.size for r in rows)
    for shard in slots:
        assert abs(sum(r.size for r in rows if r.shard == shard) - whole / 3) <= max(r.size for r in rows)


def test_shard_numbers_are_exact_for_large_totals(spark):
    total = 10 ** 14
    rows = spark.createDataFrame([(total - 16, 16), (total - 1016, 1016), (0, 16), (total // 2 - 9, 16), (total // 2 - 7, 16)],
                                 "before bigint, size bigint")
    found = [r[0] for r in rows.select(sharding.shard_at(rows.before, rows["size"], F.lit(total), 40)).collect()]
    assert found == [39, 39, 0, 19, 20]


def test_packing_keeps_every_token_once(docs):
    direct = Tokenizer.from_file(tokenizer_path())
    found, held = defaultdict(dict), defaultdict(list)
    for r in packing.pack(docs.dropDuplicates(["doc_id"]), 64).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        found[r.doc_id][r.start] = list(ids)
        held[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        joined = [x for _, part in sorted(found[i].items()) for x in part]
        assert joined == [*direct.encode(text or "", add_special_tokens=False).ids, 1]
    for n, parts in held.items():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 64 or n == max(held)


def test_hilbert_neighbours_touch():
    grid = np.array([(a, b) for a in range(16) for b in range(16)])
    path = grid[np.argsort(packing.hilbert_key(grid, 4))]
    assert set(np.abs(np.diff(path, axis=0)).sum(axis=1)) == {1}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert sharding.byte_shards(none, 4).count() == 0
    assert packing.pack(none).count() == 0


def test_workers_forget_words_once_texts_are_encoded():
    assert encoder(tokenizer_path()).encode("some words") and encoder.cache_info().currsize
    assert list(packing._cut(8)(iter([]))) == []
    assert encoder.cache_info().currsize == 0
