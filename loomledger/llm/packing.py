"""Packing documents into training sequences along a space-filling curve.

Each document's hashed token counts are projected to a few dimensions; the
place of that point on a Hilbert curve is its sort key. Documents are sorted
by key over the whole table, laid end to end and cut every ``length`` tokens,
so a sequence holds neighbouring (similar) documents and only the very last
one is padded. Only keys and lengths are sorted; the tokens stay where they
were written until each document knows its place.

A null text is an empty one: it still has its end token. Equal texts share a
key and are ordered by ``doc_id``. An empty table gives no pieces. Columns
other than ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.staging import in_global_order, join_small, staged
from loomledger.llm.tokens import encoder, tokenizer_path
from loomledger.tables import read_table

END_TOKEN = 1
#: Buckets of the hashed vector, dimensions of the curve and bits for each.
BUCKETS, DIMENSIONS, BITS = 1024, 4, 12
#: Documents up to which their places (three numbers each) are sent to every executor.
BROADCAST_ROWS = 1_000_000


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of integer ``points`` (rows) in ``[0, 2**bits)`` for each dimension."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    top = 1 << (bits - 1)
    level = top
    while level > 1:
        low = level - 1
        for i in range(dims):
            high = (x[i] & level) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            if i:
                x[i] ^= swap
        level >>= 1
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = top
    while level > 1:
        flip = np.where(x[-1] & level, flip ^ (level - 1), flip)
        level >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dims):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


@lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.RandomState(7).standard_normal((BUCKETS, DIMENSIONS))


def curve_keys(token_ids: list[np.ndarray]) -> np.ndarray:
    """Hilbert keys of documents given by their token ids."""
    vectors = np.zeros((len(token_ids), BUCKETS))
    for row, ids in zip(vectors, token_ids):
        row[:] = np.bincount((ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(22), minlength=BUCKETS)
    vectors = np.log1p(vectors)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    unit = (np.tanh(vectors @ _projection()) + 1) / 2
    return hilbert_key(np.minimum((unit * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def _tokenize(path: str):
    def run(batches):
        import pyarrow as pa
        encode, end = encoder(path).encode, np.array([END_TOKEN], "<u2").tobytes()
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                part = batch.slice(lo, 1000)
                ids = [encode(t or "") + end for t in part.column(1).to_pylist()]
                keys = curve_keys([np.frombuffer(x, "<u2")[:-1] for x in ids])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(keys), pa.array([len(x) // 2 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], names=["doc_id", "curve_key", "doc_tokens", "ids"])
    return run


def _cut(length: int):
    def run(batches):
        import pyarrow as pa
        encoder.cache_clear()  # all texts are encoded; a worker would hold its remembered words through later work
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "padded_length"]
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                rows = []
                for r in batch.slice(lo, 1000).to_pylist():
                    ids, at, first = np.frombuffer(r["ids"], "<u2").astype("<u4"), r["before"], 0
                    while first < len(ids):
                        sequence, offset = divmod(at + first, length)
                        n = min(length - offset, len(ids) - first)
                        held = min(length, r["grand_total"] - sequence * length)
                        padded = held if held & (held - 1) == 0 else length
                        rows.append((r["doc_id"], first, n, ids[first:first + n].tobytes(), len(ids), sequence, offset,
                                     padded))
                        first += n
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names=names)
    return run


def pack(docs: DataFrame, length: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    ``start`` is the piece's first token in its document, ``offset`` its place
    in sequence ``sequence_id``, ``ids`` its tokens as little-endian unsigned
    32-bit integers. The last sequence is padded to ``padded_length``: to
    ``length``, or not at all if it holds a power of two.
    """
    coded = staged(docs.select("doc_id", "text").mapInArrow(
        _tokenize(tokenizer or tokenizer_path()), "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary")
        .withColumn("row", F.monotonically_increasing_id()), "tokens")
    placed = in_global_order(coded.select("row", "curve_key", "doc_id", "doc_tokens"), ["curve_key", "doc_id", "row"],
                             "doc_tokens", "curve").select("row", "before", "grand_total")
    return join_small(coded, placed, "row", broadcast_rows=BROADCAST_ROWS).select(
        "doc_id", "ids", "before", "grand_total").mapInArrow(
        _cut(length), "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
                      "sequence_id bigint, offset bigint, padded_length bigint")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum in place of their token ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "padded_length")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; returns the pieces with checksums."""
    return piece_digests(pack(read_table(spark, folder, "documents")))
