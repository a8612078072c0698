"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits; each is the majority vote of that bit
over the hashes of the document's word shingles. Two fingerprints are linked
if they differ in at most ``radius`` bits, and linked documents form groups.

Links are found in ``2**(radius+1) - 1`` tables. Each table keeps about half of
the bits, chosen by inner products over GF(2) such that whatever ``radius``
bits two fingerprints differ in, some table drops all of them: the pair then
meets in that table. No pair within the radius is missed.

Equal fingerprints are compared once. A bucket is read as a stream; up to
``crowded`` fingerprints are compared directly, and only links that join new
fingerprints are emitted. Members of larger buckets are linked through the
points within half the radius of each, which finds the same groups with work
proportional to the members.

Texts that are null or without words have fingerprint zero and are linked like
any other. Repeated rows are documents of the same group. A null ``doc_id``
never names a group. An empty table gives an empty result. Extra columns are
ignored.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.components import components
from loomledger.functions.staging import staged
from loomledger.tables import read_table

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, words: int) -> int:
    """Signed 64-bit SimHash of UTF-8 ``text`` over shingles of ``words`` words."""
    from xxhash import xxh64_intdigest
    found = text.lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    last = ends[words - 1:] if len(found) >= words else ends[-1:]
    hashes = np.fromiter((xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts[:n].tolist(), last.tolist())),
                         ">u8", n)
    votes = np.zeros(BITS, np.int64)
    for lo in range(0, n, 4096):
        votes += np.unpackbits(hashes[lo:lo + 4096].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``(doc_id, bits)`` for every row."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                bits = [fingerprint(t or b"", words) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits, pa.int64())], names=["doc_id", "bits"])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, "doc_id bigint, bits bigint")


def covering_masks(radius: int) -> list[int]:
    """Masks such that for any ``radius`` bits at least one mask holds none of them."""
    vectors = (1 << (radius + 1)) - 1
    label = [1 + i % vectors for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (label[i] & v).bit_count() & 1) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def spanning_links(members: np.ndarray, radius: int):
    """Links within ``radius`` bits that connect ``members`` as all such links would."""
    rest = members
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            point = queue.pop()
            near = np.bitwise_count((rest ^ point).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                yield from ((int(point), int(x)) for x in found)
                queue.extend(found)
                rest = rest[~near]


def _link_buckets(radius: int, crowded: int):
    """Links of sorted ``(bucket, bits)`` rows; a member of a crowded bucket comes with a null partner."""
    def run(batches):
        import pyarrow as pa
        held_key, held, full = None, np.array([], np.int64), False
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], axis=1)
            bits = batch.column(2).to_numpy()
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            bounds = np.concatenate([[0], edges, [len(bits)]])
            wide = np.flatnonzero(np.diff(bounds) > 1)
            last = len(bounds) - 2
            out: list[tuple] = []
            for g in sorted({0, last, *wide.tolist()}):
                key, group = tuple(keys[bounds[g]]), bits[bounds[g]:bounds[g + 1]]
                if key != held_key:
                    if not full:
                        out.extend(spanning_links(held, radius))
                    held_key, held, full = key, np.array([], np.int64), False
                if not full and len(held) + len(group) > crowded:
                    out.extend((int(x), None) for x in held)
                    held, full = np.array([], np.int64), True
                if full:
                    out.extend((int(x), None) for x in group)
                else:
                    held = np.concatenate([held, group])
            if out:
                a, b = zip(*out)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
        if not full and (rest := list(spanning_links(held, radius))):
            a, b = zip(*rest)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    return run


def _crowded_links(members: DataFrame, radius: int) -> DataFrame:
    """Link members through shared points that lie within half the radius of both."""
    flips = [sum(1 << i for i in c) for k in range((radius + 1) // 2 + 1) for c in combinations(range(BITS), k)]
    points = F.array(*[F.lit(_signed(x)) for x in flips]) if len(flips) < 100 else \
        F.from_json(F.lit(str([_signed(x) for x in flips])), "array<bigint>")
    reach = members.select("a", F.explode(F.transform(points, lambda m: F.col("a").bitwiseXOR(m))).alias("point"))
    least = reach.groupBy("point").agg(F.min("a").alias("b"), F.max("a").alias("_top")).where("b != _top")
    return reach.join(least.select("point", "b"), "point").where("a != b").select("a", "b").distinct()


def near_links(bits: DataFrame, radius: int, crowded: int = 8192) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints in column ``bits`` as all pairs within ``radius`` would."""
    tables = F.array(*[F.struct(F.lit(i).cast("bigint").alias("table"),
                                F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key"))
                       for i, m in enumerate(covering_masks(radius))])
    dealt = (bits.select("bits", F.explode(tables).alias("t")).select("t.table", "t.key", "bits")
             .repartition("table", "key").sortWithinPartitions("table", "key"))
    found = staged(dealt.mapInArrow(_link_buckets(radius, crowded), "a bigint, b bigint").distinct(), "links")
    direct = found.where("b IS NOT NULL")
    if found.where("b IS NULL").isEmpty():
        return direct
    # An odd radius reaches one bit further through shared points than asked for; such links are checked directly.
    if radius % 2:
        raise ValueError("buckets beyond `crowded` need an even radius")
    return direct.unionByName(_crowded_links(found.where("b IS NULL").select("a").distinct(), radius))


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4, crowded: int = 8192) -> DataFrame:
    """``(doc_id, bits, component_id)``: each document's fingerprint and the least ``doc_id`` of its group."""
    marked = staged(fingerprints(docs, words), "fingerprints")
    distinct = staged(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = components(near_links(distinct.select("bits"), radius, crowded), "a", "b")
    rooted = distinct.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(named, "root").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document (16 hex digits) and its near-duplicate group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
