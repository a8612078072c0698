"""Drawing the documents that look most like a target corpus.

Features are the runs of 1 to ``longest`` consecutive words, hashed into
``buckets``. A bucket's *gain* is the log ratio of its smoothed shares in the
target and in the documents, in thousandths; a document's *weight* is the mean
gain of its features. Adding Gumbel noise, fixed by ``seed`` and ``doc_id``,
to the weights and taking the highest scores draws without replacement in
proportion to the ratio.

The number to draw may be a large share of the corpus, so the score of the
last one drawn is found by selection, not by sorting. In each round every
partition names the median of its keys still in question. The median of those
medians, weighted by the keys behind them, leaves at least a quarter of the
keys on either side, so each round settles that share at least; it ends at the
exact key. Only one row per partition reaches the driver, and only the drawn
rows are sorted.

A null text has no features and weight 0. Rows with equal scores are taken by
``doc_id``; repeated rows are separate documents. Rows without ``doc_id`` get
no score and are never drawn. An empty table gives an empty result, and with
an empty target all buckets still have a gain. Columns other than ``doc_id``
and ``text`` are ignored, whatever their names.
"""

from __future__ import annotations

import math
import zlib
from collections import ChainMap

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.staging import in_global_order, staged
from loomledger.llm.words import by_bytes, plain_words
from loomledger.tables import read_table

#: Words whose bucket a worker remembers.
REMEMBERED_WORDS = 500_000
#: Keys still in question that are sorted instead of halved again.
FEW_KEYS = 20_000


class Buckets:
    """Bucket numbers of a text's features."""

    def __init__(self, buckets: int, longest: int):
        self.buckets, self.longest, self.known = buckets, longest, {}

    def of(self, words: list[bytes]) -> np.ndarray:
        known = self.known
        fresh = {w: zlib.crc32(w) % self.buckets for w in set(words).difference(known)}
        if len(known) < REMEMBERED_WORDS:
            known.update(fresh)
        elif fresh:
            known = ChainMap(fresh, known)
        single = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        runs = [zlib.crc32(b" ".join(words[i:i + n])) % self.buckets
                for n in range(2, self.longest + 1) for i in range(len(words) - n + 1)]
        return np.concatenate([single, np.array(runs, np.int64)]) if runs else single


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), *columns)


def feature_counts(docs: DataFrame, buckets: int, longest: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        import pyarrow as pa
        hashed, total = Buckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in by_bytes(batch, 0):
                found = [hashed.of(plain_words(text)) for text in part.column(0).to_pylist()]
                total += np.bincount(np.concatenate(found), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in _texts(docs).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between the buckets' smoothed shares in target and source."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` for every document."""
    def run(batches):
        import pyarrow as pa
        hashed = Buckets(len(gains), longest)
        for batch in batches:
            for part in by_bytes(batch, 0):
                sizes, features, weights = [], [], []
                for text in part.column(0).to_pylist():
                    words = plain_words(text)
                    found = hashed.of(words)
                    sizes.append(len(words))
                    features.append(len(found))
                    weights.append(int(gains[found].sum()) // len(found) if len(found) else 0)
                yield pa.RecordBatch.from_arrays([part.column(1), *(pa.array(c, pa.int64()) for c in (sizes, features, weights))],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return _texts(docs, F.col("doc_id").cast("bigint").alias("doc_id")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _gumbel(seed: int):
    """Noise in thousandths, from the first 32 bits of a hash of ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000.0 * F.log(-F.log(drawn))).cast("bigint")


def _medians(low: tuple | None, split: tuple | None, high: tuple | None):
    """Per partition: how many keys lie before ``split`` and after it, within ``low`` and ``high``, with each part's median."""
    def run(batches):
        import pyarrow as pa
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if not parts:
            return
        key, doc = (np.concatenate(c) for c in zip(*parts))
        before = lambda bound: (key < bound[0]) | ((key == bound[0]) & (doc < bound[1]))
        upto = lambda bound: (key < bound[0]) | ((key == bound[0]) & (doc <= bound[1]))
        inside = np.ones(len(key), bool)
        if low:
            inside &= ~upto(low)
        if high:
            inside &= before(high)
        sides = [inside & before(split), inside & ~upto(split)] if split else [inside, np.zeros(len(key), bool)]
        rows = []
        for side, chosen in enumerate(sides):
            n = int(chosen.sum())
            if n:
                k, d = key[chosen], doc[chosen]
                middle = np.partition(k, (n - 1) // 2)[(n - 1) // 2]
                ties = np.sort(d[k == middle])
                rows.append((side, n, int(middle), int(ties[(n - 1) // 2 - int((k < middle).sum())])))
        equal = int((inside & upto(split) & ~before(split)).sum()) if split else 0
        if equal:
            rows.append((2, equal, *split))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["side", "n", "key", "doc"])
    return run


def _weighted_median(rows: list) -> tuple[int, int]:
    rows = sorted(rows, key=lambda r: (r.key, r.doc))
    reached = np.cumsum([r.n for r in rows])
    best = rows[int(np.searchsorted(reached, (reached[-1] + 1) // 2))]
    return best.key, best.doc


def _between(keys: DataFrame, low: tuple | None, high: tuple | None) -> DataFrame:
    pair = F.struct(*keys.columns)
    literal = lambda bound: F.struct(*(F.lit(v).cast("bigint").alias(c) for v, c in zip(bound, keys.columns)))
    above = keys.where(pair > literal(low)) if low else keys
    return above.where(pair < literal(high)) if high else above


def nth_key(keys: DataFrame, n: int, few: int = FEW_KEYS) -> tuple[int, int] | None:
    """The ``n``-th least pair (from 1) of two bigint columns without nulls; ``None`` if there are fewer or ``n`` is 0.

    When the pairs in question have shrunk to an eighth they are written
    apart, so all rounds together read little more than the table. The last
    ``few`` pairs are sorted.
    """
    low = split = high = None
    wanted, stored = n, None
    while wanted > 0:
        found = keys.mapInArrow(_medians(low, split, high), "side bigint, n bigint, key bigint, doc bigint").collect()
        sizes = [sum(r.n for r in found if r.side == side) for side in (0, 1, 2)]
        if split and sizes[0] < wanted <= sizes[0] + sizes[2]:
            return split
        side = int(split is not None and wanted > sizes[0])
        if side:
            wanted, low = wanted - sizes[0] - sizes[2], split
        elif split:
            high = split
        left = sizes[side]
        if left < wanted:
            return None
        if left <= few:
            return tuple(_between(keys, low, high).orderBy(*keys.columns).limit(wanted).collect()[-1])
        stored = stored or left
        if left * 8 < stored:
            keys, stored = staged(_between(keys, low, high), "keys"), left
        split = _weighted_median([r for r in found if r.side == side])
    return None


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
         buckets: int = 10_000, longest: int = 1) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document; ``rank`` counts the drawn ones from 1.

    ``percent`` of the documents with ``least_words`` words are drawn, rounded down.
    """
    gains = bucket_gains(feature_counts(docs, buckets, longest), feature_counts(target, buckets, longest))
    scored = staged(weigh(docs, gains, longest).withColumn("score", F.col("weight") + _gumbel(seed))
                    .withColumn("key", -F.col("score")), "weights")
    fit = F.col("doc_id").isNotNull() & (F.col("n_words") >= least_words)
    size = percent * scored.where(fit).count() // 100
    last = nth_key(scored.where(fit).select("key", "doc_id"), size)
    out = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*out, F.lit(None).cast("bigint").alias("rank"))
    key, doc = last
    drawn = F.coalesce(fit & ((F.col("key") < key) | ((F.col("key") == key) & (F.col("doc_id") <= doc))), F.lit(False))
    winners = in_global_order(scored.where(drawn).withColumn("one", F.lit(1)), ["key", "doc_id", "n_features", "weight"], "one", "drawn")
    rank = F.when(F.col("position") < size, F.col("position") + 1).cast("bigint").alias("rank")
    return winners.select(*out, rank).unionByName(scored.where(~drawn).select(*out, F.lit(None).cast("bigint").alias("rank")))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents of 20 words or more, favouring those that read like the benchmark."""
    return draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
