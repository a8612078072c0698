"""Ranked search for the documents that share the most telling words with a query.

A document's vector holds, for each term, its weight in the corpus times its
damped count in the document, all as integers; a query's vector counts its
terms. The score is their inner product, exactly.

Each task arranges its documents in ball trees: a node knows the centroid of
its documents and the radius around it. A query's score in a node is at most
its product with the centroid plus its length times the radius. Both are
floating-point figures, so the bound is widened by more than their possible
rounding. Nodes are opened best bound first, until the bound falls below the
last of the best ``k`` scores; in leaves all documents are scored in integers.
Trees hold as many documents as fit in a fixed matrix, whatever the input.

Queries are taken in blocks of a fixed size, each against all documents.
Documents are read once a block and kept as the counts of the block's terms.

A null text has no terms. Queries that share no term with any document have no
result. Repeated query rows count once; queries of one id and different texts
are ranked apart. Repeated documents are ranked as documents of their own.
Documents without ``doc_id`` count in the corpus figures but are never a
result. Empty tables give an empty result. Columns other than the ids and
texts are ignored, whatever their names.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomledger.functions.staging import in_global_order, staged
from loomledger.llm.words import by_bytes, plain_words
from loomledger.tables import read_table

#: Bytes of query texts searched for at once.
QUERY_BYTES = 256 << 10
#: Numbers in a tree's matrix of documents by terms, and documents in a leaf.
CELLS, LEAF = 4_000_000, 64

VECTORS = "doc_id bigint, n_terms bigint, terms binary, counts binary"


@dataclass
class Queries:
    """A block of queries: positions, and the numbers and counts of their terms."""
    positions: list[int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]
    vocabulary: dict[bytes, int]

    @classmethod
    def of(cls, texts: list[tuple[int, str | None]]) -> Queries:
        vocabulary: dict[bytes, int] = {}
        held = [(at, Counter(plain_words((text or "").encode()))) for at, text in texts]
        held = [(at, words) for at, words in held if words]
        terms = [np.array([vocabulary.setdefault(w, len(vocabulary)) for w in words], np.int64) for _, words in held]
        return cls([at for at, _ in held], terms, [np.array(list(words.values()), np.int64) for _, words in held], vocabulary)


@dataclass
class Corpus:
    """Figures of all documents with a term, and the weight of each term of a block."""
    documents: int
    terms: int
    weights: np.ndarray


def _count_terms(vocabulary: dict[bytes, int]):
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for part in by_bytes(batch, 0):
                ids, sizes, terms, counts = [], [], [], []
                for text, doc in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    words = plain_words(text)
                    if words:
                        found, n = np.unique(np.array([vocabulary[w] for w in words if w in vocabulary], "<i4"), return_counts=True)
                        ids.append(doc)
                        sizes.append(len(words))
                        terms.append(found.tobytes())
                        counts.append(n.astype("<i4").tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()),
                                                  pa.array(counts, pa.binary())], names=["doc_id", "n_terms", "terms", "counts"])
    return run


def _joined(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)


def _holders(size: int):
    """Per partition: documents that hold each term; under -1 all documents, under -2 all their terms."""
    def run(batches):
        import pyarrow as pa
        held, documents, terms = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            held += np.bincount(_joined(batch.column(1)), minlength=size)
            documents += batch.num_rows
            terms += sum(batch.column(0).to_pylist())
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *some.tolist()]), pa.array([documents, terms, *held[some].tolist()])],
                                         names=["term", "n"])
    return run


def corpus_figures(vectors: DataFrame, size: int) -> Corpus:
    """Corpus figures for a block of ``size`` terms."""
    found = {r.term: r.n for r in vectors.select("n_terms", "terms").mapInArrow(_holders(size), "term bigint, n bigint")
             .groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents = found.get(-1, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * found.get(t, 0) + 1))) for t in range(size)]
    return Corpus(documents, found.get(-2, 0), np.array(weights, np.int64))


def term_scores(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: list[int], corpus: Corpus) -> np.ndarray:
    """What each term adds to the score of its document, for entries ``(row, term, count)``."""
    damping = np.array([25 + 75 * n * corpus.documents // corpus.terms for n in sizes], np.int64)
    return corpus.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[rows]))


class BallTree:
    """Documents as rows of ``points``, halved along their longest spread until leaves hold at most ``LEAF``."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.spans, self.children, centroids, radii = [], [], [], []
        lengths = np.einsum("ij,ij->i", points, points)
        waiting = [(0, len(points), None)]
        while waiting:
            lo, hi, parent = waiting.pop()
            part, own = points[lo:hi], lengths[lo:hi]
            centroid = part.mean(axis=0)
            square = float(centroid @ centroid)
            away = own - 2 * (part @ centroid) + square
            node = len(self.spans)
            self.spans.append((lo, hi))
            self.children.append([])
            centroids.append(centroid)
            radii.append(math.sqrt(max(float(away.max()), 0.0) + 1e-9 * (float(own.max()) + square)))
            if parent is not None:
                self.children[parent].append(node)
            if hi - lo > LEAF:
                first = part[int(away.argmax())]
                second = part[int((own - 2 * (part @ first)).argmax())]
                half = (hi - lo) // 2
                order = np.argpartition(part @ (second - first), half)
                points[lo:hi], lengths[lo:hi], self.order[lo:hi] = part[order], own[order], self.order[lo:hi][order]
                waiting += [(lo, lo + half, node), (lo + half, hi, node)]
        self.centroids, self.radii = np.array(centroids), np.array(radii)
        self.columns = np.ascontiguousarray(points.T).astype(np.int64)


class Best:
    """The best ``k`` documents of each query so far; among equal scores lower ids stay."""

    def __init__(self, queries: Queries, k: int):
        self.queries, self.k = queries, k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in queries.positions]
        self.matrix = np.zeros((len(queries.vocabulary), len(queries.positions)))
        for i, (terms, counts) in enumerate(zip(queries.terms, queries.counts)):
            self.matrix[terms, i] = counts
        self.lengths = np.sqrt((self.matrix ** 2).sum(axis=0))

    def _least(self, heap: list) -> int:
        return heap[0][0] if len(heap) == self.k else 1

    def search(self, tree: BallTree, ids: np.ndarray) -> None:
        """Offer the documents of ``tree``, whose rows have the given ``ids``, to every query."""
        above = (tree.centroids @ self.matrix + np.outer(tree.radii, self.lengths)) * (1 + 1e-9) + 1
        ids = ids[tree.order]
        for i, heap in enumerate(self.heaps):
            terms, counts, bound = self.queries.terms[i], self.queries.counts[i], above[:, i].tolist()
            waiting = [(-bound[0], 0)]
            while waiting and -waiting[0][0] >= self._least(heap):
                node = heapq.heappop(waiting)[1]
                for child in tree.children[node]:
                    heapq.heappush(waiting, (-bound[child], child))
                if not tree.children[node]:
                    lo, hi = tree.spans[node]
                    scores = counts @ tree.columns[terms, lo:hi]
                    near = np.flatnonzero(scores >= self._least(heap))
                    for found in zip(scores[near].tolist(), (-ids[lo:hi][near]).tolist()):
                        if len(heap) < self.k:
                            heapq.heappush(heap, found)
                        elif found > heap[0]:
                            heapq.heapreplace(heap, found)


def _search(queries: Queries, corpus: Corpus, k: int):
    def run(batches):
        import pyarrow as pa
        best = Best(queries, k)
        width = len(queries.vocabulary)
        rows_at_once = max(CELLS // width, 1)
        for batch in batches:
            for lo in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(lo, rows_at_once)
                terms, counts = _joined(part.column(2)), _joined(part.column(3))
                rows = np.repeat(np.arange(part.num_rows), [len(t) // 4 for t in part.column(2).to_pylist()])
                points = np.zeros((part.num_rows, width))
                points[rows, terms] = term_scores(rows, terms, counts, part.column(1).to_pylist(), corpus)
                best.search(BallTree(points), part.column(0).to_numpy())
        found = [(at, -doc, score) for at, heap in zip(queries.positions, best.heaps) for score, doc in heap]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["position", "doc_id", "score"])
    return run


def search(docs: DataFrame, queries: DataFrame, query_id: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best documents of each query, equal scores by ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` the id column and ``text``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), F.col("doc_id").cast("bigint").alias("doc_id"))
    asked = (queries.select(F.col(query_id).alias("asked"), "text").distinct()
             .withColumn("size", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint")))
    numbered = staged(in_global_order(asked, ["asked", "text"], "size", "queries").select(
        "asked", "text", "position", F.expr(f"before div {QUERY_BYTES}").alias("block")), "queries")
    ranked = []
    for block, in numbered.select("block").distinct().orderBy("block").collect():
        wanted = numbered.where(F.col("block") == block)
        terms = Queries.of([(r.position, r.text) for r in wanted.select("position", "text").collect()])
        if not terms.positions:
            continue
        vectors = staged(texts.mapInArrow(_count_terms(terms.vocabulary), VECTORS), "term-counts")
        figures = corpus_figures(vectors, len(terms.vocabulary))
        if not figures.documents:
            break
        found = vectors.where("doc_id IS NOT NULL AND octet_length(terms) > 0").mapInArrow(
            _search(terms, figures, k), "position bigint, doc_id bigint, score bigint")
        rank = F.row_number().over(Window.partitionBy("position").orderBy(F.desc("score"), "doc_id"))
        best = found.withColumn("rank", rank).where(F.col("rank") <= k)
        ranked.append(best.join(F.broadcast(wanted.select("asked", "position")), "position")
                      .select(F.col("asked").alias(query_id), "rank", "doc_id", "score"))
    if not ranked:
        kind = queries.schema[query_id].dataType.simpleString()
        return spark.createDataFrame([], f"`{query_id}` {kind}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionByName, ranked)


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in wording to each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), "item_id")
