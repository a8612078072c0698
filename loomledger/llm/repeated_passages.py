"""Removing passages that occurred earlier in the corpus.

A window is ``window`` consecutive words of one document. Every word covered
by a window whose words also start earlier (in a document with a smaller
``doc_id``, or earlier in the same one) is removed; the first occurrence stays.
Windows are judged on the input texts.

Every window of a text that equals an earlier document's repeats, so such texts
are removed whole. The others take three steps.

1. *Confirm.* Each window holds at least one key phrase: the phrase of
   ``PHRASE`` words with the least hash among its phrases. Equal windows choose
   equal phrases, so only key phrases that occur twice can mark a repeat.
2. *Locate.* Documents with recurring phrases are read in batches. Each batch
   compiles the phrases of its own documents into an Aho-Corasick automaton, so
   automata stay small however many phrases recur, and runs every text of the
   batch through it. Only windows around an occurrence go on.
3. *Judge.* Equal windows of one slice of documents are settled there, so the
   comparison of all slices gets each passage at most once a slice, however
   many documents share it. All places but the earliest are removed.

A null text has no words. Texts shorter than a window are kept. Repeated rows
start at equal places, so neither is the earlier one. Rows without ``doc_id``
are kept whole and make no other row a repeat. An empty table gives an empty
result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomledger.functions.staging import join_small, staged
from loomledger.llm.words import by_bytes
from loomledger.tables import read_table

PHRASE = 8
#: Ids of copied texts up to which they are sent to every executor.
COPIES_SENT = 2_000_000
#: Documents that share an automaton.
BATCH = 200

_FACTORS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _word_hashes(words: list[bytes]) -> np.ndarray:
    from xxhash import xxh3_64_intdigest
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int, factor: np.uint64 = _FACTORS[0]) -> np.ndarray:
    """Hashes of all runs of ``length`` words, by place."""
    n = len(words) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(length if n > 0 else 0):
        out = (out ^ (out >> np.uint64(29))) * factor + words[k:k + n]
    return out ^ (out >> np.uint64(32))


def key_phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the phrases that are least in some window."""
    phrases = run_hashes(words, PHRASE)
    span = window - PHRASE + 1
    if len(phrases) < span:
        return np.array([], np.int64), np.array([], np.uint64)
    least = np.lib.stride_tricks.sliding_window_view(phrases, span).argmin(axis=1) + np.arange(len(phrases) - span + 1)
    places = np.unique(least)
    return places, phrases[places]


def _list_phrases(window: int):
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                ids, places, hashes = [], [np.array([], np.int64)], [np.array([], np.uint64)]
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    at, found = key_phrases(_word_hashes(text.split()), window)
                    ids.append(np.full(len(at), doc))
                    places.append(at)
                    hashes.append(found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate([np.array([], np.int64), *ids])),
                     pa.array(np.concatenate(places).astype(np.int32))], names=["phrase", "doc_id", "place"])
    return run


def locate(texts: list[bytes], places: list[list[int]], window: int) -> list[np.ndarray]:
    """For each text, the starts of all windows that hold a phrase found at one of ``places`` in any of the texts."""
    import ahocorasick
    words = [t.split() for t in texts]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for own, at in zip(words, places):
        for p in at:
            automaton.add_word(f" {b' '.join(own[p:p + PHRASE]).decode()} ")
    automaton.make_automaton()
    out = []
    for own in words:
        line = f" {b' '.join(own).decode()} "
        ends = np.array([end for end, _ in automaton.iter(line)], np.int64)
        blanks = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), np.uint32) == 32)
        first = np.searchsorted(blanks, ends) - PHRASE
        edges = np.zeros(len(own) + 2, np.int64)
        np.add.at(edges, np.maximum(first - (window - PHRASE), 0), 1)
        np.add.at(edges, first + 1, -1)
        starts = np.flatnonzero(np.cumsum(edges) > 0)
        out.append(starts[starts <= len(own) - window])
    return out


def _first_of_each(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each place the first place with the same two hashes."""
    order = np.lexsort((b, a))
    new = np.ones(len(a), bool)
    new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
    first = np.empty(len(a), np.int64)
    first[order] = order[new][np.cumsum(new) - 1]
    return first


def _list_windows(window: int):
    """Windows around recurring phrases. Of equal ones in a slice only the first has hashes, so a passage that
    very many documents share leaves one row a slice to compare."""
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for part in by_bytes(batch.take(np.argsort(batch.column(0).to_numpy(), kind="stable")), 1):
                docs, places, hashes = [], [], ([], [])
                for lo in range(0, part.num_rows, BATCH):
                    ids, texts, marks = (c.to_pylist() for c in part.slice(lo, BATCH).columns)
                    for doc, text, starts in zip(ids, texts, locate(texts, marks, window)):
                        words = _word_hashes(text.split())
                        for found, factor in zip(hashes, _FACTORS):
                            found.append(run_hashes(words, window, factor)[starts].view(np.int64))
                        docs.append(np.full(len(starts), doc, np.int64))
                        places.append(starts)
                doc, place, a, b = (np.concatenate(c) for c in (docs, places, *hashes))
                first = _first_of_each(a, b)
                own = first == np.arange(len(first))
                listed = own | (doc != doc[first]) | (place != place[first])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[listed], mask=~own[listed]), pa.array(b[listed], mask=~own[listed]), pa.array(doc[listed]),
                     pa.array(place[listed].astype(np.int32))], names=["a", "b", "doc_id", "place"])
    return run


def _remove(window: int):
    def run(batches):
        import pyarrow as pa
        names = ["doc_id", "n_words", "n_removed", "kept_text"]
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                ids, texts, places, copies = (c.to_pylist() for c in batch.slice(lo, 500).columns)
                counts, removed, kept = [], [], []
                for text, starts, copy in zip(texts, places, copies):
                    words, gone = text.split(), 0
                    if copy and len(words) >= window:
                        counts.append(len(words))
                        words, gone = [], len(words)
                    elif starts:
                        edges = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edges, starts, 1)
                        np.add.at(edges, np.array(starts) + window, -1)
                        stays = np.cumsum(edges)[:-1] == 0
                        gone = len(words) - int(stays.sum())
                        counts.append(len(words))
                        words = [w for w, s in zip(words, stays.tolist()) if s]
                    else:
                        counts.append(len(words))
                    removed.append(gone)
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64()),
                                                  pa.array(removed, pa.int64()), pa.array(kept, pa.string())], names=names)
    return run


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text)``: each text without its repeated words, joined by one blank."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    same = (known.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first != last"))
    copies = staged(join_small(known.select("doc_id", F.sha2("text", 256).alias("digest")), staged(same, "same-texts"), "digest")
                    .where("doc_id != first").select("doc_id").distinct(), "copies")
    known = join_small(known, copies, "doc_id", "left_anti", COPIES_SENT)
    phrases = staged(known.mapInArrow(_list_phrases(window), "phrase bigint, doc_id bigint, place int"), "phrases")
    recurring = staged(phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("phrase"), "recurring")
    marked = staged(phrases.join(recurring.hint("merge"), "phrase").groupBy("doc_id").agg(
        F.collect_set("place").alias("places")), "marked")
    windows = staged(known.join(marked.hint("merge"), "doc_id").select("doc_id", "text", "places").mapInArrow(
        _list_windows(window), "a bigint, b bigint, doc_id bigint, place int"), "windows")
    place = F.struct("doc_id", "place")
    compared = windows.where("a IS NOT NULL").withColumn("first", F.min(place).over(Window.partitionBy("a", "b")))
    later = compared.where(place != F.col("first")).select("doc_id", "place").unionByName(
        windows.where("a IS NULL").select("doc_id", "place"))
    removed = later.groupBy("doc_id").agg(F.collect_set("place").alias("places")).withColumn("copy", F.lit(False))
    changes = staged(removed.unionByName(copies.select("doc_id", F.array().cast("array<int>").alias("places"), F.lit(True).alias("copy"))),
                     "changes")
    return texts.join(changes.hint("merge"), "doc_id", "left").select("doc_id", "text", "places", F.coalesce("copy", F.lit(False))).mapInArrow(
        _remove(window), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every repeated passage of 20 words or more from the documents; kept texts as checksums."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
