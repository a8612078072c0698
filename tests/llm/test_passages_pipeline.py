"""Repeated passages against a plain search; the whole pipeline on a small corpus."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from loomledger.llm import repeated_passages
from loomledger.tables import read_table


def plain_removal(docs, window):
    seen, out = {}, {}
    for doc, text in sorted(docs):
        words = text.encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[i:i + window]), (doc, i)) != (doc, i):
                gone.update(range(i, i + window))
        out[doc] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def test_removal_equals_plain_search(spark):
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "b", "é", "the", "x\x1cy", "\U0001f600", "w%d" % rng.randrange(400)])
    passages = [" ".join(word() for _ in range(n)) for n in (19, 20, 21, 45, 200)]
    docs = []
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(word() for _ in range(rng.randrange(60))) for _ in range(4)]
        docs.append((i, rng.choice([" ", "\n", "\t  "]).join(parts)))
    docs += [(70, "same " * 90), (71, ""), (72, docs[3][1]), (73, "same " * 20)]
    frame = spark.createDataFrame([(*d, 0) for d in docs] + [(None, docs[5][1], 0), (80, None, 0)], "doc_id bigint, text string, place int")
    found = repeated_passages.remove_repeats(frame).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found if r.doc_id is not None} == {
        **plain_removal(docs, 20), 80: (0, 0, "")}
    assert [r.n_removed for r in found if r.doc_id is None] == [0]
    assert repeated_passages.remove_repeats(frame.limit(0)).count() == 0


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = read_table(spark, odd, "documents").withColumns(
        {c: F.lit(c) for c in ("score", "found", "row", "gain", "component_id", "item_id", "word")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, odd).cache()
        assert left.columns == docs.columns, name
        assert docs.count() * 0.7 < left.count() <= docs.count(), name
        assert left.where("score = 'score' AND found = 'found' AND row = 'row'").count() == left.count(), name
        assert stage(spark, docs.limit(0), odd).count() == 0, name
        docs = left
    ids = [r[0] for r in docs.select("doc_id").where("doc_id IS NOT NULL").collect()]
    assert len(ids) == len(set(ids))
    assert corpus_pipeline.pack_sequences(spark, docs, odd).select("doc_id").distinct().count() >= len(ids)


def test_language_stage_keeps_mixtures_and_unlabelled_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents").select("doc_id", "text", "lang")
    long = {r.lang: r.text[:1000] for r in docs.where("length(text) > 1000 AND lang IS NOT NULL").collect()}
    assert len(long) >= 3
    rows = [(-1, " ".join(long.values()), None), (-2, "123 !?", None), (-3, "これは学習していない言語の文章です。" * 9, None)]
    left = corpus_pipeline.keep_known_languages(spark, docs.unionByName(spark.createDataFrame(rows, docs.schema)), sf001)
    assert [r.doc_id for r in left.where("doc_id < 0").collect()] == [-1]
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, bare, sf001).count() == docs.count()
