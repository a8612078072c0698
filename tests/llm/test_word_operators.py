"""License finds, drawn documents and ranked search against plain versions on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from loomledger.llm import lexical_search, license_scan, resampling
from loomledger.llm.license_rules import license_rules
from loomledger.llm.words import BYTES_AT_ONCE, by_bytes, plain_words


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def made_up_texts(seed, n=150):
    rng = random.Random(seed)
    common = ["the", "of", "É", "mit", "license", "cc", "by", "nc", "under", "\U0001f600"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else f"w{int(rng.paretovariate(0.7)) % 300}"
    texts = [rng.choice([" ", "-", "\n", "\x00"]).join(word() for _ in range(rng.randrange(60))) for _ in range(n)]
    return [*texts, None, "", " \n", "Lone", texts[0], texts[0], "same " * 3000, "Under the MIT license, under THE Mit_License", "cc-by-nc " * 4]


def test_words_equal_the_pattern():
    for text in [*made_up_texts(1), "".join(map(chr, range(0x250))), "İßİKK"]:
        assert [w.decode() for w in plain_words((text or "").encode())] == words_of(text)


def test_slices_hold_every_row_once():
    import pyarrow as pa
    texts = [b"x" * n for n in (0, BYTES_AT_ONCE + 1, 5, BYTES_AT_ONCE - 5, 1, 0)] + [None]
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], names=["text"])
    parts = [part.column(0).to_pylist() for part in by_bytes(batch, 0)]
    assert [t for part in parts for t in part] == texts
    assert all(len(part) == 1 or sum(len(t or b"") for t in part) <= BYTES_AT_ONCE for part in parts)


def test_phrases_equal_a_plain_search(spark):
    rows = [(i, t, "x") for i, t in enumerate(made_up_texts(2))] + [(None, "Apache License, Version 2.0", "x")]
    phrases = {"cc by nc": "a", "the": "b", "the of the": "c", "same same": "d", "under the mit license": "e"}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, licenses string")
    for r in license_scan.find_licenses(docs, phrases).collect():
        words = words_of(rows[-1 if r.doc_id is None else r.doc_id][1])
        expected = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                    if words[i:i + len(phrase.split())] == phrase.split()]
        assert r.n_words == len(words)
        assert sorted((p.word, p.label) for p in r.phrases) == sorted(expected)
    assert license_scan.find_licenses(docs.limit(0)).count() == 0


def test_rules_settle_overlaps():
    scanner = license_scan.Scanner({}, license_rules())
    labels = lambda text: [f["label"] for f in scanner.scan(plain_words(text.encode()))[1]]
    assert len(license_rules()) > 300
    assert labels("This work is licensed under the GNU General Public License, version 3.") == ["gpl-3"]
    assert labels("GNU Lesser General Public License v2.1, or the Apache License, Version 2.0") == ["lgpl-2.1", "apache-2"]
    assert labels("SPDX-License-Identifier: BSD-3-Clause") == ["bsd-3"]
    assert labels("CC BY-NC-SA 4.0") == ["cc-by-nc-sa"]
    assert labels("Redistribution and use in source and binary forms, with or without modification, are permitted") == ["bsd"]
    assert labels("Permission slips, a licence to drive and public notices") == []
    many = scanner.scan(plain_words(b"licensed under the MIT license. " * 20_000))[1]
    assert len(many) == 20_000 and many[-1]["last"] == 99_999


def test_outermost_equals_checking_all_pairs():
    rng = random.Random(3)
    rules = [license_scan.Rule(str(i), frozenset(), "", priority=i % 3) for i in range(6)]
    for _ in range(200):
        finds = [(s := rng.randrange(20), s + 1 + rng.randrange(8), rng.choice(rules)) for _ in range(rng.randrange(12))]
        taken = []
        for f in sorted(finds, key=lambda f: (f[2].priority, f[0], -f[1])):
            if not any(t[0] <= f[0] and f[1] <= t[1] for t in taken):
                taken.append(f)
        assert license_scan.outermost(finds) == sorted(taken, key=lambda f: (f[0], -f[1]))


def test_drawn_documents_equal_a_plain_version(spark):
    texts, target = made_up_texts(4), [*made_up_texts(5, 20), None]
    docs = spark.createDataFrame([(i * 7 - 50, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, score bigint")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    runs = lambda text: [" ".join(w[i:i + n]) for w in [words_of(text)] for n in (1, 2) for i in range(len(w) - n + 1)]
    bucket = lambda feature: zlib.crc32(feature.encode()) % 50
    source, aim = (Counter(bucket(f) for t in part for f in runs(t)) for part in (texts, target))
    gain = [math.floor(1000 * math.log((aim[b] + 1) * (source.total() + 50) / ((source[b] + 1) * (aim.total() + 50)))) for b in range(50)]
    expected = {}
    for i, text in enumerate(texts):
        found, doc = [gain[bucket(f)] for f in runs(text)], i * 7 - 50
        weight = sum(found) // len(found) if found else 0
        h = int(hashlib.sha256(f"9:{doc}".encode()).hexdigest()[:8], 16)
        expected[doc] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((-expected[i * 7 - 50][2], i * 7 - 50) for i, t in enumerate(texts) if len(words_of(t)) >= 5)
    for rank, (_, doc) in enumerate(fit[:30 * len(fit) // 100], 1):
        expected[doc][3] = rank
    found = resampling.draw(docs, wanted, percent=30, least_words=5, seed=9, buckets=50, longest=2).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in found} == expected


def test_drawing_from_repeated_rows_missing_ids_and_empty_tables(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(1, text)] * 6 + [(None, text)] * 3 + [(2, text)] * 4, "doc_id bigint, text string")
    ranks = sorted(r.rank for r in resampling.draw(docs, docs, percent=70, least_words=1).collect() if r.rank)
    assert ranks == list(range(1, 8))
    assert all(r.rank is None for r in resampling.draw(docs, docs.limit(0), percent=100, least_words=1).where("doc_id IS NULL").collect())
    assert resampling.draw(docs.limit(0), docs).count() == 0


def test_nth_key_equals_sorting(spark):
    rng = random.Random(6)
    pairs = [(rng.choice([0, 0, 0, 5, rng.randrange(-99, 99)]), rng.randrange(40)) for _ in range(700)]
    keys = spark.createDataFrame(pairs, "key bigint, doc_id bigint").repartition(5).cache()
    for n in (1, 2, 333, 699, 700):
        assert resampling.nth_key(keys, n, few=0) == resampling.nth_key(keys, n) == sorted(pairs)[n - 1]
    assert resampling.nth_key(keys, 701, few=0) is None and resampling.nth_key(keys, 0) is None


def plain_search(texts, items, k):
    held = {i: Counter(words_of(t)) for i, t in texts if words_of(t)}
    n, total = len(held), sum(c.total() for c in held.values())
    df = Counter(w for c in held.values() for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held.items():
            m = 25 + 75 * c.total() * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                                for w in words_of(text)), doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return sorted(out)


def test_search_equals_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 300)
    texts, items = list(enumerate(made_up_texts(7, 400))), list(enumerate(made_up_texts(8, 12)))
    docs = spark.createDataFrame([(*t, 1) for t in texts], "doc_id bigint, text string, rank int")
    asked = spark.createDataFrame([*items, items[0]], "item_id bigint, text string")
    found = sorted(tuple(r) for r in lexical_search.search(docs, asked, "item_id", 7).collect())
    assert found == plain_search(texts, items, 7)
    assert lexical_search.search(docs.limit(0), asked, "item_id").count() == 0
    assert lexical_search.search(docs, asked.limit(0), "item_id").count() == 0
    assert lexical_search.search(docs.withColumn("doc_id", docs.doc_id * 0 + None), asked, "item_id").count() == 0


def test_bounds_never_fall_below_a_score():
    rng = np.random.default_rng(9)
    points = rng.integers(0, 10 ** 10, (500, 30)).astype(float) * (rng.random((500, 30)) < 0.2)
    before = points.copy()
    tree, query = lexical_search.BallTree(points), rng.integers(0, 3, 30)
    assert (before[tree.order] == points).all()
    scores = points.astype(np.int64) @ query
    for (lo, hi), centroid, radius in zip(tree.spans, tree.centroids, tree.radii):
        assert scores[lo:hi].max() <= (centroid @ query + radius * np.sqrt((query ** 2).sum())) * (1 + 1e-9) + 1
