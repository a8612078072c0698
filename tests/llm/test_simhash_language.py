"""Groups against all pairs, fingerprints against a plain vote, languages on held-out documents."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from loomledger.llm import language, simhash
from loomledger.tables import read_table


def plain_fingerprint(text, words=4):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + words]).encode(), 42) for i in range(max(1, len(found) - words + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(points, radius):
    group = list(range(len(points)))
    for i, a in enumerate(points):
        for j in range(i):
            if (a ^ points[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_fingerprints_equal_plain_votes(spark):
    texts = [None, "", "One", "a b\tc D e É\x1c f", "A b c d e é\x1c F", "z " * 9000, "the cat sat on the mat " * 7]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.bits % (1 << 64) for r in simhash.fingerprints(rows, 4).collect()}
    assert found == {i: plain_fingerprint(t) for i, t in enumerate(texts)}


def test_masks_cover_every_difference():
    masks, rng = simhash.covering_masks(4), random.Random(1)
    for _ in range(3000):
        bits = sum(1 << i for i in rng.sample(range(64), 4))
        assert any(not m & bits for m in masks)


@pytest.mark.parametrize("crowded", [8192, 3])
def test_groups_equal_all_pairs(spark, crowded):
    rng = random.Random(3)
    points = [rng.getrandbits(64) for _ in range(25)]
    for _ in range(90):
        points.append(rng.choice(points) ^ sum(1 << i for i in rng.sample(range(64), rng.choice([1, 3, 4, 5, 6]))))
    frame = spark.createDataFrame([(simhash._signed(p),) for p in set(points)], "bits bigint")
    roots = {r.node: r.root for r in simhash.components(simhash.near_links(frame, 4, crowded), "a", "b").collect()}
    found = [roots.get(simhash._signed(p), simhash._signed(p)) for p in points]
    wanted = plain_groups(points, 4)
    assert len(set(zip(found, wanted))) == len(set(found)) == len(set(wanted))


def test_near_duplicates_odd_rows(spark):
    rows = [(4, None), (2, ""), (7, "same text here again"), (5, "SAME text here again"), (5, "SAME text here again")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(frame).collect()) == [
        (2, 2), (4, 2), (5, 5), (5, 5), (7, 5)]
    assert simhash.near_duplicates(frame.limit(0)).count() == 0


def test_languages_on_held_out_documents(spark, sf001):
    found = language.identify_languages(spark, sf001).join(
        read_table(spark, sf001, "documents").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97


def test_language_mixtures_and_odd_rows(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    model = language.fit_language_model(docs.select("text", "lang"))
    half = {k: docs.where((F.col("lang") == k) & (F.length("text") > 1500)).select("text").first()[0][:1500] for k in ("en", "fr")}
    rows = [(1, None), (2, ""), (3, "123 !?"), (4, half["en"] + " " + half["fr"]), (5, "é")]
    found = {r.doc_id: r for r in language.identify(
        spark.createDataFrame(rows, "doc_id bigint, text string"), model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert set(found[4].lang_shares) == {"en", "fr"} and found[4].score < 0.7
    assert found[5].lang_pred in model.languages
    nothing = language.fit_language_model(docs.select("text", "lang").limit(0))
    assert language.identify(docs.limit(2), nothing, ["doc_id"]).first().lang_pred == "und"
