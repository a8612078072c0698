"""Archives by round trip, fingerprint trees by edits."""

import base64
import hashlib
import io
import zipfile
from collections import Counter
from random import Random

from loomledger.llm import fingerprint_tree as tree
from loomledger.llm import web_archives


def test_archives_round_trip(spark, monkeypatch):
    pages = [(5, "http://a/", "<p>x\r\n\r\ny</p>"), (2, None, "<p>x\r\n\r\ny</p>"), (3, "u", None), (9, "u", ""), (7, "é", "ü" * 9999),
             (2, None, "<p>x\r\n\r\ny</p>")]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id bigint, url string, html string, path int")
    found = web_archives.read_archives(web_archives.write_archives(frame)).collect()
    text = {i: (h or "").encode() for i, _, h in pages}
    assert len(found) == len(pages)
    for r in found:
        assert r.payload_bytes == len(text[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text[r.page_id]).digest()).decode()
        assert r.payload == (text[r.page_id] if r.record_type == "response" else None)
    assert {(r.page_id, r.record_type, r.refers_to) for r in found} == {
        (5, "revisit", 2), (2, "response", None), (3, "response", None), (9, "revisit", 3), (7, "response", None)}
    assert web_archives.read_archives(web_archives.write_archives(frame.limit(0))).count() == 0


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("a", b"x" * 50)
        z.writestr("b", b"y" * 20)
        z.writestr("packed", b"z" * 99, zipfile.ZIP_DEFLATED)
    members = web_archives.stored_members(out, len(out.getvalue()))
    data = out.getvalue()
    assert {k: data[a:a + n] for k, (a, n) in members.items()} == {"a": b"x" * 50, "b": b"y" * 20}


def test_tree_locates_edits():
    text = "\n".join(" ".join(f"w{i * j % 97}" for j in range(30)) for i in range(1, 40))
    lines = text.split("\n")
    edited = "\n".join([*lines[:20], "something else", *lines[21:]])
    a, b = tree.fingerprint(text), tree.fingerprint(edited)
    assert a == tree.fingerprint(text) and a != b
    assert tree.likeness(a, a) == 1 and 0.9 < tree.likeness(a, b) < 1
    assert len(tree.differing_leaves(a, b)) == 1
    assert tree.fingerprint(None) == tree.fingerprint("") != tree.fingerprint(" ")
    assert tree.fingerprint("a\nb") != tree.fingerprint("a b")
    assert tree.likeness(a, tree.fingerprint("nothing of it")) == 0


def _leaves(print_):
    return Counter(p[i:i + 8] for s in print_.split("/")[1].split("|") for p in s.split(":")[1].split(";") for i in range(16, len(p), 8))


def test_likeness_is_the_share_of_all_leaves():
    random = Random(5)
    texts = ["\n".join(" ".join(random.choice("abcdefgh") * random.randint(1, 3) for _ in range(random.randint(0, 12)))
                       for _ in range(random.randint(0, 12))) for _ in range(60)]
    texts += ["", " ", "\n", "\n\n", "ü\n\nü", texts[0] + "\n" + texts[1], texts[1] + "\n\n" + texts[0]]
    prints = [tree.fingerprint(t) for t in texts]
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            assert (a == b) == (a[:32] == b[:32]) == (texts[i] == texts[j])
            left, right = _leaves(a), _leaves(b)
            most = max(left.total(), right.total())
            assert tree.likeness(a, b) == (1 if a == b else (left & right).total() / most if most else 0)


def test_each_hash_covers_the_level_below():
    root, _, branches = tree.fingerprint("one two three\nfour\n\nfive six").partition("/")
    changed_root, _, changed = tree.fingerprint("one two three\nfour\n\nfive seven").partition("/")
    assert root != changed_root
    old, new = branches.split("|"), changed.split("|")
    assert old[0] == new[0] and [a[:16] == b[:16] for a, b in zip(old, new)].count(False) == 1


def test_tree_columns(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id bigint, text string")
    found = rows.select(tree.tree_fingerprint("text").alias("f")).select(tree.tree_likeness("f", "f").alias("n")).collect()
    assert [r.n for r in found] == [1, 1, 1]
