"""Spans against the plain patterns; disclosing words on made-up corpora. All personal data here is made up."""

import re

from pyspark.sql import functions as F

from loomledger.llm import personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")) or kind == "phone" and not 9 <= len(digits) <= 15 \
                    or kind == "card" and not (12 <= len(digits) <= 19 and luhn(digits)):
                continue
            out.append((m.start(), rank, kind, m.end()))
    return [(k, a, b) for a, _, k, b in sorted(out)]


TEXTS = ["a@b.c_x@d.com, é\U0001f600 mail x.y@mail.example.com.", "@x.y a@b a@b..c", "1.2.3.4.5.6.7.8 and 0001.02.3.255 or 256.1.1.1",
         "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111", "+1 (017) 555-7713 +49 30 +123456789012345678",
         "1" * 4000, "a" * 50_000 + " @ ", "a@b" + ".c" * 9000, None, "", "٣٤ +1 2345678 9", "1.1.1.1.1 12 34 56 78 90 12 34 56 78"]


def test_protected_values_equal_plain_patterns(spark):
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, found string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.protected] for r in personal_data.find_personal_data(rows).collect()}
    assert found == {i: plain_spans(t or "") for i, t in enumerate(TEXTS)}
    assert personal_data.find_personal_data(rows.limit(0)).count() == 0


def test_disclosing_words_are_marked_everywhere(spark):
    rows = [(i, f"note {i} filler{chr(97 + i)} Zorblatt writes from zed@mail.example.com about plan {chr(97 + i) * 4}") for i in range(6)]
    rows += [(10, "Here zorblatt appears alone")] + [(20 + i, f"everyone writes about plan from note {i}") for i in range(200)]
    rows += [(500 + i, "One same copy quagmire of other@mail.example.com here") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = personal_data.find_personal_data(docs)
    marked = {r.doc_id: {s.value.lower() for s in r.found if s.kind == "term"} for r in found.collect()}
    assert marked[0] == marked[10] == {"zorblatt"}
    assert not any(w for i, w in marked.items() if i >= 20)
    clean = {r.doc_id: r.t for r in found.select("doc_id", personal_data.sanitise(found.text, found.found).alias("t")).collect()}
    assert clean[10] == "Here [TERM] appears alone"
    assert clean[500] == "One same copy quagmire of [EMAIL] here"


def test_copies_count_once_and_signatures_count_in_every_text(spark):
    far = "some more of it " * 8
    texts = [f"plan {chr(97 + i) * 4} Zorblatt writes from zed@mail.example.com" for i in range(6)]
    texts += texts[:1] * 10 + [f"plan {chr(97 + i) * 5} {far} Quibbly Works, q@mail.example.com" for i in range(6)]
    texts += [f"Dremmel {far} {chr(97 + i) * 6} {far} d@mail.example.com" for i in range(6)]
    texts += [f"plan some more of it works writes from {i}" for i in range(200)]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert {s.value.lower() for r in found.collect() for s in r.found if s.kind == "term"} == {"zorblatt", "quibbly", "dremmel"}


def test_short_words_disclose_too(spark):
    rows = [(i, f"{chr(97 + i) * 4} Ng writes from ng.office@mail.example.com") for i in range(6)] + [(9, "Ask Ng about it")]
    rows += [(20 + i, f"everyone writes from note {i}") for i in range(200)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id = 9").first()
    assert [(s.kind, s.start, s.end) for s in found.found] == [("term", 4, 6)]


def test_long_logs_keep_every_address(spark):
    lines = 20_000
    text = "".join(f"from 10.{i % 256}.0.1 é\n" for i in range(lines))
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    row = docs.repartition(2).withColumn("found", personal_data.protected_values(F.col("text"))).select(
        "found", personal_data.sanitise(F.col("text"), F.col("found")).alias("clean")).first()
    assert len(row.found) == lines and row.clean == "from [IP] é\n" * lines
    assert all(text[s.start:s.end] == s.value for s in row.found[::997])
