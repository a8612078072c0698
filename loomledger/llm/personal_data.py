"""Personal data in texts, and the words that give it away.

Addresses, card and phone numbers are found by pattern and check. Other words
may still reveal them: if most texts with a word hold the same protected value,
reading the word tells who is meant. For each word of a text with a value the
corpus gives ``P(value | word)``; a word is disclosing if that reaches
``least_share`` and the word adds at least ``least_bits`` bits about the value.
Evidence must come from at least ``least_contexts`` different texts. Copies of
one text count once everywhere.
Disclosing words are marked wherever they occur and replaced by a general
label, like the values themselves.

Spans count code points, end exclusive. A null text is an empty one. Repeated
rows have equal spans. An empty table gives an empty result. All work is done
by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.parallel import with_computed
from loomledger.functions.staging import join_small, staged
from loomledger.tables import read_table

#: Kinds in the order of their rank, with patterns whose matches take time linear in the text.
#: A card needs 12 digits to count, so shorter runs aren't matched at all.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
TERM = "term"
SPAN = "array<struct<start:int,end:int,value:string>>"
WORD_BREAK = r"[^\p{L}]+"
#: Repeated texts whose numbers of copies are sent to every executor.
COPIES_SENT = 2_000_000


#: Matches put together at a time: arrays and texts grow by whole blocks, so time stays in line with their number.
BLOCK = 64


def _bound(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` reads it in a loop."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda i: F.slice(items, i * BLOCK + 1, BLOCK))


def _placed(steps: Column) -> Column:
    """Spans of ``(gap, value)`` pairs that follow each other from place 0."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        one = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    def join(state: Column, block: Column) -> Column:
        at = state["at"]
        moved = F.transform(block["out"], lambda s: F.struct(
            (s["start"] + at).alias("start"), (s["end"] + at).alias("end"), s["value"].alias("value")))
        return F.struct((at + block["at"]).alias("at"), F.concat(state["out"], F.array(moved)).alias("out"))

    local = F.transform(_blocks(steps), lambda block: F.aggregate(block, empty, add))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))
    return F.flatten(F.aggregate(local, none, join, lambda s: s["out"]))


def spans(text: Column, pattern: Column) -> Column:
    """All matches of ``pattern`` from left to right, with their places from 0."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    held = F.filter(steps, lambda x: x["value"].isNotNull())
    return F.when(F.rlike(text, pattern), _bound(held, _placed)).otherwise(F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right is doubled and its digits added."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.try_cast("int")).otherwise((d.try_cast("int") * 2) % 10 + F.floor(d.try_cast("int") / 5).cast("int")))
    return F.aggregate(each, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) <= 3) & (part(p).try_cast("int") <= 255))
    if kind == "card":
        return F.length(digits).between(12, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _tagged(found: Column, kind: str, rank: int) -> Column:
    return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                 s["end"].alias("end"), s["value"].alias("value")))


def protected_values(text: Column) -> Column:
    """Spans of all kinds in ``PATTERNS``, by start; spans of different kinds may overlap."""
    def valid(kind: str, rank: int) -> Column:
        return _tagged(F.filter(spans(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"])), kind, rank)

    return F.sort_array(F.concat(*[valid(kind, rank) for rank, kind in enumerate(PATTERNS)]))


def _words(text: Column | str) -> Column:
    return F.explode(F.filter(F.array_distinct(F.split(F.lower(text), WORD_BREAK)), lambda w: w != "")).alias("word")


def disclosing_words(docs: DataFrame, least_share: float = 0.5, least_bits: float = 3.0, least_contexts: int = 3) -> DataFrame:
    """Words (column ``word``) of any length that reveal a protected value somewhere in ``docs`` (doc_id, text)."""
    text, text_id = F.col("text"), F.xxhash64("text").alias("text_id")
    unnamed = F.transform("base", lambda s: s.withField("kind", F.lit("")))
    based = with_computed(docs.select("text"), "base", protected_values(text)).where(F.size("base") > 0)
    values = staged(based.select(text_id, F.array_distinct(F.transform("base", lambda s: F.lower(s["value"]))).alias("values"),
                                 sanitise(text, unnamed).alias("rest")).dropDuplicates(["text_id"]), "values")
    holders = staged(values.select(F.explode("values").alias("value")).groupBy("value").agg(
        F.count(F.lit(1)).alias("value_texts")).where(F.col("value_texts") >= least_contexts), "repeated-values")
    held = staged(join_small(values.select("text_id", F.explode("values").alias("value")), holders.select("value"), "value"), "held-values")
    near = join_small(values.select("text_id", _words("rest")), staged(held.select("text_id").distinct(), "value-texts"), "text_id", "left_semi")
    counted = staged(near.groupBy("word").agg(F.count(F.lit(1)).alias("near")).where(F.col("near") >= least_contexts), "near-words")
    copies = staged(docs.groupBy(text_id).agg(F.count(F.lit(1)).alias("copies")), "texts")
    shared = join_small(docs.select("text", text_id), copies.where("copies > 1"), "text_id", "left", COPIES_SENT)
    each = join_small(shared.select(_words("text"), (1 / F.coalesce("copies", F.lit(1))).alias("part")), counted.select("word"), "word")
    texts = each.groupBy("word").agg(F.round(F.sum("part")).cast("bigint").alias("texts"))
    likely = staged(counted.join(texts, "word").where(F.col("near") >= F.col("texts") * least_share).select("word", "texts"), "likely-words")
    linked = join_small(near, likely, "word").join(held, "text_id").groupBy("value", "word", "texts").agg(
        F.count(F.lit(1)).alias("both")).where(F.col("both") >= least_contexts)
    share = F.col("both") / F.col("texts")
    bits = F.log2(share * F.lit(copies.count()) / F.col("value_texts"))
    return linked.join(holders, "value").where((share >= least_share) & (bits >= least_bits)).select("word").distinct()


def word_holders(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for the documents that hold each of ``words``."""
    return join_small(docs.select("doc_id", _words("text")), words, "word")


def find_personal_data(docs: DataFrame, **thresholds) -> DataFrame:
    """All columns of ``docs`` with ``protected`` (values by pattern) and ``found`` (those and disclosing words).

    Both are arrays of spans by start. Disclosing words inside a value are not
    marked again; a word that touches a value counts as one. Thresholds are those of :func:`disclosing_words`. Rows
    without ``doc_id`` get no disclosing words.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = staged(disclosing_words(plain, **thresholds), "disclosing")
    holders = staged(word_holders(plain, words).groupBy("doc_id").agg(F.collect_set("word").alias("_words")), "holders")
    source = docs.drop("protected", "found", "_words")
    text = F.coalesce("text", F.lit(""))
    marked = join_small(with_computed(source, "protected", protected_values(text), source.columns), holders, "doc_id", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_words", "|"), F.lit(r")(?!\p{L})"))
    apart = _tagged(spans(_replaced(text, F.col("protected"), _blank), pattern), TERM, len(PATTERNS))
    found = F.when(F.col("_words").isNull(), F.col("protected")).otherwise(F.sort_array(F.concat("protected", apart)))
    return marked.select(*source.columns, "protected", found.alias("found"))


def _replaced(text: Column, found: Column, label) -> Column:
    """``text`` with ``label(span, at)`` in place of each span, where ``at`` is the end of all earlier ones."""
    def block(state: Column, spans: Column) -> Column:
        begin = state["at"]
        ends = F.greatest(begin, F.array_max(F.transform(spans, lambda s: s["end"])))
        first = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("out"))

        def within(part: Column) -> Column:
            def add(inner: Column, s: Column) -> Column:
                at = inner["at"]
                gap = F.substring(part, at - begin + 1, F.greatest(s["start"] - at, F.lit(0)))
                return F.struct(F.greatest(at, s["end"]).alias("at"),
                                F.concat(inner["out"], F.array(F.concat(gap, label(s, at)))).alias("out"))
            return F.aggregate(spans, first, add, lambda s: F.array_join(s["out"], ""))

        done = _bound(F.substring(text, begin + 1, ends - begin), within)
        return F.struct(ends.alias("at"), F.concat(state["out"], F.array(done)).alias("out"))

    def all_blocks(spans: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(_blocks(spans), none, block, lambda s: F.concat(
            F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))

    return F.when(F.size(found) == 0, text).otherwise(_bound(found, all_blocks))


def _blank(s: Column, at: Column) -> Column:
    return F.repeat(F.lit("\x01"), F.greatest(s["end"] - F.greatest(s["start"], at), F.lit(0)))


def sanitise(text: Column, found: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans the first stays."""
    return _replaced(text, found, lambda s, at: F.when(s["start"] >= at, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(""))


def _listed(found: str) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of each kind, a checksum of their places, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform("protected", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, lambda k: k == kind)).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed("protected"), 256).alias("base_sha256"), _listed("found").alias("spans"))
