"""Benchmark questions in documents, also with other numbers, names and units.

A text becomes a template: words in lower case, with numbers, units after
numbers and capitalised words as typed placeholders that remember their value.
Templates are compared by hashes of ``WINDOW`` consecutive tokens. Where
enough of an item's windows occur in a document at one shift, the slots in
them are compared. Equal numbers may become different ones, and single names
or words at the start of a sentence may be edited. Only if half of the names or
more stand for several others each, and further values changed too, the
document tells another story. A plain copy is the case where no value changed.
Names are known by their capital letter, so texts are also compared with names
as plain words; this finds copies in lower case or capitals.

Windows with fewer than half ordinary words carry no question and are not
compared. Items without any other window, such as short questions, are found
where all their words and numbers occur in a row; items without a word are no
question. In scripts without blanks every letter counts as a word. A null text
has no windows. Repeated rows and repeated items give one result for each pair of
ids. Empty tables give an empty result. All work is done by Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.functions.parallel import with_computed
from loomledger.functions.staging import join_small, staged
from loomledger.tables import read_table

#: Tokens in a window, and the share of an item's windows that must be found.
WINDOW, LEAST_SHARE = 8, 0.5
#: Units that become placeholders after a number.
UNITS = ("km|cm|mm|m|miles?|feet|inch(?:es)?|kg|mg|g|pounds?|lbs?|oz|ml|l|liters?|litres?|hours?|minutes?|seconds?|days?|"
         "weeks?|months?|years?|percent|dollars?|euros?|cents?|degrees?")
MARKS = ["#", "%", "@"]
#: A letter of a script written without blanks; each is a word of its own.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]\p{M}*"


def both_forms(texts: DataFrame, key: str, values: bool) -> DataFrame:
    """``(key, form, tokens)``: the words of each text, with (``template``) and without (``plain``) names as placeholders.

    Placeholders are ``#number``, ``%unit`` and ``@name``; without ``values`` they are the mark alone.
    """
    number, unit, name_ = (" #$1_$2_$3_ ", " %$1 ", " @$1_$2_$3 ") if values else (" # ", " % ", " @ ")
    apart = F.when(F.col("text").rlike(UNSPACED), F.regexp_replace("text", f"({UNSPACED})", " $1 ")).otherwise(F.col("text"))
    plain = F.translate(apart, "#%@_", "    ")
    numbers = F.regexp_replace(plain, r"(?<![\p{L}\p{N}])(\d+)(?:[.,:](\d+))?(?:[.,:](\d+))?", number)
    units = F.regexp_replace(numbers, rf"(?<=[#_] ) *((?i:{UNITS}))(?![\p{{L}}\p{{N}}])", unit)
    name = r"(\p{Lu}[\p{L}\p{M}]*)"
    names = F.regexp_replace("marked", rf"(?<![\p{{L}}\p{{N}}#%_]){name}(?: {name})?(?: {name})?", name_)
    words = lambda marked: F.array_remove(F.split(F.lower(marked), r"[^\p{L}\p{M}\p{N}#%@_]+"), "")
    forms = F.array(*[F.struct(F.lit(form).alias("form"), words(text).alias("tokens"))
                      for form, text in (("template", names), ("plain", F.col("marked")))])
    return with_computed(texts, "marked", units, [key]).select(key, F.inline(forms))


def _kind(token: Column) -> Column:
    """The mark of a placeholder, NULL for a word."""
    first = F.substring(token, 1, 1)
    return F.when(first.isin(MARKS), first)


def _windows(df: DataFrame, codes: str, keep: list[str], at: str) -> DataFrame:
    """``keep``, place and hash (``window``) of every run of WINDOW ``codes``, told apart by form."""
    run = F.xxhash64("form", *[F.get(F.col(codes), F.col(at) + i) for i in range(WINDOW)])
    return df.select("*", F.posexplode(codes).alias(at, "_first")).where(
        F.col(at) + WINDOW <= F.size(codes)).select(*keep, at, run.alias("window"))


def _other_story(slots: str) -> Column:
    """Whether half of the names or more each stand for several others, while further values changed too."""
    def torn(p: Column) -> Column:
        same = lambda q: q["a"] == p["a"]
        return (F.substring(p["a"], 1, 1) == "@") & F.exists(slots, lambda q: same(q) & (q["b"] != p["b"])) & ~F.exists(
            slots, lambda q: same(q) & (q["b"] == q["a"]))

    n_torn = F.size(F.filter(slots, torn))
    names = F.size(F.filter(slots, lambda p: F.substring(p["a"], 1, 1) == "@"))
    changed = F.size(F.filter(slots, lambda p: p["a"] != p["b"]))
    return (n_torn > 0) & (2 * n_torn >= names) & (changed > n_torn)


def _exact_copies(source: DataFrame, short: DataFrame) -> DataFrame:
    """Items of ``short`` (item_id, tokens) that occur in ``source`` with all their words and numbers."""
    whole = staged(short.select("item_id", F.size("tokens").alias("n"), F.xxhash64("tokens").alias("run")).distinct(), "short-items")
    lengths = sorted(r["n"] for r in whole.select("n").distinct().collect())
    if not lengths:
        return source.select("doc_id").limit(0).crossJoin(whole.select("item_id"))
    words = both_forms(source, "doc_id", True).where("form = 'plain'").select("*", F.posexplode("tokens").alias("at", "_first"))
    runs = F.array(*[F.when(F.col("at") + n <= F.size("tokens"), F.xxhash64(F.slice("tokens", F.col("at") + 1, F.lit(n))))
                     for n in lengths])
    return join_small(words.select("doc_id", F.explode(runs).alias("run")), whole.select("item_id", "run"), "run").select(
        "doc_id", "item_id").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(doc_id, item_id, share, changed_slots)`` of every benchmark item found in a document."""
    items = staged(both_forms(benchmark.where("text IS NOT NULL").select("item_id", "text"), "item_id", True), "items")
    slots = F.filter(F.transform("tokens", lambda t, i: F.struct(i.alias("at"), t.alias("value"))),
                     lambda s: _kind(s["value"]).isNotNull())
    coded = with_computed(items, "codes", F.transform("tokens", lambda t: F.coalesce(_kind(t), t)))
    placed = _windows(coded, "codes", ["item_id", "form", "codes"], "item_at")
    words = F.size(F.filter(F.slice("codes", F.col("item_at") + 1, F.lit(WINDOW)), lambda t: _kind(t).isNull()))
    known = staged(placed.where(words >= WINDOW // 2).select("item_id", "form", "item_at", "window").distinct(), "item-windows")
    sizes = known.groupBy("item_id", "form").agg(F.countDistinct("item_at").alias("item_windows"))

    source = docs.where("text IS NOT NULL").select("doc_id", "text")
    seen = _windows(both_forms(source, "doc_id", False), "tokens", ["doc_id"], "doc_at")
    hits = join_small(seen, known, "window").groupBy(
        "doc_id", "item_id", "form", (F.col("doc_at") - F.col("item_at")).alias("shift")).agg(F.collect_set("item_at").alias("found"))
    likely = staged(hits, "hits")
    whole = likely.groupBy("doc_id", "item_id", "form").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("all_found")).join(sizes, ["item_id", "form"]).where(
        F.col("all_found") >= F.col("item_windows") * least_share).select("doc_id", "item_id", "form", "item_windows")
    pairs = staged(likely.join(whole, ["doc_id", "item_id", "form"]), "pairs")

    value = lambda s: F.get(F.col("tokens"), s["at"] + F.col("shift"))
    in_window = lambda s: F.exists("found", lambda w: s["at"].between(w, w + WINDOW - 1))
    matched = F.transform(F.filter("slots", in_window), lambda s: F.struct(s["value"].alias("a"), value(s).alias("b")))
    suspects = join_small(source, staged(pairs.select("doc_id").distinct(), "suspects"), "doc_id", "left_semi")
    compared = with_computed(
        both_forms(suspects, "doc_id", True).join(pairs, ["doc_id", "form"])
        .join(items.select("item_id", "form", slots.alias("slots")), ["item_id", "form"]),
        "slots", matched, ["doc_id", "item_id", "form", "found", "item_windows"])
    changed = F.size(F.array_distinct(F.filter("slots", lambda p: p["a"] != p["b"])))
    found = compared.where(~_other_story("slots")).groupBy("doc_id", "item_id", "form").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_set("found")))) / F.max("item_windows")).alias("share"),
        F.max(changed).cast("bigint").alias("changed_slots")).where(F.col("share") >= least_share)
    short = items.where((F.col("form") == "plain") & F.exists("tokens", lambda t: _kind(t).isNull())).join(
        known.select("item_id").distinct(), "item_id", "left_anti")
    exact = _exact_copies(source, short).select(
        "doc_id", "item_id", F.lit(1.0).alias("share"), F.lit(0).cast("bigint").alias("changed_slots"))
    return found.groupBy("doc_id", "item_id").agg(
        F.max("share").alias("share"), F.max("changed_slots").alias("changed_slots")).unionByName(exact)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, word for word or with other values."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
