"""Licenses stated in texts.

Two kinds of finds are reported. *Phrases* are given word sequences; every
place where one stands counts. *Licenses* come from several hundred signature
rules (:mod:`.license_rules`). A rule runs only on texts that hold all of its
keywords. Where finds overlap, rules are taken by priority: a find inside one
already taken is dropped, and among equal priorities the wider one is taken.
So "GNU Lesser General Public License, version 3" gives ``lgpl-3`` alone.

A null text has no words. Repeated rows have equal results, rows without
``doc_id`` are scanned like others, and an empty table gives an empty result.
Columns other than ``doc_id`` and ``text`` are ignored, whatever their names.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomledger.llm.license_rules import Rule, license_rules
from loomledger.llm.words import by_bytes, plain_words
from loomledger.tables import read_table

#: Phrases whose places are always reported, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

FOUND = """doc_id bigint, n_words bigint, phrases array<struct<word: bigint, label: string>>,
           licenses array<struct<first: bigint, last: bigint, label: string, certainty: double>>"""


def outermost(finds: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Finds ``(start, end, rule)`` without those inside a find of lower or equal priority number, by start."""
    taken: list[tuple[int, int, Rule]] = []
    for priority in sorted({rule.priority for _, _, rule in finds}):
        starts = np.array([s for s, _, _ in taken], np.int64)
        reach = np.maximum.accumulate(np.array([e for _, e, _ in taken], np.int64)) if taken else starts
        widest, fresh = -1, []
        for start, end, rule in sorted((f for f in finds if f[2].priority == priority), key=lambda f: (f[0], -f[1])):
            before = int(np.searchsorted(starts, start, "right"))
            if end > widest and not (before and reach[before - 1] >= end):
                fresh.append((start, end, rule))
                widest = end
        taken = sorted(taken + fresh, key=lambda f: (f[0], -f[1]))
    return taken


class Scanner:
    """Finds phrases and licenses in the words of one text."""

    def __init__(self, phrases: dict[str, str], rules: list[Rule]):
        self.phrases = [Rule(label, frozenset(phrase.encode().split()), f"(?={re.escape(phrase)} )")
                        for phrase, label in phrases.items()]
        self.rules = rules
        self.keywords = frozenset().union(*(r.keywords for r in [*self.phrases, *rules]))

    def scan(self, words: list[bytes]) -> tuple[list[dict], list[dict]]:
        held = self.keywords.intersection(words)
        phrases = [r for r in self.phrases if r.keywords <= held]
        rules = [r for r in self.rules if r.keywords <= held]
        if not phrases and not rules:
            return [], []
        line = b" " + b" ".join(words) + b" "
        blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
        word = lambda place: int(np.searchsorted(blanks, place)) - 1
        places = [{"word": word(m.start()), "label": r.label} for r in phrases for m in r.pattern.finditer(line)]
        taken = outermost([(m.start(), m.end(), r) for r in rules for m in r.pattern.finditer(line)])
        return places, [{"first": word(start), "last": word(end), "label": r.label, "certainty": r.certainty}
                        for start, end, r in taken]


def _scan(phrases: dict[str, str]):
    def run(batches):
        import pyarrow as pa
        word = pa.int64()
        places = pa.struct({"word": word, "label": pa.string()})
        finds = pa.struct({"first": word, "last": word, "label": pa.string(), "certainty": pa.float64()})
        schema = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "phrases": pa.list_(places), "licenses": pa.list_(finds)})
        scanner = Scanner(phrases, license_rules())
        for batch in batches:
            for part in by_bytes(batch, 1):
                rows = []
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns)):
                    words = plain_words(text)
                    phrased, licenses = scanner.scan(words)
                    rows.append({"doc_id": doc_id, "n_words": len(words), "phrases": phrased, "licenses": licenses})
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``(doc_id, n_words, phrases, licenses)``; places are numbers of words, from 0.

    ``phrases`` maps word sequences, in lower case and joined by one blank, to
    their labels. ``licenses`` holds each find's first and last word, its label
    and how certain the rule is.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(_scan(phrases), FOUND)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document states: places of the fixed phrases, all labels and the greatest certainty."""
    found = find_licenses(read_table(spark, folder, "documents"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base = F.transform("phrases", lambda p: p["label"])
    certainty = F.greatest(F.array_max(F.transform("licenses", lambda f: f["certainty"])), F.when(F.size("phrases") > 0, 1.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases")["word"].alias("first_word"), F.array_max("phrases")["word"].alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.concat(base, F.transform("licenses", lambda f: f["label"]))).alias("labels"),
        F.coalesce(certainty, F.lit(0.0)).alias("score"))
