"""Merkle trees over the sections and paragraphs of documents.

A text is cut into paragraphs at line ends, and paragraphs into runs of words
that end where a word's checksum says so, so an edit changes only the runs it
touches. Sections end at a blank line or at a paragraph whose hash says so.
Each run is a leaf with its own hash; a paragraph's hash covers the hashes of
its leaves, a section's those of its paragraphs, and the root those of all
sections.

The fingerprint writes the tree as ``root/section|section...``, a section as
``hash:paragraph;paragraph...`` and a paragraph as its hash and leaves, in hex:
32 digits for the root, 16 for sections and paragraphs, 8 for leaves. Equal
texts have equal fingerprints. Two trees are compared from the root down and
only branches whose hashes differ are opened: :func:`likeness` is the share of
equal leaves, and :func:`differing_leaves` names the paragraphs that differ.

A null text is an empty one, with no leaves; two such texts have likeness 1.
Repeated rows have equal fingerprints. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType
from xxhash import xxh128_digest

#: A run ends at a word whose checksum is divisible by this, a section at a paragraph whose hash is.
RUN_WORDS, SECTION_PARAGRAPHS = 4, 8
#: Hex digits of an inner hash and of a leaf in the fingerprint.
INNER, LEAF = 16, 8


def _leaves(paragraph: bytes) -> list[bytes]:
    """Hashes of the runs of words, which together are the whole paragraph."""
    leaves, first, at = [], 0, 0
    for word in paragraph.split(b" "):
        at += len(word) + 1
        if word and crc32(word) % RUN_WORDS == 0:
            leaves.append(xxh128_digest(paragraph[first:at]))
            first = at
    if first < len(paragraph):
        leaves.append(xxh128_digest(paragraph[first:]))
    return leaves


def _written(digest: bytes, digits: int) -> str:
    return digest[:digits // 2].hex()


def fingerprint(text: str | None) -> str:
    """The tree of ``text``."""
    data = (text or "").encode()
    sections: list[list[tuple[bytes, str]]] = [[]]
    for paragraph in data.split(b"\n") if data else ():
        if not paragraph.strip() and sections[-1]:
            sections.append([])
        leaves = _leaves(paragraph)
        digest = xxh128_digest(b"".join(leaves))
        sections[-1].append((digest, _written(digest, INNER) + "".join(_written(leaf, LEAF) for leaf in leaves)))
        if digest[0] % SECTION_PARAGRAPHS == 0:
            sections.append([])
    digests = [xxh128_digest(b"".join(d for d, _ in section)) for section in sections]
    branches = (f"{_written(d, INNER)}:{';'.join(p for _, p in section)}" for d, section in zip(digests, sections))
    return f"{xxh128_digest(b''.join(digests)).hex()}/{'|'.join(branches)}"


def _sections(tree: str) -> list[str]:
    return tree.partition("/")[2].split("|")


def _paragraphs(sections: list[str]) -> list[str]:
    return [p for s in sections for p in s[INNER + 1:].split(";") if p]


def _leaves_of(paragraphs: list[str]) -> list[str]:
    return [p[i:i + LEAF] for p in paragraphs for i in range(INNER, len(p), LEAF)]


def _count(paragraphs: list[str]) -> int:
    return sum(len(p) - INNER for p in paragraphs) // LEAF


def _unequal(a: list[str], b: list[str]) -> tuple[list[str], list[str]]:
    """Branches of each side whose hash the other side lacks; one equal branch answers for one."""
    left, right = Counter(x[:INNER] for x in a), Counter(x[:INNER] for x in b)
    same = left & right

    def rest(branches):
        open_, spare = [], Counter(same)
        for branch in branches:
            if spare[branch[:INNER]]:
                spare[branch[:INNER]] -= 1
            else:
                open_.append(branch)
        return open_
    return rest(a), rest(b)


def likeness(a: str, b: str) -> float:
    """Share of equal leaves, from 0 to 1, of the tree with more leaves; 1 for equal roots."""
    if a.partition("/")[0] == b.partition("/")[0]:
        return 1.0
    whole = [_count(_paragraphs(_sections(x))) for x in (a, b)]
    left, right = _unequal(*[_paragraphs(s) for s in _unequal(_sections(a), _sections(b))])
    shared = whole[0] - _count(left) + (Counter(_leaves_of(left)) & Counter(_leaves_of(right))).total()
    return shared / max(whole) if max(whole) else 0.0


def differing_leaves(a: str, b: str) -> list[tuple[int, int]]:
    """``(section, paragraph)`` places of ``a`` whose content ``b`` lacks."""
    if a.partition("/")[0] == b.partition("/")[0]:
        return []
    there = Counter(_sections(b))
    changed = []
    for i, section in enumerate(_sections(a)):
        if there[section]:
            there[section] -= 1
        else:
            changed.append((i, section))
    known = Counter(_paragraphs(list(there.elements())))
    out = []
    for i, section in changed:
        for j, paragraph in enumerate(_paragraphs([section])):
            if known[paragraph]:
                known[paragraph] -= 1
            else:
                out.append((i, j))
    return out


@F.pandas_udf(StringType())
def tree_fingerprint(text: pd.Series) -> pd.Series:
    return text.map(fingerprint)


@F.pandas_udf(DoubleType())
def tree_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")


VERSIONS = (StructType().add("fingerprint", StringType()).add("version_fingerprint", StringType())
            .add("near_version", DoubleType()).add("near_other", DoubleType()))


@F.pandas_udf(VERSIONS)
def compare_versions(text: pd.Series, version: pd.Series, other: pd.Series) -> pd.DataFrame:
    """Fingerprints of a text and of a version of it, and the text's likeness to the version and to another text.

    All in one pass, so no fingerprint travels back to Python to be compared.
    """
    rows = []
    for a, b, c in zip(text, version, other):
        tree, changed = fingerprint(a), fingerprint(b)
        rows.append((tree, changed, likeness(tree, changed), likeness(tree, fingerprint(c))))
    return pd.DataFrame(rows, columns=VERSIONS.names)
