"""Token ids of whole texts, one lookup per word.

The tokenizer ignores case, drops white space and never joins characters
across a blank, so a text's ids are the ids of its blank-separated words in
order. Each worker encodes a word once and then looks it up.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

#: Words a worker remembers (the first it meets, so common ones are among them), and the longest such word.
REMEMBERED_WORDS, LONGEST_WORD = 1_000_000, 64

#: Punctuation that often follows a word.
MARKS = b",.;:!?"

WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_path(name: str = WORD_TOKENIZER) -> str:
    """The vocabulary file ``name`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts as packed unsigned 16-bit ids; ``path`` is a vocabulary of at most 65,536 entries."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("the vocabulary must fit in 16 bits")
        self.words: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Encode unseen ``words``; returns those not remembered.

        A mark after a letter or digit is a token of its own, so the word before it is encoded once for all marks.
        """
        parts = {w: (w[:-1], w[-1:]) if w[-1:] in MARKS and w[-2:-1].isalnum() else (w,) for w in words}
        listed = list({p for pair in parts.values() for p in pair}.difference(self.words))
        coded = self.tokenizer.encode_batch_fast([p.decode() for p in listed], add_special_tokens=False)
        rare, room = {}, len(self.words) < REMEMBERED_WORDS
        for word, ids in zip(listed, coded):
            (self.words if room and len(word) <= LONGEST_WORD else rare)[word] = np.array(ids.ids, "<u2").tobytes()
        for word, pair in parts.items():
            if len(pair) == 2:
                ids = b"".join([rare[p] if p in rare else self.words[p] for p in pair])
                (self.words if room and len(word) <= LONGEST_WORD else rare)[word] = ids
        return rare

    def encode(self, text: str) -> bytes:
        raw = text.encode()
        # Combining marks join a capital and a small letter differently, and control tokens are small letters only.
        if not (b"\xcc" in raw or b"\xcd" in raw or b"<|" in raw):
            raw = raw.lower()
        words = raw.replace(b"\n", b" ").split(b" ")
        unseen = set(words).difference(self.words)
        rare = self._learn(unseen) if unseen else None
        if rare:
            return b"".join([rare[w] if w in rare else self.words[w] for w in words])
        return b"".join(map(self.words.__getitem__, words))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 2


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder for ``path``, kept between tasks."""
    return WordEncoder(path)
