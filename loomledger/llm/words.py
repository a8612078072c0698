"""Words of whole texts, for operators that compare texts word by word.

Only A-Z are lower-cased. A word is a run of ASCII letters, digits and any
characters beyond ASCII; everything else separates words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text that a worker turns into Python objects at once; a longer text is taken alone.
BYTES_AT_ONCE = 16 << 20

_PLAIN = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalnum() else 0x20 for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, in order."""
    return text.translate(_PLAIN).split()


def by_bytes(batch, column: int, most: int = BYTES_AT_ONCE) -> Iterator:
    """Slices of an Arrow batch whose binary ``column`` holds at most ``most`` bytes each, or one row."""
    import pyarrow.compute as pc
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    lo = 0
    while lo < batch.num_rows:
        before = ends[lo - 1] if lo else 0
        hi = max(int(np.searchsorted(ends, before + most, "right")), lo + 1)
        yield batch.slice(lo, hi - lo)
        lo = hi
