"""Words of many texts at once, as hashes over their shared byte buffer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cragcast.llm.common import text_buffer

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
IN_WORD = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 48) & (_BYTES <= 57) | (_BYTES >= 128)
_RANDOM = np.random.default_rng(7).integers(0, 2 ** 63, 320, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LETTER_HASH = np.where(IN_WORD, _RANDOM[np.where(_UPPER, _BYTES + 32, _BYTES)], 0).astype(np.uint64)
PLACE_HASH = _RANDOM[256:]
SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Hash and text number of every word, in text order."""
    hashes: np.ndarray
    text: np.ndarray

    def of(self, number: int) -> slice:
        """The words of one text."""
        return slice(*np.searchsorted(self.text, [number, number + 1]))


def words_of(column: pa.Array) -> Words:
    """Words are runs of ASCII letters, digits and other characters beyond ASCII; A-Z match a-z."""
    data, offsets = text_buffer(column)
    inside = IN_WORD[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = inside[first]
    at = np.flatnonzero(starts)
    if not len(at):
        return Words(np.zeros(0, np.uint64), np.zeros(0, np.int64))
    place = np.arange(at[0], len(data)) - np.repeat(at, np.diff(np.append(at, len(data))))
    hashes = np.add.reduceat(LETTER_HASH[data[at[0]:]] * PLACE_HASH[place & 63], at - at[0]) * SPREAD
    return Words(hashes ^ (hashes >> np.uint64(32)), np.searchsorted(offsets, at, side="right") - 1)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slice batches so that numpy works on about ``most`` bytes of text at a time; no text is split."""
    for batch in batches:
        ends = text_buffer(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
