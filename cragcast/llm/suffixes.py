"""Order of suffixes by a difference cover, for text that repeats over long stretches."""

from __future__ import annotations

import numpy as np

PERIOD = 64


def _difference_cover(period: int) -> np.ndarray:
    """Residues such that every difference modulo ``period`` occurs between two of them."""
    cover, missing = [0], set(range(1, period))
    while missing:
        def gained(x: int) -> set[int]:
            return {d for c in cover for d in ((x - c) % period, (c - x) % period)} & missing
        best = max(range(1, period), key=lambda x: (len(gained(x)), -x))
        missing -= gained(best)
        cover.append(best)
    return np.sort(cover)


COVER = _difference_cover(PERIOD)
# SHIFT[a, b]: the least step after which positions with residues a and b are both in the cover.
_IN = np.isin(np.arange(2 * PERIOD) % PERIOD, COVER)
SHIFT = np.array([[np.flatnonzero(_IN[a:a + PERIOD] & _IN[b:b + PERIOD])[0] for b in range(PERIOD)]
                  for a in range(PERIOD)])


def _strings(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(text, length)[at].view(f"S{length}").ravel()


def suffix_order(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` sorted by the ``depth`` bytes of text that begin there.

    ``text`` must go on for ``depth`` + ``PERIOD`` bytes after the last start.
    Only the sampled suffixes, those at residues of the cover, are compared over
    their full depth.  The others are sorted by their first ``PERIOD`` bytes;
    suffixes that tie there are compared by the ranks of the next sampled
    positions that lie equally far behind both.
    """
    sampled = np.flatnonzero(_IN[np.arange(len(text) - depth + 1) % PERIOD])
    rank = np.zeros(len(text), np.int32)
    rank[sampled] = np.unique(_strings(text, sampled, depth), return_inverse=True)[1]
    heads = _strings(text, starts, PERIOD)
    order = np.argsort(heads, kind="stable")
    heads, order = heads[order], starts[order]
    first = np.flatnonzero(np.append(True, heads[1:] != heads[:-1])[:len(heads)])
    size = np.diff(np.append(first, len(order)))
    while (size > 1).any():  # quicksort of all ties at once
        first, size = first[size > 1], size[size > 1]
        tie = np.repeat(np.arange(len(first)), size)
        at = np.arange(size.sum()) + np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size)
        own, pivot = order[at], order[first + size // 2][tie]
        step = SHIFT[own % PERIOD, pivot % PERIOD]
        side = np.sign(rank[own + step] - rank[pivot + step])
        part = 3 * tie + side + 1
        moved = np.argsort(part, kind="stable")
        order[at], part = own[moved], part[moved]
        cut = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        size = np.where(part[cut] % 3 == 1, 1, np.diff(np.append(cut, len(part))))
        first = at[cut]
    return order
