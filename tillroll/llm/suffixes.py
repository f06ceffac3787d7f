"""Repeated substrings of a collection of byte strings, by breadth-first search on its
Burrows-Wheeler transform.

The boundaries between groups of suffixes that share their first ``l`` bytes are found for
increasing ``l``: extending a boundary backwards by every byte gives the boundaries at
``l + 1``. The search stops at the wanted length, so longer common prefixes cost nothing.
Suffixes left in one group then share at least that many bytes.
"""

from __future__ import annotations

import numpy as np

#: Suffixes that are looked at one by one before bytes are counted.
_SMALL_GROUP = 12


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` symbols (or more).

    Prefix doubling; only suffixes that are still tied are sorted again.
    """
    n, wide = len(text), 8
    padded = np.zeros(n + wide, np.uint64)
    padded[:n] = text + np.uint64(1)
    key = np.zeros(n, np.uint64)
    for i in range(wide):
        key = (key << np.uint64(8)) | padded[i : n + i]
    order = np.argsort(key)
    ranks = np.zeros(2 * n + depth, np.int64)  # 0 beyond the end
    slots, values = np.arange(n), key[order]
    while True:
        new = np.concatenate(([True], values[1:] != values[:-1]))
        head = np.maximum.accumulate(np.where(new, np.arange(len(slots)), 0))
        ranks[order[slots]] = slots[head] + 1
        tied = ~(new & np.append(new[1:], True))
        slots = slots[tied]
        if wide >= depth or not len(slots):
            return order
        rows = order[slots]
        pair = (ranks[rows] << 32) | ranks[rows + wide]
        again = np.argsort(pair)
        order[slots], values = rows[again], pair[again]
        wide *= 2


class _Ranks:
    """How often each symbol occurs before a position of the transform."""

    def __init__(self, column: np.ndarray, symbols: np.ndarray):
        words = len(column) // 64 + 1
        bits = np.zeros((len(symbols), words * 8), np.uint8)
        for i, s in enumerate(symbols):
            packed = np.packbits(column == s, bitorder="little")
            bits[i, : len(packed)] = packed
        self.bits = np.ascontiguousarray(bits.view("<u8").T)
        self.before = np.zeros((words, len(symbols)), np.int32)
        np.cumsum(np.bitwise_count(self.bits)[:-1], axis=0, out=self.before[1:])

    def __call__(self, at: np.ndarray) -> np.ndarray:
        """Counts before each position in ``at``, one column for each symbol."""
        word, below = at >> 6, (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        inside = self.bits.take(word, axis=0)
        inside &= below[:, None]
        return self.before.take(word, axis=0) + np.bitwise_count(inside)


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Where strings of ``length`` bytes start that occur more than once in the pieces.

    Offsets refer to the concatenated pieces; strings never run from one piece into the next.
    Pieces are UTF-8, which leaves enough unused byte values to mark their ends.
    """
    sizes = np.array([len(p) for p in pieces], np.int64)
    if not len(sizes) or sizes.max() < length:
        return np.empty(0, np.int64)
    raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    ends = np.cumsum(sizes + 1) - 1
    inside = np.ones(len(raw), bool)
    inside[ends] = False
    used = np.unique(raw[inside])
    code = np.zeros(256, np.uint8)
    code[used] = np.arange(1, len(used) + 1)
    text = np.where(inside, code[raw], 0).astype(np.uint8)  # 0 ends a piece

    order = sorted_suffixes(text, length)
    column = text[order - 1]
    symbols, counts = np.unique(text[text > 0], return_counts=True)
    first = (len(pieces) + np.concatenate(([0], np.cumsum(counts)[:-1]))).astype(np.int32)
    rank = _Ranks(column, symbols)
    boundary = np.zeros(len(text) + 1, bool)
    boundary[[0, len(text)]] = True
    # Where the suffix one byte longer stands, and the last place before with the same byte.
    by_symbol = np.argsort(column, kind="stable")
    longer, same = np.empty(len(text), np.int64), np.empty(len(text), np.int64)
    longer[by_symbol] = np.arange(len(text))
    same[by_symbol[1:]] = np.where(column[by_symbol[1:]] == column[by_symbol[:-1]], by_symbol[:-1], -1)
    same[by_symbol[0]] = -1
    same[column == 0] = len(text)
    front = np.array([0])
    for _ in range(length):
        # A boundary moves on to the first place of each byte in the group to its right: one
        # looks through small groups, and counts all bytes for the rest.
        found, start, at = [], front, front
        for _ in range(_SMALL_GROUP):
            found.append(longer[at[same[at] < start]])
            at = at + 1
            going = ~boundary[at]
            start, at = start[going], at[going]
            if not len(at):
                break
        found.append((first + rank(start)).ravel())
        reached = np.concatenate(found)
        reached = reached[~boundary[reached]]
        if not len(reached):
            break
        boundary[reached] = True
        front = np.unique(reached)
    shared = order[~(boundary[:-1] & boundary[1:])]
    piece = np.searchsorted(ends, shared)
    fits = shared + length <= ends[piece]
    shared, piece = shared[fits], piece[fits]
    return np.sort(shared - piece)
