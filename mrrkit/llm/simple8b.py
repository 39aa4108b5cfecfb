"""Simple-8b: unsigned integers packed into 64-bit words.

The top four bits of a word are its selector: how many values it holds and how
many bits each has. A value too large for any selector goes to a list of
exceptions, and its word holds the place there. Values are packed in blocks
that start with a word of their own, so blocks can be packed, found and unpacked
independently, all at once.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
# Values per word and bits per value, by selector; selector 0 is an exception.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD = np.uint64((1 << 60) - 1)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, exceptions) of a uint64 array."""
    n, blocks = len(values), -(-len(values) // BLOCK)
    large = values > PAYLOAD
    exceptions = values[large]
    # Blank space after each block lets its last word reach past the end.
    table = np.zeros((blocks, BLOCK + 60), np.uint64)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[:n] = values
    table[:, :BLOCK] = whole.reshape(-1, BLOCK)
    flat = table.ravel()
    # The selector a word would have if it began at a place, for all places: from
    # few values to many, while even the largest has no more than the selector's bits.
    level = np.zeros(len(flat), np.uint8)
    for width in WIDTHS[1:]:
        level += flat >= np.uint64(1 << int(width))
    chosen, most, reach = np.where(level < 14, 14, 0).astype(np.uint8), level.copy(), 1
    for s in range(13, 0, -1):
        while reach < COUNTS[s]:
            np.maximum(most[:-reach], level[reach:], out=most[:-reach])
            reach += 1
        fits = most < s
        if not fits.any():
            break
        chosen[fits] = s
    # Words follow each other; all blocks go on at once.
    at = np.arange(blocks) * table.shape[1]
    end = at + np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    begins = np.zeros(len(flat), bool)
    while len(at):
        begins[at] = True
        at = at + COUNTS[chosen[at]]
        more = at < end
        at, end = at[more], end[more]
    place = np.flatnonzero(begins)
    selector, block = chosen[place], place // table.shape[1]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        if s == 0:
            words[of] = np.arange(len(of), dtype=np.uint64)
            continue
        for j in range(COUNTS[s]):
            words[of] |= flat[place[of] + j] << np.uint64(j * WIDTHS[s])
    return words, np.searchsorted(block, np.arange(blocks)), exceptions


def decode(words: np.ndarray, starts: np.ndarray, exceptions: np.ndarray, n: int) -> np.ndarray:
    """The n values that ``encode`` packed."""
    blocks = len(starts)
    selector = (words >> np.uint64(60)).astype(np.int64)
    count = COUNTS[selector]
    before = np.cumsum(count) - count
    block = np.repeat(np.arange(blocks), np.diff(np.r_[starts, len(words)]))
    place = before - before[starts][block] if blocks else before
    out = np.zeros((blocks, BLOCK + 60), np.uint64)
    flat = out.ravel()
    place = place + block * out.shape[1]
    for s in np.unique(selector):
        of = np.flatnonzero(selector == s)
        payload = words[of] & PAYLOAD
        if s == 0:
            flat[place[of]] = exceptions[payload.astype(np.int64)]
            continue
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for j in range(COUNTS[s]):
            flat[place[of] + j] = (payload >> np.uint64(j * WIDTHS[s])) & mask
    return out[:, :BLOCK].reshape(-1)[:n]
