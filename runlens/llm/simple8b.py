"""Simple-8b coding of integer ids: as many as fit are packed in each 64-bit word.

A word holds a 4-bit selector and 60 bits of payload. Selectors 0 to 13 pack 60,
30, 20, ... 1 equal-width values. A value of 2**60 or more takes an escape: one
word with its low 60 bits (selector 15) and one with its high 4 bits (14).

Values are coded in blocks of :data:`BLOCK`. No word spans two blocks, and the
offset of each block's first word is kept, so any block decodes on its own and
all blocks decode together with array operations.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0, 1])
BITS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 0, 60])
HIGH, ESCAPE = 14, 15
_LIMITS = np.uint64(1) << BITS[:HIGH].astype(np.uint64)
_PAYLOAD = np.uint64((1 << 60) - 1)
_U60 = np.uint64(60)


def blocks_of(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Block lengths of sequences of these lengths, and the number of blocks of each."""
    per_sequence = -(-lengths // BLOCK)
    sizes = np.full(per_sequence.sum(), BLOCK, np.int64)
    last = np.cumsum(per_sequence)[per_sequence > 0] - 1
    sizes[last] = lengths[per_sequence > 0] - (per_sequence[per_sequence > 0] - 1) * BLOCK
    return sizes, per_sequence


def encode(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``values``, whose blocks have these sizes; returns the words and the number per block."""
    values = values.astype(np.uint64)
    # Each block gets a row with room for a whole word after its last value.
    width = BLOCK + int(COUNTS[0])
    rows = np.arange(len(sizes)) * width
    place = np.arange(len(values)) + np.repeat(rows - (np.cumsum(sizes) - sizes), sizes)
    padded = np.zeros(len(sizes) * width, np.uint64)
    padded[place] = values

    # The narrowest selector that fits each value, then the largest of those over the next 1, 2, ... 60 values.
    needed = np.zeros(len(padded), np.uint8)
    needed[place] = np.searchsorted(_LIMITS, values, side="right")
    chosen, span = np.full(len(padded), ESCAPE, np.uint8), 1
    for s in range(HIGH - 1, -1, -1):
        if COUNTS[s] > span:
            more = int(COUNTS[s]) - span
            needed[:-more] = np.maximum(needed[:-more], needed[more:])
            span += more
        chosen[needed <= s] = s

    begins, at, until = np.zeros(len(padded), bool), rows, rows + sizes
    while len(at):  # all blocks advance together, by one word each
        begins[at] = True
        at = at + COUNTS[chosen[at]]
        going = at < until
        at, until = at[going], until[going]
    first = np.flatnonzero(begins)
    selector = chosen[first]
    words = selector.astype(np.uint64) << _U60
    for s in range(HIGH):
        own = np.flatnonzero(selector == s)
        for i in range(COUNTS[s] if len(own) else 0):
            words[own] |= padded[first[own] + i] << np.uint64(i * BITS[s])
    escaped = np.flatnonzero(selector == ESCAPE)
    words[escaped] |= padded[first[escaped]] & _PAYLOAD
    high = (np.uint64(HIGH) << _U60) | (padded[first[escaped]] >> _U60)
    block = first // width
    per_block = np.bincount(block, minlength=len(sizes)) + np.bincount(block[escaped], minlength=len(sizes))
    return np.insert(words, escaped + 1, high) if len(escaped) else words, per_block


def decode(words: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Unpack blocks that start at these word offsets and hold these numbers of values."""
    selector = (words >> _U60).astype(np.int64)
    counts = COUNTS[selector]
    # A block's last word may have unused places: cut it to the block's size.
    last = np.append(offsets[1:], len(words)) - 1
    before = np.concatenate([[0], np.cumsum(counts)])
    held = before[last + 1] - before[offsets]
    trailing = last - (selector[last] == HIGH)
    counts[trailing] -= held - sizes
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    bits = np.repeat(BITS[selector], counts).astype(np.uint64)
    out = np.repeat(words & _PAYLOAD, counts) >> (place.astype(np.uint64) * bits)
    out &= (np.uint64(1) << bits) - np.uint64(1)
    high = np.flatnonzero(selector == HIGH)
    out[np.cumsum(counts)[high] - 1] |= words[high] << _U60
    return out
