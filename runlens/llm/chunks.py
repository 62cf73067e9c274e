"""Token ids of whole texts from the ids of their distinct chunks.

Subword tokenizers never merge across a space that follows a non-space
character, so a text can be cut there and every distinct chunk encoded once per
task. The ids of the texts are then gathered with array operations.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct chunks kept between batches of one task; beyond it the cache starts afresh.
CACHED_CHUNKS = 250_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length`` of every pair, one after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def cut_at_spaces(
    texts: pa.StringArray, irregular: pa.BooleanArray, cut: Callable[[str], list[str]]
) -> tuple[pa.StringArray, np.ndarray]:
    """The pieces of all texts between single spaces, and their number per text.

    Texts marked ``irregular`` have spaces at which they must not be cut; ``cut`` does those.
    """
    pieces = pc.split_pattern(texts, " ")
    marked = irregular.to_numpy(zero_copy_only=False)
    if marked.any():
        own = pa.array([cut(text) for text in texts.filter(irregular).to_pylist()], pieces.type)
        at = np.arange(len(texts))
        at[marked] = len(texts) + np.arange(marked.sum())
        pieces = pa.concat_arrays([pieces, own]).take(pa.array(at))
    return pieces.flatten(), pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)


class ChunkEncoder:
    """Encodes chunks, asking ``encode_distinct`` only for chunks not seen before.

    ``encode_distinct`` takes distinct chunks and returns an array of ids, and
    where each chunk's ids start in it and how many they are.
    """

    def __init__(
        self, encode_distinct: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray]], kept: int = CACHED_CHUNKS
    ) -> None:
        self._encode_distinct, self._kept = encode_distinct, kept
        self._reset()

    def _reset(self) -> None:
        self._index: dict[str, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._starts = np.zeros(0, np.int64)
        self._lengths = np.zeros(0, np.int64)

    def encode(self, chunks: pa.StringArray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and how many each text has.

        ``chunks`` holds the texts' chunks, ``per_text`` the number of each text.
        """
        if len(self._index) > self._kept:
            self._reset()
        found = chunks.dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        numbers = np.fromiter(map(self._index.get, distinct, repeat(-1)), np.int64, len(distinct))
        unseen = np.flatnonzero(numbers < 0)
        if len(unseen):
            new = [distinct[i] for i in unseen.tolist()]
            numbers[unseen] = np.arange(len(self._index), len(self._index) + len(new))
            self._index.update(zip(new, numbers[unseen].tolist()))
            ids, starts, lengths = self._encode_distinct(new)
            self._starts = np.concatenate([self._starts, len(self._ids) + starts])
            self._lengths = np.concatenate([self._lengths, lengths])
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        numbers = numbers[found.indices.to_numpy()]
        lengths = self._lengths[numbers]
        total = np.concatenate([[0], np.cumsum(lengths)])
        return self._ids[ranges(self._starts[numbers], lengths)], np.diff(total[np.concatenate([[0], np.cumsum(per_text)])])
