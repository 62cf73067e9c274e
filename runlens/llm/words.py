"""Lower-case word sequences of texts, and corpus counts of a given vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import map_batches, map_text, stored
from runlens.llm.filters import bit_map, may_hold

# Words are runs of digits, letters and all characters beyond ASCII; A-Z become lower case.
_FOLD = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)
# Bytes hashed at a time, and the bytes of a word that count besides its length.
_BLOCK = 1 << 17
_HASHED = 64
_FACTOR = 0x9E3779B97F4A7C15
_POWERS = np.cumprod(np.full(_BLOCK + _HASHED, _FACTOR, np.uint64))
_INVERSES = np.cumprod(np.full(_BLOCK + _HASHED, pow(_FACTOR, -1, 2**64), np.uint64))
_MIX, _U32 = np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def folded_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; none for null."""
    return (text or b"").translate(_FOLD).split()


class TextWords:
    """Where the words of several texts stand and a 64-bit key of each, found without a loop over words.

    The key is a polynomial hash: a difference of two running sums, moved to a
    common power. Different words may share a key, so what it finds is either
    compared again or a matter of statistics.
    """

    def __init__(self, texts: list[bytes | None]) -> None:
        self._data = b" ".join([b"", *(text or b"" for text in texts), b""]).translate(_FOLD)
        data = np.frombuffer(self._data, np.uint8)
        inside = data != 32
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self._starts, self._ends = edges[::2], edges[1::2]
        ends = np.cumsum([1 + len(text or b"") for text in texts])
        last = np.searchsorted(self._starts, ends)
        self.counts = np.diff(last, prepend=0)
        self.firsts = last - self.counts
        self.keys = self._hashed(data).view(np.int64)

    def _hashed(self, data: np.ndarray) -> np.ndarray:
        lengths = self._ends - self._starts
        keys = lengths.astype(np.uint64)
        blocks = np.searchsorted(self._starts, np.arange(0, len(data) + _BLOCK, _BLOCK))
        for begin, (a, b) in zip(range(0, len(data), _BLOCK), zip(blocks[:-1], blocks[1:])):
            own = data[begin:begin + _BLOCK + _HASHED]
            sums = np.zeros(len(own) + 1, np.uint64)
            np.cumsum(own * _POWERS[:len(own)], out=sums[1:])
            at = self._starts[a:b] - begin
            keys[a:b] += (sums[at + np.minimum(lengths[a:b], _HASHED)] - sums[at]) * _INVERSES[at]
        keys ^= keys >> _U32
        keys *= _MIX
        return keys ^ (keys >> _U32)

    def between(self, begin: int, end: int) -> list[str]:
        """The words with these numbers, counted over all texts."""
        return [word.decode() for word in self._data[self._starts[begin]:self._ends[end - 1]].split()]


def with_keys(words: DataFrame) -> DataFrame:
    """The distinct values of the string column ``word``, each a single word, with its ``key``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = TextWords(batch.column("word").cast(pa.binary()).to_pylist())
            yield pa.record_batch({"word": batch.column("word"), "key": found.keys})

    return stored(map_batches(words.select("word").distinct(), add, "word string, key long"), "words")


def corpus_counts(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Over all ``docs``, how often each ``word`` of ``vocabulary`` occurs and in how many documents."""
    keyed = with_keys(vocabulary)
    bits = bit_map(keyed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = TextWords(batch.column("text").to_pylist())
            wanted = may_hold(bits, words.keys)
            keys, texts = words.keys[wanted], np.repeat(np.arange(len(words.counts)), words.counts)[wanted]
            order = np.argsort(keys, kind="stable")
            keys, texts = keys[order], texts[order]
            new_key = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
            new_text = new_key | np.append(True, texts[1:] != texts[:-1])[:len(keys)]
            at = np.flatnonzero(new_key)
            yield pa.record_batch({
                "key": keys[at],
                "places": np.diff(at, append=len(keys)),
                "documents": np.diff(np.append(0, np.cumsum(new_text))[np.append(at, len(keys))]),
            })

    texts = docs.select(F.col("text").cast("binary").alias("text"))
    counted = map_text(texts, "text", count, "key long, places long, documents long")
    counted = counted.groupBy("key").agg(F.sum("places").alias("places"), F.sum("documents").alias("documents"))
    return keyed.join(counted, "key", "left").drop("key").fillna({"places": 0, "documents": 0})
