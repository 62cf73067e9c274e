"""64-bit SimHash fingerprints of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.batches import map_text

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def fingerprints(texts: list[bytes | None], words_per_shingle: int) -> np.ndarray:
    """The SimHash of each text.

    A-Z become lower case and words are what stands between ASCII white space. A
    bit is 1 if it is set in more than half of the XXH64 hashes of all shingles,
    repeats included. A text with fewer words than a shingle is one shingle; a
    text without words has fingerprint 0.
    """
    from xxhash import xxh64_digest

    hashes, counts = [], np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        words = (text or b"").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        n = max(1, len(words) - words_per_shingle + 1)
        starts = [0, *ends[: n - 1].tolist()]
        stops = (ends[-n:] - 1).tolist()
        hashes += [xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, stops)]
        counts[row] = n
    found = np.frombuffer(b"".join(hashes), ">u8").astype(np.uint64)
    rows = np.flatnonzero(counts)
    out = np.zeros(len(texts), np.uint64)
    if not len(rows):
        return out
    # Count bits in groups of at most 255 hashes, eight one-byte counters to a word.
    sizes = counts[rows]
    groups = -(-sizes // 255)
    first = np.repeat(np.cumsum(sizes) - sizes, groups)
    place = np.arange(groups.sum()) - np.repeat(np.cumsum(groups) - groups, groups)
    group_starts, text_starts = first + 255 * place, np.cumsum(groups) - groups
    for shift in range(8):
        lanes = np.add.reduceat((found >> np.uint64(shift)) & _LANES, group_starts)
        set_bits = np.add.reduceat(lanes.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), text_starts)
        for lane in range(8):
            bit = (2 * set_bits[:, lane] > sizes).astype(np.uint64)
            out[rows] |= bit << np.uint64(8 * lane + shift)
    return out


def text_key(text: Column) -> Column:
    """A hash that tells texts apart, null and empty ones included."""
    return F.xxhash64(text, text.isNull())


def with_fingerprints(docs: DataFrame, words_per_shingle: int) -> DataFrame:
    """doc_id, text_key and fingerprint (a signed 64-bit integer) of every row of ``docs`` (doc_id, text)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = fingerprints(batch.column("text").to_pylist(), words_per_shingle)
            columns = {name: batch.column(name) for name in ("doc_id", "text_key")}
            yield pa.record_batch(columns | {"fingerprint": found.view(np.int64)})

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text")
    )
    return map_text(texts, "text", compute, "doc_id long, text_key long, fingerprint long")
