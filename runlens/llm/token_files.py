"""Tokenized corpora as packed binary files in document order.

:func:`write_token_ids` encodes whole texts and stores each document's ids as
Simple-8b words with the offset of every block (see :mod:`runlens.llm.simple8b`);
:func:`read_token_ids` gives them back with each document's place in the stream
of all ids. The files are Parquet, so that Spark commits them atomically, a lost
executor costs one task, and any storage Spark reaches will do.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm import simple8b
from runlens.llm.batches import SLICE_BYTES, map_text, sample_table
from runlens.llm.chunks import ChunkEncoder, cut_at_spaces
from runlens.session import shared_scratch

# What follows each document in the stream of ids.
END_ID = 2
# Distinct chunks per call of the tokenizer, which is quickest on short strings.
CHUNKS_PER_RUN = 100

_FILE_SCHEMA = "doc_id long, shard int, shard_start long, n_ids long, words binary, block_offsets binary"
# White space next to white space belongs together; texts that have it are cut with more care.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_CUT = re.compile(r"(?<=\S) (?!\n)")


def _with_separator(chunk: str) -> str:
    """A chunk as it stands in its text: after a space, unless it begins with a new line."""
    return chunk if chunk[:1] == "\n" else " " + chunk


class ByteBpe:
    """A byte-level BPE tokenizer file, applied to distinct chunks of text."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            added = {token["id"]: len(token["content"].encode()) for token in json.load(file)["added_tokens"]}
        size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        # In the vocabulary of a byte-level model, one character stands for one byte.
        self._bytes = np.array([added.get(i, len(self._tokenizer.id_to_token(i) or "")) for i in range(size)], np.int64)
        self._chunks = ChunkEncoder(self._encode_distinct, kept=1_000_000)

    def _separately(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), np.int64), np.array([*map(len, found)], np.int64)

    def _encode_distinct(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode chunks, each after its separator, in runs; their byte lengths tell the ids apart."""
        # White space at a chunk's end would meet the next chunk's separator.
        alone = np.array([not chunk or chunk[-1].isspace() for chunk in chunks])
        chunks = [*map(_with_separator, chunks)]
        joined = [chunks[i] for i in np.flatnonzero(~alone)]
        ids, _ = self._separately(["".join(joined[i:i + CHUNKS_PER_RUN]) for i in range(0, len(joined), CHUNKS_PER_RUN)])
        own, own_lengths = self._separately([chunks[i] for i in np.flatnonzero(alone)])
        lengths = np.zeros(len(chunks), np.int64)
        ends = np.cumsum([len(chunk.encode()) for chunk in joined])
        lengths[~alone] = np.diff(np.searchsorted(np.cumsum(self._bytes[ids]), ends, side="right"), prepend=0)
        lengths[alone] = own_lengths
        order = np.argsort(alone, kind="stable")
        starts = np.zeros(len(chunks), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate([ids, own]), starts, lengths

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text."""
        irregular = pc.match_substring_regex(texts, _WHITE * 2)
        # A new line between other characters begins a chunk too.
        spaced = pc.if_else(irregular, texts, pc.replace_substring(texts, "\n", " \n"))
        chunks, per_text = cut_at_spaces(spaced, irregular, _CUT.split)
        at_start = np.zeros(len(chunks), bool)
        at_start[np.cumsum(per_text) - per_text] = True
        first, first_lengths = self._separately(chunks.filter(pa.array(at_start)).to_pylist())
        rest, rest_lengths = self._chunks.encode(chunks.filter(pa.array(~at_start)), per_text - 1)
        first = np.split(first, np.cumsum(first_lengths)[:-1])
        rest = np.split(rest, np.cumsum(rest_lengths)[:-1])
        return [np.concatenate(pair) for pair in zip(first, rest)]


@cache
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer of a file, loaded once per worker process."""
    return ByteBpe(path)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) and write the ids in doc_id order.

    A null or empty text gives only ``end_id``. Rows that repeat a doc_id are
    all written, ordered by text; a null doc_id comes first. An empty table
    gives readable files without rows. ``tokenizer_file`` must be readable at
    that path on every machine.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, start = byte_bpe(tokenizer_file), 0
        for batch in batches:
            ids = [np.append(x, end_id) for x in tokenizer.encode(batch.column("text").fill_null(""))]
            lengths = np.array([*map(len, ids)], np.int64)
            sizes, blocks = simple8b.blocks_of(lengths)
            words, per_block = simple8b.encode(np.concatenate(ids), sizes)
            word_at = np.concatenate([[0], np.cumsum(per_block)])
            block_at = np.concatenate([[0], np.cumsum(blocks)])
            bounds = list(zip(block_at[:-1], block_at[1:]))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "shard": batch.column("shard"),
                "shard_start": start + np.cumsum(lengths) - lengths,
                "n_ids": lengths,
                "words": [words[word_at[a]:word_at[b]].astype("<u8").tobytes() for a, b in bounds],
                "block_offsets": [(word_at[a:b] - word_at[a]).astype("<u4").tobytes() for a, b in bounds],
            })
            start += int(lengths.sum())

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", F.spark_partition_id())
    )
    map_text(ordered, "text", pack, _FILE_SCHEMA, 2 * SLICE_BYTES).write.parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read files of :func:`write_token_ids` back.

    Returns doc_id, start (ids of all documents before this one), n_ids, and
    ids: little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("n_ids").to_numpy()
            if not len(lengths):
                continue
            sizes, _ = simple8b.blocks_of(lengths)
            words = [np.frombuffer(x, "<u8") for x in batch.column("words").to_pylist()]
            base = np.cumsum([0, *map(len, words)])
            offsets = [np.frombuffer(x, "<u4").astype(np.int64) + b for x, b in zip(batch.column("block_offsets").to_pylist(), base)]
            ids = simple8b.decode(np.concatenate(words), np.concatenate(offsets), sizes).astype("<u4")
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "start": batch.column("start"),
                "n_ids": batch.column("n_ids"),
                "ids": [x.tobytes() for x in np.split(ids, np.cumsum(lengths)[:-1])],
            })

    files = spark.read.schema(_FILE_SCHEMA).parquet(path)
    # One row per shard: few enough for a single running sum.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("held"))
    shards = shards.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    placed = files.join(shards, "shard").withColumn("start", F.col("base") + F.col("shard_start"))
    placed = placed.select("doc_id", "start", "n_ids", "words", "block_offsets")
    return map_text(placed, "words", unpack, "doc_id long, start long, n_ids long, ids binary")


def token_stream_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and return each one's place, length and checksum as read back."""
    path = shared_scratch(spark, "token-ids")
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    write_token_ids(sample_table(spark, source_dir, "documents"), path, f"{folder}/byte_bpe_50k.json")
    return read_token_ids(spark, path).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
