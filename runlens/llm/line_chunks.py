"""Removes passages of several lines that repeat across a corpus.

Texts are cut into chunks of lines where a rolling hash over two neighbouring lines says
so. A boundary depends on these two lines alone, so inserted or deleted text moves no
boundary elsewhere, and a repeated passage is cut alike wherever it stands. A chunk that
occurs again anywhere is compared byte by byte and kept only at its first place.

A repeated passage may begin or end inside a chunk. So the lines that are left, with one
copy of every repeated chunk, are then compared in the same way by pairs of neighbouring
lines. A passage of any length is the union of its pairs, so no repeated run of two or more
lines with words is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.batches import map_batches, map_text, sample_table, stored
from runlens.llm.filters import bit_map, may_hold

_FACTOR = 0x9E3779B97F4A7C15
# One pair of lines in four is a boundary.
_BOUNDARY = 3
_FIRST, _NO_KEYS = np.zeros(1, np.int64), np.zeros(0, np.int64)
# Copies of one chunk are gathered in this many groups before they meet.
COPY_GROUPS = 256
_CHUNKS = "doc_id long, text_key long, begin int, end int, chunk binary"


class TextLines:
    """The lines of a text, and its chunks.

    ``worded`` numbers the lines with words, ``pairs`` has a 64-bit key for each two
    neighbours among them, and ``starts`` says at which of them the chunks begin, and ends
    with their number. Equal pairs have equal keys; different ones may share a key.
    """

    def __init__(self, text: bytes | None) -> None:
        from xxhash import xxh64_intdigest

        self.lines = (text or b"").split(b"\n")
        self.worded = [at for at, line in enumerate(self.lines) if line and not line.isspace()]
        hashes = np.fromiter((xxh64_intdigest(self.lines[at]) for at in self.worded), np.uint64, len(self.worded))
        keys = hashes[:-1] * np.uint64(_FACTOR) + hashes[1:]
        self.pairs = (keys ^ (keys >> np.uint64(32))).view(np.int64)
        boundary = (self.pairs & _BOUNDARY) == 0
        self.starts = np.concatenate([_FIRST, np.flatnonzero(boundary) + 1, [len(self.worded)]])
        # A chunk's key is the sum of its pairs; a chunk of one line has none.
        self.long = np.flatnonzero(self.starts[1:] - self.starts[:-1] > 1)
        self.keys = np.add.reduceat(np.where(boundary, 0, self.pairs), self.starts[self.long]) if len(self.long) else _NO_KEYS

    def span(self, first: int, last: int) -> tuple[int, int, bytes]:
        """Begin, end and bytes of the lines from one line with words to another, both by number."""
        begin, end = self.worded[first], self.worded[last] + 1
        return begin, end, b"\n".join(self.lines[begin:end])

    def open_pairs(self, repeated: np.ndarray) -> np.ndarray:
        """The numbers of the pairs that do not lie inside a chunk marked as ``repeated``."""
        inside = np.zeros(len(self.worded) + 1, np.int64)
        chunks = self.long[repeated]
        inside[self.starts[chunks]] += 1
        inside[self.starts[chunks + 1] - 1] -= 1
        return np.flatnonzero(np.cumsum(inside)[:len(self.pairs)] == 0)


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text", F.col("text").isNull()).alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )


def _often(texts: DataFrame, column: str, keys: Callable[[TextLines], np.ndarray]) -> DataFrame:
    """How often each key occurs in the texts of ``column``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"key": np.concatenate([keys(TextLines(text)) for text in batch.column(0).to_pylist()])})

    return map_text(texts.select(column), column, found, "key long").groupBy("key").count()


def _spans(texts: DataFrame, column: str, spans: Callable[[TextLines], list[tuple[int, int, bytes]]]) -> DataFrame:
    """Runs of lines of the texts of ``column``, which begin at ``offset`` in their document."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, begins, ends, chunks = [], [], [], []
            offsets = batch.column("offset").to_pylist()
            for row, text in enumerate(batch.column(column).to_pylist()):
                for begin, end, chunk in spans(TextLines(text)):
                    rows.append(row)
                    begins.append(begin + offsets[row])
                    ends.append(end + offsets[row])
                    chunks.append(chunk)
            own = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
            yield pa.record_batch({
                "doc_id": own.column(0), "text_key": own.column(1),
                "begin": pa.array(begins, pa.int32()), "end": pa.array(ends, pa.int32()), "chunk": pa.array(chunks, pa.binary()),
            })

    return map_text(texts.select("doc_id", "text_key", "offset", column), column, found, _CHUNKS)


def _with_first(found: DataFrame) -> DataFrame:
    """Equal chunks with all their places and the first of them.

    Copies are gathered by groups of documents, so that the places of a very common chunk
    are spread over tasks, and only one row for each group is compared.
    """
    place = F.struct("doc_id", "text_key", "begin", "end")
    group = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(COPY_GROUPS))
    gathered = found.groupBy("chunk", group.alias("group")).agg(F.collect_list(place).alias("places"), F.min(place).alias("first"))
    return gathered.withColumn("first", F.min("first").over(Window.partitionBy("chunk")))


def _later_copies(chunks: DataFrame) -> DataFrame:
    later = chunks.select("first", F.explode("places").alias("own")).where("not (own <=> first)")
    same_text = F.col("own.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("own.text_key") == F.col("first.text_key"))
    begin = F.greatest("own.begin", F.when(same_text, F.col("first.end")))
    return later.select("own.doc_id", "own.text_key", begin.alias("begin"), "own.end")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Lines that stand earlier in the corpus, by doc_id, text_key and line.

    Returns doc_id, text_key (tells rows with a repeated doc_id apart), and begin
    and end of each later copy in lines. The first place is that with the smallest
    doc_id, null first. Where a copy overlaps the first place, only the rest of it
    counts. Rows equal in doc_id and text count as one.
    """
    docs = _keyed(docs).withColumn("offset", F.lit(0))
    bits = bit_map(_often(docs, "text", lambda text: text.keys).where("count > 1"))

    def whole(text: TextLines) -> list[tuple[int, int, bytes]]:
        chunks = text.long[may_hold(bits, text.keys)]
        return [text.span(first, last - 1) for first, last in zip(text.starts[chunks].tolist(), text.starts[chunks + 1].tolist())]

    chunks = stored(_with_first(_spans(docs, "text", whole)), "chunks")
    # Each of these chunks stands for all its copies in the search for pairs.
    kept = chunks.groupBy("first").agg(F.first("chunk").alias("chunk")).select("first.doc_id", "first.text_key", F.col("first.begin").alias("offset"), "chunk")

    def left(text: TextLines) -> np.ndarray:
        return text.open_pairs(may_hold(bits, text.keys))

    often = _often(docs, "text", lambda text: text.pairs[left(text)]).unionByName(_often(kept, "chunk", lambda text: text.pairs))
    pair_bits = bit_map(often.groupBy("key").agg(F.sum("count").alias("count")).where("count > 1"))

    def pairs(text: TextLines, numbers: np.ndarray) -> list[tuple[int, int, bytes]]:
        return [text.span(at, at + 1) for at in numbers[may_hold(pair_bits, text.pairs[numbers])].tolist()]

    found = _spans(docs, "text", lambda text: pairs(text, left(text)))
    found = found.unionByName(_spans(kept, "chunk", lambda text: pairs(text, np.arange(len(text.pairs)))))
    return _later_copies(chunks).unionByName(_later_copies(_with_first(found)))


def _cut_lines(cuts: DataFrame) -> DataFrame:
    """One row per text, with a byte for each line up to its last cut: 1 if the line goes."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = []
            for spans in batch.column("cuts").to_pylist():
                marked = bytearray(max(span["end"] for span in spans))
                for span in spans:
                    marked[span["begin"]:span["end"]] = b"\1" * (span["end"] - span["begin"])
                marks.append(bytes(marked))
            yield pa.record_batch({"d": batch.column("d"), "k": batch.column("k"), "cut": pa.array(marks, pa.binary())})

    spans = F.collect_list(F.struct("begin", "end")).alias("cuts")
    texts = cuts.groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("k")).agg(spans)
    return map_batches(texts, mark, "d long, k long, cut binary")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Cut later copies of repeated chunks out of the texts.

    Returns ``docs`` with all its columns and rows in any order; only ``text``
    changes. A document that consists of copies ends up with an empty text; null
    and empty texts stay as they are. See :func:`repeated_chunks` for what counts.
    """
    cuts = _cut_lines(repeated_chunks(docs))
    key = F.xxhash64(docs["text"], docs["text"].isNull())
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts["d"]) & (key == cuts["k"]), "left")
    lines = F.split(docs["text"], "\n", -1)
    kept = F.array_join(F.filter(lines, lambda line, at: F.substring(cuts["cut"], at + 1, F.lit(1)) != F.lit(b"\1")), "\n")
    # Blank lines around the copies do not count as text that is left.
    kept = F.when(kept.rlike(r"[^ \t\n\r\f\x0B]"), kept).otherwise("")
    text = F.when(cuts["cut"].isNull(), docs["text"]).otherwise(kept)
    return joined.select(*[text.alias(name) if name == "text" else docs[name] for name in docs.columns])


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its text free of repeated chunks, and how many characters went."""
    docs = sample_table(spark, source_dir, "documents").select("doc_id", "text", "n_chars")
    cleaned = remove_repeated_chunks(docs.withColumn("n_chars", F.char_length("text")))
    return cleaned.select("doc_id", "text", (F.col("n_chars") - F.char_length("text")).alias("removed_chars"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated chunks; those that had text and have none left go."""
    had = [name for name in docs.columns if name != "text"]
    marked = docs.select(F.struct(*had).alias("other"), "doc_id", "text", (F.length("text") > 0).alias("had"))
    cleaned = remove_repeated_chunks(marked).where("not had or had is null or length(text) > 0")
    return cleaned.select(*[F.col("text") if name == "text" else F.col("other")[name].alias(name) for name in docs.columns])
