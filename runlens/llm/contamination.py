"""Finds benchmark passages in documents with a prefix-filtered join on rare words.

An item's text is cut into windows of consecutive words. A document holds a window
only if it holds every one of its words, so it is enough to look up the prefix of
the window's words in order of rarity, and for exact containment that prefix is the
single rarest word. Each place of such a word in a document gives one candidate
alignment; it must fit between the document's ends, and all words are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.batches import map_batches, map_text, sample_table, stored
from runlens.llm.filters import bit_map, may_hold
from runlens.llm.words import TextWords, corpus_counts, folded_words, with_keys

WINDOW = 10


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every window of ``size`` consecutive words of each item (item_id, text): item_id and words.

    An item with fewer words is one window; an item without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, windows = [], []
            for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
                words = [word.decode() for word in folded_words(text)]
                for start in range(max(1, len(words) - size + 1) if words else 0):
                    ids.append(item)
                    windows.append(words[start:start + size])
            yield pa.record_batch({"item_id": pa.array(ids, pa.string()), "words": pa.array(windows, pa.list_(pa.string()))})

    texts = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text"))
    return map_batches(texts, cut, "item_id string, words array<string>")


def _rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Distinct windows with their rarest word in the documents and its place in the window."""
    distinct = windows.select("words").distinct()
    placed = distinct.select("words", F.posexplode("words").alias("place", "word"))
    counts = corpus_counts(docs, placed)
    rarest = F.min(F.struct("places", "word", "place")).alias("rarest")
    found = placed.join(counts, "word").groupBy("words").agg(rarest)
    return found.select("words", F.col("rarest.word").alias("word"), F.col("rarest.place").alias("place"))


def contaminated_words(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Which words of each document lie in a window of an item.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    ignored. Returns one row per document row: doc_id, text_key (tells rows with
    a repeated doc_id apart), n_words, n_hit (words inside any occurrence of a
    window) and items (sorted ids of items with occurring windows, as strings).
    A null or empty text has no words and no hits. Without items, nothing is hit.
    """
    windows = stored(item_windows(items, size), "windows")
    index = stored(_rarest_words(windows, docs), "window-index")
    bits = bit_map(with_keys(index))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = pa.struct([("word", pa.string()), ("at", pa.int32()), ("before", pa.int32()), ("around", pa.list_(pa.string()))])
        for batch in batches:
            words = TextWords(batch.column("text").to_pylist())
            found: list[list[dict]] = [[] for _ in words.counts]
            hits = np.flatnonzero(may_hold(bits, words.keys))
            texts = np.searchsorted(words.firsts + words.counts, hits, side="right")
            for hit, text in zip(hits.tolist(), texts.tolist()):
                first = int(words.firsts[text])
                begin, end = max(first, hit - size + 1), min(first + int(words.counts[text]), hit + size)
                around = words.between(begin, end)
                found[text].append({"word": around[hit - begin], "at": hit - first, "before": hit - begin, "around": around})
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"),
                "n_words": pa.array(words.counts, pa.int64()), "places": pa.array(found, pa.list_(place)),
            })

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text", F.col("text").isNull()).alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    schema = (
        "doc_id long, text_key long, n_words long, "
        "places array<struct<word: string, at: int, before: int, around: array<string>>>"
    )
    looked_up = stored(map_text(texts, "text", look_up, schema), "word-places")

    places = looked_up.dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.inline("places"))
    first = F.col("before") - F.col("place")
    aligned = places.join(index, "word").where(
        (first >= 0)
        & (first + F.size("words") <= F.size("around"))
        & (F.slice("around", F.greatest(first, F.lit(0)) + 1, F.size("words")) == F.col("words"))
    )
    starts = aligned.select(
        "doc_id", "text_key", "words", (F.col("at") - F.col("place")).alias("begin"),
        (F.col("at") - F.col("place") + F.size("words")).alias("end"),
    )
    starts = stored(starts, "window-places")
    # Words under overlapping windows count once: each window adds what lies beyond the furthest end before it.
    earlier = Window.partitionBy("doc_id", "text_key").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    hit = (
        starts.select("doc_id", "text_key", "begin", "end").distinct()
        .withColumn("added", F.greatest(F.col("end") - F.greatest(F.col("begin"), reached), F.lit(0)))
        .groupBy("doc_id", "text_key").agg(F.sum("added").alias("n_hit"))
    )
    of_items = (
        starts.select("doc_id", "text_key", "words").distinct().join(windows.distinct(), "words")
        .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    found = hit.join(of_items, on=hit["doc_id"].eqNullSafe(of_items["doc_id"]) & (hit["text_key"] == of_items["text_key"]), how="left")
    found = found.select(hit["doc_id"].alias("d"), hit["text_key"].alias("k"), "n_hit", "items")
    every = looked_up.select("doc_id", "text_key", "n_words")
    return every.join(found, every["doc_id"].eqNullSafe(found["d"]) & (every["text_key"] == found["k"]), "left").select(
        "doc_id", "text_key", "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    found = contaminated_words(sample_table(spark, source_dir, "documents"), sample_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    hit = contaminated_words(docs, items).where("n_hit > 0").select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
    key = F.xxhash64(docs["text"], docs["text"].isNull())
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["d"]) & (key == hit["k"]), "left_anti")
