"""Repeated passages, found with a sparse suffix array over the whole corpus.

A suffix is kept only where the hash of :data:`SEED_WORDS` words, its seed, is the smallest
in a window of such hashes. Every passage of :data:`LEAST_WORDS` words holds one such seed at
a selected place, and so does every copy of it, at the same one. Sorting the kept suffixes
brings equal seeds together; a match is then extended from the seed to the left and to the
right as far as the passages around it are equal.

Suffixes with the same passages around them are first joined into one context, which takes
exact copies out of the way. Most seeds then have one or two contexts. Two are neighbours in
the array, and comparing them finds all they share. Of three or more, some may share a
passage without being neighbours, so these contexts are opened and their equal passages
grouped. All groupings combine rows before they are shuffled, so a passage that a large part
of the corpus shares does not fill one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.batches import map_text, sample_table, stored
from runlens.llm.filters import bit_map, may_hold

LEAST_WORDS = 50
SEED_WORDS = 8
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_U32 = np.uint64(32)


class _WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    KEPT = 500_000

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > self.KEPT:
            self.clear()
        found = self[word] = xxh64_intdigest(word)
        return found


def seeds(hashes: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Selected places in a sequence of word hashes, and the passages of ``least_words`` words.

    Returns the seed's hash at each place, the first passage that belongs to each place
    (those up to the next place's first belong to it too), and the hash of every passage.
    """
    count = len(hashes) - SEED_WORDS + 1
    window = least_words - SEED_WORDS + 1
    if count < window:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    seed = np.zeros(count, np.uint64)
    for i in range(SEED_WORDS):
        seed = seed * _FACTOR + hashes[i:i + count]
    seed ^= seed >> _U32
    seed *= _FACTOR
    # The place below the hash makes the leftmost of equal hashes the smallest.
    least = (seed >> _U32 << _U32) | np.arange(count, dtype=np.uint64)
    passages = seed
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        passages = (passages[:-step] ^ (passages[:-step] >> _U32)) * _FACTOR + passages[step:]
        span += step
    at, first = np.unique(least & _LOW, return_index=True)
    return seed[at.astype(np.int64)], first, passages


def _places(docs: DataFrame, least_words: int) -> DataFrame:
    """Selected places with a repeated seed: the first passage's begin in words, and the hashes of all passages."""

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, ...]]]]:
        known = _WordHashes()
        for batch in batches:
            words = [(text or b"").split() for text in batch.column("text").to_pylist()]
            yield batch, [seeds(np.fromiter(map(known.__getitem__, w), np.uint64, len(w)), least_words) for w in words]

    def all_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in selected(batches):
            yield pa.record_batch({"key": np.concatenate([seed for seed, _, _ in texts]).view(np.int64)})

    bits = bit_map(map_text(docs.select("text"), "text", all_seeds, "key long").groupBy("key").count().where("count > 1"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in selected(batches):
            rows, begins, keys, counts, hashes = [], [], [], [], []
            for row, (seed, first, passages) in enumerate(texts):
                wanted = may_hold(bits, seed.view(np.int64))
                count = np.diff(first, append=len(passages))
                rows.append(np.full(np.count_nonzero(wanted), row))
                begins.append(first[wanted])
                keys.append(seed[wanted])
                counts.append(count[wanted])
                hashes.append(passages[np.repeat(wanted, count)])
            own = batch.select(["doc_id", "text_key"]).take(pa.array(np.concatenate(rows), pa.int64()))
            ends = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
            yield pa.record_batch({
                "doc_id": own.column(0), "text_key": own.column(1),
                "begin": pa.array(np.concatenate(begins).astype(np.int32)),
                "seed": pa.array(np.concatenate(keys).view(np.int64)),
                "passages": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(hashes).view(np.int64))),
            })

    places = map_text(docs, "text", cut, "doc_id long, text_key long, begin int, seed long, passages array<long>")
    return places.withColumn("context", F.xxhash64("passages"))


def _moved(name: str, by: Column) -> Column:
    """The place ``by`` words after the place in this column."""
    return F.struct(f"{name}.doc_id", f"{name}.text_key", (F.col(f"{name}.begin") + by).alias("begin"))


def _matched_neighbours(seeds: DataFrame) -> DataFrame:
    """What the contexts of a seed share, for seeds with one context or two neighbours, ``low`` and ``high``.

    Both hold the seed, so the passages they share stand next to each other: from the first
    to the last one is how far the match extends.
    """
    sides = F.explode(F.array(
        F.struct(F.col("low").alias("own"), F.col("high").alias("other")), F.struct(F.col("high").alias("own"), F.col("low").alias("other"))
    ))
    pairs = seeds.select("seed", "contexts", sides.alias("pair")).select("seed", "contexts", "pair.own", "pair.other")
    pairs = pairs.where("contexts = 2").unionByName(seeds.select("seed", "contexts", F.col("low").alias("own"), F.lit(None).alias("other")).where("contexts = 1"))
    pairs = pairs.withColumn("shared", F.coalesce(F.array_intersect("own.passages", "other.passages"), F.array().cast("array<bigint>")))

    def place(side: str, passage: Column) -> Column:
        return (F.array_position(f"{side}.passages", passage) - 1).cast("int")

    matches = F.size("shared") > 0
    begin, end = F.get("shared", F.lit(0)), F.get("shared", F.size("shared") - 1)
    copied = ~F.col("own.first").eqNullSafe(F.col("own.last"))
    later = matches & (_moved("other.first", place("other", begin)) < _moved("own.first", place("own", begin)))
    return pairs.where(copied | matches).select(
        "seed", "own.context", "own.first",
        F.when(copied, 0).otherwise(place("own", begin)).alias("low"),
        F.when(copied, F.size("own.passages") - 1).otherwise(place("own", end)).alias("high"),
        F.when(later, place("own", begin)).alias("copied_low"), F.when(later, place("own", end)).alias("copied_high"),
    )


def _matched_passages(contexts: DataFrame) -> DataFrame:
    """The same for contexts of any number, by grouping all their passages."""
    opened = contexts.select("seed", "context", "first", "last", F.posexplode("passages").alias("n", "passage"))
    shared = opened.groupBy("seed", "passage").agg(
        F.min(_moved("first", F.col("n"))).alias("earliest"), F.max(_moved("last", F.col("n"))).alias("latest")
    )
    shared = shared.where(~F.col("earliest").eqNullSafe(F.col("latest"))).drop("latest")
    copied = F.when(~_moved("first", F.col("n")).eqNullSafe(F.col("earliest")), F.col("n"))
    return opened.join(shared, ["seed", "passage"]).groupBy("seed", "context").agg(
        F.min("first").alias("first"), F.min("n").alias("low"), F.max("n").alias("high"),
        F.min(copied).alias("copied_low"), F.max(copied).alias("copied_high"),
    )


def _shared_spans(places: DataFrame, least_words: int) -> DataFrame:
    """For each place with repeated passages, the words they cover, and those that later copies cover.

    All passages of a place hold its seed, so what they cover has no gaps.
    """
    place = F.struct("doc_id", "text_key", "begin")
    contexts = places.groupBy("seed", "context").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), F.first("passages").alias("passages")
    )
    contexts = stored(contexts, "contexts")
    # The two ends of a seed's sorted contexts are all there are for most seeds. A context
    # that holds a passage twice needs the grouping too.
    context = F.struct("context", "passages", "first", "last")
    repeats = F.max(F.size(F.array_distinct("passages")) < F.size("passages")).alias("repeats")
    seeds = contexts.groupBy("seed").agg(F.count("*").alias("contexts"), repeats, F.min(context).alias("low"), F.max(context).alias("high"))
    few = (F.col("contexts") <= 2) & ~F.col("repeats")
    ends = [F.when(F.col("few"), F.col(name)).alias(name) for name in ("low", "high")]
    seeds = seeds.withColumn("few", few).where("not few or contexts = 2 or not (low.first <=> low.last)")
    seeds = stored(seeds.select("seed", "contexts", "few", *ends), "seeds")
    many = contexts.join(seeds.where("not few").select("seed"), "seed", "left_semi")
    matched = _matched_neighbours(seeds.where("few")).unionByName(_matched_passages(many))
    # Outside the context's first place, every repeated passage is a later copy.
    is_first = place.eqNullSafe(F.col("first"))
    return places.drop("passages").join(matched, ["seed", "context"]).select(
        "doc_id", "text_key",
        (F.col("begin") + F.col("low")).alias("begin"),
        (F.col("begin") + F.col("high") + least_words).alias("end"),
        (F.col("begin") + F.when(is_first, F.col("copied_low")).otherwise(F.col("low"))).alias("copy_begin"),
        (F.col("begin") + F.when(is_first, F.col("copied_high")).otherwise(F.col("high")) + least_words).alias("copy_end"),
    )


def _merged(spans: DataFrame, name: str) -> DataFrame:
    """Join overlapping and adjoining spans of each text into one list."""
    text = Window.partitionBy("doc_id", "text_key").orderBy("begin", "end")
    reached = F.max("end").over(text.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col("begin") <= reached, 0).otherwise(1)
    runs = spans.withColumn("new", new).withColumn("run", F.sum("new").over(text))
    runs = runs.groupBy("doc_id", "text_key", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return runs.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("begin", "end"))).alias(name))


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find passages of ``least_words`` words or more that occur twice or more in the corpus.

    ``docs`` has doc_id and text; other columns are ignored. Words stand between
    ASCII white space and are compared as they are. Returns one row per text with
    such a passage: doc_id, text_key (tells rows with a repeated doc_id apart),
    passages (begin and end in words) and removable: all copies of ``least_words``
    words that an earlier text, or an earlier place of this one, also holds. If all
    removable parts go, each of their words is left at an earlier place of a copy.
    Rows equal in doc_id and text count as one text. Null and empty texts have no
    passages; a null doc_id comes first.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text", F.col("text").isNull()).alias("text_key"),
        F.col("text").cast("binary").alias("text"),
    )
    found = stored(_shared_spans(stored(_places(keyed, least_words), "places"), least_words), "spans")
    copies = found.where("copy_begin is not null").select("doc_id", "text_key", F.col("copy_begin").alias("begin"), F.col("copy_end").alias("end"))
    removable = _merged(copies, "removable").withColumnsRenamed({"doc_id": "d", "text_key": "k"})
    passages = _merged(found.select("doc_id", "text_key", "begin", "end"), "passages")
    same = passages["doc_id"].eqNullSafe(removable["d"]) & (passages["text_key"] == removable["k"])
    empty = F.array().cast("array<struct<begin: int, end: int>>")
    return passages.join(removable, same, "left").select(
        "doc_id", "text_key", "passages", F.coalesce("removable", empty).alias("removable")
    )


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that shares a passage of 50 words or more, with the places of its repeated words."""
    return repeated_passages(sample_table(spark, source_dir, "documents")).drop("text_key")
