"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of labelled texts per language and turns the counts into a
matrix of log probabilities, one row per language. The matrix is broadcast, and the texts
of a batch are scored together: each n-gram occurrence is an entry of a sparse matrix,
and adding the log probabilities of a text's entries gives its score in a language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.batches import map_text, sample_table

UNKNOWN = "und"
LENGTHS = (1, 2, 3)
BUCKET_BITS = 16
# Texts that a language is learnt from, about; they are chosen by a hash of doc_id.
TEXTS_PER_LANGUAGE = 10_000
SMOOTHING = 0.5
# Above this size a matrix should not be sent to every task.
MOST_MODEL_BYTES = 256 << 20
_BUCKETS = 1 << BUCKET_BITS
_SPACE = 32
_FOLDS = 1 << 30


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


@dataclass
class HashedGrams:
    """The n-grams of several texts as bucket numbers, one array for each length.

    Texts are in lower case, and every run of other characters than letters is one
    space. ``starts`` says where each text begins in the arrays. A place near a text's
    end where no n-gram fits has the number :data:`_BUCKETS`.
    """

    starts: np.ndarray
    letters: np.ndarray
    by_length: list[np.ndarray]

    @classmethod
    def of(cls, texts: list[str | None]) -> HashedGrams:
        folded = [" " + (text or "").lower() + " " for text in texts]
        codes = np.frombuffer("".join(folded).encode("utf-32-le", "surrogatepass"), "<u4")
        ends = np.cumsum(np.fromiter(map(len, folded), np.int64, len(folded)))
        starts = np.append(0, ends)[:-1]
        is_letter = _letters()[codes]
        kept = is_letter.copy()
        kept[1:] |= is_letter[:-1]
        kept[starts] = True
        codes = np.where(is_letter, codes, _SPACE).astype(np.uint32)[kept]
        letters = np.add.reduceat(is_letter, starts, dtype=np.int64)
        ends = np.cumsum(np.add.reduceat(kept, starts, dtype=np.int64))
        starts = np.append(0, ends)[:-1]
        grams, mixed = [], codes * np.uint32(0x85EBCA6B)
        for length in range(1, max(LENGTHS) + 1):
            if length > 1:
                # Numbers beyond the end are set apart below.
                mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x01000193) + np.append(codes[length - 1:], codes[:length - 1])
            if length in LENGTHS:
                buckets = ((mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
                for missing in range(1, length):
                    at = ends - missing
                    buckets[at[at >= starts]] = _BUCKETS
                grams.append(buckets)
        return cls(starts, letters, grams)


@dataclass
class LanguageModel:
    """Log probabilities of n-gram buckets, by language; the last bucket counts nothing."""

    languages: list[str]
    prior: np.ndarray
    log_probability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        if not texts or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        grams = HashedGrams.of(texts)
        scores = np.repeat(self.prior[:, None], len(texts), axis=1)
        for own, row in zip(scores, self.log_probability):
            for buckets in grams.by_length:
                own += np.add.reduceat(row[buckets], grams.starts)
        best = scores.argmax(axis=0)
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        known = grams.letters > 0
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, known)], np.where(known, posterior, 0.0)


def _gram_counts(texts: DataFrame) -> DataFrame:
    """How often each bucket occurs in the texts of each language (columns lang, bucket, places)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = defaultdict(lambda: np.zeros(_BUCKETS + 1, np.int64))
        for batch in batches:
            by_language = defaultdict(list)
            for language, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                by_language[language].append(text)
            for language, own in by_language.items():
                for buckets in HashedGrams.of(own).by_length:
                    held[language] += np.bincount(buckets, minlength=_BUCKETS + 1)
        for language, counts in held.items():
            at = np.flatnonzero(counts[:-1])
            yield pa.record_batch({"lang": pa.array([language] * len(at), pa.string()), "bucket": at.astype(np.int32), "places": counts[at]})

    counted = map_text(texts.select("lang", "text"), "text", count, "lang string, bucket int, places long")
    return counted.groupBy("lang", "bucket").agg(F.sum("places").alias("places"))


def train_language_model(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang), leaving out rows without text or language.

    Languages with more than about ``texts_per_language`` texts are learnt from that
    many, chosen by a hash of doc_id; all texts count for how common a language is. The
    model takes half a megabyte for each language. Without labelled texts it knows none.
    """
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["n"] for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()}
    languages = list(sizes)
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((0, _BUCKETS + 1)))
    if len(languages) * _BUCKETS * 8 > MOST_MODEL_BYTES:
        raise ValueError(f"{len(languages)} languages are too many for one matrix; is lang the right column?")
    shares = [(lang, min(_FOLDS, texts_per_language * _FOLDS // n)) for lang, n in sizes.items()]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, share long")
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(_FOLDS)) < F.col("share"))
    counts = np.zeros((len(languages), _BUCKETS + 1))
    # At most one row for each cell of the matrix.
    found = _gram_counts(chosen).toArrow()
    rows = np.array([*map({lang: i for i, lang in enumerate(languages)}.get, found.column("lang").to_pylist())], np.int64)
    counts[rows, found.column("bucket").to_numpy()] = found.column("places").to_numpy()
    smoothed = counts[:, :-1] + SMOOTHING
    log_probability = np.zeros_like(counts)
    log_probability[:, :-1] = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    prior = np.log(np.array([*sizes.values()]) / sum(sizes.values()))
    return LanguageModel(languages, prior, log_probability)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every row of ``docs``, judging by its whole text alone.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, lang_pred
    and score, the posterior probability of that language. A text that is
    null or has no letter is :data:`UNKNOWN` with score 0; so is every text if the model
    knows no language. Of equally likely languages the first by name counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(languages, pa.string()), "score": scores})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_text(texts, "text", predict, "doc_id long, lang_pred string, score double")


def language_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them, by a checksum of doc_id, is never learnt from."""
    docs = sample_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train_language_model(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
