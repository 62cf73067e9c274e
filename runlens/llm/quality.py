"""Quality rules whose cutoffs keep the share of wrongly rejected documents under control.

Simple measures of a text (symbols, repeated lines and words, capitals, ...) are
scaled by what good documents show, and their maximum is the document's score. On
labelled documents that took no part in the scaling, cutoffs of a fixed grid are tested
per stratum with an exact binomial bound: one passes if so few good documents lie above
it that a false-rejection rate over ``ALPHA`` would show so few only with probability
``DELTA`` divided by the number of strata. Strata with too few labelled documents for
that are tested together, as one larger stratum. Tests go from the highest cutoff down and end
at the first failure, which corrects for the number of cutoffs; the last to pass is used.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile
from math import ceil, exp, lgamma, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.llm.batches import map_batches, map_text, sample_table, stored

LEAST_WORDS = 50
ALPHA = 0.02
DELTA = 0.05
# A good document at this quantile of a measure has scale 1 for it.
SCALE_QUANTILE = 0.99
CUTOFFS = [1.0, 1.1, 1.25, 1.5, 1.75, 2.0, 2.5, 3.0, 4.0, 6.0]

_SYMBOLS = re.compile(r"[#*$%&|<>]")
_MARKS = b"!?*#$%&|<>=+~^_{}[]\\/@"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
MEASURES = ("symbols", "marks", "duplicate_lines", "repeated_words", "capitals", "digits", "long_words")

_SIGNALS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _signals(text: str) -> tuple[int, int, int, int, int, list[float]]:
    raw = text.encode()
    words = raw.split()
    n = len(words)
    chars = len(b"".join(words).decode())
    lines = [line for line in raw.split(b"\n") if line.split()]
    duplicate = len(lines) - len(set(lines))
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, covered = Counter(windows), 0
        for start, window in enumerate(windows):
            if often[window] > 1:
                repeated += start + 3 - max(start, covered)
                covered = start + 3
    symbols = len(_SYMBOLS.findall(text))
    per_word, per_char = 1 / max(1, n), 1 / max(1, chars)

    def count(wanted: bytes) -> int:
        return len(raw) - len(raw.translate(None, wanted))

    measures = [
        symbols * per_word, count(_MARKS) * per_word, duplicate / max(1, len(lines)), repeated * per_word,
        count(_UPPER) * per_char, count(_DIGITS) * per_char, chars * per_word,
    ]
    return n, chars, symbols, duplicate, repeated, measures


def text_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and measures of every whole text: doc_id, text_key, stratum, the counts and the measures.

    Words stand between ASCII white space. A duplicate line has a word and equals
    an earlier line; repeated words lie in three-word windows found twice or more.
    A null text has no words.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in _SIGNALS.split(", ")]
        for batch in batches:
            *counts, measures = zip(*[_signals(text or "") for text in batch.column("text").to_pylist()])
            columns = {name: pa.array(values, pa.int64()) for name, values in zip(names, counts)}
            columns |= {name: pa.array(values, pa.float64()) for name, values in zip(MEASURES, zip(*measures))}
            yield pa.record_batch({name: batch.column(name) for name in ("doc_id", "text_key", "stratum")} | columns)

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text", F.col("text").isNull()).alias("text_key"),
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        F.col("text").cast("string").alias("text"),
    )
    measures = ", ".join(f"{name} double" for name in MEASURES)
    return map_text(texts, "text", measure, f"doc_id long, text_key long, stratum string, {_SIGNALS}, {measures}")


def binomial_tail(n: int, k: int, rate: float) -> float:
    """The probability of at most ``k`` hits in ``n`` independent trials of this rate."""
    if k >= n:
        return 1.0
    return min(1.0, sum(
        exp(lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * log(rate) + (n - i) * log(1 - rate))
        for i in range(k + 1)
    ))


def _controlled_cutoffs(held_out: DataFrame, alpha: float, delta: float) -> DataFrame:
    """The lowest cutoff of each stratum that passes its test: stratum and cutoff.

    ``held_out`` has the stratum and score of good documents. Strata too small to pass
    any test are merged, with the next larger ones if they are too small together, and
    share a cutoff. A stratum without held-out documents is absent; so are all of them if
    they are too few in total.
    """
    above = [F.count_if(F.col("score") > cutoff) for cutoff in CUTOFFS]
    counts = stored(held_out.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*above).alias("above")), "strata")
    # With fewer documents than this, even a cutoff with none above it fails.
    least = ceil(log(delta / max(1, counts.count())) / log(1 - alpha))
    # One row per stratum, so a single task can order them.
    smaller = F.sum("n").over(Window.orderBy("n", "stratum").rowsBetween(Window.unboundedPreceding, -1))
    merged = counts.withColumn("merged", (F.col("n") < least) | (F.coalesce(smaller, F.lit(0)) < least))
    together = [F.sum(F.col("above")[i]) for i in range(len(CUTOFFS))]
    merged = merged.groupBy(F.when(~F.col("merged"), F.col("stratum"))).agg(
        F.collect_list("stratum").alias("strata"), F.sum("n").alias("n"), F.array(*together).alias("above")
    )
    counts = stored(merged.select("strata", "n", "above"), "cutoffs")
    level = delta / max(1, counts.count())

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lowest = []
            for row in batch.to_pylist():
                passed = takewhile(
                    lambda pair: binomial_tail(row["n"], pair[1], alpha) <= level,
                    zip(reversed(CUTOFFS), reversed(row["above"])),
                )
                lowest.append(min((cutoff for cutoff, _ in passed), default=None))
            yield pa.record_batch({"strata": batch.column("strata"), "cutoff": pa.array(lowest, pa.float64())})

    tested = map_batches(counts, test, "strata array<string>, cutoff double").where("cutoff is not null")
    return tested.select(F.explode("strata").alias("stratum"), "cutoff")


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", alpha: float = ALPHA, delta: float = DELTA) -> DataFrame:
    """Judge every document: its counts, score, the cutoff of its stratum, and whether it is kept.

    ``docs`` has doc_id, text and the stratum column, ``labels`` doc_id and quality
    (1 for good); other columns are ignored. A document fails outright with fewer
    than :data:`LEAST_WORDS` words or with over half its words in repeated windows.
    With probability 1 - ``delta``, no stratum loses more than a share ``alpha`` of
    its good documents to the cutoffs. Strata with too few labels for that count as one
    stratum. Only the outright rules apply to a stratum without labels, and to all
    strata if the labels are too few in total. One row comes back per input row.
    """
    signals = stored(text_signals(docs, stratum), "signals")
    good = labels.where("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    signals = signals.withColumn("base_failed", base_failed)
    good = signals.where("not base_failed").join(good, "doc_id", "left_semi")
    held_out = F.xxhash64("doc_id") % 2 == 0
    scales = good.where(~held_out).agg(*[F.percentile_approx(m, SCALE_QUANTILE, 1000).alias(m) for m in MEASURES]).first()
    # A measure that good documents hardly show gets a small scale instead of none.
    shares = [F.col(name) / max(scales[name] or 0.0, 0.05) for name in MEASURES]
    score = F.greatest(*shares)
    cutoffs = _controlled_cutoffs(good.where(held_out).select("stratum", score.alias("score")), alpha, delta)
    judged = signals.withColumn("score", score).join(cutoffs, "stratum", "left")
    passes = F.coalesce(F.col("score") <= F.col("cutoff"), F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & passes)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    judged = quality_verdicts(sample_table(spark, source_dir, "documents"), sample_table(spark, source_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score", "cutoff"
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    rejected = quality_verdicts(docs, labels).where("not kept").select(F.col("doc_id").alias("d"), F.col("text_key").alias("k"))
    key = F.xxhash64(docs["text"], docs["text"].isNull())
    return docs.join(rejected, docs["doc_id"].eqNullSafe(rejected["d"]) & (key == rejected["k"]), "left_anti")
